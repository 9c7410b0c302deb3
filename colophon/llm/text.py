"""Column expressions for tokenizing and normalizing text."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    greatest,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
)

# A run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would recompute it per lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def words(text: Column) -> Column:
    """Extract all `WORD_PATTERN` matches from the text, without normalization."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def terms(text: Column) -> Column:
    """Extract all `TERM_PATTERN` matches from the text, lowercasing only ASCII letters."""
    return regexp_extract_all(ascii_lower(text), lit(TERM_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def trimmed(line: Column) -> Column:
    return btrim(line, lit(whitespace))


def span(first: Column, last: Column) -> Column:
    """Build a struct representing an inclusive range of positions."""
    return struct(first.alias("first"), last.alias("last"))


def count_covered_positions(spans: Column) -> Column:
    """Count the zero-based positions covered by at least one `span` in the array."""

    def make_state(total: Column, covered_end: Column) -> Column:
        return struct(
            total.cast("long").alias("total"), covered_end.cast("long").alias("reached")
        )

    def merge_span(acc: Column, interval: Column) -> Column:
        covered_end = greatest(acc.reached, interval["last"] + 1)
        return make_state(
            acc.total + covered_end - greatest(acc.reached, interval["first"]),
            covered_end,
        )

    return aggregate(sort_array(spans), make_state(lit(0), lit(0)), merge_span).total
