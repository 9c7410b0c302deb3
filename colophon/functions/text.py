"""Tokenization and normalized match keys for titles, venues and personal names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    upper,
    when,
)

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_NON_WORD_PATTERN = r"[^\p{L}\p{Nd}]+"
_COMBINING_MARKS_PATTERN = r"\p{M}+"


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens. Null input gives an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    """Check whether the text contains a letter or digit."""
    return text.rlike(_WORD_PATTERN)


def lead_word(text: Column) -> Column:
    """Return the first ASCII alphanumeric token in uppercase, usually a venue's acronym."""
    return upper(regexp_extract(text, "[A-Za-z0-9]+", 0))


def title_key(title: Column) -> Column:
    """Lowercase a title and strip whitespace and punctuation. Accents are kept."""
    return regexp_replace(lower(title), _NON_WORD_PATTERN, "")


def name_key(name: Column) -> Column:
    """Build a name match key that ignores case, accents, punctuation, spacing and word order."""

    # Spark has no Unicode normalization. The UDF is nested so that it is pickled by value.
    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFKD", text), na_action="ignore"
        )

    non_ascii_name = when(octet_length(name) > length(name), name)
    unaccented = regexp_replace(decompose(non_ascii_name), _COMBINING_MARKS_PATTERN, "")
    return array_join(sort_array(words(coalesce(unaccented, name))), " ")
