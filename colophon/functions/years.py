"""Publication year parsing and decade bucketing for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    format_string,
    get,
    lit,
    raise_error,
    substring_index,
    when,
)

# Inclusive bounds of the reporting period.
FIRST_YEAR = 1950
LAST_YEAR = 2019

# An optionally signed, space-padded integer that is short enough for 32 bits.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"


def decade_labels(first: int = FIRST_YEAR, last: int = LAST_YEAR) -> tuple[str, ...]:
    """Return the labels for a period of whole decades, oldest first."""
    if first % 10 != 0 or last % 10 != 9 or last < first:
        raise ValueError(f"{first}-{last} is not a run of whole decades")
    return tuple(f"{start}s" for start in range(first, last, 10))


DECADES = decade_labels()


def parse_year(year: Column, strict: bool = False) -> Column:
    """Parse a year column as an integer.

    Values such as `n/a` and `1999.5` give null, or fail the job if `strict` is set.
    """
    text = year.cast("string")
    parsed = when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))
    if strict:
        error_message = format_string("year is not an integer: '%s'", text)
        return parsed.when(text.isNotNull(), raise_error(error_message))
    return parsed


def in_reporting_period(yr: Column) -> Column:
    """Check whether an integer year is within the reporting period."""
    return yr.between(FIRST_YEAR, LAST_YEAR)


def decade_label(yr: Column, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> Column:
    """Return the decade label of an integer year, such as `1990s`, or null outside the period."""
    return get(
        lit(list(decade_labels(first, last))), floor((yr - first) / 10).cast("int")
    )


def decade_start(decade: Column) -> Column:
    """Return the first year of a decade given its label."""
    return substring_index(decade, "s", 1).cast("int")
