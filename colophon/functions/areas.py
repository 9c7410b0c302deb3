"""Mapping of conference papers to research areas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

AreaRule = Mapping[str, Sequence[str]]

# The conferences that define each research area, spelt as in the booktitle field.
AREA_RULE: AreaRule = {
    "Database": ("SIGMOD Conference", "VLDB", "ICDE", "PODS"),
    "Theory": ("STOC", "FOCS", "SODA", "ICALP"),
    "Systems": ("SIGCOMM", "ISCA", "HPCA", "PLDI"),
    "ML-AI": ("ICML", "NIPS", "AAAI", "IJCAI"),
}
DATABASE = "Database"
UNKNOWN = "Unknown"
NAMED_AREAS = tuple(sorted(AREA_RULE))
ALL_AREAS = (*NAMED_AREAS, UNKNOWN)


def map_to_category(
    value: Column, categories: Mapping[str, Sequence[str]], default: str | None
) -> Column:
    """Return the first category listing `value` exactly, or `default` if unmatched or null."""
    matches = [
        when(value.isin(*members), label) for label, members in categories.items()
    ]
    return coalesce(*matches, lit(default).cast("string"))


def area_of(booktitle: Column, rule: AreaRule = AREA_RULE) -> Column:
    """Return a conference's area, never null. Matching is case- and whitespace-sensitive."""
    return map_to_category(booktitle, rule, UNKNOWN)
