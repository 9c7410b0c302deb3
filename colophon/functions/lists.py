"""Expressions for array columns, such as a paper's authors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_xor,
    lit,
    struct,
    xxhash64,
)


def distinct_non_null(items: Column) -> Column:
    """Remove duplicates and nulls from an array. A null array stays null."""
    return array_except(items, array(lit(None)))


def set_hash_agg(col_name: str) -> Column:
    """Aggregate distinct values into a 128-bit set hash that supports partial aggregation."""
    return struct(*(bit_xor(xxhash64(lit(salt), col_name)) for salt in (0, 1)))


def author_list() -> Column:
    """Build `author_list` by joining the non-null `authors` with `|`, preserving their order."""
    return array_join("authors", "|").alias("author_list")
