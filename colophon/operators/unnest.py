"""Explode an array column into one row per element or per pair of elements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from colophon.functions.lists import distinct_non_null
from colophon.operators.counting import count_by
from colophon.operators.sizing import partition_count_by_size

PAIR_CHUNK_SIZE = 32


def explode_entries(
    df: DataFrame, array_col: str, element_col: str, distinct: bool = False
) -> DataFrame:
    """Explode `array_col` into one row per non-null element, keeping the other columns.

    Duplicate elements produce duplicate rows unless `distinct` is set.
    """
    elements = distinct_non_null(col(array_col)) if distinct else col(array_col)
    return (
        df.withColumn(element_col, explode(elements))
        .filter(col(element_col).isNotNull())
        .drop(array_col)
    )


def explode_pairs(
    df: DataFrame,
    array_col: str,
    first_col: str,
    second_col: str,
    copies: str | None = None,
    strip_width: int = PAIR_CHUNK_SIZE,
) -> DataFrame:
    """Explode `array_col` into one row per pair of elements, with `first_col < second_col`.

    Arrays must not contain nulls or duplicates; see `distinct_non_null`. Pairs never span rows,
    and no array is truncated. Arrays of structs must not come directly from a Parquet scan: Spark
    sorts long arrays in multiple threads, which the scan's decoder does not support.

    Rows are deduplicated first, so identical rows are exploded only once. To count pairs, pass a
    column name as `copies` and sum that column. Each array is then split into chunks that pair
    their elements with all later ones, and the chunks are distributed over a fixed number of
    partitions. An array of k elements has a chunk size of max(sqrt(k), `strip_width`), so
    splitting it costs no more than processing one chunk.
    """
    elements = col(array_col)
    size = F.size(array_col)
    arrays = df.filter(size > 1).withColumn(array_col, sort_array(elements))
    arrays = count_by(arrays, df.columns, copies) if copies else arrays.distinct()
    chunk_size = col("_width")
    max_start = greatest(size - 1, lit(1))
    chunks = (
        arrays.withColumn("_width", greatest(sqrt(size).cast("int"), lit(strip_width)))
        .withColumn("_start", explode(sequence(lit(1), max_start, chunk_size)))
        .withColumn(array_col, F.slice(elements, col("_start"), size))
        .repartition(partition_count_by_size(df), *df.columns)
    )
    return (
        chunks.select(
            "*", posexplode(F.slice(elements, 1, chunk_size)).alias("_place", first_col)
        )
        .withColumn(second_col, explode(F.slice(elements, col("_place") + 2, size)))
        .drop(array_col, "_width", "_start", "_place")
    )


def explode_pairs_without_shuffle(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode short, already sorted arrays into pairs like `explode_pairs`, without a shuffle."""
    later_elements = F.slice(array_col, col("_place") + 2, F.size(array_col))
    exploded = df.select("*", posexplode(array_col).alias("_place", first_col))
    return exploded.withColumn(second_col, explode(later_elements)).drop(
        array_col, "_place"
    )


def symmetrize_pairs(pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return each pair in both directions, in a single pass."""
    swapped = struct(col(second_col).alias(first_col), col(first_col).alias(second_col))
    other_cols = [
        column for column in pairs.columns if column not in (first_col, second_col)
    ]
    return pairs.select(
        inline(array(struct(first_col, second_col), swapped)), *other_cols
    )
