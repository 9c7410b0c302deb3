"""Grouped counts and sums, and zero-filling joins for combining them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, pmod


def build_domain_grid(spark: SparkSession, domain: Mapping[str, Sequence]) -> DataFrame:
    """Return the Cartesian product of the values listed for each column."""
    grid = spark.range(0, 1, numPartitions=1)
    for column, values in domain.items():
        grid = grid.withColumn(column, explode(lit(list(values))))
    return grid.select(*domain)


def count_by(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count the rows per key, as `output_col`."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each of `measures` per key, keeping the original column names."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def count_where(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute several conditional counts per key in one pass, named by the `conditions` keys."""
    return df.groupBy(*keys).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def count_over_domain(
    df: DataFrame, domain: Mapping[str, Sequence], output_col: str
) -> DataFrame:
    """Count rows per `domain` combination, zero-filling empty ones and ignoring other values."""
    # Union in each combination with weight 0, which both retains it and marks it as in-domain.
    grid = build_domain_grid(df.sparkSession, domain).withColumn(output_col, lit(0))
    return (
        grid.union(df.select(*domain, lit(1)))
        .groupBy(*domain)
        .agg(F.sum(output_col).alias(output_col), F.min(output_col).alias("_least"))
        .filter(col("_least") == 0)
        .drop("_least")
    )


def histogram(
    df: DataFrame,
    groups: Mapping[str, Sequence],
    column: str,
    bins: range,
    output_col: str,
) -> DataFrame:
    """Count rows per listed group and fixed-width bin of an integer column, including empty bins.

    `bins` defines the bin width and the lower bounds, which are returned as `bin_start`.
    """
    value = col(column).cast("long")
    bin_start = (value - pmod(value - bins.start, lit(bins.step))).try_cast("int")
    domain = {**groups, "bin_start": bins}
    return count_over_domain(df.withColumn("bin_start", bin_start), domain, output_col)


def join_zero_fill(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Outer join two tables of measures, filling the missing side's values with 0.

    Use `full` to keep the keys from both sides, or `left` to keep an entire cohort, including
    members with no count.
    """
    joined = left.join(right, list(keys), how)
    fill_cols = right.columns if how == "left" else joined.columns
    return joined.fillna(0, [column for column in fill_cols if column not in keys])
