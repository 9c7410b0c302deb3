"""Top-k selection, globally or per group, without a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_k(df: DataFrame, metric_col: str, k: int, tie_break_col: str) -> DataFrame:
    """Return the top `k` rows, sorted by descending `metric_col` then ascending `tie_break_col`."""
    return df.orderBy(desc(metric_col), tie_break_col).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Spark also applies the limit in each task before the shuffle (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so no task receives a huge group in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
