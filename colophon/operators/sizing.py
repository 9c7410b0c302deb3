"""Partition counts and broadcast decisions based on DataFrame size estimates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Kept low because size estimates are in compressed bytes and the tasks sized here expand their input.
_BYTES_PER_TASK = 4 * 2**20
_MAX_BROADCAST_ROWS = 1_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partition_count_by_size(df: DataFrame) -> int:
    """Return a partition count for a shuffle that Spark must not coalesce.

    Uses one partition per core, or more for a large DataFrame, up to the session's shuffle
    partition count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(cores, _estimate_size_bytes(df) // _BYTES_PER_TASK),
        get_shuffle_partitions(df),
    )


def partition_count_by_rows(df: DataFrame, n_rows: int, rows_per_task: int) -> int:
    """Return a partition count that targets `rows_per_task`, with at least one partition per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // rows_per_task)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_few(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of a few numeric columns if `n_rows` is small enough.

    No hint is added if the session has disabled broadcast joins.
    """
    broadcast_enabled = df.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
    return broadcast(df) if broadcast_enabled and n_rows <= _MAX_BROADCAST_ROWS else df


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
