"""Row numbering and lag/lead for ordered groups of any size.

A plain window shuffles an entire group to one task. These operators range-partition the table
evenly by its sort order instead, so a large group can span several partitions. Windows run within
each partition, and a summary with at most two rows per partition supplies the offsets and values
that cross partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from colophon.operators.sizing import partition_count_by_size
from colophon.sources.scratch import materialize


def with_ordered_ids(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a unique, non-negative `id` that increases with `order_by` but is not consecutive.

    The result is materialized so that a task retry cannot assign different ids.
    """
    return materialize(
        df.orderBy(*order_by).withColumn("id", monotonically_increasing_id())
    )


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Number the rows in ascending order of `keys` and then `order_by`, nulls first.

    Together, those columns must uniquely identify a row. Each output partition holds one
    contiguous range of the sort order, and these columns are added:

    * `overall_no`: the 1-based row number in the whole table;
    * `row_no`: the 1-based row number among rows with the same `keys`;
    * `previous` and `next`, if `carry` is not empty: a struct of the `carry` columns from the
      adjacent row with the same `keys`, or null at either end of the group.
    """
    num_partitions = partition_count_by_size(df)
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_by)
    rows = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    group_key = struct(*keys)
    payload = struct(*carry) if carry else lit(0)

    keyed = rows.withColumn("_group", group_key)
    bounds = broadcast(_compute_partition_bounds(keyed))
    carryover = broadcast(
        _compute_partition_carryover(keyed, bounds, struct(*order_by), payload)
    )

    partition_window = Window.partitionBy("_slice").orderBy(*keys, *order_by)
    group_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    new_cols = {
        "overall_no": col("_slice_offset") + row_number().over(partition_window),
        "row_no": coalesce("_group_offset", lit(0)) + row_number().over(group_window),
    }
    if carry:
        new_cols["previous"] = coalesce(lag(payload).over(group_window), "_before")
        new_cols["next"] = coalesce(lead(payload).over(group_window), "_after")
    return (
        rows.repartitionById(num_partitions, "_slice")
        .withColumn("_group", group_key)
        .join(bounds, "_slice")
        .join(carryover, ["_slice", "_group"], "left")
        .select(*df.columns, *(value.alias(name) for name, value in new_cols.items()))
    )


def _compute_partition_bounds(df: DataFrame) -> DataFrame:
    """Return the first group, last group and global row offset of each partition."""
    return (
        df.groupBy("_slice")
        .agg(
            F.min("_group").alias("_first_group"),
            F.max("_group").alias("_last_group"),
            count("*").alias("_rows"),
        )
        .withColumn("_slice_offset", _count_preceding_rows(Window.orderBy("_slice")))
    )


def _compute_partition_carryover(
    df: DataFrame, bounds: DataFrame, sort_key: Column, payload: Column
) -> DataFrame:
    """Return cross-partition offsets and lag/lead values for each partition's boundary groups."""
    group_window = Window.partitionBy("_group").orderBy("_slice")
    return (
        df.join(bounds, "_slice")
        .filter(col("_group").isin(col("_first_group"), col("_last_group")))
        .groupBy("_slice", "_group")
        .agg(
            count("*").alias("_rows"),
            min_by(payload, sort_key).alias("_head"),
            max_by(payload, sort_key).alias("_tail"),
        )
        .select(
            "_slice",
            "_group",
            _count_preceding_rows(group_window).alias("_group_offset"),
            lag("_tail").over(group_window).alias("_before"),
            lead("_head").over(group_window).alias("_after"),
        )
    )


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("_rows").over(window) - col("_rows")
