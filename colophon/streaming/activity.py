"""Activity metrics for the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from colophon.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_hour,
)
from colophon.operators.counting import count_by
from colophon.operators.skew import lookup_join
from colophon.sources.catalog import Source, stream_table
from colophon.sources.keyed import KeyedTable
from colophon.sources.output import Destination, Output
from colophon.streaming.batches import process_micro_batches
from colophon.streaming.ledger import DAY_COLUMN, PartitionedLog, add_day_partition

_HOUR_KEY = ["hour_start", "kind", "op"]
_HOURLY_ACTIVITY_SCHEMA = (
    "hour_start timestamp, kind string, op string, "
    "n_events bigint, n_papers bigint, n_late bigint, n_repeats bigint"
)


def hourly_activity(deliveries: DataFrame) -> DataFrame:
    """Count events, distinct papers, late events and duplicates per hour, kind and operation."""
    events = deliveries.groupBy(*_HOUR_KEY, "paper_id", "event_id", "late").agg(
        F.sum("n_rows").alias("n_rows")
    )
    return events.groupBy(*_HOUR_KEY).agg(
        count("*").alias("n_events"),
        count_distinct("paper_id").alias("n_papers"),
        count_if("late").alias("n_late"),
        F.sum(col("n_rows") - 1).alias("n_repeats"),
    )


def run_stream_hourly_activity(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    late_after: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Maintain hourly counts of events, distinct papers, late events and duplicate deliveries.

    Events are bucketed by `changed_at`, and are late if logged more than `late_after` seconds
    after it. Distinct counts are not additive, so each batch recomputes only the affected hours
    from an append-only log of deliveries.
    """
    job_output = Output(spark, output, source)
    delay = micros_between(col("changed_at"), col("logged_at"))
    events = add_day_partition(stream_table(spark, source, "paper_feed")).select(
        utc_hour(col("changed_at")).alias("hour_start"),
        "kind",
        "op",
        "paper_id",
        "event_id",
        (delay > late_after * MICROS_PER_SECOND).alias("late"),
        DAY_COLUMN,
    )

    def count_deliveries(df: DataFrame) -> DataFrame:
        return count_by(df, events.columns, "n_rows")

    delivery_log = PartitionedLog(
        job_output.table("deliveries"), count_deliveries(events).schema
    )
    activity_table = KeyedTable(
        job_output.table("hourly_activity"), _HOUR_KEY
    ).start_empty(_HOURLY_ACTIVITY_SCHEMA)

    def recompute_affected_hours(batch: DataFrame, version: int) -> None:
        delivery_log.append(count_deliveries(batch), version)
        batch_keys = batch.select(*_HOUR_KEY).distinct()
        affected_deliveries = lookup_join(
            delivery_log.around(batch, version), batch_keys, _HOUR_KEY, "semi"
        )
        activity_table.write(hourly_activity(affected_deliveries), version)

    process_micro_batches(
        events, job_output, "hourly_activity", recompute_affected_hours
    )
    return activity_table.read()
