"""Streaming jobs for curator activity: sessionization and early label corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, floor, lit, when
from pyspark.sql.types import StructType

from colophon.functions.areas import area_of
from colophon.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
)
from colophon.operators.skew import lookup_join
from colophon.sources.catalog import Source, stream_table
from colophon.sources.keyed import KeyedTable
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import INPROCEEDINGS
from colophon.sources.scratch import Checkpoint
from colophon.streaming.batches import process_micro_batches
from colophon.streaming.ledger import DAY_COLUMN, PartitionedLog, add_day_partition

_SESSION_KEY = ["curator_id", "session_start"]
_SESSIONS_SCHEMA = (
    "curator_id bigint, session_start timestamp, session_end timestamp, "
    "n_changes bigint, n_cleared bigint"
)
_MATCHES_SCHEMA = (
    "event_id bigint, change_id bigint, paper_id string, rule_area string, new_area string, "
    "overruled boolean, delay_seconds bigint, day date"
)


def aggregate_changes_by_interval(changes: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate each curator's changes into partial sessions, one per `gap`-second interval.

    Changes within one interval always belong to the same session. Downstream window functions
    therefore process only one row per interval, however active a curator is.
    """
    return (
        changes.groupBy(
            "curator_id", time_bucket(col("changed_at"), gap).alias("interval")
        )
        .agg(
            F.min("changed_at").alias("session_start"),
            F.max("changed_at").alias("session_end"),
            count("*").alias("n_changes"),
            count_if(col("new_area").isNull()).alias("n_cleared"),
        )
        .drop("interval")
    )


def merge_sessions(sessions: DataFrame, gap: int) -> DataFrame:
    """Merge each curator's sessions that overlap or are at most `gap` seconds apart."""
    curator_window = Window.partitionBy("curator_id").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        curator_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = micros_between(previous_max_end, col("session_start"))
    new_session_start = when(
        idle_micros.isNull() | (idle_micros > gap * MICROS_PER_SECOND),
        col("session_start"),
    )
    return (
        sessions.withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(curator_window))
        .groupBy(*_SESSION_KEY)
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("n_changes").alias("n_changes"),
            F.sum("n_cleared").alias("n_cleared"),
        )
    )


def run_stream_correction_sessions(
    spark: SparkSession, source: Source, output: Destination = None, gap: int = 1800
) -> DataFrame:
    """Sessionize each curator's corrections with an inactivity timeout of `gap` seconds.

    A late change can extend a stored session or merge two of them.
    """
    job_output = Output(spark, output, source)
    changes = stream_table(spark, source, "area_changes").filter(
        col("curator_id").isNotNull()
    )
    changes = add_day_partition(
        changes.select("change_id", "curator_id", "changed_at", "new_area")
    )
    change_log = PartitionedLog(job_output.table("changes"), changes.schema)
    sessions = KeyedTable(job_output.table("sessions"), _SESSION_KEY).start_empty(
        _SESSIONS_SCHEMA
    )

    def update_sessions(batch: DataFrame, version: int) -> None:
        new_changes = change_log.unseen(batch, ["change_id"], version)
        change_log.append(new_changes, version)
        earliest_changes = batch.groupBy("curator_id").agg(
            F.min("changed_at").alias("earliest")
        )
        idle_micros = micros_between(col("session_end"), col("earliest"))
        reopened_sessions = (
            sessions.read(version - 1, matching=earliest_changes)
            .join(earliest_changes, "curator_id")
            .filter(idle_micros <= gap * MICROS_PER_SECOND)
            .drop("earliest")
        )
        merged_sessions = merge_sessions(
            reopened_sessions.unionByName(
                aggregate_changes_by_interval(new_changes, gap)
            ),
            gap,
        )
        # Reopened sessions that now start earlier or were merged away have no match and are deleted.
        updates = merged_sessions.join(
            reopened_sessions.select(*_SESSION_KEY), _SESSION_KEY, "full"
        )
        sessions.write(updates, version, deleted=col("n_changes").isNull())

    process_micro_batches(changes, job_output, "correction_sessions", update_sessions)
    return sessions.read()


def early_corrections(inserts: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each insert to the changes made to its paper 0 to 24 hours later, inclusive.

    The join key is paper and day, so a frequently changed paper is neither joined against its
    entire history nor processed by a single task.
    """
    day = col(DAY_COLUMN)
    inserts_by_day = inserts.select(
        col("number").alias("event_id"),
        "paper_id",
        col("area").alias("rule_area"),
        col("changed_at").alias("inserted_at"),
        explode(array(day, day + 1)).alias(DAY_COLUMN),
    )
    delay = micros_between(col("inserted_at"), col("changed_at"))
    return (
        lookup_join(changes, inserts_by_day, ["paper_id", DAY_COLUMN])
        .filter(delay.between(0, SECONDS_PER_DAY * MICROS_PER_SECOND))
        .select(
            "event_id",
            col("number").alias("change_id"),
            "paper_id",
            "rule_area",
            col("area").alias("new_area"),
            (~col("area").eqNullSafe(col("rule_area"))).alias("overruled"),
            floor(delay / MICROS_PER_SECOND).alias("delay_seconds"),
            DAY_COLUMN,
        )
    )


def run_stream_early_corrections(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Join newly inserted conference papers to the area corrections made within a day."""
    job_output = Output(spark, output, source)
    is_new_paper = (col("op") == "insert") & (col("kind") == INPROCEEDINGS)
    inserts = stream_table(spark, source, "paper_feed").filter(is_new_paper)
    changes = stream_table(spark, source, "area_changes").filter(
        col("paper_id").isNotNull()
    )
    rule_area = area_of(col("doc.venue"))
    # Read both logs in a single query, so that each batch has one offset per source.
    events = add_day_partition(
        inserts.select(lit(True), "event_id", "paper_id", "changed_at", rule_area)
        .union(
            changes.select(
                lit(False), "change_id", "paper_id", "changed_at", "new_area"
            )
        )
        .toDF("is_insert", "number", "paper_id", "changed_at", "area")
    )

    def join_events(left: DataFrame, right: DataFrame) -> DataFrame:
        return early_corrections(
            left.filter("is_insert"), right.filter(~col("is_insert"))
        )

    event_log = PartitionedLog(job_output.table("entries"), events.schema)
    match_log = PartitionedLog(
        job_output.table("early_corrections"), StructType.fromDDL(_MATCHES_SCHEMA)
    )

    def join_batch(batch: DataFrame, version: int) -> None:
        old_events = event_log.around(batch, version - 1, margin_days=1)
        with Checkpoint(
            event_log.unseen(batch, ["is_insert", "number"], version)
        ) as new_events:
            event_log.append(new_events, version)
            match_log.append(
                join_events(new_events, new_events.unionByName(old_events)).union(
                    join_events(old_events, new_events)
                ),
                version,
            )

    process_micro_batches(events, job_output, "early_corrections", join_batch)
    return match_log.read().drop(DAY_COLUMN)
