"""Streaming jobs that label incoming conference papers and apply area corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from colophon.functions.areas import area_of
from colophon.functions.years import decade_label, parse_year
from colophon.operators.updates import latest_per_key
from colophon.plans.corrections import CHANGE_ORDER
from colophon.plans.feed import DELETE
from colophon.plans.papers import read_labelled
from colophon.sources.catalog import Source, stream_table
from colophon.sources.keyed import PatchedTable
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import INPROCEEDINGS
from colophon.streaming.batches import process_micro_batches
from colophon.streaming.ledger import PartitionedLog, add_day_partition


def label_events(feed: DataFrame) -> DataFrame:
    """Flatten conference paper events, excluding deletes, and add `area` and `decade` columns."""
    return (
        feed.filter((col("kind") == INPROCEEDINGS) & (col("op") != DELETE))
        .select("*", "doc.*")
        .drop("doc")
        .withColumnRenamed("venue", "booktitle")
        .withColumn("area", area_of(col("booktitle")))
        .withColumn("decade", decade_label(parse_year(col("year"))))
    )


def run_stream_label_papers(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Label conference papers as they arrive, and append each paper version exactly once."""
    job_output = Output(spark, output, source)
    events = add_day_partition(label_events(stream_table(spark, source, "paper_feed")))
    labelled_log = PartitionedLog(job_output.table("labelled_papers"), events.schema)

    def append_new_events(batch: DataFrame, version: int) -> None:
        labelled_log.append(labelled_log.unseen(batch, ["event_id"], version), version)

    process_micro_batches(events, job_output, "label_papers", append_new_events)
    return labelled_log.read().select(
        "event_id", "paper_id", "changed_at", "booktitle", "area", "decade"
    )


def run_stream_apply_area_changes(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Apply a stream of area corrections to the stored conference papers.

    Each paper records its latest change, so an older change that arrives late cannot overwrite it.
    Other jobs can use the `corrected_papers` table as their conference collection.
    """
    job_output = Output(spark, output, source)
    last_change_cols = {
        "last_change_id": lit(None).cast("long"),
        "last_changed_at": lit(None).cast("timestamp"),
    }
    initial_state = read_labelled(spark, source).withColumns(last_change_cols)
    order_cols = ["last_changed_at", "last_change_id"]
    papers = PatchedTable(
        job_output.table("corrected_papers"), "_id", order_cols
    ).start_with(initial_state)

    def apply_changes(batch: DataFrame, version: int) -> None:
        papers.write(latest_per_key(batch, ["_id"], order_cols), version)

    change_stream = stream_table(spark, source, "area_changes").filter(
        col("paper_id").isNotNull()
    )
    changes = change_stream.select("paper_id", "new_area", *CHANGE_ORDER).toDF(
        "_id", "area", *order_cols
    )
    process_micro_batches(changes, job_output, "apply_area_changes", apply_changes)
    return papers.read().select("_id", "area", *last_change_cols)
