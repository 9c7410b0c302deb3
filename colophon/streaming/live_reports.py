"""Standard reports, updated incrementally as conference papers are inserted, replaced and deleted.

Each batch retracts the previous contributions of the changed papers and adds their new ones.
Unchanged papers are never recounted. Each stored paper records its latest event, so stale
out-of-order events are detected without a state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from colophon.functions.areas import DATABASE, area_of
from colophon.operators.counting import count_by
from colophon.operators.ranking import top_k
from colophon.operators.updates import latest_per_key
from colophon.plans.feed import DELETE, EVENT_ORDER
from colophon.plans.papers import explode_credits, read_labelled
from colophon.plans.reports import papers_per_area
from colophon.sources.catalog import Source, stream_table
from colophon.sources.keyed import KeyedTable
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import INPROCEEDINGS
from colophon.sources.scratch import Checkpoint, materialize
from colophon.streaming.batches import process_micro_batches


def _read_paper_events(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feed as a stream of conference paper states. A deleted paper has a null area."""
    feed = stream_table(spark, source, "paper_feed").filter(
        col("kind") == INPROCEEDINGS
    )
    area = when(col("op") != DELETE, area_of(col("doc.venue")))
    event = struct(*EVENT_ORDER).alias("event")
    return feed.select(
        col("paper_id").alias("_id"), area.alias("area"), "doc.authors", event
    )


def _build_initial_state(labelled_papers: DataFrame, value_col: str) -> DataFrame:
    event = (
        lit(None).cast("struct<changed_at: timestamp, event_id: bigint>").alias("event")
    )
    return labelled_papers.select(col("_id").cast("string"), value_col, event)


def _upsert_and_get_deltas(
    papers: KeyedTable, events: DataFrame, version: int
) -> DataFrame:
    """Upsert newer states. Return them with `n_papers` 1, and the states they replace with -1."""
    stored_states = materialize(
        papers.read(version - 1, matching=events.select("_id").distinct())
    )
    stored_events = stored_states.select("_id", col("event").alias("known"))
    latest_events = latest_per_key(events, ["_id"], ["event"]).join(
        stored_events, "_id", "left"
    )
    new_states = materialize(
        latest_events.filter("known IS NULL OR event > known").drop("known")
    )
    replaced_states = stored_states.join(new_states, "_id", "semi")
    papers.write(new_states, version)
    return new_states.withColumn("n_papers", lit(1)).unionByName(
        replaced_states.withColumn("n_papers", lit(-1))
    )


def _sum_deltas(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum("n_papers").alias("n_papers"))


def run_stream_papers_per_area(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Maintain the number of conference papers per area from the change log."""
    job_output = Output(spark, output, source)
    initial_state = _build_initial_state(read_labelled(spark, source), "area")
    papers = KeyedTable(job_output.table("paper_areas"), ["_id"]).start_with(
        initial_state
    )
    report = job_output.table("papers_per_area")
    report.publish(papers_per_area(papers.read(0)), version=0)

    def update_report(batch: DataFrame, version: int) -> None:
        deltas = (
            _upsert_and_get_deltas(papers, batch, version)
            .select("area", "n_papers")
            .dropna()
        )
        report.publish(
            _sum_deltas(report.read(version - 1).unionByName(deltas), "area"),
            version=version,
        )

    events = _read_paper_events(spark, source).drop("authors")
    process_micro_batches(events, job_output, "papers_per_area", update_report)
    return report.read()


def run_stream_top_area_authors(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    area: str = DATABASE,
    k: int = 20,
) -> DataFrame:
    """Maintain an area's top `k` authors, retracting the previous counts of changed papers."""
    job_output = Output(spark, output, source)
    in_area = col("area") == area
    initial_state = _build_initial_state(
        read_labelled(spark, source, [area]), "authors"
    )
    papers = KeyedTable(job_output.table("area_papers"), ["_id"]).start_with(
        initial_state
    )
    initial_totals = count_by(explode_credits(papers.read(0)), ["author"], "n_papers")
    totals = KeyedTable(job_output.table("area_credits"), ["author"]).start_with(
        initial_totals
    )
    ranking = job_output.table("top_authors")

    def publish_ranking(version: int) -> None:
        ranking.publish(
            top_k(totals.read(version), "n_papers", k, "author"), version=version
        )

    def update_report(batch: DataFrame, version: int) -> None:
        with Checkpoint(
            _sum_deltas(
                explode_credits(_upsert_and_get_deltas(papers, batch, version)),
                "author",
            )
        ) as deltas:
            previous_totals = totals.read(version - 1, matching=deltas)
            updated_totals = _sum_deltas(previous_totals.unionByName(deltas), "author")
            totals.write(updated_totals, version, deleted=col("n_papers") == 0)
        publish_ranking(version)

    publish_ranking(0)
    events = _read_paper_events(spark, source).withColumn(
        "authors", when(in_area, col("authors"))
    )
    process_micro_batches(
        events.drop("area"), job_output, "top_area_authors", update_report
    )
    return top_k(ranking.read(), "n_papers", k, "author")
