"""Update stored tables from the change data capture (CDC) feed of paper events.

Only the latest event per paper, ordered by `changed_at` and then `event_id`, takes effect. A delete
removes the paper, and any other operation upserts the event's full `doc`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from colophon.functions.lists import author_list
from colophon.operators.counting import join_zero_fill
from colophon.operators.updates import latest_per_key, upsert_by_key, update_by_key
from colophon.plans.authors import count_author_credits_by_kind
from colophon.plans.papers import (
    PAPER_KEY,
    assign_area,
    explode_credits,
    read_papers,
    union_collections,
)
from colophon.sources.catalog import Source, read_table
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import ARTICLE, INPROCEEDINGS, KINDS, VENUE_FIELD
from colophon.sources.versioned import VersionedTable

EVENT_ORDER = ["changed_at", "event_id"]
DELETE = "delete"


def get_latest_events(feed: DataFrame) -> DataFrame:
    """Return the latest event per paper with its key, sort columns, `doc` and `deleted` flag."""
    events = feed.filter(col("kind").isin(*KINDS)).select(
        "kind",
        col("paper_id").alias("_id"),
        *EVENT_ORDER,
        (col("op") == DELETE).alias("deleted"),
        "doc",
    )
    return latest_per_key(events, PAPER_KEY, EVENT_ORDER)


def _get_collection_changes(feed: DataFrame, kind: str) -> DataFrame:
    """Return the latest event per paper in one collection, using that collection's column names."""
    return (
        get_latest_events(feed.filter(col("kind") == kind))
        .select("_id", "deleted", "doc.*")
        .withColumnRenamed("venue", VENUE_FIELD[kind])
    )


def cast_id_and_year_to_string(collection: DataFrame) -> DataFrame:
    """Cast `_id` and `year` to string to match the change feed and export schemas."""
    return collection.withColumns(
        {name: col(name).cast("string") for name in ("_id", "year")}
    )


def merge_feed(collection: DataFrame, kind: str, feed: DataFrame) -> DataFrame:
    """Merge the events for `kind` into a collection, casting ids and years to string to match."""
    target = cast_id_and_year_to_string(collection)
    return upsert_by_key(
        target, _get_collection_changes(feed, kind), ["_id"], "deleted"
    )


def run_merge_paper_feed(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Merge the change feed into both collections, assign areas and write the result."""
    job_output = Output(spark, output, source)
    feed = read_table(spark, source, "paper_feed")
    merged = {
        kind: merge_feed(read_table(spark, source, kind), kind, feed) for kind in KINDS
    }
    merged[INPROCEEDINGS] = assign_area(merged[INPROCEEDINGS])
    published = job_output.publish_together(merged)
    return union_collections(published[ARTICLE], published[INPROCEEDINGS]).select(
        *PAPER_KEY, "year", author_list(), "venue", "title", "page_range", "area"
    )


def run_patch_fields(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    kind: str = INPROCEEDINGS,
    fields: Sequence[str] = ("title", "page_range"),
) -> DataFrame:
    """Update only the given fields from the change feed, without inserting or deleting papers."""
    table = Output(spark, output, source).table(kind)
    changes = _get_collection_changes(read_table(spark, source, "paper_feed"), kind)
    patches = changes.filter(~col("deleted")).select("_id", *fields)
    patched = update_by_key(read_table(spark, source, kind), patches, "_id")
    return table.publish(patched).select("_id", *fields)


def compute_credit_deltas(papers: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the feed's net change in credits per author: `delta_journal` and `delta_conf`.

    Only papers referenced by the feed are exploded. Authors with no net change are omitted.
    """
    events = get_latest_events(feed.withColumn("doc", struct("doc.authors")))
    additions = events.filter(~col("deleted")).select(
        "kind", "doc.authors", lit(1).alias("sign")
    )
    changed_keys = feed.select("kind", col("paper_id").alias("_id")).distinct()
    retractions = papers.join(changed_keys, PAPER_KEY, "semi").select(
        "kind", "authors", lit(-1)
    )
    deltas = [
        F.sum(when(col("kind") == kind, col("sign")).otherwise(0)).alias(name)
        for kind, name in ((ARTICLE, "delta_journal"), (INPROCEEDINGS, "delta_conf"))
    ]
    return (
        explode_credits(additions.union(retractions))
        .groupBy("author")
        .agg(*deltas)
        .filter((col("delta_journal") != 0) | (col("delta_conf") != 0))
    )


def _load_or_compute_totals(table: VersionedTable, papers: DataFrame) -> DataFrame:
    """Return the stored author totals, recomputing them if missing or stale for `papers`."""
    checksum = F.sum(xxhash64("kind", "authors").cast("decimal(20, 0)")).cast("string")
    fingerprint = {"papers": list(papers.agg(count("*"), checksum).first())}
    if table.versions() and table.notes() == fingerprint:
        return table.read()
    return table.publish(
        count_author_credits_by_kind(papers).drop("journal_heavy"), notes=fingerprint
    )


def run_refresh_author_totals(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Incrementally update author totals from the change feed and return the changed authors.

    `totals_before_feed` stores the baseline totals with a checksum of the source papers, and is
    recomputed only when those papers change, e.g. after a merge. Each refresh applies the feed's
    net effect on the same papers to that baseline, so no event is lost or applied twice.
    """
    job_output = Output(spark, output, source)
    papers = read_papers(spark, source)
    feed = read_table(spark, source, "paper_feed")
    totals_table = job_output.table("author_totals")
    baseline = _load_or_compute_totals(job_output.table("totals_before_feed"), papers)

    changed_authors = job_output.table("changed_authors").publish(
        join_zero_fill(
            compute_credit_deltas(papers, feed), baseline, ["author"], "left"
        ).select(
            "author",
            (col("n_journal") + col("delta_journal")).alias("n_journal"),
            (col("n_conf") + col("delta_conf")).alias("n_conf"),
            "delta_journal",
            "delta_conf",
        )
    )
    delete_flag = (col("n_journal") + col("n_conf") == 0).alias("gone")
    upserts = changed_authors.select(*baseline.columns, delete_flag)
    totals_table.publish(upsert_by_key(baseline, upserts, ["author"], "gone"))
    return changed_authors
