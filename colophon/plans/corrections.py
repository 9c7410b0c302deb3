"""Apply and audit curator corrections to the area of conference papers.

Changes to a paper are applied in order of `changed_at`, then `change_id`. Each change overwrites
the area with `new_area`, even when it is null. Changes never insert a paper.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from colophon.operators.ordering import sequence_rows
from colophon.operators.skew import lookup_join
from colophon.operators.updates import latest_per_key, update_by_key
from colophon.plans.papers import read_labelled, union_collections
from colophon.plans.reports import avg_collaborators, papers_per_area
from colophon.sources.catalog import Source, read_table, write_updates
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import ARTICLE, INPROCEEDINGS
from colophon.sources.scratch import frees_scratch, materialize

CHANGE_ORDER = ["changed_at", "change_id"]


def get_latest_areas(changes: DataFrame) -> DataFrame:
    """Return the latest `area` for each `_id` in the change log."""
    change_log = changes.filter(col("paper_id").isNotNull()).select(
        col("paper_id").alias("_id"), col("new_area").alias("area"), *CHANGE_ORDER
    )
    return latest_per_key(change_log, ["_id"], CHANGE_ORDER).select("_id", "area")


def apply_area_changes(labelled: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest correction to each paper, updating only `area`."""
    return update_by_key(labelled, get_latest_areas(changes), "_id")


def _publish_corrected_papers(
    spark: SparkSession, source: Source, output: Destination
) -> DataFrame:
    table = Output(spark, output, source).table(INPROCEEDINGS)
    changes = read_table(spark, source, "area_changes")
    return table.publish(apply_area_changes(read_labelled(spark, source), changes))


def run_update_area_by_key(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    write_back: bool = False,
) -> DataFrame:
    """Write the labelled conference papers with curator corrections applied.

    The returned rows include an `updated` flag. With `write_back`, the areas of flagged papers are
    also updated by key in the source database.
    """
    published = _publish_corrected_papers(spark, source, output).select(
        "_id", "booktitle", "area"
    )
    changed_ids = (
        read_table(spark, source, "area_changes").select("paper_id").distinct()
    )
    joined = published.join(
        changed_ids, col("_id").cast("string") == col("paper_id"), "left"
    )
    report = joined.select(
        *published.columns, col("paper_id").isNotNull().alias("updated")
    )
    if write_back:
        write_updates(
            report.filter("updated").select("_id", "area"), source, INPROCEEDINGS
        )
    return report


def run_corrected_papers_per_area(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Count papers per area after corrections, excluding null and unrecognized labels."""
    return papers_per_area(_publish_corrected_papers(spark, source, output))


@frees_scratch
def run_corrected_avg_collaborators(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Compute mean collaborators by decade and corrected area, including unrecognized labels."""
    articles = read_table(spark, source, ARTICLE)
    return avg_collaborators(
        union_collections(articles, _publish_corrected_papers(spark, source, output))
    )


def audit_area_changes(labelled: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each distinct change with its previous area, its outcome and whether it is final.

    `outcome` is `unmatched` if the paper does not exist, otherwise `unchanged` or `modified`.
    """
    change_log = changes.select("paper_id", "new_area", *CHANGE_ORDER).distinct()
    initial_areas = labelled.select(
        col("_id").alias("paper_id"), struct("area").alias("paper")
    )
    ordered = sequence_rows(change_log, ["paper_id"], CHANGE_ORDER, carry=["new_area"])
    history = ordered.select(
        *change_log.columns, "previous", col("next").isNull().alias("is_last")
    )

    is_matched = col("paper").isNotNull()
    previous_area = when(col("previous").isNull(), col("paper.area")).when(
        is_matched, col("previous.new_area")
    )
    outcome = (
        when(~is_matched, "unmatched")
        .when(previous_area.eqNullSafe(col("new_area")), "unchanged")
        .otherwise("modified")
    )
    return lookup_join(history, initial_areas, ["paper_id"], "left").select(
        "change_id",
        "paper_id",
        previous_area.alias("previous_area"),
        "new_area",
        outcome.alias("outcome"),
        (is_matched & col("is_last")).alias("is_final"),
        "changed_at",
    )


@frees_scratch
def run_area_change_audit(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write an audit log of all requested area changes and a separate table of unmatched ones."""
    job_output = Output(spark, output, source)
    changes = read_table(spark, source, "area_changes")
    audit = job_output.table("audit").publish(
        audit_area_changes(read_labelled(spark, source), changes)
    )
    job_output.table("unmatched_changes").publish(
        audit.filter(col("outcome") == "unmatched")
    )
    return audit.drop("changed_at")


def area_history(labelled: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each paper's area, with versions numbered from 1.

    `valid_from` is null for the first version and `valid_to` is null for the current one.
    """
    effective_changes = materialize(
        audit_area_changes(labelled, changes)
        .filter(col("outcome") == "modified")
        .select(col("paper_id").alias("_id"), "new_area", *CHANGE_ORDER)
    )
    later_versions = sequence_rows(
        effective_changes, ["_id"], CHANGE_ORDER, carry=["changed_at"]
    ).select(
        "_id",
        (col("row_no") + 1).cast("int").alias("version"),
        col("new_area").alias("area"),
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
    )
    first_change = effective_changes.groupBy("_id").agg(
        F.min("changed_at").alias("valid_to")
    )
    initial_versions = labelled.join(first_change, "_id", "left").select(
        "_id",
        lit(1).alias("version"),
        "area",
        lit(None).cast("timestamp").alias("valid_from"),
        "valid_to",
    )
    return initial_versions.unionByName(later_versions)


@frees_scratch
def run_area_history(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write each conference paper's area history with validity intervals."""
    table = Output(spark, output, source).table("area_history")
    changes = read_table(spark, source, "area_changes")
    return table.publish(area_history(read_labelled(spark, source), changes))
