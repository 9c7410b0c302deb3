"""Jobs that label conference papers with research areas and write the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    struct,
    to_json,
)

from colophon.functions.areas import AREA_RULE, UNKNOWN, AreaRule, area_of
from colophon.functions.lists import author_list
from colophon.operators.ranking import top_k_per_group
from colophon.operators.skew import lookup_join
from colophon.plans.papers import (
    UNIFIED_TABLE,
    assign_area,
    get_paper_columns,
    read_labelled,
)
from colophon.sources.catalog import Source, read_table, write_updates
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import ARTICLE, INPROCEEDINGS, SCHEMAS, require_columns
from colophon.sources.scratch import frees_scratch


def run_assign_area(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    rule: AreaRule = AREA_RULE,
    write_back: bool = False,
) -> DataFrame:
    """Write every conference paper with its research area.

    If `write_back` is set, also update `area` by key in the source database.
    """
    table = Output(spark, output, source).table(INPROCEEDINGS)
    published = table.publish(
        assign_area(read_table(spark, source, INPROCEEDINGS), rule)
    )
    if write_back:
        write_updates(published.select("_id", "area"), source, INPROCEEDINGS)
    return published.select("_id", "booktitle", "area")


def run_backfill_area(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    area: str = UNKNOWN,
    write_back: bool = False,
) -> DataFrame:
    """Reset the labels by writing the same area to every conference paper.

    If `write_back` is set, also update `area` by key in the source database.
    """
    table = Output(spark, output, source).table(INPROCEEDINGS)
    collection = read_table(spark, source, INPROCEEDINGS)
    require_columns(collection, SCHEMAS[INPROCEEDINGS].names, INPROCEEDINGS)
    published = table.publish(collection.withColumn("area", lit(area)))
    if write_back:
        write_updates(published.select("_id", "area"), source, INPROCEEDINGS)
    return published.select(
        "_id", "year", author_list(), "booktitle", "title", "page_range", "area"
    )


def run_backfill_field(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    kind: str = ARTICLE,
    field: str = "area",
    value: str = UNKNOWN,
    write_back: bool = False,
) -> DataFrame:
    """Add or overwrite one field with a constant on every record of the given collection.

    If `write_back` is set, also update the field by key in the source database.
    """
    table = Output(spark, output, source).table(kind)
    published = table.publish(
        read_table(spark, source, kind).withColumn(field, lit(value))
    )
    if write_back:
        write_updates(published.select("_id", field), source, kind)
    return published.select("_id", field)


def run_store_unified_papers(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write both collections as one typed, labelled table partitioned by kind and decade."""
    table = Output(spark, output, source).table(UNIFIED_TABLE)
    articles = read_table(spark, source, ARTICLE)
    labelled = read_labelled(spark, source)
    papers = articles.withColumns(get_paper_columns(articles, ARTICLE)).unionByName(
        labelled.withColumns(get_paper_columns(labelled, INPROCEEDINGS)),
        allowMissingColumns=True,
    )
    published = table.publish(papers, partition_by=["kind", "decade"])
    n_credits = coalesce(array_size(array_compact("authors")), lit(0))
    return published.select(
        "kind",
        "_id",
        "yr",
        "decade",
        "venue",
        "area",
        "title",
        n_credits.alias("n_credits"),
    )


def run_export_labelled_json(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Export the labelled conference papers as JSON Lines, partitioned by area."""
    table = Output(spark, output, source).table(INPROCEEDINGS, "json")
    labelled = read_labelled(spark, source)
    require_columns(labelled, SCHEMAS[INPROCEEDINGS].names, INPROCEEDINGS)
    # Spark's JSON writer would keep `area` only in the partition path. Document stores import
    # individual lines, so serialize each row with all fields, including nulls, and write as text.
    json_lines = labelled.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}), "area"
    )
    with table.new_version(labelled.schema) as version_path:
        json_lines.write.partitionBy("area").text(version_path)
    table.show()
    n_entries = array_size("authors").alias("n_entries")
    return table.read().select(
        "_id",
        "year",
        author_list(),
        n_entries,
        "booktitle",
        "title",
        "page_range",
        "area",
    )


def label_from_venue_list(
    inproceedings: DataFrame, venue_areas: DataFrame
) -> DataFrame:
    """Set each conference paper's `area` from its venue's latest entry in `venue_areas`.

    Ties on the listing date are broken by area in ascending order. Venues that are not listed, or
    whose listing was withdrawn with a null area, are labelled `Unknown`.
    """
    sort_order = [desc_nulls_last("listed_on"), asc_nulls_last("area")]
    latest_entries = top_k_per_group(venue_areas, ["venue"], sort_order, 1)
    area_lookup = latest_entries.select("venue", "area").toDF("booktitle", "_listed")
    labelled = lookup_join(inproceedings, area_lookup, ["booktitle"], "left")
    output_cols = dict.fromkeys([*inproceedings.columns, "area"])
    return labelled.withColumn("area", coalesce("_listed", lit(UNKNOWN))).select(
        *output_cols
    )


@frees_scratch
def run_relabel_by_venue_table(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write areas from the venue lookup table and return papers that differ from the default rule."""
    table = Output(spark, output, source).table(INPROCEEDINGS)
    relabelled = label_from_venue_list(
        read_table(spark, source, INPROCEEDINGS),
        read_table(spark, source, "venue_areas"),
    )
    comparison = table.publish(relabelled).select(
        "_id",
        "booktitle",
        area_of(col("booktitle")).alias("old_area"),
        col("area").alias("new_area"),
    )
    return comparison.filter(col("old_area") != col("new_area"))
