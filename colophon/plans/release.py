"""Build a cleaned, labelled release of the bibliography from all input sources."""

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from colophon.functions.lists import author_list
from colophon.plans.cleaning import clean_collections
from colophon.plans.corrections import apply_area_changes
from colophon.plans.export import (
    find_line_errors,
    parse_valid_records,
    read_export,
    get_rejected_lines,
)
from colophon.plans.feed import (
    get_latest_events,
    merge_feed,
    cast_id_and_year_to_string,
)
from colophon.plans.full_report import REPORTS
from colophon.plans.papers import (
    PAPER_KEY,
    assign_area,
    require_integer_years,
    union_collections,
)
from colophon.sources.catalog import Source, as_catalog, read_table
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import ARTICLE, INPROCEEDINGS, KINDS
from colophon.sources.scratch import frees_scratch, materialize

_STAGES = ("stored", "export", "feed", "clean", "label")


def _upsert_records(collection: DataFrame, updates: DataFrame) -> DataFrame:
    unchanged = collection.join(updates.select("_id"), "_id", "anti")
    return unchanged.unionByName(updates, allowMissingColumns=True)


def _keys(collections: Mapping[str, DataFrame], flag_col: str) -> DataFrame:
    key_dfs = (
        df.select(lit(kind), "_id", lit(True)) for kind, df in collections.items()
    )
    return reduce(DataFrame.union, key_dfs).toDF(*PAPER_KEY, flag_col)


def _build_key_lineage(
    stored: Mapping[str, DataFrame],
    loaded: Mapping[str, DataFrame],
    feed: DataFrame,
    duplicates: DataFrame,
) -> DataFrame:
    """Return every input key with its `origin`, `n_copies` and a presence flag for each stage."""
    latest_events = get_latest_events(feed.withColumn("doc", lit(0))).select(
        *PAPER_KEY, "deleted"
    )
    all_keys = _keys(stored, "stored")
    for df in (_keys(loaded, "loaded"), latest_events, duplicates):
        all_keys = all_keys.join(df, PAPER_KEY, "full")
    in_export_stage = col("stored") | col("loaded")
    in_feed_stage = coalesce(~col("deleted"), in_export_stage)
    is_retained = in_feed_stage & (coalesce("kept_id", "_id") == col("_id"))
    origin = (
        when(~col("deleted"), "feed").when(col("loaded"), "export").otherwise("stored")
    )
    return (
        all_keys.fillna({"stored": False, "loaded": False, "n_copies": 1})
        .select(
            *PAPER_KEY,
            "n_copies",
            origin,
            "stored",
            in_export_stage,
            in_feed_stage,
            is_retained,
            is_retained
        )
        .toDF(*PAPER_KEY, "n_copies", "origin", *_STAGES)
    )


def _count_by_stage(lineage: DataFrame) -> DataFrame:
    stage_counts = [
        struct(
            lit(stage).alias("stage"),
            count_if(col(stage) & ~col(prev_stage)).alias("n_added"),
            count_if(col(prev_stage) & ~col(stage)).alias("n_removed"),
            count_if(stage).alias("n_papers"),
        )
        for prev_stage, stage in pairwise(_STAGES)
    ]
    return lineage.agg(array(*stage_counts).alias("stages")).select(inline("stages"))


@frees_scratch
def run_publish_curated_bibliography(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Update, clean and label both collections, then publish them with their reports.

    Upserts the export's records, applies the change feed, deduplicates papers, resolves author
    aliases, and applies area labels and corrections to the remaining conference papers. Besides the
    collections and standard reports, a release includes `quarantine` (rejected export lines),
    `provenance` (per paper) and `stage_counts` (papers added and removed at each stage). All
    tables are committed atomically.
    """
    job_output = Output(spark, output, source)
    stored = {
        kind: cast_id_and_year_to_string(read_table(spark, source, kind))
        for kind in KINDS
    }
    export = read_export(spark, source)
    feed, aliases, area_changes = (
        read_table(spark, source, name)
        for name in ("paper_feed", "author_aliases", "area_changes")
    )

    line_errors = materialize(find_line_errors(export))
    loaded = {
        kind: materialize(parse_valid_records(export, line_errors, kind))
        for kind in KINDS
    }
    merged = {
        kind: materialize(
            merge_feed(_upsert_records(stored[kind], loaded[kind]), kind, feed)
        )
        for kind in KINDS
    }
    cleaned, duplicates = clean_collections(merged, aliases)
    cleaned[INPROCEEDINGS] = apply_area_changes(
        assign_area(cleaned[INPROCEEDINGS]), area_changes
    )
    curated = {kind: materialize(df) for kind, df in cleaned.items()}
    lineage = materialize(_build_key_lineage(stored, loaded, feed, duplicates))

    papers = union_collections(curated[ARTICLE], curated[INPROCEEDINGS])
    if as_catalog(source).strict_years:
        require_integer_years(papers)
    release = job_output.publish_together(
        {
            **curated,
            **{name: report.build(papers) for name, report in REPORTS.items()},
            "quarantine": get_rejected_lines(export, line_errors),
            "provenance": lineage.filter("label").drop(*_STAGES),
            "stage_counts": _count_by_stage(lineage),
        }
    )
    output_cols = [
        "year",
        author_list(),
        "venue",
        "title",
        "page_range",
        "n_copies",
        "area",
        "origin",
    ]
    published = union_collections(release[ARTICLE], release[INPROCEEDINGS])
    return published.join(release["provenance"], PAPER_KEY).select(
        *PAPER_KEY, *output_cols
    )
