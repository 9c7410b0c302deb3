"""Point-in-time history of the bibliography, with one snapshot available per day.

A day's snapshot includes the events and corrections logged by the end of that day (UTC). Among
those, the latest by event time wins, so late-arriving data never changes an earlier snapshot.
History tables have one row per paper version (SCD Type 2), so their size scales with the number
of changes rather than with papers times days.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from colophon.functions.areas import ALL_AREAS, area_of
from colophon.functions.times import utc_day
from colophon.operators.counting import count_by, count_where, sum_by
from colophon.plans.corrections import CHANGE_ORDER
from colophon.plans.feed import DELETE, EVENT_ORDER, cast_id_and_year_to_string
from colophon.sources.catalog import Source, read_table
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import ARTICLE, INPROCEEDINGS, KINDS, SCHEMAS, VENUE_FIELD

OTHER = "other"
CATEGORIES = (ARTICLE, *ALL_AREAS, OTHER)


def _logged_day_column() -> Column:
    return utc_day(col("logged_at")).alias("day")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _get_event_records(baseline: DataFrame, kind: str, feed: DataFrame) -> DataFrame:
    """Return a collection's events with `record` in the `baseline` schema, or null for deletes."""
    feed_cols = {name: col(f"doc.{name}") for name in SCHEMAS[kind].names}
    feed_cols |= {"_id": col("paper_id"), VENUE_FIELD[kind]: col("doc.venue")}
    record = struct(
        *(
            feed_cols.get(f.name, lit(None).cast(f.dataType)).alias(f.name)
            for f in baseline.schema
        )
    )
    return feed.filter(col("kind") == kind).select(
        col("paper_id").alias("_id"),
        _logged_day_column(),
        struct(*EVENT_ORDER).alias("event"),
        when(col("op") != DELETE, record).alias("record"),
    )


def _get_baseline_records(baseline: DataFrame) -> DataFrame:
    """Wrap each baseline row in `record`, with an all-null sort key that precedes all events."""
    sort_key = struct(*(lit(None).alias(name) for name in EVENT_ORDER))
    return baseline.select("_id", sort_key.alias("event"), struct("*").alias("record"))


def build_collection_history(
    collection: DataFrame, kind: str, feed: DataFrame, area_changes: DataFrame
) -> DataFrame:
    """Return one row per paper version, with `record`, `known_from` and `known_until`.

    `known_from` is null for baseline records. `known_until` is the day the version was superseded
    or deleted, or null if it is current. Conference papers get area labels and corrections.
    """
    baseline = cast_id_and_year_to_string(collection)
    corrections = area_changes.filter(
        col("paper_id").isNotNull() & lit(kind == INPROCEEDINGS)
    )
    change_log = _union_by_name(
        _get_event_records(baseline, kind, feed),
        corrections.select(
            col("paper_id").alias("_id"),
            _logged_day_column(),
            struct(*CHANGE_ORDER, "new_area").alias("correction"),
        ),
    )
    latest_aggs = {
        "event": F.max("event"),
        "record": max_by("record", "event"),
        "correction": F.max("correction"),
    }
    daily = change_log.groupBy("_id", "day").agg(
        *(agg.alias(name) for name, agg in latest_aggs.items())
    )

    # Both joins reuse one shuffle of the collection, and the hash join hint avoids sorting it.
    changed_ids = change_log.select("_id").distinct().hint("shuffle_hash")
    has_key = col("_id").isNotNull()
    changed, unchanged = (
        baseline.filter(has_key).join(changed_ids, "_id", how).select(baseline["*"])
        for how in ("semi", "anti")
    )

    # The window sees at most one row per paper and day, however many changes were logged.
    paper_window = Window.partitionBy("_id").orderBy("day")
    version_key = struct("event", "correction")
    versions = (
        _union_by_name(daily, _get_baseline_records(changed))
        .withColumns(
            {name: agg.over(paper_window) for name, agg in latest_aggs.items()}
        )
        .withColumn(
            "is_news", ~version_key.eqNullSafe(lag(version_key).over(paper_window))
        )
        .filter("is_news")
        .withColumn("known_until", lead("day").over(paper_window))
        .filter(col("record").isNotNull())
    )
    record = col("record")
    if kind == INPROCEEDINGS:
        corrected_area = when(col("correction").isNotNull(), col("correction.new_area"))
        record = record.withField(
            "area", corrected_area.otherwise(area_of(record.booktitle))
        )
    return _union_by_name(
        versions, _get_baseline_records(unchanged.union(baseline.filter(~has_key)))
    ).select(record.alias("record"), col("day").alias("known_from"), "known_until")


def get_snapshot_as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the collection as of the end of `day`, given `build_collection_history` output."""
    start = col("known_from")
    end = col("known_until")
    is_active = (start.isNull() | (start <= day)) & (end.isNull() | (end > day))
    return history.filter(is_active).select("record.*")


def count_daily_transitions(
    histories: Mapping[str, DataFrame], days: DataFrame
) -> DataFrame:
    """Count the papers in, entering and leaving each category on each `day`."""

    def get_intervals(kind: str) -> DataFrame:
        area = col("record.area")
        area_category = when(area.isin(*ALL_AREAS), area).otherwise(OTHER)
        category = (lit(ARTICLE) if kind == ARTICLE else area_category).alias(
            "category"
        )
        return histories[kind].select(
            "record._id", category, "known_from", "known_until"
        )

    group_keys = ["day", "category"]
    delta = col("step")
    intervals = _union_by_name(*map(get_intervals, histories))
    initial_counts = count_by(
        intervals.filter(col("known_from").isNull()), ["category"], "n_entered"
    )
    endpoints = stack(lit(2), "known_from", lit(1), "known_until", lit(-1)).alias(
        "day", "step"
    )
    deltas = intervals.select("_id", "category", endpoints).filter(
        col("day").isNotNull()
    )
    # The -1 and +1 of consecutive versions in the same category cancel out.
    net_deltas = sum_by(deltas, ["_id", *group_keys], ["step"])
    transitions = count_where(
        net_deltas, group_keys, {"n_entered": delta > 0, "n_left": delta < 0}
    )
    grid = days.withColumn("category", explode(lit(list(CATEGORIES))))

    counts = sum_by(
        _union_by_name(grid, initial_counts, transitions).fillna(0),
        group_keys,
        ["n_entered", "n_left"],
    )
    running_window = Window.partitionBy("category").orderBy("day")
    n_papers = (
        F.sum(col("n_entered") - col("n_left")).over(running_window).alias("n_papers")
    )
    return counts.select(*group_keys, n_papers, "n_entered", "n_left").filter(
        col("day").isNotNull()
    )


def run_daily_collection_history(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write the version history of every paper and count daily transitions between areas.

    Query `article_history` and `inproceedings_history` with `get_snapshot_as_of`. The counts cover
    the days with a row in either change log. Null and unrecognized areas count as `other`.
    """
    job_output = Output(spark, output, source)
    feed, area_changes = (
        read_table(spark, source, name) for name in ("paper_feed", "area_changes")
    )
    tables = {
        f"{kind}_history": build_collection_history(
            read_table(spark, source, kind), kind, feed, area_changes
        )
        for kind in KINDS
    }
    days = (
        feed.select(_logged_day_column())
        .union(area_changes.select(_logged_day_column()))
        .distinct()
    )
    published = job_output.publish_together({**tables, "days": days})
    counts = count_daily_transitions(
        {kind: published[f"{kind}_history"] for kind in KINDS}, published["days"]
    )
    return job_output.table("daily_counts").publish(counts)
