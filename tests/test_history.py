"""Test that the history tables reproduce point-in-time snapshots of each collection."""

from datetime import date

from pyspark.sql.functions import col

from colophon.functions.times import utc_day
from colophon.plans.corrections import apply_area_changes
from colophon.plans.feed import merge_feed
from colophon.plans.history import get_snapshot_as_of, run_daily_collection_history
from colophon.plans.papers import assign_area
from colophon.sources.catalog import read_table
from colophon.sources.schemas import INPROCEEDINGS, KINDS
from tests.compare import assert_same_rows, collect_rows


def test_snapshot_matches_change_logs_merged_up_to_date(spark, data, tmp_path):
    source = data["awkward"]
    run_daily_collection_history(spark, source, tmp_path)
    for as_of_date in (date(2025, 1, 6), date(2025, 1, 8)):
        feed, changes = (
            read_table(spark, source, log_table).filter(
                utc_day(col("logged_at")) <= as_of_date
            )
            for log_table in ("paper_feed", "area_changes")
        )
        for kind in KINDS:
            expected = merge_feed(read_table(spark, source, kind), kind, feed)
            if kind == INPROCEEDINGS:
                expected = apply_area_changes(assign_area(expected), changes)
            snapshot = get_snapshot_as_of(
                spark.read.parquet(f"{tmp_path}/{kind}_history"), as_of_date
            )
            assert snapshot.dtypes == expected.dtypes
            assert_same_rows(snapshot, collect_rows(expected))
