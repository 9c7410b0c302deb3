"""Tests that streaming output is unaffected by batch boundaries, late data and restarts."""

import random
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from colophon.jobs import discover_jobs
from colophon.plans import corrections, reports
from colophon.sources.catalog import Catalog, read_table
from colophon.sources.files import Files
from colophon.sources.keyed import KeyedTable, PatchedTable
from colophon.sources.versioned import VersionedTable
from colophon.streaming.batches import INTERVAL_SETTING, MissingCheckpointError
from colophon.streaming.curation import run_stream_correction_sessions
from tests.compare import assert_matches_definition, assert_same_rows, collect_rows
from tests.samples import at, read_rows, write_table

LOG_TABLES = ("paper_feed", "area_changes")
STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


class ShuffledLogBatches:
    """Shuffle a dataset's log tables and write them to a stream input folder in three batches."""

    def __init__(self, folder: str, inbox: Path, **options: str):
        self._inbox = inbox
        self._rows = {log: read_rows(folder, log) for log in LOG_TABLES}
        for log in LOG_TABLES:
            random.Random(log).shuffle(self._rows[log])
            (inbox / log).mkdir(parents=True)
        locations = {log: str(inbox / log) for log in LOG_TABLES}
        self.catalog = Catalog(folder, options=options, locations=locations)

    def deliver(self, *batch_indexes: int) -> None:
        for log, rows in self._rows.items():
            for batch_index in batch_indexes:
                # Stage and rename so that a running stream never reads a partially written file.
                staging_path = self._inbox / f"part-{batch_index}.parquet"
                write_table(staging_path, log, rows[batch_index::3])
                staging_path.rename(self._inbox / log / staging_path.name)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_independent_of_batch_boundaries_and_arrival_order(
    spark, data, tmp_path, name
):
    batches = ShuffledLogBatches(
        data["tiny"], tmp_path / "inbox", maxFilesPerTrigger="1"
    )
    batches.deliver(0, 1, 2)
    result_df = STREAMING_JOBS[name](spark, batches.catalog, tmp_path / "out")
    assert_matches_definition(result_df, STREAMING_JOBS[name], data["tiny"])


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_from_failures_before_and_after_each_commit(
    spark, data, tmp_path, monkeypatch, name
):
    batches = ShuffledLogBatches(data["awkward"], tmp_path / "inbox")
    job = STREAMING_JOBS[name]
    output = tmp_path / "out"
    job(spark, batches.catalog, output)
    batches.deliver(0)
    job(spark, batches.catalog, output)

    original_create = Files.create
    commit_attempts = Counter()

    def fail_before_then_after_commit(fs_client, path, text=""):
        table, is_commit_marker, _ = path.partition("/_committed/")
        if not is_commit_marker or commit_attempts[table]:
            original_create(fs_client, path, text)
        if is_commit_marker:
            commit_attempts[table] += 1
            raise OSError("stopped by the test")

    batches.deliver(1)
    with monkeypatch.context() as patch:
        patch.setattr(Files, "create", fail_before_then_after_commit)
        for _ in range(10):
            try:
                job(spark, batches.catalog, output)
                break
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
    assert set(commit_attempts.values()) == {2}

    batches.deliver(2)
    assert_matches_definition(job(spark, batches.catalog, output), job, data["awkward"])
    assert_matches_definition(job(spark, batches.catalog, output), job, data["awkward"])


def test_late_change_merges_two_sessions(spark, tmp_path):
    log_path = tmp_path / "in" / "area_changes.parquet"

    def append_changes_and_run(*changes):
        rows = [
            (change_id, "p", None, 1, at(seconds), at(seconds))
            for change_id, seconds in changes
        ]
        write_table(log_path / f"{changes[0][0]}.parquet", "area_changes", rows)
        return run_stream_correction_sessions(spark, tmp_path / "in", tmp_path / "out")

    separate_sessions = [(1, at(0), at(0), 1, 1), (1, at(3600), at(3600), 1, 1)]
    assert_same_rows(append_changes_and_run((1, 0), (2, 3600)), separate_sessions)
    assert_same_rows(
        append_changes_and_run((3, 1800), (1, 0)), [(1, at(0), at(3600), 3, 3)]
    )


def test_stream_fails_when_checkpoint_is_missing(spark, data, tmp_path):
    job = STREAMING_JOBS["stream_label_papers"]
    job(spark, data["tiny"], tmp_path / "out")
    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=lambda *_: ["_checkpoints"]
    )
    with pytest.raises(MissingCheckpointError):
        job(spark, data["tiny"], tmp_path / "copy")


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, data, tmp_path, settings
):
    settings({INTERVAL_SETTING: "100 milliseconds"})
    job = STREAMING_JOBS["stream_papers_per_area"]
    batches = ShuffledLogBatches(data["tiny"], tmp_path / "inbox")
    report_table = VersionedTable(spark, f"{tmp_path}/out/papers_per_area")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, batches.catalog, tmp_path / "out")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch_index in range(3):
                batches.deliver(batch_index)
                while query.isActive and not report_table.versions([batch_index + 1]):
                    query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_definition(future.result(), job, data["tiny"])


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        VersionedTable(spark, f"{tmp_path}/table"), ["id"], snapshot_every=3
    )
    table.start_empty("id bigint, v int")
    expected = {}
    for version in range(1, 8):
        updates_df = spark.range(version, version + 3).withColumn("v", lit(version))
        table.write(updates_df, version, deleted=col("id") == 2 * version - 3)
        expected.update(dict.fromkeys(range(version, version + 3), version))
        if 3 <= version <= 5:
            del expected[2 * version - 3]
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.read(2, matching=spark.range(2)), [(1, 1)])


def test_single_key_lookup_and_upsert_touch_only_one_bucket(spark, tmp_path):
    table = KeyedTable(
        VersionedTable(spark, f"{tmp_path}/table"), ["id"], snapshot_every=2
    )
    table.start_with(spark.range(1000).withColumn("v", lit(0)))
    for version in range(1, 4):
        table.write(spark.range(1).withColumn("v", lit(version)), version)
    matched_df = table.read(matching=spark.range(1))
    (bucket,) = {Path(file).parent.name for file in matched_df.inputFiles()}
    assert {
        path.name for path in tmp_path.glob("*/table/commit=*[1-3]-*/*/_bucket=*")
    } == {bucket}
    assert collect_rows(matched_df) == [(0, 3)] and table.read().count() == 1000


def test_stale_patch_is_ignored_after_snapshot(spark, tmp_path):
    table = PatchedTable(
        VersionedTable(spark, f"{tmp_path}/table"), "id", ["at"], snapshot_every=1
    )
    table.start_with(spark.range(2).selectExpr("id", "CAST(NULL AS INT) AS at"))
    for version, event_time in enumerate([5, 3], start=1):
        table.write(spark.range(1, 3).withColumn("at", lit(event_time)), version)
    assert_same_rows(table.read(), [(0, None), (1, 5)])


def test_streamed_collection_preserves_columns_and_works_as_report_input(
    spark, data, tmp_path
):
    STREAMING_JOBS["stream_apply_area_changes"](spark, data["awkward"], tmp_path)
    source = Catalog(
        locations={"inproceedings": f"{tmp_path}/corrected_papers"}, stored_areas=True
    )
    report_df = reports.run_papers_per_area(spark, source)
    assert_matches_definition(
        report_df, corrections.run_corrected_papers_per_area, data["awkward"]
    )
    stored_df, original_df = (
        read_table(spark, s, "inproceedings") for s in (source, data["awkward"])
    )
    assert (
        stored_df.drop("area", "last_change_id", "last_changed_at").dtypes
        == original_df.dtypes
    )
    assert_same_rows(stored_df.select(original_df.columns), collect_rows(original_df))


def test_labelled_papers_preserve_all_columns(spark, data, tmp_path):
    STREAMING_JOBS["stream_label_papers"](spark, data["awkward"], tmp_path)
    stored_df = spark.read.parquet(f"{tmp_path}/labelled_papers/rows")
    feed_df = read_table(spark, data["awkward"], "paper_feed")
    expected_df = feed_df.filter("kind = 'inproceedings' AND op != 'delete'").select(
        "event_id", "doc.*"
    )
    columns = expected_df.withColumnRenamed("venue", "booktitle").columns
    assert_same_rows(stored_df.select(columns), collect_rows(expected_df.distinct()))
