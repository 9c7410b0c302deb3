"""Tests for job inputs, on-disk outputs, and rejection of invalid reads and writes."""

import inspect
import json
import re
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, create_map, lit, raise_error, struct, when
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from colophon.jobs import discover_jobs
from colophon.plans import (
    authors,
    collaboration,
    corrections,
    feed,
    labelling,
    quality,
    reports,
)
from colophon.sources.catalog import Catalog, read_table
from colophon.sources.files import Files
from colophon.sources.output import Output, OutputLocationError
from colophon.sources.schemas import KINDS, SchemaError
from colophon.sources.scratch import Checkpoint, get_shared_folder
from colophon.sources.versioned import VersionedTable
from tests.compare import assert_matches_definition, assert_same_rows, collect_rows
from tests.samples import at, read_rows, write_table, write_tables

JOBS_WITH_OUTPUT = {
    name: job
    for name, job in discover_jobs().items()
    if "output" in inspect.signature(job).parameters
}


def _get_table_path(spark, location: Path) -> Path:
    return Path(VersionedTable(spark, str(location)).folder().removeprefix("file:"))


def _index_by_id(rows: list[dict]) -> dict[str, dict]:
    return {row["_id"]: row for row in rows}


@pytest.mark.parametrize("name", JOBS_WITH_OUTPUT)
def test_rejects_output_path_overlapping_input(spark, data, name):
    table_path = f"{data['awkward']}/inproceedings.parquet"
    for output in (
        data["awkward"],
        f"file:{table_path}/",
        f"{table_path}/../inproceedings.parquet/sub",
    ):
        with pytest.raises(OutputLocationError):
            JOBS_WITH_OUTPUT[name](spark, data["awkward"], output)


@pytest.mark.parametrize(
    "job",
    [
        labelling.run_assign_area,
        labelling.run_backfill_area,
        labelling.run_relabel_by_venue_table,
        corrections.run_update_area_by_key,
    ],
)
def test_labelling_overwrites_area_and_preserves_other_columns(
    spark, data, tmp_path, job
):
    collection_df = read_table(spark, data["awkward"], "inproceedings")
    extra_columns = {"area": lit("Stale"), "links": create_map("_id", "title")}
    extra_columns["updated"] = lit("2020-01-01")
    extended_df = collection_df.withColumns(extra_columns)
    extended_df.write.parquet(f"{tmp_path}/in")
    source = Catalog(data["awkward"], locations={"inproceedings": f"{tmp_path}/in"})
    job(spark, source, tmp_path / "first")
    assert_matches_definition(
        job(spark, source, tmp_path / "first"), job, data["awkward"]
    )

    labelled_source = Catalog(
        data["awkward"], locations={"inproceedings": f"{tmp_path}/first/inproceedings"}
    )
    assert_matches_definition(
        job(spark, labelled_source, tmp_path / "second"), job, data["awkward"]
    )
    expected_df = extended_df.drop("area")
    assert (
        spark.read.parquet(f"{tmp_path}/second/inproceedings").dtypes
        == extended_df.dtypes
    )
    stored_table = pq.read_table(tmp_path / "second/inproceedings").drop("area")
    assert _index_by_id(stored_table.to_pylist()) == _index_by_id(
        expected_df.toArrow().to_pylist()
    )


def test_failed_write_leaves_previous_version_visible(spark, tmp_path):
    job_output = Output(spark, tmp_path / "out", tmp_path / "in")
    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("stop")).cast("long")
    )
    job_output.publish_together({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="stop"):
        job_output.table("a").publish(failing_df.toDF("id"))
    with pytest.raises(Exception, match="stop"):
        job_output.publish_together({"a": spark.range(5), "b": failing_df.toDF("id")})
    assert [job_output.table(name).read().count() for name in "ab"] == [1, 2]


@pytest.mark.parametrize(
    "job", [labelling.run_assign_area, quality.run_validate_collections]
)
@pytest.mark.parametrize(
    "columns", ["_id, year, authors", "_id, year, '' AS authors, booktitle"]
)
def test_rejects_invalid_schema_before_writing(spark, data, tmp_path, job, columns):
    collection_df = read_table(spark, data["tiny"], "inproceedings")
    collection_df.selectExpr(*columns.split(", ")).write.parquet(f"{tmp_path}/in")
    source = Catalog(data["tiny"], locations={"inproceedings": f"{tmp_path}/in"})
    with pytest.raises(SchemaError):
        job(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("format", ["json", "orc"])
def test_reads_non_parquet_formats(spark, data, tmp_path, format):
    for kind in KINDS:
        read_table(spark, data["awkward"], kind).write.save(
            f"{tmp_path}/{kind}.{format}", format
        )
    result_df = reports.run_avg_collaborators(spark, Catalog(str(tmp_path), format))
    assert_matches_definition(result_df, reports.run_avg_collaborators, data["awkward"])


def test_reports_ignore_extra_columns(spark, data, tmp_path):
    for kind, links in zip(KINDS, (array("_id"), struct("_id"))):
        extra_columns = {"links": links, "venue": lit(1), "author": lit("Editor")}
        collection_df = read_table(spark, data["awkward"], kind).withColumns(
            extra_columns
        )
        collection_df.drop("title", "journal").write.parquet(
            f"{tmp_path}/{kind}.parquet"
        )
    result_df = reports.run_avg_collaborators(spark, tmp_path)
    assert_matches_definition(result_df, reports.run_avg_collaborators, data["awkward"])


def test_unified_table_preserves_all_source_columns(spark, data, tmp_path):
    labelling.run_store_unified_papers(spark, data["awkward"], tmp_path)
    stored_df = VersionedTable(spark, f"{tmp_path}/papers").read()
    for kind in KINDS:
        collection_df = read_table(spark, data["awkward"], kind)
        kind_df = stored_df.filter(col("kind") == kind).select(collection_df.columns)
        assert_same_rows(kind_df, collect_rows(collection_df))


def test_json_input_preserves_numeric_years_and_extra_fields(spark, tmp_path):
    (tmp_path / "article.json").write_text('{"_id": "a", "year": 2000, "volume": 4}\n')
    row = read_table(spark, Catalog(str(tmp_path), "json"), "article").first()
    assert (row.year, row.authors, row.volume) == ("2000", None, 4)


def test_reads_from_and_writes_back_to_connector(spark, tmp_path):
    class Shelf(DataSource, DataSourceReader, DataSourceWriter):
        def schema(self):
            return (
                "_id string, year int, authors array<string>, "
                "booktitle string, title string, page_range string"
            )

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            yield "1", 2001, [self.options["collection"], "Ann"], "VLDB", None, None

        def write(self, rows):
            output_path = Path(self.options["database"], self.options["collection"])
            output_path.write_text(json.dumps([row.asDict() for row in rows]))
            return WriterCommitMessage()

    spark.dataSource.register(Shelf)
    collection_names = {"article": "Journal", "inproceedings": "Conference"}
    source = Catalog(
        "",
        "Shelf",
        {"database": str(tmp_path)},
        collection_names,
        location_option="collection",
    )
    assert collect_rows(reports.run_top_cohort_authors(spark, source)) == [
        ("Ann", 2),
        ("Conference", 1),
    ]
    labelling.run_assign_area(spark, source, write_back=True)
    assert json.loads((tmp_path / "Conference").read_text()) == [
        {"_id": "1", "area": "Database"}
    ]
    labelling.run_backfill_area(spark, source, write_back=True)
    assert json.loads((tmp_path / "Conference").read_text()) == [
        {"_id": "1", "area": "Unknown"}
    ]


@pytest.mark.parametrize(
    "job", [labelling.run_assign_area, corrections.run_update_area_by_key]
)
def test_rejects_write_back_to_file_sources(spark, data, job):
    with pytest.raises(ValueError, match="in place"):
        job(spark, data["awkward"], write_back=True)


def test_report_runs_on_stored_areas(spark, data, tmp_path):
    corrections.run_update_area_by_key(spark, data["awkward"], tmp_path)
    source = Catalog(
        locations={"inproceedings": f"{tmp_path}/inproceedings"}, stored_areas=True
    )
    result_df = reports.run_papers_per_area(spark, source)
    assert_matches_definition(
        result_df, corrections.run_corrected_papers_per_area, data["awkward"]
    )
    with pytest.raises(SchemaError, match="area"):
        reports.run_papers_per_area(spark, Catalog(data["awkward"], stored_areas=True))


def test_validation_splits_valid_and_quarantined_rows_unchanged(spark, data, tmp_path):
    defects = collect_rows(
        quality.run_validate_collections(spark, data["awkward"], tmp_path)
    )
    for kind in KINDS:
        valid, quarantined = (
            _index_by_id(
                pq.read_table(_get_table_path(spark, tmp_path / name)).to_pylist()
            )
            for name in (kind, f"quarantine/{kind}")
        )
        assert quarantined.keys() == {
            key for k, key, _, fatal in defects if fatal and k == kind
        }
        assert not valid.keys() & quarantined.keys()
        assert valid | quarantined == _index_by_id(read_rows(data["awkward"], kind))


def test_json_export_preserves_values_and_partitions_by_area(spark, data, tmp_path):
    labelling.run_export_labelled_json(spark, data["awkward"], tmp_path)
    documents = []
    for file in _get_table_path(spark, tmp_path / "inproceedings").glob(
        "area=*/part-*"
    ):
        for document in map(json.loads, file.read_bytes().splitlines()):
            assert file.parent.name == f"area={document.pop('area')}"
            documents.append(document)
    assert _index_by_id(documents) == _index_by_id(
        read_rows(data["awkward"], "inproceedings")
    )


def test_partition_layouts(spark, data, tmp_path):
    labelling.run_store_unified_papers(spark, data["awkward"], tmp_path)
    collaboration.run_coauthor_edges(spark, data["awkward"], tmp_path)
    assert (
        _get_table_path(spark, tmp_path / "papers") / "kind=article/decade=2010s"
    ).is_dir()
    assert (
        _get_table_path(spark, tmp_path / "coauthor_edges") / "decade=2000s"
    ).is_dir()


def test_author_index_is_sorted_across_files(spark, data, tmp_path, as_if_large):
    authors.run_sorted_author_index(spark, data["tiny"], tmp_path)
    files = sorted(_get_table_path(spark, tmp_path / "author_index").glob("part-*"))
    entry_numbers = [
        n for file in files for n in pq.read_table(file)["entry_no"].to_pylist()
    ]
    assert len(files) > 1 and entry_numbers == list(range(1, len(entry_numbers) + 1))


def test_unmatched_changes_are_written_to_separate_table(spark, data, tmp_path):
    audit_df = corrections.run_area_change_audit(spark, data["awkward"], tmp_path)
    unmatched_df = (
        VersionedTable(spark, f"{tmp_path}/unmatched_changes")
        .read()
        .select(audit_df.columns)
    )
    assert_same_rows(
        unmatched_df, collect_rows(audit_df.filter("outcome = 'unmatched'"))
    )


def test_feed_merge_is_idempotent(spark, data, tmp_path):
    feed.run_merge_paper_feed(spark, data["awkward"], tmp_path / "first")
    merged_source = Catalog(
        data["awkward"], locations={k: f"{tmp_path}/first/{k}" for k in KINDS}
    )
    rerun_df = feed.run_merge_paper_feed(spark, merged_source, tmp_path / "second")
    assert_matches_definition(rerun_df, feed.run_merge_paper_feed, data["awkward"])


def test_repeated_totals_refresh_matches_full_recompute(spark, data, tmp_path):
    for _ in range(2):
        feed.run_refresh_author_totals(spark, data["tiny"], tmp_path / "totals")
    feed.run_merge_paper_feed(spark, data["tiny"], tmp_path / "merged")
    merged_source = Catalog(
        locations={kind: f"{tmp_path}/merged/{kind}" for kind in KINDS}
    )
    recomputed_df = authors.run_author_kind_totals(spark, merged_source).drop(
        "journal_heavy"
    )
    stored_df = VersionedTable(spark, f"{tmp_path}/totals/author_totals").read()
    assert_same_rows(stored_df, collect_rows(recomputed_df))


def test_totals_match_full_recompute_after_each_daily_refresh_and_merge(
    spark, data, tmp_path
):
    events = read_rows(data["awkward"], "paper_feed")
    locations = {}
    for day, daily_events in enumerate([events[::2], events[::2], events[1::2]]):
        write_table(tmp_path / f"log{day}", "paper_feed", daily_events)
        locations["paper_feed"] = f"{tmp_path}/log{day}"
        source = Catalog(data["awkward"], locations=locations)
        feed.run_refresh_author_totals(spark, source, tmp_path / "totals")
        feed.run_merge_paper_feed(spark, source, tmp_path / f"day{day}")
        locations = {kind: f"{tmp_path}/day{day}/{kind}" for kind in KINDS}
        recomputed_df = authors.run_author_kind_totals(
            spark, Catalog(locations=locations)
        )
        stored_df = spark.read.parquet(f"{tmp_path}/totals/author_totals")
        assert_same_rows(stored_df, collect_rows(recomputed_df.drop("journal_heavy")))


def _inject_failure_at_step(patch, fail_at_step: int) -> None:
    """Make Files create and rename calls fail after `fail_at_step` calls in total."""
    step_counter = count()

    def with_failure(operation):
        def wrapper(*args):
            if next(step_counter) >= fail_at_step:
                raise OSError("stopped by the test")
            operation(*args)

        return wrapper

    for name in ("create", "rename"):
        patch.setattr(Files, name, with_failure(getattr(Files, name)))


@pytest.mark.parametrize(
    "job, table, format",
    [
        (labelling.run_assign_area, "inproceedings", "parquet"),
        (labelling.run_store_unified_papers, "papers", "parquet"),
        (labelling.run_export_labelled_json, "inproceedings", "json"),
    ],
)
def test_direct_read_has_no_duplicates_after_rerun_and_failure(
    spark, data, tmp_path, monkeypatch, job, table, format
):
    row_counts = {job(spark, data["awkward"], tmp_path).count() for _ in range(2)}
    _inject_failure_at_step(monkeypatch, 1)
    with pytest.raises(OSError, match="stopped"):
        job(spark, data["awkward"], tmp_path)
    assert row_counts == {spark.read.load(f"{tmp_path}/{table}", format).count()}


def test_multi_table_publish_is_atomic_at_every_failure_point(
    spark, tmp_path, monkeypatch
):
    table_names, row_counts = ["a", "nested/b"], []
    for step in range(9):
        job_output = Output(spark, tmp_path / str(step), tmp_path / "in")
        job_output.publish_together(
            dict.fromkeys(table_names, spark.range(1, numPartitions=1))
        )
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            _inject_failure_at_step(patch, step)
            job_output.publish_together(
                dict.fromkeys(table_names, spark.range(2, numPartitions=1))
            )
        visible_paths = filter(
            Path.exists, (Path(job_output.folder, name) for name in table_names)
        )
        assert len({pq.read_table(path).num_rows for path in visible_paths}) <= 1
        row_counts += {job_output.table(name).read().count() for name in table_names}
    assert row_counts == [1] * 5 + [2] * 4


def test_publish_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(OSError, match="theirs"):
        VersionedTable(spark, f"{tmp_path}/theirs").publish(spark.range(1))
    assert pq.read_table(tmp_path / "theirs").num_rows == 3


def test_non_string_ids_keep_their_type(spark, tmp_path):
    changes = [
        (n, key, "Art", 1, at(0), at(0)) for n, key in enumerate(["1", "no number"])
    ]
    folder = write_tables(tmp_path / "in", area_changes=changes)
    select_exprs = [
        "id AS _id",
        "'2001' AS year",
        "array('Ann') AS authors",
        "'VLDB' AS booktitle",
    ]
    spark.range(2).selectExpr(select_exprs).write.parquet(f"{tmp_path}/numbered")
    source = Catalog(folder, locations={"inproceedings": f"{tmp_path}/numbered"})
    expected = [(0, "VLDB", "Database", False), (1, "VLDB", "Art", True)]
    assert_same_rows(corrections.run_update_area_by_key(spark, source), expected)
    assert collect_rows(reports.run_top_cohort_authors(spark, source)) == [("Ann", 2)]


def test_checkpoint_is_stored_in_shared_folder_until_released(spark):
    checkpoint = Checkpoint(spark.range(3))
    file = Path(checkpoint.rows.inputFiles()[0].removeprefix("file://"))
    assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) and file.exists()
    checkpoint.release()
    assert not file.parent.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
