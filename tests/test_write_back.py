"""Tests that keyed updates modify only the area column of existing papers."""

import pytest

from colophon.plans.write_back import run_write_back_areas
from colophon.sources.catalog import Catalog, read_table
from tests.compare import assert_same_rows, collect_rows
from tests.samples import at, write_tables


def test_stages_run_independently_and_idempotently_with_integer_keys(spark, tmp_path):
    # Synthetic papers and corrections.
    papers = [
        (1, "2001", ["Ann"], "VLDB", 7),
        (2, None, None, "X", 8),
        (3, "x", [], "STOC", None),
    ]
    schema = "_id int, year string, authors array<string>, booktitle string, key int"
    input_df = spark.createDataFrame(papers, schema)
    input_df.write.parquet(f"{tmp_path}/papers")
    area_updates = [
        ("1", "Graphics"),
        ("1", None),
        ("3", "Theory"),
        ("03", "X"),
        ("p9", "X"),
        (None, ""),
    ]
    changes = [(n, *update, 1, at(n), at(n)) for n, update in enumerate(area_updates)]
    folder = write_tables(tmp_path / "in", area_changes=changes)
    source = Catalog(folder, locations={"inproceedings": f"{tmp_path}/papers"})

    def run_stage(stage: str) -> list[tuple]:
        return collect_rows(
            run_write_back_areas(spark, source, tmp_path / "out", [stage])
        )

    assert run_stage("label") == [("label", 3, 3, 3, 3, 1)]
    assert run_stage("correct") == [("correct", 4, 2, 1, 3, 1)]
    assert run_stage("correct") == [("correct", 4, 2, 0, 3, 1)]
    updated_source = Catalog(
        locations={"inproceedings": f"{tmp_path}/out/inproceedings"}
    )
    stored_df = read_table(spark, updated_source, "inproceedings")
    assert stored_df.dtypes == [*input_df.dtypes, ("area", "string")]
    expected_areas = [None, "Unknown", "Theory"]
    assert_same_rows(
        stored_df, [(*paper, area) for paper, area in zip(papers, expected_areas)]
    )


def test_rejects_unknown_stage(spark, data):
    with pytest.raises(ValueError, match="stages"):
        run_write_back_areas(spark, data["empty"], stages=["relabel"])
