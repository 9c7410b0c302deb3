"""End-to-end release tests with hand-computed results. All papers, claims and corrections are synthetic."""

import json

import pytest

from colophon.plans.full_report import REPORTS
from colophon.plans.release import run_publish_curated_bibliography
from colophon.sources.catalog import Catalog
from colophon.sources.schemas import SCHEMAS, SchemaError
from tests.compare import assert_same_rows, collect_rows
from tests.samples import at, write_tables

CONFERENCE = "inproceedings"


def _make_export_line(line_number: int, *record) -> tuple:
    return (
        line_number,
        CONFERENCE,
        json.dumps(dict(zip(SCHEMAS[CONFERENCE].names, record))),
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    duplicate_fields = ("2001", ["A. Ek", None], "VLDB", "Trees", None)
    source = write_tables(
        tmp_path / "in",
        article=[("p1", "n/a", None, "J", "Old", None)],
        inproceedings=[
            ("p1", *duplicate_fields),
            ("p2", "2002", ["A. Ek"], "X"),
            ("p3", "2003", ["A. Ek"]),
        ],
        paper_export=[
            _make_export_line(1, "p2", "2002", ["Ann Ek"], "STOC"),
            _make_export_line(2, "p4", *duplicate_fields),
            _make_export_line(3, "p5", "2005", ["Bo"], "ICML"),
            (4, CONFERENCE, "{"),
        ],
        paper_feed=[
            (1, "delete", CONFERENCE, "p3", at(5), at(5), None),
            (
                2,
                "replace",
                CONFERENCE,
                "p5",
                at(5),
                at(5),
                ("2006", ["Ann Ek"], "ISCA", "", ""),
            ),
            (
                3,
                "insert",
                "article",
                "p6",
                at(5),
                at(5),
                ("2007", ["Ann Ek"], "J", "New", None),
            ),
        ],
        author_aliases=[(1, "A. Ek", "Ann Ek")],
        area_changes=[(n, f"p{n}", "Graphics", 1, at(0), at(0)) for n in (3, 4, 5)],
    )
    assert_same_rows(
        run_publish_curated_bibliography(spark, source, tmp_path / "out"),
        [
            ("article", "p1", "n/a", None, "J", "Old", None, 1, None, "stored"),
            ("article", "p6", "2007", "Ann Ek", "J", "New", None, 1, None, "feed"),
            (
                CONFERENCE,
                "p1",
                "2001",
                "Ann Ek",
                "VLDB",
                "Trees",
                None,
                2,
                "Database",
                "stored",
            ),
            (
                CONFERENCE,
                "p2",
                "2002",
                "Ann Ek",
                "STOC",
                None,
                None,
                1,
                "Theory",
                "export",
            ),
            (CONFERENCE, "p5", "2006", "Ann Ek", "ISCA", "", "", 1, "Graphics", "feed"),
        ],
    )

    def read_output(table: str):
        return spark.read.parquet(f"{tmp_path}/out/{table}")

    expected_counts = [
        ("export", 2, 0, 6),
        ("feed", 1, 1, 6),
        ("clean", 0, 1, 5),
        ("label", 0, 0, 5),
    ]
    assert_same_rows(read_output("stage_counts"), expected_counts)
    assert collect_rows(read_output("quarantine")) == [
        (4, CONFERENCE, "malformed", "{")
    ]
    assert read_output("article").columns == SCHEMAS["article"].names
    assert read_output(CONFERENCE).columns == [*SCHEMAS[CONFERENCE].names, "area"]
    area_counts = dict(collect_rows(read_output("q3a_papers_per_area")))
    assert area_counts == {
        "Database": 1,
        "Theory": 1,
        "Systems": 0,
        "ML-AI": 0,
        "Unknown": 0,
    }
    assert all((tmp_path / "out" / name).is_dir() for name in REPORTS)


def test_missing_column_in_last_input_fails_before_any_write(spark, data, tmp_path):
    invalid_locations = {"area_changes": f"{data['awkward']}/venue_areas.parquet"}
    with pytest.raises(SchemaError, match="area_changes"):
        run_publish_curated_bibliography(
            spark, Catalog(data["awkward"], locations=invalid_locations), tmp_path
        )
    assert not any(tmp_path.iterdir())
