"""Tests for the standard reports, using seventeen synthetic papers with hand-computed results."""

import pytest
from pyspark.sql.functions import reverse

from colophon.functions.years import DECADES
from colophon.plans import reports
from colophon.plans.full_report import (
    REPORTS,
    run_bibliography_report,
    run_year_checked_reports,
)
from colophon.plans.papers import UnreadableYearError, read_papers
from colophon.sources.catalog import read_table
from colophon.sources.files import Files
from colophon.sources.schemas import SchemaError
from colophon.sources.versioned import VersionedTable
from tests.compare import assert_same_rows, collect_rows, run_definition
from tests.samples import write_tables

CONFERENCE_PAPERS = [
    ("i01", "1999", ["Ann", "Bob"], "VLDB"),
    ("i02", "2000", ["Ann", "Ann", "Cy"], "SIGMOD Conference"),
    ("i03", "2005", ["Ann"], "STOC"),
    ("i04", "2019", ["Bob", "Dee"], "ICML"),
    ("i05", "2020", ["Bob"], "PLDI"),
    ("i06", "2001", ["Cy", "Eve"], "vldb"),
    ("i07", None, ["Fay"], "PODS"),
    ("i08", "1950", [], None),
    ("i09", "1949", ["Gus", "Hal"], "ICDE"),
    ("i10", "1995", ["Ivy"], "ICDE"),
    ("i11", "1959", ["Jo", "Jo"], "ISCA"),
    ("i12", "2009", ["Cy", "Kim"], "VLDB"),
]
ARTICLES = [
    ("a01", "2001", ["Ann", "Cy"]),
    ("a02", "2002", ["Ann", "Lee", "Max"]),
    ("a03", None, ["Eve"]),
    ("a04", "1960", ["Eve", "Dee"]),
    ("a05", "2010", []),
]
EXPECTED_PER_DECADE = {
    "article": [0, 1, 0, 0, 0, 2, 1],
    "inproceedings": [2, 0, 0, 0, 2, 4, 1],
}
EXPECTED_PER_AREA = {"Database": 6, "Theory": 1, "Systems": 2, "ML-AI": 1, "Unknown": 2}

EXPECTED_RESULTS = {
    reports.collection_counts: [("article", 5), ("inproceedings", 12)],
    reports.papers_per_area: list(EXPECTED_PER_AREA.items()),
    reports.top_area_authors: [
        ("Ann", 3),
        ("Cy", 2),
        *((name, 1) for name in ("Bob", "Fay", "Gus", "Hal", "Ivy", "Kim")),
    ],
    reports.authors_in_areas: [(1,)],
    reports.journal_heavy_authors: [(3,)],
    reports.top_cohort_authors: [
        ("Ann", 5),
        ("Cy", 4),
        ("Bob", 2),
        ("Kim", 1),
        ("Fay", 0),
    ],
    reports.papers_per_decade: [
        (kind, *decade_count)
        for kind, counts in EXPECTED_PER_DECADE.items()
        for decade_count in zip(DECADES, counts)
    ],
    reports.avg_collaborators: [
        ("1990s", "Database", 1.0),
        ("2000s", "Database", 7 / 3),
        ("2000s", "Theory", 3.0),
        ("2010s", "ML-AI", 1.0),
    ],
}


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tables(
        tmp_path / "in", article=ARTICLES, inproceedings=CONFERENCE_PAPERS
    )


def _expected_summary(results=EXPECTED_RESULTS) -> list[tuple]:
    return [
        (
            name,
            "/".join(keys) or "all",
            *((None, value) if report.mean else (value, None)),
        )
        for name, report in REPORTS.items()
        for *keys, value in results[report.build]
    ]


@pytest.mark.parametrize("report", EXPECTED_RESULTS)
def test_report_returns_expected_rows(spark, folder, report):
    assert_same_rows(report(read_papers(spark, folder)), EXPECTED_RESULTS[report])


@pytest.mark.parametrize(
    "report",
    [reports.top_area_authors, reports.top_cohort_authors, reports.avg_collaborators],
)
def test_row_order_is_independent_of_partitioning_and_author_order(
    spark, folder, report
):
    papers = (
        read_papers(spark, folder)
        .repartition(5)
        .withColumn("authors", reverse("authors"))
    )
    assert collect_rows(report(papers)) == EXPECTED_RESULTS[report]


def test_thresholds_are_configurable(spark, folder):
    assert collect_rows(
        reports.run_top_area_authors(spark, folder, "Systems", k=1)
    ) == [("Jo", 2)]
    assert collect_rows(reports.run_authors_in_areas(spark, folder, exactly=3)) == [
        (1,)
    ]
    cohort = reports.run_top_cohort_authors(spark, folder, "ML-AI", since=2020)
    assert collect_rows(cohort) == [("Bob", 1), ("Dee", 0)]


def test_handles_unrecognized_and_null_area_labels(spark, folder):
    corrections = {"Theory": "Graphics", "ML-AI": None}
    papers = read_papers(spark, folder).replace(corrections, subset="area")
    assert_same_rows(
        reports.papers_per_area(papers),
        {**EXPECTED_PER_AREA, "Theory": 0, "ML-AI": 0}.items(),
    )
    assert collect_rows(reports.authors_in_areas(papers)) == [(1,)]
    assert collect_rows(reports.avg_collaborators(papers))[2:] == [
        ("2000s", "Graphics", 3.0)
    ]


def test_missing_area_column_raises_schema_error(spark, folder):
    with pytest.raises(SchemaError, match="area"):
        reports.papers_per_area(read_table(spark, folder, "inproceedings"))


def test_full_run_writes_every_report(spark, folder, tmp_path):
    assert_same_rows(
        run_bibliography_report(spark, folder, tmp_path / "out"), _expected_summary()
    )
    for name, report in REPORTS.items():
        actual = VersionedTable(spark, f"{tmp_path}/out/{name}").read()
        assert_same_rows(actual, EXPECTED_RESULTS[report.build])


def test_full_run_matches_reference_sql(spark, data):
    jobs = {
        report: getattr(reports, f"run_{report.__name__}")
        for report in EXPECTED_RESULTS
    }
    sql_results = {
        r: run_definition(job, data["awkward"]).fetchall() for r, job in jobs.items()
    }
    assert_same_rows(
        run_bibliography_report(spark, data["awkward"]), _expected_summary(sql_results)
    )


def test_full_run_returns_zero_counts_for_empty_input(spark, data):
    rows = collect_rows(run_bibliography_report(spark, data["empty"]))
    assert [row[2] for row in rows] == [0] * (2 + 5 + 1 + 1 + 14)


def test_restarted_run_uses_original_input_snapshot(
    spark, folder, tmp_path, monkeypatch
):
    output = tmp_path / "out"
    original_create = Files.create

    def fail_on_one_report(client, path, text=""):
        if "papers_per_decade" in path:
            raise OSError("stopped by the test")
        original_create(client, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Files, "create", fail_on_one_report)
        run_bibliography_report(spark, folder, output)
    write_tables(tmp_path / "in", article=ARTICLES[:1])

    assert_same_rows(
        run_bibliography_report(spark, folder, output), _expected_summary()
    )
    assert all(
        list(VersionedTable(spark, f"{output}/{name}").versions()) == [0]
        for name in REPORTS
    )
    next_run_counts = {
        row[1]: row[2]
        for row in collect_rows(run_bibliography_report(spark, folder, output))
    }
    assert (next_run_counts["article"], next_run_counts["inproceedings"]) == (1, 0)


def test_strict_years_fails_before_any_write(spark, tmp_path):
    folder = write_tables(tmp_path / "in", article=[*ARTICLES, ("a06", "n/a", ["Ann"])])
    with pytest.raises(UnreadableYearError, match="a06"):
        run_bibliography_report(spark, folder, tmp_path / "out", strict_years=True)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("year", ["-1", "1999.5"])
def test_invalid_year_stops_only_year_dependent_reports(spark, tmp_path, year):
    extra_rows = [("z", year), ("y", year)]
    tables = {
        "article": ARTICLES + extra_rows,
        "inproceedings": CONFERENCE_PAPERS + extra_rows,
    }
    folder = write_tables(tmp_path, **tables)
    year_dependent_reports = (
        reports.top_cohort_authors,
        reports.papers_per_decade,
        reports.avg_collaborators,
    )
    expected = [
        (
            (name, "stopped", None, "article", "y", year)
            if year == "1999.5" and report.build in year_dependent_reports
            else (name, "done", len(EXPECTED_RESULTS[report.build]), None, None, None)
        )
        for name, report in REPORTS.items()
    ]
    assert_same_rows(run_year_checked_reports(spark, folder), expected)
