"""Tests for the physical plan properties that the jobs rely on at scale."""

import inspect
import re

import pytest

from colophon.jobs import discover_jobs
from colophon.plans.papers import read_papers
from colophon.plans.reports import avg_collaborators

JOBS = discover_jobs()
BATCH_QUERIES = [
    name
    for name, job in JOBS.items()
    if ".plans." in job.__module__ and "output" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, data, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, data["tiny"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    plan_of, as_if_large, name
):
    assert not re.search("EvalPython|Cartesian|NestedLoop|Broadcast", plan_of(name))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("collection_counts", ["", ""]),
        ("papers_per_area", ["booktitle"]),
        ("top_area_authors", ["authors booktitle"]),
        ("authors_in_areas", ["authors booktitle"]),
        ("journal_heavy_authors", ["authors", "authors"]),
        ("top_cohort_authors", ["year authors", "year authors booktitle"]),
        ("papers_per_decade", ["year", "year"]),
        (
            "avg_collaborators",
            ["year authors", "year authors", "year authors booktitle"],
        ),
    ],
)
def test_standard_reports_prune_unused_columns(plan_of, settings, name, columns):
    # Disable AQE: before execution, an adaptive plan prints a reused exchange once per consumer.
    settings({"spark.sql.adaptive.enabled": "false"})
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert sorted(" ".join(re.findall(r"(\w+):", scan)) for scan in scans) == columns


def test_avg_collaborators_is_lazily_evaluated(spark, data):
    papers = read_papers(spark, data["awkward"])
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    try:
        averages = avg_collaborators(papers)
        assert not tracker.getJobIdsForGroup("planning")
        assert averages.collect() and tracker.getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_area_filter_is_pushed_down(plan_of):
    assert re.search(r"PushedFilters: .*In\(booktitle", plan_of("top_area_authors"))


@pytest.mark.parametrize("name", ["top_area_authors", "top_cohort_authors"])
def test_top_k_uses_one_shuffle_and_no_global_sort(plan_of, name):
    plan = plan_of(name)
    assert (
        "TakeOrderedAndProject" in plan and len(re.findall(r"\) Exchange", plan)) == 1
    )


@pytest.mark.parametrize(
    "name", ["top_authors_per_area_decade", "closest_collaborators", "related_venues"]
)
def test_top_k_per_group_applies_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))
