"""Tests that each job with a reference SQL query returns the same rows as that query in DuckDB."""

import pytest

from colophon.jobs import discover_jobs, get_reference_sql
from tests.compare import assert_matches_definition

parametrize_sql_jobs = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in discover_jobs().items()
        if get_reference_sql(job)
    ],
)


@parametrize_sql_jobs
@pytest.mark.parametrize("data_set", ["small", "empty"])
def test_job_matches_reference_sql(spark, data, job, data_set):
    assert_matches_definition(job(spark, data[data_set]), job, data[data_set])


@parametrize_sql_jobs
def test_job_matches_reference_sql_on_skewed_edge_case_data(
    spark, data, as_if_large, job
):
    assert_matches_definition(job(spark, data["awkward"]), job, data["awkward"])
