"""Restartable end-to-end pipeline that labels the papers and writes every report."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from colophon.plans import reports
from colophon.plans.papers import (
    UnreadableYearError,
    read_labelled,
    require_integer_years,
    union_collections,
)
from colophon.sources.catalog import Source, as_catalog, read_table
from colophon.sources.output import Destination, Output
from colophon.sources.parallel import run_concurrently
from colophon.sources.schemas import ARTICLE, INPROCEEDINGS
from colophon.sources.scratch import frees_scratch


class Report(NamedTuple):
    build: Callable[[DataFrame], DataFrame]
    item: Sequence[str]
    count: str | None = None
    mean: str | None = None


# Reports keyed by published name, which is also the output directory name.
REPORTS = {
    "q1_collection_counts": Report(reports.collection_counts, ["kind"], "n_papers"),
    "q3a_papers_per_area": Report(reports.papers_per_area, ["area"], "n_papers"),
    "q3b_top_area_authors": Report(reports.top_area_authors, ["author"], "n_papers"),
    "q3c_authors_in_two_areas": Report(reports.authors_in_areas, [], "n_authors"),
    "q3d_journal_heavy_authors": Report(reports.journal_heavy_authors, [], "n_authors"),
    "q3e_top_cohort_authors": Report(
        reports.top_cohort_authors, ["author"], "n_papers"
    ),
    "q4a_papers_per_decade": Report(
        reports.papers_per_decade, ["kind", "decade"], "n_papers"
    ),
    "q4b_avg_collaborators": Report(
        reports.avg_collaborators, ["decade", "area"], mean="avg_collaborators"
    ),
}


@frees_scratch
def run_bibliography_report(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    strict_years: bool = False,
) -> DataFrame:
    """Label the conference papers, write each standard report, and return their combined rows.

    The inputs are snapshotted first so that all reports read the same data. All tables in a run
    share one version number and `summary` is committed last. After an interruption, the next call
    resumes the incomplete version and writes only the missing tables.
    """
    job_output = Output(spark, output, source)
    articles = read_table(spark, source, ARTICLE).select("_id", "year", "authors")
    labelled = read_labelled(spark, source)
    if strict_years or as_catalog(source).strict_years:
        require_integer_years(union_collections(articles, labelled))
    version = job_output.table("summary").next_version()

    def publish(name: str, df: DataFrame) -> DataFrame:
        return job_output.table(name).publish(df, version=version)

    snapshot_tasks = [
        partial(publish, ARTICLE, articles),
        partial(publish, INPROCEEDINGS, labelled),
    ]
    papers = union_collections(*run_concurrently(spark, snapshot_tasks))

    def publish_report(name: str) -> DataFrame:
        return _build_summary_rows(name, publish(name, REPORTS[name].build(papers)))

    summaries = run_concurrently(
        spark, [partial(publish_report, name) for name in REPORTS]
    )
    return publish("summary", reduce(DataFrame.unionByName, summaries))


def run_year_checked_reports(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Run each standard report with strict year validation and return its status.

    A successful report is written and returns its `n_rows`. A report that fails validation
    identifies the invalid record and does not block the others.
    """
    job_output = Output(spark, output, source)
    strict_catalog = replace(as_catalog(source), strict_years=True)

    def run_report(name: str) -> DataFrame:
        job = getattr(reports, f"run_{REPORTS[name].build.__name__}")
        try:
            row_count_df = (
                job_output.table(name)
                .publish(job(spark, strict_catalog))
                .agg(F.count("*"))
            )
            status, invalid_record = "done", (None, None, None)
        except UnreadableYearError as error:
            row_count_df = spark.range(1).select(lit(None).cast("long"))
            status, invalid_record = "stopped", error.args
        error_cols = (lit(value).cast("string") for value in invalid_record)
        status_df = row_count_df.select(lit(name), lit(status), "*", *error_cols)
        return status_df.toDF(
            "report", "status", "n_rows", "bad_kind", "bad_id", "bad_year"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(run_report, n) for n in REPORTS]),
    )


def _build_summary_rows(name: str, report_df: DataFrame) -> DataFrame:
    report = REPORTS[name]
    return report_df.select(
        lit(name).alias("report"),
        (concat_ws("/", *report.item) if report.item else lit("all")).alias("item"),
        (col(report.count) if report.count else lit(None)).cast("long").alias("n"),
        (col(report.mean) if report.mean else lit(None)).cast("double").alias("mean"),
    )
