"""Tables and statistics with one row per author, or per author and paper."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from colophon.functions.areas import NAMED_AREAS
from colophon.functions.lists import distinct_non_null
from colophon.functions.years import LAST_YEAR, in_reporting_period
from colophon.operators.counting import count_by, count_where
from colophon.operators.ordering import sequence_rows
from colophon.plans.papers import (
    PAPER_KEY,
    explode_authorships,
    explode_credits,
    read_conference_papers,
    read_papers,
)
from colophon.sources.catalog import Source
from colophon.sources.output import Destination, Output
from colophon.sources.schemas import ARTICLE, INPROCEEDINGS
from colophon.sources.scratch import frees_scratch


def explode_author_credits(papers: DataFrame) -> DataFrame:
    """Return one row per credit with its 1-based position in the author list.

    Null authors are dropped without shifting the positions of the others.
    """
    return (
        papers.select(
            *PAPER_KEY, "area", "decade", posexplode("authors").alias("pos", "author")
        )
        .filter(col("author").isNotNull())
        .select(
            *PAPER_KEY, (col("pos") + 1).alias("author_pos"), "author", "area", "decade"
        )
    )


@frees_scratch
def run_author_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Explode journal and conference papers into one row per author entry, with area and decade."""
    return explode_author_credits(read_papers(spark, source))


def count_author_credits_by_kind(papers: DataFrame) -> DataFrame:
    """Count each author's journal and conference credits, flagging those with more in journals."""
    kind = col("kind")
    conditions = {"n_journal": kind == ARTICLE, "n_conf": kind == INPROCEEDINGS}
    totals = count_where(explode_credits(papers), ["author"], conditions)
    return totals.withColumn("journal_heavy", col("n_journal") > col("n_conf"))


@frees_scratch
def run_author_kind_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Report each author's journal and conference totals."""
    return count_author_credits_by_kind(read_papers(spark, source))


def compute_cohort_recent_output(papers: DataFrame, since: int = 2000) -> DataFrame:
    """List each area's all-time authors with their credits in any area from `since` onwards."""
    conditions = {area: col("area") == area for area in NAMED_AREAS}
    conditions["n_papers"] = col("yr") >= since
    author_areas = array(*(when(col(area) > 0, area) for area in NAMED_AREAS))
    return (
        count_where(explode_credits(papers), ["author"], conditions)
        .select(explode(author_areas).alias("area"), "author", "n_papers")
        .filter(col("area").isNotNull())
    )


@frees_scratch
def run_cohort_recent_output(
    spark: SparkSession, source: Source, since: int = 2000
) -> DataFrame:
    """List each area's authors with their recent paper counts, including counts of zero."""
    return compute_cohort_recent_output(read_papers(spark, source), since)


def compute_fractional_author_credit(papers: DataFrame) -> DataFrame:
    """Compute paper count and credit per area and author, giving each of k co-authors 1/k."""
    author_lists = papers.select(
        "area", distinct_non_null(col("authors")).alias("authors")
    )
    return (
        explode_credits(author_lists.withColumn("team_size", size("authors")))
        .groupBy("area", "author")
        .agg(count("*").alias("n_papers"), F.sum(1 / col("team_size")).alias("credit"))
    )


@frees_scratch
def run_fractional_author_credit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure output per area with each conference paper shared equally among its authors."""
    return compute_fractional_author_credit(read_conference_papers(spark, source))


def author_index(papers: DataFrame) -> DataFrame:
    """Number authorships globally and per author, ordered by author, year (nulls last) and paper.

    The result is range-partitioned and sorted by `entry_no`.
    """
    authorships = explode_authorships(papers).select(
        "author", col("yr").isNull().alias("undated"), "yr", *PAPER_KEY
    )
    return (
        sequence_rows(authorships, ["author"], ["undated", "yr", *PAPER_KEY])
        .withColumnsRenamed({"overall_no": "entry_no", "row_no": "paper_no"})
        .select("entry_no", "author", "paper_no", "yr", *PAPER_KEY)
        .sortWithinPartitions("entry_no")
    )


@frees_scratch
def run_sorted_author_index(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write the author index so that reading its files in name order yields sorted rows."""
    table = Output(spark, output, source).table("author_index")
    return table.publish(author_index(read_papers(spark, source)))


def _count_papers_per_year(papers: DataFrame) -> DataFrame:
    """Count papers per author and year in the reporting period, keeping per-author windows small."""
    authorships = explode_authorships(papers.filter(in_reporting_period(col("yr"))))
    return count_by(authorships, ["author", "yr"], "n_papers")


def summarize_author_careers(papers: DataFrame) -> DataFrame:
    """Compute each author's paper count, year range, active years, longest streak and peak year."""
    yr = col("yr")
    author_window = Window.partitionBy("author").orderBy("yr")
    is_streak_start = ~lag(yr).over(author_window).eqNullSafe(yr - 1)
    streak_length = yr - F.max(when(col("resumes"), yr)).over(author_window) + 1
    return (
        _count_papers_per_year(papers)
        .withColumn("resumes", is_streak_start)
        .withColumn("streak", streak_length)
        .groupBy("author")
        .agg(
            F.sum("n_papers").alias("n_papers"),
            F.min(yr).alias("first_year"),
            F.max(yr).alias("last_year"),
            count("*").cast("int").alias("active_years"),
            F.max("streak").alias("longest_streak"),
            max_by(yr, struct("n_papers", -yr)).alias("peak_year"),
        )
    )


@frees_scratch
def run_author_careers(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise every author's career within the reporting period."""
    return summarize_author_careers(read_papers(spark, source))


def compute_newcomer_retention(papers: DataFrame, horizon: int = 10) -> DataFrame:
    """Compute retention for each yearly cohort of first-time authors, 1 to `horizon` years later.

    An author counts as retained only if they publish in that exact year.
    """
    first_year = F.min("yr").over(Window.partitionBy("author"))
    years_since_first = col("yr") - col("cohort_year")
    active_counts = array(
        *(count_if(years_since_first == offset) for offset in range(horizon + 1))
    )
    years_later = col("years_later")
    return (
        _count_papers_per_year(papers)
        .withColumn("cohort_year", first_year)
        .groupBy("cohort_year")
        .agg(active_counts.alias("active"))
        .select("*", posexplode("active").alias("years_later", "n_active"))
        .filter((years_later > 0) & (col("cohort_year") + years_later <= LAST_YEAR))
        .select(
            "cohort_year",
            years_later,
            col("active")[0].alias("cohort_size"),
            "n_active",
        )
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


@frees_scratch
def run_newcomer_retention(
    spark: SparkSession, source: Source, horizon: int = 10
) -> DataFrame:
    """Measure how many of each year's first-time authors keep publishing."""
    return compute_newcomer_retention(read_papers(spark, source), horizon)
