"""Simple aggregation jobs, including the intermediate results of the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from colophon.functions.areas import AREA_RULE, DATABASE, NAMED_AREAS, AreaRule, area_of
from colophon.functions.years import FIRST_YEAR, LAST_YEAR, parse_year
from colophon.operators.counting import (
    count_by,
    count_over_domain,
    count_where,
    histogram,
    join_zero_fill,
)
from colophon.operators.ranking import top_k
from colophon.plans.authors import count_author_credits_by_kind
from colophon.plans.collaboration import (
    compute_author_decade_degree,
    connected_members,
    decade_links,
    memberships,
)
from colophon.plans.papers import (
    pivot_area_counts,
    explode_credits,
    filter_in_reporting_period,
    filter_known_area,
    count_nonzero_areas,
    read_conference_papers,
    read_labelled,
    read_papers,
)
from colophon.sources.catalog import Source, read_table
from colophon.sources.schemas import ARTICLE, INPROCEEDINGS
from colophon.sources.scratch import frees_scratch

_DECADE_AREA_KEY = ["decade", "area"]


def _count_credits_per_author(
    papers: DataFrame, count_col: str = "n_papers"
) -> DataFrame:
    return count_by(explode_credits(papers), ["author"], count_col)


def run_article_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the journal papers."""
    return count_by(read_table(spark, source, ARTICLE), [], "n_papers")


def run_venue_labels(
    spark: SparkSession, source: Source, rule: AreaRule = AREA_RULE
) -> DataFrame:
    """List each booktitle with its paper count and the area assigned by the rule."""
    venue_counts = count_by(
        read_table(spark, source, INPROCEEDINGS), ["booktitle"], "n_papers"
    )
    return venue_counts.withColumn("area", area_of(col("booktitle"), rule))


def run_rule_venue_counts(
    spark: SparkSession, source: Source, rule: AreaRule = AREA_RULE
) -> DataFrame:
    """Count papers for each venue in the rule; entries that match no paper get a count of 0."""
    domain = {
        "booktitle": sorted({venue for venues in rule.values() for venue in venues})
    }
    return count_over_domain(
        read_table(spark, source, INPROCEEDINGS), domain, "n_papers"
    )


def run_year_readings(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """List each raw year value with its paper count and parsed year."""
    year_counts = count_by(read_papers(spark, source), ["year"], "n_papers")
    return year_counts.withColumn("yr", parse_year(col("year"), strict))


def run_year_histogram(
    spark: SparkSession, source: Source, width: int = 5
) -> DataFrame:
    """Count each collection's papers in bins of `width` years, including empty bins."""
    bins = range(FIRST_YEAR, LAST_YEAR + 1, width)
    kinds = {"kind": (ARTICLE, INPROCEEDINGS)}
    return histogram(
        filter_in_reporting_period(read_papers(spark, source)),
        kinds,
        "yr",
        bins,
        "n_papers",
    )


def run_yearly_kind_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count journal and conference papers per year, in separate columns."""
    kind = col("kind")
    measures = {"n_journal": kind == ARTICLE, "n_conf": kind == INPROCEEDINGS}
    return count_where(
        filter_in_reporting_period(read_papers(spark, source)), ["yr"], measures
    )


def run_area_decade_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count conference papers per decade and area, sorted by both."""
    papers = filter_in_reporting_period(read_conference_papers(spark, source))
    return count_by(papers, _DECADE_AREA_KEY, "n_papers").orderBy(*_DECADE_AREA_KEY)


def run_credits_per_author(spark: SparkSession, source: Source) -> DataFrame:
    """Count each author's credits across both collections."""
    return _count_credits_per_author(read_papers(spark, source))


def run_most_productive_authors(
    spark: SparkSession, source: Source, since: int = 2000, k: int = 5
) -> DataFrame:
    """Return the top `k` authors by credits of any kind from year `since` onward."""
    recent_papers = read_papers(spark, source).filter(col("yr") >= since)
    return top_k(_count_credits_per_author(recent_papers), "n_papers", k, "author")


def run_journal_heavy_names(spark: SparkSession, source: Source) -> DataFrame:
    """List the authors with strictly more journal than conference credits."""
    totals = count_author_credits_by_kind(read_papers(spark, source))
    return totals.filter("journal_heavy").drop("journal_heavy")


def run_journal_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of each author's credits that come from journals."""
    share = col("n_journal") / (col("n_journal") + col("n_conf"))
    totals = count_author_credits_by_kind(read_papers(spark, source))
    return totals.select("author", share.alias("journal_share"))


def run_journal_and_area_credits(
    spark: SparkSession, source: Source, area: str = DATABASE
) -> DataFrame:
    """Count journal credits and credits in one area, for authors who have either."""
    journal_credits = _count_credits_per_author(
        read_table(spark, source, ARTICLE), "n_journal"
    )
    area_papers = read_labelled(spark, source, [area])
    return join_zero_fill(
        journal_credits,
        _count_credits_per_author(area_papers, "n_in_area"),
        ["author"],
        "full",
    )


def run_cohort_journal_output(
    spark: SparkSession, source: Source, area: str = DATABASE
) -> DataFrame:
    """Count journal credits for each author who published in one area, defaulting to 0."""
    area_papers = read_labelled(spark, source, [area])
    cohort = explode_credits(area_papers).select("author").distinct()
    journal_credits = _count_credits_per_author(
        read_table(spark, source, ARTICLE), "n_journal"
    )
    return join_zero_fill(cohort, journal_credits, ["author"], "left")


def run_areas_per_author(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct named areas in which each author has published."""
    area_counts = pivot_area_counts(
        explode_credits(read_labelled(spark, source, NAMED_AREAS)), ["author"]
    )
    return area_counts.select("author", count_nonzero_areas().alias("n_areas"))


def run_multi_area_authors(
    spark: SparkSession, source: Source, at_least: int = 2
) -> DataFrame:
    """List the authors who published in `at_least` or more named areas."""
    return run_areas_per_author(spark, source).filter(col("n_areas") >= at_least)


def run_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct (author, decade, area) combinations that have a conference paper."""
    return memberships(read_conference_papers(spark, source))


def run_area_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count papers and members per decade and area."""
    papers = read_conference_papers(spark, source)
    member_counts = count_by(memberships(papers), _DECADE_AREA_KEY, "n_members")
    return count_by(filter_known_area(papers), _DECADE_AREA_KEY, "n_papers").join(
        member_counts, _DECADE_AREA_KEY
    )


def run_decade_links(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct collaborator pairs per decade, across journals and conferences."""
    return decade_links(read_papers(spark, source))


@frees_scratch
def run_connected_members(spark: SparkSession, source: Source) -> DataFrame:
    """List the members and collaborator counts used to compute each area's mean."""
    return connected_members(read_papers(spark, source))


@frees_scratch
def run_collaborators_per_area(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the members' collaborator counts per decade and area."""
    members = connected_members(read_papers(spark, source))
    return members.groupBy(*_DECADE_AREA_KEY).agg(
        F.sum("n_collab").alias("total_collaborators")
    )


@frees_scratch
def run_collaborators_per_decade(spark: SparkSession, source: Source) -> DataFrame:
    """Average collaborator counts per decade over authors with any, as a baseline for the areas."""
    degrees = compute_author_decade_degree(read_papers(spark, source))
    return degrees.groupBy("decade").agg(avg("n_collab").alias("avg_collaborators"))
