"""The eight standard reports. They read the `area` column, so papers must be labelled first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from colophon.functions.areas import ALL_AREAS, DATABASE, NAMED_AREAS
from colophon.functions.years import DECADES
from colophon.operators.counting import count_by, count_over_domain, count_where
from colophon.operators.ranking import top_k
from colophon.plans.authors import count_author_credits_by_kind
from colophon.plans.collaboration import connected_members
from colophon.plans.papers import (
    pivot_area_counts,
    explode_credits,
    count_nonzero_areas,
    read_labelled,
    read_papers,
    read_papers_with_year_check,
)
from colophon.sources.catalog import Source
from colophon.sources.schemas import KINDS, require_columns
from colophon.sources.scratch import frees_scratch


def collection_counts(papers: DataFrame) -> DataFrame:
    """Count the records in each collection, returning 0 for an empty collection."""
    return count_over_domain(papers, {"kind": KINDS}, "n_papers")


def run_collection_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the journal papers and the conference papers."""
    return collection_counts(read_papers(spark, source))


def papers_per_area(papers: DataFrame, areas: Sequence[str] = ALL_AREAS) -> DataFrame:
    """Count the papers in each of `areas`. Null and unlisted labels are excluded."""
    require_columns(papers, ["area"], "the collection to count")
    return count_over_domain(papers, {"area": areas}, "n_papers")


def run_papers_per_area(spark: SparkSession, source: Source) -> DataFrame:
    """Count the conference papers in each area, including Unknown and areas with no papers."""
    return papers_per_area(read_labelled(spark, source))


def top_area_authors(papers: DataFrame, area: str = DATABASE, k: int = 20) -> DataFrame:
    """Return the top `k` authors in `area`, by credit count descending, then name ascending."""
    require_columns(papers, ["area", "authors"], "the collection to rank")
    credits = explode_credits(papers.filter(col("area") == area))
    return top_k(count_by(credits, ["author"], "n_papers"), "n_papers", k, "author")


def run_top_area_authors(
    spark: SparkSession, source: Source, area: str = DATABASE, k: int = 20
) -> DataFrame:
    """Find the authors with the most conference papers in one area."""
    return top_area_authors(read_labelled(spark, source, [area]), area, k)


def authors_in_areas(
    papers: DataFrame, exactly: int = 2, areas: Sequence[str] = NAMED_AREAS
) -> DataFrame:
    """Return a single-row count of authors whose number of distinct `areas` equals `exactly`."""
    require_columns(papers, ["area", "authors"], "the collection to count")
    area_counts = pivot_area_counts(explode_credits(papers), ["author"], areas)
    return area_counts.filter(count_nonzero_areas(areas) == exactly).agg(
        count("*").alias("n_authors")
    )


def run_authors_in_areas(
    spark: SparkSession, source: Source, exactly: int = 2
) -> DataFrame:
    """Count the authors who published in exactly the given number of named areas (default 2)."""
    return authors_in_areas(read_labelled(spark, source, NAMED_AREAS), exactly)


def journal_heavy_authors(papers: DataFrame) -> DataFrame:
    """Return a single-row count of authors with strictly more journal than conference credits."""
    return count_author_credits_by_kind(papers).agg(
        count_if("journal_heavy").alias("n_authors")
    )


def run_journal_heavy_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Count the authors who wrote more journal papers than conference papers."""
    return journal_heavy_authors(read_papers(spark, source))


def top_cohort_authors(
    papers: DataFrame, area: str = DATABASE, since: int = 2000, k: int = 5
) -> DataFrame:
    """Return the top `k` cohort authors by credits of any kind in or after the year `since`.

    The cohort is every author who ever published in `area`. Those without a recent paper are still
    ranked, with a count of 0.
    """
    author_counts = count_where(
        explode_credits(papers),
        ["author"],
        {"n_papers": col("yr") >= since, "n_in_area": col("area") == area},
    )
    return top_k(
        author_counts.filter(col("n_in_area") > 0).drop("n_in_area"),
        "n_papers",
        k,
        "author",
    )


def run_top_cohort_authors(
    spark: SparkSession,
    source: Source,
    area: str = DATABASE,
    since: int = 2000,
    k: int = 5,
) -> DataFrame:
    """Find an area's top authors by number of recent papers at any venue."""
    return top_cohort_authors(
        read_papers_with_year_check(spark, source), area, since, k
    )


def papers_per_decade(papers: DataFrame) -> DataFrame:
    """Count papers per collection and decade, including decades with no papers."""
    return count_over_domain(papers, {"kind": KINDS, "decade": DECADES}, "n_papers")


def run_papers_per_decade(spark: SparkSession, source: Source) -> DataFrame:
    """Count the journal and conference papers in each decade."""
    return papers_per_decade(read_papers_with_year_check(spark, source))


def avg_collaborators(papers: DataFrame) -> DataFrame:
    """Return the mean number of collaborators per author, grouped and sorted by decade and area.

    Collaborators are counted over all of the decade's papers, regardless of kind or area.
    Authors with only single-author papers in the decade are excluded from the mean.
    """
    return (
        connected_members(papers)
        .groupBy("decade", "area")
        .agg(avg("n_collab").alias("avg_collaborators"))
        .orderBy("decade", "area")
    )


@frees_scratch
def run_avg_collaborators(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean number of distinct collaborators per author by decade and area."""
    return avg_collaborators(read_papers_with_year_check(spark, source))
