"""Record-level extracts for inspecting or exporting the papers behind a report.

Extracts do not aggregate and scan only the columns they need. Venue and area filters are pushed
down to the scan. Years are stored as strings, so year ranges prune only the unified table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from colophon.functions.areas import AREA_RULE, DATABASE, NAMED_AREAS, UNKNOWN, AreaRule
from colophon.functions.lists import author_list
from colophon.functions.years import FIRST_YEAR, LAST_YEAR, decade_label
from colophon.operators.unnest import symmetrize_pairs
from colophon.plans.papers import (
    AUTHOR_PAIR_KEY,
    PAPER_KEY,
    assign_area,
    build_coauthor_pairs,
    explode_credits,
    filter_in_reporting_period,
    filter_known_area,
    filter_by_year_range,
    read_conference_papers,
    read_labelled,
    read_papers,
)
from colophon.sources.catalog import Source, as_catalog, read_table
from colophon.sources.schemas import ARTICLE, INPROCEEDINGS


def _flatten_authors(collection: DataFrame) -> DataFrame:
    """Select all columns, joining the authors into one string so that any tool can display them."""
    return collection.select(
        *(author_list() if c == "authors" else c for c in collection.columns)
    )


def _select_citation_columns(papers: DataFrame) -> DataFrame:
    return papers.select(*PAPER_KEY, "year", author_list(), "venue", "title", "area")


def run_articles(spark: SparkSession, source: Source) -> DataFrame:
    """List the journal collection as stored."""
    return _flatten_authors(read_table(spark, source, ARTICLE))


def run_conference_papers(spark: SparkSession, source: Source) -> DataFrame:
    """List the conference collection as stored."""
    return _flatten_authors(read_table(spark, source, INPROCEEDINGS))


def run_label_preview(
    spark: SparkSession, source: Source, rule: AreaRule = AREA_RULE
) -> DataFrame:
    """Preview the area labels a rule assigns to conference papers, without writing output."""
    return _flatten_authors(assign_area(read_table(spark, source, INPROCEEDINGS), rule))


def run_report_fields(spark: SparkSession, source: Source) -> DataFrame:
    """List conference papers with only the columns used by the standard reports."""
    return read_labelled(spark, source).select("_id", author_list(), "area", "year")


def run_all_papers(spark: SparkSession, source: Source) -> DataFrame:
    """List the papers of both collections, without deduplicating by key or content."""
    return _select_citation_columns(read_papers(spark, source))


def run_papers_of_area(
    spark: SparkSession, source: Source, area: str = DATABASE
) -> DataFrame:
    """List the conference papers of one area."""
    return _select_citation_columns(read_conference_papers(spark, source, [area]))


def run_classified_papers(spark: SparkSession, source: Source) -> DataFrame:
    """List the conference papers whose area is known."""
    areas = () if as_catalog(source).stored_areas else NAMED_AREAS
    return _select_citation_columns(
        read_conference_papers(spark, source, areas).filter(col("area") != UNKNOWN)
    )


def run_papers_at_venues(
    spark: SparkSession, source: Source, venues: Sequence[str] = AREA_RULE["Theory"]
) -> DataFrame:
    """List the papers of the given conferences."""
    return _select_citation_columns(
        read_conference_papers(spark, source).filter(col("venue").isin(*venues))
    )


def run_papers_with_year(spark: SparkSession, source: Source) -> DataFrame:
    """List the papers with a non-null year, whether or not it can be parsed."""
    return _select_citation_columns(
        read_papers(spark, source).filter(col("year").isNotNull())
    )


def run_papers_since(
    spark: SparkSession, source: Source, since: int = 2000
) -> DataFrame:
    """List the papers published in or after the given year."""
    return _select_citation_columns(
        read_papers(spark, source).filter(col("yr") >= since)
    )


def run_papers_between(
    spark: SparkSession, source: Source, first: int = 1950, last: int = 1959
) -> DataFrame:
    """List the papers published within an inclusive year range."""
    return _select_citation_columns(
        filter_by_year_range(read_papers(spark, source), first, last)
    )


def run_cowritten_papers(
    spark: SparkSession, source: Source, min_entries: int = 2
) -> DataFrame:
    """List the papers whose author list has at least `min_entries` entries."""
    return _select_citation_columns(
        read_papers(spark, source).filter(size("authors") >= min_entries)
    )


def run_paper_decades(
    spark: SparkSession, source: Source, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Label each paper with its decade, or null if its year is outside the given range."""
    decade = decade_label(col("yr"), first, last).alias("decade")
    return read_papers(spark, source).select(*PAPER_KEY, "yr", decade)


def run_conference_credits(spark: SparkSession, source: Source) -> DataFrame:
    """List every author entry of the conference papers, including duplicates."""
    return explode_credits(read_table(spark, source, INPROCEEDINGS)).select(
        "_id", "author"
    )


def run_area_credits(spark: SparkSession, source: Source) -> DataFrame:
    """List the author entries that determine area membership in each decade."""
    papers = filter_known_area(read_conference_papers(spark, source))
    return explode_credits(papers).select("_id", "author", "area", "decade")


def run_paper_coauthors(spark: SparkSession, source: Source) -> DataFrame:
    """List each edge of the directed co-author graph with its source papers."""
    pairs = build_coauthor_pairs(
        filter_in_reporting_period(read_papers(spark, source)), "decade", *PAPER_KEY
    )
    return symmetrize_pairs(pairs, *AUTHOR_PAIR_KEY).toDF(
        "author", "coauthor", "decade", *PAPER_KEY
    )
