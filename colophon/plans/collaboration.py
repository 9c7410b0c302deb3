"""Co-authorship graph and collaboration metrics.

Two distinct authors are collaborators if they appear on the same paper. Pairs are generated within
each author list and aggregated before any shuffle, so a prolific author is spread across tasks.
Jobs that only count or rank pairs skip pair generation for very large teams.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    lag,
    size,
    substring_index,
    try_divide,
    when,
)

from colophon.functions.years import in_reporting_period
from colophon.operators.counting import count_by, join_zero_fill, sum_by
from colophon.operators.partners import (
    find_top_partner_candidates,
    count_partners,
    build_pair_groups,
)
from colophon.operators.ranking import top_k_per_group
from colophon.operators.skew import lookup_join
from colophon.operators.unnest import symmetrize_pairs
from colophon.plans.areas import get_main_areas
from colophon.plans.papers import (
    AUTHOR_PAIR_KEY,
    PAPER_KEY,
    explode_authorships,
    build_coauthor_pairs,
    filter_coauthored,
    explode_credits,
    filter_in_reporting_period,
    filter_known_area,
    read_papers,
    get_author_teams,
)
from colophon.sources.catalog import Source
from colophon.sources.output import Destination, Output
from colophon.sources.scratch import frees_scratch, materialize


def decade_links(papers: DataFrame) -> DataFrame:
    """Return the distinct co-author pairs per decade, with `author_a < author_b`."""
    return build_coauthor_pairs(filter_in_reporting_period(papers), "decade").distinct()


def coauthor_edges(papers: DataFrame) -> DataFrame:
    """Return the directed co-author graph, one row per `author`, `coauthor` and `decade`."""
    return symmetrize_pairs(decade_links(papers), *AUTHOR_PAIR_KEY).toDF(
        "author", "coauthor", "decade"
    )


@frees_scratch
def run_coauthor_edges(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write the directed co-author graph, partitioned by decade."""
    table = Output(spark, output, source).table("coauthor_edges")
    return table.publish(
        coauthor_edges(read_papers(spark, source)), partition_by=["decade"]
    )


def compute_author_decade_degree(papers: DataFrame) -> DataFrame:
    """Count distinct collaborators per author and decade, omitting zero counts."""
    return count_partners(
        get_author_teams(filter_in_reporting_period(papers), "decade"),
        "authors",
        "author",
        "n_collab",
    )


@frees_scratch
def run_author_decade_degree(spark: SparkSession, source: Source) -> DataFrame:
    """Count each author's distinct collaborators in each decade."""
    return compute_author_decade_degree(read_papers(spark, source))


def memberships(papers: DataFrame) -> DataFrame:
    """Return the distinct `author`, `decade` and `area` combinations with a conference paper."""
    return (
        explode_credits(filter_known_area(papers))
        .select("author", "decade", "area")
        .distinct()
    )


def connected_members(papers: DataFrame) -> DataFrame:
    """Return area members per decade with their collaborator count, excluding those with none."""
    return memberships(papers).join(
        compute_author_decade_degree(papers), ["author", "decade"]
    )


def get_area_members(papers: DataFrame) -> DataFrame:
    """Return area members per decade with their collaborator count across all venues, or 0."""
    degrees = compute_author_decade_degree(papers)
    return join_zero_fill(memberships(papers), degrees, ["author", "decade"], "left")


@frees_scratch
def run_area_members(spark: SparkSession, source: Source) -> DataFrame:
    """List the active authors in each area and decade with their collaborator counts."""
    return get_area_members(read_papers(spark, source))


def compute_area_collaboration_totals(papers: DataFrame) -> DataFrame:
    """Count papers, members, members with collaborators and collaborators per decade and area."""
    group_cols = ["decade", "area"]
    member_stats = (
        get_area_members(papers)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_members"),
            count_if(col("n_collab") > 0).alias("n_connected"),
            F.sum("n_collab").alias("total_collaborators"),
        )
    )
    return (
        count_by(filter_known_area(papers), group_cols, "n_papers")
        .join(member_stats, group_cols)
        .withColumn("papers_per_member", col("n_papers") / col("n_members"))
    )


@frees_scratch
def run_area_collaboration_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Report paper, member and collaborator totals for each decade and area."""
    return compute_area_collaboration_totals(read_papers(spark, source))


def closest_collaborators(papers: DataFrame, k: int = 3) -> DataFrame:
    """Return each author's `k` most frequent co-authors, with their first and last joint year."""
    year = when(in_reporting_period(col("yr")), col("yr")).alias("yr")
    pair_stats = (
        find_top_partner_candidates(get_author_teams(papers, year), "authors", k)
        .groupBy(col("a").alias("author"), col("b").alias("coauthor"))
        .agg(
            F.sum("copies").alias("n_papers"),
            F.min("yr").alias("first_year"),
            F.max("yr").alias("last_year"),
        )
    )
    directed_pairs = symmetrize_pairs(pair_stats, "author", "coauthor")
    top_coauthors = top_k_per_group(
        directed_pairs, ["author"], [desc("n_papers"), "coauthor"], k
    )
    return top_coauthors.select(
        "author", "rank", "coauthor", "n_papers", "first_year", "last_year"
    )


@frees_scratch
def run_closest_collaborators(
    spark: SparkSession, source: Source, k: int = 3
) -> DataFrame:
    """List each author's most frequent co-authors and the years they worked together."""
    return closest_collaborators(read_papers(spark, source), k)


def count_new_and_repeat_collaborations(papers: DataFrame) -> DataFrame:
    """Count new and repeat co-author pairs per year, with the mean gap in years for repeats."""
    # A pair group has at most one row per reporting year, so window partitions stay small.
    yearly_pairs = build_pair_groups(
        get_author_teams(papers.filter(in_reporting_period(col("yr"))), "yr"), "authors"
    )
    pair_window = Window.partitionBy("a", "b", "pooled").orderBy("yr")
    n_pairs, gap = col("n_pairs"), col("gap")
    n_repeat = F.sum(when(gap.isNotNull(), n_pairs).otherwise(0))
    return (
        yearly_pairs.withColumn("gap", col("yr") - lag("yr").over(pair_window))
        .groupBy("yr")
        .agg(
            F.sum(n_pairs).alias("n_pairs"),
            (F.sum(n_pairs) - n_repeat).alias("n_new"),
            n_repeat.alias("n_repeat"),
            try_divide(F.sum(n_pairs * gap), n_repeat).alias("mean_gap"),
        )
    )


@frees_scratch
def run_new_and_repeat_collaborations(spark: SparkSession, source: Source) -> DataFrame:
    """Count first-time and repeat co-author pairs for each year."""
    return count_new_and_repeat_collaborations(read_papers(spark, source))


def count_cross_area_collaborations(papers: DataFrame) -> DataFrame:
    """Count distinct co-author pairs by decade and the main areas of the two authors."""
    # Dropping authors without a main area before pairing takes one join instead of two.
    authorships = explode_authorships(
        filter_coauthored(filter_in_reporting_period(papers))
    )
    with_main_area = lookup_join(
        authorships.select(*PAPER_KEY, "decade", "author"),
        get_main_areas(papers),
        ["author", "decade"],
    )
    # Prefix each name with its area so that each pair is ordered by area.
    prefixed_authors = collect_list(concat_ws(":", "main_area", "author")).alias("team")
    teams = (
        with_main_area.groupBy(*PAPER_KEY, "decade")
        .agg(prefixed_authors)
        .filter(size("team") > 1)
    )

    def extract_area(col_name: str) -> Column:
        return substring_index(col_name, ":", 1)

    pairs = build_pair_groups(
        materialize(teams.select("decade", "team")), "team", traits=[extract_area("id")]
    )
    area_pairs = pairs.withColumns(
        {"area_a": extract_area("a"), "area_b": extract_area("b")}
    )
    return sum_by(area_pairs, ["decade", "area_a", "area_b"], ["n_pairs"])


@frees_scratch
def run_cross_area_collaboration(spark: SparkSession, source: Source) -> DataFrame:
    """Count co-author pairs within and between research areas in each decade."""
    return count_cross_area_collaborations(read_papers(spark, source))
