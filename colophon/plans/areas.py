"""Research area comparisons: top authors, author overlap, migration and output concentration."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from colophon.functions.areas import NAMED_AREAS
from colophon.functions.years import DECADES, decade_start
from colophon.operators.counting import count_by
from colophon.operators.ranking import top_k_per_group
from colophon.plans.papers import (
    NONE,
    explode_authorships,
    pivot_area_counts,
    explode_credits,
    filter_in_reporting_period,
    filter_known_area,
    count_nonzero_areas,
    read_conference_papers,
    read_labelled,
)
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch


def top_authors_per_area_decade(papers: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` authors by credits per decade and area, breaking ties by name."""
    totals = count_by(
        explode_credits(filter_known_area(papers)),
        ["decade", "area", "author"],
        "n_papers",
    )
    top_authors = top_k_per_group(
        totals, ["decade", "area"], [desc("n_papers"), "author"], k
    )
    return top_authors.select("decade", "area", "rank", "author", "n_papers")


@frees_scratch
def run_top_authors_per_area_decade(
    spark: SparkSession, source: Source, k: int = 20
) -> DataFrame:
    """Rank the top authors in each area and decade."""
    return top_authors_per_area_decade(
        read_conference_papers(spark, source, NAMED_AREAS), k
    )


def find_two_area_authors(papers: DataFrame) -> DataFrame:
    """Return authors with credits in exactly two named areas, listing the areas alphabetically."""
    area_counts = [
        when(col(area) > 0, struct(lit(area).alias("area"), col(area).alias("n")))
        for area in NAMED_AREAS
    ]
    first = coalesce(*area_counts)
    last = coalesce(*reversed(area_counts))
    return (
        pivot_area_counts(explode_credits(papers), ["author"])
        .filter(count_nonzero_areas() == 2)
        .select("author", first["area"], last["area"], first["n"], last["n"])
        .toDF("author", "area_a", "area_b", "n_a", "n_b")
    )


@frees_scratch
def run_two_area_authors(spark: SparkSession, source: Source) -> DataFrame:
    """List the authors who published in exactly two areas, along with those areas."""
    return find_two_area_authors(read_labelled(spark, source, NAMED_AREAS))


def compute_area_overlap(papers: DataFrame) -> DataFrame:
    """Compute author counts, shared authors and the Jaccard index for each pair of named areas."""
    overlaps = [
        struct(
            lit(a).alias("area_a"),
            lit(b).alias("area_b"),
            count_if(col(a) > 0).alias("n_a"),
            count_if(col(b) > 0).alias("n_b"),
            count_if((col(a) > 0) & (col(b) > 0)).alias("n_both"),
        )
        for a, b in combinations(NAMED_AREAS, 2)
    ]
    union_size = col("n_a") + col("n_b") - col("n_both")
    return (
        pivot_area_counts(explode_credits(papers), ["author"])
        .agg(array(*overlaps).alias("overlaps"))
        .select(inline("overlaps"))
        .withColumn("jaccard", try_divide("n_both", union_size))
    )


@frees_scratch
def run_area_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the author overlap between each pair of research areas."""
    return compute_area_overlap(read_labelled(spark, source, NAMED_AREAS))


def get_main_areas(papers: DataFrame) -> DataFrame:
    """Return each author's `main_area` per decade: the one with most papers, the first on ties."""
    max_count = greatest(*NAMED_AREAS)
    main_area = coalesce(*(when(col(area) == max_count, area) for area in NAMED_AREAS))
    area_counts = pivot_area_counts(
        explode_authorships(filter_in_reporting_period(papers)), ["author", "decade"]
    )
    return area_counts.select("author", "decade", main_area.alias("main_area"))


def compute_area_migration(papers: DataFrame) -> DataFrame:
    """Count transitions between main areas in consecutive decades; inactive authors go to `none`."""
    author_window = Window.partitionBy("author").orderBy("decade")
    start_year = decade_start(col("decade"))
    stays_active = lead(start_year).over(author_window) == start_year + 10
    to_area = when(stays_active, lead("main_area").over(author_window)).otherwise(NONE)
    transitions = (
        get_main_areas(papers)
        .select("decade", col("main_area").alias("from_area"), to_area.alias("to_area"))
        .filter(col("decade") != DECADES[-1])
    )
    from_area_total = F.sum("n_authors").over(Window.partitionBy("decade", "from_area"))
    transition_counts = count_by(transitions, transitions.columns, "n_authors")
    return transition_counts.withColumn("share", col("n_authors") / from_area_total)


@frees_scratch
def run_area_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Track how authors stay in, change or leave their area from one decade to the next."""
    return compute_area_migration(read_conference_papers(spark, source, NAMED_AREAS))


def compute_output_concentration(papers: DataFrame) -> DataFrame:
    """Compute the Gini index of papers per author and the top-decile share, by decade and area.

    Authors with equal paper counts are interchangeable, so both metrics are computed from a
    histogram of those counts. For n authorships, it has fewer than sqrt(2n) rows.
    """
    group_cols = ["decade", "area"]
    paper_counts = count_by(
        explode_authorships(filter_in_reporting_period(papers)),
        [*group_cols, "author"],
        "output",
    )
    histogram = count_by(paper_counts, [*group_cols, "output"], "size")

    bin_size, n_papers, n_authors, n_above = map(
        col, ("size", "output", "n_authors", "ahead")
    )
    group_window = Window.partitionBy(*group_cols)
    ranked = histogram.withColumns(
        {
            "n_authors": F.sum(bin_size).over(group_window),
            "ahead": F.sum(bin_size).over(group_window.orderBy(n_papers.desc()))
            - bin_size,
        }
    )
    # In the sum of pairwise differences, a paper count is added once for each author with fewer
    # papers and subtracted once for each author with more.
    n_below = n_authors - n_above - bin_size
    pairwise_diff_sum = F.sum(
        (n_papers * bin_size).cast("double") * (n_below - n_above)
    )
    n_top_decile = greatest(lit(0), least(bin_size, ceil(n_authors / 10) - n_above))
    total = F.sum(n_papers * bin_size).cast("double")
    return ranked.groupBy(*group_cols, n_authors).agg(
        (pairwise_diff_sum / (n_authors * total)).alias("gini"),
        (F.sum(n_papers * n_top_decile) / total).alias("top_tenth_share"),
    )


@frees_scratch
def run_output_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how unevenly each area's papers are distributed among its authors, by decade."""
    return compute_output_concentration(read_conference_papers(spark, source))
