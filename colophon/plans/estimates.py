"""Sketch-based approximations of expensive counts. Each scans all papers and has a known error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from colophon.functions.lists import distinct_non_null
from colophon.operators.counting import sum_by
from colophon.plans.collaboration import compute_author_decade_degree, memberships
from colophon.plans.papers import (
    ALL,
    PAPER_KEY,
    explode_authorships_outer,
    explode_credits,
    filter_in_reporting_period,
    read_conference_papers,
    read_papers,
)
from colophon.sources.catalog import Source
from colophon.sources.output import Destination, Output
from colophon.sources.scratch import frees_scratch

# HyperLogLog with 2^14 registers has a standard error of 0.8% and is near exact on small sets.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Frequent-items sketches are pre-aggregated into this many groups, so no task merges them all.
_MERGE_GROUPS = 256


def author_sketches(papers: DataFrame) -> DataFrame:
    """Return the paper count and a mergeable HLL sketch of `authors` per area and decade."""
    # Hash names first because the sketch would skip the empty string.
    author_hash = when(col("author").isNotNull(), xxhash64("author"))
    return (
        explode_authorships_outer(filter_in_reporting_period(papers))
        .groupBy("area", "decade")
        .agg(
            count_if("stands_for_paper").alias("n_papers"),
            hll_sketch_agg(author_hash, _HLL_LG_CONFIG_K).alias("authors"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Cube one or more `author_sketches` results into paper counts and estimated author counts."""
    return (
        sketches.cube("area", "decade")
        .agg(
            F.sum("n_papers").alias("n_papers"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
        )
        .fillna(ALL, ["area", "decade"])
    )


@frees_scratch
def run_approx_distinct_authors(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Write an author sketch per area and decade, and estimate all totals from the sketches."""
    table = Output(spark, output, source).table("author_sketches")
    return roll_up_sketches(
        table.publish(author_sketches(read_conference_papers(spark, source)))
    )


def approx_avg_collaborators(papers: DataFrame) -> DataFrame:
    """Estimate mean collaborators by decade and area without generating author pairs.

    Each team is sketched once. The union of an author's team sketches estimates the size of their
    neighborhood in the co-author graph, including the author.
    """
    teams = filter_in_reporting_period(papers).select(
        *PAPER_KEY, "decade", distinct_non_null(col("authors")).alias("authors")
    )
    team_sketches = (
        explode_credits(teams.filter(size("authors") > 1))
        .groupBy(*PAPER_KEY, "decade")
        .agg(
            collect_list("author").alias("authors"),
            hll_sketch_agg(xxhash64("author"), _HLL_LG_CONFIG_K).alias("team"),
        )
    )
    neighborhood_sizes = (
        explode_credits(team_sketches)
        .groupBy("author", "decade")
        .agg(hll_sketch_estimate(hll_union_agg("team")).alias("circle"))
    )
    return (
        memberships(papers)
        .join(neighborhood_sizes, ["author", "decade"])
        .groupBy("decade", "area")
        .agg(
            count("*").alias("n_authors"),
            avg(col("circle") - 1).alias("avg_collaborators"),
        )
    )


@frees_scratch
def run_approx_avg_collaborators(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate mean collaborators by decade and area in time linear in the number of credits."""
    return approx_avg_collaborators(read_papers(spark, source))


def approx_degree_quantiles(
    papers: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of collaborators per author by decade, counting solo authors as 0."""
    zero_degrees = explode_credits(filter_in_reporting_period(papers)).select(
        "author", "decade", lit(0).alias("degree")
    )
    degrees = sum_by(
        zero_degrees.union(compute_author_decade_degree(papers)),
        ["author", "decade"],
        ["degree"],
    )
    quantiles = percentile_approx(
        "degree", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        degrees.groupBy("decade")
        .agg(count("*").alias("n_authors"), quantiles.alias("quantiles"))
        .select("*", explode(by_percentile).alias("percentile", "n_collab"))
        .select("decade", "percentile", "n_authors", "n_collab")
    )


@frees_scratch
def run_approx_degree_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of collaborators per author in each decade."""
    return approx_degree_quantiles(read_papers(spark, source))


def approx_frequent_authors(
    papers: DataFrame, min_share: float = 0.0005, max_error: float = 0.00005
) -> DataFrame:
    """Find authors with at least `min_share` of all credits, without shuffling by author.

    Counts are never underestimated, so there are no false negatives. They are overestimated by at
    most `max_error` of all credits.
    """
    # A frequent-items sketch with m counters has an error below 3.5 / m of the stream length.
    n_counters = int(3.5 / max_error)
    merge_group = spark_partition_id() % _MERGE_GROUPS
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("author"), lit(n_counters)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("summary"), lit(n_counters)
    )
    max_items = lit(min(n_counters, int(1 / (min_share - max_error)) + 1))
    return (
        explode_credits(papers)
        .groupBy(merge_group)
        .agg(partial_sketch.alias("summary"), count("*").alias("n_credits"))
        # Unlike a global aggregate, grouping by a constant key returns no rows for empty input.
        .groupBy(lit(ALL))
        .agg(merged_sketch.alias("summary"), F.sum("n_credits").alias("total_credits"))
        .select(
            inline(call_function("approx_top_k_estimate", col("summary"), max_items)),
            "total_credits",
        )
        .toDF("author", "approx_credits", "total_credits")
        .filter(col("approx_credits") / col("total_credits") >= min_share)
    )


@frees_scratch
def run_approx_frequent_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Find very frequent author names, which skew rankings and often belong to several people."""
    return approx_frequent_authors(read_papers(spark, source))
