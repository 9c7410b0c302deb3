"""Recommend conferences to authors based on publication history."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
)

from colophon.learning.evaluation import LAST_TRAINING_YEAR, report_metrics
from colophon.operators.counting import count_by
from colophon.operators.ordering import sequence_rows
from colophon.operators.ranking import top_k_per_group
from colophon.operators.sizing import partition_count_by_rows
from colophon.operators.skew import lookup_join
from colophon.plans.papers import (
    explode_authorships,
    read_conference_papers,
    filter_known_venue,
)
from colophon.plans.venues import compute_venue_overlaps
from colophon.sources.catalog import Source
from colophon.sources.output import Destination, Output
from colophon.sources.scratch import frees_scratch, materialize

# Added to a venue's author count to down-weight chance overlaps of very small venues.
_SHRINKAGE = 10
_CANDIDATES_PER_TASK = 1_000_000


def _count_author_venue_papers(papers: DataFrame) -> DataFrame:
    return count_by(
        explode_authorships(filter_known_venue(papers)), ["author", "venue"], "n_papers"
    )


def compute_venue_affinities(history: DataFrame) -> DataFrame:
    """Compute the share of each `venue`'s authors who publish in `related`, ranked by `place`."""
    affinity = col("n_shared") / (col("n_venue") + _SHRINKAGE)
    rank = row_number().over(
        Window.partitionBy("venue").orderBy(desc("n_shared"), "related")
    )
    return compute_venue_overlaps(history).select(
        "venue", rank.cast("long").alias("place"), "related", affinity.alias("affinity")
    )


def _rank_venues_by_popularity(history: DataFrame) -> DataFrame:
    """Rank all venues by paper count (`place`), with a `score` below any affinity-based score."""
    sizes = (
        filter_known_venue(history)
        .groupBy("venue")
        .agg((-count("*")).alias("smallness"))
    )
    rank = col("overall_no")
    ranked = sequence_rows(sizes, ["smallness"], ["venue"])
    return ranked.select(rank, "venue", -rank).toDF("place", "related", "score")


def recommend_venues(history: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` venues that each author in `history` has not published in.

    A venue's score is the maximum, over the author's own venues, of the affinity times the author's
    paper count there. Venues with no affinity backfill the list in order of popularity.

    The top `k` is exact even though few candidates are scored: for an author with n venues, the
    first n + `k` entries of any ranked list include `k` new venues, which outrank the rest of it.
    The partition count scales with the number of candidates to keep per-task memory bounded.
    """
    by_author = Window.partitionBy("author")
    depth = count("*").over(by_author) + k
    is_first = col("venue") == F.min("venue").over(by_author)
    author_venues = _count_author_venue_papers(history).withColumns(
        {"depth": depth, "stands_for_author": is_first}
    )
    author_venues = materialize(author_venues)
    ranks = explode(sequence(lit(1), "depth"))

    ranking = sort_array(collect_list(struct("place", "related", "affinity")))
    model = materialize(
        compute_venue_affinities(history).groupBy("venue").agg(ranking.alias("ranking"))
    )
    related_venues = (
        lookup_join(author_venues, model, ["venue"])
        .select(
            "author",
            "n_papers",
            inline(F.slice("ranking", 1, col("depth").cast("int"))),
        )
        .select("author", "related", col("n_papers") * col("affinity"))
    )
    author_ranks = author_venues.filter("stands_for_author").withColumn("place", ranks)
    popular_venues = lookup_join(
        author_ranks, materialize(_rank_venues_by_popularity(history)), ["place"]
    )
    scored = related_venues.union(popular_venues.select("author", "related", "score"))
    n_candidates = author_venues.agg(F.sum("depth")).first()[0] or 0
    # Exclude an author's own venues by giving them an infinite score and filtering on the max.
    candidates = (
        scored.union(author_venues.select("author", "venue", lit(math.inf)))
        .toDF("author", "venue", "score")
        .repartition(
            partition_count_by_rows(author_venues, n_candidates, _CANDIDATES_PER_TASK),
            "author",
        )
        .groupBy("author", "venue")
        .agg(F.max("score").alias("score"))
        .filter(col("score") < math.inf)
    )
    top_venues = top_k_per_group(candidates, ["author"], [desc("score"), "venue"], k)
    return top_venues.select("author", "rank", col("venue").alias("booktitle"))


def hit_rate(
    recommendations: DataFrame, history: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return one row with the hit rate among known authors who have a new venue in `holdout`.

    An author counts as a hit if at least one of their new venues was recommended to them.
    """
    past_venues = _count_author_venue_papers(history)
    new_venues = _count_author_venue_papers(holdout).join(
        past_venues, ["author", "venue"], "anti"
    )
    recommended = recommendations.withColumnRenamed("booktitle", "venue")
    per_author = (
        new_venues.join(recommended, ["author", "venue"], "left")
        .groupBy("author")
        .agg((count("rank") > 0).alias("hit"))
        .join(past_venues.select("author").distinct(), "author")
    )
    return per_author.agg(
        count("*").alias("n_authors"),
        count_if("hit").alias("n_hits"),
        avg(col("hit").cast("int")).alias("hit_rate"),
    )


@frees_scratch
def run_recommend_venues(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    last_training_year: int = LAST_TRAINING_YEAR,
    k: int = 5,
) -> DataFrame:
    """Recommend to each author conferences where they have not yet published."""
    job_output = Output(spark, output, source)
    papers = read_conference_papers(spark, source)
    is_history = col("yr") <= last_training_year
    history = papers.filter(is_history)
    recommendations = job_output.table("recommendations").publish(
        recommend_venues(history, k)
    )
    report_metrics(
        job_output, hit_rate(recommendations, history, papers.filter(~is_history))
    )
    return recommendations
