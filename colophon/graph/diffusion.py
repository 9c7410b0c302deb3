"""Score propagation over the co-author network, for PageRank and research area inference."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    when,
)

from colophon.functions.areas import NAMED_AREAS, UNKNOWN
from colophon.graph.network import CoauthorNetwork
from colophon.graph.shard import Inbox, Outbox, Shard
from colophon.graph.shards import ShardedGraph
from colophon.plans.papers import (
    explode_authorships,
    pivot_area_counts,
    explode_credits,
    read_papers,
)
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize


def propagate_scores(
    shards: ShardedGraph, vertices: DataFrame, score_cols: Sequence[str], damping: float
) -> DataFrame:
    """Solve `score = base + damping * mean(neighbor scores)` for all non-isolated authors.

    `vertices` has one row per non-isolated author: `id`, `n_collab`, `fixed` (the score is pinned
    to its base), `tolerance`, and an initial estimate and `base_<name>` for each of `score_cols`.
    Iteration stops when every author's residuals are within their tolerance.

    The graph is undirected, so Chebyshev acceleration applies (Golub and Varga, 1961). At a damping
    of 0.85 it needs less than a third of the iterations of the unaccelerated method.

    Only score deltas are sent, so fixed vertices send no messages after the first iteration. Deltas
    are rounded to single precision before being applied, and the next delta corrects the error.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")

    def init_state(_: Shard, rows: np.ndarray, *columns: np.ndarray) -> dict:
        inflow, tolerance, *values = np.array(columns, np.float64)[:, np.argsort(rows)]
        initial, base = np.split(np.array(values), 2)
        params = {"inflow": inflow, "tolerance": tolerance, "weight": 1.0}
        return params | {
            "scores": np.zeros_like(initial),
            "step": initial,
            "residual": base,
        }

    def send(shard: Shard, state: dict) -> Outbox:
        return shard.offer(state["step"].any(0), *state["step"])

    def receive(shard: Shard, inbox: Inbox, state: dict) -> dict:
        (slots, *received), step, weight = (
            shard.heard(inbox),
            state["step"],
            state["weight"],
        )
        residual = state["residual"] - step
        neighbor_steps = np.zeros(shard.n_places)
        for score_residual, steps in zip(residual, received):
            neighbor_steps[slots] = steps
            score_residual += state["inflow"] * shard.totals(neighbor_steps)
        return state | {
            "scores": state["scores"] + step,
            "residual": residual,
            "step": (weight * residual + (weight - 1) * step.astype(np.float64)).astype(
                np.float32
            ),
            "weight": 1 / (1 - damping**2 * (2 if weight == 1 else weight) / 4),
        }

    def exceeds_tolerance(state: dict) -> int:
        return int((np.abs(state["residual"]) > state["tolerance"]).any())

    inflow = (
        when(col("fixed"), 0.0).otherwise(damping / col("n_collab")).alias("inflow")
    )
    inputs = vertices.select(
        "id", inflow, "tolerance", *score_cols, *(f"base_{s}" for s in score_cols)
    )
    converged = shards.iterate(
        shards.load(inputs, init_state), send, receive, exceeds_tolerance
    )
    schema = ", ".join(["id long", *(f"`{s}` double" for s in score_cols)])
    return shards.table(
        schema, lambda shard, state: (shard.ids, *state["scores"]), converged
    )


def author_pagerank(
    papers: DataFrame, damping: float = 0.85, max_error: float = 0.009
) -> DataFrame:
    """Compute PageRank (mean 1) for non-isolated authors, within relative error `max_error`."""
    # Solve for score / degree, the contribution per edge, which has the form of a damped mean.
    share = 1 / col("n_collab")
    base = (1 - damping) * share
    with CoauthorNetwork(papers) as network:
        vertices = network.degrees.withColumns({"share": share, "base_share": base})
        vertices = vertices.withColumns(
            {"fixed": lit(False), "tolerance": max_error * base}
        )
        shares = propagate_scores(network.shards, vertices, ["share"], damping)
        scored = network.authors.join(network.degrees, "id").join(shares, "id")
    return scored.select(
        "author", "n_collab", (col("share") * col("n_collab")).alias("score")
    )


@frees_scratch
def run_author_pagerank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Compute each author's PageRank in the co-author network."""
    return author_pagerank(read_papers(spark, source), damping)


def compute_author_area_scores(
    papers: DataFrame, damping: float, max_error: float
) -> DataFrame:
    """Return each `author` with a score per named area, within absolute error `max_error`.

    For authors with papers in named areas, the score is each area's share of those papers. Other
    authors get `damping` times the mean score of their neighbors, or 0 if they have none.
    """
    total = sum(col(area) for area in NAMED_AREAS)
    shares = pivot_area_counts(explode_authorships(papers), ["author"]).withColumns(
        {area: col(area) / total for area in NAMED_AREAS}
    )
    with CoauthorNetwork(papers) as network:
        initial_scores = materialize(
            network.authors.join(shares, "author", "left")
            .join(network.degrees, "id", "left")
            .withColumn("fixed", total.isNotNull())
            .fillna(0)
        )
        base_cols = {f"base_{area}": col(area) for area in NAMED_AREAS}
        vertices = initial_scores.filter(col("n_collab") > 0).drop("author")
        vertices = vertices.withColumns(
            {**base_cols, "tolerance": lit(max_error * (1 - damping))}
        )
        propagated = propagate_scores(network.shards, vertices, NAMED_AREAS, damping)
        isolated = initial_scores.filter(col("n_collab") == 0).select(
            "author", *NAMED_AREAS
        )
        return network.authors.join(propagated, "id").drop("id").unionByName(isolated)


def spread_areas_to_venues(
    papers: DataFrame, damping: float = 0.8, max_error: float = 0.004
) -> DataFrame:
    """Return the mean author score for each Unknown conference and named area."""
    unlabelled = papers.filter((col("area") == UNKNOWN) & col("venue").isNotNull())
    venue_authors = explode_credits(unlabelled).select(
        col("venue").alias("booktitle"), "author"
    )
    return (
        venue_authors.groupBy("author")
        .agg(collect_set("booktitle").alias("booktitles"))
        .join(compute_author_area_scores(papers, damping, max_error), "author")
        .withColumn("booktitle", explode("booktitles"))
        .groupBy("booktitle")
        .agg(
            count("*").alias("n_authors"),
            *(avg(area).alias(area) for area in NAMED_AREAS),
        )
        .unpivot(["booktitle", "n_authors"], list(NAMED_AREAS), "area", "score")
        .select(
            "booktitle", "area", "n_authors", greatest("score", lit(0.0)).alias("score")
        )
    )


@frees_scratch
def run_spread_areas_to_venues(
    spark: SparkSession, source: Source, damping: float = 0.8
) -> DataFrame:
    """Suggest areas for unlabelled conferences by propagating known areas through co-authors."""
    return spread_areas_to_venues(read_papers(spark, source), damping)
