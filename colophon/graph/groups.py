"""Connected components, network growth and community detection for the co-author network."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, lit, posexplode

from colophon.functions.years import DECADES
from colophon.graph.network import CoauthorNetwork
from colophon.graph.shard import Inbox, Outbox, Shard
from colophon.operators.arrays import find
from colophon.operators.components import connected_components
from colophon.operators.counting import build_domain_grid, join_zero_fill, sum_by
from colophon.operators.partners import build_pair_groups
from colophon.operators.skew import with_group_totals
from colophon.plans.papers import (
    explode_credits,
    filter_in_reporting_period,
    read_papers,
)
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize


def _build_star_edges(teams: DataFrame) -> DataFrame:
    """Connect each member to the team's first member, giving the same connectivity as a clique."""
    return teams.select(
        col("members")[0].alias("a"), explode("members").alias("b"), "decade"
    )


def _label_groups_by_min_author(members: DataFrame, group_col: str) -> DataFrame:
    """Replace each author's `label` with their group's minimum author name and size."""
    aggs = {group_col: F.min("author"), f"{group_col}_size": count("*")}
    return with_group_totals(materialize(members), ["label"], **aggs).select(
        "author", *aggs
    )


def find_coauthor_components(papers: DataFrame) -> DataFrame:
    """Return each author's `component` (its minimum author name) and `component_size`."""
    with CoauthorNetwork(papers) as network:
        labels = connected_components(
            _build_star_edges(network.teams).drop("decade")
        ).toDF("id", "label")
        connected = _label_groups_by_min_author(
            network.authors.join(labels, "id"), "component"
        )
        isolated = network.authors.join(labels, "id", "anti")
        return connected.union(isolated.select("author", "author", lit(1)))


@frees_scratch
def run_coauthor_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of the co-author network."""
    return find_coauthor_components(read_papers(spark, source))


def _expand_to_later_decades(df: DataFrame) -> DataFrame:
    """Repeat each row for its own `decade` and all later ones, with the decade index as `layer`."""
    layers = posexplode(lit(list(DECADES))).alias("layer", "decade")
    exploded = df.withColumnRenamed("decade", "since").select("*", layers)
    return exploded.filter(col("since") <= col("decade")).drop("since")


def _cumulative_sum_by_decade(
    df: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Sum `value_col` over the distinct `keys` seen by the end of each decade."""
    first_seen = df.groupBy(*keys, value_col).agg(F.min("decade").alias("decade"))
    increments = _expand_to_later_decades(sum_by(first_seen, ["decade"], [value_col]))
    return sum_by(increments, ["decade"], [value_col])


def compute_network_growth(papers: DataFrame) -> DataFrame:
    """Return author, edge and component counts and the largest component size as of each decade.

    The per-decade graphs are combined as a disjoint union, so connected components runs only once.
    """
    period_papers = filter_in_reporting_period(papers)
    with CoauthorNetwork(period_papers) as network:
        teams = network.teams.drop("team")
    n_layers = len(DECADES)
    edges = _expand_to_later_decades(_build_star_edges(teams)).select(
        *(col(endpoint) * n_layers + col("layer") for endpoint in ("a", "b"))
    )
    decade = lit(list(DECADES))[(col("id") % n_layers).cast("int")]
    component_stats = (
        connected_components(edges)
        .groupBy(decade.alias("decade"), "component")
        .count()
        .groupBy("decade")
        .agg(F.sum(col("count") - 1).alias("n_merged"), F.max("count").alias("largest"))
    )

    authors = explode_credits(period_papers).withColumn("n_authors", lit(1))
    pairs = build_pair_groups(teams, "members").withColumnRenamed("n_pairs", "n_links")
    metrics = build_domain_grid(papers.sparkSession, {"decade": DECADES})
    for metric_df in (
        _cumulative_sum_by_decade(authors, ["author"], "n_authors"),
        _cumulative_sum_by_decade(pairs, ["a", "b", "pooled"], "n_links"),
        component_stats,
    ):
        metrics = join_zero_fill(metrics, metric_df, ["decade"], "left")
    return metrics.select(
        "decade",
        "n_authors",
        "n_links",
        (col("n_authors") - col("n_merged")).alias("n_components"),
        greatest("largest", least("n_authors", lit(1))).alias("largest_size"),
    )


@frees_scratch
def run_network_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Report the co-author network's cumulative size and connectivity by decade."""
    return compute_network_growth(read_papers(spark, source))


def _init_labels(shard: Shard) -> dict:
    neighbor_labels = np.zeros(shard.n_places, np.int64)
    return {
        "labels": shard.ids,
        "changed": np.ones(len(shard.ids), bool),
        "around": neighbor_labels,
    }


def _send_changed_labels(shard: Shard, state: dict) -> Outbox:
    return shard.offer(state["changed"], state["labels"])


def _update_to_majority_labels(shard: Shard, inbox: Inbox, state: dict) -> dict:
    """Assign the most frequent label among each author and their neighbors (smallest on ties)."""
    (slots, received), neighbor_labels = shard.heard(inbox), state["around"].copy()
    neighbor_labels[slots] = received
    unique_labels, codes = np.unique_inverse(neighbor_labels)
    n = len(unique_labels)
    non_bloc = np.flatnonzero(shard.bloc < 0)
    vote_keys = np.append(
        shard.rows * n + codes[shard.ends], non_bloc * n + codes[shard.own][non_bloc]
    )
    keys, votes = np.unique(vote_keys, return_counts=True)
    rows, codes = np.divmod(keys, n)

    # A bloc member takes either the top label in the bloc's neighborhood or a label that also
    # arrives over a direct edge, so only those candidates need comparing.
    blocs = np.append(shard.bloc, np.full(len(shard.sizes) - len(shard.ids), -1))
    matched, positions = find(keys, blocs[rows] * n + codes)
    votes[matched] += votes[positions]
    best = np.zeros(len(shard.sizes), np.int64)
    np.maximum.at(best, rows, votes * n + n - 1 - codes)
    labels = unique_labels[n - 1 - shard.per_author(best, np.maximum) % n]
    return {
        "labels": labels,
        "changed": labels != state["labels"],
        "around": neighbor_labels,
    }


def research_communities(papers: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each non-isolated author's `community` (its minimum author name) and `community_size`.

    Uses synchronous label propagation (Raghavan, Albert and Kumara, 2007): each author takes the
    most frequent label among themselves and their neighbors, with ties going to the smallest.
    The result is deterministic for a given network.
    """
    with CoauthorNetwork(papers) as network:
        shards = network.shards
        state = shards.map(_init_labels)
        for _ in range(iterations):
            state = shards.exchange(
                state, _send_changed_labels, _update_to_majority_labels
            )
        labels = shards.table(
            "id long, label long",
            lambda shard, shard_state: (shard.ids, shard_state["labels"]),
            state,
        )
        return _label_groups_by_min_author(
            network.authors.join(labels, "id"), "community"
        )


@frees_scratch
def run_research_communities(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Detect research communities in the co-author network using label propagation."""
    return research_communities(read_papers(spark, source), iterations)
