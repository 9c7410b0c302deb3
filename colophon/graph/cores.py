"""K-core decomposition of the co-author network.

An author's degree is an upper bound on their core number. Each iteration lowers that bound to the
h-index of the neighbors' bounds, which converges to the exact core numbers (Montresor,
De Pellegrini and Miorandi, 2013).
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from colophon.graph.lowering import minimize_vertex_values
from colophon.graph.network import CoauthorNetwork
from colophon.graph.shard import Shard
from colophon.operators.arrays import ranges, starts_of
from colophon.operators.chains import find_chain_endpoints
from colophon.operators.counting import join_zero_fill
from colophon.plans.papers import read_papers
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch


def _compute_h_indexes(
    shard: Shard, bounds: np.ndarray, news: np.ndarray
) -> np.ndarray:
    """Return the h-index of each author's neighbors' bounds, capped at the author's own bound."""
    is_updated = np.zeros(shard.n_places, bool)
    is_affected = np.zeros(len(shard.sizes), bool)
    is_updated[news] = True
    is_affected[shard.rows[is_updated.take(shard.ends)]] = True
    authors = np.flatnonzero(shard.per_author(is_affected, np.logical_or))
    blocs = shard.bloc.astype(np.int64)
    is_affected[authors] = is_affected[blocs[authors][blocs[authors] >= 0]] = True
    edges = ranges(starts_of(shard.sizes)[is_affected], shard.sizes[is_affected])
    keys = np.sort((shard.rows[edges] << 32) + bounds[shard.ends[edges]])

    def count_at_least(rows: np.ndarray, k: np.ndarray) -> np.ndarray:
        return np.searchsorted(keys, (rows + 1) << 32) - np.searchsorted(
            keys, (rows << 32) + k
        )

    low = np.ones(len(shard.ids), np.int64)
    high = bounds[shard.own].astype(np.int64)
    while len(authors := authors[low[authors] < high[authors]]):
        mid = (low[authors] + high[authors] + 1) // 2
        bloc = blocs[authors]
        feasible = (
            count_at_least(authors, mid) + count_at_least(bloc, mid) - (bloc >= 0)
            >= mid
        )
        low[authors[feasible]], high[authors[~feasible]] = (
            mid[feasible],
            mid[~feasible] - 1,
        )
    return high


def coauthor_core_numbers(papers: DataFrame) -> DataFrame:
    """Return each author's degree and exact core number."""
    with CoauthorNetwork(papers) as network:
        # If one end of a chain drops out of the 2-core, the whole chain does. Shortcut edges
        # propagate that in a single iteration.
        shortcuts = (
            find_chain_endpoints(network.thin_arcs)
            .filter("last != id")
            .select("last", "id", lit(0))
        )
        bounds = network.shards.map(lambda shard: shard.degrees)
        cores = minimize_vertex_values(
            network.shards, bounds, _compute_h_indexes, shortcuts
        ).toDF("id", "core")
        vertex_stats = network.degrees.join(cores, "id")
    return join_zero_fill(network.authors, vertex_stats, ["id"], "left").drop("id")


@frees_scratch
def run_coauthor_core_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each author's k-core number in the co-author network."""
    return coauthor_core_numbers(read_papers(spark, source))
