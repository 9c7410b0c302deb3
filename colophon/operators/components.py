"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the minimum hash among itself and its neighbours, then
merges nodes with the same label. The graph shrinks by a constant factor per iteration regardless of
topology, so a million-node chain takes about twenty iterations, and a high-degree node's neighbours
are never collected in one task. `xxhash64` is a bijection on 64-bit integers, so hash collisions
cannot merge unrelated nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, xxhash64

from colophon.operators.skew import lookup_join_endpoints, lookup_join
from colophon.operators.unnest import symmetrize_pairs
from colophon.sources.scratch import Checkpoint, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return the `id` and `component` label of every node that has an edge to another node.

    `links` has two columns of 64-bit node ids. Edge direction and duplicates are ignored. Two nodes
    share a label if and only if a path connects them; the label values are otherwise arbitrary.
    """
    edges = Checkpoint(_normalize_edges(links))
    label_maps: list[Checkpoint] = []
    while not label_maps or not edges.rows.isEmpty():
        label_maps.append(Checkpoint(_moves(edges.rows)))
        edges = edges.replace(_contract_edges(edges.rows, label_maps[-1].rows))
    components = materialize(
        _resolve_final_labels([label_map.rows for label_map in label_maps])
    )
    for checkpoint in (edges, *label_maps):
        checkpoint.release()
    return components


def _normalize_edges(links: DataFrame) -> DataFrame:
    endpoints = col("a").cast("long"), col("b").cast("long")
    ordered = links.toDF("a", "b").select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return ordered.filter(col("a") != col("b")).distinct()


def _moves(edges: DataFrame) -> DataFrame:
    min_hash = F.min(least(xxhash64("a"), xxhash64("b")))
    return (
        symmetrize_pairs(edges, "a", "b").groupBy("a").agg(min_hash).toDF("id", "place")
    )


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    relabelled = lookup_join_endpoints(edges, ["a", "b"], label_map, "id")
    return _normalize_edges(relabelled.select("a_place", "b_place"))


def _resolve_final_labels(label_maps: list[DataFrame]) -> DataFrame:
    """Resolve each original node's final label, joining in reverse order to keep tables small."""
    labels = label_maps[-1].toDF("id", "component")
    # Rehash components that converged early once per remaining iteration to keep labels unique.
    fallback_label: Column = col("place")
    for label_map in reversed(label_maps[:-1]):
        fallback_label = xxhash64(fallback_label)
        joined = lookup_join(
            label_map, labels.toDF("place", "component"), ["place"], "left"
        )
        labels = joined.select(
            "id", coalesce("component", fallback_label).alias("component")
        )
    return labels
