"""In-memory version of both `namesakes` stages, for names whose mentions are all in one task."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from colophon.operators import arrays

arrays.travels_with_tasks(__name__)

_MENTION_KEY = ["kind", "_id", "author"]


def disambiguate_mentions(
    mentions: pa.Table, rates: pa.Table, smoothing: Mapping[str, float], odds: float
) -> pa.Table:
    """Return each mention's key, `person` and `n_persons`.

    Each mention has hashed `coauthors` and one token list per facet in `smoothing`.
    `rates` holds the background `rate` of each `token` that occurs on more than one paper.
    """
    mentions = mentions.sort_by([(column, "ascending") for column in _MENTION_KEY])
    name_ids = (
        mentions["author"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(int)
    )
    n, (lengths, coauthors) = len(name_ids), arrays.unnested(mentions["coauthors"])
    mention_ids = arrays.run_of(lengths)
    pair_keys = np.unique_inverse(coauthors)[1] * n + name_ids[mention_ids]
    _, first_idx, pair_ids = np.unique(
        pair_keys, return_index=True, return_inverse=True
    )
    cluster_ids = _label_components(n, mention_ids, mention_ids[first_idx[pair_ids]])

    merge_edges = _select_merge_targets(
        mentions, rates.sort_by("token"), smoothing, name_ids, cluster_ids, odds
    )
    roots, component_ids, sizes = np.unique(
        _label_components(n, *merge_edges)[cluster_ids],
        return_inverse=True,
        return_counts=True,
    )
    n_persons = np.bincount(name_ids[roots])
    person_numbers = np.empty_like(roots)
    person_numbers[np.lexsort((roots, -sizes, name_ids[roots]))] = arrays.ranges(
        1, n_persons
    )
    person_columns = {
        "person": person_numbers[component_ids],
        "n_persons": n_persons[name_ids],
    }
    return pa.table(
        {column: mentions[column] for column in _MENTION_KEY} | person_columns
    )


def _label_components(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of the `n` nodes with the smallest node ID in its connected component."""
    root = np.arange(n)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _select_merge_targets(
    mentions: pa.Table,
    rates: pa.Table,
    smoothing: Mapping[str, float],
    name_ids: np.ndarray,
    cluster_ids: np.ndarray,
    odds: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the clusters that have a merge target with positive log odds, and their best targets."""
    n = len(name_ids)
    sizes = np.bincount(cluster_ids, minlength=len(name_ids))
    by_size = np.lexsort((-sizes, name_ids))
    rank = np.empty_like(sizes)
    rank[by_size] = np.arange(n)
    candidates, gains, costs = [], [], []
    for facet, weight in smoothing.items():
        lengths, flat_tokens = arrays.unnested(mentions[facet])
        tokens, token_ids = np.unique_inverse(flat_tokens)
        keys, counts = np.unique_counts(
            token_ids * n + np.repeat(rank[cluster_ids], lengths)
        )
        token_ids, clusters = keys // n, by_size[keys % n]
        is_largest = arrays.opens_run(token_ids) | arrays.opens_run(name_ids[clusters])
        largest_idx = np.flatnonzero(is_largest)[np.cumsum(is_largest) - 1][~is_largest]
        rate_idx = np.searchsorted(
            rates["token"].to_numpy(), tokens[token_ids[largest_idx]]
        )
        candidates.append(clusters[~is_largest] * n + clusters[largest_idx])
        gains.append(
            np.log1p(
                counts[largest_idx] / (weight * rates["rate"].to_numpy()[rate_idx])
            )
        )
        token_totals = arrays.totals_at(clusters, counts, n)
        costs.append(
            (np.bincount(clusters, minlength=n), np.log1p(token_totals / weight))
        )

    keys, gain = arrays.totals_by(np.concatenate(candidates), np.concatenate(gains))
    source, target = keys // n, keys % n
    cost = sum(n_tokens[source] * token_cost[target] for n_tokens, token_cost in costs)
    prior = (
        np.log(odds * sizes[target] / np.bincount(name_ids)[name_ids[target]])
        if odds > 0
        else -np.inf
    )
    log_odds = np.round(prior + gain - cost, 6)
    order = np.lexsort((target, -log_odds, source))
    best = order[arrays.opens_run(source[order]) & (log_odds[order] > 0)]
    return source[best], target[best]
