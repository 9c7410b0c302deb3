"""Closed frequent itemset mining without enumerating subsets.

An itemset is *closed* if no other item appears in every list (transaction) that contains it. Each
closed itemset is reached by exactly one search `path`: add its smallest missing item, then every
item common to the remaining lists, and repeat (prefix-preserving closure extension; Uno, Kiyomi and
Arimura, FIMI 2004).

Paths are partitioned across tasks by their first item, as in parallel FP-growth. A list is shuffled
once to each task that owns one of its starting items, and later steps need no shuffle. The largest
items in a list never start a path, which avoids skew from the most frequent items.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    transform,
)

from colophon.operators import arrays
from colophon.operators.sizing import partition_count_by_rows

arrays.travels_with_tasks(__name__)

_MEMBERSHIPS_PER_TASK = 500_000


class _PathBatch(NamedTuple):
    """Search paths of equal depth, with one *row* per path and list, and one *cell* per row item.

    Rows and cells are stored in order in flat arrays.
    """

    steps: np.ndarray
    path_of_row: np.ndarray
    list_of_row: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray
    was_member: np.ndarray


def mine_closed_itemsets(
    memberships: DataFrame, min_size: int, min_support: int
) -> DataFrame:
    """Find closed itemsets with at least `min_size` items and `min_support` weighted support.

    `memberships` is a materialized table with one row per `list` and integer item `id`. Each row
    also carries its list's positive `weight` and two values, `low` and `high`. The search is
    fastest when rare items have the smallest ids.

    Returns one row per item `id` of each itemset (identified by `path`), with the total `weight`,
    minimum `low` and maximum `high` over the lists that contain the itemset.
    """
    n_tasks = partition_count_by_rows(
        memberships, memberships.count(), _MEMBERSHIPS_PER_TASK
    )
    measure_cols = ["weight", "low", "high"]
    start_items = F.slice("ids", 1, size("ids") - min_size + 1)
    task_ids = array_distinct(
        transform(start_items, lambda item: pmod(item, lit(n_tasks)))
    )
    lists = (
        memberships.groupBy("list", *measure_cols)
        .agg(sort_array(collect_list(col("id").cast("long"))).alias("ids"))
        .filter(size("ids") >= min_size)
        .select(
            "ids", *measure_cols, explode(task_ids.cast("array<int>")).alias("task")
        )
    )
    total_weight = F.sum("weight").alias("weight")
    schema_template = lists.groupBy(col("ids").alias("path"), "ids", "low", "high").agg(
        total_weight
    )
    schema = schema_template.select("path", "ids", *measure_cols).schema
    return (
        lists.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            lambda task_lists: _search_itemsets(
                task_lists, n_tasks, min_size, min_support
            ),
            schema.toNullable(),
        )
        .select("path", explode("ids").alias("id"), *measure_cols)
    )


def _search_itemsets(
    lists: pa.Table, n_tasks: int, min_size: int, min_support: int
) -> pa.Table:
    """Find the itemsets whose smallest item belongs to this task, by batched depth-first search."""
    sizes, flat_ids = arrays.unnested(lists["ids"])
    (ids, codes), weights, results = (
        np.unique_inverse(flat_ids),
        lists["weight"].to_numpy(),
        [],
    )
    is_start_item = ids % n_tasks == lists["task"][0].as_py()

    def extend_paths(paths: _PathBatch) -> Iterator[_PathBatch]:
        (n_paths, depth), row = paths.steps.shape, arrays.run_of(paths.sizes)
        keys, key_idx = np.unique_inverse(
            paths.path_of_row[row] * len(ids) + paths.entries
        )
        (path, item), row_weight = np.divmod(keys, len(ids)), weights[paths.list_of_row]
        n_rows = np.bincount(paths.path_of_row, minlength=n_paths)
        in_closure = (np.bincount(key_idx) == n_rows[path]) & (depth > 0)
        in_suffix = item >= paths.steps[path, -1] if depth else is_start_item[item]

        # Prune a path if its closure gains an item smaller than its last step, since another path
        # reaches the same itemset.
        preserves_prefix = np.ones(n_paths, bool)
        preserves_prefix[
            path[key_idx[(in_closure & ~in_suffix)[key_idx] & ~paths.was_member]]
        ] = False
        closure_sizes = np.bincount(path[in_closure], minlength=n_paths)
        itemsets = _to_list_array(closure_sizes, ids[item[in_closure]])
        results.append(
            _build_itemset_table(lists, paths, ids, itemsets).filter(
                preserves_prefix & (closure_sizes >= min_size)
            )
        )

        is_viable = preserves_prefix[path] & (
            arrays.totals_at(key_idx, row_weight[row], len(keys)) >= min_support
        )
        is_candidate = (
            ~in_closure
            & in_suffix
            & _select_representative_items(key_idx, row, len(keys))
        )
        row = row[is_viable[key_idx]]
        key_idx = key_idx[is_viable[key_idx]]
        row_sizes = np.bincount(row)
        cum_non_closure = np.cumsum(~in_closure[key_idx])
        n_remaining = (
            cum_non_closure[np.cumsum(row_sizes)[row] - 1] - cum_non_closure + 1
        )
        extensions = is_candidate[key_idx] & (
            closure_sizes[path[key_idx]] + n_remaining >= min_size
        )
        support = arrays.totals_at(
            key_idx[extensions], row_weight[row[extensions]], len(keys)
        )
        extensions = np.flatnonzero(extensions & (support[key_idx] >= min_support))
        extensions = extensions[np.argsort(key_idx[extensions], kind="stable")]

        (child_keys, child_idx), row_offsets = np.unique_inverse(
            key_idx[extensions]
        ), arrays.starts_of(row_sizes)
        for chunk in arrays.chunks(
            arrays.totals_at(child_idx, row_sizes[row[extensions]], len(child_keys))
        ):
            extension_slice = slice(
                *np.searchsorted(child_idx, [chunk.start, chunk.stop])
            )
            parent_rows = row[extensions[extension_slice]]
            cell_keys = key_idx[
                arrays.ranges(row_offsets[parent_rows], row_sizes[parent_rows])
            ]
            child_steps = np.column_stack(
                [paths.steps[path[child_keys[chunk]]], item[child_keys[chunk]]]
            )
            row_fields = (
                child_idx[extension_slice] - chunk.start,
                paths.list_of_row[parent_rows],
                row_sizes[parent_rows],
            )
            yield _PathBatch(
                child_steps, *row_fields, item[cell_keys], in_closure[cell_keys]
            )

    row_fields = np.zeros_like(sizes), np.arange(len(sizes)), sizes
    stack = [
        extend_paths(
            _PathBatch(
                np.zeros((1, 0), int), *row_fields, codes, np.zeros(len(codes), bool)
            )
        )
    ]
    while stack:
        if (next_batch := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(extend_paths(next_batch))
    return pa.concat_tables(results).combine_chunks()


def _select_representative_items(
    key_idx: np.ndarray, row: np.ndarray, n_keys: int
) -> np.ndarray:
    """Flag the smallest of each group of items with identical rows; its closure adds the others."""
    row_hashes = np.random.PCG64(0).random_raw((2, row[-1] + 1))
    digest = [arrays.totals_at(key_idx, hashes[row], n_keys) for hashes in row_hashes]
    order = np.lexsort(digest)
    is_representative = np.empty(n_keys, bool)
    is_representative[order] = arrays.opens_run(digest[0][order]) | arrays.opens_run(
        digest[1][order]
    )
    return is_representative


def _to_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def _build_itemset_table(
    lists: pa.Table, paths: _PathBatch, ids: np.ndarray, itemsets: pa.Array
) -> pa.Table:
    """Build one row per path, with its itemset and the aggregates over its supporting lists."""
    aggregations = {"weight": "sum", "low": "min", "high": "max"}
    rows = lists.select(list(aggregations)).take(paths.list_of_row)
    grouped = rows.append_column("path", [paths.path_of_row]).group_by(
        "path", use_threads=False
    )
    aggregated = grouped.aggregate(list(aggregations.items())).sort_by("path")
    steps = _to_list_array(np.full(*paths.steps.shape), ids[paths.steps].ravel())
    columns = {
        name: aggregated[f"{name}_{agg_func}"]
        for name, agg_func in aggregations.items()
    }
    return pa.table({"path": steps, "ids": itemsets, **columns})
