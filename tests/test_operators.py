"""Tests for the generic DataFrame operators, using domain-independent data."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    count_distinct,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    to_json,
)

from colophon.operators import components
from colophon.operators.counting import histogram, join_zero_fill
from colophon.operators.ordering import sequence_rows
from colophon.operators.skew import SALT_COLUMN, HotKeys, lookup_join
from colophon.operators.unnest import explode_pairs
from colophon.operators.updates import DuplicateKeyError, upsert_by_key, update_by_key
from colophon.sources.schemas import SchemaError
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return 6,000 skewed rows, with key 0 and the null key each accounting for a third."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(6000).selectExpr("id", key_expr, "nullif(id % 4, 0) AS value")


def _largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("strip_width", [1, 3, 64])
def test_explode_pairs_returns_all_pairs_for_any_strip_width(spark, strip_width):
    rows = [(n, list(range(n, 0, -1))) for n in (0, 1, 2, 3, 4, 6, 7, 65)]
    df = spark.createDataFrame([*rows, (-1, None)], "n int, items array<int>")
    expected = [
        (n, *pair) for n, items in rows for pair in combinations(sorted(items), 2)
    ]
    assert_same_rows(
        explode_pairs(df, "items", "a", "b", strip_width=strip_width), expected
    )


def test_explode_pairs_deduplicates_and_counts_identical_lists(spark):
    pairs = explode_pairs(
        spark.range(500).selectExpr("array(3, 1, 2) AS x"), "x", "a", "b", "n"
    )
    assert_same_rows(pairs, [(500, 1, 2), (500, 1, 3), (500, 2, 3)])


def test_explode_pairs_distributes_long_list_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    pairs = explode_pairs(
        spark.sql("SELECT sequence(1, 2000) AS items"), "items", "a", "b"
    )
    assert pairs.count() == 2000 * 1999 // 2
    assert _largest_task_share(pairs) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup = spark.range(0, 800, 2).selectExpr("id % 400 AS key", "id AS found")
    expected = skewed.join(lookup, "key", how)
    assert_same_rows(lookup_join(skewed, lookup, ["key"], how), collect_rows(expected))


def test_salted_lookup_join_distributes_hot_keys(spark, skewed, as_if_large):
    lookup = spark.range(500).selectExpr("id AS key", "id AS found")
    assert HotKeys.of(skewed, ["key"]).parts.count() == 2
    assert _largest_task_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert _largest_task_share(lookup_join(skewed, lookup, ["key"], "left")) < 0.25


def test_salts_any_number_of_hot_keys(spark, as_if_large):
    facts = spark.range(50_000).selectExpr("id", "id % 1000 AS key")
    salted = HotKeys.of(facts, ["key"]).scatter(facts)
    salt_counts = salted.groupBy("key").agg(count_distinct(SALT_COLUMN).alias("n"))
    assert salt_counts.filter("n > 1").count() == 1000


def test_sequence_rows_matches_window_functions_without_skew(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy("value", "id")
    expected = skewed.select(
        "*",
        row_number().over(Window.orderBy("key", "value", "id")),
        row_number().over(window),
        to_json(lag(struct("value")).over(window)),
        to_json(lead(struct("value")).over(window)),
    )
    sequenced = sequence_rows(skewed, ["key"], ["value", "id"], carry=["value"])
    actual = sequenced.withColumns(
        {column: to_json(column) for column in ("previous", "next")}
    )
    assert_same_rows(actual, collect_rows(expected))
    assert _largest_task_share(sequenced) < 0.3


def test_update_by_key_writes_nulls_and_never_inserts(spark):
    target = spark.createDataFrame(
        [("x", 1, 1), ("y", 2, 2), ("z", 3, 3)], ["v", "k", "w"]
    )
    changes = spark.createDataFrame(
        [(1, None), (2, "new"), (9, "no"), (None, "no")], ["k", "v"]
    )
    expected = [(None, 1, 1, True), ("new", 2, 2, True), ("z", 3, 3, False)]
    assert_same_rows(update_by_key(target, changes, "k", matched="hit"), expected)
    with pytest.raises(DuplicateKeyError):
        update_by_key(target, changes.union(changes), "k")
    with pytest.raises(SchemaError):
        update_by_key(target.drop("v"), changes, "k")


def test_upsert_by_key_inserts_replaces_and_deletes(spark):
    target = spark.range(3).selectExpr("'old' AS v", "id", "'extra' AS w")
    changes = spark.range(1, 5).selectExpr("id", "'new' AS v", "id % 2 = 0 AS gone")
    expected = [("old", 0, "extra"), ("new", 1, None), ("new", 3, None)]
    assert_same_rows(upsert_by_key(target, changes, ["id"], "gone"), expected)


def test_zero_fill_and_histogram(spark):
    left = spark.range(2).selectExpr("id", "1 AS x")
    right = spark.range(1, 3).selectExpr("id", "2 AS y")
    assert_same_rows(
        join_zero_fill(left, right, ["id"], "full"), [(0, 1, 0), (1, 1, 2), (2, 0, 2)]
    )
    assert_same_rows(
        join_zero_fill(left, right, ["id"], "left"), [(0, 1, 0), (1, 1, 2)]
    )
    bins = histogram(spark.range(-9, 2), {}, "id", range(-4, 8, 4), "n")
    assert_same_rows(bins, [(-4, 4), (0, 2), (4, 0)])


def test_connected_components_converges_quickly_on_long_chains(spark, monkeypatch):
    original_moves, calls = components._moves, []
    monkeypatch.setattr(
        components, "_moves", lambda edges: calls.append(1) or original_moves(edges)
    )
    chain_edges = (
        spark.range(15_000).filter("id % 5000 < 4999").selectExpr("id + 1", "id")
    )
    nodes_by_label = defaultdict(set)
    for node, label in collect_rows(components.connected_components(chain_edges)):
        nodes_by_label[label].add(node)
    assert sorted(nodes_by_label.values(), key=min) == [
        set(range(n, n + 5000)) for n in (0, 5000, 10000)
    ]
    assert len(calls) <= 16
