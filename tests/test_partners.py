"""Tests that partner metrics match whether oversized lists are exploded or aggregated by bloc."""

import random
from collections import Counter, defaultdict
from contextlib import closing
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, size

from colophon.operators.blocs import PAIRS_PER_ENTRY_SETTING, split_oversized_lists
from colophon.operators.messaging import CompressedGraph, PartitionedEdges
from colophon.operators.partners import (
    find_top_partner_candidates,
    count_partners,
    build_pair_groups,
)
from colophon.operators.unnest import symmetrize_pairs, explode_pairs
from colophon.plans.collaboration import run_cross_area_collaboration
from tests import models
from tests.compare import assert_same_rows, collect_rows
from tests.samples import write_tables


def _generate_overlapping_lists() -> list[tuple[int, list[int]]]:
    """Generate overlapping, nested and duplicate long lists, plus short lists in, across and outside them."""
    rng = random.Random(3)
    spans = [(0, 0, 30), (0, 20, 45), (0, 20, 45), (1, 20, 45), (1, 5, 12), (2, 50, 60)]
    long_lists = [
        (year, rng.sample(range(low, high), high - low)) for year, low, high in spans
    ]
    short_lists = [
        (rng.randrange(3), rng.sample(range(80), rng.randrange(5))) for _ in range(60)
    ]
    return [*long_lists, *short_lists, *short_lists[:10], *[(0, [25, 70])] * 4]


OVERLAPPING_LISTS = _generate_overlapping_lists()


@pytest.fixture
def lists(spark, settings, as_if_large):
    settings({PAIRS_PER_ENTRY_SETTING: "1"})
    return spark.createDataFrame(
        [*OVERLAPPING_LISTS, (0, None)], "year int, items array<int>"
    )


def test_oversized_split_depends_only_on_list_length(spark, lists, settings):
    filler_lists = spark.range(100_000).selectExpr("0", "array(1, 2)")
    short_lists, blocs = split_oversized_lists(lists.union(filler_lists), "items")
    assert short_lists.agg(F.max(size("items"))).first()[0] == 3
    assert {row.id for row in blocs.members.collect()} == {
        entry for _, items in OVERLAPPING_LISTS if len(items) > 3 for entry in items
    }
    settings({PAIRS_PER_ENTRY_SETTING: "15"})
    assert split_oversized_lists(lists, "items") == (lists, None)


def test_counts_distinct_partners_per_year(lists):
    edges = {
        (a, b, year)
        for year, items in OVERLAPPING_LISTS
        for a, b in permutations(items, 2)
    }
    expected = [
        (*key, n) for key, n in Counter((a, year) for a, _, year in edges).items()
    ]
    assert_same_rows(count_partners(lists, "items", "entry", "n"), expected)


def test_pair_groups_preserve_pair_counts_by_years_and_traits(lists):
    years_by_pair = defaultdict(set)
    for year, items in OVERLAPPING_LISTS:
        for pair in combinations(sorted(items), 2):
            years_by_pair[pair].add(year)
    expected = Counter(
        (a // 25, b // 25, *sorted(years)) for (a, b), years in years_by_pair.items()
    )

    groups = build_pair_groups(lists, "items", traits=[floor(col("id") / 25)])
    group_years = groups.groupBy("a", "b", "pooled", "n_pairs").agg(
        collect_list("year")
    )
    actual = Counter()
    for a, b, _, n_pairs, years in collect_rows(group_years):
        actual[(a // 25, b // 25, *sorted(years))] += n_pairs
    assert actual == expected


def test_partner_candidates_have_exact_counts_and_include_top_k(lists):
    pair_counts = Counter(
        pair for _, items in OVERLAPPING_LISTS for pair in permutations(items, 2)
    )
    totals = (
        find_top_partner_candidates(lists, "items", 3)
        .groupBy("a", "b")
        .agg(F.sum("copies").alias("n"))
    )
    candidates = {
        (a, b): n for a, b, n in collect_rows(symmetrize_pairs(totals, "a", "b"))
    }
    assert candidates.items() < pair_counts.items()
    for entry in range(80):
        ranking = sorted((-n, b) for (a, b), n in pair_counts.items() if a == entry)
        assert all((entry, b) in candidates for _, b in ranking[:3])


def test_message_aggregation_counts_each_neighbour_once(spark, lists):
    adjacency = models.linked(
        models.build_coauthor_graph(
            [{"names": set(items)} for _, items in OVERLAPPING_LISTS]
        )
    )
    short_lists, blocs = split_oversized_lists(lists.drop("year"), "items")
    edges = blocs.strangers(explode_pairs(short_lists, "items", "a", "b").distinct())
    labels = spark.createDataFrame(
        [(n, n * n % 11) for n in adjacency], "id int, label int"
    )
    with closing(
        PartitionedEdges(symmetrize_pairs(edges, "a", "b").toDF("src", "dst"))
    ) as partitioned_edges:
        graph = CompressedGraph(partitioned_edges, blocs)
        expected_sums = [(n, sum(m * m % 11 for m in adjacency[n])) for n in adjacency]
        assert_same_rows(graph.totals(labels, ["label"]), expected_sums)
        expected_modes = [
            (n, models.commonest(m * m % 11 for m in adjacency[n] | {n}))
            for n in adjacency
        ]
        assert_same_rows(graph.commonest(labels), expected_modes)


def test_blocs_expand_to_all_pairs_of_source_lists(spark, settings):
    settings({PAIRS_PER_ENTRY_SETTING: "16"})
    spans = [range(0, 100), range(60, 130)]
    lists = spark.createDataFrame([(list(span),) for span in spans], "items array<int>")
    _, blocs = split_oversized_lists(lists, "items")
    expected = {pair for span in spans for pair in permutations(span, 2)}
    assert_same_rows(blocs.expanded(blocs.links), expected)


def test_counts_ten_billion_pairs_without_materializing_them(spark):
    lists = spark.range(0, 80_000, 40_000).selectExpr(
        "sequence(id, id + 99999) AS items"
    )
    counts = count_partners(lists, "items", "entry", "n").groupBy("n").count()
    assert_same_rows(counts, [(99_999, 80_000), (139_999, 60_000)])


def test_counts_pairs_by_area_for_oversized_author_list(spark, tmp_path):
    names = [f"N{n}" for n in range(30_000)]
    conference_papers = [
        ("p1", "2011", names[:10_000], "VLDB"),
        ("p2", "2012", names[10_000:], "STOC"),
    ]
    folder = write_tables(
        tmp_path, article=[("a1", "2013", names)], inproceedings=conference_papers
    )
    expected = [
        ("2010s", "Database", "Database", 10_000 * 9_999 // 2),
        ("2010s", "Database", "Theory", 10_000 * 20_000),
        ("2010s", "Theory", "Theory", 20_000 * 19_999 // 2),
    ]
    assert_same_rows(run_cross_area_collaboration(spark, folder), expected)
