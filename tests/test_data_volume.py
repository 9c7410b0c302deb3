"""Test that jobs stay correct while checkpointing and shuffling little data per input row."""

import random

import pytest

from colophon.jobs import discover_jobs
from colophon.plans.history import build_collection_history
from colophon.sources.catalog import read_table
from colophon.sources.scratch import Checkpoint
from tests import compare, models, samples

JOBS = discover_jobs()
N_AUTHORS = 200


@pytest.fixture(scope="module")
def dense(tmp_path_factory) -> str:
    """Write a dataset whose coauthor graph has an average degree of about 60."""
    rng = random.Random(0)
    names = [f"N{n}" for n in range(N_AUTHORS)]
    teams = [rng.sample(names, rng.choice([4, 10, 20])) for _ in range(90)]
    return samples.write_team_tables(tmp_path_factory.mktemp("dense"), teams)


@pytest.fixture(scope="module")
def graph(dense) -> models.Graph:
    return models.build_coauthor_graph(models.load_papers(dense))


@pytest.fixture
def stored(monkeypatch) -> list[int]:
    """Record the row count of every checkpoint written during the test."""
    original_init = Checkpoint.__init__
    row_counts = []

    def counting_init(checkpoint, df):
        original_init(checkpoint, df)
        row_counts.append(checkpoint.rows.count())

    monkeypatch.setattr(Checkpoint, "__init__", counting_init)
    return row_counts


def test_split_shared_names_in_task_matches_join_based_path(
    spark, data, stored, monkeypatch
):
    in_task_rows = compare.collect_rows(
        JOBS["split_shared_names"](spark, data["awkward"])
    )
    assert sum(stored) < len(in_task_rows)
    monkeypatch.setattr("colophon.learning.namesakes.rows_per_key", lambda _: 2)
    compare.assert_same_rows(
        JOBS["split_shared_names"](spark, data["awkward"]), in_task_rows
    )


def test_pagerank_does_not_checkpoint_per_iteration(spark, dense, graph, stored):
    scores = {
        row[0]: row[2]
        for row in compare.collect_rows(JOBS["author_pagerank"](spark, dense))
    }
    inflow = {
        name: sum(scores[m] / len(graph[m]) for m in graph[name]) for name in graph
    }
    assert scores == pytest.approx(
        {name: 0.15 + 0.85 * inflow[name] for name in graph}, abs=0.0015
    )
    assert sum(stored) < 4 * N_AUTHORS


def test_area_propagation_shuffles_each_author_once(spark, dense, stored):
    scores = JOBS["spread_areas_to_venues"](spark, dense)
    assert len(scores.collect()) == 4
    assert (
        "collect_set(booktitle"
        in scores._jdf.queryExecution().executedPlan().toString()
    )
    assert sum(stored) < 5 * N_AUTHORS


def test_partition_count_scales_with_candidate_venues(spark, data, monkeypatch):
    expected = compare.collect_rows(JOBS["recommend_venues"](spark, data["awkward"]))
    df_class = type(spark.range(0))
    partition_counts = []
    for name in ("repartition", "repartitionById"):
        original = getattr(df_class, name)
        monkeypatch.setattr(
            df_class,
            name,
            lambda df, n, *cols, original=original: partition_counts.append(n)
            or original(df, n, *cols),
        )
    monkeypatch.setattr("colophon.learning.recommendations._CANDIDATES_PER_TASK", 30)
    monkeypatch.setattr("colophon.plans.venues._PAIRS_PER_BAND", 5)
    compare.assert_same_rows(JOBS["recommend_venues"](spark, data["awkward"]), expected)
    assert sum(count > 20 for count in partition_counts) == 2


def test_core_numbers_do_not_checkpoint_rows_per_level(spark, dense, graph, stored):
    expected = [
        (name, len(graph[name]), k) for name, k in models.core_numbers(graph).items()
    ]
    compare.assert_same_rows(JOBS["coauthor_core_numbers"](spark, dense), expected)
    assert sum(stored) < 5 * N_AUTHORS


def test_nested_teams_do_not_checkpoint_per_level(spark, tmp_path, stored):
    names = [f"N{n:02}" for n in range(20)]
    folder = samples.write_team_tables(tmp_path, [names[:n] for n in range(3, 21)])
    expected = [("|".join(names[:n]), n, 21 - n, 2001, 2001) for n in range(3, 19)]
    compare.assert_same_rows(JOBS["recurring_teams"](spark, folder), expected)
    assert len(stored) <= 5


def test_communities_do_not_checkpoint_per_iteration(spark, dense, graph, stored):
    assert JOBS["research_communities"](spark, dense).count() == len(graph)
    assert sum(stored) < 5 * N_AUTHORS


def test_only_duplicate_candidates_are_checkpointed(spark, tmp_path, stored):
    papers = [
        (f"p{n:03}", "2001", ["Ann"], "X", f"Title {n % 500}") for n in range(501)
    ]
    duplicates = JOBS["double_entered_papers"](
        spark, samples.write_tables(tmp_path, article=papers)
    )
    compare.assert_same_rows(
        duplicates, [("article", key, "p000", 2) for key in ("p000", "p500")]
    )
    assert sum(stored) < 10


def test_history_shuffles_collection_once(spark, data, as_if_large):
    table_names = "article", "paper_feed", "area_changes"
    articles, feed, changes = (
        read_table(spark, data["awkward"], name) for name in table_names
    )
    history = build_collection_history(articles, "article", feed, changes)
    assert history.collect()
    plan = history._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("ReusedExchange" in line and "journal" in line for line in plan)
