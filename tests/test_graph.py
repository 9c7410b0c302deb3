"""Test the graph jobs against brute-force reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from colophon.functions.areas import NAMED_AREAS
from colophon.functions.years import DECADES
from colophon.graph import cores, diffusion, groups
from colophon.operators.blocs import PAIRS_PER_ENTRY_SETTING
from tests import models
from tests.compare import assert_same_rows, collect_rows
from tests.samples import write_team_tables


def _build_sample_graph_teams() -> list[list[str]]:
    """Build a star, path, cycle, triangle strip, two overlapping cliques and an isolated vertex."""
    return [
        *(["Hub", f"spoke{n}"] for n in range(30)),
        ["Hub", "chain0"],
        *([f"chain{n}", f"chain{n + 1}"] for n in range(12)),
        *([f"ring{n}", f"ring{(n + 1) % 9}"] for n in range(9)),
        *([f"strip{n}", f"strip{n + 1}", f"strip{n + 2}"] for n in range(8)),
        ["spoke1", "strip0"],
        [f"clique{n}" for n in range(20)] + ["spoke2"],
        [f"clique{n}" for n in range(12, 26)],
        ["Loner", "Loner"],
    ]


@pytest.fixture(params=["tiny", "awkward", "shapes", "shapes_in_blocs", "empty"])
def folder(request, data, settings, tmp_path) -> str:
    if request.param == "shapes_in_blocs":
        settings({PAIRS_PER_ENTRY_SETTING: "1"})
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    if request.param.startswith("shapes"):
        return write_team_tables(tmp_path, _build_sample_graph_teams())
    return data[request.param]


@pytest.fixture
def papers(folder) -> list[dict]:
    return models.load_papers(folder)


@pytest.fixture
def graph(papers) -> models.Graph:
    return models.build_coauthor_graph(papers)


def test_connected_components(spark, folder, graph):
    expected = [
        (n, min(component), len(component))
        for component in models.connected_components(graph)
        for n in component
    ]
    assert_same_rows(groups.run_coauthor_components(spark, folder), expected)


def test_network_growth(spark, folder, papers):
    expected = []
    for decade in DECADES:
        graph = models.build_coauthor_graph(
            [p for p in papers if p["decade"] and p["decade"] <= decade]
        )
        sizes = [len(component) for component in models.connected_components(graph)]
        n_edges = sum(map(len, graph.values())) // 2
        expected.append(
            (decade, len(graph), n_edges, len(sizes), max(sizes, default=0))
        )
    assert_same_rows(groups.run_network_growth(spark, folder), expected)


def test_communities_match_label_propagation(spark, folder, graph):
    graph = models.linked(graph)
    labels = {name: name for name in graph}
    for _ in range(10):
        labels = {n: models.commonest(labels[m] for m in graph[n] | {n}) for n in graph}
    communities = defaultdict(set)
    for name, label in labels.items():
        communities[label].add(name)
    expected = [
        (name, min(members), len(members))
        for members in communities.values()
        for name in members
    ]
    assert_same_rows(groups.run_research_communities(spark, folder), expected)


def test_core_numbers(spark, folder, graph):
    expected = [
        (name, len(graph[name]), k) for name, k in models.core_numbers(graph).items()
    ]
    assert_same_rows(cores.run_coauthor_core_numbers(spark, folder), expected)


def test_pagerank_is_within_one_percent(spark, folder, graph):
    graph = models.linked(graph)
    actual = {
        row[0]: row[1:]
        for row in collect_rows(diffusion.run_author_pagerank(spark, folder))
    }
    assert actual.keys() == graph.keys()
    if graph:
        adjacency = models.adjacency_matrix(graph)
        n = len(graph)
        exact = np.linalg.solve(
            np.eye(n) - 0.85 * adjacency / adjacency.sum(0), np.full(n, 0.15)
        )
        for name, score in zip(graph, exact):
            assert actual[name] == (len(graph[name]), pytest.approx(score, rel=0.01))


def test_propagated_area_scores_are_within_tolerance(spark, folder, papers, graph):
    rows = collect_rows(diffusion.run_spread_areas_to_venues(spark, folder))
    area_counts = defaultdict(Counter)
    venue_authors = defaultdict(set)
    for paper in papers:
        for name in paper["names"]:
            if paper["area"] in NAMED_AREAS:
                area_counts[name][paper["area"]] += 1
            elif paper.get("booktitle") is not None:
                venue_authors[paper["booktitle"]].add(name)
    assert {row[:2] for row in rows} == {
        (v, area) for v in venue_authors for area in NAMED_AREAS
    }
    if rows:
        adjacency = models.adjacency_matrix(graph)
        is_unlabeled = np.array([[name not in area_counts] for name in graph])
        seed_scores = [
            [area_counts[n][a] / max(area_counts[n].total(), 1) for a in NAMED_AREAS]
            for n in graph
        ]
        coefficients = (
            np.eye(len(graph))
            - 0.8 * is_unlabeled * adjacency / np.maximum(adjacency.sum(1), 1)[:, None]
        )
        exact = dict(zip(graph, np.linalg.solve(coefficients, seed_scores)))
        for venue, area, n_authors, score in rows:
            mean = np.mean(
                [exact[name][NAMED_AREAS.index(area)] for name in venue_authors[venue]]
            )
            assert (n_authors, score) == (
                len(venue_authors[venue]),
                pytest.approx(mean, abs=0.005),
            )
