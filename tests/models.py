"""Naive pure-Python reference implementations of the jobs."""

import re
from collections import Counter, defaultdict

import numpy as np

from colophon.functions.areas import AREA_RULE
from tests.samples import read_rows

Graph = dict[str, set[str]]


def load_papers(folder: str) -> list[dict]:
    """Load both collections, adding `kind`, `yr`, `decade`, `area`, `credits` and `names`."""
    venue_to_area = {
        venue: area for area, venues in AREA_RULE.items() for venue in venues
    }
    papers = []
    for kind in ("article", "inproceedings"):
        for row in read_rows(folder, kind):
            year_match = re.fullmatch(r" *[+-]?[0-9]{1,9} *", row["year"] or "")
            yr = int(row["year"]) if year_match else None
            authors = [name for name in row["authors"] or [] if name is not None]
            row.update(kind=kind, yr=yr, credits=authors, names=set(authors))
            row["decade"] = (
                f"{yr // 10}0s" if year_match and 1950 <= yr <= 2019 else None
            )
            row["area"] = (
                venue_to_area.get(row["booktitle"], "Unknown")
                if "booktitle" in row
                else None
            )
            papers.append(row)
    return papers


def build_coauthor_graph(papers: list[dict]) -> Graph:
    graph = defaultdict(set)
    for paper in papers:
        for name in paper["names"]:
            graph[name] |= paper["names"] - {name}
    return dict(graph)


def linked(graph: Graph) -> Graph:
    return {name: neighbors for name, neighbors in graph.items() if neighbors}


def shortest_paths(graph: Graph, source: str) -> tuple[dict[str, int], Counter]:
    """Return the BFS distance and shortest-path count for each vertex reachable from `source`."""
    distance = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for name in queue:
        for neighbor in graph[name]:
            if neighbor not in distance:
                distance[neighbor] = distance[name] + 1
                queue.append(neighbor)
            if distance[neighbor] == distance[name] + 1:
                path_counts[neighbor] += path_counts[name]
    return distance, path_counts


def connected_components(graph: Graph) -> list[set[str]]:
    components, visited = [], set()
    for name in graph:
        if name not in visited:
            components.append(set(shortest_paths(graph, name)[0]))
            visited |= components[-1]
    return components


def core_numbers(graph: Graph) -> dict[str, int]:
    """Compute core numbers by repeatedly removing vertices of degree <= k, for increasing k."""
    cores, remaining, k = {}, set(graph), 0
    while remaining:
        to_remove = {name for name in remaining if len(graph[name] & remaining) <= k}
        cores.update(dict.fromkeys(to_remove, k))
        remaining -= to_remove
        k += not to_remove
    return cores


def adjacency_matrix(graph: Graph) -> np.ndarray:
    return np.array(
        [[other in graph[name] for other in graph] for name in graph], dtype=float
    )


def betweenness(graph: Graph) -> dict[str, float]:
    """Compute each author's normalized betweenness centrality from all-pairs shortest paths."""
    bfs_results = [shortest_paths(graph, name) for name in graph]
    distance = np.array(
        [[d.get(name, np.inf) for name in graph] for d, _ in bfs_results]
    )
    path_counts = np.array(
        [[c[name] for name in graph] for _, c in bfs_results], dtype=float
    )
    n, centrality = len(graph), {}
    for v, name in enumerate(graph):
        on_path = (np.add.outer(distance[v], distance[v]) == distance) & (
            path_counts > 0
        )
        on_path[v, :] = on_path[:, v] = False
        fractions = (
            np.outer(path_counts[v], path_counts[v])[on_path] / path_counts[on_path]
        )
        centrality[name] = float(fractions.sum()) / max((n - 1) * (n - 2), 1)
    return centrality


def brandes_betweenness(graph: Graph) -> dict[str, float]:
    """Compute `betweenness` with Brandes' algorithm, which scales to thousands of authors."""
    vertex_ids = {name: i for i, name in enumerate(graph)}
    n = len(graph)
    src, dst = np.array(
        [(vertex_ids[a], vertex_ids[b]) for a in graph for b in graph[a]]
    ).T.copy()
    degrees = np.bincount(src)
    centrality = np.zeros(n)
    end_offsets = np.cumsum(degrees)
    for source in range(n):
        path_counts = np.zeros(n)
        frontier = np.array([source])
        level_edges = []
        path_counts[source] = 1
        while len(frontier):
            sizes = degrees[frontier]
            edges = np.repeat(
                end_offsets[frontier] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            edges = edges[path_counts[dst[edges]] == 0]
            level_edges.append((src[edges], dst[edges]))
            new_counts = np.bincount(dst[edges], path_counts[src[edges]], n)
            path_counts = path_counts + new_counts
            frontier = np.flatnonzero(new_counts)
        dependency = np.zeros(n)
        for a, b in reversed(level_edges[1:]):
            dependency += np.bincount(
                a, path_counts[a] / path_counts[b] * (1 + dependency[b]), n
            )
        centrality += dependency
    return dict(zip(graph, centrality / ((n - 1) * (n - 2))))


def modularity(graph: Graph, labels: dict[str, str]) -> float:
    total_degree = sum(map(len, graph.values()))
    internal_degree = sum(
        labels[name] == labels[other] for name in graph for other in graph[name]
    )
    volumes = Counter()
    for name, neighbors in graph.items():
        volumes[labels[name]] += len(neighbors)
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def commonest(values) -> str:
    """Return the most frequent value, breaking ties by the smallest value."""
    return min(Counter(values).items(), key=lambda item: (-item[1], item[0]))[0]
