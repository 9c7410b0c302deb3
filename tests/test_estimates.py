"""Test that approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict
from statistics import mean

import pytest

from colophon.functions.years import DECADES
from colophon.plans import estimates
from colophon.plans.papers import read_conference_papers
from tests import models
from tests.compare import collect_rows


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request, data) -> str:
    return data[request.param]


def _build_graphs_by_decade(papers: list[dict]) -> dict[str, models.Graph]:
    return {
        d: models.build_coauthor_graph([p for p in papers if p["decade"] == d])
        for d in DECADES
    }


def test_approx_distinct_authors(spark, folder):
    paper_counts = Counter()
    authors = defaultdict(set)
    for paper in models.load_papers(folder):
        if paper["area"] and paper["decade"]:
            for key in [
                (a, d) for a in (paper["area"], "all") for d in (paper["decade"], "all")
            ]:
                paper_counts[key] += 1
                authors[key] |= paper["names"]
    expected = [
        (*k, paper_counts[k], pytest.approx(len(authors[k]), rel=0.03))
        for k in sorted(paper_counts)
    ]
    assert (
        sorted(collect_rows(estimates.run_approx_distinct_authors(spark, folder)))
        == expected
    )


def test_sketches_from_separate_batches_are_mergeable(spark, data):
    papers = read_conference_papers(spark, data["tiny"])
    batches = [
        estimates.author_sketches(papers.filter(f"yr % 2 = {parity}"))
        for parity in (0, 1)
    ]
    expected = estimates.roll_up_sketches(estimates.author_sketches(papers))
    merged = estimates.roll_up_sketches(batches[0].union(batches[1]))
    assert sorted(collect_rows(merged)) == sorted(collect_rows(expected))


def test_approx_avg_collaborators(spark, folder):
    papers = models.load_papers(folder)
    graphs = _build_graphs_by_decade(papers)
    degrees = defaultdict(dict)
    for paper in papers:
        if paper["decade"] and paper["area"] not in (None, "Unknown"):
            for name in paper["names"]:
                if degree := len(graphs[paper["decade"]][name]):
                    degrees[paper["decade"], paper["area"]][name] = degree
    expected = [
        (
            *key,
            len(author_degrees),
            pytest.approx(mean(author_degrees.values()), rel=0.01),
        )
        for key, author_degrees in sorted(degrees.items())
    ]
    assert (
        sorted(collect_rows(estimates.run_approx_avg_collaborators(spark, folder)))
        == expected
    )


def test_approx_degree_quantiles(spark, folder):
    graphs = _build_graphs_by_decade(models.load_papers(folder))
    rows = sorted(collect_rows(estimates.run_approx_degree_quantiles(spark, folder)))
    assert [row[:2] for row in rows] == [
        (d, p) for d in DECADES if graphs[d] for p in (50, 90, 99)
    ]
    for decade, percentile, n_authors, n_collab in rows:
        degrees = [len(neighbors) for neighbors in graphs[decade].values()]
        assert n_authors == len(degrees) and n_collab in degrees
        assert 100 * mean(degree <= n_collab for degree in degrees) >= percentile - 0.5
        assert 100 * mean(degree < n_collab for degree in degrees) <= percentile + 0.5


def test_approx_frequent_authors(spark, folder):
    exact_counts = Counter(
        name for paper in models.load_papers(folder) for name in paper["credits"]
    )
    total = exact_counts.total()
    rows = collect_rows(estimates.run_approx_frequent_authors(spark, folder))
    assert {row[0] for row in rows} >= {
        name for name, n in exact_counts.items() if 2000 * n >= total
    }
    for name, estimate, total_credits in rows:
        assert total_credits == total and exact_counts[name] >= 0.0004 * total
        assert 0 <= estimate - exact_counts[name] <= 0.00005 * total


def test_approx_frequent_authors_when_sketch_overflows(spark):
    authors_expr = (
        "array(if(id % 3 = 0, 'Hub', if(id % 100 = 1, '', string(id)))) AS authors"
    )
    papers = spark.range(300_000, numPartitions=6).selectExpr(authors_expr)
    rows = sorted(collect_rows(estimates.approx_frequent_authors(papers, 0.005, 0.001)))
    assert [row[0] for row in rows] == ["", "Hub"]
    assert 2_000 <= rows[0][1] <= 2_300 and 100_000 <= rows[1][1] <= 100_300
