"""Tests for the ML jobs: model quality on held-out papers and handling of degenerate input."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import numpy as np
import pytest

from colophon.functions.areas import AREA_RULE, NAMED_AREAS
from colophon.jobs import discover_jobs
from colophon.learning import (
    namesakes,
    paper_areas,
    recommendations,
    repeat_pairs,
    topics,
)
from colophon.operators.blocs import PAIRS_PER_ENTRY_SETTING
from colophon.operators.ordering import with_ordered_ids
from colophon.plans.papers import explode_authorships, read_papers
from colophon.sources.versioned import VersionedTable
from tests import models
from tests.compare import assert_same_rows, collect_rows
from tests.samples import at, write_tables

LEARNING_JOBS = {
    name: job for name, job in discover_jobs().items() if ".learning." in job.__module__
}


def _read_evaluation(spark, output) -> dict:
    return VersionedTable(spark, f"{output}/evaluation").read().first().asDict()


def _write_papers(folder, papers: list[dict]) -> str:
    kinds = ("article", "inproceedings")
    return write_tables(
        folder, **{k: [p for p in papers if p["kind"] == k] for k in kinds}
    )


def _is_in_training_period(paper: dict) -> bool:
    return paper["yr"] is not None and paper["yr"] <= 2014


@pytest.mark.parametrize("name", LEARNING_JOBS)
def test_empty_input_returns_no_rows(spark, data, name):
    assert collect_rows(LEARNING_JOBS[name](spark, data["empty"])) == []


@pytest.mark.parametrize("name", LEARNING_JOBS)
def test_handles_identical_papers(spark, tmp_path, name):
    duplicates = [(f"p{n}", "2012", ["Ann", "Bob"], "VLDB", "Trees") for n in range(6)]
    no_tokens = [(f"q{n}", "2013", ["Cy"], "Forum", "...") for n in range(6)]
    assert collect_rows(
        LEARNING_JOBS[name](
            spark, write_tables(tmp_path, inproceedings=duplicates + no_tokens)
        )
    )


def _run_and_check_predictions(spark, folder, output) -> list[tuple]:
    rows = collect_rows(paper_areas.run_predict_paper_area(spark, folder, output))
    papers = [p for p in models.load_papers(folder) if p["area"]]
    unseen = {
        p["_id"]: p["area"]
        for p in papers
        if p["area"] == "Unknown" or not _is_in_training_period(p)
    }
    assert sorted(row[:2] for row in rows) == sorted(unseen.items())
    assert all(
        predicted in NAMED_AREAS and 0.25 <= confidence <= 1
        for _, _, predicted, confidence in rows
    )
    return rows


def test_area_prediction_beats_majority_class_baseline(spark, data, tmp_path):
    rows = _run_and_check_predictions(spark, data["small"], tmp_path)
    held_out = [
        (area, predicted) for _, area, predicted, _ in rows if area != "Unknown"
    ]
    accuracy = mean(area == predicted for area, predicted in held_out)
    assert (
        accuracy
        >= max(Counter(area for area, _ in held_out).values()) / len(held_out) + 0.3
    )
    assert _read_evaluation(spark, tmp_path)["accuracy"] == pytest.approx(accuracy)


def test_area_prediction_covers_edge_case_papers(spark, data):
    _run_and_check_predictions(spark, data["awkward"], None)


@pytest.mark.parametrize(
    "venue, outcome", [("STOC", ("Theory", 1.0)), ("X", (None, None))]
)
def test_area_prediction_with_one_or_no_training_class(spark, tmp_path, venue, outcome):
    folder = write_tables(
        tmp_path, inproceedings=[("a", "2000", ["Ann"], venue, "Trees"), ("b",)]
    )
    assert ("b", "Unknown", *outcome) in collect_rows(
        paper_areas.run_predict_paper_area(spark, folder)
    )


def _get_coauthor_pairs(
    papers: list[dict], start_year: int, end_year: int
) -> set[tuple[str, str]]:
    years = range(start_year, end_year + 1)
    return {
        pair
        for p in papers
        if p["yr"] in years
        for pair in combinations(sorted(p["names"]), 2)
    }


def _run_and_check_pairs(spark, folder, output) -> list[tuple]:
    rows = collect_rows(
        repeat_pairs.run_predict_repeat_collaboration(spark, folder, output)
    )
    papers = models.load_papers(folder)
    future_pairs = _get_coauthor_pairs(papers, 2015, 2019)
    expected = [
        (*pair, pair in future_pairs)
        for pair in sorted(_get_coauthor_pairs(papers, 2010, 2014))
    ]
    assert sorted((a, b, repeated) for a, b, _, repeated in rows) == expected
    assert all(0 <= row[2] <= 1 for row in rows)
    return rows


def test_repeat_prediction_meets_auc_threshold(spark, data, tmp_path):
    rows = _run_and_check_pairs(spark, data["small"], tmp_path)
    pos_scores, neg_scores = (
        [row[2] for row in rows if row[3] == label] for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
    assert auc >= 0.66
    assert _read_evaluation(spark, tmp_path)["auc"] == pytest.approx(auc)


def test_repeat_prediction_covers_edge_case_pairs(spark, data, as_if_large):
    _run_and_check_pairs(spark, data["awkward"], None)


def test_repeat_prediction_does_not_leak_future_data(spark, data, tmp_path):
    train_dir = _write_papers(
        tmp_path, list(filter(_is_in_training_period, models.load_papers(data["tiny"])))
    )
    full_df, train_only_df = (
        repeat_pairs.run_predict_repeat_collaboration(spark, folder).drop("repeated")
        for folder in (data["tiny"], train_dir)
    )
    assert_same_rows(full_df, collect_rows(train_only_df))


def _group_venues_by_author(papers) -> dict[str, set[str]]:
    venues = defaultdict(set)
    for paper in papers:
        for name in paper["names"]:
            venues[name].add(paper["booktitle"])
    return venues


def _run_recommendations(
    spark, folder, output
) -> tuple[dict[str, list[str]], list[dict], list[dict]]:
    recommended = defaultdict(list)
    rows = collect_rows(recommendations.run_recommend_venues(spark, folder, output))
    for author, rank, venue in sorted(rows):
        recommended[author].append(venue)
        assert rank == len(recommended[author])
    papers = [p for p in models.load_papers(folder) if p.get("booktitle") is not None]
    return (
        recommended,
        list(filter(_is_in_training_period, papers)),
        [p for p in papers if (p["yr"] or 0) > 2014],
    )


def test_recommends_up_to_five_unseen_venues_per_author(
    spark, data, tmp_path, as_if_large
):
    recommended, train_papers, _ = _run_recommendations(
        spark, data["awkward"], tmp_path
    )
    seen = _group_venues_by_author(train_papers)
    assert recommended.keys() <= seen.keys()
    for author, author_venues in seen.items():
        unseen = {paper["booktitle"] for paper in train_papers} - author_venues
        assert (
            len(recommended[author])
            == len(unseen & set(recommended[author]))
            == min(5, len(unseen))
        )


def test_recommendations_beat_popularity_baseline(spark, data, tmp_path):
    recommended, train_papers, test_papers = _run_recommendations(
        spark, data["small"], tmp_path
    )
    seen = _group_venues_by_author(train_papers)
    new_venues = {
        a: venues - seen[a]
        for a, venues in _group_venues_by_author(test_papers).items()
        if a in seen
    }
    popular = [
        venue
        for venue, _ in Counter(p["booktitle"] for p in train_papers).most_common()
    ]
    hits = sum(bool(venues & set(recommended[a])) for a, venues in new_venues.items())
    baseline = {
        a: [venue for venue in popular if venue not in seen[a]][:5] for a in new_venues
    }
    assert hits >= 1.3 * sum(
        bool(venues & set(baseline[a])) for a, venues in new_venues.items()
    )
    metrics = _read_evaluation(spark, tmp_path)
    assert (metrics["n_authors"], metrics["n_hits"]) == (
        sum(map(bool, new_venues.values())),
        hits,
    )


def _run_and_check_clusters(spark, folder) -> dict[str, int]:
    rows = collect_rows(topics.run_cluster_venues(spark, folder))
    titled_papers = [p for p in models.load_papers(folder) if p["title"] is not None]
    paper_counts = Counter(
        p["booktitle"] for p in titled_papers if p.get("booktitle") is not None
    )
    assert sorted(row[:2] for row in rows) == sorted(
        item for item in paper_counts.items() if item[1] >= 5
    )
    assert {row[2] for row in rows} <= set(range(10))
    return {venue: cluster_id for venue, _, cluster_id in rows}


def test_venue_clusters_align_with_areas(spark, data):
    cluster_by_venue = _run_and_check_clusters(spark, data["small"])
    area_by_venue = {
        venue: area for area, venues in AREA_RULE.items() for venue in venues
    }
    same_cluster = defaultdict(list)
    for a, b in combinations(area_by_venue, 2):
        same_cluster[area_by_venue[a] == area_by_venue[b]].append(
            cluster_by_venue[a] == cluster_by_venue[b]
        )
    assert mean(same_cluster[True]) - mean(same_cluster[False]) >= 0.6


def test_clustering_covers_edge_case_venues(spark, data, tmp_path):
    _run_and_check_clusters(spark, data["awkward"])
    single_venue_papers = [(f"p{n}", None, None, "Forum", "") for n in range(5)]
    assert _run_and_check_clusters(
        spark, write_tables(tmp_path, inproceedings=single_venue_papers)
    )


def test_each_titled_paper_is_assigned_one_topic(spark, data, as_if_large):
    paper_counts = Counter()
    for topic, _, decade, area, n, _ in collect_rows(
        topics.run_title_topics(spark, data["awkward"])
    ):
        paper_counts[decade, area, topic == topics.NO_TOPIC] += n
    assert paper_counts == Counter(
        (p["decade"] or "none", p["area"] or "none", p["title"] in ("", "..."))
        for p in models.load_papers(data["awkward"])
        if p["title"] is not None
    )


def test_each_area_has_a_distinct_dominant_topic(spark, data):
    rows = collect_rows(topics.run_title_topics(spark, data["small"]))
    counts_by_area = defaultdict(Counter)
    share_totals = Counter()
    for topic, _, decade, area, n_papers, share in rows:
        counts_by_area[area][topic] += n_papers
        share_totals[decade, area] += share
    assert all(total == pytest.approx(1) for total in share_totals.values())
    top_topics = {area: counts_by_area[area].most_common(1)[0] for area in NAMED_AREAS}
    assert len({topic for topic, _ in top_topics.values()}) == len(NAMED_AREAS)
    assert all(
        n > counts_by_area[area].total() / 2 for area, (_, n) in top_topics.items()
    )


def test_disambiguates_authors_with_the_same_name(spark, data, tmp_path):
    papers = models.load_papers(data["small"])
    paper_counts = Counter(name for paper in papers for name in paper["names"])
    names = sorted(name for name, n in paper_counts.items() if 5 <= n <= 60)
    random.Random(7).shuffle(names)
    name_mapping = dict(zip(names[:80], names[80:160]))
    ground_truth = {}
    for paper in papers:
        paper["authors"] = [name_mapping.get(name, name) for name in paper["credits"]]
        for listed_name, person in zip(paper["authors"], paper["credits"]):
            ground_truth[paper["kind"], paper["_id"], listed_name] = person

    mentions = defaultdict(list)
    for row in collect_rows(
        namesakes.run_split_shared_names(spark, _write_papers(tmp_path, papers))
    ):
        mentions[row[2]].append((row[3], ground_truth[row[:3]]))

    def pairwise_accuracy(name):
        return mean(
            (a[0] == b[0]) == (a[1] == b[1]) for a, b in combinations(mentions[name], 2)
        )

    # A baseline that never splits a shared name has a pairwise accuracy of about 0.5.
    assert mean(map(pairwise_accuracy, name_mapping.values())) >= 0.75
    assert mean(map(pairwise_accuracy, names[160:])) >= 0.9


def test_each_mention_is_assigned_a_valid_person_id(spark, data, as_if_large):
    rows = collect_rows(namesakes.run_split_shared_names(spark, data["awkward"]))
    papers = models.load_papers(data["awkward"])
    assert sorted(row[:3] for row in rows) == sorted(
        (p["kind"], p["_id"], name) for p in papers for name in p["names"]
    )
    person_ids = defaultdict(set)
    for _, _, name, person_id, n_persons in rows:
        person_ids[name, n_persons].add(person_id)
    assert all(ids == set(range(1, n + 1)) for (_, n), ids in person_ids.items())


def _build_dense_papers(spark, folder):
    rng = random.Random(5)
    author_lists = [
        rng.sample(range(60), rng.choice([2, 2, 3, 3, 4, 6])) for _ in range(70)
    ]
    author_lists += [range(20, 50), range(45, 70), range(45, 70), range(69, 80)]
    years = ["1965", "2003", "2008", "2012", "2017"]
    rows = [
        (f"p{n}", years[n % 5], [f"N{m}" for m in author_ids])
        for n, author_ids in enumerate(author_lists)
    ]
    return read_papers(spark, write_tables(folder, article=rows))


def test_pair_features_match_without_exploding_oversized_lists(
    spark, tmp_path, settings
):
    papers = _build_dense_papers(spark, tmp_path)
    expected = collect_rows(repeat_pairs.build_pair_examples(papers, [2009, 2014], 5))
    settings({PAIRS_PER_ENTRY_SETTING: "1"})
    assert_same_rows(
        repeat_pairs.build_pair_examples(papers, [2009, 2014], 5), expected
    )


def test_mention_components_match_without_exploding_oversized_lists(
    spark, tmp_path, settings
):
    keys = ["kind", "_id", "author"]
    mentions = with_ordered_ids(
        explode_authorships(_build_dense_papers(spark, tmp_path)).select(keys), *keys
    )

    def compute_components() -> list[list[int]]:
        edges = [
            {"names": set(edge)}
            for edge in collect_rows(namesakes._build_coauthor_edges(mentions))
        ]
        return sorted(
            map(
                sorted,
                models.connected_components(
                    models.linked(models.build_coauthor_graph(edges))
                ),
            )
        )

    expected = compute_components()
    settings({PAIRS_PER_ENTRY_SETTING: "1"})
    assert compute_components() == expected


@pytest.mark.parametrize(
    "name",
    [
        "predict_repeat_collaboration",
        "split_shared_names",
        "stream_first_collaborations",
    ],
)
def test_handles_old_paper_with_450_million_author_pairs(spark, tmp_path, name):
    many_authors = [f"N{n}" for n in range(30_000)]
    pair = ["N1", "Zed"]
    event = (
        0,
        "insert",
        "article",
        "new",
        at(0),
        at(0),
        ("2025", ["N2", *pair], None, None, None),
    )
    articles = [("old", "1965", many_authors), ("recent", "2012", pair)]
    folder = write_tables(tmp_path, article=articles, paper_feed=[event])
    assert collect_rows(discover_jobs()[name](spark, folder))
