"""Test near-duplicate groups against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode

from colophon.llm import near_duplicates
from colophon.llm.minhash import MinHashConfig
from colophon.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests import models
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    sort_rows,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)
from tests.samples import read_rows


def _build_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def _brute_force_duplicate_groups(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = {
        doc_id: set(map(hash, _build_shingles(text, width))) for doc_id, text in rows
    }
    graph = {doc_id: set() for doc_id in shingle_sets}
    for (a, first), (b, second) in combinations(shingle_sets.items(), 2):
        if first and 100 * min(len(first), len(second)) >= 80 * max(
            len(first), len(second)
        ):
            overlap = len(first & second)
            if 100 * overlap >= 80 * (len(first) + len(second) - overlap):
                graph[a].add(b)
                graph[b].add(a)
    return [
        (n, len(shingle_sets[n]), min(group))
        for group in models.connected_components(graph)
        for n in group
    ]


def _find_duplicate_groups(spark, rows: list[tuple], width: int):
    groups_df = find_near_duplicates(table(spark, rows), MinHashConfig(width))
    return groups_df.select(
        "doc.doc_id", "n_shingles", groups_df.keeper.doc_id.alias("keeper_id")
    )


def _apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["", "the", f"w{rng.random()}"])
    return " ".join(tokens)


@pytest.mark.parametrize("width", [1, 4, 5])
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(width):
    texts = [
        *(row[1] for row in EDGE_CASE_ROWS),
        "a",
        "A b",
        "a b c d",
        "b a c d",
        "a " * 9,
        "a b c d e",
    ]
    hashed_sets = [
        set(hashes)
        for hashes in MinHashConfig(width).shingle_sets(pa.array(texts)).to_pylist()
    ]
    reference_sets = [_build_shingles(text, width) for text in texts]
    expected_overlaps = [len(a & b) for a in reference_sets for b in reference_sets]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == expected_overlaps


def test_clusters_chains_and_threshold_ties_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    base_text = generate_text("cloud", 120)
    chain_words = generate_text("chain", 700).split()
    texts = [base_text] * 150 + [
        _apply_random_edits(rng, base_text, rng.randrange(1, 9)) for _ in range(250)
    ]
    # These texts match only an outlier of the cluster, which is usually in a different block.
    texts += [_apply_random_edits(rng, text, 2) for text in texts[150:250]]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    numbers = [str(n) for n in range(200)]
    texts += [
        " ".join(part)
        for part in (numbers[:7], numbers[:8], numbers[9:91], numbers[9:112])
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_same_rows(
        _find_duplicate_groups(spark, rows, 4), _brute_force_duplicate_groups(rows, 4)
    )


def test_work_scales_linearly_with_near_duplicate_count(spark, monkeypatch):
    original_merge = near_duplicates._merged
    block_sizes = []

    def merge_spy(df, *args):
        block_sizes.extend(
            row["count"] for row in df.groupBy("hub", "block").count().collect()
        )
        return original_merge(df, *args)

    monkeypatch.setattr(near_duplicates, "_merged", merge_spy)
    rng = random.Random(1)
    base_text = generate_text("copied", 200)
    base_texts = [base_text, _apply_random_edits(rng, base_text, 10)]
    rows = [(n, _apply_random_edits(rng, base_texts[n % 2], 1)) for n in range(4000)]
    assert {
        (row[0] % 2, row[2])
        for row in collect_rows(_find_duplicate_groups(spark, rows, 5))
    } == {(0, 0), (1, 1)}
    assert sum(block_sizes) < 4 * len(rows) and max(block_sizes) < 200


@pytest.mark.parametrize("n_texts", [200, 1000])
def test_shingles_of_weakly_similar_texts_are_not_replicated_per_hub(
    spark, monkeypatch, n_texts
):
    original_materialize = near_duplicates.materialize
    novel_counts = []

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "novel" in materialized_df.columns:
            novel_counts.append(materialized_df.select(explode("novel")).count())
        return materialized_df

    monkeypatch.setattr(near_duplicates, "materialize", materialize_spy)
    # Synthetic copies of one text, most edited too heavily to reach the similarity threshold.
    rng = random.Random(2)
    base_text = generate_text("loose", 200)
    rows = [
        (n, _apply_random_edits(rng, base_text, rng.randrange(4, 9)))
        for n in range(n_texts)
    ]
    rows += [(n_texts + n, _apply_random_edits(rng, text, 4)) for n, text in rows[::10]]
    expected = _brute_force_duplicate_groups(rows, 5)
    assert_same_rows(_find_duplicate_groups(spark, rows, 5), expected)
    assert 0 < max(novel_counts) < sum(n_shingles for _, n_shingles, _ in expected) / 3


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    short_text = generate_text("pair", 60)
    duplicates = [(1, long_text + " more"), (None, short_text), (8, "A b")]
    docs_df = add_conflicting_columns(
        table(
            spark, [*EDGE_CASE_ROWS, *duplicates, (5, short_text), (7, "a\tB"), (9, "")]
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(collect_rows(deduped_df)) == sort_rows(
        r for r in set(collect_rows(docs_df)) if r[:2] not in duplicates
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_assigns_every_document_to_its_connected_component(spark, data):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(data["small"], "documents")
    ]
    expected = [
        (*row, row[0] == row[2]) for row in _brute_force_duplicate_groups(rows, 4)
    ]
    assert_same_rows(
        near_duplicates.run_near_duplicates(spark, data["small"]), expected
    )
