"""Test inverted-index matching against a brute-force sliding-window scan of every document."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from colophon.llm import decontamination
from colophon.llm.decontamination import (
    build_inverted_index,
    summarize_contamination,
    drop_contaminated,
    find_matches,
)
from colophon.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    terms,
    add_conflicting_columns,
)
from tests.samples import read_rows

ITEMS_SCHEMA = "item_id long, text string"


def _build_ngram_index(items: list[tuple], width: int) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = terms(text)
        for start in range(max(len(tokens) - width + 1, bool(tokens))):
            ngram_index[tuple(tokens[start : start + width])].add(item_id)
    return ngram_index


def _expected_report(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = _build_ngram_index(items, 10)
    report = []
    for doc_id, text, *_ in docs:
        tokens = terms(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        report.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    return report


@pytest.mark.parametrize("slop", [0, 2])
def test_exact_and_proximity_matches_with_small_vocabulary(spark, as_if_large, slop):
    rng = random.Random(slop)
    docs = [(n, " ".join(rng.choices("abcde", k=rng.randrange(80)))) for n in range(40)]
    items = [
        (n, " ".join(rng.choices("abcdef", k=rng.randrange(8)))) for n in range(25)
    ]
    matches_df = find_matches(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), width=4, slop=slop
    )
    expected = {
        (doc_id, item_id, start, start + len(ngram) - 1)
        for doc_id, text in docs
        for ngram, item_ids in _build_ngram_index(items, 4).items()
        for start in range(len(text))
        if text[2 * start :].startswith(" ".join(ngram))
        for item_id in item_ids
    }
    exact_df = matches_df.filter("exact").select(
        "doc.doc_id", "item_id", "first_word", "last_word"
    )
    assert_same_rows(exact_df, expected)
    assert matches_df.filter("NOT exact").isEmpty() == (slop == 0)


def test_materialized_index_finds_edited_passages_as_near_matches(spark):
    texts = [
        "x A, b-c d e!",
        "a b x c d e",
        "b a c d e",
        "a b x x x x x c d e",
        "a b c d x",
    ]
    docs_df = table(spark, list(enumerate(texts)))
    index_df = materialize(build_inverted_index(docs_df))
    assert index_df.count() == sum(len(terms(text)) for text in texts)
    matches_df = find_matches(
        docs_df, table(spark, [(7, "a b c d e")], ITEMS_SCHEMA), index=index_df
    )
    report_df = (
        summarize_contamination(docs_df, matches_df)
        .orderBy("doc_id")
        .drop("doc_id", "n_words")
    )
    assert collect_rows(report_df) == [
        (5, [7], []),
        (0, [], [7]),
        (0, [], [7]),
        (0, [], []),
        (0, [], []),
    ]


def test_handles_edge_cases_in_both_inputs_without_broadcast(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "broadcast_if_few", lambda df, n_rows: df)
    docs = [
        *EDGE_CASE_ROWS,
        (1, "la " * 20_000),
        (2, generate_text("unnamed item", 12)),
    ]
    items = [
        *[
            (9, generate_text("repeated row", 20)),
            (10, generate_text("repeated row", 20)),
        ]
        * 2,
        *[
            (1, None),
            (2, "..."),
            (3, "ÉA"),
            (4, "k"),
            (5, "la " * 12),
            (6, generate_text("no id", 70)),
        ],
        *[
            (7, generate_text("very long", 30_000)[-200:]),
            (None, generate_text("unnamed item", 12)),
        ],
        *[
            (8, generate_text("under the same id", 70)),
            (10, generate_text("repeated row", 70)),
        ],
    ]
    docs_df = add_conflicting_columns(table(spark, docs))
    benchmark_df = add_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = _expected_report(docs, items)
    report_df = decontamination.run_benchmark_overlap(spark, tmp_path)
    assert_same_rows(report_df.drop("n_near_items"), expected)

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    expected_clean = [doc[:2] for doc, row in zip(docs, expected) if not row[-1]]
    assert sort_rows(collect_rows(clean_df.select("doc_id", "text"))) == sort_rows(
        expected_clean
    )


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            table(spark, [(1, "a")]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_report_covers_every_document(spark, data):
    docs, items = (
        read_rows(data["small"], name) for name in ("documents", "benchmark")
    )
    expected = _expected_report(
        *([tuple(row.values()) for row in rows] for rows in (docs, items))
    )
    report_df = decontamination.run_benchmark_overlap(spark, data["small"])
    assert any(row[-1] for row in expected)
    assert_same_rows(report_df.drop("n_near_items"), expected)
