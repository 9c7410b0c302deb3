"""Test that winnowing removes the same lines as a brute-force comparison of all line runs."""

import random
from string import whitespace

import pytest

from colophon.llm.line_dedup import remove_duplicate_line_runs, run_line_dedup
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)
from tests.samples import read_rows


def _brute_force_line_dedup(
    rows: list[tuple], min_lines: int = 3, min_words: int = 50
) -> list[tuple]:
    seen_runs, deduped_rows = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (n, line.strip(whitespace)) for n, line in enumerate(lines) if words(line)
        ]
        for start, (first, _) in enumerate(non_blank_lines):
            run, n_words = (), 0
            for last, line in non_blank_lines[start:]:
                run = (*run, line)
                n_words = n_words + len(words(line))
                if run in seen_runs and (len(run) >= min_lines or n_words >= min_words):
                    removed_indices.update(range(first, last + 1))
                seen_runs.add(run)
        remaining_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        if words(remaining_text) or not removed_indices:
            deduped_rows.append((doc_id, remaining_text))
    return deduped_rows


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 50), (5, 30)])
def test_random_line_sequences_match_brute_force(
    spark, as_if_large, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = [
        generate_text(n, length)
        for n, length in enumerate([1, 2, 3, 5, 8, 20, 25, 29, 49, 50])
    ]
    lines += ["", " ", f"  {lines[0]}\r"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(150)]
    rows += [(n, rows[7][1]) for n in range(150, 220)]
    deduped_df = remove_duplicate_line_runs(table(spark, rows), min_lines, min_words)
    assert sorted(
        collect_rows(deduped_df.select("doc_id", "text"))
    ) == _brute_force_line_dedup(rows, min_lines, min_words)


def test_detects_run_whose_lines_first_appear_separately(spark):
    texts = ["a\nx\nb\ny\nc", "p\na\nb\nc", "a\n\nb\nc\nq", "z\n" * 20_000]
    deduped_df = remove_duplicate_line_runs(
        table(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == [*texts[:2], "q", "z\n"]


def test_preserves_edge_case_rows_and_orders_null_ids_first(spark):
    docs_df = add_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (-5, "1\n2\n3"), (None, "1\n2\n3")])
    )
    deduped_df = remove_duplicate_line_runs(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(collect_rows(deduped_df)) == sort_rows(
        row for row in collect_rows(docs_df) if row[0] != -5
    )
    assert remove_duplicate_line_runs(table(spark, [])).isEmpty()


def test_report_covers_every_document(spark, data):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(data["small"], "documents")
    ]
    report = sorted(run_line_dedup(spark, data["small"]).collect())
    assert [
        (row.doc_id, row.text) for row in report if row.kept
    ] == _brute_force_line_dedup(rows)
    assert [len(row.text) + row.n_removed_chars for row in report] == [
        len(t) for _, t in rows
    ]
