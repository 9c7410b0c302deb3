"""Test text metrics against a pure Python reference, and boilerplate removal on synthetic sites."""

from collections import Counter

from pyspark.sql.functions import col

from colophon.llm.quality_rules import (
    QUALITY_METRICS,
    QualityThresholds,
    apply_quality_rules,
    run_quality_rules,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)
from tests.samples import read_rows


def _expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_computes_metrics_for_edge_case_rows(spark):
    repeated_text = generate_text("half", 15)
    texts = ["a a a", "a a a a", "a b\na b\n\n\na b \n<|>", "x " * 50_000]
    texts += [generate_text(1, 49), generate_text(1, 50)]
    rows = [
        *enumerate(texts),
        (7, f"{repeated_text} {repeated_text} {generate_text(2, 30)}"),
        *EDGE_CASE_ROWS,
    ]
    result_df = apply_quality_rules(
        add_conflicting_columns(table(spark, rows)), col("source")
    )
    expected = [
        (*row[:2], *_expected_metrics(row[1]), not _expected_metrics(row[1])[-1], "doc")
        for row in rows
    ]
    columns = ["doc_id", "text", *QUALITY_METRICS, "base_failed", "kept", "doc"]
    assert_same_rows(result_df.select(columns), expected)
    assert apply_quality_rules(table(spark, []), col("source")).isEmpty()


def test_lines_are_counted_per_host_and_distinct_text(spark, as_if_large):
    notice = generate_text("notice", 60)
    bodies = [generate_text(n, 62) for n in range(8)]
    rows = [
        *(
            (n, f"{bodies[n]}\n{notice.upper()}, {1990 + n}!", None, "a")
            for n in range(3)
        ),
        (3, f"{notice}\n\nlittle else", None, "a"),
        *((n, f"{notice}\n{bodies[n]}", None, None) for n in range(4, 7)),
        *((n, bodies[7], None, "b") for n in range(7, 60)),
    ]
    result_df = apply_quality_rules(
        table(spark, rows), col("source"), QualityThresholds(max_documents=3)
    )
    expected = [(n, bodies[n], 1, True) for n in range(3)] + [
        (3, "\nlittle else", 1, False)
    ]
    expected += [(*row[:2], 0, True) for row in rows[4:]]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed_lines", "kept"), expected
    )


def test_boilerplate_threshold_depends_on_fraction_of_host_documents(spark):
    expected_removed = {"small": 4, "large": 0}
    rows = [
        (n, f"Menu\n{generate_text(n, 9)}", None, host)
        for n in range(4)
        for host in expected_removed
    ]
    rows += [(n, generate_text(n, 9), None, "large") for n in range(4, 80)]
    result_df = apply_quality_rules(table(spark, rows), col("source"))
    assert (
        dict(collect_rows(result_df.groupBy("source").sum("n_removed_lines")))
        == expected_removed
    )


def test_computes_metrics_for_every_document(spark, data):
    docs = read_rows(data["small"], "documents")
    report_df = run_quality_rules(spark, data["small"])
    expected = [(doc["doc_id"], *_expected_metrics(doc["text"])) for doc in docs]
    assert_same_rows(report_df.select(report_df.columns[:7]), expected)
    assert report_df.filter("NOT base_failed AND NOT kept").count() < len(docs) / 100
