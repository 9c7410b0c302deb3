"""Test the pipeline end to end on a corpus with one injected case per stage."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from colophon.llm.bpe import Vocabulary, decode
from colophon.llm.decontamination import run_benchmark_overlap
from colophon.llm.licenses import run_license_scan
from colophon.llm.quality_rules import run_quality_rules
from colophon.sources.scratch import Checkpoint
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)

requires_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR"
)


def _write_input_tables(
    spark, input_dir: Path, docs: list, labels: list, items: list
) -> str:
    docs_df = add_conflicting_columns(
        table(spark, docs).withColumn("n_chars", lit(None).cast("long"))
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    labels_df = table(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    table(spark, items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


@requires_tokenizer
def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean_rows = [
        (n, generate_text(n, 60 + n), "en", f"site{n % 3}") for n in range(60)
    ]
    # Deliberately corrupted documents.
    low_quality_rows = [
        (n, generate_text(n, 60).replace(" ", "### "), "en", f"site{n % 3}")
        for n in range(60, 80)
    ]
    unique_text = generate_text("fresh", 70)
    question = generate_text("question", 12)
    injected_rows = [
        (100, f"{clean_rows[1][1]}\n{unique_text}"),
        (101, clean_rows[2][1]),
        (102, f"{clean_rows[3][1]} kalo"),
        (103, f"{generate_text(103, 60)} {question}"),
    ]
    edge_rows = [row for row in EDGE_CASE_ROWS if row[0] != 9004]
    labels = [(n, int(n < 60), 0) for n in range(0, 80, 2)]
    input_dir = _write_input_tables(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + injected_rows + edge_rows,
        labels,
        [(0, question)],
    )

    def record_input_schema(stage):
        return lambda spark, docs_df, input_dir: input_schemas.append(
            docs_df.dtypes
        ) or stage(spark, docs_df, input_dir)

    input_schemas, stages = [], corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_input_schema(f)) for name, f in stages],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    tokens_df = corpus_pipeline.run(spark, input_dir)
    assert (
        len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
        and input_schemas == [input_schemas[0]] * 5
    )

    expected = [
        *clean_rows,
        (100, unique_text),
        *{row for row in edge_rows if words(row[1])},
    ]
    decoded_df = decode(tokens_df, Vocabulary.load()).select("doc_id", "text")
    assert sort_rows(collect_rows(decoded_df)) == sort_rows(row[:2] for row in expected)


@requires_tokenizer
def test_empty_inputs_produce_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, _write_input_tables(spark, tmp_path, [], [], [])
    ).isEmpty()


@pytest.mark.parametrize(
    "job", [run_license_scan, run_benchmark_overlap, run_quality_rules]
)
def test_rule_based_jobs_avoid_python_udfs_and_cross_joins(
    spark, data, capsys, monkeypatch, job
):
    original_init = Checkpoint.__init__
    monkeypatch.setattr(
        Checkpoint, "__init__", lambda self, df: df.explain() or original_init(self, df)
    )
    job(spark, data["tiny"]).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
