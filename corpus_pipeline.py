"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the full output of the previous one, and all but the last preserve their input
columns. See each operator's docstring for edge cases. In short, the first stage drops null texts
and texts without words, the third removes duplicate rows, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from colophon.llm.bpe import Vocabulary, encode
from colophon.llm.decontamination import drop_contaminated
from colophon.llm.line_dedup import remove_duplicate_line_runs
from colophon.llm.near_duplicates import drop_near_duplicates
from colophon.llm.quality_model import fit_quality_model
from colophon.llm.site_quality import drop_low_quality
from colophon.llm.tables import read_corpus
from colophon.sources.scratch import frees_scratch, materialize


@frees_scratch
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic texts using a classifier fitted on `labels` and site quality."""
    model = fit_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, host=col("source"), path=col("lang"))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines after their first occurrence, and drop emptied documents."""
    return remove_duplicate_line_runs(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with any item in `benchmark`."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its `doc_id`, `n_tokens` and token `ids`."""
    return encode(docs, Vocabulary.load()).drop("packed")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_text),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is checkpointed as Parquet in the cluster's shared folder, so losing an
    executor recomputes at most part of one stage. A stage's input is released once it finishes.
    """
    return _after(STAGES, spark, sf_dir)


@frees_scratch
def _after(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    if not stages:
        return read_corpus(spark, sf_dir)
    *upstream_stages, (_, last_stage) = stages
    return materialize(
        last_stage(spark, _after(upstream_stages, spark, sf_dir), sf_dir)
    )
