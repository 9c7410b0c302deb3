"""Remove duplicate runs of consecutive lines, detected by winnowing.

A run is *long* if it meets the minimum line count or word count. A line's window is the shortest
long run starting at that line, and the minimum line hash in a window is its fingerprint (Schleimer,
Wilkerson and Aiken, SIGMOD 2003). Every long run contains a full window, so all of its occurrences
share a fingerprint.

Each occurrence of a duplicate fingerprint is extended line by line in both directions. Matching
extensions are compared with the earliest occurrence only, never pairwise. Extensions are capped at
the maximum window length: subsequent fingerprints cover the rest, and the overlapping matches
together span the full run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from colophon.llm.documents import (
    pack_keyed_rows,
    select_keyed_texts,
    unpack_rows,
    join_document_results,
    remove_lines,
)
from colophon.llm.tables import read_corpus
from colophon.llm.text import WORD_PATTERN, let, trimmed
from colophon.operators.skew import lookup_join
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize

MIN_LINES, MIN_WORDS = 3, 50


@dataclass(frozen=True)
class _Winnowing:
    min_lines: int
    min_words: int

    @property
    def reach(self) -> int:
        """Maximum extension length in lines: one window, and at least 2 to span blank lines."""
        return max(self.min_lines, 2)

    def is_long(self, run: Column) -> Column:
        n_words = aggregate(run, lit(0), lambda acc, line: acc + line.n_words)
        return (size(run) >= self.min_lines) | (n_words >= self.min_words)

    def positions(self, lines: Column) -> Column:
        """Return each `fingerprint`, its context lines (`around`) and its index there (`centre`)."""

        def min_hash_index(line: Column) -> Column:
            runs = [
                F.slice(lines, line.place + 1, n) for n in range(1, self.min_lines + 1)
            ]
            return array_min(get(F.filter(array(*runs), self.is_long), 0)).place

        def build_position(index: Column) -> Column:
            centre = least(index, lit(self.reach - 1))
            return struct(
                lines[index].digest.alias("fingerprint"),
                centre.alias("centre"),
                F.slice(lines, index - centre + 1, centre + self.reach).alias("around"),
            )

        selected_indices = F.filter(
            transform(lines, min_hash_index), lambda index: index.isNotNull()
        )
        return transform(array_distinct(selected_indices), build_position)

    def extensions(self, context_lines: Column, centre: Column) -> Column:
        """Return the hash (`run`), `first` and `last` line of each long run through a position."""
        runs = [
            when(
                (centre >= n_before) & (centre + n_after < size(context_lines)),
                F.slice(context_lines, centre - n_before + 1, n_before + n_after + 1),
            )
            for n_before in range(self.reach)
            for n_after in range(self.reach - n_before)
        ]
        return transform(
            F.filter(array(*runs), self.is_long),
            lambda run: struct(
                xxhash64(run.digest, run.check).alias("run"),
                array_min(run.number).alias("first"),
                array_max(run.number).alias("last"),
            ),
        )


def _hash_lines(text: Column) -> Column:
    """Hash each non-blank line to 96 bits, with its line `number` and output index (`place`)."""
    hashed_lines = transform(
        transform(split(text, "\n"), trimmed),
        lambda line, line_number: struct(
            xxhash64(line).alias("digest"),
            F.hash(line).alias("check"),
            line_number.alias("number"),
            regexp_count(line, lit(WORD_PATTERN)).alias("n_words"),
        ),
    )
    non_blank_lines = F.filter(hashed_lines, lambda line: line.n_words > 0)
    return transform(
        non_blank_lines, lambda line, index: line.withField("place", index)
    )


@frees_scratch
def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the `doc` key and sorted line `numbers` of duplicate long runs, per document."""
    winnowing = _Winnowing(min_lines, min_words)
    fingerprints = let(_hash_lines(col("text")), winnowing.positions)
    positions = materialize(
        select_keyed_texts(docs).select("doc", inline(fingerprints))
    )
    duplicate_fingerprints = materialize(
        positions.groupBy("fingerprint").count().filter("count > 1")
    )
    candidates = lookup_join(positions, duplicate_fingerprints, ["fingerprint"], "semi")
    extensions = winnowing.extensions(col("around"), col("centre"))
    runs = materialize(candidates.select("doc", "fingerprint", inline(extensions)))

    join_keys = ["fingerprint", "run"]
    run_start = struct("doc", "first")
    earliest = runs.groupBy(*join_keys).agg(
        F.min(run_start).alias("earliest"), count("*").alias("n")
    )
    return materialize(
        lookup_join(runs, materialize(earliest.filter("n > 1")), join_keys)
        .filter(run_start > col("earliest"))
        .select("doc", explode(sequence("first", "last")).alias("number"))
        .groupBy("doc")
        .agg(sort_array(collect_set("number")).alias("numbers"))
    )


def remove_duplicate_line_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines or `min_words` words, keeping the first.

    Occurrences are ordered by `doc_id`, then by position in the document. Null ids sort first, and
    the text hash breaks ties. Lines are trimmed before comparison. Blank lines are ignored, and are
    removed only when they fall inside a removed run.

    A document that loses all its words is dropped. Null and empty texts are unchanged, and long
    texts are not truncated. Duplicate rows count as one document, so they all get the same result.
    The output has the same columns as `docs`, and only `text` is modified.
    """
    deduplicated = _deduplicate_lines(docs, min_lines, min_words)
    return unpack_rows(deduplicated.filter("kept"), text=col("text"))


def _deduplicate_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    joined = join_document_results(
        pack_keyed_rows(docs), find_repeated_runs(docs, min_lines, min_words)
    )
    deduplicated = joined.withColumn(
        "text", remove_lines(col("row.text"), col("numbers"))
    )
    return deduplicated.withColumn(
        "kept", col("numbers").isNull() | col("text").rlike(WORD_PATTERN)
    )


def run_line_dedup(
    spark: SparkSession,
    source: Source,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return each text with duplicate line runs removed, along with removal statistics.

    `kept` is false if the text lost all its words. See `remove_duplicate_line_runs` for the rules.
    """
    removed_lines = coalesce("numbers", array().cast("array<int>"))
    return _deduplicate_lines(read_corpus(spark, source), min_lines, min_words).select(
        "doc.doc_id",
        "text",
        removed_lines.alias("removed_lines"),
        size(removed_lines).cast("long").alias("n_removed_lines"),
        zeroifnull(length("row.text") - length("text"))
        .cast("long")
        .alias("n_removed_chars"),
        "kept",
    )
