"""Rule-based quality filters on word and line statistics, with per-host boilerplate removal."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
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
from colophon.llm.text import (
    WORD_PATTERN,
    let,
    count_covered_positions,
    span,
    trimmed,
    words,
)
from colophon.operators.skew import lookup_join
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-document quality checks and boilerplate detection.

    Attributes:
        min_words: A text with fewer words fails.
        max_repeat_percent: A text fails if a higher percentage of its words is in repeated trigrams.
        max_documents: A line that appears in more documents of one host is boilerplate.
        max_share: A line that appears in a larger fraction of a host's documents is boilerplate.
        min_documents: Minimum number of documents containing a line for `max_share` to apply.
        min_kept_percent: A text that retains a lower percentage of its words after boilerplate
            removal is flagged as `depleted`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_documents: int = 25
    max_share: float = 0.05
    min_documents: int = 4
    min_kept_percent: int = 50


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the `QUALITY_METRICS` for a text, all 0 if the text is null.

    The metrics count words, characters in words, markup symbols, non-blank lines that duplicate an
    earlier line, and words covered by trigrams that occur more than once in the text.
    """
    non_null_text = coalesce(text, lit(""))
    lines = F.filter(split(non_null_text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(tokens: Column) -> Column:
        values = (
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(non_null_text, lit(_SYMBOL_PATTERN)),
            let(lines, lambda lines: size(lines) - size(array_distinct(lines))),
            _count_repeated_words(tokens),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(QUALITY_METRICS, values)
            )
        )

    return let(words(non_null_text), build_metrics)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting groups equal n-grams in O(n log n), even if a text repeats a single word. Integers sort
    much faster than strings, so the words are compared only for n-grams with a duplicate hash.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_REPEAT_NGRAM_SIZE)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def decode_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    entries = transform(
        sequence(lit(0), size(tokens) - _REPEAT_NGRAM_SIZE), encode_ngram
    )
    candidates = _filter_duplicate_entries(entries, lambda entry: shiftright(entry, 32))
    repeated = _filter_duplicate_entries(
        transform(candidates, decode_ngram), lambda ngram: ngram.words
    )
    spans = transform(
        repeated, lambda ngram: span(ngram.start, ngram.start + _REPEAT_NGRAM_SIZE - 1)
    )
    return when(
        size(tokens) > _REPEAT_NGRAM_SIZE, count_covered_positions(spans)
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep entries whose `key` occurs more than once. `key` must be their leading sort key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: key(entry).isin(
                *(key(get(sorted_entries, index + n)) for n in (-1, 1))
            ),
        )

    return let(sort_array(entries), filter_adjacent_duplicates)


def _line_hash(line: Column) -> Column:
    """Hash a line by its lowercased letters, if it has any, to ignore varying dates and counters."""
    letters = regexp_replace(lower(line), _NON_LETTER_PATTERN, "")
    return xxhash64(when(line.rlike(r"\p{L}"), letters).otherwise(trimmed(line)))


@frees_scratch
def find_boilerplate(
    docs: DataFrame, host: Column, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the boilerplate line `numbers` and `n_removed_words` per `doc` and hashed `host`."""
    texts = select_keyed_texts(docs, xxhash64(host).alias("host"))
    lines = materialize(
        texts.select(
            "doc", "host", posexplode(split("text", "\n")).alias("number", "line")
        )
        .filter(col("line").rlike(WORD_PATTERN))
        .withColumn("n_words", regexp_count("line", lit(WORD_PATTERN)))
        .withColumn("line", _line_hash(col("line")))
    )
    n_texts = count_distinct("doc.digest")
    host_counts = materialize(lines.groupBy("host").agg(n_texts.alias("n_hosted")))
    line_counts = lines.groupBy("host", "line").agg(n_texts.alias("n"))
    exceeds_max_docs = col("n") > limits.max_documents
    meets_min_docs = col("n") >= limits.min_documents
    exceeds_max_share = meets_min_docs & (col("n") > limits.max_share * col("n_hosted"))
    candidates = lookup_join(
        materialize(line_counts.filter(exceeds_max_docs | meets_min_docs)),
        host_counts,
        ["host"],
    )
    boilerplate_lines = materialize(
        candidates.filter(exceeds_max_docs | exceeds_max_share).select("host", "line")
    )
    return materialize(
        lookup_join(lines, boilerplate_lines, ["host", "line"], "semi")
        .distinct()
        .groupBy("doc", "host")
        .agg(
            sort_array(collect_list("number")).alias("numbers"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )


def apply_quality_rules(
    docs: DataFrame, host: Column, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove per-host boilerplate lines from each row of `docs` and flag whether it is `kept`.

    Adds the `QUALITY_METRICS` of the full original text, `base_failed` if they violate `limits`,
    `n_removed_lines`, `n_removed_words`, and `depleted` if too few words remain. A row is kept
    unless it failed or is depleted. A value equal to a threshold passes.

    Documents are counted by distinct text, so copies and duplicate rows never turn their own lines
    into boilerplate, and all get the same result. Null hosts are treated as one host, and ids may
    be null. A null or empty text is unchanged, has no words and fails. Texts are shuffled only if
    the caller reads `text`.
    """
    extra_columns = xxhash64(host).alias("host"), compute_text_metrics(
        col("text")
    ).alias("measures")
    joined = join_document_results(
        pack_keyed_rows(docs, *extra_columns),
        find_boilerplate(docs, host, limits),
        "host",
    )
    metrics = col("measures")
    n_removed = zeroifnull("n_removed_words")
    is_repetitive = (
        100 * metrics.n_repeat_words > limits.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < limits.min_words) | is_repetitive
    depleted = (
        100 * (metrics.n_words - n_removed) < limits.min_kept_percent * metrics.n_words
    )
    return unpack_rows(
        joined,
        text=remove_lines(col("row.text"), col("numbers")),
        **{name: metrics[name] for name in QUALITY_METRICS},
        base_failed=base_failed,
        kept=~base_failed & ~depleted,
        n_removed_lines=zeroifnull(array_size("numbers")).cast("long"),
        n_removed_words=n_removed,
        depleted=depleted,
    )


def run_quality_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quality metrics and flag short, repetitive and mostly boilerplate documents."""
    evaluated = apply_quality_rules(read_corpus(spark, source), host=col("source"))
    boilerplate_columns = ("n_removed_lines", "n_removed_words", "depleted")
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", *boilerplate_columns
    )
