"""Benchmark contamination detection using a positional inverted index.

The index holds a posting for every word of every document. Each benchmark n-gram window is looked
up by its two rarest terms: their posting lists are shifted by the terms' offsets in the window and
intersected, so the long posting lists of common words are never shuffled. Candidates are then
verified against the actual words, so the result is exact even though the index stores only hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from colophon.llm.documents import (
    select_keyed_texts,
    select_filter_keys,
    exclude_documents,
)
from colophon.llm.tables import read_corpus
from colophon.llm.text import TERM_PATTERN, let, count_covered_positions, span, terms
from colophon.operators.counting import count_by
from colophon.operators.sizing import broadcast_if_few
from colophon.operators.skew import lookup_join
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize

WINDOW_WORDS, SLOP = 10, 2

# Postings are joined within position buckets, so the join stays linear for heavily repeated words.
_POSITION_BUCKET_SIZE = 32


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Build one posting per word: its `term` hash, document key hash (`holder`) and `position`.

    Each partition is an index segment sorted by term, so no shuffle is needed. Persist the index
    once to search the same documents against any number of benchmarks.
    """
    doc_hash = xxhash64("doc").alias("holder")
    return (
        select_keyed_texts(docs)
        .select(doc_hash, "text")
        .select("holder", posexplode(terms(col("text"))).alias("position", "word"))
        .select(F.hash("word").alias("term"), "holder", "position")
        .sortWithinPartitions("term")
    )


@frees_scratch
def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    slop: int = SLOP,
    index: DataFrame | None = None,
) -> DataFrame:
    """Find every span where a `doc` matches a `width`-word window of a benchmark `item_id`.

    Full texts are tokenized with `terms`. A match spans `first_word` to `last_word` (zero-based).
    It is either `exact` or a proximity match, where each word of the window is within `slop`
    positions of its expected position relative to the rarest word. `index` is an optional
    materialized `build_inverted_index(docs)`.

    An item shorter than `width` forms a single window. Null or empty items have no windows, and
    null or empty documents match nothing. Ids may be null. Duplicate rows on either side match once.
    """
    index = materialize(build_inverted_index(docs)) if index is None else index
    windows = materialize(_build_ngram_windows(benchmark, width))
    candidates = materialize(_intersect_postings(index, windows, slop))

    def add_excerpts(padded_words: Column) -> Column:
        return transform(
            "places",
            lambda candidate: candidate.withField(
                "excerpt",
                F.slice(
                    padded_words,
                    candidate.start + slop + 1,
                    candidate.length + 2 * slop,
                ),
            ),
        )

    padded_words = concat(array_repeat(lit(""), 2 * slop), terms(col("text")))
    excerpts = materialize(
        select_keyed_texts(docs)
        .withColumn("holder", xxhash64("doc"))
        .join(select_filter_keys(candidates, "holder"), "holder", "semi")
        .join(candidates, "holder")
        .select("doc", inline(let(padded_words, add_excerpts)))
    )
    missing_words = F.filter(
        "words",
        lambda word, i: ~array_contains(F.slice("excerpt", i + 1, 2 * slop + 1), word),
    )
    match_length = least("length", size("excerpt") - slop)
    return materialize(
        lookup_join(excerpts, windows, ["window"])
        .filter(size(missing_words) == 0)
        .select(
            "doc",
            "item_id",
            greatest("start", lit(0)).alias("first_word"),
            (col("start") + match_length - 1).alias("last_word"),
            (F.slice("excerpt", slop + 1, col("length")) == col("words")).alias(
                "exact"
            ),
        )
        .distinct()
    )


def _build_ngram_windows(benchmark: DataFrame, width: int) -> DataFrame:
    def to_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return when(
            size(words) > 0,
            transform(starts, lambda start: F.slice(words, start, width)),
        )

    windows = benchmark.select(
        "item_id", explode(let(terms(col("text")), to_ngrams)).alias("words")
    )
    return windows.distinct().withColumn("window", xxhash64("words"))


def _select_probe_terms(
    index: DataFrame, query_terms: DataFrame, n_query_terms: int
) -> DataFrame:
    """Select each `window`'s rarest `term`, its `second` rarest, and the position `gap` between them.

    Windows containing a term that is missing from the index are dropped.
    """
    vocabulary = broadcast_if_few(query_terms.select("term").distinct(), n_query_terms)
    frequencies = materialize(
        count_by(index.join(vocabulary, "term", "semi"), ["term"], "n")
    )
    terms_with_counts = lookup_join(query_terms, frequencies, ["term"], "left")
    entry = struct(zeroifnull("n").alias("n"), "term", "offset")
    ranked = terms_with_counts.groupBy("window").agg(
        sort_array(collect_set(entry)).alias("terms")
    )
    rarest = col("terms")[0]
    second_rarest = coalesce(get("terms", 1), rarest)
    return ranked.filter(rarest.n > 0).select(
        "window",
        size("terms").alias("length"),
        rarest.offset.alias("offset"),
        rarest.term.alias("term"),
        second_rarest.term.alias("second"),
        (second_rarest.offset - rarest.offset).alias("gap"),
    )


def _intersect_postings(index: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    """Collect the candidate matches (`places`) for each document hash (`holder`).

    A candidate is a position where a window's two rarest terms are the expected distance apart,
    within `slop`.
    """
    window_words = windows.select("window", posexplode("words").alias("offset", "word"))
    query_terms = window_words.select("window", "offset", F.hash("word").alias("term"))
    n_query_terms = query_terms.count()
    probes = materialize(_select_probe_terms(index, query_terms, n_query_terms))

    def select_probe_keys(*columns: str) -> DataFrame:
        return broadcast_if_few(probes.select(*columns).distinct(), n_query_terms)

    def to_bucket(position: Column) -> Column:
        return floor(position / _POSITION_BUCKET_SIZE)

    expected_position = col("position") + col("gap")
    buckets = sequence(
        to_bucket(expected_position - slop), to_bucket(expected_position + slop)
    )
    first_postings = index.join(select_probe_keys("term", "second", "gap"), "term")
    second_postings = (
        index.withColumnsRenamed({"term": "second", "position": "found"})
        .join(select_probe_keys("second"), "second", "semi")
        .withColumn("stretch", to_bucket(col("found")))
    )
    start = (col("position") - col("offset")).alias("start")
    return (
        first_postings.withColumn("stretch", explode(buckets))
        .join(second_postings, ["holder", "second", "stretch"])
        .filter(F.abs(col("found") - expected_position) <= slop)
        .join(broadcast_if_few(probes, n_query_terms), ["term", "second", "gap"])
        .filter(start >= -slop)
        .groupBy("holder")
        .agg(collect_set(struct("window", start, "length")).alias("places"))
    )


def summarize_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize the output of `find_matches` for each row of `docs`, including duplicates.

    `n_hit` is how many of a document's `n_words` are covered by exact matches, and `item_ids` lists
    the items matched. `near_item_ids` lists items with only proximity matches. An item with a null
    id counts towards `n_hit` but is not listed.
    """
    is_exact = col("exact")
    matches_by_doc = matches.groupBy("doc").agg(
        collect_set(when(is_exact, span(col("first_word"), col("last_word")))).alias(
            "spans"
        ),
        collect_set(when(is_exact, col("item_id"))).alias("exact_ids"),
        collect_set("item_id").alias("all_ids"),
    )
    n_words = regexp_count("text", lit(TERM_PATTERN)).cast("long").alias("n_words")
    near_ids = array_except("all_ids", "exact_ids")
    return (
        select_keyed_texts(docs)
        .select("doc", n_words)
        .join(matches_by_doc, "doc", "left")
        .select(
            "doc.doc_id",
            "n_words",
            coalesce(count_covered_positions(col("spans")), lit(0)).alias("n_hit"),
            coalesce(sort_array("exact_ids"), array()).alias("item_ids"),
            coalesce(sort_array(near_ids), array()).alias("near_item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of `docs` that have an exact benchmark match, leaving the rest unchanged."""
    return exclude_documents(docs, find_matches(docs, benchmark, width, slop=0))


def run_benchmark_overlap(
    spark: SparkSession, source: Source, width: int = WINDOW_WORDS, slop: int = SLOP
) -> DataFrame:
    """Count the words in each document that overlap with benchmark passages."""
    docs = read_corpus(spark, source)
    matches = find_matches(docs, read_corpus(spark, source, "benchmark"), width, slop)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return summarize_contamination(docs, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_item_ids").cast("long").alias("n_near_items"),
    )
