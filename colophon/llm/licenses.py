"""License detection using an ordered catalog of signature rules."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    flatten,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from colophon.llm.documents import select_keyed_texts
from colophon.llm.license_rules import BASE_RULES, RULES, LicenseRule
from colophon.llm.tables import read_corpus
from colophon.llm.text import let, terms
from colophon.operators.skew import lookup_join
from colophon.sources.catalog import Source
from colophon.sources.scratch import materialize

_RULE_CATALOG_SCHEMA = """array<struct<
    keywords array<string>,
    pattern string,
    rule struct<number int, label string, priority int, confidence double>
>>"""


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Scan documents for licenses, returning `doc_id`, `n_words`, `detections`, `labels` and `score`.

    A rule runs on the `terms` of the full text, and only if they include one of its keywords. Each
    detection has a zero-based `first_word` and `last_word`, its `rule` as an index into `rules`,
    and that rule's `label` and `confidence`. It is `suppressed` if it overlaps a higher-priority
    detection or is contained in one of equal priority; for identical spans, the earlier rule wins.
    `labels` and `score` (the highest confidence, or 0) come from unsuppressed detections only.

    A null or empty text has no words and no detections. Ids may be null, and duplicate rows are
    preserved. Only counts and positions are shuffled, never texts, and only matches are sorted.
    """
    scan_columns = inline(
        array(let(terms(col("text")), lambda words: _apply_rules(words, rules)))
    )
    # A materialized row id distinguishes duplicate rows, so the join can spread them across partitions.
    row_id = monotonically_increasing_id()
    scanned = materialize(
        select_keyed_texts(docs)
        .select("doc", scan_columns)
        .withColumn("serial", row_id)
    )
    detections = materialize(
        _resolve_detections(scanned.select("doc", inline("matches")).distinct(), rules)
    )
    return lookup_join(scanned.drop("matches"), detections, ["doc"], "left").select(
        "doc.doc_id",
        "n_words",
        coalesce("detections", array()).alias("detections"),
        coalesce("labels", array()).alias("labels"),
        zeroifnull("score").alias("score"),
    )


def _resolve_detections(matches: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Resolve overlapping matches and aggregate `detections`, `labels` and `score` per `doc`."""
    cumulative_window = Window.partitionBy("doc", "rule.number").orderBy("ordinal")
    end = F.sum(col("gap") + col("length")).over(cumulative_window)
    spans = matches.repartition("doc").withColumns(
        {"first_word": end - col("length"), "last_word": end - 1}
    )
    resolved = spans.withColumn(
        "suppressed", _suppression_flags({rule.priority for rule in rules})
    )

    rule_fields = [col("rule.number").alias("rule"), "rule.label", "rule.confidence"]
    detection = struct("first_word", "last_word", *rule_fields, "suppressed")
    unsuppressed_rule = when(~col("suppressed"), col("rule"))
    return resolved.groupBy("doc").agg(
        sort_array(collect_list(detection)).alias("detections"),
        sort_array(collect_set(unsuppressed_rule.label)).alias("labels"),
        F.max(unsuppressed_rule.confidence).alias("score"),
    )


def _apply_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return a text's `n_words` and the `matches` of the rules that pass the keyword prefilter."""
    entries = [
        {
            "keywords": rule.keywords,
            "pattern": f" (?:{rule.pattern})(?= )",
            "rule": {"number": index, **vars(rule)},
        }
        for index, rule in enumerate(rules)
    ]
    catalog = from_json(lit(json.dumps(entries)), _RULE_CATALOG_SCHEMA)
    keywords = array_distinct(flatten(catalog.keywords))

    def match_rules(present_keywords: Column) -> Column:
        candidate_rules = F.filter(
            catalog, lambda entry: arrays_overlap(entry.keywords, present_keywords)
        )
        padded_text = concat(lit(" "), concat_ws(" ", words), lit(" "))
        matches = let(
            padded_text,
            lambda text: transform(
                candidate_rules, lambda entry: _find_rule_matches(text, entry)
            ),
        )
        return when(size(present_keywords) > 0, flatten(matches))

    return struct(
        size(words).cast("long").alias("n_words"),
        let(array_intersect(words, keywords), match_rules).alias("matches"),
    )


def _find_rule_matches(text: Column, entry: Column) -> Column:
    """Return a rule's matches in order, each with its preceding `gap` and its `length` in words."""

    def count_words(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    def build_match(pair: Column, ordinal: Column) -> Column:
        return struct(
            entry.rule.alias("rule"),
            ordinal.alias("ordinal"),
            count_words(pair[0]).alias("gap"),
            count_words(pair[1]).alias("length"),
        )

    gaps = split(text, entry.pattern)
    matches = regexp_extract_all(text, entry.pattern, 0)
    pairs = zip_with(gaps, matches, lambda gap, match: array(gap, match))
    return transform(F.filter(pairs, lambda pair: pair[1].isNotNull()), build_match)


def _suppression_flags(priorities: set[int]) -> Column:
    """Flag suppressed detections with forward and backward sweeps, avoiding pairwise comparison."""
    first = col("first_word")
    last = col("last_word")
    priority = col("rule.priority")
    sort_keys = [first, -last, -priority, col("rule.number")]
    preceding_rows = Window.partitionBy("doc").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = preceding_rows.orderBy(*sort_keys)
    after = preceding_rows.orderBy(*(key.desc() for key in sort_keys))
    is_suppressed = lit(False)
    for level in sorted(priorities):
        max_end_before = F.max(when(priority == level, last)).over(before)
        min_start_after = F.min(when(priority == level, first)).over(after)
        is_suppressed |= (priority == level) & (max_end_before >= last)
        is_suppressed |= (priority < level) & (
            (max_end_before >= first) | (min_start_after <= last)
        )
    return is_suppressed.eqNullSafe(True)


def run_license_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Label each document with the licenses that it names, quotes or links to.

    The base metrics cover every plain mention of the MIT, Apache and General Public licenses.
    Those labels are kept even when a more specific rule matches the same words.
    """
    base_rule_indices = [RULES.index(rule) for rule in BASE_RULES]
    base_detections = F.filter(
        "detections", lambda detection: detection.rule.isin(base_rule_indices)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_corpus(spark, source)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections.first_word).alias("first_word"),
        array_max(base_detections.first_word).alias("last_word"),
        format_labels(base_detections.label).alias("base_labels"),
        format_labels(concat(base_detections.label, "labels")).alias("labels"),
        "score",
    )
