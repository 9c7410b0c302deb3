"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text, and these scores (`evidence`) are aggregated per path and per host to
estimate site quality. Host rates are shrunk toward the corpus rate and path rates toward their host
rate, with more shrinkage for smaller groups. The prior strength is estimated from the between-site
variance (Bühlmann and Straub, 1970). The path rate then replaces the classifier's prior in
Bayes' rule.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
    xxhash64,
)

from colophon.llm.documents import select_keyed_texts, exclude_documents
from colophon.llm.quality_model import QualityModel, fit_quality_model
from colophon.llm.tables import read_corpus
from colophon.operators.skew import lookup_join
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize

THRESHOLD = 0.5

_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6
_PROBABILITY_EPSILON = 1e-6


@dataclass(frozen=True)
class _GroupingStats:
    """ANOVA statistics for one grouping level: the group count and the sum of total^2 / size."""

    n_groups: int
    explained: float


def _estimate_prior_strength(
    docs: _GroupingStats,
    groups: _GroupingStats,
    parents: _GroupingStats,
    size_correction: float,
) -> float:
    """Estimate the parent prior's pseudo-count as within-group over between-group variance.

    `size_correction` is the sum over groups of the squared group size divided by the parent size.
    """
    n_docs = docs.n_groups
    if n_docs == groups.n_groups or groups.n_groups == parents.n_groups:
        return _MAX_STRENGTH
    within_var = max(docs.explained - groups.explained, 0) / (n_docs - groups.n_groups)
    expected_noise = (groups.n_groups - parents.n_groups) * within_var
    between_var = (groups.explained - parents.explained - expected_noise) / (
        n_docs - size_correction
    )
    if between_var <= 0:
        return _MAX_STRENGTH
    return min(max(within_var / between_var, _MIN_STRENGTH), _MAX_STRENGTH)


def _log_odds(probability: Column) -> Column:
    clipped = greatest(
        least(probability, lit(1 - _PROBABILITY_EPSILON)), lit(_PROBABILITY_EPSILON)
    )
    return log(clipped / (1 - clipped))


def with_site_posteriors(rated_docs: DataFrame, base_rate: float) -> DataFrame:
    """Add `host_rate`, `path_rate` and the posterior `score` to rows of `host`, `path`, `evidence`.

    `evidence` is the probability that a document is good, from a classifier with prior `base_rate`.
    Rates are leave-one-out, so a row's own evidence is not double counted. All columns must be
    non-null. `rated_docs` is scanned several times, so it should be materialized.
    """
    evidence = col("evidence")
    path_stats = materialize(
        rated_docs.groupBy("host", "path").agg(
            count("*").cast("double").alias("path_n"),
            F.sum(evidence).alias("path_sum"),
            F.sum(evidence**2).alias("squares"),
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("path_n").alias("host_n"),
            F.sum("path_sum").alias("host_sum"),
            F.sum("squares").alias("squares"),
            count("*").alias("n_paths"),
            F.sum(col("path_sum") ** 2 / col("path_n")).alias("by_paths"),
            (F.sum(col("path_n") ** 2) / F.sum("path_n")).alias("path_crowding"),
        )
    )
    corpus_rate, host_strength, path_strength = _estimate_hyperparameters(host_stats)

    def smoothed_rate(level: str, parent_rate: Column, strength: float) -> Column:
        leave_one_out_sum = col(f"{level}_sum") - evidence
        return (strength * parent_rate + leave_one_out_sum) / (
            strength + col(f"{level}_n") - 1
        )

    site_stats = lookup_join(
        path_stats.drop("squares"),
        host_stats.select("host", "host_n", "host_sum"),
        ["host"],
    )
    log_odds = (
        _log_odds(evidence) - _log_odds(lit(base_rate)) + _log_odds(col("path_rate"))
    )
    return (
        lookup_join(rated_docs, materialize(site_stats), ["host", "path"])
        .withColumn("host_rate", smoothed_rate("host", lit(corpus_rate), host_strength))
        .withColumn("path_rate", smoothed_rate("path", col("host_rate"), path_strength))
        # A probability of exactly 0 or 1 is unaffected by the prior.
        .withColumn(
            "score",
            when(evidence.isin(0, 1), evidence).otherwise(1 / (1 + exp(-log_odds))),
        )
        .drop("host_n", "host_sum", "path_n", "path_sum")
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Return the corpus rate, the host prior strength and the path prior strength."""
    terms = host_stats.drop("host").withColumns(
        {
            "n_hosts": lit(1),
            "by_hosts": col("host_sum") ** 2 / col("host_n"),
            "host_crowding": col("host_n") ** 2,
        }
    )
    sums = terms.agg(*(F.sum(name).alias(name) for name in terms.columns)).first()
    if not sums.n_hosts:
        return THRESHOLD, _MAX_STRENGTH, _MAX_STRENGTH
    docs = _GroupingStats(sums.host_n, sums.squares)
    paths = _GroupingStats(sums.n_paths, sums.by_paths)
    hosts = _GroupingStats(sums.n_hosts, sums.by_hosts)
    corpus = _GroupingStats(1, sums.host_sum**2 / sums.host_n)
    return (
        sums.host_sum / sums.host_n,
        _estimate_prior_strength(docs, hosts, corpus, sums.host_crowding / sums.host_n),
        _estimate_prior_strength(docs, paths, hosts, sums.path_crowding),
    )


@frees_scratch
def score_quality(
    docs: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Return each row's key `doc` and `score`, the probability it is well formed and not toxic.

    `p_quality` and `p_toxic` are the `model` predictions from the full text alone. `host_rate` and
    `path_rate` are the priors estimated from the site's other documents. Text that is null or has
    no words scores 0. A null host or path forms its own group, ids may be null, and duplicate rows
    are each counted and returned.
    """
    texts = select_keyed_texts(
        docs, xxhash64(host).alias("host"), xxhash64(path).alias("path")
    )
    evidence = col("p_quality") * (1 - col("p_toxic"))
    rated_docs = materialize(model.rate(texts).withColumn("evidence", evidence))
    scored = with_site_posteriors(rated_docs, model.base_rate)
    return scored.select(
        "doc", "score", "p_quality", "p_toxic", "host_rate", "path_rate"
    )


@frees_scratch
def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter `docs` to rows whose `score_quality` is at least `threshold`, leaving them unchanged."""
    rejected = score_quality(docs, model, host, path).filter(col("score") < threshold)
    return exclude_documents(docs, materialize(rejected.select("doc")))


@frees_scratch
def run_quality_scores(
    spark: SparkSession,
    source: Source,
    threshold: float = THRESHOLD,
    max_rows: int = 20_000,
) -> DataFrame:
    """Score each document by its text and site, and flag those that reach `threshold` as `kept`.

    The classifier is fitted on at most `max_rows` labelled documents. The table has no URLs, so the
    `source` column is used as the host and `lang` as the path.
    """
    docs = read_corpus(spark, source)
    model = fit_quality_model(docs, read_corpus(spark, source, "labels"), max_rows)
    scored = score_quality(docs, model, host=col("source"), path=col("lang"))
    meets_threshold = (col("score") >= threshold).alias("kept")
    return scored.select("doc.doc_id", meets_threshold, *scored.drop("doc").columns)
