"""Allow or block pages by URL, using site rules first and then a weighted vocabulary."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    pandas_udf,
    regexp_extract,
    struct,
    when,
)

from colophon.llm.documents import unpack_rows
from colophon.llm.tables import read_corpus
from colophon.llm.text import ascii_lower
from colophon.llm.url_terms import VOCABULARY, UrlTerm
from colophon.sources.catalog import Source

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SEPARATORS = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lowercase `host`, its subdomains and a `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


class TermMatcher:
    """An Aho-Corasick matcher that finds all vocabulary terms in a single pass over a URL."""

    def __init__(self, vocabulary: Sequence[UrlTerm]):
        self._automaton = ahocorasick.Automaton()
        for term in vocabulary:
            normalised = _normalise_text(term.text)
            self._automaton.add_word(normalised, (len(normalised), term))
        self._automaton.make_automaton()

    def hits(self, url: str | None) -> set[UrlTerm]:
        """Return the terms in a URL. A match may only adjoin a letter if its term sets `inside`."""
        if not url or not len(self._automaton):
            return set()
        text = f" {_normalise_text(unquote(url))} "
        return {
            term
            for end, (length, term) in self._automaton.iter(text)
            if term.inside
            or not (text[end - length].isalpha() or text[end + 1].isalpha())
        }


def _normalise_text(text: str) -> str:
    return _SEPARATORS.sub(" ", text.lower())


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Sequence[UrlTerm] = VOCABULARY,
    min_soft_terms: int = 2,
    min_soft_score: float = 1.0,
) -> DataFrame:
    """Add a `verdict` for each row's `url`, plus columns explaining it. Requires no shuffle.

    The longest rule matching the URL's `host` and `path` takes precedence, with ties broken by
    order in `rules`, and is reported in `rule`. If no rule matches, the URL is blocked when it
    contains a strict term, or at least `min_soft_terms` distinct soft terms with a total weight of
    at least `min_soft_score`. Terms are matched case-insensitively against the full percent-decoded
    URL and reported in `terms`, `n_strict`, `n_soft` and `soft_score`.

    A URL without `://` has an empty host and path, so only term matching applies. Null or empty
    URLs are allowed. URLs are never truncated, and duplicate rows get the same verdict.
    """

    def summarize_matches(matches: set[UrlTerm]) -> tuple:
        soft_weights = sorted(term.weight for term in matches if not term.strict)
        return (
            sorted(term.text for term in matches),
            len(matches) - len(soft_weights),
            len(soft_weights),
            sum(soft_weights, 0.0),
        )

    @pandas_udf("terms array<string>, n_strict int, n_soft int, soft_score double")
    def find_terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = TermMatcher(vocabulary)
        for urls in batches:
            yield pd.DataFrame([summarize_matches(matcher.hits(url)) for url in urls])

    url = coalesce("url", lit(""))
    parsed = pages.select(
        struct("*").alias("row"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        find_terms(url).alias("found"),
    )
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    term_stats = col("found")
    meets_soft_thresholds = (term_stats.n_soft >= min_soft_terms) & (
        term_stats.soft_score >= min_soft_score
    )
    term_verdict = when(
        (term_stats.n_strict > 0) | meets_soft_thresholds, BLOCK
    ).otherwise(ALLOW)
    return unpack_rows(
        parsed,
        host=col("host"),
        path=col("path"),
        rule=rule["name"],
        verdict=coalesce(rule.verdict, term_verdict),
        **{
            name: term_stats[name]
            for name in ("terms", "n_strict", "n_soft", "soft_score")
        },
    )


def _longest_matching_rule(
    rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    dotted_host = concat(lit("."), host)
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name string, verdict string>")
    )


def run_url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page using the default site rules and the terms in its URL."""
    pages = read_corpus(spark, source, "pages").select("page_id", "url")
    return (
        classify_urls(pages, SITE_RULES)
        .drop("url")
        .withColumn("terms", array_join("terms", ","))
    )
