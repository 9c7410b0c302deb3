"""Test URL classification against a naive per-term search. All URLs are synthetic."""

import re
from urllib.parse import unquote

from hypothesis import given, settings, strategies

from colophon.llm.url_filter import (
    SITE_RULES,
    SiteRule,
    TermMatcher,
    classify_urls,
    run_url_verdicts,
)
from colophon.llm.url_terms import VOCABULARY, UrlTerm
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import ascii_lower, table, add_conflicting_columns
from tests.samples import read_rows

PAGES_SCHEMA = "page_id long, url string"
EXPECTED_VERDICTS = {
    "http://A.Example.NET/en/1?q=porn": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://planet/x": ("planet", "/x", None, "allow"),
    "x://m.example.com/de/a#b?c": (
        "m.example.com",
        "/de/a",
        "example.com/de/",
        "block",
    ),
    "http://É.org/fr/a://b": ("É.org", "/fr/a://b", "org/fr/", "allow"),
    "http://a.org?x=/fr/": ("a.org", "", None, "allow"),
    "http://essex.example/alphabet/adults": (
        "essex.example",
        "/alphabet/adults",
        None,
        "allow",
    ),
    "http://a.example/casino/casino": ("a.example", "/casino/casino", None, "allow"),
    "http://a.example/free-download": ("a.example", "/free-download", None, "allow"),
    "http://casino77.example/WIN": ("casino77.example", "/WIN", None, "block"),
    "http://a.example/%70orn": ("a.example", "/%70orn", None, "block"),
    "http://bestonlinecasinos.example": (
        "bestonlinecasinos.example",
        "",
        None,
        "block",
    ),
    "cheap__pills.example.net/": ("", "", None, "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"http://a.example?{'a' * 200_000}-xxx": ("a.example", "", None, "block"),
}


def _find_matching_terms(url: str) -> set[UrlTerm]:
    text = re.sub(r"[\W_]+", " ", unquote(url).lower())
    return {
        term
        for term in VOCABULARY
        if term.text in text
        and (term.inside or re.search(rf"(?<![^\W\d]){term.text}(?![^\W\d])", text))
    }


def test_classify_urls_handles_rules_terms_and_edge_cases(spark):
    pages = add_conflicting_columns(
        table(spark, [(None, url) for url in EXPECTED_VERDICTS] * 2, PAGES_SCHEMA)
    )
    actual = classify_urls(pages, SITE_RULES).select(
        "url", "host", "path", "rule", "verdict", "row"
    )
    assert_same_rows(
        actual,
        [(url, *verdict, "row") for url, verdict in EXPECTED_VERDICTS.items()] * 2,
    )


def test_first_rule_wins_ties_and_empty_inputs_are_supported(spark):
    rules = [SiteRule("block", "a.example"), SiteRule("allow", "a.example")]
    pages = table(
        spark, [(1, "http://a.example/"), (2, "http://b.example/xxx")], PAGES_SCHEMA
    )
    assert collect_rows(classify_urls(pages, rules, ()).select("verdict")) == [
        ("block",),
        ("allow",),
    ]
    assert classify_urls(table(spark, [], PAGES_SCHEMA)).isEmpty()


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sampled_from("sex cam s es bet - _ / 7 é X free spins".split())
    )
)
def test_term_matcher_matches_naive_search(tokens):
    assert TermMatcher(VOCABULARY).hits("".join(tokens)) == _find_matching_terms(
        "".join(tokens)
    )


def test_url_verdicts_match_reference_for_every_page(spark, data):
    expected = []
    for page in read_rows(data["small"], "pages"):
        host, path = re.match(r".*?://([^/?#]*)([^?#]*)", page["url"]).groups()
        labels = ascii_lower(host).split(".")
        domains = [".".join(labels[k:]) for k in range(len(labels))]
        matches = [
            rule
            for rule in SITE_RULES
            if rule.host in domains and path.startswith(rule.path)
        ]
        rule, hits = max(
            matches, key=lambda rule: len(rule.name), default=None
        ), _find_matching_terms(page["url"])
        is_flagged = (
            any(t.strict for t in hits)
            or len(hits) > 1
            and sum(t.weight for t in hits) >= 1
        )
        verdict = (
            (rule.name, rule.verdict)
            if rule
            else (None, "block" if is_flagged else "allow")
        )
        expected.append((page["page_id"], domains[0], path, *verdict))
    actual = run_url_verdicts(spark, data["small"])
    assert_same_rows(actual.select(actual.columns[:5]), expected)
