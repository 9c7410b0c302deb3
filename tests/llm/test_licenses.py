"""Test the license scan against a reference that runs every rule and compares detections pairwise."""

import re

from hypothesis import HealthCheck, given, settings, strategies

from colophon.llm.license_rules import RULES, LicenseRule
from colophon.llm.licenses import run_license_scan, scan_licenses
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    table,
    terms,
    add_conflicting_columns,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Er kam mit dem Zug, in general only by Apache.": [],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU General Public License, version 2, or (at your option) any later version": [
        "gpl-2.0-or-later"
    ],
    "CC BY-NC-SA 4.0. All rights reserved. © 2020": [
        "all-rights-reserved",
        "cc-by-nc-sa-4.0",
        "copyright",
    ],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "mit\nLICENSE—mit license mit-license, submit license, mit licenses": ["mit"],
}


def _expected_detections(text: str | None, rules=RULES) -> list[tuple]:
    normalized = "".join(f" {word}" for word in terms(text)) + " "
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def suppresses(a: tuple, b: tuple) -> bool:
        if rules[a[2]].priority != rules[b[2]].priority:
            return (
                rules[a[2]].priority > rules[b[2]].priority
                and a[0] <= b[1]
                and b[0] <= a[1]
            )
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    return sorted(
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def _scan_licenses(docs_df, rules=RULES) -> list[tuple]:
    def to_tuple(detection) -> tuple:
        return (
            detection.first_word,
            detection.last_word,
            detection.rule,
            detection.suppressed,
        )

    rows = scan_licenses(docs_df, rules).collect()
    return sort_rows(
        (row.doc_id, row.n_words, list(map(to_tuple, row.detections))) for row in rows
    )


def test_labels_known_notices(spark):
    scanned_df = scan_licenses(table(spark, list(enumerate(NOTICES)))).select(
        "doc_id", "labels"
    )
    assert sorted(collect_rows(scanned_df)) == list(enumerate(NOTICES.values()))


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *enumerate(NOTICES),
        (50, "\n".join(NOTICES) * 3),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    expected = [
        (doc_id, len(terms(text)), _expected_detections(text))
        for doc_id, text in rows * 2
    ]
    assert _scan_licenses(add_conflicting_columns(table(spark, rows * 2))) == sort_rows(
        expected
    )
    assert scan_licenses(table(spark, [])).isEmpty()


def test_reports_every_duplicate_of_a_frequent_row(spark, as_if_large):
    rows = [(1, "the MIT license")] * 200 + [(2, "no notice")]
    expected = [
        (doc_id, len(terms(text)), _expected_detections(text)) for doc_id, text in rows
    ]
    assert _scan_licenses(table(spark, rows)) == expected


def test_resolves_overlaps_by_priority_containment_and_rule_order(spark):
    patterns = [
        ("a b c", 1),
        ("b c", 1),
        ("a b c", 1),
        ("c d", 2),
        ("d e", 1),
        ("a", 0),
    ]
    rules = [
        LicenseRule("x", tuple(pattern.split()), pattern, priority)
        for pattern, priority in patterns
    ]
    rows = list(enumerate(["a b c", "a b c d e", "b c a d e", "a a b c c d"]))
    expected = [
        (doc_id, len(terms(text)), _expected_detections(text, rules))
        for doc_id, text in rows
    ]
    assert _scan_licenses(table(spark, rows), rules) == expected


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(strategies.data())
def test_keyword_prefilter_has_no_false_negatives(hypothesis_data):
    assert len(RULES) > 200
    for rule in RULES:
        example = hypothesis_data.draw(
            strategies.from_regex(rule.pattern, fullmatch=True)
        )
        assert terms(example) == example.split(" ") and set(rule.keywords) & set(
            terms(example)
        )


def test_reports_base_mentions_regardless_of_count_or_position(spark, tmp_path):
    texts = [
        "x GNU Lesser General Public License; MIT license",
        "MIT License " * 30_000,
        None,
    ]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (0, 8, 2, 3, 6, "gpl,mit", "gpl,lgpl,mit", 0.6),
        (1, 60_000, 30_000, 0, 59_998, "mit", "mit", 0.6),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
    assert_same_rows(run_license_scan(spark, tmp_path), expected)
