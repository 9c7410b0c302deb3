"""Test the quality classifier on held-out labels, and site-level shrinkage on synthetic data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from colophon.llm.quality_model import fit_quality_model
from colophon.llm.site_quality import (
    drop_low_quality,
    run_quality_scores,
    score_quality,
    with_site_posteriors,
)
from colophon.sources.catalog import Catalog
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)
from tests.samples import read_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
SITE_RATINGS_SCHEMA = "host string, path string, evidence double"


def _generate_low_quality_text(seed) -> str:
    """Generate uppercase text with excessive punctuation."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def _generate_toxic_text(seed) -> str:
    """Generate text containing a synthetic abusive word."""
    return " zork ".join(generate_text(f"{seed}{part}", 15) for part in range(4))


def test_ambiguous_texts_follow_site_rate_and_sparse_sites_shrink_to_prior(spark):
    rng = random.Random(0)
    rates = {
        ("good", "a"): 0.9,
        ("good", "spam"): 0.1,
        ("bad", "a"): 0.1,
        ("bad", "b"): 0.1,
    }
    rates |= {("good", path): 0.9 for path in "bcd"}
    rows = [
        (*site, float(rng.random() < p))
        for site, p in rates.items()
        for _ in range(200)
    ]
    sites = [*rates, ("good", "new"), ("bad", "new"), ("new", "a"), ("sparse", "a")]
    rows += [(*site, 0.5) for site in sites] + [
        ("sparse", "a", 0.0),
        ("bad", "a", 0.999),
    ]
    posteriors_df = with_site_posteriors(table(spark, rows, SITE_RATINGS_SCHEMA), 0.5)
    scored_rows = {row[:3]: row for row in posteriors_df.collect()}
    site_scores = {site: scored_rows[(*site, 0.5)].score for site in sites}

    assert [site_scores[site] for site in rates] == pytest.approx(
        list(rates.values()), abs=0.06
    )
    assert site_scores["new", "a"] == pytest.approx(np.mean([row[2] for row in rows]))
    assert (
        site_scores["bad", "new"]
        < site_scores["sparse", "a"]
        < site_scores["new", "a"]
        < site_scores["good", "new"]
    )
    assert scored_rows["bad", "a", 0.999].score > 0.95


def test_estimates_prior_strength_from_between_host_variance(spark, as_if_large):
    rng = np.random.default_rng(0)
    evidence = rng.random((600, 10)) < rng.beta(6, 4, (600, 1))
    rows = [
        (str(host), "", float(is_good))
        for host, host_evidence in enumerate(evidence)
        for is_good in host_evidence
    ]
    for row in with_site_posteriors(
        table(spark, rows, SITE_RATINGS_SCHEMA), 0.5
    ).collect():
        leave_one_out_sum = evidence[int(row.host)].sum() - row.evidence
        assert row.host_rate == pytest.approx(
            (6 + leave_one_out_sum) / (10 + 9), abs=0.05
        )


def test_handles_edge_case_documents_and_labels(spark):
    text_generators = [
        lambda n: generate_text(n, 60),
        _generate_low_quality_text,
        _generate_toxic_text,
    ]
    training_rows = [(n, text_generators[n % 3](n)) for n in range(150)]
    labels = [(n, int(n % 3 != 1), int(n % 3 == 2)) for n in range(150)]
    labels += [(1, 1, 0), (0, None, None), (None, 0, 1), (9001, 1, 0), (777, 0, 1)]
    model = fit_quality_model(
        add_conflicting_columns(table(spark, training_rows + EDGE_CASE_ROWS)),
        add_conflicting_columns(table(spark, labels, LABELS_SCHEMA)),
    )
    assert "zork" in model.abusive_words

    expected = [row for row in EDGE_CASE_ROWS if len(words(row[1])) > 50]
    docs_df = add_conflicting_columns(
        table(
            spark,
            [
                *EDGE_CASE_ROWS,
                (1, _generate_low_quality_text("new")),
                (2, _generate_toxic_text("new")),
            ],
        )
    )
    filtered_df = drop_low_quality(docs_df, model, col("source"), col("lang"))
    assert filtered_df.dtypes == docs_df.dtypes
    assert sort_rows(
        row[:4] for row in collect_rows(filtered_df) if row[0] != 9004
    ) == sort_rows(expected)
    assert score_quality(table(spark, []), model, col("source"), col("lang")).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0, 1), (2, 0, 1)]])
def test_uninformative_labels_reject_only_texts_without_words(spark, labels):
    docs_df = table(
        spark,
        [
            (1, generate_text(1, 20)),
            (2, _generate_low_quality_text(2)),
            *[(3, None)] * 9,
        ],
    )
    model = fit_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    filtered_df = drop_low_quality(docs_df, model, col("source"), col("lang"))
    assert sorted(collect_rows(filtered_df.select("doc_id"))) == [(1,), (2,)]


def test_generalizes_to_held_out_labels(spark, data, tmp_path):
    labels = [tuple(row.values()) for row in read_rows(data["medium"], "labels")]
    table(spark, labels[::2], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels")
    catalog = Catalog(data["medium"], locations={"labels": f"{tmp_path}/labels"})
    kept_by_id = dict(
        collect_rows(run_quality_scores(spark, catalog).select("doc_id", "kept"))
    )

    def retention_rate(*target_label: int) -> float:
        return np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, *label in labels[1::2]
                if tuple(label) == target_label
            ]
        )

    assert len(kept_by_id) == len(read_rows(data["medium"], "documents"))
    assert (
        retention_rate(1, 0) > 0.98
        and retention_rate(0, 0) < 0.05
        and retention_rate(1, 1) < 0.25
    )
