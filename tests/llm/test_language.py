"""Test language identification on held-out texts."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col

from colophon.llm.language import (
    TrainingConfig,
    fit_language_model,
    predict_languages,
    run_language_id,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.samples import read_rows

# Synthetic languages that share half of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo mi zö ri ßu",
    "cc": "ka lo mi ч да ну",
}
FAST_TRAINING = TrainingConfig(steps=6000)


def _generate_texts(seed: str, n_texts: int, n_words: int) -> list[tuple]:
    langs = [lang for lang in SYLLABLES for _ in range(n_texts)]
    return [
        (n, generate_text(f"{seed}{n}", n_words, SYLLABLES[lang]), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    unlabelled_rows = [row[:2] for row in EDGE_CASE_ROWS]
    training_df = table(
        spark,
        [*_generate_texts("train", 150, 80), *unlabelled_rows, (1, "123", "digits")],
    )
    return fit_language_model(add_conflicting_columns(training_df), FAST_TRAINING)


def test_scores_are_calibrated_and_low_confidence_predictions_rejected(spark, model):
    rows = predict_languages(
        table(spark, _generate_texts("test", 500, 1)), model
    ).collect()
    correct = np.array([row.lang == row.lang_pred for row in rows])
    accepted = np.array([row.accepted for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(
        correct.mean(), abs=0.07
    )
    assert (
        correct[accepted].mean() > 0.93 > correct.mean() and 0.5 < accepted.mean() < 1
    )


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(0, 2000, SYLLABLES["aa"])
        + " "
        + generate_text(0, 40_000, SYLLABLES["cc"]).upper()
    )
    assert predict_languages(table(spark, [(1, text)]), model).first().lang_pred == "cc"


def test_handles_edge_case_rows(spark, model):
    assert model.languages == list(SYLLABLES)
    docs_df = add_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 😀 ²"), (2, "中")])
    )
    rows = predict_languages(docs_df.withColumn("copy", col("text")), model).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        if any(map(str.isalpha, row.copy or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.accepted) == ("und", 0, False)
    assert predict_languages(table(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labelled, expected", [([], "und"), ([(1, "ka", "aa")] * 2, "aa")]
)
def test_trains_with_zero_or_one_language(spark, labelled, expected):
    model = fit_language_model(table(spark, labelled), FAST_TRAINING)
    assert (
        predict_languages(table(spark, [(2, "lo")]), model).first().lang_pred
        == expected
    )


def test_learns_rare_languages_with_few_dimensions_and_small_sample(spark):
    rows = [
        *_generate_texts("rare", 6, 60),
        *((0, generate_text(n, 60, SYLLABLES["aa"]), "aa") for n in range(600)),
    ]
    model = fit_language_model(
        table(spark, rows), TrainingConfig(60, dimensions=3, steps=6000)
    )
    predictions_df = predict_languages(
        table(spark, _generate_texts("test", 10, 60)), model
    )
    assert predictions_df.filter("lang != lang_pred").isEmpty()


def test_predicts_held_out_documents_without_label_leakage(spark, data, tmp_path):
    docs = read_rows(data["small"], "documents")
    held_out = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if crc32(b"%d" % doc["doc_id"]) % 5 == 0
    }
    rows = [
        (d["doc_id"], d["text"], "leak" if d["doc_id"] in held_out else d["lang"])
        for d in docs
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = collect_rows(run_language_id(spark, tmp_path))
    assert (
        len(predictions) == len(docs)
        and {row[0] for row in predictions if row[1]} == held_out.keys()
    )
    assert np.mean([row[2] == held_out[row[0]] for row in predictions if row[1]]) > 0.98
