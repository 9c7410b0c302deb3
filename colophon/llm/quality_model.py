"""Per-document quality and toxicity classifier: logistic regression on surface and word features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    desc,
    explode,
    inline,
    length,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from colophon.llm.batches import (
    TokenizedTexts,
    to_list_array,
    get_string_buffers,
    map_columns,
    segment_sums,
)
from colophon.operators.counting import count_by
from colophon.sources.scratch import materialize

_STOPS, _SHOUTS, _BARS = ".,;:", "!?", "|\t"
_SYMBOLS = "".join(sorted(set(punctuation) - set(_STOPS + _SHOUTS + _BARS + "'\"()-")))
_CHARACTER_CLASSES = (ascii_uppercase, digits, _STOPS, _SHOUTS, _BARS, _SYMBOLS, "\n")

# A word is abusive if it follows enough distinct words in toxic texts and is rare in non-toxic ones.
_MIN_CONTEXTS = 4
_CONTEXTS_PER_NON_TOXIC_USE = 10
_MAX_ABUSIVE_WORDS = 20_000
_MAX_WORD_CHARS = 100

_L2_PENALTY = 0.1
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression and the positive rate of its training data."""

    weights: np.ndarray
    bias: float
    base_rate: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Fit with an L2 penalty by Newton's method. Predicts positive unless both classes occur."""
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(features.shape[1]), np.inf, 1.0)
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 1e-3
        design = np.column_stack([(features - mean) / std, np.ones(len(features))])
        coefficients = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            predictions = _sigmoid(design @ coefficients)
            gradient = design.T @ (predictions - labels) + _L2_PENALTY * coefficients
            # Floor the Hessian weights to limit the step size when the classes are separable.
            hessian = (
                design.T * np.maximum(predictions * (1 - predictions), 1e-4) @ design
            )
            coefficients -= np.linalg.solve(
                hessian + _L2_PENALTY * np.eye(len(coefficients)), gradient
            )
        weights = coefficients[:-1] / std
        return cls(weights, coefficients[-1] - weights @ mean, float(labels.mean()))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(features @ self.weights + self.bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class QualityModel:
    """Two classifiers that predict whether a text is `well_formed` and non-toxic (`civil`)."""

    well_formed: Logistic
    civil: Logistic
    abusive_words: Sequence[str]

    @property
    def base_rate(self) -> float:
        """The prior probability of a well-formed, non-toxic text assumed by the predictions."""
        return self.well_formed.base_rate * self.civil.base_rate

    def rate(self, df: DataFrame) -> DataFrame:
        """Replace `text` with probabilities `p_quality` and `p_toxic`, both 0 if it has no words."""

        def predict_batch(texts: pa.Array) -> list[np.ndarray]:
            words = TokenizedTexts(texts)
            p_quality = self.well_formed.probabilities(_surface_features(texts, words))
            p_toxic = 1 - self.civil.probabilities(
                _abuse_features(words, self.abusive_words)
            )
            return [p_quality * (words.counts > 0), p_toxic * (words.counts > 0)]

        return map_columns(
            df, ["text"], predict_batch, "p_quality double, p_toxic double"
        )


def _surface_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Compute character-class and word-type ratios, smoothed for short texts, and log length."""
    content, offsets = get_string_buffers(texts)
    class_masks = [
        np.isin(np.arange(256), list(chars.encode())) for chars in _CHARACTER_CLASSES
    ]
    n_bytes = np.diff(offsets)
    byte_ratios = [
        segment_sums(mask.take(content), offsets) / (n_bytes + 30)
        for mask in class_masks
    ]

    lengths = pc.utf8_length(words.distinct).to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    text_word_keys = text_indices << 32 | words.codes
    counts = [
        words.totals(lengths <= 3),
        words.totals(lengths >= 15),
        words.totals(np.asarray(pc.utf8_is_upper(words.distinct)) & (lengths > 2)),
        words.totals(
            pc.invert(pc.utf8_is_alpha(pc.ascii_rtrim(words.distinct, _STOPS)))
        ),
        segment_sums(np.diff(text_word_keys, prepend=-1) == 0, words.offsets),
        segment_sums(np.diff(np.sort(text_word_keys), prepend=-1) == 0, words.offsets),
    ]
    ratios = np.column_stack(
        [*byte_ratios, *(count / (words.counts + 5) for count in counts)]
    )
    return np.column_stack([ratios, np.sqrt(ratios), np.log1p(words.counts)])


def _normalize_words(words: TokenizedTexts) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(words.distinct), punctuation)


def _abuse_features(words: TokenizedTexts, abusive_words: Sequence[str]) -> np.ndarray:
    hits = words.totals(
        pc.is_in(_normalize_words(words), pa.array(abusive_words, pa.string()))
    )
    return np.sqrt(
        np.column_stack([hits, np.maximum(hits - 1, 0)]) / (words.counts + 50)[:, None]
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Train the model on a sample of at most `max_rows` labelled documents.

    `labels` has a `doc_id` and binary (0 or 1) `quality` and `toxic` columns. Conflicting labels
    resolve to the worse value, and a duplicate id contributes one text. Null ids, null labels and
    texts without words are ignored. If a label has only one class in the sample, its classifier
    rejects nothing.
    """
    resolved_labels = labels.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("well_formed"),
        (F.max("toxic") <= 0).alias("civil"),
    )
    matched_labels = resolved_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    )
    sample = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .filter(col("text").rlike(r"\S"))
        .groupBy(*sampled_labels.columns)
        .agg(F.min("text").alias("text"))
        # Select abusive words on one split and fit the toxicity classifier on the other.
        .withColumn("picks", pmod(F.hash("text"), lit(3)) > 0)
    )
    abusive_words = _learn_abusive_words(sample.filter("picks"))
    output_schema = "surface array<double>, abuse array<double>"
    features = map_columns(
        sample, ["text"], partial(_extract_features, abusive_words), output_schema
    )
    training_data = features.toArrow().sort_by("doc_id")
    feature_dims = [
        len(vectors[0]) for vectors in _extract_features(abusive_words, pa.array([""]))
    ]
    return QualityModel(
        _fit_logistic(training_data, "surface", feature_dims[0], "well_formed"),
        _fit_logistic(
            training_data.filter(pc.invert(training_data["picks"])),
            "abuse",
            feature_dims[1],
            "civil",
        ),
        abusive_words,
    )


def _extract_features(abusive_words: Sequence[str], texts: pa.Array) -> list[pa.Array]:
    words = TokenizedTexts(texts)
    matrices = _surface_features(texts, words), _abuse_features(words, abusive_words)
    return [
        to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
        for matrix in matrices
    ]


def _fit_logistic(
    training_data: pa.Table, features_col: str, n_features: int, label_col: str
) -> Logistic:
    labelled = training_data.select([features_col, label_col]).drop_null()
    matrix = (
        pc.list_flatten(labelled[features_col])
        .to_numpy()
        .reshape(len(labelled), n_features)
    )
    return Logistic.fit(matrix, labelled[label_col].to_numpy())


def _learn_abusive_words(sample: DataFrame) -> list[str]:
    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        words = TokenizedTexts(texts)
        return [to_list_array(_normalize_words(words).take(words.codes), words.offsets)]

    def tokenize_where(condition: Column) -> DataFrame:
        texts = sample.filter(condition).select("text")
        return map_columns(texts, ["text"], tokenize_batch, "words array<string>")

    # Count distinct contexts, not texts, so duplicates of one toxic text don't flag all its words.
    next_words = F.slice("words", 2, size("words")).alias("word")
    toxic_bigrams = (
        tokenize_where(~col("civil"))
        .select(inline(arrays_zip("words", next_words)))
        .distinct()
    )
    toxic_counts = count_by(toxic_bigrams, ["word"], "n_contexts").filter(
        col("n_contexts") >= _MIN_CONTEXTS
    )
    non_toxic_words = tokenize_where(col("civil")).select(
        explode(array_distinct("words")).alias("word")
    )
    ranked_words = (
        toxic_counts.filter(length("word").between(1, _MAX_WORD_CHARS))
        .join(count_by(non_toxic_words, ["word"], "n_harmless"), "word", "left")
        .filter(
            col("n_contexts") >= _CONTEXTS_PER_NON_TOXIC_USE * zeroifnull("n_harmless")
        )
        .orderBy(desc("n_contexts"), "word")
    )
    return [row.word for row in ranked_words.take(_MAX_ABUSIVE_WORDS)]
