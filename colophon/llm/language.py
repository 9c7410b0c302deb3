"""Language identification with averaged subword embeddings (Joulin et al., EACL 2017).

The byte n-grams of each word are hashed into an embedding table, averaged over the text and passed
to a linear softmax classifier. Both layers are trained with stochastic gradient descent (SGD) on a
bounded sample. A holdout split of that sample calibrates the scores and the rejection threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sqrt,
    xxhash64,
)

from colophon.llm.batches import (
    TokenizedTexts,
    get_string_buffers,
    map_columns,
    segment_sums,
)
from colophon.llm.tables import read_corpus
from colophon.operators.counting import count_by
from colophon.operators.skew import lookup_join
from colophon.sources.catalog import Source
from colophon.sources.scratch import frees_scratch, materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Excerpts use whole words to resemble real short texts. Scripts without spaces are split into chunks.
_EXCERPT_WORD_PATTERN = r"\S{1,24}"
_NGRAM_BYTE_LENGTHS = (2, 3, 4, 5)
_BUCKET_BITS = 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# ASCII digits and punctuation carry little language signal, so they only mark word boundaries.
_LETTER_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else 0 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a language identification model.

    Attributes:
        max_rows: Maximum number of labelled texts to sample. Languages are sampled in proportion
            to the square root of their size, so that rare ones are learned too.
        excerpt_words: Excerpt lengths in words. Each sampled text yields one excerpt per length,
            at a pseudorandom offset. This bounds the sample size and calibrates the model's
            confidence on short texts.
        dimensions: Embedding dimension.
        steps: Number of SGD updates, each on a single excerpt.
        learning_rate: Initial learning rate, which decays linearly to 0.
        precision: Minimum precision on the accepted calibration excerpts of each length.
    """

    max_rows: int = 6000
    excerpt_words: Sequence[int] = (1, 4, 20, 100)
    dimensions: int = 16
    steps: int = 40_000
    learning_rate: float = 1.0
    precision: float = 0.99


class _Subwords:
    """Hashed byte n-gram features for a batch of texts. Bucket 0 means no n-gram."""

    def __init__(self, texts: pa.Array):
        self._words = TokenizedTexts(pc.utf8_lower(texts))
        padded = pc.binary_join_element_wise(" ", self._words.distinct, " ", "")
        content, self._offsets = get_string_buffers(padded)
        letters = _LETTER_BYTES[content]
        remaining_bytes = np.repeat(
            self._offsets[1:], np.diff(self._offsets)
        ) - np.arange(len(letters))
        ngrams = np.zeros(len(letters), np.uint64)
        self._buckets = []
        for n in range(1, max(_NGRAM_BYTE_LENGTHS) + 1):
            ngrams = ngrams << 8 | np.roll(letters, 1 - n)
            if n in _NGRAM_BYTE_LENGTHS:
                buckets = (
                    (ngrams << 3 | n) * _HASH_MULTIPLIER >> 64 - _BUCKET_BITS
                ).view(np.int64) + 1
                self._buckets.append(buckets * ((remaining_bytes >= n) & (ngrams > 0)))
        self.counts = self._totals(sum(buckets > 0 for buckets in self._buckets))

    def means(self, table: np.ndarray) -> np.ndarray:
        """Average each row of `table` over each text's n-gram buckets."""
        sums = [
            self._totals(sum(row.take(buckets) for buckets in self._buckets))
            for row in table
        ]
        return np.column_stack(sums) / np.maximum(self.counts, 1)[:, None]

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's bag of n-grams: its distinct buckets and their relative frequencies."""
        buckets_by_word = np.split(np.column_stack(self._buckets), self._offsets[1:-1])
        bags = []
        for start, end in pairwise(self._words.offsets):
            text_buckets = np.concatenate(
                [buckets_by_word[code] for code in self._words.codes[start:end]]
            )
            buckets, counts = np.unique(
                text_buckets[text_buckets > 0], return_counts=True
            )
            bags.append((buckets, (counts / counts.sum()).astype(np.float32)))
        return bags

    def _totals(self, per_byte: np.ndarray) -> np.ndarray:
        return self._words.totals(segment_sums(per_byte, self._offsets))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model whose size is independent of the corpus size.

    The logits of a text with n subwords are scaled by `sharpness * n ** growth`. Predictions
    scoring below `threshold` are rejected.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.5

    def projection(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lookup table to average and the matrix that maps its means to logits.

        With fewer languages than dimensions, the output layer is folded into the table to shrink it.
        """
        if len(self.languages) < self.embeddings.shape[1]:
            return (self.embeddings @ self.output).T.copy(), np.eye(len(self.languages))
        return self.embeddings.T.copy(), self.output

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(logits * (self.sharpness * n_subwords**self.growth)[:, None])


def fit_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang` and a `text` containing a letter.

    No other columns are read. Texts are deduplicated, and the model does not depend on row order.
    If no rows qualify, the model's only language is `und`.
    """
    sample = _sample_excerpts(labelled, config)
    languages = sorted(set(sample["lang"].to_pylist())) or [UNDETERMINED]
    rng = np.random.default_rng(0)
    # Zero-initialize the embeddings so that unseen subwords do not favour any language.
    embeddings = np.zeros((2**_BUCKET_BITS + 1, config.dimensions), np.float32)
    output = rng.normal(0, 0.5, (config.dimensions, len(languages))).astype(np.float32)
    model = LanguageModel(languages, embeddings, output)
    if len(languages) == 1:
        return model

    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    texts = sample["excerpt"].combine_chunks()
    is_holdout = _holdout_mask(sample["rank"].to_numpy(), labels)
    _train_sgd(
        model,
        _Subwords(texts.filter(~is_holdout)).bags(),
        labels[~is_holdout],
        config,
        rng,
    )
    if not is_holdout.any():
        return model
    subwords = _Subwords(texts.filter(is_holdout))
    sizes = sample["size"].to_numpy()[is_holdout]
    return _calibrate(model, subwords, labels[is_holdout], sizes, config.precision)


def _sample_excerpts(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    def extract_excerpt(length: int) -> Column:
        n_starts = greatest(size("words") - length + 1, lit(1))
        start = pmod(F.hash("digest", lit(length)), n_starts) + 1
        return array_join(F.slice("words", start, length), " ")

    valid_docs = labelled.select(
        "lang", "text", xxhash64("text").alias("digest")
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    keys = materialize(valid_docs.select("lang", "digest").distinct())
    lang_counts = materialize(count_by(keys, ["lang"], "n"))
    rank = (shiftrightunsigned("digest", 1) * sqrt("n")).alias("rank")
    ranked = lookup_join(keys, lang_counts, ["lang"]).select("lang", "digest", rank)
    sampled_keys = materialize(ranked.orderBy("rank", "lang").limit(config.max_rows))
    excerpts = posexplode(array(*map(extract_excerpt, config.excerpt_words))).alias(
        "size", "excerpt"
    )
    sample = (
        valid_docs.join(broadcast(sampled_keys), ["lang", "digest"])
        .withColumn("words", regexp_extract_all("text", lit(_EXCERPT_WORD_PATTERN), 0))
        .select("rank", "lang", excerpts)
    )
    rows = sample.filter(col("excerpt").rlike(_LETTER_PATTERN)).distinct().toArrow()
    return rows.sort_by([(name, "ascending") for name in rows.column_names])


def _holdout_mask(ranks: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a mask selecting the excerpts of every fifth text in each language."""
    is_holdout = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        has_label = labels == label
        is_holdout[has_label] = (
            np.unique(ranks[has_label], return_inverse=True)[1] % 5 == 4
        )
    return is_holdout


def _train_sgd(
    model: LanguageModel,
    bags: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    embeddings = model.embeddings
    output = model.output
    for step, example_index in enumerate(
        np.resize(rng.permutation(len(bags)), config.steps)
    ):
        buckets, weights = bags[example_index]
        vectors = embeddings[buckets]
        hidden = weights @ vectors
        error = _softmax(hidden @ output)
        error[labels[example_index]] -= 1
        error *= config.learning_rate * (1 - step / config.steps)
        embeddings[buckets] = vectors - np.outer(weights, output @ error)
        output -= np.outer(hidden, error)


def _calibrate(
    model: LanguageModel,
    subwords: _Subwords,
    labels: np.ndarray,
    sizes: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Fit the logit scaling to minimize log loss, then raise the threshold to meet `precision`.

    The target must be met for each excerpt size in `sizes`, so that long, easy texts do not mask
    errors on short ones.
    """
    table, output = model.projection()
    logits = subwords.means(table) @ output
    # Platt's soft targets prevent overconfidence when the holdout set has no misclassifications.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -np.sum(
            targets * np.log(candidate.probabilities(logits, subwords.counts) + 1e-300)
        )

    grid = product(np.geomspace(0.02, 8, 27), np.linspace(0, 0.75, 7))
    model = min((replace(model, sharpness=s, growth=g) for s, g in grid), key=log_loss)
    probabilities = model.probabilities(logits, subwords.counts)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    thresholds = [
        _find_score_threshold(scores[sizes == n], is_correct[sizes == n], precision)
        for n in set(sizes)
    ]
    return replace(model, threshold=max(model.threshold, *thresholds))


def _find_score_threshold(
    scores: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    descending_order = np.argsort(-scores, kind="stable")
    meets_precision = np.cumsum(is_correct[descending_order]) >= precision * np.arange(
        1, len(is_correct) + 1
    )
    n_accepted = np.flatnonzero(meets_precision).max(initial=-1) + 1
    return np.nextafter(scores[descending_order[n_accepted:]].max(initial=0), 2)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each row's `text` with `lang_pred`, its probability `score` and an `accepted` flag.

    Predictions use the full text and no other column, and need no shuffle. Ties go to the language
    that sorts first. A null text, or one with no letters, gets `und` with score 0 and is rejected.
    """
    projection_bc = docs.sparkSession.sparkContext.broadcast(model.projection())
    calibration = replace(model, embeddings=None, output=None)

    def predict(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        (table, output), subwords = projection_bc.value, _Subwords(texts)
        probabilities = calibration.probabilities(
            subwords.means(table) @ output, subwords.counts
        )
        top_languages = pa.array(calibration.languages).take(
            probabilities.argmax(axis=1)
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        predictions = pc.if_else(has_letter, top_languages, UNDETERMINED)
        scores = np.where(
            pc.equal(predictions, UNDETERMINED), 0, probabilities.max(axis=1)
        )
        return [predictions, scores, scores >= calibration.threshold]

    output_schema = "lang_pred string, score double, accepted boolean"
    return map_columns(
        docs.drop("lang_pred", "score", "accepted"), ["text"], predict, output_schema
    )


@frees_scratch
def run_language_id(
    spark: SparkSession, source: Source, max_rows: int = TrainingConfig.max_rows
) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation.

    The model is fitted on at most `max_rows` of the rest. Rows with a null id are held out.
    """
    docs = read_corpus(spark, source)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    model = fit_language_model(docs.filter(~held_out), TrainingConfig(max_rows))
    return predict_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    )
