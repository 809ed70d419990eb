"""A document classifier that outputs a log-likelihood ratio, independent of the class prior.

The model is a logistic regression on surface features and word log-odds. The log-odds are
cross-fitted on two folds, and each text is scored with the out-of-fold estimates. This keeps a
text's own label from leaking into its word features, during both training and inference.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from orelake.llm.words import Words
from orelake.llm.workers import as_list, make_batch_udf

_WORD_BUCKETS = 2**18
_INFORMATIVE_WORD_FRACTION = 0.001
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25
_MAX_Z_SCORE = 10
_SHAPE_FEATURES, _WORD_FEATURES = 13, 3

_SENTENCE_PUNCTUATION = b".,;:?'\"()-"
_COUNTED_CHARACTERS = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_PUNCTUATION,
    string.punctuation.encode().translate(None, _SENTENCE_PUNCTUATION),
)
_NORMALIZATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
).lower()
_VECTOR_TYPE = pa.list_(pa.float64())


def extract_surface_features(text: bytes, compressor: ZstdCompressor) -> list[float]:
    """Compute document-level length, repetition and character-class features."""
    word_counts = Counter(Words(text))
    lines = text.splitlines()
    n_bytes, n_words, n_lines = (
        max(n, 1) for n in (len(text), word_counts.total(), len(lines))
    )
    return [
        math.log(n_words),
        math.log(n_bytes / n_words),
        math.log(n_words / n_lines),
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / (n_words + 10),
        sum(count for word, count in word_counts.items() if len(word) <= 3) / n_words,
        len(set(lines)) / n_lines,
        sum(line.rstrip().endswith((b".", b"?")) for line in lines) / n_lines,
        min(len(compressor.compress(text)) / n_bytes, 1),
        *[
            1 - len(text.translate(None, chars)) / n_bytes
            for chars in _COUNTED_CHARACTERS
        ],
    ]


def hash_word_features(text: bytes) -> np.ndarray:
    """Hash the text's distinct words to feature indices. The lowest bit encodes the text's fold."""
    hashes = np.fromiter(
        map(crc32, set(Words(text.translate(_NORMALIZATION_TABLE)))), np.int64
    )
    return 2 * np.unique(hashes % _WORD_BUCKETS) + crc32(text) % 2


def features(texts: Sequence[bytes], word_odds: np.ndarray) -> np.ndarray:
    """Build a feature vector per text and label. `word_odds` has one row per hashed word index."""
    compressor = ZstdCompressor(1)
    vectors = np.zeros(
        (len(texts), word_odds.shape[1], _SHAPE_FEATURES + _WORD_FEATURES)
    )
    for text_vectors, text in zip(vectors, texts):
        text_vectors[:, :_SHAPE_FEATURES] = extract_surface_features(text, compressor)
        if len(log_odds := word_odds[hash_word_features(text) ^ 1]):
            text_vectors.T[_SHAPE_FEATURES:] = (
                log_odds.min(axis=0),
                log_odds.mean(axis=0),
                log_odds.max(axis=0),
            )
    return vectors


@dataclass(frozen=True)
class RidgeLogisticRegression:
    """Ridge logistic regression on standardized inputs. Scores exclude the prior log-odds."""

    centers: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, inputs: np.ndarray, outcomes: np.ndarray) -> RidgeLogisticRegression:
        n_features = inputs.shape[1]
        if len(np.unique(outcomes)) < 2:
            return cls(
                np.zeros(n_features), np.ones(n_features), np.zeros(n_features + 1)
            )
        model = cls(
            inputs.mean(axis=0), inputs.std(axis=0) + 1e-6, np.zeros(n_features + 1)
        )
        design = model._design(inputs)
        weights = model.weights
        prior_log_odds = _logit(outcomes.mean())
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(prior_log_odds + design @ weights)
            gradient = design.T @ (outcomes - probs) - _RIDGE_PENALTY * weights
            hessian = design.T * (
                probs * (1 - probs)
            ) @ design + _RIDGE_PENALTY * np.eye(n_features + 1)
            step = np.linalg.solve(hessian, gradient)
            weights = weights + step / max(1, np.abs(step).max())
        return cls(model.centers, model.scales, weights)

    def evidence(self, inputs: np.ndarray) -> np.ndarray:
        return self._design(inputs) @ self.weights

    def _design(self, inputs: np.ndarray) -> np.ndarray:
        z_scores = (inputs - self.centers) / self.scales
        clipped = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
        return np.column_stack([np.ones(len(inputs)), clipped])


@dataclass(frozen=True)
class TextClassifier:
    """Multi-label classifier with word log-odds and a regression per label.

    All labels share a single feature extraction pass over each text.
    """

    word_odds: np.ndarray
    regressions: list[RidgeLogisticRegression]

    @classmethod
    def fit(cls, examples: DataFrame, n_labels: int) -> TextClassifier:
        """Fit the classifier on rows with a binary `text` column and an `outcomes` array.

        `outcomes` holds 0, 1 or null for each label. `examples` is scanned more than once and must
        be bounded in size, since its features are collected to the driver.
        """
        spark = examples.sparkSession
        word_odds = _fit_word_log_odds(examples, n_labels)
        broadcast_odds = spark.sparkContext.broadcast(word_odds)

        def extract_flat_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(np.ravel, features(as_list(texts), broadcast_odds.value)),
                _VECTOR_TYPE,
            )

        training_data = examples.select(
            make_batch_udf(spark, extract_flat_features, _VECTOR_TYPE)("text"),
            "outcomes",
            F.xxhash64("text"),
        )
        training_data = (
            training_data.toDF("inputs", "outcomes", "key").toArrow().sort_by("key")
        )
        inputs, outcomes = (
            training_data[name]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            for name in ("inputs", "outcomes")
        )
        inputs = inputs.reshape(-1, n_labels, _SHAPE_FEATURES + _WORD_FEATURES)
        regressions = [
            RidgeLogisticRegression.fit(
                inputs[~np.isnan(targets), label], targets[~np.isnan(targets)]
            )
            for label, targets in enumerate(outcomes.reshape(-1, n_labels).T)
        ]
        return cls(word_odds, regressions)

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the log-likelihood ratio for each text and label."""
        inputs_by_label = features(texts, self.word_odds).swapaxes(0, 1)
        return np.column_stack(
            list(
                map(RidgeLogisticRegression.evidence, self.regressions, inputs_by_label)
            )
        )

    def evidence_of(self, spark: SparkSession, text: Column) -> Column:
        """Return the per-label log-likelihood ratios from `evidence` as an array column."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(broadcast_model.value.evidence(as_list(texts))), _VECTOR_TYPE
            )

        return make_batch_udf(spark, score_batch, _VECTOR_TYPE)(text)


def _fit_word_log_odds(examples: DataFrame, n_labels: int) -> np.ndarray:
    """Estimate the log-odds shift from the base rate for each hashed word index and label.

    Most words are uninformative, but many rare words correlate with a label by chance. Each shift
    is therefore weighted by the posterior probability that the word is informative.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_word_features(text) for text in as_list(texts)], pa.list_(pa.int64())
        )

    hash_udf = make_batch_udf(examples.sparkSession, hash_batch, pa.list_(pa.int64()))
    outcomes = [F.col("outcomes")[label] for label in range(n_labels)]
    count_exprs = [
        *map(F.count, outcomes),
        *[F.count_if(outcome == 1) for outcome in outcomes],
    ]
    totals, positives = np.split(np.array(examples.agg(*count_exprs).first()), 2)
    base_rate = (positives + 0.5) / (totals + 1)

    by_index = examples.select(
        F.explode(hash_udf("text")).alias("slot"), "outcomes"
    ).groupBy("slot")
    indices, *counts = (
        column.to_numpy() for column in by_index.agg(*count_exprs).toArrow().columns
    )
    totals, positives = np.split(np.column_stack(counts), 2, axis=1)
    rate = (positives + 2 * base_rate) / (totals + 2)
    gain = positives * np.log(rate / base_rate) + (totals - positives) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    informative_prob = _sigmoid(
        _logit(_INFORMATIVE_WORD_FRACTION) + gain - np.log1p(totals) / 2
    )
    log_odds = np.zeros((2 * _WORD_BUCKETS, n_labels), np.float32)
    log_odds[indices] = informative_prob * (_logit(rate) - _logit(base_rate))
    return log_odds


def _logit(prob: np.ndarray | float) -> np.ndarray:
    return np.log(prob / (1 - prob))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
