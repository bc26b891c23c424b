"""A quality classifier: kernel ridge regression on document statistics, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht, NeurIPS 2007) approximate a Gaussian kernel, which makes the model
linear. Each partition computes partial sums of the normal equations, and only the total is collected to the driver.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_batches, map_rows
from starmart.llm.expressions import valid_text
from starmart.sources.scratch import stage

N_FEATURES = 512
RIDGE = 0.1
# Kernel bandwidth, as a multiple of a document's typical distance from the mean.
BANDWIDTH = 1.5

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_case",
    "digits",
    "stops",
    "symbols",
    "words_without_letters",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
)

_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_SETS = [
    np.frombuffer(characters.encode(), np.uint8)
    for characters in (
        string.ascii_uppercase,
        string.digits,
        _PUNCTUATION,
        "".join(set(string.punctuation) - set(_PUNCTUATION)),
    )
]
_NON_LETTERS = string.punctuation + string.digits
# Additive smoothing: ratios assume this many extra plain words, to avoid extreme values for very short texts.
_PADDING_WORDS = 4
_BATCH_ROWS = 2048


def document_statistics(text: str) -> list[float]:
    """Compute ``STATISTICS`` over the full text. Ratios are square-root transformed to stabilise their variance."""
    words = text.split()
    lines = [line for line in text.split("\n") if line]
    word_counts = Counter(words)
    byte_counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)
    n_words = len(words) + _PADDING_WORDS
    n_chars = len(text) + 6 * _PADDING_WORDS
    ratios = [
        *(byte_counts[characters].sum() / n_chars for characters in _CHARACTER_SETS),
        sum(n for word, n in word_counts.items() if not word.strip(_NON_LETTERS))
        / n_words,
        sum(n for word, n in word_counts.items() if len(word) <= 3) / n_words,
        (len(word_counts) + _PADDING_WORDS) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_chars,
    ]
    lengths = [n_words, n_chars / n_words, n_chars / max(len(lines), 1)]
    return [*map(math.log, lengths), *map(math.sqrt, ratios)]


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map from statistics to vectors whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample random features for a Gaussian kernel with per-statistic standard deviations ``length_scales``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and a monotonic calibration curve from ``raw_scores`` to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    chances: np.ndarray

    def score(self, text: str) -> float:
        raw_score = self.features(np.array(document_statistics(text))) @ self.weights
        return float(np.interp(raw_score, self.raw_scores, self.chances))


def fit_quality_model(
    examples: DataFrame,
    n_features: int = N_FEATURES,
    ridge: float = RIDGE,
    bandwidth: float = BANDWIDTH,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``text`` and ``label`` columns of ``examples``, as returned by ``labelled_texts``.

    Calibration uses leave-one-out scores, which have a closed form in ridge regression, avoiding in-sample bias
    without a holdout set. If all examples have the same label, the model always predicts that label. If there are
    no examples, it always predicts 0.5.
    """
    statistics = map_rows(document_statistics, "array<double>", valid_text("text"))
    stats_df = stage(examples.select(statistics.alias("statistics"), "label"))
    stddev_expr = F.array(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    )
    mean_label, stddevs = stats_df.select(F.avg("label"), stddev_expr).first()
    # Floor the standard deviations so that near-constant statistics do not dominate distances to unseen texts.
    length_scales = (
        np.fmax(np.array(stddevs, float).round(9), 0.05)
        * bandwidth
        * math.sqrt(len(STATISTICS))
    )
    features = FourierFeatures.draw(length_scales, n_features, seed)
    if mean_label in (None, 0, 1):
        probability = 0.5 if mean_label is None else mean_label
        return QualityModel(
            features, np.zeros(n_features), np.zeros(1), np.array([probability])
        )

    centred_df = stats_df.withColumn("target", F.col("label") - mean_label)
    gram, moments = _normal_equations(centred_df, features)
    # Invert by eigendecomposition: the multithreaded LU in ``inv`` can hang after a fork, and PySpark forks.
    inverse = np.linalg.pinv(gram + ridge * np.eye(n_features), hermitian=True)
    weights = inverse @ moments
    return QualityModel(
        features, weights, *_fit_calibration(centred_df, features, weights, inverse)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a document is high quality, based only on its full text.

    Null is treated as empty, and identical texts get the same score. No shuffle is required.
    """
    return docs.withColumn("score", map_rows(model.score, "double", valid_text(text)))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text: str = "text"
) -> DataFrame:
    """Keep the documents that score at least ``min_score``, with the input columns only."""
    return docs.where(map_rows(model.score, "double", valid_text(text)) >= min_score)


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _normal_equations(
    centred_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y for features Z and targets y by summing per partition, then shuffling by equation."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(_BATCH_ROWS):
                design_matrix = features(_as_matrix(chunk["statistics"]))
                sums += design_matrix.T @ np.column_stack(
                    [design_matrix, chunk["target"].to_numpy()]
                )
        yield pa.record_batch({"equation": np.arange(n_features), "terms": list(sums)})

    partials = centred_df.select("statistics", "target").mapInArrow(
        sum_partition, "equation bigint, terms array<double>"
    )
    totals = dict(
        partials.groupBy("equation")
        .agg(Summarizer.sum(array_to_vector("terms")))
        .collect()
    )
    equations = np.array([totals[i].toArray() for i in range(n_features)])
    return equations[:, :-1], equations[:, -1]


def _fit_calibration(
    centred_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve from raw scores, rounded to 3 decimals, to the positive rate and return its points."""

    def predict_loo(statistics: pa.Array, target: pa.Array) -> pa.Array:
        design_matrix = features(_as_matrix(statistics))
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        return pa.array(
            (design_matrix @ weights - leverage * target.to_numpy()) / (1 - leverage)
        )

    batch_bytes = _BATCH_ROWS * 8 * len(STATISTICS)
    raw_score = map_batches(
        predict_loo,
        "double",
        F.col("statistics"),
        F.col("target"),
        batch_bytes=batch_bytes,
    )
    scored_df = centred_df.select(F.round(raw_score, 3).alias("raw"), "label")
    binned_df = stage(
        scored_df.groupBy("raw").agg(
            F.avg("label").alias("label"), F.count("*").alias("weight")
        )
    )
    calibrator = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(
        binned_df
    )
    return calibrator.boundaries.toArray(), calibrator.predictions.toArray().clip(0, 1)
