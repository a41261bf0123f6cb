"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over a few transformed features of the whole text. Spark aggregates their
moments over all labelled documents, and only those sums are collected to fit the model.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tripyard.functions import ColumnOrName, evaluate_once
from tripyard.llm.batches import TokenizedBatch, matrix_to_list_array, map_texts
from tripyard.operators.joins import split_by_keys
from tripyard.runtime import checkpoint

POOLING = 0.25
SHRINKAGE = 0.05

# Character classes whose proportions are used as features.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_breaks": "\n",
}
STATISTICS = (
    *_CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "stutters",
    "echoes",
    "word_length",
)

_REPEAT_WINDOW_WORDS = 8
# Smooth with pseudo-counts of typical text so one odd character cannot skew a short text.
_SMOOTHING_WORDS = 8
_PLAIN_WORD_BYTES = 6


@dataclass(frozen=True)
class Gaussian:
    """A class distribution. ``whitener`` caches the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of prior times density, up to a constant shared by all classes."""
        mahalanobis = (((features - self.mean) @ self.whitener.T) ** 2).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian each for poor and good documents."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Fit from each class's summed outer products of the vectors ``(1, *features)``."""
        class_counts = moments[:, 0, 0]
        log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
        if not class_counts.all():
            standard_normal = np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
            return cls(
                *(Gaussian(*standard_normal, log_prior) for log_prior in log_priors)
            )

        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled_cov = np.average(covariances, axis=0, weights=class_counts)
        diagonal_cov = np.diag(
            np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-4
        )
        gaussians = []
        for mean, class_cov, log_prior in zip(means, covariances, log_priors):
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            factor = np.linalg.cholesky(
                (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
            )
            gaussians.append(Gaussian(mean, np.linalg.inv(factor), log_prior))
        return cls(*gaussians)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is good. Null is scored as the empty string.

        The score depends only on the full, untruncated text, so identical texts score the same.
        """
        return map_texts(
            text, lambda texts: self.probabilities(text_statistics(texts)), "double"
        )


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """Compute :data:`STATISTICS` per text. Ratios are arcsine-transformed to stabilise variance."""
    words = TokenizedBatch(texts)
    codes, _ = words.encoded()
    text_ids = words.owners()

    def repeats_at_lag(lag: int) -> np.ndarray:
        is_repeat = np.zeros(len(words), bool)
        is_repeat[lag:] = (codes[lag:] == codes[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
        return is_repeat

    nearby_repeats = np.any(
        [repeats_at_lag(lag) for lag in range(2, _REPEAT_WINDOW_WORDS + 1)], axis=0
    )
    # Each word feature's mask and its prior, the proportion expected in typical text.
    word_masks = [
        (words.lengths <= 3, 0.35),
        (words.lengths > 15, 0.0),
        (repeats_at_lag(1), 0.0),
        (nearby_repeats, 0.05),
    ]
    word_count = words.counts() + _SMOOTHING_WORDS
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    byte_count = histograms.sum(axis=1) + _SMOOTHING_WORDS * _PLAIN_WORD_BYTES
    ratios = [
        histograms[:, list(chars.encode())].sum(axis=1) / byte_count
        for chars in _CHARACTER_CLASSES.values()
    ] + [
        (words.totals(mask) + prior * _SMOOTHING_WORDS) / word_count
        for mask, prior in word_masks
    ]
    return np.column_stack(
        [*np.arcsin(np.sqrt(ratios)), np.log(byte_count / word_count)]
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit the classifier on every document labelled 0 or 1 in ``labels (doc_id, quality)``.

    Each class's covariance is shrunk towards the pooled covariance by ``pooling``, then towards a
    diagonal one by ``shrinkage``. This keeps the fit stable with few labels or constant features.

    Other labels and null ids are dropped. Labels are deduplicated but documents are not, and an id
    with both labels counts in both classes. If a class has no examples, every text scores
    ``(good + 1) / (labelled + 2)``. Other columns are ignored.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "Pooling and shrinkage must lie between 0 and 1, shrinkage above 0."
        )
    targets = labels.filter("doc_id is not null and quality in (0, 1)")
    targets = checkpoint(
        targets.selectExpr("bigint(doc_id) doc_id", "int(quality) quality").distinct()
    )
    texts = docs.selectExpr("bigint(doc_id) as doc_id", "text")
    candidates, _ = split_by_keys(texts, targets.select("doc_id"))
    features = evaluate_once(
        map_texts("text", _features_with_intercept, "array<double>")
    )
    outer_product = "flatten(transform(vector, a -> transform(vector, b -> a * b)))"
    moment_sums = (
        candidates.select("doc_id", features.alias("vector"))
        .join(targets, "doc_id")
        .selectExpr("quality", f"posexplode({outer_product}) as (position, product)")
        .groupBy("quality", "position")
        .sum("product")
    )
    dim = len(STATISTICS) + 1
    moments = np.zeros((2, dim, dim))
    for quality, position, total in moment_sums.collect():
        moments[quality].flat[position] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and including duplicates.

    Other columns pass through regardless of their names. Empty input returns no rows.
    """
    return docs.filter(model.score("text") >= threshold)


def _features_with_intercept(texts: list[bytes]) -> pa.Array:
    return matrix_to_list_array(np.insert(text_statistics(texts), 0, 1.0, axis=1))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
