"""Classify document quality with regularised quadratic discriminant analysis of text statistics.

Each class is modelled as a Gaussian over :data:`FEATURES`. Its covariance is shrunk towards the
pooled covariance, and then towards the diagonal matrix of feature variances (Friedman, 1989). This
keeps it invertible for small classes and constant features. Training is a single aggregation over
all labelled documents, and scoring is a single pass with no shuffle.

Scores depend only on the text, and null text is treated as empty. Labels other than 0 and 1, labels
with no matching document, and conflicting labels for the same id are ignored. If either class has
no examples, every score is the smoothed positive-class prior, which is 0.5 with no training data.
Every row is scored on its full text, including duplicates and rows with a null id. Empty input
produces no rows. Extra columns are preserved unless an output column has the same name.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.arrays import column
from paylens.llm.text_statistics import text_statistics
from paylens.operators.joins import shuffle_join

# Maps each feature name to its (numerator, denominator) counts.
_RATIO_FEATURES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "stops": ("n_stops", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
}
FEATURES = ("words", "word_length", "line_length", *_RATIO_FEATURES)

_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitener`` is the covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, up to an additive constant shared by all classes."""
        squared_mahalanobis = np.square((samples - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitener)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class DiscriminantModel:
    """A fitted classifier."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, features: Column | str) -> Column:
        """Return the probability of label 1 for a :func:`text_features` column."""

        @F.arrow_udf("double")
        def probability(vectors: pa.Array) -> pa.Array:
            samples = _to_feature_matrix(vectors)
            log_likelihood_ratio = self.good.log_density(
                samples
            ) - self.poor.log_density(samples)
            return pa.array(
                np.exp(-np.logaddexp(0, -log_likelihood_ratio - self.prior_log_odds))
            )

        return probability(features)


def text_features(text: Column | str) -> Column:
    """Compute :data:`FEATURES` as an array, transformed to be closer to normally distributed.

    Lengths use a log transform, and proportions use an arcsine square root transform.
    """
    counts = text_statistics(text)

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return F.array(
        F.log1p(counts["n_words"]),
        F.log1p(safe_ratio("word_chars", "n_words")),
        F.log1p(safe_ratio("n_words", "n_lines")),
        *(F.asin(F.sqrt(safe_ratio(*fields))) for fields in _RATIO_FEATURES.values()),
    )


def with_features(docs: DataFrame) -> DataFrame:
    """Add the ``features`` column, which fitting and scoring use instead of the raw text."""
    return docs.withColumn("features", text_features("text"))


def fit(
    features_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.1,
    ridge: float = 0.05,
) -> DiscriminantModel:
    """Fit the classifier on every row of ``features_df`` whose ``doc_id`` has a label.

    ``pooling`` is the weight of the pooled covariance; 1 gives linear discriminant analysis.
    ``ridge`` is the weight of the feature variances across both classes, and must be positive.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must lie in [0, 1] and ridge in (0, 1].")
    moments = _compute_class_moments(features_df, labels, label_col)
    class_counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        standard_normal = Gaussian.of(np.zeros(len(FEATURES)), np.eye(len(FEATURES)))
        return DiscriminantModel(standard_normal, standard_normal, prior_log_odds)

    pooled_cov = (
        sum(n * _covariance(m) for n, m in zip(class_counts, moments))
        / class_counts.sum()
    )
    variances = np.diag(
        np.maximum(np.diag(_covariance(moments.sum(axis=0))), _MIN_VARIANCE)
    )

    def fit_gaussian(class_moments: np.ndarray) -> Gaussian:
        shrunk_cov = (1 - pooling) * _covariance(class_moments) + pooling * pooled_cov
        return Gaussian.of(
            _mean(class_moments), (1 - ridge) * shrunk_cov + ridge * variances
        )

    return DiscriminantModel(
        fit_gaussian(moments[0]), fit_gaussian(moments[1]), prior_log_odds
    )


def classify(
    features_df: DataFrame, model: DiscriminantModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``, else 0."""
    scored = features_df.withColumn("score", model.score("features"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_class_moments(
    features_df: DataFrame, labels: DataFrame, label_col: str
) -> np.ndarray:
    """Sum ``outer(v, v)`` per class, where ``v = (1, *features)``.

    Each matrix holds the class's row count, feature sums and sums of cross-products.
    """
    dim = len(FEATURES) + 1

    def accumulate_moments(batches):
        totals = np.zeros((2, dim, dim))
        for batch in batches:
            samples = np.insert(_to_feature_matrix(batch["features"]), 0, 1.0, axis=1)
            for class_label in (0, 1):
                class_samples = samples[column(batch, "label") == class_label]
                totals[class_label] += class_samples.T @ class_samples
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    numeric_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    )
    valid_labels = (
        numeric_labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id").avg("label")
    )
    valid_labels = valid_labels.toDF("doc_id", "label").filter(
        F.col("label").isin(0, 1)
    )
    train_df = shuffle_join(
        features_df.select("doc_id", "features"), valid_labels, ["doc_id"]
    )
    cell_totals = (
        train_df.mapInArrow(accumulate_moments, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, dim, dim))
    for flat_idx, total in cell_totals.collect():
        moments.flat[flat_idx] = total
    return moments


def _mean(moments: np.ndarray) -> np.ndarray:
    return moments[0, 1:] / moments[0, 0]


def _covariance(moments: np.ndarray) -> np.ndarray:
    return moments[1:, 1:] / moments[0, 0] - np.outer(_mean(moments), _mean(moments))


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(FEATURES))
