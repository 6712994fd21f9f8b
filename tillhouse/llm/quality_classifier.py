"""Score document quality using regularised quadratic discriminant analysis (QDA) on text metrics.

Good and bad documents are each modelled as a Gaussian. Their covariances are shrunk as in Friedman,
"Regularized Discriminant Analysis" (1989). Fitting is a single aggregation over all labelled rows, and scoring is a
plain column expression.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.measures import share
from tillhouse.llm.selection import get_binary_labels

# (numerator, denominator) columns for each ratio feature.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_words", "word_chars"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_doubled_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
NUM_FEATURES = len(RATIO_FEATURES) + 1
# Keeps the covariance matrix invertible when a feature is constant.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Shrinkage:
    """Shrinkage of class covariances toward the ``pooled`` covariance, then the ``diagonal`` of overall variances."""

    pooled: float = 0.4
    diagonal: float = 0.005


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitening`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    @classmethod
    def factored(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)), math.log(prior))

    def log_density(self, feature_vector: Column) -> Column:
        """Return ``log(prior * density)``, up to a constant shared by both classes."""
        centred = [
            feature_vector[i] - mean for i, mean in enumerate(self.mean.tolist())
        ]
        whitened = (
            sum(centred[j] * weight for j, weight in enumerate(row[: i + 1]))
            for i, row in enumerate(self.whitening.tolist())
        )
        squared_mahalanobis = sum(F.pow(value, 2) for value in whitened)
        return (
            self.log_prior
            + float(np.log(np.diag(self.whitening)).sum())
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian


def features() -> Column:
    """Build approximately normal features: the log word count and the arcsine square root of each ratio."""
    return F.array(
        F.log1p("n_words"),
        *(
            F.asin(F.sqrt(share(numerator, denominator)))
            for numerator, denominator in RATIO_FEATURES
        ),
    )


def fit_quality_model(
    metrics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    shrinkage: Shrinkage = Shrinkage(),
) -> QualityModel:
    """Fit the model on all rows from ``with_measures`` whose ``doc_id`` is labelled 1 (good) or 0 (bad).

    Only per-class aggregates are collected to the driver. Duplicate rows each count. If either class is missing, the
    model gives every text the same score: the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    labelled = metrics.select("doc_id", features().alias("point")).join(
        get_binary_labels(labels, label_col), "doc_id"
    )
    means = [f"avg(point[{i}])" for i in range(NUM_FEATURES)]
    products = [
        f"sum(point[{row}] * point[{column}])"
        for row, column in zip(*np.tril_indices(NUM_FEATURES))
    ]
    class_stats = labelled.groupBy("label").agg(
        F.count("*").alias("rows"),
        F.array(*map(F.expr, means)).alias("mean"),
        F.array(*map(F.expr, products)).alias("products"),
    )
    return _fit_from_sums({row.label: row for row in class_stats.collect()}, shrinkage)


def score_quality(metrics: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the row's text is good. Null text is scored as empty text."""
    feature_vector = F.col("score")
    log_odds = model.good.log_density(feature_vector) - model.bad.log_density(
        feature_vector
    )
    return metrics.withColumn("score", features()).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )


def _fit_from_sums(class_stats: dict[int, Row], shrinkage: Shrinkage) -> QualityModel:
    counts = np.array(
        [class_stats[label].rows if label in class_stats else 0 for label in (0, 1)]
    )
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                Gaussian.factored(np.zeros(NUM_FEATURES), np.eye(NUM_FEATURES), prior)
                for prior in priors
            )
        )

    means = np.array([class_stats[label].mean for label in (0, 1)])
    products = np.zeros((2, NUM_FEATURES, NUM_FEATURES))
    rows, columns = np.tril_indices(NUM_FEATURES)
    products[:, rows, columns] = products[:, columns, rows] = [
        class_stats[label].products for label in (0, 1)
    ]
    covariances = (
        products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    )

    weights = counts / counts.sum()
    pooled = np.tensordot(weights, covariances, 1)
    overall_variances = np.diag(pooled) + weights @ (means - weights @ means) ** 2
    shrunk = (1 - shrinkage.pooled) * covariances + shrinkage.pooled * pooled
    shrunk = (1 - shrinkage.diagonal) * shrunk + np.diag(
        shrinkage.diagonal * overall_variances + _MIN_VARIANCE
    )
    return QualityModel(*map(Gaussian.factored, means, shrunk, priors))
