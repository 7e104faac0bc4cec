"""A quality classifier using regularised quadratic discriminant analysis on document statistics.

Good and bad documents are each modelled as a Gaussian. Each class's covariance is shrunk towards
the pooled one and towards a diagonal (Friedman, "Regularized Discriminant Analysis", 1989). Fitting
needs only sums, so it processes all labelled rows in a single aggregation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starhouse.llm.arrays import matrix_to_list_array
from starhouse.llm.lookups import can_broadcast_keys
from starhouse.llm.text_statistics import compute_text_statistics
from starhouse.llm.workers import apply_kernel, sanitise_text
from starhouse.operators.joins import join_aggregate

# (numerator, denominator, prior, prior weight) for each ratio. The prior is the typical value in
# prose; smoothing towards it keeps short texts from producing extreme ratios.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.0, 100),
    ("n_letters", "word_chars", 0.96, 100),
    ("n_capitals", "n_letters", 0.03, 100),
    ("n_words", "word_chars", 0.2, 100),
    ("n_dup_lines", "n_lines", 0.0, 2),
    ("n_repeat_words", "n_words", 0.0, 20),
    ("n_distinct_words", "n_words", 0.8, 20),
    ("n_doubled_words", "n_words", 0.01, 20),
    ("n_plain_words", "n_words", 0.97, 20),
    ("n_short_words", "n_words", 0.3, 20),
    ("n_sentence_ends", "n_words", 0.07, 20),
)
FEATURE_COUNT = len(_RATIO_FEATURES) + 1

_MIN_VARIANCE = 1e-4


def quality_features(text: Column | str) -> Column:
    """Return a text's feature vector: its log word count and transformed, smoothed ratios.

    The arcsine square root transform stabilises the variance of each ratio. Null is treated as
    empty text, whose ratios equal the priors.
    """
    return apply_kernel(_compute_features, sanitise_text(text), "array<double>")


def _compute_features(texts: pa.Array) -> pa.Array:
    counts = compute_text_statistics(texts)
    ratios = [
        (counts[numerator] + prior * prior_weight)
        / (counts[denominator] + prior_weight)
        for numerator, denominator, prior, prior_weight in _RATIO_FEATURES
    ]
    return matrix_to_list_array(
        np.column_stack([np.log1p(counts["n_words"]), *np.arcsin(np.sqrt(ratios))])
    )


class Gaussian:
    """A multivariate normal distribution whose covariance is factorised once, at construction."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray):
        self.mean = mean
        self.cholesky = np.linalg.cholesky(covariance)
        self._whitening = np.linalg.inv(self.cholesky).T
        self._log_scale = np.log(np.diag(self.cholesky)).sum()

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant."""
        whitened = (points - self.mean) @ self._whitening
        return -0.5 * np.square(whitened).sum(axis=1) - self._log_scale


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: the good-class prior, plus class densities if both classes had examples."""

    good_share: float
    good: Gaussian | None = None
    bad: Gaussian | None = None

    @property
    def tells_apart(self) -> bool:
        """Whether both class densities were fitted. If not, the score is constant."""
        return self.good is not None and self.bad is not None

    def score(self, features: Column | str) -> Column:
        """Return the probability that a document is good, given its ``quality_features``.

        The score is never null, even for null, empty or very long texts. Rows are scored
        independently: duplicates get equal scores, empty input stays empty, and other columns are
        ignored.
        """
        if not self.tells_apart:
            return F.lit(self.good_share)
        return apply_kernel(self._scores, features, "double")

    def _scores(self, features: pa.Array) -> pa.Array:
        points = (
            features.flatten().to_numpy().reshape(len(features), len(self.good.mean))
        )
        log_odds = self.good.log_density(points) - self.bad.log_density(points)
        log_odds += np.log(self.good_share / (1 - self.good_share))
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def join_labels(
    features: DataFrame, labels: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Return ``features`` and ``label`` for rows whose key has a consistent label of 0 or 1.

    Duplicate labels count once, null and non-binary labels are ignored, and keys with conflicting
    labels are dropped.
    """
    keyed_labels = labels.select(
        F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("label")
    )
    consistent_labels = (
        keyed_labels.filter("label IN (0, 1)")
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    keyed_features = features.select(F.col(key_col).alias("key"), "features")
    return join_aggregate(keyed_features, consistent_labels, "key").select(
        "features", "label"
    )


def build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str,
    label_col: str,
    text_col: str = "text",
) -> DataFrame:
    """Compute ``quality_features`` for documents and attach their labels with ``join_labels``.

    If the label keys are small enough to broadcast, features are computed only for labelled texts.
    Otherwise they are computed for all texts before the join. Neither path shuffles the text.
    """
    texts = docs.select(key_col, text_col).toDF("key", "text")
    keyed_labels = labels.select(key_col, label_col).toDF("key", "label")
    if can_broadcast_keys(keyed_labels):
        texts = texts.join(F.broadcast(keyed_labels.select("key")), "key", "left_semi")
    features = texts.select("key", quality_features("text").alias("features"))
    return join_labels(features, keyed_labels, "key", "label")


def fit_discriminant(
    examples: DataFrame,
    pooling: float = 0.3,
    shrinkage: float = 0.05,
    width: int = FEATURE_COUNT,
) -> Discriminant:
    """Fit the model on ``features`` of length ``width`` and a ``label`` (1 for good, 0 for bad).

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage``
    is the weight of its diagonal. One example per class is enough. If either class has none, every
    document scores the smoothed fraction of good examples, which is 0.5 for an empty training set.
    """
    moments = {
        row["label"]: _Moments.of(row)
        for row in _aggregate_class_sums(examples, width).collect()
    }
    bad, good = moments.get(0), moments.get(1)
    total = sum(class_moments.count for class_moments in moments.values())
    good_prior = ((good.count if good else 0) + 1) / (total + 2)
    if not (bad and good):
        return Discriminant(good_prior)

    pooled = (bad.count * bad.covariance + good.count * good.covariance) / total
    diagonal = np.diag(shrinkage * np.diag(pooled) + _MIN_VARIANCE)

    def fit_gaussian(class_moments: _Moments) -> Gaussian:
        blended = (1 - pooling) * class_moments.covariance + pooling * pooled
        return Gaussian(class_moments.mean, (1 - shrinkage) * blended + diagonal)

    return Discriminant(good_prior, fit_gaussian(good), fit_gaussian(bad))


def _aggregate_class_sums(examples: DataFrame, width: int) -> DataFrame:
    sums = ", ".join(f"sum(features[{i}])" for i in range(width))
    index_pairs = zip(*np.triu_indices(width))
    products = ", ".join(f"sum(features[{i}] * features[{j}])" for i, j in index_pairs)
    return (
        examples.filter("label IN (0, 1) AND features IS NOT NULL")
        .groupBy("label")
        .agg(
            F.count("*").alias("examples"),
            F.expr(f"array({sums})").alias("sums"),
            F.expr(f"array({products})").alias("products"),
        )
    )


@dataclass(frozen=True)
class _Moments:
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, class_sums: Row) -> "_Moments":
        count = class_sums["examples"]
        mean = np.array(class_sums["sums"]) / count
        upper = np.zeros((len(mean), len(mean)))
        upper[np.triu_indices(len(mean))] = class_sums["products"]
        return cls(
            count, mean, (upper + np.triu(upper, 1).T) / count - np.outer(mean, mean)
        )
