"""Document quality classifier using Friedman's regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over ``text_statistics`` with its own covariance, so low-quality text can
have much higher variance than prose. Training needs only sums, which tasks aggregate over all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.llm.arrays import RaggedArray
from markledger.llm.bloom import map_prefiltered_texts
from markledger.llm.frames import select_id_and_text, map_texts
from markledger.llm.text_statistics import STATISTICS, text_statistics
from markledger.operators.joins import lookup
from markledger.sources.scratch import materialize, scratch_scope

# Prevents a feature that was constant in training from ruling out every text with a different value.
VARIANCE_FLOOR = 1e-4

_NUM_FEATURES = len(STATISTICS)


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking a class covariance towards the pooled covariance, then the overall feature variances."""

    pooled: float = 0.3
    diagonal: float = 0.1

    def __post_init__(self):
        if not (0 <= self.pooled <= 1 and 0 < self.diagonal <= 1):
            raise ValueError("pooled must lie in [0, 1] and diagonal in (0, 1]")


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian density of one class, with the precomputed lower Cholesky ``factor`` of its covariance."""

    mean: np.ndarray
    factor: np.ndarray
    examples: int

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant.

        Forward substitution gives the Mahalanobis distance without inverting the covariance.
        """
        whitened = features - self.mean
        for i, row in enumerate(self.factor):
            whitened[:, i] = (
                whitened[:, i] - (whitened[:, :i] * row[:i]).sum(axis=1)
            ) / row[i]
        return (
            np.log1p(self.examples)
            - np.log(self.factor.diagonal()).sum()
            - (whitened**2).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def from_sums(cls, sums: np.ndarray, shrinkage: Shrinkage) -> QualityModel:
        """Fit the model from sufficient statistics.

        ``sums[label]`` is the sum of the outer products of ``(1, *features)`` over that label's documents.
        """
        counts = sums[:, 0, 0]
        totals = sums[:, 0, 1:]
        products = sums[:, 1:, 1:]
        num_docs = max(counts.sum(), 1)
        global_mean = totals.sum(axis=0) / num_docs
        variances = np.maximum(
            products.sum(axis=0).diagonal() / num_docs - global_mean**2, VARIANCE_FLOOR
        )
        means = [
            total / count if count else global_mean
            for count, total in zip(counts, totals)
        ]
        scatters = [
            product - count * np.outer(mean, mean)
            for count, mean, product in zip(counts, means, products)
        ]
        pooled_cov = sum(scatters) / num_docs

        def fit_density(
            count: float, mean: np.ndarray, scatter: np.ndarray
        ) -> ClassDensity:
            blended_cov = (1 - shrinkage.pooled) * (
                scatter / count if count else pooled_cov
            ) + shrinkage.pooled * pooled_cov
            covariance = (
                1 - shrinkage.diagonal
            ) * blended_cov + shrinkage.diagonal * np.diag(variances)
            return ClassDensity(mean, np.linalg.cholesky(covariance), int(count))

        return cls(*map(fit_density, counts, means, scatters))

    def chance_of_good(self, features: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.chance_of_good(text_statistics(texts)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    shrinkage: Shrinkage = Shrinkage(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``), without shuffling text.

    Features come from the text alone. Labels that are null, out of range, conflicting or have no matching
    document are ignored. Duplicate labels count once, while duplicate documents count each time. If a class
    has no examples, every text scores the smoothed fraction of good examples, or 0.5 if there are no labels.
    """
    with scratch_scope(docs.sparkSession):
        valid_labels = labels.where(
            F.col("doc_id").isNotNull() & F.col("quality").cast("int").isin(0, 1)
        )
        mean_labels = valid_labels.groupBy(
            F.col("doc_id").cast("bigint").alias("doc_id")
        ).agg(F.avg(F.col("quality").cast("int")).alias("label"))
        consistent_labels = materialize(
            mean_labels.where(F.col("label").isin(0, 1)), "labels"
        )
        texts = select_id_and_text(docs, id_column, text_column)
        features = map_prefiltered_texts(
            texts, consistent_labels, _compute_features, "statistics", "array<double>"
        )
        examples = lookup(
            materialize(features, "statistics"), consistent_labels, "doc_id"
        )
        partial_sums = examples.select("label", "statistics").mapInArrow(
            _sum_products, "cell bigint, total double"
        )
        cell_totals = partial_sums.groupBy("cell").agg(F.sum("total")).collect()

    sums = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for flat_index, total in cell_totals:
        sums.flat[flat_index] = total
    return QualityModel.from_sums(sums, shrinkage)


def _compute_features(texts: pa.Array) -> pa.Array:
    return RaggedArray.of_lengths(
        text_statistics(texts).ravel(), [_NUM_FEATURES] * len(texts)
    ).to_arrow()


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        design_matrix = np.insert(
            batch["statistics"].flatten().to_numpy().reshape(-1, _NUM_FEATURES),
            0,
            1,
            axis=1,
        )
        for label, total in enumerate(sums):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            total += class_rows.T @ class_rows
    yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["cell", "total"])


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability, from 0 to 1, that the full text is good. Null is scored as the empty string."""
    return map_texts(text, lambda: model, "double")


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving duplicates and all columns.

    If either class has no training examples, the model cannot discriminate and all rows are returned.
    """
    if not (model.poor.examples and model.good.examples):
        return docs
    return docs.where(quality_score(text_column, model) >= threshold)
