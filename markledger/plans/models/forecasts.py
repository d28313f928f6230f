"""Early-warning models, trained on results before a cutoff date and evaluated on the rest."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.functions.metrics import clamp
from markledger.plans.models.history import FEATURES, with_history_features
from markledger.sources.data_folder import DataFolder
from markledger.sources.editions import VersionStore
from markledger.sources.inline import inline_table
from markledger.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

TRAIN_TEST_CUTOFF = date(2024, 7, 1)
RIDGE_PENALTY = 1e-4
ROC_BINS = 1000
# Round weights for reproducibility: their trailing digits depend on task completion order.
WEIGHT_DECIMAL_PLACES = 6

QUALITY_SCHEMA = "model string, measure string, value double, baseline double"

_ID_COLUMNS = ("result_id", "learner_id", "assessment_id")


@dataclass(frozen=True)
class Forecast:
    """Predictions with evaluation metrics for the model and a simple baseline. A metric is ``None`` if it
    cannot be computed on the test set."""

    predictions: DataFrame
    quality: dict[str, float | None]

    def reported(self, name: str, quality_dir: str | None = None) -> DataFrame:
        """Write a metrics table with a ``value`` and ``baseline`` per ``measure``, and return the predictions.

        The table is saved as a new version in ``quality_dir`` (a scratch folder by default) and registered as
        the temp view ``<name>_quality``.
        """
        spark = self.predictions.sparkSession
        metric_names = [
            metric for metric in self.quality if not metric.startswith("baseline_")
        ]
        rows = [
            (name, metric, self.quality[metric], self.quality.get(f"baseline_{metric}"))
            for metric in metric_names
        ]
        store = VersionStore(
            spark, quality_dir or create_scratch_folder(spark, "quality").path
        )
        store.write(
            store.next_number(), inline_table(spark, rows, QUALITY_SCHEMA).coalesce(1)
        )
        store.newest().createOrReplaceTempView(f"{name}_quality")
        log.info("%s: %s", name, self.quality)
        return self.predictions


def predict_pass(
    results: DataFrame, assessments: DataFrame, cutoff: date = TRAIN_TEST_CUTOFF
) -> Forecast:
    """Predict ``pass_probability`` for results on or after the cutoff, using logistic regression on history features."""
    train, test = _split_train_test(
        with_history_features(results, assessments),
        F.col("passed").cast("double"),
        cutoff,
    )
    pass_rate = train.agg(F.avg("label")).first()[0]
    baseline = 0.5 if pass_rate is None else pass_rate

    probability = F.lit(baseline)
    if pass_rate not in (None, 0, 1):
        log_odds = _fit_linear(
            LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4), train
        )
        probability = 1 / (1 + F.exp(-log_odds))

    predictions = test.select(
        *_ID_COLUMNS, "passed", probability.alias("pass_probability")
    )
    metrics = {
        "roc_auc": _compute_roc_auc(predictions),
        "baseline_roc_auc": 0.5,
        **_compute_regression_metrics(test, probability, baseline),
    }
    return Forecast(predictions, metrics)


def run_predict_pass(
    spark: SparkSession, data_dir: str, quality_dir: str | None = None
) -> DataFrame:
    """Predict before each assessment whether a learner will pass."""
    data = DataFolder(spark, data_dir)
    return predict_pass(data.results, data.assessments).reported(
        "predict_pass", quality_dir
    )


def predict_score(
    results: DataFrame, assessments: DataFrame, cutoff: date = TRAIN_TEST_CUTOFF
) -> Forecast:
    """Compute ``predicted_percent`` for results on or after the cutoff that have a valid percentage score."""
    valid_results = with_history_features(results, assessments).where(
        F.col("percent").isNotNull()
    )
    train, test = _split_train_test(valid_results, F.col("percent"), cutoff)
    mean_label, min_label, max_label = train.agg(
        F.avg("label"), F.min("label"), F.max("label")
    ).first()
    baseline = 50.0 if mean_label is None else mean_label

    raw_prediction = (
        F.lit(baseline)
        if min_label == max_label
        else _fit_linear(LinearRegression(regParam=RIDGE_PENALTY), train)
    )
    prediction = clamp(raw_prediction, 0.0, 100.0)

    predictions = test.select(
        *_ID_COLUMNS,
        F.col("percent").alias("actual_percent"),
        prediction.alias("predicted_percent"),
    )
    metrics = _compute_regression_metrics(test, prediction, baseline)
    return Forecast(predictions, metrics)


def run_predict_score(
    spark: SparkSession, data_dir: str, quality_dir: str | None = None
) -> DataFrame:
    """Predict each learner's percentage score in an upcoming assessment."""
    data = DataFolder(spark, data_dir)
    return predict_score(data.results, data.assessments).reported(
        "predict_score", quality_dir
    )


def _split_train_test(
    df: DataFrame, label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    labelled_df = materialize(df, "features").withColumn("label", label)
    return labelled_df.where(F.col("assessment_date") < cutoff), labelled_df.where(
        F.col("assessment_date") >= cutoff
    )


def _fit_linear(estimator: Estimator, train: DataFrame) -> Column:
    """Fit a linear model and return it as a column expression, so scoring stays within whole-stage codegen."""
    model = estimator.fit(
        train.select("label", array_to_vector(F.array(*FEATURES)).alias("features"))
    )
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients.toArray()], WEIGHT_DECIMAL_PLACES
    ).tolist()
    return sum(
        (F.col(name) * weight for name, weight in zip(FEATURES, weights)),
        F.lit(intercept),
    )


def _compute_regression_metrics(
    test: DataFrame, prediction: Column, baseline: float
) -> dict[str, float | None]:
    """Compute MSE and RMSE for the model and for a baseline that always predicts the training mean."""
    model_mse, baseline_mse = (
        F.avg((F.col("label") - estimate) ** 2) for estimate in (prediction, baseline)
    )
    metrics = {
        "test_results": F.count("*"),
        "mse": model_mse,
        "baseline_mse": baseline_mse,
        "rmse": F.sqrt(model_mse),
        "baseline_rmse": F.sqrt(baseline_mse),
    }
    return (
        test.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict()
    )


def _compute_roc_auc(predictions: DataFrame) -> float | None:
    """Approximate ROC AUC from a histogram with ``ROC_BINS`` bins to avoid a global sort."""
    bins = predictions.groupBy(F.floor(F.col("pass_probability") * ROC_BINS))
    counts = sorted(
        bins.agg(F.count_if("passed"), F.count_if(~F.col("passed"))).collect()
    )
    _, positives, negatives = np.array(counts, dtype=float).reshape(-1, 3).T
    pair_count = positives.sum() * negatives.sum()
    return (
        float(positives @ (negatives.cumsum() - negatives / 2) / pair_count)
        if pair_count
        else None
    )
