"""Anomaly detection for assessment marking.

Each assessment is compared with the median on several metrics, as in a funnel plot
(Spiegelhalter, "Funnel plots for comparing institutional performance", 2005). Deviations are z-scores that
account for both sampling variance at the assessment's size and between-assessment variance. This avoids
flagging small classes for random noise or very large ones for negligible differences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.functions.metrics import is_passing_score, score_percent_or_null
from markledger.operators.numbering import assign_sequential_ids
from markledger.plans.facts import with_assessment
from markledger.sources.data_folder import DataFolder
from markledger.sources.scratch import materialize

REVIEW_THRESHOLD = 4.0
# Typical standard deviation of percentage scores within an assessment, used to estimate sampling variance.
TYPICAL_SPREAD = 15.0
# The interquartile range of a standard normal distribution.
NORMAL_IQR = 1.349
# Allow a 0.5% rank error in the quartiles to keep each task's quantile sketch to a few kilobytes.
NORM_ACCURACY = 200


@dataclass(frozen=True)
class _AnomalySignal:
    """An assessment-level metric that is checked for anomalies.

    Attributes:
        stabilised: The variance-stabilised ``observed`` value, whose ``chance_variance`` depends only on sample size.
        if_high: The pattern to report for an unusually high value.
        if_low: The pattern to report for an unusually low value, or ``None`` if low values are not a concern.
    """

    name: str
    observed: Column
    stabilised: Column
    chance_variance: Column
    if_high: str
    if_low: str | None = None

    def norm(self) -> Column:
        """Aggregate the baseline median and between-assessment variance, using quartiles for robustness to outliers."""
        quartiles = F.percentile_approx(
            self.stabilised, [0.25, 0.5, 0.75], NORM_ACCURACY
        )
        sampling_variance = F.percentile_approx(
            self.chance_variance, 0.5, NORM_ACCURACY
        )
        excess_variance = (
            (quartiles[2] - quartiles[0]) / NORMAL_IQR
        ) ** 2 - sampling_variance
        return F.struct(
            F.percentile_approx(self.observed, 0.5, NORM_ACCURACY).alias("typical"),
            quartiles[1].alias("centre"),
            F.greatest(excess_variance, sampling_variance / 4).alias("variance"),
        ).alias(self.name)

    def finding(self, baseline: Column) -> Column:
        """Return an assessment's deviation from the baseline as a struct that sorts by anomaly score."""
        z_score = (self.stabilised - baseline["centre"]) / F.sqrt(
            self.chance_variance + baseline["variance"]
        )
        pattern = F.when(z_score > 0, self.if_high).when(z_score < 0, self.if_low)
        return F.struct(
            F.when(pattern.isNotNull(), F.round(F.abs(z_score), 3))
            .otherwise(0.0)
            .alias("unusualness"),
            pattern.alias("pattern"),
            F.lit(self.name).alias("measure"),
            self.observed.alias("observed"),
            baseline["typical"].alias("typical"),
        )


def _build_anomaly_signals() -> list[_AnomalySignal]:
    result_count = F.col("result_count")
    marked_count = F.col("marked")
    mean = F.col("mean_percent")
    stddev = F.col("percent_stddev")

    def build_proportion_signal(count_column: str, if_high: str) -> _AnomalySignal:
        observed = F.col(count_column) / result_count
        return _AnomalySignal(
            f"share_{count_column}",
            observed,
            F.asin(F.sqrt(observed)),
            0.25 / result_count,
            if_high,
        )

    mean_variance = F.when(marked_count > 0, TYPICAL_SPREAD**2 / marked_count)
    log_stddev_variance = F.when(marked_count > 3, 0.5 / (marked_count - 3))
    return [
        build_proportion_signal("at_pass_mark", "pile-up at the pass mark"),
        build_proportion_signal("at_full_marks", "pile-up at full marks"),
        build_proportion_signal("at_zero", "pile-up at zero"),
        build_proportion_signal("out_of_range", "scores outside the scale"),
        build_proportion_signal("misgraded", "pass flags disagree with the mark"),
        _AnomalySignal(
            "mean_percent",
            mean,
            mean,
            mean_variance,
            "very high scores",
            "very low scores or a smaller scale",
        ),
        _AnomalySignal(
            "stddev",
            stddev,
            F.log1p(stddev),
            log_stddev_variance,
            "scores far apart",
            "scores nearly all alike",
        ),
    ]


def rank_marking_anomalies(results: DataFrame, assessments: DataFrame) -> DataFrame:
    """Rank all assessments that have results by descending anomaly score.

    ``pattern`` describes the largest deviation, ``measure`` names its metric, and ``observed`` and ``typical``
    are that metric's actual and median values. ``unusualness`` is the deviation in standard errors.
    """
    metrics = materialize(_compute_marking_metrics(results, assessments), "marking")
    signals = _build_anomaly_signals()
    baselines = metrics.agg(F.struct(*(signal.norm() for signal in signals))).scalar()
    top_finding = F.greatest(
        *(signal.finding(F.col("norms")[signal.name]) for signal in signals)
    )
    findings = (
        metrics.withColumn("norms", baselines)
        .withColumn("finding", top_finding)
        .select(
            "assessment_id",
            "assessment_name",
            "assessment_date",
            "result_count",
            "finding.*",
        )
        .withColumn("needs_review", F.col("unusualness") >= REVIEW_THRESHOLD)
    )
    return assign_sequential_ids(
        findings, "place", [F.desc("unusualness"), "assessment_id"]
    ).orderBy("place")


def _compute_marking_metrics(results: DataFrame, assessments: DataFrame) -> DataFrame:
    score = F.col("score")
    max_score = F.col("max_score")
    pass_score = F.col("pass_score")
    return (
        with_assessment(results, assessments, "max_score", "pass_score")
        .withColumn("percent", score_percent_or_null(score, max_score))
        .groupBy("assessment_id")
        .agg(
            F.count("*").alias("result_count"),
            F.count("percent").alias("marked"),
            F.avg("percent").alias("mean_percent"),
            F.stddev("percent").alias("percent_stddev"),
            F.count_if(score == pass_score).alias("at_pass_mark"),
            F.count_if(score == max_score).alias("at_full_marks"),
            F.count_if(score == 0).alias("at_zero"),
            F.count_if(F.col("percent").isNull()).alias("out_of_range"),
            F.count_if(is_passing_score(score, pass_score) != F.col("passed")).alias(
                "misgraded"
            ),
        )
        .join(
            assessments.select("assessment_id", "assessment_name", "assessment_date"),
            "assessment_id",
        )
    )


def run_unusual_marking_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assessments for review by how unusual their marking is."""
    data = DataFolder(spark, data_dir)
    return rank_marking_anomalies(data.results, data.assessments)
