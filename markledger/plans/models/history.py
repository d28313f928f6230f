"""Point-in-time learner and module features for each result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.metrics import clamp, score_percent, score_percent_or_null
from markledger.operators.groups import with_running_sums
from markledger.operators.joins import HotKeys, lookup
from markledger.plans.facts import with_assessment
from markledger.sources.scratch import materialize

# ``level`` is the historical mean percentage, and ``lead`` is the mean margin over each assessment's average.
FEATURES = (
    "learner_level",
    "learner_lead",
    "learner_pass_share",
    "learner_newness",
    "module_level",
    "module_pass_share",
    "module_newness",
    "pass_mark",
)

# Smoothing pseudo-counts: a mean over this many results gets half weight. The ``newness`` features hold the
# remaining weight, which lets a linear model learn its own prior for cases with little history.
LEARNER_HALF_WEIGHT = 1.5
MODULE_HALF_WEIGHT = 30.0


def with_history_features(results: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return each result with its date, its ``percent`` score (null if undefined) and ``FEATURES``.

    To avoid leakage, features use only the assessment's marking scale and results from strictly earlier dates.
    """
    df = lookup(
        results, _build_assessment_features(results, assessments), "assessment_id"
    )
    df = df.withColumn(
        "percent", score_percent_or_null(F.col("score"), F.col("max_score"))
    )
    increments = {
        **_history_increments(),
        "lead": F.col("percent") - F.col("paper_mean"),
    }
    epoch_day = F.unix_date("assessment_date")
    return (
        with_running_sums(
            df, "learner_id", epoch_day, increments, HotKeys(results, "learner_id")
        )
        .withColumns(_levels("learner", LEARNER_HALF_WEIGHT))
        .withColumn(
            "learner_lead",
            F.col("lead_before") / (F.col("marked_before") + LEARNER_HALF_WEIGHT),
        )
        .select(
            "result_id",
            "learner_id",
            "assessment_id",
            "assessment_date",
            "passed",
            "percent",
            *FEATURES,
        )
    )


def _build_assessment_features(results: DataFrame, assessments: DataFrame) -> DataFrame:
    """Compute each assessment's mean percentage, pass mark percentage and module history features."""
    totals = (
        with_assessment(results, assessments, "max_score")
        .withColumn(
            "percent", score_percent_or_null(F.col("score"), F.col("max_score"))
        )
        .groupBy("assessment_id")
        .agg(
            *(
                F.sum(increment).alias(name)
                for name, increment in _history_increments().items()
            )
        )
        .join(assessments, "assessment_id")
    )
    increments = {name: F.col(name) for name in _history_increments()}
    epoch_day = F.unix_date("assessment_date")
    pass_mark = F.when(
        F.col("max_score") > 0, score_percent(F.col("pass_score"), F.col("max_score"))
    )
    features = {
        **_levels("module", MODULE_HALF_WEIGHT),
        "pass_mark": clamp(pass_mark.otherwise(50.0), 0.0, 100.0),
        "paper_mean": F.try_divide("percents", "marked"),
    }
    running_totals = with_running_sums(
        totals, "module_id", epoch_day, increments, HotKeys(assessments, "module_id")
    )
    output_columns = ["assessment_id", "assessment_date", "max_score", *features]
    return materialize(
        running_totals.withColumns(features).select(*output_columns), "papers"
    )


def _history_increments() -> dict[str, Column]:
    """Return expressions for one result's contribution to the running totals."""
    return {
        "results": F.lit(1),
        "passes": F.col("passed").cast("int"),
        "marked": F.col("percent").isNotNull().cast("int"),
        "percents": F.col("percent"),
    }


def _levels(prefix: str, pseudo_count: float) -> dict[str, Column]:
    smoothed_marked_count = F.col("marked_before") + pseudo_count
    smoothed_result_count = F.col("results_before") + pseudo_count
    return {
        f"{prefix}_level": F.col("percents_before") / smoothed_marked_count,
        f"{prefix}_pass_share": F.col("passes_before") / smoothed_result_count,
        f"{prefix}_newness": pseudo_count / smoothed_marked_count,
    }
