"""Learner performance over time.

Each result uses the date of its assessment. To handle skew, a learner with a large share of all results has
them pre-aggregated by day, month or bucket before they are shuffled to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markledger.functions.metrics import (
    TOTAL_COLUMNS,
    average_score,
    exact_ratio,
    pass_rate,
    percent_of,
    rollup_totals,
    result_totals,
)
from markledger.operators.groups import with_cumulative_sums
from markledger.operators.joins import HotKeys, lookup
from markledger.plans.facts import (
    replace_module_id_with_code,
    apply_per_learner,
    month_start,
    with_assessment,
)
from markledger.sources.data_folder import DataFolder


def learner_transcripts(
    results: DataFrame, assessments: DataFrame, modules: DataFrame, learners: DataFrame
) -> DataFrame:
    """Return totals, the best score and the latest result (by date and assessment id) per learner and module."""

    def aggregate_by_module(df: DataFrame) -> DataFrame:
        return df.groupBy("learner_id", "module_id").agg(
            *result_totals(),
            F.max("score").alias("best_score"),
            F.min("assessment_date").alias("first_date"),
            F.max(
                F.struct("assessment_date", "assessment_id", "score", "passed")
            ).alias("last"),
        )

    dated_results = with_assessment(
        results, assessments, "module_id", "assessment_date"
    )
    learner_codes = learners.select("learner_id", "learner_code")
    transcripts = apply_per_learner(dated_results, results, aggregate_by_module).join(
        learner_codes, "learner_id"
    )
    return lookup(
        transcripts, modules.select("module_id", "module_code"), "module_id"
    ).select(
        "learner_code",
        "module_code",
        "result_count",
        "passed_count",
        average_score(),
        "best_score",
        "first_date",
        F.col("last.assessment_date").alias("last_date"),
        F.col("last.score").alias("last_score"),
        F.col("last.passed").alias("last_passed"),
    )


def run_learner_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every learner's transcript."""
    data = DataFolder(spark, data_dir)
    return learner_transcripts(
        data.results, data.assessments, data.modules, data.learners
    )


def learner_progress(results: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return each learner's cumulative metrics as of every date on which they have a result."""
    learner_window = Window.partitionBy("learner_id").orderBy("assessment_date")
    days_since_previous = F.datediff(
        "assessment_date", F.lag("assessment_date").over(learner_window)
    )

    def compute_running_totals(df: DataFrame) -> DataFrame:
        daily_totals = df.groupBy("learner_id", "assessment_date").agg(*result_totals())
        return daily_totals.select(
            "learner_id",
            "assessment_date",
            F.col("result_count").alias("day_results"),
            days_since_previous.alias("days_since_previous"),
            *(F.sum(name).over(learner_window).alias(name) for name in TOTAL_COLUMNS),
        )

    return apply_per_learner(
        with_assessment(results, assessments, "assessment_date"),
        results,
        compute_running_totals,
    ).select(
        "learner_id",
        "assessment_date",
        "day_results",
        F.col("result_count").alias("assessments_taken"),
        F.col("passed_count").alias("passed_assessments"),
        average_score(),
        "days_since_previous",
    )


def run_learner_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each learner's cumulative metrics by day."""
    data = DataFolder(spark, data_dir)
    return learner_progress(data.results, data.assessments)


def failure_streaks(
    results: DataFrame, assessments: DataFrame, learners: DataFrame, min_length: int = 3
) -> DataFrame:
    """Find each learner's streaks of consecutive failures, ordered by date and assessment id across all modules.

    Uses gaps-and-islands grouping: failures in the same streak share the same cumulative pass count.
    """
    dated_results = with_assessment(
        results, assessments, "module_id", "assessment_date"
    )
    order_cols = ["assessment_date", "assessment_id"]
    increments = {"results": F.lit(1), "passes": F.col("passed").cast("int")}
    return (
        with_cumulative_sums(
            dated_results,
            "learner_id",
            order_cols,
            increments,
            HotKeys(results, "learner_id"),
        )
        .where(
            ~F.col("passed")
            & (F.col("results_total") - F.col("passes_total") >= min_length)
        )
        .groupBy("learner_id", "passes_so_far")
        .agg(
            F.min("results_so_far").alias("start_no"),
            F.count("*").alias("streak_length"),
            F.min("assessment_date").alias("first_date"),
            F.max("assessment_date").alias("last_date"),
            F.count_distinct("module_id").alias("module_count"),
            F.bool_or(F.col("results_so_far") == F.col("results_total")).alias(
                "ongoing"
            ),
        )
        .where(F.col("streak_length") >= min_length)
        .join(learners, "learner_id")
        .select(
            "learner_code",
            "start_no",
            "streak_length",
            "first_date",
            "last_date",
            "module_count",
            "ongoing",
        )
    )


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find learners who failed three or more assessments in a row."""
    data = DataFolder(spark, data_dir)
    return failure_streaks(data.results, data.assessments, data.learners)


def recovery_after_failure(
    results: DataFrame, assessments: DataFrame, modules: DataFrame
) -> DataFrame:
    """Count learners per module who failed, retried on a later day and then passed, with the average days to pass."""
    date = F.col("assessment_date")
    failed_on = F.col("failed_on")
    recovered_on = F.array_min(
        F.filter("pass_dates", lambda passed_on: passed_on > failed_on)
    )

    def compute_recoveries(df: DataFrame) -> DataFrame:
        enrolments = df.groupBy("learner_id", "module_id").agg(
            F.min(F.when(~F.col("passed"), date)).alias("failed_on"),
            F.max(date).alias("last_date"),
            # The set size is bounded by the number of distinct dates, regardless of a learner's result count.
            F.collect_set(F.when(F.col("passed"), date)).alias("pass_dates"),
        )
        return enrolments.where(failed_on.isNotNull()).select(
            "module_id",
            (F.col("last_date") > failed_on).alias("retried"),
            F.datediff(recovered_on, failed_on).alias("days"),
        )

    dated_results = with_assessment(
        results, assessments, "module_id", "assessment_date"
    )
    metrics = (
        apply_per_learner(dated_results, results, compute_recoveries)
        .groupBy("module_id")
        .agg(
            F.count("*").alias("failed_learners"),
            F.count_if("retried").alias("retried_learners"),
            F.count("days").alias("recovered_learners"),
            exact_ratio(F.sum("days"), F.count("days"))
            .cast("decimal(9,2)")
            .alias("average_days"),
        )
    )
    return replace_module_id_with_code(metrics, modules)


def run_recovery_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how learners recover from their first failure in a module."""
    data = DataFolder(spark, data_dir)
    return recovery_after_failure(data.results, data.assessments, data.modules)


def cohort_retention(results: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return monthly retention and pass rates per cohort, defined by each learner's first active month."""
    months_since = F.months_between("month_start", "cohort_month").cast("int")
    # Every learner is active in their first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_learners").over(Window.partitionBy("cohort_month"))

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        monthly_totals = df.groupBy("learner_id", "month_start").agg(*result_totals())
        return monthly_totals.withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("learner_id"))
        )

    return (
        apply_per_learner(
            with_assessment(results, assessments, month_start()),
            results,
            aggregate_by_month,
        )
        .groupBy("cohort_month", "month_start")
        .agg(F.count("*").alias("active_learners"), *rollup_totals())
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            months_since.alias("months_since"),
            "cohort_size",
            "active_learners",
            percent_of(F.col("active_learners"), F.col("cohort_size")).alias(
                "retention_percent"
            ),
            pass_rate(),
        )
    )


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many learners in each monthly cohort take assessments in later months."""
    data = DataFolder(spark, data_dir)
    return cohort_retention(data.results, data.assessments)
