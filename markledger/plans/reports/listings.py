"""Simple operational listings and aggregates for course administrators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.functions.metrics import (
    average_score,
    exact_ratio,
    pass_rate,
    rollup_totals,
    target_status,
)
from markledger.operators.joins import lookup
from markledger.plans.facts import assessment_totals, module_totals, with_assessment
from markledger.sources.data_folder import DataFolder
from markledger.sources.inline import inline_table

# Calendar months in each academic term.
TERMS = {"spring": (1, 2, 3, 4), "summer": (5, 6, 7, 8), "autumn": (9, 10, 11, 12)}


def run_learner_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List learners using the generic column names that address books expect."""
    return DataFolder(spark, data_dir).learners.select(
        F.col("learner_id").alias("id"),
        F.col("learner_code").alias("code"),
        F.col("learner_name").alias("name"),
        F.lit("learner").alias("role"),
    )


def run_learner_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every result with its learner's code and name."""
    data = DataFolder(spark, data_dir)
    return lookup(data.results, data.learners, "learner_id")


def run_near_misses(spark: SparkSession, data_dir: str, points: int = 2) -> DataFrame:
    """List failed results at most ``points`` below the pass mark, as candidates for re-marking."""
    data = DataFolder(spark, data_dir)
    score = F.col("score")
    pass_score = F.col("pass_score")
    failed = with_assessment(
        data.results.where(~F.col("passed")), data.assessments, "pass_score"
    )
    return failed.where((score >= pass_score - points) & (score < pass_score)).drop(
        "passed"
    )


def run_result_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score as a percentage of ``max_score``, exact to six decimal places; null if ``max_score`` is 0."""
    data = DataFolder(spark, data_dir)
    percentage = exact_ratio(F.col("score") * 100, F.col("max_score")).cast(
        "decimal(13,6)"
    )
    with_max_score = with_assessment(data.results, data.assessments, "max_score")
    return with_max_score.select(
        "result_id", "score", "max_score", percentage.alias("percentage")
    )


def run_assessment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all past and planned assessments, sorted by date, module and name."""
    data = DataFolder(spark, data_dir)
    columns = ["assessment_date", "module_code", "assessment_name", "assessment_id"]
    return (
        lookup(data.assessments, data.modules, "module_id")
        .select(*columns)
        .orderBy(*columns)
    )


def run_assessments_per_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each module's assessments, including planned ones."""
    data = DataFolder(spark, data_dir)
    counts = data.assessments.groupBy("module_id").agg(
        F.count("*").alias("assessment_count")
    )
    return counts.join(data.modules, "module_id").select(
        "module_code", "module_name", "assessment_count"
    )


def run_assessment_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assessment's exact average score, pass mark and maximum score."""
    data = DataFolder(spark, data_dir)
    totals = assessment_totals(data.results, data.assessments)
    return totals.select("assessment_id", average_score(), "pass_score", "max_score")


def run_hardest_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort assessments by ascending pass rate, breaking ties by descending result count."""
    data = DataFolder(spark, data_dir)
    return (
        assessment_totals(data.results, data.assessments)
        .select("assessment_id", "assessment_name", "result_count", pass_rate())
        .orderBy("pass_rate_percent", F.desc("result_count"), "assessment_id")
    )


def run_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures per assessment date."""
    data = DataFolder(spark, data_dir)
    failed_count = F.col("result_count") - F.col("passed_count")
    by_date = assessment_totals(data.results, data.assessments).groupBy(
        "assessment_date"
    )
    return by_date.agg(
        F.sum("passed_count").alias("passed_count"),
        F.sum(failed_count).alias("failed_count"),
    )


def run_pass_rate_by_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pass rates grouped by the assessments' maximum score."""
    data = DataFolder(spark, data_dir)
    totals = (
        assessment_totals(data.results, data.assessments)
        .groupBy("max_score")
        .agg(*rollup_totals())
    )
    return totals.select("max_score", "result_count", pass_rate())


def run_topic_target_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each topic area meets the pass rate target."""
    data = DataFolder(spark, data_dir)
    per_module = module_totals(data.results, data.assessments).join(
        data.modules, "module_id"
    )
    return (
        per_module.groupBy("topic_area")
        .agg(*rollup_totals())
        .select("topic_area", pass_rate(), target_status())
    )


def run_term_pass_rates(
    spark: SparkSession, data_dir: str, terms: Mapping[str, Sequence[int]] = TERMS
) -> DataFrame:
    """Report the pass rate per year and term. ``terms`` maps each term to its month numbers."""
    data = DataFolder(spark, data_dir)
    term_rows = [(month, term) for term, months in terms.items() for month in months]
    calendar = inline_table(spark, term_rows, "month int, term string")
    totals = assessment_totals(data.results, data.assessments)
    by_month = totals.groupBy(
        F.year("assessment_date").alias("year"),
        F.month("assessment_date").alias("month"),
    )
    by_term = (
        by_month.agg(*rollup_totals())
        .join(calendar, "month")
        .groupBy("year", "term")
        .agg(*rollup_totals())
    )
    return by_term.select("year", "term", "result_count", pass_rate())
