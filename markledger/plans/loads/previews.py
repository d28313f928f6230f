"""Read-only previews of individual load steps, for debugging the outcome of a staged row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.operators.joins import anti_join
from markledger.plans.loads.staging import cast_feed_columns, stage_results
from markledger.sources.data_folder import DataFolder


def run_converted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each staged assessment's raw date and parsed date, which is null unless it is a valid ISO date."""
    typed_df = cast_feed_columns(
        DataFolder(spark, data_dir).staged_assessments, model.STAGED_ASSESSMENTS
    )
    return typed_df.select(
        "batch_no", "assessment_name", "assessment_date_text", "assessment_date"
    )


def run_converted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw staged score and its value cast to two decimal places, which is null if it does not fit."""
    typed_df = cast_feed_columns(
        DataFolder(spark, data_dir).staged_results, model.STAGED_RESULTS
    )
    return typed_df.select(
        "batch_no", "assessment_name", "learner_code", "score_text", "score"
    )


def _get_matched_results(data: DataFolder) -> DataFrame:
    return stage_results(data.staged_results, data.assessments, data.learners).where(
        "matched"
    )


def run_resolved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the ids and pass mark that each staged result's natural keys resolve to. Unmatched rows are dropped."""
    return _get_matched_results(DataFolder(spark, data_dir)).select(
        "batch_no",
        "assessment_name",
        "assessment_id",
        "pass_score",
        "learner_code",
        "learner_id",
    )


def run_graded_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each valid staged score meets its assessment's pass mark."""
    valid_df = _get_matched_results(DataFolder(spark, data_dir)).where(
        F.col("score").isNotNull()
    )
    return valid_df.select(
        "batch_no", "assessment_id", "learner_id", "score_text", "pass_score", "passed"
    )


def run_unseen_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the staged learners whose code is not yet in the learners table."""
    data = DataFolder(spark, data_dir)
    return anti_join(data.staged_learners, data.learners, model.LEARNERS.load_key)


def run_unseen_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows for each (assessment, learner) key that is not yet in the results table."""
    data = DataFolder(spark, data_dir)
    key_columns = list(model.RESULTS.load_key)
    aggregates = [
        F.count("*").alias("row_count"),
        F.min("batch_no").alias("first_batch_no"),
    ]
    return (
        _get_matched_results(data)
        .groupBy(*key_columns)
        .agg(*aggregates)
        .join(data.results, key_columns, "left_anti")
    )
