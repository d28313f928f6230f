"""Checks that compare staged feeds with stored tables to find rows the loads would silently drop or skip."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.functions.text import plain_key
from markledger.operators.joins import HotKeys, lookup
from markledger.plans.loads.staging import stage_results, raw_text_column
from markledger.sources.data_folder import DataFolder

_RESULT_KEY_COLUMNS = list(model.RESULTS.load_key)


def find_unmatched_keys(
    staged: DataFrame, parent: DataFrame, natural_key: str
) -> DataFrame:
    """Return staged key values missing from the parent table.

    ``near_match`` flags values that differ from a parent key only in case or surrounding spaces.
    """
    key = F.col(natural_key)
    unmatched = (
        staged.where(key.isNotNull())
        .groupBy(natural_key)
        .agg(F.count("*").alias("row_count"), F.min("batch_no").alias("first_batch_no"))
        .join(parent.select(natural_key).distinct(), natural_key, "left_anti")
    )
    normalized_keys = parent.select(plain_key(key).alias("plain_key")).distinct()
    return unmatched.join(
        normalized_keys, plain_key(key) == F.col("plain_key"), "left"
    ).select(
        F.lit(natural_key).alias("column_name"),
        key.alias("key_value"),
        "row_count",
        "first_batch_no",
        F.col("plain_key").isNotNull().alias("near_match"),
    )


def run_unmatched_staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged module codes, assessment names and learner codes with no match in their lookup tables."""
    data = DataFolder(spark, data_dir)
    unmatched_dfs = [
        find_unmatched_keys(data.staged_assessments, data.modules, "module_code"),
        find_unmatched_keys(data.staged_results, data.assessments, "assessment_name"),
        find_unmatched_keys(data.staged_results, data.learners, "learner_code"),
    ]
    return reduce(DataFrame.union, unmatched_dfs)


def result_load_dry_run(
    staged: DataFrame, assessments: DataFrame, learners: DataFrame, results: DataFrame
) -> DataFrame:
    """Count the rows each batch would drop, skip and insert, and the violations among the rows to insert.

    Each batch is evaluated independently, as if it were the next load.
    """
    # Rows with an unmatched assessment or learner are aggregated into one group per batch.
    pair_counts = (
        stage_results(staged, assessments, learners)
        .groupBy(
            "batch_no",
            "assessment_id",
            F.when(F.col("matched"), F.col("learner_id")).alias("learner_id"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count(raw_text_column("score")).alias("filled"),
            F.count("score").alias("valid"),
        )
        .join(
            results.select(*_RESULT_KEY_COLUMNS, F.lit(True).alias("stored")),
            _RESULT_KEY_COLUMNS,
            "left",
        )
    )
    row_count = F.col("rows")
    non_null_count = F.col("filled")
    valid_count = F.col("valid")
    is_dropped = F.col("assessment_id").isNull()
    is_candidate = ~is_dropped & F.col("stored").isNull()

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    batch_counts = pair_counts.groupBy("batch_no").agg(
        sum_if(is_dropped, row_count).alias("dropped_rows"),
        sum_if(F.col("stored"), row_count).alias("skipped_pairs"),
        sum_if(is_candidate, row_count).alias("candidate_pairs"),
        sum_if(is_candidate, row_count - non_null_count).alias("null_scores"),
        sum_if(is_candidate, non_null_count - valid_count).alias("invalid_scores"),
        sum_if(is_candidate & (row_count > 1), row_count).alias("repeated_pairs"),
    )
    violation_count = (
        F.col("null_scores") + F.col("invalid_scores") + F.col("repeated_pairs")
    )
    batch_sizes = staged.groupBy("batch_no").agg(F.count("*").alias("staged_rows"))
    return batch_sizes.join(batch_counts, "batch_no").withColumn(
        "would_load", violation_count == 0
    )


def run_result_load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what loading each batch of results would do, without writing."""
    data = DataFolder(spark, data_dir)
    return result_load_dry_run(
        data.staged_results, data.assessments, data.learners, data.results
    )


def skipped_score_conflicts(
    staged: DataFrame, assessments: DataFrame, learners: DataFrame, results: DataFrame
) -> DataFrame:
    """Return stored results with conflicting valid staged scores, flagging whether any would change the outcome."""
    # Aggregate duplicates before the join so each pair contributes at most one row per distinct score.
    staged_scores = (
        stage_results(staged, assessments, learners)
        .where(F.col("matched") & F.col("score").isNotNull())
        .groupBy(*_RESULT_KEY_COLUMNS, "score", "passed")
        .count()
    )
    stored = results.withColumnsRenamed(
        {"score": "stored_score", "passed": "stored_passed"}
    )
    return (
        staged_scores.join(stored, _RESULT_KEY_COLUMNS)
        .where(F.col("score") != F.col("stored_score"))
        .groupBy("result_id", *_RESULT_KEY_COLUMNS, "stored_score")
        .agg(
            F.sum("count").alias("conflicting_rows"),
            F.min("score").alias("lowest_score"),
            F.max("score").alias("highest_score"),
            F.bool_or(F.col("passed") != F.col("stored_passed")).alias("flips_outcome"),
        )
    )


def run_skipped_score_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conflicting scores discarded by the first-write-wins policy."""
    data = DataFolder(spark, data_dir)
    return skipped_score_conflicts(
        data.staged_results, data.assessments, data.learners, data.results
    )


def find_late_parent_results(
    staged_results: DataFrame,
    staged_learners: DataFrame,
    staged_assessments: DataFrame,
    learners: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """Return staged results with a late-arriving learner or assessment, and the first batch they could load in."""

    def get_first_batch(
        stored: DataFrame, staged: DataFrame, key: str, output_column: str
    ) -> DataFrame:
        """Return the first batch containing each key, or null if the key is stored and so always available."""
        all_keys = stored.select(key).unionByName(
            staged.select(key, "batch_no"), allowMissingColumns=True
        )
        is_staged_only = F.count("batch_no") == F.count("*")
        return all_keys.groupBy(key).agg(
            F.when(is_staged_only, F.min("batch_no")).alias(output_column)
        )

    joined = lookup(
        staged_results,
        get_first_batch(learners, staged_learners, "learner_code", "learner_from"),
        "learner_code",
    )
    joined = lookup(
        joined,
        get_first_batch(
            assessments, staged_assessments, "assessment_name", "assessment_from"
        ),
        "assessment_name",
        hot=HotKeys(staged_results, "assessment_name"),
    )
    learner_late = F.col("learner_from") > F.col("batch_no")
    assessment_late = F.col("assessment_from") > F.col("batch_no")
    late_parent = (
        F.when(learner_late & assessment_late, "both")
        .when(learner_late, "learner")
        .otherwise("assessment")
    )
    return joined.where(learner_late | assessment_late).select(
        "assessment_name",
        "learner_code",
        "score",
        "batch_no",
        F.greatest("learner_from", "assessment_from").alias("ready_batch_no"),
        late_parent.alias("waits_for"),
    )


def run_late_parent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged results that arrive before a parent record, so they can be replayed."""
    data = DataFolder(spark, data_dir)
    return find_late_parent_results(
        data.staged_results,
        data.staged_learners,
        data.staged_assessments,
        data.learners,
        data.assessments,
    )
