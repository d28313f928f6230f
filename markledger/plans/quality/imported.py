"""Data quality checks for results imported from a source that enforces no constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.model import RESULTS
from markledger.operators.constraints import (
    any_true,
    find_invalid_primary_keys,
    flag_key_violations,
    find_orphans,
)
from markledger.operators.numbering import assign_sequential_ids
from markledger.sources.data_folder import DataFolder
from markledger.sources.database import table_size

_RESULT_KEY_COLUMNS = list(RESULTS.load_key)


def run_check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imported result IDs that are null or duplicated."""
    return find_invalid_primary_keys(
        DataFolder(spark, data_dir).imported_results, "result_id"
    )


def check_foreign_key(
    imported: DataFrame, assessments: DataFrame, learners: DataFrame
) -> DataFrame:
    """Return one row per result and violated foreign key, with the key's name in ``column_name``."""
    missing_assessment = find_orphans(
        imported, assessments, "assessment_id"
    ).withColumn("column_name", F.lit("assessment_id"))
    missing_learner = find_orphans(imported, learners, "learner_id").withColumn(
        "column_name", F.lit("learner_id")
    )
    return missing_assessment.unionByName(missing_learner)


def run_check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imported results whose assessment or learner does not exist."""
    data = DataFolder(spark, data_dir)
    return check_foreign_key(data.imported_results, data.assessments, data.learners)


def constraint_audit(
    imported: DataFrame, assessments: DataFrame, learners: DataFrame
) -> DataFrame:
    """Count the rows violating each results table constraint. ``all_rules`` counts rows violating any of them."""
    flagged = flag_key_violations(
        imported,
        unique={"repeated_id": ["result_id"], "unique_pair": _RESULT_KEY_COLUMNS},
        foreign={
            "assessment_exists": (assessments, "assessment_id"),
            "learner_exists": (learners, "learner_id"),
        },
    )
    violations = {
        "primary_key": F.col("result_id").isNull() | F.col("repeated_id"),
        **{f"{name}_filled": F.col(name).isNull() for name in RESULTS.field_names},
        **{
            rule: F.col(rule)
            for rule in ("unique_pair", "assessment_exists", "learner_exists")
        },
    }
    violations["all_rules"] = any_true(violations)
    counts = [
        F.count_if(condition).alias(rule) for rule, condition in violations.items()
    ]
    return (
        flagged.agg(F.count("*").alias("checked_rows"), *counts)
        .unpivot("checked_rows", list(violations), "rule_name", "violating_rows")
        .select(
            "rule_name",
            "checked_rows",
            "violating_rows",
            (F.col("violating_rows") == 0).alias("holds"),
        )
    )


def run_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the imported results that violate each declared constraint."""
    data = DataFolder(spark, data_dir)
    return constraint_audit(data.imported_results, data.assessments, data.learners)


def reconcile_imported_results(imported: DataFrame, results: DataFrame) -> DataFrame:
    """Count the stored-only, imported-only, equal and differing (assessment, learner) pairs per assessment.

    A pair present on both sides is equal only if all its imported rows match the stored score and pass flag.
    """

    def get_consistent_value(name: str):
        is_consistent = (F.count(name) == F.count("*")) & (F.min(name) == F.max(name))
        return F.when(is_consistent, F.min(name)).alias(f"imported_{name}")

    imported_pairs = (
        imported.dropna(subset=_RESULT_KEY_COLUMNS)
        .groupBy(*_RESULT_KEY_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            get_consistent_value("score"),
            get_consistent_value("passed"),
        )
    )
    is_imported = F.col("copies").isNotNull()
    is_stored = F.col("score").isNotNull()
    is_equal = F.col("score").eqNullSafe(F.col("imported_score")) & F.col(
        "passed"
    ).eqNullSafe(F.col("imported_passed"))
    return (
        results.join(imported_pairs, _RESULT_KEY_COLUMNS, "full")
        .groupBy("assessment_id")
        .agg(
            F.count_if(~is_imported).alias("only_stored"),
            F.count_if(~is_stored).alias("only_imported"),
            F.count_if(is_imported & is_stored & is_equal).alias("equal_pairs"),
            F.count_if(is_imported & is_stored & ~is_equal).alias("different_pairs"),
        )
    )


def run_reconcile_imported_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile imported and stored results by assessment and learner."""
    data = DataFolder(spark, data_dir)
    return reconcile_imported_results(data.imported_results, data.results)


def assign_surrogate_keys(imported: DataFrame, results: DataFrame) -> DataFrame:
    """Assign imported rows sequential IDs after the last stored ID, ordered deterministically by row values."""
    _, last_id = table_size(results, RESULTS)
    order = [F.asc_nulls_last(name) for name in (*RESULTS.field_names, "old_result_id")]
    return assign_sequential_ids(
        imported.withColumnRenamed("result_id", "old_result_id"),
        "new_result_id",
        order,
        after=last_id,
    )


def run_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the imported results, continuing from the last stored ID."""
    data = DataFolder(spark, data_dir)
    return assign_surrogate_keys(data.imported_results, data.results)
