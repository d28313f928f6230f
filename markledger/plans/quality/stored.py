"""Audits of the stored tables for constraint violations and for valid data that still distorts reports."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.functions.metrics import is_passing_score
from markledger.functions.text import plain_key
from markledger.model import TABLES
from markledger.operators.constraints import (
    any_true,
    find_invalid_primary_keys,
    field_violations,
    true_condition_names,
    find_duplicate_keys,
)
from markledger.operators.groups import with_group_totals
from markledger.operators.joins import lookup
from markledger.plans.facts import with_assessment
from markledger.sources.data_folder import DataFolder, StoredTables
from markledger.sources.scratch import materialize
from markledger.spec import TableSpec


def verify_stored_tables(tables: StoredTables) -> DataFrame:
    """Count the rows violating each declared constraint of each table.

    The loads enforce the constraints, but another writer can bypass them by adding files to a Parquet table.
    """
    counts = [
        count.select(F.lit(spec.name).alias("table_name"), "*")
        for spec in TABLES
        for count in _violation_counts(tables, spec)
    ]
    return reduce(DataFrame.union, counts).withColumn(
        "holds", F.col("violating_rows") == 0
    )


def _violation_counts(tables: StoredTables, spec: TableSpec) -> Iterator[DataFrame]:
    df = tables.read(spec)
    violations = field_violations(spec.fields)
    counts = df.agg(
        *(F.count_if(condition).alias(rule) for rule, condition in violations.items())
    )
    yield counts.unpivot([], list(violations), "rule_name", "violating_rows")

    invalid_keys = {"primary_key": find_invalid_primary_keys(df, spec.id_column)}
    if spec.key_is_unique:
        invalid_keys["unique_key"] = find_duplicate_keys(df, spec.load_key)
    for parent in spec.parents:
        fk_counts = (
            df.groupBy(parent.id_column).agg(F.count("*").alias("row_count")).dropna()
        )
        invalid_keys[f"{parent.id_column}_exists"] = fk_counts.join(
            tables.read(parent), parent.id_column, "left_anti"
        )
    for rule, keys in invalid_keys.items():
        yield keys.agg(F.lit(rule), F.coalesce(F.sum("row_count"), F.lit(0)))


def run_verify_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all key, length and not-null constraints on the four stored tables."""
    return verify_stored_tables(DataFolder(spark, data_dir))


def audit_stored_scores(results: DataFrame, assessments: DataFrame) -> DataFrame:
    """Find out-of-range scores and pass flags inconsistent with the current pass mark.

    Returns one row per result and ``problem``.
    """
    score, passed = F.col("score"), F.col("passed")
    meets_pass_mark = is_passing_score(score, F.col("pass_score"))
    violations = {
        "negative_score": score < 0,
        "above_maximum": score > F.col("max_score"),
        "passed_below_mark": passed & ~meets_pass_mark,
        "failed_despite_mark": ~passed & meets_pass_mark,
    }
    return (
        with_assessment(results, assessments, "max_score", "pass_score")
        .where(any_true(violations))
        .select(
            "result_id",
            F.explode(true_condition_names(violations)).alias("problem"),
            "assessment_id",
            "learner_id",
            "score",
            "max_score",
            "pass_score",
        )
    )


def run_audit_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored scores outside their range, and pass flags that disagree with the pass mark."""
    data = DataFolder(spark, data_dir)
    return audit_stored_scores(data.results, data.assessments)


def ambiguous_assessment_names(
    assessments: DataFrame, staged_results: DataFrame
) -> DataFrame:
    """Return duplicate assessment names and the number of extra results that join fan-out would create on load."""
    duplicate_names = find_duplicate_keys(
        assessments,
        ["assessment_name"],
        F.count_distinct("module_id").alias("module_count"),
        F.min("assessment_date").alias("first_date"),
        F.max("assessment_date").alias("last_date"),
    ).withColumnRenamed("row_count", "assessment_count")
    staged_counts = staged_results.groupBy("assessment_name").agg(
        F.count("*").alias("staged_rows")
    )
    return (
        duplicate_names.join(staged_counts, "assessment_name", "left")
        .fillna({"staged_rows": 0})
        .withColumn(
            "extra_pairings", F.col("staged_rows") * (F.col("assessment_count") - 1)
        )
    )


def run_ambiguous_assessment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assessment names that would join a staged result to multiple assessments."""
    data = DataFolder(spark, data_dir)
    return ambiguous_assessment_names(data.assessments, data.staged_results)


def lookalike_learner_codes(learners: DataFrame, results: DataFrame) -> DataFrame:
    """Return learners whose codes differ only in case or surrounding spaces.

    ``clashing_results`` counts the results that would become duplicates if the learners were merged.
    """
    normalized = learners.select(
        "learner_id",
        "learner_code",
        plain_key(F.col("learner_code")).alias("plain_code"),
    )
    aggs = {"main_learner_id": F.min("learner_id"), "members": F.count("*")}
    duplicates = (
        with_group_totals(normalized, ["plain_code"], aggs)
        .where(F.col("members") > 1)
        .drop("members")
    )
    duplicates = materialize(duplicates, "twins")

    affected_results = lookup(results, duplicates, "learner_id").select(
        "learner_id", "main_learner_id", "assessment_id"
    )
    merge_keys = ["main_learner_id", "assessment_id"]
    counts = (
        with_group_totals(
            materialize(affected_results, "sittings"),
            merge_keys,
            {"members": F.count("*")},
        )
        .groupBy("learner_id")
        .agg(
            F.count("*").alias("result_count"),
            F.count_if(F.col("members") > 1).alias("clashing_results"),
        )
    )
    return duplicates.join(counts, "learner_id", "left").fillna(
        {"result_count": 0, "clashing_results": 0}
    )


def run_lookalike_learner_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate learners whose codes match after normalization."""
    data = DataFolder(spark, data_dir)
    return lookalike_learner_codes(data.learners, data.results)


def entities_without_results(
    results: DataFrame, assessments: DataFrame, modules: DataFrame, learners: DataFrame
) -> DataFrame:
    """Return the learners, assessments and modules that have no results."""

    def find_unreferenced(
        entity: str,
        parent: DataFrame,
        id_column: str,
        natural_key: str,
        child: DataFrame,
    ) -> DataFrame:
        return parent.join(
            child.select(id_column).distinct(), id_column, "left_anti"
        ).select(
            F.lit(entity).alias("entity"),
            F.col(id_column).alias("entity_id"),
            F.col(natural_key).alias("natural_key"),
        )

    assessments_with_results = assessments.join(
        results.select("assessment_id").distinct(), "assessment_id", "left_semi"
    )
    return (
        find_unreferenced("learner", learners, "learner_id", "learner_code", results)
        .union(
            find_unreferenced(
                "assessment", assessments, "assessment_id", "assessment_name", results
            )
        )
        .union(
            find_unreferenced(
                "module", modules, "module_id", "module_code", assessments_with_results
            )
        )
    )


def run_entities_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entities omitted from reports because they have no results."""
    data = DataFolder(spark, data_dir)
    return entities_without_results(
        data.results, data.assessments, data.modules, data.learners
    )
