"""Base joins and aggregations shared by many jobs.

Results are skewed: one assessment can account for a third of all rows. Jobs that only need totals therefore
aggregate per assessment before joining. Jobs that need row-level results use ``lookup``, which handles hot keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.metrics import (
    score_percent,
    rollup_totals,
    result_totals,
    is_valid_score,
)
from markledger.operators.groups import transform_groups
from markledger.operators.joins import HotKeys, lookup


def with_assessment(
    results: DataFrame, assessments: DataFrame, *columns: str | Column
) -> DataFrame:
    """Join the given assessment columns onto each result."""
    return lookup(
        results, assessments.select("assessment_id", *columns), "assessment_id"
    )


def filter_valid_results(
    results: DataFrame, assessments: DataFrame, *columns: str | Column
) -> DataFrame:
    """Keep results with a score between 0 and ``max_score``, adding the ``max_score`` and ``percent`` columns."""
    score = F.col("score")
    max_score = F.col("max_score")
    valid_df = with_assessment(results, assessments, "max_score", *columns).where(
        is_valid_score(score, max_score)
    )
    return valid_df.withColumn("percent", score_percent(score, max_score))


def apply_per_learner(
    df: DataFrame, results: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a multi-step transform per learner to a DataFrame derived from ``results``; see ``transform_groups``."""
    return transform_groups(df, "learner_id", transform, HotKeys(results, "learner_id"))


def assessment_totals(results: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return each assessment that has results, joined with its result totals."""
    return (
        results.groupBy("assessment_id")
        .agg(*result_totals())
        .join(assessments, "assessment_id")
    )


def module_totals(results: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return result totals per ``module_id``, pooled across the module's assessments."""
    return (
        assessment_totals(results, assessments)
        .groupBy("module_id")
        .agg(*rollup_totals())
    )


def learner_totals(results: DataFrame) -> DataFrame:
    """Return result totals per ``learner_id``."""
    return results.groupBy("learner_id").agg(*result_totals())


def replace_module_id_with_code(
    df: DataFrame,
    modules: DataFrame,
    id_column: str = "module_id",
    code_column: str = "module_code",
) -> DataFrame:
    """Replace the module id column with the module code, preserving column order."""
    codes = modules.select(
        F.col("module_id").alias(id_column), F.col("module_code").alias(code_column)
    )
    columns = [code_column if name == id_column else name for name in df.columns]
    return df.join(codes, id_column).select(*columns)


def month_start() -> Column:
    """Truncate ``assessment_date`` to the first day of its month."""
    return F.trunc("assessment_date", "month").alias("month_start")
