"""Transforms that turn staged text into target table rows by resolving foreign keys and casting values.

No rows are dropped here. A row with an unknown parent is returned once, with ``matched`` set to false. Each
raw text column is kept alongside its typed value as ``<name>_text``, because validation needs both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger import model
from markledger.functions.conversions import (
    cast_to_field_type,
    is_invalid_value,
    to_unrounded_decimal,
)
from markledger.functions.metrics import is_passing_score
from markledger.operators.joins import HotKeys, lookup, lookup_all
from markledger.spec import FeedSpec

# Optional parent table column holding the batch that inserts the row. The row is not visible to earlier batches.
ADDED_IN_BATCH_COLUMN = "added_in_batch"
_VIOLATION_MASK_COLUMN = "fault_bits"


def raw_text_column(name: str) -> Column:
    """Return the column holding a field's raw text from before the cast."""
    return F.col(f"{name}_text")


def cast_feed_columns(staged_df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Cast each text column to its declared type, keeping the raw value as ``<name>_text``."""
    raw_df = staged_df.withColumnsRenamed(
        {name: f"{name}_text" for name in feed.field_names}
    )
    return raw_df.withColumns(
        {
            field.name: cast_to_field_type(raw_text_column(field.name), field)
            for field in feed.fields
        }
    )


def build_violation_conditions(feed: FeedSpec) -> dict[str, Column]:
    """Map each field-level rule name to a condition that is true when a typed row violates the rule."""
    conditions = {}
    for field in feed.fields:
        conditions[f"{field.name}_filled"] = raw_text_column(field.name).isNull()
        conditions[f"{field.name}_fits"] = is_invalid_value(
            raw_text_column(field.name), F.col(field.name), field
        )
    return conditions


def with_violation_mask(staged_df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Add a bitmask of field-level violations to the raw staged rows, so that a lookup can drop its text columns."""
    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(build_violation_conditions(feed).values())
    )
    raw_columns = [
        raw_text_column(name).alias(name) if name in feed.field_names else name
        for name in staged_df.columns
    ]
    return cast_feed_columns(staged_df, feed).select(
        *raw_columns, mask.alias(_VIOLATION_MASK_COLUMN)
    )


def decode_violation_mask(feed: FeedSpec) -> dict[str, Column]:
    """Decode the bitmask from ``with_violation_mask`` into per-rule conditions that need no raw text columns."""
    return {
        rule: F.col(_VIOLATION_MASK_COLUMN).bitwiseAND(1 << bit) != 0
        for bit, rule in enumerate(build_violation_conditions(feed))
    }


def stage_modules(staged_df: DataFrame) -> DataFrame:
    return cast_feed_columns(staged_df, model.STAGED_MODULES).withColumn(
        "matched", F.lit(True)
    )


def stage_learners(staged_df: DataFrame) -> DataFrame:
    return cast_feed_columns(staged_df, model.STAGED_LEARNERS).withColumn(
        "matched", F.lit(True)
    )


def stage_assessments(staged_df: DataFrame, modules: DataFrame) -> DataFrame:
    """Cast staged assessments and resolve each module code to its ``module_id``."""
    resolved_df = _with_parent_id(staged_df, modules, "module_code", "module_id")
    return cast_feed_columns(resolved_df, model.STAGED_ASSESSMENTS).withColumn(
        "matched", F.col("module_id").isNotNull()
    )


def stage_results(
    staged_df: DataFrame, assessments: DataFrame, learners: DataFrame
) -> DataFrame:
    """Cast staged results and join each to its learner and to every assessment with a matching name.

    ``passed`` is computed from ``unrounded_score``: with a pass mark of 50, 49.995 is stored as 50.00 but fails.
    """
    resolved_df = lookup_all(
        _with_parent_id(staged_df, learners, "learner_code", "learner_id"),
        _select_with_added_batch(
            assessments, "assessment_name", "assessment_id", "pass_score"
        ),
        on="assessment_name",
        parent_id="assessment_id",
        where=_is_parent_available() & F.col("learner_id").isNotNull(),
        hot=HotKeys(staged_df, "assessment_name"),
    ).drop(ADDED_IN_BATCH_COLUMN)
    return (
        cast_feed_columns(resolved_df, model.STAGED_RESULTS)
        .withColumn("unrounded_score", to_unrounded_decimal(raw_text_column("score")))
        .withColumn(
            "passed", is_passing_score(F.col("unrounded_score"), F.col("pass_score"))
        )
        .withColumn("matched", F.col("assessment_id").isNotNull())
    )


def _with_parent_id(
    staged_df: DataFrame, parent_df: DataFrame, join_key: str, id_column: str
) -> DataFrame:
    return lookup(
        staged_df,
        _select_with_added_batch(parent_df, join_key, id_column),
        join_key,
        "left",
        where=_is_parent_available(),
    ).drop(ADDED_IN_BATCH_COLUMN)


def _select_with_added_batch(parent_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given parent columns plus ``ADDED_IN_BATCH_COLUMN``, which is null for existing rows."""
    added_in_batch = (
        F.col(ADDED_IN_BATCH_COLUMN)
        if ADDED_IN_BATCH_COLUMN in parent_df.columns
        else F.lit(None).cast("int")
    )
    return parent_df.select(*columns, added_in_batch.alias(ADDED_IN_BATCH_COLUMN))


def _is_parent_available() -> Column:
    return F.col(ADDED_IN_BATCH_COLUMN).isNull() | (
        F.col(ADDED_IN_BATCH_COLUMN) <= F.col("batch_no")
    )
