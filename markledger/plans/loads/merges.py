"""Upserts that replace existing values with the latest staged values.

Parquet files are immutable, so a merge rewrites the table and then switches to the new version. Row ids
are preserved. A merge with no changes skips the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.operators.constraints import any_true
from markledger.operators.numbering import assign_sequential_ids
from markledger.operators.sizing import (
    can_broadcast,
    repartition_by_key,
    materialize_unless_small,
)
from markledger.plans.loads.staging import (
    stage_learners,
    stage_results,
    build_violation_conditions,
)
from markledger.sources.data_folder import DataFolder, StoredTables
from markledger.sources.database import Database
from markledger.sources.scratch import materialize
from markledger.spec import TableSpec


def upsert(
    database: Database, spec: TableSpec, df: DataFrame, compared: str
) -> DataFrame:
    """Insert rows with a new load key, and update existing rows that differ in the ``compared`` column.

    ``df`` must contain valid rows with unique keys. Returns the changed rows with their ``action`` and the
    ``previous`` value of the compared column.

    A single full outer join yields the unchanged, updated and new rows, so the table is shuffled once. If the
    source is small enough to broadcast, only target rows with a matching key take part in that join.
    """
    join_keys = list(spec.load_key)
    id_column = spec.id_column
    columns = spec.schema.names
    value_columns = [name for name in spec.field_names if name not in join_keys]
    source_df = materialize_unless_small(
        df.select(*join_keys, F.struct(*value_columns).alias("offered")), "offered"
    )
    action = F.when(F.col(id_column).isNull(), "inserted").when(
        F.col("offered")[compared] != F.col(compared), "updated"
    )
    merged_values = [
        F.when(action.isNull(), F.col(name))
        .otherwise(F.col("offered")[name])
        .alias(name)
        for name in value_columns
    ]

    with database.writing("upsert", spec):
        target_df = database.read(spec)
        if can_broadcast(source_df):
            candidates_df, passthrough_df = (
                target_df.join(F.broadcast(source_df), join_keys, how)
                for how in ("left_semi", "left_anti")
            )
        else:
            row_count = database.state(spec).row_count + source_df.count()
            candidates_df, passthrough_df = repartition_by_key(
                target_df, row_count, *join_keys
            ), target_df.limit(0)
        output_columns = [
            id_column,
            *join_keys,
            *merged_values,
            F.col(compared).alias("previous"),
            action.alias("action"),
        ]
        joined_df = materialize(
            candidates_df.join(source_df, join_keys, "full").select(*output_columns),
            "merged",
        )

        is_new = F.col(id_column).isNull()
        inserted_df = assign_sequential_ids(
            joined_df.where(is_new).drop(id_column),
            id_column,
            join_keys,
            after=database.state(spec).last_id,
        )
        merged_df = joined_df.where(~is_new).unionByName(inserted_df)
        changes = merged_df.where(F.col("action").isNotNull()).select(
            *columns, "previous", "action"
        )
        if not changes.isEmpty():
            database.replace(
                spec, passthrough_df.unionByName(merged_df.select(*columns))
            )
    return changes


def _latest(df: DataFrame, spec: TableSpec, tie_breaker: str) -> DataFrame:
    """Return the latest row per load key, ordering by ``batch_no``, ``entered_at`` (nulls first), ``tie_breaker``."""
    value_columns = [name for name in spec.field_names if name not in spec.load_key]
    sort_key = F.struct(
        "batch_no",
        "entered_at",
        F.col(tie_breaker).alias("tie_breaker"),
        *value_columns,
    )
    latest_df = df.groupBy(*spec.load_key).agg(F.max(sort_key).alias("latest"))
    return latest_df.select(
        *spec.load_key, *(f"latest.{name}" for name in value_columns)
    )


def merge_score_corrections(
    database: Database, staged_df: DataFrame, *, parents: StoredTables | None = None
) -> DataFrame:
    """Upsert the latest valid score for each assessment and learner, and return the changed rows.

    An existing result with the same score is left unchanged, even if the current pass mark would grade it differently.
    """
    parents = parents or database
    resolved_df = stage_results(staged_df, parents.assessments, parents.learners)
    latest_df = _latest(
        resolved_df.where(F.col("matched") & F.col("score").isNotNull()),
        model.RESULTS,
        "unrounded_score",
    )
    return upsert(database, model.RESULTS, latest_df, compared="score").select(
        "result_id",
        "assessment_id",
        "learner_id",
        F.col("previous").alias("old_score"),
        "score",
        "passed",
        "action",
    )


def run_merge_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected and new scores into a copy of the results table."""
    data = DataFolder(spark, data_dir)
    database = Database.scratch(spark).copy_from(data, [model.RESULTS])
    return merge_score_corrections(database, data.staged_results, parents=data)


def upsert_learner_names(database: Database, staged_df: DataFrame) -> DataFrame:
    """Upsert the latest valid name for each learner code, and return every learner with the ``action`` taken."""
    valid_df = stage_learners(staged_df).where(
        ~any_true(build_violation_conditions(model.STAGED_LEARNERS))
    )
    changes = upsert(
        database,
        model.LEARNERS,
        _latest(valid_df, model.LEARNERS, "learner_name"),
        "learner_name",
    )
    actions = changes.select(
        "learner_id", F.col("previous").alias("previous_name"), "action"
    )
    return database.learners.join(actions, "learner_id", "left").fillna(
        {"action": "unchanged"}
    )


def run_upsert_learner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changed names and new learners into a copy of the learners table."""
    data = DataFolder(spark, data_dir)
    return upsert_learner_names(
        Database.scratch(spark).copy_from(data, [model.LEARNERS]), data.staged_learners
    )
