"""Imports of typed rows whose foreign keys are already resolved, such as rows from another data store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.operators.constraints import (
    any_true,
    field_violations,
    flag_key_violations,
    true_condition_names,
)
from markledger.operators.joins import anti_join, prefilter_by_keys
from markledger.operators.numbering import assign_sequential_ids
from markledger.operators.sizing import materialize_unless_small
from markledger.sources.data_folder import DataFolder, StoredTables
from markledger.sources.database import Database
from markledger.sources.editions import VersionStore
from markledger.sources.scratch import materialize
from markledger.spec import TableSpec


class ImportRejectedError(ValueError):
    """Raised when an imported row violates a constraint. No rows are written."""

    def __init__(self, table_name: str, violations: dict[str, int]):
        super().__init__(f"rows for {table_name} break rules: {violations}")
        self.violations = violations


def insert_if_absent(
    database: Database,
    spec: TableSpec,
    source_df: DataFrame,
    *,
    set_aside: VersionStore | None = None,
    parents: StoredTables | None = None,
) -> DataFrame:
    """Insert rows whose load key is not in the table, and return them with new ids. Existing rows never change.

    Only rows with a new key are validated. All rows that share a duplicate key are treated as invalid,
    since there is no way to tell which one is correct.

    Args:
        source_df: Rows with the table's columns and types. Any ids of their own are ignored.
        set_aside: Quarantine store. Invalid rows and their ``broken_rules`` are written to it as a new version,
            and valid rows are inserted. If omitted, any invalid row raises ``ImportRejectedError``.
        parents: Source of the parent tables, if they are not in the database.
    """
    type_mismatches = [
        field.name
        for field in spec.fields
        if source_df.schema[field.name].dataType != field.data_type
    ]
    if type_mismatches:
        raise TypeError(
            f"{type_mismatches} must have the types of {spec.name}; stage text through a feed instead"
        )

    with database.writing("import", spec):
        flagged_df = _validate_new_rows(
            source_df, spec, database.read(spec), parents or database
        )
        invalid_df = flagged_df.where(F.col("broken_rules").isNotNull())
        if set_aside:
            set_aside.write(set_aside.next_number(), invalid_df)
        elif (
            violations := invalid_df.select(F.explode("broken_rules").alias("rule"))
            .groupBy("rule")
            .count()
            .collect()
        ):
            raise ImportRejectedError(spec.name, dict(violations))

        valid_df = flagged_df.where(F.col("broken_rules").isNull()).select(
            *spec.field_names
        )
        inserted_df = assign_sequential_ids(
            valid_df,
            spec.id_column,
            spec.id_order,
            database.state(spec).last_id,
            valid_df.count(),
        )
        database.append(spec, inserted_df)
    return inserted_df


def _validate_new_rows(
    source_df: DataFrame, spec: TableSpec, target_df: DataFrame, parents: StoredTables
) -> DataFrame:
    """Return source rows whose key is not in the target, with a ``broken_rules`` column that is null if valid."""
    key_columns = list(spec.compared_key())
    keyed_df = materialize_unless_small(
        source_df.withColumns(spec.compared_key()), "offered"
    )
    new_df = materialize_unless_small(
        anti_join(
            keyed_df,
            prefilter_by_keys(spec.keys_of(target_df), keyed_df, key_columns),
            key_columns,
        ),
        "unseen",
    )

    unique_keys = {"unique_key": key_columns} if spec.key_is_unique else {}
    foreign_keys = {
        f"{parent.id_column}_exists": (parents.read(parent), parent.id_column)
        for parent in spec.parents
    }
    violations = {
        **field_violations(spec.fields),
        **{rule: F.col(rule) for rule in (*unique_keys, *foreign_keys)},
    }
    broken_rules = F.when(any_true(violations), true_condition_names(violations)).alias(
        "broken_rules"
    )
    return materialize(
        flag_key_violations(new_df, unique_keys, foreign_keys).select(
            *source_df.columns, broken_rules
        ),
        "checked",
    )


def run_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new imported results into a copy of the table, quarantining invalid rows."""
    data = DataFolder(spark, data_dir)
    database = Database.scratch(spark).copy_from(data, [model.RESULTS])
    quarantine_store = VersionStore(spark, f"{database.location}/set_aside")
    return insert_if_absent(
        database,
        model.RESULTS,
        data.imported_results,
        set_aside=quarantine_store,
        parents=data,
    )
