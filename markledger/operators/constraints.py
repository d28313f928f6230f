"""Distributed table constraint checks. Each check returns its violations, so an empty result means it passed."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.conversions import type_error_reason
from markledger.operators.joins import HotKeys, anti_join, lookup
from markledger.operators.sizing import materialize_unless_small
from markledger.spec import Field


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def any_true(conditions: Mapping[str, Column]) -> Column:
    return reduce(operator.or_, conditions.values())


def field_violations(fields: Sequence[Field]) -> dict[str, Column]:
    """Return violation predicates for the not-null and length constraints on typed fields, keyed by rule name."""
    violations = {}
    for field in fields:
        value = F.col(field.name)
        violations[f"{field.name}_filled"] = value.isNull()
        if field.max_length:
            violations[f"{field.name}_fits"] = F.length(value) > field.max_length
    return violations


def find_missing_values(rows: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in a required column, identified by ``column_name``."""
    null_checks = {name: F.col(name).isNull() for name in required_columns}
    return rows.where(any_true(null_checks)).withColumn(
        "column_name", F.explode(true_condition_names(null_checks))
    )


def find_invalid_values(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per string that fails type validation, adding ``column_name``, ``bad_value`` and ``problem``."""
    errors = {
        field.name: type_error_reason(F.col(field.name), field) for field in fields
    }
    error_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("bad_value"),
            error.alias("problem"),
        )
        for name, error in errors.items()
    ]
    invalid_rows = rows.where(F.coalesce(*errors.values()).isNotNull())
    return invalid_rows.select("*", F.inline(F.array(*error_structs))).where(
        F.col("problem").isNotNull()
    )


def find_duplicate_keys(
    rows: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and any extra aggregates, ignoring keys that contain a null."""
    key_counts = (
        rows.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
    )
    return key_counts.where(F.col("row_count") > 1)


def find_invalid_primary_keys(rows: DataFrame, id_column: str) -> DataFrame:
    """Return null or duplicate IDs with their ``row_count``."""
    key_counts = rows.groupBy(id_column).agg(F.count("*").alias("row_count"))
    return key_counts.where(F.col(id_column).isNull() | (F.col("row_count") > 1))


def find_orphans(rows: DataFrame, parent: DataFrame, id_column: str) -> DataFrame:
    """Return rows whose foreign key has no match in the parent table. Null foreign keys are ignored."""
    return anti_join(rows.where(F.col(id_column).isNotNull()), parent, id_column)


def flag_key_violations(
    rows: DataFrame,
    unique: Mapping[str, Sequence[str]],
    foreign: Mapping[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Add a boolean violation flag for each constraint. ``rows`` is scanned once per unique constraint.

    Args:
        unique: Maps each rule name to the columns of a unique key. All rows with a duplicate key are flagged.
        foreign: Maps each rule name to a parent table and the ID column shared by both tables.
    """
    keys = {**unique, **{rule: id_column for rule, (_, id_column) in foreign.items()}}
    flagged = rows
    hot_keys_by_rule = dict(zip(keys, HotKeys.of_each(rows, list(keys.values()))))
    for rule, key in unique.items():
        duplicates = materialize_unless_small(
            find_duplicate_keys(rows, key).select(*key, F.lit(True).alias(rule)),
            "repeated",
        )
        flagged = lookup(
            flagged, duplicates, key, "left", hot=hot_keys_by_rule[rule]
        ).fillna({rule: False})
    for rule, (parent, id_column) in foreign.items():
        parent_keys = parent.select(id_column, F.lit(False).alias(rule))
        flagged = lookup(
            flagged, parent_keys, id_column, "left", hot=hot_keys_by_rule[rule]
        )
        flagged = flagged.withColumn(
            rule, F.coalesce(rule, F.col(id_column).isNotNull())
        )
    return flagged
