"""Size estimation and partitioning helpers that inspect query plans without executing them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.session import get_shuffle_partitions
from markledger.sources.scratch import materialize

MIN_PARTITION_BYTES = 512 * 1024
# Target number of rows per task for sorts, aggregations and joins.
TASK_ROWS = 500_000

# Plan nodes that produce the same rows in the same order on every task attempt.
_DETERMINISTIC_PLAN_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "Range",
    "Project",
    "Filter",
    "Generate",
    "Union",
}
# Join types that are also deterministic when their right side is broadcast.
_LOOKUP_JOIN_TYPES = {"Inner", "LeftOuter", "LeftSemi", "LeftAnti"}


def estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def choose_partition_count(rows: DataFrame) -> int:
    """Return the shuffle partition count, reduced for small tables since Spark does not coalesce cached partitions."""
    return min(
        get_shuffle_partitions(rows.sparkSession),
        estimate_size_bytes(rows) // MIN_PARTITION_BYTES + 1,
    )


def task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for about ``TASK_ROWS`` rows per task, or ``None`` if Spark's default is sufficient.

    Spark never exceeds the session's shuffle partition count and coalesces partitions by compressed size. Narrow
    rows take roughly 20 times that size in task memory.
    """
    num_tasks = math.ceil(row_count / TASK_ROWS)
    return (
        num_tasks
        if num_tasks
        > min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_key(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Set the partition count for a downstream join, aggregation or window on this key, without an extra shuffle."""
    num_tasks = task_count(rows.sparkSession, row_count)
    return rows.repartition(num_tasks, *key) if num_tasks else rows


def repartition_by_range(
    rows: DataFrame, row_count: int, *order: str | Column
) -> DataFrame:
    """Range-partition rows, scaling the partition count with the row count. Ties stay in the same partition."""
    num_tasks = task_count(rows.sparkSession, row_count)
    return (
        rows.repartitionByRange(num_tasks, *order)
        if num_tasks
        else rows.repartitionByRange(*order)
    )


def sort_in_bounded_partitions(
    rows: DataFrame, row_count: int, *order: str | Column
) -> DataFrame:
    """Sort globally like ``orderBy``, scaling the partition count with the row count."""
    num_tasks = task_count(rows.sparkSession, row_count)
    return (
        rows.repartitionByRange(num_tasks, *order).sortWithinPartitions(*order)
        if num_tasks
        else rows.orderBy(*order)
    )


def materialize_unless_small(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame unless it is already known to be small enough to broadcast.

    Spark estimates a filtered table to be as large as its source, so the result of a selective filter would
    not otherwise be broadcast.
    """
    return rows if can_broadcast(rows) else materialize(rows, label)


def row_origin_hash(rows: DataFrame) -> Column:
    """Hash each row's source position or partition so that even identical rows can be distributed across tasks.

    The hash must be stable across task retries, or rows could be duplicated or lost. Row position is stable
    before a shuffle; after one, only the partition ID is.
    """
    has_stable_order = not rows.isStreaming and _is_deterministic_plan(
        rows._jdf.queryExecution().optimizedPlan()
    )
    return F.hash(
        F.monotonically_increasing_id() if has_stable_order else F.spark_partition_id()
    )


def _is_deterministic_plan(step) -> bool:
    if step.nodeName() == "Join":
        is_broadcast = "strategy=broadcast" in step.hint().rightHint().toString()
        return (
            is_broadcast
            and step.joinType().toString() in _LOOKUP_JOIN_TYPES
            and _is_deterministic_plan(step.left())
        )
    children = step.children()
    return step.nodeName() in _DETERMINISTIC_PLAN_NODES and all(
        _is_deterministic_plan(children.apply(i)) for i in range(children.size())
    )
