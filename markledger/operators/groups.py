"""Skew-aware window and group operations.

A window processes each group in a single task. These operators use a window for non-skewed groups, at the cost
of one shuffle. Groups too large for one task are aggregated instead, and the result is joined back to their rows.

The ``hot`` argument supplies the hot keys of a stored table with the same key distribution as ``rows``. Pass
it when ``rows`` is expensive to compute. The size of that table determines the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markledger.operators.joins import HotKeys, lookup
from markledger.operators.numbering import assign_sequential_ids
from markledger.operators.sizing import repartition_by_key, task_count
from markledger.sources.scratch import materialize

PIECE_ROWS = 100_000


def repartition_unless_skewed(
    rows: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Repartition by a key so that finer-grained aggregations and their windows need no further shuffle.

    If any key is hot, skip repartitioning so the finer-grained aggregation can reduce the data first.
    """
    hot = HotKeys.serving(rows, [key], hot)
    return (
        rows
        if hot.any()
        else repartition_by_key(rows.repartition(key), hot.row_count, key)
    )


def transform_groups(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply a per-key transformation after a single shuffle into partitions of bounded size.

    ``transform`` must process each key independently. Hot keys are passed to it separately, without being
    repartitioned, so it should start with an aggregation that reduces them. They do not affect how the other
    keys are partitioned.
    """
    hot = HotKeys.serving(rows, [key], hot)

    def repartition(regular_rows: DataFrame) -> DataFrame:
        return repartition_by_key(regular_rows.repartition(key), hot.row_count, key)

    if not hot.any():
        return transform(repartition(rows))
    hot_rows, regular_rows = hot.split(rows)
    return transform(repartition(regular_rows)).unionByName(transform(hot_rows))


def distinct_counts(table: DataFrame, keys: Sequence[Sequence[str]]) -> list[Column]:
    """Return an exact distinct count expression per key for ``table.agg``, ignoring values that contain a null.

    A small table is counted in a single pass. That holds all values of a file split in memory once per key, so
    a large table is repartitioned and counted separately for each key.
    """
    row_count = table.count()
    if not task_count(table.sparkSession, row_count * len(keys)):
        return [F.count_distinct(*key) for key in keys]

    def count_distinct_keys(hot: HotKeys) -> Column:
        hot_rows, regular_rows = hot.split(table.select(*hot.on).dropna())
        distinct_keys = hot_rows.distinct().union(
            repartition_by_key(regular_rows, row_count, *hot.on).distinct()
        )
        return distinct_keys.agg(F.count("*")).scalar()

    return [count_distinct_keys(hot) for hot in HotKeys.of_each(table, keys)]


def with_group_totals(
    rows: DataFrame,
    key: Sequence[str],
    aggs: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a column for each named aggregate, computed over the row's entire group."""
    window = Window.partitionBy(*key)
    return _apply_with_skew_handling(
        rows,
        key,
        HotKeys.serving(rows, key, hot),
        extend=lambda regular_rows: regular_rows.withColumns(
            {name: expr.over(window) for name, expr in aggs.items()}
        ),
        summarise=lambda hot_rows: hot_rows.groupBy(*key).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        ),
        summary_key=key,
    )


def with_running_sums(
    rows: DataFrame,
    key: str,
    position: Column,
    amounts: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add exclusive, inclusive and total sums of each named amount, partitioned by key. Empty sums are 0.

    ``<name>_before`` sums rows with a lower ``position``, ``<name>_through`` also includes ties, and
    ``<name>_total`` sums the entire group. ``position`` must be an integer with a limited range, such as a day.
    """
    window = Window.partitionBy(key).orderBy("_position")
    frame_ends = {
        "before": -1,
        "through": Window.currentRow,
        "total": Window.unboundedFollowing,
    }

    def add_window_sums(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        sums = {
            f"{name}_{suffix}": F.sum(value).over(
                window.rangeBetween(Window.unboundedPreceding, end)
            )
            for name, value in values.items()
            for suffix, end in frame_ends.items()
        }
        return df.withColumns(
            {name: F.coalesce(total, F.lit(0)) for name, total in sums.items()}
        )

    def aggregate_by_position(hot_rows: DataFrame) -> DataFrame:
        subtotals = hot_rows.groupBy(key, "_position").agg(
            *(F.sum(value).alias(name) for name, value in amounts.items())
        )
        return add_window_sums(subtotals, {name: F.col(name) for name in amounts}).drop(
            *amounts
        )

    return _apply_with_skew_handling(
        rows.withColumn("_position", position),
        [key],
        HotKeys.serving(rows, [key], hot),
        extend=lambda regular_rows: add_window_sums(regular_rows, amounts),
        summarise=aggregate_by_position,
        summary_key=[key, "_position"],
    ).drop("_position")


def with_cumulative_sums(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a cumulative ``<name>_so_far`` and a ``<name>_total`` per key. ``order_by`` must have no ties.

    Hot groups are split into chunks of consecutive rows. Each chunk computes a local cumulative sum and adds
    the total of the preceding chunks.
    """

    def cumulative_sum(amount: Column, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    def group_total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount).over(Window.partitionBy(key)), F.lit(0))

    sums = {
        f"{name}_so_far": cumulative_sum(amount, key)
        for name, amount in amounts.items()
    }
    sums |= {f"{name}_total": group_total(amount) for name, amount in amounts.items()}
    hot = HotKeys.serving(rows, [key], hot)
    if not hot.any():
        return repartition_by_key(rows, hot.row_count, key).withColumns(sums)

    hot_rows, regular_rows = hot.split(rows)
    chunks = assign_sequential_ids(hot_rows, "_no", [key, *order_by]).withColumn(
        "_piece", F.floor(F.col("_no") / PIECE_ROWS)
    )
    chunks = with_running_sums(chunks, key, F.col("_piece"), amounts, hot).withColumns(
        {
            f"{name}_so_far": F.col(f"{name}_before")
            + cumulative_sum(amount, key, "_piece")
            for name, amount in amounts.items()
        }
    )
    regular_rows = repartition_by_key(regular_rows, hot.row_count, key)
    return regular_rows.withColumns(sums).unionByName(
        chunks.select(*rows.columns, *sums)
    )


def _apply_with_skew_handling(
    rows: DataFrame,
    key: Sequence[str],
    hot: HotKeys,
    extend: Callable[[DataFrame], DataFrame],
    summarise: Callable[[DataFrame], DataFrame],
    summary_key: Sequence[str],
) -> DataFrame:
    if not hot.any():
        return extend(repartition_by_key(rows, hot.row_count, *key))
    hot_rows, regular_rows = hot.split(rows)
    # Join on a struct for null-safe equality, matching how windows partition nulls.
    join_key = F.struct(*summary_key)
    keyed_rows = hot_rows.withColumn("_group", join_key)
    summary = summarise(hot_rows).withColumn("_group", join_key).drop(*summary_key)
    if list(summary_key) == hot.on:
        # Safe to broadcast: the summary has one row per hot key, and the number of hot keys is bounded.
        joined = keyed_rows.join(F.broadcast(summary), "_group")
    else:
        joined = lookup(keyed_rows, materialize(summary, "hot-groups"), "_group")
    return extend(repartition_by_key(regular_rows, hot.row_count, *key)).unionByName(
        joined.drop("_group")
    )
