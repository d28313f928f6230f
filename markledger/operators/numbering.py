"""Distributed assignment of sequential IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.operators.sizing import row_origin_hash, sort_in_bounded_partitions
from markledger.sources.scratch import materialize

# Up to this many rows, a single-partition sort is faster than a distributed sort.
MAX_SINGLE_PARTITION_ROWS = 100_000


def assign_sequential_ids(
    rows: DataFrame,
    id_column: str,
    order_by: Sequence[str | Column],
    after: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Prepend a column of gapless IDs ``after + 1``, ``after + 2``, ... in the given sort order.

    A global window would move all rows to one task. Instead, rows are range-partitioned, sorted and numbered
    within each partition, and only per-partition statistics are collected to compute ID offsets. The sorted
    rows are materialized first because Spark resamples the range boundaries each time it runs a sort.

    Rows that tie on ``order_by`` get adjacent IDs in arbitrary order. The row origin hash acts as a tiebreaker
    so that a large group of ties can span several partitions.

    Args:
        row_count: The number of rows, if known. Inputs of up to ``MAX_SINGLE_PARTITION_ROWS`` then use a single
            partition, and the partition count scales up for very large inputs.
    """
    if row_count is not None and row_count <= MAX_SINGLE_PARTITION_ROWS:
        row_id = (F.monotonically_increasing_id() + after + 1).alias(id_column)
        return materialize(
            rows.repartition(1).sortWithinPartitions(*order_by).select(row_id, "*"),
            "numbered",
        )

    with_origin = rows.withColumn("_origin", row_origin_hash(rows))
    sorted_rows = sort_in_bounded_partitions(
        with_origin, row_count or 0, *order_by, "_origin"
    ).drop("_origin")
    position_columns = {
        "_range": F.spark_partition_id(),
        "_tick": F.monotonically_increasing_id(),
    }
    indexed_rows = materialize(sorted_rows.withColumns(position_columns), "numbered")
    partition_stats = (
        indexed_rows.groupBy("_range").agg(F.min("_tick"), F.count("*")).collect()
    )

    offsets = [0] * (max((stats["_range"] for stats in partition_stats), default=0) + 1)
    next_id = after + 1
    for partition_id, min_monotonic_id, partition_size in sorted(partition_stats):
        offsets[partition_id] = next_id - min_monotonic_id
        next_id += partition_size

    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return indexed_rows.select(
        (F.col("_tick") + offset_array[F.col("_range")]).alias(id_column), *rows.columns
    )
