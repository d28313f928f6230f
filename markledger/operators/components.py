"""Distributed connected components for large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.operators.groups import with_group_totals
from markledger.operators.joins import HotKeys, lookup
from markledger.sources.scratch import IterationCheckpoints


def connected_components(
    edge_list: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each connected ``node`` with the minimum ID in its ``component``, omitting that minimum node itself.

    Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which rewires edges until every component is a star. The edge count never increases,
    and the number of iterations is logarithmic rather than linear in path length.
    """
    checkpoints = IterationCheckpoints("links")
    edges = edge_list.select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
        F.lit(True).alias("moved"),
    ).where(F.col("high") > F.col("low"))
    while True:
        distinct_edges = edges.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        checkpointed, metrics = checkpoints.save(
            distinct_edges, F.count_if("moved").alias("moved")
        )
        if not metrics["moved"]:
            return checkpointed.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        edges = _small_star(_large_star(checkpointed), HotKeys(checkpointed, "high"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower-ID neighbor, if it has one."""
    min_neighbors = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return lookup(edges, min_neighbors, "low", "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Keep each node's edge to its minimum neighbor and reconnect its other lower-ID neighbors to that minimum."""
    is_rewired = F.col("low") != F.col("lowest")
    return with_group_totals(edges, ["high"], {"lowest": F.min("low")}, hot).select(
        F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | is_rewired).alias("moved"),
    )
