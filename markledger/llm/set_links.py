"""Exact verification of candidate buckets, without materializing a row per pair.

Buckets with the same most central member (the *head*) are merged into a *neighbourhood*, so each set is
shuffled roughly once instead of once per bucket or pair. A task compares the members of a neighbourhood and
returns only the links needed to form its connected components.

Neighbourhoods too large for one task are split. Their members are first compared with the head: those that
match form the *core* and need not be compared with each other. Prefix filtering then regroups the members by
the elements absent from the head, which separates documents that only share a passage. Groups that are still
too large are compared in pairs of blocks. None of these steps introduces false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.llm.arrays import RaggedArray
from markledger.operators.joins import HotKeys, lookup
from markledger.sources.scratch import materialize

# Approximate limits on the elements and members per block, whichever is reached first. A task holds two blocks.
BLOCK_ELEMENTS = 1 << 19
BLOCK_MEMBERS = 256


def build_neighbourhoods(buckets: DataFrame) -> DataFrame:
    """Merge buckets that have the same most central row, and drop single-row buckets.

    ``buckets`` must have ``bucket``, ``name`` and ``centrality``. Its other columns are returned deduplicated
    per ``neighbourhood``, which is the ``name`` of the most central row.
    """
    rank = F.col("centrality") + F.pmod(F.xxhash64("name"), 1 << 20) / (1 << 20)
    bucket_stats = buckets.groupBy("bucket").agg(
        F.max_by("name", rank).alias("neighbourhood"), F.count("*").alias("rows")
    )
    heads = materialize(bucket_stats.where(F.col("rows") > 1).drop("rows"), "heads")
    return materialize(
        lookup(buckets, heads, "bucket")
        .drop("bucket", "name", "centrality")
        .distinct(),
        "members",
    )


def find_verified_links(
    members: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return links (``set_id``, ``linked_id``) that span the components formed by similar pairs in each neighbourhood.

    Args:
        members: Rows of ``neighbourhood`` (the id of its head), ``set_id`` and set ``size``.
        sets: One row per member, with its ``set_id`` and distinct ``elements``.
        threshold_pct: Minimum Jaccard similarity for a match, as a percentage.
    """
    block_counts = members.groupBy("neighbourhood").agg(
        _block_count(F.lit(True)).alias("blocks")
    )
    oversized = materialize(
        block_counts.where(F.col("blocks") > 1).drop("blocks"), "crowded"
    )
    regular_members = lookup(
        members, oversized, "neighbourhood", "left_anti"
    ).withColumn("core", F.lit(False))
    if oversized.isEmpty():
        return _compare_blocks(regular_members, sets, threshold_pct)

    compared = _compare_with_head(
        lookup(members, oversized, "neighbourhood"), oversized, sets, threshold_pct
    )
    head_links = compared.where("core").select(
        "set_id", F.col("neighbourhood").alias("linked_id")
    )
    regrouped = build_neighbourhoods(
        materialize(_build_prefix_buckets(compared, threshold_pct), "prefixes")
    )
    return head_links.union(
        _compare_blocks(regular_members.unionByName(regrouped), sets, threshold_pct)
    )


def _block_count(condition: Column) -> Column:
    """Return the number of blocks needed for the neighbourhood members that satisfy ``condition``."""
    effective_size = F.greatest(F.col("size"), F.lit(BLOCK_ELEMENTS // BLOCK_MEMBERS))
    return F.ceil(
        F.sum(
            F.when(condition, F.least(effective_size, F.lit(BLOCK_ELEMENTS))).otherwise(
                0
            )
        )
        / BLOCK_ELEMENTS
    )


def _meets_similarity_threshold(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, threshold_pct: int
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (100 + threshold_pct) * overlap >= threshold_pct * total_size


def _compare_with_head(
    members: DataFrame, oversized: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return each member with its elements absent from the head (``own``) and whether it matches the head (``core``)."""
    head_sets = sets.select(
        F.col("set_id").alias("neighbourhood"), F.col("elements").alias("head_elements")
    )
    head_sets = materialize(
        head_sets.join(oversized, "neighbourhood", "left_semi"), "head-sets"
    )
    joined = lookup(
        members.join(sets, "set_id"),
        head_sets,
        "neighbourhood",
        hot=HotKeys(members, "neighbourhood"),
    )
    is_core = _meets_similarity_threshold(
        F.col("size") - F.size("own"),
        F.col("size") + F.size("head_elements"),
        threshold_pct,
    )
    compared = joined.withColumn("own", F.array_except("elements", "head_elements"))
    return materialize(
        compared.select(
            "neighbourhood", "set_id", "size", "own", is_core.alias("core")
        ),
        "compared",
    )


def _build_prefix_buckets(compared: DataFrame, threshold_pct: int) -> DataFrame:
    """Split oversized neighbourhoods by prefix filtering, so that every similar pair still shares a bucket.

    Each member's ``own`` elements are ordered first, by ascending frequency, followed by those it shares with
    the head. The first element common to a similar pair lies within both prefixes. If it is an ``own``
    element, it determines the bucket key. Otherwise the pair's intersection is a subset of the head, so the
    overlap with the head alone must meet the threshold.
    """
    prefix_length = F.col("size") - F.ceil(F.col("size") * threshold_pct / 100) + 1
    member_cols = ["neighbourhood", "set_id", "size", "core"]

    own_elements = compared.select(
        *member_cols,
        F.size("own").alias("own_count"),
        F.explode("own").alias("element"),
    )
    own_elements = own_elements.withColumn(
        "bucket", F.xxhash64("neighbourhood", "element")
    ).drop("element")
    shared_buckets = materialize(
        own_elements.groupBy("bucket").count().where(F.col("count") > 1), "recurring"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "bucket")))["bucket"]
    ranked = (
        lookup(own_elements, shared_buckets, "bucket")
        .groupBy(*member_cols, "own_count")
        .agg(rarest_first.alias("buckets"))
    )
    remaining_length = F.greatest(
        prefix_length - (F.col("own_count") - F.size("buckets")), F.lit(0)
    ).cast("int")
    element_buckets = ranked.select(
        *member_cols, F.explode(F.slice("buckets", 1, remaining_length)).alias("bucket")
    )

    near_head = compared.where(F.size("own") < prefix_length).select(
        *member_cols, (F.col("size") - F.size("own")).alias("common")
    )
    min_sizes = materialize(
        near_head.groupBy("neighbourhood").agg(F.min("size").alias("smallest")),
        "smallest",
    )
    head_candidates = lookup(near_head, min_sizes, "neighbourhood").where(
        _meets_similarity_threshold(
            F.col("common"), F.col("size") + F.col("smallest"), threshold_pct
        )
    )
    return element_buckets.union(
        head_candidates.select(*member_cols, F.xxhash64("neighbourhood"))
    ).select(
        "bucket",
        F.xxhash64("neighbourhood", "set_id").alias("name"),
        F.lit(0).alias("centrality"),
        *member_cols[1:],
    )


def _compare_blocks(
    members: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Compare all block pairs in each neighbourhood except core-core pairs. Most neighbourhoods have one block."""
    is_core = F.col("core")
    non_core_blocks = F.col("outer")
    core_blocks = F.col("inner")
    id_hash = F.xxhash64("set_id")
    block_counts = members.groupBy("neighbourhood").agg(
        _block_count(~is_core).alias("outer"), _block_count(is_core).alias("inner")
    )
    replicated = (
        lookup(
            members,
            materialize(block_counts.where(non_core_blocks > 0), "blocks"),
            "neighbourhood",
        )
        .withColumn(
            "block",
            F.when(is_core, non_core_blocks + F.pmod(id_hash, core_blocks)).otherwise(
                F.pmod(id_hash, non_core_blocks)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_core, non_core_blocks).otherwise(
                        non_core_blocks + core_blocks
                    )
                    - 1,
                )
            ),
        )
    )
    # Comparing two blocks also covers the pairs within each, so only a lone block needs pairing with itself.
    block_pairs = replicated.where(
        (F.col("other") != F.col("block")) | (non_core_blocks + core_blocks == 1)
    ).select(
        "neighbourhood",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "set_id",
        "core",
    )
    with_elements = lookup(block_pairs, sets, "set_id", hot=HotKeys(members, "set_id"))
    return with_elements.groupBy("neighbourhood", "low", "high").applyInArrow(
        lambda block_pair: _link_similar_members(block_pair, threshold_pct),
        "set_id bigint, linked_id bigint",
    )


def _link_similar_members(block_pair: pa.Table, threshold_pct: int) -> pa.Table:
    """Link each member to its component's lowest id by breadth-first search, without retesting visited members."""
    ids = block_pair["set_id"].to_numpy()
    sets = RaggedArray.of_lists(block_pair["elements"].combine_chunks())
    sizes = sets.lengths
    bitsets = _build_shared_element_bitsets(sets)
    is_core = block_pair["core"].to_numpy()
    unvisited = np.flatnonzero(
        ~is_core
        & _meets_similarity_threshold(
            np.bitwise_count(bitsets).sum(axis=1), sizes + sizes.min(), threshold_pct
        )
    )
    min_ids = ids.copy()
    component = np.flatnonzero(is_core).tolist()
    while len(unvisited):
        if not component:
            component = [unvisited[0]]
            unvisited = unvisited[1:]
        for member in component:
            if not len(unvisited):
                break
            overlap = np.bitwise_count(bitsets[unvisited] & bitsets[member]).sum(axis=1)
            is_similar = _meets_similarity_threshold(
                overlap, sizes[unvisited] + sizes[member], threshold_pct
            )
            component.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]
        min_ids[component] = ids[component].min()
        component = []
    return pa.table({"set_id": ids, "linked_id": min_ids}).filter(min_ids != ids)


def _build_shared_element_bitsets(sets: RaggedArray) -> np.ndarray:
    """Build a bitset for each set, with one bit per element that occurs in at least two sets."""
    _, element_indices, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_indices] > 1
    bit_indices = (np.cumsum(frequencies > 1) - 1)[element_indices[is_shared]].astype(
        np.uint64
    )
    bitsets = np.zeros(
        (len(sets), np.count_nonzero(frequencies > 1) // 64 + 1), np.uint64
    )
    np.add.at(
        bitsets,
        (sets.rows[is_shared], bit_indices // 64),
        np.uint64(1) << bit_indices % 64,
    )
    return bitsets
