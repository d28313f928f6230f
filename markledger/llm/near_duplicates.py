"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding computes separate minhashes for each hash table. Here each document gets two small collections
of *half keys*, and their Cartesian product forms the LSH keys, so m x m tables need only 2m half keys.

Two documents can share an LSH key only if they share both halves. We therefore shuffle only the half keys for
every document and build LSH keys from the shared ones. Documents that share an LSH key are candidates, which
``set_links`` verifies against their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from markledger.llm.arrays import RaggedArray, mix64, odd_multipliers, split_batches
from markledger.llm.bloom import map_prefiltered_texts
from markledger.llm.frames import ROW_KEY, select_id_and_text, match_rows, text_hash
from markledger.llm.set_links import build_neighbourhoods, find_verified_links
from markledger.llm.words import hash_lowercase_words, shingles
from markledger.operators.components import connected_components
from markledger.operators.joins import HotKeys, lookup
from markledger.sources.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class TensoredMinHash:
    """MinHash LSH settings that control the similarity threshold and recall.

    Attributes:
        shingle_words: Number of words per shingle.
        similarity_percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        half_key_hashes: Number of minhashes per half key. Higher values give fewer false-positive candidates.
        miss_chance: Probability that a pair exactly at the threshold shares no LSH key. It drops quickly
            above the threshold.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    half_key_hashes: int = 3
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.half_key_hashes) < 1
            or not 0 < self.similarity_percent <= 100
        ):
            raise ValueError(
                "sizes must be at least 1, and similarity_percent from 1 to 100"
            )

    @property
    def collection_size(self) -> int:
        """Number of half keys per collection. A pair is missed only if one of the collections has no match."""
        mismatch_prob = 1 - (self.similarity_percent / 100) ** self.half_key_hashes
        return (
            math.ceil(math.log(self.miss_chance / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        return shingles(hash_lowercase_words(texts), self.shingle_words).distinct()

    def half_keys(self, sets: RaggedArray) -> RaggedArray:
        """Return each set's half keys, with the collection encoded in the lowest bit. Empty sets have no keys."""
        num_keys = 2 * self.collection_size
        non_empty = sets.lengths > 0
        elements = sets.values.astype(np.uint32)
        starts = sets.offsets[:-1][non_empty]
        multipliers = odd_multipliers(self.half_key_hashes * num_keys, self.seed)
        minhashes = np.array(
            [
                np.minimum.reduceat(elements * multiplier, starts)
                for multiplier in multipliers
            ]
        )

        keys = key_indices = np.arange(num_keys, dtype=np.uint64)[:, None]
        for minhash in np.split(minhashes, self.half_key_hashes):
            keys = mix64(mix64(keys) + minhash)
        return RaggedArray.of_lengths(
            (keys << 1 | key_indices % 2).T.ravel(), non_empty * num_keys
        )


def near_duplicate_groups(
    docs: DataFrame,
    settings: TensoredMinHash = TensoredMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's lowest id) and ``kept`` for each row.

    The full text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. Null texts and texts without words match nothing. Duplicate rows get identical
    results, and texts that share an id are matched independently. A row with a null id matches nothing, has
    a null component and is kept. Other columns are ignored, and empty input gives empty output.
    """
    component_id = F.col("lowest.doc_id")
    return _assign_row_groups(docs, settings, id_column, text_column).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: TensoredMinHash = TensoredMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each group from ``near_duplicate_groups``, preserving all columns.

    Ties on id are broken by text hash. Exact duplicates are reduced to one row unless their id is null.
    Dissimilar texts that share an id are all kept.
    """
    row_groups = _assign_row_groups(docs, settings, id_column, text_column)
    is_kept = (F.struct(*ROW_KEY) == F.col("lowest")).alias("kept")
    key_counts = (
        row_groups.where(F.col("doc_id").isNotNull()).groupBy(*ROW_KEY, is_kept).count()
    )
    duplicate_keys = materialize(
        key_counts.where(~F.col("kept") | (F.col("count") > 1)).drop("count"), "surplus"
    )
    match_docs = partial(
        match_rows,
        docs,
        F.col(id_column),
        text_column,
        hot=HotKeys(row_groups, ROW_KEY),
    )
    unique_docs = match_docs(duplicate_keys, "left_anti")
    repeated_keys = duplicate_keys.where("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        match_docs(repeated_keys, "left_semi").dropDuplicates([id_column, text_column])
    )


def _assign_row_groups(
    docs: DataFrame, settings: TensoredMinHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's key, its shingle set ``size`` and the ``lowest`` key in its group."""
    texts = select_id_and_text(docs, id_column, text_column).select(
        "*", text_hash("text")
    )
    return materialize_with_cleanup(
        docs.sparkSession,
        "near-duplicates",
        lambda: _find_duplicate_groups(texts, settings),
    )


def _find_duplicate_groups(texts: DataFrame, settings: TensoredMinHash) -> DataFrame:
    signatures = materialize(_compute_signatures(texts, settings), "signatures")
    row_key = F.struct(*ROW_KEY)
    has_id = F.col("doc_id").isNotNull()
    # Deduplicate identical shingle sets, keeping one representative of each.
    representatives = materialize(
        signatures.where(has_id & (F.col("size") > 0))
        .groupBy("set_key")
        .agg(
            F.min(row_key).alias("key"),
            F.first("size").alias("size"),
            F.first("halves").alias("halves"),
        )
        .withColumn("set_id", F.monotonically_increasing_id()),
        "originals",
    )
    members = build_neighbourhoods(_build_lsh_keys(representatives))
    links = find_verified_links(
        members,
        _build_shingle_sets(texts, representatives, members, settings),
        settings.similarity_percent,
    )
    min_key = F.coalesce(F.when(has_id, F.col("lowest")), row_key).alias("lowest")
    row_groups = lookup(
        signatures.drop("halves"),
        _find_component_min_keys(representatives, links),
        "set_key",
        "left",
    )
    return row_groups.select(*ROW_KEY, "size", min_key)


def _find_component_min_keys(representatives: DataFrame, links: DataFrame) -> DataFrame:
    """Map each ``set_key`` to the ``lowest`` row key in its connected component."""
    components = connected_components(links, "set_id", "linked_id").withColumnRenamed(
        "node", "set_id"
    )
    group_id = F.coalesce("component", "set_id").alias("group")
    grouped = materialize(
        representatives.join(components, "set_id", "left").select(
            "set_key", "key", group_id
        ),
        "grouped",
    )
    min_keys = grouped.groupBy("group").agg(F.min("key").alias("lowest"))
    return materialize(
        lookup(grouped, min_keys, "group").select("set_key", "lowest"), "lowest"
    )


def _compute_signatures(texts: DataFrame, settings: TensoredMinHash) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = settings.shingle_sets(batch["text"])
            set_keys = pa.array(
                [xxh3_128_digest(sets[row]) for row in range(len(sets))], pa.binary()
            )
            columns = [
                *batch.select(ROW_KEY).columns,
                sets.lengths,
                set_keys,
                settings.half_keys(sets).to_arrow(),
            ]
            yield pa.record_batch(columns, [*ROW_KEY, "size", "set_key", "halves"])

    return texts.mapInArrow(
        hash_batches,
        "doc_id bigint, text_hash bigint, size bigint, set_key binary, halves array<bigint>",
    )


def _build_lsh_keys(representatives: DataFrame) -> DataFrame:
    """Build each document's LSH keys from the half keys it shares with other documents.

    Each half key is replaced by a hash of the set of documents that contain it. Two near duplicates share
    many half keys, but those map to the same document set and so produce one LSH key instead of hundreds.
    """
    half_keys = representatives.select(
        "set_id", "size", F.explode("halves").alias("half")
    )
    key_stats = half_keys.groupBy("half").agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("set_id")).alias("holders")
    )
    shared_keys = materialize(key_stats.where(F.col("count") > 1), "shared-halves")

    in_first_collection = F.col("half").bitwiseAND(1) == 0
    collections = (
        lookup(half_keys, shared_keys, "half")
        .groupBy("set_id", "size")
        .agg(
            F.collect_set(F.when(in_first_collection, F.col("holders"))).alias(
                "firsts"
            ),
            F.collect_set(F.when(~in_first_collection, F.col("holders"))).alias(
                "seconds"
            ),
            F.sum("count").alias("centrality"),
        )
    )
    candidates = materialize(
        collections.where((F.size("firsts") > 0) & (F.size("seconds") > 0)),
        "collections",
    )
    lsh_keys = F.transform(
        "firsts",
        lambda first: F.transform("seconds", lambda second: F.xxhash64(first, second)),
    )
    return candidates.select(
        F.explode(F.flatten(lsh_keys)).alias("bucket"),
        F.col("set_id").alias("name"),
        "centrality",
        "set_id",
        "size",
    )


def _build_shingle_sets(
    texts: DataFrame,
    representatives: DataFrame,
    members: DataFrame,
    settings: TensoredMinHash,
) -> DataFrame:
    """Recompute the candidates' full shingle sets, which is cheaper than storing the sets for every text."""
    candidates = materialize(
        representatives.select("set_id", "key.*").join(members, "set_id", "left_semi"),
        "candidates",
    )
    sets = map_prefiltered_texts(
        texts,
        candidates,
        lambda batch: settings.shingle_sets(batch).to_arrow(),
        "elements",
        "array<bigint>",
    )
    sets_with_ids = sets.dropDuplicates([*ROW_KEY]).join(candidates, [*ROW_KEY])
    return materialize(sets_with_ids.select("set_id", "elements"), "sets")
