"""Corpus-wide event counts, with distributed lookups for scoring any number of documents.

A language model grows with its corpus, so it is never collected or broadcast. It is partitioned into *shards*.
Documents are grouped into *blocks*; each block looks up its distinct events in the shards, then scores its
documents from the results. This avoids skew: even an event making up a third of the corpus costs one lookup
per block.

Events are 64-bit keys. They are shuffled as sorted, compressed arrays, which is far cheaper than one row per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markledger.llm.arrays import RaggedArray, mix64, run_start_mask, split_batches
from markledger.llm.frames import select_id_and_text, text_of
from markledger.operators.joins import lookup
from markledger.operators.sizing import choose_partition_count
from markledger.sources.scratch import materialize

BLOCK_BYTES = 24 << 20
# Number of buffered keys at which a task merges its partial counts, and maximum number of keys per stored row.
TASK_KEYS = 1 << 21
ROW_KEYS = 1 << 13

_COUNTS_SCHEMA = "shard int, size bigint, total bigint, keys binary, counts binary"


def compress_array(array: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. The high bytes rarely vary, so grouping them compresses better."""
    return zstandard.compress(
        array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes(), 1
    )


def decompress_array(chunks: Iterable[bytes], dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = [
        np.frombuffer(zstandard.decompress(chunk), np.uint8).reshape(width, -1)
        for chunk in chunks
    ]
    return (
        np.ascontiguousarray(np.hstack([np.empty((width, 0), np.uint8), *planes]).T)
        .view(dtype)
        .ravel()
    )


def count_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their frequencies, or the sum of ``counts`` per key if given."""
    if counts is None:
        keys = np.sort(keys)
        starts = np.flatnonzero(run_start_mask(keys))
        return keys[starts], np.diff(starts, append=len(keys))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(counts[order], starts)


def look_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Return the value for each key in ``asked``, or 0 if it is missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.zeros(len(asked), values.dtype)
    indices = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return values[indices] * (keys[indices] == asked)


@dataclass(frozen=True)
class EventSpec:
    """The events to count: ``of`` extracts each text's keys, and ``route`` maps them to partition keys."""

    of: Callable[[pa.Array], RaggedArray]
    route: Callable[[np.ndarray], np.ndarray]

    def tallies(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield partial key counts for all texts, in chunks of bounded size."""
        partials, buffered_keys = [], 0
        for batch in split_batches(batches):
            partials.append(count_by_key(self.of(batch["text"]).values))
            buffered_keys += len(partials[-1][0])
            if buffered_keys >= TASK_KEYS:
                partials = [count_by_key(*map(np.concatenate, zip(*partials)))]
                buffered_keys = len(partials[0][0])
                if buffered_keys >= TASK_KEYS // 2:
                    yield partials.pop()
                    buffered_keys = 0
        if partials:
            yield count_by_key(*map(np.concatenate, zip(*partials)))

    def by_shard(
        self, keys: np.ndarray, shards: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Hash-partition the keys, yielding each shard id with the indices of its keys."""
        shard_ids = (mix64(self.route(keys)) % np.uint64(shards)).astype(
            np.min_scalar_type(shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        for indices in np.split(
            order, np.flatnonzero(run_start_mask(shard_ids[order]))
        )[1:]:
            yield int(shard_ids[indices[0]]), indices


@dataclass(frozen=True)
class ShardedCounts:
    """Event counts by shard. A row of ``table`` holds ``size`` keys of one shard, whose counts sum to ``total``."""

    events: EventSpec
    shards: int
    table: DataFrame


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
        schema=schema,
    )


def _build_counts_batch(
    parts: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    types = {
        "shard": pa.int32(),
        "size": pa.int64(),
        "total": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
    rows = [
        (shard, len(keys), counts.sum(), compress_array(keys), compress_array(counts))
        for shard, keys, counts in parts
    ]
    return _to_record_batch(rows, pa.schema(types))


def count_events(
    docs: DataFrame, event_spec: EventSpec, shards: int | None, text_column: str
) -> ShardedCounts:
    """Count events across all texts, with map-side aggregation before the shuffle.

    Args:
        shards: Number of shards; a task holds one in memory at a time. None uses the shuffle partition count.
    """
    texts = docs.select(text_of(text_column).alias("text"))
    shards = shards or choose_partition_count(docs)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in event_spec.tallies(batches):
            yield _build_counts_batch(
                (shard, keys[indices], counts[indices])
                for shard, indices in event_spec.by_shard(keys, shards)
            )

    partial_counts = (
        texts.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return ShardedCounts(
        event_spec,
        shards,
        materialize(partial_counts.mapInArrow(_merge_shards, _COUNTS_SCHEMA), "counts"),
    )


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(_rows(batches), itemgetter("shard")):
        partials, pending_keys = [], 0
        for row in rows:
            partials.append(
                (
                    decompress_array([row["keys"]], np.uint64),
                    decompress_array([row["counts"]], np.int64),
                )
            )
            pending_keys += row["size"]
            if pending_keys >= max(TASK_KEYS, len(partials[0][0])):
                partials = [count_by_key(*map(np.concatenate, zip(*partials)))]
                pending_keys = 0
        keys, counts = count_by_key(*map(np.concatenate, zip(*partials)))
        splits = range(ROW_KEYS, len(keys), ROW_KEYS)
        yield _build_counts_batch(
            (shard, *chunk)
            for chunk in zip(np.split(keys, splits), np.split(counts, splits))
        )


@dataclass(frozen=True)
class ScoringSpec:
    """Defines how a model computes its output columns from its counts.

    Attributes:
        open_shard: Takes a shard's sorted keys and counts, and returns a function that looks up values by key.
        answer_type: The NumPy dtype of the lookup results.
        summarise: Aggregates the lookup results for each text's events, returning one array per output column.
        columns: DDL schema of the output columns.
    """

    open_shard: Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray], np.ndarray]]
    answer_type: type
    summarise: Callable[[RaggedArray], list[np.ndarray]]
    columns: str


@dataclass(frozen=True)
class CountModel:
    counts: ShardedCounts
    scoring: ScoringSpec


def score_documents(
    docs: DataFrame,
    models: Sequence[CountModel],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and every model's output columns for each row. All models share one shuffle of the texts.

    Texts are scored in full, and null text is treated as empty. Rows with a null id and duplicate rows are
    scored like any other. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "row_hash", F.xxhash64("doc_id", "text")
    )
    sizes = texts.groupBy("row_hash").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    is_hot_key = (F.col("rows") > 1) & (F.col("bytes") > BLOCK_BYTES)
    text_bytes, has_hot_keys = sizes.agg(F.sum("bytes"), F.bool_or(is_hot_key)).first()
    block_count = max(
        math.ceil((text_bytes or 0) / BLOCK_BYTES), choose_partition_count(docs)
    )
    if not has_hot_keys:
        return _score_blocks(texts, models, block_count).drop("row_hash")

    # Duplicate rows hash to the same block. If they would exceed the block size, score one and join the result back.
    hot_keys = materialize(sizes.where(is_hot_key).select("row_hash"), "frequent-rows")
    regular_rows, hot_rows = (
        lookup(texts, hot_keys, "row_hash", how) for how in ("left_anti", "left_semi")
    )
    distinct_scores = materialize(
        _score_blocks(hot_rows.distinct(), models, block_count), "frequent-scores"
    )
    hot_scores = lookup(hot_rows.select("row_hash"), distinct_scores, "row_hash")
    return (
        _score_blocks(regular_rows, models, block_count)
        .unionByName(hot_scores)
        .drop("row_hash")
    )


def _score_blocks(
    texts: DataFrame, models: Sequence[CountModel], block_count: int
) -> DataFrame:
    blocks = texts.withColumn("block", F.pmod("row_hash", block_count)).groupBy("block")
    # Extract the serializable parts of each model so that task closures do not capture a DataFrame.
    event_specs = [model.counts.events for model in models]
    shards = [model.counts.shards for model in models]
    scoring_specs = [model.scoring for model in models]
    output_schema = ", ".join(
        [
            "doc_id bigint, row_hash bigint",
            *(scoring.columns for scoring in scoring_specs),
        ]
    )
    column_names = StructType.fromDDL(output_schema).names

    def build_requests(block: pa.Table) -> pa.Table:
        requests = [
            (model_id, shard, block["block"][0].as_py(), compress_array(keys[indices]))
            for model_id, event_spec in enumerate(event_specs)
            for keys, _ in event_spec.tallies(block.to_batches())
            for shard, indices in event_spec.by_shard(keys, shards[model_id])
        ]
        types = {
            "model": pa.int32(),
            "shard": pa.int32(),
            "block": pa.int64(),
            "keys": pa.binary(),
        }
        return pa.table(_to_record_batch(requests, pa.schema(types)))

    def score_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        columns = [block["doc_id"], block["row_hash"]]
        for model_id, (event_spec, scoring) in enumerate(
            zip(event_specs, scoring_specs)
        ):
            results = answers.filter(
                answers["model"].to_numpy() == model_id
            ).to_pydict()
            lookup_table = _LookupTable(
                decompress_array(results["keys"], np.uint64),
                decompress_array(results["answers"], scoring.answer_type),
            )
            event_values = (
                lookup_table.to(event_spec.of(batch["text"]))
                for batch in split_batches(block.to_batches())
            )
            columns += map(np.concatenate, zip(*map(scoring.summarise, event_values)))
        return pa.table(columns, column_names)

    # A shard's count rows have a null block, so they sort first and the lookup requests can then be streamed.
    lookup_input = blocks.applyInArrow(
        build_requests, "model int, shard int, block bigint, keys binary"
    )
    for model_id, model in enumerate(models):
        model_counts = model.counts.table.select(
            F.lit(model_id).alias("model"), "shard", "keys", "counts"
        )
        lookup_input = lookup_input.unionByName(model_counts, allowMissingColumns=True)
    lookup_results = (
        lookup_input.repartition("model", "shard")
        .sortWithinPartitions("model", "shard", "block")
        .mapInArrow(
            lambda batches: _lookup_in_shards(batches, scoring_specs),
            "block bigint, model int, keys binary, answers binary",
        )
    )
    return blocks.cogroup(lookup_results.groupBy("block")).applyInArrow(
        score_block, output_schema
    )


def _lookup_in_shards(
    batches: Iterator[pa.RecordBatch], scoring_specs: Sequence[ScoringSpec]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "block": pa.int64(),
            "model": pa.int32(),
            "keys": pa.binary(),
            "answers": pa.binary(),
        }
    )
    for (model_id, _), rows in groupby(_rows(batches), itemgetter("model", "shard")):
        keys, counts, lookup_fn = [], [], None
        for row in rows:
            if row["block"] is None:
                keys.append(row["keys"])
                counts.append(row["counts"])
                continue
            lookup_fn = lookup_fn or scoring_specs[model_id].open_shard(
                *count_by_key(
                    decompress_array(keys, np.uint64),
                    decompress_array(counts, np.int64),
                )
            )
            results = lookup_fn(decompress_array([row["keys"]], np.uint64)).astype(
                scoring_specs[model_id].answer_type
            )
            yield _to_record_batch(
                [(row["block"], model_id, row["keys"], compress_array(results))], schema
            )


class _LookupTable:
    """Hash table of a block's lookup results. Falls back to binary search on hash collisions."""

    def __init__(self, keys: np.ndarray, answers: np.ndarray):
        order = np.argsort(keys)
        self._keys = keys[order]
        self._answers = answers[order]
        self._slots = np.zeros(4 << len(keys).bit_length(), np.int32)
        self._slots[self._slot_of(self._keys)] = np.arange(len(keys))

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys).view(np.int64) & (len(self._slots) - 1)

    def to(self, events: RaggedArray) -> RaggedArray:
        indices = self._slots[self._slot_of(events.values)]
        collisions = np.flatnonzero(self._keys[indices] != events.values)
        indices[collisions] = np.searchsorted(self._keys, events.values[collisions])
        return RaggedArray(self._answers[indices], events.offsets)
