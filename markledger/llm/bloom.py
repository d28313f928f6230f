"""A bounded-size Bloom filter for pruning non-matching rows before a shuffle join."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.llm.arrays import split_batches

MIN_CELLS = 1 << 16
MAX_CELLS = 1 << 22

# Each hash sets four bits in one 64-bit cell. Its low 24 bits select the bit positions; higher bits select the cell.
_BIT_SHIFTS = (0, 6, 12, 18)
_CELL_SHIFT = 24


def broadcast_bloom_filter(hashes_df: DataFrame) -> Broadcast[np.ndarray]:
    """Build and broadcast a Bloom filter from a single-column DataFrame of well-mixed 64-bit hashes.

    The size is capped at ``MAX_CELLS`` cells (32 MiB). Beyond about 30 million hashes the false positive rate
    rises, which slows down the exact join that must follow but does not affect its result.
    """
    num_cells = min(max(1 << hashes_df.count().bit_length(), MIN_CELLS), MAX_CELLS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(value, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    cell_index = (
        F.shiftright("value", _CELL_SHIFT).bitwiseAND(num_cells - 1).cast("int")
    )
    populated = (
        hashes_df.toDF("value")
        .groupBy(cell_index.alias("cell"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[populated["cell"].to_numpy()] = populated["bits"].to_numpy()
    return hashes_df.sparkSession.sparkContext.broadcast(cells)


def might_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in the filter. False positives are possible; false negatives are not."""
    hashes = hashes.view(np.int64)
    cell = cells[(hashes >> _CELL_SHIFT) & (len(cells) - 1)]
    matches = np.ones(len(hashes), np.int64)
    for shift in _BIT_SHIFTS:
        matches &= cell >> ((hashes >> shift) & 63)
    return matches.astype(bool)


def bloom_filter_predicate(key_hash: Column, keys: DataFrame) -> Column:
    """Build a predicate that matches every row whose ``key_hash`` occurs in ``keys``, plus a few false positives."""
    bloom_filter = broadcast_bloom_filter(keys.select(key_hash))

    def probe(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(bloom_filter.value, hashes.to_numpy()))

    return F.arrow_udf(probe, "boolean")(key_hash)


def map_prefiltered_texts(
    texts_df: DataFrame,
    ids_df: DataFrame,
    transform: Callable[[pa.Array], pa.Array],
    name: str,
    data_type: str,
) -> DataFrame:
    """Prefilter rows by the ``doc_id`` values in ``ids_df`` and replace ``text`` with a column computed from it.

    The Bloom filter avoids shuffling the texts to join them with the IDs, but admits a few false positives.
    """
    bloom_filter = broadcast_bloom_filter(ids_df.select(F.xxhash64("doc_id")))
    passthrough_columns = dict(texts_df.drop("text").dtypes)
    output_schema = ", ".join(
        map(" ".join, [*passthrough_columns.items(), (name, data_type)])
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filtered = (
            batch.filter(might_contain(bloom_filter.value, batch["id_hash"].to_numpy()))
            for batch in batches
        )
        for batch in split_batches(filtered):
            yield batch.select([*passthrough_columns]).append_column(
                name, transform(batch["text"])
            )

    return texts_df.withColumn("id_hash", F.xxhash64("doc_id")).mapInArrow(
        transform_batches, output_schema
    )
