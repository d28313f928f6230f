"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.llm.arrays import iter_text_slices
from markledger.llm.bloom import bloom_filter_predicate
from markledger.operators.joins import HotKeys, lookup
from markledger.operators.sizing import can_broadcast

Kernel = Callable[[pa.Array], pa.Array]

# Composite key that distinguishes rows even when different texts share an id.
ROW_KEY = ("doc_id", "text_hash")


def text_of(column: Column | str) -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def text_hash(column: Column | str) -> Column:
    return F.xxhash64(text_of(column)).alias("text_hash")


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        text_of(text_column).alias("text"),
    )


def map_texts(
    column: Column | str, kernel_factory: Callable[[], Kernel], return_type: str
) -> Column:
    """Apply a kernel to slices of a text column. Each task creates one kernel, which may keep a cache."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield kernel(texts[text_slice])

    return F.arrow_udf(apply, return_type)(text_of(column))


def match_rows(
    docs: DataFrame,
    doc_id: Column,
    text_column: str,
    keys: DataFrame,
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the rows whose ``ROW_KEY`` is (``left_semi``) or is not (``left_anti``) in ``keys``, unchanged.

    If ``keys`` is too large to broadcast, a Bloom filter prefilters the rows so only possible matches are shuffled.
    """
    keyed = docs.select(
        doc_id.cast("bigint").alias("doc_id"),
        text_hash(text_column),
        F.struct("*").alias("row"),
    )
    keys = keys.select(*ROW_KEY)
    if can_broadcast(keys):
        return lookup(keyed, keys, ROW_KEY, how, hot=hot).select("row.*")
    might_match = bloom_filter_predicate(F.xxhash64(*ROW_KEY), keys)
    joined = lookup(keyed.where(might_match), keys, ROW_KEY, how, hot=hot)
    return (
        joined if how == "left_semi" else joined.unionByName(keyed.where(~might_match))
    ).select("row.*")
