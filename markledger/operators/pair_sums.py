"""Pairwise co-occurrence aggregates, computed without exploding baskets into item pairs.

Each task converts a block of baskets to a matrix and emits only one partial aggregate per block and pair.
Items are distinct bigint IDs from a catalog, such as module IDs. Functions that run on executors are nested
so that they are pickled by value and do not require this package to be installed there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.operators.joins import lookup
from markledger.sources.scratch import materialize

MOMENTS = (
    "mean_a",
    "mean_b",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
    "squares_a",
    "squares_b",
    "products",
)

# Blocks with more distinct items than this are split in half to keep their matrices small.
MAX_BLOCK_ITEMS = 512


def pair_counts(baskets: DataFrame, items_column: str) -> DataFrame:
    """Count the baskets that contain each pair ``item_a < item_b``, as ``basket_count``."""

    def count_pairs(
        ids: np.ndarray, incidence: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        cooccurrence = incidence.T.astype(float) @ incidence
        a, b = np.nonzero(np.triu(cooccurrence, 1))
        yield [ids[a], ids[b], cooccurrence[a, b].astype(np.int64)]

    partials = _map_blocks(baskets.select(items_column), count_pairs, ())
    return partials.groupBy("item_a", "item_b").agg(
        F.sum("basket_count").alias("basket_count")
    )


def pair_moments(
    baskets: DataFrame, items_column: str, values_column: str
) -> DataFrame:
    """Compute ``pair_counts`` plus the ``MOMENTS`` of each pair's values over the baskets containing both items.

    Sums of squares and cross products are centered on the means. Raw sums of squares would suffer catastrophic
    cancellation when the variance is small and there are many baskets.
    """

    def compute_moments(
        ids: np.ndarray, incidence: np.ndarray, values: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        for a, item in enumerate(ids):
            rows = np.flatnonzero(incidence[:, a])
            b_indices = a + 1 + np.flatnonzero(incidence[rows, a + 1 :].any(axis=0))
            has_both = incidence[np.ix_(rows, b_indices)]
            pair_values = np.where(
                has_both,
                np.broadcast_arrays(
                    values[rows, a, None], values[np.ix_(rows, b_indices)]
                ),
                np.nan,
            )
            means, minima, maxima = (
                stat_fn(pair_values, axis=1)
                for stat_fn in (np.nanmean, np.nanmin, np.nanmax)
            )
            centered = np.nan_to_num(pair_values - means[:, None])
            moments = [
                *means,
                *minima,
                *maxima,
                *(centered**2).sum(axis=1),
                centered.prod(axis=0).sum(axis=0),
            ]
            yield [
                np.full(len(b_indices), item),
                ids[b_indices],
                has_both.sum(axis=0),
                *moments,
            ]

    pair_key = ["item_a", "item_b"]
    count = F.col("basket_count")
    partials = materialize(
        _map_blocks(
            baskets.select(items_column, values_column), compute_moments, MOMENTS
        ),
        "pair-moments",
    )
    overall_means = [
        (F.sum(count * F.col(f"mean_{side}")) / F.sum(count)).alias(f"overall_{side}")
        for side in "ab"
    ]

    def merge_centered_sums(name: str, left: str, right: str) -> Column:
        left_delta, right_delta = (
            F.col(f"mean_{side}") - F.col(f"overall_{side}") for side in (left, right)
        )
        return F.sum(F.col(name) + count * left_delta * right_delta).alias(name)

    return (
        lookup(
            partials,
            materialize(partials.groupBy(*pair_key).agg(*overall_means), "pair-means"),
            pair_key,
        )
        .groupBy(*pair_key)
        .agg(
            F.sum(count).alias("basket_count"),
            *(F.first(f"overall_{side}").alias(f"mean_{side}") for side in "ab"),
            *(F.min(f"low_{side}").alias(f"low_{side}") for side in "ab"),
            *(F.max(f"high_{side}").alias(f"high_{side}") for side in "ab"),
            *(merge_centered_sums(f"squares_{side}", side, side) for side in "ab"),
            merge_centered_sums("products", "a", "b"),
        )
    )


def _map_blocks(
    baskets: DataFrame,
    summarise: Callable[..., Iterator[list]],
    stat_names: tuple[str, ...],
) -> DataFrame:
    """Call ``summarise`` with each block's item IDs, basket-item incidence matrix and one matrix per value column."""
    max_items = MAX_BLOCK_ITEMS
    names = ["item_a", "item_b", "basket_count", *stat_names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batches:
            items, *value_columns = block.columns
            ids, col_idx = np.unique(items.flatten().to_numpy(), return_inverse=True)
            if len(ids) > max_items and block.num_rows > 1:
                midpoint = block.num_rows // 2
                yield from process_batches(
                    [block.slice(0, midpoint), block.slice(midpoint)]
                )
                continue

            row_idx = np.repeat(
                np.arange(block.num_rows), items.value_lengths().to_numpy()
            )
            matrices = np.zeros((block.num_columns, block.num_rows, len(ids)))
            matrices[:, row_idx, col_idx] = [
                np.ones(len(row_idx)),
                *(values.flatten().to_numpy() for values in value_columns),
            ]
            for output in summarise(ids, matrices[0] > 0, *matrices[1:]):
                yield pa.RecordBatch.from_arrays(output, names)

    return baskets.mapInArrow(
        process_batches,
        ", ".join(
            f"{name} {'double' if name in stat_names else 'long'}" for name in names
        ),
    )
