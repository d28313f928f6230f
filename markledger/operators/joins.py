"""Skew-aware joins from child rows to a parent table."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.operators import sizing
from markledger.operators.sizing import (
    can_broadcast,
    repartition_by_key,
    row_origin_hash,
    materialize_unless_small,
)
from markledger.session import get_shuffle_partitions
from markledger.sources.inline import inline_table
from markledger.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
SLICES_PER_PARTITION = 4
SALT_COLUMN = "_slice"
# Maximum number of values to push down as an IN filter. Larger sets use a range filter.
MAX_PUSHDOWN_VALUES = 200


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


class HotKeys:
    """Detects keys that would overload a task and the number of salt buckets each one needs.

    Estimates are computed lazily from a sample of the key columns and cached. The sample only affects
    partitioning, so an inaccurate estimate hurts performance but not correctness.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        sampler: Callable[[], DataFrame] | None = None,
    ):
        self._rows = rows
        self.on = _normalize_join_keys(on)
        self._sample = sampler or (lambda: rows.sample(SAMPLE_FRACTION, seed=1))

    @classmethod
    def of_each(
        cls, rows: DataFrame, keys: Sequence[str | Sequence[str]]
    ) -> list[HotKeys]:
        """Create one ``HotKeys`` per key, sharing a sample so the table is scanned only once."""
        key_columns = rows.select(
            *dict.fromkeys(name for key in keys for name in _normalize_join_keys(key))
        )
        sampler = cache(
            lambda: materialize(key_columns.sample(SAMPLE_FRACTION, seed=1), "sample")
        )
        return [cls(rows, key, sampler) for key in keys]

    @classmethod
    def serving(
        cls, rows: DataFrame, key: Sequence[str], hot: HotKeys | None
    ) -> HotKeys:
        """Return ``hot``, whose columns must be a subset of ``key``, or default to the hot keys of ``rows``."""
        if hot and not set(hot.on) <= set(key):
            raise ValueError(
                f"hot keys on {hot.on} would cut through the groups of {list(key)}"
            )
        return hot or cls(rows, key)

    def _key_hash(self) -> Column:
        # Equal keys must have the same hash in every table, even if one table uses a wider type.
        schema = self._rows.schema.toNullable()
        return F.xxhash64(
            *(F.col(name).try_cast(schema[name].dataType) for name in self.on)
        )

    @cached_property
    def _estimates(self) -> tuple[int, list[tuple[int, int]]]:
        if can_broadcast(self._rows):
            return 0, []
        key_counts = self._sample().groupBy(self._key_hash().alias("key_hash")).count()
        sample_size = key_counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("sampled")
        )
        num_partitions = F.lit(get_shuffle_partitions(self._rows.sparkSession))
        rows_per_task = F.least(
            sample_size.scalar() / num_partitions,
            F.lit(sizing.TASK_ROWS * SAMPLE_FRACTION),
        )
        num_buckets = F.ceil(
            F.col("count") * SLICES_PER_PARTITION / rows_per_task
        ).alias("slices")
        hot_keys = key_counts.select("key_hash", num_buckets).where(F.col("slices") > 1)
        # Key hashes are never null, so use null as a sentinel to fetch the sample size in the same collect.
        estimates = dict(
            hot_keys.union(sample_size.select(F.lit(None), "sampled")).collect()
        )
        return round(estimates.pop(None) / SAMPLE_FRACTION), list(estimates.items())

    @property
    def row_count(self) -> int:
        """Estimated row count, or 0 if the table is small enough to broadcast."""
        return self._estimates[0]

    @property
    def _slices(self) -> list[tuple[int, int]]:
        """Hash and salt bucket count of each key that exceeds one bucket. There are fewer such keys than buckets."""
        return self._estimates[1]

    def any(self) -> bool:
        return bool(self._slices)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot key and the rest."""
        hot_keys = self._hot_table(rows)
        is_hot = self._key_hash() == F.col("_hot_hash")
        return rows.join(hot_keys, is_hot, "left_semi"), rows.join(
            hot_keys, is_hot, "left_anti"
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN``, assigning each row to one of its key's salt buckets."""
        with_bucket_count = self._with_slice_count(
            rows.withColumn("_origin", row_origin_hash(rows))
        )
        return with_bucket_count.withColumn(
            SALT_COLUMN, F.pmod("_origin", SALT_COLUMN)
        ).drop("_origin")

    def copy(self, parent: DataFrame) -> DataFrame:
        """Replicate each parent row for every ``SALT_COLUMN`` value of its key."""
        return self._with_slice_count(parent).withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.col(SALT_COLUMN) - 1))
        )

    def _hot_table(self, rows: DataFrame) -> DataFrame:
        return F.broadcast(
            inline_table(
                rows.sparkSession, self._slices, f"_hot_hash bigint, {SALT_COLUMN} int"
            )
        )

    def _with_slice_count(self, rows: DataFrame) -> DataFrame:
        joined = rows.join(
            self._hot_table(rows), self._key_hash() == F.col("_hot_hash"), "left"
        )
        return joined.drop("_hot_hash").fillna({SALT_COLUMN: 1})


def lookup(
    rows: DataFrame,
    parent: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join rows to a parent table on columns with the same name.

    The parent is broadcast if its estimated size is small enough. Otherwise both sides are shuffled, with
    hot keys (including null) salted across several tasks and their parent rows replicated for each salt value.
    The number of tasks scales with the row count.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        where: An additional join condition.
        hot: Hot keys of a table with the same key distribution as ``rows``. Pass it when ``rows`` is
            streaming or expensive to compute, or when the same table is joined repeatedly.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup never returns a parent without a row, so it cannot be a {how} join"
        )
    keys = _normalize_join_keys(on)
    hot = HotKeys.serving(rows, keys, hot)
    if can_broadcast(parent):
        parent = F.broadcast(parent)
    else:
        if hot.any():
            rows, parent, keys = (
                hot.spread(rows),
                hot.copy(parent),
                [*keys, SALT_COLUMN],
            )
        rows = repartition_by_key(rows, hot.row_count, *keys)

    key_aliases = {key: f"_parent_{key}" for key in keys}
    conditions = [
        F.col(key) == F.col(parent_key) for key, parent_key in key_aliases.items()
    ]
    join_condition = reduce(
        operator.and_, conditions if where is None else [*conditions, where]
    )
    return rows.join(parent.withColumnsRenamed(key_aliases), join_condition, how).drop(
        SALT_COLUMN, *key_aliases.values()
    )


def lookup_all(
    rows: DataFrame,
    parent: DataFrame,
    on: str,
    parent_id: str,
    where: Column,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a left ``lookup`` on a join key that may also be skewed in the parent table.

    For each hot parent key, rows first join only to the parent with the lowest ID. The remaining parents are
    then distributed across tasks and joined to the matched rows. ``where`` must give the same result for all
    parents with the same key.
    """
    parent_hot_keys = HotKeys(parent, on)
    if not parent_hot_keys.any():
        return lookup(rows, parent, on, "left", where=where, hot=hot)

    hot_parents, regular_parents = parent_hot_keys.split(parent)
    first_parents = (
        hot_parents.groupBy(on)
        .agg(F.min_by(F.struct(*parent.columns), parent_id).alias("first"))
        .select("first.*")
    )
    joined = lookup(
        rows, regular_parents.union(first_parents), on, "left", where=where, hot=hot
    )
    matched, _ = parent_hot_keys.split(joined.where(F.col(parent_id).isNotNull()))
    matched = matched.select(*rows.columns, F.col(parent_id).alias("_first_id"))
    extra_matches = lookup(
        hot_parents,
        matched,
        on,
        where=F.col(parent_id) != F.col("_first_id"),
        hot=parent_hot_keys,
    )
    return joined.unionByName(extra_matches.drop("_first_id"))


def anti_join(
    rows: DataFrame, existing: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return rows whose key has no match in ``existing``. Keys that contain a null never match."""
    return lookup(rows, existing.select(*_normalize_join_keys(on)), on, "left_anti")


def prune_scan(table: DataFrame, filter_values: DataFrame) -> DataFrame:
    """Push down a filter so the scan can skip files with no match in the single-column ``filter_values``."""
    (name,) = filter_values.columns
    values = [
        value for (value,) in filter_values.dropna().take(MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) <= MAX_PUSHDOWN_VALUES:
        return table.where(F.col(name).isin(values))
    return table.where(
        F.col(name).between(*filter_values.agg(F.min(name), F.max(name)).first())
    )


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter a large table by the keys of a small materialized DataFrame, without shuffling the table.

    The scan is pruned on the leading key column, then broadcast semi-joined to the full keys if they are small
    enough, or else to the leading column's values if those are. All matches are kept, but other rows may remain.
    """
    if can_broadcast(table):
        return table
    leading_keys = materialize_unless_small(
        rows.select(on[0]).distinct(), "leading-keys"
    )
    pruned = prune_scan(table, leading_keys)
    for keys in (rows.select(*on), leading_keys):
        if can_broadcast(keys):
            return pruned.join(F.broadcast(keys.distinct()), keys.columns, "left_semi")
    return pruned
