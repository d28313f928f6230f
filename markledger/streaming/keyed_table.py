"""A state table for micro-batch appends and upserts, with a write cost that scales with the batch size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markledger.operators.joins import lookup, prune_scan
from markledger.sources.editions import VersionStore


class KeyedTable:
    """A merge-on-read table: each micro-batch writes its changes as a version, and reads return the latest row per key.

    Compaction is tiered: every ``fan_in``-th version compacts the last ``fan_in`` micro-batches, every
    ``fan_in ** 2``-th the last ``fan_in ** 2``, and so on. After n micro-batches, a read opens O(log n)
    versions and each row has been rewritten O(log n) times. Each version is sorted by ``lookup_column``, so a
    lookup skips the files and row groups that cannot contain the requested values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        lookup_column: str,
        key: Sequence[str] = (),
        fan_in: int = 8,
    ):
        """
        Args:
            lookup_column: The column that lookups filter on. Updates must not change its value.
            key: The upsert key. If empty, the table is append-only.
            fan_in: The compaction factor. Must stay the same for the lifetime of the folder.
        """
        self._columns = StructType.fromDDL(schema).names
        self._editions = VersionStore(spark, folder, f"{schema}, changed_in bigint")
        self._sought_by = lookup_column
        self._key = list(key)
        self._fan_in = fan_in

    def rows(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the snapshot preceding micro-batch ``before``, or the current snapshot by default.

        If ``matching`` is given, the result is semi-joined to it on the lookup column.
        """
        versions = self._covering(
            self._editions.next_number() if before is None else before
        )
        df = self._editions.read(versions)
        if versions and matching is not None:
            lookup_keys_df = matching.select(self._sought_by).distinct()
            df = lookup(
                prune_scan(df, lookup_keys_df),
                lookup_keys_df,
                self._sought_by,
                "left_semi",
            )
        return (self._latest(df) if len(versions) > 1 else df).select(*self._columns)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the latest micro-batch."""
        return (
            self._editions.read([batch_id])
            .where(F.col("changed_in") == batch_id)
            .select(*self._columns)
        )

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write one row per new or updated key, unless this micro-batch is already committed."""
        df = changes_df.select(
            *self._columns, F.lit(batch_id).cast("long").alias("changed_in")
        )
        versions_before = self._covering(batch_id)
        versions_after = self._covering(batch_id + 1)
        if versions_to_compact := [
            version for version in versions_before if version not in versions_after
        ]:
            df = self._latest(df.unionByName(self._editions.read(versions_to_compact)))
            # Include the key hash to spread a skewed lookup value across tasks.
            df = df.repartitionByRange(
                self._sought_by, F.xxhash64(*(self._key or self._columns))
            )
        self._editions.write(batch_id, df.sortWithinPartitions(self._sought_by))
        # Retain the previous snapshot in case this micro-batch is replayed.
        self._editions.retire(before=batch_id, spare=versions_before)

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self._key:
            return df
        recency_rank = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc("changed_in"))
        )
        return (
            df.withColumn("_age", recency_rank).where(F.col("_age") == 1).drop("_age")
        )

    def _covering(self, num_batches: int) -> list[int]:
        """Return the versions that together cover the first ``num_batches`` micro-batches."""
        versions, span = [], 1
        while num_batches:
            if num_batches % (span * self._fan_in):
                versions.append(num_batches - 1)
                num_batches -= span
            else:
                span *= self._fan_in
        return versions
