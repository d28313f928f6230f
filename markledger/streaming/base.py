"""Shared streaming infrastructure: landing zones and the query lifecycle (start, drain and restart)."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from markledger.session import run_concurrently
from markledger.sources.files import UniqueFolder
from markledger.sources.scratch import create_scratch_folder, scratch_scope


class LandingZone:
    """A folder of incoming Parquet files with a declared schema, read recursively."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        max_bytes_per_batch: int | None = None,
    ):
        """Without ``max_bytes_per_batch``, each micro-batch reads all new files."""
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.max_bytes_per_batch = max_bytes_per_batch

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(self.folder)

    def deliver(self, df: DataFrame) -> None:
        """Publish rows to the landing zone atomically, so that no micro-batch reads a partial write."""
        staging_dir = UniqueFolder(self.spark, self.folder, "_pending")
        df.write.parquet(staging_dir.path)
        if not staging_dir.publish(
            UniqueFolder(self.spark, self.folder, "delivery").path
        ):
            raise OSError(f"could not deliver to {self.folder}")


class StreamJob(ABC):
    """A streaming query with its checkpoint and output in one folder. A new instance on that folder resumes it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Build the input streaming DataFrame."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the stored output as of the last completed micro-batch."""

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the given trigger interval."""
        return self._start(processingTime=every)

    def drain(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger_options) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self._store(batch_df, batch_id)

        writer = self._stream().writeStream.foreachBatch(process_batch)
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger_options)
            .start()
        )


Job = TypeVar("Job", bound=StreamJob)


def replay(
    job_factory: Callable[..., Job],
    tables: Sequence[DataFrame],
    first_run_filter: Column,
) -> Job:
    """Replay static tables through a streaming job in two runs, with a restart in between.

    Args:
        job_factory: Creates the job from its folder and one landing zone per table.
        first_run_filter: Selects the rows for the first run. All other rows go to the second.
    """
    spark = tables[0].sparkSession
    folder = create_scratch_folder(spark, "replay").path
    landing_zones = [
        LandingZone(spark, f"{folder}/inbox-{index}", table.schema)
        for index, table in enumerate(tables)
    ]
    in_first_run = F.coalesce(first_run_filter, F.lit(False))
    for run_filter in (in_first_run, ~in_first_run):
        run_concurrently(
            spark,
            *(
                partial(zone.deliver, table.where(run_filter))
                for zone, table in zip(landing_zones, tables)
            ),
        )
        job = job_factory(f"{folder}/job", *landing_zones)
        job.drain()
    return job


def in_random_half(*columns: str) -> Column:
    """Return a hash-based predicate that selects about half of the rows, regardless of date or order."""
    return F.xxhash64(*columns) < 0


def is_early_delivery(feed_df: DataFrame) -> Column:
    """Return a predicate that selects the lower half of a feed's ``batch_no`` range."""
    midpoint = feed_df.agg(F.min("batch_no") / 2 + F.max("batch_no") / 2).first()[0]
    return F.col("batch_no") <= F.lit(midpoint)
