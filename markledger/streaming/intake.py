"""Streaming ingestion and data quality monitoring for the results feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.functions.conversions import cast_to_field_type
from markledger.plans.loads.quarantine import QuarantineLoader
from markledger.sources.data_folder import DataFolder, StoredTables
from markledger.sources.database import Database
from markledger.sources.editions import VersionStore
from markledger.sources.scratch import materialize
from markledger.streaming.base import LandingZone, StreamJob, is_early_delivery, replay
from markledger.streaming.keyed_table import KeyedTable


class StreamingResultLoader(StreamJob):
    """Ingests each micro-batch as a single ``QuarantineLoader`` load, exactly once.

    Deliveries must arrive atomically and in ascending order. The number of deliveries per micro-batch then affects only ids.
    """

    def __init__(
        self,
        folder: str,
        landing_zone: LandingZone,
        database: Database,
        parents: StoredTables | None = None,
    ):
        """``parents`` supplies the assessments and learners if they are not in the database."""
        if landing_zone.max_bytes_per_batch:
            raise ValueError(
                "a size limit could split a delivery, and so change which of its rows wins"
            )
        super().__init__(landing_zone.spark, folder)
        self._staged = landing_zone
        self.loader = QuarantineLoader(
            database, f"{self.folder}/ledger", parents=parents
        )

    def _stream(self) -> DataFrame:
        return self._staged.stream()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.loader.load(batch_df, batch_id)

    def current(self) -> DataFrame:
        return self.loader.added()


def run_stream_load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into a copy of the results table, and return the inserted rows."""
    data = DataFolder(spark, data_dir)
    database = Database.scratch(spark).copy_from(data, [model.RESULTS])
    feed_df = data.staged_results
    return replay(
        partial(StreamingResultLoader, database=database, parents=data),
        [feed_df],
        is_early_delivery(feed_df),
    ).current()


class DailyIngestionMonitor(StreamJob):
    """Counts distinct rows, missing keys and invalid scores per entry date. Late rows update their entry date's counts."""

    schema = (
        "entry_date date, row_count bigint, missing_keys bigint, bad_scores bigint, "
        "first_batch_no int, last_batch_no int"
    )

    def __init__(self, folder: str, landing_zone: LandingZone):
        super().__init__(landing_zone.spark, folder)
        self._staged = landing_zone
        self._seen = KeyedTable(
            self.spark,
            f"{self.folder}/seen",
            model.STAGED_RESULTS.schema.toDDL(),
            "batch_no",
        )
        self._days = VersionStore(self.spark, f"{self.folder}/days", self.schema)

    def _stream(self) -> DataFrame:
        return self._staged.stream()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.upsert(batch_id, self._unseen(batch_df, batch_id))
        row_metrics_df = self._seen.changes(batch_id).select(
            F.col("entered_at").cast("date").alias("entry_date"),
            F.lit(1).alias("row_count"),
            (F.col("assessment_name").isNull() | F.col("learner_code").isNull())
            .cast("int")
            .alias("missing_keys"),
            cast_to_field_type(F.col("score"), model.SCORE)
            .isNull()
            .cast("int")
            .alias("bad_scores"),
            F.col("batch_no").alias("first_batch_no"),
            F.col("batch_no").alias("last_batch_no"),
        )
        daily_metrics_df = (
            row_metrics_df.unionByName(self._days.newest(before=batch_id))
            .groupBy("entry_date")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("row_count", "missing_keys", "bad_scores")
                ),
                F.min("first_batch_no").alias("first_batch_no"),
                F.max("last_batch_no").alias("last_batch_no"),
            )
        )
        self._days.replace(daily_metrics_df, batch_id, keep=2)

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate rows within this micro-batch and against all earlier ones."""
        # Duplicate rows have the same batch_no, so files from other deliveries can be skipped.
        batch_numbers_df = materialize(
            batch_df.select("batch_no").distinct(), "deliveries"
        )
        seen_df = self._seen.rows(before=batch_id, matching=batch_numbers_df).alias(
            "seen"
        )
        join_conditions = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"seen.{name}"))
            for name in batch_df.columns
        ]
        return (
            batch_df.distinct().alias("new").join(seen_df, join_conditions, "left_anti")
        )

    def current(self) -> DataFrame:
        return self._days.newest()


def run_stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the results feed and return its daily ingestion metrics."""
    feed_df = DataFolder(spark, data_dir).staged_results
    return replay(
        DailyIngestionMonitor, [feed_df], is_early_delivery(feed_df)
    ).current()
