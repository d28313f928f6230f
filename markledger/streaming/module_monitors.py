"""Streaming pass rate metrics per module."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.functions.metrics import (
    TOTAL_COLUMNS,
    pass_rate,
    rollup_totals,
    target_status,
)
from markledger.plans.facts import assessment_totals
from markledger.plans.reports.standard import module_figures
from markledger.sources.data_folder import DataFolder, StoredTables
from markledger.sources.editions import VersionStore
from markledger.streaming.base import LandingZone, StreamJob, in_random_half, replay

WINDOW_WEEKS = 4


class _ModuleMonitor(StreamJob):
    """Maintains running totals and publishes metrics from them after every micro-batch.

    Each micro-batch is pre-aggregated per assessment before the join to assessments, so even a hot key
    contributes only one row to the join. The aggregates are then merged into the previous running totals.
    """

    schema: str

    def __init__(self, folder: str, results: LandingZone, tables: StoredTables):
        """``tables`` supplies the assessments and modules."""
        super().__init__(results.spark, folder)
        self._results = results
        self._tables = tables
        self._totals = VersionStore(self.spark, f"{self.folder}/totals")
        self._published = VersionStore(
            self.spark, f"{self.folder}/figures", self.schema
        )

    @abstractmethod
    def _grain(self) -> dict[str, Column]:
        """Return the grouping keys of the totals, as expressions over assessment columns."""

    @abstractmethod
    def _figures(self, totals_df: DataFrame) -> DataFrame:
        """Compute the metrics to publish from the totals joined to their modules."""

    def _stream(self) -> DataFrame:
        return self._results.stream().select("assessment_id", "score", "passed")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        grain = self._grain()
        totals_df = (
            assessment_totals(batch_df, self._tables.assessments)
            .withColumns(grain)
            .select(*grain, *TOTAL_COLUMNS)
        )
        if batch_id:
            totals_df = totals_df.unionByName(self._totals.read([batch_id - 1]))
        merged_df = totals_df.groupBy(*grain).agg(*rollup_totals())
        self._totals.replace(
            merged_df.withColumn("score_sum", F.col("score_sum").cast("decimal(18,2)")),
            batch_id,
            keep=2,
        )

        enriched_df = self._totals.read([batch_id]).join(
            self._tables.modules, "module_id"
        )
        self._published.replace(self._figures(enriched_df), batch_id, keep=2)

    def current(self) -> DataFrame:
        return self._published.newest()


class ModuleStatus(_ModuleMonitor):
    """Maintains the module report and target status. Always matches the batch reports over the rows processed so far."""

    schema = (
        "module_code string, module_name string, result_count bigint, average_score decimal(9,6), "
        "passed_count bigint, pass_rate_percent decimal(5,2), status string"
    )

    def _grain(self) -> dict[str, Column]:
        return {"module_id": F.col("module_id")}

    def _figures(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.select(*module_figures(), target_status())


class RollingPassRate(_ModuleMonitor):
    """Computes each module's pass rate over four-week sliding windows that start every Monday.

    The state holds weekly totals, so each result is counted once and only the totals are exploded into windows.
    Weeks are derived from dates, not timestamps, so they are independent of the time zone.
    """

    schema = (
        "module_code string, window_start date, result_count bigint, passed_count bigint, "
        "pass_rate_percent decimal(5,2), status string"
    )

    def _grain(self) -> dict[str, Column]:
        return {
            "module_id": F.col("module_id"),
            "week_start": F.trunc("assessment_date", "week"),
        }

    def _figures(self, totals_df: DataFrame) -> DataFrame:
        window_starts = F.array(
            *(
                F.date_sub("week_start", 7 * week_offset)
                for week_offset in range(WINDOW_WEEKS)
            )
        )
        return (
            totals_df.withColumn("window_start", F.explode(window_starts))
            .groupBy("module_code", "window_start")
            .agg(*rollup_totals())
            .select(
                "module_code",
                "window_start",
                "result_count",
                "passed_count",
                pass_rate(),
                target_status(),
            )
        )


def run_stream_module_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all results and return the module status report."""
    data = DataFolder(spark, data_dir)
    return replay(
        partial(ModuleStatus, tables=data), [data.results], in_random_half("result_id")
    ).current()


def run_stream_rolling_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all results out of date order, and return the rolling four-week pass rates."""
    data = DataFolder(spark, data_dir)
    return replay(
        partial(RollingPassRate, tables=data),
        [data.results],
        in_random_half("result_id"),
    ).current()
