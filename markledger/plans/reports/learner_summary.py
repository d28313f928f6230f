"""Incremental refresh of the learner report, avoiding a full recompute."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.functions.metrics import rollup_totals
from markledger.plans.facts import learner_totals, with_assessment
from markledger.plans.reports.standard import learner_figures
from markledger.sources.data_folder import DataFolder
from markledger.sources.editions import VersionStore
from markledger.sources.scratch import create_scratch_folder

INCREMENT_START = date(2024, 10, 1)


class LearnerSummary:
    """Persisted totals per learner. Stores sums rather than averages to avoid rounding drift across merges."""

    def __init__(self, spark: SparkSession, folder: str):
        self._editions = VersionStore(spark, folder)

    def merge(self, increment_no: int, results: DataFrame) -> bool:
        """Merge new results into the summary without rereading earlier results.

        Increments are numbered consecutively from 0. The increment number is also the summary's version, so
        data and progress are committed atomically. Returns ``False`` if the increment was already merged.
        """
        expected = self._editions.next_number()
        if increment_no > expected:
            raise ValueError(
                f"increment {increment_no} was offered before increment {expected}"
            )
        if increment_no < expected:
            return False

        version = F.lit(increment_no)
        summary = learner_totals(results).withColumns(
            {"first_increment": version, "last_increment": version}
        )
        if increment_no > 0:
            summary = (
                summary.unionByName(self._editions.newest())
                .groupBy("learner_id")
                .agg(
                    *rollup_totals(),
                    F.min("first_increment").alias("first_increment"),
                    F.max("last_increment").alias("last_increment"),
                )
            )
        fixed_precision_sum = F.col("score_sum").cast("decimal(18,2)")
        self._editions.replace(
            summary.withColumn("score_sum", fixed_precision_sum), increment_no
        )
        return True

    def report(self, learners: DataFrame) -> DataFrame:
        """Return each learner's KPIs and the ``action`` applied by the latest increment."""
        latest_version = self._editions.next_number() - 1
        action = (
            F.when(F.col("first_increment") == latest_version, "inserted")
            .when(F.col("last_increment") == latest_version, "updated")
            .otherwise("unchanged")
        )
        summary = self._editions.read([latest_version]).join(learners, "learner_id")
        return summary.select(
            "learner_code", *learner_figures(), action.alias("action")
        )


def run_refresh_learner_kpis(
    spark: SparkSession, data_dir: str, since: date = INCREMENT_START
) -> DataFrame:
    """Aggregate the results before ``since``, then merge the rest twice to demonstrate idempotency."""
    data = DataFolder(spark, data_dir)
    is_new = F.col("assessment_date") >= since
    increment = with_assessment(data.results, data.assessments.where(is_new))

    summary = LearnerSummary(
        spark, create_scratch_folder(spark, "learner-summary").path
    )
    summary.merge(0, with_assessment(data.results, data.assessments.where(~is_new)))
    summary.merge(1, increment)
    summary.merge(1, increment)
    return summary.report(data.learners)
