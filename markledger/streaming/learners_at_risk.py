"""Streaming alerts for at-risk learners."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markledger.operators.groups import with_group_totals
from markledger.operators.joins import HotKeys
from markledger.plans.facts import with_assessment
from markledger.sources.data_folder import DataFolder, StoredTables
from markledger.sources.scratch import materialize
from markledger.streaming.base import LandingZone, StreamJob, in_random_half, replay
from markledger.streaming.keyed_table import KeyedTable

RECENT_RESULT_COUNT = 3
AT_RISK_MIN_FAILURES = 2

_STATE_SCHEMA = (
    "learner_id bigint, recent array<struct<assessment_date date, assessment_id bigint, passed boolean>>, "
    "results_seen bigint, recent_failures int, alert string"
)


class LearnersAtRisk(StreamJob):
    """Raises alerts for learners who failed at least two of their last three assessments.

    The state holds each learner's three latest results, ordered by date and assessment id. The latest three of
    a union are always among the latest three of its inputs, so arrival order does not matter.
    """

    def __init__(self, folder: str, results: LandingZone, tables: StoredTables):
        """``tables`` supplies the assessments."""
        super().__init__(results.spark, folder)
        self._results = results
        self._tables = tables
        self._learners = KeyedTable(
            self.spark,
            f"{self.folder}/learners",
            _STATE_SCHEMA,
            "learner_id",
            ["learner_id"],
        )

    def _stream(self) -> DataFrame:
        return self._results.stream().select("learner_id", "assessment_id", "passed")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_results_df = with_assessment(
            batch_df, self._tables.assessments, "assessment_date"
        )
        incoming_df = materialize(
            _get_recent_results(dated_results_df, HotKeys(batch_df, "learner_id")),
            "arrived",
        )
        state_df = self._learners.rows(before=batch_id, matching=incoming_df)
        joined_df = incoming_df.alias("new").join(
            state_df.alias("old"), "learner_id", "left"
        )

        candidates = F.concat("new.recent", F.coalesce("old.recent", F.array()))
        recent_results = F.slice(
            F.sort_array(candidates, asc=False), 1, RECENT_RESULT_COUNT
        )
        failure_count = F.size(F.array_remove(F.col("recent.passed"), True))
        alert = F.when(failure_count >= AT_RISK_MIN_FAILURES, "raised").when(
            F.col("alert").isNotNull(), "withdrawn"
        )
        merged_df = joined_df.select(
            "learner_id",
            recent_results.alias("recent"),
            (
                F.col("new.results_seen") + F.coalesce("old.results_seen", F.lit(0))
            ).alias("results_seen"),
            "alert",
        )
        self._learners.upsert(
            batch_id,
            merged_df.withColumns({"recent_failures": failure_count, "alert": alert}),
        )

    def alerts(self) -> DataFrame:
        """Return every learner ever flagged as at risk, with an ``alert`` status of raised or withdrawn."""
        alerts_df = self._learners.rows().where(F.col("alert").isNotNull())
        return alerts_df.select(
            "learner_id",
            F.size("recent").alias("recent_results"),
            "recent_failures",
            F.col("recent")[0]["assessment_date"].alias("last_date"),
            "results_seen",
            "alert",
        )

    def current(self) -> DataFrame:
        return self.alerts().where(F.col("alert") == "raised").drop("alert")


def _get_recent_results(dated_results_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Return each learner's latest results and result count. Spark limits a hot key's rows before shuffling them."""
    recency_window = Window.partitionBy("learner_id").orderBy(
        F.desc("assessment_date"), F.desc("assessment_id")
    )
    return (
        with_group_totals(
            dated_results_df, ["learner_id"], {"results_seen": F.count("*")}, hot
        )
        .withColumn("recency", F.row_number().over(recency_window))
        .where(F.col("recency") <= RECENT_RESULT_COUNT)
        .groupBy("learner_id", "results_seen")
        .agg(
            F.collect_list(
                F.struct("assessment_date", "assessment_id", "passed")
            ).alias("recent")
        )
    )


def run_stream_learners_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all results out of date order, and return the learners at risk after the final micro-batch."""
    data = DataFolder(spark, data_dir)
    return replay(
        partial(LearnersAtRisk, tables=data),
        [data.results],
        in_random_half("result_id"),
    ).current()
