"""Buffer results for unknown learners until a matching record arrives on the enrolment stream."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.operators.joins import anti_join, lookup
from markledger.sources.data_folder import DataFolder, StoredTables
from markledger.sources.scratch import materialize
from markledger.streaming.base import LandingZone, StreamJob, is_early_delivery, replay
from markledger.streaming.keyed_table import KeyedTable

MAX_ENROLMENT_WAIT = timedelta(hours=720)

_ROW_KEY = ["arrived_in", "row_no"]
_STAGED_COLUMNS = ["assessment_name", "learner_code", "score", "entered_at"]
_PENDING_SCHEMA = (
    "arrived_in bigint, row_no bigint, assessment_name string, learner_code string, score string, "
    "entered_at timestamp_ntz, enrolled_at timestamp_ntz, outcome string"
)
_ENROLMENT_SCHEMA = "learner_code string, earliest timestamp_ntz"


class ResultsAwaitingLearners(StreamJob):
    """Matches each result with an unknown learner code to the earliest enrolment for that code.

    The ``outcome`` is ``ready`` if the enrolment was entered no later than the result, ``released`` if within
    ``MAX_ENROLMENT_WAIT`` after it, and ``expired`` otherwise. The wait is measured in event time, not
    processing time, so any outcome is recomputed when an earlier enrolment arrives, however late.

    A stream-stream join would need a watermark to emit unmatched rows, and duplicate enrolments would fan out
    the results. Both streams are therefore read by one query and joined through state tables.
    """

    def __init__(
        self,
        folder: str,
        results: LandingZone,
        enrolments: LandingZone,
        tables: StoredTables,
    ):
        """``tables`` supplies the existing learners."""
        super().__init__(results.spark, folder)
        self._results = results
        self._enrolments = enrolments
        self._tables = tables
        self._held = KeyedTable(
            self.spark,
            f"{self.folder}/results",
            _PENDING_SCHEMA,
            "learner_code",
            _ROW_KEY,
        )
        self._enrolled = KeyedTable(
            self.spark,
            f"{self.folder}/enrolled",
            _ENROLMENT_SCHEMA,
            "learner_code",
            ["learner_code"],
        )

    def _stream(self) -> DataFrame:
        results_df = self._results.stream().select(
            *_STAGED_COLUMNS, F.lit(True).alias("is_result")
        )
        enrolments_df = self._enrolments.stream().select(
            "learner_code", "entered_at", F.lit(False).alias("is_result")
        )
        return results_df.unionByName(enrolments_df, allowMissingColumns=True).dropna(
            subset=["learner_code", "entered_at"]
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        unmatched_df = anti_join(batch_df, self._tables.learners, "learner_code")
        row_key = {
            "arrived_in": F.lit(batch_id).cast("long"),
            "row_no": F.monotonically_increasing_id(),
        }
        incoming_df = materialize(unmatched_df.withColumns(row_key), "arrived")
        enrolments_df = self._note_enrolments(incoming_df, batch_id)

        affected_df = self._held.rows(
            before=batch_id, matching=self._enrolled.changes(batch_id)
        )
        results_df = (
            incoming_df.where("is_result")
            .select(*_ROW_KEY, *_STAGED_COLUMNS)
            .union(affected_df.select(*_ROW_KEY, *_STAGED_COLUMNS))
        )

        entered_at = F.col("entered_at")
        earliest = F.col("earliest")
        enrolled_at = F.when(
            earliest <= entered_at + F.lit(MAX_ENROLMENT_WAIT), earliest
        )
        outcome = F.when(enrolled_at <= entered_at, "ready").when(
            enrolled_at > entered_at, "released"
        )
        outcome_columns = {
            "enrolled_at": enrolled_at,
            "outcome": outcome.otherwise("expired"),
        }
        self._held.upsert(
            batch_id,
            lookup(results_df, enrolments_df, "learner_code", "left").withColumns(
                outcome_columns
            ),
        )

    def _note_enrolments(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert new or earlier enrolments, and return the earliest enrolment, if any, for each incoming code."""
        existing_df = self._enrolled.rows(
            before=batch_id, matching=incoming_df
        ).withColumn("known", F.col("earliest"))
        enrolments_df = incoming_df.where(~F.col("is_result")).select(
            "learner_code", F.col("entered_at").alias("earliest")
        )
        by_learner = existing_df.unionByName(
            enrolments_df, allowMissingColumns=True
        ).groupBy("learner_code")
        earliest_df = materialize(
            by_learner.agg(
                *(F.min(name).alias(name) for name in ("earliest", "known"))
            ),
            "enrolled",
        )
        self._enrolled.upsert(
            batch_id, earliest_df.where(~F.col("earliest").eqNullSafe(F.col("known")))
        )
        return earliest_df.drop("known")

    def current(self) -> DataFrame:
        return self._held.rows().drop(*_ROW_KEY)


def run_stream_results_await_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream results and enrolments, and report for each new learner's result whether they enrolled in time."""
    data = DataFolder(spark, data_dir)
    feeds = [data.staged_results, data.staged_learners]
    return replay(
        partial(ResultsAwaitingLearners, tables=data),
        feeds,
        is_early_delivery(feeds[0]),
    ).current()
