"""Retention job that purges inactive learners while preserving module-level metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.functions.metrics import (
    average_score,
    pass_rate,
    rollup_totals,
    result_totals,
)
from markledger.operators.joins import lookup
from markledger.plans.facts import apply_per_learner, with_assessment
from markledger.sources.data_folder import DataFolder
from markledger.sources.database import Database
from markledger.sources.editions import VersionStore
from markledger.spec import TableSpec

ACTIVE_SINCE = date(2024, 1, 1)

_WRITER_NAME = "purge"
_SCORE_SUM_TYPE = "decimal(18,2)"
_TOTALS_SCHEMA = f"assessment_id bigint, result_count bigint, score_sum {_SCORE_SUM_TYPE}, passed_count bigint"


class LearnerPurge:
    """Deletes learners and their results, retaining only per-assessment totals of the deleted results.

    Each purge first writes the cumulative totals under a new purge ID. They take effect only when the results
    table is rewritten with that ID as its commit note, so an interrupted purge never double-counts.
    """

    def __init__(self, database: Database):
        self._database = database
        self._totals = VersionStore(
            database.spark, f"{database.location}/purged_totals", _TOTALS_SCHEMA
        )
        self._expiring = VersionStore(
            database.spark,
            f"{database.location}/expiring_learners",
            "learner_id bigint",
        )

    def run(self, active_since: date = ACTIVE_SINCE) -> None:
        """Delete learners who have results, but none since ``active_since``. Child rows are deleted first.

        Table versions written by other runs still contain the deleted rows until those versions are expired.
        """
        database = self._database
        with database.writing(_WRITER_NAME, model.LEARNERS, model.RESULTS):
            self._delete_learners()
            results_df = database.results
            purge_id = max(self._totals.next_number(), self._expiring.next_number())
            dated_df = with_assessment(
                results_df, database.assessments, "assessment_date"
            )
            max_date = F.max("assessment_date").alias("last")
            last_dates_df = apply_per_learner(
                dated_df, results_df, lambda df: df.groupBy("learner_id").agg(max_date)
            )
            inactive_df = last_dates_df.where(F.col("last") < active_since)
            self._expiring.write(purge_id, inactive_df.select("learner_id"))

            expired_df = self._expiring.read([purge_id])
            if not expired_df.isEmpty():
                deleted_df = lookup(results_df, expired_df, "learner_id", "left_semi")
                union_df = (
                    deleted_df.groupBy("assessment_id")
                    .agg(*result_totals())
                    .unionByName(self.purged_totals())
                )
                totals_df = union_df.groupBy("assessment_id").agg(*rollup_totals())
                self._totals.write(
                    purge_id,
                    totals_df.withColumn(
                        "score_sum", F.col("score_sum").cast(_SCORE_SUM_TYPE)
                    ),
                )
                self._rewrite(
                    model.RESULTS,
                    lookup(results_df, expired_df, "learner_id", "left_anti"),
                    purge_id,
                )
                self._delete_learners()
            self._expiring.retire(before=purge_id + 1)

    def purged_totals(self) -> DataFrame:
        """Return the per-assessment totals of all purged results."""
        purge_id = self._last_purge(model.RESULTS)
        return self._totals.read([] if purge_id is None else [purge_id])

    def module_figures(self) -> DataFrame:
        """Return each module's retained and purged counts, with its average score and pass rate across both."""
        database = self._database
        results_df = self._database.results

        def aggregate_enrolments(df: DataFrame) -> DataFrame:
            return df.groupBy("module_id", "learner_id").agg(*result_totals())

        retained_df = (
            apply_per_learner(
                with_assessment(results_df, database.assessments, "module_id"),
                results_df,
                aggregate_enrolments,
            )
            .groupBy("module_id")
            .agg(*rollup_totals(), F.count("learner_id").alias("kept_learners"))
        )
        purged_df = self.purged_totals().join(
            database.assessments.select("assessment_id", "module_id"), "assessment_id"
        )
        union_df = retained_df.withColumn(
            "kept_results", F.col("result_count")
        ).unionByName(
            purged_df.withColumn("purged_results", F.col("result_count")),
            allowMissingColumns=True,
        )
        count_cols = ["kept_results", "purged_results", "kept_learners"]
        totals_df = union_df.groupBy("module_id").agg(
            *rollup_totals(), *(F.sum(name).alias(name) for name in count_cols)
        )
        module_totals_df = totals_df.fillna(0, count_cols).join(
            database.modules, "module_id"
        )
        return module_totals_df.select(
            "module_code", *count_cols, average_score(), pass_rate()
        )

    def _delete_learners(self) -> None:
        """Complete a purge whose results are already deleted. Learners with new results since then are retained."""
        purge_id = self._last_purge(model.RESULTS)
        if purge_id != self._last_purge(model.LEARNERS):
            results_df = self._database.results
            active_ids_df = apply_per_learner(
                results_df.select("learner_id"), results_df, lambda df: df.distinct()
            )
            expired_df = self._expiring.read([purge_id]).join(
                active_ids_df, "learner_id", "left_anti"
            )
            self._rewrite(
                model.LEARNERS,
                lookup(self._database.learners, expired_df, "learner_id", "left_anti"),
                purge_id,
            )

    def _last_purge(self, spec: TableSpec) -> int | None:
        return self._database.state(spec).notes.get(_WRITER_NAME)

    def _rewrite(self, spec: TableSpec, df: DataFrame, purge_id: int) -> None:
        self._database.replace(spec, df, note=purge_id)
        self._database.folder(spec).retire(before=self._database.state(spec).edition)


def run_purge_expired_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge inactive learners from a copy of the tables and return the resulting module metrics."""
    purge = LearnerPurge(Database.scratch(spark).copy_from(DataFolder(spark, data_dir)))
    purge.run()
    return purge.module_figures()
