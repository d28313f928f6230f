"""Deduplication of learners whose codes differ only in case or surrounding spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.functions.text import plain_key
from markledger.operators.groups import with_group_totals
from markledger.operators.joins import lookup
from markledger.sources.data_folder import DataFolder
from markledger.sources.database import Database
from markledger.sources.editions import VersionStore
from markledger.sources.scratch import materialize

UNCHANGED = "unchanged"
MOVED = "moved"
SET_ASIDE = "set_aside"

_REMOVED_LEARNERS_SCHEMA = (
    "learner_id bigint, learner_code string, learner_name string, survivor_id bigint"
)
_OUTCOME_SCHEMA = (
    "result_id bigint, assessment_id bigint, old_learner_id bigint, learner_id bigint, "
    "score decimal(5,2), passed boolean, action string"
)


class LearnerMerge:
    """Merge each group of duplicate learners into the one with the lowest ID, reassigning their results.

    Removed rows are archived alongside the tables.
    """

    def __init__(self, database: Database):
        self._database = database
        self._removed = VersionStore(
            database.spark,
            f"{database.location}/merged_learners",
            _REMOVED_LEARNERS_SCHEMA,
        )
        self._set_aside = VersionStore(
            database.spark, f"{database.location}/merged_results", _OUTCOME_SCHEMA
        )

    def run(self) -> DataFrame:
        """Merge duplicate learners and return every result with its ``old_learner_id`` and the ``action`` taken.

        If a group has multiple results for an assessment, the lowest ``result_id`` is kept. Rows to be removed
        are archived first, then the results are rewritten, then the learners. This order preserves referential
        integrity and makes an interrupted merge safe to rerun.
        """
        database = self._database
        with database.writing("learner merge", model.LEARNERS, model.RESULTS):
            learners = database.learners
            duplicates = materialize(_find_duplicate_learners(learners), "lookalikes")
            outcomes = _resolve_merge_outcomes(database.results, duplicates)
            removed = duplicates.where(F.col("learner_id") != F.col("survivor_id"))
            if not removed.isEmpty():
                should_archive = F.col("action") == SET_ASIDE
                self._removed.write(database.state(model.LEARNERS).writes, removed)
                self._set_aside.write(
                    database.state(model.RESULTS).writes, outcomes.where(should_archive)
                )
                database.replace(model.RESULTS, outcomes.where(~should_archive))
                database.replace(
                    model.LEARNERS, learners.join(removed, "learner_id", "left_anti")
                )
        return outcomes

    def removed_learners(self) -> DataFrame:
        """Return the learners removed by any merge, each with their ``survivor_id``."""
        return self._removed.read().distinct()

    def results_set_aside(self) -> DataFrame:
        return self._set_aside.read().distinct()


def _find_duplicate_learners(learners: DataFrame) -> DataFrame:
    aggs = {"survivor_id": F.min("learner_id"), "members": F.count("*")}
    normalized = learners.withColumn("plain_code", plain_key(F.col("learner_code")))
    return (
        with_group_totals(normalized, ["plain_code"], aggs)
        .where(F.col("members") > 1)
        .drop("plain_code", "members")
    )


def _resolve_merge_outcomes(results: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Determine each result's merge action. Only results of duplicate learners are checked for conflicts."""
    joined = materialize(
        lookup(
            results,
            duplicates.select("learner_id", "survivor_id"),
            "learner_id",
            "left",
        ),
        "marked",
    )
    is_affected = F.col("survivor_id").isNotNull()
    affected_results = with_group_totals(
        joined.where(is_affected),
        ["assessment_id", "survivor_id"],
        {"first": F.min("result_id")},
    )
    action = (
        F.when(F.col("result_id") != F.col("first"), SET_ASIDE)
        .when(F.col("learner_id") != F.col("survivor_id"), MOVED)
        .otherwise(UNCHANGED)
    )
    return affected_results.unionByName(
        joined.where(~is_affected), allowMissingColumns=True
    ).select(
        "result_id",
        "assessment_id",
        F.col("learner_id").alias("old_learner_id"),
        F.coalesce("survivor_id", "learner_id").alias("learner_id"),
        "score",
        "passed",
        action.alias("action"),
    )


def run_merge_learner_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate learners in a scratch copy of the tables and return the action taken on each result."""
    database = Database.scratch(spark).copy_from(
        DataFolder(spark, data_dir), [model.LEARNERS, model.RESULTS]
    )
    return LearnerMerge(database).run()
