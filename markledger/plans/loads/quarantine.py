"""Result loads with row-level quarantine, so that one invalid row cannot block a large batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.operators.joins import HotKeys, lookup, prefilter_by_keys
from markledger.operators.numbering import assign_sequential_ids
from markledger.operators.sizing import repartition_by_key
from markledger.plans.loads.staging import stage_results, raw_text_column
from markledger.sources.data_folder import DataFolder, StoredTables
from markledger.sources.database import Database
from markledger.sources.editions import VersionStore
from markledger.sources.scratch import materialize

ADDED = "added"
SKIPPED = "skipped"
QUARANTINED = "quarantined"
LEDGER_SCHEMA = (
    "assessment_name string, learner_code string, score_text string, batch_no int, entered_at timestamp_ntz, "
    "assessment_id bigint, learner_id bigint, score decimal(5,2), passed boolean, outcome string, reason string, "
    "last_id_before bigint"
)

_RESULT_KEY_COLUMNS = list(model.RESULTS.load_key)
_STAGED_COLUMNS = [
    "assessment_name",
    "learner_code",
    "score_text",
    "batch_no",
    "entered_at",
]


def classify_results(
    staged_df: DataFrame,
    assessments: DataFrame,
    learners: DataFrame,
    target_df: DataFrame,
) -> DataFrame:
    """Return every staged row, once per matching assessment, with its ``outcome`` and quarantine ``reason``.

    Rows whose (assessment, learner) key is already in the target are skipped. For each new key, the first valid
    row is added, ordering by batch, entry time (nulls last), then lowest score. All remaining rows are quarantined.
    """
    resolved_df = materialize(
        stage_results(staged_df, assessments, learners).select(
            *_STAGED_COLUMNS,
            *model.RESULTS.field_names,
            "unrounded_score",
            F.monotonically_increasing_id().alias("row_no"),
        ),
        "staged",
    )
    sort_key = F.struct(
        "batch_no",
        F.col("entered_at").isNull(),
        "entered_at",
        "unrounded_score",
        "row_no",
    )
    matched_df = resolved_df.where(F.col("assessment_id").isNotNull())
    unmatched_df = resolved_df.where(F.col("assessment_id").isNull())
    hot_keys = HotKeys(matched_df, _RESULT_KEY_COLUMNS)
    new_keys_df = (
        (
            matched_df
            if hot_keys.any()
            else repartition_by_key(
                matched_df, hot_keys.row_count, *_RESULT_KEY_COLUMNS
            )
        )
        .groupBy(*_RESULT_KEY_COLUMNS)
        .agg(
            F.min(F.when(F.col("score").isNotNull(), sort_key))["row_no"].alias(
                "first_row_no"
            )
        )
        .join(
            prefilter_by_keys(
                target_df.select(*_RESULT_KEY_COLUMNS), resolved_df, _RESULT_KEY_COLUMNS
            ),
            _RESULT_KEY_COLUMNS,
            "left_anti",
        )
        .withColumn("unseen", F.lit(True))
    )
    reason = (
        F.when(
            F.col("learner_code").isNull() | F.col("assessment_name").isNull(),
            "missing_key",
        )
        .when(F.col("learner_id").isNull(), "unknown_learner")
        .when(F.col("assessment_id").isNull(), "unknown_assessment")
        .when(F.col("unseen").isNull(), None)
        .when(raw_text_column("score").isNull(), "missing_score")
        .when(F.col("score").isNull(), "invalid_score")
        .when(F.col("row_no") != F.col("first_row_no"), "repeated_pair")
    )
    outcome = (
        F.when(reason.isNotNull(), QUARANTINED)
        .when(F.col("unseen"), ADDED)
        .otherwise(SKIPPED)
    )
    # Unmatched rows bypass the lookup: their null join keys cannot match and would only cause skew.
    joined_df = lookup(
        matched_df, new_keys_df, _RESULT_KEY_COLUMNS, "left", hot=hot_keys
    ).unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df.select(
        *_STAGED_COLUMNS,
        *model.RESULTS.field_names,
        outcome.alias("outcome"),
        reason.alias("reason"),
    )


class QuarantineLoader:
    """Inserts the valid rows from each load of staged results and records every row's outcome in an audit ledger."""

    def __init__(
        self,
        database: Database,
        ledger_dir: str,
        *,
        parents: StoredTables | None = None,
    ):
        """``parents`` provides the assessments and learners, if they are not in the database."""
        self._database = database
        self._ledger = VersionStore(database.spark, ledger_dir, LEDGER_SCHEMA)
        self._parents = parents or database

    def load(self, staged_df: DataFrame, load_no: int | None = None) -> DataFrame:
        """Load staged results and return the inserted rows with their ids and ``batch_no``.

        The ledger is written before the table, as a write-ahead log. Retrying a ``load_no`` is therefore
        idempotent: the ledger is unchanged, and only rows that an interrupted attempt did not write are inserted.
        """
        database = self._database
        with database.writing(f"intake into {self._ledger.folder}", model.RESULTS):
            load_no = self._ledger.next_number() if load_no is None else load_no
            ledger_version = VersionStore(
                database.spark, self._ledger.folder, LEDGER_SCHEMA, only=load_no
            )
            is_retry = bool(ledger_version.paths())
            last_id = database.state(model.RESULTS).last_id
            if not is_retry:
                classified_df = classify_results(
                    staged_df,
                    self._parents.assessments,
                    self._parents.learners,
                    database.results,
                )
                ledger_version.write(
                    load_no,
                    classified_df.withColumn(
                        "last_id_before", F.lit(last_id).cast("long")
                    ),
                )

            entries = ledger_version.read().where(F.col("outcome") == ADDED)
            if is_retry:
                entries = entries.join(
                    self._stored_since(entries), _RESULT_KEY_COLUMNS, "left_anti"
                )
            inserted_df = assign_sequential_ids(
                entries.select(*model.RESULTS.field_names, "batch_no"),
                "result_id",
                _RESULT_KEY_COLUMNS,
                last_id,
            )
            database.append(model.RESULTS, inserted_df)
        return inserted_df

    def ledger(self) -> DataFrame:
        """Return the ledger entries for all loads, as produced by ``classify_results``."""
        return self._ledger.read()

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows from all loads, with their raw staged values and ``reason``."""
        return (
            self.ledger()
            .where(F.col("outcome") == QUARANTINED)
            .select(*_STAGED_COLUMNS, "reason")
        )

    def added(self) -> DataFrame:
        """Return the results inserted by any load in the ledger, with their source ``batch_no``."""
        entries = self.ledger().where(F.col("outcome") == ADDED)
        inserted_df = self._stored_since(entries).join(
            entries.select(*_RESULT_KEY_COLUMNS, "batch_no"), _RESULT_KEY_COLUMNS
        )
        return inserted_df.select(*model.RESULTS.schema.names, "batch_no")

    def _stored_since(self, entries: DataFrame) -> DataFrame:
        """Return results written after the earliest of the given ledger entries. The scan skips older files."""
        (last_id,) = entries.agg(F.min("last_id_before")).first()
        return self._database.results.where(F.col("result_id") > F.lit(last_id))


def run_load_results_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid staged results into a copy of the table and quarantine the invalid ones."""
    data = DataFolder(spark, data_dir)
    database = Database.scratch(spark).copy_from(data, [model.RESULTS])
    return QuarantineLoader(database, f"{database.location}/ledger", parents=data).load(
        data.staged_results
    )


def run_staged_result_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that ``QuarantineLoader`` would add, skip and quarantine, by batch and reason."""
    data = DataFolder(spark, data_dir)
    classified_df = classify_results(
        data.staged_results, data.assessments, data.learners, data.results
    )
    return classified_df.groupBy("batch_no", "outcome", "reason").agg(
        F.count("*").alias("row_count")
    )
