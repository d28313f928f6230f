from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from markledger import model
from markledger.plans.loads.imports import ImportRejectedError, insert_if_absent
from markledger.plans.loads.merges import merge_score_corrections, upsert_learner_names
from markledger.plans.loads.quarantine import QuarantineLoader
from markledger.sources.database import Database
from markledger.sources.editions import VersionStore
from tests.builders import SchoolFixture, table
from tests.comparison import assert_same_rows, collect_rows

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)


@pytest.fixture
def database(spark):
    """Return a database where learners L1 to L3 have one result each, in assessments A1 to A3."""
    return Database.scratch(spark).copy_from(
        SchoolFixture(spark, [(1, 1, 60), (2, 2, 40), (3, 3, 50, False)])
    )


class TestInsertIfAbsent:
    IMPORTED = [
        (7, 1, 1, None, None),
        (7, 2, 1, 10, True),
        (None, 1, 2, 20, False),
        (8, 1, 3, 30, False),
        (9, 1, 3, None, False),
        (10, 9, 0, 40, False),
    ]

    def test_quarantines_invalid_rows_with_violated_rules(
        self, spark, database, tmp_path
    ):
        imported_df = table(spark, model.RESULTS, self.IMPORTED)
        quarantine = VersionStore(spark, tmp_path)
        inserted_df = insert_if_absent(
            database, model.RESULTS, imported_df, set_aside=quarantine
        )

        assert sorted(collect_rows(inserted_df)) == [
            (4, 1, 2, 20, False),
            (5, 2, 1, 10, True),
        ]
        assert sorted(
            collect_rows(quarantine.newest().select("result_id", "broken_rules"))
        ) == [
            (8, ["unique_key"]),
            (9, ["score_filled", "unique_key"]),
            (10, ["assessment_id_exists", "learner_id_exists"]),
        ]
        assert insert_if_absent(
            database, model.RESULTS, imported_df, set_aside=quarantine
        ).isEmpty()
        assert database.results.count() == 5

    def test_invalid_row_fails_whole_import_without_quarantine(self, spark, database):
        imported_df = table(
            spark, model.RESULTS, [(None, 2, 1, 10, True), (None, 1, 99, 10, True)]
        )
        with pytest.raises(ImportRejectedError) as exc_info:
            insert_if_absent(database, model.RESULTS, imported_df)
        assert exc_info.value.violations == {"learner_id_exists": 1}
        assert database.results.count() == 3

    def test_rejects_type_mismatch_because_casting_could_merge_keys(
        self, spark, database
    ):
        imported_df = table(spark, model.RESULTS, self.IMPORTED).withColumn(
            "learner_id", F.col("learner_id") / 2
        )
        with pytest.raises(TypeError, match="learner_id"):
            insert_if_absent(database, model.RESULTS, imported_df)

    def test_supports_other_tables(self, spark, database):
        with pytest.raises(ImportRejectedError, match="learner_code_fits"):
            insert_if_absent(
                database,
                model.LEARNERS,
                table(spark, model.LEARNERS, [(None, "x" * 21, "Ann")]),
            )
        imported_df = table(
            spark, model.LEARNERS, [(None, "L1", "Stored"), (None, "L9", "New")]
        ).drop("learner_id")
        assert collect_rows(
            insert_if_absent(database, model.LEARNERS, imported_df)
        ) == [(4, "L9", "New")]


def test_quarantine_loader_records_outcome_for_every_row(spark, database, tmp_path):
    expected_outcomes = {
        ("A1", "L1", "junk", 1, EARLY): ("skipped", None),
        ("A1", "L2", "junk", 1, EARLY): ("quarantined", "invalid_score"),
        ("A1", "L2", "10", 2, None): ("quarantined", "repeated_pair"),
        ("A1", "L2", "50", 2, LATE): ("quarantined", "repeated_pair"),
        ("A1", "L2", "49.999", 2, LATE): ("added", None),
        ("A1", "L2", "20", 3, EARLY): ("quarantined", "repeated_pair"),
        ("A1", "L3", None, 1, EARLY): ("quarantined", "missing_score"),
        ("A1", None, "50", 1, EARLY): ("quarantined", "missing_key"),
        ("A1", "l1", "50", 1, EARLY): ("quarantined", "unknown_learner"),
        ("A1 ", "L1", "50", 1, EARLY): ("quarantined", "unknown_assessment"),
    }
    staged_df = table(spark, model.STAGED_RESULTS, expected_outcomes)
    loader = QuarantineLoader(database, tmp_path)

    assert collect_rows(loader.load(staged_df)) == [(4, 1, 2, 50, False, 2)]
    assert {
        row[:5]: row[-2:]
        for row in collect_rows(loader.ledger().drop("last_id_before"))
    } == expected_outcomes
    assert loader.quarantined().count() == 8
    assert loader.load(staged_df).isEmpty()
    assert database.results.count() == 4


def test_merge_upserts_latest_valid_score(spark, database):
    corrections = [
        ("A1", "L1", "90", 1, LATE),
        ("A1", "L1", "95", 2, None),
        ("A1", "L1", "49.995", 2, EARLY),
        ("A1", "L1", "absent", 3, LATE),
        ("A3", "L3", "50.004", 1, LATE),
        ("A2", "L1", "75", 1, LATE),
    ]
    staged_df = table(spark, model.STAGED_RESULTS, corrections)

    assert sorted(collect_rows(merge_score_corrections(database, staged_df))) == [
        (1, 1, 1, 60, Decimal("50.00"), False, "updated"),
        (4, 2, 1, None, 75, True, "inserted"),
    ]
    expected = [
        (1, 1, 1, 50, False),
        (2, 2, 2, 40, False),
        (3, 3, 3, 50, False),
        (4, 2, 1, 75, True),
    ]
    assert sorted(collect_rows(database.results)) == expected

    files_before = database.results.inputFiles()
    assert merge_score_corrections(database, staged_df).isEmpty()
    assert database.results.inputFiles() == files_before


def test_renamed_learners_keep_their_ids(spark, database):
    names = [("L1", "Ann", 1, LATE), ("L1", "", 2, None), ("L1", None, 3)]
    names += [("L2", "Learner 2", 1), ("L0", "A", 1), ("L0", "B", 1)]
    staged_df = table(spark, model.STAGED_LEARNERS, names)
    assert_same_rows(
        upsert_learner_names(database, staged_df).collect(),
        [
            (1, "L1", "", "Learner 1", "updated"),
            (2, "L2", "Learner 2", None, "unchanged"),
            (3, "L3", "Learner 3", None, "unchanged"),
            (4, "L0", "B", None, "inserted"),
        ],
    )
    assert {
        row.action for row in upsert_learner_names(database, staged_df).collect()
    } == {"unchanged"}
