from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from markledger import model
from markledger.operators.sizing import estimate_size_bytes
from markledger.plans.upkeep.compaction import CompactionMismatchError, compact
from markledger.plans.upkeep.learner_merges import LearnerMerge
from markledger.plans.upkeep.retention import LearnerPurge
from markledger.sources.database import Database
from tests.builders import SchoolFixture, table
from tests.comparison import collect_rows
from tests.crashes import killed_while_writing


def assert_no_orphans(database):
    assert database.results.join(database.learners, "learner_id", "left_anti").isEmpty()


@pytest.mark.parametrize(
    "dies_in", [model.RESULTS, model.LEARNERS], ids=lambda spec: spec.name
)
def test_learner_merge_recovers_from_interrupted_write(spark, dies_in):
    school = SchoolFixture(spark, [(1, 2, 10), (1, 1, 90), (2, 3, 60), (2, 4, 70)])
    database = Database.scratch(spark).provision().copy_from(school, [model.RESULTS])
    learner_codes = {1: "Ö1", 2: " ö1", 3: "Ö1 ", 4: "O1"}
    database.append(
        model.LEARNERS,
        table(
            spark,
            model.LEARNERS,
            [(*learner, "Ann") for learner in learner_codes.items()],
        ),
    )

    merge = LearnerMerge(database)
    with killed_while_writing(dies_in):
        merge.run()
    assert_no_orphans(database)
    merge.run()

    assert sorted(collect_rows(database.results.select("result_id", "learner_id"))) == [
        (1, 1),
        (3, 1),
        (4, 4),
    ]
    assert sorted(collect_rows(database.learners)) == [
        (1, "Ö1", "Ann"),
        (4, "O1", "Ann"),
    ]
    assert sorted(collect_rows(merge.removed_learners())) == [
        (2, " ö1", "Ann", 1),
        (3, "Ö1 ", "Ann", 1),
    ]
    assert collect_rows(merge.results_set_aside()) == [
        (2, 1, 1, 1, 90, True, "set_aside")
    ]

    state_before_rerun = database.state(model.RESULTS)
    assert {row.action for row in merge.run().collect()} == {"unchanged"}
    assert database.state(model.RESULTS) == state_before_rerun


@pytest.mark.parametrize(
    "dies_in", [model.RESULTS, model.LEARNERS], ids=lambda spec: spec.name
)
def test_learner_purge_is_idempotent_after_interrupted_write(spark, dies_in):
    school = SchoolFixture(
        spark,
        [(1, 1, 20), (1, 2, 60), (2, 2, 70)],
        {1: (1, "2023-12-31"), 2: (1, "2024-01-01")},
    )
    database = Database.scratch(spark).copy_from(school)
    database.append(
        model.LEARNERS, table(spark, model.LEARNERS, [(3, "L3", "No results")])
    )

    purge = LearnerPurge(database)
    with killed_while_writing(dies_in):
        purge.run()
    assert_no_orphans(database)
    for _ in range(2):
        purge.run()
        assert sorted(collect_rows(database.learners.select("learner_id"))) == [
            (2,),
            (3,),
        ]
        assert collect_rows(purge.purged_totals()) == [(1, 1, 20, 0)]
    assert collect_rows(purge.module_figures()) == [
        ("M1", 2, 1, 1, 50, Decimal("66.67"))
    ]

    database_dir = Path(urlparse(database.location).path)
    assert (
        len(
            [
                *database_dir.glob("learners/edition-*"),
                *database_dir.glob("expiring_learners/*"),
            ]
        )
        == 1
    )


def test_compaction_reduces_file_count_without_affecting_rows_or_readers(
    spark, monkeypatch
):
    database = Database.scratch(spark).provision([model.LEARNERS])
    rows = [(learner_id, f"L{learner_id}", "Ann") for learner_id in range(12)]
    for start in range(0, 12, 3):
        database.append(
            model.LEARNERS,
            table(spark, model.LEARNERS, rows[start : start + 3]).coalesce(1),
        )
    pre_compaction_df = database.learners

    with monkeypatch.context() as patch, pytest.raises(CompactionMismatchError):
        write_files = database._write_files
        patch.setattr(
            database,
            "_write_files",
            lambda spec, df, path: write_files(spec, df.limit(11), path),
        )
        compact(database, model.LEARNERS)

    result = compact(
        database,
        model.LEARNERS,
        target_bytes=estimate_size_bytes(pre_compaction_df) // 2 + 1,
    )
    assert (result.files_before, result.files_after) == (4, 2)
    assert result.superseded in database.folder(model.LEARNERS).superseded()
    assert (
        sorted(collect_rows(pre_compaction_df))
        == sorted(collect_rows(spark.table(f"{database.namespace}.learners")))
        == rows
    )
