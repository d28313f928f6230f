"""Test the physical plan properties that let the jobs scale on a cluster."""

import re

import pytest

from markledger import model
from markledger.jobs import discover_jobs
from markledger.plans.loads.merges import merge_score_corrections
from markledger.sources.database import Database
from tests.builders import SchoolFixture, table
from tests.comparison import get_physical_plan

JOBS = discover_jobs()


@pytest.fixture
def plan(spark, data_root, as_if_large):
    return lambda name: get_physical_plan(JOBS[name](spark, str(data_root / "sf0.001")))


def test_null_check_is_pushed_down_to_scan(plan):
    pushed_filters = "PushedFilters: [Or(Or(IsNull(assessment_name),IsNull(learner_code)),IsNull(score))]"
    assert pushed_filters in plan("check_not_null")


def test_sample_applies_group_limit_before_shuffle(plan):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        plan("moderation_sample"),
    )


def test_duplicate_key_check_avoids_sort(plan):
    assert "Sort" not in plan("check_unique")


def test_catalog_table_reads_source_files(spark, data_root):
    (file,) = JOBS["stored_results"](spark, str(data_root / "sf0.001")).inputFiles()
    assert file.endswith("sf0.001/assessment_results.parquet")


class TestLoadsIntoALargeTable:
    @pytest.fixture
    def database(self, spark, settings):
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": "20000",
                "spark.sql.maxMetadataStringLength": "1000",
            }
        )
        database = Database.scratch(spark).copy_from(
            SchoolFixture(spark, [(1, 1, 60), (2, 2, 40)])
        )
        id_exprs = (
            f"id AS {name}" for name in ("result_id", "assessment_id", "learner_id")
        )
        database.append(
            model.RESULTS,
            spark.range(3, 50_000).selectExpr(
                *id_exprs, "1 AS score", "true AS passed"
            ),
        )
        return database

    @pytest.fixture
    def staged(self, spark):
        return table(
            spark, model.STAGED_RESULTS, [("A1", "L1", "70", 1), ("A1", "L2", "70", 1)]
        )

    @staticmethod
    def first_uses(plans: list[str]) -> list[str]:
        """Return the nearest join or exchange operator above each scan of the results table."""
        operators = []
        for plan in plans:
            for scan in re.finditer("FileScan .*/assessment_results/edition-", plan):
                operators.append(
                    re.findall(r"\w+Join|\w*Exchange", plan[: scan.start()])[-1]
                )
        return operators

    def test_small_merge_does_not_shuffle_target(self, database, staged, written_plans):
        assert merge_score_corrections(database, staged).count() == 2
        assert set(self.first_uses(written_plans)) == {"BroadcastHashJoin"}

    def test_large_merge_shuffles_target_once(
        self, database, staged, written_plans, as_if_large
    ):
        assert merge_score_corrections(database, staged).count() == 2
        assert self.first_uses(written_plans) == ["Exchange"]
        assert (
            "Exchange" not in written_plans[-1] and database.results.count() == 50_000
        )
