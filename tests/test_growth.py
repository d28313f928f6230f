"""Test that shuffle volume and per-task work stay bounded as tables grow. All test data is synthetic."""

import random
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from markledger import model
from markledger.definitions import has_sql, read_sql
from markledger.jobs import discover_jobs
from markledger.operators import joins, sizing, two_way_effects
from markledger.plans.loads.quarantine import classify_results
from markledger.plans.models import abilities, similar_codes
from markledger.plans.models.duplicates import match_duplicate_learners
from markledger.sources.data_folder import DataFolder
from tests.builders import table, write_data_folder
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

JOBS = discover_jobs()


@pytest.fixture
def data(spark, tmp_path):
    """Create 600 stored results and two staged batches of 300, the second with an invalid score. No hot keys."""
    rng = random.Random(3)
    scores = [
        ((i + 7 * j) % 40, i, rng.randrange(101)) for i in range(150) for j in range(4)
    ]
    dates = [f"{2023 + i // 30}-{i % 12 + 1:02}-15" for i in range(40)]
    staged = [
        (f"A{(i + j) % 40}", f"L{i}", str(i), 1 + j // 2)
        for i in range(150)
        for j in range(4)
    ]
    tables = {
        "learning_modules": [(i, f"M{i}", f"Module {i}", "Topic") for i in range(3)],
        "learners": [(i, f"L{i}", f"Learner {i}") for i in range(150)],
        "assessments": [
            (i, i % 3, f"A{i}", day, 100, 50) for i, day in enumerate(dates)
        ],
        "assessment_results": [
            (i, *row, row[2] >= 50) for i, row in enumerate(scores, start=1)
        ],
        "staged_modules": [("M9", "Module 9", "Topic", 1)],
        "staged_results": [*staged[:-1], (*staged[-1][:2], "bad", 2)],
    }
    return DataFolder(spark, write_data_folder(tmp_path, tables))


@pytest.fixture
def shuffles(spark, data, as_if_large, written_plans, monkeypatch):
    """Run a job sized at 50 rows per task, check its output and return each shuffle's first key and partition count."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "SLICES_PER_PARTITION", 1)

    def run_job(
        name: str, ordered: bool = False, folder: str = data.folder
    ) -> set[tuple[str, int]]:
        df = JOBS[name](spark, folder)
        plans = get_physical_plan(df) + "".join(written_plans)
        exchanges = re.findall(
            r"Exchange \w+partitioning\((\w+)#.*?, (\d+)\), [A-Z]", plans
        )
        assert (
            assert_matches_sql(df, read_sql(name), folder, ordered)
            if has_sql(name)
            else df.count()
        )
        return {(key, int(num_partitions)) for key, num_partitions in exchanges}

    return run_job


@pytest.fixture
def busy_learner(tmp_path_factory):
    """Create a skewed data folder in which one learner has 120 of the 600 results."""
    rng = random.Random(5)
    pairs = [((i + 21 * j) % 120, i) for i in range(120) for j in range(4)] + [
        (i, 120) for i in range(120)
    ]
    scores = [(*pair, rng.randrange(101)) for pair in pairs]
    tables = {
        "learning_modules": [
            (i, f"M{i}", f"Module {i}", f"Topic {i // 2}") for i in range(3)
        ],
        "learners": [(i, f"L{i}", f"Learner {i}") for i in range(121)],
        "assessments": [
            (i, i % 3, f"A{i}", f"2024-{i % 11 + 1:02}-15", 100, 50) for i in range(120)
        ],
        "assessment_results": [
            (i, *row, row[2] >= 50) for i, row in enumerate(scores, start=1)
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("busy"), tables)


def test_rasch_fit_iterations_do_not_shuffle_results(data, written_plans):
    assert abilities.calibrate_pass_odds(data.results, tolerance=0.01).count() == 190
    assert sum("outcome#" in plan for plan in written_plans) == 1


def test_adjusted_scores_do_not_depend_on_block_or_shard_size(
    data, written_plans, monkeypatch
):
    baseline_rows = collect_rows(
        abilities.difficulty_adjusted_scores(data.results, data.assessments)
    )
    assert sum("outcome#" in plan for plan in written_plans) == 1

    monkeypatch.setattr(two_way_effects, "BLOCK_ROWS", 100)
    monkeypatch.setattr(two_way_effects, "SHARD_KEYS", 10)
    sharded_rows = collect_rows(
        abilities.difficulty_adjusted_scores(data.results, data.assessments)
    )
    assert_same_rows(sharded_rows, baseline_rows, tolerance=1e-7)


def test_similar_code_search_shuffles_only_bigint_columns(spark, data, monkeypatch):
    shuffled_types = set()
    with_other_codes = similar_codes._with_other_codes

    def spy_with_other_codes(rows, key):
        shuffled_types.update(data_type for _, data_type in rows.dtypes)
        return with_other_codes(rows, key)

    monkeypatch.setattr(similar_codes, "_with_other_codes", spy_with_other_codes)
    learner_rows = [
        (1, "AB-123456", "Quill Vantor"),
        (2, "AB-123465", "Vantor, Quill"),
        (3, "AB-123457", "Other Person"),
    ]
    learners_df = table(spark, model.LEARNERS, learner_rows)
    matched_df = match_duplicate_learners(
        learners_df, data.staged_learners, data.results.limit(0)
    )
    assert collect_rows(matched_df.select("learner_id", "matched_by")) == [
        (1, "similar_code"),
        (2, "similar_code"),
    ]
    assert shuffled_types == {"bigint"}


def test_learner_progress_bounds_partition_size(shuffles):
    assert {("assessment_id", 12), ("learner_id", 12)} <= shuffles("learner_progress")


def test_top_learners_bounds_partition_size(shuffles):
    assert {("assessment_id", 12), ("learner_id", 12)} <= shuffles(
        "module_top_learners"
    )


def test_recovery_after_failure_bounds_partition_size(shuffles):
    assert {("assessment_id", 12), ("learner_id", 12)} <= shuffles(
        "recovery_after_failure"
    )


@pytest.mark.parametrize(
    "job",
    [
        "recovery_after_failure",
        "learner_progress",
        "learner_transcripts",
        "module_top_learners",
        "topic_rollup",
    ],
)
def test_hot_learner_key_leaves_other_partitions_bounded(shuffles, busy_learner, job):
    assert ("learner_id", 12) in shuffles(job, folder=busy_learner)


def test_segment_aggregation_bounds_partition_size(shuffles):
    assert {("assessment_id", 12), ("learner_id", 12)} <= shuffles("learner_segments")


def test_rows_with_unresolved_join_keys_skip_lookup_shuffle(spark, data, shuffles):
    unmatched_df = table(
        spark, model.STAGED_RESULTS, [(f"B{i}", f"X{i}", "1", 1) for i in range(300)]
    )
    classified_df = classify_results(
        data.staged_results.union(unmatched_df),
        data.assessments,
        data.learners,
        data.results,
    )
    assert joins.SALT_COLUMN not in get_physical_plan(classified_df)
    assert dict(collect_rows(classified_df.groupBy("outcome").count())) == {
        "added": 449,
        "skipped": 150,
        "quarantined": 301,
    }


def test_rerun_scales_key_check_partitions_with_table_size(shuffles):
    assert {("key_assessment_id", 12), ("key_assessment_id", 15)} <= shuffles(
        "rerun_loads_for_late_rows"
    )


def test_cohort_retention_bounds_partition_size(shuffles):
    assert {("assessment_id", 12), ("learner_id", 12)} <= shuffles("cohort_retention")


def test_cohort_retention_bounds_partition_size_with_hot_learner_key(
    shuffles, busy_learner
):
    assert ("learner_id", 12) in shuffles("cohort_retention", folder=busy_learner)


def test_learner_purge_bounds_partition_size(shuffles):
    assert {("assessment_id", 12), ("learner_id", 12)} <= shuffles(
        "purge_expired_learners"
    )


def test_distinct_count_bounds_partition_size(shuffles):
    assert {("result_id", 12), ("learner_id", 12)} <= shuffles("provision_tables")


def test_bulk_correction_merge_bounds_partition_size(shuffles):
    assert ("assessment_id", 24) in shuffles("merge_score_corrections")


def test_assessment_discrimination_bounds_partition_size(shuffles):
    assert {("assessment_id", 12), ("learner_id", 12)} <= shuffles(
        "assessment_discrimination"
    )
