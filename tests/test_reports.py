from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from markledger.plans.reports import drilldown
from markledger.plans.reports.learner_summary import LearnerSummary
from tests.builders import SchoolFixture
from tests.comparison import assert_same_rows, collect_rows


def on(report_fn, school, **options):
    return report_fn(school.results, school.assessments, school.modules, **options)


def make_school_with_pass_rates(spark, rates):
    """Build a school with one module for each ``(pass_count, result_count)`` pair."""
    results = [
        (module, learner, 60 if learner < pass_count else 40)
        for module, (pass_count, result_count) in enumerate(rates)
        for learner in range(result_count)
    ]
    return SchoolFixture(
        spark, results, {module: (module,) for module in range(len(rates))}
    )


def test_passes_short_is_minimum_needed_to_reach_target(spark):
    targets = [("low", 63), ("all", 100), ("mid", 64)]
    levels_df = on(
        drilldown.module_target_levels,
        make_school_with_pass_rates(spark, [(7, 11)]),
        targets=targets,
    )
    assert collect_rows(levels_df.select("target_name", "passes_short")) == [
        ("low", 0),
        ("all", 4),
        ("mid", 1),
    ]


def test_missing_month_gives_null_change_and_does_not_extend_rolling_window(spark):
    assessments = {1: (1, "2023-11-30"), 2: (1, "2023-12-01"), 3: (1, "2024-02-29")}
    trend_df = on(
        drilldown.module_monthly_trend,
        SchoolFixture(spark, [(1, 1, 0), (2, 1, 90), (3, 1, 90)], assessments),
    )
    assert collect_rows(
        trend_df.orderBy("month_start").select("change_points", "rolling_rate_percent")
    ) == [
        (None, 0),
        (100, 50),
        (None, 100),
    ]


def test_incremental_merge_is_idempotent_and_enforces_order(spark, tmp_path):
    increments = [
        [(1, 1, "0.01"), (1, 2, 70)],
        [(2, 1, "0.01")],
        [(3, 1, 99), (3, 3, 10)],
    ]
    was_merged = [
        LearnerSummary(spark, tmp_path).merge(
            increment_id, SchoolFixture(spark, increments[increment_id]).results
        )
        for increment_id in (0, 1, 1, 2, 0)
    ]
    assert was_merged == [True, True, False, True, False]

    full_school = SchoolFixture(spark, sum(increments, []))
    summary = LearnerSummary(spark, tmp_path)
    assert_same_rows(
        summary.report(full_school.learners).collect(),
        [
            ("L1", 3, Decimal("33.006667"), 1, 2, "updated"),
            ("L2", 1, Decimal("70.000000"), 1, 0, "unchanged"),
            ("L3", 1, Decimal("10.000000"), 0, 1, "inserted"),
        ],
    )
    with pytest.raises(ValueError, match="before increment 3"):
        summary.merge(4, full_school.results)
