import statistics
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from markledger.plans.analytics import learners, relations, scores
from tests.builders import SchoolFixture
from tests.comparison import assert_same_rows, collect_rows


def test_quartiles_interpolate_between_adjacent_scores(spark):
    results = [
        (1, learner, score)
        for learner, score in enumerate(["-1", "0.01", "0.01", "0.02"])
    ] + [(2, 0, 7)]
    school = SchoolFixture(spark, results, {2: (2,)})
    quartiles_df = scores.module_score_quartiles(
        school.results, school.assessments, school.modules
    )
    multi_score_row, single_score_row = sorted(collect_rows(quartiles_df))
    assert multi_score_row[1:7] == (
        4,
        -1,
        Decimal("-0.2425"),
        Decimal("0.01"),
        Decimal("0.0125"),
        Decimal("0.02"),
    )
    assert single_score_row == ("M2", 1, 7, 7, 7, 7, 7, None)


def test_boundary_score_falls_in_higher_band(spark):
    results = [
        (1, learner, score)
        for learner, score in enumerate(["8.99", "9", "30", "30.01", "-0.01"])
    ]
    school = SchoolFixture(spark, results, {1: (1, "2024-01-15", 30)})
    bands = scores.module_score_bands(
        school.results, school.assessments, school.modules
    ).collect()
    assert {row.band: row.result_count for row in bands} == {
        **dict.fromkeys(range(10), 0),
        -1: 2,
        2: 1,
        3: 1,
        9: 1,
    }


def test_ties_share_a_rank_and_leave_a_gap(spark):
    school = SchoolFixture(
        spark, [(1, 1, 90), (1, 2, 90), (1, 3, 90), (1, 4, 10), (2, 4, 5)], {2: (2,)}
    )
    ranks_df = (
        scores.result_standing(school.results)
        .orderBy("result_id")
        .select("place", "percentile_rank")
    )
    assert collect_rows(ranks_df) == [
        *[(1, Decimal("62.5"))] * 3,
        (4, Decimal("12.5")),
        (1, 50),
    ]

    top_learners_df = scores.module_top_learners(
        school.results, school.assessments, school.modules, school.learners, places=2
    )
    top_learner_codes = sorted(
        collect_rows(top_learners_df.select("module_code", "learner_code"))
    )
    assert top_learner_codes == [("M1", "L1"), ("M1", "L2"), ("M1", "L3"), ("M2", "L4")]


def test_failure_streak_can_span_dates_and_end_within_a_date(spark):
    days = [
        "2024-03-01",
        "2024-01-01",
        "2024-02-01",
        "2024-02-01",
        "2024-02-01",
        "2024-02-01",
        "2024-03-01",
    ]
    assessments = {
        assessment: (assessment % 2, day)
        for assessment, day in enumerate(days, start=1)
    }
    school = SchoolFixture(
        spark,
        [(assessment, 1, 80 if assessment == 5 else 0) for assessment in assessments],
        assessments,
    )
    assert sorted(
        collect_rows(
            learners.failure_streaks(
                school.results, school.assessments, school.learners
            )
        )
    ) == [
        ("L1", 1, 3, date(2024, 1, 1), date(2024, 2, 1), 2, False),
        ("L1", 5, 3, date(2024, 2, 1), date(2024, 3, 1), 2, True),
    ]


def test_correlation_is_null_when_one_variable_is_constant(spark):
    # One third of the maximum score is not exactly representable as a double, so sums accumulate floating-point error.
    results = [
        row for i in range(40) for row in [(1, i, i * 1.25), (2, i, 10), (3, i, 20)]
    ]
    school = SchoolFixture(
        spark, results, {2: (2, "2024-01-15", 30), 3: (2, "2024-01-15", 60)}
    )

    discrimination_df = relations.assessment_discrimination(
        school.results, school.assessments
    )
    assert sorted(collect_rows(discrimination_df)) == [
        (1, 40, None),
        (2, 40, None),
        (3, 40, None),
    ]
    correlation_df = relations.module_score_correlation(
        school.results, school.assessments, school.modules
    )
    assert_same_rows(
        correlation_df.collect(), [("M1", "M2", 40, 24.375, 100 / 3, None)]
    )


def test_correlation_is_accurate_with_near_zero_variance(spark):
    varying = [i % 100 for i in range(5000)]
    nearly_constant = [599.99] + [600] * 4999
    results = [
        row
        for i, (x, y) in enumerate(zip(varying, nearly_constant))
        for row in [(1, i, x), (2, i, y)]
    ]
    school = SchoolFixture(spark, results, {2: (2, "2024-01-15", 600)})
    actual = relations.module_score_correlation(
        school.results, school.assessments, school.modules
    ).first()
    assert actual.correlation == pytest.approx(
        statistics.correlation(varying, nearly_constant), rel=1e-8
    )


class TestModerationSample:
    @pytest.fixture
    def results(self, spark):
        """Return results for 2,000 assessments with ten passes and two failures each."""
        return spark.range(24_000).selectExpr(
            "id AS result_id",
            "id div 12 AS assessment_id",
            "id % 12 AS learner_id",
            "id % 12 AS score",
            "id % 12 < 10 AS passed",
        )

    def test_samples_uniformly_within_each_stratum(self, results):
        sample = scores.moderation_sample(results).collect()
        assert Counter(
            (row.passed, row.stratum_size, row.draw_no) for row in sample
        ) == dict.fromkeys(
            [(True, 10, 1), (True, 10, 2), (True, 10, 3), (False, 2, 1), (False, 2, 2)],
            2000,
        )
        assert len({row.result_id for row in sample}) == len(sample)
        # 600 draws are expected per position, with a standard deviation of 20.
        sample_counts = Counter(row.learner_id for row in sample if row.passed)
        assert all(abs(sample_counts[position] - 600) < 80 for position in range(10))

    def test_sample_depends_on_seed_but_not_partitioning(self, results):
        sample = sorted(collect_rows(scores.moderation_sample(results)))
        assert (
            sorted(
                collect_rows(
                    scores.moderation_sample(results.repartition(5, F.hash("score")))
                )
            )
            == sample
        )
        assert sorted(collect_rows(scores.moderation_sample(results, seed=2))) != sample
