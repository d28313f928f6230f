"""Compare estimates with exact results, using tables large enough to fill the sketches to capacity."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from markledger.plans.analytics import sketches
from tests.builders import SchoolFixture
from tests.comparison import collect_rows

# Assessment ID -> (module ID, assessment date, IDs of the learners who took it).
AUDIENCES = {
    1: (1, "2024-01-31", range(150_000)),
    2: (1, "2024-02-01", range(100_000, 200_000)),
    3: (2, "2024-01-01", range(0, 300_000, 3)),
    4: (3, "2024-02-29", range(-3, 0)),
    5: (10, "2024-02-29", range(5, 6)),
}


@pytest.fixture
def tables(spark):
    school = SchoolFixture(
        spark,
        [],
        {
            **{assessment_id: row[:2] for assessment_id, row in AUDIENCES.items()},
            6: (4,),
        },
    )
    results_sql = " UNION ALL ".join(
        f"SELECT {assessment_id}L AS assessment_id, id AS learner_id FROM range({ids.start}, {ids.stop}, {ids.step})"
        for assessment_id, (_, _, ids) in AUDIENCES.items()
    )
    return spark.sql(results_sql), school.assessments, school.modules


def test_estimates_distinct_active_learners_at_every_grouping_level(tables):
    groups = defaultdict(list)
    for module, day, learner_ids in AUDIENCES.values():
        code, month = f"M{module}", f"{day[:7]}-01"
        groups["module_month", code, month] += learner_ids
        groups["module", code, None] += learner_ids
        groups["month", None, month] += learner_ids
        groups["total", None, None] += learner_ids

    estimates = collect_rows(
        sketches.approx_active_learners(
            sketches.build_monthly_learner_sketches(*tables)
        )
    )
    assert len(estimates) == len(groups)
    for level, code, month, result_count, estimate in estimates:
        learner_ids = groups[level, code, month and month.isoformat()]
        assert result_count == len(learner_ids)
        assert estimate == pytest.approx(len(set(learner_ids)), rel=0.03)


def test_estimates_overlap_for_every_pair_of_modules_with_results(tables):
    module_learners = defaultdict(set)
    for module, _, learner_ids in AUDIENCES.values():
        module_learners[f"M{module}"].update(learner_ids)

    overlaps = sorted(collect_rows(sketches.approx_module_overlap(*tables)))
    assert [row[:2] for row in overlaps] == list(
        itertools.combinations(sorted(module_learners), 2)
    )
    for left, right, union, intersection in overlaps:
        exact_union = len(module_learners[left] | module_learners[right])
        assert 0 <= intersection <= union == pytest.approx(exact_union, rel=0.03)
        assert intersection == pytest.approx(
            len(module_learners[left] & module_learners[right]), abs=0.03 * exact_union
        )


def test_quantiles_are_observed_scores_within_rank_error(spark):
    results_df = spark.range(200_000, numPartitions=6).selectExpr(
        "CASE WHEN id = 0 THEN 0 WHEN id < 8 THEN 1 WHEN id < 500 THEN 2 ELSE 3 END AS assessment_id",
        "CAST(if(id % 4 = 0, 50, hash(id) % 99999 / 100) AS decimal(5,2)) AS score",
    )
    scores_by_assessment = defaultdict(list)
    for assessment_id, score in collect_rows(results_df):
        scores_by_assessment[assessment_id].append(score)

    estimates = sorted(collect_rows(sketches.approx_score_quantiles(results_df)))
    assert [row[:2] for row in estimates] == list(
        itertools.product(range(4), sketches.QUANTILE_PERCENTS)
    )
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for assessment_id, percent, count, estimate in estimates:
        scores = np.array(scores_by_assessment[assessment_id])
        assert count == len(scores) and estimate in scores
        assert (scores < estimate).sum() <= (percent / 100 + 0.005) * count + 1
        assert (scores <= estimate).sum() >= (percent / 100 - 0.005) * count - 1


@pytest.mark.parametrize("fan_in", [1000, 2])
def test_finds_frequent_assessments_in_long_tailed_data(
    spark, as_if_large, monkeypatch, fan_in
):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", fan_in)
    staged_df = spark.range(900_000, numPartitions=6).selectExpr(
        """CASE WHEN id % 9 = 0 THEN NULL WHEN id % 9 < 3 THEN 'all staff' WHEN id % 1125 = 4 THEN ''
                WHEN id % 2259 = 5 THEN 'too rare' WHEN id < 1300 THEN 'early burst' ELSE string(id) END
           AS assessment_name"""
    )
    counts = Counter(name for (name,) in collect_rows(staged_df) if name is not None)
    total = counts.total()
    assert counts[""] == total / 1000 and counts["too rare"] < total / 2000

    frequent = collect_rows(sketches.approx_frequent_assessments(staged_df))
    assert {(name, n_rows) for name, _, n_rows in frequent} == {
        ("all staff", total),
        ("", total),
        ("early burst", total),
    }
    assert all(
        abs(estimate - counts[name]) <= total / 4000 for name, estimate, _ in frequent
    )
