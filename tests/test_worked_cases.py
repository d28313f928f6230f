"""Test job outputs against hand-calculated results for a small school dataset."""

from datetime import date
from decimal import Decimal

import pytest

from markledger.jobs import discover_jobs
from tests.builders import write_data_folder
from tests.comparison import assert_same_rows, collect_rows

JAN_10 = date(2024, 1, 10)
JAN_25 = date(2024, 1, 25)
MAR_01 = date(2024, 3, 1)
JUNE = date(2025, 6, 1)
BELOW, ON = "Below target", "On target"

TABLES = {
    "learning_modules": [
        (1, "W", "Welding", "Metal"),
        (2, "F", "Forging", "Metal"),
        (3, "C", "Carving", "Wood"),
    ],
    "learners": [
        (1, "ann", "Ann"),
        (2, "bo", "Bo"),
        (3, " Ann", "Ann"),
        (4, "cy", "Cy"),
    ],
    "assessments": [
        (10, 1, "Quiz", JAN_10, 100, 50),
        (11, 1, "Resit", MAR_01, 20, 10),
        (12, 2, "Quiz", JAN_25, 100, 50),
        (13, 1, "Planned", JUNE, 100, 50),
    ],
    "assessment_results": [
        (1, 10, 1, 45, False),
        (2, 11, 1, 21, True),
        (3, 12, 1, 50, False),
        (4, 11, 2, -1, False),
        (5, 12, 2, 40, False),
        (6, 11, 3, 9, True),
    ],
    "staged_assessments": [
        ("w ", "New", "2025-01-01", "100", "50", 2),
        (None, "New", "2025-01-01", "100", "50", 1),
    ],
    "staged_results": [
        ("Quiz", "ann", "49.995", 1),
        ("Quiz", "bo", "60", 1),
        ("Quiz", "bo", "absent", 1),
        ("Resit", "cy", None, 1),
        ("Resit", "cy", "12", 2),
        ("Resit", "BO", "5", 2),
        ("Oral", "BO", "5", 3),
    ],
    "imported_results": [
        (1, 10, 1, 5, True),
        (1, 11, 1, 5, True),
        (2, 10, 1, None, True),
        (3, 99, None, 5, True),
    ]
    + [(4, 12, 2, 5, False)],
}


def expected_what_if_rows(
    module_code: str,
    result_count: int,
    outcomes_by_shift: dict[int, tuple[int, int, str]],
) -> list[tuple]:
    return [
        (
            module_code,
            shift,
            result_count,
            pass_count,
            changed_count,
            Decimal(pass_rate),
            ON if pass_rate == "100" else BELOW,
        )
        for shift, (pass_count, changed_count, pass_rate) in outcomes_by_shift.items()
    ]


EXPECTED = {
    "learner_transcripts": [
        ("ann", "W", 2, 1, 33, 45, JAN_10, MAR_01, 21, True),
        ("ann", "F", 1, 0, 50, 50, JAN_25, JAN_25, 50, False),
        ("bo", "W", 1, 0, -1, -1, MAR_01, MAR_01, -1, False),
        ("bo", "F", 1, 0, 40, 40, JAN_25, JAN_25, 40, False),
        (" Ann", "W", 1, 1, 9, 9, MAR_01, MAR_01, 9, True),
    ],
    "learner_progress": [
        (1, JAN_10, 1, 1, 0, 45, None),
        (1, JAN_25, 1, 2, 0, Decimal("47.5"), 15),
        (1, MAR_01, 1, 3, 1, Decimal("38.666667"), 36),
        (2, JAN_25, 1, 1, 0, 40, None),
        (2, MAR_01, 1, 2, 0, Decimal("19.5"), 36),
        (3, MAR_01, 1, 1, 1, 9, None),
    ],
    "recovery_after_failure": [("W", 2, 1, 1, 51), ("F", 2, 0, 0, None)],
    "cohort_retention": [
        (date(2024, 1, 1), 0, 2, 2, 100, 0),
        (date(2024, 1, 1), 2, 2, 2, 100, 50),
        (MAR_01, 0, 1, 1, 100, 100),
    ],
    "modules_failed_together": [(2, "F", "W", None, 2, 1.0)],
    "comparable_assessment_groups": [
        (10, 1, 10, 2),
        (11, 1, 10, 2),
        (12, 2, 12, 1),
        (13, 1, 13, 1),
    ],
    "topic_rollup": [
        ("module", "Metal", "W", 4, 3, Decimal("18.5"), 2, 50),
        ("module", "Metal", "F", 2, 2, 45, 0, 0),
        ("topic", "Metal", None, 6, 3, Decimal("27.333333"), 2, Decimal("33.33")),
        ("total", None, None, 6, 3, Decimal("27.333333"), 2, Decimal("33.33")),
    ],
    "assessment_kpis": [
        (10, "Quiz", JAN_10, "W", 1, 45, 0, BELOW, -50),
        (
            11,
            "Resit",
            MAR_01,
            "W",
            3,
            Decimal("9.666667"),
            Decimal("66.67"),
            BELOW,
            Decimal("16.67"),
        ),
        (12, "Quiz", JAN_25, "F", 2, 45, 0, BELOW, 0),
    ],
    "pass_mark_what_if": [
        *expected_what_if_rows(
            "W",
            4,
            {
                -10: (3, 1, "75"),
                -5: (3, 1, "75"),
                **dict.fromkeys([0, 5, 10], (1, 1, "25")),
            },
        ),
        *expected_what_if_rows(
            "F", 2, {-10: (2, 2, "100"), -5: (1, 1, "50"), 0: (1, 1, "50")}
        ),
        *expected_what_if_rows("F", 2, dict.fromkeys([5, 10], (0, 0, "0"))),
    ],
    "lookalike_learner_codes": [
        (1, "ann", "ann", 1, 3, 1),
        (3, " Ann", "ann", 1, 1, 1),
    ],
    "audit_stored_scores": [
        (2, "above_maximum", 11, 1, 21, 20, 10),
        (3, "failed_despite_mark", 12, 1, 50, 100, 50),
        (4, "negative_score", 11, 2, -1, 20, 10),
        (6, "passed_below_mark", 11, 3, 9, 20, 10),
    ],
    "ambiguous_assessment_names": [("Quiz", 2, 2, JAN_10, JAN_25, 3, 3)],
    "entities_without_results": [
        ("learner", 4, "cy"),
        ("assessment", 13, "Planned"),
        ("module", 3, "C"),
    ],
    "unmatched_staged_keys": [
        ("module_code", "w ", 1, 2, True),
        ("assessment_name", "Oral", 1, 3, False),
        ("learner_code", "BO", 2, 2, True),
    ],
    "result_load_dry_run": [
        (1, 4, 0, 4, 3, 1, 1, 2, False),
        (2, 2, 1, 0, 1, 0, 0, 0, True),
        (3, 1, 1, 0, 0, 0, 0, 0, True),
    ],
    "skipped_score_conflicts": [
        (1, 10, 1, 45, 1, 50, 50, False),
        (5, 12, 2, 40, 1, 60, 60, True),
    ],
    "constraint_audit": [
        (rule, 5, violation_count, violation_count == 0)
        for rule, violation_count in {
            "primary_key": 2,
            "assessment_id_filled": 0,
            "learner_id_filled": 1,
            "score_filled": 1,
            "passed_filled": 0,
            "unique_pair": 2,
            "assessment_exists": 1,
            "learner_exists": 0,
            "all_rules": 4,
        }.items()
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("school"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, folder, name):
    assert_same_rows(collect_rows(discover_jobs()[name](spark, folder)), EXPECTED[name])
