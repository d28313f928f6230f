"""Generate a small dataset with many edge cases. All values, including the corrupt ones, are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

EDGE_CASE_SCORES = [
    *(
        None,
        "",
        " ",
        "absent",
        "7e1",
        "71,5",
        "5.",
        "+",
        "--1",
        "５０",
        "50\n",
        "\t50",
        "NaN",
        "999.995",
        "1" * 60,
    ),
    *(
        "49.995",
        "49.99999999999999999999999",
        "50.004",
        " 50 ",
        "+.5",
        "-0.004",
        "-999.994",
        "0" * 50 + "61.5",
    ),
]
EDGE_CASE_DATES = [
    None,
    "",
    "2025",
    "2025-02-30",
    "0000-01-01",
    "2025-1-5",
    " 2025-01-05",
    "2025-01-05\n",
]
BATCHES = [-1, 0, *range(2, 13), 40]
INVALID_FRACTION = 0.25


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with large ids, ties, hot keys, near-duplicate keys, and more deliveries than fit in one validation pass."""
    rng = random.Random(seed)
    stored_tables = _generate_stored_tables(rng)
    return {
        **stored_tables,
        **_generate_feeds(rng, stored_tables),
        "imported_results": _generate_imported_results(rng, stored_tables),
    }


def _generate_stored_tables(rng: random.Random) -> dict[str, list[tuple]]:
    codes = ["m-b", "M-A", "M-Ä", "😀", "～", "", "M" * 20]
    modules = [
        (3 * i + 2, code, f"Module {i // 2}", ["Craft", "craft", ""][i % 3])
        for i, code in enumerate(codes)
    ]

    names = ["Ann Oak", "", "Oak, Ann", "Zoë 😀"]
    learners = [
        (2**40 + 5 * i if i % 2 else i - 3, f"L{i}", rng.choice(names))
        for i in range(160)
    ]
    learners += [
        (900 + i, code, "Ann Oak")
        for i, code in enumerate(["l1", " L1", "L1 ", "Ö7", "ö7", "", " "])
    ]

    assessments = []
    for i in range(70):
        assessment_date = date(2024, 5, 27) + timedelta(
            days=rng.choice([0, 0, 1, 6, 7, 34, 35, 126, 127, 218, 219])
        )
        score_thresholds = rng.choice(
            [(100, 50)] * 6 + [(30, 15), (600, 300.5), (0, 0), (40, 45), (-10, -20)]
        )
        name = "Shared" if i in (3, 4, 5) else f"Test {i}"
        assessments.append(
            (
                2**33 - 7 * i,
                rng.choice(modules[:6])[0],
                name,
                assessment_date,
                *score_thresholds,
            )
        )
    assessments[0] = (*assessments[0][:4], 100, 50)

    # Skew both keys: nearly every learner takes the first assessment, and the first learner takes nearly all of them.
    pairs = {(0, learner_idx) for learner_idx in range(5, len(learners))} | {
        (assessment_idx, 0) for assessment_idx in range(66)
    }
    pairs |= {(rng.randrange(60), rng.randrange(5, len(learners))) for _ in range(1100)}
    results = []
    for i, (assessment_idx, learner_idx) in enumerate(
        rng.sample(sorted(pairs), len(pairs))
    ):
        assessment_id, *_, max_score, pass_score = assessments[assessment_idx]
        typical_score = round(rng.uniform(0.2, 1) * max_score, 2)
        score = (
            20
            if assessment_idx == 9
            else rng.choice(
                [typical_score] * 8 + [max_score] * 3 + [pass_score, 0, -1, 999.99]
            )
        )
        passed = (score >= pass_score) != (rng.random() < 0.05)
        results.append(
            (2**35 + 3 * i, assessment_id, learners[learner_idx][0], score, passed)
        )
    return dict(
        learning_modules=modules,
        learners=learners,
        assessments=assessments,
        assessment_results=results,
    )


def _generate_feeds(
    rng: random.Random, stored_tables: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    module_codes = (
        [row[1] for row in stored_tables["learning_modules"]]
        + [f"N{i}" for i in range(14)]
        + ["M-A ", "m-a"]
    )
    learner_codes = [row[1] for row in stored_tables["learners"][-25:]]
    learner_codes += [code for i in range(12) for code in (f"K{i} ", f"K{i}", f"k{i}")]
    assessment_names = [
        "Shared",
        "Test 0",
        "Test 1",
        "Test 2",
        "test 2",
        *(f"New {i}" for i in range(16)),
    ]

    def generate_valid_assessment_fields() -> tuple[str, str, str]:
        assessment_date = rng.choice(["2025-01-31", "2024-02-29", "0001-01-01"])
        return (
            assessment_date,
            "100",
            rng.choice(["50", " 50.004", "49.995", "+100.00", ".5"]),
        )

    def generate_valid_score() -> str:
        return rng.choice([str(rng.randrange(101)), rng.choice(EDGE_CASE_SCORES[-8:])])

    def generate_batches(generate_valid_rows, corrupt_row) -> list[tuple]:
        rows = []
        for batch_no in rng.sample(BATCHES, len(BATCHES) - 1):
            batch_rows = generate_valid_rows()
            if rng.random() < INVALID_FRACTION:
                batch_rows += [
                    corrupt_row(rng.choice(batch_rows))
                    for _ in range(len(batch_rows) // 3 + 1)
                ]
            if rng.random() < INVALID_FRACTION:
                batch_rows += [rng.choice(batch_rows)] * rng.choice([1, 1, 150])
            for row in batch_rows:
                hours = rng.choice([0, 0, 1, 24, 720, 721, 2000])
                entered_at = datetime(2025, 3, 6, 23) + timedelta(
                    hours=hours, microseconds=rng.choice([0, 0, 1])
                )
                rows.append(
                    (*row, batch_no, None if rng.random() < 0.1 else entered_at)
                )
        return rng.sample(rows, len(rows))

    def make_row_corruptor(*values_by_column: list):
        def corrupt_row(row: tuple) -> tuple:
            column_idx = rng.randrange(len(values_by_column))
            return (
                *row[:column_idx],
                rng.choice(values_by_column[column_idx]),
                *row[column_idx + 1 :],
            )

        return corrupt_row

    invalid_codes = [None, "C" * 21]
    invalid_names = [None, "😀" * 101]
    pairs = [(name, code) for name in assessment_names for code in learner_codes]
    return {
        "staged_modules": generate_batches(
            lambda: [
                (code, rng.choice(["", "😀" * 100]), "Craft")
                for code in rng.sample(module_codes, 4)
            ],
            make_row_corruptor(invalid_codes, invalid_names, invalid_names),
        ),
        "staged_learners": generate_batches(
            lambda: [
                (code, rng.choice(["Ann Oak", "", 'Bo, "B"\\']))
                for code in rng.sample(learner_codes, 7)
            ],
            make_row_corruptor(invalid_codes, invalid_names),
        ),
        "staged_assessments": generate_batches(
            lambda: [
                (rng.choice(module_codes), name, *generate_valid_assessment_fields())
                for name in rng.choices(assessment_names, k=5)
            ],
            make_row_corruptor(
                invalid_codes,
                invalid_names,
                EDGE_CASE_DATES,
                EDGE_CASE_SCORES,
                EDGE_CASE_SCORES,
            ),
        ),
        "staged_results": generate_batches(
            lambda: [(*pair, generate_valid_score()) for pair in rng.sample(pairs, 70)],
            make_row_corruptor(invalid_names, invalid_codes, EDGE_CASE_SCORES),
        ),
    }


def _generate_imported_results(
    rng: random.Random, stored_tables: dict[str, list[tuple]]
) -> list[tuple]:
    rows = []
    for i in range(400):
        row = [
            i if rng.random() < 0.9 else 1,
            *rng.choice(stored_tables["assessment_results"])[1:],
        ]
        if rng.random() < 0.5:
            row[2] = rng.choice(stored_tables["learners"])[0]
        if rng.random() < 0.3:
            column_idx = rng.randrange(5)
            row[column_idx] = rng.choice([None, False if column_idx == 4 else 0])
        rows += [tuple(row)] * rng.choice([1] * 9 + [2])
    rows += [(None, None, None, None, None)] * 150 + [
        (7, stored_tables["assessments"][0][0], 0, 50, True)
    ] * 250
    return rng.sample(rows, len(rows))
