import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from markledger import model
from markledger.functions import conversions, metrics, text
from markledger.sources.inline import inline_table
from markledger.spec import Field
from tests.awkward_data import EDGE_CASE_SCORES
from tests.comparison import collect_rows


def apply_functions(spark, values, *functions):
    """Apply each column function to each string, returning rows (or scalars for a single function)."""
    df = inline_table(spark, [(value,) for value in values], "value string")
    outputs = collect_rows(
        df.select(*(function(F.col("value")) for function in functions))
    )
    return outputs if len(functions) > 1 else [output for (output,) in outputs]


def round_half_up(value: Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value > 0 else -unscaled).scaleb(-places)


def parse_exact_score(raw_score: str | None) -> Fraction | None:
    if raw_score is None or not re.fullmatch(
        r"[+-]?[0-9]*[.]?[0-9]+", raw_score.strip(" ")
    ):
        return None
    value = Fraction(Decimal(raw_score))
    return value if abs(round_half_up(value, 2)) < 1000 else None


BOUNDARY_SCORES = st.from_regex(
    r"[+-]?0*(49|50|0|999)?\.[09]{0,45}[0-9]{1,3} ?", fullmatch=True
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        BOUNDARY_SCORES | st.text("0159.+- e,", max_size=8), min_size=30, max_size=60
    )
)
def test_score_casting_and_grading_match_exact_arithmetic(spark, raw_scores):
    raw_scores = [
        *raw_scores,
        *EDGE_CASE_SCORES,
        "49." + "9" * 3000,
        "-0." + "0" * 3000 + "1",
        "9" * 4000 + "x",
    ]
    outputs = apply_functions(
        spark,
        raw_scores,
        lambda value: conversions.cast_to_field_type(value, model.SCORE),
        lambda value: metrics.is_passing_score(
            conversions.to_unrounded_decimal(value), F.lit(Decimal("50.00"))
        ),
        lambda value: metrics.is_passing_score(
            conversions.to_unrounded_decimal(value), F.lit(Decimal("0.00"))
        ),
    )
    for value, output in zip(raw_scores, outputs):
        exact = parse_exact_score(value)
        if exact is None:
            assert output[0] is None, value
        else:
            assert output == (round_half_up(exact, 2), exact >= 50, exact >= 0), value


def test_to_date_accepts_only_valid_dates_in_strict_iso_format(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025",
        "2025-3-4",
        " 2025-03-04",
        "2025-03-04\n",
        "2025-03-04T09:00",
        "",
    ]
    expected = [date.fromisoformat(day) for day in valid] + [None] * len(invalid)
    assert apply_functions(spark, valid + invalid, conversions.to_date) == expected


def test_to_flag_parses_numeric_and_boolean_literals(spark):
    flags = apply_functions(
        spark, ["1", "0", " TRUE", "false", "2", "yes", "", None], conversions.to_flag
    )
    assert flags == [True, False, True, False, None, None, None, None]


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        (
            model.LEARNER_CODE,
            {"😀" * 20: None, "x" * 20 + " ": "too_long", "": None, None: None},
        ),
        (
            model.SCORE,
            {
                "999.994": None,
                "999.995": "out_of_range",
                "9" * 60: "out_of_range",
                "": "not_a_number",
            },
        ),
        (
            model.ASSESSMENT_DATE,
            {"2025-01-31": None, "14.03.2025": "not_a_date", None: None},
        ),
        (model.PASSED, {"1": None, "maybe": "not_a_flag"}),
        (
            Field("id", LongType()),
            {" -7": None, "7.0": "not_a_number", "9" * 20: "out_of_range"},
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_type_errors_report_reason_codes(spark, field, expected):
    assert apply_functions(
        spark, expected, lambda value: conversions.type_error_reason(value, field)
    ) == list(expected.values())


def compute_metrics(spark, totals):
    df = inline_table(
        spark,
        totals,
        "result_count bigint, score_sum decimal(28,2), passed_count bigint",
    )
    return collect_rows(
        df.select(metrics.average_score(), metrics.pass_rate(), metrics.target_status())
    )


@st.composite
def totals(draw):
    count = draw(st.integers(1, 200) | st.integers(1, 9 * 10**12))
    return (
        count,
        Decimal(draw(st.integers(-99999 * count, 99999 * count))) / 100,
        draw(st.integers(0, count)),
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(totals(), min_size=30, max_size=60))
def test_means_and_rates_are_exact_for_trillions_of_results(spark, rows):
    # The last mean is 2.5e-19 below a rounding tie at six decimal places.
    rows = [*rows, (2 * 10**12 + 1, Decimal(10**6), 0)]
    for (count, score_sum, passed_count), actual in zip(
        rows, compute_metrics(spark, rows)
    ):
        rate = Fraction(100 * passed_count, count)
        status = "Below target" if rate < 80 else "On target"
        assert actual == (
            round_half_up(Fraction(score_sum) / count, 6),
            round_half_up(rate, 2),
            status,
        )


def test_score_percent_is_identical_for_equal_ratios(spark):
    scores = [
        (Decimal(score), Decimal(max_score))
        for score, max_score in [("0.10", "0.30"), ("20", "60"), ("1.11", "3.33")]
    ]
    df = inline_table(spark, scores, "score decimal(5,2), max_score decimal(5,2)")
    assert set(
        collect_rows(
            df.select(metrics.score_percent(F.col("score"), F.col("max_score")))
        )
    ) == {(100 / 3,)}


def test_key_normalisation_changes_only_case_and_spaces(spark):
    assert apply_functions(spark, [" ÄB\t  "], text.caseless_key, text.plain_key) == [
        (" äb\t", "äb\t")
    ]


def test_name_normalisation_ignores_word_order_accents_and_punctuation(spark):
    # Three spellings of the same synthetic name.
    spellings = ["Zoë D'Ørn", "DORN,  zoe", "Zoë D’orn"]
    assert apply_functions(spark, [*spellings, " - "], text.name_words) == [
        ["dorn", "zoe"]
    ] * 3 + [[]]


def test_typo_hashes_match_one_edit_but_not_two(spark):
    words = ["miller", "miler", "millre", "muller", "mullar", "ann", "anna"]
    hashes = dict(
        zip(
            words,
            map(
                set,
                apply_functions(spark, words, lambda word: text.typo_hashes(word, 5)),
            ),
        )
    )
    assert [word for word in words if hashes[word] & hashes["miller"]] == words[:4]
    assert not hashes["ann"] & hashes["anna"]
