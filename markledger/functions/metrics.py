"""Exact score and pass-rate metrics.

Reports first aggregate results into three additive totals that can be rolled up to coarser levels. Means,
rates and labels are derived from the totals last, to avoid double rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TARGET_PERCENT = 80
BELOW_TARGET = "Below target"
ON_TARGET = "On target"

TOTAL_COLUMNS = ("result_count", "score_sum", "passed_count")

# Floating-point tolerance for means of equal percentages. Distinct percentages differ by at least 10^-8.
ROUNDING_TOLERANCE = 1e-10


def result_totals() -> list[Column]:
    """Return aggregate expressions that compute ``TOTAL_COLUMNS`` from results."""
    return [
        F.count("*").alias("result_count"),
        sum_points(F.col("score")).alias("score_sum"),
        F.count_if("passed").alias("passed_count"),
    ]


def rollup_totals() -> list[Column]:
    """Return aggregate expressions that roll up ``TOTAL_COLUMNS`` from finer-grained groups."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def sum_points(points: Column) -> Column:
    """Sum scores or marks. A plain sum of decimal(5,2) would overflow after some 10^11 results."""
    return F.sum(points.cast("decimal(8,2)"))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide to 20 decimal places, returning null when the denominator is 0.

    This precision makes a later half-up cast to six places exact for any denominator below 10^14.
    ``F.avg`` is not exact: Spark averages low-precision decimals as doubles.
    """
    return F.try_divide(
        numerator.cast("decimal(22,6)"), denominator.cast("decimal(17,2)")
    )


def percent_of(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, rounded half-up to two decimal places."""
    return exact_ratio(part * 100, total).cast("decimal(5,2)")


def average_score() -> Column:
    """Compute the mean score from ``TOTAL_COLUMNS``, rounded half-up to six decimal places."""
    mean = exact_ratio(F.col("score_sum"), F.col("result_count"))
    return mean.cast("decimal(9,6)").alias("average_score")


def pass_rate() -> Column:
    """Compute the pass rate from ``TOTAL_COLUMNS``, as a percentage."""
    return percent_of(F.col("passed_count"), F.col("result_count")).alias(
        "pass_rate_percent"
    )


def target_status(
    target_percent: int | Column = TARGET_PERCENT,
    passed: str = "passed_count",
    results: str = "result_count",
) -> Column:
    """Compare the unrounded pass rate with a target. A rate that rounds up to 80.00 is still below 80."""
    is_below_target = F.col(passed) * 100 < F.col(results) * target_percent
    return F.when(is_below_target, BELOW_TARGET).otherwise(ON_TARGET).alias("status")


def is_passing_score(score: Column, pass_mark: Column) -> Column:
    """Check whether a score is at or above the pass mark. Return false if either is null."""
    return F.coalesce(score >= pass_mark, F.lit(False))


def is_valid_score(score: Column, max_score: Column) -> Column:
    """Check that ``max_score`` is positive and the score is between 0 and ``max_score``, inclusive."""
    return (max_score > 0) & score.between(0, max_score)


def score_percent(score: Column, max_score: Column) -> Column:
    """Return the score as a double-precision percentage of ``max_score``.

    Dividing integer hundredths ensures that equal ratios give the same double regardless of the assessment's scale.
    """
    return 100 * to_hundredths(score) / to_hundredths(max_score)


def score_percent_or_null(score: Column, max_score: Column) -> Column:
    """Return the score as a percentage of ``max_score``, or null if it fails ``is_valid_score``."""
    return F.when(is_valid_score(score, max_score), score_percent(score, max_score))


def to_hundredths(points: Column) -> Column:
    """Convert a score or mark to integer hundredths, which makes exact arithmetic several times faster."""
    return (points * 100).cast("long")


def clamp(
    value: Column, lower_bound: float | Column, upper_bound: float | Column
) -> Column:
    return F.greatest(F.lit(lower_bound), F.least(F.lit(upper_bound), value))
