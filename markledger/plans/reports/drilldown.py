"""The module report at other grains: by assessment, by topic, by month and against other targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markledger.functions.metrics import (
    average_score,
    pass_rate,
    percent_of,
    rollup_totals,
    result_totals,
    target_status,
)
from markledger.operators.joins import lookup
from markledger.operators.sizing import materialize_unless_small
from markledger.plans.facts import (
    assessment_totals,
    apply_per_learner,
    module_totals,
    month_start,
    with_assessment,
)
from markledger.sources.data_folder import DataFolder
from markledger.sources.scratch import materialize

TARGET_LEVELS = (("minimum", 70), ("standard", 80), ("stretch", 90))


def assessment_kpis(
    results: DataFrame, assessments: DataFrame, modules: DataFrame
) -> DataFrame:
    """Compute each assessment's KPIs and the percentage-point gap between its pass rate and its module's."""
    totals = materialize(assessment_totals(results, assessments), "assessment-totals")
    module_rates = (
        totals.groupBy("module_id")
        .agg(*rollup_totals())
        .join(modules, "module_id")
        .select("module_id", "module_code", pass_rate().alias("module_rate"))
    )
    return lookup(
        totals, materialize_unless_small(module_rates, "module-rates"), "module_id"
    ).select(
        "assessment_id",
        "assessment_name",
        "assessment_date",
        "module_code",
        "result_count",
        average_score(),
        pass_rate(),
        target_status(),
        (pass_rate() - F.col("module_rate"))
        .cast("decimal(5,2)")
        .alias("gap_to_module"),
    )


def run_assessment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report KPIs per assessment to show which ones bring a module below its target."""
    data = DataFolder(spark, data_dir)
    return assessment_kpis(data.results, data.assessments, data.modules)


def topic_rollup(
    results: DataFrame, assessments: DataFrame, modules: DataFrame
) -> DataFrame:
    """Compute KPIs and exact distinct learner counts at each ``level``: module, topic and total.

    For the topic and total counts, each learner is attributed to one module per topic and one module overall.
    This makes the distinct counts additive, so all three levels share one shuffle of the results.
    """
    previous_topic = F.lag("topic_area").over(
        Window.partitionBy("learner_id").orderBy("topic_area")
    )

    def aggregate_learner_modules(df: DataFrame) -> DataFrame:
        totals = df.groupBy("learner_id", "module_id").agg(*result_totals())
        with_topic = lookup(
            totals, modules.select("module_id", "topic_area"), "module_id"
        )
        return with_topic.withColumn("topic_before", previous_topic)

    per_module = (
        apply_per_learner(
            with_assessment(results, assessments, "module_id"),
            results,
            aggregate_learner_modules,
        )
        .groupBy("module_id")
        .agg(
            *rollup_totals(),
            F.count("*").alias("module"),
            F.count_if(~F.col("topic_area").eqNullSafe(F.col("topic_before"))).alias(
                "topic"
            ),
            F.count_if(F.col("topic_before").isNull()).alias("total"),
        )
        .join(modules, "module_id")
    )
    levels = ["module", "topic", "total"]
    level_index = F.bit_count(F.grouping_id())
    learner_count = F.array(*map(F.sum, levels))[level_index]
    return (
        per_module.rollup("topic_area", "module_code")
        .agg(
            F.lit(levels)[level_index].alias("level"),
            learner_count.alias("learner_count"),
            *rollup_totals(),
        )
        .select(
            "level",
            "topic_area",
            "module_code",
            "result_count",
            "learner_count",
            average_score(),
            "passed_count",
            pass_rate(),
        )
    )


def run_topic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report KPIs and distinct learner counts per module, per topic area and overall."""
    data = DataFolder(spark, data_dir)
    return topic_rollup(data.results, data.assessments, data.modules)


def module_monthly_trend(
    results: DataFrame,
    assessments: DataFrame,
    modules: DataFrame,
    rolling_months: int = 3,
) -> DataFrame:
    """Compute each module's monthly pass rate, month-over-month change, and rolling rate against the target.

    Windows use calendar months: the change is null after a month with no results, and such gaps do not
    extend the rolling window.
    """
    month_window = Window.partitionBy("module_id").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    rolling_window = month_window.rangeBetween(1 - rolling_months, 0)
    previous_rate = F.max("pass_rate_percent").over(month_window.rangeBetween(-1, -1))
    return (
        assessment_totals(results, assessments)
        .groupBy("module_id", month_start())
        .agg(*rollup_totals())
        .select("*", pass_rate())
        .withColumns(
            {
                "change_points": (F.col("pass_rate_percent") - previous_rate).cast(
                    "decimal(5,2)"
                ),
                "span_passes": F.sum("passed_count").over(rolling_window),
                "span_results": F.sum("result_count").over(rolling_window),
            }
        )
        .join(modules, "module_id")
        .select(
            "module_code",
            "month_start",
            "result_count",
            "pass_rate_percent",
            "change_points",
            percent_of(F.col("span_passes"), F.col("span_results")).alias(
                "rolling_rate_percent"
            ),
            target_status(passed="span_passes", results="span_results"),
        )
    )


def run_module_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly pass rate trend for each module."""
    data = DataFolder(spark, data_dir)
    return module_monthly_trend(data.results, data.assessments, data.modules)


def module_target_levels(
    results: DataFrame,
    assessments: DataFrame,
    modules: DataFrame,
    targets: Sequence[tuple[str, int]] = TARGET_LEVELS,
) -> DataFrame:
    """Compare each module with each target, counting the failures that would need to be passes to meet it.

    Args:
        targets: Literal rows of ``(target_name, target_percent)``.
    """
    target_rows = F.array(
        *(F.struct(F.lit(name), F.lit(percent)) for name, percent in targets)
    )
    shortfall = F.col("target_percent") * F.col("result_count") - 100 * F.col(
        "passed_count"
    )
    passes_needed = F.call_function(
        "div", F.greatest(shortfall, F.lit(0)) + 99, F.lit(100)
    )
    return (
        module_totals(results, assessments)
        .join(modules, "module_id")
        .select(
            "*",
            F.inline(
                target_rows.cast(
                    "array<struct<target_name string, target_percent int>>"
                )
            ),
        )
        .select(
            "module_code",
            "target_name",
            "target_percent",
            "result_count",
            "passed_count",
            target_status(F.col("target_percent")),
            passes_needed.alias("passes_short"),
        )
    )


def run_module_target_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each module's pass rate with the minimum, standard and stretch targets."""
    data = DataFolder(spark, data_dir)
    return module_target_levels(data.results, data.assessments, data.modules)
