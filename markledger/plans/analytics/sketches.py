"""Approximate analytics using fixed-size, mergeable sketches to avoid shuffling every learner or name."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.functions.metrics import clamp
from markledger.operators.numbering import assign_sequential_ids
from markledger.plans.facts import (
    replace_module_id_with_code,
    month_start,
    with_assessment,
)
from markledger.sources.data_folder import DataFolder
from markledger.sources.editions import VersionStore
from markledger.sources.scratch import create_scratch_folder

# 2 ** 15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
HLL_PRECISION_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILE_PERCENTS = (10, 25, 50, 75, 90)
# Number of input partitions whose sketches are merged in one task.
MERGE_FAN_IN = 1000


def build_monthly_learner_sketches(
    results: DataFrame, assessments: DataFrame, modules: DataFrame
) -> DataFrame:
    """Return the exact ``result_count`` and a HyperLogLog sketch of ``learners`` per module and month."""
    sketches = (
        with_assessment(results, assessments, "module_id", month_start())
        .groupBy("module_id", "month_start")
        .agg(
            F.count("*").alias("result_count"),
            F.hll_sketch_agg("learner_id", HLL_PRECISION_BITS).alias("learners"),
        )
    )
    return replace_module_id_with_code(sketches, modules)


def approx_active_learners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct learners per module and month, per module, per month and overall, using only the sketches."""
    level = F.lit(["module_month", "module", "month", "total"])[F.grouping_id()]
    return (
        sketches.cube("module_code", "month_start")
        .agg(
            level.alias("level"),
            F.sum("result_count").alias("result_count"),
            F.hll_sketch_estimate(F.hll_union_agg("learners")).alias(
                "learner_estimate"
            ),
        )
        .select(
            "level", "module_code", "month_start", "result_count", "learner_estimate"
        )
    )


def run_approx_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one learner sketch per module and month, then estimate active learners from the sketches."""
    data = DataFolder(spark, data_dir)
    sketch_store = VersionStore(
        spark, create_scratch_folder(spark, "learner-summaries").path
    )
    sketch_store.replace(
        build_monthly_learner_sketches(data.results, data.assessments, data.modules)
    )
    return approx_active_learners(sketch_store.newest())


def approx_module_overlap(
    results: DataFrame, assessments: DataFrame, modules: DataFrame
) -> DataFrame:
    """Estimate the size of the learner union and intersection for each pair of modules with results.

    Results are first aggregated into one sketch per module. Each pair is one output row, so the number
    of pairs depends on the number of modules, not on the number of learners or results.
    """
    sketches = (
        with_assessment(results, assessments, "module_id")
        .groupBy("module_id")
        .agg(F.hll_sketch_agg("learner_id", HLL_PRECISION_BITS).alias("learners"))
        .withColumn("size", F.hll_sketch_estimate("learners"))
    )
    indexed = assign_sequential_ids(
        replace_module_id_with_code(sketches, modules), "number", ["module_code"]
    )
    sketches_a, sketches_b = (
        indexed.toDF(*(f"{name}_{suffix}" for name in indexed.columns))
        for suffix in "ab"
    )

    size_a = F.col("size_a")
    size_b = F.col("size_b")
    union_size = F.col("either_estimate")
    raw_union_size = F.hll_sketch_estimate(F.hll_union("learners_a", "learners_b"))
    return (
        sketches_b.where(F.col("number_b") > 1)
        .repartition(results.sparkSession.sparkContext.defaultParallelism, "number_b")
        .withColumn("number_a", F.explode(F.sequence(F.lit(1), F.col("number_b") - 1)))
        .join(sketches_a, "number_a")
        .withColumn(
            "either_estimate",
            clamp(raw_union_size, F.greatest(size_a, size_b), size_a + size_b),
        )
        .select(
            "module_code_a",
            "module_code_b",
            union_size,
            (size_a + size_b - union_size).alias("shared_estimate"),
        )
    )


def run_approx_module_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many learners each pair of modules shares, for timetabling."""
    data = DataFolder(spark, data_dir)
    return approx_module_overlap(data.results, data.assessments, data.modules)


def approx_score_quantiles(
    results: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Return approximate score percentiles per assessment. Every estimate is an observed score."""
    estimates = F.percentile_approx(
        "score", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        results.groupBy("assessment_id")
        .agg(
            F.count("*").alias("result_count"),
            F.map_from_arrays(F.lit(list(percents)), estimates).alias("scores"),
        )
        .select(
            "assessment_id",
            "result_count",
            F.explode("scores").alias("quantile_percent", "score_estimate"),
        )
        .select("assessment_id", "quantile_percent", "result_count", "score_estimate")
    )


def run_approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each assessment's score percentiles, as a basis for grade boundaries."""
    return approx_score_quantiles(DataFolder(spark, data_dir).results)


def approx_frequent_assessments(
    staged_results: DataFrame, support: float = 0.001
) -> DataFrame:
    """Return every assessment name with a frequency of at least ``support``, and none below half of that.

    Frequency is relative to the rows with a non-null name. Each group of input partitions is aggregated
    into a frequent-items sketch, and the top-k counts are summed across sketches. A sketch's error from
    miscounted or omitted names is under ``support / 4`` of its rows, so filtering at ``0.75 * support``
    satisfies both guarantees.
    """
    top_k = math.ceil(10 / support)
    max_items_tracked = math.ceil(40 / support)
    named_results = staged_results.where(F.col("assessment_name").isNotNull())
    return (
        named_results.groupBy(F.floor(F.spark_partition_id() / MERGE_FAN_IN))
        .agg(
            F.expr(
                f"approx_top_k(assessment_name, {top_k}, {max_items_tracked})"
            ).alias("leading")
        )
        .select(F.inline("leading").alias("assessment_name", "rows"))
        .groupBy("assessment_name")
        .agg(F.sum("rows").alias("row_estimate"))
        .withColumn("total_rows", named_results.agg(F.count("*")).scalar())
        .where(F.col("row_estimate") >= 0.75 * support * F.col("total_rows"))
    )


def run_approx_busiest_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent assessment names in the results feed."""
    return approx_frequent_assessments(DataFolder(spark, data_dir).staged_results)
