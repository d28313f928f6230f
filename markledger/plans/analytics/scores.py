"""Score distributions and rankings.

A score has fewer than 200,000 possible values. Exact ranks and quantiles are therefore computed from counts
per value, so no window partition holds all the results of a large module or assessment.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markledger.functions.metrics import (
    to_hundredths,
    pass_rate,
    percent_of,
    sum_points,
    is_passing_score,
    target_status,
    is_valid_score,
)
from markledger.operators.groups import with_running_sums
from markledger.operators.joins import lookup
from markledger.plans.facts import (
    replace_module_id_with_code,
    apply_per_learner,
    filter_valid_results,
    with_assessment,
)
from markledger.sources.data_folder import DataFolder
from markledger.sources.scratch import materialize

NUM_SCORE_BANDS = 10
INVALID_SCORE_BAND = -1
PASS_MARK_OFFSETS = (-10, -5, 0, 5, 10)


def module_score_quartiles(
    results: DataFrame, assessments: DataFrame, modules: DataFrame
) -> DataFrame:
    """Return each module's minimum and maximum scores, exact interpolated quartiles and sample standard deviation."""
    module_window = Window.partitionBy("module_id")
    score = F.col("score")
    frequency = F.col("count")
    result_count = F.col("result_count")
    histogram = (
        with_assessment(results, assessments, "module_id")
        .groupBy("module_id", "score")
        .count()
        .withColumns(
            {
                "up_to": F.sum(frequency).over(module_window.orderBy(score)),
                "result_count": F.sum(frequency).over(module_window),
                "mean": F.sum(score * frequency)
                .over(module_window)
                .cast("decimal(18,2)")
                / F.sum(frequency).over(module_window),
            }
        )
    )

    def quantile(probability: str) -> Column:
        position = (result_count - 1) * F.lit(Decimal(probability))
        lower = F.min(F.when(F.col("up_to") > F.floor(position), score))
        upper = F.min(F.when(F.col("up_to") > F.ceil(position), score))
        return (lower + (upper - lower) * (position % 1)).cast("decimal(7,4)")

    squared_deviations = F.sum(frequency * (score - F.col("mean")).cast("double") ** 2)
    metrics = histogram.groupBy("module_id", "result_count").agg(
        F.min(score).alias("lowest_score"),
        quantile("0.25").alias("lower_quartile"),
        quantile("0.50").alias("median_score"),
        quantile("0.75").alias("upper_quartile"),
        F.max(score).alias("highest_score"),
        F.sqrt(F.try_divide(squared_deviations, result_count - 1)).alias(
            "score_stddev"
        ),
    )
    return replace_module_id_with_code(metrics, modules)


def run_module_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact score distribution statistics for each module."""
    data = DataFolder(spark, data_dir)
    return module_score_quartiles(data.results, data.assessments, data.modules)


def module_score_bands(
    results: DataFrame, assessments: DataFrame, modules: DataFrame
) -> DataFrame:
    """Count each module's results in bands of 10% of the maximum score, including empty bands.

    Full marks fall in the top band, 9. Results with an invalid score fall in band -1.
    """
    score = F.col("score")
    max_score = F.col("max_score")
    band_index = F.least(
        F.call_function(
            "div", to_hundredths(score) * NUM_SCORE_BANDS, to_hundredths(max_score)
        ),
        F.lit(NUM_SCORE_BANDS - 1),
    )
    band = (
        F.when(is_valid_score(score, max_score), band_index)
        .otherwise(INVALID_SCORE_BAND)
        .cast("int")
    )
    counts = F.struct(
        F.count("*").alias("result_count"), F.count_if("passed").alias("passed_count")
    )

    def get_band_count(name: str) -> Column:
        return F.coalesce(F.try_element_at("bands", "band")[name], F.lit(0)).alias(name)

    metrics = (
        with_assessment(results, assessments, "module_id", "max_score")
        .groupBy("module_id", band.alias("band"))
        .agg(counts.alias("counts"))
        .groupBy("module_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "counts"))).alias(
                "bands"
            ),
            F.sum("counts.result_count").alias("module_results"),
        )
        .withColumn(
            "band",
            F.explode(
                F.sequence(F.lit(INVALID_SCORE_BAND), F.lit(NUM_SCORE_BANDS - 1))
            ),
        )
        .select(
            "module_id",
            "band",
            get_band_count("result_count"),
            get_band_count("passed_count"),
            percent_of(get_band_count("result_count"), F.col("module_results")).alias(
                "share_percent"
            ),
        )
    )
    return replace_module_id_with_code(metrics, modules)


def run_module_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of percentage scores for each module."""
    data = DataFolder(spark, data_dir)
    return module_score_bands(data.results, data.assessments, data.modules)


def pass_mark_what_if(
    results: DataFrame,
    assessments: DataFrame,
    modules: DataFrame,
    offsets: Sequence[int] = PASS_MARK_OFFSETS,
) -> DataFrame:
    """Regrade each module with its pass marks shifted by each of ``offsets``, in percent of the maximum score."""

    def aggregate_scenario(offset: int) -> Column:
        is_passing = is_passing_score(
            F.col("score"),
            F.col("pass_score") + F.col("max_score") * F.lit(Decimal(offset) / 100),
        )
        return F.struct(
            F.lit(offset).alias("shift_percent"),
            F.count("*").alias("result_count"),
            F.count_if(is_passing).alias("passed_count"),
            F.count_if(is_passing != F.col("passed")).alias("changed_results"),
        )

    # Aggregate all scenarios in a single pass, then explode only the totals into rows.
    metrics = (
        with_assessment(results, assessments, "module_id", "max_score", "pass_score")
        .groupBy("module_id")
        .agg(F.array(*map(aggregate_scenario, offsets)).alias("scenarios"))
        .select("module_id", F.inline("scenarios"))
        .select("*", pass_rate(), target_status())
    )
    return replace_module_id_with_code(metrics, modules)


def run_pass_mark_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which modules would meet the target under lower and higher pass marks."""
    data = DataFolder(spark, data_dir)
    return pass_mark_what_if(data.results, data.assessments, data.modules)


def module_top_learners(
    results: DataFrame,
    assessments: DataFrame,
    modules: DataFrame,
    learners: DataFrame,
    places: int = 10,
) -> DataFrame:
    """Return each module's top ``places`` learners by percentage of available marks, including ties."""

    def aggregate_by_module(df: DataFrame) -> DataFrame:
        return df.groupBy("module_id", "learner_id").agg(
            F.count("*").alias("result_count"),
            percent_of(
                sum_points(F.col("score")), sum_points(F.col("max_score"))
            ).alias("marks_percent"),
        )

    valid_results = filter_valid_results(results, assessments, "module_id")
    learner_scores = materialize(
        apply_per_learner(valid_results, results, aggregate_by_module), "shares"
    )
    rank_keys = ["module_id", "marks_percent"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("module_id").orderBy(F.desc("marks_percent"))
    )
    top_ranks = (
        learner_scores.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, (cumulative_count - F.col("count") + 1).alias("place"))
        .where(F.col("place") <= places)
        .join(modules.select("module_id", "module_code"), "module_id")
    )
    return (
        lookup(learner_scores, materialize(top_ranks, "podium"), rank_keys)
        .join(learners, "learner_id")
        .select(
            "module_code",
            "learner_code",
            "learner_name",
            "result_count",
            "marks_percent",
            "place",
        )
    )


def run_module_top_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten learners in each module."""
    data = DataFolder(spark, data_dir)
    return module_top_learners(
        data.results, data.assessments, data.modules, data.learners
    )


def result_standing(results: DataFrame) -> DataFrame:
    """Return each result's rank and percentile rank within its assessment. Tied scores share both values."""
    count_below, count_at_or_below, total_count = (
        F.col(f"results_{suffix}") for suffix in ("before", "through", "total")
    )
    running_counts = with_running_sums(
        results, "assessment_id", to_hundredths(F.col("score")), {"results": F.lit(1)}
    )
    return running_counts.select(
        "result_id",
        "assessment_id",
        "learner_id",
        "score",
        total_count.alias("field_size"),
        (total_count - count_at_or_below + 1).alias("place"),
        percent_of(count_below + count_at_or_below, total_count * 2).alias(
            "percentile_rank"
        ),
    )


def run_result_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank and percentile of every result within its assessment."""
    return result_standing(DataFolder(spark, data_dir).results)


def moderation_sample(
    results: DataFrame, sample_size: int = 3, seed: int = 1
) -> DataFrame:
    """Return a random sample of results for second marking, stratified by assessment and pass/fail status.

    Results are ordered by a seeded hash of their id, so the sample is deterministic. Spark also applies the
    ``draw_no`` limit before the shuffle, so even a very large assessment shuffles few rows.
    """
    stratum_cols = ["assessment_id", "passed"]
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), "result_id"), "result_id"
    )
    sampled = results.withColumn("draw_no", F.row_number().over(sample_window)).where(
        F.col("draw_no") <= sample_size
    )
    stratum_sizes = results.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_cols).select(
        *stratum_cols, "draw_no", "stratum_size", "result_id", "learner_id", "score"
    )


def run_moderation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to three passed and three failed results from every assessment."""
    return moderation_sample(DataFolder(spark, data_dir).results)
