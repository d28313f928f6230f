"""Relationships among assessments and modules, based on shared learners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.functions.metrics import ROUNDING_TOLERANCE, clamp
from markledger.operators.components import connected_components
from markledger.operators.groups import with_group_totals
from markledger.operators.joins import HotKeys, lookup
from markledger.operators.pair_sums import pair_counts, pair_moments
from markledger.plans.facts import (
    replace_module_id_with_code,
    apply_per_learner,
    filter_valid_results,
    with_assessment,
)
from markledger.sources.data_folder import DataFolder
from markledger.sources.scratch import materialize


def _pearson_correlation(
    co_moment: Column, second_moments: list[Column], ranges: list[Column]
) -> Column:
    """Return the Pearson correlation coefficient, or null if either variable is constant.

    Constant variables are detected by range, because the variance from one differing learner shrinks as the
    sample grows.
    """
    coefficient = co_moment / F.sqrt(second_moments[0] * second_moments[1])
    return F.when(F.least(*ranges) > ROUNDING_TOLERANCE, clamp(coefficient, -1.0, 1.0))


def assessment_discrimination(
    results: DataFrame, assessments: DataFrame, min_results: int = 10
) -> DataFrame:
    """Correlate each assessment's percentage scores with the same learners' means on their other assessments.

    A value near or below 0 means that strong learners do no better on the assessment than weak ones.
    """
    aggregations = {"percent_sum": F.sum("percent"), "result_count": F.count("*")}
    hot_keys = HotKeys(results, "learner_id")
    leave_one_out_mean = (F.col("percent_sum") - F.col("percent")) / (
        F.col("result_count") - 1
    )
    variables = [F.col("percent"), leave_one_out_mean]
    ranges = [F.max(variable) - F.min(variable) for variable in variables]
    discrimination = _pearson_correlation(
        F.covar_pop(*variables), [*map(F.var_pop, variables)], ranges
    )
    return (
        with_group_totals(
            filter_valid_results(results, assessments),
            ["learner_id"],
            aggregations,
            hot_keys,
        )
        .where(F.col("result_count") > 1)
        .groupBy("assessment_id")
        .agg(
            F.count("*").alias("compared_results"),
            discrimination.alias("discrimination"),
        )
        .where(F.col("compared_results") >= min_results)
    )


def run_assessment_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each assessment distinguishes strong learners from weak ones."""
    data = DataFolder(spark, data_dir)
    return assessment_discrimination(data.results, data.assessments)


def module_score_correlation(
    results: DataFrame,
    assessments: DataFrame,
    modules: DataFrame,
    min_learners: int = 30,
) -> DataFrame:
    """Correlate learners' mean percentage scores for each pair of modules, over the learners who took both."""

    def collect_module_means(df: DataFrame) -> DataFrame:
        module_means = df.groupBy("learner_id", "module_id").agg(
            F.avg("percent").alias("level")
        )
        return module_means.groupBy("learner_id").agg(
            F.collect_list(F.struct("module_id", "level")).alias("lines")
        )

    transcripts = (
        apply_per_learner(
            filter_valid_results(results, assessments, "module_id"),
            results,
            collect_module_means,
        )
        .where(F.size("lines") > 1)
        .select("lines.module_id", "lines.level")
    )
    pairs = pair_moments(transcripts, "module_id", "level").where(
        F.col("basket_count") >= min_learners
    )
    for suffix in "ab":
        pairs = replace_module_id_with_code(
            pairs, modules, f"item_{suffix}", f"code_{suffix}"
        )

    ranges = [F.col(f"high_{suffix}") - F.col(f"low_{suffix}") for suffix in "ab"]
    module_stats = [
        F.struct(
            F.col(f"code_{suffix}").alias("code"), F.col(f"mean_{suffix}").alias("mean")
        )
        for suffix in "ab"
    ]
    first = F.least(*module_stats)
    second = F.greatest(*module_stats)
    return pairs.select(
        first["code"].alias("module_code_a"),
        second["code"].alias("module_code_b"),
        F.col("basket_count").alias("shared_learners"),
        first["mean"].alias("mean_percent_a"),
        second["mean"].alias("mean_percent_b"),
        _pearson_correlation(
            F.col("products"), [F.col("squares_a"), F.col("squares_b")], ranges
        ).alias("correlation"),
    )


def run_module_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how learner performance correlates between modules."""
    data = DataFolder(spark, data_dir)
    return module_score_correlation(data.results, data.assessments, data.modules)


def modules_failed_together(
    results: DataFrame,
    assessments: DataFrame,
    modules: DataFrame,
    support_denominator: int = 1000,
) -> DataFrame:
    """Find frequent itemsets of two or three modules failed by the same learners.

    An itemset is frequent if at least two learners, and at least ``1 / support_denominator`` of learners with any
    failure, failed all its modules. ``lift`` is the ratio of the observed count to the count expected if failures
    were independent. Apriori pruning counts a triple only if all three of its pairs are frequent, which never
    discards a frequent triple.
    """
    baskets = materialize(
        with_assessment(results.where(~F.col("passed")), assessments, "module_id")
        .groupBy("learner_id")
        .agg(F.collect_set("module_id").alias("failed"))
        .select("failed"),
        "baskets",
    )
    failing_learner_count = baskets.count()
    is_frequent = (F.col("basket_count") >= 2) & (
        F.col("basket_count") * support_denominator >= failing_learner_count
    )
    pairs = materialize(
        pair_counts(baskets.where(F.size("failed") > 1), "failed").where(is_frequent),
        "pairs",
    )
    itemsets = pairs.unionByName(
        _count_triples(baskets, pairs).where(is_frequent), allowMissingColumns=True
    )

    module_support = (
        baskets.select(F.explode("failed").alias("module_id"))
        .groupBy("module_id")
        .count()
        .join(modules, "module_id")
        .select("module_id", "module_code", F.col("count") / failing_learner_count)
    )
    for suffix in "abc":
        itemsets = itemsets.join(
            module_support.toDF(f"item_{suffix}", f"code_{suffix}", f"share_{suffix}"),
            f"item_{suffix}",
            "left",
        )

    codes = F.array_sort(F.array("code_a", "code_b", "code_c"))
    expected_count = (
        failing_learner_count
        * F.col("share_a")
        * F.col("share_b")
        * F.coalesce("share_c", F.lit(1.0))
    )
    return itemsets.select(
        F.when(F.col("item_c").isNull(), 2).otherwise(3).alias("set_size"),
        *(
            codes[position].alias(f"module_code_{suffix}")
            for position, suffix in enumerate("abc")
        ),
        F.col("basket_count").alias("learner_count"),
        (F.col("basket_count") / expected_count).alias("lift"),
    )


def _count_triples(baskets: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Count candidate triples, extending an itemset only with modules that form a frequent pair with every member."""
    paired_items = frequent_pairs.groupBy("item_a").agg(F.collect_list("item_b"))
    candidates = baskets.where(F.size("failed") > 2)
    for item_col in ("item_a", "item_b"):
        candidates = lookup(
            candidates.withColumn(item_col, F.explode("failed")),
            paired_items.toDF(item_col, "partners"),
            item_col,
        )
        candidates = candidates.withColumn(
            "failed", F.array_intersect("failed", "partners")
        ).drop("partners")
    triples = candidates.select("item_a", "item_b", F.explode("failed").alias("item_c"))
    return triples.groupBy(*triples.columns).agg(F.count("*").alias("basket_count"))


def run_modules_failed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find modules that the same learners often fail, to help plan learner support across modules."""
    data = DataFolder(spark, data_dir)
    return modules_failed_together(data.results, data.assessments, data.modules)


def comparable_assessment_groups(
    results: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Group each module's assessments into connected components linked by shared learners.

    Scores can be put on a common scale only within a component. Each of a learner's assessments in a module is
    linked to the one with the lowest id, which yields the same components as linking every pair.
    """
    edges = with_group_totals(
        with_assessment(results, assessments, "module_id"),
        ["learner_id", "module_id"],
        {"anchor_id": F.min("assessment_id")},
        HotKeys(results, "learner_id"),
    )
    components = connected_components(edges, "assessment_id", "anchor_id")

    members = components.toDF("assessment_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = assessments.join(members, "assessment_id", "left").select(
        "assessment_id",
        "module_id",
        F.coalesce("group_id", "assessment_id").alias("group_id"),
    )
    return lookup(
        grouped, group_sizes, "group_id", "left", hot=HotKeys(members, "group_id")
    ).fillna({"group_size": 1})


def run_comparable_assessment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each module's assessments that are connected through shared learners."""
    data = DataFolder(spark, data_dir)
    return comparable_assessment_groups(data.results, data.assessments)
