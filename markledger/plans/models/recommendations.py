"""Next-module recommendations for learners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.operators.joins import lookup
from markledger.plans.facts import apply_per_learner, with_assessment
from markledger.plans.models.forecasts import TRAIN_TEST_CUTOFF, Forecast
from markledger.sources.data_folder import DataFolder
from markledger.sources.scratch import materialize

# Modules taken by more than this fraction of learners, such as a safety briefing, do not indicate a learner's course.
COMMON_SHARE = 1 / 3


def recommend_next_modules(
    results: DataFrame,
    assessments: DataFrame,
    modules: DataFrame,
    cutoff: date = TRAIN_TEST_CUTOFF,
    top_k: int = 3,
) -> Forecast:
    """Recommend up to ``top_k`` modules that each learner had not taken before the cutoff, in rank order.

    Candidates are ranked by transition frequency from the learner's most recently started module, followed by
    the rest of the catalogue by popularity. Results on or after the cutoff are held out to evaluate the
    hit rate against a popularity-only baseline.
    """
    is_before_cutoff = F.col("assessment_date") < cutoff
    sequences = materialize(
        _build_module_sequences(results, assessments.where(is_before_cutoff)), "paths"
    )
    popularity = materialize(
        sequences.select(F.explode("path").alias("module_id"))
        .groupBy("module_id")
        .count(),
        "sizes",
    )

    common_modules = popularity.where(
        F.col("count") > COMMON_SHARE * sequences.count()
    ).agg(F.collect_list("module_id"))
    informative_modules = F.array_except("path", common_modules.scalar())
    courses = sequences.withColumn(
        "course",
        F.when(F.size(informative_modules) > 0, informative_modules).otherwise(
            F.col("path")
        ),
    )

    def select_top_unseen(ranking_column: str) -> Column:
        # Only modules already taken are removed, so the top k must fall within this prefix of the ranking.
        candidates = F.slice(ranking_column, 1, F.size("path") + top_k)
        return F.slice(F.array_except(candidates, "path"), 1, top_k)

    ranked = lookup(
        courses.withColumn("latest", F.element_at("course", -1)),
        _rank_next_modules(courses, popularity),
        "latest",
    )
    top_k_columns = {
        "suggested": select_top_unseen("ranking"),
        "baseline": select_top_unseen("popular"),
    }
    recommendations = materialize(
        ranked.withColumns(top_k_columns).select("learner_id", "path", *top_k_columns),
        "advice",
    )

    test_results = with_assessment(
        results, assessments.where(~is_before_cutoff), "module_id"
    )
    metrics = _compute_hit_rates(
        recommendations, lookup(test_results, popularity, "module_id", "left_semi")
    )

    exploded = recommendations.select(
        "learner_id", F.posexplode("suggested").alias("position", "module_id")
    )
    enriched = lookup(exploded, modules.select("module_id", "module_code"), "module_id")
    return Forecast(
        enriched.select(
            "learner_id", (F.col("position") + 1).alias("suggestion_no"), "module_code"
        ),
        metrics,
    )


def _build_module_sequences(results: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return each learner's modules ordered by start date."""

    def collect_sequences(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("learner_id", "module_id")
            .agg(F.min("assessment_date").alias("started"))
            .groupBy("learner_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("started", "module_id")))[
                    "module_id"
                ].alias("path")
            )
        )

    return apply_per_learner(
        with_assessment(results, assessments, "module_id", "assessment_date"),
        results,
        collect_sequences,
    )


def _rank_next_modules(courses: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the transition-based ``ranking`` and the ``popular`` baseline order for each ``latest`` module."""
    modules_by_count_desc = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), "module_id"))
    )["module_id"]
    rankings = (
        courses.select("course", F.posexplode("course").alias("position", "latest"))
        .groupBy("latest", F.get("course", F.col("position") + 1).alias("module_id"))
        .count()
        .groupBy("latest")
        .agg(F.array_compact(modules_by_count_desc).alias("next"))
        .withColumn("popular", popularity.agg(modules_by_count_desc).scalar())
        .select("latest", F.array_union("next", "popular").alias("ranking"), "popular")
    )
    return materialize(rankings, "rankings")


def _compute_hit_rates(
    recommendations: DataFrame, test_results: DataFrame
) -> dict[str, float | None]:
    """Compute model and baseline hit rates over learners who took a recommendable module in the test period."""
    test_modules = test_results.groupBy("learner_id").agg(
        F.collect_set("module_id").alias("later")
    )
    eligible_learners = recommendations.join(test_modules, "learner_id").where(
        F.size(F.array_except("later", "path")) > 0
    )
    hit_rate, baseline = (
        F.avg(F.arrays_overlap(name, "later").cast("int"))
        for name in ("suggested", "baseline")
    )
    metrics = [
        F.count("*").alias("test_learners"),
        hit_rate.alias("hit_rate"),
        baseline.alias("baseline_hit_rate"),
    ]
    return eligible_learners.agg(*metrics).first().asDict()


def run_recommend_next_modules(
    spark: SparkSession, data_dir: str, quality_dir: str | None = None
) -> DataFrame:
    """Recommend the next three modules for each learner."""
    data = DataFolder(spark, data_dir)
    forecast = recommend_next_modules(data.results, data.assessments, data.modules)
    return forecast.reported("recommend_next_modules", quality_dir)
