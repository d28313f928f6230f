"""Models that separate learner ability from assessment difficulty when few learners take the same assessments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.operators.two_way_effects import (
    LEAST_SQUARES,
    LOGISTIC,
    Family,
    fit_two_way_effects,
)
from markledger.plans.facts import apply_per_learner, filter_valid_results
from markledger.session import run_concurrently
from markledger.sources.data_folder import DataFolder
from markledger.sources.scratch import materialize


def difficulty_adjusted_scores(
    results: DataFrame,
    assessments: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return the mean percentage per learner and per assessment, both raw and adjusted for the other factor.

    The effects minimise the squared error of ``percent ~ overall mean + learner + assessment`` plus an L2
    term weighted by ``penalty``, which shrinks estimates based on few results towards the overall mean.
    """
    valid_df = filter_valid_results(results, assessments)
    percents = materialize(
        valid_df.select("learner_id", "assessment_id", "percent"), "percents"
    )
    overall_mean = percents.agg(F.avg("percent")).first()[0] or 0.0
    effects = _fit_effects(
        percents,
        outcome=F.col("percent") - overall_mean,
        figure=F.avg("percent").alias("raw_percent"),
        family=LEAST_SQUARES,
        penalty=penalty,
        tolerance=tolerance,
    )
    return effects.withColumn("adjusted_percent", F.col("effect") + overall_mean).drop(
        "effect"
    )


def run_difficulty_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages that are comparable between learners who took different assessments."""
    data = DataFolder(spark, data_dir)
    return difficulty_adjusted_scores(data.results, data.assessments)


def calibrate_pass_odds(
    results: DataFrame, penalty: float = 1.0, tolerance: float = 1e-7
) -> DataFrame:
    """Fit a Rasch model to the pass flags: the odds of passing are learner ``strength`` / assessment ``strength``.

    The L2 penalty on log strengths keeps them finite for entities with only passes or only failures.
    """
    effects = _fit_effects(
        results,
        outcome=F.col("passed").cast("double"),
        figure=F.count_if("passed").alias("passed_count"),
        family=LOGISTIC,
        penalty=penalty,
        tolerance=tolerance,
    )
    # An assessment's effect measures easiness, so negate it to get difficulty.
    log_strength = F.when(F.col("entity") == "learner", F.col("effect")).otherwise(
        -F.col("effect")
    )
    return effects.withColumn("strength", F.exp(log_strength)).drop("effect")


def run_calibrate_pass_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate learner ability and assessment difficulty on a common scale, using only the pass flags."""
    return calibrate_pass_odds(DataFolder(spark, data_dir).results)


def _fit_effects(
    results: DataFrame,
    outcome: Column,
    figure: Column,
    family: Family,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Return one row per learner and per assessment, with its result count, ``figure`` aggregate and ``effect``."""

    def aggregate_by_key(df: DataFrame, key: str) -> DataFrame:
        initial_effect = family.guess(F.sum(outcome), F.count("*")).alias("first_guess")
        summary = df.groupBy(key).agg(
            F.count("*").alias("result_count"), figure, initial_effect
        )
        return materialize(summary, "summary")

    def join_effects(entity: str, summary: DataFrame, effects: DataFrame) -> DataFrame:
        joined_df = summary.join(effects, f"{entity}_id").withColumnRenamed(
            f"{entity}_id", "entity_id"
        )
        return joined_df.select(F.lit(entity).alias("entity"), "*").drop("first_guess")

    learner_stats, assessment_stats = run_concurrently(
        results.sparkSession,
        lambda: apply_per_learner(
            results, results, lambda df: aggregate_by_key(df, "learner_id")
        ),
        lambda: aggregate_by_key(results, "assessment_id"),
    )
    learner_effects, assessment_effects = fit_two_way_effects(
        results.select("learner_id", "assessment_id", outcome.alias("outcome")),
        learner_stats.select("learner_id", F.lit(0.0).alias("effect")),
        assessment_stats.select("assessment_id", F.col("first_guess").alias("effect")),
        family,
        penalty,
        tolerance,
    )
    return join_effects("learner", learner_stats, learner_effects).union(
        join_effects("assessment", assessment_stats, assessment_effects)
    )
