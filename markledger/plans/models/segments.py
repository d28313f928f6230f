"""K-means segmentation of learners by support needs."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.functions.metrics import ROUNDING_TOLERANCE
from markledger.operators.joins import HotKeys
from markledger.operators.sizing import repartition_by_key
from markledger.operators.two_way_effects import ConvergenceError
from markledger.plans.facts import filter_valid_results
from markledger.sources.data_folder import DataFolder
from markledger.sources.scratch import materialize


def learner_segments(
    results: DataFrame,
    assessments: DataFrame,
    num_segments: int = 4,
    seed: int = 1,
    max_iterations: int = 1000,
) -> DataFrame:
    """Cluster learners by mean percentage, pass rate and log result count.

    The features are standardised to give them equal weight in k-means. Segments are numbered from 1 by
    ascending mean percentage, so segment 1 needs the most support. Raises ``ConvergenceError`` if k-means
    does not converge within ``max_iterations``.
    """
    valid_results = filter_valid_results(results, assessments)
    hot_keys = HotKeys(results, "learner_id")
    learner_stats = materialize(
        (
            valid_results
            if hot_keys.any()
            else repartition_by_key(valid_results, hot_keys.row_count, "learner_id")
        )
        .groupBy("learner_id")
        .agg(
            F.count("*").alias("result_count"),
            F.avg("percent").alias("mean_percent"),
            F.avg(F.col("passed").cast("int")).alias("pass_share"),
        ),
        "learner-figures",
    )
    scaled_features = _standardise_features(
        learner_stats,
        [F.col("mean_percent"), F.col("pass_share"), F.log("result_count")],
    )
    if scaled_features is None:
        return learner_stats.withColumn("segment", F.lit(1))

    features_df = learner_stats.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=num_segments, seed=seed, maxIter=max_iterations + 1, tol=5e-3).fit(
        features_df.select("features")
    )
    if model.summary.numIter > max_iterations:
        raise ConvergenceError(
            f"the segments still change after {max_iterations} iterations"
        )
    cluster_order = np.argsort(
        [centroid[0] for centroid in model.clusterCenters()], kind="stable"
    )
    segment = F.array_position(F.lit(cluster_order.tolist()), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *learner_stats.columns, segment.alias("segment")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> Column | None:
    """Return an array of the features scaled to zero mean and unit variance, or ``None`` if all are constant."""
    agg_funcs = (
        F.avg,
        F.stddev_pop,
        lambda feature: F.max(feature) - F.min(feature) > ROUNDING_TOLERANCE,
    )
    means, stddevs, variance_flags = df.agg(
        *(F.array(*map(agg_func, features)) for agg_func in agg_funcs)
    ).first()
    scaled = [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, mean, stddev, has_variance in zip(
            features, means, stddevs, variance_flags
        )
    ]
    return F.array(*scaled) if any(variance_flags) else None


def run_learner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster learners into four segments by mean score, pass rate and activity."""
    data = DataFolder(spark, data_dir)
    return learner_segments(data.results, data.assessments)
