"""Data quality checks on staged feeds, independent of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.operators.constraints import (
    find_invalid_values,
    find_missing_values,
    find_duplicate_keys,
)
from markledger.sources.data_folder import DataFolder
from markledger.sources.inline import inline_table
from markledger.spec import FeedSpec

# Natural keys that must be unique within a batch. Assessment names may repeat.
DELIVERY_UNIQUE_KEYS = {
    model.STAGED_MODULES: ("module_code",),
    model.STAGED_LEARNERS: ("learner_code",),
    model.STAGED_RESULTS: ("assessment_name", "learner_code"),
}


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged results with missing required values, one row per failing column."""
    return find_missing_values(
        DataFolder(spark, data_dir).staged_results, model.STAGED_RESULTS.field_names
    )


def check_types(feeds: Mapping[FeedSpec, DataFrame]) -> DataFrame:
    """Count each distinct value that fails length, date, numeric or range validation, per batch."""
    violations = [
        find_invalid_values(df, feed.fields).select(
            F.lit(feed.name).alias("table_name"),
            "batch_no",
            "column_name",
            "bad_value",
            "problem",
        )
        for feed, df in feeds.items()
    ]
    return (
        reduce(DataFrame.union, violations)
        .groupBy(*violations[0].columns)
        .agg(F.count("*").alias("row_count"))
    )


def run_check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that do not fit their declared length, date type or decimal range."""
    return check_types(DataFolder(spark, data_dir).feeds)


def check_unique(feeds: Mapping[FeedSpec, DataFrame]) -> DataFrame:
    """Find duplicate natural keys within each batch. ``conflicting`` is true if the rows' non-key values differ."""

    def find_feed_duplicates(feed: FeedSpec, key: tuple[str, ...]) -> DataFrame:
        # Compare hashes because min/max on strings would force a sort-based aggregation.
        non_key_hash = F.xxhash64(
            *(F.xxhash64(name) for name in feed.field_names if name not in key)
        )
        has_conflict = (F.min(non_key_hash) != F.max(non_key_hash)).alias("conflicting")
        return find_duplicate_keys(
            feeds[feed], ["batch_no", *key], has_conflict
        ).select(
            F.lit(feed.name).alias("table_name"),
            "batch_no",
            F.col(key[0]).alias("key_1"),
            (F.col(key[1]) if len(key) > 1 else F.lit("")).alias("key_2"),
            "row_count",
            "conflicting",
        )

    return reduce(
        DataFrame.union,
        (
            find_feed_duplicates(feed, key)
            for feed, key in DELIVERY_UNIQUE_KEYS.items()
            if feed in feeds
        ),
    )


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys within each staged batch."""
    return check_unique(DataFolder(spark, data_dir).feeds)


def profile_staged_columns(feeds: Mapping[FeedSpec, DataFrame]) -> DataFrame:
    """Compute null, blank and exact distinct counts, maximum length and most frequent value for each string column."""
    group_columns = ["table_name", "column_name"]
    unpivoted_feeds = [
        df.withColumn("table_name", F.lit(feed.name)).unpivot(
            "table_name", feed.field_names, "column_name", "value"
        )
        for feed, df in feeds.items()
    ]
    frequencies = (
        reduce(DataFrame.union, unpivoted_feeds)
        .groupBy(*group_columns, "value")
        .agg(F.count("*").alias("frequency"))
    )
    # Add a zero-frequency null row per column so that empty feeds still appear in the profile.
    placeholders = inline_table(
        frequencies.sparkSession,
        [(feed.name, name, None, 0) for feed in feeds for name in feed.field_names],
        "table_name string, column_name string, value string, frequency bigint",
    )

    value = F.col("value")
    frequency = F.col("frequency")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return (
        frequencies.union(placeholders)
        .groupBy(*group_columns)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.sum(F.when(F.trim(value) == "", frequency).otherwise(0)).alias(
                "blank_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def run_profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staged text column for nulls, blanks, lengths and skew."""
    return profile_staged_columns(DataFolder(spark, data_dir).feeds)
