"""Database provisioning and table profiling."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.operators.groups import distinct_counts
from markledger.session import run_concurrently
from markledger.sources.data_folder import DataFolder, StoredTables
from markledger.sources.database import Database


def describe_tables(tables: StoredTables) -> DataFrame:
    """Return one row per table column, with its position, data type, table row count and exact distinct count."""
    return reduce(
        DataFrame.unionByName,
        (_describe_table(spec.name, tables.read(spec)) for spec in model.TABLES),
    )


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    distinct_count_exprs = distinct_counts(df, [[name] for name in df.columns])
    counts_df = df.agg(F.count("*"), *distinct_count_exprs).toDF(
        "row_count", *df.columns
    )
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(column_no).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            "row_count",
            F.col(field.name).alias("distinct_values"),
        )
        for column_no, field in enumerate(df.schema, start=1)
    ]
    return counts_df.select(F.inline(F.array(*column_stats)))


def table_sizes(tables: StoredTables) -> DataFrame:
    """Return one row per table, with its row count and the next id to be assigned."""
    sizes = [
        tables.read(spec).agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.coalesce(F.max(spec.id_column), F.lit(0)) + 1).alias("next_id"),
        )
        for spec in model.TABLES
    ]
    return reduce(DataFrame.unionByName, sizes)


def _provision_and_populate(spark: SparkSession, data_dir: str) -> Database:
    data = DataFolder(spark, data_dir)
    database = Database.scratch(spark).provision()
    run_concurrently(
        spark,
        *(partial(database.append, spec, data.read(spec)) for spec in model.TABLES),
    )
    return database


def run_provision_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision and populate a scratch database, provision it again and describe its columns."""
    return describe_tables(_provision_and_populate(spark, data_dir).provision())


def run_reopened_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate catalog loss by reopening a populated database under a new namespace, and return its table sizes."""
    database = _provision_and_populate(spark, data_dir)
    return table_sizes(Database.at(spark, database.location))


def run_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the results files as a catalog table and read it by qualified name, as a SQL client would."""
    data = DataFolder(spark, data_dir)
    catalog = Database.scratch(spark).provision([])
    return spark.table(catalog.register(model.RESULTS, data.path_of(model.RESULTS)))


def run_appended_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all assessments to a newly provisioned table, matching columns by name, and read them back."""
    database = Database.scratch(spark).provision([model.ASSESSMENTS])
    database.append(model.ASSESSMENTS, DataFolder(spark, data_dir).assessments)
    return database.assessments
