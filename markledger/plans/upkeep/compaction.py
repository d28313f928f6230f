"""Compaction of the small files that repeated appends leave in a table."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.functions.metrics import result_totals
from markledger.operators.sizing import estimate_size_bytes
from markledger.plans.facts import month_start, with_assessment
from markledger.sources.data_folder import DataFolder
from markledger.sources.database import Database
from markledger.sources.scratch import create_scratch_folder, scratch_scope
from markledger.spec import TableSpec

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 << 20


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted data does not match the original. Readers continue to use the old files."""


@dataclass(frozen=True)
class CompactionResult:
    """Compaction summary. ``superseded`` is the folder of old files, which in-flight readers may still need."""

    files_before: int
    files_after: int
    superseded: str


def compact(
    database: Database, spec: TableSpec, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite a table into files of about ``target_bytes``, or one file per bucket if it is bucketed.

    The files are sorted by the load key so that later loads can skip most of them. Readers switch to the new
    files only after the row count and checksum (a sum of row hashes) are verified to be unchanged.
    """
    with database.writing("compaction", spec):
        df, superseded = database.read(spec), database.folder(spec).current()
        files_before = len(df.inputFiles())
        expected = _compute_control_totals(df)

        def validate_control_totals(compacted: DataFrame) -> None:
            if (actual := _compute_control_totals(compacted)) != expected:
                raise CompactionMismatchError(
                    f"{spec.name} has the control totals {expected}, but its rewrite has {actual}"
                )

        if not database.buckets:
            file_count = max(math.ceil(estimate_size_bytes(df) / target_bytes), 1)
            df = df.repartitionByRange(file_count, *spec.load_key, spec.id_column)
            df = df.sortWithinPartitions(*spec.load_key)
        database.replace(spec, df, check=validate_control_totals)
        result = CompactionResult(
            files_before, len(database.read(spec).inputFiles()), superseded
        )
    log.info("%s: %s", spec.name, result)
    return result


def _compute_control_totals(df: DataFrame) -> tuple:
    return tuple(
        df.agg(
            F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(28,0)"))
        ).first()
    )


def run_compact_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch table month by month, compact it before the last append, and aggregate per assessment."""
    data = DataFolder(spark, data_dir)
    database = Database.scratch(spark).provision([model.RESULTS])
    with scratch_scope(spark):
        with_month, folder = with_assessment(
            data.results, data.assessments, month_start()
        ), create_scratch_folder(spark, "months")
        with_month.write.partitionBy("month_start").parquet(folder.path)
        with_month = spark.read.schema(with_month.schema).parquet(folder.path)
        months = sorted(
            month for (month,) in with_month.select("month_start").distinct().collect()
        )
        for month in months:
            if month == months[-1]:
                compact(database, model.RESULTS)
            database.append(
                model.RESULTS, with_month.where(F.col("month_start") == month)
            )

    id_bounds = {
        "lowest_result_id": F.min("result_id"),
        "highest_result_id": F.max("result_id"),
    }
    totals = database.results.groupBy("assessment_id").agg(
        *result_totals(), *(bound.alias(name) for name, bound in id_bounds.items())
    )
    score_sum = F.col("score_sum").cast("decimal(20,2)")
    return totals.select(
        "assessment_id", "result_count", "passed_count", score_sum, *id_bounds
    )
