"""Builders for small test tables. All people, courses and scores in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from markledger import model
from markledger.sources.data_folder import StoredTables
from markledger.sources.inline import inline_table
from markledger.spec import FeedSpec, TableSpec

SCHEMAS = {spec.name: spec.schema for spec in (*model.TABLES, *model.FEEDS)}
SCHEMAS["imported_results"] = model.RESULTS.schema


def cast_row(row: Sequence, schema: StructType) -> tuple:
    """Cast a row to the schema, padding it with nulls. Scores may be numbers or strings, and dates may be ISO strings."""

    def cast_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(data_type, DateType):
            return date.fromisoformat(value)
        return value

    padded = [*row, *[None] * (len(schema) - len(row))]
    return tuple(
        cast_value(value, field.dataType)
        for value, field in zip(padded, schema, strict=True)
    )


def table(
    spark: SparkSession, spec: TableSpec | FeedSpec, rows: Iterable[Sequence]
) -> DataFrame:
    return inline_table(
        spark, [cast_row(row, spec.schema) for row in rows], spec.schema
    )


def write_data_folder(
    folder: Path, tables: Mapping[str, Sequence[Sequence]], files: int = 1
) -> str:
    """Write the tables to a data folder as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, cast_row(row, schema)))
            for row in tables.get(name, [])
        ]
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                records[part::files], to_arrow_schema(schema)
            )
            pq.write_table(
                arrow_table, folder / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(folder)


class SchoolFixture(StoredTables):
    """Test tables built from a list of results, with matching parent rows generated automatically.

    Args:
        results: Rows of ``(assessment_id, learner_id, score)``, plus an optional ``passed`` flag (default ``score >= 50``).
        assessments: Maps an id to ``(module_id, date, max_score, pass_score)`` or a prefix of that tuple.
            Omitted values default to module 1, a fixed date, and a pass score of 50 out of 100.
    """

    def __init__(
        self,
        spark: SparkSession,
        results: Sequence[tuple],
        assessments: Mapping[int, tuple] | None = None,
    ):
        assessments_by_id = {**{row[0]: () for row in results}, **(assessments or {})}
        assessments_by_id = {
            key: (*overrides, *(1, "2024-01-15", 100, 50)[len(overrides) :])
            for key, overrides in assessments_by_id.items()
        }
        module_ids = {module_id for module_id, *_ in assessments_by_id.values()}
        self._spark = spark
        self._rows = {
            model.MODULES.name: [
                (key, f"M{key}", f"Module {key}", "Topic") for key in module_ids
            ],
            model.LEARNERS.name: [
                (key, f"L{key}", f"Learner {key}")
                for key in {row[1] for row in results}
            ],
            model.ASSESSMENTS.name: [
                (key, module_id, f"A{key}", *rest)
                for key, (module_id, *rest) in assessments_by_id.items()
            ],
            model.RESULTS.name: [
                (result_id, *row, float(row[2]) >= 50)[:5]
                for result_id, row in enumerate(results, start=1)
            ],
        }

    def read(self, spec: TableSpec) -> DataFrame:
        return table(self._spark, spec, self._rows[spec.name])
