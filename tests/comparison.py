"""Compare a job's output with a DuckDB reference query over the same data folder."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in the folder registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot misalign the compared rows."""
    exact_values = tuple(
        (value is None, str(value)) for value in row if not isinstance(value, float)
    )
    return exact_values, tuple(value for value in row if isinstance(value, float))


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual, expected, ordered: bool = False, tolerance: float = 1e-9
) -> None:
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, query: str, folder: str | Path, ordered: bool = False
) -> int:
    """Assert that column names, types and rows match the query result, and return the row count."""
    with connect(folder) as connection:
        relation = connection.sql(query)
        duckdb_types = [str(data_type).lower() for data_type in relation.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(type_name, type_name))
            for name, type_name in zip(relation.columns, duckdb_types)
        ]
        expected_rows = relation.fetchall()
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(collect_rows(df), expected_rows, ordered)
    return len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scales(plan: str) -> None:
    """Assert that the plan has no Cartesian product, nested loop join, row-at-a-time Python UDF or unpartitioned window."""
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    ), plan


@contextmanager
def watching_writes(watch: Callable[[str], None]) -> Iterator[None]:
    """Call ``watch`` with the physical plan of every DataFrame that is about to be written."""
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        watch(get_physical_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", patched_init)
        yield
