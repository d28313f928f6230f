"""Read and write CSV feeds: one ``batch_no=<n>`` partition per batch, containing UTF-8 files with a header.

The dialect is RFC 4180. An unquoted empty field is null and a quoted one is an empty string. Spaces, commas,
quotes, backslashes and line breaks inside a value are preserved.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from markledger.functions.conversions import cast_to_field_type
from markledger.spec import FeedSpec

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Multiline CSV files are not splittable across tasks, so keep each file small.
ROWS_PER_FILE = 1_000_000


def write_csv_deliveries(staged_df: DataFrame, path: str) -> None:
    """Write a feed as CSV, partitioned by batch. The output path must not already exist."""
    staged_df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).partitionBy("batch_no").csv(path)


def read_csv_deliveries(spark: SparkSession, path: str, feed: FeedSpec) -> DataFrame:
    """Read a feed with its declared schema, ready for loading. A mismatched header fails the read."""
    # Spark treats ``nullValue`` as null even when quoted, so use a sentinel that never appears in the data.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    return (
        spark.read.schema(feed.schema)
        .options(**options)
        .csv(path)
        .select(*feed.schema.names)
    )


def with_converted_values(staged_df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Cast numeric and date columns, keeping the raw strings as ``<name>_text``. Invalid values become null."""
    columns = []
    for field in feed.fields:
        raw_col = F.col(field.name)
        if not isinstance(field.data_type, StringType):
            columns.append(raw_col.alias(f"{field.name}_text"))
        columns.append(cast_to_field_type(raw_col, field).alias(field.name))
    return staged_df.select(*columns, "batch_no", "entered_at")
