"""Table and feed specifications.

Parquet tables do not enforce constraints, so they are declared here and validated by every load.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A required column. ``max_length`` is the maximum string length, in code points."""

    name: str
    data_type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of a stored table.

    Attributes:
        name: The table's name within its namespace.
        id_column: The primary key, a bigint surrogate key generated at load time.
        fields: All other columns, in order. None may be null.
        load_key: The columns a load uses to match incoming rows to existing rows.
        key_is_unique: Whether the load key has a uniqueness constraint.
        parents: Tables referenced by foreign keys. Each foreign key is named after the parent's id column.
        fold_key: Normalises a key column for comparison. If omitted, keys must match exactly.
    """

    name: str
    id_column: str
    fields: tuple[Field, ...]
    load_key: tuple[str, ...]
    key_is_unique: bool = True
    parents: tuple[TableSpec, ...] = ()
    fold_key: Callable[[Column], Column] | None = None

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        columns = (Field(self.id_column, LongType()), *self.fields)
        return StructType(
            [StructField(column.name, column.data_type) for column in columns]
        )

    @property
    def id_order(self) -> list[str]:
        """Sort columns for assigning ids to new rows: the load key, followed by any tiebreakers."""
        tiebreakers = (
            []
            if self.key_is_unique
            else [name for name in self.field_names if name not in self.load_key]
        )
        return [*self.load_key, *tiebreakers]

    def compared_key(self) -> dict[str, Column]:
        """Return the normalised load key expressions, with names prefixed to avoid clashing with table columns."""
        normalise = self.fold_key or (lambda column: column)
        return {f"key_{name}": normalise(F.col(name)) for name in self.load_key}

    def keys_of(self, existing_df: DataFrame) -> DataFrame:
        """Return the distinct normalised load keys of the existing rows."""
        keys_df = existing_df.select(
            *(key.alias(name) for name, key in self.compared_key().items())
        )
        return (
            keys_df if self.key_is_unique and not self.fold_key else keys_df.distinct()
        )


@dataclass(frozen=True)
class FeedSpec:
    """A staged feed of raw strings with natural keys. ``fields`` declares each string column's target type."""

    name: str
    fields: tuple[Field, ...]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        string_fields = [StructField(name, StringType()) for name in self.field_names]
        metadata_fields = [
            StructField("batch_no", IntegerType()),
            StructField("entered_at", TimestampNTZType()),
        ]
        return StructType(string_fields + metadata_fields)
