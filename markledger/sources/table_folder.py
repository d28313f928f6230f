"""Directory layout of a stored table: ``edition-<n>/append-<k>/*.parquet``.

A table consists of all appends in its latest version (``edition-<n>``); a rewrite starts a new version. Each write
is staged in its own hidden directory and committed by an atomic rename. Readers therefore never see partial or
failed writes, and if two writes race for the same sequence number, only one succeeds.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from markledger.sources import files

_STATE_FILE = "_state.json"


@dataclass(frozen=True)
class TableState:
    """Table metadata after a write. It is committed with the data, so loads can get it without a table scan.

    Attributes:
        edition: The table version, incremented on each rewrite.
        writes: The total number of appends and rewrites.
        last_id: The maximum ID, or 0 if the table is empty.
        notes: Each writer's latest commit note, used to track its progress.
    """

    edition: int = 0
    writes: int = 0
    row_count: int = 0
    last_id: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)


class TableFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def edition(self, version: int) -> str:
        return f"{self.path}/{files.numbered('edition', version)}"

    def current(self) -> str:
        return self.edition(
            max(files.list_numbered_paths(self.spark, self.path, "edition"), default=0)
        )

    def appends(self, version_path: str) -> list[str]:
        return list(
            files.list_numbered_paths(self.spark, version_path, "append").values()
        )

    def state(self) -> TableState:
        append_paths = self.appends(self.current())
        metadata = (
            json.loads(files.read_text(self.spark, f"{append_paths[-1]}/{_STATE_FILE}"))
            if append_paths
            else {}
        )
        return TableState(**metadata)

    def note_state(self, append_path: str, state: TableState) -> None:
        files.create_text(
            self.spark, f"{append_path}/{_STATE_FILE}", json.dumps(asdict(state))
        )

    def read(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            self.current(), recursiveFileLookup=True
        )

    def retire(self, before: int) -> None:
        """Delete data this application wrote to versions older than ``before``. Data from other runs is retained."""
        for version, version_path in files.list_numbered_paths(
            self.spark, self.path, "edition"
        ).items():
            if version < before:
                for append_path in self.appends(version_path):
                    files.remove_if_owned(self.spark, append_path)
                if not files.list_names(self.spark, version_path):
                    files.remove_if_owned(self.spark, version_path)

    def superseded(self) -> list[str]:
        """Return the paths of old versions and uncommitted writes. An uncommitted write may still be in progress."""
        current_path = self.current()
        names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith(("edition-", "_pending-"))
        ]
        return [
            path for name in names if (path := f"{self.path}/{name}") != current_path
        ]
