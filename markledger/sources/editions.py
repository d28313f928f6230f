"""Versioned output that can be replaced or appended to without exposing partial writes."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from markledger.session import get_compression_codec
from markledger.sources import files
from markledger.sources.inline import inline_table

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VERSION_NAME_PATTERN = re.compile(r"edition-(\d+)-[0-9a-f]+")


class VersionStore:
    """Immutable, numbered versions stored as Parquet directories under one parent.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so partial output from failed attempts is
    ignored. Writing an existing version is a no-op, which makes retries idempotent. Nothing is overwritten or
    renamed, so this also works on object stores. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType | None = None,
        only: int | None = None,
    ):
        """
        Args:
            schema: If set, reading zero versions returns an empty DataFrame instead of raising.
            only: Restrict lookups to this version, regardless of how many the directory contains.
        """
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._schema = schema
        self._prefix = (
            "edition-" if only is None else f"{files.numbered('edition', only)}-"
        )
        self._known_complete: set[str] = set()

    def paths(self) -> dict[int, str]:
        """Return the path of each committed version, oldest first."""
        version_paths = {}
        for name in files.list_names(self.spark, self.folder, self._prefix):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            path = f"{self.folder}/{name}"
            if match and (
                path in self._known_complete
                or files.exists(self.spark, f"{path}/_SUCCESS")
            ):
                version_paths[int(match[1])] = path
        self._known_complete = set(version_paths.values())
        return dict(sorted(version_paths.items()))

    def numbers(self, before: int | None = None) -> list[int]:
        return [
            version for version in self.paths() if before is None or version < before
        ]

    def next_number(self) -> int:
        return max(self.paths(), default=-1) + 1

    def write(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as the given version, unless that version already exists."""
        if version in self.paths():
            return
        folder = files.UniqueFolder(
            self.spark, self.folder, files.numbered("edition", version)
        )
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            folder.path, compression=get_compression_codec(self.spark)
        )
        self._schema = self._schema or df.schema
        files.register_owned_path(folder.path)

    def replace(self, df: DataFrame, version: int | None = None, keep: int = 1) -> None:
        """Write ``df`` as the latest version and clean up all but the last ``keep`` versions."""
        version = self.next_number() if version is None else version
        self.write(version, df)
        self.retire(before=version - keep + 1)

    def retire(self, before: int, spare: Collection[int] = ()) -> None:
        """Delete versions older than ``before``, except those in ``spare`` or written by other applications."""
        for version, path in self.paths().items():
            if version < before and version not in spare:
                files.remove_if_owned(self.spark, path)

    def superseded(self) -> list[str]:
        """Return paths older than the latest version, committed or not. Assumes each version is a full snapshot."""
        latest_version = self.next_number() - 1
        matches = filter(
            None,
            map(
                _VERSION_NAME_PATTERN.fullmatch,
                files.list_names(self.spark, self.folder),
            ),
        )
        return [
            f"{self.folder}/{match[0]}"
            for match in matches
            if int(match[1]) < latest_version
        ]

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all versions by default."""
        paths = self.paths()
        selected_paths = (
            list(paths.values())
            if versions is None
            else [paths[version] for version in versions]
        )
        if not selected_paths and self._schema:
            return inline_table(self.spark, [], self._schema)
        if not selected_paths:
            raise FileNotFoundError(f"{self.folder} holds no complete edition")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*selected_paths)

    def newest(self, before: int | None = None) -> DataFrame:
        return self.read(self.numbers(before)[-1:])
