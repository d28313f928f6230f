"""Manage the stored tables as Parquet tables in a single Spark catalog namespace."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from markledger.model import TABLES
from markledger.session import run_concurrently, get_compression_codec
from markledger.sources import files
from markledger.sources.claims import WriteLock, TableLockedError
from markledger.sources.data_folder import StoredTables
from markledger.sources.scratch import create_scratch_folder
from markledger.sources.table_folder import TableFolder, TableState
from markledger.spec import TableSpec

_LAYOUT_FILE = "layout.json"


class Database(StoredTables):
    """A catalog namespace and its backing directory.

    All state is stored in the directory: after a restart with an empty catalog, ``provision`` re-registers
    the tables. The file system must support atomic directory renames, as HDFS and POSIX file systems do.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        buckets: int | None = None,
    ):
        """
        Args:
            location: Directory for a new namespace. Defaults to the session's warehouse.
            buckets: Number of buckets per table in a new database, clustered by load key. A load then
                shuffles only incoming rows, never existing ones. Best suited to tables of a terabyte or
                more, since each load writes one file per bucket.
        """
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"a namespace is made of letters, digits and underscores, not {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self._wanted_location = location and files.qualify_path(spark, str(location))
        self._wanted_buckets = buckets
        self._held: dict[str, tuple[WriteLock, TableState]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create a temporary database for running a job on a copy. Its files are deleted on application exit."""
        return cls(
            spark,
            f"markledger_{uuid.uuid4().hex}",
            create_scratch_folder(spark, "database").path,
        )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Database:
        """Open an existing database from its directory and register it under a new namespace."""
        if not files.exists(spark, f"{location}/{_LAYOUT_FILE}"):
            raise FileNotFoundError(f"{location} is not the folder of a database")
        # Dropping a namespace deletes its directory, so use a scratch namespace whose tables point to this location.
        database = cls.scratch(spark)
        database.location = files.qualify_path(spark, str(location))
        return database.provision()

    @cached_property
    def location(self) -> str:
        return self.spark.catalog.getDatabase(self.namespace).locationUri

    @cached_property
    def buckets(self) -> int | None:
        """The bucket count, stored with the data because reading with a different count would miss matching rows."""
        return json.loads(
            files.read_text(self.spark, f"{self.location}/{_LAYOUT_FILE}")
        )["buckets"]

    def provision(self, specs: Sequence[TableSpec] = TABLES) -> Database:
        """Create the namespace and tables if they do not exist. Existing ones with the same name are unchanged."""
        location_clause = (
            f" LOCATION {_quote_sql_string(self._wanted_location)}"
            if self._wanted_location
            else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.namespace}`{location_clause}"
        )
        if not files.exists(self.spark, f"{self.location}/{_LAYOUT_FILE}"):
            layout = json.dumps({"buckets": self._wanted_buckets})
            files.write_text(self.spark, self.location, _LAYOUT_FILE, layout)

        for spec in specs:
            version_path = self.folder(spec).current()
            if not files.exists(self.spark, version_path):
                files.make_folder(self.spark, version_path)
                files.register_owned_path(version_path)
            self.register(spec, version_path, self.buckets)
        return self

    def register(self, spec: TableSpec, path: str, buckets: int | None = None) -> str:
        """Register the files under ``path`` as an external table and return its qualified name."""
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in spec.schema
        )
        bucket_cols = ", ".join(f"`{name}`" for name in spec.load_key)
        bucket_clause = (
            f"CLUSTERED BY ({bucket_cols}) INTO {buckets} BUCKETS" if buckets else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(spec)} ({columns}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) {bucket_clause} LOCATION {_quote_sql_string(path)}"
        )
        return self._name(spec)

    def folder(self, spec: TableSpec) -> TableFolder:
        return TableFolder(self.spark, f"{self.location}/{spec.name}")

    def state(self, spec: TableSpec) -> TableState:
        return self.folder(spec).state()

    def read(self, spec: TableSpec) -> DataFrame:
        if not self.buckets:
            return self.folder(spec).read(spec.schema)
        # Bucketed reads must go through the catalog, whose table location may be stale after another writer commits.
        self._point_at(spec, self.folder(spec).current())
        return self.spark.table(self._name(spec))

    @contextmanager
    def writing(self, writer: str, *specs: TableSpec) -> Iterator[None]:
        """Lock tables from the key lookup through the last write. Concurrent writers get ``TableLockedError``.

        Args:
            writer: The job name, which must be stable across restarts.
        """
        with ExitStack() as stack:
            for spec in specs:
                lock = WriteLock(self.spark, self.folder(spec).path, writer)
                stack.callback(self._release, spec, lock)
                self._held[spec.name] = lock, self.state(spec)
            yield

    def unlock(self) -> None:
        """Force-release all table locks. Intended for crashed writers that will not be restarted."""
        for spec in TABLES:
            WriteLock(
                self.spark, self.folder(spec).path, "unlock", take_over=True
            ).release()

    def append(self, spec: TableSpec, df: DataFrame, note: Any = None) -> None:
        """Atomically append rows that already satisfy the table's constraints. Columns are matched by name.

        Args:
            note: JSON-serializable metadata, committed to ``TableState.notes`` atomically with the rows.
        """
        with self._holding(spec):
            self.prepare(spec, df)(note)

    def prepare(self, spec: TableSpec, df: DataFrame) -> Callable[[Any], None]:
        """Stage an append to a locked table and return a function that commits it with a note."""
        folder = self.folder(spec)
        staging_dir = files.UniqueFolder(self.spark, folder.path, "_pending")
        row_count, max_id = self._write_files(spec, df, staging_dir.path)

        def commit(note: Any) -> None:
            if not row_count:
                staging_dir.remove()
                return
            lock, state = self._held[spec.name]
            last_id = max(max_id, state.last_id) if state.row_count else max_id
            notes = _merge_writer_note(state, lock.writer, note)
            new_state = TableState(
                state.edition,
                state.writes + 1,
                state.row_count + row_count,
                last_id,
                notes,
            )
            folder.note_state(staging_dir.path, new_state)
            self._publish(
                spec,
                staging_dir,
                f"{folder.edition(new_state.edition)}/{_next_append_name(state)}",
                new_state,
            )
            self.spark.catalog.refreshTable(self._name(spec))

        return commit

    def replace(
        self,
        spec: TableSpec,
        df: DataFrame,
        note: Any = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table by writing a new version and switching to it once it is complete.

        ``df`` may read from the previous version, which is retained for in-flight readers until the next rewrite.

        Args:
            note: See ``append``.
            check: Validation callback that receives the written rows. If it raises, the previous version stays current.
        """
        with self._holding(spec):
            lock, state = self._held[spec.name]
            folder = self.folder(spec)
            staging_dir = files.UniqueFolder(self.spark, folder.path, "_pending")
            append_name = _next_append_name(state)
            stats = self._write_files(spec, df, f"{staging_dir.path}/{append_name}")
            if check:
                check(
                    self.spark.read.schema(spec.schema).parquet(
                        f"{staging_dir.path}/{append_name}"
                    )
                )
            new_state = TableState(
                state.edition + 1,
                state.writes + 1,
                *stats,
                _merge_writer_note(state, lock.writer, note),
            )
            folder.note_state(f"{staging_dir.path}/{append_name}", new_state)
            self._publish(
                spec, staging_dir, folder.edition(new_state.edition), new_state
            )
            files.register_owned_path(f"{staging_dir.path}/{append_name}")
            self._point_at(spec, staging_dir.path)
            folder.retire(state.edition)

    def copy_from(
        self,
        source: StoredTables,
        specs: Sequence[TableSpec] = TABLES,
        writer: str = "copy",
    ) -> Database:
        """Provision the tables and populate the empty ones from ``source``, preserving IDs.

        Each table is copied atomically, so an interrupted copy is safe to retry.
        """

        def copy_table(spec: TableSpec) -> None:
            with self.writing(writer, spec):
                if not self.state(spec).row_count:
                    self.append(spec, source.read(spec))

        self.provision(specs)
        run_concurrently(
            self.spark,
            *(
                partial(copy_table, spec)
                for spec in specs
                if not self.state(spec).row_count
            ),
        )
        return self

    def _holding(self, spec: TableSpec) -> AbstractContextManager:
        return (
            nullcontext()
            if spec.name in self._held
            else self.writing("direct write", spec)
        )

    def _release(self, spec: TableSpec, lock: WriteLock) -> None:
        self._held.pop(spec.name, None)
        lock.release()

    def _write_files(
        self, spec: TableSpec, df: DataFrame, path: str
    ) -> tuple[int, int]:
        """Write ``df`` as Parquet and return the row count and maximum ID observed during the write."""
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in spec.schema)
        )
        output_df = (
            typed_df.repartition(self.buckets, *spec.load_key)
            if self.buckets
            else typed_df
        )
        observation = Observation()
        writer = output_df.observe(observation, *_size_aggregates(spec)).write.format(
            "parquet"
        )
        writer = writer.options(
            path=path, compression=get_compression_codec(self.spark)
        )
        if self.buckets:
            # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
            temp_table = f"`{self.namespace}`.`write_{uuid.uuid4().hex}`"
            writer.bucketBy(self.buckets, *spec.load_key).saveAsTable(temp_table)
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            writer.save()
        metrics = observation.get
        return metrics["row_count"], metrics["last_id"]

    def _publish(
        self,
        spec: TableSpec,
        staging_dir: files.UniqueFolder,
        path: str,
        new_state: TableState,
    ) -> None:
        lock, state = self._held[spec.name]
        lock.confirm()
        if self.state(spec).writes != state.writes or not staging_dir.publish(path):
            raise TableLockedError(
                f"another writer has changed {spec.name} since '{lock.writer}' read it"
            )
        files.register_owned_path(path)
        self._held[spec.name] = lock, new_state

    def _point_at(self, spec: TableSpec, path: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._name(spec)} SET LOCATION {_quote_sql_string(path)}"
        )

    def _name(self, spec: TableSpec) -> str:
        return f"`{self.namespace}`.`{spec.name}`"


class DryRunDatabase(StoredTables):
    """A ``Database`` substitute for regular loads that tracks appends without writing them."""

    buckets = None

    def __init__(self, spark: SparkSession, tables: StoredTables):
        self.spark = spark
        self.location = create_scratch_folder(spark, "dry-run").path
        self._tables = tables
        self._extended: dict[str, DataFrame] = {}

    def read(self, spec: TableSpec) -> DataFrame:
        return (
            self._extended[spec.name]
            if spec.name in self._extended
            else self._tables.read(spec)
        )

    def state(self, spec: TableSpec) -> TableState:
        row_count, last_id = table_size(self.read(spec), spec)
        return TableState(row_count=row_count, last_id=last_id)

    def writing(self, writer: str, *specs: TableSpec) -> AbstractContextManager:
        return nullcontext()

    def prepare(self, spec: TableSpec, df: DataFrame) -> Callable[[Any], None]:
        def commit(note: Any) -> None:
            self._extended[spec.name] = self.read(spec).union(
                df.select(*spec.schema.names)
            )

        return commit


def table_size(df: DataFrame, spec: TableSpec) -> tuple[int, int]:
    """Return a table's row count and maximum ID (0 if the table is empty)."""
    return tuple(df.agg(*_size_aggregates(spec)).first())


def _size_aggregates(spec: TableSpec) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.coalesce(F.max(spec.id_column), F.lit(0)).alias("last_id"),
    ]


def _next_append_name(state: TableState) -> str:
    return files.numbered("append", state.writes + 1)


def _merge_writer_note(state: TableState, writer: str, note: Any) -> dict[str, Any]:
    return dict(state.notes) if note is None else {**state.notes, writer: note}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
