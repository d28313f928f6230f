"""Failure simulations for loads, run on a scratch copy in the cluster's shared folder.

They verify in advance, on the real storage, that loads tolerate interruptions, failed writes and concurrent writers.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger import model
from markledger.operators.groups import distinct_counts
from markledger.plans.loads.application import with_natural_keys
from markledger.plans.loads.deliveries import DeliveryLoader
from markledger.plans.loads.imports import insert_if_absent
from markledger.plans.loads.quarantine import QuarantineLoader
from markledger.sources.claims import WriteLock, TableLockedError
from markledger.sources.data_folder import DataFolder
from markledger.sources.database import Database
from markledger.sources.editions import VersionStore
from markledger.sources.scratch import materialize
from markledger.spec import TableSpec


def run_resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after a write but before it is recorded, then restart and return the inserted results."""
    data = DataFolder(spark, data_dir)
    database = Database.scratch(spark).copy_from(data)

    def create_loader() -> DeliveryLoader:
        return DeliveryLoader(Database.at(spark, database.location), data.feeds)

    for load in create_loader().steps():
        if load.table_name == model.RESULTS.name and load.added_rows:
            break
    create_loader().run()

    loader = create_loader()
    if repeated_loads := loader.run():
        raise RuntimeError(f"finished loads ran again: {repeated_loads}")
    return with_natural_keys(loader.added_rows(model.RESULTS), database).select(
        "result_id",
        "assessment_id",
        "learner_id",
        "assessment_name",
        "learner_code",
        "score",
        "passed",
    )


class _SimulatedWriteError(Exception):
    """Injected write failure whose ``args`` are the table spec and batch number of the load."""


class _FailingDatabase(Database):
    """Database that fails halfway through its first write to a table not in ``spared``, without cleaning up."""

    spared: Collection[TableSpec] = ()
    _dead = False

    def _write_files(
        self, spec: TableSpec, df: DataFrame, path: str
    ) -> tuple[int, int]:
        if spec in self.spared:
            return super()._write_files(spec, df, path)
        batch_no, min_id, max_id = df.agg(
            F.min("batch_no"), F.min(spec.id_column), F.max(spec.id_column)
        ).first()
        super()._write_files(
            spec, df.where(F.col(spec.id_column) <= (min_id + max_id) // 2), path
        )
        self._dead = True
        raise _SimulatedWriteError(spec, batch_no)

    def _release(self, spec: TableSpec, lock: WriteLock) -> None:
        if not self._dead:
            super()._release(spec, lock)


def run_recover_failed_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failed write to each table, and return table statistics after each failure and after recovery."""
    data = DataFolder(spark, data_dir)
    location = Database.scratch(spark).copy_from(data).location

    def get_table_stats(
        spec: TableSpec, phase: str, batch_no: int | None = None
    ) -> DataFrame:
        df = spark.table(f"{Database.at(spark, location).namespace}.{spec.name}")
        distinct_ids, distinct_keys = distinct_counts(
            df, [[spec.id_column], spec.load_key]
        )
        return df.agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(phase).alias("moment"),
            F.lit(batch_no).cast("int").alias("failed_batch_no"),
            F.count("*").alias("row_count"),
            distinct_ids.alias("distinct_ids"),
            distinct_keys.alias("distinct_keys"),
            F.max(spec.id_column).alias("highest_id"),
        )

    failure_stats: dict[TableSpec, DataFrame] = {}
    while True:
        database = _FailingDatabase.at(spark, location)
        database.spared = set(failure_stats)
        try:
            DeliveryLoader(database, data.feeds).run()
        except _SimulatedWriteError as error:
            spec, batch_no = error.args
            failure_stats[spec] = materialize(
                get_table_stats(spec, "after_failure", batch_no), "after-failure"
            )
        else:
            final_stats = [get_table_stats(spec, "final") for spec in model.TABLES]
            return reduce(DataFrame.union, [*failure_stats.values(), *final_stats])


class _ConcurrentWriteDatabase(Database):
    """Database that calls the ``meanwhile`` hook after a load assigns its ids and before it writes them."""

    meanwhile: Callable[[], None]

    def _write_files(
        self, spec: TableSpec, df: DataFrame, path: str
    ) -> tuple[int, int]:
        self.meanwhile()
        return super()._write_files(spec, df, path)


def run_load_with_two_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an import that fails on a feed load's write lock and is retried; return the rows each inserted."""
    data = DataFolder(spark, data_dir)
    database = Database.scratch(spark).copy_from(data, [model.RESULTS])
    location = database.location
    initial_last_id = database.state(model.RESULTS).last_id

    def run_import() -> None:
        import_db = Database.at(spark, location)
        quarantine_store = VersionStore(spark, f"{location}/set_aside")
        insert_if_absent(
            import_db,
            model.RESULTS,
            data.imported_results,
            set_aside=quarantine_store,
            parents=data,
        )

    def assert_import_locked_out() -> None:
        try:
            run_import()
        except TableLockedError:
            return
        raise RuntimeError("a second writer was let in")

    feed_db = _ConcurrentWriteDatabase.at(spark, location)
    feed_db.meanwhile = assert_import_locked_out
    QuarantineLoader(feed_db, f"{location}/ledger", parents=data).load(
        data.staged_results
    )
    feed_last_id = database.state(model.RESULTS).last_id
    run_import()

    writer = F.when(F.col("result_id") <= feed_last_id, "feed").otherwise("import")
    return database.results.where(F.col("result_id") > initial_last_id).withColumn(
        "writer", writer
    )


def run_rerun_loads_for_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate results that arrive after their batch was loaded, rerun all loads, and return the inserted rows."""
    data = DataFolder(spark, data_dir)
    database = Database.scratch(spark).copy_from(data)
    results = data.staged_results
    on_time_results = results.where(
        F.col("batch_no") < F.lit(results.agg(F.max("batch_no")).first()[0])
    )
    DeliveryLoader(
        database, {**data.feeds, model.STAGED_RESULTS: on_time_results}
    ).run()

    loader = DeliveryLoader(Database.at(spark, database.location), data.feeds)
    loader.rerun()

    def get_inserted_rows(spec: TableSpec) -> DataFrame:
        detail_columns = (
            spec.field_names
            if spec == model.RESULTS
            else [F.col(*spec.load_key).alias("natural_key")]
        )
        id_columns = [
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id_column).alias("row_id"),
        ]
        return loader.added_rows(spec, ["run_no", "batch_no"]).select(
            *id_columns, "run_no", "batch_no", *detail_columns
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(get_inserted_rows, model.TABLES),
    )
