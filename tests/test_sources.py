import uuid
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from markledger import model
from markledger.session import run_concurrently
from markledger.sources import files, scratch
from markledger.sources.claims import TableLockedError
from markledger.sources.csv_deliveries import (
    read_csv_deliveries,
    with_converted_values,
    write_csv_deliveries,
)
from markledger.sources.database import Database
from markledger.sources.editions import VersionStore
from markledger.sources.table_folder import TableState
from tests.builders import SchoolFixture, table
from tests.comparison import assert_same_rows, collect_rows
from tests.crashes import killed_while_writing

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


def get_input_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


class TestScratch:
    def test_materializes_under_checkpoint_dir(self, spark):
        materialized_df = scratch.materialize(spark.range(3), "numbers")
        assert get_input_folder(materialized_df).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )

    @pytest.mark.parametrize(
        "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
    )
    def test_cluster_requires_checkpoint_dir(self, master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))

    def test_scope_cleans_up_only_its_own_tables(self, spark):
        unscoped_df = scratch.materialize(spark.range(3), "outside")
        with scratch.scratch_scope(spark):
            scoped_folder = get_input_folder(
                scratch.materialize(spark.range(3), "inside")
            )
        assert not scoped_folder.exists()
        assert unscoped_df.count() == 3

    def test_retains_only_latest_iteration_checkpoint(self, spark):
        checkpoints = scratch.IterationCheckpoints("doubling")
        first_df, _ = checkpoints.save(spark.range(4), F.count("*").alias("rows"))
        second_df, metrics = checkpoints.save(
            first_df.selectExpr("id * 2 AS id"), F.max("id").alias("largest")
        )
        assert metrics == {"largest": 6}
        assert (
            get_input_folder(second_df).exists()
            and not get_input_folder(first_df).exists()
        )


class TestEditions:
    def test_each_version_is_written_once(self, spark, tmp_path):
        store = VersionStore(spark, tmp_path)
        store.write(0, spark.range(2))
        store.write(0, spark.range(50))
        store.write(1, spark.range(3))
        assert [
            store.read().count(),
            store.newest().count(),
            store.newest(before=1).count(),
        ] == [5, 3, 2]

    def test_failed_write_preserves_current_version(self, spark, tmp_path):
        store = VersionStore(spark, tmp_path)
        store.replace(spark.range(2))
        with pytest.raises(SPARK_EXCEPTIONS):
            store.replace(spark.range(9).where("assert_true(id < 8) IS NULL"))
        assert VersionStore(spark, tmp_path).newest().count() == 2

    def test_preserves_files_from_other_runs(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("keep")
        spark.range(1).write.parquet(
            old_version_path := str(tmp_path / "edition-00000000-abc")
        )
        VersionStore(spark, tmp_path).replace(spark.range(2))
        VersionStore(spark, tmp_path).replace(spark.range(3))
        assert VersionStore(spark, tmp_path).numbers() == [0, 2]
        assert VersionStore(spark, tmp_path).superseded() == [old_version_path]
        assert (tmp_path / "notes.txt").exists()

    def test_reading_empty_store_requires_schema(self, spark, tmp_path):
        assert VersionStore(spark, tmp_path, "id bigint").newest().collect() == []
        with pytest.raises(FileNotFoundError):
            VersionStore(spark, tmp_path).newest()


class TestStoredTables:
    @staticmethod
    def reopen(spark, folder, **layout) -> Database:
        """Provision a database in a new catalog namespace, over a folder that may already contain data."""
        return Database(
            spark, f"school_{uuid.uuid4().hex}", folder, **layout
        ).provision()

    def test_appends_match_columns_by_name_and_survive_provisioning(self, spark):
        database = Database.scratch(spark).provision()
        df = table(spark, model.LEARNERS, [(1, "L1", "Ann")])
        database.append(
            model.LEARNERS, df.select("learner_name", "learner_id", "learner_code")
        )
        assert collect_rows(database.provision().learners) == [(1, "L1", "Ann")]
        assert [database.read(spec).schema for spec in model.TABLES] == [
            spec.schema for spec in model.TABLES
        ]

    @pytest.mark.parametrize("buckets", [None, 4])
    def test_restores_tables_from_storage_without_catalog_metadata(
        self, spark, tmp_path, buckets
    ):
        folder = tmp_path / "the school's data"
        database = self.reopen(spark, folder, buckets=buckets)
        database.append(
            model.LEARNERS, table(spark, model.LEARNERS, [(1, "L1", "Ann")])
        )
        database.replace(
            model.LEARNERS, database.learners.withColumn("learner_name", F.lit("Anna"))
        )
        database.append(model.LEARNERS, table(spark, model.LEARNERS, [(2, "L2", "Bo")]))

        restored = self.reopen(spark, folder, buckets=9)
        assert restored.buckets == buckets
        assert sorted(collect_rows(restored.learners)) == [
            (1, "L1", "Anna"),
            (2, "L2", "Bo"),
        ]

    def test_writes_update_table_state_and_remove_old_versions(self, spark):
        database = Database.scratch(spark).provision()
        for ids in ([], [-5], [-9, -7], []):
            database.append(
                model.LEARNERS,
                table(spark, model.LEARNERS, [(i, f"L{i}", "Ann") for i in ids]),
            )
        assert database.state(model.LEARNERS) == TableState(
            edition=0, writes=2, row_count=3, last_id=-5
        )
        for upper_bound in (-5, -7, -9):
            database.replace(
                model.LEARNERS,
                database.learners.where(F.col("learner_id") < upper_bound),
            )
        assert database.state(model.LEARNERS) == TableState(edition=3, writes=5)
        assert database.folder(model.LEARNERS).superseded() == [
            database.folder(model.LEARNERS).edition(2)
        ]

    def test_rejects_second_writer_until_lock_is_released(self, spark):
        first_writer = Database.scratch(spark).provision()
        second_writer = Database.at(spark, first_writer.location)
        df = table(spark, model.LEARNERS, [(1, "L1", "Ann")])
        with first_writer.writing("loads", model.LEARNERS), pytest.raises(
            TableLockedError, match="loads"
        ):
            second_writer.append(model.LEARNERS, df)

        with killed_while_writing(model.LEARNERS), first_writer.writing(
            "loads", model.LEARNERS
        ):
            first_writer.append(model.LEARNERS, df)
        with pytest.raises(TableLockedError, match="loads"):
            second_writer.append(model.LEARNERS, df)
        second_writer.unlock()
        second_writer.append(model.LEARNERS, df)
        assert first_writer.learners.count() == 1

    def test_stale_writer_cannot_commit_after_lock_takeover(self, spark):
        stale_writer = Database.scratch(spark).provision()
        new_writer = Database.at(spark, stale_writer.location)
        with stale_writer.writing("loads", model.LEARNERS), new_writer.writing(
            "loads", model.LEARNERS
        ):
            with pytest.raises(TableLockedError, match="taken over"):
                stale_writer.append(
                    model.LEARNERS, table(spark, model.LEARNERS, [(1, "L1", "Ann")])
                )
            new_writer.append(
                model.LEARNERS, table(spark, model.LEARNERS, [(1, "L2", "Bo")])
            )
        assert collect_rows(stale_writer.learners) == [(1, "L2", "Bo")]

    def test_exactly_one_concurrent_publish_to_same_path_succeeds(
        self, spark, tmp_path
    ):
        pending_folders = [
            files.UniqueFolder(spark, str(tmp_path), "_pending") for _ in range(8)
        ]
        for i, folder in enumerate(pending_folders):
            files.create_text(spark, f"{folder.path}/text", str(i))
        outcomes = run_concurrently(
            spark,
            *(
                partial(folder.publish, f"{tmp_path}/name")
                for folder in pending_folders
            ),
        )
        published_df = spark.read.text(str(tmp_path), recursiveFileLookup=True)
        assert outcomes.count(True) == 1 and collect_rows(published_df) == [
            (str(outcomes.index(True)),)
        ]

    def test_copy_from_is_idempotent(self, spark):
        school = SchoolFixture(spark, [(1, 1, 60), (1, 2, 40)])
        assert (
            Database.scratch(spark).copy_from(school).copy_from(school).results.count()
            == 2
        )

    def test_rejects_invalid_namespace(self, spark):
        with pytest.raises(ValueError, match="namespace"):
            Database(spark, "a`.`b")


class TestCsvDeliveries:
    def test_round_trip_preserves_all_values(self, spark, tmp_path):
        # Edge-case strings designed to break CSV parsers.
        texts = [None, "", " ", " a ", "a,b", '"', '""', "\\", 'x\\"']
        texts += ["x\ny", "x\r\ny", "\r", "#", "null", "😀", "x" * 9000]
        rows = [
            (text, text, text, i % 2 - 1, datetime(2025, 9, 28, 2, 30, 0, i))
            for i, text in enumerate(texts)
        ]
        rows += [(None, None, None, 7, None)] * 2
        write_csv_deliveries(
            table(spark, model.STAGED_RESULTS, rows), str(tmp_path / "feed")
        )

        assert {path.name for path in (tmp_path / "feed").glob("batch*")} == {
            "batch_no=-1",
            "batch_no=0",
            "batch_no=7",
        }
        assert_same_rows(
            collect_rows(
                read_csv_deliveries(spark, str(tmp_path / "feed"), model.STAGED_RESULTS)
            ),
            rows,
        )

    def test_keeps_rows_with_malformed_values(self, spark, tmp_path):
        (tmp_path / "batch_no=3").mkdir()
        lines = ["assessment_name,learner_code,score,entered_at"]
        lines += ["A,L1, 49.995 ,2025-01-02T03:04:05", "A,L2,absent,soon"]
        (tmp_path / "batch_no=3" / "marks.csv").write_bytes("\r\n".join(lines).encode())

        staged_df = read_csv_deliveries(spark, str(tmp_path), model.STAGED_RESULTS)
        assert collect_rows(with_converted_values(staged_df, model.STAGED_RESULTS)) == [
            ("A", "L1", " 49.995 ", Decimal("50.00"), 3, datetime(2025, 1, 2, 3, 4, 5)),
            ("A", "L2", "absent", None, 3, None),
        ]

    def test_rejects_swapped_columns(self, spark, tmp_path):
        (tmp_path / "batch_no=1").mkdir()
        (tmp_path / "batch_no=1" / "people.csv").write_text(
            "learner_name,learner_code,entered_at\nAnn,L1,\n"
        )
        with pytest.raises(SPARK_EXCEPTIONS):
            read_csv_deliveries(spark, str(tmp_path), model.STAGED_LEARNERS).collect()
