"""Read tables and feeds from a data directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from markledger import model
from markledger.sources import files
from markledger.sources.csv_deliveries import read_csv_deliveries
from markledger.sources.table_folder import TableFolder
from markledger.spec import FeedSpec, TableSpec


class StoredTables(ABC):
    """Storage-independent interface for reading the four stored tables."""

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Return the table's current rows."""

    @property
    def modules(self) -> DataFrame:
        return self.read(model.MODULES)

    @property
    def learners(self) -> DataFrame:
        return self.read(model.LEARNERS)

    @property
    def assessments(self) -> DataFrame:
        return self.read(model.ASSESSMENTS)

    @property
    def results(self) -> DataFrame:
        return self.read(model.RESULTS)


class DataFolder(StoredTables):
    """Reads each table with its declared schema, without schema inference.

    A table is stored as ``<name>.parquet``, either a single file or a directory. A feed may instead be a
    ``<name>.csv`` directory of CSV batches. A ``Database`` directory can also be read, without a catalog.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, spec: TableSpec | FeedSpec) -> bool:
        return any(
            self._exists(spec.name + suffix) for suffix in (".parquet", ".csv", "")
        )

    def read(self, spec: TableSpec | FeedSpec) -> DataFrame:
        base_path = f"{self.folder}/{spec.name}"
        reader = self.spark.read.schema(spec.schema)
        if self._exists(f"{spec.name}.parquet"):
            return reader.parquet(f"{base_path}.parquet")
        if isinstance(spec, FeedSpec) and self._exists(f"{spec.name}.csv"):
            return read_csv_deliveries(self.spark, f"{base_path}.csv", spec)
        if isinstance(spec, TableSpec) and self._exists(spec.name):
            return TableFolder(self.spark, base_path).read(spec.schema)
        raise FileNotFoundError(f"{self.folder} holds no {spec.name}")

    def path_of(self, spec: TableSpec) -> str:
        """Return the fully qualified path to a table's data files."""
        base_path = files.qualify_path(self.spark, f"{self.folder}/{spec.name}")
        return (
            f"{base_path}.parquet"
            if self._exists(f"{spec.name}.parquet")
            else TableFolder(self.spark, base_path).current()
        )

    def _exists(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}")

    @property
    def staged_modules(self) -> DataFrame:
        return self.read(model.STAGED_MODULES)

    @property
    def staged_learners(self) -> DataFrame:
        return self.read(model.STAGED_LEARNERS)

    @property
    def staged_assessments(self) -> DataFrame:
        return self.read(model.STAGED_ASSESSMENTS)

    @property
    def staged_results(self) -> DataFrame:
        return self.read(model.STAGED_RESULTS)

    @property
    def feeds(self) -> dict[FeedSpec, DataFrame]:
        return {feed: self.read(feed) for feed in model.FEEDS}

    @property
    def imported_results(self) -> DataFrame:
        """Results from an external store, with the results table's schema but none of its constraints enforced."""
        return self.read(replace(model.RESULTS, name="imported_results"))
