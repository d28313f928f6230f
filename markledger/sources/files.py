"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Persistent directories created by this application, which it may delete once they are superseded.
_owned_paths: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Looking up the class by its fully qualified name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, as required by the catalog."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with a literal prefix, or an empty list if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(f"{prefix}*")
    statuses = fs.listStatus(hadoop_path, glob_filter)
    return sorted(statuses[i].getPath().getName() for i in range(len(statuses)))


def numbered(prefix: str, number: int) -> str:
    return f"{prefix}-{number:08d}"


def list_numbered_paths(
    spark: SparkSession, directory: str, prefix: str
) -> dict[int, str]:
    """Return the path of each ``<prefix>-<number>`` entry, keyed by number in ascending order."""
    matches = filter(
        None,
        (
            re.fullmatch(rf"{prefix}-(\d+)", name)
            for name in list_names(spark, directory)
        ),
    )
    return dict(sorted((int(match[1]), f"{directory}/{match[0]}") for match in matches))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file non-atomically. Use only where readers cannot see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_text(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Create a small text file atomically. Never overwrites an existing file."""
    fs, target_path = _resolve_hadoop_path(spark, f"{directory}/{name}")
    if fs.exists(target_path):
        raise FileExistsError(f"{directory}/{name}")
    temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
    create_text(spark, temp_path, text)
    if not fs.rename(_resolve_hadoop_path(spark, temp_path)[1], target_path):
        raise OSError(f"could not create {directory}/{name}")


def register_owned_path(path: str) -> None:
    """Record a directory as written by this application, making it eligible for cleanup."""
    _owned_paths.add(path)


def remove_if_owned(spark: SparkSession, path: str) -> None:
    if path in _owned_paths:
        _owned_paths.discard(path)
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


class UniqueFolder:
    """A new directory with a unique random name, so deleting it never affects pre-existing data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def publish(self, path: str) -> bool:
        """Rename the directory to ``path`` unless it exists. If writers race for a path, exactly one succeeds.

        Hadoop moves the source inside the target if the target exists, so the prefix should start with an
        underscore. Spark readers then ignore the nested directory left by a writer that lost the race.
        """
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        renamed = not exists(self._spark, path) and fs.rename(
            hadoop_path, _resolve_hadoop_path(self._spark, path)[1]
        )
        if not renamed or exists(self._spark, f"{path}/{hadoop_path.getName()}"):
            return False
        self.path = path
        return True

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
