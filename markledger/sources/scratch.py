"""Materialize intermediate tables on the cluster's shared storage.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor loss
and give Spark accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import threading
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from markledger.sources.files import UniqueFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], UniqueFolder] = {}
_lock = threading.Lock()
_scope: ContextVar[UniqueFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """Return a new temporary directory, deleted when the enclosing ``scratch_scope`` or the application exits."""
    if scope := _scope.get():
        return UniqueFolder(spark, scope.path, prefix)
    root = get_shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = UniqueFolder(spark, root, "markledger")
            _application_folders[key].remove_at_exit()
    return UniqueFolder(spark, _application_folders[key].path, prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    scratch_dir = create_scratch_folder(spark, "scope")
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, prefix))


def materialize_with_cleanup(
    spark: SparkSession, prefix: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    scratch_dir = create_scratch_folder(spark, prefix)
    with scratch_scope(spark):
        return _write_and_read_back(compute(), scratch_dir)


def _write_and_read_back(df: DataFrame, scratch_dir: UniqueFolder) -> DataFrame:
    df.write.parquet(scratch_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir.path)


class IterationCheckpoints:
    """Checkpoints the state of an iterative computation, retaining only the latest ``keep`` checkpoints."""

    def __init__(self, prefix: str, keep: int = 1):
        self._label = prefix
        self._keep = keep
        self._folders: deque[UniqueFolder] = deque()

    def save(self, state_df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint ``state_df`` and return it with the named metrics observed during the write."""
        observation = Observation()
        self._folders.append(create_scratch_folder(state_df.sparkSession, self._label))
        checkpoint_df = _write_and_read_back(
            state_df.observe(observation, *metrics), self._folders[-1]
        )
        while len(self._folders) > self._keep:
            self._folders.popleft().remove()
        return checkpoint_df, observation.get
