"""Simulate the storage state left by a process that crashes during a write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest

from markledger.sources.claims import WriteLock
from markledger.sources.database import Database
from markledger.spec import TableSpec

CRASH_POINTS = [
    "a task has committed",
    "the job is half committed",
    "the job has committed",
]


@contextmanager
def killed_while_writing(
    spec: TableSpec, moment: str = CRASH_POINTS[0]
) -> Iterator[None]:
    """Inject and expect a crash in the block's first write to the given table, leaving its write locks unreleased."""
    original_write_files = Database._write_files

    def write_and_crash(database, target_spec, df, path):
        size = original_write_files(database, target_spec, df.repartition(2), path)
        if target_spec != spec:
            return size
        output_dir = Path(urlparse(path).path)
        if moment != CRASH_POINTS[2]:
            task_dir = (
                output_dir
                / "_temporary"
                / "0"
                / "task_202501010000000000000000000000001_0001_m_000000"
            )
            task_dir.mkdir(parents=True)
            (output_dir / "_SUCCESS").unlink()
            for part_file in sorted(output_dir.glob("part-*"))[
                CRASH_POINTS.index(moment) :
            ]:
                part_file.rename(task_dir / part_file.name)
        raise OSError("killed while writing")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="killed while writing"
    ):
        patch.setattr(Database, "_write_files", write_and_crash)
        patch.setattr(WriteLock, "release", lambda lock: None)
        yield
