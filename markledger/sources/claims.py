"""File-based locking that allows a single writer at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

from markledger.sources import files


class TableLockedError(RuntimeError):
    """Another writer has locked or modified the table. The write was not committed."""


class WriteLock:
    """An exclusive write lock on a directory. The highest-numbered lock entry is active unless released.

    A crashed writer leaves a stale lock. A restart under the same writer name takes it over, while all other
    writers are rejected. If the original writer is still running, it is fenced off and fails before its next commit.
    """

    def __init__(
        self, spark: SparkSession, folder: str, writer: str, take_over: bool = False
    ):
        """Acquire the lock. ``take_over`` breaks any existing lock, e.g. if its holder will never be restarted."""
        self._spark = spark
        self._folder = f"{folder}/_claims"
        self.writer = writer
        latest_number, latest_path = self._last()
        self._took_over = latest_path is not None and not files.exists(
            spark, f"{latest_path}/released"
        )
        if (
            self._took_over
            and not take_over
            and (holder := files.read_text(spark, f"{latest_path}/writer")) != writer
        ):
            raise TableLockedError(
                f"{folder} is being written by '{holder}'; if that has died, restart it or unlock"
            )

        self._own = files.UniqueFolder(spark, self._folder, "_pending")
        files.create_text(spark, f"{self._own.path}/writer", writer)
        if not self._own.publish(
            f"{self._folder}/{files.numbered('claim', latest_number + 1)}"
        ):
            raise TableLockedError(f"another writer has just claimed {folder}")
        self.confirm()

    def confirm(self) -> None:
        if self._last()[1] != self._own.path:
            raise TableLockedError(
                f"another writer has taken over from '{self.writer}' in {self._folder}"
            )

    def release(self) -> None:
        """Release the lock. After a takeover, leave a tombstone so the previous lock does not become active again."""
        if self._took_over:
            files.create_text(self._spark, f"{self._own.path}/released", "")
        else:
            self._own.remove()

    def _last(self) -> tuple[int, str | None]:
        return max(
            files.list_numbered_paths(self._spark, self._folder, "claim").items(),
            default=(-1, None),
        )
