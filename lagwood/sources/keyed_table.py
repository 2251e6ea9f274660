"""Upserts on plain Parquet, implemented with an anti-join and a union.

Each write goes to a new versioned folder and becomes visible only once it is marked complete, so
an interrupted job leaves the table unchanged. A folder holds either a full snapshot or a change
set with the rows for the changed keys, so the cost of an upsert scales with the incoming batch.

Each writer expires its own commits that are older than the last two snapshots, which bounds the
number of folders for a long-running stream. Folders from earlier runs are never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lagwood.workspace import list_complete_subfolders, mark_complete, remove_own_folder

# After this many change sets, the next write compacts them into a snapshot to keep reads fast.
MAX_CHANGE_SETS = 6

# Local property that gives a micro-batch the streaming query ID stored in the checkpoint.
_STREAM_ID_PROPERTY = "sql.streaming.queryId"


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream uses a table owned by a stream with a different checkpoint."""


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table in ``folder`` that supports upserts by key. A key may have multiple rows."""

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    _own_writes: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def read(self, before: int | None = None) -> DataFrame | None:
        """Return the latest state, or the state prior to version ``before``; None if no commits."""
        current_df = None
        for write in self._live_writes(before):
            df = self.spark.read.parquet(f"{self.folder}/{write}/rows")
            if current_df is not None:
                changed = self.spark.read.parquet(f"{self.folder}/{write}/keys")
                df = self._merged(current_df, df, changed)
            current_df = df
        return current_df

    def rows_of(
        self, keys_df: DataFrame, before: int | None = None
    ) -> DataFrame | None:
        """Like :meth:`read`, but filtered to the keys in ``keys_df``."""
        current_df = self.read(before)
        if current_df is None:
            return None
        return current_df.join(
            keys_df.select(*self.keys).distinct(), list(self.keys), "left_semi"
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._write(self._next_version(), "snapshot", rows=df)

    def upsert(
        self, updates_df: DataFrame, changed: DataFrame, version: int | None = None
    ) -> None:
        """Replace all rows for the keys in ``changed``, deleting keys absent from ``updates_df``.

        Streams pass their batch ID as ``version`` to make writes idempotent: a batch replayed
        after a restart is skipped if its version is already committed. Batch IDs are specific to
        a checkpoint, so only the stream that first wrote the table may continue writing to it.
        """
        self.claim()
        next_version = self._next_version()
        version = next_version if version is None else version
        if version < next_version:
            return
        changed = changed.select(*self.keys).distinct()
        n_active_writes = len(self._live_writes())
        if n_active_writes == 0:
            self._write(version, "snapshot", rows=updates_df)
        elif n_active_writes > MAX_CHANGE_SETS:
            self._write(
                version, "snapshot", rows=self._merged(self.read(), updates_df, changed)
            )
        else:
            self._write(version, "changes", rows=updates_df, keys=changed)

    def claim(self) -> None:
        """Register the current stream, if any, as the table's owner; raise if another owns it."""
        query_id = self.spark.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY)
        owner_ids = list_complete_subfolders(self.spark, f"{self.folder}/stream")
        if query_id and not owner_ids:
            mark_complete(self.spark, f"{self.folder}/stream/{query_id}")
        elif query_id and owner_ids != [query_id]:
            raise CheckpointMismatchError(
                f"{self.folder} belongs to a stream with another checkpoint."
            )

    def _merged(
        self, current_df: DataFrame, updates_df: DataFrame, changed: DataFrame
    ) -> DataFrame:
        unchanged_df = current_df.join(changed, list(self.keys), "left_anti")
        return updates_df.unionByName(unchanged_df)

    def _write(self, version: int, kind: str, **datasets: DataFrame) -> None:
        write = f"{version:012d}-{kind}"
        for name, df in datasets.items():
            df.write.mode("overwrite").parquet(f"{self.folder}/{write}/{name}")
        mark_complete(self.spark, f"{self.folder}/{write}")
        self._own_writes.append(write)
        # Retain the previous table state for batch replays and in-flight readers.
        if kind == "snapshot" and (
            previous_writes := self._live_writes(before=version)
        ):
            while self._own_writes[0] < previous_writes[0]:
                remove_own_folder(
                    self.spark, f"{self.folder}/{self._own_writes.pop(0)}"
                )

    def _live_writes(self, before: int | None = None) -> list[str]:
        """Return the folder names of the latest snapshot and later change sets, oldest first."""
        active_writes = []
        for write in list_complete_subfolders(self.spark, self.folder):
            if before is None or _parse_version(write) < before:
                active_writes = (
                    [write] if write.endswith("snapshot") else [*active_writes, write]
                )
        return active_writes

    def _next_version(self) -> int:
        return (
            max(
                map(_parse_version, list_complete_subfolders(self.spark, self.folder)),
                default=-1,
            )
            + 1
        )


def _parse_version(write: str) -> int:
    return int(write.partition("-")[0])
