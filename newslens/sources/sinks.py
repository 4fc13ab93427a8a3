"""Idempotent `foreachBatch` writers that apply each batch to a plain Parquet table exactly once.

Spark retries any batch that it has not committed. Each writer therefore stages the batch's output
in a hidden directory under the table and writes a ready marker before modifying the table.
A retry finds the marker and completes the staged write instead of applying the batch twice.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newslens.sources import folders
from newslens.sources.scratch import materialize
from newslens.sources.tables import read_partitions, write_table

BatchWriter = Callable[[DataFrame, int], None]
Transform = Callable[[DataFrame], DataFrame]

_READY, _DONE = "ready", "done"


def _identity(batch: DataFrame) -> DataFrame:
    return batch


def stream_id(spark: SparkSession) -> str:
    """Return the streaming query ID, or "direct" if none. Batch IDs are unique only per query."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"


def drain(batch: DataFrame) -> None:
    """Consume a batch with a no-op write. A query only commits state once the batch is read."""
    batch.write.format("noop").mode("append").save()


class _StagedWriter(ABC):
    """Base class for staged writers. Batches are keyed by ID and `name` (default: query ID)."""

    def __init__(
        self,
        table: str,
        partition_by: str | None = None,
        prepare: Transform = _identity,
        name: str | None = None,
    ) -> None:
        self.table = table
        self.partition_by = partition_by
        self._prepare = prepare
        self._name = name
        self._last_mark = folders.OwnedPaths()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        journal_dir = f"{self.table}/_batches/{self._name or stream_id(spark)}"
        # Holds "BATCH.ATTEMPT" staging directories and "BATCH.ATTEMPT.ready"/"BATCH.done" markers.
        entries = [name.split(".") for name in folders.names(spark, journal_dir)]
        is_done = any(
            parts[-1] == _DONE and int(parts[0]) >= batch_id for parts in entries
        )
        ready_attempts = [
            parts[1]
            for parts in entries
            if parts[-1] == _READY and int(parts[0]) == batch_id
        ]
        if is_done or ready_attempts:
            drain(batch)
        if is_done:
            return

        temp_paths = folders.OwnedPaths()
        done_marker = folders.OwnedPaths()
        staging_dir = f"{journal_dir}/{batch_id}.{ready_attempts[0] if ready_attempts else uuid.uuid4().hex}"
        if not ready_attempts:
            self._stage(self._prepare(batch), temp_paths.claim(spark, staging_dir))
            folders.touch(spark, temp_paths.claim(spark, f"{staging_dir}.{_READY}"))
        self._publish(spark, staging_dir)
        folders.touch(
            spark, done_marker.claim(spark, f"{journal_dir}/{batch_id}.{_DONE}")
        )
        temp_paths.remove_all(spark)
        self._last_mark.remove_all(spark)
        self._last_mark = done_marker

    @abstractmethod
    def _stage(self, df: DataFrame, staging_dir: str) -> None:
        """Write the batch's output to a new `staging_dir` without modifying the table."""

    @abstractmethod
    def _publish(self, spark: SparkSession, staging_dir: str) -> None:
        """Commit `staging_dir` to the table. Must be idempotent and safe to retry after a crash."""


class AppendWriter(_StagedWriter):
    """Appends `prepare(batch)` to a table, which may already contain rows from other writers."""

    def _stage(self, df: DataFrame, staging_dir: str) -> None:
        write_table(df, staging_dir, self.partition_by)

    def _publish(self, spark: SparkSession, staging_dir: str) -> None:
        folders.move_data_files(spark, staging_dir, self.table)


class MergeWriter(_StagedWriter):
    """Merges `prepare(batch)` into a table, rewriting only the affected partitions.

    `merge(existing, updates)` returns the new contents of those partitions. `partition_by` values
    must be dates, numbers or strings that need no path escaping, and must be the same for all
    versions of a row.
    """

    def __init__(
        self,
        table: str,
        partition_by: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        prepare: Transform = _identity,
    ) -> None:
        super().__init__(table, partition_by, prepare)
        self._merge = merge

    def _stage(self, df: DataFrame, staging_dir: str) -> None:
        updates = materialize(df)
        partitions = updates.select(
            updates[self.partition_by].cast("string")
        ).distinct()
        partition_values = [value for (value,) in partitions.collect()]
        existing = read_partitions(
            df.sparkSession,
            self.table,
            updates.schema,
            self.partition_by,
            partition_values,
        )
        write_table(self._merge(existing, updates), staging_dir)

    def _publish(self, spark: SparkSession, staging_dir: str) -> None:
        write_table(
            spark.read.parquet(staging_dir), self.table, self.partition_by, "overwrite"
        )


def upsert_by_key(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that upserts rows on `keys`. Null keys never match."""

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, list(keys), "left_anti").unionByName(updates)

    return merge
