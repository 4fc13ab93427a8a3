"""Replay historical data through a streaming job, for backfills and testing."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from newslens.functions.columns import ColumnOrName, as_column
from newslens.operators.ordering import with_running_total
from newslens.operators.skew import spread
from newslens.session import session_defaults
from newslens.sources import folders
from newslens.sources.scratch import scratch_path
from newslens.sources.tables import PARQUET_SETTINGS, stream_table, write_table

DEFAULT_BATCHES = 3


class StreamingJob(Protocol):
    """A streaming query or a group of streaming queries."""

    def processAllAvailable(self) -> None: ...

    def stop(self) -> None: ...


class Replay:
    """Replays a table's rows, unchanged, as a stream of roughly equal-sized batches.

    Batches are ordered by `order_by`, a non-null timestamp or integer; ties share a batch. Without
    `order_by`, rows are assigned by hash, so many arrive late. There are always exactly `batches`
    batches, some possibly empty. If `numbered` is true, the table's last column, `batch`, gives
    each row's zero-based batch number and is excluded from the stream.
    """

    def __init__(
        self,
        table: DataFrame,
        order_by: ColumnOrName | None = None,
        batches: int = DEFAULT_BATCHES,
        numbered: bool = False,
    ) -> None:
        self._spark = table.sparkSession
        self._schema = table.drop("batch").schema
        root = scratch_path(self._spark, "replay")
        self._held = f"{root}/held"
        self.inbox = f"{root}/inbox"
        if numbered:
            batch_column = F.col("batch")
        elif order_by is None:
            batch_column = F.pmod(F.xxhash64(*table.columns), batches)
        else:
            batch_column = _batch_number(table, as_column(order_by), batches)
        batched_df = spread(table).withColumn("batch", batch_column)
        with session_defaults(self._spark, PARQUET_SETTINGS):
            batched_df.write.partitionBy("batch").parquet(self._held)
        folders.create(self._spark, self.inbox)
        self._waiting = list(range(batches))
        for batch_id in self._waiting:
            if not folders.exists(self._spark, f"{self._held}/batch={batch_id}"):
                write_table(table.limit(0), f"{self._held}/batch={batch_id}")

    @classmethod
    def in_equal_batches(
        cls, table: DataFrame, order_by: str, batches: int
    ) -> "Replay":
        """Create ordered batches of exactly ceil(rows / `batches`) rows, then the remainder."""
        batch_size = max(-(-table.count() // batches), 1)
        ranked_df = with_running_total(table, "batch", F.lit(1), [], [order_by])
        batch_column = F.expr(f"(batch - 1) div {batch_size}")
        return cls(
            ranked_df.withColumn("batch", batch_column), batches=batches, numbered=True
        )

    @property
    def remaining(self) -> int:
        """The number of batches not yet delivered."""
        return len(self._waiting)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the delivered rows."""
        return stream_table(self._spark, self.inbox, self._schema)

    def deliver(self) -> None:
        """Atomically move the next batch, if any, into the stream's input directory."""
        if self._waiting:
            batch_id = self._waiting.pop(0)
            folders.move(
                self._spark,
                f"{self._held}/batch={batch_id}",
                f"{self.inbox}/{batch_id}",
            )


def _batch_number(table: DataFrame, order_by: Column, batches: int) -> Column:
    is_timestamp = isinstance(table.select(order_by).schema[0].dataType, TimestampType)
    sort_key = F.unix_micros(order_by) if is_timestamp else order_by
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = (
        table.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((sort_key > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )


def run_replay(
    start_job: Callable[[], StreamingJob], *replays: Replay, batches: int | None = None
) -> StreamingJob:
    """Start a job, feed it the next `batches` batches (default: all remaining), and stop it."""
    if batches is None:
        batches = max(replay.remaining for replay in replays)
    job = start_job()
    try:
        job.processAllAvailable()
        for _ in range(batches):
            for replay in replays:
                replay.deliver()
            job.processAllAvailable()
    finally:
        job.stop()
    return job


def run_replay_with_restart(
    start_job: Callable[[], StreamingJob], replay: Replay
) -> None:
    """Like `run_replay`, but stop the job halfway through and resume it from its checkpoint."""
    run_replay(start_job, replay, batches=replay.remaining // 2)
    run_replay(start_job, replay)
