"""A per-batch log of each streaming query's input rows, lag and state size."""

from collections.abc import Callable, Sequence
from queue import SimpleQueue
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from newslens.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct_schema
from newslens.sources.tables import create_local_df, read_table, write_table
from newslens.sources.versions import VersionedJsonStore
from newslens.streaming.queries import AVAILABLE_NOW_TRIGGER, start_query

# Observation names for a query's per-batch and cumulative metrics.
BATCH, SO_FAR = "batch", "so_far"
_PROGRESS_COLUMNS = {
    "metric": STRING,
    "batch": INT,
    "input_rows": LONG,
    "backlog": LONG,
    "newest_time": TIMESTAMP,
    "lag_seconds": DOUBLE,
    "state_rows": LONG,
    "state_bytes": LONG,
    "spark_batch": LONG,
    "started_at": TIMESTAMP,
    "seconds": DOUBLE,
}
_PROGRESS_LOG_SCHEMA = struct_schema(**_PROGRESS_COLUMNS)
_REPORTED_PROGRESS_SCHEMA = struct_schema(
    **_PROGRESS_COLUMNS | {"newest_time": LONG, "started_at": STRING}
)


class Extent(NamedTuple):
    """A message count and the latest event time, in microseconds since the Unix epoch."""

    rows: int = 0
    newest: int | None = None

    @staticmethod
    def measures() -> list[Column]:
        """Return aggregates that compute an extent from rows representing `count` messages each."""
        row_count = F.coalesce(F.sum("count"), F.lit(0)).alias("rows")
        return [row_count, F.max(F.unix_micros("event_time")).alias("newest")]

    @classmethod
    def of(cls, partial_counts: DataFrame) -> "Extent":
        """Compute the extent of a DataFrame of partial counts."""
        return cls(*partial_counts.agg(*cls.measures()).first())

    @classmethod
    def reported(cls, progress: StreamingQueryProgress, name: str) -> "Extent | None":
        """Return the extent that `observe_batch_metrics` reported under `name`, if any."""
        metrics = progress.observedMetrics.get(name)
        return cls(metrics["rows"], metrics["newest"]) if metrics else None

    def plus(self, other: "Extent") -> "Extent":
        """Combine two extents by summing their counts and taking the later event time."""
        timestamps = [ts for ts in (self.newest, other.newest) if ts is not None]
        return Extent(self.rows + other.rows, max(timestamps, default=None))


def to_unit_counts(messages: DataFrame) -> DataFrame:
    """Map each message to a (count, event_time) row with a count of 1."""
    unit_count = F.lit(1).cast("long").alias("count")
    return messages.select(unit_count, F.col("msg_timestamp").alias("event_time"))


def observe_batch_metrics(counts: DataFrame, name: str) -> DataFrame:
    """Attach an observation that reports the extent of `counts` under `name` for each batch."""
    return counts.observe(name, *Extent.measures())


class TopicHead:
    """Returns a topic's current extent. Each call reads only the timestamps of new messages."""

    def __init__(self, messages: DataFrame, checkpoint: str) -> None:
        self._extent = to_unit_counts(messages).agg(*Extent.measures())
        self._checkpoint = checkpoint
        self._last = VersionedJsonStore(f"{checkpoint}/extent")

    def __call__(self) -> Extent:
        def save_extent(extent_df: DataFrame, batch_id: int) -> None:
            self._last.write(extent_df.sparkSession, list(extent_df.collect()[0]))

        query = start_query(
            self._extent,
            save_extent,
            self._checkpoint,
            AVAILABLE_NOW_TRIGGER,
            "complete",
        )
        query.awaitTermination()
        return Extent(*self._last.read(self._extent.sparkSession) or ())


class BatchProgress(NamedTuple):
    """Progress of one batch of the query named `metric`, with the cumulative extent consumed."""

    metric: str
    progress: StreamingQueryProgress
    so_far: Extent | None


class ProgressLog:
    """Appends a row for each batch to `table`; see `read_progress`.

    `get_topic_head` returns the topic's extent at write time.
    """

    def __init__(
        self, spark: SparkSession, table: str, get_topic_head: Callable[[], Extent]
    ) -> None:
        self._spark = spark
        self._table = table
        self._head = get_topic_head
        self._batches = dict(
            read_progress(spark, table).groupBy("metric").max("batch").collect()
        )

    def append(self, batches: Sequence[BatchProgress]) -> None:
        """Append one row per batch. `batches` must be in completion order."""
        if not batches:
            return
        topic_head = self._head()
        rows = [self._row(batch, topic_head) for batch in batches]
        progress_df = create_local_df(
            self._spark, rows, _REPORTED_PROGRESS_SCHEMA
        ).withColumns(
            {
                "newest_time": F.timestamp_micros("newest_time"),
                "started_at": F.col("started_at").cast("timestamp"),
            }
        )
        write_table(progress_df.coalesce(1), self._table, mode="append")

    def _row(self, batch: BatchProgress, topic_head: Extent) -> tuple:
        metric, progress, cumulative = batch
        self._batches[metric] = self._batches.get(metric, 0) + 1
        batch_extent = Extent.reported(progress, BATCH)
        newest_time = cumulative.newest if cumulative else None
        return (
            metric,
            self._batches[metric],
            batch_extent.rows if batch_extent else progress.numInputRows,
            max(topic_head.rows - cumulative.rows, 0) if cumulative else None,
            newest_time,
            (
                None
                if None in (topic_head.newest, newest_time)
                else (topic_head.newest - newest_time) / 1e6
            ),
            sum(state.numRowsTotal for state in progress.stateOperators),
            sum(state.memoryUsedBytes for state in progress.stateOperators),
            progress.batchId,
            progress.timestamp,
            progress.batchDuration / 1e3,
        )


def read_progress(spark: SparkSession, table: str) -> DataFrame:
    """Read the progress log, which has one row per `metric` and `batch` (numbered from 1).

    - input_rows: number of messages in the batch.
    - backlog: number of topic messages the query has not consumed yet.
    - newest_time, lag_seconds: latest event time consumed, and its lag behind the topic's latest.
    - state_rows, state_bytes: size of the query's state store after the batch.
    - spark_batch, started_at, seconds: Spark's batch id, start time and duration.
    """
    return read_table(spark, table, _PROGRESS_LOG_SCHEMA, missing_ok=True)


class QueryEventListener(StreamingQueryListener):
    """Queues (run id, progress) after each batch of any query, and (run id, None) on termination.

    Spark calls all listeners from one thread, so slow work is left to the queue's consumer.
    """

    def __init__(self) -> None:
        self.queue: SimpleQueue[tuple[str, StreamingQueryProgress | None]] = (
            SimpleQueue()
        )

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.queue.put((str(event.progress.runId), event.progress))

    def onQueryTerminated(self, event) -> None:
        self.queue.put((str(event.runId), None))
