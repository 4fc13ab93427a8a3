"""The streaming application: one table writer and three live count queries, run concurrently."""

import threading
from collections.abc import Callable
from queue import Empty

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from newslens.operators.enrich import Models, enrich_messages, storage_columns
from newslens.schemas import LONG, STRING, TIMESTAMP, struct_schema
from newslens.sources.database import DatabaseTable
from newslens.sources.enriched import ParquetTable
from newslens.sources.scratch import materialize
from newslens.sources.sinks import AppendWriter
from newslens.sources.tables import read_table, stream_table
from newslens.sources.topic import Topic
from newslens.streaming.enrich import start_table_copy
from newslens.streaming.live import HOURLY_VOLUME, LANGUAGE_COUNTS, SENTIMENT_COUNTS
from newslens.streaming.progress import (
    BATCH,
    SO_FAR,
    Extent,
    ProgressLog,
    QueryEventListener,
    BatchProgress,
    TopicHead,
    observe_batch_metrics,
    to_unit_counts,
)
from newslens.streaming.queries import Trigger, start_query

STORED = "stored"
# Spark drops events when listeners fall far behind, so poll the queries after this long idle.
_IDLE_TIMEOUT_SECONDS = 30
_PARTIAL_COUNT_SCHEMA = struct_schema(
    detected_lang=STRING, sentiment=STRING, count=LONG, event_time=TIMESTAMP, batch=LONG
)


class MonitorFailure(RuntimeError):
    """Raised when a monitor query or the progress log fails. Chained from the original error."""


class Monitor:
    """A group of streaming queries with a shared lifecycle. The table writer is the first query.

    A listener reports progress and termination events. `on_batches` is called with a list of
    (query name, progress) pairs for completed batches.
    """

    def __init__(self, spark: SparkSession, on_batches: Callable[[list], None]) -> None:
        self.queries: dict[str, StreamingQuery] = {}
        self._spark, self._on_batches = spark, on_batches
        self._events = QueryEventListener()
        self._any_ended = threading.Event()
        self._watcher = threading.Thread(
            target=self._watch, name="monitor-events", daemon=True
        )
        self._log_error: Exception | None = None
        spark.streams.addListener(self._events)

    def watch(self) -> None:
        """Start handling events, including any already queued. Call after populating `queries`."""
        self._watcher.start()

    def processAllAvailable(self) -> None:
        """Block until the table writer, and then every downstream query, has caught up."""
        try:
            for query in self.queries.values():
                query.processAllAvailable()
        finally:
            self._raise_any_failure()

    def awaitTermination(self) -> None:
        """Block until any query terminates, stop the others, and raise if it failed."""
        try:
            self._any_ended.wait()
            self._raise_any_failure()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries and flush the progress log. A restart resumes from their checkpoints."""
        for query in self.queries.values():
            query.stop()
        self._watcher.join()
        error, self._log_error = self._log_error, None
        if error:
            raise MonitorFailure(f"the progress log failed: {error}") from error

    def _raise_any_failure(self) -> None:
        for name, query in self.queries.items():
            if (error := query.exception()) is not None:
                self.stop()
                raise MonitorFailure(f"the {name} query failed: {error}") from error

    def _watch(self) -> None:
        active_runs = {query.runId: name for name, query in self.queries.items()}
        try:
            while active_runs:
                batches = []
                for run_id, progress in self._next_events():
                    if run_id in active_runs and progress is not None:
                        batches.append((active_runs[run_id], progress))
                    elif active_runs.pop(run_id, None):
                        self._any_ended.set()
                self._on_batches(batches)
        except Exception as error:
            self._log_error = error
        finally:
            self._any_ended.set()
            self._spark.streams.removeListener(self._events)

    def _next_events(self) -> list[tuple]:
        queue = self._events.queue
        try:
            first_event = queue.get(timeout=_IDLE_TIMEOUT_SECONDS)
        except Empty:
            return [
                (query.runId, None)
                for query in self.queries.values()
                if not query.isActive
            ]
        return [first_event, *(queue.get() for _ in range(queue.qsize()))]


class _TableWriter:
    """Enriches and stores each batch, then writes one small partial-count file for live counts."""

    def __init__(
        self,
        spark: SparkSession,
        models: Models,
        table: ParquetTable,
        partial_counts_path: str,
    ) -> None:
        self._spark = spark
        self._models = models
        self._tallies = partial_counts_path
        self._store = table.writer()
        self._hand_over = AppendWriter(partial_counts_path)
        self._last_batch, self._so_far = None, Extent()

    def start(
        self, messages: DataFrame, checkpoint: str, trigger: Trigger
    ) -> StreamingQuery:
        unit_counts = messages.withColumns(
            {"count": F.lit(1), "event_time": F.col("msg_timestamp")}
        )
        observed = observe_batch_metrics(unit_counts, BATCH).select(*messages.columns)
        return start_query(observed, self._write, checkpoint, trigger)

    def tallies(self) -> DataFrame:
        """Stream partial counts of stored rows: (detected_lang, sentiment, count, event_time)."""
        return stream_table(self._spark, self._tallies, _PARTIAL_COUNT_SCHEMA)

    def so_far(self, progress: StreamingQueryProgress) -> Extent:
        """Return the cumulative extent after a batch. Reads partial counts only after a restart."""
        if self._last_batch == progress.batchId - 1:
            self._so_far = self._so_far.plus(
                Extent.reported(progress, BATCH) or Extent()
            )
        elif self._last_batch != progress.batchId:
            partial_counts = read_table(
                self._spark, self._tallies, _PARTIAL_COUNT_SCHEMA
            )
            self._so_far = Extent.of(
                partial_counts.filter(F.col("batch") <= progress.batchId)
            )
        self._last_batch = progress.batchId
        return self._so_far

    def _write(self, messages: DataFrame, batch_id: int) -> None:
        articles = materialize(storage_columns(enrich_messages(messages, self._models)))
        self._store(articles, batch_id)
        partial_counts = articles.groupBy("detected_lang", "sentiment").agg(
            F.count("*"), F.max("event_time"), F.lit(batch_id).cast("long")
        )
        self._hand_over(
            partial_counts.toDF(*_PARTIAL_COUNT_SCHEMA.fieldNames()).coalesce(1),
            batch_id,
        )


def start_monitor(
    spark: SparkSession,
    topic: Topic,
    models: Models,
    table: ParquetTable,
    checkpoint: str,
    database: DatabaseTable | None = None,
    trigger: Trigger = None,
    show: bool = True,
    progress_log: str | None = None,
    get_topic_head: Callable[[], Extent] | None = None,
) -> Monitor:
    """Store enriched messages and maintain live sentiment, language and hourly counts.

    Each message is enriched once: the sentiment and language queries read the writer's partial
    counts, and the optional copy to `database` reads the table. The latest counts are stored in
    `live_counts_path(checkpoint)`. `trigger` should keep the queries running; for a one-off
    catch-up, call `processAllAvailable`.

    If `progress_log` is given, a row is appended to that table after every batch of every query;
    see `progress.read_progress`. Backlog and lag are measured against `get_topic_head`, which
    defaults to reading `topic`. A crash may lose the log's last row, but later rows stay accurate.
    """
    messages = topic.read(spark, streaming=True)
    writer = _TableWriter(spark, models, table, f"{checkpoint}/tallies")
    live_counts = [
        (SENTIMENT_COUNTS, writer.tallies()),
        (LANGUAGE_COUNTS, writer.tallies()),
        (HOURLY_VOLUME, to_unit_counts(messages)),
    ]
    get_topic_head = get_topic_head or TopicHead(messages, f"{checkpoint}/head")
    log = ProgressLog(spark, progress_log, get_topic_head) if progress_log else None

    def record_batches(batches: list[tuple[str, StreamingQueryProgress]]) -> None:
        if log:
            log.append(
                [
                    to_batch_progress(name, progress)
                    for name, progress in batches
                    if progress.numInputRows
                ]
            )

    def to_batch_progress(name: str, progress: StreamingQueryProgress) -> BatchProgress:
        cumulative = (
            writer.so_far(progress)
            if name == STORED
            else Extent.reported(progress, SO_FAR)
        )
        return BatchProgress(name, progress, cumulative)

    monitor = Monitor(spark, record_batches)
    try:
        monitor.queries[STORED] = writer.start(messages, f"{checkpoint}/table", trigger)
        for metric, partial_counts in live_counts:
            totals = observe_batch_metrics(
                metric.totals(observe_batch_metrics(partial_counts, BATCH)), SO_FAR
            )
            monitor.queries[metric.name] = metric.keep(
                totals,
                live_counts_path(checkpoint),
                f"{checkpoint}/{metric.name}",
                trigger,
                show,
            )
        if database:
            monitor.queries["database"] = start_table_copy(
                table.read(spark, streaming=True),
                database,
                f"{checkpoint}/database",
                trigger,
            )
    except BaseException:
        for query in monitor.queries.values():
            query.stop()
        raise
    finally:
        monitor.watch()
    return monitor


def live_counts_path(checkpoint: str) -> str:
    """Return the directory where a monitor stores its latest counts."""
    return f"{checkpoint}/counts"
