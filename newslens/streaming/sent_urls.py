"""Streaming URL deduplication, keeping one timestamp per emitted URL in keyed state.

Every state read, state write and timer call is a round trip between Python and the JVM. State is
therefore keyed by shard rather than by URL, so a batch of any size needs only a few per shard.
"""

import sys
from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType

from newslens.functions.clock import to_interval_string, to_micros
from newslens.operators.feed import FEED_ORDER, drop_missing_urls
from newslens.schemas import LONG, STRING, struct_schema
from newslens.session import session_defaults
from newslens.streaming.queries import ROCKSDB_STATE_SETTINGS, NO_EMPTY_BATCH_SETTINGS
from newslens.streaming.rescale import seed_checkpoint

# Required by `deduplicate_url_stream`. Evicting expired URLs can wait for the next non-empty batch.
DEDUPE_STATE_SETTINGS = ROCKSDB_STATE_SETTINGS | NO_EMPTY_BATCH_SETTINGS
# Each task buffers and deduplicates this many bytes of input at a time before emitting rows.
PRE_DEDUPE_BYTES = 2**26
# Changing this breaks existing checkpoints: URLs would be looked up in the wrong shard.
NUM_SHARDS = 4_096
_STATE = "sent"
_SENT = struct_schema(url=ArrayType(STRING), at=ArrayType(LONG))

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_url_stream(
    items: DataFrame,
    order: Sequence[str] = FEED_ORDER,
    horizon: timedelta | None = None,
    lateness: timedelta = timedelta(0),
) -> DataFrame:
    """Deduplicate a stream by URL, keeping the first item by `order` from each URL's first batch.

    `horizon` is an optional TTL: a URL is emitted again with its earliest item fetched more than
    `horizon` after the last emitted one. A timer evicts the URL from state once the stream's latest
    `fetched_at` is `lateness` past that expiry. Items arriving after eviction are treated as new,
    not dropped. `horizon` must be either always set or always None for a given checkpoint.

    Each task first deduplicates its own items by URL, or by URL and fetch time if `horizon` is set.
    However often a URL is listed, it therefore reaches the stateful operator at most once per poll.
    """
    items = drop_missing_urls(items)
    if horizon is not None:
        items = items.withWatermark("fetched_at", to_interval_string(lateness))
    # Epoch microseconds avoid time zone conversion in Python and keep late rows from being dropped.
    items_with_micros = items.withColumn("fetched_at", F.unix_micros("fetched_at"))
    dedupe_keys = ["url"] if horizon is None else ["url", "fetched_at"]
    shard = F.pmod(F.xxhash64("url"), F.lit(NUM_SHARDS))
    sharded = _deduplicate_within_partition(
        items_with_micros, dedupe_keys, order
    ).withColumn("_shard", shard)
    deduplicated = sharded.groupBy("_shard").transformWithState(
        _UrlDedupeProcessor(order, None if horizon is None else to_micros(horizon)),
        sharded.schema.toNullable(),
        outputMode="Append",
        timeMode="None" if horizon is None else "EventTime",
    )
    return deduplicated.drop("_shard").withColumn(
        "fetched_at", F.timestamp_micros("fetched_at")
    )


def _deduplicate_within_partition(
    items: DataFrame, keys: list[str], order: Sequence[str]
) -> DataFrame:
    def keep_first_per_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(
            [(name, "ascending") for name in order]
        )
        indexed = table.select(keys).append_column("place", [np.arange(table.num_rows)])
        first_indices = indexed.group_by(keys, use_threads=False).aggregate(
            [("place", "min")]
        )
        return table.take(first_indices["place_min"]).to_batches()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= PRE_DEDUPE_BYTES:
                yield from keep_first_per_key(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from keep_first_per_key(buffer)

    return items.mapInArrow(deduplicate_batches, items.schema.toNullable())


class _UrlDedupeProcessor(StatefulProcessor):
    """Tracks each URL's last emitted fetch time, with one timer per shard for the earliest expiry.

    Times are in microseconds. A null `fetched_at` is treated as the Unix epoch.
    """

    def __init__(self, order: Sequence[str], horizon: int | None) -> None:
        self._order, self._horizon = order, horizon

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers, self._sent = handle, handle.getValueState(_STATE, _SENT)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        sent_at_by_url = self._load()
        previous_expiry = self._next_expiry(sent_at_by_url)
        candidates = [
            row for row in rows if self._is_due(row, sent_at_by_url.get(row.url))
        ]
        for row in sorted(candidates, key=self._rank):
            if self._is_due(row, sent_at_by_url.get(row.url)):
                sent_at_by_url[row.url] = row.fetched_at or 0
                yield row
        if not candidates:
            return
        self._store(sent_at_by_url)
        if (expiry := self._next_expiry(sent_at_by_url)) != previous_expiry:
            if previous_expiry is not None:
                self._timers.deleteTimer(previous_expiry)
            self._timers.registerTimer(expiry)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        watermark_ms = timerValues.getCurrentWatermarkInMs()
        unexpired = {
            url: sent_at
            for url, sent_at in self._load().items()
            if self._expiry(sent_at) > watermark_ms
        }
        self._store(unexpired)
        if unexpired:
            self._timers.registerTimer(self._next_expiry(unexpired))
        return iter(())

    def _load(self) -> dict[str, int]:
        state = self._sent.get()
        return dict(zip(*state)) if state else {}

    def _store(self, sent_at_by_url: dict[str, int]) -> None:
        if sent_at_by_url:
            self._sent.update((list(sent_at_by_url), list(sent_at_by_url.values())))
        else:
            self._sent.clear()

    def _next_expiry(self, sent_at_by_url: dict[str, int]) -> int | None:
        return (
            self._expiry(min(sent_at_by_url.values()))
            if sent_at_by_url and self._horizon is not None
            else None
        )

    def _is_due(self, row: Row, sent_at: int | None) -> bool:
        if sent_at is None or self._horizon is None:
            return sent_at is None
        return (row.fetched_at or 0) > sent_at + self._horizon

    def _rank(self, row: Row) -> tuple:
        fetched_at = 0 if self._horizon is None else row.fetched_at or 0
        return fetched_at, [(row[name] is None, row[name]) for name in self._order]

    def _expiry(self, sent_at: int) -> int:
        """Return the first millisecond past the horizon, at least 1 as watermarks start at 0."""
        return max((sent_at + self._horizon) // 1_000 + 1, 1)


def read_sent_urls(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read (url, sent_at) for each URL in the state of a query using `deduplicate_url_stream`.

    Batch jobs can use the result as their set of already seen URLs.
    """
    # Reading state requires Spark's state store coordinator, which starts on first use of streams.
    _ = spark.streams.active
    with session_defaults(spark, ROCKSDB_STATE_SETTINGS):
        state = (
            spark.read.format("statestore")
            .option("stateVarName", _STATE)
            .load(checkpoint)
        )
    if "url" in state.schema["key"].dataType.names:
        # Legacy unsharded checkpoints are keyed by URL. Rescaling migrates them to sharded state.
        sent_urls = state.select("key.url", "value.at")
    else:
        sent_urls = state.select("value.*").select(F.inline(F.arrays_zip("url", "at")))
    return sent_urls.select("url", F.timestamp_micros("at").alias("sent_at"))


def rescale_sent_urls(
    spark: SparkSession,
    old_checkpoint: str,
    new_checkpoint: str,
    num_partitions: int,
    horizon: timedelta | None = None,
    lateness: timedelta = timedelta(0),
) -> None:
    """Migrate a stopped query's state to `new_checkpoint` with `num_partitions` state partitions.

    `horizon` and `lateness` are the values the query will resume with. They may differ from the old
    ones, which allows adding a TTL to a query that previously kept state indefinitely.
    """
    sent_urls = read_sent_urls(spark, old_checkpoint).withColumnRenamed(
        "sent_at", "fetched_at"
    )

    def restore_state(stream: DataFrame) -> DataFrame:
        return deduplicate_url_stream(stream, ["fetched_at"], horizon, lateness)

    seed_checkpoint(
        old_checkpoint,
        new_checkpoint,
        num_partitions,
        sent_urls,
        restore_state,
        settings=DEDUPE_STATE_SETTINGS,
    )
