"""Join the feed stream with the topic stream to check which entries are delivered on time.

Entries and messages are unioned into one stream of URL events. Each batch is joined with itself and
with a state buffer of events whose deadline is still open. The buffer stores each row once.
"""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.functions.clock import HOUR, to_micros, to_period_index
from newslens.operators.feed import drop_missing_urls
from newslens.operators.skew import join_with_grid_salting, join_skewed
from newslens.operators.wire import parse_events
from newslens.schemas import (
    DOUBLE,
    INT,
    LONG,
    MESSAGE_ID_COLUMNS,
    STRING,
    struct_schema,
)
from newslens.sources.scratch import materialize
from newslens.sources.sinks import AppendWriter
from newslens.sources.tables import read_table
from newslens.streaming.queries import Trigger, start_query
from newslens.streaming.tail import StateBuffer, is_retained

DELIVERY_DEADLINE = HOUR
_FEED, _TOPIC = "feed", "topic"
_JOIN_EVENT_SCHEMA = struct_schema(
    side=STRING,
    url=STRING,
    time=LONG,
    entry_id=LONG,
    msg_partition=INT,
    msg_offset=LONG,
)
_DELIVERY_SCHEMA = struct_schema(
    entry_id=LONG, msg_partition=INT, msg_offset=LONG, url=STRING, delay_seconds=DOUBLE
)


def start_delivery_join(
    entries: DataFrame,
    messages: DataFrame,
    table: str,
    checkpoint: str,
    deadline: timedelta = DELIVERY_DEADLINE,
    lateness: timedelta = HOUR,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append a row for each entry and each same-URL message that follows it within `deadline`.

    A row is evicted from state once both streams are `lateness` past its deadline. An entry still
    unmatched at that point is emitted with nulls. Entries that arrive even later are not dropped:
    they are matched against the remaining messages, or emitted as unmatched immediately.

    Hot URLs need not be known in advance. Each batch counts its own join keys and salts the skewed
    ones according to their size. The number of tasks may change between runs.
    """
    if deadline <= timedelta(0) or lateness < timedelta(0):
        raise ValueError("deadline must be positive, and lateness must not be negative")
    state_buffer = _open_state_buffer(checkpoint)
    writer = AppendWriter(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state = state_buffer.state(batch_df.sparkSession)
        if prev_state.batch >= batch_id:
            return
        new_events = materialize(batch_df)
        buffered_events = state_buffer.read(batch_df.sparkSession, prev_state)
        max_event_times = _advance_max_event_times(prev_state.clocks, new_events)
        cutoff = prev_state.cutoff
        if max_event_times.keys() == {_FEED, _TOPIC}:
            cutoff = max(
                cutoff, min(max_event_times.values()) - to_micros(deadline + lateness)
            )
        all_events = new_events.unionByName(buffered_events)
        unmatched = _find_unmatched_entries(
            all_events.filter(~is_retained(cutoff)), all_events, deadline
        )
        writer(
            _find_new_matches(new_events, buffered_events, deadline).unionByName(
                unmatched
            ),
            batch_id,
        )
        state_buffer.advance(prev_state, batch_id, new_events, max_event_times, cutoff)

    return start_query(
        _union_join_events(entries, messages), process_batch, checkpoint, trigger
    )


def close_delivery_join(
    spark: SparkSession,
    table: str,
    checkpoint: str,
    deadline: timedelta = DELIVERY_DEADLINE,
) -> None:
    """Flush the remaining unmatched entries after both streams have permanently ended.

    Reads only the state buffer. Idempotent, including when retried after a crash.
    """
    state_buffer = _open_state_buffer(checkpoint)
    state = state_buffer.state(spark)
    if state.parts:
        buffered_events = state_buffer.read(spark, state)
        # Folder names are unique, so they distinguish this flush from that of any other checkpoint.
        flush_id = uuid.uuid5(uuid.NAMESPACE_URL, max(state.parts)).hex
        AppendWriter(table, name=flush_id)(
            _find_unmatched_entries(buffered_events, buffered_events, deadline),
            state.batch,
        )


def read_buffered_events(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the entries and messages still in the join state, with `side` "feed" or "topic"."""
    state_buffer = _open_state_buffer(checkpoint)
    return state_buffer.read(spark, state_buffer.state(spark)).withColumn(
        "time", F.timestamp_micros("time")
    )


def read_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """Read the matches and unmatched entries emitted so far."""
    return read_table(spark, table, _DELIVERY_SCHEMA, missing_ok=True)


def _open_state_buffer(checkpoint: str) -> StateBuffer:
    return StateBuffer(f"{checkpoint}/tail", _JOIN_EVENT_SCHEMA)


def _union_join_events(entries: DataFrame, messages: DataFrame) -> DataFrame:
    def to_join_events(
        df: DataFrame, side: str, time_col: str, *id_cols: str
    ) -> DataFrame:
        common_cols = F.lit(side).alias("side"), F.unix_micros(time_col).alias("time")
        return (
            drop_missing_urls(df)
            .select(*common_cols, "url", *id_cols)
            .to(_JOIN_EVENT_SCHEMA)
        )

    topic_events = to_join_events(
        parse_events(messages, ["url"]), _TOPIC, "event_time", *MESSAGE_ID_COLUMNS
    )
    return to_join_events(entries, _FEED, "fetched_at", "entry_id").union(topic_events)


def _advance_max_event_times(
    max_event_times: dict[str, int], new_events: DataFrame
) -> dict[str, int]:
    """Return each side's maximum event time, updated with `new_events`."""
    batch_max_times = (
        new_events.dropna(subset="time").groupBy("side").agg(F.max("time")).collect()
    )
    return max_event_times | {
        side: max(time, max_event_times.get(side, time))
        for side, time in batch_max_times
    }


def _prepare_join_side(events: DataFrame, side: str, deadline: timedelta) -> DataFrame:
    """Filter to one side and add `period`, a deadline-sized time bucket.

    A message can match entries in its own period or the previous one.
    """
    period = to_period_index(F.timestamp_micros("time"), deadline)
    return events.filter(F.col("side") == side).withColumn("period", period)


def _find_new_matches(
    new_events: DataFrame, buffered_events: DataFrame, deadline: timedelta
) -> DataFrame:
    """Return matches involving at least one new event. Buffered pairs never share a join key."""
    all_events = new_events.withColumn("is_new", F.lit(True)).union(
        buffered_events.withColumn("is_new", F.lit(False))
    )
    join_key = F.struct("url", "period", "is_new").alias("key")
    entries = _prepare_join_side(all_events, _FEED, deadline).select(
        join_key, "entry_id", F.col("time").alias("fetched")
    )
    matching_flags = F.when(F.col("is_new"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    messages = (
        _prepare_join_side(all_events, _TOPIC, deadline)
        .withColumn("period", F.explode(F.array(F.col("period") - 1, "period")))
        .withColumn("is_new", F.explode(matching_flags))
        .select(join_key, *MESSAGE_ID_COLUMNS, "time")
    )
    delay = F.col("time") - F.col("fetched")
    matches = join_with_grid_salting(entries, messages, "key").filter(
        delay.between(0, to_micros(deadline))
    )
    return matches.select(
        "entry_id", *MESSAGE_ID_COLUMNS, "key.url", (delay / 1e6).alias("delay_seconds")
    )


def _find_unmatched_entries(
    expiring_events: DataFrame, all_events: DataFrame, deadline: timedelta
) -> DataFrame:
    """Return the entries in `expiring_events` with no matching message in `all_events`.

    A message is retained as long as any entry it matches. If an entry has a match, then the last
    message of its period or the first of the next also matches. Checking only those two avoids
    generating every entry-message pair.
    """
    time, period = F.col("time"), F.col("period")
    boundary_times = (
        _prepare_join_side(all_events, _TOPIC, deadline)
        .withColumn("back", F.explode(F.lit([0, 1])))
        .groupBy("url", (period - F.col("back")).alias("period"))
        .agg(
            F.max(F.when(F.col("back") == 0, time)).alias("last"),
            F.min(F.when(F.col("back") == 1, time)).alias("next"),
        )
    )
    is_matched = (F.col("last") >= time) | (F.col("next") <= time + to_micros(deadline))
    joined = join_skewed(
        _prepare_join_side(expiring_events, _FEED, deadline),
        boundary_times,
        ["url", "period"],
        "left",
    )
    return (
        joined.filter(~is_matched.eqNullSafe(True))
        .select("entry_id", "url")
        .to(_DELIVERY_SCHEMA)
    )
