"""Streaming feed ingestion: deduplicate by URL and publish each article once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.functions.clock import utc_date
from newslens.operators.feed import (
    select_event_inputs,
    explode_articles,
    has_failed,
    to_article_events,
    triage_responses,
)
from newslens.operators.wire import encode_events
from newslens.schemas import DATE, LONG, STRING, TIMESTAMP, struct_schema
from newslens.sources.sinks import AppendWriter
from newslens.sources.tables import read_table
from newslens.sources.topic import Topic
from newslens.streaming.queries import Trigger, start_query
from newslens.streaming.sent_urls import DEDUPE_STATE_SETTINGS, deduplicate_url_stream

# One hour longer than the feed's lookback window, so a URL expires only after the feed drops it.
DEDUPE_HORIZON = timedelta(hours=25)
_SENT_ENTRY_SCHEMA = struct_schema(
    entry_id=LONG, url=STRING, title=STRING, fetched_at=TIMESTAMP, day=DATE
)


def start_feed_ingest(
    responses: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: Trigger = None,
    horizon: timedelta | None = None,
) -> StreamingQuery:
    """Publish one event for each previously unseen URL in a stream of feed responses.

    The checkpoint stores the source offsets and each published URL with its timestamp. URLs are
    retained indefinitely, or until `horizon` has passed. Failed responses are skipped, and counted
    in the query progress under the observed metric `responses`.
    """
    triaged = triage_responses(responses).observe(
        "responses",
        F.count(F.lit(1)).alias("read"),
        F.count_if(has_failed()).alias("skipped"),
    )
    new_entries = deduplicate_url_stream(
        select_event_inputs(explode_articles(triaged)), horizon=horizon
    )
    messages = encode_events(to_article_events(new_entries))
    return start_query(
        messages, topic.writer(), checkpoint, trigger, settings=DEDUPE_STATE_SETTINGS
    )


def start_dedupe_with_horizon(
    entries: DataFrame,
    table: str,
    checkpoint: str,
    horizon: timedelta = DEDUPE_HORIZON,
    trigger: Trigger = None,
    lateness: timedelta = timedelta(0),
) -> StreamingQuery:
    """Append to `table` each entry whose URL was not emitted within the preceding `horizon`.

    A URL is evicted from state `lateness` after its horizon ends. If entries arrive in
    `fetched_at` order, the result does not depend on batch boundaries.
    """
    projected = entries.select("entry_id", "url", "title", "fetched_at")
    deduplicated = deduplicate_url_stream(projected, ["entry_id"], horizon, lateness)
    with_day = deduplicated.withColumn("day", utc_date("fetched_at"))
    return start_query(
        with_day,
        AppendWriter(table, "day"),
        checkpoint,
        trigger,
        settings=DEDUPE_STATE_SETTINGS,
    )


def read_deduplicated(spark: SparkSession, table: str) -> DataFrame:
    """Read the entries emitted by `start_dedupe_with_horizon`."""
    return read_table(spark, table, _SENT_ENTRY_SCHEMA, missing_ok=True).drop("day")
