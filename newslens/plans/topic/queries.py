"""Queries that parse, validate and reconcile topic messages."""

from pyspark.sql import DataFrame, SparkSession

from newslens.functions.text import analysis_text
from newslens.operators import topic_quality, wire
from newslens.operators.sketches import rolling_distinct
from newslens.plans import inputs
from newslens.schemas import PAYLOAD_FIELDS
from newslens.sources.scratch import scratch_path
from newslens.streaming import delivery, live, merges
from newslens.streaming.replay import Replay, run_replay, run_replay_with_restart


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's 13 payload fields and analysis text; malformed payloads give nulls."""
    events = wire.parse_events(inputs.messages(spark, data_dir))
    text = analysis_text("title", "text").alias("analysis_text")
    return events.select("msg_offset", *PAYLOAD_FIELDS, "event_time", text)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payload keys and JSON types seen each day, including keys not in the schema."""
    return topic_quality.schema_drift(inputs.messages(spark, data_dir)).drop(
        "first_partition"
    )


def upsert_articles_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic, with a restart, and upsert into a table with one row per article."""
    work_dir = scratch_path(spark, "upsert")
    replay = inputs.build_message_replay(spark, data_dir)
    table = f"{work_dir}/articles"
    checkpoint = f"{work_dir}/checkpoint"
    run_replay_with_restart(
        lambda: merges.start_article_upsert(replay.stream(), table, checkpoint), replay
    )
    return merges.read_current_articles(spark, table)


def resent_articles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each hour's volume is resent articles, with or without a new title."""
    return topic_quality.resends_by_hour(inputs.messages(spark, data_dir))


def reconcile_feed_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that are missing from the topic, duplicated on it, or absent from the feed."""
    entries = inputs.entries(spark, data_dir)
    messages = inputs.messages(spark, data_dir)
    return topic_quality.reconcile(entries, messages)


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from publication to arrival on the topic, per source."""
    return topic_quality.publication_lag(inputs.messages(spark, data_dir))


def stream_closed_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and emit each hourly count once, an hour after its window ends."""
    work_dir = scratch_path(spark, "closed-hours")
    replay = inputs.build_message_replay(spark, data_dir)
    events = wire.decode_envelope(replay.stream())
    table = f"{work_dir}/hours"
    run_replay(
        lambda: live.start_closed_hours(events, table, f"{work_dir}/checkpoint"), replay
    )
    return live.read_closed_hours(spark, table)


def stream_delivery_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed and topic streams to check which entries are delivered within an hour."""
    work_dir = scratch_path(spark, "deliveries")
    table = f"{work_dir}/matches"
    checkpoint = f"{work_dir}/checkpoint"
    entries = inputs.entries(spark, data_dir).select("entry_id", "url", "fetched_at")
    feed_replay = Replay(entries, "fetched_at")
    topic_replay = Replay(inputs.messages(spark, data_dir), "msg_timestamp")
    run_replay(
        lambda: delivery.start_delivery_join(
            feed_replay.stream(), topic_replay.stream(), table, checkpoint
        ),
        feed_replay,
        topic_replay,
    )
    delivery.close_delivery_join(spark, table, checkpoint)
    return delivery.read_deliveries(spark, table).drop("msg_partition")
