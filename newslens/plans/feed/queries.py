"""Ingestion, search and data quality queries for the news feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.articles import count_rows
from newslens.jobs import feed as jobs
from newslens.operators import feed, feed_quality
from newslens.operators.sketches import probe_bloom_filter
from newslens.operators.timeline import latest
from newslens.operators.wire import parse_events
from newslens.plans import inputs
from newslens.schemas import EVENT_FIELDS, MESSAGE_ID_COLUMNS
from newslens.sources.feed import land_responses
from newslens.sources.scratch import scratch_path
from newslens.sources.tables import load_table, table_path, write_table
from newslens.sources.topic import FolderTopic
from newslens.streaming import ingest
from newslens.streaming.replay import Replay, run_replay_with_restart


def ingest_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one cleaned event per URL from the landed responses, and read the events back."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    jobs.ingest_feed(spark, table_path(data_dir, "feed_responses"), topic, "parquet")
    return parse_events(topic.read(spark), EVENT_FIELDS).select(*EVENT_FIELDS)


def resume_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses as a stream across a restart, and return the published events."""
    work_dir = scratch_path(spark, "feed-ingest")
    topic = FolderTopic(f"{work_dir}/topic")
    replay = Replay(inputs.responses(spark, data_dir), "poll_id")
    run_replay_with_restart(
        lambda: ingest.start_feed_ingest(
            replay.stream(), topic, f"{work_dir}/checkpoint"
        ),
        replay,
    )
    fields = "url", "title", "source", "source_country"
    return parse_events(topic.read(spark), fields).select(*fields)


def redeliver_missing_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish articles missing from the topic over repeated runs, and return them with offsets."""
    work_dir = scratch_path(spark, "redelivery")
    responses = inputs.responses(spark, data_dir)
    topic = FolderTopic(f"{work_dir}/topic")
    report_path = f"{work_dir}/report"
    write_table(inputs.messages(spark, data_dir), topic.path)
    median_poll_id = responses.agg(F.percentile_approx("poll_id", 0.5)).first()[0]
    for batch in (
        responses.filter(F.col("poll_id") <= median_poll_id),
        responses,
        responses,
    ):
        jobs.redeliver_missing(batch, topic, report_path)
    fields = "url", "title", "source", "source_country", "published_at"
    delivered = jobs.read_delivery_report(spark, report_path).drop("url")
    published = parse_events(
        topic.read(spark).join(delivered, list(MESSAGE_ID_COLUMNS)), fields
    )
    return published.select(*fields, *feed.FEED_ORDER, "msg_offset")


def triage_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses as JSON Lines, classify them and quarantine the unusable ones."""
    work_dir = scratch_path(spark, "triage")
    land_responses(inputs.responses(spark, data_dir), f"{work_dir}/landed")
    return jobs.triage_feed(spark, f"{work_dir}/landed", f"{work_dir}/quarantine")


def explode_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses into one row per item, without filtering or applying defaults."""
    return feed.explode_articles(
        feed.triage_responses(inputs.responses(spark, data_dir))
    )


def match_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries whose title or description matches a search term, with the matched terms."""
    matches = feed.match_keywords(inputs.entries(spark, data_dir))
    return matches.select(
        "entry_id", "url", "title", F.array_join("terms", ",").alias("terms")
    )


def _load_recent_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = inputs.entries(spark, data_dir)
    return feed.filter_lookback_window(entries, latest(entries, "fetched_at"))


def within_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries seen in the 24 hours up to the last fetch, regardless of date format."""
    return _load_recent_entries(spark, data_dir).select(
        "entry_id", "url", "seen_at", "used_fallback"
    )


def latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 entries from the last 24 hours that match a search term."""
    matches = feed.match_keywords(_load_recent_entries(spark, data_dir))
    ranked = feed.latest_articles(matches.select("entry_id", "url", "title", "seen_at"))
    return ranked.select("rank", "entry_id", "url", "title", "seen_at")


def dedupe_against_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entry for each URL not previously sent, and write the updated seen set."""
    seen_urls = load_table(spark, data_dir, "seen_urls")
    return jobs.update_seen_urls(
        inputs.entries(spark, data_dir), seen_urls, scratch_path(spark, "seen")
    )


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each feed URL against a saved Bloom filter of the seen set."""
    path = scratch_path(spark, "seen-filter")
    jobs.save_seen_filter(load_table(spark, data_dir, "seen_urls"), path)
    by_url = feed.drop_missing_urls(inputs.entries(spark, data_dir)).groupBy("url")
    return probe_bloom_filter(
        by_url.agg(count_rows("entries")), jobs.load_seen_filter(spark, path)
    )


def stream_dedupe_with_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed entries by URL across a restart, expiring each URL after 25 hours."""
    work_dir = scratch_path(spark, "dedupe")
    entries = inputs.entries(spark, data_dir).select(
        "entry_id", "url", "title", "fetched_at"
    )
    replay = Replay(entries, "fetched_at")
    run_replay_with_restart(
        lambda: ingest.start_dedupe_with_horizon(
            replay.stream(), f"{work_dir}/sent", f"{work_dir}/checkpoint"
        ),
        replay,
    )
    return ingest.read_deduplicated(spark, f"{work_dir}/sent")


def backfill_entries_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one event per matching URL in the feed export, and read the messages back."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    jobs.backfill_topic(inputs.entries(spark, data_dir), topic)
    fields = "url", "title", "source", "source_country", "published_at"
    return parse_events(topic.read(spark), fields).select(*fields, "payload")


def headline_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title changes per URL, which keep-first deduplication would hide."""
    return feed_quality.find_headline_revisions(inputs.entries(spark, data_dir))


def feed_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per hour how often polls failed or hit the limit, and how many items were new."""
    return feed_quality.health_by_hour(
        feed.triage_responses(inputs.responses(spark, data_dir))
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of consecutive failed polls and when the feed recovered."""
    return feed_quality.find_outages(
        feed.triage_responses(inputs.responses(spark, data_dir))
    )


def feed_field_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per domain how often fields are missing and which defaults are applied."""
    return feed_quality.missing_field_report(inputs.entries(spark, data_dir))
