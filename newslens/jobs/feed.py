"""Batch jobs for feed ingestion, backfills and tracking of published URLs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newslens.operators.feed import (
    FAILURE_OUTCOMES,
    FEED_ORDER,
    SEARCH_TERMS,
    dedupe_urls,
    explode_articles,
    build_deduplicated_events,
    has_failed,
    match_keywords,
    triage_responses,
)
from newslens.operators.feed_quality import summarize_responses
from newslens.operators.ordering import with_running_total
from newslens.operators.sketches import build_url_bloom_filter
from newslens.operators.wire import encode_events, parse_events
from newslens.schemas import INT, LONG, STRING, struct_schema
from newslens.sources.feed import read_feed
from newslens.sources.outbox import Outbox
from newslens.sources.scratch import materialize, release
from newslens.sources.tables import read_table, write_table
from newslens.sources.topic import Topic

log = logging.getLogger(__name__)

_DELIVERY_REPORT_SCHEMA = struct_schema(
    url=STRING, poll_id=LONG, item_index=INT, msg_partition=INT, msg_offset=LONG
)
_URL_FILTER_SCHEMA = struct_schema(block=LONG, bits=LONG, blocks=LONG)
# Parquet v2 delta-encodes the sorted block numbers to a few bits each, which keeps the Bloom
# filter near two bytes per URL.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}


def ingest_feed(
    spark: SparkSession,
    responses_path: str,
    topic: Topic,
    file_format: str = "json",
    seen: DataFrame | None = None,
) -> dict[str, int]:
    """Publish one event per URL in the responses at `responses_path`, excluding URLs in `seen`.

    Failed responses are skipped. Their counts by failure type are logged and returned.
    """
    events, skip_metrics = _build_new_events(
        read_feed(spark, responses_path, file_format), seen
    )
    topic.publish(encode_events(events))
    return _log_skipped_responses(skip_metrics)


def redeliver_missing(
    responses: DataFrame, topic: Topic, report_path: str
) -> dict[str, int]:
    """Publish, in feed order, an event for each URL in `responses` that is missing from the topic.

    Appends (url, poll_id, item_index, msg_partition, msg_offset) to `report_path` for each event,
    with the partition and offset read back from the topic. Events go through an outbox, so after
    a failure at any step the next run completes both the topic and the report. Failed responses
    are skipped and counted, as in `ingest_feed`.
    """
    spark = responses.sparkSession
    outbox = Outbox(topic, report_path)
    outbox.flush(spark)
    events, skip_metrics = _build_new_events(
        responses, seen=parse_events(topic.read(spark), ["url"])
    )
    missing_df = materialize(events)
    if not missing_df.isEmpty():
        numbered_df = with_running_total(missing_df, "place", F.lit(1), [], FEED_ORDER)
        outbox.send(
            encode_events(numbered_df, place="place", keep=["url", *FEED_ORDER])
        )
    release(missing_df)
    return _log_skipped_responses(skip_metrics)


def read_delivery_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the report of events that `redeliver_missing` has published so far."""
    return read_table(spark, report_path, _DELIVERY_REPORT_SCHEMA, missing_ok=True)


def _build_new_events(
    responses: DataFrame, seen: DataFrame | None
) -> tuple[DataFrame, Observation]:
    skip_metrics = Observation()
    triaged_df = triage_responses(responses).observe(
        skip_metrics,
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in FAILURE_OUTCOMES
        )
    )
    return (
        build_deduplicated_events(explode_articles(triaged_df), seen=seen),
        skip_metrics,
    )


def _log_skipped_responses(skip_metrics: Observation) -> dict[str, int]:
    counts = skip_metrics.get
    if any(counts.values()):
        log.warning("skipped feed responses: %s", counts)
    return counts


def triage_feed(
    spark: SparkSession,
    responses_path: str,
    quarantine_path: str,
    file_format: str = "json",
) -> DataFrame:
    """Write failed responses to a new quarantine table and return a summary of every response."""
    triaged_df = triage_responses(read_feed(spark, responses_path, file_format))
    failed_body = F.when(has_failed(), F.col("body")).alias("body")
    summary_df = materialize(
        summarize_responses(triaged_df, "fetched_at", "status", failed_body)
    )
    failed_df = summary_df.filter(has_failed())
    write_table(
        failed_df.select("poll_id", "fetched_at", "status", "body", "outcome"),
        quarantine_path,
    )
    return summary_df.drop("fetched_at", "status", "body")


def backfill_topic(
    entries: DataFrame, topic: Topic, terms: Sequence[str] = SEARCH_TERMS
) -> None:
    """Publish an event for each URL with an entry that matches a search term, regardless of age."""
    topic.publish(
        encode_events(
            build_deduplicated_events(match_keywords(entries, terms), ["entry_id"])
        )
    )


def update_seen_urls(
    entries: DataFrame, seen: DataFrame, output_path: str
) -> DataFrame:
    """Return each unseen URL's first entry, and write all URLs, old and new, to a new table."""
    candidates_df = entries.select("url", "entry_id", "title", "fetched_at")
    unseen_df = materialize(dedupe_urls(candidates_df, ["entry_id"], seen))
    existing_df = seen.groupBy("url").agg(F.min("sent_at").alias("sent_at"))
    write_table(existing_df.union(unseen_df.select("url", "fetched_at")), output_path)
    return unseen_df


def save_seen_filter(seen: DataFrame, path: str) -> None:
    """Save a Bloom filter of the URLs in `seen` as a new table."""
    write_table(
        build_url_bloom_filter(seen).sortWithinPartitions("block"),
        path,
        **_DELTA_ENCODING_OPTIONS
    )


def load_seen_filter(spark: SparkSession, path: str) -> DataFrame:
    """Load a Bloom filter written by `save_seen_filter`."""
    return read_table(spark, path, _URL_FILTER_SCHEMA)
