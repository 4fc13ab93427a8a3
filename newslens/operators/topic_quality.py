"""Data quality checks for the topic: invalid payloads, schema drift, resends and lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.articles import count_rows, event_day, event_hour
from newslens.functions.clock import parse_timestamp
from newslens.functions.columns import (
    coalesce_non_empty,
    is_non_empty,
    with_column_no_pushdown,
)
from newslens.functions.payload import json_field_types, parse_json_map
from newslens.functions.text import has_letter
from newslens.operators.feed import drop_missing_urls
from newslens.operators.ordering import with_running_total
from newslens.operators.skew import join_skewed
from newslens.operators.wire import decode_envelope, parse_events
from newslens.schemas import MESSAGE_ID_COLUMNS, PAYLOAD_FIELDS
from newslens.sources.scratch import materialize

# Fields that can identify an event, in order of precedence.
ID_FIELDS = ("article_id", "url", "tweet_id")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first validation check each message fails, or "ok"."""
    verdict = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "empty")
        .when(~F.is_valid_utf8(F.col("msg_value").cast("string")), "bad_utf8")
        .when(~F.col("is_object"), "not_object")
        .when(coalesce_non_empty(*ID_FIELDS).isNull(), "no_id")
        .when(~has_letter("title") & ~has_letter("text"), "no_text")
        .otherwise("ok")
    )
    return parse_events(messages, (*ID_FIELDS, "title", "text")).withColumn(
        "verdict", verdict
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report each day's top-level payload keys, their JSON types and their first offsets."""
    field_types = decode_envelope(messages).select(
        *MESSAGE_ID_COLUMNS, event_day(), F.inline(json_field_types("payload"))
    )
    field_stats = field_types.groupBy("day", "field", "json_type").agg(
        count_rows("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.min_by("msg_partition", F.struct("msg_offset", "msg_partition")).alias(
            "first_partition"
        ),
    )
    return field_stats.withColumn("declared", F.col("field").isin(*PAYLOAD_FIELDS))


def normalize_payload_versions(messages: DataFrame) -> DataFrame:
    """Map posts and all article event versions to one schema, with undeclared keys in `extras`."""
    parsed = with_column_no_pushdown(
        decode_envelope(messages), "members", parse_json_map("payload")
    )

    def coalesce_fields(*names: str) -> Column:
        return coalesce_non_empty(*(F.col("members")[name] for name in names))

    extras = F.map_filter("members", lambda key, _: ~key.isin(*PAYLOAD_FIELDS))
    normalized = parsed.select(
        *MESSAGE_ID_COLUMNS,
        coalesce_fields(*ID_FIELDS).alias("event_id"),
        F.when(coalesce_fields("article_id", "url").isNull(), "post")
        .otherwise("article")
        .alias("kind"),
        coalesce_fields("theme", "keyword").alias("subject"),
        coalesce_fields("title", "text").alias("headline"),
        coalesce_fields("published_at", "created_at").alias("published_ts"),
        coalesce_fields("source").alias("source"),
        coalesce_fields("source_country").alias("source_country"),
        "event_time",
        extras.alias("extras"),
    )
    return normalized.filter(F.col("event_id").isNotNull()).withColumns(
        {
            "published_ts": parse_timestamp("published_ts"),
            "extra_keys": F.size("extras"),
        }
    )


def resends_by_hour(messages: DataFrame) -> DataFrame:
    """Count first deliveries, resends and resends with a changed title per hour."""
    events = parse_events(messages, ("article_id", "title")).filter(
        is_non_empty("article_id")
    )
    versions = materialize(
        events.groupBy("article_id", "title", event_hour()).agg(
            count_rows("messages"),
            F.min(F.struct("event_time", "msg_offset")).alias("earliest"),
        )
    )
    first_versions = versions.groupBy("article_id").agg(
        F.min_by(F.struct("title", "hour"), "earliest").alias("first")
    )
    # Including the title in the join key limits skew: each key has at most one row per hour.
    join_key = F.struct("article_id", "title").alias("wording")
    originals = first_versions.select("article_id", "first.*").select(
        join_key, F.col("hour").alias("since")
    )
    joined = versions.select(join_key, "hour", "messages").join(
        originals, "wording", "left"
    )
    first_deliveries = F.count_if(F.col("since") == F.col("hour"))
    changed_resends = F.when(F.col("since").isNull(), F.col("messages")).otherwise(0)
    return joined.groupBy("hour").agg(
        first_deliveries.alias("first_deliveries"),
        (F.sum("messages") - first_deliveries).alias("resends"),
        F.sum(changed_resends).alias("changed_resends"),
    )


def reconcile(entries: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile feed entries with topic messages and return each URL's delivery status."""
    fetched = entries.select("url", "fetched_at")
    sent = parse_events(messages, ["url"]).select("url", "event_time")
    by_url = drop_missing_urls(
        fetched.unionByName(sent, allowMissingColumns=True)
    ).groupBy("url")
    feed_rows = F.count("fetched_at")
    topic_rows = F.count("event_time")
    status = (
        F.when(feed_rows == 0, "topic_only")
        .when(topic_rows == 0, "missing")
        .when(topic_rows == 1, "delivered")
        .otherwise("repeated")
    )
    return by_url.agg(
        feed_rows.alias("feed_rows"),
        topic_rows.alias("topic_rows"),
        status.alias("status"),
        F.min("fetched_at").alias("first_fetched"),
        F.min("event_time").alias("first_sent"),
    )


def publication_lag(messages: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and max publication-to-topic lag per source, in seconds."""
    events = parse_events(messages, ("source", "published_at"))
    lag = F.unix_micros("event_time") - F.unix_micros(parse_timestamp("published_at"))
    with_lag = with_column_no_pushdown(events, "lag", lag).filter(
        F.col("lag").isNotNull()
    )
    # Wrap the source in a struct to make the join null-safe.
    lag_counts = materialize(
        with_lag.groupBy(F.struct("source").alias("outlet"), "lag").count()
    )
    cumulative = with_running_total(
        lag_counts, "place", F.col("count"), ["outlet"], ["lag"]
    )
    totals = lag_counts.groupBy("outlet").agg(F.sum("count").alias("messages"))

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("place") * 100 >= F.col("messages") * percent
        return F.min(F.when(reaches_percentile, F.col("lag"))) / 1e6

    summary = (
        join_skewed(cumulative, totals, ["outlet"], keyed_like=lag_counts)
        .groupBy("outlet", "messages")
        .agg(
            F.sum(F.when(F.col("lag") < 0, F.col("count")).otherwise(0)).alias(
                "future_dated"
            ),
            percentile(50).alias("median_lag"),
            percentile(95).alias("p95_lag"),
            percentile(100).alias("max_lag"),
        )
    )
    return summary.select("outlet.source", *summary.columns[1:])
