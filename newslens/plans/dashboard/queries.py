"""Queries for the dashboard and console. Every panel covers the full history."""

from pyspark.sql import DataFrame, SparkSession
from newslens.operators import dashboard
from newslens.operators.wire import decode_envelope
from newslens.plans import inputs
from newslens.sources.scratch import scratch_path
from newslens.streaming import live
from newslens.streaming.replay import Replay, run_replay


def volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored articles per minute, to monitor peaks and ingestion liveness."""
    return dashboard.volume_per_minute(inputs.articles(spark, data_dir))


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per hour and sentiment label."""
    return dashboard.sentiment_trend(inputs.articles(spark, data_dir))


def sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hourly counts into one column per label, for a stacked chart."""
    return dashboard.sentiment_matrix(inputs.articles(spark, data_dir))


def sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per source and label, using display names for the columns."""
    return dashboard.with_display_names(
        dashboard.sentiment_by_source(inputs.articles(spark, data_dir))
    )


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each sentiment label."""
    return dashboard.sentiment_distribution(inputs.articles(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent detected languages."""
    return dashboard.top_languages(inputs.articles(spark, data_dir))


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most active sources."""
    return dashboard.top_sources(inputs.articles(spark, data_dir))


def _replay_live_count(
    live_count: live.LiveCount, stream: DataFrame, replay: Replay
) -> DataFrame:
    work_dir = scratch_path(stream.sparkSession, "live-count")
    run_replay(
        lambda: live_count.start(stream, work_dir, f"{work_dir}/checkpoint"), replay
    )
    return live_count.read(stream.sparkSession, work_dir)


def live_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored articles and maintain a running count per label."""
    replay = inputs.build_article_replay(spark, data_dir)
    return _replay_live_count(live.SENTIMENT_COUNTS, replay.stream(), replay)


def live_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored articles and maintain a running count per language."""
    replay = inputs.build_article_replay(spark, data_dir)
    return _replay_live_count(live.LANGUAGE_COUNTS, replay.stream(), replay)


def live_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and maintain hourly counts, including late-arriving messages."""
    replay = inputs.build_message_replay(spark, data_dir)
    return _replay_live_count(
        live.HOURLY_VOLUME, decode_envelope(replay.stream()), replay
    )
