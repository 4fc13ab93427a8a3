"""Queries on article volume over time, by country and by source."""

import logging

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import coverage, episodes, timeline
from newslens.plans import inputs
from newslens.sources.scratch import scratch_path
from newslens.streaming import bursts
from newslens.streaming.replay import run_replay

log = logging.getLogger(__name__)


def ingestion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes between articles, which indicate ingestion outages."""
    return timeline.ingestion_gaps(inputs.articles(spark, data_dir))


def source_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time since each regular source's last article and flag unusually long gaps."""
    articles = inputs.articles(spark, data_dir)
    return timeline.source_heartbeat(articles, timeline.latest(articles, "event_time"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's volume with the baseline for that time of day and flag spikes."""
    return timeline.volume_spikes(inputs.articles(spark, data_dir))


def explain_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volume spike's distinctive terms, with their source counts and tone."""
    return episodes.explain_episodes(inputs.articles(spark, data_dir))


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit daily and weekly seasonality and forecast hourly volume for the latest week."""
    return timeline.forecast_volume(inputs.articles(spark, data_dir))


def last_day_vs_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's volume and negative coverage in the last 24 hours with the prior 24."""
    articles = inputs.articles(spark, data_dir)
    return timeline.compare_to_previous_period(
        articles, timeline.latest(articles, "event_time")
    )


def coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume, share, coverage breadth and English-language tone per country."""
    return coverage.by_country(inputs.articles(spark, data_dir))


def coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and tone for every drill-down by day, country, language and label."""
    return coverage.cube(inputs.articles(spark, data_dir))


def daily_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 sources by volume, with their previous day's rank."""
    return coverage.daily_top_sources(inputs.articles(spark, data_dir))


def stream_source_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay articles and incrementally update each source's publishing bursts."""
    work_dir = scratch_path(spark, "bursts")
    replay = inputs.build_article_replay(spark, data_dir)
    table = f"{work_dir}/bursts"
    checkpoint = f"{work_dir}/checkpoint"
    run_replay(
        lambda: bursts.start_source_bursts(replay.stream(), table, checkpoint), replay
    )
    return bursts.read_bursts(spark, table)


def stream_final_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay articles and emit each source's bursts once, an hour after they end."""
    work_dir = scratch_path(spark, "bursts")
    replay = inputs.build_article_replay(spark, data_dir)
    table = f"{work_dir}/bursts"
    checkpoint = f"{work_dir}/checkpoint"
    finished_run = run_replay(
        lambda: bursts.start_final_bursts(replay.stream(), table, checkpoint), replay
    )
    if dropped_count := bursts.count_dropped_late_rows(finished_run):
        log.warning("%d rows came too late for their bursts", dropped_count)
    return bursts.read_final_bursts(spark, table)
