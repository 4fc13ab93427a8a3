"""Queries on theme coverage, frequent terms and emerging terms."""

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import sketches, themes
from newslens.plans import inputs
from newslens.sources.scratch import scratch_path
from newslens.streaming.emerging import read_emerging_terms, start_emerging_terms
from newslens.streaming.replay import Replay, run_replay_with_restart


def theme_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume and tone for each watchlist theme."""
    return themes.theme_trend(
        inputs.articles(spark, data_dir), inputs.load_watchlist(spark, data_dir)
    )


def source_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sources into eight segments by their distribution of watchlist themes."""
    articles = inputs.articles(spark, data_dir)
    return themes.source_segments(articles, inputs.load_watchlist(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent headline terms per language, using bounded memory."""
    return sketches.frequent_terms(inputs.articles(spark, data_dir))


def stream_emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic, with a restart, to detect new terms used by five sources in six hours."""
    work_dir = scratch_path(spark, "emerging")
    replay = Replay(inputs.messages(spark, data_dir), "msg_timestamp")
    run_replay_with_restart(
        lambda: start_emerging_terms(
            replay.stream(), work_dir, f"{work_dir}/checkpoint"
        ),
        replay,
    )
    return read_emerging_terms(spark, work_dir)
