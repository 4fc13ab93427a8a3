"""Maintenance queries for the enriched table: rollups, imputation and review sampling."""

from pyspark.sql import DataFrame, SparkSession
from newslens.operators import table_quality, tone
from newslens.plans import inputs
from newslens.sources.scratch import scratch_path
from newslens.streaming import merges
from newslens.streaming.replay import run_replay_with_restart


def update_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay articles, with a restart, merging batches into a rollup by hour, country and label."""
    work_dir = scratch_path(spark, "rollup")
    replay = inputs.build_shuffled_article_replay(spark, data_dir)
    table = f"{work_dir}/summary"
    checkpoint = f"{work_dir}/checkpoint"
    run_replay_with_restart(
        lambda: merges.start_hourly_rollup(replay.stream(), table, checkpoint), replay
    )
    return merges.read_hourly_rollup(spark, table)


def fill_unknown_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a country for articles that lack one from the same source's other articles."""
    return table_quality.infer_source_countries(inputs.articles(spark, data_dir))


def sample_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 100 titles per language and label for manual review."""
    return tone.review_sample(inputs.articles(spark, data_dir))
