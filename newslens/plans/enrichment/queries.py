"""Queries for message enrichment and the language and sentiment models it uses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.articles import count_rows, event_hour, is_english
from newslens.functions.clock import format_hour
from newslens.functions.text import analysis_text
from newslens.jobs.feed import ingest_feed
from newslens.jobs.models import load_detector, load_models, train_language_model
from newslens.operators import dashboard
from newslens.operators.skew import spread
from newslens.plans import inputs
from newslens.sources.scratch import scratch_path
from newslens.sources.tables import load_table, table_path
from newslens.sources.topic import FolderTopic
from newslens.streaming import live
from newslens.streaming.monitor import live_counts_path, start_monitor
from newslens.streaming.progress import Extent, to_unit_counts, read_progress
from newslens.streaming.queries import AVAILABLE_NOW_TRIGGER
from newslens.streaming.replay import Replay, run_replay, run_replay_with_restart

_HOLDOUT_MODULUS = 5


def fit_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count character trigrams per language in the labeled samples, and save the profiles."""
    samples = load_table(spark, data_dir, "language_samples")
    return train_language_model(samples, scratch_path(spark, "profiles"))
