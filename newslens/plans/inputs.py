"""Shared loaders for the tables, models and replays that queries use."""

from pyspark.sql import DataFrame, SparkSession

from newslens.operators.enrich import Models
from newslens.operators.language import LanguageDetector, fit_language_profiles
from newslens.operators.sentiment import Lexicon
from newslens.operators.themes import Watchlist
from newslens.sources.scratch import materialize
from newslens.sources.tables import load_table
from newslens.streaming.replay import Replay


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored history of enriched articles."""
    return load_table(spark, data_dir, "articles_enriched")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed responses, one per poll."""
    return load_table(spark, data_dir, "feed_responses")


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat export of the feed index."""
    return load_table(spark, data_dir, "feed_entries")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic's retained messages."""
    return load_table(spark, data_dir, "topic_messages")


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the English sentiment lexicon."""
    return Lexicon(load_table(spark, data_dir, "sentiment_lexicon"))


def load_watchlist(spark: SparkSession, data_dir: str) -> Watchlist:
    """Load the watchlist of themes and their terms."""
    return Watchlist(load_table(spark, data_dir, "watch_terms"))


def build_language_detector(spark: SparkSession, data_dir: str) -> LanguageDetector:
    """Train a language detector on all labeled samples."""
    profiles = fit_language_profiles(load_table(spark, data_dir, "language_samples"))
    return LanguageDetector(materialize(profiles))


def load_models(spark: SparkSession, data_dir: str) -> Models:
    """Return the language detector and the sentiment lexicon."""
    return Models(build_language_detector(spark, data_dir), lexicon(spark, data_dir))


def build_article_replay(spark: SparkSession, data_dir: str) -> Replay:
    """Build a replay of the stored articles in event-time order."""
    return Replay(articles(spark, data_dir), "event_time")


def build_shuffled_article_replay(spark: SparkSession, data_dir: str) -> Replay:
    """Build an unordered replay of the stored articles, so that most rows arrive late."""
    return Replay(articles(spark, data_dir))


def build_message_replay(spark: SparkSession, data_dir: str) -> Replay:
    """Build a replay of the topic's messages in offset order."""
    return Replay(messages(spark, data_dir), "msg_offset")
