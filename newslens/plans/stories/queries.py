"""Queries that detect syndication between sources and cluster headlines into stories."""

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import stories, syndication
from newslens.plans import inputs


def syndicated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headlines published by multiple sources, with their first source and reach."""
    return syndication.syndicated_headlines(inputs.articles(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source pairs that share headlines, to separate syndicated from original coverage."""
    return syndication.source_overlap(inputs.articles(spark, data_dir))


def source_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by how often others republish their headlines, weighted by their influence."""
    return syndication.source_influence(inputs.articles(spark, data_dir))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster headlines into stories by linking those with 80% word overlap within 48 hours."""
    return stories.story_clusters(inputs.articles(spark, data_dir))


def daily_top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stories per day, grouping duplicate and near-duplicate headlines."""
    return stories.daily_top_stories(inputs.articles(spark, data_dir))


def cross_language_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match headlines about the same event across languages, with each one's lag from the first."""
    return stories.cross_language_stories(inputs.articles(spark, data_dir))
