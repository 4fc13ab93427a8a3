"""News coverage aggregates by country, by source and as a drill-down cube."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.articles import (
    UNKNOWN,
    count_rows,
    event_day,
    null_if_unknown,
    is_known,
    valid_score,
)
from newslens.functions.columns import ColumnOrName, coalesce_non_empty
from newslens.operators.dashboard import TOP_SOURCES
from newslens.operators.ordering import top_per_group
from newslens.operators.skew import join_skewed
from newslens.sources.scratch import materialize

CUBE_DIMENSIONS = ("day", "source_country", "detected_lang", "sentiment")


def _pre_aggregate(articles: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Pre-aggregate additive measures so distinct counts expand groups rather than raw rows."""
    return articles.groupBy(*keys).agg(
        count_rows(),
        F.count(valid_score()).alias("scored"),
        F.sum(valid_score()).alias("total"),
    )


def _mean_score() -> Column:
    return F.try_divide(F.sum("total"), F.sum("scored")).alias("mean_score")


def by_country(articles: DataFrame) -> DataFrame:
    """Compute daily volume, share, source and language counts, and mean sentiment per country.

    The mean sentiment score covers English articles only.
    """
    country = coalesce_non_empty("source_country", default=UNKNOWN).alias("country")
    partial_aggs = _pre_aggregate(
        articles, event_day(), country, "source", "detected_lang"
    )
    country_stats = partial_aggs.groupBy("day", "country").agg(
        F.sum("articles").alias("articles"),
        F.count_distinct(null_if_unknown("source")).alias("sources"),
        F.count_distinct(F.nullif("detected_lang", F.lit(UNKNOWN))).alias("languages"),
        F.sum("scored").alias("scored"),
        _mean_score(),
    )
    share = F.col("articles") / F.sum("articles").over(Window.partitionBy("day"))
    return country_stats.withColumn("day_share", share).select(
        "day",
        "country",
        "articles",
        "day_share",
        "sources",
        "languages",
        "scored",
        "mean_score",
    )


def cube(articles: DataFrame) -> DataFrame:
    """Compute volume, distinct sources and mean sentiment for every subset of `CUBE_DIMENSIONS`.

    `level` is the grouping ID: a bitmask of the rolled-up dimensions, with the first dimension as
    the most significant bit.
    """
    partial_aggs = _pre_aggregate(
        articles.withColumn("day", event_day()), *CUBE_DIMENSIONS, "source"
    )
    totals = partial_aggs.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("articles").alias("articles"),
        F.count_distinct("source").alias("sources"),
        _mean_score(),
    )
    return totals.select("level", *CUBE_DIMENSIONS, "articles", "sources", "mean_score")


def daily_top_sources(articles: DataFrame, k: int = TOP_SOURCES) -> DataFrame:
    """Return each day's top `k` sources by volume, with their previous-day rank and volume."""
    counts = materialize(
        articles.filter(is_known("source"))
        .groupBy(event_day(), "source")
        .agg(count_rows())
    )
    previous_counts = counts.select(
        F.date_add("day", 1).alias("day"),
        "source",
        F.col("articles").alias("previous_articles"),
    )
    top_k = top_per_group(counts, ["day"], [F.desc("articles"), "source"], k)
    top_sources = materialize(top_k.join(previous_counts, ["day", "source"], "left"))

    # Ranking all of a day's sources would sort them in a single task. Instead, compute each top
    # source's previous rank as one plus the number of sources that outranked it.
    other_sources = previous_counts.toDF("day", "rival", "rival_articles")
    ranks_higher = (F.col("rival_articles") > F.col("previous_articles")) | (
        (F.col("rival_articles") == F.col("previous_articles"))
        & (F.col("rival") < F.col("source"))
    )
    previous_ranks = (
        join_skewed(
            other_sources,
            top_sources.filter(F.col("previous_articles").isNotNull()),
            ["day"],
        )
        .groupBy("day", "rank")
        .agg((F.count_if(ranks_higher) + 1).cast("int").alias("previous_rank"))
    )
    return (
        top_sources.join(previous_ranks, ["day", "rank"], "left")
        .fillna(0, ["previous_articles"])
        .select(
            "day", "rank", "source", "articles", "previous_rank", "previous_articles"
        )
    )
