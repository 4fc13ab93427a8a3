"""Aggregations for the dashboard panels and live counts, each computed over its entire input."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.articles import LABELS, count_label, count_rows, event_hour
from newslens.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_interval_string,
    floor_to_period,
)
from newslens.sources.scratch import materialize

TOP_LANGUAGES = 15
TOP_SOURCES = 20

# Each grouping key is a string column or a period name (`event_time` truncated to it in UTC).
GroupingSets = Sequence[Sequence[str]]
PERIODS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
# Every panel can be derived from the counts for these grouping sets.
PANEL_GROUPING_SETS = (
    ("minute", "sentiment"),
    ("source", "sentiment"),
    ("detected_lang",),
)


def count_desc_order(key: str, count_col: str = "count") -> list[Column]:
    """Return a sort order of `count_col` descending, then `key` ascending with nulls last."""
    return [F.desc(count_col), F.asc_nulls_last(key)]


def count_by(articles: DataFrame, key: str) -> DataFrame:
    """Count rows per value of `key`. The result is unordered."""
    return articles.groupBy(key).count()


def hourly_volume(events: DataFrame) -> DataFrame:
    """Count rows per UTC hour of `event_time`. The result is unordered."""
    counts = events.groupBy(F.window("event_time", to_interval_string(HOUR))).count()
    return counts.select(*window_bounds(), "count")


def window_bounds() -> list[Column]:
    """Flatten Spark's `window` struct into `window_start` and `window_end` columns."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def sentiment_counts(articles: DataFrame) -> DataFrame:
    """Count articles per sentiment label, largest first. Non-English articles count as neutral."""
    return count_by(articles, "sentiment").orderBy(*count_desc_order("sentiment"))


def language_counts(articles: DataFrame) -> DataFrame:
    """Count articles per detected language, largest first."""
    return count_by(articles, "detected_lang").orderBy(
        *count_desc_order("detected_lang")
    )


def volume_per_minute(articles: DataFrame) -> DataFrame:
    """Count articles per minute, oldest first. Minutes with no articles are omitted."""
    minute = floor_to_period("event_time", MINUTE).alias("time")
    return articles.groupBy(minute).agg(count_rows()).orderBy("time")


def sentiment_trend(articles: DataFrame) -> DataFrame:
    """Count articles per hour and sentiment label, oldest first."""
    return (
        articles.groupBy(event_hour("time"), "sentiment")
        .count()
        .orderBy("time", "sentiment")
    )


def sentiment_matrix(articles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per hour with `extra_aggs` and a count per sentiment label, oldest first."""
    counts = articles.groupBy(event_hour("time")).agg(
        *extra_aggs, *map(count_label, LABELS)
    )
    return counts.orderBy("time")


def sentiment_by_source(articles: DataFrame) -> DataFrame:
    """Count articles per source and sentiment label, ordered by source, then count descending."""
    counts = articles.groupBy("source", "sentiment").count()
    return counts.orderBy(F.asc_nulls_last("source"), *count_desc_order("sentiment"))


def with_display_names(report: DataFrame) -> DataFrame:
    """Rename the columns of the per-source report to their display names."""
    return report.withColumnsRenamed(
        {"source": "Source", "sentiment": "Sentiment", "count": "Articles"}
    )


def sentiment_distribution(articles: DataFrame) -> DataFrame:
    """Return each sentiment label's count and share of all articles, largest first."""
    counts = sentiment_counts(articles)
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    return counts.withColumn("share", share).orderBy(*count_desc_order("sentiment"))


def top_languages(articles: DataFrame, k: int = TOP_LANGUAGES) -> DataFrame:
    """Return the `k` most frequent languages."""
    return language_counts(articles).limit(k)


def top_sources(articles: DataFrame, k: int = TOP_SOURCES) -> DataFrame:
    """Return the top `k` sources by article count, as (label, value)."""
    ranked = count_by(articles, "source").orderBy(*count_desc_order("source"))
    return ranked.limit(k).toDF("label", "value")


def get_grouping_keys(grouping_sets: GroupingSets) -> list[str]:
    """Return the distinct keys in `grouping_sets`, in order of first appearance."""
    return list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )


def count_by_grouping_sets(
    articles: DataFrame, grouping_sets: GroupingSets
) -> DataFrame:
    """Count articles for all `grouping_sets` in a single scan, returning (cut, *keys, count).

    `cut` is the zero-based index of the row's grouping set. Keys outside that set are null.
    """
    keys = get_grouping_keys(grouping_sets)
    period_cols = {
        key: floor_to_period("event_time", PERIODS[key])
        for key in keys
        if key in PERIODS
    }
    grouping_ids = [
        int("".join("01"[key not in key_set] for key in keys), 2)
        for key_set in grouping_sets
    ]
    set_index = (
        F.array_position(F.lit(grouping_ids).cast("array<long>"), F.grouping_id()) - 1
    )
    grouped = articles.withColumns(period_cols).groupingSets(
        list(map(list, grouping_sets)), *keys
    )
    counts = grouped.agg(set_index.cast("int").alias("cut"), count_rows("count"))
    return counts.select("cut", *keys, "count")


def build_all_panels(articles: DataFrame) -> DataFrame:
    """Build all six panels from a single scan of `articles`."""
    return build_panels_from_counts(
        materialize(count_by_grouping_sets(articles, PANEL_GROUPING_SETS))
    )


def build_panels_from_counts(counts: DataFrame) -> DataFrame:
    """Build the six panels from the counts for `PANEL_GROUPING_SETS`.

    Returns (panel, time, label, sentiment, count).
    """
    per_minute, per_source, per_language = (
        counts.filter(F.col("cut") == n) for n in range(3)
    )

    def sum_counts(df: DataFrame, **keys: Column) -> DataFrame:
        group_cols = [key.alias(name) for name, key in keys.items()]
        return df.groupBy(*group_cols).agg(F.sum("count").alias("count"))

    def top_k(df: DataFrame, key: str, k: int) -> DataFrame:
        return (
            sum_counts(df, label=F.col(key))
            .orderBy(*count_desc_order("label"))
            .limit(k)
        )

    sentiment = F.col("sentiment")
    panels = {
        "volume_per_minute": sum_counts(per_minute, time=F.col("minute")),
        "sentiment_trend": sum_counts(
            per_minute, time=floor_to_period("minute", HOUR), sentiment=sentiment
        ),
        "sentiment_by_source": per_source.select(
            F.col("source").alias("label"), "sentiment", "count"
        ),
        "sentiment_distribution": sum_counts(per_minute, sentiment=sentiment),
        "top_languages": top_k(per_language, "detected_lang", TOP_LANGUAGES),
        "top_sources": top_k(per_source, "source", TOP_SOURCES),
    }
    combined = reduce(
        lambda acc, panel: acc.unionByName(panel, allowMissingColumns=True),
        (df.withColumn("panel", F.lit(name)) for name, df in panels.items()),
    )
    return combined.select("panel", "time", "label", "sentiment", "count")
