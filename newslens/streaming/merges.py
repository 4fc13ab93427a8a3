"""Summary tables updated incrementally from each micro-batch, without rescanning history.

Each batch is pre-aggregated so that a hot key cannot overload a single task, and is merged exactly
once even if Spark retries it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.functions.articles import (
    NEGATIVE,
    NEUTRAL_THRESHOLD,
    count_label,
    count_rows,
    event_day,
    event_hour,
    is_english,
    is_scored,
    valid_score,
)
from newslens.functions.clock import DAY, to_period_index
from newslens.functions.columns import is_non_empty
from newslens.operators.ordering import with_running_total
from newslens.operators.themes import Watchlist, explode_themes
from newslens.operators.wire import parse_events
from newslens.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, struct_schema
from newslens.sources import folders
from newslens.sources.sinks import AppendWriter, MergeWriter, upsert_by_key
from newslens.sources.tables import read_partitions, read_table
from newslens.streaming.queries import ROCKSDB_STATE_SETTINGS, Trigger, start_query

MIN_ALERT_ARTICLES = 3
TONE_DECAY = 0.9
SOURCE_BUCKETS = 8
COMPACTION_INTERVAL = 32
MESSAGES_PER_SEGMENT = 100_000

_ROLLUP_KEYS = ("day", "hour", "source_country", "sentiment")
_ROLLUP_SCHEMA = struct_schema(
    hour=TIMESTAMP,
    source_country=STRING,
    sentiment=STRING,
    articles=LONG,
    scored=LONG,
    score_sum=DOUBLE,
    day=DATE,
)
_ARTICLE_FIELDS = ("title", "source", "source_country")
_CURRENT_ARTICLE_SCHEMA = struct_schema(
    article_id=STRING,
    **dict.fromkeys(_ARTICLE_FIELDS, STRING),
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    deliveries=LONG,
    home=STRING,
)
_THEME_HOUR_SCHEMA = struct_schema(
    theme=STRING, hour=TIMESTAMP, articles=LONG, negative=LONG, alert=STRING, day=DATE
)
_SOURCE_TONE_SCHEMA = struct_schema(
    source=STRING,
    scored=LONG,
    smoothed_tone=DOUBLE,
    negative_run=LONG,
    last_time=TIMESTAMP,
)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def hourly_rollup_writer(table: str) -> MergeWriter:
    """Return a writer that merges article batches into counts by hour, country and sentiment."""

    def aggregate_batch(articles: DataFrame) -> DataFrame:
        return articles.groupBy(
            event_day(), event_hour(), "source_country", "sentiment"
        ).agg(
            count_rows(),
            F.count(valid_score()).alias("scored"),
            F.sum(valid_score()).alias("score_sum"),
        )

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = existing.unionByName(updates).groupBy(*_ROLLUP_KEYS)
        return grouped.agg(*_sum_columns("articles", "scored", "score_sum"))

    return MergeWriter(table, "day", merge, aggregate_batch)


def start_hourly_rollup(
    articles: DataFrame, table: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain the hourly rollup in `table`. Late rows update the hour of their event time."""
    return start_query(articles, hourly_rollup_writer(table), checkpoint, trigger)


def read_hourly_rollup(spark: SparkSession, table: str) -> DataFrame:
    """Read the hourly rollup and compute the mean score of each group."""
    rollup = read_table(spark, table, _ROLLUP_SCHEMA, missing_ok=True)
    mean_score = F.try_divide("score_sum", "scored")
    return rollup.withColumn("mean_score", mean_score).drop("day", "score_sum")


def start_article_upsert(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    segment: int = MESSAGES_PER_SEGMENT,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Upsert each article's latest version into `table`. Older, late messages never overwrite it.

    Ties on event time are broken by the higher offset, then the higher topic partition.
    Articles are looked up by id in the state store, not in the table. A row stays in the table
    partition it was inserted into (`home`), derived from its first message's day, topic partition
    and range of `segment` offsets. A batch reads and rewrites only the partitions containing its
    articles, and no partition exceeds `segment` rows, regardless of daily volume.
    """
    parsed = parse_events(messages, ("article_id", *_ARTICLE_FIELDS))
    events = parsed.filter(is_non_empty("article_id"))
    segment_index = F.call_function("div", F.col("msg_offset"), F.lit(segment))
    partition_key = F.concat_ws(
        "_", to_period_index("event_time", DAY), "msg_partition", segment_index
    )
    version_order = F.struct("event_time", "msg_offset", "msg_partition")
    articles = events.groupBy("article_id").agg(
        F.max_by(F.struct(*_ARTICLE_FIELDS), version_order).alias("newest"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        count_rows("deliveries"),
        F.first(partition_key).alias("home"),
    )
    updates = articles.select("*", "newest.*").select(
        *_CURRENT_ARTICLE_SCHEMA.fieldNames()
    )
    writer = MergeWriter(table, "home", upsert_by_key("article_id"))
    return start_query(
        updates, writer, checkpoint, trigger, "update", ROCKSDB_STATE_SETTINGS
    )


def read_current_articles(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per article, with its first and last seen times and delivery count."""
    return read_table(spark, table, _CURRENT_ARTICLE_SCHEMA, missing_ok=True).drop(
        "home"
    )


def start_negative_alerts(
    articles: DataFrame,
    watchlist: Watchlist,
    table: str,
    checkpoint: str,
    min_articles: int = MIN_ALERT_ARTICLES,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Raise an alert for each theme and hour in which most English coverage is negative.

    `table` has one row per theme and hour. Its `alert` column is null, "raised", or "withdrawn" if
    the alert condition no longer holds after later rows are merged.
    """

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        counts = (
            explode_themes(batch.filter(is_english()), watchlist)
            .groupBy("theme", event_day(), event_hour())
            .agg(count_rows(), count_label(NEGATIVE))
        )
        return counts.withColumn("alert", F.lit(None).cast("string"))

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = existing.unionByName(updates).groupBy("theme", "day", "hour")
        totals = grouped.agg(
            *_sum_columns("articles", "negative"), F.max("alert").alias("alert")
        )
        should_alert = (F.col("articles") >= min_articles) & (
            2 * F.col("negative") > F.col("articles")
        )
        alert = F.when(should_alert, "raised").when(
            F.col("alert").isNotNull(), "withdrawn"
        )
        return totals.withColumn("alert", alert)

    return start_query(
        articles, MergeWriter(table, "day", merge, aggregate_batch), checkpoint, trigger
    )


def read_alerts(spark: SparkSession, table: str, state: str = "raised") -> DataFrame:
    """Read the alerts in the given `state`, either "raised" or "withdrawn"."""
    alerts = read_table(spark, table, _THEME_HOUR_SCHEMA, missing_ok=True).filter(
        F.col("alert") == state
    )
    negative_share = F.col("negative") / F.col("articles")
    return alerts.withColumn("negative_share", negative_share).drop("alert", "day")


def start_source_tone(
    articles: DataFrame,
    folder: str,
    checkpoint: str,
    memory: float = TONE_DECAY,
    buckets: int = SOURCE_BUCKETS,
    compact_every: int = COMPACTION_INTERVAL,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain each source's exponentially smoothed score and current streak of negative scores.

    `memory` is the decay factor. Articles must arrive in event-time order. Each batch appends only
    the sources it updates to the latest generation of the changelog in `folder/changes`. Every
    `compact_every` batches, that generation is compacted into `folder/current`, which has `buckets`
    partitions, and a new generation starts.
    """

    def compute_tone_updates(batch: DataFrame) -> DataFrame:
        existing = read_source_tone(batch.sparkSession, folder)
        return _merge_tone_state(existing, _compute_batch_tone(batch, memory), memory)

    def bucket_latest_tones(changes: DataFrame) -> DataFrame:
        return _get_latest_tones(changes).withColumn(
            "bucket", F.pmod(F.hash("source"), buckets)
        )

    append_changes = AppendWriter(
        f"{folder}/changes", "generation", compute_tone_updates
    )
    compact = MergeWriter(
        f"{folder}/current", "bucket", upsert_by_key("source"), bucket_latest_tones
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        generation, changes = _read_latest_generation(batch.sparkSession, folder)
        if generation and batch_id % compact_every == 0:
            compact(changes, batch_id)
            generation += 1
        metadata_columns = {
            "batch_id": F.lit(batch_id).cast("long"),
            "generation": F.lit(generation or 1),
        }
        append_changes(batch.withColumns(metadata_columns), batch_id)

    scored_articles = articles.filter(is_scored() & F.col("source").isNotNull())
    return start_query(scored_articles, write_batch, checkpoint, trigger)


def _read_latest_generation(spark: SparkSession, folder: str) -> tuple[int, DataFrame]:
    """Return the number (0 if none) and rows of the only generation that may be uncompacted."""
    changelog_path = f"{folder}/changes"
    prefix = "generation="
    partition_dirs = (
        name for name in folders.names(spark, changelog_path) if name.startswith(prefix)
    )
    generation = max(
        (int(name.removeprefix(prefix)) for name in partition_dirs), default=0
    )
    return generation, read_partitions(
        spark, changelog_path, _SOURCE_TONE_SCHEMA, "generation", [generation]
    )


def _get_latest_tones(versions: DataFrame) -> DataFrame:
    """Return each source's latest version, identified by the highest `scored` count."""
    latest = F.max_by(F.struct(*_SOURCE_TONE_SCHEMA.fieldNames()), "scored").alias(
        "newest"
    )
    return versions.groupBy("source").agg(latest).select("newest.*")


def _compute_batch_tone(scored_articles: DataFrame, memory: float) -> DataFrame:
    """Compute each source's tone from this batch alone, along with its first score.

    Smoothing is a weighted sum in which a score's weight depends only on how many scores follow it.
    `negative_run` is null if all scores are negative, since the streak may predate the batch.
    """
    score = F.col("sentiment_score")
    occurrences = F.col("count")
    group_keys = "generation", "batch_id", "source"
    score_counts = scored_articles.groupBy(
        *group_keys, "event_time", "sentiment_score"
    ).count()
    newest_first = [F.desc("event_time"), F.desc("sentiment_score")]
    cumulative_counts = with_running_total(
        score_counts, "through", occurrences, ["source"], newest_first
    )
    num_later_scores = F.col("through") - occurrences
    weight = F.pow(F.lit(memory), num_later_scores) - F.pow(F.lit(memory), "through")
    first_score = F.max_by(score, "through")
    tone = (
        F.sum(weight * score) + F.pow(F.lit(memory), F.sum(occurrences)) * first_score
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum(occurrences).alias("scored"),
        tone.alias("smoothed_tone"),
        F.min(F.when(score > -NEUTRAL_THRESHOLD, num_later_scores)).alias(
            "negative_run"
        ),
        F.max("event_time").alias("last_time"),
        first_score.alias("first_score"),
    )


def _merge_tone_state(
    existing: DataFrame, updates: DataFrame, memory: float
) -> DataFrame:
    old = existing.alias("old")
    new = updates.alias("new")
    # Smoothing was initialized with the batch's first score; replace that with the stored tone.
    initial_weight = F.pow(F.lit(memory), "new.scored")
    correction = initial_weight * (
        F.col("old.smoothed_tone") - F.col("new.first_score")
    )
    extended_streak = F.coalesce("old.negative_run", F.lit(0)) + F.col("new.scored")
    return new.join(old, "source", "left").select(
        "source",
        (F.coalesce("old.scored", F.lit(0)) + F.col("new.scored")).alias("scored"),
        (F.col("new.smoothed_tone") + F.coalesce(correction, F.lit(0.0))).alias(
            "smoothed_tone"
        ),
        F.coalesce("new.negative_run", extended_streak).alias("negative_run"),
        F.greatest("old.last_time", "new.last_time").alias("last_time"),
        "new.batch_id",
        "new.generation",
    )


def read_source_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Read each source's current tone state, including changes not yet compacted."""
    _, changes = _read_latest_generation(spark, folder)
    compacted = read_table(
        spark, f"{folder}/current", _SOURCE_TONE_SCHEMA, missing_ok=True
    )
    return _get_latest_tones(compacted.unionByName(changes))
