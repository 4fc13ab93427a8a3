"""Sessionize each source's articles into bursts, in which articles are at most a gap apart."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.functions.articles import NEGATIVE, count_label, count_rows, event_day
from newslens.functions.clock import (
    HOUR,
    to_interval_string,
    to_period_index,
    shift_timestamp,
)
from newslens.schemas import LONG, STRING, TIMESTAMP, struct_schema
from newslens.sources.sinks import MergeWriter
from newslens.sources.tables import read_table
from newslens.streaming.queries import (
    ROCKSDB_STATE_SETTINGS,
    Trigger,
    start_query,
    start_writer,
)

BURST_GAP = timedelta(minutes=30)

_BURST_SCHEMA = struct_schema(
    source=STRING,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    articles=LONG,
    negative=LONG,
)


def _burst_aggregates() -> list[Column]:
    return [
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count_rows(),
        count_label(NEGATIVE),
    ]


def start_source_bursts(
    articles: DataFrame,
    table: str,
    checkpoint: str,
    gap: timedelta = BURST_GAP,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain all bursts, including open ones, in `table`. Any late row can merge two bursts.

    Bursts are split at midnight and partitioned by day, so a batch reads and rewrites only the
    partitions it affects. `read_bursts` merges the pieces back together.
    """

    def pre_aggregate(batch_df: DataFrame) -> DataFrame:
        # Rows in one gap-sized bucket share a burst, so even a high-volume source yields few rows.
        buckets = batch_df.groupBy(
            "source", event_day(), to_period_index("event_time", gap)
        )
        return buckets.agg(*_burst_aggregates()).select(
            *_BURST_SCHEMA.fieldNames(), "day"
        )

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return _merge_intervals(existing.unionByName(updates), gap, "source", "day")

    with_source = articles.filter(F.col("source").isNotNull())
    return start_query(
        with_source,
        MergeWriter(table, "day", merge, pre_aggregate),
        checkpoint,
        trigger,
    )


def _merge_intervals(intervals: DataFrame, gap: timedelta, *keys: str) -> DataFrame:
    """Merge each key's intervals that overlap or are within `gap` of each other."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "starts", F.col("first_time") > shift_timestamp(prev_max_end, gap)
    )
    with_burst_id = flagged.withColumn("burst", F.count_if("starts").over(window))
    bursts = with_burst_id.groupBy(*keys, "burst").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("articles").alias("articles"),
        F.sum("negative").alias("negative"),
    )
    return bursts.drop("burst")


def start_final_bursts(
    articles: DataFrame,
    table: str,
    checkpoint: str,
    gap: timedelta = BURST_GAP,
    lateness: timedelta = HOUR,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append each burst once, when the watermark (delayed by `lateness`) closes its session."""
    bursts = (
        articles.filter(F.col("source").isNotNull())
        .withWatermark("event_time", to_interval_string(lateness))
        .groupBy("source", F.session_window("event_time", to_interval_string(gap)))
        .agg(*_burst_aggregates())
        .select(*_BURST_SCHEMA.fieldNames())
    )
    # Merge sessions before the shuffle so a high-volume source cannot overload one state partition.
    settings = {
        **ROCKSDB_STATE_SETTINGS,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    writer = bursts.writeStream.format("parquet").option("path", table)
    return start_writer(bursts, writer, checkpoint, trigger, settings)


def read_bursts(
    spark: SparkSession, table: str, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Read the bursts maintained by `start_source_bursts`. `gap` must match the query's."""
    return _merge_intervals(
        read_table(spark, table, _BURST_SCHEMA, missing_ok=True), gap, "source"
    )


def read_final_bursts(spark: SparkSession, table: str) -> DataFrame:
    """Read the bursts written by `start_final_bursts`."""
    return read_table(spark, table, _BURST_SCHEMA, missing_ok=True)


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count the rows dropped by the `start_final_bursts` watermark in recent batches.

    Rows are counted after sessions are merged within each task.
    """
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress["stateOperators"]
    )
    return sum(operator["numRowsDroppedByWatermark"] for operator in operators)
