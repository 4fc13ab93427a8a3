"""Live counts and metrics, maintained in Spark's state store."""

import threading
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from newslens.functions.articles import NEGATIVE, count_label, count_rows, valid_score
from newslens.functions.clock import HOUR, to_interval_string, utc_date
from newslens.operators.dashboard import hourly_volume, window_bounds
from newslens.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, struct_schema
from newslens.sources.sinks import MergeWriter, upsert_by_key
from newslens.sources.tables import read_table
from newslens.sources.versions import read_latest, write_version
from newslens.streaming.queries import Trigger, start_query, start_writer
from newslens.streaming.rescale import seed_checkpoint

SLIDE_DURATION = timedelta(minutes=15)
# Number of table versions to retain, so in-flight reads of an older version can finish.
_RETAINED_VERSIONS = 3
# Count queries run concurrently, so the lock keeps their console output from interleaving.
_console_lock = threading.Lock()

# Grouping key for counts by UTC hour: the column produced by `F.window`.
_HOUR_WINDOW_COLUMN = "window"
_HOURLY_COUNT_SCHEMA = struct_schema(
    window_start=TIMESTAMP, window_end=TIMESTAMP, count=LONG
)
_SLIDING_TONE_SCHEMA = struct_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    articles=LONG,
    negative=LONG,
    scored=LONG,
    mean_score=DOUBLE,
    day=DATE,
)


@dataclass(frozen=True)
class LiveCount:
    """A running count whose complete result is written, and optionally printed, after each batch.

    There is no watermark, so late rows are always counted. The state holds one row per key.
    """

    name: str
    key: str
    schema: StructType
    order: Sequence[str]
    ascending: Sequence[bool]

    def start(
        self,
        stream: DataFrame,
        folder: str,
        checkpoint: str,
        trigger: Trigger = None,
        show: bool = False,
    ) -> StreamingQuery:
        """Count `stream` into a dedicated table under `folder`, writing a new version per batch."""
        partial_counts = stream.withColumn("count", F.lit(1).cast("long"))
        return self.keep(self.totals(partial_counts), folder, checkpoint, trigger, show)

    def totals(self, partial_counts: DataFrame) -> DataFrame:
        """Sum partial counts by key. Each input row represents `count` rows up to `event_time`."""
        group_key = (
            F.window("event_time", to_interval_string(HOUR))
            if self.key == _HOUR_WINDOW_COLUMN
            else F.col(self.key)
        )
        max_event_time = F.max("event_time").alias("event_time")
        return partial_counts.groupBy(group_key).agg(
            F.sum("count").alias("count"), max_event_time
        )

    def keep(
        self,
        totals: DataFrame,
        folder: str,
        checkpoint: str,
        trigger: Trigger,
        show: bool,
    ) -> StreamingQuery:
        """Start the query like `start`, but from a stream already aggregated by `totals`."""
        versions = deque()

        def write_batch(counts: DataFrame, batch_id: int) -> None:
            spark = counts.sparkSession
            versions.append(write_version(counts, f"{folder}/{self.name}"))
            if len(versions) > _RETAINED_VERSIONS:
                versions.popleft().remove_all(spark)
            if show:
                write_console(
                    f"{self.name}, batch {batch_id}", self.read(spark, folder)
                )

        key_cols = window_bounds() if self.key == _HOUR_WINDOW_COLUMN else [self.key]
        return start_query(
            totals.select(*key_cols, "count"),
            write_batch,
            checkpoint,
            trigger,
            "complete",
        )

    def rescale(
        self,
        spark: SparkSession,
        old_checkpoint: str,
        new_checkpoint: str,
        num_partitions: int,
    ) -> None:
        """Migrate a stopped query's state to `new_checkpoint` with `num_partitions` partitions."""
        state = (
            spark.read.format("statestore")
            .load(old_checkpoint)
            .select("key.*", "value.*")
        )
        # Spark stores the max event time only if the query uses it, as the monitor's queries do.
        state_cols = [self.key, "count", "event_time"][: len(state.columns)]
        partial_counts = state.toDF(*state_cols)
        if "event_time" not in state_cols:
            event_time = (
                F.col("window.start")
                if self.key == _HOUR_WINDOW_COLUMN
                else F.lit(None).cast("timestamp")
            )
            partial_counts = partial_counts.withColumn("event_time", event_time)

        def rebuild_state(stream: DataFrame) -> DataFrame:
            return self.totals(stream).select(*state_cols)

        seed_checkpoint(
            old_checkpoint,
            new_checkpoint,
            num_partitions,
            partial_counts.drop(_HOUR_WINDOW_COLUMN),
            rebuild_state,
            "complete",
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the latest result, sorted for display."""
        counts = read_latest(
            spark, f"{folder}/{self.name}", self.schema, missing_ok=True
        )
        return counts.orderBy(*self.order, ascending=list(self.ascending))


def _build_live_count(name: str, key: str) -> LiveCount:
    schema = struct_schema(**{key: STRING}, count=LONG)
    return LiveCount(name, key, schema, ("count", key), (False, True))


SENTIMENT_COUNTS = _build_live_count("sentiment", "sentiment")
LANGUAGE_COUNTS = _build_live_count("language", "detected_lang")
HOURLY_VOLUME = LiveCount(
    "hourly", _HOUR_WINDOW_COLUMN, _HOURLY_COUNT_SCHEMA, ("window_start",), (True,)
)


def write_console(title: str, counts: DataFrame) -> None:
    """Print every row of `counts`, in order, fetching one partition at a time."""
    lines = counts.select(
        F.concat_ws("\t", *(F.col(name).cast("string") for name in counts.columns))
    )
    with _console_lock:
        print(title, "\t".join(counts.columns), sep="\n")
        for (line,) in lines.toLocalIterator():
            print(line)


def start_closed_hours(
    events: DataFrame,
    table: str,
    checkpoint: str,
    lateness: timedelta = HOUR,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append each hour's count once it is `lateness` past the hour's end, and evict its state."""
    counts = hourly_volume(
        events.withWatermark("event_time", to_interval_string(lateness))
    )
    writer = counts.writeStream.format("parquet").option("path", table)
    return start_writer(counts, writer, checkpoint, trigger)


def read_closed_hours(spark: SparkSession, table: str) -> DataFrame:
    """Read the hourly counts written by `start_closed_hours`."""
    return read_table(spark, table, _HOURLY_COUNT_SCHEMA, missing_ok=True)


def start_sliding_tone(
    articles: DataFrame,
    table: str,
    checkpoint: str,
    length: timedelta = HOUR,
    slide: timedelta = SLIDE_DURATION,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Aggregate volume and sentiment over sliding windows, upserting changed windows each batch."""
    window_stats = articles.groupBy(
        F.window("event_time", to_interval_string(length), to_interval_string(slide))
    ).agg(
        count_rows(),
        count_label(NEGATIVE),
        F.count(valid_score()).alias("scored"),
        F.avg(valid_score()).alias("mean_score"),
    )
    day = utc_date("window.start").alias("day")
    updates = window_stats.select(*window_bounds(), *window_stats.columns[1:], day)
    writer = MergeWriter(table, "day", upsert_by_key("window_start"))
    return start_query(updates, writer, checkpoint, trigger, "update")


def read_sliding_tone(spark: SparkSession, table: str) -> DataFrame:
    """Read the window aggregates maintained by `start_sliding_tone`."""
    return read_table(spark, table, _SLIDING_TONE_SCHEMA, missing_ok=True).drop("day")
