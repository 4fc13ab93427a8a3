"""The article events topic, backed by Kafka or by a folder that emulates it.

Both implementations accept messages as (msg_offset, msg_value, msg_timestamp), and return them
with their assigned offset and `msg_partition`.
"""

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.wire import with_default_partition
from newslens.schemas import PARTITIONED_MESSAGE_SCHEMA
from newslens.session import get_shuffle_partitions
from newslens.sources import folders
from newslens.sources.scratch import materialize
from newslens.sources.sinks import AppendWriter, BatchWriter
from newslens.sources.tables import read_table, stream_table, write_table
from newslens.sources.versions import VersionedJsonStore

# Maximum number of seconds that the clock timestamping messages may lag the application's clock.
CLOCK_SKEW_TOLERANCE = 300
DEFAULT_TOPIC = "articles"
_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector, e.g. security settings or `maxOffsetsPerTrigger`.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    starting_offsets: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        """Return the connector options for reading."""
        return self._options(subscribe=self.name, startingOffsets=self.starting_offsets)

    def write_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return self._options(topic=self.name)

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read the retained messages as a batch, or as a stream that starts with them."""
        reader = spark.readStream if streaming else spark.read
        return from_kafka_records(
            reader.format("kafka").options(**self.read_options()).load()
        )

    def bookmark(self, spark: SparkSession) -> int:
        """Return a timestamp, in epoch milliseconds, that precedes any message sent from now on."""
        return int(1_000 * (time.time() - CLOCK_SKEW_TOLERANCE))

    def options_since(self, bookmark: int) -> dict[str, str]:
        """Return the connector options for reading every partition starting at `bookmark`."""
        start_options = {
            "startingTimestamp": str(bookmark),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return {**self._options(subscribe=self.name), **start_options}

    def read_since(self, spark: SparkSession, bookmark: int) -> DataFrame:
        """Read the messages sent since `bookmark` was taken, plus the preceding few minutes."""
        reader = spark.read.format("kafka").options(**self.options_since(bookmark))
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish messages without a key. They are timestamped at send time.

        Messages are materialized first so that a job that fails on its input sends nothing, and
        so that observed metrics are reported, which Kafka's batch writer does not do.
        """
        self._send(materialize(messages))

    def writer(self, name: str | None = None) -> BatchWriter:
        """Return a `foreachBatch` function that publishes every batch, including replayed ones."""
        return lambda messages, batch_id: self._send(messages)

    def _send(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def _options(self, **base_options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **base_options, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for one publisher at a time. Streaming writes are exactly-once.

    Published messages are distributed across `partitions`. Offsets increase within a partition
    but may have gaps. The next available offsets are stored with the topic, so only the first
    publisher scans the messages to find them. Do not add files manually after that.
    Streaming reads process at most `max_files` files per batch.
    """

    path: str
    max_files: int | None = None
    partitions: int = 1

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read the retained messages as a batch, or as a stream that starts with them."""
        if streaming:
            return with_default_partition(
                stream_table(
                    spark, self.path, PARTITIONED_MESSAGE_SCHEMA, self.max_files
                )
            )
        reader = spark.read.schema(PARTITIONED_MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return with_default_partition(reader.parquet(self.path))

    def bookmark(self, spark: SparkSession) -> list[int]:
        """Return the next available offset of each partition used so far."""
        stored_offsets = _next_offsets_store(self).read(spark)
        if stored_offsets is not None:
            return stored_offsets
        return (
            _advance_offsets(self.read(spark), [])
            if folders.exists(spark, self.path)
            else []
        )

    def read_since(self, spark: SparkSession, bookmark: Sequence[int]) -> DataFrame:
        """Read the messages published since `bookmark` was taken, without scanning older files."""
        start_offsets = _pad_offsets(bookmark, max(len(self.bookmark(spark)), 1))
        offset = F.col("msg_offset")
        partition_start = F.get(_long_array(start_offsets), "msg_partition")
        return self.read(spark).filter(
            (offset >= min(start_offsets)) & (offset >= partition_start)
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages, preserving their timestamps and, if numbered from 0, their order."""
        self.writer(uuid.uuid4().hex)(messages, 0)

    def writer(self, name: str | None = None) -> BatchWriter:
        """Return a `foreachBatch` function that publishes each batch once per query or `name`."""
        return _Publisher(self, name)


class _Publisher(AppendWriter):
    """Reserves a batch's offsets before it is visible, so a crash leaves gaps, not duplicates."""

    def __init__(self, topic: FolderTopic, name: str | None) -> None:
        super().__init__(topic.path, name=name)
        self._topic = topic
        self._next = _next_offsets_store(topic)

    def _stage(self, df: DataFrame, staging_path: str) -> None:
        spark = df.sparkSession
        num_partitions = self._topic.partitions
        start_offsets = _pad_offsets(self._topic.bookmark(spark), num_partitions)
        write_table(_assign_offsets(df, start_offsets[:num_partitions]), staging_path)
        self._next.write(
            spark,
            _advance_offsets(
                read_table(spark, staging_path, PARTITIONED_MESSAGE_SCHEMA),
                start_offsets,
            ),
        )


def _next_offsets_store(topic: FolderTopic) -> VersionedJsonStore:
    return VersionedJsonStore(f"{topic.path}/_offsets")


def _pad_offsets(offsets: Sequence[int], num_partitions: int) -> list[int]:
    return [*offsets, *[0] * (num_partitions - len(offsets))]


def _long_array(values: list[int]) -> Column:
    return F.array(*(F.lit(value).cast("long") for value in values))


def _advance_offsets(messages: DataFrame, next_offsets: list[int]) -> list[int]:
    """Return `next_offsets` advanced past each partition's highest offset in `messages`."""
    max_offsets = dict(
        messages.groupBy("msg_partition").max("msg_offset").dropna().collect()
    )
    padded_offsets = _pad_offsets(next_offsets, max(max_offsets, default=-1) + 1)
    return [
        max(offset, max_offsets.get(partition, -1) + 1)
        for partition, offset in enumerate(padded_offsets)
    ]


def _assign_offsets(messages: DataFrame, start_offsets: list[int]) -> DataFrame:
    """Assign offsets from `start_offsets`, interleaved across tasks to avoid coordination."""
    num_tasks = get_shuffle_partitions(messages.sparkSession)
    row_in_task = F.monotonically_increasing_id() % 2**33
    relative_offset = F.coalesce(
        "msg_offset", row_in_task * num_tasks + F.spark_partition_id()
    )
    numbered = messages.coalesce(num_tasks).withColumn("msg_offset", relative_offset)
    partitioned = numbered.withColumn(
        "msg_partition", F.pmod(F.hash("msg_offset"), len(start_offsets))
    )
    offset = F.col("msg_offset") + F.get(_long_array(start_offsets), "msg_partition")
    return partitioned.withColumn("msg_offset", offset).select(
        *PARTITIONED_MESSAGE_SCHEMA.names
    )


Topic = KafkaTopic | FolderTopic


def open_topic(
    location: str,
    max_batch_size: int | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a Kafka topic for `kafka://host:port[,host:port]/name`, otherwise a folder topic.

    `max_batch_size` limits each micro-batch, in messages for Kafka and in files for a folder.
    """
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location, max_batch_size)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    rate_limit = {"maxOffsetsPerTrigger": str(max_batch_size)} if max_batch_size else {}
    return KafkaTopic(
        servers, name or DEFAULT_TOPIC, options={**rate_limit, **(kafka_options or {})}
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return records.select("offset", "value", "timestamp", "partition").toDF(
        *PARTITIONED_MESSAGE_SCHEMA.names
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector records without a key."""
    return messages.select(F.col("msg_value").alias("value"))
