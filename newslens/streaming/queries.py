"""Helpers for starting streaming queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newslens.session import (
    SHUFFLE_PARTITIONS_KEY,
    session_defaults,
    get_shuffle_partitions,
)
from newslens.sources import folders
from newslens.sources.scratch import scratch_scope
from newslens.sources.sinks import BatchWriter
from newslens.sources.tables import PARQUET_SETTINGS

# Keyword arguments for `DataStreamWriter.trigger`, such as {"processingTime": "10 seconds"}.
Trigger = Mapping[str, object] | None
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# For state that grows with the data and must therefore stay off the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
NO_EMPTY_BATCH_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Marker file present while a checkpoint is being seeded from another checkpoint.
SEEDING_MARKER = "_seeding"


def start_query(
    stream: DataFrame,
    batch_writer: BatchWriter,
    checkpoint: str,
    trigger: Trigger = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call `batch_writer` on each micro-batch of `stream`. Scratch tables are scoped to a batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            batch_writer(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return start_writer(stream, writer, checkpoint, trigger, settings)


def start_writer(
    stream: DataFrame,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start `writer`, resuming from `checkpoint` if it has recorded progress.

    `settings` apply only to this query and do not override values already set on the session.
    """
    spark = stream.sparkSession
    if folders.exists(spark, f"{checkpoint}/{SEEDING_MARKER}"):
        raise RuntimeError(f"seeding {checkpoint} was interrupted; seed another folder")
    if trigger:
        writer = writer.trigger(**trigger)
    defaults = {
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
        **PARQUET_SETTINGS,
        **(settings or {}),
    }
    with session_defaults(spark, defaults):
        return writer.option("checkpointLocation", checkpoint).start()
