"""Archive every topic message beyond the retention period so that history can be replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.operators.wire import parse_events, with_default_partition
from newslens.schemas import (
    MESSAGE_ID_COLUMNS,
    PARTITIONED_MESSAGE_SCHEMA,
    STRING,
    extended,
)
from newslens.sources.sinks import AppendWriter
from newslens.sources.tables import read_partitions, read_table
from newslens.streaming.queries import Trigger, start_query

# A segment is a folder covering this many consecutive offsets of one topic partition.
OFFSETS_PER_SEGMENT = 2**20
_ARCHIVE_SCHEMA = extended(PARTITIONED_MESSAGE_SCHEMA, segment=STRING)


def start_archive(
    messages: DataFrame, archive: str, checkpoint: str, trigger: Trigger = None
) -> StreamingQuery:
    """Archive each raw message exactly once, keyed by partition and offset.

    Writes are idempotent across batch replays, redeliveries and checkpoint loss. To deduplicate,
    each batch reads only the message IDs of the segments it affects. Use `FolderTopic(archive)`
    to replay the archive into any job.
    """
    segment = F.concat_ws(
        "-", "msg_partition", F.expr(f"msg_offset div {OFFSETS_PER_SEGMENT}")
    )

    def filter_new_messages(batch_df: DataFrame) -> DataFrame:
        min_offsets = dict(
            batch_df.groupBy("segment").agg(F.min("msg_offset")).collect()
        )
        archived = read_partitions(
            batch_df.sparkSession, archive, _ARCHIVE_SCHEMA, "segment", min_offsets
        )
        overlapping = archived.filter(
            F.col("msg_offset") >= min(min_offsets.values(), default=0)
        )
        id_cols = list(MESSAGE_ID_COLUMNS)
        return batch_df.dropDuplicates(id_cols).join(overlapping, id_cols, "left_anti")

    segmented = with_default_partition(messages).select(
        *PARTITIONED_MESSAGE_SCHEMA.fieldNames(), segment.alias("segment")
    )
    return start_query(
        segmented,
        AppendWriter(archive, "segment", filter_new_messages),
        checkpoint,
        trigger,
    )


def list_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Return each archived message's partition, offset, time, size, article ID and title."""
    archived = read_table(spark, archive, _ARCHIVE_SCHEMA, missing_ok=True)
    payload_bytes = F.length("msg_value").cast("long").alias("payload_bytes")
    events = parse_events(archived, ["article_id", "title"])
    return events.select(
        *MESSAGE_ID_COLUMNS, "event_time", payload_bytes, "article_id", "title"
    )
