"""Serialization of article events to and from topic messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newslens.functions.columns import with_column_no_pushdown
from newslens.functions.payload import parse_json_object, decode_utf8
from newslens.schemas import EVENT_FIELDS, PAYLOAD_SCHEMA, PAYLOAD_FIELDS


def encode_events(
    events: DataFrame,
    time_col: str = "fetched_at",
    place: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Serialize each event as a UTF-8 JSON message, leaving non-ASCII characters unescaped.

    The topic assigns the real offsets. Here `msg_offset` is null, or is taken from the column named
    by `place` when order matters. Columns in `keep` are appended after the message columns.
    """
    return events.select(
        (F.col(place) if place else F.lit(None)).cast("long").alias("msg_offset"),
        F.to_json(F.struct(*EVENT_FIELDS)).cast("binary").alias("msg_value"),
        F.col(time_col).alias("msg_timestamp"),
        *keep,
    )


def with_default_partition(messages: DataFrame) -> DataFrame:
    """Default `msg_partition` to 0 when the column is missing or null."""
    partition_cols = (
        [F.col("msg_partition")] if "msg_partition" in messages.columns else []
    )
    return messages.withColumn("msg_partition", F.coalesce(*partition_cols, F.lit(0)))


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Decode the message value into `payload` and rename `msg_timestamp` to `event_time`."""
    decoded = with_default_partition(messages).withColumn(
        "payload", decode_utf8("msg_value")
    )
    return decoded.withColumnRenamed("msg_timestamp", "event_time")


def parse_events(
    messages: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Parse each message's payload and append its `fields` as string columns.

    If the payload is not a JSON object, all fields are null and `is_object` is false. Requesting
    a subset of the declared fields avoids decoding the rest.
    """
    schema = StructType([PAYLOAD_SCHEMA[name] for name in fields])
    decoded = decode_envelope(messages)
    parsed = with_column_no_pushdown(
        decoded, "_event", parse_json_object("payload", schema)
    )
    return parsed.select(
        *decoded.columns, F.col("_event").isNotNull().alias("is_object"), "_event.*"
    )
