"""Schemas for all datasets that the monitor reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_schema(*names: str) -> StructType:
    """Build a schema of nullable string fields."""
    return struct_schema(**dict.fromkeys(names, STRING))


def extended(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with `fields` appended."""
    return StructType(schema.fields + struct_schema(**fields).fields)


# Maps each feed item column to its key in the feed's JSON.
FEED_ITEM_KEYS = {
    "url": "url",
    "title": "title",
    "description": "description",
    "source_common_name": "sourceCommonName",
    "domain": "domain",
    "source_country": "sourceCountry",
    "seendate": "seendate",
}

# Fields of a published article event, in serialization order.
EVENT_FIELDS = (
    "article_id",
    "theme",
    "source",
    "source_country",
    "title",
    "url",
    "published_at",
    "provider",
)

# Fields parsed from a message payload, covering article events and a legacy producer's short posts.
PAYLOAD_FIELDS = (
    "article_id",
    "tweet_id",
    "theme",
    "source_country",
    "keyword",
    "title",
    "text",
    "url",
    "created_at",
    "published_at",
    "lang",
    "source",
    "provider",
)

FEED_RESPONSE_SCHEMA = struct_schema(
    poll_id=LONG, fetched_at=TIMESTAMP, status=INT, body=STRING
)
FEED_ENTRY_SCHEMA = struct_schema(
    entry_id=LONG, fetched_at=TIMESTAMP, **dict.fromkeys(FEED_ITEM_KEYS, STRING)
)
PAYLOAD_SCHEMA = string_schema(*PAYLOAD_FIELDS)
MESSAGE_SCHEMA = struct_schema(
    msg_offset=LONG, msg_value=BINARY, msg_timestamp=TIMESTAMP
)
# A message as read from a topic. Offsets are unique only per partition, so the ID needs both.
PARTITIONED_MESSAGE_SCHEMA = extended(MESSAGE_SCHEMA, msg_partition=INT)
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
ENRICHED_ARTICLE_SCHEMA = struct_schema(
    title=STRING,
    source=STRING,
    source_country=STRING,
    detected_lang=STRING,
    sentiment=STRING,
    sentiment_score=DOUBLE,
    event_time=TIMESTAMP,
)
SEEN_URL_SCHEMA = struct_schema(url=STRING, sent_at=TIMESTAMP)
LANGUAGE_SAMPLE_SCHEMA = struct_schema(sample_id=LONG, lang=STRING, text=STRING)
LANGUAGE_PROFILE_SCHEMA = struct_schema(lang=STRING, gram=STRING, n=LONG)
LEXICON_ENTRY_SCHEMA = struct_schema(token=STRING, kind=STRING, weight=DOUBLE)
WATCH_TERM_SCHEMA = string_schema("theme", "term")

STORED_COLUMNS = tuple(ENRICHED_ARTICLE_SCHEMA.fieldNames())

# Schemas of the tables in a data directory, keyed by table name.
TABLE_SCHEMAS = {
    "articles_enriched": ENRICHED_ARTICLE_SCHEMA,
    "feed_responses": FEED_RESPONSE_SCHEMA,
    "feed_entries": FEED_ENTRY_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "seen_urls": SEEN_URL_SCHEMA,
    "language_samples": LANGUAGE_SAMPLE_SCHEMA,
    "sentiment_lexicon": LEXICON_ENTRY_SCHEMA,
    "watch_terms": WATCH_TERM_SCHEMA,
}
