"""Detect emerging terms: previously unseen words that several outlets adopt in a short time."""

from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.functions.articles import is_known
from newslens.functions.clock import DAY, shift_timestamp, utc_date
from newslens.functions.text import distinct_words
from newslens.operators.ordering import top_per_group
from newslens.operators.wire import parse_events
from newslens.schemas import DATE, STRING, TIMESTAMP, struct_schema
from newslens.sources.scratch import materialize
from newslens.sources.sinks import AppendWriter
from newslens.sources.tables import read_partitions, read_table
from newslens.streaming.queries import ROCKSDB_STATE_SETTINGS, Trigger, start_query

MIN_OUTLETS = 5
ADOPTION_WINDOW = timedelta(hours=6)
# Every term is new when the stream starts, so terms first seen during this period are not reported.
WARM_UP = DAY

_EARLY_USE_SCHEMA = struct_schema(
    term=STRING, source=STRING, used_at=TIMESTAMP, first_seen=TIMESTAMP, day=DATE
)
_EMERGED_TERM_SCHEMA = struct_schema(
    term=STRING, first_seen=TIMESTAMP, emerged_at=TIMESTAMP
)
# The stream's start time is tracked as a use of the empty term, which never occurs in a title.
_START_SENTINEL = ""


def start_emerging_terms(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    outlets: int = MIN_OUTLETS,
    within: timedelta = ADOPTION_WINDOW,
    warm_up: timedelta = WARM_UP,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append a term to `folder/emerged` in the batch where it reaches `outlets` distinct sources.

    Messages must arrive in event-time order. The state store tracks when each term was first seen.
    `folder/young`, partitioned by first-seen day, stores up to `outlets` of the earliest sources
    to use each term in the `within` window after that time. A batch reads only the partitions of
    terms that can still emerge.
    """
    early_uses_path = f"{folder}/young"

    @cache
    def get_new_early_uses(batch_df: DataFrame) -> DataFrame:
        new_uses = materialize(_get_candidate_term_uses(batch_df, within, warm_up))
        days = [day for (day,) in new_uses.select("day").distinct().collect()]
        stored_uses = read_partitions(
            batch_df.sparkSession, early_uses_path, _EARLY_USE_SCHEMA, "day", days
        )
        return materialize(
            _rank_earliest_sources(new_uses, stored_uses, outlets).filter(
                ~F.col("is_known")
            )
        )

    def get_emerged_terms(batch_df: DataFrame) -> DataFrame:
        threshold_uses = get_new_early_uses(batch_df).filter(F.col("rank") == outlets)
        return threshold_uses.select(
            "term", "first_seen", F.col("used_at").alias("emerged_at")
        )

    # Write emerged terms first, so a replayed batch never treats its own uses as already stored.
    writers = (
        AppendWriter(f"{folder}/emerged", prepare=get_emerged_terms),
        AppendWriter(
            early_uses_path,
            "day",
            lambda batch_df: get_new_early_uses(batch_df).drop("is_known", "rank"),
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_new_early_uses.cache_clear()
        for writer in writers:
            writer(batch_df, batch_id)

    uses = _extract_term_uses(messages)
    # Rows with a null source carry the term's first-seen time across all batches so far.
    first_seen = uses.groupBy("term").agg(F.min("used_at").alias("used_at"))
    combined = uses.unionByName(first_seen, allowMissingColumns=True)
    return start_query(
        combined, write_batch, checkpoint, trigger, "update", ROCKSDB_STATE_SETTINGS
    )


def _extract_term_uses(messages: DataFrame) -> DataFrame:
    """Return (term, source, used_at) for known sources' title words, plus the start sentinel."""
    events = parse_events(messages, ("title", "source"))
    terms = F.coalesce(F.when(is_known("source"), distinct_words("title")), F.array())
    return events.select(
        F.explode(F.array_append(terms, _START_SENTINEL)).alias("term"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.col("event_time").alias("used_at"),
    )


def _get_candidate_term_uses(
    batch_df: DataFrame, within: timedelta, warm_up: timedelta
) -> DataFrame:
    """Return each source's first use in the batch of each term that can still emerge."""
    earliest_uses = materialize(
        batch_df.groupBy("term", "source").agg(F.min("used_at").alias("used_at"))
    )
    first_seen = earliest_uses.filter("source is null").select(
        "term", F.col("used_at").alias("first_seen")
    )
    stream_start = (
        first_seen.filter(F.col("term") == _START_SENTINEL)
        .agg(F.min("first_seen"))
        .scalar()
    )
    is_after_warm_up = (
        F.col("first_seen") >= shift_timestamp(stream_start, warm_up)
    ) & (F.col("term") != _START_SENTINEL)
    uses = earliest_uses.filter("source is not null").join(
        first_seen.filter(is_after_warm_up), "term"
    )
    early_uses = uses.filter(F.col("used_at") <= shift_timestamp("first_seen", within))
    return early_uses.withColumn("day", utc_date("first_seen"))


def _rank_earliest_sources(
    new_uses: DataFrame, stored_uses: DataFrame, outlets: int
) -> DataFrame:
    """Rank stored and new sources for each term in the batch, and keep the first `outlets`."""
    prior_uses = stored_uses.join(new_uses, "term", "left_semi").withColumn(
        "is_known", F.lit(True)
    )
    all_uses = prior_uses.unionByName(new_uses.withColumn("is_known", F.lit(False)))
    sources = all_uses.groupBy("term", "source", "first_seen", "day").agg(
        F.min("used_at").alias("used_at"), F.bool_or("is_known").alias("is_known")
    )
    return top_per_group(
        sources, ["term"], [F.desc("is_known"), "used_at", "source"], outlets
    )


def read_emerging_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Read the terms detected by `start_emerging_terms`."""
    return read_table(spark, f"{folder}/emerged", _EMERGED_TERM_SCHEMA, missing_ok=True)
