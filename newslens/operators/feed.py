"""Transform raw feed responses into article events."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newslens.functions.articles import UNKNOWN
from newslens.functions.clock import format_timestamp, parse_timestamp, shift_timestamp
from newslens.functions.columns import (
    ColumnOrName,
    coalesce_non_empty,
    is_non_empty,
    with_column_no_pushdown,
)
from newslens.functions.payload import parse_json_array_field
from newslens.functions.text import find_matching_terms
from newslens.operators.ordering import first_per_key
from newslens.schemas import EVENT_FIELDS, FEED_ITEM_KEYS, string_schema

# Feed query parameters and the metadata attached to the resulting events.
SEARCH_TERMS = ("carbon emissions", "renewable energy", "sustainability")
LOOKBACK = timedelta(hours=24)
MAX_ITEMS_PER_POLL = 200
THEME = "sustainability_energy_climate"
PROVIDER = "gdelt_doc_api"
DEFAULT_TITLE = "Untitled"

FAILURE_OUTCOMES = ("no_response", "http_error", "not_json")
FEED_ORDER = ("poll_id", "item_index")


def triage_responses(
    responses_df: DataFrame, key_mapping: Mapping[str, str] = FEED_ITEM_KEYS
) -> DataFrame:
    """Parse and classify each response, adding `outcome` and `items` columns.

    The outcome is one of `FAILURE_OUTCOMES`, "empty" or "ok". `items` preserves the order of the
    body's article array, with null for elements that are not objects. `key_mapping` maps item
    column names to the feed's JSON keys.
    """
    body = F.when(F.col("status") == 200, F.col("body"))
    articles = parse_json_array_field(
        body, "articles", string_schema(*key_mapping.values())
    )
    items = F.coalesce(
        F.col("_listing").cast(ArrayType(string_schema(*key_mapping))), F.array()
    )
    outcome = (
        F.when(F.col("status").isNull(), "no_response")
        .when(F.col("status") != 200, "http_error")
        .when(F.col("_listing").isNull(), "not_json")
        .when(F.size(F.array_compact(items)) == 0, "empty")
        .otherwise("ok")
    )
    parsed_df = with_column_no_pushdown(responses_df, "_listing", articles)
    return parsed_df.withColumns({"outcome": outcome, "items": items}).drop("_listing")


def has_failed() -> Column:
    """Return whether a triaged response has a failure outcome."""
    return F.col("outcome").isin(*FAILURE_OUTCOMES)


def item_count() -> Column:
    """Return the number of non-null items in a triaged response."""
    return F.size(F.array_compact("items")).cast("long")


def item_urls() -> Column:
    """Return the distinct non-empty URLs in a triaged response."""
    return F.array_distinct(F.filter("items.url", lambda url: is_non_empty(url)))


def filter_valid_responses(triaged_df: DataFrame) -> DataFrame:
    """Keep responses with status 200 and a JSON object body."""
    return triaged_df.filter(~has_failed())


def explode_articles(triaged_df: DataFrame) -> DataFrame:
    """Explode responses into one row per item, with its poll ID, array index and fetch time."""
    exploded_df = filter_valid_responses(triaged_df).select(
        "poll_id", "fetched_at", F.posexplode("items").alias("item_index", "item")
    )
    return exploded_df.filter(F.col("item").isNotNull()).select(
        *FEED_ORDER, "fetched_at", "item.*"
    )


def match_keywords(
    items_df: DataFrame,
    terms: Sequence[str] = SEARCH_TERMS,
    columns: Sequence[str] = ("title", "description"),
) -> DataFrame:
    """Keep items with a whole-word match for any term, adding the matches as a `terms` column."""
    matches_df = with_column_no_pushdown(
        items_df, "terms", find_matching_terms(tuple(terms), *columns)
    )
    return matches_df.filter(F.size("terms") > 0)


def filter_lookback_window(
    items_df: DataFrame, as_of: Column, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Keep items seen within the `lookback` window ending at `as_of`.

    `seen_at` is the parsed `seendate`. If that is missing or unparseable, it falls back to
    `fetched_at` and `used_fallback` is true.
    """
    timestamped_df = with_column_no_pushdown(
        items_df, "_stated", parse_timestamp("seendate")
    ).withColumns(
        {
            "seen_at": F.coalesce("_stated", "fetched_at"),
            "used_fallback": F.col("_stated").isNull(),
        }
    )
    in_window = (F.col("seen_at") > shift_timestamp(as_of, -lookback)) & (
        F.col("seen_at") <= as_of
    )
    return timestamped_df.filter(in_window).drop("_stated")


def latest_articles(entries_df: DataFrame, n: int = MAX_ITEMS_PER_POLL) -> DataFrame:
    """Return the `n` latest entries by `seen_at`, with a 1-based `rank`."""
    order = [F.desc("seen_at"), F.asc_nulls_last("url"), F.asc("entry_id")]
    latest_df = entries_df.orderBy(*order).limit(n)
    return latest_df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def drop_missing_urls(items_df: DataFrame) -> DataFrame:
    """Drop items without a URL. URLs are neither trimmed nor validated."""
    return items_df.filter(is_non_empty("url"))


def dedupe_urls(
    items_df: DataFrame,
    order: Sequence[str] = FEED_ORDER,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate items by exact URL, keeping the first by `order` and excluding URLs in `seen`.

    `copies` is the number of input rows with that URL.
    """
    deduped_df = first_per_key(
        drop_missing_urls(items_df), "url", order, F.count(F.lit(1)).alias("copies")
    )
    if seen is None:
        return deduped_df
    return deduped_df.join(seen.select("url").distinct(), "url", "left_anti")


def fill_defaults(items_df: DataFrame) -> DataFrame:
    """Populate `title`, `source` and `source_country`, using fallbacks for missing values."""
    return items_df.withColumns(
        {
            "title": coalesce_non_empty("title", "description", default=DEFAULT_TITLE),
            "source": coalesce_non_empty(
                "source_common_name", "domain", default=UNKNOWN
            ),
            "source_country": coalesce_non_empty("source_country", default=UNKNOWN),
        }
    )


def published_at(seendate: ColumnOrName, fetched_at: ColumnOrName) -> Column:
    """Return the raw `seendate`, falling back to the fetch time so replays are deterministic."""
    return coalesce_non_empty(seendate, format_timestamp(fetched_at))


def to_article_events(
    items_df: DataFrame,
    theme: str = THEME,
    provider: str = PROVIDER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map items to the article event schema, retaining `fetched_at` and the `keep` columns.

    Expects `fill_defaults` to have been applied.
    """
    events_df = items_df.withColumns(
        {
            "article_id": F.col("url"),
            "theme": F.lit(theme),
            "published_at": published_at("seendate", "fetched_at"),
            "provider": F.lit(provider),
        }
    )
    return events_df.select(*EVENT_FIELDS, "fetched_at", *keep)


def select_event_inputs(
    items_df: DataFrame, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Fill defaults and select only the event inputs, to avoid shuffling long descriptions."""
    return fill_defaults(items_df).select(
        "url", "title", "source", "source_country", "seendate", "fetched_at", *order
    )


def build_deduplicated_events(
    items_df: DataFrame,
    order: Sequence[str] = FEED_ORDER,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Build one article event per URL from its first item, excluding URLs in `seen`."""
    return to_article_events(
        dedupe_urls(select_event_inputs(items_df, order), order, seen), keep=order
    )
