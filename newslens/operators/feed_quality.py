"""Feed quality metrics: failed polls, missing fields and headline revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.articles import count_rows
from newslens.functions.clock import HOUR, floor_to_period
from newslens.functions.columns import ColumnOrName, coalesce_non_empty, is_non_empty
from newslens.operators.feed import (
    MAX_ITEMS_PER_POLL,
    has_failed,
    item_count,
    item_urls,
    drop_missing_urls,
)
from newslens.operators.ordering import with_previous, with_running_total
from newslens.sources.scratch import materialize

MIN_OUTAGE_POLLS = 2


def summarize_responses(triaged_df: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Return each response's outcome, item count and distinct URL count."""
    url_count = F.size(item_urls()).cast("long").alias("url_count")
    return triaged_df.select(
        "poll_id", "outcome", item_count().alias("item_count"), url_count, *extra_cols
    )


def health_by_hour(
    triaged_df: DataFrame, item_limit: int = MAX_ITEMS_PER_POLL
) -> DataFrame:
    """Count polls, failed polls, polls that reached `item_limit`, items and new URLs per hour."""
    polls_df = materialize(
        triaged_df.select(
            "poll_id",
            floor_to_period("fetched_at", HOUR).alias("hour"),
            has_failed().alias("failed"),
            item_count().alias("item_count"),
            item_urls().alias("urls"),
        )
    )
    totals_df = polls_df.groupBy("hour").agg(
        count_rows("polls"),
        F.count_if("failed").alias("failed_polls"),
        F.count_if(F.col("item_count") >= item_limit).alias("full_polls"),
        F.sum("item_count").alias("item_count"),
    )
    first_seen_df = (
        polls_df.select("poll_id", "hour", F.explode("urls").alias("url"))
        .groupBy("url")
        .agg(F.min_by("hour", "poll_id").alias("hour"))
    )
    new_urls_df = first_seen_df.groupBy("hour").agg(count_rows("new_urls"))
    return totals_df.join(new_urls_df, "hour", "left").fillna(0, ["new_urls"])


def find_outages(triaged_df: DataFrame, min_polls: int = MIN_OUTAGE_POLLS) -> DataFrame:
    """Find runs of at least `min_polls` consecutive failed polls, with their recovery times."""
    polls_df = materialize(
        triaged_df.select("poll_id", "fetched_at", has_failed().alias("failed"))
    )
    success_flag = (~F.col("failed")).cast("int")
    cumulative_df = with_running_total(
        polls_df, "successes", success_flag, [], ["fetched_at", "poll_id"]
    )
    # Gaps and islands: a run's failures and the success that ends it share a prior success count.
    runs_df = cumulative_df.groupBy(
        (F.col("successes") - success_flag).alias("run")
    ).agg(
        F.min(F.struct("fetched_at", "poll_id")).alias("first"),
        F.max(F.when(F.col("failed"), F.col("fetched_at"))).alias("last_failed_at"),
        F.max(F.when(~F.col("failed"), F.col("fetched_at"))).alias("recovered_at"),
        F.count_if("failed").alias("failed_polls"),
    )
    return runs_df.filter(F.col("failed_polls") >= min_polls).select(
        F.col("first.poll_id").alias("first_poll_id"),
        F.col("first.fetched_at").alias("started_at"),
        "last_failed_at",
        "recovered_at",
        "failed_polls",
    )


def missing_field_report(entries_df: DataFrame) -> DataFrame:
    """Count missing fields per domain, broken down by the fallback that applies."""
    is_present = {name: is_non_empty(name) for name in entries_df.columns}
    conditions = {
        "no_url": ~is_present["url"],
        "title_from_description": ~is_present["title"] & is_present["description"],
        "untitled": ~is_present["title"] & ~is_present["description"],
        "source_from_domain": ~is_present["source_common_name"] & is_present["domain"],
        "unknown_source": ~is_present["source_common_name"] & ~is_present["domain"],
        "unknown_country": ~is_present["source_country"],
        "no_seendate": ~is_present["seendate"],
    }
    return entries_df.groupBy(coalesce_non_empty("domain").alias("domain")).agg(
        count_rows("entries"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def find_headline_revisions(entries_df: DataFrame) -> DataFrame:
    """Find and number each URL's title changes, which deduplication would otherwise hide."""
    titled_df = drop_missing_urls(entries_df).filter(is_non_empty("title"))
    versions_df = titled_df.select(
        "url", "entry_id", F.col("title").alias("new_title"), "fetched_at"
    )
    lagged_df = with_previous(
        versions_df, "old_title", "new_title", ["url"], ["entry_id"]
    )
    changes_df = materialize(lagged_df.filter(F.col("old_title") != F.col("new_title")))
    revisions_df = with_running_total(
        changes_df, "revision", F.lit(1), ["url"], ["entry_id"]
    )
    return revisions_df.select(
        "url", "revision", "entry_id", "old_title", "new_title", "fetched_at"
    )
