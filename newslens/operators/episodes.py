"""Summaries of volume spike episodes: top terms, with their source counts and mean sentiment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.articles import count_rows, valid_score
from newslens.functions.clock import HOUR, to_period_index, from_period_index
from newslens.functions.text import distinct_words
from newslens.operators.ordering import top_per_group
from newslens.operators.skew import spread
from newslens.operators.timeline import WEEK_HOURS, volume_spikes
from newslens.sources.scratch import materialize, release

TERMS_PER_EPISODE = 5
# Minimum ratio of a term's share of articles during an episode to its share in the preceding week.
MIN_TERM_LIFT = 3


def find_spike_episodes(articles: DataFrame) -> DataFrame:
    """Group consecutive spike hours into episodes.

    Returns (first, last, articles, expected), where `first` and `last` are hour indices.
    """
    spikes = (
        volume_spikes(articles)
        .filter("is_spike")
        .withColumn("n", to_period_index("hour", HOUR))
    )
    # There is at most one row per calendar hour, so the unpartitioned window is small.
    run_id = F.col("n") - F.row_number().over(Window.orderBy("n"))
    runs = spikes.withColumn("run", run_id).groupBy("run")
    return runs.agg(
        F.min("n").alias("first"),
        F.max("n").alias("last"),
        F.sum("articles").alias("articles"),
        F.sum("baseline").alias("expected"),
    ).drop("run")


def explain_episodes(
    articles: DataFrame, k: int = TERMS_PER_EPISODE, min_lift: int = MIN_TERM_LIFT
) -> DataFrame:
    """Return each episode's `k` most frequent terms that reach `min_lift` over the prior week."""
    episodes = materialize(find_spike_episodes(articles))
    first_hour = F.col("first")
    last_hour = F.col("last")
    episode_hours = episodes.select(
        "first", F.explode(F.sequence(first_hour, last_hour)).alias("n")
    )
    baseline_hours = episodes.select(
        "first",
        F.explode(F.sequence(first_hour - WEEK_HOURS, first_hour - 1)).alias("n"),
    )
    rows = spread(articles).withColumn("n", to_period_index("event_time", HOUR))
    term = F.explode(distinct_words("title")).alias("term")

    term_stats = materialize(
        rows.join(episode_hours, "n")
        .select("first", "source", valid_score().alias("score"), term)
        .groupBy("first", "term")
        .agg(
            count_rows("term_articles"),
            F.count_distinct("source").alias("sources"),
            F.avg("score").alias("mean_score"),
        )
    )
    # Baseline weeks overlap, so pre-aggregate by hour and let the join fan out only the counts.
    baseline_rows = rows.join(baseline_hours.select("n").distinct(), "n")
    hourly_term_counts = baseline_rows.select("n", term).groupBy("n", "term").count()
    baseline_terms = hourly_term_counts.join(baseline_hours, "n").groupBy(
        "first", "term"
    )
    baseline_volume = (
        rows.groupBy("n").count().join(baseline_hours, "n").groupBy("first")
    )
    candidates = (
        term_stats.join(
            baseline_terms.agg(F.sum("count").alias("term_before")),
            ["first", "term"],
            "left",
        )
        .join(baseline_volume.agg(F.sum("count").alias("rows_before")), "first", "left")
        .join(episodes, "first")
    )
    decimal_type = "decimal(19, 0)"
    meets_min_lift = F.col("term_before").isNull() | (
        F.col("term_articles").cast(decimal_type) * F.col("rows_before")
        >= F.col("term_before").cast(decimal_type) * F.col("articles") * min_lift
    )
    top_terms = top_per_group(
        candidates.filter(meets_min_lift),
        ["first"],
        [F.desc("term_articles"), "term"],
        k,
    )
    result = materialize(
        top_terms.select(
            from_period_index("first", HOUR).alias("episode_start"),
            from_period_index(last_hour + 1, HOUR).alias("episode_end"),
            *(
                "articles",
                "expected",
                "rank",
                "term",
                "term_articles",
                "sources",
                "mean_score",
            ),
        )
    )
    release(episodes, term_stats)
    return result
