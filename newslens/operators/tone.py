"""Sentiment reports for English-language articles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.articles import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    count_label,
    count_rows,
    expected_sentiment_label,
    event_day,
    is_known,
    is_scored,
    label_sentiment,
)
from newslens.functions.text import tokens
from newslens.operators.ordering import top_per_group
from newslens.operators.sentiment import Lexicon
from newslens.operators.skew import spread

THRESHOLDS = (0.01, 0.05, 0.1, 0.25, 0.5)
TOP_PER_SIDE = 10
MIN_BIAS_ARTICLES = 10
SAMPLE_SIZE = 100


def daily_tone(scored: DataFrame) -> DataFrame:
    """Aggregate scored rows into label counts, mean score and net tone per `day` and source."""
    counts = scored.groupBy("day", "source").agg(
        count_rows(),
        *map(count_label, (POSITIVE, NEUTRAL, NEGATIVE)),
        F.avg("sentiment_score").alias("mean_score"),
    )
    return counts.withColumn(
        "net_tone", (F.col(POSITIVE) - F.col(NEGATIVE)) / F.col("articles")
    )


def threshold_sweep(
    articles: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute label counts for each neutral threshold, and how many stored labels would change."""

    def aggregate_for_threshold(threshold: float) -> Column:
        label = expected_sentiment_label(threshold)
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            *(
                F.count_if(label == name).alias(name)
                for name in (POSITIVE, NEGATIVE, NEUTRAL)
            ),
            F.count_if(label != F.col("sentiment")).alias("changed"),
        )

    results = articles.agg(
        F.array(*map(aggregate_for_threshold, thresholds)).alias("outcomes")
    )
    return results.select(F.inline("outcomes"))


def count_label_transitions(rescored: DataFrame) -> DataFrame:
    """Count rows per day, stored label and new label."""
    new_label = F.col("sentiment").alias("new_sentiment")
    return rescored.groupBy(event_day(), "old_sentiment", new_label).agg(
        count_rows(),
        F.count_if("rescored").alias("rescored"),
        F.avg(F.when(F.col("rescored"), F.col("sentiment_score"))).alias(
            "mean_new_score"
        ),
    )


def extreme_headlines(articles: DataFrame, k: int = TOP_PER_SIDE) -> DataFrame:
    """Return the `k` most positive and `k` most negative titles per day."""
    labeled = articles.filter(is_scored() & F.col("title").isNotNull()).withColumn(
        "side", label_sentiment("sentiment_score")
    )
    titles = (
        labeled.filter(F.col("side") != NEUTRAL)
        .groupBy(event_day(), "side", "title")
        .agg(F.max(F.abs("sentiment_score")).alias("strength"), count_rows())
    )
    top = top_per_group(titles, ["day", "side"], [F.desc("strength"), "title"], k)
    score = F.when(F.col("side") == POSITIVE, F.col("strength")).otherwise(
        -F.col("strength")
    )
    return top.select(
        "day", "side", "rank", "title", score.alias("sentiment_score"), "articles"
    )


def top_opinion_words(
    articles: DataFrame, lexicon: Lexicon, k: int = TOP_PER_SIDE
) -> DataFrame:
    """Return the `k` most frequent opinion words per day and polarity, ignoring negation."""
    token_valences = F.transform(
        F.array_distinct(tokens("title")),
        lambda token: F.struct(
            token.alias("token"), lexicon.lookup(token)["valence"].alias("valence")
        ),
    )
    scored = spread(articles.filter(is_scored())).select(
        event_day(), "title", "sentiment_score"
    )
    tagged = scored.withColumn(
        "opinions", F.filter(token_valences, lambda x: x["valence"] != 0)
    )
    occurrences = tagged.select(
        "day", "sentiment_score", F.inline_outer("opinions")
    ).dropna(subset="token")
    polarity = (
        F.when(F.col("valence") > 0, POSITIVE).otherwise(NEGATIVE).alias("polarity")
    )
    counts = occurrences.groupBy("day", polarity, "token").agg(
        count_rows(), F.avg("sentiment_score").alias("mean_score")
    )
    top = top_per_group(counts, ["day", "polarity"], [F.desc("articles"), "token"], k)
    return top.select("day", "polarity", "rank", "token", "articles", "mean_score")


def source_bias(
    articles: DataFrame, min_articles: int = MIN_BIAS_ARTICLES
) -> DataFrame:
    """Compare each source's mean score with that of all other sources on the same days."""
    source_day_totals = (
        articles.filter(is_scored() & is_known("source"))
        .groupBy(event_day(), "source")
        .agg(count_rows("rows"), F.sum("sentiment_score").alias("total"))
    )
    # One row per calendar day, small enough for Spark to broadcast automatically.
    day_totals = source_day_totals.groupBy("day").agg(
        F.sum("rows").alias("day_rows"), F.sum("total").alias("day_total")
    )
    peer_rows = F.col("day_rows") - F.col("rows")
    peer_mean = (F.col("day_total") - F.col("total")) / peer_rows
    sources = (
        source_day_totals.join(day_totals, "day")
        .filter(peer_rows > 0)
        .groupBy("source")
        .agg(
            F.sum("rows").alias("articles"),
            (F.sum("total") / F.sum("rows")).alias("mean_score"),
            (F.sum(peer_mean * F.col("rows")) / F.sum("rows")).alias("peer_score"),
        )
    )
    eligible_sources = sources.filter(F.col("articles") >= min_articles)
    return eligible_sources.withColumn(
        "bias", F.col("mean_score") - F.col("peer_score")
    )


def review_sample(
    articles: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Draw a deterministic uniform sample of `size` distinct titles per language and label."""
    strata_cols = ["detected_lang", "sentiment"]
    titles = (
        articles.filter(F.col("title").isNotNull())
        .select(*strata_cols, "title")
        .distinct()
    )
    stratum_sizes = titles.groupBy(*strata_cols).agg(count_rows("stratum_titles"))
    sort_key = F.xxhash64(F.lit(seed), *strata_cols, "title")
    sampled = top_per_group(
        titles.withColumn("lot", sort_key), strata_cols, ["lot", "title"], size
    )
    return sampled.join(stratum_sizes, strata_cols).select(
        *strata_cols, "title", "stratum_titles"
    )
