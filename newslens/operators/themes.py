"""Theme tagging, trends and source segmentation based on a manually curated watchlist."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.articles import (
    NEGATIVE,
    POSITIVE,
    count_label,
    count_rows,
    event_day,
    is_known,
    valid_score,
)
from newslens.functions.columns import bind_once
from newslens.functions.text import join_with_padding, words
from newslens.operators.lookup import MAX_TABLE_BYTES, WordTable
from newslens.operators.skew import spread
from newslens.session import get_shuffle_partitions
from newslens.sources.scratch import materialize

NUM_SEGMENTS = 8
MIN_THEMED_ROWS = 10


class Watchlist(WordTable):
    """Lookup table of (theme, term) keyed by the term's first word. Skips terms with no words."""

    def __init__(self, terms: DataFrame, max_bytes: int = MAX_TABLE_BYTES) -> None:
        tokenized = terms.select("theme", words("term").alias("words")).filter(
            F.size("words") > 0
        )
        term = F.struct("theme", join_with_padding(F.col("words")).alias("phrase"))
        entries = tokenized.groupBy(F.col("words")[0].alias("word")).agg(
            F.struct(F.collect_set(term).alias("terms")).alias("entry")
        )
        super().__init__(entries, max_bytes)


def tag_themes(articles: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Add a `themes` array of the themes with a term that appears as a phrase in the title."""

    def match_themes(title_words: Column) -> Column:
        terms_per_word = F.transform(
            F.array_distinct(title_words), lambda word: watchlist.lookup(word)["terms"]
        )
        candidates = F.flatten(F.array_compact(terms_per_word))
        matched_terms = bind_once(
            join_with_padding(title_words),
            lambda text: F.filter(
                candidates, lambda term: text.contains(term["phrase"])
            ),
        )
        return F.array_distinct(matched_terms["theme"])

    return articles.withColumn("themes", bind_once(words("title"), match_themes))


def explode_themes(articles: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return one row per article and theme, with `is_first` marking each article's first row."""
    tagged = tag_themes(spread(articles), watchlist)
    # With an inner explode, Catalyst would run term matching twice more to filter empty arrays.
    rows = tagged.select(
        *articles.columns, F.posexplode_outer("themes").alias("place", "theme")
    )
    return (
        rows.dropna(subset="theme")
        .withColumn("is_first", F.col("place") == 0)
        .drop("place")
    )


def theme_trend(articles: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Compute each theme's daily volume, share of the day's articles and sentiment."""
    theme_stats = (
        explode_themes(articles, watchlist)
        .groupBy(event_day(), "theme")
        .agg(
            count_rows(),
            count_label(POSITIVE),
            count_label(NEGATIVE),
            F.avg(valid_score()).alias("mean_score"),
        )
    )
    day_totals = articles.groupBy(event_day()).agg(count_rows("day_rows"))
    share = (F.col("articles") / F.col("day_rows")).alias("day_share")
    return theme_stats.join(day_totals, "day").select(
        *theme_stats.columns[:-1], share, "mean_score"
    )


def source_segments(
    articles: DataFrame,
    watchlist: Watchlist,
    num_segments: int = NUM_SEGMENTS,
    min_rows: int = MIN_THEMED_ROWS,
) -> DataFrame:
    """Cluster sources with k-means, using each theme's share of their themed articles."""
    counts = (
        explode_themes(
            articles.filter(is_known("source")).select("source", "title"), watchlist
        )
        .groupBy("source", "theme")
        .agg(count_rows("rows"), F.count_if("is_first").alias("first_rows"))
    )
    sources = materialize(
        counts.groupBy("source")
        .agg(
            F.sum("first_rows").alias("themed_rows"),
            F.map_from_entries(F.collect_list(F.struct("theme", "rows"))).alias("rows"),
        )
        .filter(F.col("themed_rows") >= min_rows)
    )
    # Safe to collect: the watchlist bounds the number of themes, and so the profile length.
    themes = sources.select(F.explode(F.map_keys("rows"))).distinct().collect()
    profile = F.transform(
        F.lit(sorted(theme for (theme,) in themes)).cast("array<string>"),
        lambda theme: F.coalesce(F.col("rows")[theme], F.lit(0)) / F.col("themed_rows"),
    )
    # Fixed partitioning and row order make the seeded initialization and clusters deterministic.
    profiles = (
        sources.repartition(get_shuffle_partitions(articles.sparkSession), "source")
        .sortWithinPartitions("source")
        .select("source", "themed_rows", profile.alias("profile"))
    )
    return _distances_to_centroid(_with_segment(profiles, num_segments))


def _with_segment(profiles: DataFrame, num_segments: int) -> DataFrame:
    # KMeans fails unless initialization finds k distinct points. Each init step finds at least one.
    k = profiles.select("profile").distinct().limit(num_segments).count()
    if k < 2:
        return profiles.withColumn("segment", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, initSteps=k, seed=0, maxIter=100, predictionCol="segment").fit(
        vectors
    )
    return model.transform(vectors).drop("features")


def _distances_to_centroid(clustered: DataFrame) -> DataFrame:
    shares = clustered.select(
        "segment", F.posexplode("profile").alias("place", "share")
    )
    centroids = (
        shares.groupBy("segment", "place")
        .agg(F.avg("share").alias("share"))
        .groupBy("segment")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "share")))["share"].alias(
                "mean"
            )
        )
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "segment").select(
        "source", "themed_rows", "segment", distance.alias("distance")
    )
