"""Headline syndication analysis. Only known sources and headline-length titles are counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.articles import count_rows, null_if_unknown, is_known
from newslens.functions.columns import with_column_no_pushdown
from newslens.functions.text import headline
from newslens.operators.graph import pagerank
from newslens.operators.skew import join_with_grid_salting, join_skewed, spread
from newslens.sources.scratch import materialize


def with_headline(articles: DataFrame) -> DataFrame:
    """Add a `headline` column, dropping articles whose title is too short to be a headline."""
    normalized = with_column_no_pushdown(
        spread(articles), "headline", headline("title")
    )
    return normalized.filter(F.col("headline").isNotNull())


def _earliest_source(time_col: str = "first_time") -> Column:
    return F.min(F.when(F.col("source").isNotNull(), F.struct(time_col, "source")))[
        "source"
    ]


def syndicated_headlines(articles: DataFrame, min_sources: int = 2) -> DataFrame:
    """Return headlines published by at least `min_sources` sources, with first source and reach."""
    publications = with_headline(articles.filter(is_known("source")))
    # count_distinct would shuffle each headline's text four times; collect_set shuffles it once.
    # The sets are combined map-side and hold one entry per source or country, not per article.
    summary = publications.groupBy("headline").agg(
        count_rows(),
        F.size(F.collect_set("source")).cast("long").alias("sources"),
        F.size(F.collect_set(null_if_unknown("source_country")))
        .cast("long")
        .alias("countries"),
        _earliest_source("event_time").alias("first_source"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return summary.filter(F.col("sources") >= min_sources)


def _get_first_publications(articles: DataFrame) -> DataFrame:
    """Return when each source first published each headline, with the text replaced by its hash."""
    digest = F.unhex(F.sha2("headline", 256)).alias("headline")
    grouped = with_headline(articles.filter(is_known("source"))).groupBy(
        digest, "source"
    )
    return materialize(grouped.agg(F.min("event_time").alias("first_time")))


def source_overlap(articles: DataFrame) -> DataFrame:
    """Return each pair of sources sharing at least two headlines, with their Jaccard similarity.

    A headline published by every source would turn the self-join into a cross join. However, any
    pair sharing two headlines shares one that is neither source's most syndicated. Pairs are
    therefore generated from the other headlines, and the excluded one is looked up afterwards.
    """
    publications = _get_first_publications(articles)
    reach = (
        publications.groupBy("headline")
        .agg(count_rows("reach"))
        .filter(F.col("reach") > 1)
    )
    syndicated = materialize(
        join_skewed(publications, reach, ["headline"]).select(
            "source", F.struct("reach", "headline").alias("ranked")
        )
    )
    top_headlines = syndicated.groupBy("source").agg(F.max("ranked").alias("widest"))
    other_headlines = materialize(
        join_skewed(syndicated, top_headlines, ["source"])
        .filter(F.col("ranked") < F.col("widest"))
        .select("ranked.headline", "source", "widest")
    )
    candidates = join_with_grid_salting(
        other_headlines.toDF("headline", "source_a", "widest_a"),
        other_headlines.toDF("headline", "source_b", "widest_b"),
        "headline",
    )
    # Of the two sources' top headlines, only the less syndicated one can be shared by both.
    lookup_source = F.when(
        F.col("widest_a") < F.col("widest_b"), F.col("source_b")
    ).otherwise(F.col("source_a"))
    pairs = (
        candidates.filter(F.col("source_a") < F.col("source_b"))
        .groupBy(
            "source_a",
            "source_b",
            lookup_source.alias("source"),
            F.least("widest_a", "widest_b").alias("ranked"),
        )
        .count()
        .join(syndicated.withColumn("left_out", F.lit(1)), ["source", "ranked"], "left")
        .withColumn("shared", F.col("count") + F.coalesce("left_out", F.lit(0)))
        .filter(F.col("shared") > 1)
    )
    headline_counts = materialize(publications.groupBy("source").count())
    # These joins are skewed because a wire service pairs with nearly every other source.
    pairs = materialized_pairs = materialize(
        pairs.select("source_a", "source_b", "shared")
    )
    for side in "ab":
        side_counts = headline_counts.toDF(f"source_{side}", f"headlines_{side}")
        pairs = join_skewed(
            pairs, side_counts, [f"source_{side}"], keyed_like=materialized_pairs
        )
    union_size = F.col("headlines_a") + F.col("headlines_b") - F.col("shared")
    jaccard = (F.col("shared") / union_size).alias("jaccard")
    return pairs.select(
        "source_a", "source_b", "shared", "headlines_a", "headlines_b", jaccard
    )


def source_influence(articles: DataFrame) -> DataFrame:
    """Rank sources by PageRank over republisher-to-originator edges, weighted by headline count."""
    publications = _get_first_publications(articles)
    originators = (
        publications.groupBy("headline")
        .agg(_earliest_source().alias("target"), count_rows("reach"))
        .filter(F.col("reach") > 1)
    )
    edges = materialize(
        join_skewed(publications, originators, ["headline"])
        .filter(F.col("source") != F.col("target"))
        .groupBy(F.col("source").alias("origin"), "target")
        .agg(count_rows("weight"))
    )
    zero = F.lit(0).cast("long")
    totals = (
        edges.select("target", "weight", zero)
        .union(edges.select("origin", zero, "weight"))
        .toDF("source", "led", "followed")
        .groupBy("source")
        .agg(F.sum("led").alias("led"), F.sum("followed").alias("followed"))
    )
    return totals.join(pagerank(edges).toDF("source", "influence"), "source")
