"""Approximate aggregations and membership tests using sketches and Bloom filters."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.articles import count_rows, event_day, is_scored
from newslens.functions.columns import coalesce_non_empty, bit_mask
from newslens.functions.text import words
from newslens.operators.skew import spread
from newslens.operators.wire import parse_events

# A sketch keeps at most 2**14 hashes. Counts are exact below that, with about 0.8% error above.
_THETA_LG_NOM_ENTRIES = 14
_SKETCH_COLUMNS = {"articles": "article_id", "sources": "source"}

_MERGE_GROUPS = 256

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)

# Five URLs per 64-bit block, each setting five bits, give about 1% false positives.
URLS_PER_BLOCK, BITS_PER_URL = 5, 5


def daily_distinct_sketches(messages: DataFrame) -> DataFrame:
    """Return each day's message count and Theta sketches of its articles and sources.

    Unlike HyperLogLog, these estimates are not affected by row order or duplicates.
    """
    events = parse_events(messages, tuple(_SKETCH_COLUMNS.values()))
    return events.groupBy(event_day()).agg(
        count_rows("messages"),
        *(
            F.theta_sketch_agg(coalesce_non_empty(field), _THETA_LG_NOM_ENTRIES).alias(
                name
            )
            for name, field in _SKETCH_COLUMNS.items()
        ),
    )


def rolling_distinct(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct articles and sources per day and over a trailing window of `days` days."""

    def estimate_distinct(sketch: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch, _THETA_LG_NOM_ENTRIES))

    exploded = sketches.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )

    def current_day_value(name: str) -> Column:
        return F.when(F.col("ahead") == 0, F.col(name))

    totals = exploded.groupBy(F.date_add("day", "ahead").alias("day")).agg(
        F.sum(current_day_value("messages")).alias("messages"),
        *(
            estimate_distinct(current_day_value(name)).alias(name)
            for name in _SKETCH_COLUMNS
        ),
        *(
            estimate_distinct(F.col(name)).alias(f"{name}_{days}d")
            for name in _SKETCH_COLUMNS
        ),
    )
    return totals.filter(F.col("messages").isNotNull())


def score_quantiles(
    articles: DataFrame,
    quantiles: Sequence[float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of English sentiment scores per country, to within `rank_error`."""
    estimates = F.percentile_approx(
        "sentiment_score", list(quantiles), math.ceil(1 / rank_error)
    )
    country_stats = (
        articles.filter(is_scored())
        .groupBy("source_country")
        .agg(count_rows("scored"), estimates.alias("estimates"))
    )
    quantile_cols = (
        F.col("estimates")[i].alias(f"p{round(q * 100):02d}")
        for i, q in enumerate(quantiles)
    )
    return country_stats.select("source_country", "scored", *quantile_cols)


def frequent_terms(articles: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return the terms that make up roughly `min_share` or more of each language's title words.

    Counts come from frequent-items sketches, accurate to a tenth of `min_share` of the total.
    Sketches are merged in two stages so that no task receives one per partition of a large table.
    """
    # A sketch of m terms has an error of at most 3.5 / m of the total. Only a few terms can reach
    # `min_share`, which bounds the top k.
    max_tracked = F.lit(math.ceil(3.5 / (min_share / 10)))
    top_k = F.lit(math.ceil(1.25 / min_share))
    tokens = spread(articles).select(
        "detected_lang",
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        F.explode(words("title")).alias("term"),
    )
    partial_sketches = tokens.groupBy("detected_lang", "group").agg(
        F.call_function("approx_top_k_accumulate", "term", max_tracked).alias("sketch"),
        count_rows("total_words"),
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    top_by_language = partial_sketches.groupBy("detected_lang").agg(
        F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        F.sum("total_words").alias("total_words"),
    )
    terms = top_by_language.select(
        "detected_lang", F.inline("top").alias("term", "estimate"), "total_words"
    )
    return terms.filter(F.col("estimate") >= min_share * F.col("total_words"))


def _bloom_block_and_bits(num_blocks: Column) -> list[Column]:
    """Return a URL's Bloom filter `block` and its bit `mask` within that block."""
    url_hash = F.xxhash64(F.lit("bits"), "url")
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_URL):
        mask = mask.bitwiseOR(bit_mask(F.shiftrightunsigned(url_hash, 6 * i)))
    return [F.pmod(F.xxhash64("url"), num_blocks).alias("block"), mask.alias("mask")]


def build_url_bloom_filter(urls: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of `urls` as a table of (block, bits, blocks).

    The filter stays distributed and is never collected, so it can be of any size.
    """
    distinct_count = urls.agg(F.approx_count_distinct("url", 0.02)).first()[0]
    num_blocks = F.lit(distinct_count // URLS_PER_BLOCK + 1).cast("long")
    hashed = urls.select(*_bloom_block_and_bits(num_blocks))
    return (
        hashed.groupBy("block")
        .agg(F.bit_or("mask").alias("bits"))
        .withColumn("blocks", num_blocks)
    )


def probe_bloom_filter(urls: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a `maybe_seen` flag to distinct `urls`. The flag has no false negatives."""
    size_row = bloom_filter.select("blocks").first()
    hashed = urls.select(
        "*", *_bloom_block_and_bits(F.lit(size_row.blocks if size_row else 1))
    )
    all_bits_set = F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")
    return hashed.join(bloom_filter, "block", "left").select(
        *urls.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_seen")
    )
