"""Exact clustering of word sets by Jaccard similarity and time, without an all-pairs comparison.

1. Sets are bucketed by time period and signature (see `generate_signatures`). Only ids are
   shuffled until the buckets containing more than one set are known.
2. A 64-bit bitmap of each set prunes most candidate pairs; the rest are verified in full.
3. A hot bucket is usually a large cluster of near-duplicates, where one edge per set is enough.
   Its sets are compared with a few anchors for as long as that keeps merging components.
4. The remaining pairs span different components within a bucket. If there are many, the bucket is
   split on an additional word, chosen from those its components share least, to prune those pairs.

Each set appears in some buckets on the probe side (`seeker`), where it looks up sets no larger
than itself, and in fewer buckets on the index side (`holder`), where it can be looked up.
"""

import math
from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.clock import to_micros
from newslens.functions.columns import bit_mask
from newslens.operators.graph import connected_components
from newslens.operators.signatures import generate_signatures
from newslens.operators.skew import HotKeys, join_with_grid_salting, join_skewed
from newslens.sources.scratch import materialize, release

# A bucket with more pairs than this is considered hot.
MAX_BUCKET_PAIRS = 400
# Hot buckets are compared directly if their total pair count does not exceed this.
MAX_CROWDED_PAIRS = 2_000_000
# Run another anchor pass if the previous one resolved at least this many pairs per row.
_MAX_DIRECT_PAIRS_PER_ROW = 20
# Splitting buckets shuffles every word of every row. Below this ratio, comparing pairs is cheaper.
_SPLIT_PAIRS_PER_ROW = 100
_JOIN_SIDES = ("seeker", "holder")


@dataclass(frozen=True)
class SimilarityCriteria:
    """The minimum Jaccard similarity and maximum time difference for two sets to match."""

    similarity: Fraction
    within: timedelta


def cluster_similar_sets(items: DataFrame, criteria: SimilarityCriteria) -> DataFrame:
    """Return (node, component) for the `items` that match at least one other item.

    `items` is a materialized table of (id, words, time), where `id` is a unique integer and
    `words` is a non-empty array without duplicates.
    """
    candidate_buckets = _find_candidate_buckets(items, criteria)
    members = materialize(candidate_buckets.join(_build_bitmap_summaries(items), "id"))
    release(candidate_buckets)
    hot_pair_count = members.filter("is_seeker").agg(F.sum("holders")).first()[0] or 0
    is_hot = (F.col("holders") > 0) & F.lit(hot_pair_count > MAX_CROWDED_PAIRS)
    pairs = _find_candidate_pairs(
        *_split_probe_and_index(members.filter(~is_hot)), criteria
    )

    # This is the only shuffle of all words. A JSON string per set is half the size of an array.
    paired_ids = pairs.select(F.explode(F.array(*pairs.columns)).alias("id"))
    required_ids = paired_ids.union(members.filter(is_hot).select("id")).distinct()
    serialized = items.select("id", F.to_json("words").alias("words")).join(
        required_ids, "id"
    )
    items = materialize(
        serialized.withColumn("words", F.from_json("words", "array<string>"))
    )
    components = connected_components(_verify_pairs(pairs, items, criteria))
    if hot_pair_count <= MAX_CROWDED_PAIRS:
        return components

    hot_sides = _split_probe_and_index(members.filter(is_hot))
    sides_with_words = [
        materialize(side.join(_words(items, role), f"{role}_id"))
        for side, role in zip(_split_at_time_gaps(*hot_sides, criteria), _JOIN_SIDES)
    ]
    return _merge_through_crowded_buckets(components, sides_with_words, criteria)


def _merge_through_crowded_buckets(
    components: DataFrame, hot_sides: list[DataFrame], criteria: SimilarityCriteria
) -> DataFrame:
    """Extend `components` with the matches between the probe and index sides of hot buckets.

    A pair is unresolved while its sets share a bucket but not a component. Anchor passes resolve
    most pairs cheaply, and a final pass compares those that prefix filtering cannot prune.
    """
    hot_buckets = HotKeys.of(
        hot_sides[0].select("bucket").union(hot_sides[1].select("bucket")), ["bucket"]
    )
    previous_unresolved, seed = math.inf, 0
    while True:
        sides = [
            _with_group(side, role, components)
            for side, role in zip(hot_sides, _JOIN_SIDES)
        ]
        bucket_stats = _count_unresolved_pairs(_union_bucket_members(*sides), "bucket")
        unresolved_pairs, row_count = bucket_stats.agg(
            F.sum("open"), F.sum("rows")
        ).first()
        if not unresolved_pairs:
            release(bucket_stats, *hot_sides)
            return components
        has_stalled = (
            previous_unresolved - unresolved_pairs
            < _MAX_DIRECT_PAIRS_PER_ROW * row_count
        )
        is_final_pass = has_stalled or unresolved_pairs <= MAX_CROWDED_PAIRS
        sides = [
            hot_buckets.join(side, bucket_stats.select("bucket", "largest"))
            for side in sides
        ]
        if is_final_pass and unresolved_pairs > _SPLIT_PAIRS_PER_ROW * row_count:
            sides = _split_by_prefix_filter(*sides, criteria)
        if is_final_pass:
            candidates = _meet_strangers(*sides)
        else:
            candidates = _pair_with_anchors(*sides, criteria, seed)
        is_unresolved = F.col("seeker_group") != F.col("holder_group")
        matches = candidates.filter(
            is_unresolved
            & _is_candidate_pair(criteria)
            & _meets_jaccard_threshold(criteria)
        )
        new_edges = matches.select("seeker_group", "holder_group").distinct()
        components, previous_components = (
            connected_components(components.union(new_edges).toDF("a", "b")),
            components,
        )
        release(bucket_stats, previous_components)
        if is_final_pass:
            release(*hot_sides)
            return components
        previous_unresolved = unresolved_pairs
        seed = seed + 1


def _find_candidate_buckets(
    items: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Return (bucket, id, is_seeker, holders) for buckets that pair at least two different sets.

    `holders` is the number of index rows for a hot bucket, and 0 for any other bucket.
    """
    max_gap = to_micros(criteria.within)
    time = F.col("time")
    is_seeker = F.col("is_seeker")

    def floor_to_period(time: Column) -> Column:
        width = F.lit(max(4 * max_gap, 1))
        return time - F.pmod(time, width)

    index_periods = F.array_distinct(
        F.array(floor_to_period(time - max_gap), floor_to_period(time + max_gap))
    )
    periods = F.when(is_seeker, F.array(floor_to_period(time))).otherwise(index_periods)
    signatures = generate_signatures(
        items, criteria.similarity, rare_uses=math.isqrt(MAX_BUCKET_PAIRS)
    )
    bucketed = signatures.withColumn("period", F.explode(periods)).select(
        F.xxhash64("signature", "period").alias("bucket"), "id", "is_seeker"
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(
        F.count_if(is_seeker).alias("seekers"),
        F.count_if(~is_seeker).alias("holders"),
        F.bit_xor("id").alias("ids"),
    )
    pair_count = F.col("seekers").cast("double") * F.col("holders")
    # If a bucket's only pair is a set with itself, the ids XOR to zero.
    has_candidates = (pair_count > 1) | ((pair_count == 1) & (F.col("ids") != 0))
    holders = (
        F.when(pair_count > MAX_BUCKET_PAIRS, F.col("holders"))
        .otherwise(0)
        .alias("holders")
    )
    buckets = materialize(bucket_sizes.filter(has_candidates).select("bucket", holders))
    members = materialize(bucketed.join(buckets, "bucket"))
    release(buckets)
    return members


def _build_bitmap_summaries(items: DataFrame) -> DataFrame:
    """Return (id, size, time, bits), with time in microseconds and one bit toggled per word."""
    bitmap = F.aggregate(
        "words",
        F.lit(0).cast("long"),
        lambda acc, word: acc.bitwiseXOR(bit_mask(F.xxhash64(word))),
    )
    size = F.size("words").alias("size")
    time = F.unix_micros("time").alias("time")
    return items.select("id", size, time, bitmap.alias("bits"))


def _split_probe_and_index(members: DataFrame) -> list[DataFrame]:
    """Split bucket members into the probe and index sides, prefixing columns with the role."""

    def select_side(role: str) -> DataFrame:
        prefixed = (
            F.col(name).alias(f"{role}_{name}")
            for name in ("id", "size", "time", "bits")
        )
        return members.filter(F.col("is_seeker") == (role == "seeker")).select(
            "bucket", *prefixed
        )

    return [select_side(role) for role in _JOIN_SIDES]


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return `size * fraction`, rounded up."""
    scaled = size.cast("long") * fraction.numerator + fraction.denominator - 1
    return F.call_function("div", scaled, F.lit(fraction.denominator)).cast("int")


def _probe_is_larger() -> Column:
    probe_size = F.col("seeker_size")
    index_size = F.col("holder_size")
    return (probe_size > index_size) | (
        (probe_size == index_size) & (F.col("seeker_id") > F.col("holder_id"))
    )


def _words(items: DataFrame, role: str) -> DataFrame:
    return items.select("id", "words").toDF(f"{role}_id", f"{role}_words")


def _is_candidate_pair(criteria: SimilarityCriteria) -> Column:
    """Return whether a pair is within the time window and passes the size and bitmap filters."""
    numerator = criteria.similarity.numerator
    denominator = criteria.similarity.denominator
    # Each word in only one set toggles one bit, so the Hamming distance of the bitmaps is a lower
    # bound on the size of the symmetric difference.
    min_difference = F.greatest(
        F.bit_count(F.col("seeker_bits").bitwiseXOR(F.col("holder_bits"))),
        F.abs(F.col("seeker_size") - F.col("holder_size")),
    )
    in_window = F.abs(F.col("seeker_time") - F.col("holder_time")) <= to_micros(
        criteria.within
    )
    total_size = F.col("seeker_size") + F.col("holder_size")
    return in_window & (
        min_difference * (denominator + numerator)
        <= total_size * (denominator - numerator)
    )


def _meets_jaccard_threshold(criteria: SimilarityCriteria) -> Column:
    numerator = criteria.similarity.numerator
    denominator = criteria.similarity.denominator
    overlap = F.size(F.array_intersect("seeker_words", "holder_words"))
    return (
        overlap * (denominator + numerator)
        >= (F.size("seeker_words") + F.size("holder_words")) * numerator
    )


def _find_candidate_pairs(
    seekers: DataFrame, holders: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Return (seeker_id, holder_id) for sets that share a bucket and pass the candidate filters."""
    candidates = seekers.join(holders, "bucket").filter(
        _probe_is_larger() & _is_candidate_pair(criteria)
    )
    return materialize(candidates.select("seeker_id", "holder_id").distinct())


def _verify_pairs(
    pairs: DataFrame, items: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Return the `pairs` that meet the Jaccard threshold, as (a, b) edges."""
    with_words = pairs
    for role in _JOIN_SIDES:
        with_words = join_skewed(
            with_words, _words(items, role), [f"{role}_id"], keyed_like=pairs
        )
    return (
        with_words.filter(_meets_jaccard_threshold(criteria))
        .select("seeker_id", "holder_id")
        .toDF("a", "b")
    )


def _time_bin(time: str, criteria: SimilarityCriteria) -> Column:
    """Return the time bin (`cell`). Any two sets in the same bin are within the time window."""
    width = F.lit(max(to_micros(criteria.within), 1))
    return F.call_function("div", F.col(time) - F.pmod(time, width), width).alias(
        "cell"
    )


def _split_at_time_gaps(
    seekers: DataFrame, holders: DataFrame, criteria: SimilarityCriteria
) -> list[DataFrame]:
    """Sessionize each bucket, starting a new one after any gap longer than the time window."""
    seekers = seekers.select("*", _time_bin("seeker_time", criteria))
    holders = holders.select("*", _time_bin("holder_time", criteria))
    bins = (
        seekers.select("bucket", "cell", "seeker_time")
        .union(holders.select("bucket", "cell", "holder_time"))
        .toDF("bucket", "cell", "time")
        .groupBy("bucket", "cell")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
    )
    # A bucket spans at most six bins, so window partitions stay small.
    bucket_window = Window.partitionBy("bucket").orderBy("cell")
    is_new_session = F.col("first") - F.lag("last").over(bucket_window) > to_micros(
        criteria.within
    )
    session_index = F.count_if("is_break").over(bucket_window)
    sessions = materialize(
        bins.withColumn("is_break", is_new_session).select(
            "bucket", "cell", F.xxhash64("bucket", session_index).alias("part")
        )
    )
    hot_bins = HotKeys.of(seekers, ["bucket", "cell"])
    return [
        hot_bins.join(side, sessions)
        .drop("bucket", "cell")
        .withColumnRenamed("part", "bucket")
        for side in (seekers, holders)
    ]


def _with_group(side: DataFrame, role: str, components: DataFrame) -> DataFrame:
    joined = side.join(
        components.toDF(f"{role}_id", f"{role}_group"), f"{role}_id", "left"
    )
    return joined.withColumn(f"{role}_group", F.coalesce(f"{role}_group", f"{role}_id"))


def _union_bucket_members(seekers: DataFrame, holders: DataFrame) -> DataFrame:
    """Union both sides as (bucket, group, words, seekers, holders); the last two are 0/1 flags."""
    probe_rows = seekers.select(
        "bucket", "seeker_group", "seeker_words", F.lit(1.0), F.lit(0.0)
    )
    index_rows = holders.select(
        "bucket", "holder_group", "holder_words", F.lit(0.0), F.lit(1.0)
    )
    return probe_rows.union(index_rows).toDF(
        "bucket", "group", "words", "seekers", "holders"
    )


def _count_unresolved_pairs(members: DataFrame, *keys: str) -> DataFrame:
    """Return the pair count (`open`), `rows` and `largest` component of each unresolved key."""
    component_sizes = members.groupBy(*keys, "group").agg(
        F.sum("seekers").alias("seekers"), F.sum("holders").alias("holders")
    )
    resolved_pairs = F.col("seekers") * F.col("holders")
    key_stats = component_sizes.groupBy(*keys).agg(
        F.sum(F.col("seekers") + F.col("holders")).alias("rows"),
        F.max_by("group", resolved_pairs).alias("largest"),
        (F.sum("seekers") * F.sum("holders") - F.sum(resolved_pairs)).alias("open"),
    )
    return materialize(key_stats.filter(F.col("open") > 0))


def _split_by_prefix_filter(
    seekers: DataFrame, holders: DataFrame, criteria: SimilarityCriteria
) -> list[DataFrame]:
    """Re-bucket on an additional word, keeping the sets that may still match another component.

    This is a second prefix filter, with each bucket's words ordered by the number of unresolved
    pairs that share them. Words unique to one component sort first and produce no bucket, so they
    use up that component's prefixes regardless of how many words it shares with the others.
    """
    threshold = criteria.similarity
    word_keys = ["bucket", "word"]
    occurrences = _union_bucket_members(seekers, holders).withColumn(
        "word", F.explode("words")
    )
    word_stats = _count_unresolved_pairs(occurrences, *word_keys)
    hot_words = HotKeys.of(occurrences, word_keys)

    def rebucket(side: DataFrame, role: str, min_overlap_ratio: Fraction) -> DataFrame:
        member_keys = ["bucket", f"{role}_id"]
        exploded = side.select(*member_keys, F.explode(f"{role}_words").alias("word"))
        ranked = F.sort_array(
            F.collect_list(F.struct("open", "word", "largest"))
        ).alias("ranked")
        shared_words = (
            hot_words.join(exploded, word_stats).groupBy(*member_keys).agg(ranked)
        )
        slack = F.size("ranked") - _ceil_fraction(
            F.col(f"{role}_size"), min_overlap_ratio
        )
        prefix = F.inline(F.slice("ranked", 1, F.greatest(slack + 1, F.lit(0))))
        with_prefix = (
            side.drop("largest").join(shared_words, member_keys).select("*", prefix)
        )
        return with_prefix.withColumn("bucket", F.xxhash64(*word_keys)).drop(
            "ranked", "open", "word"
        )

    return [
        rebucket(seekers, "seeker", threshold),
        rebucket(holders, "holder", 2 * threshold / (1 + threshold)),
    ]


def _pair_with_anchors(
    seekers: DataFrame, holders: DataFrame, criteria: SimilarityCriteria, seed: int
) -> DataFrame:
    """Pair each probe row with up to three index rows (anchors) from its bucket.

    The anchors are one pseudo-random row from the same time bin, from outside the largest
    component if possible, and the nearest row from each adjacent bin.
    """
    index_row = F.struct(
        *(name for name in holders.columns if name.startswith("holder_"))
    )
    sample_key = F.xxhash64("bucket", "holder_id", F.lit(seed))
    in_largest = F.col("holder_group") == F.col("largest")
    bins = holders.groupBy("bucket", _time_bin("holder_time", criteria)).agg(
        F.array(
            F.min_by(index_row, "holder_time"),
            F.min_by(index_row, F.struct(in_largest, sample_key)),
            F.max_by(index_row, "holder_time"),
        ).alias("anchors")
    )
    anchors = bins.select(
        "bucket", "cell", F.posexplode("anchors").alias("place", "anchor")
    )
    target_bin = (F.col("cell") + F.col("place") - 1).alias("cell")
    binned = seekers.select("*", _time_bin("seeker_time", criteria))
    return join_skewed(
        binned, anchors.select("bucket", target_bin, "anchor.*"), ["bucket", "cell"]
    )


def _meet_strangers(seekers: DataFrame, holders: DataFrame) -> DataFrame:
    """Join both sides on bucket, skipping pairs within the bucket's largest component.

    That component's probe rows get a separate sub-bucket (`lane`), which contains index rows from
    the other components only.
    """

    def assign_sub_buckets(side: DataFrame, sub_buckets: Column) -> DataFrame:
        exploded = side.withColumn("lane", F.explode(sub_buckets))
        keyed = exploded.withColumn("bucket", F.xxhash64("bucket", "lane")).drop(
            "largest", "lane"
        )
        return materialize(keyed)

    in_largest = F.col("holder_group") == F.col("largest")
    candidates = join_with_grid_salting(
        assign_sub_buckets(seekers, F.array(F.col("seeker_group") == F.col("largest"))),
        assign_sub_buckets(
            holders, F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
        ),
        "bucket",
    )
    return candidates.filter(_probe_is_larger())
