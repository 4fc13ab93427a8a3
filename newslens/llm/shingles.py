"""Hashed word shingle sets and size-based bounds on their Jaccard similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm import arrays
from newslens.operators.skew import HotKeys, with_key_totals
from newslens.sources.scratch import materialize, release


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `shingle_words`-word shingles.

    ASCII letters are lowercased. A shorter text yields one shingle; a text without words, none.
    """
    data, offsets = arrays.flatten(texts)
    data = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    starts, ends, word_offsets = arrays.word_spans(data, offsets)
    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_starts = arrays.concat_ranges(word_offsets[:-1], counts)
    word_hashes = arrays.hash_spans(data, starts, ends)
    hashes = arrays.mix64(
        arrays.rabin_karp(
            word_hashes, shingle_starts, shingle_starts + np.repeat(widths, counts)
        )
    )
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [text_hashes[arrays.is_first(text_hashes)] for text_hashes in sorted_hashes]


def meets_jaccard_threshold(
    overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether sets with these sizes and `overlap` reach a Jaccard similarity of `percent`."""
    return (overlap > 0) & (100 * overlap >= percent * (size_a + size_b - overlap))


def open_members(members: DataFrame, percent: int, n_shingles: int) -> DataFrame:
    """Return the `members` that could still match another `component` in their `family`.

    The added `seeks` column marks probe rows. Every such match includes at least one probe row, so
    non-probe rows need not be compared with each other.

    A member's `shingles` that occur in no other component of the family are mismatches in all its
    pairs. If they exceed the mismatch budget implied by `percent`, the member is pruned. In any
    matching pair, at least one member has used at most half of its budget, and at least one is
    outside the family's largest component. The smaller of these two groups is the probe side: it is
    empty for pages built from one template, and small when one group of duplicates dominates.
    `n_shingles` is an estimate of the total number of shingles.
    """
    members = materialize(
        members.withColumn("member", F.monotonically_increasing_id()), n_shingles
    )
    exploded = members.select(
        "member", "component", "family", F.explode("shingles").alias("shingle")
    )
    private_shingles = with_key_totals(
        exploded.select(
            "member", "component", F.xxhash64("family", "shingle").alias("key")
        ),
        "key",
        (F.min("component") == F.max("component")).alias("is_private"),
        having="is_private",
        rows=n_shingles,
    )
    with_counts = members.join(
        private_shingles.groupBy("member").count(), "member", "left"
    )
    budget_used = percent * F.coalesce("count", F.lit(0))
    budget = (100 - percent) * (F.size("shingles") - F.coalesce("count", F.lit(0)))
    candidates = with_counts.filter(budget_used <= budget).withColumn(
        "is_close", 2 * budget_used <= budget
    )
    candidates = materialize(candidates.drop("count"), n_shingles)
    release(members)

    component_stats = candidates.groupBy("family", "component").agg(
        F.count("*").alias("rows"), F.count_if("is_close").alias("close")
    )
    family_stats = component_stats.groupBy("family").agg(
        F.sum("rows").alias("rows"),
        F.sum("close").alias("close"),
        (F.sum("rows") - F.max("rows")).alias("outside"),
        F.max_by("component", F.struct("rows", "component")).alias("largest"),
    )
    family_stats = materialize(
        family_stats.filter("close > 0 and outside > 0"), n_shingles
    )
    is_probe = F.when(F.col("close") <= F.col("outside"), F.col("is_close")).otherwise(
        F.col("component") != F.col("largest")
    )
    joined = HotKeys.of(family_stats, ["family"], "rows").join(candidates, family_stats)
    return joined.select(*members.drop("member").columns, is_probe.alias("seeks"))
