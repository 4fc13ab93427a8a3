"""Signatures for set-similarity joins: similar word sets always share one, and others rarely do.

Words are ordered by ascending frequency. The first word shared by two similar sets lies in a
short prefix of each (prefix filtering), and all words before it count as differences. A rare word
is a signature by itself. A frequent word is combined with its position in both sets and one of:

- If only k more differences are allowed, for a small k, the remaining words are hash-partitioned
  into k + 1 parts. At least one part is then identical in both sets (Arasu, Ganti and Kaushik,
  "Efficient Exact Set-Similarity Joins", VLDB 2006). This keeps texts that only share a template
  from becoming candidate pairs.
- If those parts would be too short to be selective, the second word that the sets share.

The result is exact for any word order; a good order only reduces the number of candidate pairs.
"""

import math
import sys
from collections.abc import Iterator
from fractions import Fraction
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.sources.scratch import materialize, release

# Larger sets would generate too many signatures, so they use single-word signatures instead.
MAX_PAIRED_SIZE = 40
# Maximum number of word frequencies to broadcast. All other words are treated as rare.
MAX_RANKED_WORDS = 2**20
# Sets that may differ in more words than this have too many position combinations to enumerate.
_MAX_POSITIONAL_DIFFERENCES = 8
_WORDS_PER_PART = 7
_LEVEL_SHIFT = 56
_SIGNATURE_SCHEMA = (
    "id long, time long, is_seeker boolean, word long, kind long, rest long"
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _SignatureSpec(NamedTuple):
    """Specification of a composite signature.

    Combines the word at index `place` with partition `which` of the `parts` partitions of the
    remaining words or, if `parts` is 0, with the word at index `which`.
    """

    place: int
    kind: int
    parts: int
    which: int


def generate_signatures(
    items: DataFrame, similarity: Fraction, rare_uses: int
) -> DataFrame:
    """Return (id, time, is_seeker, signature) for `items` (id, words, time).

    The output `time` is in microseconds. Each set gets probe-side (`is_seeker`) and index-side
    signatures. Its probe signatures overlap the index signatures of every set of equal or smaller
    size that meets the Jaccard `similarity` threshold. A word is rare if it occurs in at most
    `rare_uses` sets.
    """
    hashes = F.transform(
        "words", lambda word: F.shiftrightunsigned(F.xxhash64(word), 8)
    )
    hashed_df = items.select(
        "id", F.unix_micros("time").alias("time"), hashes.alias("hashes")
    )
    levels_broadcast = items.sparkSession.sparkContext.broadcast(
        _rank_frequent_words(hashed_df, rare_uses)
    )

    def generate_signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (frequent_words, levels), plan_cache = levels_broadcast.value, {}
        for batch in filter(len, batches):
            words = batch["hashes"].flatten().to_numpy()
            indices = np.searchsorted(frequent_words, words)
            sort_keys = words + (
                np.where(frequent_words[indices] == words, levels[indices], 0)
                << _LEVEL_SHIFT
            )
            sizes = batch["hashes"].value_lengths().to_numpy()
            offsets, chunks = np.cumsum(sizes) - sizes, []
            for size, is_probe in product(np.unique(sizes).tolist(), (True, False)):
                if (size, is_probe) not in plan_cache:
                    plan_cache[size, is_probe] = _plan_signatures(
                        size, is_probe, similarity
                    )
                rows = np.flatnonzero(sizes == size)
                word_sets = np.sort(sort_keys[offsets[rows, None] + np.arange(size)])
                for set_indices, word, kind, rest in _generate_signature_parts(
                    word_sets, *plan_cache[size, is_probe]
                ):
                    chunks.append(
                        np.broadcast_arrays(
                            rows[set_indices], is_probe, word, kind, rest
                        )
                    )
            rows, *columns = map(np.concatenate, zip(*chunks))
            item_cols = {name: batch[name].take(rows) for name in ("id", "time")}
            signature_cols = dict(zip(("is_seeker", "word", "kind", "rest"), columns))
            yield pa.record_batch(item_cols | signature_cols)

    parts_df = hashed_df.withColumn("id", F.col("id").cast("long")).mapInArrow(
        generate_signature_batches, _SIGNATURE_SCHEMA
    )
    signature = F.xxhash64("word", "kind", "rest").alias("signature")
    return parts_df.select("id", "time", "is_seeker", signature)


def _rank_frequent_words(
    hashed_df: DataFrame, rare_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most frequent words and their log-scale frequency levels.

    A sentinel larger than any hash is appended to keep binary search results in bounds.
    """
    word_counts_df = (
        hashed_df.select(F.explode("hashes").alias("word")).groupBy("word").count()
    )
    level = F.floor(F.log2("count") * 2).alias("level")
    frequent_df = materialize(
        word_counts_df.filter(F.col("count") > rare_uses).select("word", level)
    )
    total, min_level = 0, 2**7
    for level, count in sorted(
        frequent_df.groupBy("level").count().collect(), reverse=True
    ):
        total += count
        if total <= MAX_RANKED_WORDS:
            min_level = level
    levels_table = (
        frequent_df.filter(F.col("level") >= min_level).toArrow().sort_by("word")
    )
    release(frequent_df)
    words, levels = (column.to_numpy() for column in levels_table.columns)
    return np.append(words, 1 << _LEVEL_SHIFT), np.append(levels, 0)


def _plan_signatures(
    size: int, is_probe: bool, threshold: Fraction
) -> tuple[int, int, set[_SignatureSpec]]:
    """Return (prefix, standalone_prefix, specs) for a set of `size` words.

    The first `prefix` words are single-word signatures if rare, and the first `standalone_prefix`
    words always are. `specs` describes the composite signatures for frequent words.
    """
    candidate_sizes = (
        range(math.ceil(size * threshold), size + 1)
        if is_probe
        else range(size, int(size / threshold) + 1)
    )
    differences_per_word = (1 - threshold) / threshold
    prefix, standalone_prefix, specs = 0, 0, set()
    for candidate_size in candidate_sizes:
        probe_size = max(size, candidate_size)
        indexed_size = min(size, candidate_size)
        min_overlap = math.ceil(
            (probe_size + indexed_size) * threshold / (1 + threshold)
        )
        pair_prefix = size - min_overlap + 1
        prefix = max(prefix, pair_prefix)
        if min_overlap < 2 or indexed_size > MAX_PAIRED_SIZE:
            standalone_prefix = max(standalone_prefix, pair_prefix)
            continue
        is_positional = (
            int(indexed_size * differences_per_word) <= _MAX_POSITIONAL_DIFFERENCES
        )
        for probe_pos, indexed_pos in product(
            range(probe_size - min_overlap + 1), range(indexed_size - min_overlap + 1)
        ):
            position, remaining = (
                probe_pos if is_probe else indexed_pos
            ), indexed_size - indexed_pos
            kind = (1 + (probe_pos << 8) + indexed_pos) << 16 if is_positional else 1
            num_parts = (
                int(remaining * differences_per_word) - probe_pos - indexed_pos + 1
            )
            if is_positional and (
                num_parts == 1 or num_parts * _WORDS_PER_PART <= remaining
            ):
                base_kind = kind + (num_parts << 8)
                specs.update(
                    _SignatureSpec(position, base_kind + n, num_parts, n)
                    for n in range(num_parts)
                )
            else:
                specs.update(
                    _SignatureSpec(position, kind, 0, n)
                    for n in range(position + 1, pair_prefix + 1)
                )
    return prefix, standalone_prefix, specs


def _generate_signature_parts(
    word_sets: np.ndarray,
    prefix: int,
    standalone_prefix: int,
    specs: set[_SignatureSpec],
) -> Iterator[tuple]:
    """Yield (rows, word, kind, rest) signature components for equal-size `word_sets`, one set per row."""
    is_rare = word_sets[:, :prefix] >> _LEVEL_SHIFT == 0
    rows, positions = np.nonzero(is_rare | (np.arange(prefix) < standalone_prefix))
    yield rows, word_sets[rows, positions], 0, 0
    for position, kind, num_parts, index in specs:
        rows = np.flatnonzero(~is_rare[:, position])
        if num_parts:
            suffix = word_sets[rows, position + 1 :]
            rest = (suffix * (suffix % num_parts == index)).sum(axis=1)
        else:
            rest = word_sets[rows, index]
        yield rows, word_sets[rows, position], kind, rest
