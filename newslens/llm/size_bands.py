"""Candidate generation for set-similarity joins, using size bands and prefix filtering.

Two similar sets differ in a bounded number of elements, called the slack. If elements are hashed
into more partitions than that, the two sets are identical in some partitions (Arasu, Ganti and
Kaushik, "Efficient exact set-similarity joins", VLDB 2006). Each partition of a set yields one key.
Under any global ordering of the keys, the two sets then share one of their first slack + 1 keys.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm import arrays
from newslens.operators.graph import connected_components
from newslens.operators.skew import with_key_totals
from newslens.sources.scratch import materialize

# Partitions per unit of slack: coarse to screen the full corpus, fine to separate what remains.
_COARSE, _FINE = 1.25, 3
# Mask for a key's low bits, which store max(2 - partition size, 0).
_SPARSITY_FACTOR = 0b11


class BandEntries(NamedTuple):
    """Assignments of sets to bands. `offsets` delimits each entry's `keys` and `fills`."""

    rows: np.ndarray
    at_home: np.ndarray
    needed: np.ndarray
    keys: np.ndarray
    fills: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class SizeBands:
    """Size bands wide enough that sets with `percent` similarity are in the same or adjacent bands.

    Each set has a primary entry in its own band, and a second entry in the band below if a set
    there could be large enough to match it. Every similar pair therefore co-occurs in the band of
    its smaller set.
    """

    percent: int

    @cached_property
    def bounds(self) -> np.ndarray:
        """The minimum set size of each band."""
        bounds = [1]
        while bounds[-1] < 2**32:
            bounds.append(-(-bounds[-1] * 100 // min(self.percent, 66)))
        return np.array(bounds)

    def slack(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum symmetric difference of two similar sets, given the size of either."""
        return size * (100 - self.percent) // self.percent

    def seats(
        self, sets: list[np.ndarray], partitions_per_slack: float = _FINE
    ) -> BandEntries:
        """Return band entries for the non-empty `sets`, in order, with partition keys and sizes."""
        sizes = np.array([len(elements) for elements in sets], np.int64)
        primary_bands = np.searchsorted(self.bounds, sizes, "right") - 1
        in_lower_band = 100 * (self.bounds[primary_bands] - 1) >= self.percent * sizes
        rows = np.repeat(np.arange(len(sets)), (sizes > 0) * (1 + in_lower_band))
        is_primary = arrays.is_first(rows)
        bands = primary_bands[rows] - ~is_primary
        max_sizes = self.bounds[bands + 1] - 1
        n_partitions = np.ceil(
            partitions_per_slack * (self.slack(max_sizes) + 1)
        ).astype(np.int64)
        offsets = arrays.lengths_to_offsets(n_partitions)

        all_elements = np.concatenate(
            [np.empty(0, np.uint64), *(sets[row] for row in rows)]
        )
        partition_counts = np.repeat(n_partitions.astype(np.uint64), sizes[rows])
        local_partitions = ((all_elements >> 32) * partition_counts >> 32).view(
            np.int64
        )
        slots = np.repeat(offsets[:-1], sizes[rows]) + local_partitions
        partition_ids = arrays.concat_ranges(bands << 40, n_partitions).view(np.uint64)
        hash_sums = arrays.mix64(partition_ids + np.uint64(arrays.GOLDEN))
        np.add.at(hash_sums, slots, all_elements)
        prefix_lengths = self.slack(np.minimum(sizes[rows], max_sizes)) + 1
        partition_sizes = np.bincount(slots, minlength=len(hash_sums))
        keys = arrays.mix64(hash_sums).view(np.int64) & ~_SPARSITY_FACTOR | np.maximum(
            2 - partition_sizes, 0
        )
        return BandEntries(
            rows, is_primary, prefix_lengths, keys, partition_sizes, offsets
        )

    def screening_keys(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return blocking keys and per-set offsets. Any two similar sets share at least one key.

        The keys come from the largest partitions, which dissimilar sets rarely have in common.
        """
        entries = self.seats(sets, _COARSE)
        order = np.lexsort(
            (
                entries.keys,
                -entries.fills,
                arrays.offsets_to_segment_ids(entries.offsets),
            )
        )
        prefix_indices = order[
            arrays.concat_ranges(entries.offsets[:-1], entries.needed)
        ]
        counts = np.bincount(entries.rows, entries.needed, len(sets)).astype(np.int64)
        return entries.keys[prefix_indices], arrays.lengths_to_offsets(counts)


def find_candidate_groups(entries: DataFrame, n_keys: int) -> DataFrame:
    """Return (seat, family, centrality) for the materialized `entries` that may match another.

    `seat` identifies a band entry and `family` its candidate group. Keys are ordered by frequency,
    and each entry is linked to the entries that share any of its `needed` rarest `keys`. Templates
    and quoted passages therefore do not link sets that have enough unique content. Shared keys of
    sparse partitions sort last, since dissimilar sets share those by chance. `centrality` is
    highest for the entry that overlaps most with the others. `n_keys` is an estimate of the total
    number of keys.
    """
    exploded = entries.select("seat", F.explode("keys").alias("key"))
    hub = F.min("seat").alias("hub")
    shared_keys = with_key_totals(
        exploded, "key", hub, having="key_rows > 1", rows=n_keys
    )
    sort_key = F.struct(
        F.col("key").bitwiseAND(_SPARSITY_FACTOR), "key_rows", "key", "hub"
    )
    ranked = shared_keys.groupBy("seat").agg(
        F.sort_array(F.collect_list(sort_key))["hub"].alias("hubs"),
        F.sum("key_rows").alias("centrality"),
    )
    suffix_length = (F.size("keys") - F.col("needed")).alias("spare")
    # Keys unique to an entry are the rarest, so they already take up the start of its prefix.
    shared_prefix_length = (F.size("hubs") - F.col("spare")).cast("int")
    candidates = materialize(
        ranked.join(entries.select("seat", suffix_length), "seat")
        .filter(shared_prefix_length > 0)
        .withColumn("hubs", F.array_distinct(F.slice("hubs", 1, shared_prefix_length))),
        n_keys,
    )
    edges = candidates.select(F.col("seat").alias("a"), F.explode("hubs").alias("b"))
    components = connected_components(edges).toDF("seat", "family")
    return components.join(candidates.select("seat", "centrality"), "seat")
