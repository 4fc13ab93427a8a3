"""Near-duplicate clustering with b-bit MinHash, with every edge verified on full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest are assigned to LSH buckets
by bands of their MinHash values. A candidate pair's similarity is estimated from packed low bits
(Li and König, "b-bit minwise hashing", WWW 2010), then verified exactly unless the estimate
rules the pair out.

Buckets are never expanded into all pairs. Each member is first compared with the bucket's hub (its
smallest ID), which connects a group of duplicates of any size in linear time. Members are compared
across components only if a bucket still spans several. That comparison runs inside tasks, in tiles
of bounded size, which emit one edge per pair of components rather than the document pairs. Where
the number of tiles would grow quadratically, members with too many unique shingles are first pruned
by an exact filter, so large groups of pages that only share a template are never compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm import arrays
from newslens.llm.rows import (
    ColumnBatch,
    broadcast_if_small,
    map_batches,
    map_groups,
    pack_extra_columns,
    to_text_rows,
    unpack_extra_columns,
)
from newslens.llm.shingles import meets_jaccard_threshold, open_members, shingle_sets
from newslens.operators.graph import connected_components
from newslens.sources.scratch import materialize, release

# Approximate number of documents on each side of a comparison tile.
TILE_DOCUMENTS = 256
# Maximum number of IDs to broadcast when filtering texts.
MAX_BROADCAST_IDS = 2**21
_BATCH_BYTES = 2**20
_SHINGLES_PER_BATCH = 2**15
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>, signature array<long>"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash sketch parameters for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. The `minima` MinHash values (a multiple of 64) are split into bands of
    `band_size` and stored as their low `bits`. With the defaults, a pair exactly at the threshold
    shares no band with probability 3e-7; the estimate rejects it with probability at most `risk`.
    """

    shingle_words: int = 5
    percent: int = 80
    minima: int = 192
    band_size: int = 5
    bits: int = 4
    risk: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.minima % 64
            or not 1 <= self.band_size <= self.minima
            or self.shingle_words < 1
        ):
            raise ValueError(f"not a usable sketch: {self}")
        if not (1 <= self.bits <= 16 and 0 < self.percent <= 100):
            raise ValueError(f"not a usable sketch: {self}")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, after ASCII lowercasing."""
        return shingle_sets(texts, self.shingle_words)

    def minima_of(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the MinHash matrix, with one row per set and one column per random permutation."""
        values = np.concatenate(sets).astype(np.uint32)
        set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
        seeds = arrays.mix64(
            np.arange(1, self.minima + 1, dtype=np.uint64) * arrays.GOLDEN
        )
        multipliers = (seeds | 1).astype(np.uint32)
        xor_masks = (seeds >> 32).astype(np.uint32)
        minima = np.full((self.minima, len(sets)), 2**32 - 1, np.uint32)
        for offset in range(0, len(values), _SHINGLES_PER_BATCH):
            chunk = slice(offset, offset + _SHINGLES_PER_BATCH)
            set_starts = np.flatnonzero(arrays.is_first(set_ids[chunk]))
            chunk_minima = np.empty((self.minima, len(set_starts)), np.uint32)
            for row, multiplier, xor_mask in zip(chunk_minima, multipliers, xor_masks):
                np.minimum.reduceat(
                    (values[chunk] ^ xor_mask) * multiplier, set_starts, out=row
                )
            chunk_set_ids = set_ids[chunk][set_starts]
            minima[:, chunk_set_ids] = np.minimum(
                minima[:, chunk_set_ids], chunk_minima
            )
        return minima.T

    def sketches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            sets = self.shingle_sets(batch["text"])
            minima = self.minima_of(sets)
            n_bands = self.minima // self.band_size
            banded = minima[:, : n_bands * self.band_size].astype(np.uint64)
            banded += np.arange(banded.shape[1], dtype=np.uint64) << 32
            bands = arrays.mix64(banded).reshape(len(sets), n_bands, -1).sum(axis=2)
            # Store as bit planes so that 64 MinHash values can be compared in a few word operations.
            bit_planes = np.stack(
                [minima >> bit & 1 for bit in range(self.bits)], axis=1
            )
            packed = np.packbits(bit_planes.reshape(len(sets), -1).astype(bool), axis=1)
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "bands": list(bands.view(np.int64)),
                "signature": list(np.ascontiguousarray(packed).view(np.int64)),
            }

    def estimate(self, a: Column, b: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, corrected for chance collisions."""
        n_words = self.minima // 64

        def count_mismatches(word: int) -> Column:
            indices = range(word, self.bits * n_words, n_words)
            return F.bit_count(
                reduce(Column.bitwiseOR, (a[i].bitwiseXOR(b[i]) for i in indices))
            )

        return self._corrected(
            1 - sum(map(count_mismatches, range(n_words))) / self.minima
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff that rejects a pair at the threshold with probability at most `risk`."""
        p_match = 1 - (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        n = self.minima
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        min_matches = sum(tail <= self.risk for tail in accumulate(pmf))
        return self._corrected((min_matches - 0.5) / n)

    def _corrected(self, match_rate):
        return (match_rate - 2.0**-self.bits) / (1 - 2.0**-self.bits)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for pairs in arrays.split_batches_by_bytes(
            arrays.split_batches_by_bytes(batches, "text_a", _BATCH_BYTES),
            "text_b",
            _BATCH_BYTES,
        ):
            texts = pa.concat_arrays(
                [pairs["text_a"], pairs["text_b"]]
            ).dictionary_encode()
            sets = self.shingle_sets(texts.dictionary)
            pair_indices = texts.indices.to_numpy().reshape(2, -1)
            overlaps = np.array(
                [
                    len(arrays.search_sorted_keys(sets[a], sets[b])[1])
                    for a, b in pair_indices.T
                ]
            )
            sizes = np.array([len(shingles) for shingles in sets])[pair_indices]
            verified = pairs.filter(
                meets_jaccard_threshold(overlaps, *sizes, self.percent)
            )
            yield {"a": verified["a"], "b": verified["b"]}

    def link_classes(self, tile: pa.Table) -> ColumnBatch:
        """Return component edges (a, b) for matches between the probe and build rows of `tile`."""
        components, is_probe = tile["component"].to_numpy(), tile["seeks"].to_numpy()
        bit_planes = pc.list_flatten(tile["signature"]).to_numpy().view(np.uint64)
        bit_planes = bit_planes.reshape(len(components), self.bits, -1)
        probe_rows = np.flatnonzero(is_probe)
        build_rows = np.flatnonzero(~is_probe)
        mismatches = np.bitwise_or.reduce(
            bit_planes[probe_rows, None] ^ bit_planes[build_rows], axis=2
        )
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=2) / self.minima
        candidate_mask = self._corrected(match_rate) >= self.least_estimate
        candidate_mask &= components[probe_rows, None] != components[build_rows]
        if not candidate_mask.any():
            return {}
        probe_mask = candidate_mask.any(axis=1)
        build_mask = candidate_mask.any(axis=0)
        rows = np.append(probe_rows[probe_mask], build_rows[build_mask])
        sets, components = self.shingle_sets(tile["text"].take(rows)), components[rows]
        edges = {
            (components[row], other)
            for row, matches in self._linked_partners(
                sets, candidate_mask[probe_mask][:, build_mask]
            )
            for other in np.unique(components[matches])
        }
        return dict(zip("ab", np.array(sorted(edges)).T))

    def _linked_partners(
        self, sets: list[np.ndarray], candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe row with its verified matches.

        `sets` holds the shingle sets for the rows of `candidate_mask`, then those for its columns.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        offsets = arrays.lengths_to_offsets(sizes)
        in_probe = np.zeros(len(vocabulary), bool)
        for row, row_mask in enumerate(candidate_mask):
            probe_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            candidates = len(candidate_mask) + np.flatnonzero(row_mask)
            candidate_shingles = shingle_ids[
                arrays.concat_ranges(offsets[candidates], sizes[candidates])
            ]
            in_probe[probe_shingles] = True
            cumulative_hits = arrays.lengths_to_offsets(in_probe[candidate_shingles])
            in_probe[probe_shingles] = False
            overlaps = np.diff(
                cumulative_hits[arrays.lengths_to_offsets(sizes[candidates])]
            )
            yield row, candidates[
                meets_jaccard_threshold(
                    overlaps, sizes[row], sizes[candidates], self.percent
                )
            ]


def near_duplicate_classes(
    docs: DataFrame, sketch: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id, kept) for every row.

    `component_id` is the smallest ID in the connected component, and that document is marked
    `kept`. Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than a shingle
    forms a single shingle. A null text or one without words has no shingles and matches nothing.
    Rows with the same ID are one document, which can match through any of its texts. Rows with a
    null ID are excluded from matching and are kept. Texts are never truncated. Other columns are
    ignored. Empty input returns an empty result.
    """
    rows = to_text_rows(docs).drop("rest")
    sketches = materialize(map_batches(rows, sketch.sketches, _SKETCH_SCHEMA))
    valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0")
    distinct_sets = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "bands", "signature")
            ),
        )
    )
    exact_matches = valid_sketches.select("digest", F.col("doc_id").alias("b")).join(
        distinct_sets.select("digest", F.col("doc_id").alias("a")), "digest"
    )
    members = _bucket_members(distinct_sets)
    candidates = materialize(members.select("doc_id").distinct())
    candidate_rows = rows.join(
        broadcast_if_small(candidates, MAX_BROADCAST_IDS), "doc_id", "left_semi"
    )
    texts = materialize(candidate_rows, compression="zstd")
    signatures = distinct_sets.select("doc_id", "n_shingles", "signature")

    hub_pairs = members.filter("doc_id != hub").select(
        F.col("hub").alias("a"), F.col("doc_id").alias("b")
    )
    hub_pairs = (
        hub_pairs.distinct()
        .join(_alias_join_side(signatures, "a"), "a")
        .join(_alias_join_side(signatures, "b"), "b")
    )
    edges = _confirmed(hub_pairs, texts, sketch).union(
        exact_matches.filter("a != b").select("a", "b")
    )
    components = connected_components(edges)

    tiles = _tiles(
        _find_unresolved_members(members, components), signatures, texts, sketch
    )
    merged = connected_components(
        map_groups(tiles, "tile", sketch.link_classes, "a long, b long")
    )
    release(distinct_sets, members, candidates, texts)
    labels = _resolve_component_ids(components, merged)
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(labels, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, sketch: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_classes` marks as kept, with all columns."""
    duplicates = materialize(
        near_duplicate_classes(docs, sketch).filter("not kept").select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicates, MAX_BROADCAST_IDS)
    return unpack_extra_columns(
        pack_extra_columns(docs, "doc_id").join(duplicate_ids, "doc_id", "left_anti"),
        docs,
    )


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Return (band, doc_id, hub, size) for multi-member buckets; `hub` is the smallest ID."""
    doc_bands = sets.select("doc_id", F.explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("size")
    )
    buckets = materialize(buckets.filter("size > 1"))
    members = materialize(doc_bands.join(buckets, "band"))
    release(buckets)
    return members


def _alias_join_side(df: DataFrame, side: str) -> DataFrame:
    """Rename `doc_id` to `side` and add `side` as a suffix to every other column."""
    renames = {name: f"{name}_{side}" for name in df.columns}
    return df.withColumnsRenamed(renames | {"doc_id": side})


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (family, doc_id, component) for members of buckets that still span several components.

    Buckets with the same largest component are grouped into a `family`, so documents that share
    many buckets are compared once. Hubs are excluded because they have already been compared.
    """
    non_hubs = members.filter("size > 2 and doc_id != hub").select("band", "doc_id")
    labelled = non_hubs.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    largest_component = F.max(F.struct("count", "component"))["component"].alias(
        "family"
    )
    buckets = labelled.groupBy("band", "component").count().groupBy("band")
    mixed_buckets = materialize(
        buckets.agg(largest_component, F.count("*").alias("classes")).filter(
            "classes > 1"
        )
    )
    unresolved = materialize(
        labelled.join(mixed_buckets, "band")
        .select("family", "doc_id", "component")
        .distinct()
    )
    release(mixed_buckets)
    return unresolved


def _with_probe_flags(
    unsettled: DataFrame, signatures: DataFrame, texts: DataFrame, sketch: MinHashConfig
) -> DataFrame:
    """Add the probe flag `seeks`, which is true for at least one endpoint of every missing edge.

    Members with no missing edge may be dropped. If a family's probe rows fit in one tile, its texts
    are replicated about twice, which is cheaper than shuffling their shingles, so only larger
    families are pruned.
    """
    flagged = unsettled.withColumn("seeks", F.col("component") != F.col("family"))
    probe_counts = flagged.filter("seeks").groupBy("family").count()
    large_families = materialize(
        probe_counts.filter(F.col("count") > TILE_DOCUMENTS).select("family")
    )
    if large_families.isEmpty():
        return flagged

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            sets = [
                shingles.view(np.int64)
                for shingles in sketch.shingle_sets(batch["text"])
            ]
            yield {name: batch[name] for name in batch.column_names} | {
                "shingles": sets
            }

    large_family_members = materialize(
        unsettled.join(large_families, "family", "left_semi")
    )
    total_shingles = (
        large_family_members.join(signatures, "doc_id")
        .agg(F.sum("n_shingles"))
        .first()[0]
    )
    schema = "family long, doc_id long, component long, shingles array<long>"
    members = map_batches(
        large_family_members.join(texts, "doc_id"), add_shingles, schema
    )
    candidates = open_members(members, sketch.percent, total_shingles).groupBy(
        *unsettled.columns
    )
    pruned = materialize(
        candidates.agg(F.bool_or("seeks").alias("seeks")), total_shingles
    )
    release(large_family_members)
    return flagged.join(large_families, "family", "left_anti").unionByName(pruned)


def _tiles(
    unsettled: DataFrame, signatures: DataFrame, texts: DataFrame, sketch: MinHashConfig
) -> DataFrame:
    """Replicate each family's members into tiles so every probe row is paired with every member."""
    unsettled = _with_probe_flags(unsettled, signatures, texts, sketch)
    is_probe = F.col("seeks")
    grid_sizes = unsettled.groupBy("family").agg(
        F.ceil(F.count_if(is_probe) / TILE_DOCUMENTS).alias("down"),
        F.ceil(F.count("*") / TILE_DOCUMENTS).alias("across"),
    )

    def assign_tiles(as_probe: bool, hash_axis: str, replication_axis: str) -> Column:
        bucket = F.pmod(F.xxhash64("doc_id"), F.col(hash_axis))

        def make_tile(replica: Column) -> Column:
            key = F.xxhash64(
                "family", *((bucket, replica) if as_probe else (replica, bucket))
            )
            return F.struct(key.alias("tile"), F.lit(as_probe).alias("seeks"))

        return F.transform(F.sequence(F.lit(0), F.col(replication_axis) - 1), make_tile)

    build_tiles = assign_tiles(False, "across", "down")
    probe_tiles = assign_tiles(True, "down", "across")
    assignments = F.inline(
        F.when(is_probe, F.concat(build_tiles, probe_tiles)).otherwise(build_tiles)
    )
    with_grid = unsettled.join(materialize(grid_sizes), "family")
    enriched = with_grid.join(signatures, "doc_id").join(texts, "doc_id")
    return enriched.select("component", "signature", "text", assignments)


def _resolve_component_ids(components: DataFrame, merged: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) after applying the `merged` mapping to the initial `components`."""
    merge_mapping = merged.toDF("component", "whole")
    # A document with no initial component is treated as a singleton component.
    members = components.union(
        merged.join(components, "node", "left_anti").select("node", "node")
    )
    final_component = F.coalesce("whole", "component").alias("whole")
    assignments = materialize(
        members.join(merge_mapping, "component", "left").select("node", final_component)
    )
    min_ids = assignments.groupBy("whole").agg(F.min("node").alias("component_id"))
    return assignments.join(materialize(min_ids), "whole").select(
        F.col("node").alias("doc_id"), "component_id"
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, sketch: MinHashConfig) -> DataFrame:
    """Return (a, b) for `pairs` that pass the size and signature filters and exact verification."""
    size_columns = "n_shingles_a", "n_shingles_b"
    estimate = sketch.estimate(F.col("signature_a"), F.col("signature_b"))
    candidates = pairs.filter(
        (100 * F.least(*size_columns) >= sketch.percent * F.greatest(*size_columns))
        & (estimate >= sketch.least_estimate)
    )
    text_pairs = candidates.select("a", "b").distinct()
    for side in "ab":
        text_pairs = text_pairs.join(
            _alias_join_side(texts.filter("text is not null"), side), side
        )
    return map_batches(text_pairs, sketch.confirm, "a long, b long")
