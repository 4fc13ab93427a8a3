"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are deduplicated, then assigned to candidate groups (the `family` column) within size
bands. Each group is split into chunks of bounded weight, and a task processes a tile: one chunk
compared with itself or with another chunk. Within a tile, each set is hashed to a bitmap in which
every shingle flips one bit. Shared shingles cancel out, so the Hamming distance between two bitmaps
gives an upper bound on the overlap (Sandes, Teodoro and Melo, "Bitmap filter", Information Systems
2020). Only pairs that pass this filter are verified by intersecting their sorted arrays.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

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
    map_batched_groups,
    to_text_rows,
)
from newslens.llm.shingles import meets_jaccard_threshold, open_members, shingle_sets
from newslens.llm.size_bands import SizeBands, find_candidate_groups
from newslens.operators.graph import connected_components
from newslens.operators.skew import HotKeys, with_key_totals
from newslens.sources.scratch import materialize, release

# Target chunk size in shingles. Each set adds a fixed overhead of `SET_WEIGHT` to its own size.
CHUNK_WEIGHT, SET_WEIGHT = 2**20, 512
# Maximum number of ids to broadcast when filtering the texts down to candidates.
MAX_BROADCAST_IDS = 2**21
_BATCH_BYTES = 2**20
# With this many bits per shingle of slack, differing shingles rarely collide and cancel out.
_BITS_PER_SLACK, _LEAST_BITS = 16, 512
_SET_SUMMARY_SCHEMA = "doc_id long, n_shingles long, digest binary, keys array<long>"
_BAND_ENTRY_SCHEMA = (
    "doc_id long, at_home boolean, needed long, keys array<long>, shingles array<long>"
)
_SIMILAR_PAIRS_SCHEMA = "a long, b long, n_shared long, n_union long"


@dataclass(frozen=True)
class JaccardConfig:
    """Join settings: the words per shingle and the minimum Jaccard similarity, in percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"not a usable rule: {self}")

    @cached_property
    def bands(self) -> SizeBands:
        """The size bands for this threshold. Any two matching sets share a band."""
        return SizeBands(self.percent)


class Tile:
    """Sorted shingle sets, concatenated in `values`, with one filter bitmap per set."""

    def __init__(
        self, values: np.ndarray, offsets: np.ndarray, rule: JaccardConfig
    ) -> None:
        self._values = values
        self._offsets = offsets
        self._percent = rule.percent
        self.sizes = np.diff(offsets)
        min_bits = max(
            _BITS_PER_SLACK * int(rule.bands.slack(self.sizes.max())), _LEAST_BITS
        )
        n_words = -(-min_bits // 64)
        bit_indices = values.astype(np.uint32) * np.uint64(64 * n_words) >> 32
        bitmaps = np.zeros(len(self.sizes) * n_words, np.uint64)
        word_indices = arrays.offsets_to_segment_ids(offsets) * n_words + (
            bit_indices >> 6
        ).view(np.int64)
        np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (bit_indices & 63))
        self._bitmaps = bitmaps.reshape(-1, n_words)

    def overlap_bounds(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return upper bounds on set `row`'s overlap with each of `others`, by size and bitmap."""
        size = self.sizes[row]
        other_sizes = self.sizes[others]
        differing_bits = np.bitwise_count(self._bitmaps[others] ^ self._bitmaps[row])
        bitmap_bounds = (
            size + other_sizes - differing_bits.sum(axis=1, dtype=np.int64)
        ) // 2
        return np.minimum(bitmap_bounds, np.minimum(size, other_sizes))

    def overlaps(self, row: int, others: np.ndarray) -> np.ndarray:
        """Count the shingles that set `row` shares with each of `others`."""
        row_shingles = self._values[self._offsets[row] : self._offsets[row + 1]]
        other_shingles = self._values[
            arrays.concat_ranges(self._offsets[others], self.sizes[others])
        ]
        cumulative_hits = arrays.lengths_to_offsets(
            arrays.search_sorted_keys(row_shingles, other_shingles)[0]
        )
        return np.diff(cumulative_hits[arrays.lengths_to_offsets(self.sizes[others])])

    def links(
        self, row: int, others: np.ndarray, components: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sets in `others` that match `row`, along with their overlaps, in batches.

        If `components` labels are given, find only one match per other component and merge the
        labels in place. A cluster of near-duplicates then costs one intersection per member.
        """

        def meets_threshold(overlaps: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return meets_jaccard_threshold(
                overlaps, self.sizes[row], self.sizes[rows], self._percent
            )

        def drop_connected(rows: np.ndarray) -> np.ndarray:
            return (
                rows
                if components is None
                else rows[components[rows] != components[row]]
            )

        others, batch_size = drop_connected(others), 8
        if len(others):
            others = others[meets_threshold(self.overlap_bounds(row, others), others)]
        while len(others):
            batch = others[:batch_size]
            overlaps = self.overlaps(row, batch)
            matches = np.flatnonzero(meets_threshold(overlaps, batch))
            if components is not None and len(matches):
                matched_labels, first_indices = np.unique(
                    components[batch[matches]], return_index=True
                )
                components[arrays.search_sorted_keys(matched_labels, components)[0]] = (
                    components[row]
                )
                matches = matches[first_indices]
            yield batch[matches], overlaps[matches]
            others = drop_connected(others[batch_size:])
            batch_size = 8 * batch_size


class JaccardJoinResult(NamedTuple):
    """The result of `jaccard_pairs`."""

    # (doc_id, n_shingles, representative), where representative is the lowest id with the same set.
    members: DataFrame
    # (a, b, n_shared, n_union) for matching representatives, with a < b.
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return (doc_id, n_links): the number of matches per document, including duplicates."""
        valid_members = self.members.filter("n_shingles > 0").dropna().distinct()
        group_sizes = materialize(valid_members.groupBy("representative").count())
        edges = self.pairs.select("a", "b").union(self.pairs.select("b", "a"))
        edges = edges.toDF("linked", "representative")
        neighbour_sizes = (
            HotKeys.of(edges, ["representative"])
            .join(edges, group_sizes)
            .select("linked", "count")
        )
        totals = (
            group_sizes.union(neighbour_sizes)
            .groupBy("representative")
            .agg(F.sum("count").alias("reach"))
        )
        hot_keys = HotKeys.of(group_sizes, ["representative"], "count")
        with_totals = hot_keys.join(self.members, totals, "left")
        return with_totals.select(
            "doc_id", F.coalesce(F.col("reach") - 1, F.lit(0)).alias("n_links")
        )


def jaccard_pairs(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> JaccardJoinResult:
    """Find all matching pairs of distinct shingle sets, and map each document to its set.

    Texts, nulls and ids are handled as in `jaccard_classes`. Exact duplicates are not expanded into
    pairs, but a cluster of near-duplicates can yield a quadratic number of them, so prefer
    `jaccard_classes` when clusters are enough.
    """
    members, band_entries, size = _assign_sets_to_bands(docs, rule)
    tiles = _cross_tiles(band_entries.withColumn("seeks", F.lit(True)), size)
    return JaccardJoinResult(members, _find_similar_pairs(tiles, rule).distinct())


def jaccard_classes(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components, labelled by their lowest id.

    Returns (doc_id, n_shingles, component_id) for every row. Texts are split on ASCII whitespace,
    A to Z are lowercased, and shingles are compared by 64-bit hash. Texts are never truncated. A
    text shorter than a shingle counts as one shingle. A null or blank text has no shingles and
    matches nothing. The threshold is inclusive. Rows with the same id count as one document, which
    can match through any of its texts. Rows with a null id are not matched and get a null
    component. Other columns are ignored, whatever their names. Empty input gives an empty result.

    Each chunk is first compared with itself and its candidate group's most central set, which
    connects a near-duplicate cluster of any size in linear work. Cross-chunk comparisons run only
    for sets that are still unresolved.
    """
    members, band_entries, size = _assign_sets_to_bands(docs, rule)
    chunked = _with_chunk_counts(band_entries, size)
    local_edges = _find_component_edges(
        _build_diagonal_tiles(chunked.withColumn("component", F.col("doc_id"))), rule
    )
    duplicate_edges = members.filter("doc_id != representative").select(
        "representative", "doc_id"
    )
    components = connected_components(
        local_edges.union(duplicate_edges), size + members.count()
    )

    multi_chunk = chunked.filter("chunks > 1").select(
        "family", "doc_id", "at_home", "shingles"
    )
    labelled = multi_chunk.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    mixed_groups = with_key_totals(
        labelled, "family", is_mixed, having="is_mixed", rows=size
    )
    if not mixed_groups.isEmpty():
        unresolved = open_members(
            mixed_groups.select(*labelled.columns), rule.percent, size
        )
        if not unresolved.isEmpty():
            cross_edges = _find_component_edges(
                _cross_tiles(unresolved, size), rule
            ).distinct()
            components = connected_components(
                cross_edges.union(components), size + components.count()
            )
    release(band_entries)

    min_node = F.min("node").alias("least")
    labels = with_key_totals(components, "component", min_node, rows=components.count())
    labelled = members.join(
        labels.select(F.col("node").alias("doc_id"), "least"), "doc_id", "left"
    )
    component = F.coalesce("least", "doc_id").alias("component_id")
    return labelled.select("doc_id", "n_shingles", component)


def _assign_sets_to_bands(
    docs: DataFrame, rule: JaccardConfig
) -> tuple[DataFrame, DataFrame, int]:
    """Deduplicate the shingle sets and assign the join candidates to size bands.

    Returns every row with its representative, the band entries that belong to a candidate group,
    and an upper bound on the total number of shingles in those entries.
    """

    def summarize_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            sets = shingle_sets(batch["text"], rule.shingle_words)
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "keys": arrays.to_lists(*rule.bands.screening_keys(sets)),
            }

    def build_band_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            sets = shingle_sets(batch["text"], rule.shingle_words)
            entries = rule.bands.seats(sets)
            yield {
                "doc_id": batch["doc_id"].take(entries.rows),
                "at_home": entries.at_home,
                "needed": entries.needed,
                "keys": arrays.to_lists(entries.keys, entries.offsets),
                "shingles": [sets[row].view(np.int64) for row in entries.rows],
            }

    rows = to_text_rows(docs).drop("rest")
    summaries = materialize(map_batches(rows, summarize_sets, _SET_SUMMARY_SCHEMA))
    n_keys = summaries.agg(F.sum(F.size("keys") + 1)).first()[0] or 0
    is_valid = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    valid_summaries = summaries.filter(is_valid)
    sets = valid_summaries.groupBy("digest").agg(
        F.min("doc_id").alias("representative"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("n_shingles", "keys")),
    )
    sets = materialize(sets, n_keys)
    with_representative = HotKeys.of(sets, ["digest"], "copies").join(
        valid_summaries.drop("keys"), sets.select("digest", "representative")
    )
    members = with_representative.select(
        "doc_id", "n_shingles", "representative"
    ).union(summaries.filter(~is_valid).select("doc_id", "n_shingles", "doc_id"))
    members = materialize(members, n_keys)
    release(summaries)

    representatives = sets.select(
        F.col("representative").alias("doc_id"), "n_shingles", "keys"
    )
    doc_keys = representatives.select("doc_id", F.explode("keys").alias("key"))
    shared_keys = with_key_totals(doc_keys, "key", having="key_rows > 1", rows=n_keys)
    candidates = representatives.drop("keys").join(
        shared_keys.select("doc_id").distinct(), "doc_id"
    )
    candidates = materialize(candidates, n_keys)
    size = 2 * (candidates.agg(F.sum("n_shingles")).first()[0] or 0)
    candidate_texts = rows.join(
        broadcast_if_small(candidates, MAX_BROADCAST_IDS), "doc_id", "left_semi"
    )
    entries = map_batches(
        candidate_texts, build_band_entries, _BAND_ENTRY_SCHEMA
    ).withColumn("seat", F.monotonically_increasing_id())
    entries = materialize(entries)
    grouped_entries = materialize(
        entries.drop("needed", "keys").join(
            find_candidate_groups(entries, size), "seat"
        ),
        size,
    )
    release(sets, candidates, entries)
    return members, grouped_entries, size


def _num_chunks(counts: Column) -> Column:
    """Return an aggregate for the number of chunks needed by the sets where `counts` is true."""
    return F.ceil(
        F.sum(counts.cast("long") * (F.size("shingles") + SET_WEIGHT)) / CHUNK_WEIGHT
    )


def _hash_to_chunk(n_chunks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_chunks)


def _with_chunk_counts(band_entries: DataFrame, size: int) -> DataFrame:
    """Add each candidate group's chunk count (`chunks`) and most central entry id (`centre`)."""
    centre = F.max_by("seat", F.struct("centrality", "seat")).alias("centre")
    n_chunks = _num_chunks(F.lit(True)).alias("chunks")
    return with_key_totals(
        band_entries, "family", n_chunks, centre, having="key_rows > 1", rows=size
    )


def _build_diagonal_tiles(chunked: DataFrame) -> DataFrame:
    """Pair each chunk with itself, replicating the group's `centre` entry to every chunk."""
    all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
    own_chunk = F.array(_hash_to_chunk("chunks"))
    chunk = F.explode(
        F.when(F.col("seat") == F.col("centre"), all_chunks).otherwise(own_chunk)
    )
    return chunked.withColumn("chunk", chunk).withColumn("other", F.col("chunk"))


def _cross_tiles(members: DataFrame, size: int) -> DataFrame:
    """Pair each chunk of probe rows (`seeks` is true) with every chunk of its candidate group."""
    is_probe = F.col("seeks")
    chunk_counts = _num_chunks(is_probe).alias("seeking"), _num_chunks(~is_probe).alias(
        "waiting"
    )
    with_counts = with_key_totals(members, "family", *chunk_counts, rows=size)
    n_probe_chunks = F.col("seeking")
    n_build_chunks = F.col("waiting")
    chunk = F.when(is_probe, _hash_to_chunk(n_probe_chunks)).otherwise(
        n_probe_chunks + _hash_to_chunk(n_build_chunks)
    )
    other_chunks = F.sequence(
        F.lit(0), n_probe_chunks + F.when(is_probe, n_build_chunks).otherwise(0) - 1
    )
    return with_counts.withColumn("chunk", chunk).withColumn(
        "other", F.explode(other_chunks)
    )


def _assign_tiles(chunked: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive each set's `tile` key and `side`: -1 or 1, or 0 if `chunk` equals `other`."""
    chunk, other = F.col("chunk"), F.col("other")
    tile = F.xxhash64("family", F.least(chunk, other), F.greatest(chunk, other)).alias(
        "tile"
    )
    side = F.signum(chunk - other).cast("int").alias("side")
    return chunked.select(tile, side, "doc_id", "at_home", "shingles", *extra_cols)


def _find_similar_pairs(chunked: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Return (a, b, n_shared, n_union) for the matching pairs in all tiles."""

    def find_pairs(rows: pa.Table) -> ColumnBatch:
        matches = [np.empty((3, 0), np.int64), *_compare_tiles(rows, rule)]
        left, right, n_shared = np.concatenate(matches, axis=1)
        ids = rows["doc_id"].to_numpy()
        sizes = pc.list_value_length(rows["shingles"]).to_numpy()
        return {
            "a": np.minimum(ids[left], ids[right]),
            "b": np.maximum(ids[left], ids[right]),
            "n_shared": n_shared,
            "n_union": sizes[left] - n_shared + sizes[right],
        }

    return map_batched_groups(
        _assign_tiles(chunked), "tile", find_pairs, _SIMILAR_PAIRS_SCHEMA, "side"
    ).filter("a < b")


def _find_component_edges(chunked: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Return edges (a, b) linking each id to the lowest id in its component within a tile.

    Components start from the `component` column and are merged by the matches found in the tile.
    """

    def find_edges(rows: pa.Table) -> ColumnBatch:
        ids = rows["doc_id"].to_numpy()
        components = rows["component"].to_numpy().copy()
        deque(_compare_tiles(rows, rule, components), maxlen=0)
        order = np.lexsort((ids, components))
        ids = ids[order]
        is_root = arrays.is_first(components[order])
        return {"a": ids[is_root][np.cumsum(is_root) - 1][~is_root], "b": ids[~is_root]}

    tiles = _assign_tiles(chunked, "component")
    return map_batched_groups(tiles, "tile", find_edges, "a long, b long", "side")


def _compare_tiles(
    rows: pa.Table, rule: JaccardConfig, components: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left rows, right rows, overlaps) for the matches in each tile; see `Tile.links`."""
    values, offsets = arrays.from_lists(rows["shingles"], np.uint64)
    sides = rows["side"].to_numpy()
    in_home_band = rows["at_home"].to_numpy()
    starts = np.flatnonzero(arrays.is_first(rows["tile"].to_numpy()))
    for start, end in pairwise([*starts, len(sides)]):
        tile_offsets = offsets[start : end + 1]
        tile = Tile(
            values[tile_offsets[0] : tile_offsets[-1]],
            tile_offsets - tile_offsets[0],
            rule,
        )
        right_rows = np.flatnonzero(sides[start:end] >= 0)
        home_mask = in_home_band[start:end]
        tile_components = None if components is None else components[start:end]
        for row in np.flatnonzero(sides[start : end - 1] <= 0):
            others = right_rows[np.searchsorted(right_rows, row, "right") :]
            # Skip pairs where both sets are outside their home band; they are compared there.
            others = others if home_mask[row] else others[home_mask[others]]
            for matches, overlaps in tile.links(row, others, tile_components):
                yield np.full(len(matches), start + row), start + matches, overlaps
