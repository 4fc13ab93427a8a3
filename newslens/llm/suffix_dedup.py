"""Exact substring deduplication using per-shard suffix arrays.

1. Split texts with content-defined chunking and count the chunks. A substring that contains a
   unique chunk cannot be a duplicate. The remaining byte ranges are the candidate runs.
2. Partition the runs into small shards, co-locating similar runs. Each shard builds a suffix array
   and a longest common prefix (LCP) array to find its local duplicates.
3. A substring can occur in another shard only if all of its chunks do. Each shard emits a sorted
   list of these candidates, and the lists from all shards are merged using binary search.
4. Map the duplicate spans back to their documents and remove them.

A global position (the `place` column) packs a document's block number and a byte offset within
that block into one integer.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm import arrays
from newslens.llm.blocks import Blocks, KeyedArrays, resolve_global_values
from newslens.llm.routing import (
    PACKET_SCHEMA,
    Network,
    group_by_destination,
    unpack_packets,
)
from newslens.llm.rows import (
    SPANS_SCHEMA,
    ColumnBatch,
    map_batches,
    map_groups,
    map_cogroups,
    text_rows_schema,
    unpack_extra_columns,
)
from newslens.llm.suffix_array import build_lcp_array, build_suffix_array

MIN_MATCH_BYTES = 400
# A shard's arrays should fit in the CPU cache. Long runs are split, with overlap, to fit a shard.
SHARD_BYTES = 2**18
RUN_BYTES = 2**16

_OFFSET_BITS = 36
_RUNS_SCHEMA = "route long, doc_id long, place long, text binary, counts binary"
# A match record is a digest key plus three values: document ID, global position and confirmed
# duplicate length. The length is zero for candidates that the cross-shard merge must resolve.
_MATCH_RECORD_WIDTH = 3
_SPAN_DTYPE = np.dtype([("start", "<i8"), ("end", "<i8")])


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_MATCH_BYTES,
    keep_first: bool = False,
    whole_characters: bool = True,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    Returns every row with the deduplicated `text`, the original length as `n_bytes`, and the
    maximal removed byte spans as `removed`. Matches may overlap or occur within one document, but
    never cross document boundaries. They are evaluated against the original input. With
    `keep_first`, the first occurrence of each substring, by `doc_id` and offset, is retained. With
    `whole_characters`, spans are expanded to UTF-8 character boundaries.

    Substrings are compared byte for byte within a shard and by digest across shards. The false
    positive probability is below 1e-13 per substring, regardless of corpus size.

    Null texts have zero length and stay null. Null IDs sort last. Duplicate rows count as separate
    occurrences. Very long texts are searched in full, using overlapping runs. Other columns are
    preserved unless they share a name with an output column. Empty input gives an empty result.
    """
    if not 1 <= min_length <= 2**20:
        raise ValueError("min_length must be from 1 to 2**20")
    blocks = Blocks.of(docs)
    network = Network.between(blocks.count, _MATCH_RECORD_WIDTH)
    job = _SuffixDedupJob(
        min_length, keep_first, whole_characters, blocks.count, network
    )
    chunk_counts = blocks.totals(job.count_chunks, np.add)
    runs = map_cogroups(
        blocks.rows, chunk_counts, "block", job.candidate_runs, _RUNS_SCHEMA
    )
    matches = map_batches(
        runs.repartition("route").sortWithinPartitions("route"),
        job.search_shards,
        PACKET_SCHEMA,
    )
    matches = network.deliver(matches, arrange=_merge_sort_order)
    spans = map_groups(matches, "address", job.merge_shards, "block int, spans binary")
    schema = text_rows_schema(blocks.rows, f"n_bytes long, removed {SPANS_SCHEMA}")
    deduped = map_cogroups(blocks.rows, spans, "block", job.cut_out, schema)
    return unpack_extra_columns(
        deduped.withColumn("text", F.col("text").cast("string")), docs
    )


@dataclass(frozen=True)
class _SuffixDedupJob:
    """Configuration and task functions for a deduplication job, in execution order."""

    length: int
    keep_first: bool
    whole_characters: bool
    buckets: int
    network: Network

    def chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return chunk starts, ends and hashes. Identical byte ranges contain identical chunks.

        A chunk spans from one eight-byte anchor through the next. Chunks too short to be rare or
        too long to fit in a minimum-length match are useless for pruning and are dropped.
        """
        spacing = max(self.length // 10, 2)
        anchors = np.flatnonzero(arrays.lanes(data) * arrays.GOLDEN < 2**64 // spacing)
        starts, ends = anchors[:-1], anchors[1:] + 8
        text_ends = offsets.take(np.searchsorted(offsets, starts, "right"), mode="clip")
        is_valid = (
            (ends - starts >= 20) & (ends - starts <= self.length) & (ends <= text_ends)
        )
        starts, ends = starts[is_valid], ends[is_valid]
        return starts, ends, arrays.hash_spans(data, starts, ends)

    def count_chunks(self, rows: pa.Table) -> KeyedArrays:
        hashes = self.chunks(*arrays.flatten(rows["text"]))[2]
        keys, counts = np.unique(hashes, return_counts=True)
        return keys, counts, keys

    def candidate_runs(self, rows: pa.Table, global_counts: pa.Table) -> ColumnBatch:
        rows = rows.sort_by("row_hash")
        data, offsets = arrays.flatten(rows["text"])
        starts, ends, hashes = self.chunks(data, offsets)
        keys, inverse, local_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        counts = resolve_global_values(global_counts, keys, local_counts)[inverse]

        # A duplicate cannot contain a unique chunk or both bytes around a document boundary.
        run_starts = np.sort(np.append(starts[counts == 1], offsets - 1))[:-1] + 1
        run_ends = np.sort(np.append(ends[counts == 1], offsets + 1))[1:] - 1
        step = max(RUN_BYTES, self.length // 4)
        n_splits = np.maximum((run_ends - run_starts - self.length) // step + 1, 0)
        run_starts = np.repeat(run_starts, n_splits) + step * arrays.concat_ranges(
            np.zeros_like(n_splits), n_splits
        )
        run_ends = np.minimum(
            run_starts + step + self.length - 1, np.repeat(run_ends, n_splits)
        )

        first_chunks = np.searchsorted(starts, run_starts)
        n_chunks = np.maximum(
            np.searchsorted(ends, run_ends, "right") - first_chunks, 0
        )
        chunk_idx = arrays.concat_ranges(first_chunks, n_chunks)
        run_offsets = arrays.lengths_to_offsets(n_chunks)
        # A chunk shared by two overlapping runs is local to neither shard; negate its count as a flag.
        counts[np.bincount(chunk_idx, minlength=len(counts)) > 1] *= -1
        positions = run_starts + (rows["block"][0].as_py() << _OFFSET_BITS)
        routing_hashes = np.where(
            ends - starts >= self.length // 10, hashes >> 1, hashes | 2**63
        )
        return {
            "route": _compute_partition_keys(
                routing_hashes[chunk_idx],
                np.abs(counts[chunk_idx]),
                run_offsets,
                positions,
                run_ends - run_starts,
            ),
            "doc_id": arrays.ids_to_numpy(rows["doc_id"])[
                np.searchsorted(offsets, run_starts, "right") - 1
            ],
            "place": positions,
            "text": pa.array(
                [data[a:b].tobytes() for a, b in zip(run_starts, run_ends)], pa.binary()
            ),
            "counts": arrays.to_binary(counts[chunk_idx], run_offsets),
        }

    def search_shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            offsets = arrays.flatten(batch["text"])[1]
            route_first_rows = np.flatnonzero(
                arrays.is_first(batch["route"].to_numpy())
            )
            route_starts = np.repeat(
                offsets[route_first_rows], np.diff(route_first_rows, append=len(batch))
            )
            # Keep runs with the same partition key together unless they alone exceed the shard size.
            subshard_ids = (offsets[:-1] - route_starts) // SHARD_BYTES
            is_shard_start = arrays.is_first(
                route_starts // SHARD_BYTES
            ) | arrays.is_first(subshard_ids)
            shard_starts = np.flatnonzero(is_shard_start)
            for start, end in zip(shard_starts, [*shard_starts[1:], len(batch)]):
                yield self._search_shard(batch.slice(start, end - start))

    def _search_shard(self, runs: pa.RecordBatch) -> ColumnBatch:
        runs = runs.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        doc_ids = runs["doc_id"].to_numpy()
        positions = runs["place"].to_numpy()
        sizes = np.diff(arrays.flatten(runs["text"])[1])
        # Identical runs are duplicates in full, so only the first goes into the suffix array.
        _, unique_idx, inverse, run_counts = np.unique(
            runs["text"].dictionary_encode().indices, True, True, True
        )
        is_duplicate_run = run_counts[inverse] > 1
        is_duplicate_run[unique_idx] &= not self.keep_first
        data, offsets = arrays.flatten(runs["text"].take(unique_idx))
        run_ids = arrays.offsets_to_segment_ids(offsets)

        suffix_array = build_suffix_array(data, self.length)
        group_ids = np.cumsum(build_lcp_array(data, suffix_array) < self.length)
        fits_in_run = suffix_array + self.length <= offsets[1:][run_ids[suffix_array]]
        starts = suffix_array[fits_in_run]
        is_group_start = arrays.is_first(group_ids[fits_in_run])
        group_starts = np.flatnonzero(is_group_start)
        earliest = np.minimum.reduceat(starts, group_starts)
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[starts[~(is_group_start & np.roll(is_group_start, -1))]] = True
        is_duplicate[earliest] &= not self.keep_first

        shifts = positions[unique_idx] - offsets[:-1]
        duplicates = np.flatnonzero(is_duplicate)
        span_starts, span_ends = arrays.merge_spans(
            duplicates, duplicates + self.length, offsets
        )
        span_positions = np.append(
            span_starts + shifts[run_ids[span_starts]], positions[is_duplicate_run]
        )
        span_sizes = np.append(span_ends - span_starts, sizes[is_duplicate_run])

        candidates = earliest[
            self._may_occur_elsewhere(runs, unique_idx, data, offsets)[earliest]
        ]
        buckets, keys = self._digests(data.tobytes(), candidates)
        key_order = np.argsort(keys)
        candidates = candidates[key_order]
        span_padding = (len(span_positions), 0)
        # Confirmed spans go first, with key 0, so that every packet is sorted by key.
        return self.network.send(
            xxhash.xxh3_64_intdigest(positions[:1].tobytes()) % self.buckets,
            np.append(span_positions >> _OFFSET_BITS, buckets[key_order]),
            np.pad(keys[key_order], span_padding),
            np.pad(doc_ids[unique_idx][run_ids[candidates]], span_padding),
            np.append(span_positions, candidates + shifts[run_ids[candidates]]),
            np.pad(span_sizes, (0, len(candidates))),
        )

    def _may_occur_elsewhere(
        self,
        runs: pa.RecordBatch,
        unique_idx: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return a mask that is False for substrings containing a chunk found only in this shard."""
        counts, count_offsets = arrays.from_binary(runs["counts"], np.int64)
        inverse = np.unique(
            self.chunks(*arrays.flatten(runs["text"]))[2], return_inverse=True
        )[1]
        is_local = np.bincount(inverse, counts > 0)[inverse] == np.abs(counts)
        is_local = is_local[
            arrays.concat_ranges(
                count_offsets[unique_idx], np.diff(count_offsets)[unique_idx]
            )
        ]
        starts, ends, _ = self.chunks(data, offsets)
        span_starts = np.maximum(ends[is_local] - self.length, 0)
        span_ends = starts[is_local] + 1
        return ~arrays.spans_to_mask(
            *arrays.merge_spans(span_starts, span_ends, offsets[:1]), len(data)
        )

    def _digests(
        self, data: bytes, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the substring at each offset in `starts` and return the buckets and keys."""
        length = self.length
        hash_fn = xxhash.xxh3_128_digest
        digests = b"".join(
            [hash_fn(data[start : start + length]) for start in starts.tolist()]
        )
        bucket_hashes, keys = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        return (bucket_hashes % self.buckets).astype(np.int64), keys

    def merge_shards(self, matches: pa.Table) -> ColumnBatch:
        """Merge a bucket's sorted lists. Adjacent equal digests indicate cross-shard duplicates."""
        keys, _, (doc_ids, positions, sizes), offsets = unpack_packets(
            matches, _MATCH_RECORD_WIDTH
        )
        order = _merge_sort_order(keys, offsets)
        candidates = order[sizes[order] == 0]
        is_group_start = arrays.is_first(keys[candidates])
        candidates = candidates[~(is_group_start & np.roll(is_group_start, -1))]
        if self.keep_first:
            candidates = candidates[
                np.lexsort(
                    [positions[candidates], doc_ids[candidates], keys[candidates]]
                )
            ]
            candidates = candidates[~arrays.is_first(keys[candidates])]
        sizes[candidates] = self.length
        return _pack_spans(positions[sizes > 0], (positions + sizes)[sizes > 0])

    def cut_out(self, rows: pa.Table, duplicate_spans: pa.Table) -> ColumnBatch:
        rows = rows.sort_by("row_hash")
        data, offsets = arrays.flatten(rows["text"])
        spans = arrays.from_binary(duplicate_spans["spans"], _SPAN_DTYPE)[0]
        base = rows["block"][0].as_py() << _OFFSET_BITS
        starts, ends = arrays.merge_spans(
            spans["start"] - base, spans["end"] - base, offsets
        )
        if self.whole_characters:
            is_continuation = np.append(data & 0xC0 == 0x80, False)
            is_continuation[offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
            starts, ends = arrays.merge_spans(starts, ends, offsets)
        removed_before = arrays.lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, offsets)
        ]
        deduped_text = arrays.to_binary(
            data[~arrays.spans_to_mask(starts, ends, len(data))],
            offsets - removed_before,
        )
        return {
            "doc_id": rows["doc_id"],
            "text": pc.if_else(rows["text"].is_valid(), deduped_text, None),
            "rest": rows["rest"],
            "n_bytes": np.diff(offsets),
            "removed": arrays.to_span_lists(starts, ends, offsets),
        }


def _compute_partition_keys(
    hashes: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Key each run by its minimum chunk hash, salting hot keys to limit skew.

    Similar runs tend to share their minimum hash. The keys only affect how much work is left for
    the cross-shard merge, never the result.
    """
    keys = arrays.mix64(positions.astype(np.uint64))
    has_chunks = np.diff(offsets) > 0
    min_idx = np.lexsort([hashes, arrays.offsets_to_segment_ids(offsets)])[
        offsets[:-1][has_chunks]
    ]
    n_salts = (counts[min_idx] * sizes[has_chunks] // SHARD_BYTES + 1).astype(np.uint64)
    keys[has_chunks] = hashes[min_idx] + keys[has_chunks] % n_salts
    return keys.view(np.int64)


def _merge_sort_order(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices that sort `keys`, by merging its presorted segments pairwise."""
    segments = [np.arange(start, end) for start, end in zip(offsets, offsets[1:])]
    while len(segments) > 1:
        merged = [_merge(keys, a, b) for a, b in zip(segments[::2], segments[1::2])]
        segments = merged + segments[2 * len(merged) :]
    return segments[0]


def _merge(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge two index arrays that are each sorted by `keys`."""
    b_positions = np.searchsorted(keys[a], keys[b]) + np.arange(len(b))
    merged = np.empty(len(a) + len(b), np.int64)
    from_a = np.ones(len(a) + len(b), bool)
    merged[b_positions], from_a[b_positions] = b, False
    merged[from_a] = a
    return merged


def _pack_spans(starts: np.ndarray, ends: np.ndarray) -> ColumnBatch:
    """Pack spans of global positions into one row per block."""
    spans = np.empty(len(starts), _SPAN_DTYPE)
    spans["start"], spans["end"] = starts, ends
    order, blocks, offsets = group_by_destination(starts >> _OFFSET_BITS)
    return {"block": blocks, "spans": arrays.to_binary(spans[order], offsets)}
