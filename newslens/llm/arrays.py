"""NumPy utilities for processing a batch of texts as a single flat byte buffer."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants from the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
NULL_ID_SENTINEL = np.iinfo(np.int64).max


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column.

    Nulls are treated as empty values.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row i holds the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a binary column. Inverse of `to_binary`."""
    data, offsets = flatten(column)
    return (
        np.require(data.view(dtype), requirements="A"),
        offsets // np.dtype(dtype).itemsize,
    )


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column whose row i is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values, reinterpreted as `dtype`, and row offsets. Inverse of `to_lists`."""
    lengths = pc.list_value_length(column).to_numpy()
    return pc.list_flatten(column).to_numpy().view(dtype), lengths_to_offsets(lengths)


def ids_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an ID column to a NumPy array, replacing nulls with a sentinel that sorts last."""
    return np.asarray(column.fill_null(NULL_ID_SENTINEL))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batches` that each hold at most `max_bytes` of `column`, plus one row."""
    for batch in batches:
        offsets = flatten(batch[column])[1]
        starts = np.flatnonzero(is_first(offsets[:-1] // max_bytes))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_first(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def search_sorted_keys(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted `keys`. Return a match mask over `query_keys` and the match indices."""
    indices = np.searchsorted(keys, query_keys)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == query_keys[found]
    return found, indices[found]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans, without merging across `boundaries`."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | is_first(
        np.searchsorted(boundaries, starts, "right")
    )[1:]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside the sorted, non-overlapping spans."""
    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [size]]
    ).astype(np.int64)
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list of (start, end) per segment, relative to its start."""
    list_offsets = np.searchsorted(starts, boundaries)
    base = np.repeat(boundaries[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def lanes(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span. Spans must be non-empty."""
    windows, lengths = lanes(data), ends - starts

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
        return mix64(
            (windows[positions] << unused_bits)
            + remaining_bytes.astype(np.uint64) * GOLDEN
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * concat_ranges(
            np.ones(len(long_spans), np.int64), tail_counts
        )
        span_ids = np.repeat(long_spans, tail_counts)
        tail_hashes = hash_chunks(
            starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
    return hashes


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end positions of all words, and each text's offset into those arrays.

    Words are delimited by ASCII whitespace: space and the controls from tab to carriage return.
    """
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _MIX_1
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of each span of `values`. `base` must be odd.

    Each hash is a difference of two prefix sums, so its cost does not depend on the span's length.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), factor, np.uint64))

    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * compute_powers(base), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * compute_powers(
        pow(base, -1, 2**64)
    )[starts]
