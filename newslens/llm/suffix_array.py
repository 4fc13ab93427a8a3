"""NumPy construction of suffix and longest common prefix (LCP) arrays for one shard of bytes."""

import numpy as np

from newslens.llm import arrays

# Two ranks and a position are packed into one 64-bit integer, so each round is a single sort.
_INDEX_BITS = 21
MAX_BYTES = 2**_INDEX_BITS - 2
_INITIAL_PREFIX_BYTES = 4
_LANES_PER_BATCH = 2**19


def build_suffix_array(data: np.ndarray, max_depth: int | None = None) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by Larsson-Sadakane prefix doubling.

    A suffix's rank is the first slot of its group. Each round sorts only the groups that are still
    tied, by the rank of the suffix starting `prefix_len` bytes later, which doubles `prefix_len`.
    If `max_depth` is set, suffixes that share that many bytes may be left in position order.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    symbols = np.zeros(size + _INITIAL_PREFIX_BYTES, np.int64)
    symbols[:size] = data
    symbols[:size] += 1
    keys = sum(
        symbols[i : i + size] << 9 * (_INITIAL_PREFIX_BYTES - 1 - i)
        for i in range(_INITIAL_PREFIX_BYTES)
    )
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    prefix_len = _INITIAL_PREFIX_BYTES
    while True:
        keys = keys << _INDEX_BITS | suffixes
        keys.sort()
        suffixes = keys & 2**_INDEX_BITS - 1
        is_group_start = arrays.is_first(keys >> _INDEX_BITS)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        suffix_array[slots], ranks[suffixes] = suffixes, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(tied) or prefix_len >= (max_depth or size):
            return suffix_array
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << _INDEX_BITS | ranks.take(
            suffixes + prefix_len, mode="clip"
        )
        prefix_len *= 2


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in `suffix_array`.

    As in Kasai's algorithm, suffixes are processed in text order, and each reuses the previous
    suffix's match length minus one. Bytes are compared only where a new match begins.
    """
    positions = np.arange(len(data))
    predecessors = np.empty(len(data), np.int64)
    predecessors[suffix_array] = np.append(len(data), suffix_array[:-1])[: len(data)]
    first_byte_matches = np.append(data, 0)[predecessors] == data
    continues_match = np.zeros(len(data), bool)
    continues_match[1:] = (
        predecessors[1:] == predecessors[:-1] + 1
    ) & first_byte_matches[:-1]
    match_starts = np.flatnonzero(~continues_match)
    match_ends = match_starts + _match_lengths(
        data, match_starts, predecessors[match_starts]
    )
    return (np.repeat(match_ends, np.diff(match_starts, append=len(data))) - positions)[
        suffix_array
    ]


def _match_lengths(
    data: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing in growing chunks."""
    lanes = arrays.lanes(data)
    limits = len(data) - np.maximum(starts_a, starts_b)
    lengths, active, n_lanes = (
        np.zeros(len(starts_a), np.int64),
        np.arange(len(starts_a)),
        1,
    )
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(n_lanes)
        left, right = (
            lanes[np.minimum(starts[active, None] + offsets, len(data))]
            for starts in (starts_a, starts_b)
        )
        differences = left ^ right
        mismatch_lane = (differences != 0).argmax(axis=1)
        first_diff = differences[np.arange(len(active)), mismatch_lane]
        equal_bytes = np.bitwise_count(~first_diff & first_diff - np.uint64(1)) // 8
        lengths[active] += np.where(
            first_diff == 0, 8 * n_lanes, 8 * mismatch_lane + equal_bytes
        )
        active = active[(first_diff == 0) & (lengths[active] < limits[active])]
        n_lanes = max(min(2 * n_lanes, _LANES_PER_BATCH // max(len(active), 1)), 1)
    return np.minimum(lengths, limits)
