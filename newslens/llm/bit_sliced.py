"""Exact top-k inner product search over a bit-sliced index.

Each index shard stores one bitmap over its rows for every dimension and every bit of the quantized
values. Scores are accumulated in bit-sliced form, 64 rows per machine word, and the top rows are
selected by scanning from the most significant slice down. See Rinfret, O'Neil and O'Neil,
"Bit-sliced index arithmetic" (SIGMOD 2001).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm import arrays
from newslens.llm.rows import ColumnBatch, map_groups, map_cogroups, pack_extra_columns
from newslens.operators.ordering import top_per_group
from newslens.session import get_shuffle_partitions
from newslens.sources.scratch import materialize

QUANTIZATION_SCALE = 64
SHARD_ROWS = 2**13
BLOCK_QUERIES = 2**10
# Score queries in batches whose bitmaps take about this many words, so they fit in the CPU cache.
_WORDS_PER_BATCH = 2**14
_INDEX_SCHEMA = "shard int, vec_ids binary, dimensions int, bits int, slices binary"
_ALL_ONES = np.uint64(2**64 - 1)


def build_index(vectors: DataFrame, scale: float = QUANTIZATION_SCALE) -> DataFrame:
    """Build a bit-sliced index, with one row per shard, from (vec_id, embedding) rows.

    Each component x is quantized to floor(`scale` * x); a result that exceeds 64 bits raises an
    error. Rows with a null ID, a null vector, or a null or non-finite component are dropped.
    Vectors are never truncated, and shorter ones are zero-padded. For duplicate IDs, the
    lexicographically smallest vector is kept. Other columns are ignored. Empty input produces an
    empty index.
    """
    sharded_df, _ = _shard_vectors(vectors, scale, SHARD_ROWS, "shard")

    def index_shard(shard: pa.Table) -> ColumnBatch:
        ids, values = _to_quantized_matrix(shard)
        n_bits = int(np.abs(values).max(initial=0)).bit_length() + 1
        padded = np.pad(values.T, ((0, 0), (0, -len(ids) % 64)))
        slices = np.stack(
            [_bitmaps(padded >> bit & 1) for bit in range(n_bits)], axis=1
        )
        return {
            "shard": shard["shard"][:1],
            "vec_ids": [ids.tobytes()],
            "dimensions": [values.shape[1]],
            "bits": [n_bits],
            "slices": [slices.tobytes()],
        }

    return materialize(map_groups(sharded_df, "shard", index_shard, _INDEX_SCHEMA))


def search(
    index: DataFrame, queries: DataFrame, k: int, scale: float = QUANTIZATION_SCALE
) -> DataFrame:
    """Return each query's exact top `k` by integer inner product: (query_id, rank, vec_id, score).

    `queries` has (vec_id, embedding) and is preprocessed as in `build_index`. A query never matches
    its own ID. Ties are broken by ascending `vec_id`; if there are fewer than `k` candidates, all
    are returned. Sums are exact at any width, but the search raises an error if one of a shard's
    top scores exceeds 64 bits. Each task scores one query block against one shard and emits `k`
    rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks_df, n_blocks = _shard_vectors(queries, scale, BLOCK_QUERIES, "block")
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    tile = (F.col("shard").cast("long") * n_blocks + F.col("block")).alias("tile")
    n_partitions = get_shuffle_partitions(index.sparkSession)

    def replicate_to_tiles(
        df: DataFrame, replica_col: str, n_replicas: int
    ) -> DataFrame:
        replicated_df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated_df.select(tile, *df.columns).repartition(n_partitions, "tile")

    candidates_df = map_cogroups(
        replicate_to_tiles(index, "block", n_blocks),
        replicate_to_tiles(query_blocks_df, "shard", n_shards),
        "tile",
        lambda shard, block: _search_shard(shard.to_pylist()[0], block, k),
        "query_id long, vec_id long, score long",
    )
    top_k_df = top_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _shard_vectors(
    vectors: DataFrame, scale: float, size: int, name: str
) -> tuple[DataFrame, int]:
    """Scale the valid vectors and hash-partition them into groups of about `size` rows.

    Returns the rows, with their group ID in column `name`, and the number of groups.
    """
    df = pack_extra_columns(vectors, "vec_id", "embedding").filter("vec_id is not null")
    n_groups = max(math.ceil(df.count() / size), 1)
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = df.filter(is_finite).select(
        F.col("vec_id").cast("long"), scaled.alias("scaled")
    )
    return (
        valid_df.withColumn(
            name, F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).cast("int")
        ),
        n_groups,
    )


def _to_quantized_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct IDs in ascending order and their quantized vectors."""
    ids = rows["vec_id"].to_numpy()
    lengths = pc.list_value_length(rows["scaled"]).to_numpy()
    values = np.zeros((len(ids), max(lengths.max(), 1)), np.int64)
    is_present = np.arange(values.shape[1]) < lengths[:, None]
    quantized = np.floor(pc.list_flatten(rows["scaled"]).to_numpy())
    if np.abs(quantized).max(initial=0) >= 2.0**63:
        raise OverflowError("a quantised component does not fit 64 bits")
    values[is_present] = quantized
    order = np.argsort(ids)
    if not arrays.is_first(ids[order]).all():
        order = np.lexsort([*values.T[::-1], ids])
        order = order[arrays.is_first(ids[order])]
    return ids[order], values[order]


def _bitmaps(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags.astype(bool), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _search_shard(shard: dict, block: pa.Table, k: int) -> ColumnBatch:
    if not block.num_rows:
        return {}
    vec_ids = np.frombuffer(shard["vec_ids"], np.int64)
    slices = np.frombuffer(shard["slices"], "<u8").reshape(
        shard["dimensions"], shard["bits"], -1
    )
    query_ids, weights = _to_quantized_matrix(block)
    weights = weights[:, : len(slices)]
    score_bound = np.abs(weights).sum(axis=1, dtype=object).max() << shard["bits"] - 1
    scores = weighted_sums(slices, weights, score_bound.bit_length() + 1)

    n_words = slices.shape[-1]
    eligible = np.tile(
        _bitmaps(np.arange(64 * n_words) < len(vec_ids)), (len(query_ids), 1)
    )
    is_indexed, self_rows = arrays.search_sorted_keys(vec_ids, query_ids)
    eligible[is_indexed, self_rows // 64] ^= np.uint64(1) << (self_rows % 64).astype(
        np.uint64
    )
    query_idx, row_idx = top_k_rows(scores, eligible, k)

    bits = scores[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
    if (bits[63:] != bits[-1]).any():
        raise OverflowError("an inner product does not fit 64 bits")
    bits = bits[:64]
    unused_bits = 64 - len(bits)
    shifted_scores = (bits << np.arange(unused_bits, 64, dtype=np.uint64)[:, None]).sum(
        axis=0
    )
    return {
        "query_id": query_ids[query_idx],
        "vec_id": vec_ids[row_idx],
        "score": shifted_scores.view(np.int64) >> unused_bits,
    }


def weighted_sums(slices: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
    """Compute query scores as `width`-bit two's complement slices of shape (bit, query, word).

    `slices` has shape (dimension, bit, word). Each dimension is multiplied once per distinct query
    weight. The products are summed with carry-save addition, so carries propagate once at the end.
    """
    n_words = slices.shape[-1]
    batch_size = max(_WORDS_PER_BATCH // (width * n_words), 1)
    batches = [
        slice(start, start + batch_size) for start in range(0, len(weights), batch_size)
    ]
    accumulators = [
        np.zeros((2, width, len(weights[batch]), n_words), np.uint64)
        for batch in batches
    ]
    sign_extend_idx = np.minimum(np.arange(width), slices.shape[1] - 1)
    for dim_slices, dim_weights in zip(slices, weights.T):
        factors, factor_idx = np.unique(dim_weights, return_inverse=True)
        products = _shift_add_multiply(dim_slices[sign_extend_idx], factors)
        for batch, (total, carry) in zip(batches, accumulators):
            _carry_save_add(total, carry, products.take(factor_idx[batch], axis=1))
    return _add_bit_slices(*np.concatenate(accumulators, axis=2))


def _shift_add_multiply(value: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply `value` (bit, word) by each of the ascending `factors` using shift-and-add."""
    width, magnitudes = len(value), np.abs(factors)
    magnitudes, magnitude_idx = np.unique(magnitudes, return_inverse=True)
    total, carry = np.zeros((2, width, len(magnitudes), value.shape[1]), np.uint64)
    for shift in range(min(int(magnitudes[-1]).bit_length(), width)):
        mask = np.where(magnitudes >> shift & 1, _ALL_ONES, np.uint64(0))[:, None]
        term = np.zeros_like(total)
        term[shift:] = value[: width - shift, None] & mask
        _carry_save_add(total, carry, term)
    products = _add_bit_slices(total, carry).take(magnitude_idx, axis=1)
    # Negate in two's complement by flipping every bit above the lowest set bit.
    to_negate = products[:, : np.searchsorted(factors, 0)]
    to_negate[1:] ^= np.bitwise_or.accumulate(to_negate[:-1], axis=0)
    return products


def _carry_save_add(total: np.ndarray, carry: np.ndarray, term: np.ndarray) -> None:
    """Add `term` in place to the accumulator `total` + `carry`. Do not reuse `term` afterwards."""
    both_set = total & carry
    total ^= carry
    np.bitwise_and(total[:-1], term[:-1], out=carry[1:])
    carry[1:] |= both_set[:-1]
    total ^= term


def _add_bit_slices(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total, carry = a ^ b, np.zeros_like(a[0])
    for bit in range(len(total)):
        next_carry = a[bit] & b[bit] | total[bit] & carry
        total[bit] ^= carry
        carry = next_carry
    return total


def top_k_rows(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, row) indices of each query's top `k` `eligible` rows, ties by row order."""
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in [~scores[-1], *scores[-2::-1]]:
        candidates = selected | tied & bit_slice
        exceeds_k = (np.bitwise_count(candidates).sum(axis=1) > k)[:, None]
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    # Rows that are still tied have exactly the cutoff score. Fill the remaining slots in row order.
    n_remaining = k - np.bitwise_count(selected).sum(axis=1).astype(np.int64)
    tied_counts = np.bitwise_count(tied).astype(np.int64)
    tied[tied_counts.cumsum(axis=1) - tied_counts >= n_remaining[:, None]] = 0
    tied_queries, tied_rows = _find_set_bits(tied)
    is_needed = (
        np.arange(len(tied_queries)) - np.searchsorted(tied_queries, tied_queries)
        < n_remaining[tied_queries]
    )
    selected_queries, selected_rows = _find_set_bits(selected)
    return np.append(selected_queries, tied_queries[is_needed]), np.append(
        selected_rows, tied_rows[is_needed]
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    query_idx, word_idx = np.nonzero(bitmaps)
    flags = np.unpackbits(
        bitmaps[query_idx, word_idx].view(np.uint8), bitorder="little"
    )
    nonzero_idx, bit_idx = np.divmod(np.flatnonzero(flags), 64)
    return query_idx[nonzero_idx], 64 * word_idx[nonzero_idx] + bit_idx
