"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost. Attention cost is the
sum of the squared piece lengths, because attention does not cross piece boundaries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newslens.llm import arrays
from newslens.llm.rows import (
    ColumnBatch,
    map_batches,
    map_groups,
    pack_extra_columns,
    to_text_rows,
    unpack_extra_columns,
)
from newslens.llm.tokenization import (
    BATCH_BYTES,
    make_hf_encoder_factory,
    append_eos_token,
)
from newslens.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
# Target number of pieces packed by one task. Larger shards leave slightly less padding.
SHARD_PIECES = 2**13
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence, and the weight of each limit in bin selection.

    `attention` defaults to the cost of one full-length piece, which adds no constraint. `rule` is
    either "norm", which selects the sequence with the smallest weighted norm of residual capacity,
    or "dot", which selects the one whose free capacity best aligns with the piece's demand vector.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: str = "norm"

    def __post_init__(self) -> None:
        if (
            min(self.limits) < 1
            or min(self.weights) < 0
            or self.rule not in ("norm", "dot")
        ):
            raise ValueError(f"not a usable capacity: {self}")

    @property
    def limits(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result only if it is too long.

    Returns (doc_id, piece, start, length, ids). A null text is treated as empty, so its only piece
    is the EOS token. Null and duplicate document IDs pass through, and each row gets its own
    pieces. Other columns are ignored. Empty input produces no pieces.
    """
    get_encoder = make_hf_encoder_factory(docs.sparkSession, tokenizer_file)
    max_length = capacity.longest_piece

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids, offsets = append_eos_token(
                *get_encoder().encode(batch["text"]), end_id
            )
            piece_counts = -(-np.diff(offsets) // max_length)
            row_indices = arrays.offsets_to_segment_ids(
                arrays.lengths_to_offsets(piece_counts)
            )
            piece_indices = arrays.concat_ranges(
                np.zeros_like(piece_counts), piece_counts
            )
            boundaries = np.append(
                offsets[row_indices] + piece_indices * max_length, len(ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": piece_indices * max_length,
                "length": np.diff(boundaries),
                "ids": arrays.to_binary(ids, boundaries),
            }

    return map_batches(
        to_text_rows(docs).drop("rest"), tokenize_and_split, _PIECES_SCHEMA
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Run `split_into_pieces` and then `pack_pieces` without materializing the token IDs in between."""
    # Each token covers at least one byte, so the piece count can be bounded without tokenizing.
    full_pieces = F.floor(
        F.coalesce(F.length("text"), F.lit(0)) / capacity.longest_piece
    )
    max_pieces = to_text_rows(docs).agg(F.sum(full_pieces + 1)).first()[0] or 0
    return pack_pieces(
        split_into_pieces(docs, tokenizer_file, end_id, capacity), capacity, max_pieces
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    expected_count: int | None = None,
) -> DataFrame:
    """Bin-pack rows of (doc_id, piece, length) into sequences, adding `sequence_id` and `offset`.

    Pieces are hash-partitioned into shards, so all shards have a similar length distribution, and
    each shard is packed in descending order of length. Ties are broken by `doc_id` and `piece` to
    keep task retries deterministic. Duplicate rows are all packed. A piece whose length is null,
    negative or too long for any sequence gets nulls. Other columns are preserved unless they
    collide with an output column.

    `expected_count` only sets the number of shards. If omitted, pieces are materialized and counted.
    """
    rows = pack_extra_columns(pieces, "doc_id", "piece", "length")
    if expected_count is None:
        rows = materialize(rows)
        expected_count = rows.count()
    n_shards = max(math.ceil(expected_count / SHARD_PIECES), 1)
    schema = StructType(
        [
            *rows.schema.toNullable(),
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )

    def pack_shard(shard: pa.Table) -> ColumnBatch:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = np.asarray(shard["length"].cast(pa.int64()).fill_null(-1))
        is_valid = (lengths >= 0) & (lengths <= capacity.longest_piece)
        bins, offsets = np.zeros((2, len(lengths)), np.int64)
        bins[is_valid], offsets[is_valid] = best_fit(lengths[is_valid], capacity)
        return {name: shard[name] for name in shard.column_names} | {
            "sequence_id": pa.array(
                bins * n_shards + shard["shard"][0].as_py(), mask=~is_valid
            ),
            "offset": pa.array(offsets, mask=~is_valid),
        }

    sharded = rows.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_shards))
    )
    return unpack_extra_columns(
        map_groups(sharded, "shard", pack_shard, schema), pieces
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces and return (sequence_id, ids, doc_ids, offsets)."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    pieces = packed.filter("sequence_id is not null")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("p"))
    return sequences.select(
        "sequence_id",
        F.aggregate("p.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.offset").alias("offsets"),
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Assign pieces to bins in input order and return each piece's bin index and token offset."""
    limits = np.array(capacity.limits, np.float64)
    scale = np.array(capacity.weights) / limits**2
    min_length = lengths.min(initial=capacity.tokens)
    min_demand = np.array([min_length, 1, min_length**2])
    # Residual capacity of each open bin. A bin is closed once no piece can fit in it.
    residual = np.empty((3, len(lengths)))
    bin_ids = np.empty(len(lengths), np.int64)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = n_bins = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1.0, length * length])
        available = residual[:, :n_open]
        feasible_slots = np.flatnonzero(
            (available[0] >= length) & (available[2] >= demand[2])
        )
        if len(feasible_slots):
            slot = feasible_slots[
                _select_bin(available[:, feasible_slots], demand, scale, capacity.rule)
            ]
        else:
            slot, residual[:, n_open], bin_ids[n_open] = n_open, limits, n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
        bins[i], offsets[i] = bin_ids[slot], capacity.tokens - residual[0, slot]
        residual[:, slot] -= demand
        if (residual[:, slot] < min_demand).any():
            n_open -= 1
            residual[:, slot], bin_ids[slot] = residual[:, n_open], bin_ids[n_open]
    return bins, offsets


def _select_bin(
    available: np.ndarray, demand: np.ndarray, scale: np.ndarray, rule: str
) -> int:
    if rule == "norm":
        return (scale @ np.square(available - demand[:, None])).argmin()
    return (
        (scale * demand) @ available / np.sqrt(scale @ np.square(available) + 1e-300)
    ).argmax()
