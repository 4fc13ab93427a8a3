"""Compact token ID storage: fixed-size chunks, transposed into byte or bit planes and compressed.

The high bytes of token IDs are mostly zero and the low bytes are close to random, so the planes
compress better separately. A dataset is a directory of two Parquet tables, so writes can rely on
Spark's commit protocol and file system support:

`chunks`  One row per chunk: its `planes`, each a zstandard frame, and the documents it overlaps.
          Chunks are keyed by `position`, the offset of their first token within their `part`.
          All chunks except the last in each part have the same number of tokens.
`index`   One row per chunk: its global `start` offset, its size, and its first and last document.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newslens.llm import arrays
from newslens.llm.rows import ColumnBatch, map_batches, to_text_rows
from newslens.llm.tokenization import (
    BATCH_BYTES,
    TOKEN_ID_DTYPE,
    make_hf_encoder_factory,
    append_eos_token,
)
from newslens.sources.tables import read_table, write_table

TOKENS_PER_CHUNK = 2**16
_CHUNKS_SCHEMA = (
    "part int, position long, n_ids int, planes array<binary>, "
    "doc_ids array<long>, doc_starts array<long>, last_doc_end long"
)
_INDEX_SCHEMA = (
    "part int, position long, start long, n_ids int, plane_bytes array<int>, "
    "first_doc_id long, last_doc_id long"
)
_FRAGMENTS_SCHEMA = "part int, doc_id long, doc_start long, position long, ids binary"
# Readers load thousands of rows per batch, so the row group size is what bounds their memory use.
_ROW_GROUP_BYTES = 2**23


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_chunk: int = TOKENS_PER_CHUNK,
    bit_planes: bool = False,
    level: int = 3,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the IDs to a new `path` in `doc_id` order.

    Each chunk of `tokens_per_chunk` IDs is split into 4 byte planes, or 32 planes if `bit_planes`
    is set, and compressed at the given zstandard `level`. A null text is treated as empty and still
    gets `end_id`. Rows with the same `doc_id` are all written, ordered by text hash; null IDs sort
    last. Other columns are ignored. Empty input produces a dataset with no chunks.
    """
    if tokens_per_chunk < 1:
        raise ValueError("a chunk holds at least one id")
    spark = docs.sparkSession
    get_encoder = make_hf_encoder_factory(spark, tokenizer_file)
    order = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    rows = (
        to_text_rows(docs)
        .drop("rest")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        chunker = _Chunker(tokens_per_chunk, bit_planes, level)
        for batch in arrays.split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids, offsets = append_eos_token(
                *get_encoder().encode(batch["text"]), end_id
            )
            yield chunker.add(batch["part"][0].as_py(), batch["doc_id"], ids, offsets)
        yield chunker.finish()

    chunks = map_batches(
        rows.withColumn("part", F.spark_partition_id()),
        encode_partition,
        _CHUNKS_SCHEMA,
    )
    options = {"compression": "none", "parquet.block.size": str(_ROW_GROUP_BYTES)}
    write_table(
        chunks, f"{path}/chunks", **options, **{"parquet.page.size.row.check.min": "4"}
    )
    write_table(_build_chunk_index(_read_chunks(spark, path)), f"{path}/index")


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of the dataset at `path`, with one row per chunk."""
    return read_table(spark, f"{path}/index", StructType.fromDDL(_INDEX_SCHEMA))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (doc_id, start, ids) for each document, where `start` is its global token offset.

    Only documents that cross a chunk boundary are shuffled for reassembly.
    """
    chunks = _read_chunks(spark, path)
    whole_docs = map_batches(
        chunks, lambda batches: _iter_fragments(batches, whole=True), _FRAGMENTS_SCHEMA
    )
    fragments = map_batches(
        chunks, lambda batches: _iter_fragments(batches, whole=False), _FRAGMENTS_SCHEMA
    )
    ordered_ids = F.array_sort(F.collect_list(F.struct("position", "ids")))["ids"]
    reassembled = fragments.groupBy("part", "doc_id", "doc_start").agg(
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        )
    )
    # One row per write task, so this is small enough to broadcast.
    part_offsets = (
        read_chunk_index(spark, path).filter("position = 0").select("part", "start")
    )
    docs = (
        whole_docs.drop("position")
        .unionByName(reassembled)
        .join(F.broadcast(part_offsets), "part")
    )
    return docs.select(
        "doc_id", (F.col("start") + F.col("doc_start")).alias("start"), "ids"
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Use the index to read the token range [`start`, `end`), as one (start, ids) row per chunk."""
    index = read_chunk_index(spark, path)
    overlapping = index.filter(
        (F.col("start") < end) & (F.col("start") + F.col("n_ids") > start)
    )
    min_part, max_part = overlapping.agg(F.min("part"), F.max("part")).first()
    chunks = _read_chunks(spark, path).filter(F.col("part").between(min_part, max_part))

    def slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in _iter_rows(batches):
            offset = max(start - chunk["start"], 0)
            ids = decode_planes(chunk["planes"], chunk["n_ids"])[
                offset : end - chunk["start"]
            ]
            yield {"start": [chunk["start"] + offset], "ids": [ids.tobytes()]}

    matched = chunks.join(
        overlapping.select("part", "position", "start"), ["part", "position"]
    )
    return map_batches(
        matched.select("start", "n_ids", "planes"),
        slice_chunks,
        "start long, ids binary",
    )


def encode_planes(
    ids: np.ndarray, bit_planes: bool, compressor: zstandard.ZstdCompressor
) -> list[bytes]:
    """Split token IDs into compressed byte or bit planes, least significant first."""
    planes = (
        np.ascontiguousarray(ids, TOKEN_ID_DTYPE)
        .view(np.uint8)
        .reshape(-1, TOKEN_ID_DTYPE.itemsize)
    )
    if bit_planes:
        bits = np.unpackbits(planes, axis=1, bitorder="little")
        planes = np.packbits(bits, axis=0, bitorder="little")
    return [compressor.compress(plane.tobytes()) for plane in planes.T]


def decode_planes(frames: list[bytes], count: int) -> np.ndarray:
    """Decode `count` token IDs from the frames produced by `encode_planes`."""
    decompressor = zstandard.ZstdDecompressor()
    planes = np.stack(
        [np.frombuffer(decompressor.decompress(f), np.uint8) for f in frames], axis=1
    )
    if len(frames) > TOKEN_ID_DTYPE.itemsize:
        bits = np.unpackbits(planes, axis=0, count=count, bitorder="little")
        planes = np.packbits(bits, axis=1, bitorder="little")
    return planes.reshape(-1).view(TOKEN_ID_DTYPE)


class _Chunker:
    """Splits a partition's token stream into chunks, buffering less than one chunk between calls."""

    def __init__(self, size: int, bit_planes: bool, level: int) -> None:
        self._size, self._bit_planes = size, bit_planes
        self._packer = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._part = 0
        self._position = 0
        self._ids = np.empty(0, TOKEN_ID_DTYPE)
        self._doc_ids: list[int | None] = []
        self._doc_offsets = np.zeros(1, np.int64)

    def add(
        self, part: int, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> ColumnBatch:
        self._part = part
        self._ids = np.concatenate([self._ids, ids])
        self._doc_ids += doc_ids.to_pylist()
        self._doc_offsets = np.append(
            self._doc_offsets, self._doc_offsets[-1] + offsets[1:]
        )
        return self._cut(self._size)

    def finish(self) -> ColumnBatch:
        return self._cut(1)

    def _cut(self, min_tokens: int) -> ColumnBatch:
        chunks = []
        while len(self._ids) >= min_tokens:
            ids, self._ids = self._ids[: self._size], self._ids[self._size :]
            end = self._position + len(ids)
            n_docs = np.searchsorted(self._doc_offsets, end)
            chunks.append(
                {
                    "part": self._part,
                    "position": self._position,
                    "n_ids": len(ids),
                    "planes": encode_planes(ids, self._bit_planes, self._packer),
                    "doc_ids": self._doc_ids[:n_docs],
                    "doc_starts": self._doc_offsets[:n_docs],
                    "last_doc_end": self._doc_offsets[n_docs],
                }
            )
            n_finished = n_docs - (self._doc_offsets[n_docs] > end)
            self._doc_ids, self._doc_offsets = (
                self._doc_ids[n_finished:],
                self._doc_offsets[n_finished:],
            )
            self._position = end
        return {
            name: [chunk[name] for chunk in chunks]
            for name in (chunks[0] if chunks else ())
        }


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, f"{path}/chunks", StructType.fromDDL(_CHUNKS_SCHEMA))


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    # There is one row per write task, so the unpartitioned window and the broadcast are small.
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_sizes = chunks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    part_offsets = part_sizes.select(
        "part", F.coalesce(F.sum("size").over(preceding), F.lit(0)).alias("before")
    )
    return chunks.join(F.broadcast(part_offsets), "part").select(
        "part",
        "position",
        (F.col("before") + F.col("position")).alias("start"),
        "n_ids",
        F.transform("planes", lambda plane: F.length(plane)).alias("plane_bytes"),
        F.element_at("doc_ids", 1).alias("first_doc_id"),
        F.element_at("doc_ids", -1).alias("last_doc_id"),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield batch.slice(row_idx, 1).to_pylist()[0]


def _iter_fragments(
    batches: Iterable[pa.RecordBatch], whole: bool
) -> Iterator[ColumnBatch]:
    """Yield each chunk's complete documents if `whole` is set, otherwise its partial documents."""
    for chunk in _iter_rows(batches):
        doc_offsets = (
            np.array([*chunk["doc_starts"], chunk["last_doc_end"]]) - chunk["position"]
        )
        is_whole = (doc_offsets[:-1] >= 0) & (doc_offsets[1:] <= chunk["n_ids"])
        selected = np.flatnonzero(is_whole == whole)
        if len(selected):
            ids = decode_planes(chunk["planes"], chunk["n_ids"])
            yield {
                "part": np.full(len(selected), chunk["part"]),
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()).take(selected),
                "doc_start": doc_offsets[selected] + chunk["position"],
                "position": np.full(len(selected), chunk["position"]),
                "ids": arrays.to_binary(ids, doc_offsets.clip(0, len(ids))).take(
                    selected
                ),
            }
