"""Byte-level BPE in NumPy, with each merge round vectorized across all words in a batch."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from tokenizers.pre_tokenizers import ByteLevel

from newslens.llm import arrays
from newslens.llm.rows import (
    ColumnBatch,
    map_batches,
    pack_extra_columns,
    cache_per_worker,
    unpack_extra_columns,
)
from newslens.llm.tokenization import (
    BATCH_BYTES,
    TOKEN_ID_DTYPE,
    WordCache,
    supports_word_splitting,
)

# Bytes that vocabulary files store unchanged. All others map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NO_MERGE_RANK = np.iinfo(np.int32).max


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize `text` into an `ids` column of packed little-endian unsigned 32-bit token IDs.

    `tokenizer_file` is a byte-level BPE file from the `tokenizers` library. The IDs match that
    library's output without added special tokens. Special tokens that appear in the text are
    encoded as their IDs. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    Rows are encoded independently, so ties and duplicates have no effect. Texts are never
    truncated. Other columns are preserved, except an existing `ids` column. Empty input produces
    an empty result.
    """
    return unpack_extra_columns(
        _apply_codec(docs, tokenizer_file, "text", "ids", decodes=False), docs
    )


def decode(
    encoded_df: DataFrame, tokenizer_file: str, output_col: str = "decoded"
) -> DataFrame:
    """Decode `ids`, including special tokens, into the text column `output_col`.

    Null `ids` are treated as empty, unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decoded_df = _apply_codec(
        encoded_df, tokenizer_file, "ids", output_col, decodes=True
    )
    return unpack_extra_columns(
        decoded_df.withColumn(
            output_col, F.make_valid_utf8(F.col(output_col).cast("string"))
        ),
        encoded_df,
    )


def _apply_codec(
    df: DataFrame, path: str, input_col: str, output_col: str, decodes: bool
) -> DataFrame:
    tokenizer_json = Path(path).read_text("utf-8")
    _require_byte_level(json.loads(tokenizer_json))
    get_codec = cache_per_worker(df.sparkSession, tokenizer_json, BytePairCodec)
    packed_df = pack_extra_columns(df, input_col)
    input_type = packed_df.schema[input_col].dataType
    packed_df = packed_df.withColumn(input_col, F.col(input_col).cast("binary"))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        convert = get_codec().decode if decodes else get_codec().words.encode
        for batch in arrays.split_batches_by_bytes(
            batches, input_col, BATCH_BYTES // 4 if decodes else BATCH_BYTES
        ):
            converted = arrays.to_binary(*convert(batch[input_col]))
            yield {
                input_col: batch[input_col],
                "rest": batch["rest"],
                output_col: converted,
            }

    schema = StructType([*packed_df.schema.toNullable()]).add(output_col, BinaryType())
    return map_batches(packed_df, convert_batches, schema).withColumn(
        input_col, F.col(input_col).cast(input_type)
    )


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    if not (
        is_plain_bpe and not config["normalizer"] and supports_word_splitting(config)
    ):
        raise ValueError("only byte-level BPE files without a normalizer are supported")
    if config["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError("only the byte-level split pattern is supported")


class BytePairCodec:
    """BPE encoder and decoder that stores a tokenizer's merge table and vocabulary as arrays."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pair_keys = np.array(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64
        )
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._ranks = np.argsort(pair_keys, kind="stable")
        self._pairs = pair_keys[self._ranks]

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._find_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the library's pre-tokenizer: what counts as a letter depends on the Unicode version.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocabulary.items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self._special.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )
        self.words = WordCache(self._encode_words, by_word=True)

    def decode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode each row of token IDs and return the concatenated bytes and row offsets."""
        ids, offsets = arrays.from_binary(column, TOKEN_ID_DTYPE)
        clipped_ids = np.minimum(ids, len(self._spellings) - 1)
        data, token_offsets = arrays.flatten(self._spellings.take(clipped_ids))
        return data, token_offsets[offsets]

    def _encode_words(self, words: list[str]) -> pa.Array:
        pieces, offsets, special_ids = [], [0], {}
        for word in words:
            for i, part in enumerate(self._find_special.split(word)):
                if i % 2:
                    # Use a one-byte placeholder for the special token, so it has no pair to merge.
                    special_ids[len(pieces)] = self._special[part]
                    pieces.append(" ")
                else:
                    pieces += [part[start:end] for _, (start, end) in self._split(part)]
            offsets.append(len(pieces))
        data, piece_offsets = arrays.flatten(pa.array(pieces, pa.string()))
        symbols = self._byte_ids[data]
        symbols[piece_offsets[list(special_ids)]] = list(special_ids.values())
        ids, id_offsets = self.merge(symbols, piece_offsets)
        return arrays.to_binary(ids.astype(TOKEN_ID_DTYPE), id_offsets[offsets])

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to the `symbols` of non-empty pieces until no mergeable pair remains.

        Each round merges every occurrence of a piece's lowest-ranked pair, from left to right.
        Finished pieces are removed, and ranks are recomputed only for pairs adjacent to a merge.
        """
        result = np.full(len(symbols), -1)
        positions, piece_ids = np.arange(len(symbols)), arrays.offsets_to_segment_ids(
            offsets
        )
        ranks = self._pair_ranks(symbols, piece_ids, positions)
        while len(symbols):
            piece_starts = np.flatnonzero(arrays.is_first(piece_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, piece_starts),
                np.diff(piece_starts, append=len(ranks)),
            )
            is_active = min_ranks != _NO_MERGE_RANK
            result[positions[~is_active]] = symbols[~is_active]
            merge_idx = _drop_overlapping_positions(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = True
            symbols, positions, piece_ids, ranks, is_stale = (
                column[is_active]
                for column in (symbols, positions, piece_ids, ranks, is_stale)
            )
            stale_idx = np.flatnonzero(is_stale | np.roll(is_stale, -1))
            ranks[stale_idx] = self._pair_ranks(symbols, piece_ids, stale_idx)
        token_positions = np.flatnonzero(result >= 0)
        return result[token_positions], np.searchsorted(token_positions, offsets)

    def _pair_ranks(
        self, symbols: np.ndarray, piece_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each of `positions` by binary search."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        is_pair = (next_positions > positions) & (
            piece_ids[next_positions] == piece_ids[positions]
        )
        pair_keys = np.where(
            is_pair, symbols[positions] << 32 | symbols[next_positions], -1
        )
        found, indices = arrays.search_sorted_keys(self._pairs, pair_keys)
        ranks = np.full(len(positions), _NO_MERGE_RANK)
        ranks[found] = self._ranks[indices]
        return ranks


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in "aaaa"), starting with the first."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(arrays.is_first(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) % 2 == 0]
