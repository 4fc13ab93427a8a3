"""Batch tokenization with a per-worker cache that avoids re-encoding repeated words.

Token IDs are serialized as binary values of packed little-endian unsigned 32-bit integers.
"""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from newslens.llm import arrays
from newslens.llm.rows import cache_per_worker

TOKEN_ID_DTYPE = np.dtype("<u4")
# Bytes of text to encode per batch.
BATCH_BYTES = 2**23
# Maximum number of cached words per worker. Affects performance only.
CACHE_WORDS = 2**20
_WORDS_PER_CALL = 2**12

# Pre-tokenizer regex used by tokenizers that drop whitespace and add end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_PUNCTUATION = b".,;:!?"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to the file `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class WordCache:
    """Encodes texts word by word, calling `encode_words` only for cache misses.

    `encode_words` takes a list of strings and returns a binary array of their token IDs. If
    `by_word` is False, it receives whole texts instead of words.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], pa.Array], by_word: bool
    ) -> None:
        self._encode_words = encode_words
        self._by_word = by_word
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. Nulls are treated as empty."""
        data, offsets = arrays.flatten(texts)
        split_points = (
            _find_safe_split_points(data, offsets)
            if self._by_word
            else offsets[arrays.is_first(offsets)]
        )
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, arrays.to_binary(data, split_points)]
        ).dictionary_encode()
        words = dict_array.dictionary
        id_arrays = [self._ids]
        for start in range(n_cached, len(words), _WORDS_PER_CALL):
            new_words = words.slice(start, _WORDS_PER_CALL).to_pylist()
            id_arrays.append(
                self._encode_words(
                    [word.decode(errors="replace") for word in new_words]
                )
            )
        encoded = pa.concat_arrays(id_arrays)
        # Frequent words tend to appear early, so retain the oldest entries when the cache is full.
        capacity = (
            np.searchsorted(arrays.flatten(words)[1], 16 * CACHE_WORDS, "right") - 1
        )
        cache_size = min(CACHE_WORDS, capacity)
        self._words, self._ids = words.slice(0, cache_size), encoded.slice(
            0, cache_size
        )
        ids, word_offsets = arrays.from_binary(
            encoded.take(dict_array.indices[n_cached:]), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[np.searchsorted(split_points, offsets)]


def make_hf_encoder_factory(spark: SparkSession, path: str) -> Callable[[], WordCache]:
    """Return a factory that tasks call to get an encoder for the Hugging Face tokenizer at `path`.

    The encoder does not add special tokens, truncate or pad. Invalid UTF-8 is decoded as U+FFFD.
    The tokenizer file is read on the driver and sent to the executors.
    """
    return cache_per_worker(spark, Path(path).read_text("utf-8"), _build_hf_word_cache)


def append_eos_token(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each sequence and return the updated IDs and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def supports_word_splitting(config: dict) -> bool:
    """Return whether splitting at `_find_safe_split_points` is known to preserve the token IDs."""
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    step_types = [step.get("type") for step in steps]
    if step_types == ["ByteLevel"]:
        splits_words = steps[0].get("use_regex", True)
    elif step_types == ["Split", "ByteLevel"]:
        splits_words = (
            steps[0]["pattern"] == {"Regex": _WORD_PATTERN} and steps[0]["invert"]
        )
    else:
        return False
    delimiters = set(f" \n{_PUNCTUATION.decode()}")
    added_tokens = config["added_tokens"]
    return (
        splits_words
        and not steps[-1]["add_prefix_space"]
        and not config["model"].get("dropout")
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(delimiters.isdisjoint(token["content"]) for token in added_tokens)
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets no token can span: whitespace after a word, or punctuation after a letter."""
    is_split = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_split[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    # Characters with these UTF-8 lead bytes may themselves be whitespace.
    is_split[2:-1] &= data[:-2] != 0xC2
    is_split[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_punctuation = np.logical_or.reduce([next_bytes == char for char in _PUNCTUATION])
    is_split[1:-1] |= is_punctuation & (
        (prev_bytes | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _build_hf_word_cache(source: str) -> WordCache:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(source)
    by_word = supports_word_splitting(config)
    del config
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]
        offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64, len(ids))
        )
        return arrays.to_binary(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE, offsets[-1]), offsets
        )

    return WordCache(encode_words, by_word)
