"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm import arrays
from newslens.llm.blocks import Blocks, KeyedArrays, resolve_global_values
from newslens.llm.rows import (
    SPANS_SCHEMA,
    ColumnBatch,
    map_cogroups,
    text_rows_schema,
    unpack_extra_columns,
)

WINDOW_WORDS = 50


def remove_repeated_windows(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every run of `window_size` words that also occurs under a smaller `doc_id`.

    Returns every row with `text` (the remaining words joined by single spaces), `n_words` (the
    input word count) and `removed` (the maximal removed spans, in word offsets). Words are split on
    ASCII whitespace and compared without normalization. Duplicates are detected in the original
    input, not in the text left after removal.

    Every window in the corpus is hashed and counted. Two windows are treated as equal if they have
    the same 64-bit hash and a second hash assigns them to the same bucket. The number of buckets
    grows with the corpus, so the false positive rate stays near 1e-13 per window at any scale.

    A null text has no words and stays null. Null ids sort last. Rows with the same id are not
    deduplicated against each other. Other columns are preserved unless they share a name with an
    output column. Texts are never truncated. Empty input returns an empty result.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    blocks = Blocks.of(docs)
    min_doc_ids = blocks.totals(
        lambda rows: _find_first_occurrences(rows, window_size), np.minimum
    )
    schema = text_rows_schema(blocks.rows, f"n_words long, removed {SPANS_SCHEMA}")
    cleaned = map_cogroups(
        blocks.rows,
        min_doc_ids,
        "block",
        lambda rows, totals: _remove_duplicate_words(rows, totals, window_size),
        schema,
    )
    return unpack_extra_columns(
        cleaned.withColumn("text", F.col("text").cast("string")), docs
    )


class _Windows(NamedTuple):
    """A block's words and sliding windows. Each window is identified by its first word's index."""

    data: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray
    word_offsets: np.ndarray
    word_hashes: np.ndarray
    starts: np.ndarray
    doc_ids: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, window_size: int) -> "_Windows":
        data, offsets = arrays.flatten(rows["text"])
        word_starts, word_ends, word_offsets = arrays.word_spans(data, offsets)
        hashes = arrays.hash_spans(data, word_starts, word_ends)
        counts = np.maximum(np.diff(word_offsets) - window_size + 1, 0)
        starts = arrays.concat_ranges(word_offsets[:-1], counts)
        doc_ids = np.repeat(arrays.ids_to_numpy(rows["doc_id"]), counts)
        keys = arrays.rabin_karp(hashes, starts, starts + window_size)
        return cls(
            data, word_starts, word_ends, word_offsets, hashes, starts, doc_ids, keys
        )

    def grouped(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the order that sorts the windows by key, and the start of each key's group."""
        order = np.argsort(self.keys)
        return order, np.flatnonzero(arrays.is_first(self.keys[order]))


def _find_first_occurrences(rows: pa.Table, window_size: int) -> KeyedArrays:
    windows = _Windows.of(rows.sort_by("doc_id"), window_size)
    first_indices = np.sort(np.minimum.reduceat(*windows.grouped()))
    starts = windows.starts[first_indices]
    routing_hashes = arrays.rabin_karp(
        windows.word_hashes, starts, starts + window_size, arrays.GOLDEN
    )
    return windows.keys[first_indices], windows.doc_ids[first_indices], routing_hashes


def _remove_duplicate_words(
    rows: pa.Table, totals: pa.Table, window_size: int
) -> ColumnBatch:
    windows = _Windows.of(rows, window_size)
    order, group_starts = windows.grouped()
    doc_ids = windows.doc_ids[order]
    min_doc_ids = resolve_global_values(
        totals,
        windows.keys[order[group_starts]],
        np.minimum.reduceat(doc_ids, group_starts),
    )
    is_duplicate = doc_ids > np.repeat(
        min_doc_ids, np.diff(group_starts, append=len(order))
    )
    duplicate_starts = windows.starts[order[is_duplicate]]
    starts, ends = arrays.merge_spans(
        duplicate_starts, duplicate_starts + window_size, windows.word_offsets
    )
    kept_indices = np.flatnonzero(
        ~arrays.spans_to_mask(starts, ends, len(windows.word_starts))
    )
    texts = _join_words(windows, kept_indices)
    return {
        "doc_id": rows["doc_id"],
        "text": pc.if_else(rows["text"].is_valid(), texts, None),
        "rest": rows["rest"],
        "n_words": np.diff(windows.word_offsets),
        "removed": arrays.to_span_lists(starts, ends, windows.word_offsets),
    }


def _join_words(windows: _Windows, kept_indices: np.ndarray) -> pa.Array:
    """Join each text's kept words, replacing the byte after all but the last with a space."""
    text_offsets = np.searchsorted(kept_indices, windows.word_offsets)
    needs_separator = np.ones(len(kept_indices), bool)
    needs_separator[text_offsets[text_offsets > 0] - 1] = False
    starts = windows.word_starts[kept_indices]
    ends = windows.word_ends[kept_indices]
    data = windows.data.copy()
    data[ends[needs_separator]] = ord(" ")
    ends = ends + needs_separator
    byte_offsets = arrays.lengths_to_offsets(ends - starts)[text_offsets]
    return arrays.to_binary(
        data[arrays.spans_to_mask(starts, ends, len(data))], byte_offsets
    )
