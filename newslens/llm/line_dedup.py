"""Line-level deduplication: remove blocks found in an earlier document, using pairwise alignment."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.columns import bind_once
from newslens.llm.rows import (
    ColumnBatch,
    map_batches,
    pack_extra_columns,
    unpack_extra_columns,
)
from newslens.operators.skew import join_skewed, with_key_totals
from newslens.sources.scratch import materialize, release

MIN_BLOCK_CHARS = 40
MAX_RARE_DOC_FREQUENCY = 64
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_BLOCKS_SCHEMA = "doc_id long, text_hash long, block long, start int, end int, low int, high int, stays boolean"
_PAIRS_PER_BATCH = 256
# Base of the polynomial block hash. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15

LineMatch = tuple[int, int]


def remove_aligned_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_holders: int = MAX_RARE_DOC_FREQUENCY,
) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller `doc_id`.

    A block is a run of consecutive lines with at least `min_block_chars` characters; blank lines
    count as zero. Every block found in an earlier document is removed, regardless of its document
    frequency or order, and nothing else is. All removals come from patience diff alignments.

    The first pass uses rare lines, which appear in at most `rare_holders` documents. Each document
    containing one is paired with the earliest such document, so the number of pairs is linear in
    the number of lines rather than quadratic. The second pass matches the remaining blocks by hash
    to the earliest document containing them. Moved or repeated blocks that this alignment misses
    are realigned individually. `rare_holders` therefore only splits the work between the two
    passes and never changes the result.

    Returns every row, with the remaining lines as `text`, the input line count as `n_lines`, and
    the zero-based indices of the `removed_lines`. Lines are split on line feeds and compared by a
    64-bit hash of the unmodified input. Texts are never truncated; a null text has no lines and
    stays null. Rows with a null ID are excluded from matching. Rows with the same ID are not
    deduplicated against each other, and duplicate rows count once. Other columns are preserved
    unless they collide with an output column. Empty input returns an empty result.
    """
    rows = pack_extra_columns(docs, "doc_id", "text").withColumn(
        "text_hash", F.xxhash64("text")
    )
    lines = materialize(_hash_lines(rows))
    n_lines = lines.agg(F.sum(F.size("hashes"))).first()[0] or 0
    min_chars = max(min_block_chars, 1)
    pairs = _candidate_pairs_by_rare_lines(lines, rare_holders, n_lines)
    first_pass = materialize(
        _union_lines_by_document(_align_pairs(pairs, min_chars)), n_lines
    )
    second_pass = _align_pairs(
        _candidate_pairs_by_blocks(lines, first_pass, min_chars, n_lines), min_chars
    )
    removed = materialize(
        _union_lines_by_document(first_pass.unionByName(second_pass)), n_lines
    )
    release(lines, first_pass)
    annotated = rows.join(
        removed.withColumnRenamed("lines", "removed_lines"), _DOCUMENT_KEY, "left"
    )
    return unpack_extra_columns(_remove_lines(annotated), docs)


def _hash_lines(rows: DataFrame) -> DataFrame:
    """Return line `hashes`, line `sizes` and distinct non-blank hashes for each distinct document."""
    split = rows.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), "text_hash", F.split("text", "\n").alias("lines")
    )
    hashed = split.select(
        *_DOCUMENT_KEY,
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform(
            "lines", lambda line: F.length(F.btrim(line, F.lit(" \t\r")))
        ).alias("sizes"),
    ).dropDuplicates(_DOCUMENT_KEY)
    non_blank_hashes = F.filter("hashes", lambda _, i: F.col("sizes")[i] > 0)
    return hashed.withColumn("telling", F.array_distinct(non_blank_hashes))


def _union_lines_by_document(matches: DataFrame) -> DataFrame:
    """Merge each document's `lines` arrays into one sorted array of distinct line indices."""
    exploded = matches.select(*_DOCUMENT_KEY, F.explode("lines").alias("line"))
    return exploded.groupBy(*_DOCUMENT_KEY).agg(
        F.array_sort(F.collect_set("line")).alias("lines")
    )


def _candidate_pairs_by_rare_lines(
    lines: DataFrame, rare_holders: int, n_lines: int
) -> DataFrame:
    """Pair each document with the earliest document containing each of its rare lines.

    The `earlier` column holds the line hashes of that source document.
    """
    postings = lines.select(*_DOCUMENT_KEY, F.explode("telling").alias("line"))
    line_stats = postings.groupBy("line").agg(
        F.min("doc_id").alias("partner"), F.count("*").alias("n")
    )
    rare_lines = materialize(
        line_stats.filter(F.col("n").between(2, rare_holders)), n_lines
    )
    pairs = (
        postings.join(rare_lines, "line")
        .filter("doc_id > partner")
        .select(*_DOCUMENT_KEY, "partner")
    )
    sources = lines.select(
        F.col("doc_id").alias("partner"), F.col("hashes").alias("earlier")
    )
    return (
        pairs.distinct()
        .join(lines.drop("telling"), _DOCUMENT_KEY)
        .join(sources, "partner")
    )


def _candidate_pairs_by_blocks(
    lines: DataFrame, removed: DataFrame, min_chars: int, n_lines: int
) -> DataFrame:
    """Pair each document with the earliest document containing each block not yet `removed`.

    The `leads` column lists the matching blocks. Both sides are sliced to the span of those
    blocks, with the start offsets in `skipped`, so a long document that many others quote is not
    copied in full for every pair.
    """
    annotated = lines.drop("telling").join(removed, _DOCUMENT_KEY, "left")
    blocks = materialize(
        map_batches(
            annotated,
            lambda batches: (_hash_minimal_blocks(b, min_chars) for b in batches),
            _BLOCKS_SCHEMA,
        ),
        n_lines,
    )
    duplicate_blocks = with_key_totals(
        blocks,
        "block",
        F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("origin"),
        F.max(F.when(F.col("stays"), F.col("doc_id"))).alias("last"),
        having="origin.doc_id < last",
        rows=n_lines,
    )
    block_match = F.struct(
        "start", "end", "low", "high", F.col("origin.start").alias("at")
    )
    pairs = (
        duplicate_blocks.filter("stays and doc_id > origin.doc_id")
        .groupBy(*_DOCUMENT_KEY, F.col("origin").dropFields("start").alias("partner"))
        .agg(
            F.collect_list(block_match).alias("leads"),
            F.array(F.min("start"), F.min("origin.start")).alias("skipped"),
            F.array(F.max("end"), F.expr("max(origin.start + end - start)")).alias(
                "ends"
            ),
        )
    )
    pairs = materialize(pairs, n_lines)
    release(blocks)

    def slice_to_span(name: str, side: int) -> Column:
        offset = F.col("skipped")[side]
        return F.slice(name, offset + 1, F.col("ends")[side] - offset)

    sources = lines.select(
        F.struct(*_DOCUMENT_KEY).alias("partner"), F.col("hashes").alias("earlier")
    )
    with_source = join_skewed(pairs, sources, ["partner"]).withColumn(
        "earlier", slice_to_span("earlier", 1)
    )
    joined = with_source.join(lines.drop("telling"), _DOCUMENT_KEY)
    return joined.withColumns(
        {name: slice_to_span(name, 0) for name in ("hashes", "sizes")}
    )


def _align_pairs(pairs: DataFrame, min_chars: int) -> DataFrame:
    """For each pair, return the later document's `lines` in aligned blocks of at least `min_chars`."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _PAIRS_PER_BATCH):
                chunk = batch.slice(offset, _PAIRS_PER_BATCH)
                common_lines = [
                    _find_common_lines(pair, min_chars) for pair in chunk.to_pylist()
                ]
                yield {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "lines": common_lines,
                }

    schema = "doc_id long, text_hash long, lines array<int>"
    return map_batches(pairs.drop("partner"), align_batches, schema)


def _hash_minimal_blocks(batch: pa.RecordBatch, min_chars: int) -> ColumnBatch:
    """Hash the shortest blocks of at least `min_chars` that start and that end at each line.

    Any longer block shared by two documents is covered by minimal blocks present in both. Each
    block is responsible for the lines in [`low`, `high`): all of its lines if it was generated
    from a non-blank start line, otherwise only the line it was generated for, which keeps the cost
    of long blank runs linear. `stays` is true if any line in that range is not among the
    document's already removed `lines`.
    """
    line_counts = batch["hashes"].value_lengths().to_numpy()
    hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
    sizes = batch["sizes"].flatten().to_numpy()
    line_rows = np.repeat(np.arange(batch.num_rows), line_counts)
    row_offsets = _prefix_sums(line_counts)
    positions = np.arange(len(sizes))
    char_offsets = _prefix_sums(sizes)

    ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    starts = np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1
    start_lines = positions[ends <= row_offsets[line_rows + 1]]
    end_lines = positions[
        (starts >= row_offsets[line_rows]) & (ends[starts] <= positions)
    ]
    start = np.r_[start_lines, starts[end_lines]]
    end = np.r_[ends[start_lines], end_lines + 1]
    low = np.r_[start_lines, end_lines]
    high = np.r_[
        np.where(sizes[start_lines] > 0, ends[start_lines], start_lines + 1),
        end_lines + 1,
    ]

    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_hashes = _prefix_sums(hashes * powers)
    removed = batch["lines"]
    remaining = np.ones(len(sizes), np.int64)
    remaining[
        row_offsets[removed.value_parent_indices().to_numpy()]
        + removed.flatten().to_numpy()
    ] = 0
    remaining = _prefix_sums(remaining)
    block_rows = line_rows[low]
    return {
        "doc_id": batch["doc_id"].take(block_rows),
        "text_hash": batch["text_hash"].take(block_rows),
        "block": ((prefix_hashes[end] - prefix_hashes[start]) * inverses[start]).view(
            np.int64
        ),
        "start": start - row_offsets[block_rows],
        "end": end - row_offsets[block_rows],
        "low": low - row_offsets[block_rows],
        "high": high - row_offsets[block_rows],
        "stays": remaining[high] > remaining[low],
    }


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `values`, followed by the total."""
    return np.insert(np.cumsum(values), 0, 0)


def _remove_lines(rows: DataFrame) -> DataFrame:
    def join_remaining_lines(lines):
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    lines = F.split("text", "\n")
    is_unchanged = F.col("removed_lines").isNull()
    return rows.select(
        "doc_id",
        F.when(is_unchanged, F.col("text"))
        .otherwise(bind_once(lines, join_remaining_lines))
        .alias("text"),
        "rest",
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
    )


def _find_common_lines(pair: dict, min_chars: int) -> list[int]:
    """Return a pair's matched line indices, realigning any block in `leads` not yet covered."""
    hashes = pair["hashes"]
    sizes = pair["sizes"]
    source_hashes = pair["earlier"]
    offset, source_offset = pair.get("skipped", (0, 0))
    common_lines = set()

    def align_range(start: int, end: int, other: list[int]) -> None:
        matches = enumerate(patience_matches(hashes[start:end], other))
        for _, block in groupby(matches, lambda m: (m[1][0] - m[0], m[1][1] - m[0])):
            indices = [start + i for _, (i, _) in block]
            if sum(sizes[i] for i in indices) >= min_chars:
                common_lines.update(offset + i for i in indices)

    align_range(0, len(hashes), source_hashes)
    for block_match in pair.get("leads", ()):
        if not all(
            line in common_lines
            for line in range(block_match["low"], block_match["high"])
        ):
            start, end = block_match["start"] - offset, block_match["end"] - offset
            source_start = block_match["at"] - source_offset
            align_range(
                start, end, source_hashes[source_start : source_start + end - start]
            )
    return list(common_lines)


def patience_matches(a: Sequence, b: Sequence) -> list[LineMatch]:
    """Align two lists of lines with patience diff and return index pairs, ascending on both sides.

    The common prefix and suffix are matched first. Between them, lines that are unique on both
    sides and in the same order become anchors, and the gaps between anchors are aligned recursively.
    """
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a_low, a_high, b_low, b_high = gaps.pop()
        while a_low < a_high and b_low < b_high and a[a_low] == b[b_low]:
            matches.append((a_low, b_low))
            a_low, b_low = a_low + 1, b_low + 1
        while a_low < a_high and b_low < b_high and a[a_high - 1] == b[b_high - 1]:
            a_high, b_high = a_high - 1, b_high - 1
            matches.append((a_high, b_high))
        if a_low == a_high or b_low == b_high:
            continue
        unique_a, unique_b = _index_unique_lines(a, a_low, a_high), _index_unique_lines(
            b, b_low, b_high
        )
        anchors = _longest_increasing_subsequence(
            [(i, unique_b[line]) for line, i in unique_a.items() if line in unique_b]
        )
        matches += anchors
        for a_index, b_index in [*anchors, (a_high, b_high)] if anchors else []:
            gaps.append((a_low, a_index, b_low, b_index))
            a_low, b_low = a_index + 1, b_index + 1
    return sorted(matches)


def _index_unique_lines(lines: Sequence, low: int, high: int) -> dict:
    counts = Counter(lines[low:high])
    return {lines[i]: i for i in range(low, high) if counts[lines[i]] == 1}


def _longest_increasing_subsequence(matches: list[LineMatch]) -> list[LineMatch]:
    """Return the longest subsequence with increasing second indices, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    longest, node = [], chains[-1] if chains else None
    while node:
        match, node = node
        longest.append(match)
    return longest[::-1]
