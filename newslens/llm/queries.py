"""Predefined queries over the `documents`, `labels` and `embeddings` tables and conversation turns.

Each query runs one operator over a full table and reports sizes and digests of the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import (
    bit_sliced,
    bpe,
    jaccard_join,
    line_dedup,
    minhash,
    packing,
    quality,
    substring_dedup,
    suffix_dedup,
    token_files,
)
from newslens.llm.conversation_repair import repair_conversations
from newslens.llm.prefix_trie import build_prefix_trie
from newslens.llm.tokenization import TOKEN_ID_DTYPE, get_tokenizer_path
from newslens.llm.turns import EMPTY_SHA256, concat_sha256_by_key
from newslens.sources.scratch import scratch_path
from newslens.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Ids are serialized for hashing in chunks. Ids in a chunk differ only in this many low bits.
_PIECE_BITS = 12


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_input(spark, data_dir, "documents")
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def _token_count() -> Column:
    return (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and report each document's result.

    The digest is computed on the raw bytes. In `text`, a truncated character becomes U+FFFD.
    """
    cleaned = suffix_dedup.remove_repeated_bytes(
        _read_texts(spark, data_dir), whole_characters=False
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        _sha256("text").alias("kept_sha256"),
        F.make_valid_utf8("text").alias("text"),
    )


def aligned_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier document."""
    cleaned = line_dedup.remove_aligned_lines(_read_texts(spark, data_dir))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with MinHash, linking those that share 80% of their 4-word shingles."""
    return minhash.near_duplicate_classes(
        _read_texts(spark, data_dir), minhash.MinHashConfig(shingle_words=4)
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity under a model of trusted text, and whether it passes."""
    trusted_ids = quality.get_trusted_ids(read_input(spark, data_dir, "labels"))
    scores = quality.score_quality(
        read_input(spark, data_dir, "documents"), trusted_ids
    )
    return scores.drop("text_hash")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    path = scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    token_files.write_token_files(
        _read_texts(spark, data_dir), path, tokenizer_path, end_id=2
    )
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        _token_count().alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and report each chunk's placement."""
    chunks = packing.split_into_pieces(
        _read_texts(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER), end_id=0
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and report each document's result."""
    return substring_dedup.remove_repeated_windows(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        _sha256("text").alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode(_read_texts(spark, data_dir), tokenizer_path).select(
        "doc_id", "ids"
    )
    return bpe.decode(encoded, tokenizer_path).select(
        "doc_id",
        _token_count().alias("n_tokens"),
        _sha256("ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_input(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return bit_sliced.search(bit_sliced.build_index(vectors), queries, k=20)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those that share 90% of their 3-word shingles."""
    config = jaccard_join.JaccardConfig(shingle_words=3, percent=90)
    return jaccard_join.jaccard_classes(_read_texts(spark, data_dir), config)


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Report each prefix trie node, with a digest of the ids of the conversations ending there."""
    trie = build_prefix_trie(turns, conversations)
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    block = F.shiftright("conv_id", _PIECE_BITS).alias("block")
    chunks = trie.ends().groupBy("node", block).agg(joined_ids.alias("piece"))
    nodes = trie.nodes.join(
        concat_sha256_by_key(chunks, "node", "block", ","), "node", "left"
    )
    ends_digest = F.coalesce("sha256", F.lit(EMPTY_SHA256))
    return nodes.withColumn("ends_sha256", ends_digest).drop("node", "digest", "sha256")


def repair_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's errors and edits, and a digest of its repaired role:text lines."""
    repair = repair_conversations(turns, conversations)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    chunks = repair.stretches.withColumn("piece", F.array_join(lines, "\n"))
    partial_chunks = chunks.filter("not is_whole and piece != ''")
    digests = concat_sha256_by_key(partial_chunks, "conv_id", "stretch", "\n").union(
        chunks.filter("is_whole").select("conv_id", _sha256("piece"))
    )
    report = repair.report().join(digests, "conv_id", "left")
    repaired_digest = F.coalesce("sha256", F.lit(EMPTY_SHA256))
    return report.withColumn("repaired_sha256", repaired_digest).drop("sha256")
