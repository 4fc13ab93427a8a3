"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the output of the previous stage. All but the
last preserve the schema of `docs`. The data directory `sf_dir` contains `documents` and `labels`.

When run as a script, it persists each stage's output and can resume after a failure: see `--help`.
"""

import argparse
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import line_dedup, minhash, packing, quality, suffix_dedup
from newslens.llm.queries import WORD_TOKENIZER, read_input
from newslens.llm.rows import pack_extra_columns, unpack_extra_columns
from newslens.llm.tokenization import get_tokenizer_path
from newslens.session import build_session
from newslens.sources.scratch import materialize_with_cleanup, release, scratch_scope
from newslens.sources.versions import find_latest_version_path, write_version

# Equivalent to 50 three-letter words, including spaces.
MIN_REPEAT_BYTES = 200
EOS_TOKEN_ID = 0


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity far exceeds that of trusted documents in the same language.

    Null and empty texts are also dropped, and a null `lang` is treated as a separate language.
    Long texts are scored without truncation, and a score exactly at the threshold is kept.
    Duplicate rows are kept or dropped together. Rows with a null ID are scored but never trusted.
    Extra columns pass through regardless of name. Empty input produces empty output.
    """
    return quality.drop_low_quality(
        docs, quality.get_trusted_ids(read_input(spark, sf_dir, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, dropping documents left blank.

    Null and empty texts are also dropped. Long texts are not truncated. Rows with the same ID,
    including duplicates, are not deduplicated against each other, and rows with a null ID are
    unchanged. Extra columns pass through regardless of name, and `n_chars` is recomputed. Empty
    input produces empty output.
    """
    return _apply_text_transform(docs, line_dedup.remove_aligned_lines)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates (80% 5-word shingle overlap).

    The threshold is inclusive. Long texts are not truncated. Null and empty texts and rows with a
    null ID are kept. Rows with the same ID, including duplicates, are kept or dropped together.
    Extra columns pass through regardless of name. Empty input produces empty output.
    """
    return minhash.drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of long passages, dropping documents left blank.

    Null and empty texts are also dropped. Long texts are not truncated. The first occurrence is
    kept, ordered by ID (nulls last) and then offset; among duplicate rows, only one keeps it.
    Extra columns pass through regardless of name, and `n_chars` is recomputed. Empty input
    produces empty output.
    """
    return _apply_text_transform(
        docs,
        lambda df: suffix_dedup.remove_repeated_bytes(
            df, MIN_REPEAT_BYTES, keep_first=True
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids` and position in a 2,048-token sequence.

    A null or empty text yields only the EOS token, and long texts are split into chunks. Chunks of
    equal length are ordered by ID. Duplicate rows and rows with a null ID are all packed. Extra
    columns are ignored regardless of name. Empty input produces empty output.
    """
    return packing.pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("suffix_dedup", dedup_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each.

    A stage's input and intermediate tables are released as soon as its output is materialized.
    """
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = (
            materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir)),
            docs,
        )
        release(previous_docs)
    return docs


def write_stages(
    spark: SparkSession, sf_dir: str, output: str
) -> Iterator[tuple[str, DataFrame]]:
    """Write each stage's result to `output/<stage name>` and yield (name, DataFrame) once written.

    Stages completed by an earlier run are read from `output` instead of recomputed, so use a
    separate directory for each corpus. If a stage has to run, all downstream stages run too.
    """
    docs = read_input(spark, sf_dir, "documents")
    can_resume = True
    for name, stage in STAGES:
        stage_path = f"{output}/{name}"
        can_resume = (
            can_resume and find_latest_version_path(spark, stage_path) is not None
        )
        if not can_resume:
            with scratch_scope(spark):
                write_version(stage(spark, docs, sf_dir), stage_path)
        docs = spark.read.parquet(find_latest_version_path(spark, stage_path))
        yield name, docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline on one corpus and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages; rerun to resume"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session("corpus-pipeline")
    for name, stage_df in write_stages(spark, args.data, args.output):
        print(f"{name}: {stage_df.count()} rows", flush=True)


def _apply_text_transform(docs: DataFrame, transform) -> DataFrame:
    """Apply `transform` to the texts in `docs` and recompute `n_chars` if present.

    Rows with null or blank text are dropped, including those that `transform` leaves blank.
    """
    df = transform(pack_extra_columns(docs, "doc_id", "text")).select(
        "doc_id", "text", "rest"
    )
    df = df.filter(F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        df = df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return unpack_extra_columns(df, docs)


if __name__ == "__main__":
    main()
