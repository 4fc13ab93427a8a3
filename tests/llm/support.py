"""Synthetic documents and shared helpers for the training-data operator tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newslens.schemas import LONG, STRING, struct_schema
from newslens.sources.tables import table_path
from tests.support import make_df

DOCUMENT_SCHEMA = struct_schema(doc_id=LONG, text=STRING)
# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "rest",
    "block",
    "row_hash",
    "text_hash",
    "shard",
    "row",
    "band",
    "c0",
    "a.b",
    "x`y",
]
# Tokenizer edge cases: special tokens, unusual whitespace, non-Latin scripts and long runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "It's they're  we'LL \n\n x \n",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|endoftext",
    "tab\there\r\nno  break  em　 wide\u0085 next\x1c\x1f sep​ zero\x00nul",
    "ΟΔΟΣ. İstanbul, é ́x 風力発電。🙂🙂 ½ ٤٢ 12,5!?",
    "wait... what?! a.b.c 'tis x.'s",
    "a" * 3_001 + " " * 500 + "ab" * 700,
]
_SYLLABLES = [
    "an",
    "ble",
    "er",
    "ing",
    "on",
    "re",
    "st",
    "th",
    "tion",
    "ou",
    "ed",
    "ly",
    "é",
    "wh",
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given `seed`."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (words[start : start + 9] for start in range(0, num_words, 9))
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a two-partition DataFrame from (doc_id, text) rows."""
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(2)


def with_conflicting_columns(docs_df: DataFrame, *extra_names: str) -> DataFrame:
    """Add `CONFLICTING_COLUMN_NAMES` and `extra_names` as columns, each holding its own name."""
    return docs_df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
        ),
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the columns from `with_conflicting_columns` keep their position and values."""
    start = result_df.columns.index(CONFLICTING_COLUMN_NAMES[0])
    span = slice(start, start + len(CONFLICTING_COLUMN_NAMES))
    assert (
        start >= 2
        and result_df.columns[span]
        == list(result_df.first()[span])
        == CONFLICTING_COLUMN_NAMES
    )


def split_words(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    tokenizer_file: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the token ids from encoding each full text with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def decode_ids(packed_ids: bytes) -> list[int]:
    """Decode packed little-endian uint32 ids into a list of integers."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def nulls_last_key(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def reference_shingles(text: str | None, shingle_size: int) -> frozenset:
    """Return the distinct word shingles, with A-Z lowercased. A shorter text is one shingle."""
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def reference_similar_pairs(
    docs: list[tuple], shingle_size: int, min_percent: int
) -> set[tuple]:
    """Return (a, b, intersection, union) for ids a < b with Jaccard similarity >= `min_percent`."""
    sets = [
        (doc_id, reference_shingles(text, shingle_size))
        for doc_id, text in docs
        if doc_id is not None
    ]
    sizes = (
        (a, b, len(x & y), len(x) + len(y)) for a, x in sets for b, y in sets if a < b
    )
    return {
        (a, b, overlap, total_size - overlap)
        for a, b, overlap, total_size in sizes
        if overlap and 100 * overlap >= min_percent * (total_size - overlap)
    }


def reference_clusters(
    docs: list[tuple], shingle_size: int, min_percent: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, smallest id connected by `reference_similar_pairs`) per row."""
    labels = {doc_id: doc_id for doc_id, _ in docs}
    for a, b, _, _ in reference_similar_pairs(docs, shingle_size, min_percent):
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(reference_shingles(text, shingle_size)), labels[doc_id])
        for doc_id, text in docs
    ]


def write_input_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Write `tables` as Parquet to the paths that the built-in queries read from."""
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)
