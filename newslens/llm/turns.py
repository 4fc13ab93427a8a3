"""Shared helpers for conversation operators: input normalization and hashing of long outputs."""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.rows import ColumnBatch, map_batches, pack_extra_columns

EMPTY_SHA256 = hashlib.sha256().hexdigest()
_DIGESTS_PER_BATCH = 10_000


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select (conv_id, turn, role, text), dropping rows with a null `conv_id`.

    Null roles and texts become empty strings.
    """
    rows = pack_extra_columns(turns, "conv_id", "turn", "role", "text").filter(
        "conv_id is not null"
    )
    return rows.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )


def distinct_conversation_ids(*tables: DataFrame | None) -> DataFrame:
    """Return the distinct non-null `conv_id` values across `tables`, skipping any that are None."""
    dfs = (
        pack_extra_columns(table, "conv_id") for table in tables if table is not None
    )
    ids = reduce(
        DataFrame.union, (df.select(F.col("conv_id").cast("long")) for df in dfs)
    )
    return ids.dropna().distinct()


def turn_digest() -> Column:
    """Return the SHA-256 of a turn's role and text, truncated to 16 bytes."""
    serialized = F.concat_ws(":", F.octet_length("role"), "role", "text")
    return F.unhex(F.left(F.sha2(serialized.cast("binary"), 256), F.lit(32)))


def concat_sha256_by_key(
    df: DataFrame, key: str, order_by: str, separator: str
) -> DataFrame:
    """Return (key, sha256) of each key's `piece` values, sorted by `order_by` and concatenated.

    Values are delimited by `separator`. A single digest cannot be parallelized across tasks, but
    the values are streamed rather than collected in memory, so a key may have any number of them.
    """

    def hash_group(group: Iterator[tuple[object, bytes]]) -> str:
        hasher = hashlib.sha256(next(group)[1])
        for _, piece in group:
            hasher.update(separator.encode())
            hasher.update(piece)
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (
            (value, hash_group(group)) for value, group in groupby(rows, itemgetter(0))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield dict(zip((key, "sha256"), map(list, zip(*digest_batch))))

    sorted_df = df.repartition(key).sortWithinPartitions(key, order_by)
    schema = f"{key} {df.schema[key].dataType.simpleString()}, sha256 string"
    return map_batches(
        sorted_df.select(key, F.col("piece").cast("binary")), hash_partition, schema
    )
