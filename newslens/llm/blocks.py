"""Corpus-wide aggregation of hashes that are too numerous to shuffle as rows, such as one per word.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its hashes
and sends them in packets to the buckets that compute the global aggregates. This limits skew: a
bucket receives even a very frequent hash only once per block, and the result is returned per block
rather than per occurrence.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm import arrays
from newslens.llm.routing import PACKET_SCHEMA, Network, unpack_packets
from newslens.llm.rows import ColumnBatch, map_groups, to_text_rows
from newslens.session import get_shuffle_partitions

BLOCK_BYTES = 2**22
# Per-row overhead added to the text length, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64

# A block's distinct keys, its local value for each, and a second hash that selects the bucket.
KeyedArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """`rows` of (doc_id, text, rest, row_hash, block), hash-partitioned into `count` blocks."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Partition `docs` by a hash of ID and text, which is stable across passes and retries."""
        df = to_text_rows(docs)
        total_size = df.agg(
            F.sum(F.coalesce(F.length("text"), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        n_blocks = max(
            math.ceil((total_size or 0) / BLOCK_BYTES),
            get_shuffle_partitions(docs.sparkSession),
        )
        df = df.withColumn("row_hash", F.xxhash64("doc_id", "text"))
        return cls(
            df.withColumn("block", F.pmod("row_hash", F.lit(n_blocks)).cast("int")),
            n_blocks,
        )

    def totals(
        self, extract_keys: Callable[[pa.Table], KeyedArrays], combine: np.ufunc
    ) -> DataFrame:
        """Aggregate each key across blocks with `combine` and return the result packets by `block`.

        Only totals that differ from the block's local value are sent. Read them with
        `resolve_global_values`.
        """
        n_buckets = self.count
        network = Network.between(self.count, width=1)

        def send_local_values(rows: pa.Table) -> ColumnBatch:
            keys, values, routing_hashes = extract_keys(rows)
            return network.send(
                rows["block"][0].as_py(),
                (routing_hashes >> 16) % n_buckets,
                keys,
                values,
            )

        def aggregate_bucket(packets: pa.Table) -> ColumnBatch:
            keys, senders, (values,), _ = unpack_packets(packets, width=1)
            order = np.argsort(keys)
            is_group_start = arrays.is_first(keys[order])
            totals = np.empty_like(values)
            combined = combine.reduceat(values[order], np.flatnonzero(is_group_start))
            totals[order] = combined[is_group_start.cumsum() - 1]
            is_changed = totals != values
            bucket = packets["address"][0].as_py()
            return network.send(
                bucket, senders[is_changed], keys[is_changed], totals[is_changed]
            )

        requests_df = network.deliver(
            map_groups(self.rows, "block", send_local_values, PACKET_SCHEMA)
        )
        responses_df = network.deliver(
            map_groups(requests_df, "address", aggregate_bucket, PACKET_SCHEMA)
        )
        return responses_df.withColumnRenamed("address", "block")


def resolve_global_values(
    packets: pa.Table, keys: np.ndarray, local_values: np.ndarray
) -> np.ndarray:
    """Return the corpus-wide values of a block's sorted `keys`, defaulting to `local_values`."""
    updated_keys, _, (values,), _ = unpack_packets(packets, width=1)
    found, indices = arrays.search_sorted_keys(keys, updated_keys)
    totals = local_values.copy()
    totals[indices] = values[found]
    return totals
