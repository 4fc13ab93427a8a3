"""A byte-level interpolated modified Kneser-Ney language model, stored in DataFrames.

Bytes need no vocabulary or tokenizer, so one model covers every language with no out-of-vocabulary
tokens. Each n-gram is packed into an integer, with its first byte lowest and the predicted byte
highest. See Chen and Goodman, "An empirical study of smoothing techniques for language modeling".
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newslens.llm import arrays
from newslens.llm.rows import (
    ColumnBatch,
    map_batches,
    pack_extra_columns,
    cache_per_worker,
    unpack_extra_columns,
)
from newslens.sources.scratch import materialize, release

ORDER = 5
# Broadcast the costs of this many frequent n-grams, which would cause skew as join keys.
MAX_HOT_NGRAMS = 2**18
# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = 0xFE, 0xFF
# Used for orders with too little data to estimate the three discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Costs are integer millionths of a nat, so that totals do not depend on summation order.
_COST_UNITS_PER_NAT = 10**6
_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class KneserNey:
    """A fitted byte-level language model.

    For each (order, context), `contexts` holds the `backoff` weight and the discounted
    probabilities of the next bytes (`shares`).
    """

    order: int
    contexts: DataFrame
    hot_grams: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = ORDER, max_hot_grams: int = MAX_HOT_NGRAMS
    ) -> "KneserNey":
        """Fit on the n-grams of every non-empty `text`. With no such text, the model is uniform."""
        if not 1 <= order <= 7:
            raise ValueError("the order must be from 1 to 7")

        def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in arrays.split_batches_by_bytes(
                batches, "text", 2 * _BATCH_BYTES
            ):
                grams, counts = np.unique(
                    _grams(batch["text"], order)[0], return_counts=True
                )
                yield {"gram": grams, "count": counts}

        texts = (
            pack_extra_columns(docs, "text")
            .select(F.col("text").cast("binary"))
            .filter("length(text) > 0")
        )
        raw_counts = materialize(
            map_batches(texts, count_grams, "gram long, count long")
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
        )
        counts = materialize(_adjusted_counts(raw_counts, order))
        contexts = materialize(
            _compute_context_weights(counts, _estimate_discounts(counts))
        )
        hot_grams = materialize(
            raw_counts.orderBy(F.desc("count"), "gram")
            .limit(max_hot_grams)
            .select("gram")
        )
        release(raw_counts, counts)
        return cls(order, contexts, hot_grams)

    def costs(self, grams: DataFrame) -> DataFrame:
        """Return (gram, cost) for distinct n-grams: the negative log probability of the last byte.

        Runs one join per order, partitioned by context. Each context has at most 256 next bytes.
        """
        grams = grams.select("gram", F.lit(1 / 256).alias("p"))
        last_byte = F.shiftright("gram", 8 * (self.order - 1)).cast("int")
        for order in range(1, self.order + 1):
            weights = self.contexts.filter(F.col("order") == order).drop("order")
            context = _ngram_context(
                F.shiftright("gram", 8 * (self.order - order)), F.lit(order)
            )
            # Broadcast the first two orders, which have at most 1 and 256 contexts.
            joined = grams.withColumn("context", context).join(
                F.broadcast(weights) if order <= 2 else weights, "context", "left"
            )
            discounted_prob = F.coalesce(
                F.try_element_at("shares", last_byte), F.lit(0.0)
            )
            prob = discounted_prob + F.coalesce("backoff", F.lit(1.0)) * F.col("p")
            grams = joined.select("gram", prob.alias("p"))
        return grams.select(
            "gram",
            F.round(-F.log("p") * _COST_UNITS_PER_NAT).cast("long").alias("cost"),
        )

    def perplexity(self, docs: DataFrame) -> DataFrame:
        """Return every row with `text` dropped and `n_bytes` and per-byte `perplexity` added.

        Texts are never shuffled. Each task sums the costs of hot n-grams locally; the remaining
        n-grams are counted per text and joined with the model. The end-of-text marker is scored
        like any other byte. Perplexity is null for a null or empty text.
        """
        rows = pack_extra_columns(docs, "text").withColumn(
            "text", F.col("text").cast("binary")
        )
        hot_costs = self.costs(self.hot_grams).toArrow()
        hot_costs = hot_costs["gram"].to_numpy(), hot_costs["cost"].to_numpy()
        get_hot_table = cache_per_worker(docs.sparkSession, hot_costs, _HotNgramTable)
        order = self.order

        def score_hot_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
                yield {"rest": batch["rest"]} | get_hot_table().tally(
                    *_grams(batch["text"], order)
                )

        score_ddl = (
            "n_grams long, hot_cost long, others array<struct<gram: long, count: long>>"
        )
        schema = StructType(
            [rows.schema.toNullable()["rest"], *StructType.fromDDL(score_ddl)]
        )
        partial_scores = map_batches(rows, score_hot_grams, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
        partial_scores = materialize(partial_scores, compression="zstd")
        other_grams = partial_scores.select("row", F.inline("others"))
        costs = materialize(self.costs(other_grams.select("gram").distinct()))
        other_cost = F.sum(F.col("count") * F.col("cost")).alias("other_cost")
        other_totals = other_grams.join(costs, "gram").groupBy("row").agg(other_cost)
        total_cost = F.col("hot_cost") + F.coalesce("other_cost", F.lit(0))
        perplexity = F.when(
            F.col("n_grams") > 1,
            F.exp(total_cost / F.col("n_grams") / _COST_UNITS_PER_NAT),
        )
        scored = materialize(
            partial_scores.join(other_totals, "row", "left").select(
                "rest",
                (F.col("n_grams") - 1).alias("n_bytes"),
                perplexity.alias("perplexity"),
            )
        )
        release(partial_scores, costs)
        return unpack_extra_columns(scored.withColumn("text", F.lit(None)), docs).drop(
            "text"
        )


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text marker, and their offsets per text."""
    data, offsets = arrays.flatten(texts)
    padded_offsets = offsets + order * np.arange(len(offsets))
    padded = np.full(padded_offsets[-1], START, np.uint8)
    padded[
        arrays.spans_to_mask(
            padded_offsets[:-1] + order - 1, padded_offsets[1:] - 1, len(padded)
        )
    ] = data
    padded[padded_offsets[1:] - 1] = END
    is_gram_start = arrays.spans_to_mask(
        padded_offsets[:-1], padded_offsets[1:] - order + 1, len(padded) + 1
    )
    grams = arrays.lanes(padded)[is_gram_start].view(np.int64)
    grams &= 2 ** (8 * order) - 1
    return grams, offsets + np.arange(len(offsets))


class _HotNgramTable:
    """A direct-mapped hash table of hot n-gram costs.

    On a collision, the lowest-cost n-gram keeps the slot and the others fall back to the join.
    """

    def __init__(self, hot: tuple[np.ndarray, np.ndarray]) -> None:
        grams, costs = hot
        self._bits = len(grams).bit_length() + 3
        self._grams = np.full(2**self._bits, -1)
        self._costs = np.zeros(2**self._bits, np.int32)
        slots, first_indices = np.unique(
            self._slots(grams[np.argsort(costs)]), return_index=True
        )
        selected = np.argsort(costs)[first_indices]
        self._grams[slots], self._costs[slots] = grams[selected], costs[selected]

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * arrays.GOLDEN >> 64 - self._bits).view(np.int64)

    def tally(self, grams: np.ndarray, offsets: np.ndarray) -> ColumnBatch:
        slots = self._slots(grams)
        misses = np.flatnonzero(self._grams.take(slots) != grams)
        costs = self._costs.take(slots)
        costs[misses] = 0
        rows = np.searchsorted(offsets, misses, "right") - 1
        sort_order = np.lexsort([grams[misses], rows])
        other_grams = grams[misses[sort_order]]
        rows = rows[sort_order]
        run_starts = np.flatnonzero(
            arrays.is_first(other_grams) | arrays.is_first(rows)
        )
        gram_counts = [
            other_grams[run_starts],
            np.diff(run_starts, append=len(other_grams)),
        ]
        return {
            "n_grams": np.diff(offsets),
            "hot_cost": np.add.reduceat(costs, offsets[:-1], dtype=np.int64),
            "others": pa.ListArray.from_arrays(
                np.searchsorted(rows[run_starts], np.arange(len(offsets))).astype(
                    np.int32
                ),
                pa.StructArray.from_arrays(gram_counts, ["gram", "count"]),
            ),
        }


def _ngram_context(gram: Column, order: Column) -> Column:
    return gram % F.call_function("shiftleft", F.lit(1).cast("long"), 8 * (order - 1))


def _adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return (order, gram, count), using continuation counts below the highest order.

    An n-gram's continuation count is the number of distinct bytes seen before it.
    """
    counts = raw_counts.withColumn("order", F.lit(order))
    level_counts = raw_counts
    for lower_order in range(order - 1, 0, -1):
        # Only START can precede START, so n-grams that begin with it keep their raw counts.
        count = F.when(F.col("gram") % 256 == START, F.col("plain")).otherwise(
            F.col("kinds")
        )
        level_counts = (
            level_counts.groupBy(F.shiftright("gram", 8).alias("gram"))
            .agg(F.sum("count").alias("plain"), F.count("*").alias("kinds"))
            .select("gram", count.alias("count"))
        )
        counts = counts.unionByName(
            level_counts.withColumn("order", F.lit(lower_order))
        )
    return counts


def _estimate_discounts(counts: DataFrame) -> dict[int, tuple[float, ...]]:
    """Estimate each order's discounts for counts of 1, 2, and 3 or more."""
    counts_of_counts = (
        F.count_if(F.col("count") == frequency) for frequency in range(1, 5)
    )
    discounts = {}
    for order, *n in counts.groupBy("order").agg(*counts_of_counts).collect():
        discounts[order] = FALLBACK_DISCOUNTS
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            estimates = tuple(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))
            discounts[order] = estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
    return discounts


def _compute_context_weights(
    counts: DataFrame, discounts: dict[int, tuple[float, ...]]
) -> DataFrame:
    order, count = F.col("order"), F.col("count")
    flat_discounts = [value for key in sorted(discounts) for value in discounts[key]]
    discount_index = 3 * (order - 1) + F.least(count, F.lit(3)) - 1
    discount = F.lit(flat_discounts).cast("array<double>")[discount_index]
    last_byte = F.call_function("shiftright", F.col("gram"), 8 * (order - 1)).cast(
        "int"
    )
    grouped = counts.groupBy(
        "order", _ngram_context(F.col("gram"), order).alias("context")
    ).agg(
        F.sum(count).alias("total"),
        F.sum(discount).alias("freed"),
        F.map_from_entries(F.collect_list(F.struct(last_byte, count - discount))).alias(
            "left"
        ),
    )
    return grouped.select(
        "order",
        "context",
        (F.col("freed") / F.col("total")).alias("backoff"),
        F.transform_values(
            "left", lambda _, discounted_count: discounted_count / F.col("total")
        ).alias("shares"),
    )
