"""Data skew mitigation, mainly for joins where a few hot keys account for most rows.

Aggregations do not need this, because Spark aggregates partially before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from newslens.jvm import estimate_size_bytes
from newslens.session import get_shuffle_partitions
from newslens.sources.scratch import materialize

# Keys with fewer rows than this are never worth salting.
MIN_HOT_ROWS = 5_000
# A hot many-to-many join key is split into tiles of about this many rows from each side.
TILE_ROWS = 500

# Spark's minimum input split size, and the amount of text that justifies a task, both in bytes.
_SMALLEST_SPLIT, _TEXT_PER_TASK = 4 * 2**20, 2**18


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input too small to use all cores, ahead of expensive text processing.

    Larger inputs already have enough partitions and are returned unchanged.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _TEXT_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * _SMALLEST_SPLIT
        else df
    )


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], rows: str | None = None
) -> Column | None:
    """Return a predicate matching keys that would each fill at least half a shuffle partition.

    Returns None if there are no hot keys. This costs one count by key hash, unless `df` already
    has one row per key and `rows` names its count column. At most two keys per partition can
    qualify, which bounds the data collected to the driver.
    """
    key_hash = F.xxhash64(*keys)
    counts = (df.select(key_hash, rows) if rows else df.groupBy(key_hash).count()).toDF(
        "key", "count"
    )
    threshold = counts.agg(F.sum("count")).scalar() / (
        2 * get_shuffle_partitions(df.sparkSession)
    )
    hot_keys = counts.filter(
        F.col("count") >= F.greatest(F.lit(MIN_HOT_ROWS), threshold)
    ).collect()
    return key_hash.isin([row.key for row in hot_keys]) if hot_keys else None


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a join key, detected once and reusable across joins."""

    keys: Sequence[str]
    is_hot: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], rows: str | None = None
    ) -> "HotKeys":
        """Detect hot `keys` in `df`. Joins are always correct, and balanced for similar data."""
        return cls(keys, build_hot_key_predicate(df, keys, rows))

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to a `lookup` with few rows per key, salting hot keys across all partitions.

        `how` is inner, left, left_semi or left_anti. Adaptive query execution is not enough on its
        own: it does not split a skewed join whose other side is an aggregate.
        """
        if self.is_hot is None:
            return rows.join(lookup, list(self.keys), how)
        num_salts = get_shuffle_partitions(rows.sparkSession)
        # Hashing the partition id separates even identical rows and is stable across task retries.
        atomic_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *atomic_cols), num_salts)
        salted = rows.withColumn(
            "_salt", F.when(self.is_hot, salt).otherwise(0).cast("int")
        )
        max_salt = F.when(self.is_hot, num_salts - 1).otherwise(0)
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Detect hot keys and run a single salted join with `HotKeys.join`.

    Detection requires an extra scan of `rows`. Pass `keyed_like` to scan a cheaper DataFrame with
    the same keys instead.
    """
    return HotKeys.of(rows if keyed_like is None else keyed_like, keys).join(
        rows, lookup, how
    )


def with_key_totals(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    having: str = "true",
    rows: int | None = None,
) -> DataFrame:
    """Add the per-key row count, `key_rows`, and the per-key `aggregates` to each row.

    This acts as a window over `key` without shuffling a hot key's rows to one task. Only keys whose
    aggregates satisfy `having` are kept. `df` is scanned twice; `rows` is its row count, if known.
    """
    key_totals = df.groupBy(key).agg(F.count("*").alias("key_rows"), *aggregates)
    key_totals = materialize(key_totals.filter(having), rows)
    return HotKeys.of(key_totals, [key], "key_rows").join(df, key_totals)


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, key: str, max_pairs: int
) -> DataFrame:
    """Return the join keys producing more than `max_pairs` pairs, with row and pair counts."""
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).unionByName(
        right.select(key, F.lit(False).alias("is_left"))
    )
    key_counts = tagged_keys.groupBy(key).agg(
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
    )
    pair_count = F.col("left_rows").cast("double") * F.col("right_rows")
    return materialize(
        key_counts.withColumn("pairs", pair_count).filter(F.col("pairs") > max_pairs)
    )


def join_with_grid_salting(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join of distinct rows, salting each hot key into a grid of tiles.

    The skew is in the join's output rather than its input, so adaptive query execution cannot
    detect it. The number of partitions is set explicitly for the same reason.
    """
    grid = find_hot_join_keys(left, right, key, TILE_ROWS**2).select(
        key,
        F.ceil(F.col("left_rows") / TILE_ROWS).alias("_down"),
        F.ceil(F.col("right_rows") / TILE_ROWS).alias("_across"),
    )
    tile_keys = [key, "_down", "_across"]

    def salt_and_replicate(
        side: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = side.join(grid, key, "left").fillna(1, [salt_col, replica_col])
        salted = salted.withColumn(
            salt_col, F.pmod(F.xxhash64(*side.columns), F.col(salt_col))
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return replicated.repartition(
            get_shuffle_partitions(side.sparkSession), *tile_keys
        )

    joined = salt_and_replicate(left, "_down", "_across").join(
        salt_and_replicate(right, "_across", "_down").hint("merge"), tile_keys
    )
    return joined.drop("_down", "_across")
