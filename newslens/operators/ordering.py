"""Skew-aware ranking and window operations that avoid processing a large group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from newslens.functions.columns import ColumnOrName
from newslens.operators.skew import HotKeys
from newslens.session import get_shuffle_partitions
from newslens.sources.scratch import materialize


def top_per_group(
    frame: DataFrame, groups: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group by `order`, with a 1-based `rank`.

    Spark keeps only `k` rows per group in each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return frame.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_key(
    frame: DataFrame, key: str, order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order`, with `extra_aggs` computed over all the key's rows."""
    value_cols = [name for name in frame.columns if name != key]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_first")
    grouped_df = frame.groupBy(key).agg(first_row, *extra_aggs)
    return grouped_df.select(key, "_first.*", *grouped_df.columns[2:])


def with_running_total(
    frame: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the cumulative sum of `value` per key, including the current row.

    `value` must be non-null. Pass `hot` to skip hot key detection if the hot values of `keys`,
    or of a subset of those columns, are already known.
    """

    def cumulative_sum(column: Column, window: WindowSpec, frame_end: int) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return _apply_skew_aware_window(
        frame,
        output_col,
        keys,
        order,
        inside=lambda window: cumulative_sum(value, window, Window.currentRow),
        summary=F.sum(value),
        carried=lambda summary, block_window: cumulative_sum(summary, block_window, -1),
        combine=lambda inside, carried: inside + F.coalesce(carried, F.lit(0)),
        hot=hot,
    )


def with_previous(
    frame: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the previous row's `value_col` within each key, or null for the key's first row.

    `value_col` must not contain nulls.
    """
    return _apply_skew_aware_window(
        frame,
        output_col,
        keys,
        order,
        inside=lambda window: F.lag(value_col).over(window),
        summary=F.max_by(value_col, F.struct(*order)),
        carried=lambda summary, block_window: F.lag(summary).over(block_window),
        combine=F.coalesce,
    )


def _apply_skew_aware_window(
    frame: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    inside: Callable[[WindowSpec], Column],
    summary: Column,
    carried: Callable[[Column, WindowSpec], Column],
    combine: Callable[[Column, Column], Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Evaluate a window function partitioned by `keys`. `frame` is scanned more than once.

    Non-skewed keys use a plain window. Hot keys, or all rows if `keys` is empty, are
    range-partitioned into ordered blocks. `inside` evaluates the window function within a block,
    `summary` aggregates each block, `carried` computes the carry-over from the summaries of
    preceding blocks, and `combine` merges the block-local result with that carry-over.
    """

    def apply_plain_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            output_col, inside(Window.partitionBy(*keys).orderBy(*order))
        )

    def apply_blockwise_window(df: DataFrame) -> DataFrame:
        partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order
        )
        blocks_df = materialize(
            partitioned_df.withColumn("_block", F.spark_partition_id())
        )
        block_keys = [*keys, "_block"]
        block_window = Window.partitionBy(*keys).orderBy("_block")
        # Only a block's first key can continue from earlier blocks, so this has at most one row
        # per partition and is safe to broadcast.
        carry_df = (
            blocks_df.groupBy(*block_keys)
            .agg(summary.alias("_summary"))
            .withColumn("_carried", carried(F.col("_summary"), block_window))
            .filter(F.col("_carried").isNotNull())
            .select(F.struct(*block_keys).alias("_place"), "_carried")
        )
        local_df = blocks_df.withColumn(
            output_col, inside(Window.partitionBy(*block_keys).orderBy(*order))
        )
        joined_df = local_df.join(
            F.broadcast(carry_df), F.struct(*block_keys) == F.col("_place"), "left"
        )
        return joined_df.select(
            *df.columns, combine(F.col(output_col), F.col("_carried")).alias(output_col)
        )

    if not keys:
        return apply_blockwise_window(frame)
    is_hot = (hot or HotKeys.of(frame, keys)).is_hot
    if is_hot is None:
        return apply_plain_window(frame)
    return apply_plain_window(frame.filter(~is_hot)).unionByName(
        apply_blockwise_window(frame.filter(is_hot))
    )
