"""Helpers for passing extra columns through an operator and applying Arrow UDFs to DataFrames."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newslens.session import get_shuffle_partitions

Built = TypeVar("Built")
ColumnBatch = dict[str, object]

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def pack_extra_columns(df: DataFrame, *selected_columns: str) -> DataFrame:
    """Select `selected_columns` and pack all others into a `rest` struct to avoid name collisions.

    If a column name is duplicated, its first occurrence is selected.
    """
    selected_indices = [df.columns.index(name) for name in selected_columns]
    renamed = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    extra_columns = [
        name
        for index, name in enumerate(renamed.columns)
        if index not in selected_indices
    ]
    rest = F.struct(*extra_columns) if extra_columns else F.lit(False)
    return renamed.select(
        *(
            F.col(f"c{index}").alias(name)
            for index, name in zip(selected_indices, selected_columns)
        ),
        rest.alias("rest"),
    )


def unpack_extra_columns(result: DataFrame, original: DataFrame) -> DataFrame:
    """Undo `pack_extra_columns`, restoring the column order of `original` and appending new ones.

    A column of `result` replaces the column of the same name in `original`.
    """
    result_names = {name.lower(): name for name in result.columns if name != "rest"}
    columns = []
    for index, name in enumerate(original.columns):
        if name.lower() not in result_names:
            columns.append(result["rest"][f"c{index}"].alias(name))
        elif result_names[name.lower()]:
            columns.append(result[result_names[name.lower()]])
            result_names[name.lower()] = ""
    return result.select(*columns, *filter(None, result_names.values()))


def to_text_rows(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, rest), with the id cast to long and the text to UTF-8 bytes."""
    return pack_extra_columns(docs, "doc_id", "text").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("binary")}
    )


def text_rows_schema(rows: DataFrame, added_ddl: str) -> StructType:
    """Return the output schema of `to_text_rows`, followed by the columns in `added_ddl`."""
    base_schema = rows.select("doc_id", "text", "rest").schema.toNullable()
    return StructType([*base_schema, *StructType.fromDDL(added_ddl)])


def broadcast_if_small(keys: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width `keys` with at most `max_rows`.

    Broadcasting avoids shuffling the text side of the join. Above the limit, both sides shuffle.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def make_table_builder(schema: StructType | str) -> Callable[[ColumnBatch], pa.Table]:
    """Return a function that builds an Arrow table with `schema`, empty if given no columns."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def build_table(columns: ColumnBatch) -> pa.Table:
        if not columns:
            return arrow_schema.empty_table()
        return pa.table({name: columns[name] for name in arrow_schema.names}).cast(
            arrow_schema
        )

    return build_table


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through `func`, which yields dicts of columns keyed by name."""
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from build_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], ColumnBatch],
    schema: StructType | str,
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must bound the group size."""
    build_table = make_table_builder(schema)
    return df.groupBy(key).applyInArrow(lambda rows: build_table(func(rows)), schema)


def map_batched_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], ColumnBatch],
    schema: StructType | str,
    *order_by: str,
) -> DataFrame:
    """Like `map_groups`, but pass `func` many groups per call, sorted by `key` and `order_by`."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        buffered = []
        for batch in filter(len, batches):
            keys = batch[key]
            if buffered and buffered[-1][key][-1] != keys[-1]:
                last_group_start = keys.index(keys[-1]).as_py()
                yield func(
                    pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
                )
                buffered = []
                batch = batch.slice(last_group_start)
            buffered.append(batch)
        if buffered:
            yield func(pa.Table.from_batches(buffered))

    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    return map_batches(
        partitioned.sortWithinPartitions(key, *order_by), process_partition, schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], ColumnBatch],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup `left` and `right` by `key`, and apply `func` for each key present in `left`."""
    build_table = make_table_builder(schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_rows, right_rows: build_table(
            func(left_rows, right_rows) if left_rows.num_rows else {}
        ),
        schema,
    )


def cache_per_worker(
    spark: SparkSession, source: object, build: Callable[[object], Built]
) -> Callable[[], Built]:
    """Return a getter for tasks that computes `build(source)` once per Python worker.

    `source` is broadcast, so it must be plain data of bounded size.
    """
    broadcast_var = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build
