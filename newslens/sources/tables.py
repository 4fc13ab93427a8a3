"""Helpers for reading and writing Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newslens.schemas import TABLE_SCHEMAS
from newslens.session import session_defaults
from newslens.sources import folders

# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table `name` from `data_dir` using its declared schema."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_table(
    spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False
) -> DataFrame:
    """Read the table at `path`, selecting the columns of `schema` in order.

    With `missing_ok`, a missing table (e.g. one a stream has not written yet) is read as empty.
    """
    if missing_ok and not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    quoted_columns = (
        "`" + name.replace("`", "``") + "`" for name in schema.fieldNames()
    )
    return spark.read.schema(schema).parquet(path).select(*quoted_columns)


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream existing and new files from the table at `path`, up to `max_files` per trigger."""
    folders.create(spark, path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_col: str,
    values: Iterable[object],
) -> DataFrame:
    """Read the given partitions of a table without listing the files in other partitions."""
    partition_names = {f"{partition_col}={value}" for value in values}
    partition_paths = [
        f"{path}/{name}"
        for name in folders.names(spark, path)
        if name in partition_names
    ]
    if not partition_paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*partition_paths).select(*schema.fieldNames())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids Python workers and keeps size statistics."""
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "errorifexists",
    **options: str,
) -> None:
    """Write `df` as Parquet. By default, fail if the table already exists.

    With `partition_by`, mode "overwrite" replaces only the partitions present in `df`. Rows are
    rebalanced first, so small partitions get one file and large ones are split across tasks.
    """
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = df.write
    with session_defaults(df.sparkSession, PARQUET_SETTINGS):
        writer.options(**options).mode(mode).parquet(path)
