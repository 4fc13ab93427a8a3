"""Scratch tables for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from newslens.session import is_local, estimate_task_count
from newslens.sources.folders import OwnedPaths
from newslens.sources.tables import read_table, write_table

_scratch_owner: ContextVar[OwnedPaths | None] = ContextVar(
    "scratch_owner", default=None
)
_materialized_tables: WeakKeyDictionary[DataFrame, OwnedPaths] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='newslens-')}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared directory."""
    path = f"{shared_folder(spark)}/newslens/{label}-{uuid.uuid4().hex}"
    owned_paths = _scratch_owner.get()
    return owned_paths.claim(spark, path) if owned_paths else path


def materialize(df: DataFrame, rows: int | None = None, **options: str) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives the planner accurate size statistics for broadcast joins.
    `rows` is an approximate upper bound on the final stage's row count, used to coalesce and avoid
    excess tasks and small files. `options` are passed to the Parquet writer.
    """
    spark, owned_paths = df.sparkSession, OwnedPaths()
    if rows is not None:
        df = df.coalesce(estimate_task_count(spark, rows))
    path = owned_paths.claim(spark, scratch_path(spark, "table"))
    write_table(df, path, **options)
    table = read_table(spark, path, df.schema)
    _materialized_tables[table] = owned_paths
    return table


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate scratch tables it created."""
    owned_paths = OwnedPaths()
    path = owned_paths.claim(spark, scratch_path(spark, "table"))
    with scratch_scope(spark):
        df = build()
        write_table(df, path)
    table = read_table(spark, path, df.schema)
    _materialized_tables[table] = owned_paths
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. Call only after all reads have finished."""
    for table in tables:
        if table in _materialized_tables:
            _materialized_tables.pop(table).remove_all(table.sparkSession)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch paths allocated inside the block and delete them on exit."""
    owned_paths = OwnedPaths()
    token = _scratch_owner.set(owned_paths)
    try:
        yield
    finally:
        _scratch_owner.reset(token)
        owned_paths.remove_all(spark)
