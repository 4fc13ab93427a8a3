"""Versioned tables: each overwrite creates a new folder, and readers use the latest version.

Readers never see a partially written or missing table, or stale rows from an earlier version.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newslens.sources import folders
from newslens.sources.tables import create_empty_df, read_table, write_table

_COMPLETION_MARKER = "_complete"


def write_version(
    df: DataFrame, path: str, partition_by: str | None = None
) -> folders.OwnedPaths:
    """Write `df` as a new version of the table at `path`. Return a handle to delete it later."""
    spark = df.sparkSession
    owned_paths = folders.OwnedPaths()
    version_path = owned_paths.claim(
        spark,
        f"{path}/version={max(_list_version_numbers(spark, path), default=0) + 1}",
    )
    write_table(df, version_path, partition_by)
    folders.touch(spark, f"{version_path}/{_COMPLETION_MARKER}")
    return owned_paths


def find_latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    for version in sorted(_list_version_numbers(spark, path), reverse=True):
        if folders.exists(spark, f"{path}/version={version}/{_COMPLETION_MARKER}"):
            return f"{path}/version={version}"
    return None


def read_latest(
    spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False
) -> DataFrame:
    """Read the latest complete version. With `missing_ok`, a table without one reads as empty."""
    if version_path := find_latest_version_path(spark, path):
        return read_table(spark, version_path, schema)
    if missing_ok:
        return create_empty_df(spark, schema)
    raise FileNotFoundError(f"{path} holds no complete version of a table")


class VersionedJsonStore:
    """Stores a small JSON value in a dedicated folder.

    Each write adds a version and deletes the previous one written by this instance.
    """

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._written = folders.OwnedPaths()

    def read(self, spark: SparkSession) -> object:
        """Return the latest value, or None if nothing has been written."""
        version = max(_list_version_numbers(spark, self._folder), default=0)
        return (
            json.loads(folders.read_text(spark, self._file(version)))
            if version
            else None
        )

    def write(self, spark: SparkSession, value: object) -> None:
        """Replace the value atomically."""
        version = max(_list_version_numbers(spark, self._folder), default=0) + 1
        owned_paths = folders.OwnedPaths()
        folders.write_text(
            spark, owned_paths.claim(spark, self._file(version)), json.dumps(value)
        )
        self._written.remove_all(spark)
        self._written = owned_paths

    def _file(self, version: int) -> str:
        return f"{self._folder}/version={version}"


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    names = folders.names(spark, path)
    return [
        int(name.removeprefix("version="))
        for name in names
        if name.startswith("version=")
    ]
