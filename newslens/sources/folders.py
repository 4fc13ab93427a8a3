"""File and directory operations on any file system supported by the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

from newslens.jvm import get_hadoop_conf, get_java_class

# Renames on remote storage are latency-bound, so run them concurrently.
_MAX_CONCURRENT_RENAMES = 16


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path


def local_path(spark: SparkSession, path: str) -> str | None:
    """Return `path` as a plain OS path, or None if it is not on the local file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_path.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents, unless the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or a directory of small files to the new path `target`."""
    copy_args = *_resolve_hadoop_path(spark, source), *_resolve_hadoop_path(
        spark, target
    )
    get_java_class(spark, "org.apache.hadoop.fs.FileUtil").copy(
        *copy_args, False, get_hadoop_conf(spark)
    )


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from one table directory to another, preserving the partition layout."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        futures = [
            pool.submit(move, spark, *paths)
            for paths in _prepare_file_moves(spark, source, target)
        ]
    for future in futures:
        future.result()


def _prepare_file_moves(
    spark: SparkSession, source: str, target: str
) -> Iterator[tuple[str, str]]:
    """Yield (source, target) paths for each data file, creating its target directory first."""
    create(spark, target)
    for name in names(spark, source):
        if "=" in name:
            yield from _prepare_file_moves(
                spark, f"{source}/{name}", f"{target}/{name}"
            )
        elif not name.startswith(("_", ".")):
            yield f"{source}/{name}", f"{target}/{name}"


class OwnedPaths:
    """Tracks new paths for later cleanup. Nothing else in the library deletes paths."""

    def __init__(self) -> None:
        self._paths: list[str] = []

    def claim(self, spark: SparkSession, path: str) -> str:
        """Register `path` for cleanup and return it. The path must not exist yet."""
        if exists(spark, path):
            raise FileExistsError(path)
        self._paths.append(path)
        return path

    def remove_all(self, spark: SparkSession) -> None:
        """Recursively delete all claimed paths, in reverse order of registration."""
        while self._paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, self._paths.pop())
            fs.delete(hadoop_path, True)
