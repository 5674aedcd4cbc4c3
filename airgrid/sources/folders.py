"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager, suppress
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _to_hadoop_path(spark: SparkSession, path: str):
    return _get_hadoop_handles(spark.sparkContext)[0](path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(_get_hadoop_handles(spark.sparkContext)[1]),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and host that Spark would use for it."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escaped(path: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of all files under a folder, or 0 if the path does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def get_modification_times(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the modification time of each path matching a glob pattern, in milliseconds by the file system's clock."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return {
        status.getPath().toString(): status.getModificationTime()
        for status in file_system.globStatus(hadoop_path) or ()
    }


def glob_paths(
    spark: SparkSession, pattern: str, changed_since: float | None = None
) -> list[str]:
    """Return the sorted paths matching a glob pattern, optionally only those modified since ``changed_since``.

    A folder counts as modified when a file is added to it or removed from it.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or ()
    recent = (
        status
        for status in statuses
        if changed_since is None or status.getModificationTime() >= 1000 * changed_since
    )
    return sorted(status.getPath().toString() for status in recent)


def list_files_recursively(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the path and size of every file at or below ``path``, including hidden files that Spark's readers skip."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    for status in file_system.listStatus(hadoop_path):
        entry_path = status.getPath().toString()
        yield from (
            list_files_recursively(spark, entry_path)
            if status.isDirectory()
            else [(entry_path, status.getLen())]
        )


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create the new file ``path`` by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)
    rename(spark, temp_path, path)


def read_file(spark: SparkSession, path: str, most_bytes: int | None = None) -> bytes:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return (
            stream.readAllBytes()
            if most_bytes is None
            else stream.readNBytes(most_bytes)
        )


def copy_file(spark: SparkSession, path: str, new_path: str) -> None:
    copy_args = (
        *_get_filesystem_and_path(spark, path),
        *_get_filesystem_and_path(spark, new_path),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, _get_hadoop_handles(spark.sparkContext)[1]
    )


def create(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.rename(hadoop_path, _to_hadoop_path(spark, new_path)):
        raise OSError(f"could not rename {path} to {new_path}")


def rename_if_absent(spark: SparkSession, folder: str, new_path: str) -> bool:
    """Rename a folder unless ``new_path`` exists, and return whether it was renamed.

    If a concurrent writer creates ``new_path`` first, Hadoop nests the folder inside it, so the move is rolled back.
    """
    if exists(spark, new_path):
        return False
    rename(spark, folder, new_path)
    nested_path = f"{new_path}/{folder.rpartition('/')[2]}"
    if lost_race := exists(spark, nested_path):
        rename(spark, nested_path, folder)
    return not lost_race


def move(spark: SparkSession, names: Iterable[str], source: str, target: str) -> None:
    """Move the given relative paths from ``source`` to ``target``, skipping any that have already been moved."""
    file_system, _ = _get_filesystem_and_path(spark, source)
    for name in names:
        source_path = _to_hadoop_path(spark, f"{source}/{name}")
        target_path = _to_hadoop_path(spark, f"{target}/{name}")
        if file_system.exists(source_path):
            file_system.mkdirs(target_path.getParent())
            with suppress(Py4JJavaError):
                if file_system.rename(source_path, target_path):
                    continue
            if file_system.exists(source_path):
                raise OSError(f"could not move {name} from {source} to {target}")


@contextmanager
def temporary(spark: SparkSession, parent: str, prefix: str = "") -> Iterator[str]:
    """Create a temporary folder under ``parent`` and yield its path. Only that folder is deleted on exit."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
