"""File and directory utilities for any file system that Spark can write to.

Deletion is deliberately restricted to data that this process wrote under a ``new_folder`` path.
Data from earlier runs or other writers is at most moved to ``_retired`` for an operator to delete.
"""

import logging
import uuid
from collections.abc import Iterable
from posixpath import dirname

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

RETIRED_DIR = "_retired"

# Paths owned by this process. A trailing slash covers only the directory itself, not its contents.
_own_paths: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def _list_visible_statuses(spark: SparkSession, folder: str) -> dict:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    status_by_name = {status.getPath().getName(): status for status in statuses}
    return {
        name: status_by_name[name]
        for name in sorted(status_by_name)
        if not name.startswith(("_", "."))
    }


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    return list(_list_visible_statuses(spark, folder))


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively map the relative path of each non-hidden file to its size in bytes."""
    file_sizes = {}
    for name, status in _list_visible_statuses(spark, folder).items():
        if status.isFile():
            file_sizes[name] = status.getLen()
        else:
            nested_sizes = list_file_sizes(spark, f"{folder}/{name}")
            file_sizes |= {
                f"{name}/{path}": size for path, size in nested_sizes.items()
            }
    return file_sizes


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of everything under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    return read_first_bytes(spark, path, get_size_bytes(spark, path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write UTF-8 text using ``write_bytes_atomic``."""
    write_bytes_atomic(spark, folder, name, text.encode())


def write_bytes_atomic(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Atomically create a small file, failing if it already exists."""
    temp_path = new_folder(folder, "_draft")
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    move(spark, temp_path, f"{folder}/{name}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if ``target`` already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")
    if _own_paths & {source, dirname(source)}:
        _own_paths.discard(source)
        _own_paths.add(target)
    elif f"{source}/" in _own_paths or not is_file(spark, target):
        for path in _list_owned_paths(source):
            _own_paths.discard(path)
            _own_paths.add(target + path.removeprefix(source))


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move non-hidden entries from ``source`` to ``target``, merging subdirectories found in both."""
    existing_names = set(list_names(spark, target))
    for name, status in _list_visible_statuses(spark, source).items():
        should_merge = name in existing_names and not status.isFile()
        (move_contents if should_merge else move)(
            spark, f"{source}/{name}", f"{target}/{name}"
        )


def new_folder(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent`` that this process may write to and later delete."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _own_paths.add(folder)
    return folder


def record_owned_paths(spark: SparkSession, folder: str) -> None:
    """Track an owned directory file by file before it moves to a location with other writers.

    After this call, only its current contents count as owned by this process.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    _own_paths.discard(folder)
    _own_paths.add(f"{folder}/")
    for status in fs.listStatus(hadoop_path):
        path = f"{folder}/{status.getPath().getName()}"
        if status.isFile():
            _own_paths.add(path)
        else:
            record_owned_paths(spark, path)


def _list_owned_paths(folder: str) -> list[str]:
    """List the paths this process owns under ``folder``, children before parents."""
    return sorted(path for path in _own_paths.copy() if path.startswith(f"{folder}/"))[
        ::-1
    ]


def discard(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` if this process owns it; otherwise log a warning and leave it on disk."""
    if folder not in _own_paths:
        log.warning(
            "%s is no longer used; it was not made by this run and stays on disk",
            folder,
        )
        return
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    _own_paths.remove(folder)


def retire_paths(
    spark: SparkSession, folder: str, names: Iterable[str], owner: str = ""
) -> None:
    """Remove paths from ``folder``, deleting those this process owns and archiving the rest.

    Archived paths are moved to ``_retired`` under ``owner``, which defaults to ``folder``.
    """
    retired_dir = f"{owner or folder}/{RETIRED_DIR}/{uuid.uuid4().hex}"
    for name in names:
        path = f"{folder}/{name}"
        for owned_path in [path] if path in _own_paths else _list_owned_paths(path):
            if not owned_path.endswith("/") or _is_empty(spark, owned_path):
                discard(spark, owned_path)
        if exists(spark, path):
            move(spark, path, f"{retired_dir}/{name}")
    if exists(spark, retired_dir) and get_size_bytes(spark, retired_dir):
        log.warning(
            "replaced files of an earlier run are in %s and can be deleted", retired_dir
        )


def _is_empty(spark: SparkSession, folder: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.exists(hadoop_path) and not len(fs.listStatus(hadoop_path))
