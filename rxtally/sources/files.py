"""Utilities for listing paths and handling small marker files through Spark's Hadoop FileSystem API."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _glob_statuses(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def glob(
    spark: SparkSession, folder: str, pattern: str, reverse: bool = False
) -> Iterator[str]:
    """Return the paths under `folder` that match `pattern`, sorted by name. A missing folder yields no paths."""
    statuses = _glob_statuses(spark, folder, pattern)
    return (
        status.getPath().toString()
        for status in (reversed(statuses) if reverse else statuses)
    )


def get_first_entry_name(spark: SparkSession, folder: str) -> str:
    """Return the name of the first non-hidden entry found, or an empty string, without listing the whole folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
            return name
    return ""


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if `folder` contains anything other than Spark output, to avoid overwriting a mistyped path."""
    if len(_glob_statuses(spark, folder, "*")) > len(
        _glob_statuses(spark, folder, "{part-*,_*,.*,*=*}")
    ):
        raise FileExistsError(
            f"{folder} holds files that no job wrote; choose another output folder"
        )


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces the output in `folder` if the block succeeds.

    The previous output is kept in a sibling folder, `_<name>.<id>.previous`, which Spark readers ignore.
    """
    check_safe_to_overwrite(spark, folder)
    parent, _, name = absolute(spark, folder).rpartition("/")
    hidden_prefix = f"{parent}/_{name}.{uuid.uuid4().hex}"
    yield f"{hidden_prefix}.staged"
    had_output = exists(spark, folder)
    if had_output:
        rename(spark, folder, f"{hidden_prefix}.previous")
    try:
        rename(spark, f"{hidden_prefix}.staged", folder)
    except Exception:
        if had_output:
            rename(spark, f"{hidden_prefix}.previous", folder)
        raise


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raises if `new_path` already exists."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} could not be renamed to {new_path}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or folder at `path` changes size or is rewritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    # Folder modification times are synthetic on object stores, so use that of the _SUCCESS marker instead.
    file_statuses = (
        _glob_statuses(spark, path, "_SUCCESS") if status.isDirectory() else [status]
    )
    modified_at = max(
        (entry.getModificationTime() for entry in file_statuses), default=0
    )
    return f"{status.getPath()}:{modified_at}:{summary.getFileCount()}:{summary.getLength()}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to `size` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
