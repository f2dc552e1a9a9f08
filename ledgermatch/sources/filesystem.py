"""Lightweight file operations using the session's Hadoop FileSystem API.

Using Hadoop supports every path that Spark can read (HDFS, object stores, local directories).
These helpers only handle manifests, headers, file names and individual downloads.
"""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_COPIED_AT_ONCE = 1024 * 1024


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that it resolves identically in later sessions."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Map each entry name to its size in bytes; the result is empty if ``directory`` is missing."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return {}
    return {
        entry.getPath().getName(): entry.getLen()
        for entry in fs.listStatus(hadoop_path)
    }


def file_sizes_matching(
    spark: SparkSession, directory: str, pattern: str
) -> dict[str, int]:
    """Like ``file_sizes``, for the entries whose names match a glob pattern."""
    fs, hadoop_path = _resolve(spark, f"{literal(directory)}/{pattern}")
    entries = fs.globStatus(hadoop_path) or ()
    return {entry.getPath().getName(): entry.getLen() for entry in entries}


def total_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files under a directory."""
    fs, hadoop_path = _resolve(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def prepare_read_path(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Return the path and reader options that make Spark read exactly ``path``.

    Spark skips files whose names start with an underscore or a dot. Such a file is aliased in a
    ViewFs mount table, so it does not need to be copied or moved.
    """
    fs, hadoop_path = _resolve(spark, path)
    if not hadoop_path.getName().startswith(("_", ".")) or not fs.isFile(hadoop_path):
        return literal(path), {}
    target = fs.makeQualified(hadoop_path).toUri().toString()
    table = f"mount{uuid.uuid5(uuid.NAMESPACE_URL, target).hex}"
    alias = re.sub(r"[^\w.-]", "-", hadoop_path.getName().lstrip("_.")) or "input"
    return f"viewfs://{table}/{alias}", {
        f"fs.viewfs.mounttable.{table}.link./{alias}": target
    }


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents, if they are missing."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small UTF-8 file, creating its parent directories."""
    fs, hadoop_path = _resolve(spark, path)
    if not replace and fs.exists(hadoop_path):
        raise FileExistsError(f"Refusing to replace {path}")
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def copy_ranges(
    spark: SparkSession, source: str, target: str, *ranges: tuple[int, int]
) -> None:
    """Copy (offset, size) byte ranges from ``source`` into a new file."""
    if exists(spark, target):
        raise FileExistsError(f"Refusing to replace {target}")
    src_fs, src_path = _resolve(spark, source)
    dst_fs, dst_path = _resolve(spark, target)
    with closing(src_fs.open(src_path)) as reader, closing(
        dst_fs.create(dst_path)
    ) as writer:
        for offset, size in ranges:
            reader.seek(offset)
            for remaining in range(size, 0, -_COPIED_AT_ONCE):
                writer.write(reader.readNBytes(min(remaining, _COPIED_AT_ONCE)))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, src_path = _resolve(spark, source)
    _, dst_path = _resolve(spark, target)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise FileExistsError(f"Cannot rename {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file to ``target``, overwriting any existing file."""
    fs, src_path = _resolve(spark, source)
    _, dst_path = _resolve(spark, target)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(src_path, dst_path, options)


class FolderManager:
    """Allocates unique directory paths and cleans up only the directories it allocated."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> FolderManager:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove_all()

    def new(self, parent: str, label: str) -> str:
        """Return a unique path under ``parent`` and track it for cleanup."""
        path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._made.append(path)
        return path

    def keep_all(self) -> None:
        """Stop tracking the directories allocated so far, excluding them from cleanup."""
        self._made.clear()

    def remove_all(self) -> None:
        """Delete all tracked directories."""
        while self._made:
            fs, hadoop_path = _resolve(self._spark, self._made.pop())
            fs.delete(hadoop_path, True)
