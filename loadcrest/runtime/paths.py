"""Helpers for accessing the file systems that Spark reads from and writes to."""

import os
import re
import uuid
from contextlib import suppress
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that it resolves to the same location on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def as_pattern(path: str) -> str:
    """Escape ``path`` for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists as a file or directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_file_version(spark: SparkSession, path: str) -> str | None:
    """Return a version string built from the file's size and modification time, or None for a directory."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    return (
        f"{status.getLen()}@{status.getModificationTime()}" if status.isFile() else None
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by the running job."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, text: str) -> bool:
    """Make a small metadata file appear whole. Returns False, leaving it as it is, if it already exists.

    Of two writers, only one succeeds on HDFS and on mounted file systems. Object stores cannot promise that.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.partial")
    stream = filesystem.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.getUri().getScheme() == "file":
        # A local rename would overwrite another writer's file, whereas a hard link fails. Not all mounts support links.
        with suppress(OSError):
            os.link(
                *(
                    filesystem.makeQualified(file).toUri().getPath()
                    for file in (temp_path, hadoop_path)
                )
            )
            filesystem.delete(temp_path, False)
            return True
    return not filesystem.exists(hadoop_path) and filesystem.rename(
        temp_path, hadoop_path
    )


def open_in_task(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified URI to an Arrow file system and path, for Python tasks, which have no JVM access."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + location.lstrip("/")
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )
