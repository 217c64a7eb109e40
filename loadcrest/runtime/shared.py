"""The working folder that all executors share, named by ``spark.checkpoint.dir``."""

import os
import shutil
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loadcrest.errors import SharedFolderError
from loadcrest.runtime.paths import as_pattern, qualify_path, remove_folder

# Config key for a directory mounted on all executors. Needed when the shared directory is not itself a mount.
MOUNT_SETTING = "spark.loadcrest.mountDir"

_SHARED_FOLDER_LOCK = threading.Lock()
_CHECKPOINTED = weakref.WeakSet()
_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise SharedFolderError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="loadcrest-")
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def mounted_folder(spark: SparkSession) -> str | None:
    """Return a shared working directory in which SQLite can open files, or None if the session has none."""
    scheme, _, location = qualify_path(spark, shared_folder(spark)).partition(":")
    return spark.conf.get(MOUNT_SETTING, None) or (
        location if scheme == "file" else None
    )


@contextmanager
def scratch_mount(spark: SparkSession) -> Iterator[str | None]:
    """Yield a scratch directory under ``mounted_folder`` and delete it on exit. Only executors need the mount."""
    if (mount := mounted_folder(spark)) is None:
        yield None
        return
    scratch_dir = f"{mount}/scratch-{uuid.uuid4().hex}"
    single_task_df = spark.range(1, numPartitions=1)
    single_task_df.foreach(lambda _: os.makedirs(scratch_dir, exist_ok=True))
    try:
        yield scratch_dir
    finally:
        single_task_df.foreach(lambda _: shutil.rmtree(scratch_dir, ignore_errors=True))


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path. Paths requested within ``materialize_with_cleanup`` are deleted when it exits."""
    return (
        f"{_SCRATCH_FOLDER.get() or shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, unless already checkpointed, so they survive executor loss."""
    if rows not in _CHECKPOINTED:
        shared_folder(rows.sparkSession)
        rows = rows.checkpoint()
        _CHECKPOINTED.add(rows)
    return rows


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(as_pattern(path))


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but as Parquet, for large DataFrames that benefit from column pruning downstream."""
    return _written(rows, new_shared_path(rows.sparkSession, "table"))


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps`` as Parquet and delete its intermediate tables.

    Intermediate tables go to a scratch directory, which is deleted once the result is written or ``steps`` fails.
    """
    result_path = new_shared_path(spark, "table")
    scratch_dir = new_shared_path(spark, "steps")
    token = _SCRATCH_FOLDER.set(scratch_dir)
    try:
        return _written(steps(), result_path)
    finally:
        _SCRATCH_FOLDER.reset(token)
        remove_folder(spark, scratch_dir)
