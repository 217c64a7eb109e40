"""Read file system folders as DataFrames of files.

Spark's built-in file sources skip names that start with '_' or '.', but solver folders use such names.
Instead, tasks list the folders one level at a time, and separate tasks fetch the files.
"""

from collections.abc import Callable, Iterator
from datetime import timezone
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.functions.names import join_folder_path
from loadcrest.runtime import paths
from loadcrest.runtime.session import get_shuffle_partitions
from loadcrest.runtime.shared import checkpoint

_ENTRY_DDL = "folder string, file_name string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean"
_ENTRY_SCHEMA = pa.schema(
    {
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp[us]",
        "size_bytes": "int64",
        "is_folder": "bool",
    }
)
BATCH_BYTES = 32 << 20
_PEEK_BYTES = 1 << 16
# Spark's size limit for a single value. Readers of large files split them or leave them on disk instead.
LARGEST_VALUE_BYTES = 2_000_000_000
# Errors that mark a file as unreadable. Any other error fails the task, so Spark retries instead of dropping the file.
FILE_ACCESS_ERRORS = (FileNotFoundError, PermissionError)


class FileSource(NamedTuple):
    """Files that can be filtered by folder, file_name and modified_at before their content is fetched."""

    listing: DataFrame
    load: Callable[[DataFrame], DataFrame]

    def load_all(self) -> DataFrame:
        """Load every listed file with its content."""
        return self.load(self.listing)


def _entries_to_batch(folder: str, entries: list[arrow_fs.FileInfo]) -> pa.RecordBatch:
    valid_entries = [
        entry
        for entry in entries
        if entry.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory)
    ]
    mtimes = [
        entry.mtime and entry.mtime.astimezone(timezone.utc).replace(tzinfo=None)
        for entry in valid_entries
    ]
    names = [entry.base_name for entry in valid_entries]
    sizes = [entry.size for entry in valid_entries]
    return pa.record_batch(
        [
            [folder] * len(valid_entries),
            names,
            mtimes,
            sizes,
            [not e.is_file for e in valid_entries],
        ],
        schema=_ENTRY_SCHEMA,
    )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = paths.open_in_task(root)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            yield _entries_to_batch(
                folder,
                filesystem.get_file_info(
                    arrow_fs.FileSelector(f"{base_path}/{folder}")
                ),
            )


def _find_line_start(stream: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, or ``limit`` if there is none before it."""
    for position in range(offset - 1, limit, _PEEK_BYTES) if offset else ():
        if (newline_index := stream.read_at(_PEEK_BYTES, position).find(b"\n")) >= 0:
            return min(position + newline_index + 1, limit)
    return limit if offset else 0


def _read(stream: pa.NativeFile, span: list[int] | None) -> bytes | None:
    start, end = 0, stream.size()
    if span:
        start = _find_line_start(stream, span[0], min(span[1], end))
        end = _find_line_start(stream, span[1], end) if start < span[1] else start
    return (
        stream.read_at(end - start, start)
        if end - start <= LARGEST_VALUE_BYTES
        else None
    )


def _fetch_content_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = paths.open_in_task(root)

    def read_content(path: str | None, span: list[int] | None) -> bytes | None:
        if path is None:
            return None
        try:
            with filesystem.open_input_file(f"{base_path}/{path}") as stream:
                return _read(stream, span)
        except FILE_ACCESS_ERRORS:
            return None

    for batch in batches:
        contents, buffered_bytes = [], 0
        spans = (
            batch["span"].to_pylist()
            if "span" in batch.schema.names
            else [None] * len(batch)
        )
        for rows_read, content in enumerate(
            map(read_content, batch["path"].to_pylist(), spans), 1
        ):
            contents.append(content)
            buffered_bytes += len(content or b"")
            if buffered_bytes >= BATCH_BYTES or rows_read == len(batch):
                metadata_batch = batch.slice(
                    rows_read - len(contents), len(contents)
                ).drop_columns("path")
                yield metadata_batch.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def fetch_files(listing: DataFrame, root: str) -> DataFrame:
    """Replace a listing's ``path`` (relative to ``root``) and ``size_bytes`` with each file's ``content``.

    If the listing has a ``span`` column of [start, end) byte offsets, only lines that start in that range are read.
    Content is null if the path is null, or the file is missing, inaccessible or too large for a single value.
    """
    spark = listing.sparkSession
    root = paths.qualify_path(listing.sparkSession, root)
    partition_keys = [
        name for name in ("folder", "file_name", "span") if name in listing.columns
    ]
    repartitioned_df = listing.drop("size_bytes").repartition(
        get_shuffle_partitions(spark), *partition_keys
    )
    schema = (
        repartitioned_df.drop("path")
        .withColumn("content", F.lit(None).cast("binary"))
        .schema
    )
    return repartitioned_df.mapInArrow(partial(_fetch_content_batches, root), schema)


def _fetch_text_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = paths.open_in_task(root)

    def read_text(path: str | None) -> pa.Array:
        if (
            path is None
            or filesystem.get_file_info(f"{base_path}/{path}").size
            > LARGEST_VALUE_BYTES
        ):
            return pa.nulls(1, pa.string())
        with filesystem.open_input_file(f"{base_path}/{path}") as stream:
            data = stream.read_buffer()
        return pa.StringArray.from_buffers(
            1, pa.array([0, data.size], pa.int32()).buffers()[1], data
        )

    for batch in batches:
        path_index = batch.num_columns - 1
        for row_index, path in enumerate(batch[path_index].to_pylist()):
            yield batch.slice(row_index, 1).set_column(
                path_index, batch.schema.names[path_index], read_text(path)
            )


def fetch_texts(rows: DataFrame, root: str) -> DataFrame:
    """Replace the paths in the last column with the text of those UTF-8 files, which must exist under ``root``.

    Intended for texts so large that copies are costly: each is read into one buffer and its row is emitted immediately.
    The text is null if the path is null or the file is too large for a single value.
    """
    repartitioned_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), rows.columns[-1]
    )
    return repartitioned_df.mapInArrow(
        partial(_fetch_text_batches, paths.qualify_path(rows.sparkSession, root)),
        rows.schema,
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root``: folder (relative, '' for ``root`` itself), file_name and modified_at in UTC."""
    list_folders = partial(_list_folders, paths.qualify_path(spark, root))
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("folder"))
    level_dfs = []
    while True:
        entries_df = checkpoint(folders_df.mapInArrow(list_folders, _ENTRY_DDL))
        level_dfs.append(entries_df.filter("NOT is_folder").drop("is_folder"))
        subfolders_df = entries_df.filter("is_folder").select(
            join_folder_path(F.col("folder"), F.col("file_name")).alias("folder")
        )
        if subfolders_df.isEmpty():
            return reduce(DataFrame.unionByName, level_dfs)
        folders_df = subfolders_df.repartition(
            spark.sparkContext.defaultParallelism, "folder"
        )


def open_folder(
    spark: SparkSession,
    path: str,
    *suffixes: str,
    fetch: Callable[[DataFrame, str], DataFrame] = fetch_files,
) -> FileSource:
    """List a folder tree or a single file, to be loaded by ``fetch``. ``suffixes`` restrict which files are opened."""
    if not paths.exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")
    root = paths.qualify_path(spark, path)
    filesystem, location = paths.open_in_task(root)
    entry = filesystem.get_file_info(location)
    if entry.is_file:
        root = root.rpartition("/")[0]
        listing = spark.createDataFrame(
            _entries_to_batch("", [entry]).to_pylist(), _ENTRY_DDL
        ).drop("is_folder")
    else:
        listing = list_files(spark, root)
    name = F.col("file_name")
    matching_path = F.when(
        reduce(or_, map(name.endswith, suffixes or [""])),
        join_folder_path(F.col("folder"), name),
    )
    return FileSource(
        listing,
        lambda selected_df: fetch(selected_df.withColumn("path", matching_path), root),
    )
