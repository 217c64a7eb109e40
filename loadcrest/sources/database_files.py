"""Read the committed state of database files of any size from any file system.

SQLite can only open files on a mounted file system, so large databases stored elsewhere are copied to the
``mounted_folder``. So is any database with a write-ahead log or rollback journal (see ``LOG_SUFFIXES``), which SQLite
then applies to the copy. Input files are never modified. Two columns are added when any file needs them:

=========  =================================================================================
on_disk    the ``location`` and ``size_bytes`` of a large file, whose content is then null
problem    the reason a database's committed state cannot be read
=========  =================================================================================
"""

import shutil
import sqlite3
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loadcrest.functions.names import strip_suffix
from loadcrest.layouts import FILE_KEY
from loadcrest.operators.skew import skew_aware_join
from loadcrest.runtime import paths
from loadcrest.runtime.session import get_conf_bytes, get_shuffle_partitions
from loadcrest.runtime.shared import checkpoint, mounted_folder
from loadcrest.sources.folders import (
    BATCH_BYTES,
    FILE_ACCESS_ERRORS,
    FileSource,
    fetch_files,
)
from loadcrest.sources.snapshots import (
    LOG_SUFFIXES,
    committed_file,
    apply_logs,
    is_inactive_journal,
    create_temp_dir,
)
from loadcrest.sources.sqlite_blocks import describe_file_error

DATABASE_SUFFIXES = (".db", *(f".db{suffix}" for suffix in LOG_SUFFIXES.values()))
ON_DISK_TYPE = "struct<location: string, size_bytes: bigint>"

_PART_NAMES = {
    "": "file",
    LOG_SUFFIXES["wal"]: "its write-ahead log",
    LOG_SUFFIXES["journal"]: "its rollback journal",
}
_FILE_ERRORS = (sqlite3.DatabaseError, UnicodeDecodeError, *FILE_ACCESS_ERRORS)
_BYTES_PER_FILE = 1024


def _copy_to_mount(
    root: str, mount: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = paths.open_in_task(root)

    def copy_file(path: str) -> str | None:
        location = f"{mount}/database-{uuid.uuid4().hex}"
        try:
            source = filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            )
        except FILE_ACCESS_ERRORS:
            return None
        with source, open(location, "wb") as target:
            shutil.copyfileobj(source, target)
        return location

    for batch in batches:
        locations = pa.array(
            map(copy_file, batch["path"].to_pylist()), batch["path"].type
        )
        yield batch.set_column(batch.schema.get_field_index("path"), "path", locations)


def fetch_databases(
    listing: DataFrame, root: str, scratch: str | None = None
) -> DataFrame:
    """Like ``fetch_files``, but files over ``spark.sql.files.maxPartitionBytes`` stay ``on_disk`` for all tasks.

    With a mounted ``scratch`` folder they are always copied there, so that all tasks see one state of a changing file.
    """
    spark = listing.sparkSession
    root = paths.qualify_path(listing.sparkSession, root)
    (filesystem, base_path), mount = paths.open_in_task(
        root
    ), scratch or mounted_folder(spark)
    in_place = isinstance(filesystem, arrow_fs.LocalFileSystem) and not scratch
    is_large = F.expr(
        f"path IS NOT NULL AND size_bytes > {get_conf_bytes(spark, 'spark.sql.files.maxPartitionBytes')}"
    )
    large_df = listing.where(is_large)
    if not (in_place or mount) or large_df.isEmpty():
        return fetch_files(listing, root)
    if in_place:
        large_df = large_df.withColumn("path", F.concat(F.lit(f"{base_path}/"), "path"))
    else:
        repartitioned_df = large_df.repartition(
            get_shuffle_partitions(spark), *FILE_KEY
        )
        large_df = checkpoint(
            repartitioned_df.mapInArrow(
                partial(_copy_to_mount, root, mount), repartitioned_df.schema
            )
        )
    on_disk_df = large_df.withColumn(
        "on_disk", F.expr("nvl2(path, struct(path AS location, size_bytes), NULL)")
    )
    fetched_df = fetch_files(listing.where(~is_large), root)
    return fetched_df.unionByName(
        on_disk_df.drop("path", "size_bytes"), allowMissingColumns=True
    )


def with_on_disk(files: DataFrame) -> DataFrame:
    """Add a null ``on_disk`` column if it is missing."""
    return (
        files
        if "on_disk" in files.columns
        else files.withColumn("on_disk", F.lit(None).cast(ON_DISK_TYPE))
    )


def _persist_copy(copy: Path, mount: str, is_large: bool) -> dict:
    """Preserve a temporary copy before cleanup, either as ``content`` or ``on_disk`` under a unique name."""
    if not is_large:
        return {"content": copy.read_bytes()}
    persisted_path = copy.rename(Path(mount, f"database-{uuid.uuid4().hex}"))
    return {
        "on_disk": {
            "location": str(persisted_path),
            "size_bytes": persisted_path.stat().st_size,
        }
    }


def _snapshot_columns(
    filesystem: arrow_fs.FileSystem,
    top: str,
    mount: str | None,
    in_place: bool,
    file: dict,
) -> dict:
    """Return the ``content``, ``on_disk`` or ``problem`` column value for one listed database."""
    path = f"{top}/{file['path']}"
    has_logs = file["log_bytes"] is not None
    try:
        with committed_file(
            filesystem, path, mount, file["is_large"], has_logs, in_place
        ) as (content, location):
            if location is None:
                return {"content": content}
            if location == path:
                return {"on_disk": {"location": path, "size_bytes": file["size_bytes"]}}
            return _persist_copy(Path(location), mount, file["is_large"])
    except _FILE_ERRORS as error:
        return {"problem": describe_file_error(error)}


def _snapshot_batches(
    root: str,
    mount: str | None,
    in_place: bool,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    take_snapshot = partial(
        _snapshot_columns, *paths.open_in_task(root), mount, in_place
    )
    buffer = []
    buffered_bytes = 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        buffer.append(file | take_snapshot(file) if file["path"] else file)
        buffered_bytes += _BYTES_PER_FILE + len(buffer[-1].get("content", b""))
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def fetch_committed(
    listing: DataFrame, root: str, scratch: str | None = None
) -> DataFrame:
    """Like ``fetch_databases``, but read a committed snapshot even while the solver is writing; see ``snapshots``.

    The listing must include each database's ``log_bytes``, null if it has no log. A single task reads a database
    together with its logs, so file content is never shuffled.
    """
    spark = listing.sparkSession
    root = paths.qualify_path(listing.sparkSession, root)
    split_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    flagged_df = listing.selectExpr(
        "*",
        f"path IS NOT NULL AND size_bytes + nvl(log_bytes, 0) > {split_bytes} AS is_large",
    )
    extra_columns = (
        "binary(NULL) AS content",
        f"cast(NULL AS {ON_DISK_TYPE}) AS on_disk",
        "string(NULL) AS problem",
    )
    schema = (
        listing.drop("path", "size_bytes", "log_bytes")
        .selectExpr("*", *extra_columns)
        .schema
    )
    snapshot_fn = partial(
        _snapshot_batches,
        root,
        scratch or mounted_folder(spark),
        not scratch,
        to_arrow_schema(schema),
    )

    def fetch_where(condition: str) -> DataFrame:
        return (
            flagged_df.where(condition)
            .repartition(get_shuffle_partitions(spark), *FILE_KEY)
            .mapInArrow(snapshot_fn, schema)
        )

    # Checkpoint so that files are copied to the mount only once, however often the result is scanned.
    needs_copy = "is_large OR log_bytes IS NOT NULL"
    has_large, has_copies = flagged_df.selectExpr(
        "bool_or(is_large)", f"bool_or({needs_copy})"
    ).first()
    files_df = fetch_where(f"NOT ({needs_copy})")
    if has_copies:
        files_df = files_df.union(checkpoint(fetch_where(needs_copy)))
    return files_df if has_large else files_df.drop("on_disk")


def _read_committed_content(mount: str | None, database: dict) -> bytes | None:
    """Return a database's content after applying the logs in its row."""
    logs = {
        suffix: database[log_type]["content"]
        for log_type, suffix in LOG_SUFFIXES.items()
        if database[log_type]
    }
    content_by_suffix = {"": database["content"]} | {
        suffix: log
        for suffix, log in logs.items()
        if not is_inactive_journal(suffix, log)
    }
    if len(content_by_suffix) == 1:
        return database["content"]
    with create_temp_dir(mount) as temp_dir:
        copy_path = Path(temp_dir, "copy")
        for suffix, content in content_by_suffix.items():
            if content is None:
                raise sqlite3.DatabaseError(f"{_PART_NAMES[suffix]} has no content")
            Path(f"{copy_path}{suffix}").write_bytes(content)
        apply_logs(copy_path)
        return copy_path.read_bytes()


def _apply_logs_to_batches(
    mount: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (file,) = batch.slice(row_index, 1).to_pylist()
            try:
                updates = {"content": _read_committed_content(mount, file)}
            except _FILE_ERRORS as error:
                updates = {"content": None, "problem": describe_file_error(error)}
            yield pa.RecordBatch.from_pylist(
                [file | updates], batch.drop_columns(list(LOG_SUFFIXES)).schema
            )


def database_file_name(file_name: Column) -> Column:
    """Map a log's file name to its database's file name, leaving other names unchanged."""
    return strip_suffix(file_name, *LOG_SUFFIXES.values())


def _filter_log_files(listing: DataFrame) -> DataFrame:
    name = F.col("file_name")
    return listing.where(
        (database_file_name(name) != name) & database_file_name(name).endswith(".db")
    )


def map_logs_to_databases(listing: DataFrame) -> DataFrame:
    """Return the ``log_name`` of each log in a listing, with the folder and file_name of its database."""
    name = F.col("file_name")
    return _filter_log_files(listing).select(
        "folder", database_file_name(name).alias("file_name"), name.alias("log_name")
    )


def with_log_bytes(selected_df: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the ``log_bytes`` column required by ``fetch_committed`` to files selected from a file system listing."""
    logs_df = _filter_log_files(listing)
    database_name = database_file_name(F.col("file_name")).alias("file_name")
    if logs_df.isEmpty():
        return selected_df.withColumn("log_bytes", F.lit(None).cast("bigint"))
    return skew_aware_join(
        selected_df,
        logs_df.groupBy("folder", database_name).agg(
            F.sum("size_bytes").alias("log_bytes")
        ),
        FILE_KEY,
        "left",
    )


def recover_databases(
    databases: DataFrame, logs: DataFrame, scratch: str | None = None
) -> DataFrame:
    """Recover the databases in a file table to their committed state. Each must have at least one log in ``logs``."""
    name = F.col("file_name")
    log_struct = F.struct("content")
    agg_exprs = (
        F.first(F.when(name.endswith(suffix), log_struct), ignorenulls=True).alias(
            log_type
        )
        for log_type, suffix in LOG_SUFFIXES.items()
    )
    pivoted_logs_df = logs.groupBy(
        "folder", database_file_name(name).alias("file_name")
    ).agg(*agg_exprs)
    joined_df = databases.withColumn("problem", F.lit(None).cast("string")).join(
        pivoted_logs_df.hint("merge"), list(FILE_KEY)
    )
    recover_fn = partial(
        _apply_logs_to_batches, scratch or mounted_folder(databases.sparkSession)
    )
    return checkpoint(
        joined_df.mapInArrow(recover_fn, joined_df.drop(*LOG_SUFFIXES).schema)
    )


def with_logs_applied(files: FileSource) -> FileSource:
    """Wrap a file source so that each database is loaded in its committed state, with its logs applied."""

    def load(selected_df: DataFrame) -> DataFrame:
        log_mapping_df = map_logs_to_databases(files.listing)
        if log_mapping_df.isEmpty():
            return files.load(selected_df)
        log_mapping_df = checkpoint(
            log_mapping_df.join(selected_df, list(FILE_KEY), "left_semi")
        )
        log_keys_df = log_mapping_df.selectExpr("folder", "log_name AS file_name")
        logs_df = files.load(
            skew_aware_join(files.listing, log_keys_df, FILE_KEY, "left_semi")
        )
        recovered_df = recover_databases(
            files.load(
                skew_aware_join(selected_df, log_mapping_df, FILE_KEY, "left_semi")
            ),
            logs_df,
        )
        without_logs_df = files.load(
            skew_aware_join(selected_df, log_mapping_df, FILE_KEY, "left_anti")
        )
        return without_logs_df.unionByName(recovered_df, allowMissingColumns=True)

    return FileSource(files.listing, load)
