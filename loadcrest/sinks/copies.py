"""Deliver completed files to fixed paths through the ``delivery`` data source.

Tasks copy the files to a hidden staging directory inside the target. The files are moved into place only after all
tasks succeed. The directory is deleted on both commit and abort, so a failed job leaves the target's files unchanged.
"""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from posixpath import dirname

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from loadcrest.layouts import FILE_KEY
from loadcrest.runtime import paths
from loadcrest.runtime.session import register_data_source, get_shuffle_partitions
from loadcrest.runtime.shared import new_shared_path
from loadcrest.sinks.named_files import (
    LISTING_SCHEMA,
    LISTING_DDL,
    iter_file_bytes,
    relative_path,
)
from loadcrest.sources.database_files import with_on_disk
from loadcrest.sources.sqlite_blocks import clear_wal_flag

_COMMIT_CONCURRENCY = 16


@dataclass
class _TaskCommitMessage(WriterCommitMessage):
    """The name of a task's listing in the staging directory. The task's n-th file is staged as ``<name>-<n>``."""

    name: str


class _DeliveryWriter(DataSourceArrowWriter):
    def __init__(self, target: str, listing_uri: str):
        (self._filesystem, self._top), self._listing = (
            paths.open_in_task(target),
            listing_uri,
        )
        self._hidden = f"{self._top}/.{uuid.uuid4().hex}.partial"
        # Tasks never create the staging directory, so a task still running after an abort cannot recreate it.
        self._filesystem.create_dir(self._hidden)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _TaskCommitMessage:
        attempt_id, entries = uuid.uuid4().hex, []
        rows = (
            [cell.as_py() for cell in row]
            for batch in iterator
            for row in zip(*batch.columns)
        )
        for folder, file_name, content, origin, is_database in rows:
            chunks = (
                iter_file_bytes(*paths.open_in_task(origin)) if origin else [content]
            )
            with self._filesystem.open_output_stream(
                f"{self._hidden}/{attempt_id}-{len(entries)}", None
            ) as stream:
                for index, chunk in enumerate(chunks):
                    stream.write(
                        clear_wal_flag(chunk) if is_database and not index else chunk
                    )
                entry = (
                    folder,
                    file_name,
                    relative_path(folder, file_name),
                    stream.tell(),
                )
            entries.append(dict(zip(LISTING_SCHEMA.names, entry)))
        pq.write_table(
            pa.Table.from_pylist(entries, LISTING_SCHEMA),
            f"{self._hidden}/{attempt_id}",
            filesystem=self._filesystem,
        )
        return _TaskCommitMessage(attempt_id)

    def commit(self, messages: list[_TaskCommitMessage | None]) -> None:
        listing_fs, listing_dir = paths.open_in_task(self._listing)
        listing_fs.create_dir(listing_dir)

        def commit_task(message: _TaskCommitMessage) -> None:
            with self._filesystem.open_input_file(
                f"{self._hidden}/{message.name}"
            ) as stream:
                listing = pq.ParquetFile(stream).read()
            for index, path in enumerate(listing["path"].to_pylist()):
                self._filesystem.create_dir(dirname(f"{self._top}/{path}"))
                self._filesystem.move(
                    f"{self._hidden}/{message.name}-{index}", f"{self._top}/{path}"
                )
            pq.write_table(
                listing, f"{listing_dir}/{message.name}.parquet", filesystem=listing_fs
            )

        with ThreadPoolExecutor(_COMMIT_CONCURRENCY) as pool:
            list(pool.map(commit_task, messages))
        self._filesystem.delete_dir(self._hidden)

    def abort(self, messages: list[_TaskCommitMessage | None]) -> None:
        self._filesystem.delete_dir(self._hidden)


class DeliveryDataSource(DataSource):
    """Writes one file per row of folder, file_name, ``content`` or a source URI in ``origin``, and ``is_database``.

    Options: ``path`` is the qualified target URI, and ``listing`` is a new directory for the list of delivered files.
    """

    @classmethod
    def name(cls) -> str:
        return "delivery"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _DeliveryWriter(self.options["path"], self.options["listing"])


def _deliver(files_df: DataFrame, target: str) -> DataFrame:
    spark = files_df.sparkSession
    listing_uri = paths.qualify_path(spark, new_shared_path(spark, "delivered"))
    writer = files_df.toDF(*FILE_KEY, "content", "origin", "is_database").write.format(
        register_data_source(spark, DeliveryDataSource)
    )
    writer.option("listing", listing_uri).mode("append").save(
        paths.qualify_path(spark, target)
    )
    return spark.read.schema(LISTING_DDL).parquet(paths.as_pattern(listing_uri))


def deliver_files(listing_df: DataFrame, target: str) -> DataFrame:
    """Copy files from their ``origin`` URI to ``target/folder/file_name`` and return a listing of the copies."""
    repartitioned_df = listing_df.repartition(
        get_shuffle_partitions(listing_df.sparkSession), *FILE_KEY
    )
    return _deliver(
        repartitioned_df.select(
            *FILE_KEY, F.lit(None).cast("binary"), "origin", F.lit(False)
        ),
        target,
    )


def deliver_databases(files_df: DataFrame, target: str) -> DataFrame:
    """Write loaded databases to ``target/folder/file_name`` as files that need no WAL, and return the listing."""
    origin = F.concat(F.lit("file:"), "on_disk.location")
    return _deliver(
        with_on_disk(files_df).select(*FILE_KEY, "content", origin, F.lit(True)), target
    )
