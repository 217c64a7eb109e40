"""The ``live_folder`` streaming source, which detects added, modified and deleted files.

Spark's built-in file source processes each path only once. Here an offset covers the version of every file, defined
by its size and modification time. To keep offsets small regardless of file count, folders are hashed into shards,
and each shard's version hashes are summed into one digest. For each micro-batch, tasks list the shards whose digest
changed and add a marker row with a null folder per shard. A file missing from that listing has been deleted.
"""

import hashlib
import json
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from posixpath import join

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from loadcrest.runtime.session import register_data_source, get_shuffle_partitions
from loadcrest.sources.folder_tree import FolderTree

_NUM_SHARDS = 1024
_LISTING_DDL = "shard int, folder string, file_name string, modified_at timestamp_ntz, size_bytes bigint"
_LISTING_SCHEMA = pa.schema(
    {
        "shard": "int32",
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp[us]",
        "size_bytes": "int64",
    }
)


def folder_shard(folder: Column) -> Column:
    """Return the shard ID of a folder."""
    return (F.crc32(folder) % _NUM_SHARDS).cast("int")


def _get_shard_id(folder: str) -> str:
    return str(zlib.crc32(folder.encode()) % _NUM_SHARDS)


class _LiveFolderReader(DataSourceStreamReader):
    def __init__(self, tree: FolderTree, tasks: int):
        self._tree = tree
        self._tasks = tasks
        self._latest = None

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        shard_digests = Counter()
        for folder, files in self._tree.walk():
            if files:
                # The folder's mtime detects a file that was created and deleted between polls but listed by a task.
                folder_mtime_ns = self._tree.filesystem.get_file_info(
                    join(self._tree.top, folder)
                ).mtime_ns
                versions = repr(
                    [
                        folder,
                        folder_mtime_ns,
                        *((file.base_name, file.size, file.mtime_ns) for file in files),
                    ]
                )
                shard_digests[_get_shard_id(folder)] += int.from_bytes(
                    hashlib.blake2b(versions.encode(), digest_size=8).digest()
                )
        self._latest = {
            shard: f"{digest:x}" for shard, digest in sorted(shard_digests.items())
        }
        return self._latest

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        # A batch replayed after a restart has a stale end offset, so any shard may have changed.
        changed_shards = (
            {shard for shard, _ in start.items() ^ end.items()}
            if end == self._latest
            else range(_NUM_SHARDS)
        )
        folders_by_shard = {str(shard): [] for shard in changed_shards}
        for folder, files in self._tree.walk():
            if files and _get_shard_id(folder) in folders_by_shard:
                folders_by_shard[_get_shard_id(folder)].append(folder)
        shards = sorted(folders_by_shard.items())
        num_partitions = max(min(self._tasks, len(folders_by_shard)), 1)
        return [
            InputPartition(shards[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for shard, folders in partition.value:
            rows = [(int(shard), None, None, None, None)] + [
                (
                    int(shard),
                    folder,
                    file.base_name,
                    (file.mtime_ns or 0) // 1000,
                    file.size,
                )
                for folder in folders
                for file in self._tree.files(folder)
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_LISTING_SCHEMA)


class LiveFolderDataSource(DataSource):
    """Options: ``path`` (qualified URI), ``suffixes`` (JSON list of suffixes to watch), ``tasks`` (max task count)."""

    @classmethod
    def name(cls) -> str:
        return "live_folder"

    def schema(self) -> str:
        return _LISTING_DDL

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        tree = FolderTree(self.options["path"], json.loads(self.options["suffixes"]))
        return _LiveFolderReader(tree, int(self.options["tasks"]))


def watch_folder(spark: SparkSession, uri: str, suffixes: Sequence[str]) -> DataFrame:
    """Stream file listings: ``shard``, ``folder``, ``file_name``, ``modified_at`` in UTC and ``size_bytes``."""
    reader = spark.readStream.format(register_data_source(spark, LiveFolderDataSource))
    return reader.options(
        suffixes=json.dumps(list(suffixes)), tasks=get_shuffle_partitions(spark)
    ).load(uri)
