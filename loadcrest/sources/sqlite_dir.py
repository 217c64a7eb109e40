"""The ``sqlite_dir`` data source: query all databases in a directory in place, as one table with a row per cell.

    read_cells(spark, "runs/", "table_name = 'Beams' AND column_name = 'As1Ti'")

    register(spark)
    spark.read.format("sqlite_dir").option("pushdown", True).load("runs/").where("table_name = 'Beams'")

Pushed-down filters on folder and file_name prune files; those on table_name and column_name prune tables and columns.
Each database is read in its committed state by a single task. The ``query_database_tables`` job returns the same
cells but splits large files across all tasks.

===========  ==========================================================================================================
pushdown     enables filter pushdown. Spark 4.1 reuses the last pushed filters for all scans of one ``load``, so other
             queries on it would lose rows. Enable this only for a load that is scanned once, or use ``read_cells``.
errors       'skip' (the default) ignores unreadable files and tables; 'fail' fails the query on the first one
outputs      JSON list of output databases to exclude; defaults to the standard outputs
mountDir     where tasks apply a write-ahead log to a copy of its database; defaults to the session's mounted folder
===========  ==========================================================================================================
"""

import json
import operator
import os
import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from posixpath import join

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.types import StructType

from loadcrest.errors import UnreadableSourceError
from loadcrest.layouts import OUTPUT_DATABASES
from loadcrest.runtime import paths
from loadcrest.runtime.session import get_conf_bytes, register_data_source
from loadcrest.runtime.shared import mounted_folder
from loadcrest.sources.database_files import DATABASE_SUFFIXES
from loadcrest.sources.folder_tree import FolderTree
from loadcrest.sources.folders import FILE_ACCESS_ERRORS
from loadcrest.sources.snapshots import LOG_SUFFIXES, committed_file
from loadcrest.sources.sqlite import BLOCK_CELLS
from loadcrest.sources.sqlite_blocks import (
    Block,
    ScanRequest,
    block_cells,
    describe_file_error,
    read_file_blocks,
)

CELLS_DDL = (
    "folder string, file_name string, table_name string, row_ord bigint, column_no bigint, column_name string, "
    "storage string, integer_value bigint, real_value double, text_value string"
)
_NAME_COLUMNS = ("folder", "file_name", "table_name", "column_name")
_FILTER_PREDICATES = {
    source.EqualTo: operator.eq,
    source.EqualNullSafe: operator.eq,
    source.In: lambda name, values: name in values,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


class _SqliteDirReader(source.DataSourceReader):
    def __init__(self, options: dict):
        if (errors := options.get("errors", "skip")) not in ("skip", "fail"):
            raise ValueError(f"errors must be 'skip' or 'fail', not {errors!r}")
        path = options["path"]
        self._tree = FolderTree(
            path if ":/" in path else f"file:{os.path.abspath(path)}", DATABASE_SUFFIXES
        )
        self._outputs = (
            json.loads(options["outputs"]) if "outputs" in options else OUTPUT_DATABASES
        )
        self._fails = errors == "fail"
        self._mount = options["mountdir"]
        self._tasks = options["tasks"]
        self._task_bytes = options["task_bytes"]
        self._takes_filters = options.get("pushdown", "false").lower() == "true"
        self._filters: list[tuple[source.Filter, bool]] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        """Record supported filters on name columns. Spark reapplies all filters, which is cheap and handles nulls."""
        for condition in filters:
            predicate, expected = (
                (condition.child, False)
                if isinstance(condition, source.Not)
                else (condition, True)
            )
            if (
                self._takes_filters
                and type(predicate) in _FILTER_PREDICATES
                and predicate.attribute[0] in _NAME_COLUMNS
            ):
                self._filters.append((predicate, expected))
        return filters

    def _passes(self, column: str, name: str) -> bool:
        column_filters = (
            (predicate, expected)
            for predicate, expected in self._filters
            if predicate.attribute[0] == column
        )
        return all(
            _FILTER_PREDICATES[type(predicate)](name, predicate.value) == expected
            for predicate, expected in column_filters
        )

    def partitions(self) -> Sequence[source.InputPartition]:
        db_files = []
        for folder, files in self._tree.walk():
            sizes = (
                {file.base_name: file.size for file in files}
                if self._passes("folder", folder)
                else {}
            )
            for name, size in sizes.items():
                if (
                    name.endswith(".db")
                    and name not in self._outputs
                    and self._passes("file_name", name)
                ):
                    db_files.append(
                        (
                            size,
                            folder,
                            name,
                            any(
                                name + suffix in sizes
                                for suffix in LOG_SUFFIXES.values()
                            ),
                        )
                    )
        # Assign files round-robin in descending size order to roughly balance the partitions.
        db_files.sort(reverse=True)
        num_partitions = min(
            max(sum(size for size, *_ in db_files) // self._task_bytes, self._tasks),
            max(len(db_files), 1),
        )
        return [
            source.InputPartition(db_files[index::num_partitions])
            for index in range(num_partitions)
        ]

    def _blocks(self, path: str, is_large: bool, is_logged: bool) -> Iterator[Block]:
        request = ScanRequest(
            lambda table: self._passes("table_name", table),
            "rows",
            lambda column: self._passes("column_name", column),
            block_cells=BLOCK_CELLS,
        )
        try:
            with committed_file(
                self._tree.filesystem, path, self._mount, is_large, is_logged
            ) as snapshot:
                yield from read_file_blocks(*snapshot, request)
        except (
            sqlite3.DatabaseError,
            UnicodeDecodeError,
            *FILE_ACCESS_ERRORS,
        ) as error:
            yield Block(error=describe_file_error(error))

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        for size, folder, name, is_logged in partition.value:
            for block in self._blocks(
                join(self._tree.top, folder, name), size > self._task_bytes, is_logged
            ):
                if block.error and self._fails:
                    raise UnreadableSourceError.naming(
                        folder, name, block.table_name, block.error
                    )
                if block.rows:
                    cell_count, metadata = len(block.rows) * len(block.columns), zip(
                        _NAME_COLUMNS, (folder, name, block.table_name)
                    )
                    yield pa.record_batch(
                        {key: pa.repeat(value, cell_count) for key, value in metadata}
                        | block_cells(block)
                    )


def register(spark: SparkSession) -> None:
    """Register the ``sqlite_dir`` data source, using the session's mounted folder and split size."""
    default_options = {
        "mountdir": mounted_folder(spark),
        "tasks": spark.sparkContext.defaultParallelism,
        "task_bytes": get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"),
    }

    class SqliteDir(source.DataSource):
        @classmethod
        def name(cls) -> str:
            return "sqlite_dir"

        def schema(self) -> str:
            return CELLS_DDL

        def reader(self, schema: StructType) -> source.DataSourceReader:
            return _SqliteDirReader(default_options | dict(self.options))

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    register_data_source(spark, SqliteDir)


def read_cells(
    spark: SparkSession, path: str, where: Column | str = "true", **options: str
) -> DataFrame:
    """Read the cells under ``path``, pushing down the ``where`` filter. The result is safe to query repeatedly."""
    register(spark)
    cells_df = (
        spark.read.format("sqlite_dir")
        .options(pushdown=True, **options)
        .load(paths.qualify_path(spark, path))
    )
    # Spark cannot push later filters past a nondeterministic predicate, so all scans get the same filters.
    return cells_df.filter(where).filter("spark_partition_id() >= 0")
