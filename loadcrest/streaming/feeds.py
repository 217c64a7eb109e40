"""Change feeds for mutable files, stored either in a folder or as the rows of a file table.

The stream carries only names and versions. Each batch is compared with the stored ``files`` table, and only the
changed files are read, in place. Their versions are committed together with all output derived from them, so
replaying a batch after a restart is a no-op.

A file may have *companions*: sidecar files with the same name plus a suffix, such as a database's logs. A file and its
companions are tracked as one row:

===========  ===========================================================================================
own          the file's ``version`` and, in a table, the Parquet ``part`` that holds it; null if absent
<role>       the same for its companion in each role
change       'new', 'changed' or 'vanished'; null if only a companion has been seen
===========  ===========================================================================================
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcrest.functions.names import join_folder_path, strip_suffix
from loadcrest.layouts import FILE_KEY
from loadcrest.operators.skew import skew_aware_join
from loadcrest.runtime import paths
from loadcrest.runtime.session import no_rows
from loadcrest.runtime.shared import checkpoint
from loadcrest.sinks.store import TableChange, Store, append, upsert
from loadcrest.sources.database_files import fetch_committed, recover_databases
from loadcrest.sources.folder_tree import FolderTree
from loadcrest.sources.folders import fetch_files
from loadcrest.sources.live_folder import folder_shard, watch_folder
from loadcrest.sources.tables import SCHEMAS, as_file_source, table_path
from loadcrest.sources.text_pieces import get_chunk_size_bytes
from loadcrest.streaming.runner import start_foreach_batch
from loadcrest.streaming.sources import get_max_batch_bytes, watch_parquet

_FILE_KEY_COLUMNS = list(FILE_KEY)
_VERSION_DDL = "struct<modified_at: timestamp_ntz, size_bytes: bigint, is_finished: boolean, checksum: bigint>"
_STATE_DDL = f"struct<delivery: int, version: {_VERSION_DDL}, part: string>"
_ARRIVAL_DDL = f"folder string, file_name string, state {_STATE_DDL}"
_ROW_VERSION_EXPR = f"cast(struct(modified_at, octet_length(content), is_finished, crc32(content)) AS {_VERSION_DDL})"


class FileKind(NamedTuple):
    """The files to watch: their dataset table, file suffix, companion suffixes by role, and a file name predicate."""

    table: str
    suffix: str
    companions: Mapping[str, str]
    is_wanted: Callable[[Column], Column]


class Feed(ABC):
    """A metadata ``stream`` for one kind of file and its companions, with methods to read their content."""

    stream: DataFrame
    # Minimum number of steps to split the first batch into.
    first_steps = 1

    def __init__(self, kind: FileKind):
        self._is_wanted = kind.is_wanted
        self._companions = kind.companions
        self.roles = ("own", *kind.companions)
        self.is_paired = F.coalesce(*kind.companions).isNotNull()

    @abstractmethod
    def _compared(self, batch: DataFrame, known_files: DataFrame) -> DataFrame:
        """Return a batch's new files and the ``known_files`` it affects, with their current states."""

    @abstractmethod
    def committed_files(self, changed: DataFrame, scratch: str | None) -> DataFrame:
        """Read changed databases in a committed state, treating their companions as their logs.

        Large databases are copied to the mounted folder ``scratch``.
        """

    @abstractmethod
    def whole_lines(self, ranges: DataFrame) -> DataFrame:
        """Read changed files from byte ``start``, which must begin a line, up to ``stop``, in one or more chunks.

        :returns: folder, file_name, a ``place`` that orders the chunks, and binary ``content``, null if unreadable.
        """

    def changes(self, batch: DataFrame, known_files: DataFrame) -> DataFrame:
        """Return the files whose version, or a companion's version, differs from that in ``known_files``."""
        previous = known_files.withColumnsRenamed(
            {role: f"{role}_before" for role in self.roles}
        )
        is_changed = " OR ".join(
            f"NOT {role}.version <=> {role}_before.version" for role in self.roles
        )
        change_expr = "nvl2(own, nvl2(own_before, 'changed', 'new'), nvl2(own_before, 'vanished', NULL)) AS change"
        return (
            self._compared(batch, previous)
            .filter(is_changed)
            .selectExpr(*FILE_KEY, *self.roles, change_expr)
        )

    def _paired(self, states: DataFrame) -> DataFrame:
        """Return one row per watched file, with its latest ``state`` and those of its companions."""
        name, state = F.col("file_name"), F.col("state")
        primary_name = strip_suffix(name, *self._companions.values())
        grouped = states.groupBy("folder", primary_name.alias("file_name")).agg(
            F.max(F.when(name == primary_name, state)).alias("own"),
            *(
                F.max(F.when(name.endswith(suffix), state)).alias(role)
                for role, suffix in self._companions.items()
            ),
        )
        return grouped.filter(self._is_wanted(name))


class FolderFeed(Feed):
    """A feed of the files in a folder tree, which is never modified."""

    def __init__(self, spark: SparkSession, path: str, kind: FileKind, steps: int):
        super().__init__(kind)
        uri = paths.qualify_path(spark, path)
        suffixes = [kind.suffix + suffix for suffix in ("", *kind.companions.values())]
        self._root = FolderTree(uri, suffixes).root
        self.stream = watch_folder(spark, uri, suffixes)
        self.first_steps = steps

    def _compared(self, batch: DataFrame, known_files: DataFrame) -> DataFrame:
        listing = checkpoint(batch)
        shards = [
            shard
            for (shard,) in listing.filter("folder IS NULL").select("shard").collect()
        ]
        state = F.expr(
            f"cast(struct(0, struct(modified_at, size_bytes, NULL, NULL), NULL) AS {_STATE_DDL})"
        )
        current = self._paired(
            listing.filter("folder IS NOT NULL").withColumn("state", state)
        )
        return known_files.filter(folder_shard(F.col("folder")).isin(shards)).join(
            current, _FILE_KEY_COLUMNS, "full"
        )

    @staticmethod
    def _located(files: DataFrame, *extra_columns: Column) -> DataFrame:
        path = join_folder_path(F.col("folder"), F.col("file_name")).alias("path")
        return files.select(*FILE_KEY, "own.version.size_bytes", path, *extra_columns)

    def committed_files(self, changed: DataFrame, scratch: str | None) -> DataFrame:
        log_bytes = F.expr(
            " + ".join(
                f"nvl({role}.version.size_bytes, 0)" for role in self._companions
            )
        )
        listing = self._located(
            changed, F.when(self.is_paired, log_bytes).alias("log_bytes")
        )
        return fetch_committed(listing, self._root, scratch)

    def whole_lines(self, ranges: DataFrame) -> DataFrame:
        chunk_size = get_chunk_size_bytes(ranges.sparkSession)
        spans = f"transform(sequence(start, stop - 1, {chunk_size}), at -> array(at, least(at + {chunk_size}, stop)))"
        chunks = fetch_files(
            self._located(ranges, F.expr(f"explode({spans}) AS span")), self._root
        )
        return chunks.selectExpr(*FILE_KEY, "span[0] AS place", "content")


class TableFeed(Feed):
    """A feed of the rows in a dataset's file table. The optional ``is_finished`` column is part of the version.

    A table stored as a folder of Parquet files is append-only, and the latest row for each file is used regardless of
    arrival order. A table stored as a single Parquet file is a full snapshot: whenever it has been replaced, the names
    of the changed files are streamed through the store's ``arrivals``.
    """

    def __init__(self, store: Store, path: str, kind: FileKind, batches: int):
        super().__init__(kind)
        spark = store.spark
        self._schema = f"{SCHEMAS[kind.table]}, is_finished boolean"
        if version := paths.get_file_version(spark, path):
            arrivals_path = f"{store.root}/arrivals/{kind.table}.names"
            step = f"{kind.table} {version}"
            published = {
                name: step_no
                for name, step_no in store.steps().items()
                if name.startswith(f"{kind.table} ")
            }
            if max(published, key=published.get, default=None) != step:
                self._deliver(self._read(spark, [path]), arrivals_path, batches)
                store.publish(step, max(published.values(), default=0) + 1)
            reader = spark.readStream.schema(_ARRIVAL_DDL).option(
                "maxFilesPerTrigger", 1
            )
            self.stream = reader.parquet(paths.as_pattern(arrivals_path))
        else:
            batch_bytes = paths.get_total_bytes(spark, path) / batches
            self.stream = self._states(
                watch_parquet(spark, path, self._schema, batch_bytes)
            )

    def _read(self, spark: SparkSession, part_paths: list[str]) -> DataFrame:
        return spark.read.schema(self._schema).parquet(
            *map(paths.as_pattern, part_paths)
        )

    @staticmethod
    def _states(rows: DataFrame, delivery_no: int = 0) -> DataFrame:
        state = f"cast(struct({delivery_no}, {_ROW_VERSION_EXPR}, _metadata.file_path) AS {_STATE_DDL})"
        return rows.selectExpr(*FILE_KEY, f"{state} AS state")

    def _deliver(self, rows: DataFrame, arrivals_path: str, batches: int) -> None:
        """Append the states changed since the last delivery, one file per batch. Deleted files get a null version."""
        spark = rows.sparkSession
        previous = no_rows(rows.sparkSession, _ARRIVAL_DDL)
        if paths.exists(spark, arrivals_path):
            previous = spark.read.schema(_ARRIVAL_DDL).parquet(
                paths.as_pattern(arrivals_path)
            )
        delivery_no = previous.selectExpr("nvl(max(state.delivery), 0) + 1").first()[0]
        current = self._states(rows, delivery_no)
        latest = previous.groupBy(*FILE_KEY).agg(F.max("state").alias("latest"))
        joined = (
            current.groupBy(*FILE_KEY)
            .agg(F.max("state").alias("state"))
            .join(latest, _FILE_KEY_COLUMNS, "full")
        )
        updates = checkpoint(
            joined.filter("NOT state.version <=> latest.version").selectExpr(
                *FILE_KEY,
                f"nvl(state, cast(struct({delivery_no}, NULL, NULL) AS {_STATE_DDL})) AS state",
            )
        )
        total_bytes = updates.selectExpr(
            "nvl(sum(state.version.size_bytes), 0)"
        ).first()[0]
        batches = max(batches, math.ceil(total_bytes / get_max_batch_bytes(spark)))
        updates.repartition(batches, *FILE_KEY).write.parquet(
            arrivals_path, mode="append"
        )

    def _compared(self, batch: DataFrame, known_files: DataFrame) -> DataFrame:
        latest = {role: F.greatest(role, f"{role}_before") for role in self.roles}
        current = {
            role: F.when(state["version"].isNotNull(), state)
            for role, state in latest.items()
        }
        return known_files.join(
            self._paired(batch), _FILE_KEY_COLUMNS, "right"
        ).withColumns(current)

    def _with_content(self, files: DataFrame) -> DataFrame:
        """Read file content in place. One row per file is selected first, so deduplication shuffles no content."""
        # The stream has already listed these Parquet files.
        part_paths = [
            unquote(part) for (part,) in files.select("own.part").distinct().collect()
        ]
        if not part_paths:
            return files.withColumn("content", F.lit(None).cast("binary"))
        location_columns = {
            "part": F.col("_metadata.file_path"),
            "row_index": F.col("_metadata.row_index"),
        }
        rows = self._read(files.sparkSession, part_paths).withColumns(location_columns)
        join_keys = [*FILE_KEY, "part", "version"]
        versions = rows.selectExpr(
            *FILE_KEY, *location_columns, f"{_ROW_VERSION_EXPR} AS version"
        )
        deduplicated = versions.groupBy(*join_keys).agg(
            F.min("row_index").alias("row_index")
        )
        locations = (
            files.select("*", "own.part", "own.version")
            .join(deduplicated, join_keys)
            .drop("version")
        )
        contents = rows.select(*location_columns, F.col("content").cast("binary"))
        return skew_aware_join(contents, locations, list(location_columns)).drop(
            *location_columns
        )

    def _unpaired(self, changed: DataFrame) -> DataFrame:
        role_structs = (
            F.struct(
                F.concat("file_name", F.lit(suffix)).alias("file_name"),
                F.col(role).alias("own"),
            )
            for role, suffix in {"own": "", **self._companions}.items()
        )
        exploded = changed.select(
            "folder",
            F.inline(F.array(*role_structs)),
            self.is_paired.alias("is_paired"),
        )
        return exploded.filter("own IS NOT NULL")

    def committed_files(self, changed: DataFrame, scratch: str | None) -> DataFrame:
        listing, load = as_file_source(
            self._with_content(self._unpaired(changed)).drop("own")
        )
        if changed.filter(self.is_paired).isEmpty():
            return load(listing)
        paired = listing.filter("is_paired")
        is_log = ~F.col("file_name").endswith(".db")
        recovered = recover_databases(
            load(paired.filter(~is_log)), load(paired.filter(is_log)), scratch
        )
        return load(listing.filter("NOT is_paired")).unionByName(
            recovered, allowMissingColumns=True
        )

    def whole_lines(self, ranges: DataFrame) -> DataFrame:
        files = self._with_content(ranges.select(*FILE_KEY, "own", "start", "stop"))
        chunk_expr = "substring(content, int(start) + 1, int(stop - start)) AS content"
        return files.selectExpr(*FILE_KEY, "start AS place", chunk_expr)


def open_feed(store: Store, source: str, kind: FileKind, batches: int = 1) -> Feed:
    """Watch the dataset's file table for ``kind`` if ``source`` has one, otherwise the files in that folder."""
    if paths.exists(store.spark, path := table_path(source, kind.table)):
        return TableFeed(store, path, kind, batches)
    return FolderFeed(store.spark, source, kind, batches)


def process_file_changes(
    feed: Feed,
    store: Store,
    build_table_changes: Callable[[DataFrame], dict[str, TableChange]],
    every: str | None = None,
) -> list[StreamingQuery]:
    """Publish the result of ``build_table_changes`` for each batch's changed files, in steps of bounded byte size.

    Maintains the ``files`` table and appends detected changes to ``changes``, numbered by ``step_no``.
    """
    files_ddl = ", ".join(
        [
            "folder string, file_name string",
            *(f"{role} {_STATE_DDL}" for role in feed.roles),
        ]
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        is_first = "files" not in store
        changed = checkpoint(
            feed.changes(
                batch,
                no_rows(store.spark, files_ddl) if is_first else store.read("files"),
            )
        )
        size_expr = " + ".join(
            f"nvl(sum({role}.version.size_bytes), 0)" for role in feed.roles
        )
        file_count, total_bytes = changed.selectExpr("count(*)", size_expr).first()
        steps = max(
            math.ceil(total_bytes / get_max_batch_bytes(store.spark)),
            feed.first_steps if is_first else 1,
        )
        # The first batch creates the tables, even if it has no files.
        steps = min(steps, max(file_count, int(is_first)))
        for step in range(steps):
            step_files = changed.filter(F.pmod(F.hash(*FILE_KEY), steps) == step)
            step_no = store.steps().get("step", 0) + 1
            change_log = step_files.filter("change IS NOT NULL").selectExpr(
                f"{step_no}L AS step_no", *FILE_KEY, "change"
            )
            files = upsert(
                step_files.filter(F.coalesce(*feed.roles).isNotNull()).drop("change"),
                FILE_KEY,
                retired=step_files,
            )
            store.discard_superseded()
            store.publish(
                "step",
                step_no,
                **build_table_changes(step_files),
                files=files,
                changes=append(change_log),
            )
        # A long-running query defers cleanup to its next step, so readers can finish with the version they opened.
        if not every:
            store.discard_superseded()

    return [start_foreach_batch(feed.stream, store, "files", process_batch, every)]
