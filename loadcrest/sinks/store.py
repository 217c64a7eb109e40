"""A job's output store: Parquet tables and folders of files that are committed together atomically.

Plain ``mode("overwrite")`` deletes the old output before the new one exists, so an interrupted job loses both.
Here new data is always written to a new folder, and a small versioned manifest, written last, lists the folders
of each table. Folders not referenced by the latest manifest belong to earlier versions and can be expired.

    store = Store(spark, "s3a://results/tower")
    store.publish(envelope=replace(envelope), rejects=append(rejects))
    store.read("envelope")
"""

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadcrest.errors import ConcurrentWriteError
from loadcrest.functions.columns import build_column_exprs, sql_literal
from loadcrest.runtime import paths
from loadcrest.runtime.session import get_conf_bytes, run_concurrently
from loadcrest.runtime.shared import new_shared_path
from loadcrest.sinks.key_ranges import KeyedTable, scan_folders


@dataclass(frozen=True)
class StagedRows:
    """Rows that are written but not yet published. ``path`` is None if there were none."""

    path: str | None
    schema: StructType


@dataclass(frozen=True)
class TableChange:
    """A table change for ``Store.publish`` to apply, created by ``replace``, ``append``, ``upsert`` or ``files``."""

    content: DataFrame | StagedRows | Callable[[str], DataFrame | None]
    keeps_old_rows: bool = False
    keys: Sequence[str] = ()
    retired: DataFrame | None = None


def replace(rows: DataFrame | StagedRows) -> TableChange:
    """Overwrite the table with ``rows``."""
    return TableChange(rows)


def append(rows: DataFrame | StagedRows) -> TableChange:
    """Append ``rows`` to the table, creating it if it does not exist."""
    return TableChange(rows, keeps_old_rows=True)


def upsert(
    rows: DataFrame | StagedRows, keys: Sequence[str], retired: DataFrame | None = None
) -> TableChange:
    """Upsert ``rows``, replacing existing rows with the same non-null keys. Only the delta is written.

    ``retired`` explicitly lists the superseded keys, without duplicates. Pass it to delete keys that have no new row,
    or when a key matches multiple rows. Rows whose key it omits are appended to the existing rows.
    """
    return TableChange(rows, True, list(keys), retired)


def files(write_fn: Callable[[str], DataFrame | None]) -> TableChange:
    """Replace a folder of files with the output of ``write_fn(folder)``. Any listing it returns becomes the table."""
    return TableChange(write_fn)


class Store:
    """Single-writer store for a job's outputs. ``root`` defaults to a new path in the shared folder."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, compact_after: int = 16
    ):
        self.spark = spark
        self.root = paths.qualify_path(spark, root or new_shared_path(spark, "output"))
        self._compact_after = compact_after
        self._made = set()
        self._lock = threading.RLock()
        self._version = 0
        self._manifest = {"steps": {}, "tables": {}}

    def __contains__(self, name: str) -> bool:
        return name in self._current()["tables"]

    def names(self) -> list[str]:
        """Return the names of the published tables and folders."""
        return list(self._current()["tables"])

    def done(self, step: str, number: int = 0) -> bool:
        """Return whether ``step`` has been published with this sequence number or a higher one."""
        return self.steps().get(step, -1) >= number

    def steps(self) -> dict[str, int]:
        """Return the latest sequence number of each published step."""
        return dict(self._current()["steps"])

    def has_ranges(self, name: str) -> bool:
        """Return whether a keyed table is range-partitioned, which happens once it exceeds one input split."""
        return "ranges" in self._entry(name)

    def folder(self, name: str) -> str | None:
        """Return the current path of a folder of files or, for a table, of its latest change's Parquet files, if any."""
        entry = self._entry(name)
        path = entry.get("folder") or (entry["parts"] or entry["ranges"])[-1]["rows"]
        return path and f"{self.root}/{path}"

    def read(self, table: str | StagedRows, near: DataFrame | None = None) -> DataFrame:
        """Read a table's current snapshot, or staged rows. Later publishes do not affect the result.

        Pass keys or their leading columns as ``near`` to prune ranges that contain none of them.
        """
        if isinstance(table, StagedRows):
            return self._scan(table.schema, [table.path])
        return KeyedTable(self.spark, self.root, self._entry(table)).rows(near)

    def stage(self, name: str, rows: DataFrame) -> StagedRows:
        """Write rows for later publishing, so that the job can reuse them without recomputation."""
        path = self._new_path(name)
        rows.write.parquet(f"{self.root}/{path}")
        return StagedRows(path, rows.schema)

    def stage_split(
        self, rows: DataFrame, /, **tables: tuple[Column, Sequence[str]]
    ) -> list[StagedRows]:
        """Stage several tables in one pass over ``rows``, each given as (filter condition, columns)."""
        path = self._new_path("+".join(tables))
        targets = F.array(
            *(F.when(condition, name) for name, (condition, _) in tables.items())
        )
        select_exprs = []
        for column in rows.columns:
            if table_literals := [
                sql_literal(name)
                for name, (_, columns) in tables.items()
                if column in columns
            ]:
                select_exprs += build_column_exprs(
                    f"if(part IN ({', '.join(table_literals)}), {{0}}, NULL)", [column]
                )
        routed_df = (
            rows.withColumn("part", F.explode(targets))
            .filter("part IS NOT NULL")
            .select("part", *select_exprs)
        )
        routed_df.write.partitionBy("part").parquet(f"{self.root}/{path}")
        staged = []
        for name, (_, columns) in tables.items():
            has_rows = paths.exists(self.spark, f"{self.root}/{path}/part={name}")
            schema = StructType([rows.schema[column] for column in columns])
            staged.append(
                StagedRows(f"{path}/part={name}" if has_rows else None, schema)
            )
        return staged

    def publish(
        self, step: str | None = None, number: int = 0, /, **changes: TableChange
    ) -> None:
        """Write all changes concurrently, then commit them atomically.

        Passing a ``step`` makes the call idempotent: repeating a published step is a no-op.
        """
        if step and self.done(step, number):
            return
        entries = run_concurrently(
            self.spark, *(partial(self._write, *change) for change in changes.items())
        )
        with self._lock:
            current = self._current()
            manifest = {
                "steps": current["steps"] | ({step: number} if step else {}),
                "tables": current["tables"] | dict(zip(changes, entries)),
            }
            version = self._version + 1
            if not paths.create_small_file(
                self.spark, self._manifest_path(version), json.dumps(manifest)
            ):
                raise ConcurrentWriteError(f"Another job is publishing to {self.root}.")
            self._version, self._manifest = version, manifest

    def discard_superseded(self) -> None:
        """Delete unreferenced folders written by this instance. Do not call while staged rows are unpublished."""
        tables = self._current()["tables"].values()
        entries = (
            entry
            for table in tables
            for entry in (table, *table.get("parts", ()), *table.get("ranges", ()))
        )
        referenced_paths = filter(
            None,
            (
                entry.get(key)
                for entry in entries
                for key in ("folder", "rows", "retired")
            ),
        )
        for path in self._made - {
            "/".join(path.split("/")[:2]) for path in referenced_paths
        }:
            paths.remove_folder(self.spark, f"{self.root}/{path}")
            self._made.remove(path)

    def _write(self, name: str, change: TableChange) -> dict:
        """Write one change and return the table's new manifest entry."""
        entry, content = {}, change.content
        if callable(content):
            entry["folder"] = self._new_path(name)
            content = content(f"{self.root}/{entry['folder']}")
            if content is None:
                return entry
            name += ".listing"
        if change.keeps_old_rows:
            entry |= self._current()["tables"].get(name, {})
        parts = entry.get("parts", [])
        staged = (
            content if isinstance(content, StagedRows) else self.stage(name, content)
        )
        entry |= {"schema": staged.schema.jsonValue(), "keys": list(change.keys)}
        if not change.keys:
            return entry | {"parts": self._appended(name, parts, staged)}
        tombstones = staged
        if "parts" in entry and change.retired is not None:
            tombstones = self.stage(
                f"{name}.retired", change.retired.select(*change.keys)
            )
        entry["parts"] = [*parts, {"rows": staged.path, "retired": tombstones.path}]
        table = KeyedTable(self.spark, self.root, entry)
        range_bytes = get_conf_bytes(self.spark, "spark.sql.files.maxPartitionBytes")
        if (
            len(parts) >= self._compact_after
            or "ranges" not in entry
            and table.waiting_bytes() > range_bytes
        ):
            entry |= table.folded(partial(self._new_path, name), range_bytes)
        return entry

    def _appended(
        self, name: str, parts: list[dict], staged: StagedRows, level: int = 0
    ) -> list[dict]:
        """Return ``parts`` plus the staged part, unless it is empty. Tiered compaction limits write amplification."""
        if parts and self.read(staged).isEmpty():
            return parts
        same_level_paths = [
            part["rows"] for part in parts if part.get("level", 0) == level
        ]
        if not same_level_paths or len(same_level_paths) + 1 < self._compact_after:
            return [*parts, {"rows": staged.path, "level": level}]
        compacted = self.stage(
            name, self._scan(staged.schema, [*same_level_paths, staged.path])
        )
        return self._appended(
            name, parts[: -len(same_level_paths)], compacted, level + 1
        )

    def _scan(self, schema: StructType, folders: Sequence[str | None]) -> DataFrame:
        return scan_folders(self.spark, self.root, schema, folders)

    def _new_path(self, name: str) -> str:
        self._made.add(path := f"{name}/{uuid.uuid4().hex[:16]}")
        return path

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _entry(self, name: str) -> dict:
        tables = self._current()["tables"]
        if name not in tables:
            raise FileNotFoundError(
                f"Nothing has been published as {name!r} in {self.root}."
            )
        return tables[name]

    def _current(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so exponential search finds it in a few probes."""
        with self._lock:
            latest, stride = self._version, 1
            while stride:
                found = paths.exists(self.spark, self._manifest_path(latest + stride))
                latest, stride = (
                    (latest + stride, stride * 2) if found else (latest, stride // 2)
                )
            if latest > self._version:
                self._manifest = json.loads(
                    paths.read_small_file(self.spark, self._manifest_path(latest))
                )
                self._version = latest
            return self._manifest
