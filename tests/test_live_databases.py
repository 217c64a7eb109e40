"""Tests for streaming envelopes over databases that are modified, deleted or written through a WAL."""

import random
import sqlite3
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loadcrest.layouts import Conventions
from loadcrest.plans.streams import stream_database_drop_folder, stream_live_databases
from loadcrest.runtime.shared import MOUNT_SETTING
from loadcrest.sinks.store import Store
from loadcrest.streaming.databases import track_databases, watch_databases
from loadcrest.streaming.runner import await_queries
from tests.models import databases as model
from tests.support import (
    assert_rows,
    make_wal_database,
    make_database,
    make_dataset,
    make_folder,
    settings,
    write_rows,
)


def solved(values: dict[int, float], kind: int = 1) -> bytes:
    elements = [["elemId", "elemType"], *([elem_id, kind] for elem_id in values)]
    return make_database(
        {"Elements": elements, "T": [["elemId", "As1Ti"], *values.items()]}
    )


def last_changes(store: Store):
    return (
        store.read("changes")
        .filter(f"step_no = {store.steps()['step']}")
        .select("folder", "file_name", "change")
    )


def test_maxima_can_decrease_and_mismatches_exclude_folder_until_resolved(
    spark, tmp_path
):
    folder = tmp_path / "in"
    store = Store(spark, tmp_path / "out")

    def refresh_envelope(files: dict[str, bytes]):
        envelope_df = stream_live_databases(
            spark, make_folder(folder, files), store.root, batches=1
        )
        return envelope_df.select("folder", "elem_id", "file_count", "as1ti")

    initial_files = {
        "x/a.db": solved({1: 5.0, 2: 1.0}),
        "x/_b.db": solved({1: 9.0}),
        "y/a.db": solved({1: 3.0}),
    }
    assert_rows(
        refresh_envelope(initial_files),
        [("x", 1, 2, 9), ("x", 2, 1, 1), ("y", 1, 1, 3)],
    )

    assert_rows(
        refresh_envelope(
            {"x/_b.db": solved({1: 2.0}), "x/c.db": solved({1: 7.0}, kind=2)}
        ),
        [("y", 1, 1, 3)],
    )
    assert_rows(
        store.read("mismatches").select("folder", "elem_id", "file_name"),
        [("x", 1, "c.db")],
    )
    assert_rows(last_changes(store), [("x", "_b.db", "changed"), ("x", "c.db", "new")])

    for name in ("x/c.db", "y/a.db"):
        (folder / name).unlink()
    (folder / "y").rmdir()
    assert_rows(
        refresh_envelope({"x/cut.db": solved({1: 99.0})[:-9]}),
        [("x", 1, 2, 5), ("x", 2, 1, 1)],
    )
    assert store.read("mismatches").isEmpty() and store.read("shares").count() == 3
    assert_rows(
        last_changes(store),
        [("x", "c.db", "vanished"), ("y", "a.db", "vanished"), ("x", "cut.db", "new")],
    )
    assert_rows(
        store.read("skipped").select("file_name", "reason"),
        [("cut.db", "unreadable_file")],
    )
    assert not (tmp_path / "out" / "arrivals").exists()


def test_running_query_reads_wal_of_active_solver(spark, tmp_path):
    store = Store(spark, tmp_path / "out")
    source = make_folder(tmp_path / "in", {"a.db": solved({1: 5.0})})
    (query,) = track_databases(
        watch_databases(store, source), store, every="200 milliseconds"
    )
    try:
        with closing(
            sqlite3.connect(f"{source}/a.db", isolation_level=None)
        ) as connection:
            query.processAllAvailable()
            connection.executescript(
                "PRAGMA journal_mode = WAL; UPDATE T SET As1Ti = 4; BEGIN; UPDATE T SET As1Ti = 99"
            )
            original_contents = {
                path: path.read_bytes() for path in Path(source).iterdir()
            }
            while not store.done("step", 2):
                query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(store.read("envelope").select("file_count", "as1ti"), [(1, 4)])
            assert {
                path: path.read_bytes() for path in Path(source).iterdir()
            } == original_contents
    finally:
        query.stop()


def test_restart_processes_only_files_changed_since_crash(spark, tmp_path, monkeypatch):
    store = Store(spark, tmp_path / "out")
    original_publish = Store.publish

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("made-up crash")

    wal_db_files = make_wal_database(
        tmp_path / "live", "INSERT INTO T VALUES (1, 2, 99.0)"
    )
    source = make_folder(
        tmp_path / "in",
        {
            "a.db": wal_db_files["a.db"],
            "b.db": solved({1: 7.0}),
            "c.db": solved({2: 1.0}),
        },
    )
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patcher.setattr(Store, "publish", publish_and_crash)
        stream_database_drop_folder(spark, source, store.root, batches=1)
    make_folder(
        source, {"a.db-wal": wal_db_files["a.db-wal"], "later/a.db": solved({1: 3.0})}
    )
    Path(source, "c.db").unlink()
    envelope_df = stream_database_drop_folder(spark, source, store.root).select(
        "folder", "elem_id", "file_count", "as1ti"
    )
    assert_rows(envelope_df, [("", 1, 2, 99), ("", 2, 1, 1), ("later", 1, 1, 3)])
    assert_rows(
        last_changes(store),
        [("", "a.db", "changed"), ("", "c.db", "vanished"), ("later", "a.db", "new")],
    )


def test_table_source_applies_later_wal_and_ignores_stale_redelivery(spark, tmp_path):
    main_db, wal = make_wal_database(
        tmp_path / "live", "UPDATE T SET As1Ti = 2"
    ).values()
    store = Store(spark, tmp_path / "out")
    deliveries = [
        [("a.db", 2, main_db)] * 2,
        [("a.db-wal", 3, wal)],
        [("a.db", 1, solved({1: 99.0})), ("a.db", 2, main_db)],
    ]
    for batch_id, (files, expected) in enumerate(zip(deliveries, (5, 2, 2))):
        rows = [
            {
                "folder": "x",
                "file_name": n,
                "modified_at": datetime(2024, 1, d),
                "content": c,
            }
            for n, d, c in files
        ]
        write_rows(
            tmp_path / "in" / "issue_files.parquet" / f"{batch_id}.parquet",
            "issue_files",
            rows,
        )
        envelope_df = stream_live_databases(spark, tmp_path / "in", store.root)
        assert_rows(envelope_df.select("file_count", "as1ti"), [(1, expected)])
    assert store.steps()["step"] == 2


def test_incremental_result_matches_full_rebuild_after_random_table_overwrites(
    spark, tmp_path
):
    rng, files = random.Random(7), {}

    def make_random_database() -> bytes:
        elements = [
            [n, 2 if n % 2 or rng.random() < 0.04 else 1]
            for n in rng.sample(range(6), 3)
        ]
        results = [
            [rng.randrange(7), *rng.choices([None, "n/a", -1.0, 2, 3.5, 8.0], k=3)]
            for _ in range(5)
        ]
        header = ["elemId", "As1Ti", "Asw1i", "Asw2i"]
        return make_database(
            {"Elements": [["elemId", "elemType"], *elements], "T": [header, *results]}
        )

    for batch_id in range(3):
        files = {name: content for name, content in files.items() if rng.random() < 0.8}
        files |= {
            (f"f{rng.randrange(25)}", f"{rng.randrange(4)}.db"): make_random_database()
            for _ in range(45)
        }
        rows = [
            {"folder": folder, "file_name": name, "content": content}
            for (folder, name), content in files.items()
        ]
        envelope_df = stream_live_databases(
            spark, make_dataset(tmp_path, issue_files=rows), tmp_path / "out", batches=1
        )
        assert_rows(
            envelope_df,
            model.stream_live_databases(
                make_dataset(tmp_path / str(batch_id), issue_files=rows)
            ),
        )


def test_supports_custom_naming_conventions_on_object_store(
    spark, tmp_path, object_store
):
    conventions = Conventions(
        "bar", "case", "kind", "Parts", envelope_file="max.db", shell_type="S"
    )
    conventions = conventions._replace(shear_pairs=("Sw1i+Sw2i",))
    run_db = make_database(
        {
            "Parts": [["bar", "kind"], [7, "S"]],
            "T": [["bar", "Sw1i", "Sw2i"], [7, 8, 1], [7, 3, 7]],
        }
    )
    envelope_df = stream_live_databases(
        spark,
        make_folder(tmp_path, {"run.db": run_db, "max.db": run_db}),
        names=conventions,
    )
    assert_rows(
        envelope_df.select("elem_id", "file_count", "sw1i", "shear_sum_sw1i"),
        [(7, 1, 8, 10)],
    )


def test_large_sources_and_multi_range_tables_leave_no_temp_files_on_mount(
    spark, tmp_path
):
    mount = tmp_path / "mount"
    values = {elem_id: elem_id / 7 for elem_id in range(1, 900)}
    wal_db_files = make_wal_database(
        tmp_path / "live",
        "UPDATE T SET As1Ti = 4",
        "CREATE TABLE Long AS SELECT zeroblob(20000)",
    )
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "16kb", MOUNT_SETTING: str(mount)}
    ):
        for files in (
            wal_db_files | {"b.db": solved(values | {1: 99.0})},
            {"b.db": solved(values)},
        ):
            envelope_df = stream_live_databases(
                spark, make_folder(tmp_path / "in", files), tmp_path / "out", batches=1
            )
    assert_rows(envelope_df.select("elem_id", "as1ti"), (values | {1: 4.0}).items())
    assert not any(mount.iterdir())


def test_long_running_stream_deletes_superseded_partial_envelopes(spark, tmp_path):
    store = Store(spark, tmp_path / "out", compact_after=1)
    for values in ({1: 9.0, 2: 9.0}, {1: 2.0}):
        source = make_folder(tmp_path / "in", {"a.db": solved(values)})
        await_queries(track_databases(watch_databases(store, source), store))
    assert_rows(store.read("envelope").select("elem_id", "as1ti"), [(1, 2)])
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{store.root}/shares"
    )
    assert_rows(on_disk_df.select("elem_id", "as1ti"), [(1, 2)])


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert stream_live_databases(spark, tmp_path).isEmpty()
    with pytest.raises(FileNotFoundError):
        stream_live_databases(spark, tmp_path / "missing")
