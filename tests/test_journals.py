"""Tests for databases with a rollback journal, where the solver is mid-transaction or crashed before committing."""

import sqlite3
import struct
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path

import pytest

from loadcrest.plans.databases import build_envelope_database
from loadcrest.plans.delivery import consolidate_logged_databases
from loadcrest.plans.streams import stream_live_databases
from loadcrest.sinks.store import Store
from loadcrest.sources import database_files
from loadcrest.sources.sqlite_dir import read_cells
from tests.support import (
    assert_rows,
    make_wal_database,
    make_database,
    make_dataset,
    make_folder,
    settings,
)

RESULT_COUNT = 3000


@contextmanager
def solving(folder: Path, mode: str = "DELETE") -> Iterator[sqlite3.Connection]:
    """Yield a solver connection with an uncommitted update of its results from 5 to 99, partly spilled to disk."""
    results = [["elemId", "As1Ti"], *[[1, 5.0]] * RESULT_COUNT]
    make_folder(
        folder,
        {
            "a.db": make_database(
                {"Elements": [["elemId", "elemType"], [1, 1]], "T": results}
            )
        },
    )
    with closing(sqlite3.connect(folder / "a.db", isolation_level=None)) as connection:
        connection.executescript(
            f"PRAGMA journal_mode = {mode}; PRAGMA cache_size = 5; BEGIN; UPDATE T SET As1Ti = 99.0"
        )
        yield connection


def contents(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def crashed(tmp_path) -> dict[str, bytes]:
    with solving(tmp_path / "solver"):
        return contents(tmp_path / "solver")


@pytest.mark.parametrize("split_size", ["128mb", "16kb"])
def test_reads_only_committed_results_from_small_and_large_files(
    spark, tmp_path, crashed, split_size
):
    source = tmp_path / "in"
    make_folder(source / "crashed", crashed)
    make_folder(source / "journal_lost", {"a.db": crashed["a.db"]})
    wal_db_files = make_wal_database(tmp_path / "logging", "UPDATE T SET As1Ti = 7.0")
    make_folder(source / "both", wal_db_files | {"a.db-journal": bytes(512)})
    original_contents = contents(source)
    expected = [("crashed", 5), ("journal_lost", 99), ("both", 7)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        assert_rows(
            build_envelope_database(spark, source).select("folder", "as1ti"), expected
        )
        assert_rows(
            read_cells(spark, str(source)).groupBy("folder").max("real_value"), expected
        )
    assert contents(source) == original_contents


def test_streaming_envelope_increases_only_after_solver_commits(spark, tmp_path):
    def refresh_envelope():
        return stream_live_databases(
            spark, tmp_path / "in", tmp_path / "out", batches=1
        ).select("file_count", "as1ti")

    with solving(tmp_path / "in") as connection:
        assert_rows(refresh_envelope(), [(1, 5)])
        connection.execute("COMMIT")
    assert_rows(refresh_envelope(), [(1, 99)])


def test_consolidation_reports_rolled_back_rows(spark, tmp_path, crashed):
    rows = [
        {"file_name": name, "content": content} for name, content in crashed.items()
    ]
    diff_df = consolidate_logged_databases(
        spark, make_dataset(tmp_path / "in", issue_files=rows)
    )
    assert_rows(
        diff_df.select("record_text", "count_committed"),
        [("1;5.0", RESULT_COUNT), ("1;99.0", 0)],
    )


def test_inactive_journal_does_not_require_mount(spark, tmp_path, monkeypatch):
    for mode in ("PERSIST", "TRUNCATE"):
        with solving(tmp_path / mode, mode) as connection:
            connection.execute("COMMIT")
        assert (tmp_path / mode / "a.db-journal").exists()
    monkeypatch.setattr(database_files, "mounted_folder", lambda spark: None)
    assert_rows(
        build_envelope_database(spark, tmp_path).select("folder", "as1ti"),
        [("PERSIST", 99), ("TRUNCATE", 99)],
    )


def test_unverifiable_journals_are_reported_and_super_journal_is_untouched(
    spark, tmp_path, crashed
):
    super_journal_path = tmp_path / "a.db-mj0123459AB"
    super_journal_path.write_text("kept")
    # Synthetic super-journal record: page number, name, name length, name checksum and journal magic number.
    name = bytes(super_journal_path)
    journal = crashed["a.db-journal"]
    journals = {
        "spanning": journal
        + bytes(4)
        + name
        + struct.pack(">II", len(name), sum(name))
        + journal[:8]
    }
    rows = [
        {"folder": folder, "file_name": file_name, "content": content}
        for folder, journal_content in (journals | {"lost": None}).items()
        for file_name, content in (crashed | {"a.db-journal": journal_content}).items()
    ]
    store = Store(spark, tmp_path / "out")
    assert build_envelope_database(
        spark, make_dataset(tmp_path / "in", db_files=rows), store.root
    ).isEmpty()
    unreadable_df = store.read("skipped").filter(
        "reason = 'unreadable_file' AND detail LIKE 'its rollback journal%'"
    )
    assert_rows(
        unreadable_df.select("folder", "file_name"),
        [("spanning", "a.db"), ("lost", "a.db")],
    )
    assert super_journal_path.read_text() == "kept"
