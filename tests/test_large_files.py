"""Tests for files larger than one input split and for file systems that SQLite cannot access directly."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from loadcrest.plans import databases, delivery, scripts
from loadcrest.runtime.session import run_concurrently
from loadcrest.runtime.shared import MOUNT_SETTING
from loadcrest.sinks import sqlite as sqlite_sink
from loadcrest.sinks.store import Store
from loadcrest.sources import database_files, folders
from loadcrest.sources.tables import read_csv_files, read_database_files
from tests.expectations import JOBS, check_result
from tests.models import scripts as script_model
from tests.support import (
    assert_rows,
    make_wal_database,
    make_dataset,
    make_folder,
    open_database,
    published_files,
    read_rows,
    settings,
)


def test_jobs_return_same_rows_for_chunked_files(
    spark, awkward_data, tmp_path, object_store, small_pieces
):
    jobs = {
        "csv_files": [
            "import_csv_to_databases",
            "import_rejected_lines",
            "import_envelope_csv",
            "import_results_repaired",
            "load_beam_connectivity",
            "import_inferred_tables",
            "analyze_csv_results",
            "group_csv_files",
            "csv_type_inference_audit",
            "csv_header_position_audit",
            "imported_foreign_key_orphans",
            "stream_csv_import",
        ],
        "text_files": ["patch_text_files", "patch_status_counts", "decode_text_files"],
    }
    tables = {
        name: [
            row for row in read_rows(awkward_data, name) if row["content"] is not None
        ]
        for name in jobs
    }
    dataset = make_dataset(tmp_path / "tables", **tables)
    for name, rows in tables.items():
        contents = {
            f"{row['folder']}/{row['file_name']}".lstrip("/"): row["content"]
            for row in rows
        }
        make_folder(
            tmp_path / name,
            {
                path: c.encode() if name == "csv_files" else c
                for path, c in contents.items()
            },
        )
    assert read_csv_files(spark, f"{tmp_path}/csv_files").count() > 4 * len(
        tables["csv_files"]
    )

    def check_job(table: str, job: str) -> int:
        output_args = [tmp_path / "out"] if job == "patch_text_files" else []
        return check_result(
            JOBS[job](spark, f"{tmp_path}/{table}", *output_args), dataset, job
        )

    assert all(
        run_concurrently(
            spark,
            *(
                lambda t=table, j=job: check_job(t, j)
                for table in jobs
                for job in jobs[table]
            ),
        )
    )
    assert published_files(Store(spark, tmp_path / "out"), "patched") == {
        f"{folder}/{name}".lstrip("/"): text.encode()
        for folder, name, *_, text in script_model.patch_text_files(dataset)
        if text is not None
    }


def test_existing_insert_is_detected_across_chunk_boundaries(
    spark, tmp_path, small_pieces
):
    insert_text = "".join(f"line {i} of a long insert\n" for i in range(5))
    source = make_folder(
        tmp_path,
        {
            "done": f"MARK\n{insert_text}end".encode(),
            "open": f"MARK\n{insert_text[:-2]}".encode(),
        },
    )
    patched_df = scripts.patch_text_files(
        spark, source, marker="MARK", insert=insert_text
    )
    assert_rows(
        patched_df.select("file_name", "status"),
        [("done", "skipped_duplicate"), ("open", "successful")],
    )


def test_oversized_line_fails_only_its_own_file(
    spark, tmp_path, small_pieces, monkeypatch
):
    monkeypatch.setattr(folders, "LARGEST_VALUE_BYTES", 100)
    source = make_folder(
        tmp_path, {"endless": b"MARK\n" + b"x" * 200, "long": b"x\n" * 200 + b"MARK\n"}
    )
    patched_df = scripts.patch_text_files(spark, source, marker="MARK").select(
        "file_name", "status", "after_line"
    )
    assert_rows(patched_df, [("endless", "failed", None), ("long", "successful", 201)])


@pytest.mark.parametrize("range_size", ["128mb", "2kb"], ids=["fetched", "on disk"])
@pytest.mark.parametrize("remote", [False, True], ids=["mounted", "object store"])
def test_reads_committed_wal_rows_without_modifying_input(
    spark, tmp_path, request, range_size, remote
):
    if remote:
        request.getfixturevalue("object_store")
    wal_db_files = make_wal_database(
        tmp_path / "live", "INSERT INTO T VALUES (1, 2, 99.0)"
    )
    source = make_folder(tmp_path / "in", wal_db_files)
    output = tmp_path / "out"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": range_size}):
        files_df = database_files.with_on_disk(read_database_files(spark, source))
    assert files_df.filter("file_name = 'a.db' AND on_disk IS NOT NULL").count() == (
        range_size == "2kb"
    )
    databases.publish_envelopes(
        files_df, Store(spark, output), databases.DEFAULT_CONVENTIONS, summed=False
    )
    output_tables = open_database(
        published_files(Store(spark, output), "databases")["Envelope.db"]
    )
    assert output_tables["Enveloped Reinforcement"][1:] == [(1, 1, 1, 99.0)]
    assert {
        path.name: path.read_bytes() for path in Path(source).iterdir()
    } == wal_db_files


def test_missing_mount_does_not_cause_silent_data_loss(
    spark, tmp_path, object_store, monkeypatch
):
    for module in (database_files, sqlite_sink):
        monkeypatch.setattr(module, "mounted_folder", lambda _: None)
    source = make_folder(
        tmp_path / "in", make_wal_database(tmp_path / "live", "DELETE FROM T")
    )
    assert databases.build_envelope_database(spark, source, tmp_path / "out").isEmpty()
    (skipped_row,) = (
        Store(spark, tmp_path / "out")
        .read("skipped")
        .filter("file_name = 'a.db'")
        .collect()
    )
    assert (
        skipped_row.reason == "unreadable_file" and MOUNT_SETTING in skipped_row.detail
    )
    monkeypatch.setattr(sqlite_sink, "_MOST_PAGES_IN_MEMORY", 2)
    with pytest.raises(PythonException, match=MOUNT_SETTING):
        databases.build_envelope_database(spark, source, tmp_path / "out")


def test_consolidation_applies_wal_to_copies_and_reports_differences(spark, tmp_path):
    wal_db_files = make_wal_database(
        tmp_path / "live",
        "UPDATE T SET As1Ti = 7.5",
        "CREATE TABLE New AS SELECT NULL a, 'x' b",
    )
    main_db, wal = wal_db_files.values()
    # The WAL files of 'torn' and 'invalid' and the main file of 'cut' are deliberately corrupted.
    cases = {
        "whole": (main_db, wal),
        "torn": (main_db, wal[:-9]),
        "invalid": (main_db, b"x" + wal),
        "empty": (main_db, b""),
    }
    cases |= {"unfetched": (main_db, None), "cut": (main_db[:-9], wal)}
    rows = [
        {"folder": f, "file_name": n, "content": c}
        for f, files in cases.items()
        for n, c in zip(wal_db_files, files)
    ]
    rows += [
        {"file_name": "Envelope.db", "content": main_db},
        {"file_name": "gone.db-wal", "content": wal},
    ]
    source = make_dataset(tmp_path / "in", issue_files=rows)
    target = tmp_path / "copies"

    expected_updates = [
        (folder, "T", *row)
        for folder in ("whole", "torn")
        for row in (("1;1;5.0", 1, 0), ("1;1;7.5", 0, 1))
    ]
    diff_df = delivery.consolidate_logged_databases(
        spark, source, tmp_path / "out", target=str(target)
    )
    assert_rows(
        diff_df.drop("file_name"), [*expected_updates, ("whole", "New", ";x", 0, 1)]
    )
    copies = {
        str(p.relative_to(target)): open_database(p.read_bytes())
        for p in target.rglob("*")
        if p.is_file()
    }
    assert {
        name: (tables["T"][1][2], "New" in tables) for name, tables in copies.items()
    } == {
        "whole/a.db": (7.5, True),
        "torn/a.db": (7.5, False),
        "invalid/a.db": (5, False),
        "empty/a.db": (5, False),
        "site/Envelope.db": (5, False),
    }
    assert_rows(
        Store(spark, tmp_path / "out").read("skipped").select("folder", "reason"),
        [
            ("unfetched", "unreadable_file"),
            ("cut", "unreadable_file"),
            ("site", "log_without_database"),
        ],
    )


def test_script_chunks_are_not_reaggregated(spark, tmp_path, small_pieces):
    patched_df = scripts.patch_text_files(
        spark, make_folder(tmp_path, {"_a": b"x\r\n" * 99 + b"MARK\n"}), marker="MARK"
    )
    assert (
        "collect_list" not in patched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows(
        patched_df,
        [("", "_a", "successful", 100, "x\n" * 99 + "MARK\n" + scripts.INSERT)],
    )


def test_discovery_describes_main_file_without_applying_wal(spark, tmp_path):
    main_db, wal = make_wal_database(
        tmp_path / "live", "CREATE TABLE Later AS SELECT zeroblob(9000) AS a"
    ).values()
    files = {"a.db": main_db, "a.db-wal": wal, "b.db": main_db, "b.db-wal": None}
    source = make_dataset(
        tmp_path,
        db_files=[{"file_name": name, "content": c} for name, c in files.items()],
    )
    discovered_df = databases.discover_source_files(spark, source).filter(
        "status != 'other'"
    )
    assert_rows(
        discovered_df.select("status", "size_bytes", "table_count"),
        [("source", len(main_db), 2)] * 2,
    )
