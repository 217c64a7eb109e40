"""Tests for the folder and SQLite sources, and the named-file and database sinks."""

import sqlite3
from contextlib import closing

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from loadcrest.cli import discover_jobs
from loadcrest.operators.skew import HOT_KEY_SETTING
from loadcrest.sinks.named_files import write_sorted_lines, write_text_files
from loadcrest.sinks.sqlite import write_databases
from loadcrest.sources.folders import fetch_files, open_folder
from loadcrest.sources.sqlite import block_rows, scan_databases
from loadcrest.sources.tables import read_csv_files, read_database_files
from tests.support import (
    assert_rows,
    make_database,
    make_folder,
    open_database,
    read_rows,
    settings,
)

TABLE_KEY_SCHEMA = "folder string, file_name string, table_name string"
TABLE_METADATA_SCHEMA = f"{TABLE_KEY_SCHEMA}, columns array<struct<name string, type string>>, constraints string, count bigint"
TEXT_ROWS_SCHEMA = f"{TABLE_KEY_SCHEMA}, position bigint, cells array<string>"


def scan(spark, content, **options):
    files_df = spark.createDataFrame(
        [("", "a.db", content)], "folder string, file_name string, content binary"
    )
    return scan_databases(files_df, **options)


def test_reads_folder_recursively_including_hidden_files(spark, tmp_path):
    root = make_folder(
        tmp_path / "run [1] %20",
        {"_a.db": b"1", ".b.db": b"", "x.txt": b"2", "older/корпус Б/c.db": b"3"},
    )
    files_df = (
        open_folder(spark, root, ".db")
        .load_all()
        .select("folder", "file_name", "content")
    )
    assert_rows(
        files_df,
        [
            ("", "_a.db", b"1"),
            ("", ".b.db", b""),
            ("", "x.txt", None),
            ("older/корпус Б", "c.db", b"3"),
        ],
    )


def test_reads_single_file_and_empty_folder(spark, tmp_path):
    assert open_folder(spark, str(tmp_path)).load_all().isEmpty()
    make_folder(tmp_path, {"a.db": b"1", "b.db": b"2"})
    assert_rows(
        open_folder(spark, f"{tmp_path}/a.db").load_all().drop("modified_at"),
        [("", "a.db", b"1")],
    )


def test_reads_cp1251_and_utf8_csv_files(spark, tmp_path):
    root = make_folder(
        tmp_path, {"a_T.csv": "имя\r\n".encode("cp1251"), "b_T.csv": "имя\n".encode()}
    )
    assert_rows(
        read_csv_files(spark, root).select("content"), [("имя\r\n",), ("имя\n",)]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("build_summed_envelope_database", "db_files"),
        ("analyze_envelope_sources", "db_files"),
        ("land_database_rows", "db_files"),
        ("export_databases_to_csv", "db_files"),
        ("export_quoted_cp1251_csv", "db_files"),
        ("import_csv_to_databases", "csv_files"),
        ("patch_text_files", "text_files"),
    ],
)
def test_folder_input_matches_parquet_input_and_missing_folder_raises(
    spark, small_data, tmp_path, job, table
):
    contents = {
        f"{row['folder']}/{row['file_name']}": row["content"]
        for row in read_rows(small_data, table)
    }
    make_folder(
        tmp_path,
        {
            k: v.encode() if isinstance(v, str) else v
            for k, v in contents.items()
            if v is not None
        },
    )
    run_job = discover_jobs()[job]
    null_files = {
        tuple(name.rsplit("/", 1))
        for name, content in contents.items()
        if content is None
    }
    assert_rows(
        run_job(spark, str(tmp_path)),
        [
            row
            for row in run_job(spark, small_data).collect()
            if row[:2] not in null_files
        ],
    )
    with pytest.raises(FileNotFoundError):
        run_job(spark, f"{tmp_path}/missing")


def test_scan_preserves_cell_storage_class(spark):
    content = make_database({"T": [list("abcde"), [2**53 + 1, 2.5, "7", None, b"\1"]]})
    (row,) = block_rows(scan(spark, content)).collect()
    assert row.integers == [2**53 + 1, None, None, None, None]
    assert row.numbers == [2.0**53, 2.5, None, None, None]
    assert row.texts == [None, None, "7", None, None]


@pytest.mark.parametrize("length", [9, 10, 11, 35])
def test_scan_splits_tables_into_blocks_in_storage_order(spark, length):
    content = make_database(
        {"T": [["n"], *([-n] for n in range(1, length + 1))]},
        "CREATE INDEX covering ON T (n)",
    )
    blocks_df = scan(spark, content, block_cells=10)
    assert blocks_df.count() == -(-length // 10)
    assert_rows(
        block_rows(blocks_df).selectExpr("row_ord", "integers[0]"),
        [(n, -n) for n in range(1, length + 1)],
    )


def test_scan_skips_entire_table_with_corrupt_last_page(spark):
    valid_db = make_database(
        {"Good": [["n"], [1]], "Long": [["n"], *([n] for n in range(3000))]}
    )
    # Deliberately corrupt the last page.
    df = scan(spark, valid_db[:-1024] + b"\xff" * 1024, block_cells=10)
    assert_rows(
        df.selectExpr("table_name", "size(rows)", "skipped"),
        [("Good", 1, None), ("Long", 0, "unreadable_table")],
    )


def test_large_databases_are_read_in_place_across_partitions(spark, tmp_path):
    table_data = [["n", "half"], *([-n, n / 2] for n in range(900))]
    script = """
        DELETE FROM Sparse WHERE n % 3 = 0;
        CREATE INDEX covering ON Sparse (n, half);
        CREATE TABLE Keyed (n PRIMARY KEY, half) WITHOUT ROWID;
        INSERT INTO Keyed SELECT * FROM Sparse;
        CREATE TABLE Shadowed AS SELECT n AS _ROWID_ FROM Sparse
    """
    db = make_database(
        {"Sparse": table_data, "Short": table_data[:3], "Empty": table_data[:1]}, script
    )
    # Two of the copies are deliberately corrupted.
    copies = {
        "a ?%.db": db,
        "cut.db": db[:-9],
        "torn.db": db[:-1024] + b"\xff" * 1024,
        "Envelope.db": db,
    }
    source = make_folder(
        tmp_path,
        copies | {"small.db": make_database({"T": table_data[:2]}), "notes.txt": db},
    )

    def scan_blocks():
        return scan_databases(
            read_database_files(spark, source), real_format=repr, block_cells=50
        )

    def to_json_rows(blocks_df):
        metadata_columns = (
            name for name in blocks_df.columns if name not in ("first_row", "rows")
        )
        return block_rows(blocks_df, *metadata_columns).select(F.to_json(F.struct("*")))

    expected = to_json_rows(scan_blocks()).collect()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4kb"}):
        in_place_df = scan_blocks()
    assert_rows(to_json_rows(in_place_df), expected)
    sparse_table_df = in_place_df.filter(
        "file_name = 'a ?%.db' AND table_name = 'Sparse'"
    )
    assert sparse_table_df.select(F.spark_partition_id()).distinct().count() > 4


def test_file_with_truncated_last_page_is_unreadable(spark):
    assert_rows(
        scan(spark, make_database({"T": [["n"], [1]]})[:-1]).select("skipped"),
        [("unreadable_file",)],
    )


def test_reads_wal_mode_database_with_cp1251_text(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "a.db")) as connection:
        connection.executescript(
            "PRAGMA journal_mode = WAL; CREATE TABLE T AS SELECT CAST(x'EDE5F2' AS TEXT) AS note"
        )
    assert_rows(
        block_rows(scan(spark, (tmp_path / "a.db").read_bytes())).selectExpr(
            "texts[0]"
        ),
        [("нет",)],
    )


def test_unsafe_paths_do_not_escape_output_folder_or_collide(spark, tmp_path):
    unsafe_paths = [
        ("..", "a"),
        ("/etc", "a"),
        ("a/../..", "a"),
        ("", "../a"),
        ("", ".."),
        ("", "x" * 300),
        ("", "x" * 301),
        ("", "a.gz"),
    ]
    rows = [(*path_parts, str(i)) for i, path_parts in enumerate(unsafe_paths)]
    root = tmp_path / "deep" / "out"
    manifest_df = write_text_files(
        spark.createDataFrame(rows, "folder string, file_name string, text string"),
        str(root),
    )
    assert_rows(
        fetch_files(manifest_df, str(root)).selectExpr(
            "folder", "file_name", "string(content)"
        ),
        rows,
    )
    written_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert len(written_paths) == len(unsafe_paths) and all(
        root in path.parents for path in written_paths
    )


@pytest.mark.parametrize(
    "hot_rows", ["10000", "100"], ids=["row by row", "packed by all tasks"]
)
def test_large_file_writes_preserve_all_rows_in_order(spark, tmp_path, hot_rows):
    base_df = (
        spark.range(5000)
        .repartition(5)
        .selectExpr("'' AS folder", "string(id % 2) AS file_name", "-id AS position")
    )
    lines_df = base_df.withColumn("text", F.expr("position || ' '"))
    columns = [("n", "INT"), None, ("x", "REAL"), ("unfilled", "TEXT")]
    tables_df = spark.createDataFrame(
        [("", file, "cells", columns, None, 2500) for file in "01"],
        TABLE_METADATA_SCHEMA,
    )
    cells_expr = "struct(nullif(position, -8) + 9007199254740993, 'left out', nullif(position, -6) / 3) AS cells"
    rows_df = base_df.selectExpr("*", "'cells' AS table_name", cells_expr)
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
            HOT_KEY_SETTING: hot_rows,
        },
    ):
        assert (
            write_sorted_lines(lines_df, f"{tmp_path}/text", ["position"]).count() == 2
        )
        assert write_databases(tables_df, [rows_df], f"{tmp_path}/db").count() == 2
    for file, positions in enumerate([range(-4998, 1, 2), range(-4999, 1, 2)]):
        assert (tmp_path / f"text/{file}").read_text().split() == [
            str(n) for n in positions
        ]
        expected = [
            (None if n == -8 else n + 2**53 + 1, None if n == -6 else n / 3, None)
            for n in positions
        ]
        assert open_database((tmp_path / f"db/{file}").read_bytes()) == {
            "cells": [[*filter(None, columns)], *expected]
        }


def test_uploads_databases_to_object_store(spark, tmp_path, object_store, monkeypatch):
    monkeypatch.setattr("loadcrest.sinks.sqlite._MOST_PAGES_IN_MEMORY", 1)
    tables_df = spark.createDataFrame(
        [("", "a.db", "T", [("n", "INT")], None, 1)], TABLE_METADATA_SCHEMA
    )
    rows_df = spark.createDataFrame([("", "a.db", "T", 1, ["07"])], TEXT_ROWS_SCHEMA)
    write_databases(tables_df, [rows_df], f"{tmp_path}/out").collect()
    assert open_database((tmp_path / "out/a.db").read_bytes()) == {
        "T": [[("n", "INT")], (7,)]
    }


def test_constraint_violation_fails_database_write(spark, tmp_path):
    tables_df = spark.createDataFrame(
        [("", "a.db", "T", [("n", "INT")], "PRIMARY KEY (n)", 2)], TABLE_METADATA_SCHEMA
    )
    rows_df = spark.createDataFrame(
        [("", "a.db", "T", 1, ["7"]), ("", "a.db", "T", 2, ["07"])], TEXT_ROWS_SCHEMA
    )
    with pytest.raises(PythonException, match="UNIQUE constraint"):
        write_databases(tables_df, [rows_df], f"{tmp_path}/out").collect()
    assert not (tmp_path / "out/a.db").exists()


def test_scan_supports_column_pruning_and_catalog_only_reads(spark):
    content = make_database({"T": [["elemId", "Note", "As1"], [1, "long " * 600, 2.5]]})
    scan_options = {"is_wanted": lambda column: column != "Note"}
    assert [
        row[:]
        for row in scan(spark, content, **scan_options)
        .select("columns", "rows.numbers")
        .collect()
    ] == [(["elemId", "As1"], [[1, 2.5]])]
    # Deliberately corrupt the overflow pages that hold the long note.
    corrupt_db = content[:2048] + b"\xff" * (len(content) - 2048)
    assert (
        scan(spark, corrupt_db, is_wanted=lambda column: column == "elemId")
        .first()
        .skipped
        == "unreadable_table"
    )
    assert_rows(
        scan(spark, corrupt_db, depth="catalog").select("table_name", "skipped"),
        [("T", None)],
    )
