"""Tests for reading the cells of all databases into one DataFrame, through the job and the data source."""

import pytest
from pyspark.errors import PythonException

from loadcrest.errors import UnreadableSourceError
from loadcrest.plans.databases import query_database_tables
from loadcrest.sinks.store import Store
from loadcrest.sources import sqlite_dir
from tests.models import databases as model
from tests.support import (
    assert_rows,
    make_wal_database,
    make_database,
    make_folder,
    read_rows,
)

TWO_TABLE_DATABASE = make_database(
    {"Beams": [["id", "note"], [2**63 - 1, "007"]], "Slabs": [["id"], *[[1]] * 900]}
)
# Deliberately corrupt the last page, which belongs to Slabs.
CORRUPT_DATABASE = TWO_TABLE_DATABASE[:-1024] + b"\xff" * 1024


def test_data_source_and_job_return_all_cells_in_folder(spark, awkward_data, tmp_path):
    rows = read_rows(awkward_data, "db_files")
    files = {
        f"{row['folder']}/{row['file_name']}".lstrip("/"): row["content"]
        for row in rows
    }
    source = make_folder(
        tmp_path,
        {path: content for path, content in files.items() if content is not None},
    )
    expected = list(model.all_cells(awkward_data))
    condition = "table_name IN ('Beams', 'Плиты') AND column_name LIKE 'As%' AND file_name != 'a.db'"
    filtered_df = sqlite_dir.read_cells(spark, source, condition)
    assert_rows(
        filtered_df,
        [
            c
            for c in expected
            if c[2] in ("Beams", "Плиты") and c[5][:2] == "As" and c[1] != "a.db"
        ],
    )
    for cells_df in (
        sqlite_dir.read_cells(spark, source),
        spark.read.format("sqlite_dir").load(source),
    ):
        beams_df, walls_df = (
            cells_df.filter(f"table_name = '{table}'") for table in ("Beams", "Walls")
        )
        assert_rows(
            beams_df.union(walls_df),
            [cell for cell in expected if cell[2] in ("Beams", "Walls")],
        )
        assert_rows(cells_df, expected)
    assert_rows(query_database_tables(spark, source, all_tables=True), expected)


def test_filter_pushdown_prunes_files_and_tables(spark, tmp_path):
    source = make_folder(
        tmp_path, {"a.db": CORRUPT_DATABASE, "old/noise.db": b"no database" * 99}
    )
    sqlite_dir.register(spark)

    def read_strict():
        return (
            spark.read.format("sqlite_dir")
            .options(errors="fail", pushdown=True)
            .load(source)
        )

    beams_df = (
        read_strict()
        .filter("folder = '' AND table_name = 'Beams'")
        .drop("folder", "file_name", "table_name")
    )
    assert_rows(
        beams_df,
        [
            (1, 1, "id", "integer", 2**63 - 1, None, None),
            (1, 2, "note", "text", None, None, "007"),
        ],
    )
    assert (
        sqlite_dir.read_cells(
            spark, source, "folder = '' AND table_name != 'Slabs'", errors="fail"
        ).count()
        == 2
    )
    with pytest.raises(PythonException, match="table 'Slabs' of 'a.db'"):
        read_strict().filter("file_name = 'a.db'").collect()
    with pytest.raises(Exception, match="No such file or folder"):
        sqlite_dir.read_cells(spark, f"{source}/missing").collect()


@pytest.mark.parametrize("remote", [False, True], ids=["mounted", "object store"])
def test_data_source_reads_committed_wal_transactions(spark, tmp_path, request, remote):
    if remote:
        request.getfixturevalue("object_store")
    db_files = make_wal_database(tmp_path / "live", "UPDATE T SET As1Ti = 7.5")
    source = make_folder(tmp_path / "in", db_files | {"b.db": b""})
    assert_rows(
        sqlite_dir.read_cells(spark, source, errors="fail")
        .select("real_value")
        .dropna(),
        [(7.5,)],
    )


def test_job_reports_unreadable_tables_only_if_selected(spark, tmp_path):
    source = make_folder(tmp_path / "in", {"a.db": CORRUPT_DATABASE})
    store = Store(spark, tmp_path / "out")
    assert query_database_tables(spark, source, strict=True).count() == 2
    with pytest.raises(UnreadableSourceError, match="table 'Slabs' of 'a.db'"):
        query_database_tables(spark, source, store.root, tables=["Slabs"], strict=True)
    assert_rows(
        store.read("skipped").select("table_name", "reason"),
        [("Slabs", "unreadable_table")],
    )
