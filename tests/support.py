"""Helpers for building small inputs and comparing results."""

import sqlite3
from collections import Counter
from contextlib import closing, contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from loadcrest.plans import get_equivalent_sql
from loadcrest.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def read_rows(dataset, name: str) -> list[dict]:
    return pq.read_table(f"{dataset}/{name}.parquet").to_pylist()


def write_rows(path, name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the schema of the table ``name``; missing columns are null."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def make_dataset(folder, **tables: list[dict]) -> str:
    """Write a Parquet dataset, using defaults for missing lineage and timestamp columns."""
    timestamp = datetime(2024, 1, 1)
    defaults = {
        "source_db": "a.db",
        "source_table": "Beams",
        "table_ord": 1,
        "written_at": timestamp,
    }
    defaults |= {"folder": "site", "modified_at": timestamp}
    for name, rows in tables.items():
        rows_with_defaults = [
            defaults | {"row_ord": row_ord} | row for row_ord, row in enumerate(rows, 1)
        ]
        write_rows(Path(folder, f"{name}.parquet"), name, rows_with_defaults)
    return str(folder)


def make_folder(folder, files: dict[str, bytes]) -> str:
    """Write files under ``folder`` from a mapping of relative path to content."""
    for name, content in files.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(content)
    return str(folder)


def quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def make_database(tables: dict[str, list], script: str = "") -> bytes:
    """Return a serialized SQLite database. Each table is a header followed by rows; cells keep their Python type."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript("PRAGMA page_size = 1024; PRAGMA user_version = 1")
        for name, (header, *rows) in tables.items():
            connection.execute(
                f"CREATE TABLE {quoted(name)} ({', '.join(map(quoted, header))})"
            )
            connection.executemany(
                f"INSERT INTO {quoted(name)} VALUES ({', '.join('?' * len(header))})",
                rows,
            )
        connection.executescript(script)
        return connection.serialize()


def make_wal_database(folder: Path, *transactions: str) -> dict[str, bytes]:
    """Return a database file in which element 1 has the value 5, and a WAL file containing ``transactions``."""
    folder.mkdir()
    tables = {
        "Elements": [["elemId", "elemType"], [1, 1]],
        "T": [["elemId", "setN", "As1Ti"], [1, 1, 5.0]],
    }
    (folder / "a.db").write_bytes(make_database(tables))
    with closing(sqlite3.connect(folder / "a.db", isolation_level=None)) as connection:
        for statement in ("PRAGMA journal_mode = WAL", *transactions):
            connection.execute(statement)
        return {name: (folder / name).read_bytes() for name in ("a.db", "a.db-wal")}


def open_database(content: bytes) -> dict[str, list]:
    """Return each table of a SQLite file as its (column name, declared type) pairs followed by its rows."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(content)
        assert connection.execute("PRAGMA integrity_check").fetchall() == [("ok",)]
        return {
            name: [
                connection.execute(
                    "SELECT name, type FROM pragma_table_info(?)", [name]
                ).fetchall(),
                *connection.execute(f"SELECT * FROM {quoted(name)} ORDER BY _rowid_"),
            ]
            for (name,) in connection.execute(
                "SELECT name FROM sqlite_schema WHERE type = 'table'"
            ).fetchall()
        }


def published_files(store, name: str) -> dict[str, bytes]:
    """Return the contents of the files in a store folder, keyed by relative path."""
    root = Path(store.folder(name).removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def sql_result(dataset: str, job: str) -> tuple[list[str], list[tuple]]:
    """Run a job's equivalent SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(dataset).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        result = connection.execute(get_equivalent_sql(job))
        return [column[0] for column in result.description], result.fetchall()


def assert_rows(actual_df, expected, blurred: tuple[str, ...] = ()) -> None:
    """Assert that a DataFrame has the expected rows in any order, with ``blurred`` columns to 10 significant digits."""
    approx_indices = {
        actual_df.columns.index(name) for name in blurred if name in actual_df.columns
    }

    def to_multiset(rows) -> Counter:
        return Counter(
            tuple(
                f"{value:.10g}" if i in approx_indices or value != value else value
                for i, value in enumerate(row)
            )
            for row in rows
        )

    actual_counts = to_multiset(actual_df.collect())
    expected_counts = to_multiset(expected)
    missing = list(expected_counts - actual_counts)
    surplus = list(actual_counts - expected_counts)
    assert (
        not missing and not surplus
    ), f"{len(missing)} missing: {missing[:3]}; {len(surplus)} surplus: {surplus[:3]}"


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
