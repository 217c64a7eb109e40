"""Tests for splitting the tables of a large database into key ranges, for any type of key."""

import random
import sqlite3
from contextlib import closing

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from loadcrest.sources.sqlite_blocks import ScanRequest, read_file_blocks
from loadcrest.sources.sqlite_ranges import KeyRange, StoredTable
from tests.support import make_database

ROWS, PAGE = 20_000, 200
RNG = random.Random(1)
TABLES = {
    "dense ids": ("(a INTEGER PRIMARY KEY, b)", [(n, n) for n in range(ROWS)]),
    "far ids": (
        "(a INTEGER PRIMARY KEY, b)",
        [(n, 0) for n in (-(2**63), *range(ROWS), 2**40, 2**63 - 1)],
    ),
    "shadowed id": ("(_rowid_, ROWID)", [(0, -n) for n in range(ROWS)]),
    "hot column": (
        "(a, b, PRIMARY KEY (a, b DESC)) WITHOUT ROWID",
        [(n if n % 3 else 7, n) for n in range(ROWS)],
    ),
    "texts": (
        "(a TEXT COLLATE NOCASE PRIMARY KEY, b) WITHOUT ROWID",
        [(f"{RNG.choice(['Bar', 'bar', 'Плита'])} {n}", n) for n in range(ROWS)],
    ),
    "mixed": (
        "(a, b, PRIMARY KEY (a DESC)) WITHOUT ROWID",
        [(RNG.choice([n, n + 0.5, f"t{n}", n.to_bytes(4)]), n) for n in range(ROWS)]
        + [(float("inf"), 0)],
    ),
}


def filled(table_ddl: str, rows: list[tuple]) -> closing[sqlite3.Connection]:
    connection = sqlite3.connect(":memory:")
    connection.execute(f"CREATE TABLE T {table_ddl}")
    connection.executemany("INSERT OR IGNORE INTO T VALUES (?, ?)", rows)
    return closing(connection)


def split_range_recursively(
    table: StoredTable, page_size: int, rows: KeyRange = KeyRange(), depth: int = 1
) -> list[tuple[KeyRange, int]]:
    subranges = table.cut(rows, page_size)
    return [
        leaf
        for subrange in subranges
        for leaf in split_range_recursively(table, page_size, subrange, depth + 1)
    ] or [(rows, depth)]


@pytest.mark.parametrize("kind", TABLES)
def test_ranges_cover_table_with_bounded_size_and_split_depth(kind):
    with filled(*TABLES[kind]) as connection:
        table = StoredTable(connection, "T")
        ranges, depths = zip(*split_range_recursively(table, PAGE))
        pages = [table.in_order("*", key_range).fetchall() for key_range in ranges]
        assert sum(pages, []) == connection.execute("SELECT * FROM T").fetchall()
        assert (
            max(map(len, pages)) <= PAGE
            and max(depths) <= 8
            and len(pages) <= 8 * ROWS / PAGE
        )


@pytest.mark.parametrize("kind", TABLES)
def test_range_splitting_avoids_full_table_scan(kind):
    with filled(*TABLES[kind]) as connection:
        table, steps = StoredTable(connection, "T"), []
        connection.set_progress_handler(lambda: steps.append(1), 10)
        table.in_order("*", KeyRange()).fetchall()
        full_scan_steps = len(steps)
        first_range, *_ = table.cut(KeyRange(), PAGE)
        table.cut(first_range, PAGE)
        assert len(steps) - full_scan_steps < full_scan_steps


VALUES = (
    st.integers(-(2**63), 2**63 - 1)
    | st.floats(allow_nan=False)
    | st.text("aAb я", max_size=3)
    | st.binary()
)
COLUMNS = st.tuples(
    st.sampled_from(["BINARY", "NOCASE", "RTRIM"]), st.sampled_from(["ASC", "DESC"])
).map(" ".join)


@examples(max_examples=150, deadline=None)
@given(
    st.lists(st.tuples(VALUES, VALUES), max_size=30),
    st.sampled_from(["", "TEXT", "NUMERIC"]),
    COLUMNS,
    COLUMNS,
)
def test_ranges_return_each_row_once_in_storage_order_for_any_primary_key(
    rows, affinity, a_ordering, b_ordering
):
    table_ddl = f"(a {affinity}, b, PRIMARY KEY (a COLLATE {a_ordering}, b COLLATE {b_ordering})) WITHOUT ROWID"
    with filled(table_ddl, rows) as connection:
        expected = connection.execute("SELECT * FROM T").fetchall()
        connection.execute("CREATE INDEX covering ON T (b, a)")
        table = StoredTable(connection, "T")
        assert [
            row
            for key_range, _ in split_range_recursively(table, 2)
            for row in table.in_order("*", key_range)
        ] == expected


def test_non_utf8_keys_are_looked_up_by_raw_bytes():
    with filled("(a PRIMARY KEY, b) WITHOUT ROWID", []) as connection:
        rows = [(f"узел {n}".encode("cp1251"), n) for n in range(50)]
        connection.executemany("INSERT INTO T VALUES (CAST(? AS TEXT), ?)", rows)
        table = StoredTable(connection, "T")
        pages = [
            table.in_order("b", key_range).fetchall()
            for key_range, _ in split_range_recursively(table, 4)
        ]
        assert (
            sum(pages, []) == [(n,) for _, n in sorted(rows)]
            and max(map(len, pages)) <= 4
        )


INDEXED = make_database(
    {
        "T": [
            ["a", "b", "note"],
            *([n, n / 2, "x" * (2000 if n % 97 == 0 else 9)] for n in range(400)),
        ]
    },
    "CREATE TABLE K (a, b, note, PRIMARY KEY (b DESC)) WITHOUT ROWID; INSERT INTO K SELECT * FROM T;"
    "CREATE INDEX covering ON K (a)",
)


def test_projection_preserves_storage_order_despite_covering_index():
    (block,) = read_file_blocks(
        INDEXED, None, ScanRequest("K".__eq__, "rows", "a".__eq__, 1000)
    )
    assert block.rows == [(n,) for n in reversed(range(400))]


def test_range_scan_fails_if_and_only_if_full_scan_fails():
    def read_in_ranges(content: bytes, table_name: str) -> list[tuple] | None:
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.deserialize(content)
            table = StoredTable(connection, table_name)
            try:
                return [
                    row
                    for key_range, _ in split_range_recursively(table, 30)
                    for row in table.in_order("*", key_range)
                ]
            except sqlite3.DatabaseError:
                return None

    # Simulate corruption by zeroing one page at a time.
    for offset in range(1024, len(INDEXED), 1024):
        corrupted_db = INDEXED[:offset] + bytes(1024) + INDEXED[offset + 1024 :]
        for block in read_file_blocks(
            corrupted_db, None, ScanRequest(bool, "rows", None, 9999)
        ):
            assert read_in_ranges(corrupted_db, block.table_name) == (
                None if block.error else block.rows
            )
