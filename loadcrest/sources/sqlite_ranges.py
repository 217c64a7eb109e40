"""Split a SQLite table into key ranges using only seeks, so that no task has to scan the full table.

A table is stored in rowid order or, if it is WITHOUT ROWID, in primary key order. A range fixes some leading key
columns and bounds the next, which makes it contiguous in that order. It is split at evenly spaced values between its
minimum and maximum, and after its first page of rows. If the keys are skewed, some of the resulting ranges are still
too large, and other tasks split them again.
"""

import math
import os
import sqlite3
import sys
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

_MAX_SPLITS = 1024
_DEFAULT_PAGE_ESTIMATE = 32
_TEXT_DIGITS = 8

KeyValue = int | float | str | bytes


class KeyRange(NamedTuple):
    """The rows whose key starts with ``prefix`` and whose next key column is in ``(after, last]``, in storage order."""

    prefix: tuple[KeyValue, ...] = ()
    after: KeyValue | None = None
    last: KeyValue | None = None


class _KeyColumn(NamedTuple):
    name: str
    collation: str = "BINARY"
    descends: bool = False

    def __str__(self) -> str:
        return f"{quote_name(self.name)} COLLATE {quote_name(self.collation)}"

    def ordering(self, backwards: bool = False) -> str:
        return f"{self} {'DESC' if self.descends != backwards else 'ASC'}"


def quote_name(name: str) -> str:
    """Quote a table or column name as a SQLite identifier."""
    return '"' + name.replace('"', '""') + '"'


def _encode_text(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def _to_sql_parameter(value: KeyValue) -> tuple[str, KeyValue]:
    """Return the SQL placeholder and bind value for a key value. Invalid UTF-8 text must be bound as bytes."""
    if isinstance(value, str) and _encode_text(value) != value.encode(errors="ignore"):
        return "(CAST(? AS TEXT) || '')", _encode_text(value)
    return "?", value


def _interpolate_points(
    max_splits: int, first: Fraction, next_page: Fraction, last: Fraction
) -> list[Fraction]:
    """Return evenly spaced points between ``first`` and ``last``, aiming for a step just below ``next_page - first``."""
    pages = (
        abs((last - first) / (next_page - first))
        if next_page != first
        else _DEFAULT_PAGE_ESTIMATE
    )
    count = max(min(math.ceil(pages * Fraction(5, 4)), max_splits), 2)
    return [first + (last - first) * Fraction(n, count) for n in range(1, count)]


def _estimate_split_points(
    samples: Sequence[KeyValue], collation: str, max_splits: int
) -> list[KeyValue]:
    """Estimate split points from a range's first value, the value after its first page, and its last value."""
    if all(isinstance(value, int | float) for value in samples):
        clamped = (
            Fraction(max(min(value, sys.float_info.max), -sys.float_info.max))
            for value in samples
        )
        to_key_value = (
            math.floor if all(isinstance(value, int) for value in samples) else float
        )
        return list(map(to_key_value, _interpolate_points(max_splits, *clamped)))
    if len(set(map(type, samples))) > 1:
        # Numbers sort before text, and text before blobs.
        return ["", b""]
    is_text = isinstance(samples[0], str)
    raw_keys = [_encode_text(value) if is_text else value for value in samples]
    raw_keys = [
        raw.lower() if is_text and collation.upper() == "NOCASE" else raw
        for raw in raw_keys
    ]
    prefix = os.path.commonprefix(raw_keys)
    numbers = (
        Fraction(
            int.from_bytes(raw[len(prefix) :][:_TEXT_DIGITS].ljust(_TEXT_DIGITS, b"\0"))
        )
        for raw in raw_keys
    )
    points = (
        prefix + math.floor(number).to_bytes(_TEXT_DIGITS)
        for number in _interpolate_points(max_splits, *numbers)
    )
    return [
        point.decode(errors="surrogateescape") if is_text else point for point in points
    ]


class StoredTable:
    """A table in an open database. A table without a seekable key, such as a virtual table, is never split."""

    def __init__(self, connection: sqlite3.Connection, name: str):
        self._connection = connection
        self._source = f"{quote_name(name)} NOT INDEXED"
        self._key = []
        table_type, without_rowid = connection.execute(
            "SELECT type, wr FROM pragma_table_list(?)", [name]
        ).fetchone()
        if table_type == "virtual":
            return
        if without_rowid:
            ((index,),) = connection.execute(
                "SELECT name FROM pragma_index_list(?) WHERE origin = 'pk'", [name]
            )
            columns = connection.execute(
                'SELECT name, coll, "desc" FROM pragma_index_xinfo(?) WHERE key',
                [index],
            )
            self._source = f"{quote_name(name)} INDEXED BY {quote_name(index)}"
            self._key = [_KeyColumn(*column) for column in columns]
        else:
            used_names = connection.execute(
                "SELECT lower(name) FROM pragma_table_xinfo(?)", [name]
            ).fetchall()
            self._key = [
                _KeyColumn(alias)
                for alias in ("_rowid_", "rowid", "oid")
                if (alias,) not in used_names
            ][:1]

    def select(
        self, projection: str, rows: KeyRange, clauses: str = ""
    ) -> sqlite3.Cursor:
        """Run ``SELECT projection`` over a key range."""
        filters = [
            (column, "=", value) for column, value in zip(self._key, rows.prefix)
        ]
        for column in self._key[len(rows.prefix) :][:1]:
            after_op, last_op = ("<", ">=") if column.descends else (">", "<=")
            filters += [
                bound
                for bound in (
                    (column, after_op, rows.after),
                    (column, last_op, rows.last),
                )
                if bound[2] is not None
            ]
        condition = (
            " AND ".join(
                f"{column} {op} {_to_sql_parameter(value)[0]}"
                for column, op, value in filters
            )
            or "1"
        )
        values = [_to_sql_parameter(value)[1] for *_, value in filters]
        return self._connection.execute(
            f"SELECT {projection} FROM {self._source} WHERE {condition} {clauses}",
            values,
        )

    def in_order(
        self,
        projection: str,
        rows: KeyRange,
        clauses: str = "",
        backwards: bool = False,
    ) -> sqlite3.Cursor:
        """Like ``select``, but sorted in storage order, or in reverse if ``backwards``."""
        order = ", ".join(
            column.ordering(backwards) for column in self._key[len(rows.prefix) :]
        )
        return self.select(
            projection, rows, f"ORDER BY {order} {clauses}" if order else clauses
        )

    def cut(self, rows: KeyRange, page_rows: int) -> list[KeyRange]:
        """Split a range into subranges in storage order. Return an empty list if it has at most ``page_rows`` rows."""
        if (
            len(rows.prefix) == len(self._key)
            or (next_page := self._value(rows, page_rows)) is None
        ):
            return []
        column = self._key[len(rows.prefix)]
        first = self._value(rows)
        last = self._value(rows, backwards=True)
        if first is None or last is None or self._precedes(column, last, first):
            raise sqlite3.DatabaseError("database disk image is malformed")
        if not self._precedes(column, first, last):
            return self.cut(KeyRange((*rows.prefix, first)), page_rows)

        def resolve_split_points(candidates: Sequence[KeyValue]) -> Iterator[KeyValue]:
            previous = rows.after
            for candidate in candidates:
                boundary = self._value(
                    rows._replace(after=previous, last=candidate), backwards=True
                )
                is_after_previous = previous is None or self._precedes(
                    column, previous, boundary
                )
                if is_after_previous and self._precedes(column, boundary, last):
                    yield (previous := boundary)

        estimates = _estimate_split_points(
            [first, next_page, last],
            column.collation,
            min(self._most_rows() // page_rows, _MAX_SPLITS),
        )
        split_points = list(
            resolve_split_points([self._value(rows, page_rows - 1), *estimates])
        ) or [first]
        return [
            KeyRange(rows.prefix, *bounds)
            for bounds in pairwise([rows.after, *split_points, rows.last])
        ]

    def width(self) -> int:
        """Return the number of columns."""
        return len(self.select("*", KeyRange(), "LIMIT 0").description)

    def _most_rows(self) -> int:
        """Return an upper bound on the rows the file can hold: each takes at least one byte per column plus four."""
        (size,) = self._connection.execute(
            "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
        )
        return size[0] // (self.width() + 4)

    def _value(
        self, rows: KeyRange, offset: int = 0, backwards: bool = False
    ) -> KeyValue | None:
        """Return the bounded key column's value at row ``offset`` of a range, exactly as stored."""
        name = quote_name(self._key[len(rows.prefix)].name)
        original_factory = self._connection.text_factory
        self._connection.text_factory = lambda raw: raw.decode(errors="surrogateescape")
        try:
            return next(
                self.in_order(name, rows, f"LIMIT 1 OFFSET {offset}", backwards), [None]
            )[0]
        finally:
            self._connection.text_factory = original_factory

    def _precedes(
        self, column: _KeyColumn, earlier: KeyValue | None, later: KeyValue | None
    ) -> bool:
        (left, right), values = zip(
            *map(
                _to_sql_parameter,
                (later, earlier) if column.descends else (earlier, later),
            )
        )
        query = f"SELECT {left} < {right} COLLATE {quote_name(column.collation)}"
        return bool(self._connection.execute(query, values).fetchone()[0])
