"""The part of the SQLite source that runs inside tasks: from a file to Arrow batches of blocks."""

import os
import pickle
import sqlite3
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from itertools import chain
from pathlib import Path
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadcrest.sources.sqlite_ranges import KeyRange, StoredTable, quote_name

ScanDepth = Literal["catalog", "counts", "rows"]

_BATCH_CELLS = 1 << 17
# SQLite limits the results of one statement to as many as a table may have columns.
_COUNT_BATCH_SIZE = 1000
_STORAGE_CLASSES = {type(None): 0, bytes: 0, int: 1, float: 2, str: 3}
_READ_ERRORS = (sqlite3.DatabaseError, UnicodeDecodeError)


class ScanRequest(NamedTuple):
    """What to read; see ``scan_databases``."""

    reads_table: Callable[[str], bool]
    depth: ScanDepth
    is_wanted: Callable[[str], bool] | None
    block_cells: int
    real_format: Callable[[float], str] | None = None
    formatted_table: str | None = None


class Block(NamedTuple):
    """A run of rows of one table. With a ``key_range`` it has no rows yet, but stands for those of that range."""

    table_name: str | None = None
    table_ord: int | None = None
    columns: Sequence[str] | None = None
    row_count: int | None = None
    first_row: int = 1
    rows: Sequence[tuple] = ()
    error: str | None = None
    key_range: bytes | None = None
    all_columns: Sequence[str] = ()


BLOCK_DDL = (
    "table_name string, table_ord bigint, columns array<string>, row_count bigint, first_row bigint, "
    "rows array<struct<integers: array<bigint>, numbers: array<double>, texts: array<string>>>, "
    "error string, key_range binary"
)


def _decode_text(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode("cp1251", "replace")


def _connect(path: str | None) -> closing[sqlite3.Connection]:
    connection = sqlite3.connect(
        f"{Path(path).as_uri()}?mode=ro&immutable=1" if path else ":memory:", uri=True
    )
    connection.text_factory = _decode_text
    return closing(connection)


def describe_file_error(error: Exception) -> str:
    """The message of an error that the file is to blame for. A failing disk fails the task, to be tried again."""
    if getattr(error, "sqlite_errorname", "").startswith("SQLITE_IOERR"):
        raise error
    return str(error)


def clear_wal_flag(content: bytes) -> bytes:
    """A database, or its start, without the flag that makes SQLite look for a log. Its pages read the same."""
    return (
        content[:18] + b"\1\1" + content[20:] if content[18:20] == b"\2\2" else content
    )


def _load_catalog(
    connection: sqlite3.Connection, content: bytes | None, path: str | None
) -> list[str]:
    """The table names in catalog order of the file at ``path`` or, without one, of ``content``, which is loaded."""
    if path is None and content is None:
        raise sqlite3.DatabaseError("file has no content")
    if not (size := os.path.getsize(path) if path else len(content)):
        return []
    if path is None:
        connection.deserialize(clear_wal_flag(content))
    # SQLite notices missing pages by itself, but would pad a partial last page with zeros.
    pages, page_size = (
        connection.execute(f"PRAGMA {name}").fetchone()[0]
        for name in ("page_count", "page_size")
    )
    if not 0 < pages * page_size <= size:
        raise sqlite3.DatabaseError("file is cut short")
    return [
        name
        for (name,) in connection.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table'"
        )
    ]


def _select_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(map(quote_name, columns))


def _checked_count(select: Callable[[str], sqlite3.Cursor]) -> int:
    """Count the rows that ``select`` runs over in a walk that visits every cell, and so fails if any is damaged."""
    columns = [column[0] for column in select("*").description]
    for first in range(0, len(columns), _COUNT_BATCH_SIZE):
        visits = ", ".join(
            f"count({quote_name(column)})"
            for column in columns[first : first + _COUNT_BATCH_SIZE]
        )
        row_count, *_ = select(f"count(*), {visits}").fetchone()
    return row_count


def _read_table_blocks(
    connection: sqlite3.Connection, table: Block, request: ScanRequest, defer: bool
) -> Iterator[Block]:
    if request.depth == "catalog":
        yield table
        return

    def select(results: str, rest: str = "") -> sqlite3.Cursor:
        return connection.execute(
            f"SELECT {results} FROM {quote_name(table.table_name)} NOT INDEXED {rest}"
        )

    try:
        present = [column[0] for column in select("*", "LIMIT 0").description]
        columns = (
            list(filter(request.is_wanted, present)) if request.is_wanted else present
        )
        if defer:
            yield table._replace(
                columns=columns, key_range=pickle.dumps(tuple(KeyRange()))
            )
            return
        block_rows, rows = max(1, request.block_cells // max(len(columns), 1)), []
        if with_rows := request.depth == "rows" and bool(columns):
            # Left to itself, SQLite may read some columns of a table without row ids in the order of another index.
            stored = (
                None
                if columns == present
                else StoredTable(connection, table.table_name)
            )
            cursor = (
                stored.in_order(_select_list_sql(columns), KeyRange())
                if stored
                else select(_select_list_sql(columns))
            )
            rows = cursor.fetchmany(block_rows)
        # A damaged table must give no rows at all, so every cell is visited before a block leaves.
        is_read_whole = with_rows and columns == present and len(rows) < block_rows
        row_count = len(rows) if is_read_whole else _checked_count(select)
    except _READ_ERRORS as error:
        yield table._replace(error=describe_file_error(error))
        return
    table = table._replace(columns=columns, row_count=row_count, all_columns=present)
    yield table._replace(rows=rows)
    for first_row in (
        range(1 + block_rows, row_count + 1, block_rows) if with_rows else ()
    ):
        yield table._replace(first_row=first_row, rows=cursor.fetchmany(block_rows))


def read_file_blocks(
    content: bytes | None, path: str | None, request: ScanRequest, defer: bool = False
) -> Iterator[Block]:
    """The blocks of the file at ``path`` or else of ``content``. ``defer`` gives one key range per table instead."""
    with _connect(path) as connection:
        try:
            names = _load_catalog(connection, content, path)
        except _READ_ERRORS as error:
            yield Block(error=describe_file_error(error))
            return
        tables = [
            Block(name, place)
            for place, name in enumerate(names, 1)
            if request.reads_table(name)
        ]
        for table in tables:
            yield from _read_table_blocks(connection, table, request, defer)
        if not tables:
            yield Block()


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _split_by_storage_class(
    rows: Iterable[tuple],
) -> tuple[np.ndarray, pa.Array, pa.Array, pa.Array]:
    """The cells of rows end to end: their storage classes, and then the integer, the real and the text ones."""
    flat = list(chain.from_iterable(rows))
    classes = np.frombuffer(
        bytes(map(_STORAGE_CLASSES.__getitem__, map(type, flat))), np.uint8
    )
    cells = np.fromiter(flat, object, len(flat))
    return classes, *(
        pa.array(cells, arrow_type, mask=classes != _STORAGE_CLASSES[python_type])
        for python_type, arrow_type in (
            (int, pa.int64()),
            (float, pa.float64()),
            (str, pa.string()),
        )
    )


def block_cells(block: Block) -> dict[str, pa.Array]:
    """A block as one row per cell: its place, its ``storage`` class and its value."""
    classes, *values = _split_by_storage_class(block.rows)
    rows, columns = np.divmod(np.arange(len(classes)), len(block.columns))
    return {
        "row_ord": pa.array(block.first_row + rows),
        "column_no": pa.array(
            [block.all_columns.index(name) + 1 for name in block.columns]
        ).take(columns),
        "column_name": pa.array(block.columns).take(columns),
        "storage": pa.array(["null", "integer", "real", "text"]).take(classes),
        **dict(zip(("integer_value", "real_value", "text_value"), values)),
    }


def _rows_to_arrow(blocks: Sequence[Block], request: ScanRequest) -> pa.Array:
    """Sort the cells of many blocks by storage class in one go."""
    heights = np.array([len(block.rows) for block in blocks])
    widths = np.array([len(block.columns or ()) for block in blocks])
    _, integers, reals, texts = _split_by_storage_class(
        chain.from_iterable(block.rows for block in blocks)
    )
    numbers = pc.coalesce(reals, integers.cast(pa.float64(), safe=False))
    if request.real_format:
        chosen = np.repeat(
            [request.formatted_table in (None, b.table_name) for b in blocks],
            heights * widths,
        )
        distinct = pc.if_else(chosen, reals, None).dictionary_encode()
        spelt = pa.array(
            map(request.real_format, distinct.dictionary.to_numpy().tolist()),
            pa.string(),
        )
        digits = pc.if_else(chosen, integers, None).cast(pa.string())
        texts = pc.coalesce(texts, digits, spelt.take(distinct.indices))
    row_widths = np.repeat(widths, heights)
    arrays = [
        _to_list_array(row_widths, values) for values in (integers, numbers, texts)
    ]
    return _to_list_array(
        heights, pa.StructArray.from_arrays(arrays, ["integers", "numbers", "texts"])
    )


def _blocks_to_arrow(
    files: pa.RecordBatch, found: list[tuple[int, Block]], request: ScanRequest
) -> pa.RecordBatch:
    file_places, blocks = zip(*found)
    fields = Block(*zip(*blocks))
    described = [
        pa.array(fields.table_name, pa.string()),
        pa.array(fields.table_ord, pa.int64()),
        pa.array(fields.columns, pa.list_(pa.string())),
        pa.array(fields.row_count, pa.int64()),
        pa.array(fields.first_row, pa.int64()),
        _rows_to_arrow(blocks, request),
        pa.array(fields.error, pa.string()),
        pa.array(fields.key_range, pa.binary()),
    ]
    carried = files.take(list(file_places))
    return pa.record_batch(
        carried.columns + described,
        [*carried.schema.names, *Block._fields[: len(described)]],
    )


def _batch_blocks(
    files: pa.RecordBatch,
    blocks_per_file: Iterable[Iterator[Block]],
    request: ScanRequest,
) -> Iterator[pa.RecordBatch]:
    found, cells = [], 0
    for file_place, blocks in enumerate(blocks_per_file):
        for block in blocks:
            found.append((file_place, block))
            cells += (len(block.rows) + 1) * len(block.columns or ())
            if cells >= _BATCH_CELLS:
                yield _blocks_to_arrow(files, found, request)
                found, cells = [], 0
    if found:
        yield _blocks_to_arrow(files, found, request)


def decode_files(
    request: ScanRequest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each file's ``content`` by blocks. A file with a ``location`` gives one key range per table."""
    for files in batches:
        places = zip(files["content"], files["location"].to_pylist())
        blocks = (
            read_file_blocks(content.as_py(), path, request, defer=path is not None)
            for content, path in places
        )
        yield from _batch_blocks(files.drop_columns("content"), blocks, request)


def _measure_range(marked: dict, range_cells: int) -> list[dict]:
    with _connect(marked["location"]) as connection:
        try:
            table = StoredTable(connection, marked["table_name"])
            rows = KeyRange(*pickle.loads(marked["key_range"]))
            page_rows = max(range_cells // table.width(), 1)
            smaller = [
                marked
                | {
                    "key_range": pickle.dumps(tuple(part)),
                    "place": [*marked["place"], number],
                }
                for number, part in enumerate(table.cut(rows, page_rows))
            ]
            return smaller or [
                marked
                | {
                    "row_count": _checked_count(
                        lambda results: table.select(results, rows)
                    )
                }
            ]
        except _READ_ERRORS as error:
            return [marked | {"error": describe_file_error(error)}]


def measure_ranges(
    range_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Give each key range its ``row_count`` or its ``error``. One of over ``range_cells`` is cut up instead."""
    for batch in batches:
        for marked in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(
                _measure_range(marked, range_cells), batch.schema
            )


def _read_range_blocks(marked: dict, request: ScanRequest) -> Iterator[Block]:
    block = Block(
        *(
            marked[name]
            for name in ("table_name", "table_ord", "columns", "row_count", "first_row")
        )
    )
    if marked["error"] or not (
        request.depth == "rows" and block.columns and block.row_count
    ):
        yield block._replace(error=marked["error"])
        return
    with _connect(marked["location"]) as connection:
        table = StoredTable(connection, block.table_name)
        rows = KeyRange(*pickle.loads(marked["key_range"]))
        cursor = table.in_order(_select_list_sql(block.columns), rows)
        while found := cursor.fetchmany(
            max(1, request.block_cells // len(block.columns))
        ):
            yield block._replace(rows=found)
            block = block._replace(first_row=block.first_row + len(found))


def read_ranges(
    request: ScanRequest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each key range, which knows its ``first_row`` by now, by the blocks of its rows."""
    for batch in batches:
        files = batch.select(
            [name for name in batch.schema.names if name not in Block._fields]
        )
        yield from _batch_blocks(
            files,
            (_read_range_blocks(marked, request) for marked in batch.to_pylist()),
            request,
        )
