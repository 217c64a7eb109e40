"""Write many SQLite databases in parallel.

Each database is written by a single task that streams its sorted rows. For a large database, all tasks first
serialize the rows into small database chunks, which SQLite then copies in without passing rows through Python again.
On a mounted file system the database is built directly on disk. Object stores do not support in-place writes, so it
is built in the session's mounted folder and then streamed to the store. A row or table that SQLite rejects fails the
job; callers must validate the data beforehand.
"""

import sqlite3
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.errors import SharedFolderError
from loadcrest.functions.columns import sql_literal
from loadcrest.layouts import FILE_KEY, Field
from loadcrest.operators.skew import find_hot_keys, split_by_hot_keys
from loadcrest.runtime import paths
from loadcrest.runtime.shared import MOUNT_SETTING, mounted_folder
from loadcrest.sinks.named_files import (
    LISTING_DDL,
    OutputFolder,
    iter_file_bytes,
    pack_into_blocks,
    repartition_and_sort_by_file,
)
from loadcrest.sources.sqlite_ranges import quote_name

_TABLE_KEY = (*FILE_KEY, "table_name")
# Size limit, in 4 KB pages, for a database built in memory when no mounted folder is available.
_MOST_PAGES_IN_MEMORY = 1 << 15


def column_definitions(fields: Iterable[Field]) -> Column:
    """Convert a fixed layout to the ``columns`` array expected by ``write_databases``."""
    definitions = (
        f"struct({sql_literal(field.header)} AS name, '{field.type}' AS type)"
        for field in fields
    )
    return F.expr(f"array({', '.join(definitions)})")


def _to_python(values: pa.Array) -> list:
    """Convert to Python values column-wise, which is much faster than per cell. Structs become tuples."""
    if pa.types.is_struct(values.type):
        return list(zip(*map(_to_python, values.flatten())))
    if pa.types.is_list(values.type):
        flattened = _to_python(values.flatten())
        offsets = np.asarray(values.offsets)
        return [
            flattened[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    if pa.types.is_integer(values.type) and values.null_count:
        return values.to_pylist()
    # Null doubles become NaN here, which SQLite converts back to NULL.
    return np.asarray(values).tolist()


def _row_placeholders_sql(width: int) -> str:
    """Build a VALUES clause of placeholders. SQLite names its columns column1, column2 and so on."""
    return f"VALUES ({', '.join('?' * width)})"


def _pack_cells(cells: pa.Array) -> bytes:
    """Serialize rows as a SQLite database with a single untyped table, ``cells``."""
    rows = _to_python(cells)
    width = len(rows[0])
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(
            f"CREATE TABLE cells ({', '.join(f'column{n + 1}' for n in range(width))})"
        )
        connection.executemany(
            f"INSERT INTO cells {_row_placeholders_sql(width)}", rows
        )
        connection.commit()
        return connection.serialize()


def _insert_contents(
    connection: sqlite3.Connection,
    table: str,
    column_mask: Sequence[bool],
    contents: Iterator,
) -> None:
    """Insert ``contents``, either all rows or all serialized chunks. Missing trailing cells are padded with NULL."""

    def build_insert_sql(source: str, width: int) -> str:
        select_exprs = (
            f"column{n}" if n <= width else "NULL"
            for n, keep in enumerate(column_mask, 1)
            if keep
        )
        return f"INSERT INTO main.{quote_name(table)} SELECT {', '.join(select_exprs)} FROM {source}"

    first = next(contents, None)
    if isinstance(first, bytes):
        for chunk in chain([first], contents):
            connection.commit()
            connection.deserialize(chunk, name="piece")
            width = len(connection.execute("PRAGMA piece.table_info(cells)").fetchall())
            connection.execute(build_insert_sql("piece.cells", width))
    elif first is not None:
        connection.executemany(
            build_insert_sql(f"({_row_placeholders_sql(len(first))})", len(first)),
            chain([first], contents),
        )


def _populate_database(connection: sqlite3.Connection, rows: Iterator[tuple]) -> None:
    # No journal is needed because the temporary file is never used if the write fails.
    connection.executescript(
        "PRAGMA journal_mode = OFF; PRAGMA synchronous = OFF; ATTACH ':memory:' AS piece; BEGIN"
    )
    for table, table_rows in groupby(rows, itemgetter(2)):
        contents = map(itemgetter(3), table_rows)
        definition, column_mask = next(contents)
        connection.execute(f"CREATE TABLE main.{quote_name(table)} ({definition})")
        _insert_contents(connection, table, column_mask, contents)
    connection.commit()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (folder, file_name, table_name, cells) tuples, taking cells from the column for each row's layout."""
    for batch in batches:
        layout_ids = np.asarray(batch["layout"]).tolist()
        cells = {
            layout_id: iter(_to_python(batch[f"cells_{layout_id}"].drop_null()))
            for layout_id in set(layout_ids)
        }
        yield from zip(
            *(np.asarray(batch[key]) for key in _TABLE_KEY),
            map(next, map(cells.get, layout_ids)),
        )


@contextmanager
def _create_database(
    output: OutputFolder, draft: str, mount: str | None
) -> Iterator[sqlite3.Connection]:
    """Yield a connection to an empty database. On successful exit, the database is stored at ``draft``."""
    if isinstance(output.filesystem, arrow_fs.LocalFileSystem):
        with closing(sqlite3.connect(draft)) as connection:
            yield connection
    elif mount:
        with tempfile.TemporaryDirectory(dir=mount) as temp_dir:
            with closing(sqlite3.connect(f"{temp_dir}/draft")) as connection:
                yield connection
            output.fill(
                draft, iter_file_bytes(arrow_fs.LocalFileSystem(), f"{temp_dir}/draft")
            )
    else:
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.execute(f"PRAGMA max_page_count = {_MOST_PAGES_IN_MEMORY}")
            try:
                yield connection
            except sqlite3.OperationalError as error:
                if error.sqlite_errorcode != sqlite3.SQLITE_FULL:
                    raise
                raise SharedFolderError(
                    f"Set {MOUNT_SETTING}: a database is too large for memory."
                ) from error
            output.fill(draft, [connection.serialize()])


def _write(
    root: str, mount: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    output = OutputFolder(root)
    for (folder, file_name), rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
        with output.new_file(folder, file_name) as temp_path, _create_database(
            output, temp_path, mount
        ) as connection:
            _populate_database(connection, rows)
    yield output.listing()


def _build_definition_rows(tables: DataFrame) -> DataFrame:
    """Build a header row per table with its SQL definition and column mask. It sorts before the data rows."""
    columns_sql = """transform(columns, column -> '"' || replace(column.name, '"', '""') || '" ' || column.type)"""
    definition_sql = f"concat_ws(', ', {columns_sql}, nullif(constraints, ''))"
    return tables.selectExpr(
        *_TABLE_KEY,
        f"struct({definition_sql}, transform(columns, c -> c IS NOT NULL)) AS cells",
    )


def write_databases(
    tables: DataFrame, rows: Sequence[DataFrame], root: str
) -> DataFrame:
    """Write one database per ``folder`` and ``file_name`` under ``root``, and return the file listing.

    :param tables: one row per table: folder, file_name, table_name, ``count`` (approximate row count),
        ``constraints`` (SQL text or null) and ``columns``, an array of (name, type) in which a null entry drops
        the corresponding cell from every row.
    :param rows: the table data, as one DataFrame per layout: folder, file_name, table_name, a non-null
        ``position`` sort key, and ``cells``. Cells are a struct of typed values or an array of strings, which
        SQLite converts to the column's type where possible and otherwise stores as text.
    """
    layout_dfs = [df.select(*_TABLE_KEY, "position", "cells") for df in rows]
    large_files = find_hot_keys(
        tables.groupBy(*FILE_KEY).agg(F.sum("count").alias("count")), FILE_KEY
    )
    if large_files is not None:
        small_dfs, large_dfs = zip(
            *(split_by_hot_keys(df, large_files, FILE_KEY) for df in layout_dfs)
        )
        layout_dfs = [
            *small_dfs,
            *(
                pack_into_blocks(
                    df, _TABLE_KEY, ["position"], "cells", _pack_cells, "binary"
                )
                for df in large_dfs
            ),
        ]
    combined_df = _build_definition_rows(tables).selectExpr(
        *_TABLE_KEY, "0 AS layout", "cells AS cells_0"
    )
    for layout_id, df in enumerate(layout_dfs, 1):
        tagged_df = df.selectExpr(
            *_TABLE_KEY,
            "position",
            f"{layout_id} AS layout",
            f"cells AS cells_{layout_id}",
        )
        combined_df = combined_df.unionByName(tagged_df, allowMissingColumns=True)
    sorted_df = repartition_and_sort_by_file(
        combined_df, "table_name", "position"
    ).drop("position")
    spark = tables.sparkSession
    return sorted_df.mapInArrow(
        partial(_write, paths.qualify_path(spark, root), mounted_folder(spark)),
        LISTING_DDL,
    )
