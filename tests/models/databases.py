"""Reference implementations of jobs that process SQLite database files."""

import csv
import io
import re
import sqlite3
import tempfile
from collections import Counter, defaultdict
from contextlib import closing
from functools import cache
from pathlib import Path
from typing import NamedTuple

from loadcrest.layouts import METRIC_HEADERS, OUTPUT_DATABASES, PROPERTY_FIELDS
from tests.models import scalars, semicolon
from tests.support import make_dataset, quoted, read_rows

KEYS = ("elemId", "setN", "elemType")


class Table(NamedTuple):
    folder: str
    file: str
    month: str
    name: str
    place: int
    columns: list[str] | None
    rows: list[dict] | None


def _read_sqlite_tables(file: dict) -> list[Table] | None:
    if not file["content"]:
        return None if file["content"] is None else []
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(file["content"])
        try:
            table_names = connection.execute(
                "SELECT name FROM sqlite_master WHERE type = 'table'"
            ).fetchall()
        except sqlite3.DatabaseError:
            return None
        file_tables = []
        for ordinal, (name,) in enumerate(table_names, 1):
            try:
                cursor = connection.execute(f"SELECT * FROM {quoted(name)}")
                columns = [column[0] for column in cursor.description]
                rows = [
                    {
                        c: None if isinstance(v, bytes) else v
                        for c, v in zip(columns, row)
                    }
                    for row in cursor
                ]
            except sqlite3.DatabaseError:
                columns = rows = None
            file_tables.append(
                Table(
                    file["folder"],
                    file["file_name"],
                    f"{file['modified_at']:%Y-%m}",
                    name,
                    ordinal,
                    columns,
                    rows,
                )
            )
        return file_tables


@cache
def _load_files(dataset: str) -> list[dict]:
    files = sorted(
        read_rows(dataset, "db_files"),
        key=lambda file: (file["folder"], file["file_name"]),
    )
    return [file | {"tables": _read_sqlite_tables(file)} for file in files]


def tables(dataset: str, outputs: bool = False, damaged: bool = False) -> list[Table]:
    return [
        table
        for file in _load_files(dataset)
        if file["file_name"].endswith(".db")
        and (outputs or file["file_name"] not in OUTPUT_DATABASES)
        for table in file["tables"] or []
        if damaged or table.rows is not None
    ]


def cell_text(cell) -> str:
    if isinstance(cell, float):
        return re.sub(r"^(-?\d+)(e|$)", r"\1.0\2", "%.15g" % cell)
    return "" if cell is None else str(cell)


def _parse_integer(cell):
    return cell if isinstance(cell, int) else None


def _numeric_values(row: dict) -> dict:
    return {
        name: float(cell)
        for name, cell in row.items()
        if name not in KEYS and isinstance(cell, int | float)
    }


def _rows_by_element(dataset: str, definitions: bool) -> dict:
    grouped_rows = defaultdict(list)
    for table in tables(dataset):
        for row_index, row in enumerate(table.rows):
            if (table.name == "Elements") == definitions and isinstance(
                row.get("elemId"), int
            ):
                cells = (
                    {name: cell_text(cell) for name, cell in row.items()}
                    if definitions
                    else _numeric_values(row)
                )
                grouped_rows[table.folder, row["elemId"]].append(
                    (table.file, row_index, cells)
                )
    return dict(grouped_rows)


def _maxima(rows: list) -> dict:
    return {
        name: max((cells[name] for *_, cells in rows if name in cells), default=None)
        for name in METRIC_HEADERS
    }


def verify_folder_elements(dataset):
    definitions = _rows_by_element(dataset, True)
    for folder in {file["folder"] for file in _load_files(dataset)}:
        elements = {
            element: rows
            for (source_folder, element), rows in definitions.items()
            if source_folder == folder
        }
        conflicts = sorted(
            (file, n, element)
            for element, rows in elements.items()
            for file, n, cells in rows
            if cells != rows[0][2]
        )
        file, _, element = conflicts[0] if conflicts else (None, None, None)
        yield folder, "mismatch" if conflicts else "ok", len(elements), len(
            {r[2] for r in conflicts}
        ), element, file


def _get_verified_elements(dataset: str) -> dict:
    verified_folders = {
        folder
        for folder, status, *_ in verify_folder_elements(dataset)
        if status == "ok"
    }
    return {
        key: rows[0][2]
        for key, rows in _rows_by_element(dataset, True).items()
        if key[0] in verified_folders
    }


def build_verified_elements(dataset):
    for key, cells in _get_verified_elements(dataset).items():
        yield *key, *(
            scalars.cast_value(cells.get(field.header), field.type)
            for field in PROPERTY_FIELDS
        )


def _compute_envelopes(dataset: str, summed: bool):
    verified = _get_verified_elements(dataset)
    results = {
        key: rows
        for key, rows in _rows_by_element(dataset, False).items()
        if key in verified
    }
    folder_columns = {
        (folder, name)
        for (folder, _), rows in results.items()
        for *_, cells in rows
        for name in cells
    }
    for (folder, element), rows in results.items():
        element_type, maxima = verified[folder, element].get("elemType"), _maxima(rows)
        for end in "ij" if summed and element_type == "2" else "":
            maxima[f"Asw1{end}"] = max(
                cells.get(f"Asw1{end}", 0) + cells.get(f"Asw2{end}", 0)
                for *_, cells in rows
            )
            maxima[f"Asw2{end}"] = 0
        if element_type == "2" or any(cells for *_, cells in rows):
            metrics = (
                value if (folder, name) in folder_columns else None
                for name, value in maxima.items()
            )
            yield folder, 1, element, scalars.leading_integer(element_type), *metrics


def build_envelope_database(dataset):
    return _compute_envelopes(dataset, summed=False)


def build_summed_envelope_database(dataset):
    return _compute_envelopes(dataset, summed=True)


def deliver_folder_outputs(dataset):
    envelope_files = ("Envelope.db", "Envelope_Summed.db")
    report_files = (
        "Enveloped_Reinforcement_Analysis.db",
        "Enveloped_Reinforcement_Analysis.csv",
    )
    for files, table, rows in (
        (
            envelope_files,
            "Elements",
            [row[:2] for row in build_verified_elements(dataset)],
        ),
        (
            envelope_files,
            "Enveloped Reinforcement",
            [(row[0], row[2]) for row in build_envelope_database(dataset)],
        ),
        (
            report_files,
            "EnvelopedReinforcement",
            [row[:2] for row in analyze_envelope_sources(dataset)],
        ),
    ):
        elem_counts = Counter(folder for folder, _ in set(rows))
        for folder, count in Counter(folder for folder, _ in rows).items():
            yield from (
                (
                    folder,
                    f"{folder}/{name}".lstrip("/"),
                    table,
                    count,
                    elem_counts[folder],
                )
                for name in files
            )


def stream_database_drop_folder(dataset):
    for key, rows in _rows_by_element(dataset, False).items():
        yield *key, len({file for file, *_ in rows}), *_maxima(rows).values()


def _read_committed_state(
    db_bytes: bytes | None, wal_bytes: bytes | None, folder: str
) -> bytes | None:
    """Return the database bytes after SQLite checkpoints the write-ahead log (WAL), or None if unreadable."""
    if db_bytes is None or wal_bytes is None:
        return None
    path = Path(tempfile.mkdtemp(dir=folder), "a.db")
    path.write_bytes(db_bytes)
    path.with_name("a.db-wal").write_bytes(wal_bytes)
    with closing(sqlite3.connect(path)) as connection:
        try:
            connection.executescript(
                "PRAGMA synchronous = OFF; PRAGMA journal_mode = DELETE"
            )
        except sqlite3.DatabaseError:
            return None
    return path.read_bytes()


def stream_live_databases(dataset):
    files = {
        (row["folder"], row["file_name"]): row
        for row in read_rows(dataset, "issue_files")
    }
    with tempfile.TemporaryDirectory() as tmp_dir:
        for (folder, name), file in files.items():
            if name.endswith(".db"):
                wal_file = files.get((folder, f"{name}-wal"), {"content": b""})
                file["content"] = _read_committed_state(
                    file["content"], wal_file["content"], tmp_dir
                )
        snapshot = make_dataset(tmp_dir, db_files=list(files.values()))
        verified = _get_verified_elements(snapshot)
        results = _rows_by_element(snapshot, False)
    for key in verified.keys() & results.keys():
        rows, is_shell = results[key], verified[key].get("elemType") == "2"
        sums = (
            max(
                cells.get(f"Asw1{end}", 0) + cells.get(f"Asw2{end}", 0)
                for *_, cells in rows
            )
            for end in "ij"
        )
        yield *key, len({file for file, *_ in rows}), *_maxima(rows).values(), *(
            s if is_shell else None for s in sums
        )


def all_cells(dataset):
    storage_classes = {int: "integer", float: "real", str: "text"}
    for table in tables(dataset):
        for row_number, row in enumerate(table.rows, 1):
            for column_number, (column, cell) in enumerate(row.items(), 1):
                values = (
                    cell if isinstance(cell, cell_type) else None
                    for cell_type in storage_classes
                )
                storage_class = storage_classes.get(type(cell), "null")
                yield table.folder, table.file, table.name, row_number, column_number, column, storage_class, *values


def query_database_tables(dataset):
    return (cell for cell in all_cells(dataset) if cell[2] in ("Beams", "Run Info"))


def envelope_any_numeric_column(dataset):
    definitions = _rows_by_element(dataset, True)
    for key, rows in _rows_by_element(dataset, False).items():
        for name in {
            name
            for *_, cells in rows
            for name in cells
            if key in definitions and not name.startswith("__")
        }:
            values = [cells[name] for *_, cells in rows if name in cells]
            yield *key, name, max(values), len(values), name in METRIC_HEADERS


def _area_cells(dataset: str):
    for table in tables(dataset):
        if {"elemId", "setN"} <= set(table.columns):
            yield from (
                (table, row, name)
                for row in table.rows
                for name in row
                if name.startswith("As")
            )


def _build_report(cells):
    candidates = defaultdict(list)
    for table, row, name in cells:
        if isinstance(row["elemId"], int):
            record = (
                scalars.lenient(row[name]),
                table.file,
                table.name,
                _parse_integer(row["setN"]) or 0,
                table.month,
            )
            candidates[table.folder, row["elemId"], name].append(record)
    return [
        (*key, *max(records, key=lambda record: record[0]))
        for key, records in candidates.items()
    ]


def analyze_envelope_sources(dataset):
    return [entry[:-1] for entry in _build_report(_area_cells(dataset))]


def analyze_sources_resumable(dataset):
    return _build_report(sorted(_area_cells(dataset), key=lambda cell: cell[0].month))


def text_cells_read_as_numbers(dataset):
    files_by_value = defaultdict(list)
    for table, row, name in _area_cells(dataset):
        if isinstance(row[name], str):
            files_by_value[table.folder, row[name]].append(table.file)
    return [
        (*key, scalars.lenient(key[1]), len(files), len(set(files)))
        for key, files in files_by_value.items()
    ]


def discover_source_files(dataset):
    def classify_file(file):
        if not file["file_name"].endswith(".db"):
            return "other"
        if file["file_name"] in OUTPUT_DATABASES:
            return "own_output"
        return "unreadable" if file["tables"] is None else "source"

    source_counts = Counter(
        file["folder"]
        for file in _load_files(dataset)
        if classify_file(file) == "source"
    )
    for file in _load_files(dataset):
        size = None if file["content"] is None else len(file["content"])
        table_count = len(file["tables"]) if classify_file(file) == "source" else None
        yield file["folder"], file["file_name"], classify_file(
            file
        ), size, table_count, source_counts[file["folder"]]


def list_database_tables(dataset):
    for table in tables(dataset, outputs=True, damaged=True):
        metadata = None, None, None, "unreadable", "unreadable"
        if table.rows is not None:
            n_areas = sum(name.startswith("As") for name in table.columns)
            keyed_role = "elements" if table.name == "Elements" else "results"
            builder = keyed_role if "elemId" in table.columns else "no_key"
            analyzer = (
                "no_key"
                if {"elemId", "setN"} - set(table.columns)
                else "results" if n_areas else "no_measures"
            )
            metadata = len(table.columns), len(table.rows), n_areas, builder, analyzer
        yield table.folder, table.file, table.name, table.place, *metadata


def land_database_rows(dataset):
    for table in tables(dataset):
        if table.name != "Elements" and "elemId" in table.columns:
            for row_number, row in enumerate(table.rows, 1):
                keys = [_parse_integer(row.get(name)) for name in KEYS]
                metrics = map(_numeric_values(row).get, METRIC_HEADERS)
                text_cell_count = sum(
                    isinstance(row.get(name), str) for name in METRIC_HEADERS
                )
                yield table.folder, table.file, table.name, table.place, row_number, *keys, *metrics, text_cell_count


def storage_class_profile(dataset):
    cells_by_column = defaultdict(list)
    for table in tables(dataset, outputs=True):
        for name in table.columns:
            cells_by_column[table.name, name].append([row[name] for row in table.rows])
    for key, cells_per_file in cells_by_column.items():
        cells = [cell for file_cells in cells_per_file for cell in file_cells]
        type_counts, numbers = Counter(map(type, cells)), [
            float(c) for c in cells if isinstance(c, int | float)
        ]
        counts = (type_counts[cell_type] for cell_type in (int, float, str, type(None)))
        yield *key, len(cells_per_file), *counts, min(numbers, default=None), max(
            numbers, default=None
        )


def schema_drift_across_databases(dataset):
    tables_by_name = defaultdict(list)
    for table in tables(dataset):
        tables_by_name[table.folder, table.name].append(table)
    for key, group in tables_by_name.items():
        for name in {name for table in group for name in table.columns}:
            if missing_from := [
                table.file for table in group if name not in table.columns
            ]:
                yield *key, name, len(group) - len(missing_from), len(
                    missing_from
                ), min(missing_from)


def _raw_file_name(table: Table) -> str:
    return f"{table.file[:-3]}_{table.name}.csv"


def _sanitized_file_name(table: Table) -> str:
    return (
        "".join("_" if c == " " else c for c in table.name if c not in '\\/*?:"<>|')
        + ".csv"
    )


def _raw_records(table: Table) -> list[str]:
    return [
        ";".join(table.columns),
        *(";".join(map(cell_text, row.values())) for row in table.rows),
    ]


def export_name_audit(dataset):
    all_tables = tables(dataset, outputs=True)
    raw = Counter((table.folder, _raw_file_name(table)) for table in all_tables)
    sanitized = Counter(
        (table.folder, table.file, _sanitized_file_name(table)) for table in all_tables
    )
    for t in all_tables:
        header = ";".join(t.columns).replace(" ", "_").replace(",", "")
        collisions = (
            raw[t.folder, _raw_file_name(t)] > 1,
            sanitized[t.folder, t.file, _sanitized_file_name(t)] > 1,
        )
        yield t.folder, t.file, t.name, _raw_file_name(t), _sanitized_file_name(
            t
        ), header, *collisions


def export_databases_to_csv(dataset):
    files = {
        (t.folder, _raw_file_name(t)): _raw_records(t)
        for t in tables(dataset, outputs=True)
        if "/" not in t.name
    }
    return [
        (*key, index, text)
        for key, records in files.items()
        for index, text in enumerate(records)
    ]


def export_quoted_cp1251_csv(dataset):
    def format_record(cells) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow(cells)
        return buffer.getvalue().removesuffix("\r\n")

    files = {}
    for table in tables(dataset, outputs=True):
        records = [
            format_record(table.columns),
            *(format_record(row.values()) for row in table.rows),
        ]
        if all(len(text.encode("cp1251", "ignore")) == len(text) for text in records):
            files[table.folder, table.file, _sanitized_file_name(table)] = records
    return [
        (*key, index, text)
        for key, records in files.items()
        for index, text in enumerate(records)
    ]


def export_import_round_trip(dataset):
    for table in tables(dataset, outputs=True):
        if "/" not in table.name:
            parsed = semicolon.parse(
                table.folder,
                _raw_file_name(table),
                "".join(f"{text}\n" for text in _raw_records(table)),
            )
            names = table.folder, table.file, table.name, parsed.db, parsed.table
            imported_rows = (
                semicolon.stored_lines(parsed) if semicolon.is_accepted(parsed) else ()
            )
            yield *names, parsed.table == table.name, len(table.rows), len(
                imported_rows
            )
