"""Reference implementations of jobs that process semicolon-delimited CSV files."""

from collections import defaultdict
from functools import cache
from itertools import zip_longest
from typing import NamedTuple

from loadcrest.layouts import (
    ELEMENTS_TABLE,
    ENVELOPE_FIELDS,
    ENVELOPE_TABLE,
    STANDARD_TABLES,
)
from tests.models import scalars
from tests.models.scalars import at, split_fields, folded, whole
from tests.support import read_rows

KEY_COLUMN_INDEXES = {ELEMENTS_TABLE: 0, ENVELOPE_TABLE: 1}


class File(NamedTuple):
    folder: str
    name: str
    content: str | None
    db: str | None
    table: str | None
    header: list[str]
    data: dict[int, str]
    kept: dict[int, list[str]]


def parse(folder: str, name: str, content: str | None) -> File:
    db, table = (
        name[:-4].rsplit("_", 1)
        if name.endswith(".csv") and "_" in name
        else (None, None)
    )
    header_line, *data_lines = scalars.split_lines(content) or [""]
    header = split_fields(header_line)
    data = dict(enumerate(data_lines, 2))
    valid_rows = {
        n: split_fields(line)
        for n, line in data.items()
        if line and len(split_fields(line)) == len(header)
    }
    return File(folder, name, content, db, table, header, data, valid_rows)


@cache
def _load_files(dataset: str) -> list[File]:
    return sorted(
        parse(row["folder"], row["file_name"], row["content"])
        for row in read_rows(dataset, "csv_files")
    )


def _files_with_valid_names(dataset: str) -> list[File]:
    return [file for file in _load_files(dataset) if file.db is not None]


def _files_with_inferred_schema(dataset: str) -> list[File]:
    return [
        file
        for file in _files_with_valid_names(dataset)
        if file.table not in STANDARD_TABLES
    ]


def _has_unique_column_names(file: File) -> bool:
    return len(set(map(folded, file.header))) == len(file.header)


def declared_types(file: File) -> list[str]:
    return [
        scalars.type_of(at(split_fields(file.data.get(2, "")), index) or "")
        for index in range(len(file.header))
    ]


def stored_lines(file: File) -> dict[int, list[str]]:
    first_line_by_key = {}
    for line_no, fields in file.kept.items():
        key = at(fields, KEY_COLUMN_INDEXES.get(file.table))
        first_line_by_key.setdefault(
            (line_no,) if key is None else scalars.key_of(key), line_no
        )
    return {line_no: file.kept[line_no] for line_no in first_line_by_key.values()}


def is_accepted(file: File) -> bool:
    header_valid = (
        0 < len(file.header) <= 2000
        and _has_unique_column_names(file)
        and "\0" not in "".join(file.header)
    )
    return bool(file.content) and (file.table in STANDARD_TABLES or header_valid)


def import_csv_to_databases(dataset):
    tables = {}
    for file in filter(is_accepted, _files_with_valid_names(dataset)):
        column_count = len(STANDARD_TABLES.get(file.table, file.header))
        table_key = file.folder, file.db, folded(file.table)
        table_name, table_column_count, seen_keys = tables.setdefault(
            table_key, (file.table, column_count, set())
        )
        for line_no, fields in (
            file.kept.items() if column_count == table_column_count else ()
        ):
            key_field = at(fields, KEY_COLUMN_INDEXES.get(table_name))
            if (
                key := (
                    (file.name, line_no)
                    if key_field is None
                    else scalars.key_of(key_field)
                )
            ) not in seen_keys:
                seen_keys.add(key)
                yield file.folder, file.db, table_name, len(
                    seen_keys
                ), line_no, ";".join(fields[:column_count])


def import_rejected_lines(dataset):
    for file in _files_with_valid_names(dataset):
        for line_no in file.data.keys() - stored_lines(file).keys():
            line = file.data[line_no]
            reason = "duplicate_key" if line_no in file.kept else "field_count"
            if line.endswith(";") and len(split_fields(line)) == len(file.header) - 1:
                reason = "lost_last_field"
            yield file.folder, file.name, line_no, reason if line else "blank", line


def _first_line_by_id(file: File) -> dict[int, int]:
    line_by_id = {
        whole(at(fields, KEY_COLUMN_INDEXES[file.table])): n
        for n, fields in reversed(file.kept.items())
    }
    return {
        element: line_no
        for element, line_no in line_by_id.items()
        if element is not None
    }


def _standard_table(dataset: str, table: str):
    for file in _files_with_valid_names(dataset):
        for line_no in _first_line_by_id(file).values() if file.table == table else ():
            cells = (
                scalars.cast_value(at(file.kept[line_no], n), f.type)
                for n, f in enumerate(STANDARD_TABLES[table])
            )
            yield file.folder, file.db, *cells, line_no


def import_elements_csv(dataset):
    return _standard_table(dataset, ELEMENTS_TABLE)


def import_envelope_csv(dataset):
    return _standard_table(dataset, ENVELOPE_TABLE)


def imported_foreign_key_orphans(dataset):
    parent_ids = {
        (f.folder, f.db): _first_line_by_id(f)
        for f in _files_with_valid_names(dataset)
        if f.table == ELEMENTS_TABLE
    }
    for file in _files_with_valid_names(dataset):
        for element, line_no in (
            _first_line_by_id(file).items() if file.table == ENVELOPE_TABLE else ()
        ):
            if element not in parent_ids.get((file.folder, file.db), ()):
                yield file.folder, file.db, element, line_no, (
                    file.folder,
                    file.db,
                ) in parent_ids


def import_results_repaired(dataset):
    for file in _files_with_valid_names(dataset):
        lines = (
            scalars.split_lines((file.content or "").removeprefix("\ufeff"))
            if file.table != ELEMENTS_TABLE
            else []
        )
        header, *data = [
            [field.strip(scalars.WHITESPACE) for field in line.split(";")]
            for line in lines
        ] or [[]]
        for line_no, fields in enumerate(data, 2):
            by_name = {
                folded(name): field.replace(",", ".")
                for name, field in reversed(list(zip(header, fields)))
            }
            cells = [
                scalars.cast_value(by_name.get(folded(field.header)), field.type)
                for field in ENVELOPE_FIELDS
            ]
            if len(fields) == len(header) and cells[1] is not None:
                yield file.folder, file.name, line_no, *cells


def load_beam_connectivity(dataset):
    links = {}
    for file in _load_files(dataset):
        for line_no, line in file.data.items() if file.name == "beam.csv" else ():
            cells = [whole(field) for field in split_fields(line)]
            if len(cells) == 3 and None not in cells:
                links.setdefault(
                    (file.folder, cells[0]), (file.folder, *cells, line_no)
                )
    return links.values()


def analyze_csv_results(dataset):
    candidates = defaultdict(list)
    for file in _files_with_inferred_schema(dataset):
        header_valid = _has_unique_column_names(file) and {"elemId", "setN"} <= set(
            file.header
        )
        for row in (
            dict(zip(file.header, fields))
            for fields in file.kept.values()
            if header_valid
        ):
            element, load_set = (
                scalars.truncated(row["elemId"]),
                scalars.truncated(row["setN"]) or 0,
            )
            for name in (
                name for name in row if name.startswith("As") and element is not None
            ):
                candidates[file.folder, element, name].append(
                    (scalars.lenient(row[name]), f"{file.db}.db", file.table, load_set)
                )
    return [
        (*key, *max(records, key=lambda record: record[0]))
        for key, records in candidates.items()
    ]


def csv_header_position_audit(dataset):
    for file in _files_with_valid_names(dataset):
        if file.table in STANDARD_TABLES and file.content:
            expected_header = [field.header for field in STANDARD_TABLES[file.table]]
            for position, (expected, actual) in enumerate(
                zip_longest(expected_header, file.header), 1
            ):
                if expected != actual:
                    actual_position = (
                        file.header.index(expected) + 1
                        if expected in file.header
                        else None
                    )
                    yield file.folder, file.name, position, expected, actual, actual_position
