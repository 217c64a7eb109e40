"""Parse edited semicolon-delimited files into database rows.

Lines that cannot be loaded are flagged with a ``reason`` rather than filtered out, so that jobs can quarantine them.
Keys are deduplicated within each file chunk first, which reduces a heavily skewed key to one line per chunk.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.functions.columns import sql_literal, positions
from loadcrest.functions.delimited import clean_record
from loadcrest.functions.names import ascii_lower
from loadcrest.functions.numbers import comparison_key, strict_number, whole_number
from loadcrest.functions.text import line_count
from loadcrest.layouts import (
    BEAM_FIELDS,
    BEAM_FILE,
    ENVELOPE_FIELDS,
    FILE_KEY,
    DEFAULT_CONVENTIONS,
    Conventions,
    Field,
)
from loadcrest.operators.skew import skew_aware_join
from loadcrest.operators.typed_fields import with_typed_fields
from loadcrest.runtime.shared import checkpoint
from loadcrest.sources.semicolon import (
    explode_lines,
    has_duplicate_names,
    route_files,
    with_declared_types,
    with_header,
)
from loadcrest.sources.text_pieces import file_head, is_chunked, lines_before

_TABLE_KEY = (*FILE_KEY, "db_name", "table_name")
_CHUNK_KEY = (*FILE_KEY, "lines_before")
_STORED_TABLE_KEY = ("folder", "db_name", "table_name")
# SQLite's limit on the number of columns per table.
_MAX_COLUMNS = 2000


def key_field(names: Conventions = DEFAULT_CONVENTIONS) -> Column:
    """Extract a line's elemId: the first field in Elements, the second in the envelope table, otherwise null."""
    table = F.col("table_name")
    record = F.col("record")
    second_field = F.when(
        record.contains(";"),
        F.substring_index(F.substring_index(record, ";", 2), ";", -1),
    )
    first_field = F.substring_index(record, ";", 1)
    return F.when(table == names.elements_table, first_field).when(
        table == names.envelope_table, second_field
    )


def _flag_duplicate_keys(lines: DataFrame, *scopes: Sequence[str]) -> DataFrame:
    """Flag lines that repeat an earlier non-null ``key`` as 'duplicate_key', checking successively wider scopes."""
    is_candidate = F.expr("key IS NOT NULL AND reason IS NULL")
    for scope in scopes:
        # Salt the other lines with their line number to avoid skew on the null key.
        key_window = Window.partitionBy(
            "key", F.when(is_candidate, 0).otherwise(F.col("line_no")), *scope
        )
        is_duplicate = is_candidate & (
            F.row_number().over(key_window.orderBy("file_name", "line_no")) > 1
        )
        lines = lines.withColumn(
            "reason", F.when(is_duplicate, "duplicate_key").otherwise(F.col("reason"))
        )
    return lines


def _get_dedup_scopes(files: DataFrame) -> list[Sequence[str]]:
    return [_CHUNK_KEY, FILE_KEY] if is_chunked(files) else [FILE_KEY]


def _with_table_key(lines: DataFrame, names: Conventions) -> DataFrame:
    keyed = lines.withColumn("key", F.when(F.col("reason").isNull(), key_field(names)))
    return keyed.withColumn("key", comparison_key(F.col("key")))


def find_rejected_lines(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return the data lines that an import rejects: 'blank', 'lost_last_field', 'field_count' or 'duplicate_key'."""
    lines = explode_lines(
        with_header(route_files(files, names).filter("db_name IS NOT NULL")),
        *_TABLE_KEY,
    )
    may_be_rejected = (
        F.col("table_name").isin(*names.standard_tables) | F.col("reason").isNotNull()
    )
    flagged = _flag_duplicate_keys(
        _with_table_key(lines.filter("line_no > 1").filter(may_be_rejected), names),
        *_get_dedup_scopes(files),
    )
    return flagged.filter("reason IS NOT NULL").select(
        *FILE_KEY, "line_no", "reason", "line_text"
    )


def _with_table_metadata(
    files: DataFrame, keep_empty_last: bool, names: Conventions
) -> DataFrame:
    """Add each file's inferred ``columns``, its ``line_count`` and its ``skipped`` reason, if any."""
    header, status = F.col("header"), F.col("status")
    schema_error = (
        F.when(F.array_size(header) == 0, "empty_header")
        .when(F.array_size(header) > _MAX_COLUMNS, "too_many_columns")
        .when(F.concat_ws("", "table_name", header).contains("\0"), "nul_in_name")
        .when(has_duplicate_names(header), "repeated_header")
    )
    return with_declared_types(
        with_header(route_files(files, names), keep_empty_last), keep_empty_last
    ).withColumns(
        {
            "skipped": F.when(status == "inferred", schema_error).when(
                status != "fixed", status
            ),
            "columns": F.arrays_zip(
                header.alias("name"), F.col("declared_types").alias("type")
            ),
            "line_count": line_count(F.col("content")),
        }
    )


def _merge_case_variant_tables(tables: DataFrame, names: Conventions) -> DataFrame:
    """Merge a database's tables whose names differ only by case into the first, if their column counts match.

    SQLite ignores ASCII case in table names.
    """
    layouts = names.standard_tables.items()
    standard_widths = (
        F.when(F.col("table_name") == table, len(layout)) for table, layout in layouts
    )
    table_info = F.struct(
        "table_name",
        F.coalesce(*standard_widths, F.array_size("header")).alias("width"),
    )
    name_window = Window.partitionBy(
        "folder", "db_name", ascii_lower(F.col("table_name"))
    )
    case_variants = (
        tables.filter(F.col("skipped").isNull() & (lines_before(tables) == 0))
        .select(
            *FILE_KEY,
            table_info.alias("own"),
            F.min(table_info).over(name_window).alias("first"),
        )
        .filter("own != first")
        .selectExpr(
            *FILE_KEY, "first.table_name AS joins", "own.width = first.width AS fits"
        )
    )
    return skew_aware_join(tables, case_variants, FILE_KEY, "left").withColumns(
        {
            "table_name": F.coalesce("joins", "table_name"),
            "skipped": F.expr("if(NOT fits, 'name_taken', skipped)"),
            "columns": F.expr("if(joins IS NULL, columns, NULL)"),
        }
    )


def _has_case_variant_tables(files: DataFrame) -> bool:
    routed_files = route_files(files).filter("db_name IS NOT NULL")
    name_groups = routed_files.groupBy(
        "folder", "db_name", ascii_lower(F.col("table_name"))
    )
    return (
        not name_groups.agg(F.expr("min(table_name) < max(table_name) AS differ"))
        .filter("differ")
        .isEmpty()
    )


def _renumber_across_chunks(numbered: DataFrame) -> DataFrame:
    """Offset each chunk's ``row_no`` by the row count of the same table's preceding chunks and files."""
    chunk_counts = numbered.groupBy(*_TABLE_KEY, "lines_before").agg(
        F.max("row_no").alias("rows")
    )
    running_total = F.sum("rows").over(
        Window.partitionBy(*_STORED_TABLE_KEY).orderBy("file_name", "lines_before")
    )
    with_offsets = skew_aware_join(
        numbered,
        chunk_counts.select(
            *_CHUNK_KEY, (running_total - F.col("rows")).alias("rows_before")
        ),
        _CHUNK_KEY,
    )
    return with_offsets.withColumn("row_no", F.expr("rows_before + row_no")).drop(
        "rows_before"
    )


def parse_database_lines(
    files: DataFrame,
    keep_empty_last: bool = False,
    apart: bool = False,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Parse every line of every file for database import. With ``apart``, treat each file independently.

    Accepted lines have a null reason, a ``row_no`` and a ``record_text`` truncated to the table's column count.
    Line 1 has the file's skip reason, or otherwise 'header' and, if the file starts a table, its ``columns``.
    """
    tables = _with_table_metadata(files, keep_empty_last, names)
    if has_case_variants := not apart and _has_case_variant_tables(files):
        tables = _merge_case_variant_tables(tables, names)
    # Repartition chunks before exploding them, so that per-chunk windows need no further shuffle.
    repartitioned = tables.repartition(
        *FILE_KEY, *([lines_before(files)] if is_chunked(files) else [])
    )
    lines = explode_lines(
        repartitioned,
        *_TABLE_KEY,
        "skipped",
        "columns",
        "line_count",
        keep_empty_last=keep_empty_last,
    )
    width_cases = " ".join(
        f"WHEN {sql_literal(table)} THEN {len(layout)}"
        for table, layout in names.standard_tables.items()
    )
    stored_fields = f"coalesce(substring_index(record, ';', CASE table_name {width_cases} END), record)"
    projected = _with_table_key(lines, names).selectExpr(
        *_TABLE_KEY,
        "lines_before",
        "line_no",
        "line_count",
        "key",
        "nvl(skipped, reason) AS reason",
        "if(line_no = 1, columns, NULL) AS columns",
        f"if(reason IS NULL, {stored_fields}, line_text) AS record_text",
    )
    row_no = F.expr("count_if(reason IS NULL)").over(
        Window.partitionBy(*_CHUNK_KEY)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = _flag_duplicate_keys(projected, _CHUNK_KEY).withColumn("row_no", row_no)
    if not (has_case_variants or is_chunked(files)):
        return numbered
    # Only keyed tables need deduplication across chunks, so the lines of other tables are never shuffled.
    numbered = checkpoint(numbered)
    has_key = F.col("table_name").isin(*names.standard_tables).eqNullSafe(True)
    keyed = checkpoint(
        _flag_duplicate_keys(numbered.filter(has_key), _STORED_TABLE_KEY).withColumn(
            "row_no", row_no
        )
    )
    return _renumber_across_chunks(numbered.filter(~has_key).unionByName(keyed))


def _load_by_position(
    files: DataFrame, lines: DataFrame, layout: Sequence[Field], null_key_reason: str
) -> DataFrame:
    """Accept the first line per ``key``, casting fields afterwards so that only the raw text is shuffled."""
    flagged = _flag_duplicate_keys(
        lines.filter("line_no > 1").drop("record"), *_get_dedup_scopes(files)
    )
    validated = flagged.withColumn(
        "reason",
        F.expr(f"coalesce(reason, if(key IS NULL, '{null_key_reason}', NULL))"),
    ).drop("key")
    fields = F.when(
        F.col("reason").isNull(), F.split(clean_record(F.col("line_text")), ";")
    )
    return with_typed_fields(validated.withColumn("fields", fields), layout).drop(
        "fields"
    )


def parse_standard_table_lines(
    files: DataFrame, table: str, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Parse the files of one standard table, casting fields by position regardless of header names.

    Lines with a non-integer id are flagged 'bad_key'; ``bad_fields`` lists the fields that failed to convert.
    """
    table_files = route_files(
        files.filter(F.col("file_name").endswith(f"_{table}.csv")), names
    )
    key = F.when(F.col("reason").isNull(), key_field(names))
    lines = explode_lines(with_header(table_files), *_TABLE_KEY).withColumn("key", key)
    keyed = lines.withColumn("key", whole_number(F.col("key")))
    return _load_by_position(files, keyed, names.standard_tables[table], "bad_key")


def parse_beam_lines(files: DataFrame) -> DataFrame:
    """Parse connectivity files into elem_id, node_i and node_j. All three must be integers."""
    header = F.lit([field.header for field in BEAM_FIELDS])
    lines = explode_lines(
        files.filter(F.col("file_name") == BEAM_FILE).withColumn("header", header),
        *FILE_KEY,
    )
    ids = F.when(
        F.col("reason").isNull(), F.transform(F.split("record", ";"), whole_number)
    )
    key = F.expr("if(ids[1] IS NULL OR ids[2] IS NULL, NULL, ids[0])")
    keyed = lines.withColumn("ids", ids).withColumn("key", key).drop("ids")
    return _load_by_position(files, keyed, BEAM_FIELDS, "not_whole_numbers")


def parse_result_lines_leniently(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Parse result files by header name, tolerating artifacts of spreadsheets and manual edits.

    Accepts a byte-order mark, whitespace padding, header names in any case, decimal commas and an empty last field.
    """
    result_files = route_files(files, names).filter(
        F.col("table_name") != names.elements_table
    )
    # The byte-order mark is not part of any data line, so only strip it from the header.
    first_line = F.substring_index(file_head(files), "\n", 1)
    header = F.split(F.regexp_replace(ascii_lower(first_line), r"\A\ufeff", ""), ";")
    files_with_header = result_files.withColumn(
        "header",
        F.transform(header, lambda name: F.btrim(name, F.lit(string.whitespace))),
    )
    expected_headers = (
        field.header.encode().lower().decode() for field in names.spelt(ENVELOPE_FIELDS)
    )
    files_with_positions = files_with_header.withColumn(
        "places", positions("header", expected_headers)
    )
    fields_sql = ", ".join(
        f"get(written, places[{index}])" for index in range(len(ENVELOPE_FIELDS))
    )
    lines = (
        explode_lines(
            files_with_positions, *FILE_KEY, "places", keep_empty_last=True, spread=True
        )
        .filter("line_no > 1")
        .withColumn(
            "written",
            F.expr("if(reason IS NULL, split(replace(record, ',', '.'), ';'), NULL)"),
        )
        .selectExpr(
            *FILE_KEY,
            "line_no",
            "line_text",
            "reason",
            f"array({fields_sql}) AS fields",
        )
    )
    typed = with_typed_fields(lines, ENVELOPE_FIELDS).drop("fields")
    return typed.withColumn(
        "reason", F.expr("coalesce(reason, if(elem_id IS NULL, 'bad_key', NULL))")
    )


def infer_file_schemas(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return the files of tables with no standard layout, adding their ``header`` and ``declared_types``."""
    return with_declared_types(
        with_header(route_files(files, names).filter("status = 'inferred'"))
    )


def parse_inferred_cells(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return one row per field of the inferred tables: a number if column type and value allow it, otherwise text."""
    skip_reason = F.when(has_duplicate_names(F.col("header")), "repeated_header")
    tables = infer_file_schemas(files, names).withColumn("skipped", skip_reason)
    cells = (
        explode_lines(
            tables, *FILE_KEY, "skipped", "header", "declared_types", spread=True
        )
        .selectExpr(
            "*",
            "posexplode(if(reason IS NULL, split(record, ';'), NULL)) AS (place, field)",
        )
        .withColumn(
            "number_value",
            F.when(
                F.expr("declared_types[place] != 'TEXT'"), strict_number(F.col("field"))
            ),
        )
    )
    return cells.selectExpr(
        *FILE_KEY,
        "line_no",
        "place + 1L AS column_no",
        "header[place] AS column_name",
        "declared_types[place] AS declared_type",
        "number_value",
        "if(number_value IS NULL, field, NULL) AS text_value",
    )
