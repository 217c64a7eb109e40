"""Writers for files used by engineers and the solver: envelope databases, source reports and imported databases."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest import layouts
from loadcrest.functions.columns import sql_literal
from loadcrest.functions.delimited import quoted_record
from loadcrest.functions.numbers import normalize_numeric_key
from loadcrest.layouts import DEFAULT_CONVENTIONS, Conventions
from loadcrest.sinks.named_files import write_sorted_lines
from loadcrest.sinks.sqlite import column_definitions, write_databases
from loadcrest.sources.sqlite_ranges import quote_name


def _standard_columns(
    table_name: Column, names: Conventions = DEFAULT_CONVENTIONS
) -> Column:
    schemas = {
        names.elements_table: layouts.ELEMENT_FIELDS,
        names.envelope_table: layouts.ENVELOPE_FIELDS,
    }.items()
    return F.coalesce(
        *(
            F.when(table_name == name, column_definitions(names.spelt(fields)))
            for name, fields in schemas
        )
    )


def _standard_constraints(
    table_name: Column, names: Conventions = DEFAULT_CONVENTIONS
) -> Column:
    element_col = quote_name(names.element_column)
    primary_key = f"PRIMARY KEY ({element_col})"
    foreign_key = f"FOREIGN KEY ({element_col}) REFERENCES {quote_name(names.elements_table)} ({element_col})"
    return F.when(table_name == names.elements_table, primary_key).when(
        table_name == names.envelope_table, f"{primary_key}, {foreign_key}"
    )


def _struct_sql(fields: tuple[layouts.Field, ...]) -> str:
    return f"struct({', '.join(field.name for field in fields)})"


def write_envelope_databases(
    folders: DataFrame,
    elements: DataFrame,
    envelopes: Mapping[str, DataFrame],
    root: str,
    names: Conventions,
) -> DataFrame:
    """Write one database per folder and entry of ``envelopes``, each containing both standard tables.

    :param folders: folder, element_count and ``metrics_found``, a bitmask with bit n set if metric n gets a column.
    :param elements: folder, elem_id and ``fields``, the string values of the 16 standard columns.
    :param envelopes: maps each file name to an envelope with the standard schema plus a folder column.
    """
    file_name_col = F.explode(F.lit(list(envelopes))).alias("file_name")
    table_name = F.col("table_name")
    num_keys = len(layouts.RESULT_KEY_FIELDS)
    is_metric = (
        f"table_name = {sql_literal(names.envelope_table)} AND place >= {num_keys}"
    )
    is_included = (
        f"if({is_metric}, bit_get(metrics_found, place - {num_keys}) = 1, true)"
    )
    tables_df = (
        folders.select(
            "folder",
            "metrics_found",
            F.col("element_count").alias("count"),
            file_name_col,
        )
        .withColumn(
            "table_name", F.explode(F.lit([names.elements_table, names.envelope_table]))
        )
        .withColumns(
            {
                "columns": _standard_columns(table_name, names),
                "constraints": _standard_constraints(table_name, names),
            }
        )
        .withColumn(
            "columns",
            F.expr(
                f"transform(columns, (column, place) -> if({is_included}, column, NULL))"
            ),
        )
    )
    # Insert properties as text so that non-numeric values (e.g. '32,5') are preserved.
    cells_sql = ", ".join(
        f"fields[{index}]" if field.type == "TEXT" else f"nullif(fields[{index}], '')"
        for index, field in enumerate(layouts.ELEMENT_FIELDS)
    )
    element_rows_df = elements.selectExpr(
        "folder",
        f"{sql_literal(names.elements_table)} AS table_name",
        "elem_id AS position",
        f"array({cells_sql}) AS cells",
    ).select("*", file_name_col)
    envelope_dfs = (
        envelope_df.withColumn("file_name", F.lit(file_name)).selectExpr(
            "folder",
            "file_name",
            f"{sql_literal(names.envelope_table)} AS table_name",
            "elem_id AS position",
            f"{_struct_sql(layouts.ENVELOPE_FIELDS)} AS cells",
        )
        for file_name, envelope_df in envelopes.items()
    )
    return write_databases(
        tables_df, [element_rows_df, reduce(DataFrame.union, envelope_dfs)], root
    )


def _count_entries(report: DataFrame, folders: DataFrame | None) -> DataFrame:
    counts_df = report.groupBy("folder").count()
    return counts_df if folders is None else counts_df.join(folders, "folder", "full")


def write_report_files(
    report: DataFrame,
    root: str,
    names: Conventions = DEFAULT_CONVENTIONS,
    folders: DataFrame | None = None,
) -> DataFrame:
    """Write each folder's source report as one semicolon-delimited file, sorted by element and type.

    Folders with no entries get a file only if they are listed in ``folders``.
    """
    file_name_col = F.lit(names.report_csv_file).alias("file_name")
    header = ";".join(field.header for field in layouts.REPORT_FIELDS)
    headers_df = _count_entries(report, folders).select(
        "folder", file_name_col, F.lit(header + "\n").alias("text")
    )
    fields = F.expr(
        f"array({', '.join(f'string({name})' for name in layouts.REPORT_COLUMNS)})"
    )
    text = F.concat(quoted_record(F.col("fields")), F.lit("\n")).alias("text")
    lines_df = report.withColumn("fields", fields).select(
        "folder", file_name_col, *layouts.REPORT_KEYS, text
    )
    return write_sorted_lines(
        lines_df.unionByName(headers_df, allowMissingColumns=True),
        root,
        layouts.REPORT_KEYS,
    )


def write_model_report(report: DataFrame, root: str) -> None:
    """Write one large model's source report as semicolon-delimited part files with headers, preserving row order."""
    renamed_df = report.toDF(*(field.header for field in layouts.REPORT_FIELDS))
    verbatim_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    renamed_df.write.csv(root, sep=";", header=True, **verbatim_options)


def write_report_databases(
    report: DataFrame,
    root: str,
    names: Conventions = DEFAULT_CONVENTIONS,
    folders: DataFrame | None = None,
) -> DataFrame:
    """Like ``write_report_files``, but write one database per folder, containing a single typed table."""
    table_key_exprs = [
        "folder",
        f"{sql_literal(names.report_database_file)} file_name",
        f"{sql_literal(names.report_table)} table_name",
    ]
    definition = {
        "columns": column_definitions(layouts.REPORT_FIELDS),
        "constraints": F.lit(""),
    }
    rows_df = report.selectExpr(
        *table_key_exprs,
        f"struct({', '.join(layouts.REPORT_KEYS)}) AS position",
        f"{_struct_sql(layouts.REPORT_FIELDS)} AS cells",
    )
    tables_df = (
        _count_entries(report, folders)
        .selectExpr(*table_key_exprs, "count")
        .withColumns(definition)
    )
    return write_databases(tables_df, [rows_df], root)


def write_imported_databases(
    tables: DataFrame, rows: DataFrame, root: str, names: Conventions
) -> DataFrame:
    """Write one database per folder and ``db_name``. Standard tables use their fixed schema and primary key.

    :param tables: folder, db_name, table_name, line_count and the ``columns`` inferred from the table's source file.
    :param rows: folder, db_name, table_name, row_no and ``record_text``, the fields joined by ';'.
    """
    table_key_exprs = ["folder", "db_name || '.db' AS file_name", "table_name"]
    table_name = F.col("table_name")
    columns = F.coalesce(_standard_columns(table_name, names), "columns")
    constraints = _standard_constraints(table_name, names)
    definitions_df = tables.selectExpr(
        *table_key_exprs, "columns", "line_count AS count"
    ).withColumns({"columns": columns, "constraints": constraints})
    # Insert keys as normalized for comparison: SQLite would parse '9007199254740993.0' as a REAL, changing the key.
    key_index = F.when(table_name == names.elements_table, 0).when(
        table_name == names.envelope_table, 1
    )
    normalized_cells = F.transform(
        "cells",
        lambda cell, index: F.coalesce(
            F.when(index == key_index, normalize_numeric_key(cell)), cell
        ),
    )
    cells_df = rows.selectExpr(
        *table_key_exprs, "row_no AS position", "split(record_text, ';') AS cells"
    )
    cells_df = cells_df.withColumn(
        "cells", F.when(key_index.isNull(), F.col("cells")).otherwise(normalized_cells)
    )
    return write_databases(definitions_df, [cells_df], root)
