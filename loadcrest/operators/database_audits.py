"""Profiling and schema audits for database files, meant to run before downstream jobs rely on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.functions.columns import sql_literal
from loadcrest.functions.names import (
    build_export_file_name,
    safe_file_name,
    safe_header,
)
from loadcrest.layouts import FILE_KEY, DEFAULT_CONVENTIONS, Conventions
from loadcrest.operators.skew import skew_aware_join
from loadcrest.runtime.shared import checkpoint
from loadcrest.sources.sqlite import scan_databases


def classify_files(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Classify files as 'other', 'own_output', 'unreadable' (see ``error``) or 'source', with size and table count."""
    status = """CASE
        WHEN skipped IN ('other', 'own_output') THEN skipped
        WHEN skipped = 'unreadable_file' THEN 'unreadable'
        ELSE 'source'
    END AS status"""
    classified = checkpoint(
        scan_databases(files, outputs=names.output_databases, depth="catalog")
        .groupBy(
            *FILE_KEY,
            F.expr(status),
            "size_bytes",
            F.expr("if(table_name IS NULL, error, NULL) AS error"),
        )
        .agg(F.count("table_name").alias("tables"))
    )
    source_counts = classified.groupBy("folder").agg(
        F.expr("count_if(status = 'source') AS folder_sources")
    )
    table_count = "if(status = 'source', tables, NULL) AS table_count"
    with_source_counts = skew_aware_join(classified, source_counts, ["folder"])
    return with_source_counts.selectExpr(
        *FILE_KEY, "status", "size_bytes", table_count, "folder_sources", "error"
    )


def _scan_tables(files: DataFrame, outputs: Sequence[str] = ()) -> DataFrame:
    return scan_databases(files, outputs=outputs, depth="counts").filter(
        "table_name IS NOT NULL"
    )


def build_table_catalog(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """List every table in the readable databases, with its size and its role in the envelope and the report."""
    area_columns = (
        f"filter(columns, name -> startswith(name, {sql_literal(names.area_prefix)}))"
    )
    tables = _scan_tables(files).withColumn(
        "as_columns", F.expr(f"bigint(array_size({area_columns}))")
    )
    unreadable_case = F.when(F.col("skipped").isNotNull(), "unreadable")
    has_element, has_set = (
        F.array_contains("columns", key)
        for key in (names.element_column, names.set_column)
    )
    builder_role = unreadable_case.when(~has_element, "no_key").when(
        F.col("table_name") == names.elements_table, "elements"
    )
    analyzer_role = unreadable_case.when(~(has_element & has_set), "no_key").when(
        F.col("as_columns") == 0, "no_measures"
    )
    return tables.select(
        *FILE_KEY,
        "table_name",
        "table_ord",
        F.expr("bigint(array_size(columns)) AS column_count"),
        "row_count",
        "as_columns",
        builder_role.otherwise("results").alias("builder_role"),
        analyzer_role.otherwise("results").alias("analyzer_role"),
    )


def profile_storage(files: DataFrame) -> DataFrame:
    """Count cells by storage class and compute the numeric range per table and column name, across all folders."""
    blocks = scan_databases(files, with_outputs=True).filter("skipped IS NULL")
    cells = (
        blocks.selectExpr(
            "table_name",
            "columns",
            "first_row",
            "posexplode_outer(rows) AS (row_offset, cells)",
        )
        .selectExpr(
            "table_name",
            "cells",
            "columns",
            "first_row + nvl(row_offset, 0) = 1 AS opens_table",
        )
        .selectExpr(
            "table_name",
            "cells",
            "opens_table",
            "posexplode(columns) AS (place, column_name)",
        )
    )
    integer, number, text = (
        f"cells.{array_name}[place]" for array_name in ("integers", "numbers", "texts")
    )
    return cells.groupBy("table_name", "column_name").agg(
        F.count_if("opens_table").alias("file_count"),
        F.expr(f"count({integer}) AS integer_cells"),
        F.expr(f"count({number}) - count({integer}) AS real_cells"),
        F.expr(f"count({text}) AS text_cells"),
        F.expr(f"count(cells) - count({number}) - count({text}) AS null_cells"),
        F.expr(f"min({number}) AS min_value"),
        F.expr(f"max({number}) AS max_value"),
    )


def detect_schema_drift(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find columns that are present in some, but not all, of a folder's same-named tables.

    Files are first reduced to their distinct schemas, ordered by first file name. The first schema missing a
    column is then either the very first one, or the one after the first consecutive run of schemas that have it.
    """
    table_key = ["folder", "table_name"]
    table_window = Window.partitionBy(*table_key).orderBy("file_name")
    schemas = (
        _scan_tables(files, names.output_databases)
        .filter("skipped IS NULL")
        .groupBy(*table_key, F.sort_array("columns").alias("columns"))
        .agg(F.count("*").alias("files"), F.min("file_name").alias("file_name"))
        .withColumns(
            {
                "all_files": F.sum("files").over(Window.partitionBy(*table_key)),
                "first_file": F.first("file_name").over(table_window),
                "next_file": F.lead("file_name").over(table_window),
            }
        )
    )
    next_file_with_column = F.lead("file_name").over(
        Window.partitionBy(*table_key, "column_name").orderBy("file_name")
    )
    schema_columns = schemas.withColumn("column_name", F.explode("columns")).withColumn(
        "next_with", next_file_with_column
    )
    first_gap_file = "min(if(next_file <=> next_with, NULL, next_file))"
    return (
        schema_columns.groupBy(*table_key, "column_name")
        .agg(
            F.sum("files").alias("files_with"),
            F.expr("max(all_files) - sum(files) AS files_without"),
            F.expr(
                f"if(min(file_name) = min(first_file), {first_gap_file}, min(first_file)) AS first_file_without"
            ),
        )
        .filter("files_without > 0")
    )


def build_export_names(files: DataFrame) -> DataFrame:
    """Build each table's export file names and header, and flag name collisions."""
    table_name = F.col("table_name")
    export_names = (
        _scan_tables(files)
        .filter("skipped IS NULL")
        .select(
            *FILE_KEY,
            table_name,
            build_export_file_name(F.col("file_name"), table_name).alias("raw_name"),
            safe_file_name(table_name).alias("safe_name"),
            safe_header(F.array_join("columns", ";")).alias("safe_header"),
        )
    )
    return export_names.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY folder, raw_name) > 1 AS raw_collides",
        "count(*) OVER (PARTITION BY folder, file_name, safe_name) > 1 AS safe_collides",
    )
