"""Normalize tables with varying schemas from multiple databases into the standard typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import sql_literal, positions
from loadcrest.layouts import (
    ENVELOPE_FIELDS,
    METRIC_HEADERS,
    METRICS,
    RESULT_KEY_FIELDS,
    DEFAULT_CONVENTIONS,
    Conventions,
)
from loadcrest.operators.skips import skip
from loadcrest.sources.sqlite import block_rows, scan_databases

LANDED_COLUMNS = (
    "folder",
    "source_db",
    "source_table",
    "table_ord",
    "row_ord",
    "elem_id",
    "set_n",
    "elem_type",
    *METRICS,
    "text_cells",
)
_ORIGIN_COLUMNS = ("folder", "file_name", "table_name", "table_ord")


def flag_missing_columns(blocks_df: DataFrame, *names: str) -> DataFrame:
    """Mark tables missing any of the required columns (exact name match) as skipped with reason 'no_key'."""
    has_required_columns = " AND ".join(
        f"array_contains(columns, {sql_literal(name)})" for name in names
    )
    return blocks_df.withColumn(
        "skipped",
        F.expr(f"coalesce(skipped, if(NOT ({has_required_columns}), 'no_key', NULL))"),
    )


def flag_empty_databases(blocks_df: DataFrame) -> DataFrame:
    """Mark databases that have no tables as skipped with reason 'no_tables'."""
    return blocks_df.withColumn(
        "skipped",
        F.expr("coalesce(skipped, if(table_name IS NULL, 'no_tables', NULL))"),
    )


def filter_columns(condition: str) -> Column:
    """Return a block's columns whose ``name`` matches a SQL condition, as structs of ``name`` and 0-based ``place``."""
    matches_expr = f"transform(columns, (name, place) -> if({condition}, named_struct('name', name, 'place', place), NULL))"
    return F.expr(f"array_compact({matches_expr})")


def extract_keyed_rows(
    blocks_df: DataFrame,
    *passthrough_cols: str,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Extract rows from tables that have an element ID column.

    Each row includes its origin columns, cell arrays, ``elem_id``, ``skip`` and ``passthrough_cols``.
    If the ID is not stored as an integer, ``elem_id`` is null and the row is marked as skipped.
    """
    element_col = names.element_column
    keyed_df = flag_missing_columns(blocks_df, element_col).withColumn(
        "id_place", positions("columns", [element_col])[0]
    )
    rows_df = block_rows(
        keyed_df, *_ORIGIN_COLUMNS, "skipped", "error", "id_place", *passthrough_cols
    )
    reason_expr = "coalesce(skipped, if(row_ord IS NOT NULL AND elem_id IS NULL, 'no_integer_id', NULL))"
    return rows_df.selectExpr("*", "get(integers, id_place) AS elem_id").select(
        "*", skip(reason_expr, "row_ord", "error")
    )


def extract_standard_rows(
    blocks_df: DataFrame,
    *passthrough_cols: str,
    names: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the output of ``extract_keyed_rows`` with set_n, elem_type and the 26 metrics added.

    Each of these columns is null unless its cell is stored as a number.
    """
    indexed_df = blocks_df.withColumn(
        "places",
        positions("columns", (field.header for field in names.spelt(ENVELOPE_FIELDS))),
    )
    typed_exprs = (
        f"get({'integers' if field.type == 'INT' else 'numbers'}, places[{index}]) AS {field.name}"
        for index, field in enumerate(ENVELOPE_FIELDS)
        if field.name != "elem_id"
    )
    return extract_keyed_rows(
        indexed_df, "places", *passthrough_cols, names=names
    ).selectExpr("*", *typed_exprs)


def extract_landed_rows(
    files_df: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return all result rows projected to ``LANDED_COLUMNS`` and ``skip``.

    Each skipped file or table is reported as a row with ``skip`` set and a null ``row_ord``.
    """
    metric_offset = len(RESULT_KEY_FIELDS)
    text_count_expr = " + ".join(
        f"nvl2(get(texts, places[{metric_offset + i}]), 1L, 0L)"
        for i in range(len(METRICS))
    )
    blocks_df = scan_databases(files_df, outputs=names.output_databases)
    results_df = blocks_df.filter(
        ~F.col("table_name").eqNullSafe(names.elements_table)
        | F.col("error").isNotNull()
    )
    rows_df = extract_standard_rows(results_df, names=names).withColumn(
        "text_cells", F.expr(text_count_expr)
    )
    renamed_df = rows_df.withColumnsRenamed(
        {"file_name": "source_db", "table_name": "source_table"}
    )
    return renamed_df.selectExpr(
        *LANDED_COLUMNS, "if(row_ord IS NULL, skip, NULL) AS skip"
    )


def explode_cells(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per cell, with its origin, column and ``storage`` class.

    The value is returned in the typed column that matches its storage class.
    """
    rows_df = block_rows(blocks_df, *_ORIGIN_COLUMNS, "columns").filter(
        "row_ord IS NOT NULL"
    )
    storage_expr = "nvl2(integers[n], 'integer', nvl2(numbers[n], 'real', nvl2(texts[n], 'text', 'null')))"
    return rows_df.selectExpr(
        "*", "posexplode(columns) AS (n, column_name)"
    ).selectExpr(
        *_ORIGIN_COLUMNS[:-1],
        "row_ord",
        "n + 1L AS column_no",
        "column_name",
        f"{storage_expr} AS storage",
        "integers[n] AS integer_value",
        "nvl2(integers[n], NULL, numbers[n]) AS real_value",
        "texts[n] AS text_value",
    )


def compute_numeric_column_envelope(
    files_df: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute the maximum and value count per folder, defined element and numeric column discovered at runtime.

    Key columns and helper columns prefixed with two underscores are excluded.
    """
    key_literals = ", ".join(
        sql_literal(field.header) for field in names.spelt(RESULT_KEY_FIELDS)
    )
    metric_cols = filter_columns(
        f"name NOT IN ({key_literals}) AND NOT startswith(name, '__')"
    )
    is_definition = F.col("table_name") == names.elements_table
    blocks_df = scan_databases(files_df, outputs=names.output_databases).withColumn(
        "measured", F.when(~is_definition, metric_cols)
    )
    # Element definitions become rows with a null column_name, so one scan covers both definitions and results.
    cells_df = (
        extract_keyed_rows(blocks_df, "measured", names=names)
        .filter("elem_id IS NOT NULL")
        .select(
            "folder",
            "elem_id",
            "numbers",
            is_definition.alias("defines"),
            F.inline_outer("measured"),
        )
        .selectExpr(
            "folder",
            "elem_id",
            "defines",
            "name AS column_name",
            "numbers[place] AS value",
        )
        .filter("defines OR value IS NOT NULL")
    )
    maxima_df = cells_df.groupBy("folder", "elem_id", "column_name").agg(
        F.max("value").alias("max_value"), F.count("value").alias("value_count")
    )
    flagged_df = maxima_df.selectExpr(
        "*", "bool_or(column_name IS NULL) OVER (PARTITION BY elem_id, folder) AS known"
    )
    return (
        flagged_df.filter("known AND column_name IS NOT NULL")
        .drop("known")
        .withColumn("is_standard", F.expr(f"column_name IN {METRIC_HEADERS}"))
    )
