"""Build each folder's source report directly from its databases or its edited semicolon-delimited files.

Every column whose name starts with 'As' is a reinforcement column, so the schema is known only at runtime.
Values are parsed leniently: null becomes 0, and strings are parsed by their numeric prefix.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import sql_literal, positions
from loadcrest.functions.numbers import lenient_number, truncated_number
from loadcrest.layouts import (
    AREA_HEADERS,
    FILE_KEY,
    REPORT_COLUMNS,
    REPORT_KEYS,
    DEFAULT_CONVENTIONS,
    Conventions,
)
from loadcrest.operators.database_rows import (
    filter_columns,
    extract_keyed_rows,
    flag_missing_columns,
    flag_empty_databases,
)
from loadcrest.operators.maxima import max_with_origin_long
from loadcrest.operators.skips import skip
from loadcrest.sources.semicolon import (
    explode_lines,
    has_duplicate_names,
    route_files,
    with_header,
)
from loadcrest.sources.sqlite import block_rows, scan_databases

FOLDER_REPORT_KEYS = ("folder", *REPORT_KEYS)


def _with_measure_columns(
    tables: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Derive ``measured`` and ``key_places`` from ``columns``, and flag tables missing keys or measures as skipped."""
    key_columns = names.element_column, names.set_column
    measure_columns = filter_columns(
        f"startswith(name, {sql_literal(names.area_prefix)})"
    )
    annotated = flag_missing_columns(tables, *key_columns).withColumns(
        {"measured": measure_columns, "key_places": positions("columns", key_columns)}
    )
    return annotated.withColumn(
        "skipped",
        F.expr("coalesce(skipped, if(array_size(measured) = 0, 'no_measures', NULL))"),
    )


def _scan_measure_blocks(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Scan only the key and reinforcement columns."""

    def is_report_column(column: str) -> bool:
        return column.startswith(names.area_prefix) or column in (
            names.element_column,
            names.set_column,
        )

    return _with_measure_columns(
        scan_databases(
            files, outputs=names.output_databases, is_wanted=is_report_column
        ),
        names,
    )


def _with_column_groups(tables: DataFrame) -> DataFrame:
    """Add ``bundles``: groups of measure columns, each with a ``name`` and up to twelve column indices (``places``).

    The standard area columns share one unnamed group and every other column gets its own, so the known part
    of the schema stays in wide format during aggregation.
    """
    extra_groups_sql = (
        f"transform(filter(measured, column -> column.name NOT IN {AREA_HEADERS}),"
        " column -> named_struct('name', column.name, 'places', array(column.place)))"
    )
    standard_group = F.struct(
        F.lit(None).cast("string").alias("name"),
        positions("columns", AREA_HEADERS).alias("places"),
    )
    return tables.withColumn(
        "bundles", F.concat(F.array(standard_group), F.expr(extra_groups_sql))
    )


def _get_governing_values(
    rows: DataFrame, get_value: Callable[[Column], Column]
) -> DataFrame:
    """Return the maximum ``get_value(index)`` per folder, element and column, breaking ties by lowest ``origin``."""
    # Give each skip record one placeholder value so that it survives the aggregation as a separate row.
    column_groups_sql = """CASE
        WHEN skip IS NOT NULL THEN array(named_struct('name', '', 'places', array(0)))
        WHEN elem_id IS NOT NULL THEN bundles
    END"""
    group_keys = ["elem_id", "folder", "name", "skip"]
    wide_rows = (
        rows.selectExpr("*", f"inline({column_groups_sql})")
        .withColumn(
            "readings",
            F.transform("places", lambda index: F.when(index >= 0, get_value(index))),
        )
        .selectExpr(
            *group_keys,
            "origin",
            *(
                f"get(readings, {area_index}) AS {name}"
                for area_index, name in enumerate(AREA_HEADERS)
            ),
        )
    )
    maxima = max_with_origin_long(
        wide_rows, group_keys, AREA_HEADERS, ["origin"], "slot"
    )
    report_rows = maxima.selectExpr(
        "*",
        "elem_id AS element_id",
        "nvl(name, slot) AS reinforcement_type",
        "origin.*",
    )
    return report_rows.select("folder", *REPORT_COLUMNS, "skip")


def select_report_entries(analysis: DataFrame) -> DataFrame:
    """Return the report entries, excluding skip records."""
    return analysis.filter("skip IS NULL").drop("skip")


def analyze_databases(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS, list_empty: bool = False
) -> DataFrame:
    """Build the report from all tables with elemId and setN, breaking ties by first file name, then table, then row.

    If ``list_empty`` is set, databases without tables are reported as skipped with reason 'no_tables'.
    """
    blocks = _scan_measure_blocks(files, names)
    if list_empty:
        blocks = flag_empty_databases(blocks)
    rows = extract_keyed_rows(
        _with_column_groups(blocks), "bundles", "key_places", names=names
    )
    origin_sql = (
        "struct(file_name AS source_db, table_ord, row_ord, table_name AS source_table,"
        " nvl(get(integers, key_places[1]), 0) AS source_set_n)"
    )
    return _get_governing_values(
        rows.withColumn("origin", F.expr(origin_sql)),
        lambda index: F.coalesce(
            F.get("numbers", index), lenient_number(F.get("texts", index))
        ),
    )


def analyze_csv_files(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Build the report from DB_TABLE.csv result files as if imported, breaking ties by first file name, then line."""
    file_skip_reason = (
        F.when(F.col("status") == "fixed", "standard_table")
        .when(F.col("status") != "inferred", F.col("status"))
        .when(has_duplicate_names(F.col("header")), "repeated_header")
    )
    tables = with_header(route_files(files, names)).withColumns(
        {"columns": F.col("header"), "skipped": file_skip_reason}
    )
    annotated = _with_column_groups(_with_measure_columns(tables, names))
    lines = (
        explode_lines(
            annotated,
            *FILE_KEY,
            "db_name",
            "table_name",
            "skipped",
            "bundles",
            "key_places",
            spread=True,
        )
        .withColumn("texts", F.expr("if(reason IS NULL, split(record, ';'), NULL)"))
        .withColumns(
            {
                "elem_id": truncated_number(F.expr("get(texts, key_places[0])")),
                "set_n": truncated_number(F.expr("get(texts, key_places[1])")),
            }
        )
    )
    skip_reason_sql = "if(line_no = 1, skipped, coalesce(reason, if(elem_id IS NULL, 'no_number_id', NULL)))"
    origin_sql = (
        "struct(file_name, line_no, db_name || '.db' AS source_db, table_name AS source_table,"
        " nvl(set_n, 0) AS source_set_n) AS origin"
    )
    skip_expr = skip(
        skip_reason_sql, "nullif(line_no, 1)", "if(line_no = 1, NULL, line_text)"
    )
    return _get_governing_values(
        lines.select("*", skip_expr, F.expr(origin_sql)),
        lambda index: lenient_number(F.get("texts", index)),
    )


def get_text_conversions(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return the distinct strings in each folder's reinforcement columns, with their parsed numeric values."""
    rows = block_rows(
        _scan_measure_blocks(files, names), "folder", "file_name", "measured"
    )
    cells = rows.selectExpr("*", "inline(measured)").selectExpr(
        "folder", "file_name", "texts[place] AS cell_text"
    )
    return (
        cells.filter("cell_text IS NOT NULL")
        .groupBy("folder", "cell_text")
        .agg(
            lenient_number(F.col("cell_text")).alias("read_as"),
            F.count("*").alias("cell_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )
