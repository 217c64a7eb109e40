"""Audits of edited semicolon-delimited files for problems that would cause silent import errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import sql_literal
from loadcrest.functions.numbers import field_type, whole_number
from loadcrest.layouts import FILE_KEY, DEFAULT_CONVENTIONS, Conventions
from loadcrest.operators.imports import infer_file_schemas, key_field
from loadcrest.operators.skew import skew_aware_join
from loadcrest.sources.semicolon import explode_lines, route_files, with_header
from loadcrest.sources.text_pieces import lines_before

_DATABASE_KEY = ("folder", "db_name")


def build_import_plan(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return each file's status, target database and table, and the number of files routed to that database."""
    routed = route_files(files, names).filter(lines_before(files) == 0)
    routed = routed.select(*FILE_KEY, "status", "db_name", "table_name")
    file_counts = (
        routed.filter("db_name IS NOT NULL")
        .groupBy(*_DATABASE_KEY)
        .agg(F.count("*").alias("group_files"))
    )
    return skew_aware_join(routed, file_counts, _DATABASE_KEY, "left")


def audit_type_inference(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """For each column of an inferred schema, report the type inferred from line 2 and the type all its values need."""
    # Treat the header line as a row of empty fields so that columns without data are still listed.
    fields = "CASE WHEN reason IS NULL THEN split(record, ';') WHEN line_no = 1 THEN array_repeat('', size(header)) END"
    cells = (
        explode_lines(
            infer_file_schemas(files, names),
            *FILE_KEY,
            "header",
            "declared_types",
            spread=True,
        )
        .selectExpr("*", f"posexplode({fields}) AS (place, field)")
        .withColumn("type", F.when(F.col("field") != "", field_type(F.col("field"))))
    )
    column_exprs = [
        "place + 1L AS column_no",
        "header[place] AS column_name",
        "declared_types[place] AS declared_type",
    ]
    count_columns = {
        sql_type: f"{sql_type.lower()}_fields"
        for sql_type in ("INTEGER", "REAL", "TEXT")
    }
    type_counts = cells.groupBy(*FILE_KEY, *map(F.expr, column_exprs)).agg(
        *(
            F.expr(f"count_if(type = '{sql_type}') AS {name}")
            for sql_type, name in count_columns.items()
        )
    )
    widest_type_cases = " ".join(
        f"WHEN {name} > 0 THEN '{sql_type}'"
        for sql_type, name in reversed(count_columns.items())
    )
    return type_counts.selectExpr(
        *FILE_KEY,
        "column_no",
        "column_name",
        "declared_type",
        f"CASE {widest_type_cases} END AS needed_type",
        *count_columns.values(),
    )


def audit_header_positions(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Report header positions that differ from a standard table's layout, with the expected column's actual position."""
    layout_cases = " ".join(
        f"WHEN {sql_literal(table)} THEN array({', '.join(sql_literal(field.header) for field in layout)})"
        for table, layout in names.standard_tables.items()
    )
    headers = with_header(
        route_files(files, names)
        .filter("status = 'fixed'")
        .filter(lines_before(files) == 0)
    ).selectExpr(*FILE_KEY, "header", f"CASE table_name {layout_cases} END AS layout")
    return (
        headers.selectExpr(
            *FILE_KEY,
            "header",
            "posexplode(arrays_zip(layout, header)) AS (place, pair)",
        )
        .filter("NOT pair.layout <=> pair.header")
        .selectExpr(
            *FILE_KEY,
            "place + 1L AS column_no",
            "pair.layout AS expected_name",
            "pair.header AS found_name",
            "nullif(array_position(header, pair.layout), 0) AS found_at",
        )
    )


def find_envelope_orphans(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return elements that are in a database's envelope file but not its Elements file, with their first line number."""
    standard_files = route_files(files, names).filter(
        F.col("table_name").isin(*names.standard_tables)
    )
    is_elements_table = F.col("table_name") == names.elements_table
    lines = explode_lines(with_header(standard_files), *_DATABASE_KEY, "table_name")
    keyed_lines = lines.withColumn(
        "key", F.when(F.col("reason").isNull(), key_field(names))
    )
    # Aggregate both tables together to read the files once and avoid a line-level join.
    element_ids = keyed_lines.groupBy(
        *_DATABASE_KEY, whole_number(F.col("key")).alias("elem_id")
    ).agg(
        F.min("line_no").alias("line_no"), F.bool_or(is_elements_table).alias("defined")
    )
    element_files = standard_files.filter(
        is_elements_table & (lines_before(files) == 0)
    )
    databases_with_elements = element_files.select(
        *_DATABASE_KEY, F.lit(True).alias("has_elements_file")
    )
    orphans = element_ids.filter("NOT if(elem_id IS NULL, true, defined)").drop(
        "defined"
    )
    return orphans.join(databases_with_elements, list(_DATABASE_KEY), "left").fillna(
        False, ["has_elements_file"]
    )
