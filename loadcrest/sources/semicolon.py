"""Parse semicolon-delimited files into numbered lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.delimited import clean_record, field_count, split_fields
from loadcrest.functions.names import (
    ascii_lower,
    database_part,
    table_part,
    strip_suffix,
)
from loadcrest.functions.numbers import field_type
from loadcrest.layouts import FILE_KEY, DEFAULT_CONVENTIONS, Conventions
from loadcrest.sources.text_pieces import file_head, lines_before

LARGE_FILE_BYTES = 2 << 20
_LINES_PER_SHUFFLE_BLOCK = 2048


def route_files(
    files_df: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Add ``db_name`` and ``table_name``, parsed from the DB_TABLE.csv file name, and a ``status`` column.

    The status is 'not_csv' or 'no_prefix' (both with null names), 'unreadable', 'empty', 'fixed' for the two
    standard tables, or 'inferred'.
    """
    if any("_" in table for table in names.standard_tables):
        raise ValueError(
            f"A file name can only tell a table without '_', unlike {list(names.standard_tables)}."
        )
    name = F.col("file_name")
    content = F.col("content")
    name_error = F.when(~name.endswith(".csv"), "not_csv").when(
        ~name.contains("_"), "no_prefix"
    )
    status = (
        name_error.when(content.isNull(), "unreadable")
        .when(content == "", "empty")
        .when(F.col("table_name").isin(*names.standard_tables), "fixed")
        .otherwise("inferred")
    )
    is_valid_name = name_error.isNull()
    return files_df.withColumns(
        {
            "db_name": F.when(is_valid_name, database_part(name)),
            "table_name": F.when(is_valid_name, table_part(name)),
        }
    ).withColumn("status", status)


def with_header(files_df: DataFrame, keep_empty_last: bool = False) -> DataFrame:
    """Add a ``header`` column containing the fields of the first line."""
    first_line_df = files_df.withColumn(
        "first_line", F.substring_index(file_head(files_df), "\n", 1)
    )
    return first_line_df.withColumn(
        "header", split_fields(F.col("first_line"), keep_empty_last)
    ).drop("first_line")


def with_declared_types(
    files_df: DataFrame, keep_empty_last: bool = False
) -> DataFrame:
    """Add ``declared_types``, the column types inferred from the second line only. Requires a ``header`` column."""
    first_two_lines = F.substring_index(file_head(files_df), "\n", 2)
    second_line_df = files_df.withColumn(
        "second_line", F.split_part(first_two_lines, F.lit("\n"), F.lit(2))
    )
    sample_fields = F.slice(
        split_fields(F.col("second_line"), keep_empty_last), 1, F.array_size("header")
    )
    inferred_types = F.zip_with(
        "header", sample_fields, lambda _, field: field_type(field)
    )
    return second_line_df.withColumn("declared_types", inferred_types).drop(
        "second_line"
    )


def has_duplicate_names(header: Column) -> Column:
    """Return whether a header has duplicate column names, ignoring ASCII case. Database tables reject these."""
    lowercase_names = F.split(ascii_lower(F.array_join(header, ";")), ";")
    return F.array_size(F.array_distinct(lowercase_names)) < F.array_size(header)


def line_skip_reason(
    line_no: Column, text: Column, num_columns: Column, keep_empty_last: bool = False
) -> Column:
    """Return 'header', 'blank', 'lost_last_field' or 'field_count'; null for a data line of ``num_columns`` fields."""
    missing_fields = num_columns - field_count(text, keep_empty_last)
    lost_last_field = (
        F.lit(not keep_empty_last) & text.endswith(";") & (missing_fields == 1)
    )
    return (
        F.when(line_no == 1, "header")
        .when(text == "", "blank")
        .when(
            missing_fields != 0,
            F.when(lost_last_field, "lost_last_field").otherwise("field_count"),
        )
    )


def explode_lines(
    files_df: DataFrame,
    *keep_cols: str,
    keep_empty_last: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Explode files with a ``header`` column into one row per line, returning ``keep_cols`` and five more columns.

    ``line_no`` is 1-based, and ``lines_before`` identifies the file chunk containing the line. ``line_text`` is the
    line without its LF, ``record`` is its cleaned fields joined by ';', and ``reason`` is the ``line_skip_reason``.
    Every file produces a 'header' row. That is its only row if the file has no content, or if ``skipped`` is in
    ``keep_cols`` and is not null.

    ``spread`` repartitions the lines of large files across all tasks, for jobs that convert every field downstream.
    This requires a second scan, which is far cheaper than also shuffling the small files.
    """
    should_read = F.col("skipped").isNull() if "skipped" in keep_cols else F.lit(True)
    body = F.coalesce(
        strip_suffix(F.when(should_read, F.col("content")), "\n"), F.lit("")
    )
    chunks_df = files_df.withColumn("lines_before", lines_before(files_df)).filter(
        should_read | (F.col("lines_before") == 0)
    )
    keep_cols = (*keep_cols, "lines_before")
    sized_df = chunks_df.selectExpr(
        *keep_cols,
        "content",
        "array_size(header) AS width",
        f"octet_length(content) > {LARGE_FILE_BYTES} AS is_large",
    )
    lines_df = sized_df.select(
        *keep_cols,
        "width",
        "is_large",
        F.posexplode(F.split(body, "\n")).alias("line_offset", "line_text"),
    ).withColumn("line_no", F.expr("lines_before + line_offset + 1"))
    if spread:
        large_df = lines_df.filter("is_large").repartition(
            *FILE_KEY, F.expr(f"line_no DIV {_LINES_PER_SHUFFLE_BLOCK}")
        )
        lines_df = lines_df.filter("is_large IS NOT TRUE").union(large_df)
    text = F.col("line_text")
    reason = line_skip_reason(F.col("line_no"), text, F.col("width"), keep_empty_last)
    record = clean_record(text, keep_empty_last).alias("record")
    return lines_df.select(
        *keep_cols, "line_no", "line_text", record, reason.alias("reason")
    )
