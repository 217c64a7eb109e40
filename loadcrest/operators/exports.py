"""Export database tables as semicolon-delimited records.

An export is a DataFrame of *record blocks*. Each has folder, file_name, table_name, table_ord, row_count, the
output file's ``target`` folder and ``csv_name``, and ``records`` numbered from ``first_record`` (the header is
record 0). If a block cannot be exported, ``problem`` and ``error`` give the reason.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.functions.delimited import join_fields_unquoted, quoted_record
from loadcrest.functions.names import (
    build_export_file_name,
    safe_file_name,
    join_folder_path,
)
from loadcrest.functions.text import fits_cp1251
from loadcrest.layouts import EXPORT_FOLDER
from loadcrest.operators.skew import skew_aware_join
from loadcrest.sources.sqlite import fifteen_digits, scan_databases

_TABLE_KEY = ("folder", "file_name", "table_ord")


def _build_record_blocks(
    files: DataFrame,
    real_format: Callable[[float], str],
    format_record: Callable[[Column], Column],
    subfolder: Column,
    csv_name: Column,
) -> DataFrame:
    is_first_block = F.col("first_row") == 1
    header = F.when(is_first_block, F.array("columns")).otherwise(F.array())
    return scan_databases(files, with_outputs=True, real_format=real_format).select(
        *_TABLE_KEY,
        "table_name",
        "row_count",
        join_folder_path(F.col("folder"), subfolder).alias("target"),
        csv_name.alias("csv_name"),
        F.when(is_first_block, 0).otherwise(F.col("first_row")).alias("first_record"),
        F.transform(F.concat(header, F.col("rows.texts")), format_record).alias(
            "records"
        ),
        F.expr(
            "coalesce(skipped, if(table_name IS NULL, 'no_tables', NULL)) AS problem"
        ),
        "error",
    )


def build_plain_export(
    files: DataFrame, null_value: str = "", per_database: bool = False
) -> DataFrame:
    """Build unquoted records for DB_TABLE.csv, in csv_extracted or, with ``per_database``, one folder per database.

    Floats use 15 significant digits. Null is written as ``null_value``, so by default it reads back as ''.
    """
    table_name = F.col("table_name")
    subfolder = F.col("file_name") if per_database else F.lit(EXPORT_FOLDER)
    csv_name = build_export_file_name(F.col("file_name"), table_name)
    blocks = _build_record_blocks(
        files,
        fifteen_digits,
        lambda fields: join_fields_unquoted(fields, null_value),
        subfolder,
        csv_name,
    )
    return blocks.withColumn(
        "problem",
        F.coalesce("problem", F.when(table_name.contains("/"), "slash_in_name")),
    )


def build_spreadsheet_export(files: DataFrame) -> DataFrame:
    """Build quoted, full-precision records for Windows-1251 files with sanitized names, one folder per database."""
    blocks = _build_record_blocks(
        files,
        repr,
        quoted_record,
        F.col("file_name"),
        safe_file_name(F.col("table_name")),
    )
    encoding_error = F.when(~fits_cp1251(F.array_join("records", "")), "not_cp1251")
    return blocks.withColumn("problem", F.coalesce("problem", encoding_error))


def find_rejected_tables(blocks: DataFrame) -> DataFrame:
    """Return files and tables rejected due to a ``problem`` or an output name collision with a later table."""
    tables = blocks.groupBy(
        *_TABLE_KEY, "table_name", "target", "csv_name", "error"
    ).agg(F.max("problem").alias("problem"))
    position = F.when(F.col("problem").isNull(), F.struct("file_name", "table_ord"))
    last_position = F.max(position).over(
        Window.partitionBy("target", F.coalesce("csv_name", "file_name"))
    )
    reason = F.coalesce("problem", F.when(position < last_position, "name_taken"))
    classified = tables.select(
        *_TABLE_KEY,
        "table_name",
        reason.alias("reason"),
        F.col("error").alias("detail"),
    )
    return classified.filter("reason IS NOT NULL")


def filter_exportable_blocks(
    blocks: DataFrame, rejected_tables: DataFrame
) -> DataFrame:
    """Drop blocks that belong to rejected tables."""
    return skew_aware_join(blocks, rejected_tables, _TABLE_KEY, "left_anti")


def explode_records(blocks: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode blocks into one row per record, with ``passthrough_columns``, ``record_no`` and ``record_text``."""
    records = blocks.selectExpr(
        *passthrough_columns,
        "first_record",
        "posexplode(records) AS (place, record_text)",
    )
    return records.selectExpr(
        *passthrough_columns, "first_record + place AS record_no", "record_text"
    )


def to_file_chunks(blocks: DataFrame, line_terminator: str) -> DataFrame:
    """Convert blocks to text file chunks, to be written in ``first_record`` order."""
    text = F.concat(
        F.array_join("records", line_terminator), F.lit(line_terminator)
    ).alias("text")
    return blocks.select(
        F.expr("target AS folder"),
        F.expr("csv_name AS file_name"),
        "first_record",
        text,
    )


def export_source_folder(folder: Column) -> Column:
    """Map an export folder to the folder of its source databases, leaving other paths unchanged."""
    return F.regexp_replace(folder, rf"(\A|/){EXPORT_FOLDER}\z", "")
