"""Row and element counts for delivered files, computed by reading them back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import positions
from loadcrest.functions.names import join_folder_path
from loadcrest.layouts import FILE_KEY, REPORT_FIELDS, Conventions
from loadcrest.sources.sqlite import block_rows, scan_databases
from loadcrest.sources.text_pieces import lines_before, quotes_before


def _count_rows_and_elements(
    rows: DataFrame, table_name: Column, element_id: Column
) -> DataFrame:
    path = join_folder_path(F.col("folder"), F.col("file_name")).alias("path")
    return rows.groupBy("folder", path, table_name.alias("table_name")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(element_id).alias("element_count"),
    )


def summarize_databases(files: DataFrame, names: Conventions) -> DataFrame:
    """Count the rows and distinct elements in each non-empty table of the envelope and report databases."""
    key_columns = (names.element_column, REPORT_FIELDS[0].header)
    blocks = scan_databases(
        files, with_outputs=True, is_wanted=lambda column: column in key_columns
    )
    rows = block_rows(
        blocks.withColumn("key", F.array_max(positions("columns", key_columns))),
        *FILE_KEY,
        "table_name",
        "key"
    )
    return _count_rows_and_elements(
        rows.filter("row_ord IS NOT NULL"),
        F.col("table_name"),
        F.expr("get(integers, key)"),
    )


def summarize_report_files(files: DataFrame, names: Conventions) -> DataFrame:
    """Count the rows and distinct elements in each report file. Quoted fields may contain line breaks."""
    # A chunk that starts inside a quoted field begins with a partial record, which is skipped like a file's header.
    starts_in_quotes = quotes_before(files) % 2 == 1
    text = F.concat(F.when(starts_in_quotes, '"').otherwise(""), "content")
    records = F.posexplode(
        F.split(F.regexp_replace(text, r'"[^"]*+(?:"|\z)', ""), "\n")
    )
    skip_first_record = (starts_in_quotes | (lines_before(files) == 0)).alias(
        "skips_first"
    )
    rows = files.select(*FILE_KEY, skip_first_record, records.alias("place", "record"))
    data_rows = rows.filter("record != '' AND NOT (skips_first AND place = 0)")
    return _count_rows_and_elements(
        data_rows, F.lit(names.report_table), F.substring_index("record", ";", 1)
    )
