"""Read SQLite files into Spark DataFrames.

Tasks only decode the file format; all business logic is left to Spark. Tables have different schemas and
each cell has its own storage class, so rows are returned in *blocks*: consecutive rows from one table
that share a list of column names.

=============  ===========================================================================================
size_bytes     file size in bytes
table_name     null in the single block emitted for a file that yields no tables
table_ord      1-based position of the table in the file's catalog
columns        names of the table's selected columns
row_count      total number of rows in the table
first_row      1-based position of the block's first row in storage order; an empty table has one block
rows           per row, three arrays aligned with ``columns``: ``integers`` (integer cells), ``numbers``
               (integer and real cells) and ``texts`` (text cells); null and blob cells are null in all three
skipped        skip reason: 'other', 'own_output', 'unreadable_file' or 'unreadable_table'
error          SQLite error message for an unreadable file or table
=============  ===========================================================================================
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.layouts import FILE_KEY, OUTPUT_DATABASES
from loadcrest.runtime.session import get_conf_bytes, get_shuffle_partitions
from loadcrest.runtime.shared import checkpoint
from loadcrest.sources.sqlite_blocks import (
    BLOCK_DDL,
    ScanDepth,
    ScanRequest,
    decode_files,
    measure_ranges,
    read_ranges,
)

BLOCK_CELLS = 1 << 16
# Approximate size of a decoded cell, used to make a key range about as much work as one Spark input split.
_BYTES_PER_CELL = 32


def fifteen_digits(value: float) -> str:
    """Format a real as SQLite does: 15 significant digits and at least one decimal place (300.0, 1.0e+20)."""
    mantissa, separator, exponent = f"{value + 0.0:.15g}".partition("e")
    if mantissa.endswith("inf"):
        return mantissa.title()
    return f"{mantissa}{'' if '.' in mantissa else '.0'}{separator}{exponent}"


def file_ignore_reason(
    file_name: Column, outputs: Sequence[str] = OUTPUT_DATABASES
) -> Column:
    """Return why a file is ignored: 'other' without a .db suffix, 'own_output' if in ``outputs``, otherwise null."""
    return F.when(~file_name.endswith(".db"), "other").when(
        file_name.isin(list(outputs)), "own_output"
    )


def _read_ranges_in_parallel(tables: DataFrame, request: ScanRequest) -> DataFrame:
    """Expand the whole-table key ranges of large files into blocks, limiting how much each task scans.

    Ranges are split until each is small enough for one task to validate and count. The results determine each
    range's row offset and whether its table is corrupt. Rows are read only after that.
    """
    spark = tables.sparkSession
    is_pending = F.expr("row_count IS NULL AND error IS NULL")
    measure = partial(
        measure_ranges,
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes") // _BYTES_PER_CELL,
    )

    def repartition_ranges(ranges_df: DataFrame) -> DataFrame:
        return ranges_df.repartition(get_shuffle_partitions(spark))

    pending_df = (
        tables.filter("key_range IS NOT NULL")
        .drop("rows")
        .withColumn("place", F.lit([0]))
    )
    measured_dfs = []
    while not pending_df.isEmpty():
        measured_dfs.append(
            checkpoint(
                repartition_ranges(pending_df).mapInArrow(measure, pending_df.schema)
            )
        )
        pending_df = measured_dfs[-1].filter(is_pending)
    if not measured_dfs:
        return tables

    table_window = Window.partitionBy(*FILE_KEY, "table_ord")
    error = F.min(F.when(F.col("error").isNotNull(), F.struct("place", "error"))).over(
        table_window
    )["error"]
    row_offset = F.sum("row_count").over(table_window.orderBy("place")) - F.col(
        "row_count"
    )
    offsets_df = (
        reduce(DataFrame.union, measured_dfs)
        .filter(~is_pending)
        .withColumns(
            {
                "is_first": F.row_number().over(table_window.orderBy("place")) == 1,
                "has_rows": F.lit(request.depth == "rows")
                & error.isNull()
                & F.expr("row_count * size(columns) > 0"),
                "first_row": F.when(error.isNull(), row_offset).otherwise(0) + 1,
                "row_count": F.when(
                    error.isNull(), F.sum("row_count").over(table_window)
                ),
                "columns": F.when(error.isNull(), F.col("columns")),
                "error": error,
            }
        )
    )
    selected_df = offsets_df.filter("is_first OR has_rows").drop(
        "is_first", "has_rows", "place"
    )
    blocks_df = repartition_ranges(selected_df).mapInArrow(
        partial(read_ranges, request), tables.schema
    )
    return tables.filter("key_range IS NULL").union(blocks_df)


def scan_databases(
    files: DataFrame,
    *,
    with_outputs: bool = False,
    outputs: Sequence[str] = OUTPUT_DATABASES,
    tables: Collection[str] | None = None,
    depth: ScanDepth = "rows",
    is_wanted: Callable[[str], bool] | None = None,
    real_format: Callable[[float], str] | None = None,
    formatted_table: str | None = None,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Decode a batch or stream of files into at least one block per file. Unreadable files do not fail the scan.

    :param files: folder, file_name and binary content columns, or the equivalent output of ``database_files``.
    :param with_outputs: also read the databases written by earlier runs, which are named in ``outputs``.
    :param tables: if set, read only the tables with these names.
    :param depth: 'counts' validates and counts rows without returning them; 'catalog' only lists the tables.
    :param is_wanted: if set, read only the columns whose name matches this predicate.
    :param real_format: if set, ``texts`` also includes numeric cells, with reals formatted by this function.
    :param formatted_table: format numeric cells only in the table with this name.
    :param block_cells: maximum number of cells per block.
    """
    request = ScanRequest(
        lambda table: tables is None or table in tables,
        depth,
        is_wanted,
        block_cells,
        real_format,
        formatted_table,
    )
    ignore_reason = file_ignore_reason(
        F.col("file_name"), () if with_outputs else outputs
    )
    problem = (
        F.col("problem") if "problem" in files.columns else F.lit(None).cast("string")
    )

    def decode(files_df: DataFrame, size: Column, location: Column) -> DataFrame:
        input_df = files_df.select(
            *FILE_KEY,
            size.cast("bigint").alias("size_bytes"),
            F.when(ignore_reason.isNull(), problem).alias("problem"),
            F.when(ignore_reason.isNull(), location.cast("string")).alias("location"),
            F.when(ignore_reason.isNull(), F.col("content"))
            .otherwise(b"")
            .alias("content"),
        )
        schema = f"folder string, file_name string, size_bytes bigint, problem string, location string, {BLOCK_DDL}"
        return input_df.mapInArrow(partial(decode_files, request), schema)

    has_large_files = "on_disk" in files.columns
    blocks_df = decode(
        files.filter("on_disk IS NULL") if has_large_files else files,
        F.length("content"),
        F.lit(None),
    )
    if has_large_files:
        large_df = decode(
            files.filter("on_disk IS NOT NULL"),
            F.col("on_disk.size_bytes"),
            F.col("on_disk.location"),
        )
        blocks_df = blocks_df.union(
            _read_ranges_in_parallel(checkpoint(large_df), request)
        )
    error_reason = F.expr(
        "if(error IS NULL, NULL, nvl2(table_name, 'unreadable_table', 'unreadable_file'))"
    )
    result_df = blocks_df.withColumns(
        {
            "skipped": F.coalesce(ignore_reason, error_reason),
            "error": F.coalesce("problem", "error"),
        }
    )
    return result_df.drop("problem", "location", "key_range")


def block_rows(blocks_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode blocks into rows of ``keep_cols``, a 1-based ``row_ord``, ``integers``, ``numbers`` and ``texts``.

    An empty or skipped block produces a single row with a null ``row_ord``.
    """
    exploded_df = blocks_df.selectExpr(
        *keep_cols,
        "first_row",
        "posexplode_outer(if(skipped IS NULL, rows, NULL)) AS (row_offset, cells)",
    )
    return exploded_df.selectExpr(
        *keep_cols, "first_row + row_offset AS row_ord", "cells.*"
    )
