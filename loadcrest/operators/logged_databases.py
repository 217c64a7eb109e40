"""Compare databases with and without their write-ahead logs (WAL) applied."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.functions.delimited import join_fields_unquoted
from loadcrest.layouts import FILE_KEY
from loadcrest.operators.skew import skew_aware_join
from loadcrest.sources.sqlite import fifteen_digits, scan_databases

_TABLE_KEY = (*FILE_KEY, "table_name")


def find_unreadable_items(without_wal: DataFrame, with_wal: DataFrame) -> DataFrame:
    """Return the databases (null table_name) and tables that are unreadable in either state, with reason and detail."""
    main_scan, wal_scan = (
        scan_databases(files, with_outputs=True, depth="counts")
        for files in (without_wal, with_wal)
    )
    error_groups = (
        main_scan.union(wal_scan)
        .filter("error IS NOT NULL")
        .groupBy(*_TABLE_KEY, F.col("skipped").alias("reason"))
    )
    has_file_error = F.bool_or(F.col("table_name").isNull()).over(
        Window.partitionBy(*FILE_KEY)
    )
    errors = error_groups.agg(F.min("error").alias("detail")).withColumn(
        "whole_file", has_file_error
    )
    return errors.filter("table_name IS NULL OR NOT whole_file").drop("whole_file")


def filter_readable_files(files: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Drop the rows of databases that ``find_unreadable_items`` reported as unreadable."""
    return skew_aware_join(
        files,
        unreadable.filter("table_name IS NULL").select(*FILE_KEY),
        FILE_KEY,
        "left_anti",
    )


def diff_records(
    without_wal: DataFrame, with_wal: DataFrame, unreadable: DataFrame
) -> DataFrame:
    """Return the records of readable tables, as ';'-joined text, whose counts differ with and without the WAL."""

    def read_records(files: DataFrame, is_committed: bool) -> DataFrame:
        blocks = scan_databases(files, with_outputs=True, real_format=fifteen_digits)
        record_text = F.explode(
            F.transform("rows.texts", lambda fields: join_fields_unquoted(fields))
        )
        return blocks.select(
            *_TABLE_KEY,
            record_text.alias("record_text"),
            F.lit(is_committed).alias("is_committed")
        )

    record_counts = (
        read_records(without_wal, False)
        .union(read_records(with_wal, True))
        .groupBy(*_TABLE_KEY, "record_text")
        .agg(
            F.expr("count_if(NOT is_committed) AS count_alone"),
            F.expr("count_if(is_committed) AS count_committed"),
        )
    )
    differences = filter_readable_files(
        record_counts.filter("count_alone != count_committed"), unreadable
    )
    return skew_aware_join(
        differences, unreadable.select(*_TABLE_KEY), _TABLE_KEY, "left_anti"
    )
