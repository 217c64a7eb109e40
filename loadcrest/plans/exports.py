"""Jobs that export databases to semicolon-delimited CSV files.

``source`` is a dataset with a db_files table, a directory, or a single database file.
"""

from pyspark.sql import DataFrame, SparkSession

from loadcrest.operators import database_audits, exports
from loadcrest.runtime.shared import checkpoint_to_parquet, checkpoint
from loadcrest.sinks.named_files import write_text_files
from loadcrest.sinks.store import Store, files, replace
from loadcrest.sources.tables import read_database_files


def publish_export(
    blocks: DataFrame, store: Store, encoding: str = "utf-8", line_sep: str = "\n"
) -> DataFrame:
    """Publish record blocks as files in ``csv`` and rejected tables as ``skipped``; return the exported blocks."""
    blocks = checkpoint_to_parquet(blocks)
    rejected = checkpoint(exports.find_rejected_tables(blocks))
    exported = exports.filter_exportable_blocks(blocks, rejected)
    chunks = exports.to_file_chunks(exported, line_sep)
    store.publish(
        csv=files(
            lambda root: write_text_files(chunks, root, encoding, ["first_record"])
        ),
        skipped=replace(rejected),
    )
    return exported


def export_databases_to_csv(
    spark: SparkSession, source: str, output: str | None = None, *, null_text: str = ""
) -> DataFrame:
    """Export every table to an unquoted UTF-8 file csv_extracted/DB_TABLE.csv, for viewing and editing.

    Null cells are written as ``null_text``. Publishes ``csv`` and ``skipped``, and returns the exported records.
    """
    blocks = exports.build_plain_export(read_database_files(spark, source), null_text)
    return exports.explode_records(
        publish_export(blocks, Store(spark, output)), "folder", "csv_name"
    )


def export_quoted_cp1251_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export every table as a quoted Windows-1251 CSV file with a sanitised name, for spreadsheet users.

    A table containing an unencodable character is rejected entirely to avoid corrupting its text. Publishes ``csv``
    (one folder per database) and ``skipped``, and returns the exported records.
    """
    blocks = exports.build_spreadsheet_export(read_database_files(spark, source))
    exported = publish_export(blocks, Store(spark, output), "cp1251", "\r\n")
    return exports.explode_records(exported, "folder", "file_name", "csv_name")


def export_name_audit(spark: SparkSession, source: str) -> DataFrame:
    """Preview an export: list each table's file names and sanitised header, and flag file name collisions."""
    return database_audits.build_export_names(read_database_files(spark, source))
