"""Readers for the Parquet tables of a dataset folder, each stored as ``<folder>/<name>.parquet``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadcrest.layouts import BEAM_FIELDS, ELEMENT_FIELDS, ENVELOPE_FIELDS, Field
from loadcrest.runtime import paths
from loadcrest.sources.database_files import (
    DATABASE_SUFFIXES,
    fetch_committed,
    fetch_databases,
    with_log_bytes,
    with_logs_applied,
)
from loadcrest.sources.folders import FileSource, open_folder
from loadcrest.sources.text_pieces import decode_content, fetch_in_pieces

_SPARK_TYPES = {"INT": "bigint", "REAL": "double", "TEXT": "string"}
_FILE_DDL = "folder string, file_name string, modified_at timestamp_ntz"


def _fields_to_ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.name} {_SPARK_TYPES[field.type]}" for field in fields)


SCHEMAS = {
    "result_rows": f"{_fields_to_ddl(ENVELOPE_FIELDS)}, source_db string, source_table string, table_ord bigint, "
    "row_ord bigint, written_at timestamp_ntz",
    "element_rows": f"{_fields_to_ddl(ELEMENT_FIELDS)}, source_db string, row_ord bigint, written_at timestamp_ntz",
    "beam_links": _fields_to_ddl(BEAM_FIELDS),
    "db_files": f"{_FILE_DDL}, content binary",
    "csv_files": f"{_FILE_DDL}, content string",
    "text_files": f"{_FILE_DDL}, content binary",
    "issue_files": f"{_FILE_DDL}, content binary",
    "edit_files": f"{_FILE_DDL}, content string",
}


def table_path(dataset: str, name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{str(dataset).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(paths.as_pattern(table_path(dataset, name)))


def read_results(spark: SparkSession, dataset: str) -> DataFrame:
    """Read one row per element, load set and result table. Redelivered rows are not deduplicated."""
    return read_table(spark, dataset, "result_rows")


def read_elements(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the rows of every database's Elements table. The same element can appear in several databases."""
    return read_table(spark, dataset, "element_rows")


def read_beam_links(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the two end nodes of each bar element."""
    return read_table(spark, dataset, "beam_links")


def as_file_source(files: DataFrame) -> FileSource:
    """Wrap a DataFrame that already includes file content in a ``FileSource``."""
    # Opening files costs far more than their compressed size suggests, so repartition a small table across all cores.
    cores = files.sparkSession.sparkContext.defaultParallelism
    is_small = 2 * files.rdd.getNumPartitions() <= cores
    return FileSource(
        files,
        lambda selected: (
            selected.repartition(cores, "folder", "file_name") if is_small else selected
        ),
    )


def _open_file_source(
    spark: SparkSession, source: str, name: str, fetch: Callable, *suffixes: str
) -> FileSource:
    """Open the dataset's file table if ``source`` has one, otherwise the files in that folder."""
    if not paths.exists(spark, table_path(source, name)):
        return open_folder(spark, source, *suffixes, fetch=fetch)
    return as_file_source(read_table(spark, source, name))


def open_raw_database_files(
    spark: SparkSession, source: str, table: str = "db_files"
) -> FileSource:
    """Open databases, write-ahead logs and rollback journals as separate files."""
    return _open_file_source(spark, source, table, fetch_databases, *DATABASE_SUFFIXES)


def open_database_files(
    spark: SparkSession, source: str, table: str = "db_files"
) -> FileSource:
    """Open solver databases in their committed state, for jobs that load only a subset."""
    if paths.exists(spark, table_path(source, table)):
        return with_logs_applied(as_file_source(read_table(spark, source, table)))
    listing, load = open_folder(spark, source, ".db", fetch=fetch_committed)
    return FileSource(listing, lambda selected: load(with_log_bytes(selected, listing)))


def read_database_files(spark: SparkSession, source: str) -> DataFrame:
    """Read solver databases as folder, file_name, modified_at and binary content; see ``database_files``."""
    return open_database_files(spark, source).load_all()


def read_script_files(spark: SparkSession, source: str) -> DataFrame:
    """Read solver input scripts as folder, file_name, modified_at and binary content; see ``text_pieces``."""
    return _open_file_source(spark, source, "text_files", fetch_in_pieces).load_all()


def open_csv_files(
    spark: SparkSession, source: str, table: str = "csv_files"
) -> FileSource:
    """Open semicolon-delimited CSV files, for jobs that load only a subset."""
    files = _open_file_source(spark, source, table, fetch_in_pieces, ".csv")
    return FileSource(
        files.listing, lambda selected: decode_content(files.load(selected))
    )


def read_csv_files(
    spark: SparkSession, source: str, table: str = "csv_files"
) -> DataFrame:
    """Read CSV files as folder, file_name, modified_at and text content, which is null if it cannot be decoded."""
    return open_csv_files(spark, source, table).load_all()
