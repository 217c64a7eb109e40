"""Naming rules for files, tables and columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Windows forbids in file names.
_FORBIDDEN_IN_FILE_NAMES = '\\/*?:"<>|'
_EXPORT_NAME_PATTERN = r"(?s)\A(.*)_([^_]*)\.csv\z"


def strip_suffix(text: Column, *suffixes: str) -> Column:
    """Remove the first matching suffix from ``text``, if any."""
    return F.coalesce(
        *(
            F.when(text.endswith(s), F.left(text, F.length(text) - len(s)))
            for s in suffixes
        ),
        text
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, matching how SQLite compares identifiers."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def join_folder_path(folder: Column, name: Column) -> Column:
    """Return the path of subfolder ``name`` under ``folder``, where '' is the root folder."""
    return F.concat_ws("/", F.nullif(folder, F.lit("")), name)


def build_export_file_name(database_file: Column, table: Column) -> Column:
    """Build a table's export file name: table Beams in wind.db gives wind_Beams.csv."""
    return F.concat(
        strip_suffix(database_file, ".db"), F.lit("_"), table, F.lit(".csv")
    )


def database_part(csv_file: Column) -> Column:
    """Extract the database name from DB_TABLE.csv: the part before the last underscore."""
    return F.regexp_extract(csv_file, _EXPORT_NAME_PATTERN, 1)


def table_part(csv_file: Column) -> Column:
    """Extract the table name from DB_TABLE.csv: the part after the last underscore, without the extension."""
    return F.regexp_extract(csv_file, _EXPORT_NAME_PATTERN, 2)


def safe_file_name(table: Column) -> Column:
    """Build a portable CSV file name for a table: replace spaces with underscores and remove forbidden characters."""
    return F.concat(
        F.translate(table, " " + _FORBIDDEN_IN_FILE_NAMES, "_"), F.lit(".csv")
    )


def safe_header(header: Column) -> Column:
    """Sanitize a header for unquoted use in SQL tools: replace spaces with underscores and remove commas."""
    return F.translate(header, " ,", "_")
