"""Tracking of the input that a job skips.

Decoding files is the most expensive step of a job, so it runs only once. Skipped items are carried alongside the
data in a ``skip`` struct column, which is null on regular rows, and are reported at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skip(reason: str, position: str, detail: str) -> Column:
    """Build the ``skip`` struct from three SQL expressions, or null if ``reason`` evaluates to null.

    Requires the file_name and table_name columns.
    """
    struct_sql = f"struct(file_name, table_name, {position} AS position, {reason} AS reason, {detail} AS detail)"
    return F.expr(f"if({reason} IS NULL, NULL, {struct_sql}) AS skip")


def list_skipped_items(rows: DataFrame) -> DataFrame:
    """Return the skipped items: folder, file_name, table_name, position (row or line, if any), reason and detail."""
    return rows.filter("skip IS NOT NULL").select("folder", "skip.*")
