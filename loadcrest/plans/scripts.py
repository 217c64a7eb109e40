"""Jobs that process solver input scripts. They write to a new folder and never modify their input.

``source`` is a dataset with a text_files table, or a directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcrest.functions.text import line_count
from loadcrest.operators.scripts import (
    decode_files,
    get_file_statuses,
    patch_files,
    count_by_status,
    aggregate_by_file,
)
from loadcrest.runtime.shared import checkpoint
from loadcrest.sinks.named_files import write_text_files
from loadcrest.sinks.store import TableChange, Store, files, replace
from loadcrest.sources.tables import read_script_files
from loadcrest.sources.text_pieces import fetch_in_pieces, is_chunked

# The marker line used in script templates, and the "checked" comment inserted after it by default.
MARKER = "### INSERT_AFTER_THIS_LINE ###"
INSERT = "! проверено\n"


def _build_file_change(rows: DataFrame, text_column: str) -> TableChange:
    text_rows = rows.filter(f"{text_column} IS NOT NULL").withColumnRenamed(
        text_column, "text"
    )
    return files(
        partial(
            write_text_files,
            text_rows,
            order=["piece.lines_before"] if is_chunked(rows) else [],
        )
    )


def _publish_patched(store: Store, source: str, marker: str, insert: str) -> DataFrame:
    patched = checkpoint(
        patch_files(read_script_files(store.spark, source), marker, insert)
    )
    store.publish(
        patched=_build_file_change(patched, "patched_text"),
        totals=replace(count_by_status(get_file_statuses(patched))),
    )
    return patched


def patch_text_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    marker: str = MARKER,
    insert: str = INSERT,
) -> DataFrame:
    """Idempotently insert text after the last marker line of every script, regardless of its encoding.

    Publishes the ``patched`` files in UTF-8 and the ``totals`` per status, and returns each file's outcome.
    """
    store = Store(spark, output)
    patched = _publish_patched(store, source, marker, insert)
    return aggregate_by_file(
        patched, "patched_text", store.read("patched"), store.folder("patched")
    )


def patch_status_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    marker: str = MARKER,
    insert: str = INSERT,
) -> DataFrame:
    """Apply the patch twice and count statuses per folder and run, to show that patching is idempotent.

    Run 2 reads the files written by run 1. Files that run 1 did not patch are unchanged, so they keep their status.
    """
    store = Store(spark, output)
    first_run = get_file_statuses(_publish_patched(store, source, marker, insert))
    patched_files = fetch_in_pieces(store.read("patched"), store.folder("patched"))
    unchanged = first_run.filter("status != 'successful'")
    second_run = get_file_statuses(patch_files(patched_files, marker, insert)).union(
        unchanged
    )
    runs = first_run.selectExpr("*", "1L AS run_no").union(
        second_run.selectExpr("*", "2L")
    )
    return count_by_status(runs, "folder", "run_no")


def decode_text_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert scripts in mixed encodings to UTF-8 with LF line endings, decoding as Windows-1251 as a fallback.

    Publishes the ``decoded`` files and the list of ``failed`` files, and returns each file's encoding and text.
    """
    store = Store(spark, output)
    decoded = checkpoint(decode_files(read_script_files(spark, source)))
    store.publish(
        decoded=_build_file_change(decoded, "file_text"),
        failed=replace(
            decoded.filter("encoding = 'failed'").select("folder", "file_name")
        ),
    )
    with_line_counts = decoded.withColumn("line_count", line_count(F.col("file_text")))
    return aggregate_by_file(
        with_line_counts,
        "file_text",
        store.read("decoded"),
        store.folder("decoded"),
        "line_count",
    )
