"""Bulk decoding and patching of solver input scripts. File text is shuffled only for chunked files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.functions.columns import build_column_exprs
from loadcrest.functions.text import (
    decode_text,
    insert_after_last,
    find_last_marker_line,
    occurrences,
    normalize_line_endings,
)
from loadcrest.layouts import FILE_KEY
from loadcrest.operators.skew import skew_aware_join
from loadcrest.sources.folders import fetch_texts
from loadcrest.sources.text_pieces import file_encoding, is_chunked, lines_before

STATUSES = ("successful", "skipped_duplicate", "skipped_no_target", "failed")


def _get_chunk_key(files: DataFrame) -> list[str]:
    return [*FILE_KEY, "piece"] if is_chunked(files) else list(FILE_KEY)


def _concat_chunks(text: Column) -> Column:
    """Return an aggregate expression that concatenates the text of a file's chunks in order."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("piece.lines_before", text.alias("text")))
    )
    return F.array_join(sorted_chunks["text"], "")


def decode_files(files: DataFrame) -> DataFrame:
    """Decode each file or chunk into ``file_text`` with LF line endings.

    ``encoding`` is determined per file and is 'utf-8', 'cp1251' or 'failed'.
    """
    text = normalize_line_endings(decode_text(F.col("content"), F.col("encoding")))
    files_with_encoding = files.withColumn("encoding", file_encoding(files))
    return files_with_encoding.select(
        *_get_chunk_key(files), "encoding", text.alias("file_text")
    )


def _resolve_insert_across_chunks(
    search_results: DataFrame, insert_text: str
) -> DataFrame:
    """Resolve ``has_insert`` and ``after_line`` at file level, and select a single chunk to receive the insert."""
    text = F.col("file_text")
    insert_length = F.lit(len(insert_text))
    # The insert may span a chunk boundary. It contains no CR, so replacing a chunk's middle with CR avoids false matches.
    boundary_text = F.when(
        F.length(text) > 2 * insert_length,
        F.concat(
            F.left(text, insert_length), F.lit("\r"), F.right(text, insert_length)
        ),
    )
    # A bare CR is also a line ending, so recount the lines from the normalized text.
    chunk_window = Window.partitionBy(*FILE_KEY).orderBy("piece.lines_before")
    chunks = search_results.filter("piece IS NOT NULL").withColumns(
        {"lines": occurrences(text, "\n"), "edges": boundary_text.otherwise(text)}
    )
    offset_chunks = chunks.withColumn(
        "after_line",
        F.sum("lines").over(chunk_window) - F.col("lines") + F.col("after_line"),
    )
    file_matches = offset_chunks.groupBy(*FILE_KEY).agg(
        (
            F.bool_or("has_insert")
            | _concat_chunks(F.col("edges")).contains(insert_text)
        ).alias("file_has_insert"),
        F.max("after_line").alias("last_marker"),
        F.max_by("piece.lines_before", "after_line").alias("marked_piece"),
    )
    return skew_aware_join(search_results, file_matches, FILE_KEY, "left").withColumns(
        {
            "has_insert": F.coalesce("file_has_insert", "has_insert"),
            "after_line": F.coalesce("last_marker", "after_line"),
            "takes_insert": F.expr("piece.lines_before <=> marked_piece"),
        }
    )


def patch_files(files: DataFrame, marker: str, insert_text: str) -> DataFrame:
    """Insert ``insert_text`` after the last line containing ``marker``, unless the file already contains that text.

    Each file or chunk gets the file-level ``status``, plus ``after_line`` and ``patched_text`` if it is 'successful'.
    """
    if not marker or "\n" in marker or "\r" in marker:
        raise ValueError("The marker must be a non-empty part of one line.")
    if not insert_text or "\r" in insert_text:
        raise ValueError(
            "The insert must be non-empty and use LF line ends, or a rerun would not find it."
        )
    text = F.col("file_text")
    after_line = F.when(text.contains(marker), find_last_marker_line(text, marker))
    search_results = decode_files(files).withColumns(
        {
            "has_insert": text.contains(insert_text),
            "after_line": after_line,
            "takes_insert": F.lit(True),
        }
    )
    if is_chunked(files):
        search_results = _resolve_insert_across_chunks(search_results, insert_text)
    status = (
        F.when(text.isNull(), "failed")
        .when(F.col("has_insert"), "skipped_duplicate")
        .when(F.col("after_line").isNull(), "skipped_no_target")
        .otherwise("successful")
    )
    succeeded = F.col("status") == "successful"
    patched_text = F.when(
        F.col("takes_insert"), insert_after_last(text, marker, insert_text)
    ).otherwise(text)
    return search_results.withColumn("status", status).select(
        *_get_chunk_key(files),
        "status",
        F.when(succeeded, F.col("after_line")).alias("after_line"),
        F.when(succeeded, patched_text).alias("patched_text"),
    )


def aggregate_by_file(
    rows: DataFrame, text_col: str, written_files: DataFrame, root: str, *sum_cols: str
) -> DataFrame:
    """Aggregate to one row per file, with ``sum_cols`` and ``text_col`` as the last columns.

    Chunks are never concatenated. Their text is read from the file listed in ``written_files`` under ``root``,
    and is null if it would not fit in a single Spark value.
    """
    group_cols = [
        name for name in rows.columns if name not in ("piece", text_col, *sum_cols)
    ]
    if not is_chunked(rows):
        return rows.select(*group_cols, *sum_cols, text_col)
    totals = (
        rows.filter("piece IS NOT NULL")
        .groupBy(*group_cols)
        .agg(F.count("*"), *build_column_exprs("sum({0})", sum_cols))
    )
    totals_with_paths = totals.join(written_files, list(FILE_KEY), "left").select(
        *group_cols, *sum_cols, F.col("path").alias(text_col)
    )
    return fetch_texts(totals_with_paths, root).union(
        rows.filter("piece IS NULL").select(*totals_with_paths.columns)
    )


def get_file_statuses(patched_df: DataFrame) -> DataFrame:
    """Return one row per patched file with its folder and status."""
    return patched_df.filter(lines_before(patched_df) == 0).select("folder", "status")


def count_by_status(patched_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the files in each group, in ``total`` and per status."""
    counts = (
        F.expr(f"count_if(status = '{status}') AS {status}") for status in STATUSES
    )
    return patched_df.groupBy(*group_cols).agg(F.count("*").alias("total"), *counts)
