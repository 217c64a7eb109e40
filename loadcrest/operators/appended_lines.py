"""Incremental reads of lines appended to semicolon-delimited files.

Each file has a *position*, the only state that must be persisted between reads:

=============  =================================================================================
size_bytes     file size at the last read
taken_bytes    total size of the newline-terminated lines; the next read resumes at this offset
line_count     number of terminated lines
width          the header's field count, once the header line is terminated
last_line      ``length`` and ``hash`` of the last terminated line, used to recognize the file
stage_no       number of file versions read so far
=============  =================================================================================

New bytes arrive in chunks that start on line boundaries. Only per-chunk counts are shuffled to assign line numbers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.functions.delimited import field_count
from loadcrest.functions.text import decode_text, detect_encoding, occurrences
from loadcrest.layouts import FILE_KEY
from loadcrest.operators.skew import skew_aware_join
from loadcrest.sources.semicolon import line_skip_reason

INITIAL_POSITION = (
    "named_struct('size_bytes', 0L, 'taken_bytes', 0L, 'line_count', 0L, 'width', int(NULL),"
    " 'last_line', cast(NULL AS struct<length: int, hash: bigint>), 'stage_no', 0L)"
)


def fingerprint_line(line: Column) -> Column:
    """Return the length and hash of a line's bytes, including the trailing LF."""
    return F.struct(F.length(line).alias("length"), F.xxhash64(line).alias("hash"))


def compute_chunk_stats(
    chunks: DataFrame, files: DataFrame, keep_empty_last: bool
) -> DataFrame:
    """Return each chunk's file metadata, line offset, and line and byte counts, without its content.

    ``is_read`` is false for all chunks of a file if any of them could not be read.
    """
    content = F.col("content")
    raw_text = F.col("content").cast("string")
    terminated_bytes = F.length(content) - F.octet_length(
        F.substring_index(raw_text, "\n", -1)
    )
    last_line_start = F.length(content) - F.octet_length(
        F.substring_index(raw_text, "\n", -2)
    )
    chunk_stats = chunks.select(
        *FILE_KEY,
        "place",
        occurrences(raw_text, "\n").alias("ends"),
        terminated_bytes.alias("ended_bytes"),
        fingerprint_line(
            F.substring(
                content, last_line_start + 1, terminated_bytes - last_line_start
            )
        ).alias("last_line"),
        F.when(
            F.col("place") == 0,
            field_count(F.substring_index(raw_text, "\n", 1), keep_empty_last),
        ).alias("width"),
    )
    file_window = Window.partitionBy(*FILE_KEY)
    return chunk_stats.join(files, list(FILE_KEY)).withColumns(
        {
            "is_read": F.bool_and(F.col("ends").isNotNull()).over(file_window),
            "lines_before": F.sum("ends").over(file_window.orderBy("place"))
            + F.expr("position.line_count - ends"),
            "width": F.coalesce("position.width", F.max("width").over(file_window)),
        }
    )


def extract_new_lines(
    chunks: DataFrame, chunk_stats: DataFrame, keep_empty_last: bool
) -> DataFrame:
    """Extract the chunks' terminated lines, plus the unterminated last line of any file marked ``is_finished``.

    Each line is decoded as UTF-8, falling back to Windows-1251, so the result is independent of chunk boundaries.

    :returns: folder, file_name, ``line_no``, ``line_text``, ``is_ended``, ``stage_no``, and ``reason`` (from
        ``line_skip_reason``, or 'undecodable').
    """
    readable_chunks = skew_aware_join(chunks, chunk_stats, [*FILE_KEY, "place"]).filter(
        "is_read"
    )
    body = F.expr("if(is_finished, content, substring(content, 1, ended_bytes))")
    # Decoding as Latin-1 preserves every byte through the split.
    text = F.expr("if(is_utf8, string(body), decode(body, 'ISO-8859-1'))")
    lines = (
        readable_chunks.withColumn("body", body)
        .withColumn("is_utf8", F.expr("is_valid_utf8(string(body))"))
        .select("*", F.posexplode(F.split(text, "\n")).alias("line_offset", "line"))
        .filter("line_offset < ends OR line != ''")
    )
    raw_bytes = F.encode("line", "ISO-8859-1")
    line_no = F.expr("lines_before + line_offset + 1")
    decoded = F.when(F.col("is_utf8"), F.col("line")).otherwise(
        decode_text(raw_bytes, detect_encoding(raw_bytes))
    )
    skip_reason = line_skip_reason(
        line_no, F.col("line"), F.col("width"), keep_empty_last
    )
    return lines.select(
        *FILE_KEY,
        line_no.alias("line_no"),
        F.coalesce(decoded, "line").alias("line_text"),
        F.expr("line_offset < ends AS is_ended"),
        F.expr("position.stage_no + 1 AS stage_no"),
        F.coalesce(skip_reason, F.when(decoded.isNull(), "undecodable")).alias(
            "reason"
        ),
    )


def advance_positions(files: DataFrame, chunk_stats: DataFrame) -> DataFrame:
    """Advance each file's ``position`` past its chunks. ``is_read`` is false if any bytes were unreadable."""
    deltas = (
        chunk_stats.filter("is_read")
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("ends").alias("ends"),
            F.sum("ended_bytes").alias("ended_bytes"),
            F.expr("max(if(ends > 0, width, NULL)) AS width"),
            F.expr("max_by(last_line, if(ends > 0, place, NULL)) AS last_line"),
        )
    )
    next_position = F.struct(
        F.expr("nvl(size_bytes, position.size_bytes) AS size_bytes"),
        F.expr("position.taken_bytes + nvl(ended_bytes, 0) AS taken_bytes"),
        F.expr("position.line_count + nvl(ends, 0) AS line_count"),
        F.expr("nvl(position.width, width) AS width"),
        F.expr("nvl(last_line, position.last_line) AS last_line"),
        F.expr("position.stage_no + 1 AS stage_no"),
    )
    is_read = F.expr("ends IS NOT NULL OR size_bytes <=> position.taken_bytes")
    updated_files = files.join(deltas, list(FILE_KEY), "left").withColumns(
        {"position": next_position, "is_read": is_read}
    )
    return updated_files.select(*files.columns, "is_read")
