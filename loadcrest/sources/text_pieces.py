"""Read text files of any size in parallel chunks.

A large file is split into several rows, each holding the complete lines that start in one byte range. Their ``piece``
struct holds the metadata that cannot be derived from the chunk alone:

=============  ===============================================================
lines_before   number of lines before this chunk; 0 only for the first
quotes_before  number of double quotes before it, to detect a mid-field start
encoding       the encoding of the whole file
head           the file's first two lines
=============  ===============================================================

``piece`` is null for an unchunked file. The column is absent if no file is chunked, which lets jobs use simpler plans.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcrest.functions.text import decode_text, detect_encoding, occurrences
from loadcrest.layouts import FILE_KEY
from loadcrest.runtime.session import get_conf_bytes
from loadcrest.runtime.shared import checkpoint
from loadcrest.sources.folders import fetch_files

CHUNK_DDL = "piece struct<lines_before: bigint, quotes_before: bigint, encoding: string, head: string>"
# A chunk is split into an array of lines all at once, so keep it well below a task's usual input size.
_MOST_PIECE_BYTES = 16 << 20


def _locate_chunk_ranges(ranges: DataFrame, root: str) -> DataFrame:
    """Return ``span`` and ``piece`` for each range in which a line starts. Unreadable files keep only the first."""
    content = F.col("content")
    raw = F.col("content").cast("string")
    chunk_stats = (
        fetch_files(ranges, root)
        .filter("nvl(length(content), 1) > 0")
        .select(
            *FILE_KEY,
            "span",
            detect_encoding(content).alias("first_choice"),
            detect_encoding(content, may_be_utf8=False).alias("second_choice"),
            occurrences(raw, "\n").alias("lines"),
            occurrences(raw, '"').alias("quotes"),
            F.substring_index(raw, "\n", 2).cast("binary").alias("opening"),
        )
    )
    span_window = Window.partitionBy(*FILE_KEY).orderBy("span")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_utf8 = F.bool_and(F.col("first_choice") == "utf-8").over(file_window)
    is_cp1251 = F.bool_and(F.col("second_choice") == "cp1251").over(file_window)
    encoding = F.when(is_utf8, "utf-8").when(is_cp1251, "cp1251").otherwise("failed")
    second_line = F.when(
        F.first("lines").over(file_window) < 2,
        F.nth_value("opening", 2).over(file_window),
    )
    head = F.concat(
        F.first("opening").over(file_window), F.coalesce(second_line, F.lit(b""))
    )
    counts = (
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(f"{name}_before")
        for name in ("lines", "quotes")
    )
    metadata = F.struct(
        *counts, encoding.alias("encoding"), decode_text(head, encoding).alias("head")
    )
    chunk_ranges = chunk_stats.select(*FILE_KEY, "span", metadata.alias("piece"))
    return chunk_ranges.filter("piece.encoding != 'failed' OR span[0] = 0")


def get_chunk_size_bytes(spark: SparkSession) -> int:
    """Return the length of one chunk's byte range."""
    return min(
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"), _MOST_PIECE_BYTES
    )


def fetch_in_pieces(listing: DataFrame, root: str) -> DataFrame:
    """Like ``fetch_files``, but split large files into chunks. They are read twice to avoid shuffling their text."""
    chunk_size = get_chunk_size_bytes(listing.sparkSession)
    is_large = F.expr(f"path IS NOT NULL AND size_bytes > {chunk_size}")
    if listing.filter(is_large).isEmpty():
        return fetch_files(listing, root)
    spans = f"transform(sequence(0L, size_bytes - 1, {chunk_size}), start -> array(start, start + {chunk_size}))"
    ranges = listing.filter(is_large).withColumn("span", F.explode(F.expr(spans)))
    chunk_ranges = checkpoint(
        ranges.join(_locate_chunk_ranges(ranges, root), [*FILE_KEY, "span"])
    )
    chunks = fetch_files(chunk_ranges, root).drop("span")
    return fetch_files(listing.filter(~is_large), root).unionByName(
        chunks, allowMissingColumns=True
    )


def is_chunked(files: DataFrame) -> bool:
    """Return whether any of these files may be split across several rows."""
    return "piece" in files.columns


def _get_chunk_field(files: DataFrame, field: str, default: Column) -> Column:
    return F.coalesce(F.col("piece")[field], default) if is_chunked(files) else default


def lines_before(files: DataFrame) -> Column:
    """Return the number of lines in the file before each row's text. Exactly one row per file has 0."""
    return _get_chunk_field(files, "lines_before", F.lit(0).cast("bigint"))


def quotes_before(files: DataFrame) -> Column:
    """Return the number of double quotes in the file before each row's text."""
    return _get_chunk_field(files, "quotes_before", F.lit(0))


def file_encoding(files: DataFrame) -> Column:
    """Return the encoding of the whole file, for rows with binary content."""
    return _get_chunk_field(files, "encoding", detect_encoding(F.col("content")))


def file_head(files: DataFrame) -> Column:
    """Return at least the first two lines of the file, for rows with text content."""
    return _get_chunk_field(files, "head", F.col("content"))


def decode_content(files: DataFrame) -> DataFrame:
    """Decode binary ``content``; it becomes null if the file cannot be decoded."""
    if dict(files.dtypes)["content"] == "string":
        return files
    return files.withColumn(
        "content", decode_text(F.col("content"), file_encoding(files))
    )
