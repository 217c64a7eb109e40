"""Decode whole files and edit their text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark cannot decode Windows-1251, so decode as Latin-1 and translate the high bytes (0x80-0xFF).
_UNDEFINED_BYTE = b"\x98"
_CP1251_HIGH_BYTES = bytes(range(0x80, 0x100)).replace(_UNDEFINED_BYTE, b"")


def detect_encoding(content: Column, may_be_utf8: bool = True) -> Column:
    """Return 'utf-8' if allowed and strictly valid, else 'cp1251' if it defines every byte, else 'failed'."""
    return (
        F.when(F.lit(may_be_utf8) & F.is_valid_utf8(content.cast("string")), "utf-8")
        .when(~F.contains(content, F.lit(_UNDEFINED_BYTE)), "cp1251")
        .otherwise("failed")
    )


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode bytes using the encoding from ``detect_encoding``. Return null if detection failed."""
    latin1_text = F.decode(content, "ISO-8859-1")
    return F.when(encoding == "utf-8", content.cast("string")).when(
        encoding == "cp1251",
        F.translate(
            latin1_text,
            _CP1251_HIGH_BYTES.decode("latin-1"),
            _CP1251_HIGH_BYTES.decode("cp1251"),
        ),
    )


def fits_cp1251(text: Column) -> Column:
    """Check whether the text can be encoded as Windows-1251."""
    is_ascii = F.length(text) == F.octet_length(text)
    non_ascii_chars = F.regexp_replace(text, r"\p{ASCII}++", "")
    return is_ascii | ~non_ascii_chars.rlike(
        f"[^{re.escape(_CP1251_HIGH_BYTES.decode('cp1251'))}]"
    )


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and bare CR line endings to LF."""
    return F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )


def occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
    ).cast("bigint")


def line_count(text: Column) -> Column:
    """Count the lines in the text, including a last line with no trailing newline."""
    return occurrences(text, "\n") + ((text != "") & ~text.endswith("\n")).cast(
        "bigint"
    )


def find_last_marker_line(text: Column, marker: str) -> Column:
    """Return the 1-based number of the last line containing ``marker``, which must be present in the text."""
    return (
        occurrences(text, "\n")
        - occurrences(F.substring_index(text, marker, -1), "\n")
        + 1
    )


def insert_after_last(text: Column, marker: str, insertion: str) -> Column:
    """Insert a string after the last line containing ``marker``. No LF is added first if that line is unterminated."""
    after_marker = F.substring_index(text, marker, -1)
    line_end = F.instr(after_marker, "\n")
    suffix_length = F.when(line_end > 0, F.length(after_marker) - line_end).otherwise(0)
    return F.overlay(text, F.lit(insertion), F.length(text) - suffix_length + 1, 0)
