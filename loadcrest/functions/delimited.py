"""Parse and format semicolon-delimited lines.

The solver's exchange format has no quoting, treats ';' as a field terminator rather than a separator (so an empty
last field is dropped) and strips one trailing CR from each field. Spark's CSV reader does none of this.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_count(line: Column, keep_empty_last: bool = False) -> Column:
    """Count the fields in a line without splitting it."""
    delimiter_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(";")))
    return delimiter_count + (
        1
        if keep_empty_last
        else F.when(line.endswith(";") | (line == ""), 0).otherwise(1)
    )


def clean_record(line: Column, keep_empty_last: bool = False) -> Column:
    """Strip one trailing CR from each field and, unless ``keep_empty_last`` is set, the line's trailing ';'."""
    trailing_cr_pattern = r"\r(?=;|\z)"
    return F.regexp_replace(
        line,
        trailing_cr_pattern if keep_empty_last else rf"{trailing_cr_pattern}|;\z",
        "",
    )


def split_fields(line: Column, keep_empty_last: bool = False) -> Column:
    """Split a line into an array of fields."""
    fields = F.split(clean_record(line, keep_empty_last), ";")
    return (
        fields if keep_empty_last else F.when(line == "", F.array()).otherwise(fields)
    )


def join_fields_unquoted(fields: Column, null_replacement: str = "") -> Column:
    """Join an array of strings with ';', without quoting or escaping."""
    return F.array_join(fields, ";", null_replacement)


def quoted_record(fields: Column) -> Column:
    """Join an array of strings with ';', using spreadsheet-compatible minimal quoting."""

    def needs_quotes(text: Column) -> Column:
        return (
            text.contains(";")
            | text.contains('"')
            | text.contains("\r")
            | text.contains("\n")
        )

    def quote_if_needed(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(needs_quotes(text), quoted).otherwise(text)

    is_single_empty_field = (F.size(fields) == 1) & (F.array_join(fields, "") == "")
    return (
        F.when(is_single_empty_field, '""')
        .when(
            needs_quotes(F.array_join(fields, "")),
            join_fields_unquoted(F.transform(fields, quote_if_needed)),
        )
        .otherwise(join_fields_unquoted(fields))
    )
