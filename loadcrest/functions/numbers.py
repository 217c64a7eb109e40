"""Parse numbers from string columns.

A plain cast is too permissive (``NaN``, ``1.5d``, ``0x1p3``) and cannot parse a numeric prefix (``12 cm``), so each
function first matches a decimal pattern: optional sign, ASCII digits with at most one point, optional exponent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSIGNED_PATTERN = r"(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_DECIMAL_PATTERN = f"[+-]?{_UNSIGNED_PATTERN}"
_SHORT_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
# Represents any 64-bit integer exactly, whereas a double loses precision beyond 2**53.
_EXACT_DECIMAL_TYPE = "decimal(38,18)"


def strict_number(text: Column) -> Column:
    """Parse the entire string as a decimal number, ignoring surrounding ASCII whitespace. Return null if invalid."""
    return F.when(text.rlike(rf"\A\s*+{_DECIMAL_PATTERN}\s*+\z"), text.cast("double"))


def whole_number(text: Column) -> Column:
    """Parse like ``strict_number``, but accept only 64-bit integer values: '07', '7.0' and '0.7e1' all give 7."""
    magnitude = F.abs(strict_number(text))
    exact = text.try_cast(_EXACT_DECIMAL_TYPE)
    return (
        F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.cast("bigint"))
        .when(magnitude == 0, 0)
        .when(
            magnitude.between(1, 1e19),
            F.when(exact == F.floor(exact), exact.try_cast("bigint")),
        )
    )


def _extract_leading_decimal(text: Column) -> Column:
    """Extract the leading decimal number as a string, or '' if there is none."""
    return F.regexp_extract(text, rf"\A\s*+({_DECIMAL_PATTERN})", 1)


def lenient_number(text: Column) -> Column:
    """Parse the leading decimal number, defaulting to 0: '48,5' gives 48, while 'n/a' and null give 0."""
    # Failed casts are slow, so prefix the digits with 0 to make every string castable. Adding 0 turns -0.0 into 0.0.
    padded = F.regexp_replace(
        text,
        rf"(?s)\A\s*+(?<sign>[+-]?)(?<digits>{_UNSIGNED_PATTERN})?.*+",
        "${sign}0${digits}",
    )
    return F.coalesce(padded.cast("double") + 0, F.lit(0.0))


def truncated_number(text: Column) -> Column:
    """The decimal that text starts with, cut toward zero; null without one or beyond 64 bits."""
    numeric_prefix = _extract_leading_decimal(text)
    magnitude = F.abs(numeric_prefix.try_cast("double"))
    return (
        F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.cast("bigint"))
        .when(magnitude < 1, 0)
        .when(
            magnitude < 1e19,
            numeric_prefix.try_cast(_EXACT_DECIMAL_TYPE).try_cast("bigint"),
        )
    )


def leading_integer(text: Column) -> Column:
    """Parse the leading signed integer, or return null if there is none: '2 shell' and '2.9' both give 2."""
    return F.regexp_extract(text, r"\A\s*+([+-]?\d++)", 1).try_cast("bigint")


def normalize_numeric_key(text: Column) -> Column:
    """Return the canonical string for the number a database would store for a key field, or null if non-numeric.

    Values that are integral, exactly or as a double, and fit in 64 bits are formatted as integers, others as reals.
    """
    real = strict_number(text)
    rounded = F.when(
        (real >= -(2.0**63)) & (real < 2.0**63) & (real == F.rint(real)),
        real.try_cast("bigint"),
    )
    real_string = F.replace(real.cast("string"), F.lit("Infinity"), F.lit("1E999"))
    return F.coalesce(
        F.coalesce(whole_number(text), rounded).cast("string"), real_string
    )


def comparison_key(text: Column) -> Column:
    """Normalize a field so that values a database treats as the same key compare equal, e.g. '07', '7.0' and ' 7'."""
    return F.coalesce(normalize_numeric_key(text), F.concat(F.lit("'"), text))


def field_type(text: Column) -> Column:
    """Infer the column type from one untrimmed field: INTEGER, REAL (decimal point or comma) or TEXT."""
    return (
        F.when(text.rlike(r"\A-?\d*+[.,]\d*+\z"), "REAL")
        .when(text.rlike(r"\A[-\d]\d*+\z"), "INTEGER")
        .otherwise("TEXT")
    )
