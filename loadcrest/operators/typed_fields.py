"""Parsing of string arrays into the typed columns of a layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.numbers import strict_number, whole_number
from loadcrest.layouts import Field

_CONVERTERS = {"INT": whole_number, "REAL": strict_number, "TEXT": lambda text: text}


def with_typed_fields(rows: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Parse the ``fields`` array by position into the layout's columns. Missing or invalid fields become null.

    Also adds ``bad_fields``: the headers of the non-empty fields that failed to parse, or null if there are none.
    """
    # Converting all fields of a type in one array keeps the plan small enough for the JVM to compile.
    typed_arrays, column_exprs = {}, {}
    for field_type, convert in _CONVERTERS.items():
        if positions := [
            position
            for position, field in enumerate(layout)
            if field.type == field_type
        ]:
            raw_values = F.expr(
                f"array({', '.join(f'get(fields, {position})' for position in positions)})"
            )
            typed_arrays[f"_{field_type}"] = F.transform(raw_values, convert)
            column_exprs |= {
                layout[position].name: f"_{field_type}[{index}]"
                for index, position in enumerate(positions)
            }
    error_exprs = (
        f"if({field.name} IS NULL AND get(fields, {position}) != '', '{field.header}', NULL)"
        for position, field in enumerate(layout)
    )
    return (
        rows.withColumns(typed_arrays)
        .selectExpr(
            *rows.columns,
            *(f"{column_exprs[field.name]} AS {field.name}" for field in layout),
        )
        .withColumn(
            "bad_fields",
            F.expr(f"nullif(concat_ws(';', {', '.join(error_exprs)}), '')"),
        )
    )
