"""Helpers for applying an expression to many columns of a wide table."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_column_exprs(
    template: str, columns: Iterable[str], alias: str = "{0}"
) -> list[Column]:
    """Build one expression per column: template ``"max({0})"`` on ``["a", "b"]`` gives ``max(a) AS a, max(b) AS b``."""
    return [
        F.expr(f"{template.format(identifier(c))} AS {identifier(alias.format(c))}")
        for c in columns
    ]


def unpivot_columns(columns: Iterable[str], label: str, **templates: str) -> Column:
    """Unpivot a wide row into one row per column, with the column name in ``label`` and one value per template.

    ``unpivot_columns(["a", "b"], "metric", low="{0}_min", high="{0}_max")`` gives ('a', a_min, a_max) and so on.
    """
    structs = []
    for c in columns:
        fields = [
            f"{sql_literal(c)} AS {label}",
            *(f"{sql.format(c)} AS {alias}" for alias, sql in templates.items()),
        ]
        structs.append(f"struct({', '.join(fields)})")
    return F.expr(f"inline(array({', '.join(structs)}))")


def bitmask(conditions: Iterable[str]) -> Column:
    """Pack up to 31 SQL conditions into an integer bitmask, where bit n is set if condition n is true."""
    return F.expr(
        " | ".join(
            f"if({condition}, {1 << bit}, 0)"
            for bit, condition in enumerate(conditions)
        )
    )


def positions(names_column: str, target_names: Iterable[str]) -> Column:
    """Return the 0-based index of each target name's first occurrence in an array column, or -1 if it is absent."""
    index_exprs = (
        f"int(array_position({names_column}, {sql_literal(name)})) - 1"
        for name in target_names
    )
    return F.expr(f"array({', '.join(index_exprs)})")
