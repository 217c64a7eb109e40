"""The two core aggregations: maxima, and maxima with their source row.

Both use map-side partial aggregation and shuffle once, so a skewed element with a third of all rows shuffles only
one row per task. They aggregate in wide format and unpivot afterwards, since unpivoting first would
multiply the row count by the number of measures.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import build_column_exprs, identifier

NullRule = Literal["ignore", "zero"]
_NULL_RULE_SQL = {
    "ignore": "nanvl(double({0}), NULL)",
    "zero": "coalesce(nanvl(double({0}), NULL), 0D)",
}

# Deduplication key for ingested rows. These columns, in order, are also the tie-breaker.
ROW_KEY = ("source_db", "table_ord", "row_ord")
ROW_ORIGIN = (*ROW_KEY, "source_table", "set_n")


def normalize_measures(
    rows: DataFrame, measures: Sequence[str], null_rule: NullRule = "ignore"
) -> DataFrame:
    """Cast ``measures`` to double, treating NaN as null. Nulls are kept ('ignore') or replaced with 0 ('zero')."""
    if null_rule not in _NULL_RULE_SQL:
        raise ValueError(
            f"nulls must be one of {sorted(_NULL_RULE_SQL)}, not {null_rule!r}"
        )
    return rows.withColumns(
        {
            name: F.expr(_NULL_RULE_SQL[null_rule].format(identifier(name)))
            for name in measures
        }
    )


def drop_null_element_ids(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``elem_id``."""
    return rows.filter("elem_id IS NOT NULL")


def has_keys() -> Column:
    """Return a predicate for result rows with a non-null element id and load set."""
    return F.expr("elem_id IS NOT NULL AND set_n IS NOT NULL")


def written_before(cutoff: str) -> Column:
    """Return a predicate for ingested rows written before ``cutoff``, a date or timestamp such as '2024-03-01'."""
    return F.col("written_at") < F.lit(cutoff).cast("timestamp_ntz")


def deduplicate_results(results: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate result rows, selecting only ``ROW_KEY`` and ``columns`` before the shuffle."""
    return results.select(*ROW_KEY, *columns).distinct()


def envelope(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the maximum of each measure per key, ignoring null and NaN, along with any ``extra_aggs``."""
    return rows.groupBy(*keys).agg(
        *build_column_exprs(f"max({_NULL_RULE_SQL['ignore']})", measures), *extra_aggs
    )


def max_with_origin(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], origin: Sequence[str]
) -> DataFrame:
    """Aggregate each measure per key into a struct of its maximum ``value`` and that row's ``origin`` columns.

    Ties are broken by lowest origin, so the result does not depend on row order. Null values are ignored;
    measures must not contain NaN (see ``normalize_measures``).
    """
    with_origin = rows.select(
        *map(identifier, [*keys, *measures]),
        F.struct(*map(identifier, origin)).alias("_origin"),
    )
    argmax_template = (
        "min(if({0} IS NULL, NULL, named_struct('negated', -{0}, 'origin', _origin)))"
    )
    aggregated = with_origin.groupBy(*map(identifier, keys)).agg(
        *build_column_exprs(argmax_template, measures)
    )
    max_structs = build_column_exprs(
        "named_struct('value', -{0}.negated, 'origin', {0}.origin)", measures
    )
    return aggregated.select(*map(identifier, keys), *max_structs)


def max_with_origin_long(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    origin: Sequence[str],
    name_column: str,
) -> DataFrame:
    """Unpivot ``max_with_origin`` into the keys, the measure name in ``name_column``, ``max_value`` and the origin."""
    keys_quoted = [identifier(key) for key in keys]
    unpivoted = max_with_origin(rows, keys, measures, origin).unpivot(
        keys_quoted, list(map(identifier, measures)), name_column, "_peak"
    )
    flattened = unpivoted.select(
        *keys_quoted,
        name_column,
        F.col("_peak.value").alias("max_value"),
        "_peak.origin.*",
    )
    return flattened.filter("max_value IS NOT NULL")


def get_first_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order``, which must uniquely identify rows, along with any ``extra_aggs``."""
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    first_rows = rows.groupBy(*keys).agg(
        F.min(F.struct(*order, *value_columns)).alias("_first"), *extra_aggs
    )
    return first_rows.select("*", "_first.*").drop("_first")
