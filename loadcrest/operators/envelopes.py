"""Wide-format envelopes: one row per element with the maximum of each metric.

A shell needs shear reinforcement in both directions at once. Adding the separate maxima overestimates demand
because they may come from different load sets, so the *summed* envelope takes the maximum of the row-wise sum.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import unpivot_columns
from loadcrest.layouts import (
    LONGITUDINAL,
    METRICS,
    SHEAR,
    SHEAR_PAIRS,
    SHEAR_SUMS,
    SHELL_ELEMENT_TYPE,
)
from loadcrest.operators.elements import get_first_definitions, get_shell_ids
from loadcrest.operators.maxima import (
    ROW_ORIGIN,
    envelope,
    drop_null_element_ids,
    max_with_origin,
    normalize_measures,
)

ENVELOPE_COLUMNS = ("set_n", "elem_id", "elem_type", *METRICS)


def with_shear_sums(
    rows: DataFrame, shear_pairs: Mapping[str, Sequence[str]] = SHEAR_PAIRS
) -> DataFrame:
    """Add a ``shear_sum_<end>`` column per pair with the sum of both directions, treating null and NaN as 0."""
    terms = {
        end: [f"coalesce(nanvl({name}, NULL), 0D)" for name in pair]
        for end, pair in shear_pairs.items()
    }
    return rows.withColumns(
        {f"shear_sum_{end}": F.expr(" + ".join(pair)) for end, pair in terms.items()}
    )


def has_any_metric() -> Column:
    """Return a predicate that is true if any of the 26 metrics is non-null."""
    return F.expr(f"coalesce({', '.join(METRICS)}) IS NOT NULL")


def to_standard_layout(maxima: DataFrame, *leading_columns: str) -> DataFrame:
    """Project maxima to the solver's schema, assigning every row to load set 1."""
    return maxima.selectExpr(*leading_columns, "1L AS set_n", *ENVELOPE_COLUMNS[1:])


def apply_shell_shear_sums(
    maxima: DataFrame,
    is_shell: Column,
    shear_pairs: Mapping[str, Sequence[str]] = SHEAR_PAIRS,
) -> DataFrame:
    """For shells, set direction 1 to the maximum shear sum and direction 2 to zero."""
    replacements = {}
    for end, (first_column, second_column) in shear_pairs.items():
        replacements[first_column] = F.when(
            is_shell, F.col(f"shear_sum_{end}")
        ).otherwise(F.col(first_column))
        replacements[second_column] = F.when(is_shell, 0.0).otherwise(
            F.col(second_column)
        )
    return maxima.withColumns(replacements)


def compute_partial_envelopes(
    results: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the maxima of the 26 metrics and both shear sums per element and optional ``group_by`` columns."""
    return envelope(
        with_shear_sums(drop_null_element_ids(results)),
        [*group_by, "elem_id"],
        METRICS + SHEAR_SUMS,
    )


def combine_envelopes(partial_envelopes: DataFrame) -> DataFrame:
    """Merge the output of ``compute_partial_envelopes`` across source_db. Order and duplicates have no effect."""
    database_count = F.count_distinct("source_db").alias("database_count")
    combined = envelope(
        partial_envelopes, ["elem_id"], METRICS + SHEAR_SUMS, database_count
    )
    return combined.select("elem_id", "database_count", *METRICS, *SHEAR_SUMS)


def build_model_envelope(
    maxima: DataFrame, elements: DataFrame, summed: bool = False
) -> DataFrame:
    """Build the envelope of ``elements`` (one row each, with elem_id and elem_type) from ``compute_partial_envelopes``.

    Elements need a non-null metric to be included. Shells only need a result row, as their shear sum is never null.
    """
    is_shell = F.col("elem_type") == SHELL_ELEMENT_TYPE
    maxima = maxima.join(elements.select("elem_id", "elem_type"), "elem_id")
    maxima = maxima.filter(has_any_metric() | is_shell)
    return to_standard_layout(
        apply_shell_shear_sums(maxima, is_shell) if summed else maxima
    )


def _prepare_shear_values(results: DataFrame) -> DataFrame:
    return with_shear_sums(
        normalize_measures(drop_null_element_ids(results), SHEAR, "zero")
    )


def compute_shear_overestimate(
    results: DataFrame, element_rows: DataFrame
) -> DataFrame:
    """Compute the sum of the two shear maxima minus the maximum shear sum, per shell and end."""
    maxima = envelope(_prepare_shear_values(results), ["elem_id"], SHEAR + SHEAR_SUMS)
    unpivot_expr = unpivot_columns(
        SHEAR_PAIRS,
        "elem_end",
        sum_of_maxima="asw1{0} + asw2{0}",
        maximum_of_sum="shear_sum_{0}",
    )
    shell_maxima = maxima.join(get_shell_ids(element_rows), "elem_id").select(
        "elem_id", unpivot_expr
    )
    return shell_maxima.withColumn(
        "overestimate", F.expr("sum_of_maxima - maximum_of_sum")
    )


def find_shear_sum_sources(results: DataFrame, element_rows: DataFrame) -> DataFrame:
    """Return the maximum shear sum per shell and end, with its two components and source row."""
    maxima = max_with_origin(
        _prepare_shear_values(results), ["elem_id"], SHEAR_SUMS, ROW_ORIGIN + SHEAR
    )
    unpivot_expr = unpivot_columns(
        SHEAR_PAIRS,
        "elem_end",
        max_sum="shear_sum_{0}.value",
        asw1="shear_sum_{0}.origin.asw1{0}",
        asw2="shear_sum_{0}.origin.asw2{0}",
        source_db="shear_sum_{0}.origin.source_db",
        source_table="shear_sum_{0}.origin.source_table",
        source_set_n="shear_sum_{0}.origin.set_n",
    )
    return maxima.join(get_shell_ids(element_rows), "elem_id").select(
        "elem_id", unpivot_expr
    )


def rollup_by_grade(results: DataFrame, element_rows: DataFrame) -> DataFrame:
    """Roll up longitudinal steel demand by element type and concrete grade, with subtotals and governing elements."""
    row_demand = normalize_measures(results, LONGITUDINAL).select(
        "elem_id", F.greatest(*LONGITUDINAL).alias("demand")
    )
    element_demand = envelope(row_demand, ["elem_id"], ["demand"]).filter(
        "demand IS NOT NULL"
    )
    definitions = get_first_definitions(element_rows, "elem_type", "c_grade").fillna(
        "", ["c_grade"]
    )
    measures = {
        "element_count": "count(*)",
        "mean_demand": "avg(demand)",
        "max_demand": "max(demand)",
        "governing_elem_id": "min(struct(-demand, elem_id)).elem_id",
    }
    return (
        element_demand.join(definitions, "elem_id")
        .rollup("elem_type", "c_grade")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'grade' WHEN 1 THEN 'type' ELSE 'all' END AS grain"
            ),
            *(F.expr(f"{sql} AS {name}") for name, sql in measures.items()),
        )
        .select("grain", "elem_type", "c_grade", *measures)
    )
