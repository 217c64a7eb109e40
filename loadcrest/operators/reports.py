"""Source reports: each element's maximum per column, with its source database, table and load set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.errors import MissingColumnError
from loadcrest.functions.columns import identifier
from loadcrest.layouts import AREAS, REPORT_COLUMNS, REPORT_KEYS
from loadcrest.operators.maxima import (
    ROW_ORIGIN,
    NullRule,
    has_keys,
    max_with_origin_long,
    max_with_origin,
    normalize_measures,
    deduplicate_results,
)
from loadcrest.operators.skew import skew_aware_join

# The result columns that a report depends on.
REPORT_INPUT_COLUMNS = ("elem_id", *ROW_ORIGIN, *AREAS)


def build_source_report(
    results: DataFrame, measures: Sequence[str] = AREAS, nulls: NullRule = "zero"
) -> DataFrame:
    """Build the source report from ingested rows with a non-null element id and load set.

    By default a missing value is treated as 0, "no steel needed", and so ranks above a negative failure code. Ties
    are broken by database name, then by table and row order.
    """
    normalized = normalize_measures(results.filter(has_keys()), measures, nulls)
    maxima = max_with_origin_long(
        normalized, ["elem_id"], measures, ROW_ORIGIN, "reinforcement_type"
    )
    return maxima.withColumnsRenamed(
        {"elem_id": "element_id", "set_n": "source_set_n"}
    ).select(*REPORT_COLUMNS)


def input_fingerprint(scope: Column) -> Column:
    """Return an aggregate that computes an order-independent fingerprint of the result rows in ``scope``."""
    hash_inputs = (
        part
        for name in REPORT_INPUT_COLUMNS
        for part in (F.col(name), F.col(name).isNull())
    )
    return F.concat_ws(
        "/",
        F.count_if(scope),
        F.sum(F.when(scope, F.xxhash64(*hash_inputs).cast("decimal(28)"))),
    )


def build_custom_report(
    rows: DataFrame,
    element_column: str,
    set_column: str,
    source_column: str,
    measures: Sequence[str],
    nulls: NullRule = "zero",
) -> DataFrame:
    """Build the report from a table with any schema. Ties are broken by lowest source, then by lowest set.

    Column names are case-sensitive. Raises ``MissingColumnError`` listing any that are not found.
    """
    if missing := [
        name
        for name in (element_column, set_column, source_column, *measures)
        if name not in rows.columns
    ]:
        raise MissingColumnError(
            f"The table has no column {', '.join(missing)}; it has {', '.join(rows.columns)}."
        )
    renamed = rows.selectExpr(
        f"{identifier(element_column)} AS element_id",
        f"{identifier(source_column)} AS source_id",
        f"{identifier(set_column)} AS source_set_n",
        *map(identifier, measures),
    ).filter("element_id IS NOT NULL AND source_set_n IS NOT NULL")
    normalized = normalize_measures(renamed, measures, nulls)
    return max_with_origin_long(
        normalized, ["element_id"], measures, ["source_id", "source_set_n"], "measure"
    )


def merge_reports(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str] = REPORT_KEYS
) -> DataFrame:
    """Upsert ``batch`` into ``stored``. Only a strictly greater maximum replaces an entry, so this is idempotent.

    Adds ``previous_value`` and ``outcome``: 'inserted', 'updated' or 'kept'.
    """
    entry = F.struct(*(name for name in batch.columns if name not in keys))
    old = stored.select(*keys, entry.alias("old"))
    new = batch.select(*keys, entry.alias("new"))
    outcome = "CASE WHEN old IS NULL THEN 'inserted' WHEN new.max_value > old.max_value THEN 'updated' ELSE 'kept' END"
    return (
        old.join(new, list(keys), "full")
        .withColumn("outcome", F.expr(outcome))
        .withColumn("winner", F.expr("if(outcome = 'kept', old, new)"))
        .selectExpr(*keys, "winner.*", "old.max_value AS previous_value", "outcome")
    )


def filter_greater_entries(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str] = REPORT_KEYS
) -> DataFrame:
    """Return the batch entries that ``merge_reports`` would upsert, reading only keys and maxima from ``stored``."""
    stored_maxima = stored.selectExpr(*keys, "max_value AS stored_value")
    joined = batch.join(stored_maxima, list(keys), "left")
    return joined.filter("stored_value IS NULL OR max_value > stored_value").select(
        *batch.columns
    )


def compute_withdrawal_changes(
    stored: DataFrame, results: DataFrame, is_withdrawn: Column
) -> DataFrame:
    """Compute replacements for entries whose ``source_db`` is withdrawn, re-aggregating only the affected elements.

    Adds ``previous_value`` and ``outcome``: 'replaced', or 'deleted' (with null values) if no row remains.
    """
    withdrawn_entries = stored.filter(is_withdrawn).selectExpr(
        *REPORT_KEYS, "max_value AS previous_value"
    )
    affected_elements = withdrawn_entries.selectExpr("element_id AS elem_id").distinct()
    remaining = results.filter(~is_withdrawn).select(*REPORT_INPUT_COLUMNS)
    replacements = build_source_report(
        skew_aware_join(remaining, affected_elements, ["elem_id"], "left_semi")
    )
    return withdrawn_entries.join(replacements, list(REPORT_KEYS), "left").selectExpr(
        *REPORT_COLUMNS,
        "previous_value",
        "if(max_value IS NULL, 'deleted', 'replaced') AS outcome",
    )


def unpivot_results(results: DataFrame) -> DataFrame:
    """Unpivot to one row per result row and area column, keeping null values and the source columns."""
    id_columns = [
        "source_db",
        "source_table",
        "table_ord",
        "row_ord",
        "elem_id",
        "set_n",
    ]
    rows = deduplicate_results(
        normalize_measures(results, AREAS), "source_table", "elem_id", "set_n", *AREAS
    )
    return rows.unpivot(id_columns, list(AREAS), "reinforcement_type", "cell_value")


def build_wide_report(results: DataFrame) -> DataFrame:
    """Build the source report with one row per element: each area column's maximum, followed by its load set."""
    maxima = max_with_origin(
        normalize_measures(results.filter(has_keys()), AREAS, "zero"),
        ["elem_id"],
        AREAS,
        ROW_ORIGIN,
    )
    column_pairs = [
        (f"{name}.value AS {name}", f"{name}.origin.set_n AS {name}_set")
        for name in AREAS
    ]
    return maxima.selectExpr(
        "elem_id", *(column for pair in column_pairs for column in pair)
    )


def get_concurrent_values(results: DataFrame) -> DataFrame:
    """For each element and ``leading_type``, return all area values from the row with that column's maximum."""
    normalized = normalize_measures(results.filter(has_keys()), AREAS)
    maxima = max_with_origin_long(
        normalized, ["elem_id"], AREAS, ROW_ORIGIN + AREAS, "leading_type"
    )
    return maxima.select(
        "elem_id", "leading_type", "set_n", "source_db", "source_table", *AREAS
    )
