"""Incremental envelope aggregation that supports removing a source.

A maximum cannot be retracted on its own, so a *partial aggregate* is stored for each source: its maxima and its
definition of each element. Partials and element aggregates have the same columns, which can be merged in any order:

===============  ==========================================================================================
file_count       number of sources with a result row for the element
low, high        minimum and maximum (definition, file_name); all definitions match if these two do
is_shell         whether any definition marks the element as a shell
measures         maximum of each of the 26 metrics and of each shear sum
===============  ==========================================================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import build_column_exprs
from loadcrest.layouts import (
    FILE_KEY,
    METRICS,
    SHEAR_PAIRS,
    DEFAULT_CONVENTIONS,
    Conventions,
)
from loadcrest.operators.database_rows import (
    flag_empty_databases,
    extract_standard_rows,
)
from loadcrest.operators.envelopes import ENVELOPE_COLUMNS, with_shear_sums
from loadcrest.operators.folder_envelopes import DEFINITION_SQL
from loadcrest.operators.maxima import envelope
from loadcrest.sources.sqlite import fifteen_digits, scan_databases

ELEMENT_KEY = ["folder", "elem_id"]
_PARTIAL_KEY = [*FILE_KEY, "elem_id"]


def shear_pairs(names: Conventions) -> dict[str, tuple[str, ...]]:
    """Return the metric pairs to sum. Default pairs are keyed by element end, custom pairs by their first metric."""
    return (
        SHEAR_PAIRS
        if names.summed_metrics == DEFAULT_CONVENTIONS.summed_metrics
        else names.summed_metrics
    )


def compute_source_partials(
    files: DataFrame, names: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute per-database partial aggregates in one scan and one shuffle of pre-aggregated rows. Keeps skip records."""
    elements_table = names.elements_table
    pairs = shear_pairs(names)
    blocks = scan_databases(
        files,
        outputs=names.output_databases,
        real_format=fifteen_digits,
        formatted_table=elements_table,
    )
    rows = with_shear_sums(
        extract_standard_rows(flag_empty_databases(blocks), "columns", names=names),
        pairs,
    )
    is_definition = F.col("table_name") == elements_table
    measures = [*METRICS, *(f"shear_sum_{name}" for name in pairs)]
    type_text = F.get("texts", F.col("places")[ENVELOPE_COLUMNS.index("elem_type")])
    agg_inputs = rows.filter("elem_id IS NOT NULL OR skip IS NOT NULL").select(
        *_PARTIAL_KEY,
        "skip",
        (~is_definition).cast("bigint").alias("file_count"),
        F.when(is_definition, F.xxhash64(F.expr(DEFINITION_SQL))).alias("definition"),
        F.when(is_definition, type_text == names.shell_type).alias("is_shell"),
        *(F.when(~is_definition, F.col(name)).alias(name) for name in measures),
    )
    definition_bounds = F.min("definition").alias("low"), F.max("definition").alias(
        "high"
    )
    partials = envelope(
        agg_inputs,
        [*_PARTIAL_KEY, "skip"],
        measures,
        *build_column_exprs("max({0})", ["file_count", "is_shell"]),
        *definition_bounds,
    )
    return partials.withColumns(
        {
            bound: F.expr(
                f"nvl2({bound}, struct({bound} AS definition, file_name), NULL)"
            )
            for bound in ("low", "high")
        }
    )


def _get_max_columns(partials: DataFrame) -> list[str]:
    return [
        name
        for name in partials.columns
        if name not in (*_PARTIAL_KEY, "file_count", "low")
    ]


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge any mix of partials, element aggregates and ``compute_partial_deltas`` output into one row per element."""
    agg_exprs = [
        *build_column_exprs("sum({0})", ["file_count"]),
        *build_column_exprs("min({0})", ["low"]),
        *build_column_exprs("max({0})", _get_max_columns(partials)),
    ]
    return partials.groupBy(*ELEMENT_KEY).agg(*agg_exprs)


def compute_partial_deltas(
    old_partials: DataFrame, new_partials: DataFrame
) -> DataFrame:
    """Compute the delta for each element that changes when ``old_partials`` are replaced by ``new_partials``.

    Merging the delta is sufficient unless ``has_fallen`` is set, meaning that a value in an old partial was retracted.
    """
    value_cols = [name for name in new_partials.columns if name not in _PARTIAL_KEY]
    before, after = (
        df.select(*_PARTIAL_KEY, F.struct(*value_cols).alias(alias))
        for alias, df in (("old", old_partials), ("new", new_partials))
    )
    is_monotonic = " AND ".join(
        [
            *(
                f"greatest(old.{name}, new.{name}) <=> new.{name}"
                for name in ("file_count", *_get_max_columns(new_partials))
            ),
            "least(old.low, new.low) <=> new.low",
        ]
    )
    changed_df = before.join(after, _PARTIAL_KEY, "full").filter("NOT old <=> new")
    deltas = changed_df.selectExpr(
        *ELEMENT_KEY,
        "new.*",
        "old.file_count AS counted",
        f"NOT ({is_monotonic}) has_fallen",
    )
    return merge_partials(
        deltas.withColumn("file_count", F.expr("file_count - nvl(counted, 0)")).drop(
            "counted"
        )
    )


def mismatches(elements: DataFrame) -> DataFrame:
    """Return elements with conflicting definitions, each with two conflicting files (possibly the same file)."""
    return elements.filter("low.definition != high.definition").select(
        *ELEMENT_KEY,
        F.greatest("low.file_name", "high.file_name").alias("file_name"),
        F.least("low.file_name", "high.file_name").alias("differs_from"),
    )


def build_envelope_rows(elements: DataFrame, verified: bool) -> DataFrame:
    """Return the maxima of elements with results. If ``verified``, keep only defined ones and add shell shear sums."""
    shear_sums: list[Column] = []
    if verified:
        shear_sums = build_column_exprs(
            "if(is_shell, {0}, NULL)",
            [name for name in elements.columns if name.startswith("shear_sum_")],
        )
        elements = elements.filter("low IS NOT NULL")
    return elements.filter("file_count > 0").select(
        *ELEMENT_KEY, "file_count", *METRICS, *shear_sums
    )
