"""Data quality checks on ingested results, for issues that would silently produce an incorrect envelope."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import bitmask, build_column_exprs, unpivot_columns
from loadcrest.layouts import AREAS, METRICS, SHELL_ELEMENT_TYPE
from loadcrest.operators.elements import get_first_definitions
from loadcrest.operators.maxima import (
    ROW_KEY,
    has_keys,
    drop_null_element_ids,
    normalize_measures,
)
from loadcrest.operators.skew import skew_aware_join
from loadcrest.runtime.shared import checkpoint


def _find_unmatched_keys(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``child`` that are missing from ``parent``. Null keys are always unmatched."""
    return (
        child.select(*keys)
        .distinct()
        .join(parent.select(*keys).distinct(), list(keys), "left_anti")
    )


def find_foreign_key_orphans(
    child: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    child_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``child`` whose key is null or missing from ``parent``.

    Rows are not shuffled as long as the unmatched keys are small enough to broadcast. To save a scan, pass
    ``child_keys``: a smaller table that contains every key of ``child``, including null.
    """
    return skew_aware_join(
        child,
        _find_unmatched_keys(child if child_keys is None else child_keys, parent, keys),
        keys,
        "left_semi",
    )


def orphans(
    results: DataFrame, element_rows: DataFrame, solved: DataFrame | None = None
) -> DataFrame:
    """Return result rows that reference no defined element, with ``reason`` 'null_id' or 'unknown_element'.

    ``solved`` is an optional table of the elements that have results, such as their envelope.
    """
    result_keys = results.select(
        "source_db", "source_table", "table_ord", "row_ord", "elem_id", "set_n"
    )
    element_ids = (
        None
        if solved is None
        else solved.select("elem_id").union(results.sparkSession.sql("SELECT NULL"))
    )
    reason = F.expr("if(elem_id IS NULL, 'null_id', 'unknown_element')")
    return (
        find_foreign_key_orphans(result_keys, element_rows, ["elem_id"], element_ids)
        .distinct()
        .withColumn("reason", reason)
    )


def find_unsolved_elements(results: DataFrame, element_rows: DataFrame) -> DataFrame:
    """Return defined elements with no area value >= 0, with ``reason`` 'no_rows', 'no_values' or 'only_negative'."""
    flagged_df = normalize_measures(drop_null_element_ids(results), AREAS).withColumn(
        "usable", F.greatest(*AREAS) >= 0
    )
    # Only unusable rows need counting, so usable rows are deduplicated to one per element before the shuffle.
    dedup_key = F.when(F.expr("usable IS NOT TRUE"), F.struct(*ROW_KEY))
    element_stats = (
        flagged_df.select("elem_id", "usable", dedup_key)
        .distinct()
        .groupBy("elem_id")
        .agg(F.max("usable").alias("usable"), F.count("*").alias("rows"))
    )
    return (
        get_first_definitions(element_rows, "elem_type")
        .join(element_stats, "elem_id", "left")
        .filter("usable IS NOT TRUE")
        .selectExpr(
            "elem_id",
            "elem_type",
            "CASE WHEN rows IS NULL THEN 'no_rows' WHEN usable IS NULL THEN 'no_values' ELSE 'only_negative' END"
            " AS reason",
            "nvl(rows, 0) AS row_count",
        )
    )


def find_type_mismatches(results: DataFrame, element_rows: DataFrame) -> DataFrame:
    """Find result row types that differ from the element's definition, and flag those that affect shear summing."""
    join_keys = ["elem_id", "row_type"]
    result_types = results.selectExpr(
        "elem_id", "elem_type AS row_type", *ROW_KEY
    ).dropna(subset=join_keys)
    defined_types = get_first_definitions(element_rows, "elem_type").selectExpr(
        "elem_id", "elem_type AS defined_type"
    )
    mismatches = (
        result_types.select(*join_keys)
        .distinct()
        .join(defined_types, "elem_id")
        .filter("NOT row_type <=> defined_type")
    )
    return (
        skew_aware_join(result_types, mismatches, join_keys)
        .distinct()
        .groupBy(*join_keys, "defined_type")
        .agg(F.count("*").alias("row_count"), F.min("source_db").alias("first_db"))
        .withColumn(
            "changes_summing",
            F.expr(
                f"(row_type = {SHELL_ELEMENT_TYPE}) != (defined_type <=> {SHELL_ELEMENT_TYPE})"
            ),
        )
    )


def metric_presence(results: DataFrame, element_rows: DataFrame) -> DataFrame:
    """Count values and defined elements per database and metric, and flag metrics that any database populates."""
    # Encode the presence of the 26 metrics as a bitmask. Rows and elements are counted per bitmask, so only
    # that small aggregate is exploded by metric.
    presence_mask = bitmask(
        f"nanvl({name}, NULL) IS NOT NULL" for name in METRICS
    ).alias("filled")
    undefined_ids = _find_unmatched_keys(results, element_rows, ["elem_id"])
    valid_df = skew_aware_join(
        results.select(*ROW_KEY, "elem_id", presence_mask),
        undefined_ids,
        ["elem_id"],
        "left_anti",
    )
    mask_counts = checkpoint(
        valid_df.distinct().groupBy("source_db", "elem_id", "filled").count()
    )
    element_masks = mask_counts.groupBy("source_db", "elem_id").agg(
        F.bit_or("filled").alias("filled")
    )
    counts = mask_counts.selectExpr(
        "source_db", "filled", "count AS rows", "0L AS elements"
    ).union(element_masks.selectExpr("source_db", "filled", "0L", "1L"))
    (global_mask,) = mask_counts.selectExpr("nvl(bit_or(filled), 0)").first()
    return (
        counts.groupBy("source_db", "filled")
        .agg(*build_column_exprs("sum({0})", ["rows", "elements"]))
        .selectExpr("*", f"posexplode(array{METRICS}) AS (bit, metric)")
        .groupBy("source_db", "metric", F.expr("bit + 1L AS metric_no"))
        .agg(
            F.expr("sum(rows * bit_get(filled, bit)) AS value_count"),
            F.expr("sum(elements * bit_get(filled, bit)) AS element_count"),
            F.expr(f"max(bit_get({global_mask}, bit)) = 1 AS in_envelope"),
        )
    )


def find_duplicate_keys(results: DataFrame) -> DataFrame:
    """Find duplicate (element, load set) keys within a table. A ``variant_count`` of 1 means their metrics match."""
    keys = ["source_db", "source_table", "elem_id", "set_n"]
    normalized_df = normalize_measures(results.filter(has_keys()), METRICS).select(
        *keys, "table_ord", "row_ord", *METRICS
    )
    # Duplicates are rare, so detect them from the keys alone and shuffle metrics only for those rows.
    has_duplicates = F.expr(
        "min(row_ord) < max(row_ord) OR min(table_ord) < max(table_ord) AS several"
    )
    duplicate_keys = (
        normalized_df.groupBy(*keys).agg(has_duplicates).filter("several").select(*keys)
    )
    variants = skew_aware_join(normalized_df, duplicate_keys, keys, "left_semi").select(
        *keys, "table_ord", "row_ord", F.struct(*METRICS).alias("variant")
    )
    return (
        variants.distinct()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("variant").alias("variant_count"),
            F.min("row_ord").alias("first_row_ord"),
            F.max("row_ord").alias("last_row_ord"),
        )
    )


def compare_null_rules(results: DataFrame) -> DataFrame:
    """Return the values that differ between the wide envelope (nulls ignored) and the source report (nulls as 0)."""
    maxima = (
        normalize_measures(drop_null_element_ids(results), AREAS)
        .groupBy("elem_id")
        .agg(
            *build_column_exprs("max({0})", AREAS),
            *build_column_exprs(
                "max(if(set_n IS NULL, NULL, nvl({0}, 0D)))", AREAS, "{0}_reported"
            ),
        )
    )
    unpivoted_areas = unpivot_columns(
        AREAS, "reinforcement_type", envelope_value="{0}", report_value="{0}_reported"
    )
    return maxima.select("elem_id", unpivoted_areas).filter(
        "NOT envelope_value <=> report_value"
    )
