"""Approximate quantiles and distinct counts using mergeable sketches whose size is independent of row count."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import build_column_exprs, unpivot_columns
from loadcrest.layouts import AREAS, METRICS
from loadcrest.operators.maxima import (
    ROW_KEY,
    envelope,
    drop_null_element_ids,
    normalize_measures,
)
from loadcrest.operators.skew import find_hot_keys, split_by_hot_keys


def estimate_metric_quantiles(results: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median, p90 and p99 of element maxima per metric, with a rank error of at most 1 / accuracy."""
    maxima = envelope(drop_null_element_ids(results), ["elem_id"], METRICS).select(
        unpivot_columns(METRICS, "metric", value="{0}")
    )
    metric_stats = (
        maxima.filter("value IS NOT NULL")
        .groupBy("metric")
        .agg(
            F.count("*").alias("element_count"),
            F.max("value").alias("max_value"),
            F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
    )
    return metric_stats.selectExpr(
        "metric",
        "element_count",
        "max_value",
        "at[0] AS p50",
        "at[1] AS p90",
        "at[2] AS p99",
    )


def estimate_percentile_envelope(results: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return the approximate p95 and the maximum per element and area column, to help identify isolated peaks.

    Non-skewed rows are repartitioned by element, so deduplication and aggregation share a single shuffle.
    Rows with hot keys stay distributed across partitions, and only their sketches are merged.
    """
    rows = normalize_measures(drop_null_element_ids(results), AREAS).select(
        *ROW_KEY, "elem_id", *AREAS
    )
    hot_keys = find_hot_keys(rows.groupBy("elem_id").count(), ["elem_id"])
    non_skewed_rows, *skewed_subsets = (
        [rows] if hot_keys is None else split_by_hot_keys(rows, hot_keys, ["elem_id"])
    )
    agg_exprs = [
        *build_column_exprs("count({0})", AREAS, "{0}_count"),
        *build_column_exprs("max({0})", AREAS, "{0}_max"),
        *build_column_exprs(
            f"percentile_approx({{0}}, 0.95, {accuracy})", AREAS, "{0}_p95"
        ),
    ]
    subsets = [non_skewed_rows.repartition("elem_id"), *skewed_subsets]
    element_stats = reduce(
        DataFrame.union,
        (subset.distinct().groupBy("elem_id").agg(*agg_exprs) for subset in subsets),
    )
    unpivot_expr = unpivot_columns(
        AREAS,
        "reinforcement_type",
        value_count="{0}_count",
        max_value="{0}_max",
        p95="{0}_p95",
    )
    return element_stats.select("elem_id", unpivot_expr).filter("value_count > 0")


def estimate_distinct_counts(results: DataFrame, precision: int = 15) -> DataFrame:
    """Count rows and estimate distinct elements, load cases and databases, per month and overall ('all').

    Each HyperLogLog sketch has ``2 ** precision`` buckets; the default gives a standard error of about 0.6%.
    """
    sketch_inputs = {
        "approx_elements": "elem_id",
        "approx_cases": "if(elem_id IS NULL OR set_n IS NULL, NULL, xxhash64(elem_id, set_n))",
        "approx_databases": "xxhash64(source_db)",
    }
    monthly_sketches = results.groupBy(
        F.expr("trunc(date(written_at), 'month') AS month")
    ).agg(
        F.count("*").alias("rows"),
        *(
            F.expr(f"hll_sketch_agg({sql}, {precision}) AS {name}")
            for name, sql in sketch_inputs.items()
        ),
    )
    monthly_estimates = monthly_sketches.select(
        F.expr("date_format(month, 'yyyy-MM') AS time_span"),
        F.col("rows").alias("row_count"),
        *build_column_exprs("hll_sketch_estimate({0})", sketch_inputs),
    )
    total_exprs = build_column_exprs(
        "hll_sketch_estimate(hll_union_agg({0}))", sketch_inputs
    )
    return monthly_estimates.union(
        monthly_sketches.agg(F.lit("all"), F.expr("nvl(sum(rows), 0)"), *total_exprs)
    )
