"""Spark MLlib models that impute missing solver output or simplify it for construction.

Finite values are used as is, however large. Infinite values, which a solver writes on overflow, are excluded from
training; each model documents what it predicts for such rows.
"""

import sys

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import build_column_exprs
from loadcrest.layouts import BAR, LONGITUDINAL, METRICS, SHELL_ELEMENT_TYPE
from loadcrest.operators.elements import get_consistent_types
from loadcrest.operators.maxima import (
    ROW_KEY,
    envelope,
    drop_null_element_ids,
    normalize_measures,
    deduplicate_results,
)
from loadcrest.runtime.shared import checkpoint

_MAX_DOUBLE_SQL = f"{sys.float_info.max}D"

# Column pairs for the direction ratio features. Shells carry load in both directions, bars mostly in one.
_DIRECTION_RATIO_PAIRS = (
    ("as2ti", "as1ti"),
    ("as2tj", "as1tj"),
    ("as2bi", "as1bi"),
    ("as2bj", "as1bj"),
    ("asw2i", "asw1i"),
    ("asw2j", "asw1j"),
    ("reinf2", "reinf1"),
)


def _feature_vector(expressions: list[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(expressions)})"))


def _train_test_split(label: str) -> Column:
    """Hold out all rows of every fifth element, so that models are evaluated on unseen elements."""
    return F.expr(
        f"CASE WHEN {label} IS NULL THEN 'unlabelled' WHEN elem_id % 5 = 0 THEN 'test' ELSE 'train' END"
    )


def cluster_reinforcement(
    results: DataFrame, max_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster elements by their longitudinal envelope, and give each cluster a layout that covers all its members.

    Elements with an infinite value form the last cluster, so that no other element gets an infinite layout.
    """
    maxima = envelope(drop_null_element_ids(results), ["elem_id"], LONGITUDINAL)
    profiles = checkpoint(
        maxima.select("elem_id", *build_column_exprs("greatest({0}, 0D)", LONGITUDINAL))
    )
    row_max = f"greatest({', '.join(LONGITUDINAL)})"
    is_finite = f"{row_max} <= {_MAX_DOUBLE_SQL}"
    max_finite, has_infinite = profiles.selectExpr(
        f"max(if({is_finite}, {row_max}, 0))", f"any(NOT {is_finite})"
    ).first()
    # Scaling all columns by one factor preserves the clustering and keeps squared distances from overflowing.
    scale = max_finite or 1.0
    points = profiles.filter(is_finite).withColumn(
        "features", _feature_vector([f"{name} / {scale}D" for name in LONGITUDINAL])
    )
    # MLlib fails when k exceeds the number of distinct points.
    num_clusters = (
        points.select("features")
        .distinct()
        .limit(max_clusters - bool(has_infinite))
        .count()
    )
    if num_clusters < 2:
        assigned = points.withColumn("prediction", F.lit(0))
    else:
        assigned = (
            KMeans(k=num_clusters, seed=seed, maxIter=10, tol=0.01 / scale)
            .fit(points)
            .transform(points)
        )
    if has_infinite:
        infinite_profiles = profiles.filter(f"NOT {is_finite}").withColumn(
            "prediction", F.lit(num_clusters)
        )
        assigned = assigned.drop("features").unionByName(infinite_profiles)
    members = assigned.withColumn("group_no", F.expr("prediction + 1L"))
    # One row per cluster, so safe to broadcast.
    layouts = members.groupBy("group_no").agg(
        F.count("*").alias("group_size"), *build_column_exprs("max({0})", LONGITUDINAL)
    )
    return (
        members.select("elem_id", "group_no")
        .join(F.broadcast(layouts), "group_no")
        .select("elem_id", "group_no", "group_size", *LONGITUDINAL)
    )


def suggest_element_types(
    results: DataFrame, element_rows: DataFrame, seed: int = 1
) -> DataFrame:
    """Classify every element in the results as a bar or a shell, using only its metrics.

    Negative failure codes and infinite values are treated as missing.
    """
    means = (
        drop_null_element_ids(results)
        .groupBy("elem_id")
        .agg(
            *build_column_exprs(
                f"avg(if({{0}} BETWEEN 0 AND {_MAX_DOUBLE_SQL}, {{0}}, NULL))", METRICS
            )
        )
    )
    known_types = (
        get_consistent_types(element_rows)
        .filter(F.col("elem_type").isin(BAR, SHELL_ELEMENT_TYPE))
        .toDF("elem_id", "known_type")
    )
    ratio_exprs = [
        f"try_divide({second}, {first} + {second})"
        for second, first in _DIRECTION_RATIO_PAIRS
    ]
    imputed_exprs = (
        f"if({value} <= {_MAX_DOUBLE_SQL}, {value}, -1D)"
        for value in (*METRICS, *ratio_exprs)
    )
    feature_values = F.expr(f"array({', '.join(imputed_exprs)}) AS values")
    elements = checkpoint(
        means.join(known_types, "elem_id", "left").select(
            "elem_id", "known_type", feature_values
        )
    )
    elements = elements.withColumns(
        {"role": _train_test_split("known_type"), "features": array_to_vector("values")}
    )
    train = elements.filter("role = 'train'").withColumn(
        "label", F.expr(f"double(known_type = {SHELL_ELEMENT_TYPE})")
    )
    has_feature_variance, shell_fraction = train.selectExpr(
        "min(values) < max(values)", "nvl(avg(label), 0)"
    ).first()
    if has_feature_variance and 0 < shell_fraction < 1:
        predictions = (
            DecisionTreeClassifier(maxDepth=4, seed=seed).fit(train).transform(elements)
        )
    else:
        predictions = elements.withColumn(
            "prediction", F.lit(float(shell_fraction > 0.5))
        )
    predicted_type = (
        f"if(prediction = 1, {SHELL_ELEMENT_TYPE}L, {BAR}L) AS predicted_type"
    )
    return predictions.selectExpr("elem_id", "known_type", "role", predicted_type)


def estimate_crack_widths(results: DataFrame) -> DataFrame:
    """Predict ``crack1i`` from the required steel, for every row with valid top and bottom steel at end i.

    Crack width grows sublinearly with steel, so the model is a quadratic in the logarithms of those two
    areas, fitted by closed-form least squares. Infinite steel areas are clamped to the largest finite double
    for prediction.
    """
    input_columns = ["as1ti", "as1bi", "crack1i"]
    valid = normalize_measures(drop_null_element_ids(results), input_columns).filter(
        "as1ti >= 0 AND as1bi >= 0"
    )
    log_top, log_bottom = (
        F.expr(f"log1p(least({name}, {_MAX_DOUBLE_SQL}))") for name in input_columns[:2]
    )
    rows = (
        checkpoint(deduplicate_results(valid, "elem_id", *input_columns))
        .withColumns(
            {"role": _train_test_split("crack1i"), "top": log_top, "bottom": log_bottom}
        )
        .withColumn(
            "features",
            _feature_vector(
                ["top", "bottom", "top * top", "top * bottom", "bottom * bottom"]
            ),
        )
    )
    train = rows.filter(
        f"role = 'train' AND greatest(as1ti, as1bi, abs(crack1i)) <= {_MAX_DOUBLE_SQL}"
    )
    # Scale labels by the maximum absolute width, so that their squares cannot overflow.
    if scale := train.selectExpr("max(abs(crack1i))").first()[0]:
        model = LinearRegression(solver="normal", regParam=1e-6).fit(
            train.withColumn("label", F.col("crack1i") / scale)
        )
        predictions = model.transform(rows).withColumn(
            "prediction", F.col("prediction") * scale
        )
    else:
        predictions = rows.withColumn("prediction", F.lit(0.0))
    predicted_width = (
        f"least(greatest(prediction, 0D), {_MAX_DOUBLE_SQL}) AS predicted_crack1i"
    )
    return predictions.selectExpr(
        *ROW_KEY, "elem_id", "crack1i", "role", predicted_width
    )
