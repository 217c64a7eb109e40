"""Identify which load sets and databases govern the envelope and which can be omitted from later solver runs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import bitmask, build_column_exprs, unpivot_columns
from loadcrest.layouts import AREAS
from loadcrest.operators.maxima import (
    ROW_KEY,
    envelope,
    has_keys,
    max_with_origin_long,
    normalize_measures,
)
from loadcrest.operators.skew import skew_aware_join, rank_within_group
from loadcrest.runtime.shared import checkpoint

# The candidate bitmask must fit in a signed 64-bit integer.
MAX_CANDIDATES = 63
MAX_PATTERNS = 1 << 17
_PICK_SCHEMA = pa.schema(
    {
        "pick_no": "int64",
        "set_n": "int64",
        "newly_covered": "int64",
        "covered_share": "double",
    }
)


def rank_load_sets(results: DataFrame) -> DataFrame:
    """Rank load sets per area column by the number of elements whose positive maximum they produce."""
    normalized = normalize_measures(results.filter(has_keys()), AREAS)
    maxima = max_with_origin_long(
        normalized, ["elem_id"], AREAS, [*ROW_KEY, "set_n"], "reinforcement_type"
    )
    load_set_stats = (
        maxima.filter("max_value > 0")
        .groupBy("reinforcement_type", "set_n")
        .agg(F.count("*").alias("element_count"), F.max("max_value").alias("max_value"))
    )
    ranked = rank_within_group(
        load_set_stats,
        "reinforcement_type",
        [F.desc("element_count"), "set_n"],
        "element_count",
    )
    share_sql = "element_count / total AS share"
    return ranked.selectExpr(
        "reinforcement_type", "set_n", "element_count", share_sql, "max_value", "place"
    )


def database_contribution(results: DataFrame) -> DataFrame:
    """Count each database's unique and shared maxima, and find the largest decrease its removal would cause."""
    database_maxima = checkpoint(envelope(results, ["elem_id", "source_db"], AREAS))
    element_maxima = database_maxima.groupBy("elem_id").agg(
        *build_column_exprs("max({0})", AREAS, "{0}_top")
    )
    joined = skew_aware_join(
        database_maxima,
        element_maxima.filter("elem_id IS NOT NULL"),
        ["elem_id"],
        "left",
    )
    database_stats = joined.groupBy("source_db").agg(
        F.sum(F.bit_count(bitmask(f"{name} <= {name}_top" for name in AREAS))).alias(
            "targets"
        ),
        F.sum(F.bit_count(bitmask(f"{name} = {name}_top" for name in AREAS))).alias(
            "maxima"
        ),
    )
    element_stats = joined.groupBy("elem_id").agg(
        *(F.expr(f"count_if({name} = {name}_top) AS {name}_holders") for name in AREAS),
        *(
            F.expr(f"min(if({name} = {name}_top, source_db, NULL)) AS {name}_holder")
            for name in AREAS
        ),
        *(
            F.expr(
                f"min(if({name} < {name}_top, {name}_top - {name}, NULL)) AS {name}_drop"
            )
            for name in AREAS
        ),
    )
    unique_maxima_stats = (
        element_stats.select(
            unpivot_columns(
                AREAS,
                "area",
                holders="{0}_holders",
                source_db="{0}_holder",
                drop="{0}_drop",
            )
        )
        .filter("holders = 1")
        .groupBy("source_db")
        .agg(F.count("*").alias("sole_maxima"), F.max("drop").alias("largest_drop"))
    )
    return (
        database_stats.join(unique_maxima_stats, "source_db", "left")
        .fillna(0, ["sole_maxima"])
        .selectExpr(
            "source_db",
            "targets",
            "sole_maxima",
            "maxima - sole_maxima AS shared_maxima",
            "largest_drop",
            "sole_maxima = 0 AS removable",
        )
    )


def _build_coverage(results: DataFrame) -> DataFrame:
    """Return one row per target (element and ``area`` index with a positive maximum) and load set that attains it."""
    rows = results.filter(has_keys()).select("elem_id", "set_n", *AREAS)
    element_maxima = envelope(rows, ["elem_id"], AREAS).withColumnsRenamed(
        {name: f"{name}_top" for name in AREAS}
    )
    coverage_mask = bitmask(f"{name} = {name}_top AND {name} > 0" for name in AREAS)
    governing_rows = (
        skew_aware_join(rows, element_maxima, ["elem_id"])
        .select("elem_id", "set_n", coverage_mask.alias("reached"))
        .filter("reached != 0")
    )
    load_set_coverage = checkpoint(
        governing_rows.groupBy("elem_id", "set_n").agg(
            F.bit_or("reached").alias("reached")
        )
    )
    exploded = load_set_coverage.withColumn(
        "area", F.expr(f"explode(sequence(0, {len(AREAS) - 1}))")
    )
    return exploded.filter("bit_get(reached, area) = 1").select(
        "elem_id", "area", "set_n"
    )


def _count_coverage_patterns(
    uncovered: DataFrame, candidates: list[int], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count targets per combination of covering candidates. A result with ``limit + 1`` rows signals overflow."""
    candidates_sql = ", ".join(f"{set_n}L" for set_n in candidates)
    pattern_counts = (
        uncovered.filter(f"set_n IN ({candidates_sql})")
        .groupBy("elem_id", "area")
        .agg(
            F.expr(
                f"bit_or(shiftleft(1L, int(array_position(array({candidates_sql}), set_n)) - 1)) AS pattern"
            )
        )
        .groupBy("pattern")
        .count()
        .limit(limit + 1)
        .toArrow()
    )
    return pattern_counts["pattern"].to_numpy(), pattern_counts["count"].to_numpy()


def _select_greedy_picks(
    uncovered: DataFrame, max_picks: int, max_candidates: int, most_patterns: int
) -> list[tuple[int, int]]:
    """Return as many exact greedy picks, as (set_n, newly covered), as one batch of top candidates can determine.

    Marginal gains never increase, so the best candidate is the correct next pick as long as it exceeds the
    current gain of the best non-candidate set. This always holds for the first pick.
    """
    initial_gains = (
        uncovered.groupBy("set_n")
        .count()
        .orderBy(F.desc("count"), "set_n")
        .limit(max_candidates + 1)
        .collect()
    )
    if not initial_gains:
        return []
    while True:
        candidates = sorted(set_n for set_n, _ in initial_gains[:max_candidates])
        patterns, target_counts = _count_coverage_patterns(
            uncovered, candidates, most_patterns
        )
        if len(patterns) <= most_patterns:
            break
        max_candidates = len(candidates) // 2
    coverage_matrix = ((patterns[:, None] >> np.arange(len(candidates))) & 1).astype(
        bool
    )
    picks = []
    while len(picks) < max_picks and len(target_counts):
        marginal_gains = target_counts @ coverage_matrix
        best_index = marginal_gains.argmax()
        if any(
            (-marginal_gains[best_index], candidates[best_index])
            > (-other_gain, other_set_n)
            for other_set_n, other_gain in initial_gains[max_candidates:]
        ):
            break
        picks.append((candidates[best_index], int(marginal_gains[best_index])))
        target_counts = target_counts[~coverage_matrix[:, best_index]]
        coverage_matrix = coverage_matrix[~coverage_matrix[:, best_index]]
    return picks


def covering_load_sets(
    results: DataFrame,
    picks: int = 20,
    candidates: int = MAX_CANDIDATES,
    most_patterns: int = MAX_PATTERNS,
) -> DataFrame:
    """Greedily select up to ``picks`` load sets that together cover as many positive maxima as possible.

    Spark counts the targets, and the driver collects only a histogram of at most ``most_patterns`` rows for the
    top ``candidates`` sets. These two settings affect the number of passes but not the result.
    """
    target_keys = ["elem_id", "area"]
    uncovered = _build_coverage(results)
    total_targets = uncovered.select(*target_keys).distinct().count()
    selected, covered_count = [], 0
    while batch := _select_greedy_picks(
        uncovered, picks - len(selected), min(candidates, MAX_CANDIDATES), most_patterns
    ):
        for set_n, gain in batch:
            covered_count += gain
            selected.append(
                dict(
                    zip(
                        _PICK_SCHEMA.names,
                        (len(selected) + 1, set_n, gain, covered_count / total_targets),
                    )
                )
            )
        if len(selected) == picks or covered_count == total_targets:
            break
        covered_targets = (
            uncovered.filter(F.col("set_n").isin([set_n for set_n, _ in batch]))
            .select(*target_keys)
            .distinct()
        )
        uncovered = checkpoint(
            skew_aware_join(uncovered, covered_targets, target_keys, "left_anti")
        )
    return results.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, _PICK_SCHEMA)
    )
