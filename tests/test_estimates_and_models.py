"""Tests that compare approximate aggregates with exact values and evaluate ML models on held-out elements."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadcrest.layouts import AREAS, LONGITUDINAL
from loadcrest.plans import insights
from tests.models.structures import values_by_element
from tests.support import assert_rows, make_dataset, read_rows


@pytest.fixture(scope="module")
def long_histories(tmp_path_factory) -> str:
    """Build a dataset with enough elements, and rows per element, to force sketches to discard values."""
    rng = random.Random(3)
    rows = [
        {
            "elem_id": n % 2 * n,
            "set_n": n,
            "as1ti": rng.lognormvariate(0, 2),
            "as1tj": float(n),
            "as1bi": float(n % 7),
        }
        for n in range(60_000)
    ]
    return make_dataset(tmp_path_factory.mktemp("long"), result_rows=rows)


@pytest.fixture(params=["sample_data", "awkward_data", "long_histories"])
def results(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_quantiles(
    value: float, sorted_vals: list[float], low: float, high: float
) -> bool:
    return (
        value
        in sorted_vals[
            max(math.floor(low * len(sorted_vals)), 1)
            - 1 : math.ceil(high * len(sorted_vals))
        ]
    )


def test_metric_quantile_rank_error_is_within_half_percent(spark, results):
    maxima = defaultdict(list)
    for (_, metric), values in values_by_element(results).items():
        maxima[metric].append(values[-1])
    rows = insights.approx_metric_quantiles(spark, results).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (metric, len(vals), max(vals)) for metric, vals in maxima.items()
    )
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert is_within_quantiles(
                estimate, sorted(maxima[row.metric]), quantile - 0.005, quantile + 0.005
            )


def test_percentile_envelope_rank_error_is_within_one_percent(spark, results):
    area_values = {
        key: vals for key, vals in values_by_element(results).items() if key[1] in AREAS
    }
    rows = insights.approx_percentile_envelope(spark, results).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(vals), vals[-1]) for key, vals in area_values.items()
    )
    assert all(
        is_within_quantiles(row.p95, area_values[row[:2]], 0.94, 0.96) for row in rows
    )


def test_distinct_counts_are_within_five_percent(spark, results):
    period_rows = defaultdict(list)
    for row in read_rows(results, "result_rows"):
        period_rows["all"].append(row)
        period_rows[f"{row['written_at']:%Y-%m}"].append(row)
    estimates = insights.approx_distinct_elements(spark, results).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (period, len(rows)) for period, rows in period_rows.items()
    )
    for period, _, *counts in estimates:
        for estimate, columns in zip(
            counts, (["elem_id"], ["elem_id", "set_n"], ["source_db"])
        ):
            exact = sum(
                None not in key
                for key in {
                    tuple(row[name] for name in columns) for row in period_rows[period]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_reinforcement_clusters_are_compact_and_cover_member_maxima(spark, dataset):
    values = values_by_element(dataset)
    elem_ids = {row["elem_id"] for row in read_rows(dataset, "result_rows")} - {None}
    features = {
        n: tuple(max([0.0, *values.get((n, name), ())]) for name in LONGITUDINAL)
        for n in elem_ids
    }
    rows = insights.learn_reinforcement_groups(spark, dataset).collect()
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.group_no].append(features[row.elem_id])

    def sum_squared_errors(points: list) -> float:
        return ((np.array(points) - np.mean(points, axis=0)) ** 2).sum()

    assert sorted(row.elem_id for row in rows) == sorted(elem_ids) and set(
        clusters
    ) <= set(range(1, 9))
    assert sum(map(sum_squared_errors, clusters.values())) <= 0.4 * sum_squared_errors(
        list(features.values())
    )
    assert sum(len(set(members)) for members in clusters.values()) == len(
        set(features.values())
    )
    assert {row[1:] for row in rows} == {
        (n, len(members), *np.max(members, axis=0)) for n, members in clusters.items()
    }


def test_element_type_model_beats_majority_baseline_on_test_set(spark, sample_data):
    rows = insights.learn_missing_element_type(spark, sample_data).collect()
    ((majority_class, _),) = Counter(
        row.known_type for row in rows if row.role == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.role == "test"]
    error_count = sum(row.predicted_type != row.known_type for row in test_rows)
    assert (
        len(test_rows) >= 100
        and error_count
        <= sum(row.known_type != majority_class for row in test_rows) / 2
    )


def test_every_element_with_results_gets_split_and_predicted_type(spark, awkward_data):
    labels = defaultdict(set)
    for row in read_rows(awkward_data, "element_rows"):
        labels[row["elem_id"]].add(row["elem_type"])
    expected = [
        (
            (n, min(labels[n]), "train" if n % 5 else "test")
            if labels[n] in ({1}, {2})
            else (n, None, "unlabelled")
        )
        for n in {row["elem_id"] for row in read_rows(awkward_data, "result_rows")}
        - {None}
    ]
    predictions_df = insights.learn_missing_element_type(spark, awkward_data)
    assert_rows(
        predictions_df.where("predicted_type IN (1, 2)").drop("predicted_type"),
        expected,
    )


def test_crack_width_model_beats_mean_baseline_on_test_set(spark, sample_data):
    pdf = insights.learn_missing_crack_width(spark, sample_data).toPandas()
    train_mean = pdf[pdf.role == "train"].crack1i.mean()
    test_pdf = pdf[pdf.role == "test"]
    model_rmse, baseline_rmse = (
        math.sqrt(((test_pdf.crack1i - pred) ** 2).mean())
        for pred in (test_pdf.predicted_crack1i, train_mean)
    )
    assert len(test_pdf) >= 100 and model_rmse <= baseline_rmse / 2


def test_every_valid_row_gets_split_and_predicted_crack_width(spark, awkward_data):
    expected = set()
    for row in read_rows(awkward_data, "result_rows"):
        if (
            None not in (row["elem_id"], row["as1ti"], row["as1bi"])
            and row["as1ti"] >= 0
            and row["as1bi"] >= 0
        ):
            crack_width = row["crack1i"] if row["crack1i"] == row["crack1i"] else None
            split = (
                "unlabelled"
                if crack_width is None
                else "train" if row["elem_id"] % 5 else "test"
            )
            expected.add(
                (
                    row["source_db"],
                    row["table_ord"],
                    row["row_ord"],
                    row["elem_id"],
                    crack_width,
                    split,
                )
            )
    predictions_df = insights.learn_missing_crack_width(spark, awkward_data)
    assert_rows(
        predictions_df.where("predicted_crack1i BETWEEN 0 AND 1e300").drop(
            "predicted_crack1i"
        ),
        expected,
    )


def test_clustering_preserves_large_values_and_separates_infinity(spark, tmp_path):
    values = [1e200, 1e200, 5e200, 9e200, float("inf")]
    source = make_dataset(
        tmp_path,
        result_rows=[{"elem_id": n, "as1ti": value} for n, value in enumerate(values)],
    )
    assert_rows(
        insights.learn_reinforcement_groups(spark, source).select("elem_id", "as1ti"),
        enumerate(values),
    )


@pytest.mark.parametrize("value", [0.0, 2.0, 1e200, float("inf")])
def test_models_handle_constant_features_and_labels(spark, tmp_path, value):
    source = make_dataset(
        tmp_path,
        result_rows=[
            {"elem_id": n, "as1ti": value, "as1bi": value, "crack1i": value}
            for n in (1, 2, 5)
        ],
        element_rows=[{"elem_id": 1, "elem_type": 2}],
    )
    assert_rows(
        insights.learn_reinforcement_groups(spark, source).select(
            "group_size", "as1ti"
        ),
        [(3, value)] * 3,
    )
    assert_rows(
        insights.learn_missing_element_type(spark, source).select("predicted_type"),
        [(2,)] * 3,
    )
    widths = [
        row.predicted_crack1i
        for row in insights.learn_missing_crack_width(spark, source).collect()
    ]
    assert widths == [pytest.approx(value if math.isfinite(value) else 0)] * 3
