"""Tests for Strassen multiplication and hard negative mining against naive integer implementations."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from loadcrest.llm import strassen
from loadcrest.llm.hard_negatives import TilingConfig, mine_hard_negatives
from loadcrest.llm.queries import training_triplets
from tests.llm.corpus import make_dataframe, with_clashing_columns
from tests.support import assert_rows, read_rows, settings

SCHEMA = "vec_id long, kind long, embedding array<double>"
INVALID_ROWS = [
    (900, 1, None),
    (901, None, [1.0]),
    (902, 1, [1, None]),
    (903, 1, [math.nan]),
    (904, 1, [math.inf]),
]
INVALID_ROWS += [(None, 1, [9.0] * 5)]


def brute_force(
    rows: list[tuple], is_anchor, max_positives: int = 5, max_negatives: int = 10
) -> list[tuple]:
    quantized = [
        (n, label, [math.floor(256 * x) for x in vector]) for n, label, vector in rows
    ]
    triplets = []
    for anchor, anchor_label, anchor_vector in (
        row for row in quantized if is_anchor(row[0])
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), n, label)
            for n, label, vector in quantized
            if n != anchor
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        for pos_score, positive, _ in [
            entry for entry in scored if entry[2] == anchor_label
        ][:max_positives]:
            negatives = [
                (s, n)
                for s, n, label in scored
                if label != anchor_label and 30 * pos_score <= 100 * s <= 90 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, n, pos_score, s)
                for rank, (s, n) in enumerate(negatives[:max_negatives], 1)
            ]
    return triplets


def mine(spark, rows: list[tuple], anchor_predicate: str = "true", **options):
    df = with_clashing_columns(make_dataframe(spark, rows, SCHEMA))
    return mine_hard_negatives(
        df, F.expr(anchor_predicate), label_column="kind", **options
    )


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (0, 4, 3), (5, 0, 2), (7, 9, 11), (33, 64, 50)]
)
@pytest.mark.parametrize("size", [10, 2**62])
def test_strassen_matches_matmul_including_on_overflow(shape, size):
    rng = np.random.default_rng(0)
    a = rng.integers(-size, size, shape[:2])
    b = rng.integers(-size, size, shape[1:])
    assert np.array_equal(strassen.strassen_product(a, b, leaf_side=3), a @ b)


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    leaf_calls, original_einsum = [], np.einsum
    monkeypatch.setattr(
        np, "einsum", lambda *args: leaf_calls.append(1) or original_einsum(*args)
    )
    strassen.strassen_product(np.ones((128, 64), int), np.ones((64, 1000), int))
    assert len(leaf_calls) == 7**2


def test_handles_ties_skew_and_invalid_rows_across_many_tasks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 5, (240, 5)) / 256
    vectors[::3] = vectors[0]
    rows = [
        (n - 20, int(rng.integers(3)), vector)
        for n, vector in enumerate(vectors.tolist())
    ]
    rows += [
        (700, 0, []),
        (704, 1, [0.0] * 5),
        (708, 2, [0.01, 0.02]),
        (712, 7, [1.0]),
        (716, 0, [0.01] * 9),
    ]
    tiling = TilingConfig(
        block_rows=25, tile_anchors=9, tile_candidates=17, leaf_side=2
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        triplets_df = mine(
            spark,
            [*rows, *INVALID_ROWS, rows[4], (8, 9, [5.0])],
            "vec_id % 4 = 0",
            tiling=tiling,
        )
    assert_rows(triplets_df, brute_force(rows, lambda n: n % 4 == 0))


def test_negative_score_bounds_are_inclusive(spark):
    rows = [
        (0, 0, [1 / 256]),
        (1, 0, [100 / 256]),
        *((score, 1, [score / 256]) for score in (29, 30, 90, 91)),
    ]
    assert_rows(
        mine(spark, rows, "vec_id = 0"),
        [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30)],
    )


def test_large_scores_are_exact_and_only_output_overflow_raises(spark):
    rows = [
        (0, 0, [1e7 + 0.01, 0.0]),
        (1, 0, [1e7 + 0.02, 1e30]),
        (2, 1, [5e6 + 0.01, 3.0]),
        (3, 1, [1e200, 0.0]),
    ]
    assert_rows(
        mine(spark, rows, "vec_id = 0"), expected := brute_force(rows, lambda n: n == 0)
    )
    assert expected[0][4] > 2**62
    with pytest.raises(SparkRuntimeException, match="beyond 64 bits"):
        mine(spark, rows, "vec_id = 2").collect()


def test_sample_triplets_match_brute_force(spark, sample_data):
    rows = [
        (row["vec_id"], row["label"], row["embedding"])
        for row in read_rows(sample_data, "embeddings")
    ]
    assert_rows(
        training_triplets(spark, sample_data),
        expected := brute_force(rows, lambda n: n % 100 == 0),
    )
    assert expected


@pytest.mark.parametrize("rows", [[], INVALID_ROWS, [(1, 1, [1.0]), (2, 1, [1.0])]])
def test_returns_no_rows_without_negatives(spark, rows):
    assert mine(spark, rows).isEmpty()
