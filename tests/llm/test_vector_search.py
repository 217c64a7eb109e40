"""Tests comparing vantage-point tree and columnar vector search with a brute-force baseline."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from loadcrest.llm.columnar_search import ColumnarSearch, exact_top_k
from loadcrest.llm.queries import (
    EXACT_NEIGHBOURS_SQL,
    approximate_neighbours,
    exact_neighbours,
)
from loadcrest.llm.vantage_trees import (
    RELAXATION,
    TreeSearch,
    build_tree,
    build_vantage_index,
    search_vantage_index,
)
from tests.llm.corpus import make_dataframe, with_clashing_columns
from tests.support import assert_rows, read_rows

SCHEMA = "vec_id long, embedding array<double>"
INVALID_ROWS = [(900, None), (901, []), (902, [1, None, 1]), (903, [math.nan] * 3)]
INVALID_ROWS += [(904, [1, -math.inf, 1]), (None, [9] * 3)]


def brute_force(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = (
            (n, vector)
            for n, vector in vectors.items()
            if n != query_id and len(vector) == len(query)
        )
        ranked = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1].item(), n)
            for n, vector in candidates
        )
        rows += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    return rows


def make_edge_case_vectors() -> dict[int, list]:
    """Return 3-D vectors with widely varying norms, a third of them identical, plus two 2-D vectors."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 3)) * rng.lognormal(size=(300, 1))
    vectors[::3] = [5.0, 4.0, -3.0]
    return dict(enumerate(vectors.tolist(), -20)) | {700: [1.0, 2.0], 701: [-1.0, 0.5]}


def test_approximate_neighbours_have_exact_scores_and_high_recall(spark, sample_data):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_data, "embeddings")
    }
    expected = {
        (q, n, score)
        for q, _, n, score in brute_force(
            vectors, [n for n in vectors if n % 20 == 0], 20
        )
    }
    actual = {
        (row.query_id, row.vec_id, row.score)
        for row in approximate_neighbours(spark, sample_data).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_relaxation_one_is_exact_with_edge_case_rows_and_saved_index(spark, tmp_path):
    vectors = make_edge_case_vectors()
    rows = [
        *vectors.items(),
        *INVALID_ROWS,
        (905, [0.0, -0.0, 0.0]),
        (5, vectors[5]),
        (10, [1e9] * 3),
    ]
    df = with_clashing_columns(make_dataframe(spark, rows, SCHEMA))
    build_vantage_index(df, shard_rows=100, leaf_rows=4).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert sorted(n for shard in index_df.collect() for n in shard.ids) == sorted(
        vectors
    )
    assert_rows(
        search_vantage_index(index_df, df, 7, relaxation=1, block_rows=120),
        brute_force(vectors, vectors, 7),
    )


def test_higher_relaxation_trades_recall_for_fewer_leaf_visits():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 12))[rng.integers(40, size=4000)] + 0.3 * rng.normal(
        size=(4000, 12)
    )
    vectors, ids = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.arange(
        4000
    )
    tree = build_tree(ids, vectors, leaf_rows=32)
    expected = {
        (q, n) for q in range(100) for n in np.argsort(-vectors @ vectors[q])[1:11]
    }
    visits, recalls = [], []
    for relaxation in (1, RELAXATION, 20):
        search = TreeSearch(tree, ids[:100], vectors[:100], 10, relaxation)
        actual = search.run().to_batch().to_pydict()
        visits.append(search.visits)
        recalls.append(
            len(expected & set(zip(actual["query_id"], actual["vec_id"])))
            / len(expected)
        )
    assert 100 * 128 / 2 > visits[0] > visits[1] > visits[2]
    assert recalls[0] == 1 and recalls[1] >= 0.9 and recalls[2] < 1


def test_exact_neighbours_match_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_rows(
            exact_neighbours(spark, sample_data),
            connection.execute(EXACT_NEIGHBOURS_SQL).fetchall(),
        )


def test_exact_search_handles_edge_case_rows(spark):
    vectors = make_edge_case_vectors() | {
        905: [0.0, 0.0, 0.0],
        906: [0.001, 0.002, 0.003],
    }
    df = with_clashing_columns(
        make_dataframe(
            spark, [*vectors.items(), *INVALID_ROWS, (5, vectors[5])], SCHEMA
        )
    )
    quantised = {
        n: [math.floor(256 * x) for x in vector] for n, vector in vectors.items()
    }
    result_df = exact_top_k(
        df, df, 5, block_dimensions=1, shard_rows=100, block_rows=120
    )
    assert_rows(result_df, brute_force(quantised, quantised, 5))


@pytest.mark.parametrize("scale", [30, 1e8])
def test_pruning_reduces_work_and_is_exact_beyond_double_precision(scale):
    vectors = np.floor(
        np.random.default_rng(3).normal(size=(2000, 64))
        * scale
        * 0.93 ** np.arange(64)[::-1]
    )
    search = ColumnarSearch(np.arange(2000), vectors, np.arange(40), vectors[:40], 5, 8)
    actual = search.run().to_batch().to_pydict()
    expected = brute_force(dict(enumerate(vectors.astype(np.int64))), range(40), 5)
    assert list(zip(*actual.values())) == [
        (query_id, n, score) for query_id, _, n, score in expected
    ]
    assert search.products < 40 * 2000 * 8 / 2


def test_large_components_are_exact_and_overflow_raises_only_in_top_k(spark):
    base_vectors = {
        n: vector for n, vector in make_edge_case_vectors().items() if len(vector) == 3
    }
    vectors = base_vectors | {
        800: [1e7, 0.5, 1.0],
        801: [0.0, 1e13, -5e12],
        802: [-1e30, 0.0, 0.0],
    }
    quantised = {
        n: [math.floor(256 * x) for x in vector] for n, vector in vectors.items()
    }
    ranked = sorted(
        (-sum(x * y for x, y in zip(quantised[800], v)), n)
        for n, v in quantised.items()
        if n != 800
    )
    df = make_dataframe(spark, list(vectors.items()), SCHEMA)
    result_df = exact_top_k(
        df, df.filter("vec_id = 800"), len(ranked) - 1, shard_rows=100
    )
    assert_rows(
        result_df,
        [(800, rank, n, -score) for rank, (score, n) in enumerate(ranked[:-1], 1)],
    )
    with pytest.raises(SparkRuntimeException, match="beyond 64 bits"):
        exact_top_k(df, df.filter("vec_id = 800"), len(ranked)).collect()


def test_search_does_not_shuffle_index(spark):
    df = make_dataframe(spark, list(make_edge_case_vectors().items()), SCHEMA)
    result_df = search_vantage_index(
        build_vantage_index(df, shard_rows=50), df, 3, block_rows=50
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "vantages" not in plan


@pytest.mark.parametrize("rows", [[], INVALID_ROWS, [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = make_dataframe(spark, rows, SCHEMA)
    assert search_vantage_index(build_vantage_index(df), df, 3).isEmpty()
    assert exact_top_k(df, df, 3).isEmpty()
