"""Approximate maximum inner product search (MIPS) with one vantage-point tree per shard.

The inner product is not a metric, so each shard's vectors are scaled into the unit ball and mapped onto the unit sphere
by adding a dimension. Distance to a normalised query then falls as the product grows, and the triangle inequality holds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadcrest.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    Leaders,
    iter_array_rows,
    select_finite_vectors,
    packed,
    search_shards,
)

RELAXATION = 2.0
LEAF_ROWS = 128

# Tolerances for distances on the sphere and for cosines, so that rounding error does not prune a tied vector.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-10


def _select_nonzero_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return select_finite_vectors(rows, id_column, vector_column).filter(
        "exists(vector, x -> x != 0)"
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(np.abs(vectors), axis=1)


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_rows: int
) -> dict[str, np.ndarray]:
    """Build a complete binary tree, indexed from 1, where children 2n and 2n + 1 halve node n's range of vectors.

    The left child holds the half closer to the node's entry in ``vantages``. For each node, ``shells`` holds the
    minimum and maximum distance of its vectors from its parent's vantage point.
    """
    scaled = vectors / _l2_norms(vectors).max()
    points = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
    num_leaves = 1 << ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()
    vantages = np.zeros((num_leaves, points.shape[1]))
    shells = np.zeros((2 * num_leaves, 2))
    order = np.arange(len(ids))
    spans = np.zeros((2 * num_leaves, 2), np.int64)
    spans[1] = 0, len(ids)
    for node in range(1, num_leaves):
        start, stop = spans[node]
        node_points = points[order[start:stop]]
        # Use the point farthest from the centroid, which gives the widest spread of distances.
        vantages[node] = node_points[(node_points @ node_points.mean(axis=0)).argmin()]
        distances = np.linalg.norm(node_points - vantages[node], axis=1)
        nearest_first = np.argsort(distances, kind="stable")
        half = (stop - start) // 2
        order[start:stop] = order[start:stop][nearest_first]
        spans[2 * node : 2 * node + 2] = (start, start + half), (start + half, stop)
        shells[2 * node : 2 * node + 2] = distances[
            nearest_first[[[0, half - 1], [half, -1]]]
        ]
    return {
        "ids": ids[order],
        "components": vectors[order],
        "vantages": vantages,
        "shells": shells,
        "spans": spans,
    }


class TreeSearch:
    """Searches one tree for a block of queries. ``visits`` counts leaf scans, summed over all queries."""

    def __init__(
        self,
        tree: dict,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._ids = tree["ids"]
        self._relaxation = relaxation
        self._k = k
        self._vectors = tree["components"].reshape(len(self._ids), -1)
        self._queries = queries
        self._shells = tree["shells"].reshape(-1, 2)
        self._spans = tree["spans"].reshape(-1, 2)
        self._vantages = tree["vantages"].reshape(len(self._shells) // 2, -1)[:, :-1]
        self._directions = queries / _l2_norms(queries)[:, None]
        self._greatest = _l2_norms(queries) * _l2_norms(self._vectors).max()
        self._homes = np.ones(len(queries), np.int64)
        self._leaders = Leaders(query_ids, k, -np.inf)
        self.visits = 0

    def _gaps(self, nodes: np.ndarray | int, query_idx: np.ndarray) -> np.ndarray:
        """Return triangle-inequality lower bounds on each query's distance to the vectors in each child of its node."""
        cosines = (self._directions[query_idx] * self._vantages[nodes]).sum(axis=1)
        distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        shells = (self._shells[2 * nodes + side].T for side in (0, 1))
        return np.array(
            [
                np.maximum(inner - distances, distances - outer)
                for inner, outer in shells
            ]
        )

    def _scan(self, leaf: int, query_idx: np.ndarray) -> None:
        self.visits += len(query_idx)
        span = slice(*self._spans[leaf])
        approx_scores = self._queries[query_idx] @ self._vectors[span].T
        thresholds = self._leaders.floors[query_idx]
        if approx_scores.shape[1] > self._k and np.isinf(thresholds).any():
            # Keep k + 1 candidates, since one of them may be the query itself.
            thresholds = np.maximum(
                thresholds,
                np.partition(approx_scores, -self._k - 1, axis=1)[:, -self._k - 1],
            )
        rows, cols = np.nonzero(
            approx_scores
            >= (thresholds - _COSINE_TOLERANCE * self._greatest[query_idx])[:, None]
        )
        # Matmul rounding depends on position. Summing in a fixed order gives equal vectors equal scores in every shard.
        scores = np.zeros(len(rows))
        for query_component, candidate_component in zip(
            self._queries[query_idx].T, self._vectors[span].T
        ):
            scores += query_component[rows] * candidate_component[cols]
        self._leaders.offer(query_idx[rows], self._ids[span][cols], scores)

    def _descend(self, node: int, query_idx: np.ndarray) -> None:
        if node >= len(self._vantages):
            self._scan(node, query_idx[self._homes[query_idx] != node])
            return
        for child, lower_bounds in enumerate(self._gaps(node, query_idx), 2 * node):
            radii = np.sqrt(
                np.maximum(
                    2 - 2 * self._leaders.floors[query_idx] / self._greatest[query_idx],
                    0,
                )
            )
            if len(
                active_idx := query_idx[
                    (lower_bounds - _DISTANCE_TOLERANCE) * self._relaxation <= radii
                ]
            ):
                self._descend(child, active_idx)

    def run(self) -> Leaders:
        """Scan each query's nearest leaf to get an initial search radius, then all leaves within that radius."""
        query_idx = np.arange(len(self._queries))
        while self._homes[0] < len(self._vantages):
            self._homes = 2 * self._homes + self._gaps(self._homes, query_idx).argmin(
                axis=0
            )
        for leaf in np.unique(self._homes):
            self._scan(leaf, np.flatnonzero(self._homes == leaf))
        self._descend(1, query_idx)
        return self._leaders


def build_vantage_index(
    rows: DataFrame,
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = LEAF_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build an index with one row per shard holding its tree, ready to be searched or saved as Parquet.

    Rows are dropped if the id is null or the vector is null, empty, zero or has a null or non-finite component.
    Duplicate ids keep the vector that sorts first. Each dimension gets its own shards. Other columns are ignored.
    """

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_array_rows(batches):
            tree = build_tree(
                shard["ids"],
                shard["components"].reshape(-1, shard["dimension"]),
                leaf_rows,
            )
            keys = {
                name: pa.array([shard[name]], pa.int32())
                for name in ("dimension", "pack")
            }
            yield pa.record_batch(
                keys | {name: [array.ravel()] for name, array in tree.items()}
            )

    return packed(
        _select_nonzero_vectors(rows, id_column, vector_column), shard_rows
    ).mapInArrow(
        build_trees,
        "dimension int, pack int, ids array<long>, components array<double>, "
        "vantages array<double>, shells array<double>, spans array<long>",
    )


def search_vantage_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top k matches by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    A subtree is pruned unless it could hold a vector ``relaxation`` times closer than the current k-th best, so 1 is
    exact search and larger values are faster. Scores are exact, in double precision, and ties go to the smaller id.

    Queries are filtered and deduplicated like indexed vectors. Each is matched against vectors of the same dimension,
    excluding its own id, and returns all of them if there are fewer than k. An empty index or query set yields no rows.
    """
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1")

    def search(shard_with_queries: dict) -> Leaders:
        query_vectors = shard_with_queries["query_components"].reshape(
            -1, shard_with_queries["dimension"]
        )
        return TreeSearch(
            shard_with_queries,
            shard_with_queries["query_ids"],
            query_vectors,
            k,
            relaxation,
        ).run()

    blocks = packed(
        _select_nonzero_vectors(queries, id_column, vector_column), block_rows
    )
    return search_shards(index, blocks, search, k, "double")
