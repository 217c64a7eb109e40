"""Exact top-k inner product search on quantized vectors, using branch and bound over blocks of dimensions.

Each shard uses a columnar layout, with the highest-energy dimensions first. After each block, the remaining change
in a candidate's score is bounded by the product of its suffix norm and the query's. Candidates that can no longer
reach the k-th best score are pruned, and later blocks are read only for the remaining candidates.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    Leaders,
    select_finite_vectors,
    packed,
    search_shards,
)

BLOCK_DIMENSIONS = 8

_QUERY_BATCH_SIZE = 32
# Switch to sparse scoring once at most this fraction of candidates remains; until then a matrix product is cheaper.
_SPARSE_THRESHOLD = 1 / 16
_MIN_SCORE = -np.iinfo(np.int64).max
# Scores that overflow 64 bits are clamped to plus or minus this value for ranking.
_SATURATED_SCORE = np.iinfo(np.int64).max - 1
_FLOAT64_EXACT_LIMIT = 2.0**52
# Components are clipped to this magnitude so that the score bounds stay finite.
_MAX_COMPONENT = 1e70


def _compute_suffix_norms(columns: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Return a matrix whose row b holds each vector's L2 norm from block b onward, plus a final row of zeros."""
    squared_norms = np.add.reduceat(columns**2, block_starts, axis=0)
    return np.sqrt(
        np.cumulative_sum(squared_norms[::-1], axis=0, include_initial=True)[::-1]
    )


class ColumnarSearch:
    """Search one shard for a block of queries, both integer-valued. ``products`` counts per-block dot products."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        step: int,
    ):
        order = np.argsort(
            -(vectors**2).sum(axis=0) * (queries**2).sum(axis=0), kind="stable"
        )
        vectors_t = vectors.T[order]
        queries_t = queries.T[order]
        starts = np.arange(0, len(order), step)
        self._offered_left = _compute_suffix_norms(vectors_t, starts)
        self._asked_left = _compute_suffix_norms(queries_t, starts)
        score_bounds = max(self._offered_left[0].max(), 1) * np.maximum(
            self._asked_left[0], 1
        )
        # Doubles are exact below 2 ** 53 and much faster to multiply. Beyond 64 bits they still give valid bounds.
        dtype = (
            np.int64
            if _FLOAT64_EXACT_LIMIT <= score_bounds.max() < 2.0**62
            else np.float64
        )
        self._offered = vectors_t.astype(dtype)
        self._asked = queries_t.astype(dtype)
        self._slack = 1e-9 * score_bounds
        self._blocks = [slice(start, start + step) for start in starts]
        self._ids = ids
        self._k = k
        self._leaders = Leaders(query_ids, k, _MIN_SCORE)
        self.products = 0

    def _floors(self, query_idx: np.ndarray, partial_scores: np.ndarray) -> np.ndarray:
        """Compute a lower bound on each query's k-th best score by fully scoring each shard chunk's top candidate."""
        num_chunks = min(len(self._ids), 8 * (self._k + 1))
        if num_chunks <= self._k:
            return np.full(len(query_idx), -np.inf)
        width = len(self._ids) // num_chunks
        best_idx = (
            partial_scores[:, : num_chunks * width]
            .reshape(len(query_idx), num_chunks, width)
            .argmax(axis=2)
        )
        candidates = self._offered[:, best_idx + width * np.arange(num_chunks)]
        # Use the (k + 1)-th best score, since one of the top candidates may be the query itself.
        full_scores = np.sort(
            np.einsum("dq,dqs->qs", self._asked[:, query_idx], candidates), axis=1
        )
        return full_scores[:, -self._k - 1] - self._slack[query_idx]

    def _search(self, query_idx: np.ndarray) -> None:
        scores = np.zeros((len(query_idx), len(self._ids)), self._asked.dtype)
        thresholds = np.full(len(query_idx), -np.inf)
        block_iter = zip(
            self._blocks, self._asked_left[1:, query_idx], self._offered_left[1:]
        )
        for block, query_suffix_norms, vector_suffix_norms in block_iter:
            scores += self._asked[block, query_idx].T @ self._offered[block]
            self.products += scores.size
            thresholds = np.maximum(thresholds, self._floors(query_idx, scores))
            is_candidate = (
                scores + np.outer(query_suffix_norms, vector_suffix_norms)
                >= thresholds[:, None]
            )
            if np.count_nonzero(is_candidate) <= _SPARSE_THRESHOLD * is_candidate.size:
                break

        rows, columns = np.nonzero(is_candidate)
        scores = scores[rows, columns]
        for block, query_suffix_norms, vector_suffix_norms in block_iter:
            scores += np.einsum(
                "dp,dp->p",
                self._asked[block, query_idx[rows]],
                self._offered[block, columns],
            )
            self.products += len(scores)
            is_candidate = (
                scores + query_suffix_norms[rows] * vector_suffix_norms[columns]
                >= thresholds[rows]
            )
            rows = rows[is_candidate]
            columns = columns[is_candidate]
            scores = scores[is_candidate]
        self._leaders.offer(
            query_idx[rows],
            self._ids[columns],
            self._exact(query_idx[rows], columns, scores),
        )

    def _exact(
        self, query_idx: np.ndarray, vector_idx: np.ndarray, raw_scores: np.ndarray
    ) -> np.ndarray:
        """Return exact candidate scores, recomputing with integers where large norms may have caused rounding."""
        norm_products = (
            self._asked_left[0, query_idx] * self._offered_left[0, vector_idx]
        )
        needs_recompute = (norm_products >= _FLOAT64_EXACT_LIMIT) & (
            raw_scores.dtype == np.float64
        )
        scores = np.where(needs_recompute, 0, raw_scores).astype(np.int64)
        for pair in np.flatnonzero(needs_recompute):
            components = zip(
                self._asked[:, query_idx[pair]], self._offered[:, vector_idx[pair]]
            )
            scores[pair] = min(
                max(sum(int(x) * int(y) for x, y in components), -_SATURATED_SCORE),
                _SATURATED_SCORE,
            )
        return scores

    def run(self) -> Leaders:
        """Return the shard's top-k results for each query."""
        query_idx = np.arange(self._asked.shape[1])
        for batch_start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
            self._search(query_idx[batch_start : batch_start + _QUERY_BATCH_SIZE])
        return self._leaders


def exact_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256,
    block_dimensions: int = BLOCK_DIMENSIONS,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top-k integer inner products, after quantizing every component x to floor(``scale`` * x).

    In both inputs, rows are dropped if the id is null or the vector is null, empty or has a null or non-finite
    component; zero vectors are kept. Rows are deduplicated by id, keeping the smallest vector. Each query is compared
    with all vectors of the same dimension except the one with its own id, and all are returned if there are fewer
    than k. Ties are broken by ascending id. If either input is empty, so is the result. Other columns are ignored.
    A 64-bit overflow fails the job only if it affects a returned score. Scaled components are clipped to +/-1e70.

    :returns: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """

    def search_shard(batch: dict) -> Leaders:
        inputs = (batch["components"], batch["query_components"])
        scaled = (
            np.clip(scale * values, -_MAX_COMPONENT, _MAX_COMPONENT)
            for values in inputs
        )
        vectors, query_vectors = (
            np.floor(values).reshape(-1, batch["dimension"]) for values in scaled
        )
        return ColumnarSearch(
            batch["ids"],
            vectors,
            batch["query_ids"],
            query_vectors,
            k,
            block_dimensions,
        ).run()

    shards = packed(select_finite_vectors(rows, id_column, vector_column), shard_rows)
    query_blocks = packed(
        select_finite_vectors(queries, id_column, vector_column), block_rows
    )
    overflow_error_sql = "raise_error('A score of query ' || query_id || ' is beyond 64 bits; lower the scale.')"
    checked_score = F.expr(
        f"if(abs(score) < {_SATURATED_SCORE}, score, {overflow_error_sql})"
    )
    return search_shards(shards, query_blocks, search_shard, k, "long").withColumn(
        "score", checked_score
    )
