"""Shared vector search utilities: vector validation, sharded search over query blocks, and top-k accumulation."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcrest.functions.columns import identifier
from loadcrest.llm.sweeps import CandidateStore
from loadcrest.runtime.shared import checkpoint

# A task holds one shard and one query block in memory at a time. Lower these for vectors with thousands of dimensions.
SHARD_ROWS = 8192
BLOCK_ROWS = 1024

_SENTINEL_ID = np.iinfo(np.int64).max


def select_finite_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``vec_id`` and its ``vector`` of doubles, deduplicating ids by keeping the vector that sorts first.

    Rows are dropped if the id is null or the vector is null, empty or has a null or non-finite component.
    """
    vec_id = F.col(identifier(id_column))
    vector = F.col(identifier(vector_column))
    typed_df = rows.select(
        vec_id.cast("long").alias("vec_id"),
        vector.cast("array<double>").alias("vector"),
    )
    valid_df = typed_df.where(
        "vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def packed(vectors: DataFrame, bucket_rows: int) -> DataFrame:
    """Group vectors into buckets of about ``bucket_rows``, hashing by id so that identical vectors do not cause skew.

    :returns: one row per ``dimension`` and ``pack`` (bucket), with sorted ``ids`` and their flattened ``components``.
    """
    vectors = checkpoint(vectors)
    n_buckets = max(math.ceil(vectors.count() / bucket_rows), 1)
    keys = F.size("vector").alias("dimension"), F.pmod(
        F.xxhash64("vec_id"), F.lit(n_buckets)
    ).cast("int").alias("pack")
    grouped = vectors.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("members")
    )
    return grouped.selectExpr(
        "dimension",
        "pack",
        "members.vec_id AS ids",
        "flatten(members.vector) AS components",
    )


def iter_array_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting list values to NumPy arrays."""
    for batch in batches:
        for row in zip(*batch.columns):
            values = (
                (
                    cell.values.to_numpy()
                    if isinstance(cell, pa.ListScalar)
                    else cell.as_py()
                )
                for cell in row
            )
            yield dict(zip(batch.schema.names, values))


class Leaders:
    """Tracks the running top k scores for each query. Ties go to the smaller id, and self-matches are excluded."""

    def __init__(self, query_ids: np.ndarray, k: int, sentinel_score: float | int):
        self._query_ids = query_ids
        self._lowest = sentinel_score
        self._scores = np.full((len(query_ids), k), sentinel_score)
        self._ids = np.full((len(query_ids), k), _SENTINEL_ID)

    @property
    def floors(self) -> np.ndarray:
        """The minimum score a candidate needs to enter each query's top k."""
        return self._scores[:, -1]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top k with new candidates; ``query_idx`` holds the index of each candidate's query."""
        affected_queries = np.unique(query_idx)
        k = self._ids.shape[1]
        not_self_match = ids != self._query_ids[query_idx]
        query_idx = np.concatenate(
            [np.repeat(affected_queries, k), query_idx[not_self_match]]
        )
        ids = np.concatenate([self._ids[affected_queries].ravel(), ids[not_self_match]])
        scores = np.concatenate(
            [self._scores[affected_queries].ravel(), scores[not_self_match]]
        )
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], affected_queries)[:, None] + np.arange(k)
        ]
        self._ids[affected_queries], self._scores[affected_queries] = (
            ids[top_k],
            scores[top_k],
        )

    def absorb(self, other: "Leaders") -> None:
        """Merge in another set of top-k results for the same queries."""
        filled = np.nonzero(other._scores > other._lowest)
        self.offer(filled[0], other._ids[filled], other._scores[filled])

    def to_batch(self) -> pa.RecordBatch:
        """Return the results as a record batch of ``query_id``, ``vec_id`` and ``score``."""
        filled = np.nonzero(self._scores > self._lowest)
        columns = {
            "query_id": self._query_ids[filled[0]],
            "vec_id": self._ids[filled],
            "score": self._scores[filled],
        }
        return pa.record_batch(columns)


def search_shards(
    shards: DataFrame,
    blocks: DataFrame,
    search: Callable[[dict], Leaders],
    k: int,
    score_type: str,
) -> DataFrame:
    """Run ``search`` on every pair of shard and query block with the same dimension, and rank each query's top k.

    ``search`` receives the shard's columns plus ``query_ids`` and ``query_components``. The shards are written once,
    and each task streams a subset of them against one block; neither side is broadcast, and no shard is shuffled.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    schema = f"query_id long, vec_id long, score {score_type}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search_block(block: pa.Table, batches: Iterator[pa.RecordBatch]) -> pa.Table:
        queries_by_dim = {
            row["dimension"]: row for row in iter_array_rows(block.to_batches())
        }
        top_k_by_dim = {}
        for shard in iter_array_rows(batches):
            if (dimension := shard["dimension"]) in queries_by_dim:
                top_k = search(shard | queries_by_dim[dimension])
                if top_k_by_dim.setdefault(dimension, top_k) is not top_k:
                    top_k_by_dim[dimension].absorb(top_k)
        return pa.Table.from_batches(
            [top_k.to_batch() for top_k in top_k_by_dim.values()], arrow_schema
        )

    blocks = checkpoint(
        blocks.toDF("dimension", "block", "query_ids", "query_components")
    )
    block_count = blocks.selectExpr("nvl(max(block), 0) + 1").first()[0]
    candidates_df = CandidateStore(shards, batch_rows=1).sweep(
        blocks, block_count, search_block, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)
