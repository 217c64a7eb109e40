"""Hard negative mining for contrastive training: find differently labelled rows that score close to the positives.

A negative must fall in a window below its positive's score: rows above it are likely mislabelled, and rows far below
give no training signal. Candidates are scanned twice, first for positives and then for negatives. Each pass computes
score tiles with ``strassen`` and feeds them to top-k heaps, which are merged across tiles and then across tasks.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcrest.functions.columns import identifier
from loadcrest.llm.arrays import from_list_array, offsets_to_row_indices
from loadcrest.llm.strassen import LEAF_SIZE, SATURATED_SCORE, inner_products
from loadcrest.llm.sweeps import CandidateStore
from loadcrest.runtime.shared import checkpoint, materialize_with_cleanup


class TilingConfig(NamedTuple):
    """Anchors per task, score tile dimensions and the Strassen recursion cutoff. These do not affect results."""

    block_rows: int = 4096
    tile_anchors: int = 128
    tile_candidates: int = 1024
    leaf_side: int = LEAF_SIZE


class _Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "_Rows":
        components, offsets = from_list_array(rows["vector"])
        lengths = np.diff(offsets)
        vectors = np.zeros((len(lengths), lengths.max(initial=0)))
        vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = components
        return cls(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors)

    def take(self, selection: np.ndarray | slice) -> "_Rows":
        return _Rows(*(column[selection] for column in self))


class TopKHeaps:
    """Min-heaps of at most ``size`` entries each. The root is the worst entry: lowest score, then largest id."""

    def __init__(self, count: int, size: int):
        self._heaps = [[] for _ in range(count)]
        self._size = size
        self._top_scores = np.full(count, -SATURATED_SCORE)
        self._top_ids = np.full(count, SATURATED_SCORE)

    def offer(
        self,
        heap_slice: slice,
        ids: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        """Update each heap in ``heap_slice`` with the eligible entries in its row of ``scores``."""
        rows, columns = np.nonzero(
            is_eligible & (scores >= self._top_scores[heap_slice, None])
        )
        heap_ids = heap_slice.start + rows
        scores = scores[rows, columns]
        ids = ids[columns]
        better = np.flatnonzero(
            (scores > self._top_scores[heap_ids]) | (ids <= self._top_ids[heap_ids])
        )
        order = better[np.lexsort((ids[better], -scores[better], heap_ids[better]))]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(heap_ids[order], heap_ids[order])
            < self._size
        ]
        for heap_id, score, vec_id in zip(
            heap_ids[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
        ):
            heap = self._heaps[heap_id]
            (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
            if len(heap) == self._size:
                self._top_scores[heap_id], self._top_ids[heap_id] = (
                    heap[0][0],
                    -heap[0][1],
                )

    def entries(self, **keys: np.ndarray) -> pa.Table:
        """Return all entries as a table of their heap's ``keys``, ``vec_id`` and ``score``."""
        records = [
            (heap_id, -neg_id, score)
            for heap_id, heap in enumerate(self._heaps)
            for score, neg_id in heap
        ]
        heap_ids, ids, scores = np.array(records, np.int64).reshape(-1, 3).T
        return pa.table(
            {name: key[heap_ids] for name, key in keys.items()}
            | {"vec_id": ids, "score": scores}
        )


def _tiles(anchors: _Rows, tiling: TilingConfig) -> list[tuple[slice, _Rows]]:
    starts = range(0, len(anchors.ids), tiling.tile_anchors)
    return [
        (rows := slice(n, min(n + starts.step, starts.stop)), anchors.take(rows))
        for n in starts
    ]


def _find_positives(
    count: int, tiling: TilingConfig, block: pa.Table, batches: Iterator[pa.RecordBatch]
) -> pa.Table:
    anchors = _Rows.of(block.sort_by("label"))
    heaps = TopKHeaps(len(anchors.ids), count)
    tiles = _tiles(anchors, tiling)
    for candidates in map(_Rows.of, batches):
        for rows, tile in tiles:
            matches = candidates.take(np.isin(candidates.labels, tile.labels))
            is_positive = (tile.labels[:, None] == matches.labels) & (
                tile.ids[:, None] != matches.ids
            )
            heaps.offer(
                rows,
                matches.ids,
                inner_products(tile.vectors, matches.vectors, tiling.leaf_side),
                is_positive,
            )
    return heaps.entries(anchor_id=anchors.ids)


def _find_window_negatives(
    count: int, tiling: TilingConfig, block: pa.Table, batches: Iterator[pa.RecordBatch]
) -> pa.Table:
    anchors, (_, offsets) = _Rows.of(block), from_list_array(block["positive_id"])
    windows = {
        name: from_list_array(block[name])[0]
        for name in ("positive_id", "positive_score", "low", "high")
    }
    low = windows.pop("low")[:, None]
    high = windows.pop("high")[:, None]
    anchor_idx = offsets_to_row_indices(offsets)
    heaps = TopKHeaps(len(anchor_idx), count)
    tiles = _tiles(anchors, tiling)
    for candidates in map(_Rows.of, batches):
        for rows, tile in tiles:
            pairs = slice(offsets[rows.start], offsets[rows.stop])
            tile_rows = anchor_idx[pairs] - rows.start
            scores = inner_products(tile.vectors, candidates.vectors, tiling.leaf_side)[
                tile_rows
            ]
            is_negative = (tile.labels[:, None] != candidates.labels)[tile_rows]
            heaps.offer(
                pairs,
                candidates.ids,
                scores,
                is_negative & (low[pairs] <= scores) & (scores <= high[pairs]),
            )
    return heaps.entries(anchor_id=anchors.ids[anchor_idx], **windows)


def _merge_heaps(entries_df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Merge per-task heaps into the top ``size`` entries per key, adding a ``rank`` column."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    )
    return entries_df.withColumn("rank", rank).filter(F.col("rank") <= size)


def _build_score_windows(positives: DataFrame, percents: tuple[int, int]) -> DataFrame:
    """Return one row per anchor with parallel arrays of positive ids, scores and integer window bounds."""
    overflow_error = "raise_error('A positive of anchor ' || anchor_id || ' scores beyond 64 bits; lower the scale.')"
    window = F.struct(
        F.col("vec_id").alias("positive_id"),
        F.expr(
            f"if(abs(score) < {SATURATED_SCORE}, score, {overflow_error}) AS positive_score"
        ),
        F.expr(
            f"bigint(ceil(cast(score AS decimal(19)) * {percents[0]} * 0.01)) AS low"
        ),
        F.expr(
            f"bigint(floor(cast(score AS decimal(19)) * {percents[1]} * 0.01)) AS high"
        ),
    )
    grouped_df = positives.groupBy("anchor_id").agg(F.collect_list(window).alias("own"))
    return grouped_df.selectExpr(
        "anchor_id AS vec_id",
        "own.positive_id",
        "own.positive_score",
        "own.low",
        "own.high",
    )


def _quantise_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """Drop invalid rows, deduplicate by id and quantise. Components remain doubles to avoid integer overflow."""
    scaled_expr = (
        f"transform(vector, x -> greatest(least(x * {float(scale)}D, 1e300), -1e300))"
    )
    quantised_expr = f"transform({scaled_expr}, x -> if(abs(x) < 1e18, floor(x), x))"
    valid_df = rows.filter(
        "vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.min(F.struct("label", "vector", "is_anchor")).alias("least")
    )
    return deduplicated_df.select("vec_id", "least.*").withColumn(
        "vector", F.expr(quantised_expr)
    )


def _mine_triplets(
    rows: DataFrame,
    positives: int,
    negatives: int,
    percents: tuple[int, int],
    tiling: TilingConfig,
) -> DataFrame:
    store = CandidateStore(rows, tiling.tile_candidates)
    anchors = store.rows.filter("is_anchor")
    # Range-partition by label: a block with few labels scores fewer candidates to find its positives.
    by_label = anchors.repartitionByRange(
        max(math.ceil(anchors.count() / tiling.block_rows), 1), "label", "vec_id"
    )
    anchors = checkpoint(by_label.withColumn("block", F.spark_partition_id()))
    num_blocks = anchors.selectExpr("nvl(max(block), 0) + 1").first()[0]

    fields = "vec_id long, score long"
    pos_df = store.sweep(
        anchors,
        num_blocks,
        partial(_find_positives, positives, tiling),
        f"anchor_id long, {fields}",
    )
    windows_df = anchors.join(
        _build_score_windows(_merge_heaps(pos_df, positives, "anchor_id"), percents),
        "vec_id",
    )
    schema = f"anchor_id long, positive_id long, positive_score long, {fields}"
    neg_df = store.sweep(
        windows_df,
        num_blocks,
        partial(_find_window_negatives, negatives, tiling),
        schema,
    )
    return _merge_heaps(neg_df, negatives, "anchor_id", "positive_id").selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    scale: float = 256,
    tiling: TilingConfig = TilingConfig(),
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each anchor's top ``positives`` and, for each of those, the top ``negatives`` in its score window.

    Each component x is quantised to floor(``scale`` * x), and a row's score is its exact inner product with the anchor.
    Positives are other rows with the anchor's integer label. Negatives have a different label and a score within the
    inclusive ``window_percent`` range of the positive's score, so a positive scoring below zero has no negatives.

    Ties go to the smaller id. Rows with a null id, label or vector, or a null or non-finite component, are dropped.
    Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the smallest label and
    vector. If there are fewer positives or negatives than requested, all are returned; empty input gives empty output.
    Other columns are ignored. A score that overflows 64 bits fails the job only if it belongs to a selected positive.

    :returns: ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    if (
        min(positives, negatives) < 1
        or not 0 <= window_percent[0] <= window_percent[1] <= 100
    ):
        raise ValueError(
            "Ask for at least one positive and one negative, in a window within 0 to 100 percent."
        )
    input_df = rows.select(
        F.col(identifier(id_column)).cast("long").alias("vec_id"),
        F.col(identifier(label_column)).cast("long").alias("label"),
        F.col(identifier(vector_column)).cast("array<double>").alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    mine = partial(
        _mine_triplets,
        _quantise_vectors(input_df, scale),
        positives,
        negatives,
        window_percent,
        tiling,
    )
    return materialize_with_cleanup(rows.sparkSession, mine)
