"""Cluster near-duplicate documents by the weighted Jaccard similarity of their bags of word shingles.

1. Deduplicate documents with identical bags into one node, so exact duplicates add no further cost.
2. Assign nodes to the same LSH bucket when their BagMinHash signatures match in a band.
3. Verify each node against the leader (lowest-weight node) of its buckets, linking n near duplicates in n comparisons.
4. Buckets that still span multiple components may contain more edges. Prune nodes that share too few shingles with
   other components to have any; this filters out documents that only share a common passage, at linear cost.
5. Verify the remaining nodes in tiles of bounded size, emitting only edges that merge components.

Every edge is verified exactly, and bucket sizes are not capped. Only banding, tuned to the threshold, is probabilistic:
by default the false negative rate is 3e-6 for a pair with similarity 0.8, and 1e-8 for a pair with similarity 0.85.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import identifier
from loadcrest.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    mix64,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    to_list_array,
)
from loadcrest.llm.bag_minhash import compute_band_keys, compute_signatures
from loadcrest.llm.joins import (
    write_bucketed,
    repartition_for_bucketing,
    bloom_prefilter,
)
from loadcrest.llm.tasks import (
    apply_text_kernel,
    text_or_empty,
    slice_text_batches,
    make_temp_column_name,
)
from loadcrest.llm.words import Words
from loadcrest.operators.contraction import connected_components, find_component_roots
from loadcrest.runtime.shared import checkpoint_to_parquet, materialize_with_cleanup

# Per-node overhead, in shingles, added when sizing tiles. Bounds the number of short documents per tile.
_MAX_NODE_LOAD = 512
_MATRIX_COLUMNS = 4096
# Prevents floating-point rounding from rejecting a pair exactly at the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and search settings for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    signature_size: int = 160
    # Maximum probability that banding misses a pair exactly at the threshold.
    miss_chance: float = 1e-5
    # Approximate number of shingles on each side of a tile. Does not affect results.
    tile_shingles: int = 1 << 18

    @classmethod
    def for_edits(
        cls, edit_ratio: float, shingle_words: int = 5, min_words: int = 50
    ) -> "Similarity":
        """Derive the threshold that a text of ``min_words`` still meets with any ``edit_ratio`` of its words replaced."""
        changed_shingle_ratio = (
            edit_ratio * shingle_words * min_words / (min_words - shingle_words + 1)
        )
        return cls(
            (1 - changed_shingle_ratio) / (1 + changed_shingle_ratio), shingle_words
        )

    @property
    def banding(self) -> tuple[int, int]:
        """The (bands, rows per band) pair, with the most rows that ``miss_chance`` allows to minimise candidates."""
        for rows_per_band in range(self.signature_size, 0, -1):
            num_bands = self.signature_size // rows_per_band
            if (
                0 < self.threshold <= 1
                and (1 - self.threshold**rows_per_band) ** num_bands <= self.miss_chance
            ):
                return num_bands, rows_per_band
        raise ValueError(
            "The threshold must lie in (0, 1], and a low one needs a larger signature_size."
        )

    def is_reached(self, overlap, weight, other_weight):
        """Return whether two bags with the given overlap meet the threshold. Accepts columns or arrays."""
        return (
            overlap >= self.threshold * (weight + other_weight - overlap) - _TOLERANCE
        )


class _ShingleBags:
    """Shingle bags (multisets) for a batch of texts: each text's distinct shingles and their counts."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        self._shingles, self.weight_offsets = Words(texts.to_pylist()).shingles(
            shingle_words
        )
        for start, stop in itertools.pairwise(self.weight_offsets.tolist()):
            self._shingles[start:stop].sort()
        runs = run_offsets(self._shingles, offsets_to_row_indices(self.weight_offsets))
        self.elements = self._shingles[runs[:-1]]
        self.counts = np.diff(runs)
        self.offsets = np.searchsorted(runs, self.weight_offsets)

    def occurrences(self) -> np.ndarray:
        """Return one hash per shingle occurrence, so that bag overlap can be computed as a set intersection."""
        return self._shingles + GOLDEN_GAMMA * ranges(
            np.zeros_like(self.counts), self.counts
        ).view(np.uint64)


def _build_document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text hash that identifies a document even if ids are null or duplicated."""
    doc_id = F.col(identifier(id_column)).cast("long")
    text = text_or_empty(F.col(identifier(text_column)))
    return F.struct(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's ``weight``, the 128-bit ``digest`` of its bag, and its LSH ``buckets``."""
    num_bands, rows_per_band = similarity.banding

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            bags = _ShingleBags(batch["text"], similarity.shingle_words)
            signatures = compute_signatures(
                bags.elements, bags.counts, bags.offsets, num_bands * rows_per_band
            )
            band_keys = compute_band_keys(signatures, num_bands).view(np.int64)
            digest_terms = (
                np.column_stack([bags.elements, mix64(bags.elements)])
                * bags.counts.view(np.uint64)[:, None]
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "digest": [
                        digest.tobytes()
                        for digest in np.add.reduceat(digest_terms, bags.offsets[:-1])
                    ],
                    "weight": np.diff(bags.weight_offsets),
                    "buckets": to_list_array(
                        band_keys.ravel(), np.arange(len(batch) + 1) * num_bands
                    ),
                }
            )

    schema = "document struct<doc_id long, text_hash long>, digest binary, weight long, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with the bucket's ``size``, ``leader`` and ``leader_weight``."""
    members = nodes.select("node", "weight", F.explode("buckets").alias("bucket"))
    # Nearly all buckets are singletons, which can be detected from the bucket keys alone.
    candidate_keys = checkpoint_to_parquet(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = checkpoint_to_parquet(
        bloom_prefilter(members, candidate_keys, "bucket").join(
            candidate_keys, "bucket", "left_semi"
        )
    )
    # Break weight ties consistently across buckets, so that a group tends to have the same leader in every band.
    leader_sort_key = F.col("weight") + F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (
        1 << 20
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min_by("node", leader_sort_key).alias("leader"),
        F.min("weight").alias("leader_weight"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
    )
    # Deduplicate buckets by membership, since several bands often group exactly the same nodes.
    bucket_groups = bucket_stats.filter("size > 1").groupBy(
        "size", "leader", "leader_weight", "membership"
    )
    return members.join(
        checkpoint_to_parquet(
            bucket_groups.agg(F.min("bucket").alias("bucket")).drop("membership")
        ),
        "bucket",
    )


def _build_node_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build each node's bag as a ``shingles`` array of unique occurrence hashes, and store it bucketed by ``node``."""

    def hash_occurrences(texts: pa.Array) -> pa.ListArray:
        bags = _ShingleBags(texts, similarity.shingle_words)
        return to_list_array(bags.occurrences().view(np.int64), bags.weight_offsets)

    node_keys = checkpoint_to_parquet(nodes.select("document", "node"))
    node_texts = repartition_for_bucketing(
        bloom_prefilter(texts, node_keys, "document").join(node_keys, "document"),
        "node",
    ).dropDuplicates(["node"])
    shingles = apply_text_kernel(F.col("text"), "array<long>", hash_occurrences).alias(
        "shingles"
    )
    return write_bucketed(node_texts.select("node", shingles), "node")


def _find_leader_edges(
    members: DataFrame, shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    weights = F.col("weight"), F.col("leader_weight")
    candidate_pairs = members.filter(
        (F.col("node") != F.col("leader"))
        & similarity.is_reached(F.col("leader_weight"), *weights)
    )
    leader_shingles = shingles.join(
        candidate_pairs.selectExpr("leader AS node").distinct(), "node", "left_semi"
    )
    leader_shingles = checkpoint_to_parquet(
        leader_shingles.toDF("leader", "leader_shingles")
    )
    # Join on the skewed leader key last and unbucketed, when rows are wide enough for Spark to detect and split the skew.
    pair_shingles = (
        candidate_pairs.select("node", "leader", *weights)
        .distinct()
        .join(shingles, "node")
        .join(leader_shingles, "leader")
    )
    overlap = F.size(F.array_intersect("shingles", "leader_shingles"))
    return pair_shingles.filter(similarity.is_reached(overlap, *weights)).select(
        "node", F.col("leader").alias("other")
    )


def _filter_multi_component_groups(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one component."""
    multi_component_keys = (
        rows.groupBy(key)
        .agg(F.expr("min(component) != max(component) AS is_mixed"))
        .filter("is_mixed")
    )
    # Checkpoint first: Spark only splits a skewed join if neither side comes directly from an aggregate.
    return rows.join(
        checkpoint_to_parquet(multi_component_keys.select(key)), key, "left_semi"
    )


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    shingles: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the members that may still have an edge to another component within their bucket."""
    labelled_members = members.filter("size > 2").join(components, "node", "left")
    labelled_members = checkpoint_to_parquet(
        labelled_members.withColumn("component", F.coalesce("component", "node"))
    )
    candidates = checkpoint_to_parquet(
        _filter_multi_component_groups(labelled_members, "bucket")
    )

    node_shingles = (
        candidates.select("node", "component").distinct().join(shingles, "node")
    )
    node_shingles = node_shingles.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shared_counts = (
        _filter_multi_component_groups(node_shingles, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("shared"))
    )
    # Upper bound on similarity: a minimum-weight match that has every shingle this node shares with other components.
    can_reach_threshold = similarity.is_reached(
        F.col("shared"), F.col("weight"), F.greatest("shared", "leader_weight")
    )
    return (
        candidates.join(shared_counts, "node")
        .filter(can_reach_threshold)
        .select("bucket", "node", "weight", "component")
    )


def _tiles(unsettled: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign tiles so that each member outside its bucket's main component is compared with every other member."""
    component_loads = unsettled.groupBy("bucket", "component").agg(
        F.sum(F.col("weight") + _MAX_NODE_LOAD).alias("load")
    )
    grids = component_loads.groupBy("bucket").agg(
        F.max_by("component", "load").alias("main"),
        F.ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("height"),
        F.ceil(F.sum("load") / tile_shingles).alias("width"),
    )
    column_tiles = "transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64(node), width))"
    row_tiles = "transform(sequence(0, width - 1), x -> pmod(xxhash64(node), height) * width + x)"
    tile = F.expr(
        f"explode(if(component = main, {column_tiles}, array_union({column_tiles}, {row_tiles}))) AS tile"
    )
    return unsettled.join(
        checkpoint_to_parquet(grids.filter("height > 0")), "bucket"
    ).select("bucket", "node", "component", tile)


def _count_pairwise_overlaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of sets in a tile."""
    order = np.argsort(shingles)
    runs = run_offsets(shingles[order])
    is_shared = np.diff(runs) > 1
    starts = runs[:-1][is_shared]
    sizes = np.diff(runs)[is_shared]
    row_indices = offsets_to_row_indices(offsets)[order]
    overlaps = np.zeros((len(offsets) - 1,) * 2)
    for chunk_offset in range(0, len(starts), _MATRIX_COLUMNS):
        chunk_starts = starts[chunk_offset : chunk_offset + _MATRIX_COLUMNS]
        chunk_sizes = sizes[chunk_offset : chunk_offset + _MATRIX_COLUMNS]
        incidence = np.zeros((len(overlaps), len(chunk_sizes)), np.float32)
        incidence[
            row_indices[ranges(chunk_starts, chunk_sizes)],
            np.repeat(np.arange(len(chunk_sizes)), chunk_sizes),
        ] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _find_tile_edges(
    tiles: DataFrame, shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    def merge_components(tile: pa.Table) -> pa.Table:
        values, offsets = from_list_array(tile["shingles"])
        weights = np.diff(offsets)
        left, right = np.nonzero(
            similarity.is_reached(
                _count_pairwise_overlaps(values, offsets), weights[:, None], weights
            )
        )
        component_ids, component_indices = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        root_ids = component_ids[
            find_component_roots(
                len(component_ids), component_indices[left], component_indices[right]
            )
        ]
        return pa.table(
            {
                "node": component_ids[root_ids != component_ids],
                "other": root_ids[root_ids != component_ids],
            }
        )

    tile_groups = tiles.join(shingles, "node").groupBy("bucket", "tile")
    return tile_groups.applyInArrow(merge_components, "node long, other long")


def _assign_duplicate_clusters(
    docs: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    """Return each input row's ``document`` key and the key of the ``first`` document in its cluster."""
    text = text_or_empty(F.col(identifier(text_column)))
    texts = docs.select(
        _build_document_key(id_column, text_column).alias("document"),
        text.alias("text"),
    )
    sketches = checkpoint_to_parquet(_compute_sketches(texts, similarity))
    unique_sketches = sketches.groupBy("digest").agg(
        *(F.min(name).alias(name) for name in ("document", "weight", "buckets"))
    )
    # Node ids are materialised once and serve only as surrogate keys; results do not depend on their values.
    nodes = checkpoint_to_parquet(
        unique_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    members = checkpoint_to_parquet(_find_candidate_buckets(nodes))
    shingles = _build_node_shingles(
        nodes.join(members, "node", "left_semi"), texts, similarity
    )
    leader_edges = checkpoint_to_parquet(
        _find_leader_edges(members, shingles, similarity)
    )
    unresolved = checkpoint_to_parquet(
        _find_unresolved_members(
            members,
            connected_components(leader_edges, "node", "other"),
            shingles,
            similarity,
        )
    )
    tile_edges = checkpoint_to_parquet(
        _find_tile_edges(
            _tiles(unresolved, similarity.tile_shingles), shingles, similarity
        )
    )

    components = connected_components(
        leader_edges.unionByName(tile_edges), "node", "other"
    )
    labelled_nodes = nodes.join(components, "node", "left")
    labelled_nodes = checkpoint_to_parquet(
        labelled_nodes.select(
            "digest", "document", F.coalesce("component", "node").alias("component")
        )
    )
    first_docs = checkpoint_to_parquet(
        labelled_nodes.groupBy("component").agg(F.min("document").alias("first"))
    )
    return sketches.join(
        labelled_nodes.drop("document").join(first_docs, "component"), "digest"
    ).select("document", "first")


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document: ``doc_id``, its cluster's ``class_id`` and whether it ``is_first`` in the cluster.

    A cluster is a connected component of the near-duplicate graph, identified by its lowest doc_id. Word comparison
    ignores case and punctuation. A text with fewer words than a shingle matches only texts with the same words, and
    a text with no words matches only identical texts. Null text is treated as empty. Texts are never truncated.

    Null ids sort first. Rows with the same id but different texts are distinct documents, ordered by text hash.
    Duplicate rows each produce the same output row. Empty input produces empty output. Other columns are ignored.
    """
    clusters = materialize_with_cleanup(
        docs.sparkSession,
        partial(_assign_duplicate_clusters, docs, similarity, id_column, text_column),
    )
    return clusters.selectExpr(
        "document.doc_id", "first.doc_id AS class_id", "document = first AS is_first"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged copy of the first row in each cluster, as defined by ``cluster_near_duplicates``."""
    assign_clusters = partial(
        _assign_duplicate_clusters, docs, similarity, id_column, text_column
    )
    doc_counts = materialize_with_cleanup(
        docs.sparkSession,
        lambda: assign_clusters().groupBy("document", "first").count(),
    )
    join_key = make_temp_column_name()
    duplicate_keys = doc_counts.filter("document != first").select(
        F.col("document").alias(join_key)
    )
    first_docs = docs.withColumn(
        join_key, _build_document_key(id_column, text_column)
    ).join(duplicate_keys, join_key, "left_anti")
    has_duplicate_rows = not doc_counts.filter(
        "document = first AND count > 1"
    ).isEmpty()
    return (
        first_docs.dropDuplicates([join_key]) if has_duplicate_rows else first_docs
    ).drop(join_key)
