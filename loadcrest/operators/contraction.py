"""Distributed connected components and chain ordering for meshes too large for a single machine.

Beam meshes have very long paths, so label propagation would take thousands of shuffles. Both algorithms
use graph contraction instead. Spark range-partitions the graph by node into partitions of bounded size,
each task merges what is connected within its partition, and the results form the next, smaller graph.
Random priorities make every pass shrink the graph by a constant fraction even if node ids are scattered;
with the usual consecutive numbering, two or three passes suffice.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcrest.operators.skew import skew_aware_join
from loadcrest.runtime.shared import checkpoint

SLICE_ROWS = 1_000_000


def _contract(
    graph: DataFrame,
    merge: Callable[[DataFrame, int, int], DataFrame],
    get_remaining: Callable[[DataFrame], DataFrame],
    slice_rows: int,
) -> list[DataFrame]:
    """Contract the graph within partitions until nothing is left to merge, and return the result of each pass."""
    passes = []
    min_partitions = graph.sparkSession.sparkContext.defaultParallelism
    while (row_count := graph.count()) or not passes:
        num_partitions = max(min_partitions, math.ceil(row_count / slice_rows))
        passes.append(checkpoint(merge(graph, num_partitions, len(passes))))
        if num_partitions == 1:
            break
        graph = get_remaining(passes[-1])
        min_partitions = 1
    return passes


def _range_partition(
    df: DataFrame, num_partitions: int, *order: str | Column
) -> DataFrame:
    """Range-partition by ``order``, skipping the sampling of range bounds when there is only one partition."""
    return (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions > 1
        else df.repartition(1)
    )


def _apply_to_partition(
    work: Callable[[pa.Table], dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if non_empty_batches := [batch for batch in batches if len(batch)]:
        yield from pa.table(work(pa.Table.from_batches(non_empty_batches))).to_batches(
            1 << 16
        )


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component, for nodes 0 to size - 1 and edges (``left``, ``right``)."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def _label_nodes(seed: int, edges: pa.Table) -> dict:
    """Label each node in a partition with the lowest-priority node in its local component."""
    endpoints = np.concatenate(
        [edges["node"].to_numpy(), edges["neighbour"].to_numpy()]
    )
    # Hashing with odd multipliers is bijective, so priorities never collide and are the same in every partition.
    priority = (endpoints.view(np.uint64) + np.uint64(seed)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    priority = (priority ^ (priority >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    _, first_seen, node_index = np.unique(
        priority, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_seen]
    root = find_component_roots(
        len(nodes), node_index[: len(edges)], node_index[len(edges) :]
    )
    return {"node": nodes, "visiting": first_seen >= len(edges), "label": nodes[root]}


def _symmetrize_edges(edges: DataFrame, first: str, second: str) -> DataFrame:
    return edges.selectExpr(
        f"stack(2, {first}, {second}, {second}, {first}) AS (node, neighbour)"
    )


def connected_components(
    edges: DataFrame, first: str, second: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Assign each ``node`` a ``component``, identified by one of its nodes. Both endpoint columns must be bigint."""

    def merge_nodes(graph: DataFrame, num_partitions: int, seed: int) -> DataFrame:
        # Including the neighbour in the range key spreads a high-degree node across several partitions.
        partitioned = _range_partition(graph, num_partitions, "node", "neighbour")
        labelled = partitioned.mapInArrow(
            partial(_apply_to_partition, partial(_label_nodes, seed)),
            "node bigint, visiting boolean, label bigint",
        )
        return labelled.groupBy("node").agg(
            F.expr("min(if(visiting, NULL, label)) AS component"),
            F.collect_set("label").alias("slice_labels"),
        )

    def get_remaining_edges(nodes: DataFrame) -> DataFrame:
        cross_partition_edges = nodes.select(
            "component", F.explode("slice_labels").alias("label")
        ).filter("component != label")
        return _symmetrize_edges(cross_partition_edges, "component", "label").distinct()

    *earlier_passes, last_pass = _contract(
        _symmetrize_edges(edges, first, second),
        merge_nodes,
        get_remaining_edges,
        slice_rows,
    )
    components = last_pass.select("node", "component")
    for nodes in reversed(earlier_passes):
        merged = skew_aware_join(
            nodes.select("node", "component"),
            components.toDF("component", "into"),
            ["component"],
            "left",
        )
        components = merged.selectExpr("node", "nvl(`into`, component) AS component")
    return components


_CHAIN_ATTRIBUTES = ("length", "anchor", "head_link", "tail_link", "is_ring")
_JOINED_DDL = (
    "segment bigint, chain bigint, start bigint, step bigint, "
    "length bigint, anchor bigint, head_link bigint, tail_link bigint, is_ring boolean, head bigint, tail bigint"
)


def _join_segments(segments: pa.Table) -> dict:
    """Merge a partition's segments that share an open endpoint into chains, and compute each segment's offset.

    A chain takes the id and direction of its lowest segment. Position p of a segment maps to
    ``start + step * p`` in the chain. Segment s has the endpoint indices 2s (head) and 2s + 1 (tail).
    """
    segments = segments.sort_by("segment")
    ids, length, anchor = (
        segments[name].to_numpy() for name in ("segment", "length", "anchor")
    )

    def interleave(head: pa.ChunkedArray, tail: pa.ChunkedArray) -> np.ndarray:
        return np.column_stack([head.to_numpy(), tail.to_numpy()]).ravel()

    node = interleave(segments["head"].fill_null(0), segments["tail"].fill_null(0))
    is_open = interleave(segments["head"].is_valid(), segments["tail"].is_valid())
    link = interleave(segments["head_link"], segments["tail_link"])
    endpoints = np.arange(len(node))

    sorted_endpoints = endpoints[is_open][np.argsort(node[is_open])]
    shares_node = node[sorted_endpoints[:-1]] == node[sorted_endpoints[1:]]
    left = sorted_endpoints[:-1][shares_node]
    right = sorted_endpoints[1:][shares_node]
    adjacent = np.full(len(endpoints), -1)
    adjacent[left], adjacent[right] = right, left

    root = find_component_roots(len(ids), left // 2, right // 2)
    is_ring = (
        np.bincount(root[endpoints[adjacent < 0] // 2], minlength=len(ids))[root] == 0
    )
    ring_heads = 2 * np.unique(root[is_ring])
    adjacent[adjacent[ring_heads]] = -1
    adjacent[ring_heads] = -1

    # List ranking by pointer jumping: moving inward from each endpoint, find the terminal endpoint and its distance.
    successor = adjacent[endpoints ^ 1]
    distance = length[endpoints // 2]
    terminal = endpoints ^ 1
    while len(active := np.flatnonzero(successor >= 0)):
        next_endpoints = successor[active]
        distance[active] += distance[next_endpoints]
        terminal[active], successor[active] = (
            terminal[next_endpoints],
            successor[next_endpoints],
        )

    head = terminal[2 * root + 1]
    tail = terminal[2 * root]
    is_forward = terminal[::2] == tail
    start = np.where(is_forward, distance[1::2] - length, distance[::2] - 1)
    return {
        "segment": ids,
        "chain": ids[root],
        "start": start,
        "step": np.where(is_forward, 1, -1),
        "length": distance[::2] + distance[1::2] - length,
        "anchor": (start + anchor)[root],
        "head_link": link[head],
        "tail_link": link[tail],
        "is_ring": is_ring,
        "head": pa.array(node[head], mask=is_ring | ~is_open[head]),
        "tail": pa.array(node[tail], mask=is_ring | ~is_open[tail]),
    }


def order_chains(links: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Merge links into chains and number the links within each chain.

    :param links: a unique ``link`` id and its ``head`` and ``tail`` nodes, null where the chain ends. Every
        non-null node must occur exactly twice.
    :returns: one row per link: ``chain`` (the lowest link id; that link also sets the direction), 0-based
        ``position``, ``forward``, and the chain's ``length``, ``anchor`` (the position of the lowest link),
        ``head_link``, ``tail_link`` and ``is_ring``.
    """
    initial_segments = links.selectExpr(
        "link AS segment",
        "1L AS length",
        "0L AS anchor",
        "link AS head_link",
        "link AS tail_link",
        "head",
        "tail",
    )

    def merge_segments(
        segments: DataFrame, num_partitions: int, seed: int
    ) -> DataFrame:
        # Key each segment by a randomly chosen open node, so adjacent segments have a chance of being co-located.
        use_head = f"tail IS NULL OR xxhash64(head, {seed}) < xxhash64(tail, {seed})"
        partition_key = F.expr(f"coalesce(if({use_head}, head, NULL), tail, segment)")
        partitioned = _range_partition(segments, num_partitions, partition_key)
        return partitioned.mapInArrow(
            partial(_apply_to_partition, _join_segments), _JOINED_DDL
        )

    def get_open_chains(merged: DataFrame) -> DataFrame:
        return merged.filter(
            "segment = chain AND coalesce(head, tail) IS NOT NULL"
        ).select(*initial_segments.columns)

    *earlier_passes, resolved = _contract(
        initial_segments, merge_segments, get_open_chains, slice_rows
    )
    for merged in reversed(earlier_passes):
        # A pass merges at most one partition's segments into a chain, so this join has no hot key.
        resolved = merged.alias("part").join(
            resolved.alias("whole"), F.expr("part.chain = whole.segment"), "left"
        )
        resolved = resolved.selectExpr(
            "part.segment",
            "nvl(whole.start + whole.step * part.start, part.start) AS start",
            "nvl(whole.step, 1) * part.step AS step",
            *(
                f"nvl(whole.{name}, part.{name}) AS {name}"
                for name in ("chain", *_CHAIN_ATTRIBUTES)
            ),
        )
    return resolved.selectExpr(
        "segment AS link",
        "chain",
        "start AS position",
        "step = 1 AS forward",
        *_CHAIN_ATTRIBUTES,
    )
