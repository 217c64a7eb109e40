"""Beam mesh topology (nodes, members between joints, connected frames) and the envelopes aggregated over it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcrest.functions.columns import unpivot_columns
from loadcrest.operators.contraction import (
    SLICE_ROWS,
    connected_components,
    order_chains,
)
from loadcrest.operators.maxima import envelope
from loadcrest.operators.skew import skew_aware_join
from loadcrest.runtime.shared import checkpoint


def select_valid_links(beam_links: DataFrame) -> DataFrame:
    """Return the distinct links that connect two different non-null nodes."""
    return (
        beam_links.filter("node_i != node_j")
        .select("elem_id", "node_i", "node_j")
        .distinct()
    )


def _unpivot_link_ends(links: DataFrame, **column_templates: str) -> DataFrame:
    return links.select(
        "elem_id",
        unpivot_columns("ij", "elem_end", node="node_{0}", **column_templates),
    )


def compute_node_envelope(beam_links: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the maximum reinforcement and the range of top reinforcement across the links at each node."""
    maxima = envelope(results, ["elem_id"], ["as1ti", "as1tj", "as1bi", "as1bj"])
    link_ends = _unpivot_link_ends(
        select_valid_links(beam_links).join(maxima, "elem_id", "left"),
        top="as1t{0}",
        bottom="as1b{0}",
    )
    return link_ends.groupBy(F.col("node").alias("node_id")).agg(
        F.count("*").alias("link_count"),
        F.max("top").alias("top_max"),
        F.max("bottom").alias("bottom_max"),
        F.expr("max(top) - min(top) AS top_jump"),
        F.expr(
            "min(if(top IS NULL, NULL, struct(-top, elem_id))).elem_id AS top_elem_id"
        ),
    )


def assign_frames(beam_links: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Label each link with the id and size of its frame (connected component), identified by its lowest element id."""
    links = checkpoint(select_valid_links(beam_links))
    nodes = (
        _unpivot_link_ends(links)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("elem_id").alias("lowest"))
    )
    nodes = checkpoint(
        nodes.join(connected_components(links, "node_i", "node_j", slice_rows), "node")
    )
    frame_stats = nodes.groupBy("component").agg(
        F.min("lowest").alias("frame_id"),
        F.expr("sum(degree) DIV 2 AS frame_links"),
        F.count("*").alias("frame_nodes"),
        F.expr("count_if(degree = 1) AS free_ends"),
    )
    link_components = skew_aware_join(
        links.selectExpr("elem_id", "node_i AS node"),
        nodes.select("node", "component"),
        ["node"],
    )
    return skew_aware_join(link_components, frame_stats, ["component"]).select(
        "elem_id", "frame_id", "frame_links", "frame_nodes", "free_ends"
    )


def _add_pass_through_nodes(links: DataFrame) -> DataFrame:
    """Add ``head`` (node i) and ``tail`` (node j), each null unless that node has degree 2."""
    # Min and max capture both link ends at a degree-2 node, which avoids collecting the ends of high-degree nodes.
    link_end = F.struct("elem_id", "elem_end")
    nodes = (
        _unpivot_link_ends(links)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.array(F.min(link_end), F.max(link_end)).alias("ends"),
        )
    )
    pass_through_nodes = (
        nodes.filter("degree = 2")
        .select("node", F.inline("ends"))
        .groupBy("elem_id")
        .agg(
            F.expr("max(if(elem_end = 'i', node, NULL)) AS head"),
            F.expr("max(if(elem_end = 'j', node, NULL)) AS tail"),
        )
    )
    return links.join(pass_through_nodes, "elem_id", "left")


def assign_links_to_members(
    beam_links: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Assign each link a member and a sequence number within it. Members continue through degree-2 nodes.

    A member is identified by its lowest element id. Traversal starts at the end link with the lower id or, for a
    ring, at node i of its lowest element. ``forward`` is true if the traversal enters the link at node i.
    """
    links = checkpoint(_add_pass_through_nodes(select_valid_links(beam_links)))
    chains = order_chains(
        links.selectExpr("elem_id AS link", "head", "tail"), slice_rows
    )
    ordered_links = chains.withColumn(
        "backward", F.expr("NOT is_ring AND tail_link < head_link")
    ).selectExpr(
        "link AS elem_id",
        "chain AS member_id",
        "is_ring",
        "CASE WHEN is_ring THEN pmod(position - anchor, length) + 1"
        " WHEN backward THEN length - position ELSE position + 1 END AS link_no",
        "forward != backward AS forward",
    )
    return ordered_links.join(links.select("elem_id", "node_i", "node_j"), "elem_id")


def compute_member_envelope(
    beam_links: DataFrame, results: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compute the maximum top, bottom and shear reinforcement along each member."""
    maxima = envelope(
        results, ["elem_id"], ["as1ti", "as1tj", "as1bi", "as1bj", "asw1i", "asw1j"]
    )
    return (
        assign_links_to_members(beam_links, slice_rows)
        .join(maxima, "elem_id", "left")
        .groupBy("member_id")
        .agg(
            F.count("*").alias("link_count"),
            F.max("is_ring").alias("is_ring"),
            F.expr("max(greatest(as1ti, as1tj)) AS top_max"),
            F.expr("max(greatest(as1bi, as1bj)) AS bottom_max"),
            F.expr("max(greatest(asw1i, asw1j)) AS shear_max"),
        )
    )


def build_member_diagram(
    beam_links: DataFrame, results: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return each member's links, numbered in traversal order, with the top reinforcement envelope at entry and exit."""
    maxima = envelope(results, ["elem_id"], ["as1ti", "as1tj"])
    return (
        assign_links_to_members(beam_links, slice_rows)
        .join(maxima, "elem_id", "left")
        .selectExpr(
            "elem_id",
            "member_id",
            "link_no",
            "if(forward, node_i, node_j) AS entry_node",
            "if(forward, node_j, node_i) AS exit_node",
            "if(forward, as1ti, as1tj) AS top_entry",
            "if(forward, as1tj, as1ti) AS top_exit",
        )
    )
