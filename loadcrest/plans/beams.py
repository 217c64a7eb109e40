"""Jobs that process the beam mesh in a dataset's beam_links."""

from pyspark.sql import DataFrame, SparkSession

from loadcrest.operators import beams
from loadcrest.sources.tables import read_beam_links, read_results


def beam_node_envelope(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate beam end envelopes by node: the required reinforcement and the difference between adjacent beams."""
    return beams.compute_node_envelope(
        read_beam_links(spark, source), read_results(spark, source)
    )


def beam_frames(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components (frames) of the mesh to detect disconnected parts."""
    return beams.assign_frames(read_beam_links(spark, source))


def beam_member_envelope(spark: SparkSession, source: str) -> DataFrame:
    """Group beam elements into members between joints, and compute each member's reinforcement envelope."""
    return beams.compute_member_envelope(
        read_beam_links(spark, source), read_results(spark, source)
    )


def beam_member_diagram(spark: SparkSession, source: str) -> DataFrame:
    """Order each member's elements from end to end to build its top reinforcement envelope diagram."""
    return beams.build_member_diagram(
        read_beam_links(spark, source), read_results(spark, source)
    )
