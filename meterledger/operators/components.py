"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a ``source``/``target`` edge to another node.

    A component is identified by one of its nodes. At each level every node is contracted into its
    minimum neighbour, until no edges remain. The first level compares node ids and later levels
    compare their hashes, which shrinks even a path graph by a constant factor, so the number of
    levels is logarithmic. Each level is materialized; adjacency lists are never collected.
    """
    levels = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        representatives = _find_min_neighbours(edges, len(levels))
        levels.append(representatives)
        edges = _deduplicate_edges(
            edges.join(representatives.toDF("source", "source_hub"), "source")
            .join(representatives.toDF("target", "target_hub"), "target")
            .select(
                F.col("source_hub").alias("source"), F.col("target_hub").alias("target")
            )
        )

    components = (levels.pop() if levels else edges).toDF("node", "component")
    for representatives in reversed(levels):
        joined = representatives.join(
            components.toDF("hub", "component"), "hub", "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "hub").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return materialize(
        edges.where(F.col("source") != F.col("target")).select(*endpoints).distinct(),
        "links",
    )


def _find_min_neighbours(edges: DataFrame, level: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(level), node_col) if level else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(sort_key("source"), sort_key("target")).alias("candidate"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("candidate")["node"].alias("hub")), "hubs"
    )
