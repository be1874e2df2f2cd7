"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.operators.joins import skew_safe_join
from loanlab.workspace import materialize_to_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node. Root nodes are omitted.

    ``edge_list`` has two node columns. A node's parent is the smallest of its smaller neighbours. Each iteration
    redirects the parent edge to the grandparent (pointer jumping) and reattaches the node's other smaller neighbours
    to the parent, until the graph is a star forest. Path lengths halve in each iteration, the edge count never grows,
    and the edges of a high-degree node are never collected in a single task.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    ).filter("high > low")
    edges = materialize_to_parquet(edges.distinct())
    while not _is_star_forest(edges):
        parents = materialize_to_parquet(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        with_grandparents = skew_safe_join(
            parents, parents.toDF("parent", "grandparent"), ["parent"], "left"
        )
        non_parent_edges = skew_safe_join(edges, parents, ["high"]).filter(
            "low != parent"
        )
        edges = materialize_to_parquet(
            with_grandparents.select(
                "high", F.ifnull("grandparent", "parent").alias("low")
            )
            .union(non_parent_edges.select("low", "parent"))
            .distinct()
        )
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == 0).alias("has_parent"), F.count("*").alias("links")
    )
    return nodes.filter("has_parent and links > 1").count() == 0
