"""Directed graphs represented as a node table ``(id)`` and an edge table ``(src, dst)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.plans.skew import lookup_join


def induced_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges with both endpoints in the distinct ``nodes``, keeping duplicates and loops."""
    filtered = edges
    for endpoint in ("src", "dst"):
        filtered = lookup_join(
            filtered,
            nodes.selectExpr(f"id AS {endpoint}"),
            endpoint,
            "left_semi",
            like=edges,
        )
    return filtered.select("src", "dst")


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``out_degree`` for every node with an outgoing edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))


def sinks(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes with no outgoing edges."""
    return nodes.join(
        edges.select(F.col("src").alias("id")).distinct(), "id", "left_anti"
    )
