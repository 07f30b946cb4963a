"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

An edge is a row with the columns ``low`` and ``high``, of any orderable type, where ``low`` is the smaller node.
Each node's edges are salted to handle skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fevercast.llm.staging import stage
from fevercast.operators.keys import with_key_aggregates


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("low", "high"), ("high", "low")]
    return edges.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.col(src).alias("node"), F.col(dst).alias("to"))
                    for src, dst in directions
                ]
            )
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_key_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        ["to"],
        smallest=(F.min, F.least("node", "to")),
    )
    return edges_with_min.filter(F.col("to") > F.col("node")).select(
        F.col("smallest").alias("low"), F.col("to").alias("high")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_key_aggregates(
        edges, ["high"], ["low"], smallest=(F.min, F.col("low"))
    )
    endpoint = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        F.col("smallest").alias("low"), endpoint.alias("high")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    is_inner = (F.count("*") > 1) & F.bool_or(F.col("to") < F.col("node"))
    return nodes.agg(is_inner.alias("is_inner")).filter("is_inner").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. These root nodes get no row."""
    edges = stage(edges.select("low", "high"))
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
