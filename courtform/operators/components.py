"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than its diameter,
and no step collects a node's adjacency list into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.operators.keyed import join_lookup
from courtform.session import snapshot


def connected_components(
    df: DataFrame, src: str, dst: str, within: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each group of the ``within`` columns is a separate graph.
    """
    oriented_edges = df.select(
        *within, F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = snapshot(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges, within):
        edges = snapshot(_small_star(_large_star(edges, within), within))
    return edges


def _find_min_neighbors(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    return edges.groupBy(*within, "node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbor, if it is smaller."""
    min_neighbors = _find_min_neighbors(edges, within).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbors, [*within, "root"])
    return joined.select(
        *within, "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    joined = join_lookup(edges, _find_min_neighbors(edges, within), [*within, "node"])
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        *within, node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame, within: Sequence[str]) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        *within, F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    nodes = endpoints.groupBy(*within, "end").agg(
        F.expr("max(has_root) = 1 AND count(*) > 1 AS open")
    )
    return nodes.filter("open").isEmpty()
