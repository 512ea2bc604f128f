"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.grouping import with_group_aggregates
from loanloom.llm.workspace import Workspace


def connected_components(pairs_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node in its component.

    Roots have no row of their own. The edge count never grows, long chains shrink
    geometrically, and the edges of a high-degree node are distributed across many tasks.
    """
    endpoints_df = pairs_df.toDF("a", "b").filter("a <> b")
    edges_df = endpoints_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    edges_df = workspace.store(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = workspace.store(_small_star(workspace.store(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (node, root)"
    )
    larger_neighbours_df = _with_min_neighbour(bidirectional_df).filter("root > node")
    return larger_neighbours_df.selectExpr(
        "root AS node", "least(node, least_neighbour) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_df = _with_min_neighbour(edges_df).selectExpr(
        "if(root = least_neighbour, node, root) AS node", "least_neighbour AS root"
    )
    return relinked_df.distinct()


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, ["node"], "root", {"least_neighbour": F.col("root")}
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    nodes_df = edges_df.selectExpr("posexplode(array(root, node)) AS (has_root, id)")
    degrees_df = nodes_df.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees_df.filter("has_root = 1 AND n > 1").count() == 0
