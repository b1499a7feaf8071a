"""Compute connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the number of iterations is logarithmic in the longest path. Each node's minimum
neighbour is found by aggregation, so no task holds the adjacency list of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.joins import join_lookup
from spendlake.sources.scratch import checkpoint


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parent_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    )
    joined_df = join_lookup(edges_df, min_parent_df, ["parent"])
    return joined_df.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_parent_df = edges_df.groupBy("node").agg(F.min("parent").alias("least"))
    joined_df = edges_df.join(min_parent_df, "node")
    return joined_df.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints_df = edges_df.unpivot([], ["node", "parent"], "end", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count_if(F.col("end") == "node").alias("parents"), F.count("*").alias("edges")
    )
    return degrees_df.filter("parents > 0 AND edges > 1").isEmpty()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the minimum node in its component.

    Roots and isolated nodes have no row of their own in the result.
    """
    src, dst = pairs_df.columns
    oriented_df = pairs_df.select(F.greatest(src, dst), F.least(src, dst)).toDF(
        "node", "parent"
    )
    edges_df = checkpoint(oriented_df.filter("node > parent").distinct())
    while not _has_converged(edges_df):
        edges_df = checkpoint(_large_star(_small_star(edges_df).distinct()).distinct())
    return edges_df.withColumnRenamed("parent", "root")
