"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly halves
the length of every path and never increases the edge count. Only each node's minimum neighbour is needed, so the
neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.operators.skew import join_summary
from tidebook.sources.folders import IterativeMaterializer


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` with its `root`, the smallest node in its component.

    Root nodes and isolated nodes are omitted from the result.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    materializer = IterativeMaterializer()
    edges = materializer.store(edges.where(F.col("node") != F.col("root")).distinct())
    while not _has_converged(edges):
        edges = materializer.store(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", F.col("root").alias("neighbour"))
    backward = F.struct(F.col("root").alias("node"), F.col("node").alias("neighbour"))
    return edges.select(F.inline(F.array(forward, backward)))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one neighbour."""
    has_smaller = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller & (F.count("*") > 1)).alias("unsettled"))
    )
    return nodes.where("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = join_summary(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_summary(edges, min_neighbours, ["node"])
        .select(source_node, "smallest")
        .toDF("node", "root")
        .distinct()
    )
