"""Connected components of an undirected graph by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
takes a logarithmic number of steps even on chains and never increases the edge count. A node's
neighbors are only aggregated or joined, never collected into a list, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_dimension
from ledgerloom.sources.scratch import MaterializedResult, materialize_with_metrics


def connected_components(edges: DataFrame) -> MaterializedResult:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    Roots themselves have no row. Self-loops, duplicates and edges with a null endpoint are ignored.
    """
    src, dst = (F.col(name) for name in edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    current = materialize_with_metrics(oriented_edges.distinct())
    while current.count and not _is_star_forest(current.rows):
        previous = current
        current = materialize_with_metrics(_small_star(_large_star(current.rows)))
        previous.discard()
    return current


def with_component_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``; an isolated node is its own root."""
    return join_dimension(df, components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "root")
    joined = join_dimension(edges, min_neighbors, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum of those neighbors."""
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_dimension(edges, _min_neighbors(edges), "node")
    return joined.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, upper)")
    is_unconverged = F.bool_or("upper") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )
