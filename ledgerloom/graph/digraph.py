"""The simple directed graph of a set of transfers, and metrics that require no traversal.

Nodes are the sender and receiver addresses. Edges are the distinct ordered pairs returned by
``aggregate_address_pairs``, including self-loops.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_dimension
from ledgerloom.operators.ordering import with_random_index, rank_top_n
from ledgerloom.operators.transfers import aggregate_address_pairs, explode_endpoints
from ledgerloom.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Digraph:
    """A graph prepared for traversal and materialized in scratch storage.

    ``nodes`` has the columns of ``compute_degrees`` and a zero-based ``node`` index in
    pseudo-random order. ``edges`` (src, dst) uses those indices and omits self-loops, which lie on
    no shortest path; ``fans_out`` is true if the source's out-degree exceeds the destination's
    in-degree. ``hub`` is the node that maximizes min(in-degree, out-degree), and ``sender_count``
    is the number of nodes with an outgoing edge.
    """

    pairs: DataFrame
    nodes: DataFrame
    edges: DataFrame
    node_count: int
    edge_count: int
    sender_count: int
    hub: int | None

    @classmethod
    def of(cls, transfers: DataFrame) -> "Digraph":
        """Build the graph of the given transfers."""
        pairs = materialize(aggregate_address_pairs(transfers))
        return cls.over(
            pairs, with_random_index(compute_degrees(pairs), "address", "node")
        )

    @classmethod
    def over(cls, pairs: DataFrame, indexed_nodes: DataFrame) -> "Digraph":
        """Build the graph from address pairs and their ``compute_degrees`` rows with a ``node`` index."""
        hub_node = F.max(F.struct(F.least("in_degree", "out_degree"), "node"))["node"]
        nodes = materialize_with_metrics(
            indexed_nodes,
            sender_count=F.count_if(F.col("out_degree") > 0),
            hub=hub_node,
        )
        endpoints = nodes.rows.withColumn(
            "end", F.struct("node", "in_degree", "out_degree")
        )
        non_loop_pairs = pairs.filter(F.col("from_address") != F.col("to_address"))
        joined = join_node_attribute(
            non_loop_pairs, endpoints, "end", "tail", "head"
        ).selectExpr(
            "tail.node AS src",
            "head.node AS dst",
            "tail.out_degree > head.in_degree AS fans_out",
        )
        edges = materialize_with_metrics(joined)
        return cls(
            pairs, nodes.rows, edges.rows, nodes.count, edges.count, **nodes.metrics
        )


def join_node_attribute(
    pairs: DataFrame,
    nodes: DataFrame,
    column: str,
    sender_alias: str,
    receiver_alias: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the subgraph induced by ``nodes``, with ``column`` joined onto both endpoints."""
    for endpoint, alias in (
        ("from_address", sender_alias),
        ("to_address", receiver_alias),
    ):
        lookup = nodes.select(
            *group_cols, F.col("address").alias(endpoint), F.col(column).alias(alias)
        )
        pairs = join_dimension(pairs, lookup, [endpoint, *group_cols]).select(
            *pairs.columns, alias
        )
    return pairs


def compute_degrees(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each address's in-degree, out-degree, and count and value of sent transfers."""
    contributions = {
        "in_degree": (0, 1),
        "out_degree": (1, 0),
        "sent_transfers": (F.col("transfer_count"), 0),
        "sent_value": (F.col("total_value"), 0.0),
    }
    endpoints = explode_endpoints(pairs, group_cols, **contributions)
    return endpoints.groupBy(*group_cols, "address").agg(
        *[F.sum(name).alias(name) for name in contributions]
    )


def add_degree_centralities(nodes: DataFrame) -> DataFrame:
    """Add in- and out-degree centrality, degree / (n - 1); a single-node graph scores 1."""
    other_node_count = nodes.agg(F.count("*") - 1).scalar()

    def normalize(degree_col: str) -> Column:
        return F.coalesce(F.try_divide(F.col(degree_col), other_node_count), F.lit(1.0))

    return nodes.withColumns(
        {
            "in_centrality": normalize("in_degree"),
            "out_centrality": normalize("out_degree"),
        }
    )


def graph_measures(nodes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute size, average degree, density and average value from ``compute_degrees`` output.

    An empty graph yields no row. Every edge and transferred amount has one sender and one receiver,
    so the incoming and outgoing averages are equal.
    """
    node_count = F.count("*")
    edge_count = F.sum("out_degree")
    metrics = nodes.groupBy(*group_cols).agg(
        F.sum("sent_transfers").alias("transfer_count"),
        node_count.alias("node_count"),
        edge_count.alias("edge_count"),
        F.avg("out_degree").alias("avg_degree"),
        F.when(node_count > 1, edge_count / node_count / (node_count - 1))
        .otherwise(0.0)
        .alias("density"),
        F.avg("sent_value").alias("avg_value"),
    )
    return metrics.filter(F.col("node_count") > 0)


def get_top_nodes(nodes: DataFrame, score_col: str, count: int) -> DataFrame:
    """Return the highest-scoring nodes with their rank in ``place``; the lower address wins ties."""
    return rank_top_n(nodes, count, F.desc(score_col), "address")
