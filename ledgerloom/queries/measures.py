"""Degree, component, shortest path and centrality queries on the address graph."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.graph import components, digraph, hyperball, pagerank, paths, reports
from ledgerloom.graph.digraph import Digraph
from ledgerloom.operators.transfers import (
    PAIR_COLUMNS,
    YEAR_COLUMN,
    aggregate_address_pairs,
    explode_by_year,
)
from ledgerloom.plans.snapshots import extract_top_subgraph, measure_snapshot
from ledgerloom.queries.snapshots import stored_snapshot
from ledgerloom.queries.transfers import CENTRALITY_YEAR, SNAPSHOT_YEAR, read_transfers
from ledgerloom.sources.scratch import releases_its_steps
from ledgerloom.sources.warehouse import Warehouse


def _load_graph(spark: SparkSession, data_dir: str, year: int | None = None) -> Digraph:
    return Digraph.of(read_transfers(spark, data_dir, year))


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-degree and out-degree centrality per address over the full history."""
    nodes = digraph.compute_degrees(
        aggregate_address_pairs(read_transfers(spark, data_dir))
    )
    return digraph.add_degree_centralities(nodes).select(
        "address",
        "in_degree",
        "out_degree",
        "in_centrality",
        "out_centrality",
        "sent_transfers",
    )


def yearly_graph_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graph size, average degree, density and average value for each year."""
    pairs = aggregate_address_pairs(
        explode_by_year(read_transfers(spark, data_dir)), [YEAR_COLUMN]
    )
    return digraph.graph_measures(
        digraph.compute_degrees(pairs, [YEAR_COLUMN]), [YEAR_COLUMN]
    )


@releases_its_steps
def graph_top_addresses(
    spark: SparkSession, data_dir: str, year: int = CENTRALITY_YEAR
) -> DataFrame:
    """Return a year's top five addresses by in-degree, out-degree and estimated betweenness."""
    return reports.top_addresses(_load_graph(spark, data_dir, year))


@releases_its_steps
def graph_measures_report(
    spark: SparkSession, data_dir: str, year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Report a year's graph size, degree, density, average values and path length.

    Path length is estimated within the largest strongly connected component.
    """
    return reports.measures_report(_load_graph(spark, data_dir, year))


def stored_snapshot_measures(
    spark: SparkSession, data_dir: str, year: int = CENTRALITY_YEAR
) -> DataFrame:
    """Compute four exact centralities per node using only a year's stored snapshot.

    Also flags the nodes in the largest strongly connected component.
    """
    snapshot = stored_snapshot(spark, data_dir, year)
    return measure_snapshot(snapshot, Warehouse.in_scratch(spark).reports)


def graph_top_subgraph(
    spark: SparkSession, data_dir: str, year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Return the edges among a year's top 100 addresses by in-degree, for visualization."""
    transfers = read_transfers(spark, data_dir, year)
    return extract_top_subgraph(transfers, Warehouse.in_scratch(spark).reports)


@releases_its_steps
def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the full-history graph."""
    return components.strong_components(_load_graph(spark, data_dir))


@releases_its_steps
def largest_component_subgraph(
    spark: SparkSession, data_dir: str, year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Return the edges of a year's largest strongly connected component."""
    graph = _load_graph(spark, data_dir, year)
    component_nodes = components.largest_component(graph).rows
    component_edges = digraph.join_node_attribute(
        graph.pairs, component_nodes, "node", "src", "dst"
    )
    return component_edges.select(*PAIR_COLUMNS, "transfer_count")


@releases_its_steps
def hop_distances_from_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop distances from the top five addresses by out-degree to all reachable nodes."""
    graph = _load_graph(spark, data_dir)
    top_senders = digraph.get_top_nodes(
        graph.nodes, "out_degree", reports.TOP_ADDRESSES
    )
    return paths.hop_distances(graph, top_senders)


@releases_its_steps
def average_path_length(
    spark: SparkSession, data_dir: str, year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Compute the exact mean shortest path length in a year's largest strong component."""
    return paths.core_path_length(_load_graph(spark, data_dir, year)).drop("component")


@releases_its_steps
def closeness_centrality(
    spark: SparkSession, data_dir: str, year: int = CENTRALITY_YEAR
) -> DataFrame:
    """Compute exact closeness centrality per address for a year, using incoming distances."""
    return paths.closeness(_load_graph(spark, data_dir, year))


@releases_its_steps
def betweenness_centrality(
    spark: SparkSession, data_dir: str, year: int = CENTRALITY_YEAR
) -> DataFrame:
    """Compute exact betweenness centrality per address for a year, to identify intermediaries."""
    return paths.betweenness(_load_graph(spark, data_dir, year))


@releases_its_steps
def approx_path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean shortest path length in the full-history graph's largest strong component."""
    return paths.core_path_length(
        _load_graph(spark, data_dir), paths.DISTANCE_SAMPLE
    ).drop("total_hops")


@releases_its_steps
def approx_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate closeness centrality per address in the full-history graph."""
    return hyperball.closeness(_load_graph(spark, data_dir))


@releases_its_steps
def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality per address in the full-history graph."""
    return paths.betweenness(_load_graph(spark, data_dir), paths.BETWEENNESS_SAMPLE)


@releases_its_steps
def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency-weighted PageRank per address over the full history."""
    return pagerank.pagerank(read_transfers(spark, data_dir))
