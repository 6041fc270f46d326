"""Test graph components, distances and centralities against brute-force references."""

import logging
import random
import tracemalloc
from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.graph import blocks, pagerank
from ledgerloom.graph.digraph import Digraph, add_degree_centralities
from ledgerloom.graph.undirected import connected_components
from ledgerloom.queries import measures
from ledgerloom.queries.transfers_sql import year_transfers_sql
from ledgerloom.sources import scratch
from ledgerloom.sources.literals import create_dataframe
from tests.brute_force import BruteForceGraph
from tests.support import assert_same_rows, run_in_parallel, run_sql, make_transfers_df


def _make_complex_graph():
    """Build a dense subgraph of over 64 nodes, two downstream cycles, a diamond and self-loops."""
    randrange = random.Random(1).randrange
    edges = [(f"n{randrange(90)}", f"n{randrange(90)}") for _ in range(330)]
    edges += [
        ("n1", "a"),
        ("a", "b"),
        ("b", "a"),
        ("b", "c"),
        ("c", "d"),
        ("d", "e"),
        ("e", "c"),
    ]
    edges += [
        ("s", "l"),
        ("s", "r"),
        ("l", "n2"),
        ("r", "n2"),
        ("s", "l"),
        ("z", "z"),
        ("a", "a"),
    ]
    return edges


@pytest.fixture(scope="module")
def tangle(spark):
    return Digraph.of(make_transfers_df(spark, _make_complex_graph())), BruteForceGraph(
        _make_complex_graph()
    )


@pytest.fixture
def steps(monkeypatch):
    """Return a list that records the path of each table written to scratch storage."""
    written_paths = []
    original_write = scratch.write_measured

    def record_write(rows, folder, **metrics):
        written_paths.append(folder)
        return original_write(rows, folder, **metrics)

    monkeypatch.setattr(scratch, "write_measured", record_write)
    return written_paths


def _load_sample_graph(sample_dir, transfers="address_transfers"):
    edges = run_sql(f"SELECT from_address, to_address FROM {transfers}", sample_dir)
    return BruteForceGraph(zip(*edges.to_pydict().values()))


@pytest.fixture(scope="module")
def whole_history(sample_dir):
    return _load_sample_graph(sample_dir)


def _measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hub_edges_are_partitioned_evenly(spark):
    edges = spark.range(1, 8_001).selectExpr("stack(2, 0L, id, id, 0L) AS (src, dst)")
    partition_sizes = [
        row["count"]
        for row in blocks._partition_endpoints(edges, 8)
        .groupBy("home")
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) <= 2_000 + 2 * 8


def test_top_addresses_and_betweenness_match_brute_force(spark, sample_dir):
    graph = _load_sample_graph(sample_dir, year_transfers_sql(2022))
    betweenness = graph.betweenness()
    assert_same_rows(measures.betweenness_centrality(spark, sample_dir), betweenness)

    degree_centralities = [
        (graph.adjacency.sum(axis) / (len(graph.nodes) - 1)).tolist() for axis in (0, 1)
    ]
    scores_by_metric = [
        zip(graph.nodes, degree_centralities[0]),
        zip(graph.nodes, degree_centralities[1]),
        betweenness,
    ]
    rankings = [
        sorted(scores, key=lambda row: (-row[1], row[0])) for scores in scores_by_metric
    ]
    expected = [(rank, *a, *b, *c) for rank, a, b, c in zip(range(1, 6), *rankings)]
    assert_same_rows(measures.graph_top_addresses(spark, sample_dir), expected)


def test_measures_report_matches_brute_force(spark, sample_dir):
    graph = _load_sample_graph(sample_dir, year_transfers_sql(2013))
    num_nodes = len(graph.nodes)
    num_edges = int(graph.adjacency.sum())
    total_value = run_sql(
        f"SELECT sum(value::DOUBLE) FROM {year_transfers_sql(2013)}", sample_dir
    )[0][0].as_py()
    _, core_size, _, path_length = graph.core_path_length()
    averages = [
        num_edges / num_nodes,
        num_edges / num_nodes,
        num_edges / num_nodes / (num_nodes - 1),
        *[total_value / num_nodes] * 2,
    ]
    expected = (num_nodes, num_edges, *averages, core_size, path_length)
    assert_same_rows(measures.graph_measures_report(spark, sample_dir), [expected])


def test_snapshot_measures_use_stored_node_indexes(spark, awkward_dir, empty_dir):
    data_dirs = [awkward_dir, empty_dir]
    query = measures.stored_snapshot_measures
    rows, empty_result = run_in_parallel(
        lambda data_dir: query(spark, data_dir).collect(), data_dirs
    )
    graph = _load_sample_graph(awkward_dir, year_transfers_sql(2022))
    degree_centralities = [
        (graph.adjacency.sum(axis) / (len(graph.nodes) - 1)).tolist() for axis in (0, 1)
    ]
    scores = [
        [row[-1] for row in metric_rows]
        for metric_rows in (graph.closeness(), graph.betweenness())
    ]
    core_mask = graph.together[graph.nodes.index(graph.core_path_length()[0])].tolist()
    assert_same_rows(
        [(row[0], *row[3:]) for row in rows],
        zip(graph.nodes, *degree_centralities, *scores, core_mask),
    )
    assert (
        sorted(row.node_index for row in rows) == list(range(len(rows)))
        and empty_result == []
    )


def _assert_betweenness_within_bounds(estimates, exact):
    for address, score in exact.items():
        assert abs(estimates[address] - score) <= (0.01 + 0.1 * score if score else 0)
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.15)


def _stored(spark, edges, data_dir):
    make_transfers_df(spark, edges).write.parquet(
        str(data_dir / "address_transfers.parquet")
    )
    return str(data_dir)


def _make_bidirectional_tree(num_nodes):
    """Return an unbalanced tree's edges, subtree sizes and each node's total distance to all others."""
    rng = random.Random(num_nodes)
    parents = [0] + [int(node * rng.random() ** 6) for node in range(1, num_nodes - 8)]
    parents += range(num_nodes - 9, num_nodes - 1)
    subtree_sizes = [1] * num_nodes
    for node in reversed(range(1, num_nodes)):
        subtree_sizes[parents[node]] += subtree_sizes[node]
    distance_sums = [sum(subtree_sizes[1:])]
    for node in range(1, num_nodes):
        distance_sums.append(
            distance_sums[parents[node]] + num_nodes - 2 * subtree_sizes[node]
        )
    edges = list(enumerate(parents))[1:]
    return (
        edges + [(parent, node) for node, parent in edges],
        subtree_sizes,
        distance_sums,
    )


def test_approx_closeness_within_tolerance_when_senders_far_exceed_sketch_bits(
    spark, tmp_path
):
    edges, _, distance_sums = _make_bidirectional_tree(num_nodes := 20_000)
    data_dir = _stored(spark, [*edges, ("unreached", "end")], tmp_path)
    estimates = dict(measures.approx_closeness(spark, data_dir).collect())
    exact = (num_nodes - 1) ** 2 / (num_nodes + 1) / np.array(distance_sums)
    errors = np.abs([estimates[str(node)] for node in range(num_nodes)] - exact)
    assert np.mean(errors <= 0.01 + 0.1 * exact) >= 0.95 and errors.min() > 0
    assert estimates["unreached"] == 0 and 0 <= estimates["end"] < 0.001


def test_approx_path_length_within_tolerance_across_node_relabelings(spark, tmp_path):
    edges, _, distance_sums = _make_bidirectional_tree(num_nodes := 5_000)

    def estimate_path_length(trial):
        relabeled_edges = [(f"{trial}-{src}", f"{trial}-{dst}") for src, dst in edges]
        query = measures.approx_path_length if trial else measures.graph_measures_report
        return (
            query(spark, _stored(spark, relabeled_edges, tmp_path / str(trial)))
            .first()
            .avg_path_length
        )

    exact = sum(distance_sums) / num_nodes / (num_nodes - 1)
    estimates = run_in_parallel(estimate_path_length, range(11))
    assert (
        estimates == pytest.approx([exact] * 11, rel=0.05) and len(set(estimates)) > 1
    )


def test_top_addresses_within_tolerance_when_graph_far_exceeds_sample_size(
    spark, tmp_path
):
    edges, subtree_sizes, _ = _make_bidirectional_tree(num_nodes := 3_000)
    path_counts = [
        (num_nodes - 1) ** 2 - (num_nodes - size) ** 2 for size in subtree_sizes
    ]
    for node, parent in edges[: num_nodes - 1]:
        path_counts[parent] -= subtree_sizes[node] ** 2
    exact = {
        str(node): count / (num_nodes - 1) / (num_nodes - 2)
        for node, count in enumerate(path_counts)
    }
    data_dir = _stored(spark, edges, tmp_path)
    rows = sorted(measures.graph_top_addresses(spark, data_dir, 2013).collect())
    for row in rows:
        score = exact.pop(row.betweenness_address)
        assert abs(row.betweenness_score - score) <= 0.01 + 0.1 * score
    assert 0.9 * max(exact.values()) - 0.01 <= rows[-1].betweenness_score


@pytest.mark.parametrize("rate", [0.01, 5.0], ids=["default", "weights that underflow"])
def test_pagerank_matches_linear_system_solution(spark, sample_dir, awkward_dir, rate):
    data_dir = sample_dir if rate == 0.01 else awkward_dir
    age_sql = "datesub('day', date, (SELECT max(date) FROM address_transfers))"
    transfers = run_sql(
        f"SELECT from_address, to_address, {age_sql} FROM address_transfers", data_dir
    )
    *endpoints, ages = (
        np.array(column.to_pylist(), object) for column in transfers.columns
    )
    addresses, (src, dst) = np.unique(endpoints, return_inverse=True)
    min_ages = np.full(len(addresses), np.inf)
    weights = np.zeros((len(addresses),) * 2)
    np.minimum.at(min_ages, src, ages := ages.astype(float))
    np.add.at(weights, (dst, src), np.exp(-rate * (ages - min_ages[src])))
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(addresses)) - 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(
        coefficients, np.full(len(addresses), 0.15 / len(addresses))
    )
    if rate == 0.01:
        result = measures.address_pagerank(spark, data_dir)
    else:
        result = pagerank.pagerank(measures.read_transfers(spark, data_dir), rate)
    assert_same_rows(result, zip(addresses, exact.tolist()))
    assert result.agg(F.sum("pagerank")).first()[0] == pytest.approx(1, abs=1e-12)


def test_pagerank_handles_empty_input(spark, empty_dir):
    assert measures.address_pagerank(spark, empty_dir).collect() == []


def test_undirected_components_match_brute_force(spark):
    randrange = random.Random(0).randrange
    edges = [(randrange(300), randrange(300)) for _ in range(170)]
    edges += [(999, n) for n in range(500, 700)] + [(n, n + 1) for n in range(400, 430)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result = connected_components(
        create_dataframe(spark, [*edges, (1, None)], "a long, b long")
    ).rows
    assert_same_rows(
        result,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )
