"""Tests for graph snapshot contents, indexing and storage."""

import pytest

from ledgerloom.graph.histograms import degree_histogram, weight_histogram
from ledgerloom.graph.snapshot import has_non_finite_feature
from ledgerloom.plans import derived
from ledgerloom.sources.literals import create_dataframe
from tests.support import (
    assert_same_rows,
    make_transfers_df,
)


def test_snapshot_build_resumes_from_existing_edge_table(spark, ledger):
    ledger.transfers.replace(make_transfers_df(spark, [("p", "q")]))
    assert (
        derived.build_edges_and_snapshot(ledger, 2013, resume=True).nodes.count() == 2
    )


@pytest.mark.parametrize(
    ("degrees", "filled"),
    [([1, 1], {48: 2}), ([1, 2, 8, 64, 128], {0: 1, 7: 1, 21: 1, 42: 1, 48: 1})],
)
def test_degree_histogram_bins_include_lower_bound(spark, degrees, filled):
    edges = [
        (sender, "x") for sender, degree in enumerate(degrees) for _ in range(degree)
    ]
    bins = degree_histogram(make_transfers_df(spark, edges)).collect()
    assert len(bins) == 49
    assert {row.bin: row.node_count for row in bins if row.node_count} == filled


def test_equal_weights_fall_in_middle_bin(spark):
    weights_df = create_dataframe(
        spark, [(1.1, 2), (1.1, 3)], "weight DOUBLE, transfer_count BIGINT"
    )
    assert_same_rows(
        weight_histogram(weights_df).filter("edge_count > 0"), [(25, 1.1, 1.12, 5)]
    )


def test_detects_non_finite_features(spark):
    rows = [(1.0, 0.0), (float("nan"), 0.0), (1.0, float("inf")), (float("-inf"), 1.0)]
    nodes_df = create_dataframe(
        spark, rows, "incoming_value DOUBLE, outgoing_value DOUBLE"
    )
    assert nodes_df.filter(has_non_finite_feature()).count() == 3
