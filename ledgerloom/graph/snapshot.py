"""Graph snapshots: indexed nodes with features, decay-weighted edges and a label mapping.

These operators take transfers with a ``snapshot_year`` and process each year independently.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.time import decay_weight
from ledgerloom.graph.digraph import Digraph, join_node_attribute, compute_degrees
from ledgerloom.operators import transfers as ops
from ledgerloom.operators.joins import build_key_hasher, join_dimension, align_by_key
from ledgerloom.operators.ordering import with_random_index
from ledgerloom.operators.transfers import FEATURE_COLUMNS, PAIR_COLUMNS, YEAR_COLUMN
from ledgerloom.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from ledgerloom.sources.scratch import materialize

SCHEMAS = {
    "nodes": build_schema(
        address=TEXT,
        node_index=LONG,
        label=TEXT,
        label_code=INT,
        incoming_value=DOUBLE,
        outgoing_value=DOUBLE,
        out_weight=DOUBLE,
        snapshot_year=INT,
    ),
    "edges": build_schema(
        txid=TEXT,
        from_address=TEXT,
        to_address=TEXT,
        src_index=LONG,
        dst_index=LONG,
        weight=DOUBLE,
        snapshot_year=INT,
    ),
    "labels": build_schema(label_code=INT, label=TEXT, snapshot_year=INT),
}


@dataclass(frozen=True)
class Snapshot:
    """The three tables of a snapshot, with the columns in ``SCHEMAS``."""

    nodes: DataFrame
    edges: DataFrame
    labels: DataFrame

    def transfers(self) -> DataFrame:
        """Return the edges as transfers, with ``value`` set to 0 as values are stored per node."""
        return self.edges.withColumn("value", F.lit(0.0))

    def digraph(self) -> Digraph:
        """Build the simple directed graph for one period, reusing the stored node indices."""
        pairs = materialize(ops.aggregate_address_pairs(self.transfers()))
        stored_nodes = self.nodes.selectExpr(
            "address", "node_index node", "outgoing_value sent_value"
        )
        return Digraph.over(
            pairs,
            compute_degrees(pairs).drop("sent_value").join(stored_nodes, "address"),
        )


def build_snapshot_labels(yearly_transfers: DataFrame) -> DataFrame:
    """Build one label encoding for senders and receivers, so codes are consistent on both sides."""
    codes = ops.compute_label_codes(yearly_transfers, [YEAR_COLUMN]).withColumnRenamed(
        "joint_code", "label_code"
    )
    return codes.select(*SCHEMAS["labels"].names)


def build_snapshot_nodes(
    transfers_with_age: DataFrame, labels: DataFrame, decay_rate: float
) -> DataFrame:
    """Build one node per address with its index, label, value totals and decayed outgoing weight."""
    out_weight = decay_weight(F.col("age_days"), decay_rate)
    totals = materialize(
        ops.address_totals(transfers_with_age, [YEAR_COLUMN], out_weight=out_weight)
    )
    indexed = with_random_index(totals, "address", "node_index", [YEAR_COLUMN])
    return join_dimension(indexed, labels, ["label", YEAR_COLUMN]).select(
        *SCHEMAS["nodes"].names
    )


def build_snapshot_edges(
    transfers_with_age: DataFrame, nodes: DataFrame, decay_rate: float
) -> DataFrame:
    """Build one edge per transfer; parallel edges all carry their pair's total weight.

    Indices are looked up once per pair, so the transfers themselves go through a single join.
    Hashed addresses serve as the join keys, and every address must be present in ``nodes``.
    """
    hash_key = build_key_hasher(nodes.select("address"))
    hashed_transfers = transfers_with_age.withColumns(
        {endpoint: hash_key(endpoint) for endpoint in PAIR_COLUMNS}
    )
    pairs = ops.compute_pair_weights(
        hashed_transfers, decay_rate, [YEAR_COLUMN]
    ).select(YEAR_COLUMN, *PAIR_COLUMNS, "weight")
    hashed_nodes = nodes.withColumn("address", hash_key("address"))
    indexed = join_node_attribute(
        pairs, hashed_nodes, "node_index", "src_index", "dst_index", [YEAR_COLUMN]
    )
    indexed = indexed.withColumnsRenamed(
        {name: f"_{name}" for name in (*PAIR_COLUMNS, YEAR_COLUMN)}
    )
    join_condition = [
        *(hash_key(endpoint) == F.col(f"_{endpoint}") for endpoint in PAIR_COLUMNS),
        F.expr(f"{YEAR_COLUMN} = _{YEAR_COLUMN}"),
    ]
    return join_dimension(transfers_with_age, indexed, join_condition).select(
        *SCHEMAS["edges"].names
    )


def has_non_finite_feature() -> Column:
    """Return whether a node has a NaN or infinite feature. Spark orders NaN above infinity."""
    return F.greatest(*map(F.abs, FEATURE_COLUMNS)) >= float("inf")


def summarize_snapshot(snapshot: Snapshot) -> DataFrame:
    """Summarize one year's snapshot in a single row: sizes, ranges and non-finite features."""
    out_degrees = snapshot.edges.groupBy(F.col("src_index").alias("node_index")).count()
    nodes = snapshot.nodes.join(out_degrees, "node_index", "left").fillna(0, ["count"])
    node_stats = nodes.agg(
        F.count("*").alias("node_count"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("edge_count"),
        F.min(F.least(*FEATURE_COLUMNS)).alias("min_feature"),
        F.max(F.greatest(*FEATURE_COLUMNS)).alias("max_feature"),
        F.count_distinct("label_code").alias("label_count"),
        F.min("count").alias("min_out_degree"),
        F.max("count").alias("max_out_degree"),
        F.count_if(has_non_finite_feature()).alias("non_finite_nodes"),
    )
    edge_stats = snapshot.edges.agg(
        F.min(F.least("src_index", "dst_index")).alias("min_node_index"),
        F.max(F.greatest("src_index", "dst_index")).alias("max_node_index"),
    )
    return align_by_key([node_stats, edge_stats])


def count_node_labels(transfers: DataFrame) -> DataFrame:
    """Count addresses by their maximum label, and include each label's code."""
    counts = (
        ops.address_totals(transfers)
        .groupBy("label")
        .agg(F.count("*").alias("node_count"))
    )
    codes = ops.compute_label_codes(transfers).select(
        "label", F.col("joint_code").alias("label_code")
    )
    return codes.join(counts, "label")


def lookup_address_labels(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Look up each requested address's label in one year's snapshot, dropping unknown addresses."""
    requested_addresses = requests.select(
        "request_id", F.posexplode("addresses").alias("list_position", "address")
    )
    with_codes = join_dimension(
        requested_addresses, snapshot.nodes.select("address", "label_code"), "address"
    )
    with_labels = join_dimension(
        with_codes, snapshot.labels.select("label_code", "label"), "label_code"
    )
    return with_labels.select("request_id", "list_position", "address", "label")
