"""Queries for the labelled address-to-address edge table and its intermediate stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import edges, spending, tracing
from ledgerloom.plans import derived, nightly, relabel
from ledgerloom.plans.snapshots import SnapshotStore
from ledgerloom.sources.scratch import materialize, releases_its_steps
from ledgerloom.sources.warehouse import Warehouse

FIRST_BATCH_END_DATE = "2022-12-21"


def _read_edge_sources(warehouse: Warehouse) -> list[DataFrame]:
    return [table.read() for table in warehouse.ledger_tables()]


def edge_base_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge table from inputs, outputs, labels and block times, and read it back."""
    warehouse = Warehouse(spark, data_dir).working_copy(empty=["transfers"])
    derived.build_ledger_edges(warehouse)
    return warehouse.transfers.read()


def responses_to_edge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate all pending node responses and return the refreshed edge table."""
    table_names = ["blocks", "transactions", "inputs", "outputs"]
    warehouse = Warehouse(spark, data_dir).working_copy(
        table_names, empty=["transfers"]
    )
    nightly.refresh_edges(warehouse)
    return warehouse.transfers.read()


def edge_base_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ledger's edges into the edge table in two overlapping batches and return it."""
    warehouse = Warehouse(spark, data_dir).working_copy(["transfers"])
    new_edges = materialize(edges.build_edges(*_read_edge_sources(warehouse)))
    first_batch = new_edges.filter(
        F.col("date") < F.lit(FIRST_BATCH_END_DATE).cast("timestamp_ntz")
    )
    for batch in (first_batch, new_edges):
        derived.merge_edges(warehouse.transfers, batch)
    return warehouse.transfers.read()


def relabel_edge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the edge table and its snapshots from the label list and return the table."""
    warehouse = Warehouse(spark, data_dir).working_copy(
        ["transfers"], empty=["unlabelled_payments"]
    )
    snapshots = SnapshotStore(spark, warehouse.snapshots)
    snapshots.build_all_years(Warehouse(spark, data_dir).transfers.read())
    tables = warehouse.transfers, warehouse.unlabelled_payments
    relabel.relabel_edges(warehouse.labels.read(), *tables, snapshots)
    return warehouse.transfers.read()


def edge_base_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inputs dropped at each stage of the edge build."""
    return edges.compute_edge_attrition(*_read_edge_sources(Warehouse(spark, data_dir)))


def labelled_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outputs paid to an address on the label list."""
    warehouse = Warehouse(spark, data_dir)
    return edges.filter_labelled_outputs(
        warehouse.outputs.read(), warehouse.labels.read()
    )


def inputs_with_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inputs spent from an address on the label list, with that address and the amount."""
    warehouse = Warehouse(spark, data_dir)
    tables = warehouse.inputs.read(), warehouse.outputs.read(), warehouse.labels.read()
    return edges.join_input_senders(*tables)


def address_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with multiple labels, which fan out edges, and their output counts."""
    warehouse = Warehouse(spark, data_dir)
    return edges.find_label_conflicts(warehouse.labels.read(), warehouse.outputs.read())


def address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the received, spent and unspent totals for each address."""
    warehouse = Warehouse(spark, data_dir)
    return edges.compute_address_balances(
        warehouse.outputs.read(), warehouse.inputs.read()
    )


def transaction_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input and output totals per spending transaction, and the fee if both are complete."""
    warehouse = Warehouse(spark, data_dir)
    return spending.compute_transaction_fees(
        warehouse.inputs.read(), warehouse.outputs.read()
    )


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's cluster and cluster label, assuming common input ownership."""
    warehouse = Warehouse(spark, data_dir)
    tables = warehouse.inputs.read(), warehouse.outputs.read(), warehouse.labels.read()
    return spending.cluster_addresses(*tables)


@releases_its_steps
def trace_mixer_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every output with the fraction of its value traceable to a mixer, at any depth."""
    warehouse = Warehouse(spark, data_dir)
    return tracing.trace_funds(
        warehouse.inputs.read(), warehouse.outputs.read(), warehouse.labels.read()
    )
