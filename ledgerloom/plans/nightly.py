"""Multi-job pipelines: the nightly load with quality checks, and the edge table refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.heights import DEFAULT_END_HEIGHT, DEFAULT_START_HEIGHT
from ledgerloom.operators.joins import align_by_key
from ledgerloom.plans import checks, derived, live, loads
from ledgerloom.sources.node import Node
from ledgerloom.sources.warehouse import Warehouse


def run_nightly_pipeline(ledger: Warehouse, node: Node | None = None) -> DataFrame:
    """Load and check blocks and transactions, and return a single-row summary.

    Data comes from ``node`` if given, otherwise from stored responses. Each load is incremental,
    so the pipeline can be restarted after any job.
    """
    if node:
        live.load_blocks(ledger, node)
        live.load_transactions(ledger, node)
    else:
        loads.load_blocks(
            ledger, ledger.stats_responses.read(), ledger.tip_responses.read()
        )
        loads.load_transactions(ledger, ledger.block_responses.read())
    return check_ledger(ledger)


def refresh_edges(
    ledger: Warehouse, start: int = DEFAULT_START_HEIGHT, end: int = DEFAULT_END_HEIGHT
) -> int:
    """Run all four loads from stored responses, check references, and rebuild the edge table.

    Inputs and outputs are loaded for heights in ``[start, end)``. Returns the number of edges.
    The loads are idempotent, so the run can be restarted at any point.
    """
    loads.load_blocks(
        ledger, ledger.stats_responses.read(), ledger.tip_responses.read()
    )
    loads.load_transactions(ledger, ledger.block_responses.read())
    loads.load_inputs(ledger, ledger.tx_responses.read(), start, end)
    loads.load_outputs(ledger, ledger.tx_responses.read(), start, end)
    check_references(ledger)
    return derived.build_ledger_edges(ledger)


def check_references(ledger: Warehouse) -> None:
    """Report inputs that spend unknown transactions, and outputs without inputs."""
    inputs = ledger.inputs.read()
    transactions = ledger.transactions.read()
    checks.check_input_parents(inputs, transactions, ledger.reports)
    checks.check_outputs_have_inputs(
        ledger.outputs.read(), transactions, inputs, ledger.reports
    )


def check_ledger(ledger: Warehouse) -> DataFrame:
    """Check the stored block and transaction tables and return a single-row summary."""
    block_stats = checks.check_blocks(ledger.spark, ledger.blocks.path, ledger.reports)
    transaction_stats = checks.check_transactions(
        ledger.spark, ledger.transactions.path, ledger.reports
    )
    block_summary = block_stats.select(
        "block_count",
        "max_block_height",
        "duplicate_hashes",
        "missing_heights",
        "incomplete_blocks",
        F.col("passed").alias("blocks_passed"),
    )
    transaction_summary = transaction_stats.select(
        "transaction_count",
        "max_transaction_height",
        "unique_txids",
        "null_txids",
        "coinbase_count",
        "heights_without_coinbase",
    )
    return align_by_key([block_summary, transaction_summary])
