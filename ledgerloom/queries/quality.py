"""Data quality checks and profiling queries for the ledger tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import heights, quality
from ledgerloom.operators.ordering import get_last_rows
from ledgerloom.plans import checks
from ledgerloom.sources.warehouse import Warehouse


def _get_ledger_paths(warehouse: Warehouse) -> list[str]:
    return [table.path for table in warehouse.ledger_tables()]


def check_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row report of block count, duplicates, gaps, nulls and tx_count statistics."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    report = checks.check_blocks(spark, warehouse.blocks.path, warehouse.reports)
    return report.select(
        "block_count",
        "duplicate_hashes",
        "missing_heights",
        "null_hashes",
        "null_times",
        "null_tx_counts",
        "min_tx_count",
        "mean_tx_count",
        "max_tx_count",
        "passed",
    )


def check_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row report of transaction totals, distinct and null IDs, and coinbase checks."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    report = checks.check_transactions(
        spark, warehouse.transactions.path, warehouse.reports
    )
    return report.select(
        "block_count",
        "transaction_count",
        "unique_txids",
        "null_txids",
        "null_hashes",
        "coinbase_count",
        "heights_without_coinbase",
        "coinbase_consistent",
    )


def check_input_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent transactions referenced by inputs but missing from the transaction table."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    tables = warehouse.inputs.read(), warehouse.transactions.read()
    return checks.check_input_parents(*tables, warehouse.reports)


def check_outputs_have_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outputs of non-coinbase transactions that have no stored inputs."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    tables = (
        warehouse.outputs.read(),
        warehouse.transactions.read(),
        warehouse.inputs.read(),
    )
    return checks.check_outputs_have_inputs(*tables, warehouse.reports)


def summarize_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the five datasets: type, row and null counts, and statistics."""
    return checks.summarize_datasets(
        spark, _get_ledger_paths(Warehouse(spark, data_dir))
    )


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five datasets' non-numeric columns: non-null count, distinct count and mode."""
    return checks.describe_text_columns(
        spark, _get_ledger_paths(Warehouse(spark, data_dir))
    )


def check_edge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each edge table column: type, null count and exact descriptive statistics."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return checks.check_edge_table(warehouse.transfers.read(), warehouse.reports)


def duplicate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate block hashes in the block table."""
    return quality.duplicate_blocks(Warehouse(spark, data_dir).blocks.read())


def block_height_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find height ranges missing from the block table."""
    return heights.find_height_gaps(Warehouse(spark, data_dir).blocks.read())


def blocks_without_coinbase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heights whose stored transactions include no coinbase."""
    status = quality.height_status(Warehouse(spark, data_dir).transactions.read())
    return quality.heights_without_coinbase(status)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transaction rows with a duplicate txid."""
    return quality.find_duplicate_transactions(
        Warehouse(spark, data_dir).transactions.read()
    )


def transaction_height_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that transaction heights are contiguous and the block count matches their range."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return checks.check_height_continuity(
        warehouse.transactions.read(), warehouse.reports
    )


def transaction_height_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find height ranges missing from the transaction table, for use in a backfill."""
    return heights.find_height_gaps(Warehouse(spark, data_dir).transactions.read())


def latest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten block rows by height, to show where the last load ended."""
    return get_last_rows(
        Warehouse(spark, data_dir).blocks.read(), checks.TAIL_ROWS, "height"
    )


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten transaction rows by height, to show where the last load ended."""
    return get_last_rows(
        Warehouse(spark, data_dir).transactions.read(), checks.TAIL_ROWS, "height"
    )


def reconcile_block_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile declared and stored transaction counts per block to find blocks to reload."""
    warehouse = Warehouse(spark, data_dir)
    return quality.reconcile_blocks(
        warehouse.blocks.read(), warehouse.transactions.read()
    )


def approx_transaction_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction totals in a single scan, using approximate distinct counts."""
    return quality.estimate_transaction_statistics(
        Warehouse(spark, data_dir).transactions.read()
    )
