"""Queries that load, repair and consolidate the ledger tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import heights, ingest
from ledgerloom.plans import live, loads, nightly, reorgs
from ledgerloom.sources import datasets, fetch
from ledgerloom.sources.staging import ProgressCallback, StagingArea
from ledgerloom.sources.warehouse import Warehouse

SMALL_FILE_ROWS = 10_000


def load_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append blocks above the highest stored height, up to the chain tip, and return the table."""
    warehouse = Warehouse(spark, data_dir).working_copy(["blocks"])
    loads.load_blocks(
        warehouse, warehouse.stats_responses.read(), warehouse.tip_responses.read()
    )
    return warehouse.blocks.read()


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append transactions from blocks above the table's highest height and return the table."""
    warehouse = Warehouse(spark, data_dir).working_copy(["transactions"])
    loads.load_transactions(warehouse, warehouse.block_responses.read())
    return warehouse.transactions.read()


def load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the inputs of non-coinbase transactions in the default height range."""
    warehouse = Warehouse(spark, data_dir).working_copy(empty=["inputs"])
    loads.load_inputs(warehouse, warehouse.tx_responses.read())
    return warehouse.inputs.read()


def load_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the transaction outputs in the default height range that have an address."""
    warehouse = Warehouse(spark, data_dir).working_copy(empty=["outputs"])
    loads.load_outputs(warehouse, warehouse.tx_responses.read())
    return warehouse.outputs.read()


def nightly_load_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly loads and checks and return a one-row summary of blocks and transactions."""
    return nightly.run_nightly_pipeline(
        Warehouse(spark, data_dir).working_copy(["blocks", "transactions"])
    )


def resolve_chain_reorgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load, replace stale blocks, and return the status and txids of every height."""
    source = Warehouse(spark, data_dir)
    warehouse = source.working_copy(
        ["blocks", "transactions"], empty=["replaced_blocks"]
    )
    reorgs.load_and_resolve_reorgs(warehouse)
    return reorgs.get_chain_status(warehouse)


def _make_failure_injector(fail_at_step: str) -> ProgressCallback:
    def on_progress(step: str) -> None:
        if step == fail_at_step:
            raise InterruptedError(f"stopped with rows {step}")

    return on_progress


def load_transactions_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery of the transaction load and return transaction counts per height.

    The first run fails after staging its rows, the second after appending them but before clearing
    the staging area, and the third completes. Each run resumes using only the files on disk.
    """
    source = Warehouse(spark, data_dir)
    warehouse = source.working_copy(["transactions"])
    for step in ("staged", "appended"):
        with suppress(InterruptedError):
            loads.load_transactions(
                warehouse,
                warehouse.block_responses.read(),
                progress=_make_failure_injector(step),
            )
    loads.load_transactions(warehouse, warehouse.block_responses.read())

    txs_by_height = warehouse.transactions.read().groupBy("height")
    counts = txs_by_height.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("txid").alias("unique_txids"),
        F.count_if("is_coinbase").alias("coinbase_count"),
    )
    existing_heights = (
        source.transactions.read().groupBy("height").agg(F.lit(False).alias("is_new"))
    )
    return counts.join(existing_heights, "height", "left").fillna({"is_new": True})


def _get_small_file_row_limit(df: DataFrame) -> int:
    """Return a rows-per-file limit that produces several files even for a small table."""
    return max(1, min(SMALL_FILE_ROWS, df.count() // 3))


def consolidate_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the outputs as small files, compact them, and return the resulting table."""
    outputs = Warehouse(spark, data_dir).outputs.read()
    table = Warehouse.in_scratch(spark).outputs
    staging = StagingArea(table)
    staging.add(outputs, _get_small_file_row_limit(outputs))
    staging.consolidate()
    return table.read()


def reconsolidate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the transaction table together with a staged batch and return the result.

    Rows below the default start height form the existing table; the rest form the staged batch.
    """
    transactions = Warehouse(spark, data_dir).transactions.read()
    existing = heights.between(transactions, None, heights.DEFAULT_START_HEIGHT - 1)
    batch = heights.between(transactions, heights.DEFAULT_START_HEIGHT, None)
    table = Warehouse.in_scratch(spark).transactions
    table.append(existing, rows_per_file=_get_small_file_row_limit(existing))
    staging = StagingArea(table)
    staging.add(batch, _get_small_file_row_limit(batch))
    staging.consolidate(rewrite=True)
    return table.read()


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end heights of the next block and transaction loads."""
    warehouse = Warehouse(spark, data_dir)
    tips = ingest.parse_tip_heights(warehouse.tip_responses.read())
    return heights.get_resume_points(
        warehouse.blocks.read(), warehouse.transactions.read(), tips
    )


def plan_block_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the blocks whose transactions are not yet loaded into requests spanning ten heights."""
    warehouse = Warehouse(spark, data_dir)
    blocks = warehouse.blocks.read()
    start_height = heights.get_next_height(warehouse.transactions.read()) or 0
    return heights.plan_block_requests(
        blocks, start_height, heights.get_height_range(blocks)[1]
    )


def plan_transaction_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the txids required by the input and output loads, flagging those already fetched."""
    warehouse = Warehouse(spark, data_dir)
    required = heights.get_required_transactions(
        warehouse.blocks.read(), warehouse.transactions.read()
    )
    return heights.plan_transaction_requests(required, warehouse.tx_responses.read())


def fetch_blocks_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the recorded heights in all-or-nothing batches by replaying their responses."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    retry = fetch.RetryPolicy(wait_seconds=0)
    requests = fetch.collect_recorded_responses(
        warehouse.block_responses.read(), "height", retry
    )
    return live.fetch_blocks(
        requests, fetch.replay_transport, warehouse.reports, retry=retry
    )


def quarantine_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses from all four response tables and return each with a reason."""
    warehouse = Warehouse(spark, data_dir).working_copy(empty=["quarantine"])
    loads.quarantine_responses(warehouse)
    return warehouse.quarantine.read().drop("body")


def backfill_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing and incomplete blocks and return the table, with one row per height."""
    warehouse = Warehouse(spark, data_dir).working_copy(["blocks"])
    loads.backfill_blocks(warehouse, warehouse.stats_responses.read())
    return warehouse.blocks.read()


def backfill_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing transactions within the table's height range and return the table."""
    warehouse = Warehouse(spark, data_dir).working_copy(["transactions"])
    loads.backfill_transactions(warehouse, warehouse.block_responses.read())
    return warehouse.transactions.read()


def import_labels_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the label list to CSV, import it into a typed table, and return that table."""
    warehouse = Warehouse.in_scratch(spark)
    csv_path = f"{warehouse.root}/labels.csv"
    datasets.write_csv(Warehouse(spark, data_dir).labels.read(), csv_path)
    loads.import_labels(warehouse, csv_path)
    return warehouse.labels.read()


def _extract_from_block_files(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir).working_copy()
    landing_dir = f"{warehouse.root}/landed_blocks"
    datasets.write_documents(warehouse.block_responses.read(), landing_dir)
    return loads.extract_from_blocks(warehouse, landing_dir, kind).read()


def outputs_from_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the block responses as text files and extract their distinct outputs."""
    return _extract_from_block_files(spark, data_dir, "outputs")


def inputs_from_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the block responses as text files and extract their distinct inputs."""
    return _extract_from_block_files(spark, data_dir, "inputs")
