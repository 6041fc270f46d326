"""Load and backfill the ledger tables from recorded node responses.

Every job is safe to interrupt and rerun: it first consolidates any data staged by an earlier run,
then determines the remaining work from the tables on disk.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.operators import heights, ingest
from ledgerloom.operators.heights import (
    DEFAULT_END_HEIGHT,
    DEFAULT_START_HEIGHT,
    between,
    get_height_range,
)
from ledgerloom.operators.joins import prefilter_by_broadcast, union_by_name, anti_join
from ledgerloom.operators.responses import (
    get_first_valid_responses,
    prefilter_responses,
    save_parsed,
    get_unusable_responses,
    with_failure_reason,
    with_result,
)
from ledgerloom.sources.datasets import dataset_name, read_csv, read_documents
from ledgerloom.sources.scratch import materialize, materialize_with_metrics
from ledgerloom.sources.staging import ProgressCallback, StagingArea, log_progress
from ledgerloom.sources.table import Table
from ledgerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Limits each file of inputs or outputs to a few hundred megabytes.
ROWS_PER_FILE = 5_000_000

BLOCK_EXTRACTORS = {
    "inputs": (schemas.BLOCK_INPUTS_RESULT, ingest.block_input_rows),
    "outputs": (schemas.BLOCK_OUTPUTS_RESULT, ingest.block_output_rows),
}


def _resolve_height_range(df: DataFrame, start: int | None, end: int | None) -> tuple:
    min_height, max_height = get_height_range(df)
    return min_height if start is None else start, max_height if end is None else end


def get_block_load_range(
    existing_blocks: DataFrame,
    tips: DataFrame,
    start: int | None = None,
    end: int | None = None,
) -> tuple[int, int]:
    """Return the inclusive height range to load, or ``(start, start - 1)`` if it is empty."""
    if start is None:
        start = heights.get_next_height(existing_blocks) or 0
    if end is None:
        end = get_height_range(tips)[1]
    if end is None:
        log.warning("no poll of the node reported its height, so no block is loaded")
        return start, start - 1
    return start, max(end, start - 1)


def load_blocks(
    ledger: Warehouse,
    stats_responses: DataFrame,
    tip_responses: DataFrame,
    start: int | None = None,
    end: int | None = None,
    progress: ProgressCallback = log_progress,
) -> int:
    """Append new blocks with heights in ``[start, end]`` and return the number added.

    By default the load resumes above the highest stored height and ends at the node's tip. Heights
    without a usable response are reported as ``failed_heights`` and left for a backfill.
    """
    staging = StagingArea(ledger.blocks, progress=progress)
    staging.consolidate()
    existing_blocks = ledger.blocks.read_or_empty()
    start, end = get_block_load_range(
        existing_blocks, ingest.parse_tip_heights(tip_responses), start, end
    )
    candidates = ingest.get_candidate_blocks(between(stats_responses, start, end))
    added_count = staging.add(
        anti_join(candidates, between(existing_blocks, start, end).select("height"))
    )
    staging.consolidate()
    report_failed_heights(ledger, start, end)
    return added_count


def report_failed_heights(ledger: Warehouse, start: int, end: int) -> None:
    """Report the block height gaps that remain in a loaded range."""
    gaps = heights.find_gaps_in_range(ledger.blocks.read_or_empty(), start, end)
    ledger.reports.findings("failed_heights", gaps, "first_missing")


def get_pending_blocks(
    ledger: Warehouse, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Return the blocks in the range that have no stored transactions.

    By default the range starts above the highest height in the transaction table.
    """
    existing_txs = ledger.transactions.read_or_empty()
    blocks = ledger.blocks.read().select("height", "block_hash")
    if start is None:
        return between(blocks, heights.get_next_height(existing_txs), end)
    return anti_join(
        between(blocks, start, end), between(existing_txs, start, end).select("height")
    )


def parse_block_documents(blocks: DataFrame, block_responses: DataFrame) -> DataFrame:
    """Parse the responses for ``blocks``. The block hash prefilter may include false positives."""
    responses = prefilter_responses(
        block_responses, materialize_with_metrics(blocks.select("block_hash"))
    )
    return with_result(responses, schemas.BLOCK_RESULT)


def load_transactions(
    ledger: Warehouse,
    block_responses: DataFrame,
    start: int | None = None,
    end: int | None = None,
    progress: ProgressCallback = log_progress,
) -> int:
    """Append the transactions of pending blocks and return the number of rows this run staged.

    Blocks are selected by ``get_pending_blocks``. Invalid responses encountered are reported as
    ``bad_block_responses``.
    """
    staging = StagingArea(ledger.transactions, progress=progress)
    staging.consolidate()
    pending_blocks = get_pending_blocks(ledger, start, end)
    parsed = save_parsed(parse_block_documents(pending_blocks, block_responses))
    invalid_responses = get_unusable_responses(parsed.rows).select(
        "response_id", "height", "reason", "error_code"
    )
    ledger.reports.findings("bad_block_responses", invalid_responses)
    added_count = staging.add(
        ingest.get_candidate_transactions(pending_blocks, parsed.rows)
    )
    staging.consolidate()
    parsed.discard()
    return added_count


def backfill_blocks(
    ledger: Warehouse,
    stats_responses: DataFrame,
    start: int | None = None,
    end: int | None = None,
) -> None:
    """Upsert missing or incomplete blocks and deduplicate, by default over the stored range."""
    StagingArea(ledger.blocks).consolidate()
    existing_blocks = ledger.blocks.read()
    start, end = _resolve_height_range(existing_blocks, start, end)
    if start is not None and end is not None:
        candidates = ingest.get_candidate_blocks(between(stats_responses, start, end))
        ledger.blocks.upsert(
            ingest.get_block_upserts(between(existing_blocks, start, end), candidates),
            "height",
        )


def backfill_transactions(
    ledger: Warehouse,
    block_responses: DataFrame,
    start: int | None = None,
    end: int | None = None,
) -> int:
    """Append missing transactions for stored blocks and return the number added.

    Defaults to the full height range of the transaction table.
    """
    StagingArea(ledger.transactions).consolidate()
    existing_txs = ledger.transactions.read()
    start, end = _resolve_height_range(existing_txs, start, end)
    if start is None or end is None:
        return 0
    blocks = between(ledger.blocks.read(), start, end)
    candidates = ingest.get_candidate_transactions(
        blocks, parse_block_documents(blocks, block_responses)
    )
    candidates = materialize(candidates.filter(F.isnotnull("txid")))
    prefiltered_txs = prefilter_by_broadcast(
        between(existing_txs, start, end),
        materialize_with_metrics(candidates.select("height").distinct()),
    )
    missing_txs = anti_join(
        candidates, prefiltered_txs.select("height", "txid")
    ).distinct()
    return ledger.transactions.append(missing_txs.sortWithinPartitions("height"))


def _get_required_documents(
    required_txs: DataFrame, tx_responses: DataFrame, result_schema: StructType
) -> DataFrame:
    """Return the first valid document for each required transaction."""
    txids = materialize_with_metrics(required_txs.select("txid"))
    valid_responses = get_first_valid_responses(
        with_result(prefilter_responses(tx_responses, txids), result_schema), "txid"
    )
    return valid_responses.join(txids.rows, "txid", "left_semi").select("result.*")


def _append_new_rows(
    ledger: Warehouse, target: Table, df: DataFrame, key_cols: list[str]
) -> int:
    """Append the rows whose key is not yet in ``target``, using null-safe equality.

    Rows are compared only with existing rows from the same transactions.
    """
    if not target.exists():
        return target.append(df, ROWS_PER_FILE)
    candidates = materialize_with_metrics(df)
    txid_index = ledger.keyed(target, "txid")
    existing_rows = txid_index.rows_with(candidates.rows)
    join_condition = [
        candidates.rows[name].eqNullSafe(existing_rows[name]) for name in key_cols
    ]
    added_count = target.append(
        candidates.rows.join(existing_rows, join_condition, "left_anti"), ROWS_PER_FILE
    )
    txid_index.refresh()
    candidates.discard()
    return added_count


def get_required_transactions_in_range(
    ledger: Warehouse, start: int, end: int
) -> DataFrame:
    """Run ``get_required_transactions`` on the ledger for heights in ``[start, end)``."""
    return heights.get_required_transactions(
        ledger.blocks.read(), ledger.transactions.read(), start, end
    )


def load_inputs(
    ledger: Warehouse,
    tx_responses: DataFrame,
    start: int = DEFAULT_START_HEIGHT,
    end: int = DEFAULT_END_HEIGHT,
) -> int:
    """Append new transaction inputs for heights in ``[start, end)`` and return the count."""
    required_txs = get_required_transactions_in_range(ledger, start, end).filter(
        "spends"
    )
    documents = _get_required_documents(
        required_txs, tx_responses, schemas.TX_INPUTS_RESULT
    )
    return _append_new_rows(
        ledger, ledger.inputs, ingest.explode_inputs(documents), schemas.INPUTS.names
    )


def load_outputs(
    ledger: Warehouse,
    tx_responses: DataFrame,
    start: int = DEFAULT_START_HEIGHT,
    end: int = DEFAULT_END_HEIGHT,
) -> int:
    """Append new transaction outputs for heights in ``[start, end)`` and return the count."""
    required_txs = get_required_transactions_in_range(ledger, start, end)
    documents = _get_required_documents(
        required_txs, tx_responses, schemas.TX_OUTPUTS_RESULT
    )
    return _append_new_rows(
        ledger, ledger.outputs, ingest.explode_outputs(documents), ["txid", "n"]
    )


def extract_from_blocks(ledger: Warehouse, landing_path: str, kind: str) -> Table:
    """Extract "inputs" or "outputs" from block document files into the table ``block_<kind>``.

    This avoids a request per transaction. Invalid lines are reported as ``bad_lines``.
    """
    result_schema, extract_rows = BLOCK_EXTRACTORS[kind]
    parsed = save_parsed(
        with_result(read_documents(ledger.spark, landing_path), result_schema)
    )
    ledger.reports.findings("bad_lines", get_unusable_responses(parsed.rows))
    table = ledger.table(f"block_{kind}")
    table.replace(extract_rows(parsed.rows), rows_per_file=ROWS_PER_FILE)
    parsed.discard()
    return table


def quarantine_responses(ledger: Warehouse) -> int:
    """Quarantine invalid responses with their failure reason and raw body, and return the count.

    The ``response_counts`` report lists the valid and quarantined row counts per source table.
    """
    responses = union_by_name(
        table.read().withColumn("source_table", F.lit(dataset_name(table.path)))
        for table in ledger.response_tables()
    )
    is_invalid = F.isnotnull("reason")
    classified_responses = with_failure_reason(
        responses.select("source_table", "response_id", "body")
    )
    validation_results = materialize_with_metrics(
        classified_responses.withColumn("body", F.when(is_invalid, F.col("body")))
    )
    quarantined_count = ledger.quarantine.replace(
        validation_results.rows.filter(is_invalid)
    )
    counts = validation_results.rows.groupBy("source_table").agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_invalid).alias("good"),
        F.count_if(is_invalid).alias("quarantined"),
    )
    ledger.reports.note("response_counts", counts)
    validation_results.discard()
    return quarantined_count


def import_labels(ledger: Warehouse, csv_path: str, line_breaks: bool = True) -> int:
    """Overwrite the label table from a CSV file or directory with address and label headers."""
    return ledger.labels.replace(
        read_csv(ledger.spark, csv_path, schemas.LABELS, line_breaks)
    )
