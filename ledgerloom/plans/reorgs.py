"""Resolve chain reorganizations by replacing stale blocks and their transactions.

A height's *current* block is the one in its latest complete statistics response. A stored height
with a different hash is *stale*. It is replaced once the current block's document is available,
and is *pending* until then.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import ingest
from ledgerloom.operators.joins import join_dimension, union_by_name
from ledgerloom.operators.responses import save_parsed, get_unusable_responses
from ledgerloom.plans import loads
from ledgerloom.sources.scratch import materialize_with_metrics
from ledgerloom.sources.staging import StagingArea
from ledgerloom.sources.warehouse import Warehouse

_REPORT_COLUMNS = ["response_id", "height", "reason", "error_code"]


def load_and_resolve_reorgs(warehouse: Warehouse) -> int:
    """Load blocks and transactions up to the chain tip, then run ``replace_stale_blocks``."""
    stats = warehouse.stats_responses.read()
    documents = warehouse.block_responses.read()
    loads.load_blocks(warehouse, stats, warehouse.tip_responses.read())
    loads.load_transactions(warehouse, documents)
    return replace_stale_blocks(warehouse, stats, documents)


def replace_stale_blocks(
    warehouse: Warehouse, stats_responses: DataFrame, block_responses: DataFrame
) -> int:
    """Replace the blocks and transactions at stale heights; return the number of heights replaced.

    Records each replacement in ``replaced_blocks`` and writes the ``pending_heights`` and
    ``unusable_reorg_responses`` reports. The block table is written last, so if a run fails between
    the two table writes, the height is still detected as stale and the next run repairs it.
    """
    for table in (warehouse.blocks, warehouse.transactions):
        StagingArea(table).consolidate()
    stats = save_parsed(ingest.with_block_stats(stats_responses))
    stale = materialize_with_metrics(
        ingest.find_stale_blocks(warehouse.blocks.read(), stats.rows)
    )
    documents = save_parsed(loads.parse_block_documents(stale.rows, block_responses))
    document_counts = documents.rows.groupBy("block_hash").agg(
        F.count("result").alias("documents")
    )
    stale_with_counts = join_dimension(
        stale.rows, document_counts, "block_hash", "left"
    ).fillna({"documents": 0})
    replacements = materialize_with_metrics(stale_with_counts.filter("documents > 0"))

    sources = {"block_stats_responses": stats, "block_responses": documents}
    unusable_responses = union_by_name(
        get_unusable_responses(parsed.rows).select(
            F.lit(name).alias("source_table"), *_REPORT_COLUMNS
        )
        for name, parsed in sources.items()
    )
    warehouse.reports.findings("unusable_reorg_responses", unusable_responses)
    pending = stale_with_counts.filter("documents = 0").select(
        *schemas.REPLACED_BLOCKS.names
    )
    warehouse.reports.findings("pending_heights", pending, "height")
    if replacements.count:
        warehouse.replaced_blocks.upsert(replacements.rows, "height")
        transactions = ingest.get_candidate_transactions(
            replacements.rows, documents.rows
        )
        warehouse.transactions.upsert(transactions, "height", cleared=replacements.rows)
        warehouse.blocks.upsert(replacements.rows, "height")
    for intermediate in (stats, stale, documents, replacements):
        intermediate.discard()
    return replacements.count


def get_chain_status(warehouse: Warehouse) -> DataFrame:
    """Return the block, reorg status (replaced, pending or kept) and txids per stored height."""
    txs_by_height = warehouse.transactions.read_or_empty().groupBy("height")
    txs_by_height = txs_by_height.agg(
        F.count("*").alias("rows"), F.collect_list("txid").alias("listed")
    )
    pending = warehouse.reports.read("pending_heights").select(
        "height", F.lit(True).alias("pending")
    )
    replaced = warehouse.replaced_blocks.read_or_empty().join(
        pending, "height", "left_anti"
    )
    blocks = (
        warehouse.blocks.read()
        .distinct()
        .join(replaced, ["height", "block_hash"], "left")
    )
    status = F.when(F.col("pending"), "pending").when(
        F.isnotnull("old_hash"), "replaced"
    )
    enriched = blocks.join(pending, "height", "left").join(
        txs_by_height, "height", "left"
    )
    return enriched.select(
        *schemas.BLOCKS.names,
        status.otherwise("kept").alias("status"),
        "old_hash",
        F.coalesce("rows", F.lit(0)).alias("transaction_rows"),
        F.sort_array(F.coalesce("listed", F.array())).alias("txids"),
    )
