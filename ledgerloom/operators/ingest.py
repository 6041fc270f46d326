"""Transform parsed node documents into ledger rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.documents import address_count, is_coinbase, output_addresses
from ledgerloom.operators.joins import join_dimension
from ledgerloom.operators.responses import get_first_valid_responses, with_result


def parse_tip_heights(tip_responses: DataFrame) -> DataFrame:
    """Parse the ``height`` reported by each poll of the node; null for an invalid response."""
    return with_result(tip_responses, schemas.TIP_RESULT).select(
        F.col("result").alias("height")
    )


def with_block_stats(stats_responses: DataFrame) -> DataFrame:
    """Parse block statistics; ``result`` is null unless it has a hash, a time and a count."""
    is_complete = F.lit(True)
    for name in schemas.BLOCK_STATS_RESULT.names:
        is_complete &= F.col("result")[name].isNotNull()
    parsed = with_result(stats_responses, schemas.BLOCK_STATS_RESULT)
    return parsed.withColumn("result", F.when(is_complete, F.col("result")))


def block_rows(documents: DataFrame) -> DataFrame:
    """Return one block row per statistics document, using the height from the request."""
    return documents.select(
        "height",
        F.col("result.blockhash").alias("block_hash"),
        F.col("result.time").alias("time"),
        F.col("result.txs").alias("tx_count"),
    )


def get_candidate_blocks(stats_responses: DataFrame) -> DataFrame:
    """Return the block from the earliest complete response for each requested height."""
    return block_rows(
        get_first_valid_responses(with_block_stats(stats_responses), "height")
    )


def find_stale_blocks(stored_blocks: DataFrame, parsed_stats: DataFrame) -> DataFrame:
    """Return the latest reported block for each height whose stored hash (``old_hash``) differs."""
    latest_result = F.max_by("result", "response_id").alias("result")
    latest_blocks = block_rows(
        parsed_stats.filter(F.isnotnull("result")).groupBy("height").agg(latest_result)
    )
    stored_hashes = stored_blocks.select(
        "height", F.col("block_hash").alias("old_hash")
    ).distinct()
    return latest_blocks.join(stored_hashes, "height").filter(
        F.col("old_hash") != F.col("block_hash")
    )


def get_block_upserts(
    stored_blocks: DataFrame, candidate_blocks: DataFrame
) -> DataFrame:
    """Return the rows to upsert so that each height has exactly one row, complete if possible.

    A candidate fills a missing height or replaces an incomplete row; complete rows keep their values.
    """
    is_complete = (
        F.isnotnull("block_hash") & F.isnotnull("time") & F.isnotnull("tx_count")
    )
    block = F.struct(*schemas.BLOCKS.names)
    stored_by_height = stored_blocks.groupBy("height").agg(
        F.any_value(block).alias("held"),
        F.bool_and(is_complete).alias("complete"),
        F.count("*").alias("copies"),
    )
    joined = stored_by_height.join(
        candidate_blocks.select("height", block.alias("offer")), "height", "full"
    )
    use_candidate = F.isnotnull("offer") & ~F.col("complete").eqNullSafe(True)
    upsert_row = (
        F.when(use_candidate, F.col("offer")).otherwise(F.col("held")).alias("repair")
    )
    return (
        joined.filter(use_candidate | (F.col("copies") > 1))
        .select(upsert_row)
        .select("repair.*")
    )


def transaction_rows(documents: DataFrame) -> DataFrame:
    """Explode block documents into one row per transaction, keeping the document's ``height``."""
    exploded = documents.select(
        "height",
        F.col("result.hash").alias("block_hash"),
        F.explode("result.tx").alias("tx"),
    )
    return exploded.select(
        "height",
        "block_hash",
        "tx.txid",
        is_coinbase(F.col("tx.vin")).alias("is_coinbase"),
    )


def get_candidate_transactions(blocks: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the transactions of ``blocks``, using the earliest valid response per block hash."""
    block_keys = blocks.select("height", "block_hash").distinct()
    return transaction_rows(
        join_dimension(
            block_keys, get_first_valid_responses(parsed, "block_hash"), "block_hash"
        )
    )


def explode_inputs(transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``vin`` into one row per input that spends an output, excluding coinbase inputs."""
    exploded = transactions.select(
        *passthrough_cols, "txid", F.explode("vin").alias("entry")
    )
    inputs = exploded.select(
        *passthrough_cols, "txid", F.col("entry.txid").alias("vin_txid"), "entry.vout"
    )
    return inputs.filter(F.isnotnull("vin_txid"))


def explode_outputs(transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``vout`` into one row per output that pays at least one address."""
    exploded = transactions.select(*passthrough_cols, "txid", F.inline("vout"))
    outputs = exploded.withColumn(
        "addresses", output_addresses(F.col("scriptPubKey"))
    ).drop("scriptPubKey")
    return outputs.filter(address_count(F.col("addresses")) > 0)


def _explode_block_transactions(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        F.col("result.hash").alias("block_hash"), F.inline("result.tx")
    )


def block_input_rows(parsed: DataFrame) -> DataFrame:
    """Return the distinct inputs of all transactions in parsed block documents."""
    return explode_inputs(_explode_block_transactions(parsed), "block_hash").distinct()


def block_output_rows(parsed: DataFrame) -> DataFrame:
    """Return the distinct outputs of all transactions in parsed block documents."""
    outputs = explode_outputs(_explode_block_transactions(parsed), "block_hash")
    return outputs.select("block_hash", "txid", "n", "value", "addresses").distinct()
