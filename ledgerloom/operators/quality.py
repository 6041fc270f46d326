"""Data quality metrics and checks for the ledger tables.

Usually only a few keys fail a check. They are materialized before being joined back, so that Spark
knows their size and can look up their rows without shuffling the large table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_dimension, align_by_key, anti_join
from ledgerloom.sources.scratch import materialize

REQUIRED_BLOCK_COLUMNS = ("block_hash", "time", "tx_count")

# HyperLogLog sketches of 2^14 buckets have a standard error of about 0.8 %.
HLL_PRECISION_BITS = 14


def _count_nulls(column: str) -> Column:
    return F.count_if(F.isnull(column))


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def duplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Find duplicate block hashes, with the row count and height range of each."""
    return (
        blocks.filter(F.isnotnull("block_hash"))
        .groupBy("block_hash")
        .agg(
            F.count("*").alias("row_count"),
            F.min("height").alias("min_height"),
            F.max("height").alias("max_height"),
        )
        .filter(F.col("row_count") > 1)
    )


def compute_block_statistics(blocks: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Compute one row of block quality metrics, given the result of ``duplicate_blocks``.

    Height gaps and nulls fail the check; duplicates do not.
    """
    missing_heights = F.max("height") - F.min("height") + 1 - F.count_distinct("height")
    is_incomplete = F.greatest(*map(F.isnull, REQUIRED_BLOCK_COLUMNS))
    metrics = blocks.agg(
        F.count("*").alias("block_count"),
        F.max("height").alias("max_block_height"),
        F.coalesce(missing_heights, F.lit(0)).alias("missing_heights"),
        _count_nulls("block_hash").alias("null_hashes"),
        _count_nulls("time").alias("null_times"),
        _count_nulls("tx_count").alias("null_tx_counts"),
        F.count_if(is_incomplete).alias("incomplete_blocks"),
        F.min("tx_count").alias("min_tx_count"),
        F.avg("tx_count").alias("mean_tx_count"),
        F.max("tx_count").alias("max_tx_count"),
    )
    duplicate_metrics = duplicates.agg(F.count("*").alias("duplicate_hashes"))
    passed = (F.col("missing_heights") == 0) & (F.col("incomplete_blocks") == 0)
    return align_by_key([metrics, duplicate_metrics]).withColumn("passed", passed)


def height_status(transactions: DataFrame) -> DataFrame:
    """Count rows, null IDs and coinbases per height. Also supports streaming DataFrames."""
    return transactions.groupBy("height").agg(
        F.count("*").alias("row_count"),
        _count_nulls("txid").alias("null_txids"),
        _count_nulls("block_hash").alias("null_hashes"),
        F.count_if("is_coinbase").alias("coinbase_count"),
        (F.count_if("is_coinbase") == 0).alias("missing_coinbase"),
    )


def heights_without_coinbase(status: DataFrame) -> DataFrame:
    """Find the heights in a ``height_status`` result that have no coinbase transaction."""
    return status.filter("missing_coinbase").select("height", "row_count")


def compute_transaction_statistics(
    transactions: DataFrame, status: DataFrame
) -> DataFrame:
    """Compute overall row, distinct ID, null ID and coinbase counts, given the ``height_status``."""
    totals = status.agg(
        _sum_or_zero("row_count").alias("transaction_count"),
        F.max("height").alias("max_transaction_height"),
        _sum_or_zero("null_txids").alias("null_txids"),
        _sum_or_zero("null_hashes").alias("null_hashes"),
        _sum_or_zero("coinbase_count").alias("coinbase_count"),
        F.count_if("missing_coinbase").alias("heights_without_coinbase"),
        (F.count_if("missing_coinbase") == 0).alias("coinbase_consistent"),
    )
    # Separate distinct counts scan one column each; a combined aggregation would double every row.
    block_count = transactions.agg(F.count_distinct("block_hash").alias("block_count"))
    txid_count = transactions.agg(F.count_distinct("txid").alias("unique_txids"))
    return align_by_key([totals, block_count, txid_count])


def estimate_transaction_statistics(transactions: DataFrame) -> DataFrame:
    """Compute transaction totals in one scan, estimating distinct counts with HyperLogLog."""

    def estimate_distinct_count(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_PRECISION_BITS))

    return transactions.agg(
        F.count("*").alias("transaction_count"),
        _count_nulls("txid").alias("null_txids"),
        _count_nulls("block_hash").alias("null_hashes"),
        F.count_if("is_coinbase").alias("coinbase_count"),
        estimate_distinct_count("block_hash").alias("approx_blocks"),
        estimate_distinct_count("txid").alias("approx_txids"),
    )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return all rows of each duplicate txid, with its row count and distinct height count."""
    transactions_with_txid = transactions.filter(F.isnotnull("txid"))
    txid_counts = transactions_with_txid.groupBy("txid").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("height").alias("height_count"),
    )
    return join_dimension(
        transactions_with_txid,
        materialize(txid_counts.filter(F.col("row_count") > 1)),
        "txid",
    )


def compute_height_continuity(transactions: DataFrame, gaps: DataFrame) -> DataFrame:
    """Check that there are no height gaps and that the block count matches the height range.

    ``gaps`` comes from ``find_height_gaps``. The result is empty if ``transactions`` is empty.
    """
    range_metrics = transactions.agg(
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
        (F.max("height") - F.min("height") + 1).alias("expected_blocks"),
        F.count_distinct("block_hash").alias("found_blocks"),
    )
    gap_metrics = gaps.agg(
        _sum_or_zero("missing_count").alias("missing_heights"),
        F.min("first_missing").alias("first_missing"),
    )
    is_continuous = (F.col("found_blocks") == F.col("expected_blocks")) & F.isnull(
        "first_missing"
    )
    report = align_by_key([range_metrics, gap_metrics]).withColumn(
        "is_continuous", is_continuous
    )
    return report.filter(F.isnotnull("min_height"))


def reconcile_blocks(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare the expected and stored transaction counts per height and assign a status."""
    expected_counts = blocks.groupBy("height").agg(F.max("tx_count").alias("tx_count"))
    stored_counts = transactions.groupBy("height").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("txid").alias("stored_txids"),
    )
    joined = expected_counts.withColumn("known", F.lit(True)).join(
        stored_counts, "height", "full"
    )
    status = (
        F.when(F.isnull("known"), "no_block")
        .when(F.col("stored_rows") == 0, "not_loaded")
        .when(F.isnull("tx_count"), "unknown_count")
        .when(F.col("stored_txids") < F.col("tx_count"), "short")
        .when(F.col("stored_rows") > F.col("tx_count"), "excess")
        .otherwise("ok")
    )
    counts = joined.fillna(0, ["stored_rows", "stored_txids"])
    return counts.withColumn("status", status).drop("known")


def unknown_parents(inputs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find the distinct txids that inputs reference but are missing from ``transactions``."""
    stored_txids = transactions.select(F.col("txid").alias("vin_txid")).distinct()
    return (
        inputs.select("vin_txid").distinct().join(stored_txids, "vin_txid", "left_anti")
    )


def find_outputs_without_inputs(
    outputs: DataFrame, transactions: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Find outputs of non-coinbase transactions that have no inputs, once per transaction row."""
    non_coinbase_txids = transactions.filter(
        ~F.col("is_coinbase") & F.isnotnull("txid")
    ).select("txid")
    txids_without_inputs = materialize(
        anti_join(non_coinbase_txids, inputs.select("txid"))
    )
    return outputs.select("txid", "n").join(txids_without_inputs, "txid")
