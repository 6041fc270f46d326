"""Ledger aggregations by UTC day.

Running totals use an unpartitioned window, which sorts one row per day in a single task. This is
safe because block times span fewer than 50,000 days regardless of ledger size.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.documents import address_count
from ledgerloom.functions.time import utc_day, utc_time
from ledgerloom.operators.joins import join_dimension, align_by_key
from ledgerloom.operators.quality import HLL_PRECISION_BITS


def _cumulative_window() -> WindowSpec:
    return Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def get_block_dates(blocks: DataFrame) -> DataFrame:
    """Count rows per ``block_hash`` and ``date`` as ``copies``, skipping blocks with a null time."""
    timestamped_df = blocks.filter(F.isnotnull("time"))
    grouped = timestamped_df.groupBy("block_hash", utc_day(F.col("time")).alias("date"))
    return grouped.agg(F.count("*").alias("copies"))


def join_block_times(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Left join transactions to their block's time and date, one row per matching block row."""
    block_times_df = blocks.select(
        "block_hash",
        utc_time(F.col("time")).alias("block_time"),
        utc_day(F.col("time")).alias("date"),
    )
    joined_df = transactions.join(block_times_df, "block_hash", "left")
    return joined_df.select(*transactions.columns, "block_time", "date")


def daily_summary(
    blocks: DataFrame, transactions: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Count blocks, transactions and output addresses per day; null where a day has no such rows.

    Duplicate rows fan out as in a plain join of the three tables, but they are pre-aggregated and
    only the counts are joined.
    """
    block_dates_df = get_block_dates(blocks)
    tx_dates_df = join_dimension(
        transactions.select("block_hash", "txid"), block_dates_df, "block_hash"
    )
    address_counts_df = outputs.groupBy("txid").agg(
        F.sum(address_count(F.col("addresses"))).alias("addresses")
    )
    copies = F.col("copies")
    block_counts_df = block_dates_df.groupBy("date").agg(
        F.sum(copies * F.isnotnull("block_hash").cast("int")).alias("block_count")
    )
    tx_by_date = join_dimension(tx_dates_df, address_counts_df, "txid", "left").groupBy(
        "date"
    )
    tx_counts_df = tx_by_date.agg(
        F.sum(copies * F.isnotnull("txid").cast("int")).alias("transaction_count"),
        F.sum(copies * F.col("addresses")).alias("address_count"),
    )
    return block_counts_df.join(tx_counts_df, "date", "left")


def cumulative_addresses(summary: DataFrame) -> DataFrame:
    """Return the running total of a daily summary's ``address_count``; null where that is null."""
    running_total = F.when(
        F.isnotnull("address_count"), F.sum("address_count").over(_cumulative_window())
    )
    return summary.select(
        "date", "address_count", running_total.alias("cumulative_address_count")
    )


def get_address_appearances(
    blocks: DataFrame, transactions: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return each output ``address`` with the ``date`` of every block containing its transaction."""
    tx_dates_df = (
        join_dimension(transactions, get_block_dates(blocks), "block_hash")
        .select("txid", "date")
        .distinct()
    )
    dated_outputs_df = join_dimension(
        outputs.select("txid", "addresses"), tx_dates_df, "txid"
    )
    return dated_outputs_df.select(
        "date", F.explode("addresses").alias("address")
    ).dropna()


def count_unique_addresses(appearances: DataFrame) -> DataFrame:
    """Count active, new and cumulative distinct addresses per day."""
    active_df = appearances.distinct()
    first_seen_df = active_df.groupBy("address").agg(F.min("date").alias("date"))
    daily_counts = [
        active_df.groupBy("date").agg(F.count("*").alias("active_addresses")),
        first_seen_df.groupBy("date").agg(F.count("*").alias("new_addresses")),
    ]
    daily_df = align_by_key(daily_counts, "date").fillna(0)
    return daily_df.withColumn(
        "cumulative_addresses", F.sum("new_addresses").over(_cumulative_window())
    )


def estimate_unique_addresses(appearances: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct addresses from one HyperLogLog sketch per day."""
    sketch = F.hll_sketch_agg(F.xxhash64("address"), HLL_PRECISION_BITS).alias("sketch")
    estimates_df = (
        appearances.groupBy("date")
        .agg(sketch)
        .select(
            "date",
            F.hll_sketch_estimate("sketch").alias("active_addresses"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(_cumulative_window())
            ).alias("merged"),
        )
    )
    # Merging in a day can lower the estimate but never the true count, so take a running maximum.
    running_max = F.max(F.greatest("merged", "active_addresses")).over(
        _cumulative_window()
    )
    return estimates_df.withColumn("cumulative_addresses", running_max).drop("merged")


def daily_activity(dated_transactions: DataFrame) -> DataFrame:
    """Count distinct (block, txid) pairs, their blocks and the coinbases among them per day."""
    deduplicated_df = dated_transactions.groupBy("date", "block_hash", "txid").agg(
        F.bool_or("is_coinbase").alias("is_coinbase")
    )
    return deduplicated_df.groupBy("date").agg(
        F.count("*").alias("transaction_count"),
        F.count_distinct("block_hash").alias("block_count"),
        F.count_if("is_coinbase").alias("coinbase_count"),
    )
