"""Find stored and missing block height ranges, and plan the next node requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import semi_join, align_by_key
from ledgerloom.operators.ordering import with_random_index
from ledgerloom.operators.responses import with_result

# Default height range for loading inputs and outputs (start inclusive, end exclusive).
DEFAULT_START_HEIGHT = 700_000
DEFAULT_END_HEIGHT = 768_333

# Number of documents per batched request to the node.
BLOCKS_PER_REQUEST = 10
TRANSACTIONS_PER_REQUEST = 10_000

_BUCKET_BITS = 16


def between(df: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """Filter to heights from ``start`` to ``end`` inclusive; None leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col("height") >= start)
    if end is not None:
        df = df.filter(F.col("height") <= end)
    return df


def get_height_range(df: DataFrame) -> tuple[int | None, int | None]:
    """Return the minimum and maximum height, or (None, None) if ``df`` is empty."""
    return tuple(df.agg(F.min("height"), F.max("height")).first())


def get_next_height(df: DataFrame) -> int | None:
    """Return the maximum height plus one, or None if ``df`` is empty."""
    max_height = get_height_range(df)[1]
    return None if max_height is None else max_height + 1


def find_height_gaps(df: DataFrame) -> DataFrame:
    """Find the ranges of missing heights between the minimum and maximum height.

    Adjacent heights are compared within each height bucket; across buckets, only the boundaries
    are compared. Missing heights are never enumerated, so a gap may be of any length.
    """
    heights = df.select("height").distinct()
    heights = heights.withColumn("slice", F.shiftright("height", _BUCKET_BITS))
    within_buckets = heights.select(
        F.lag("height")
        .over(Window.partitionBy("slice").orderBy("height"))
        .alias("below"),
        "height",
    )
    across_buckets = heights.groupBy("slice").agg(
        F.lag(F.max("height")).over(Window.orderBy("slice")).alias("below"),
        F.min("height").alias("height"),
    )
    prev_height = F.col("below")
    height = F.col("height")
    return (
        within_buckets.unionByName(across_buckets.drop("slice"))
        .filter(height > prev_height + 1)
        .select(
            (prev_height + 1).alias("first_missing"),
            (height - 1).alias("last_missing"),
            (height - prev_height - 1).alias("missing_count"),
        )
    )


def find_gaps_in_range(df: DataFrame, start: int, end: int) -> DataFrame:
    """Find the ranges of missing heights from ``start`` to ``end`` inclusive."""
    sentinel_heights = F.lit([start - 1, end + 1]).cast("array<long>")
    sentinels = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(sentinel_heights).alias("height")
    )
    return find_height_gaps(
        between(df, start, end).select("height").unionByName(sentinels)
    )


def get_resume_points(
    blocks: DataFrame, transactions: DataFrame, tips: DataFrame
) -> DataFrame:
    """Return the start and end heights of the next block load and the next transaction load."""
    sources = {"blocks": blocks, "transactions": transactions, "tip": tips}
    max_heights = align_by_key(
        df.agg(F.max("height").alias(name)) for name, df in sources.items()
    )

    def build_resume_point(dataset: str, end_col: str) -> Column:
        start = F.coalesce(F.col(dataset) + 1, F.lit(0))
        return F.struct(
            F.lit(dataset).alias("dataset"),
            F.col(dataset).alias("stored_height"),
            start.alias("start_height"),
            F.col(end_col).alias("end_height"),
            F.greatest(F.col(end_col) - start + 1, F.lit(0)).alias("pending_heights"),
        )

    return max_heights.select(
        F.inline(
            F.array(
                build_resume_point("blocks", "tip"),
                build_resume_point("transactions", "blocks"),
            )
        )
    )


def height_bucket_start(start: int, bucket_size: int = BLOCKS_PER_REQUEST) -> Column:
    """Return the first height of a row's bucket, for fixed-size buckets aligned to ``start``."""
    return F.col("height") - F.pmod(F.col("height") - start, F.lit(bucket_size))


def plan_block_requests(
    blocks: DataFrame, start: int, end: int | None, batch_size: int = BLOCKS_PER_REQUEST
) -> DataFrame:
    """Batch blocks from ``start`` to ``end`` into requests spanning ``batch_size`` heights each."""
    blocks_in_range = between(blocks, start, end).filter(F.isnotnull("block_hash"))
    batches = blocks_in_range.groupBy(
        height_bucket_start(start, batch_size).alias("first_height")
    ).agg(F.array_sort(F.collect_set(F.struct("height", "block_hash"))).alias("blocks"))
    return batches.select(
        "first_height",
        F.least(F.col("first_height") + batch_size - 1, F.lit(end).cast("long")).alias(
            "last_height"
        ),
        F.col("blocks.block_hash").alias("block_hashes"),
        F.col("blocks.height").alias("heights"),
    )


def get_required_transactions(
    blocks: DataFrame,
    transactions: DataFrame,
    start: int = DEFAULT_START_HEIGHT,
    end: int = DEFAULT_END_HEIGHT,
) -> DataFrame:
    """Return each ``txid`` in blocks ``[start, end)``; ``spends`` is true if it is non-coinbase."""
    block_hashes = between(blocks, start, end - 1).select("block_hash")
    transactions_in_range = semi_join(
        transactions.filter(F.isnotnull("txid")), block_hashes
    )
    return transactions_in_range.groupBy("txid").agg(
        F.bool_or(~F.col("is_coinbase")).alias("spends")
    )


def with_batch_number(txids: DataFrame, batch_size: int, *group_cols: str) -> DataFrame:
    """Add a zero-based ``batch_no``; every batch but a group's last has ``batch_size`` txids."""
    indexed = with_random_index(txids, "txid", "batch_no", group_cols)
    return indexed.withColumn("batch_no", F.floor(F.col("batch_no") / batch_size))


def plan_transaction_requests(
    required_transactions: DataFrame,
    tx_responses: DataFrame,
    batch_size: int = TRANSACTIONS_PER_REQUEST,
) -> DataFrame:
    """Batch the txids for the input and output loads, flagging those with a valid response."""
    valid_responses = with_result(tx_responses).filter(F.isnotnull("result"))
    answered_txids = valid_responses.groupBy("txid").agg(F.lit(True).alias("answered"))
    targets = F.when(F.col("spends"), F.lit(["inputs", "outputs"])).otherwise(
        F.lit(["outputs"])
    )
    requests = required_transactions.join(answered_txids, "txid", "left").select(
        F.explode(targets).alias("target"),
        "txid",
        F.isnotnull("answered").alias("answered"),
    )
    return with_batch_number(requests, batch_size, "target").select(
        "target", "txid", "batch_no", "answered"
    )
