"""Load blocks, transactions, inputs and outputs from a running node.

Requests are sent from the executors. Each load commits one height range before fetching the next,
so a rerun requests only missing data. Responses are materialized to scratch storage before parsing,
so a later executor failure never repeats a call.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import heights, ingest
from ledgerloom.operators.heights import (
    DEFAULT_END_HEIGHT,
    DEFAULT_START_HEIGHT,
    TRANSACTIONS_PER_REQUEST,
)
from ledgerloom.operators.joins import union_by_name, anti_join
from ledgerloom.plans import loads
from ledgerloom.sources.fetch import RetryPolicy, Transport, fetch_batches
from ledgerloom.sources.node import Node
from ledgerloom.sources.reports import ReportStore
from ledgerloom.sources.scratch import (
    materialize,
    read_materialized,
    materialize_with_metrics,
)
from ledgerloom.sources.staging import StagingArea
from ledgerloom.sources.warehouse import Warehouse

HEIGHTS_PER_COMMIT = 1_000


def _get_failed_batches(responses: DataFrame) -> DataFrame:
    return (
        responses.filter(F.isnull("body"))
        .groupBy("batch")
        .agg(F.count("*").alias("requests"))
    )


def fetch_blocks(
    requests: DataFrame,
    transport: Transport,
    reports: ReportStore,
    batch_size: int = heights.BLOCKS_PER_REQUEST,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch one document per distinct ``height``, in batches that span ``batch_size`` heights."""
    batched_requests = requests.withColumn(
        "batch", heights.height_bucket_start(0, batch_size)
    )
    responses = materialize(
        fetch_batches(batched_requests, ["batch", "height"], transport, retry)
    )
    reports.findings("failed_block_batches", _get_failed_batches(responses))
    return responses.drop("batch")


def poll_tip(ledger: Warehouse, node: Node) -> DataFrame:
    """Poll the node once for its tip height and return the response."""
    request = ledger.spark.range(1, numPartitions=1).toDF("batch")
    return materialize(node.call("getblockcount", request))


def _get_height_ranges(blocks: DataFrame, bucket_size: int) -> list[tuple[int, int]]:
    """Return the min and max height of each non-empty bucket of ``bucket_size`` heights."""
    buckets = blocks.groupBy(heights.height_bucket_start(0, bucket_size)).agg(
        F.min("height"), F.max("height")
    )
    return sorted(row[1:] for row in buckets.collect())


def _fetch_and_commit_ranges(
    height_ranges: Iterable[tuple[int, int]],
    build_requests: Callable[[int, int], DataFrame],
    commit: Callable[[DataFrame, int, int], object],
    node: Node,
    reports: ReportStore,
    method: str,
    **params: Column,
) -> list:
    """Fetch and commit the pending data in each range, and report batches that never succeeded."""
    results, failures = [], []
    for height_range in height_ranges:
        responses = materialize_with_metrics(
            node.call(method, build_requests(*height_range), **params)
        )
        failures.append(materialize_with_metrics(_get_failed_batches(responses.rows)))
        results.append(commit(responses.rows, *height_range))
        responses.discard()
    if failures:
        reports.findings(f"failed_{method}_batches", read_materialized(failures))
    return results


def load_blocks(
    ledger: Warehouse,
    node: Node,
    start: int | None = None,
    end: int | None = None,
    span: int = HEIGHTS_PER_COMMIT,
) -> int:
    """Fetch and append blocks, by default from above the highest stored one to the node's tip.

    Each height is requested separately, so one failure does not affect other heights.
    """

    def build_requests(first: int, last: int) -> DataFrame:
        existing_heights = heights.between(
            ledger.blocks.read_or_empty(), first, last
        ).select("height")
        missing_heights = anti_join(
            ledger.spark.range(first, last + 1).toDF("height"), existing_heights
        )
        return missing_heights.withColumn("batch", F.col("height"))

    def commit(responses: DataFrame, first: int, last: int) -> int:
        return loads.load_blocks(ledger, responses, tip_responses, first, last)

    StagingArea(ledger.blocks).consolidate()
    tip_responses = poll_tip(ledger, node)
    existing_blocks = ledger.blocks.read_or_empty()
    start, end = loads.get_block_load_range(
        existing_blocks, ingest.parse_tip_heights(tip_responses), start, end
    )
    height_ranges = (
        (first, min(first + span - 1, end)) for first in range(start, end + 1, span)
    )
    rpc_args = {"method": "getblockstats", "hash_or_height": F.col("height")}
    added_count = sum(
        _fetch_and_commit_ranges(
            height_ranges, build_requests, commit, node, ledger.reports, **rpc_args
        )
    )
    loads.report_failed_heights(ledger, start, end)
    return added_count


def load_transactions(
    ledger: Warehouse,
    node: Node,
    start: int | None = None,
    end: int | None = None,
    span: int = HEIGHTS_PER_COMMIT,
) -> int:
    """Fetch the documents of pending blocks and append their transactions."""

    def build_requests(first: int, last: int) -> DataFrame:
        pending_blocks = (
            loads.get_pending_blocks(ledger, first, last).dropna().distinct()
        )
        return pending_blocks.withColumn("batch", heights.height_bucket_start(0))

    def commit(responses: DataFrame, first: int, last: int) -> int:
        return loads.load_transactions(ledger, responses, first, last)

    StagingArea(ledger.transactions).consolidate()
    height_ranges = _get_height_ranges(
        loads.get_pending_blocks(ledger, start, end), span
    )
    rpc_args = {
        "method": "getblock",
        "blockhash": F.col("block_hash"),
        "verbosity": F.lit(2),
    }
    return sum(
        _fetch_and_commit_ranges(
            height_ranges, build_requests, commit, node, ledger.reports, **rpc_args
        )
    )


def load_inputs_and_outputs(
    ledger: Warehouse,
    node: Node,
    start: int = DEFAULT_START_HEIGHT,
    end: int = DEFAULT_END_HEIGHT,
    batch_size: int = TRANSACTIONS_PER_REQUEST,
    span: int = HEIGHTS_PER_COMMIT,
) -> tuple[int, int]:
    """Load inputs and outputs, fetching each transaction missing from either table only once."""

    def build_requests(first: int, last: int) -> DataFrame:
        required_txs = materialize(
            loads.get_required_transactions_in_range(ledger, first, last + 1)
        )
        missing_per_table = [
            anti_join(
                txids, ledger.keyed(table, "txid").rows_with(txids).select("txid")
            )
            for table, txids in (
                (ledger.inputs, required_txs.filter("spends")),
                (ledger.outputs, required_txs),
            )
        ]
        txids = materialize(union_by_name(missing_per_table).select("txid").distinct())
        return heights.with_batch_number(txids, batch_size).withColumnRenamed(
            "batch_no", "batch"
        )

    def commit(responses: DataFrame, first: int, last: int) -> list[int]:
        loaders = loads.load_inputs, loads.load_outputs
        return [load(ledger, responses, first, last + 1) for load in loaders]

    height_ranges = _get_height_ranges(
        heights.between(ledger.blocks.read(), start, end - 1), span
    )
    rpc_args = {
        "method": "getrawtransaction",
        "txid": F.col("txid"),
        "verbose": F.lit(1),
    }
    added_counts = _fetch_and_commit_ranges(
        height_ranges, build_requests, commit, node, ledger.reports, **rpc_args
    )
    return sum(inputs for inputs, _ in added_counts), sum(
        outputs for _, outputs in added_counts
    )


def load_ledger(
    ledger: Warehouse,
    node: Node,
    start: int = DEFAULT_START_HEIGHT,
    end: int = DEFAULT_END_HEIGHT,
) -> dict[str, int]:
    """Run all four loads and return the number of rows added per table.

    The height range applies only to inputs and outputs.
    """
    added_counts = {
        "blocks": load_blocks(ledger, node),
        "transactions": load_transactions(ledger, node),
    }
    added_counts["inputs"], added_counts["outputs"] = load_inputs_and_outputs(
        ledger, node, start, end
    )
    return added_counts
