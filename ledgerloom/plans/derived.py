"""Jobs that derive tables from the ledger: the daily summary, the edge table and its snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.time import DECAY_RATE, Period, month_key
from ledgerloom.graph.snapshot import Snapshot
from ledgerloom.operators import daily, edges
from ledgerloom.operators.joins import prefilter_by_bloom
from ledgerloom.plans.snapshots import SnapshotStore
from ledgerloom.sources.datasets import read_dataset
from ledgerloom.sources.scratch import materialize_with_metrics
from ledgerloom.sources.table import MONTH_COLUMN, Table
from ledgerloom.sources.warehouse import Warehouse, get_edge_table


def build_daily_summary(ledger: Warehouse) -> int:
    """Overwrite the daily summary table and return the number of days written."""
    tables = ledger.blocks.read(), ledger.transactions.read(), ledger.outputs.read()
    return ledger.daily_summary.replace(daily.daily_summary(*tables))


def build_edge_table(
    spark: SparkSession,
    *,
    blocks: str,
    transactions: str,
    inputs: str,
    outputs: str,
    labels: str,
    target: str,
) -> int:
    """Rebuild the edge table at ``target`` from the five source paths and return its row count."""
    transfers = edges.build_edges(
        read_dataset(spark, blocks, schemas.BLOCKS),
        read_dataset(spark, transactions, schemas.TRANSACTIONS),
        read_dataset(spark, inputs, schemas.INPUTS),
        read_dataset(spark, outputs, schemas.OUTPUTS),
        read_dataset(spark, labels, schemas.LABELS),
    )
    return get_edge_table(spark, target).replace(rebalance_by_month(transfers))


def rebalance_by_month(transfers: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files. Adaptive execution splits oversized partitions."""
    return transfers.withColumn(MONTH_COLUMN, month_key(F.col("date"))).hint(
        "rebalance", MONTH_COLUMN
    )


def build_ledger_edges(ledger: Warehouse) -> int:
    """Run ``build_edge_table`` on the tables of a single warehouse."""
    return build_edge_table(
        ledger.spark,
        blocks=ledger.blocks.path,
        transactions=ledger.transactions.path,
        inputs=ledger.inputs.path,
        outputs=ledger.outputs.path,
        labels=ledger.labels.path,
        target=ledger.transfers.path,
    )


def merge_edges(target: Table, incoming_edges: DataFrame) -> int:
    """Idempotently append the edges missing from ``target`` and return the number added.

    Duplicate rows share the same date, so only the months in ``incoming_edges`` are read.
    """
    target.finish_swap()
    if not target.exists():
        return target.append(incoming_edges.distinct())
    batch = materialize_with_metrics(
        incoming_edges.distinct(), months=F.collect_set(month_key(F.col("date")))
    )
    existing_edges = prefilter_by_bloom(
        target.read_months(batch.metrics["months"]), batch.rows.select("txid")
    )
    added_count = target.append_sorted(
        batch.rows.join(existing_edges, existing_edges.columns, "left_anti"), "date"
    )
    batch.discard()
    return added_count


def build_edges_and_snapshot(
    ledger: Warehouse, year: int | None, rate: float = DECAY_RATE, resume: bool = False
) -> Snapshot:
    """Write the edge table and its snapshot for ``year``, and return the stored snapshot.

    If ``resume`` is set, an existing edge table is reused.
    """
    if not (resume and ledger.transfers.exists()):
        build_ledger_edges(ledger)
    return build_snapshot(ledger, year, rate)


def build_snapshot(
    ledger: Warehouse, period: Period, rate: float = DECAY_RATE
) -> Snapshot:
    """Write the edge table's snapshot for ``period`` and return the stored snapshot."""
    store = SnapshotStore(ledger.spark, ledger.snapshots)
    store.build(ledger.transfers.read_period(period), period, rate)
    return store.load(period)


def build_all_snapshots(ledger: Warehouse, rate: float = DECAY_RATE) -> Snapshot:
    """Write the edge table's snapshot for every year and return the combined snapshots."""
    store = SnapshotStore(ledger.spark, ledger.snapshots)
    store.build_all_years(ledger.transfers.read(), rate)
    return store.load_years(store.years())
