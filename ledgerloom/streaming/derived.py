"""Incremental updates of derived tables from streams of ledger rows and transfers.

Spark may reprocess the last micro-batch after a restart, so every write here is safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.time import DECAY_RATE
from ledgerloom.operators import daily, edges, quality
from ledgerloom.operators import transfers as ops
from ledgerloom.operators.joins import join_dimension
from ledgerloom.plans.derived import merge_edges
from ledgerloom.sources.changelog import ChangelogTable
from ledgerloom.sources.keyed import RangeClusteredTable
from ledgerloom.sources.scratch import materialize_with_metrics
from ledgerloom.sources.warehouse import Warehouse


def _build_upsert_writer(
    aggregate_df: DataFrame, target: RangeClusteredTable | ChangelogTable
) -> DataStreamWriter:
    """Build a writer that upserts the aggregate rows updated by each micro-batch."""
    writer = aggregate_df.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: target.upsert(batch_df))


def track_height_status(transactions: DataFrame, ledger: Warehouse) -> DataStreamWriter:
    """Maintain transaction checks per height; a late-arriving coinbase clears its height's alert."""
    status_table = ledger.keyed(ledger.height_status, "height")
    return _build_upsert_writer(quality.height_status(transactions), status_table)


def track_address_totals(transfers: DataFrame, ledger: Warehouse) -> DataStreamWriter:
    """Maintain each address's label, value totals, and first and last date in ``address_totals``."""
    endpoints_df = ops.explode_endpoint_values(transfers, ["date"])
    totals_df = endpoints_df.groupBy("address").agg(
        *[F.sum(name).alias(name) for name in ops.FEATURE_COLUMNS],
        F.max("label").alias("label"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return _build_upsert_writer(totals_df, address_totals(ledger))


def address_totals(ledger: Warehouse) -> ChangelogTable:
    """Return the changelog-backed totals table. A small micro-batch writes only changed rows."""
    return ledger.logged(ledger.address_totals, "address")


def track_edges(inputs: DataFrame, ledger: Warehouse) -> DataStreamWriter:
    """Build edges from incoming inputs and merge them into the edge table without duplicates.

    Each micro-batch scans only the output and transaction files containing its txids, and the label
    and block files those rows reference. It keeps only the outputs it spends or creates and the
    spending transactions. It fails if the block or label table is missing, since its inputs would
    otherwise be consumed without producing any edges.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in (ledger.blocks, ledger.labels):
            if not table.exists():
                raise FileNotFoundError(f"there is no table at {table.path}")
        output_keys_df = batch_df.selectExpr(
            "explode(array(txid, vin_txid)) AS txid", "INT(vout) AS n"
        )
        outputs = materialize_with_metrics(
            ledger.keyed(ledger.outputs, "txid").rows_with(output_keys_df, also=["n"])
        )
        transactions = materialize_with_metrics(
            ledger.keyed(ledger.transactions, "txid").rows_with(batch_df)
        )
        payees_df = edges.with_output_address(outputs.rows)
        labels_df = ledger.keyed(ledger.labels, "address").rows_with(payees_df)
        blocks_df = ledger.keyed(ledger.blocks, "block_hash").rows_with(
            transactions.rows
        )
        new_edges_df = edges.build_edges(
            blocks_df, transactions.rows, batch_df, outputs.rows, labels_df
        )
        merge_edges(ledger.transfers, new_edges_df)
        for materialized in (outputs, transactions):
            materialized.discard()

    return inputs.writeStream.foreachBatch(process_batch)


def track_daily_activity(
    transactions: DataFrame, ledger: Warehouse
) -> DataStreamWriter:
    """Maintain daily counts of distinct transactions, blocks and coinbases.

    Incoming rows are stored with their block date, and only the affected dates are recomputed.
    This handles late and duplicate rows without keeping streaming state for every transaction.
    """
    block_dates_df = daily.get_block_dates(ledger.blocks.read()).drop("copies")
    history_table = ledger.table("dated_transactions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = join_dimension(
            batch_df.filter(F.isnotnull("txid")), block_dates_df, "block_hash"
        ).drop("height")
        incoming = materialize_with_metrics(dated_df, days=F.collect_set("date"))
        history_table.append_sorted(incoming.rows, "date")
        affected_df = history_table.read().filter(
            F.col("date").isin(list(incoming.metrics["days"]))
        )
        ledger.daily_activity.upsert(daily.daily_activity(affected_df), "date")
        incoming.discard()

    return transactions.writeStream.foreachBatch(process_batch)


def track_pair_activity(transfers: DataFrame, ledger: Warehouse) -> DataStreamWriter:
    """Maintain transfer counts per year, address pair and timestamp.

    Weights are not stored: a newer transfer increases each older transfer's age by a number of whole
    days that depends on its time of day. ``current_pair_weights`` computes them at read time.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        counts_df = (
            ops.explode_by_year(batch_df)
            .groupBy(ops.YEAR_COLUMN, *ops.PAIR_COLUMNS, "date")
            .count()
        )
        tagged_df = counts_df.withColumn("micro_batch", F.lit(f"{query_id}-{batch_id}"))
        ledger.pair_activity.upsert(
            tagged_df, "micro_batch", order=["date", *ops.PAIR_COLUMNS]
        )

    return transfers.writeStream.foreachBatch(process_batch)


def current_pair_weights(
    ledger: Warehouse, decay_rate: float = DECAY_RATE
) -> DataFrame:
    """Return yearly decay-weighted edges as of the last ``track_pair_activity`` micro-batch."""
    activity_df = ops.with_age(ledger.pair_activity.read(), per_year=True)
    return ops.compute_pair_weights(
        activity_df, decay_rate, [ops.YEAR_COLUMN], copies=F.col("count")
    ).drop("last_date")
