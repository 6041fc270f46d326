"""Queries that replay a stored table through each streaming job and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import union_by_name, anti_join
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import derived, loads
from ledgerloom.streaming.landing import replay


def stream_load_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all block statistics responses and return the block table, one row per height."""
    source = Warehouse(spark, data_dir)
    warehouse = source.working_copy(empty=["blocks"])
    warehouse.blocks.append(source.blocks.read().distinct())
    replay(warehouse.stats_responses.read(), loads.load_blocks, warehouse)
    return warehouse.blocks.read()


def stream_load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all block responses and return the rows added to the transaction table."""
    source = Warehouse(spark, data_dir)
    warehouse = source.working_copy(["transactions"])
    replay(warehouse.block_responses.read(), loads.load_transactions, warehouse)
    return anti_join(
        warehouse.transactions.read(), source.transactions.read().select("height")
    )


def stream_load_inputs_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all transaction responses and return input/output counts and output value per txid."""
    warehouse = Warehouse(spark, data_dir).working_copy(empty=["inputs", "outputs"])
    replay(warehouse.tx_responses.read(), loads.load_inputs_and_outputs, warehouse)
    inputs_and_outputs = union_by_name(
        [warehouse.inputs.read(), warehouse.outputs.read()]
    )
    return inputs_and_outputs.groupBy("txid").agg(
        F.count("vin_txid").alias("input_count"),
        F.count_if(F.isnull("vin_txid")).alias("output_count"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("output_value"),
    )


def stream_edge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all inputs to populate an empty edge table, and return the result."""
    warehouse = Warehouse(spark, data_dir).working_copy(empty=["transfers"])
    replay(warehouse.inputs.read(), derived.track_edges, warehouse)
    return warehouse.transfers.read()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all transactions and return daily distinct transaction, block and coinbase counts."""
    warehouse = Warehouse(spark, data_dir).working_copy(empty=["daily_activity"])
    replay(warehouse.transactions.read(), derived.track_daily_activity, warehouse)
    return warehouse.daily_activity.read()


def stream_coinbase_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all transactions and return the quality check results per height."""
    warehouse = Warehouse(spark, data_dir).working_copy(empty=["height_status"])
    replay(warehouse.transactions.read(), derived.track_height_status, warehouse)
    return warehouse.height_status.read()


def stream_address_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all transfers and return each address's value totals, label and active date range."""
    warehouse = Warehouse(spark, data_dir).working_copy(empty=["address_totals"])
    replay(warehouse.transfers.read(), derived.track_address_totals, warehouse)
    return derived.address_totals(warehouse).read()


def stream_pair_decay_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all transfers and return the decay-weighted edges for each year."""
    warehouse = Warehouse(spark, data_dir).working_copy(empty=["pair_activity"])
    replay(warehouse.transfers.read(), derived.track_pair_activity, warehouse)
    return derived.current_pair_weights(warehouse)
