"""Queries for daily ledger growth metrics."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import daily
from ledgerloom.plans import derived
from ledgerloom.sources.warehouse import Warehouse


def _read_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.blocks.read(),
        warehouse.transactions.read(),
        warehouse.outputs.read(),
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of daily block, transaction and output address counts."""
    warehouse = Warehouse(spark, data_dir).working_copy(empty=["daily_summary"])
    derived.build_daily_summary(warehouse)
    return warehouse.daily_summary.read()


def daily_cumulative_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily running total of address appearances in outputs."""
    return daily.cumulative_addresses(
        daily.daily_summary(*_read_tables(spark, data_dir))
    )


def cumulative_unique_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and cumulative distinct addresses per day."""
    return daily.count_unique_addresses(
        daily.get_address_appearances(*_read_tables(spark, data_dir))
    )


def approx_cumulative_unique_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct address counts without shuffling by address."""
    return daily.estimate_unique_addresses(
        daily.get_address_appearances(*_read_tables(spark, data_dir))
    )


def transactions_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its block's timestamp and date."""
    warehouse = Warehouse(spark, data_dir)
    return daily.join_block_times(
        warehouse.transactions.read(), warehouse.blocks.read()
    )
