"""Label, value and decay weight queries on the stored edge table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import transfers as ops
from ledgerloom.sources.warehouse import Warehouse

# Default years for the graph queries.
SNAPSHOT_YEAR = 2013
CENTRALITY_YEAR = 2022


def read_transfers(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Read the transfers in a year's window, or all transfers if ``year`` is None."""
    return Warehouse(spark, data_dir).transfers.read_period(year)


def edge_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers per sender label and per receiver label to show class balance."""
    return ops.count_transfers_by_label(read_transfers(spark, data_dir))


def label_flow_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfer value by sender and receiver label for each yearly window."""
    return ops.aggregate_label_flows(
        ops.explode_by_year(read_transfers(spark, data_dir)), [ops.YEAR_COLUMN]
    )


def label_code_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's sender, receiver and joint label encodings to show where they differ."""
    return ops.compute_label_codes(
        ops.explode_by_year(read_transfers(spark, data_dir)), [ops.YEAR_COLUMN]
    )


def pair_decay_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-decayed weight of each sender-receiver pair over the full history."""
    return ops.compute_pair_weights(ops.with_age(read_transfers(spark, data_dir)))


def decay_rate_comparison(
    spark: SparkSession, data_dir: str, year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Compare four decay rates by decay factor and total weight per age for a year's transfers."""
    return ops.compare_decay_rates(read_transfers(spark, data_dir, year))


def approx_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transfer value quartiles per sender label."""
    return ops.estimate_value_quartiles(read_transfers(spark, data_dir))
