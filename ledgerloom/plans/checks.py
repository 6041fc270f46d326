"""Data quality checks on stored tables. Failed checks are reported but never abort the run."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import profile, quality
from ledgerloom.operators.heights import find_height_gaps
from ledgerloom.operators.ordering import get_first_rows, get_last_rows
from ledgerloom.sources.datasets import dataset_name, read_dataset
from ledgerloom.sources.reports import ReportStore
from ledgerloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# Number of rows included in data previews.
TAIL_ROWS = 10
SAMPLE_ROWS = 5


def _log_check_result(check: str, passed: bool) -> None:
    if passed:
        log.info("check passed: %s", check)
    else:
        log.warning("check failed: %s", check)


def check_blocks(spark: SparkSession, path: str, reports: ReportStore) -> DataFrame:
    """Check the block table at ``path`` and return the ``block_statistics`` report.

    Also reports duplicate hashes and the last rows. A missing required column fails the check and
    is treated as null in every row.
    """
    actual_cols = read_dataset(spark, path).columns
    missing_cols = [
        name for name in quality.REQUIRED_BLOCK_COLUMNS if name not in actual_cols
    ]
    _log_check_result(
        f"blocks have the columns {missing_cols or quality.REQUIRED_BLOCK_COLUMNS}",
        not missing_cols,
    )

    blocks = read_dataset(spark, path, schemas.BLOCKS)
    reports.findings("duplicate_blocks", quality.duplicate_blocks(blocks))
    reports.note("last_blocks", get_last_rows(blocks, TAIL_ROWS, "height"), "height")
    statistics = quality.compute_block_statistics(
        blocks, reports.read("duplicate_blocks")
    )
    statistics = statistics.withColumn(
        "passed", F.col("passed") & F.lit(not missing_cols)
    )
    summary = reports.note("block_statistics", statistics)
    _log_check_result("blocks are consecutive and complete", summary.first()["passed"])
    return summary


def check_transactions(
    spark: SparkSession, path: str, reports: ReportStore
) -> DataFrame:
    """Check the transaction table at ``path`` and return the ``transaction_statistics`` report.

    Also reports the heights without a coinbase and the last rows.
    """
    transactions = read_dataset(spark, path, schemas.TRANSACTIONS)
    status = materialize(quality.height_status(transactions))
    heights_without_coinbase = quality.heights_without_coinbase(status)
    violations = reports.findings(
        "heights_without_coinbase", heights_without_coinbase, "height"
    )
    _log_check_result("every block has a coinbase transaction", not violations)
    reports.note(
        "last_transactions", get_last_rows(transactions, TAIL_ROWS, "height"), "height"
    )
    statistics = quality.compute_transaction_statistics(transactions, status)
    return reports.note("transaction_statistics", statistics)


def check_height_continuity(transactions: DataFrame, reports: ReportStore) -> DataFrame:
    """Report gaps in transaction heights and return the ``compute_height_continuity`` result."""
    violations = reports.findings(
        "missing_heights", find_height_gaps(transactions), "first_missing"
    )
    _log_check_result("transactions cover every height in their range", not violations)
    return quality.compute_height_continuity(
        transactions, reports.read("missing_heights")
    )


def check_input_parents(
    inputs: DataFrame, transactions: DataFrame, reports: ReportStore
) -> DataFrame:
    """Report and return the parent transactions that inputs reference but that are not stored."""
    violations = reports.findings(
        "unknown_parents", quality.unknown_parents(inputs, transactions)
    )
    _log_check_result("every input spends from a stored transaction", not violations)
    return reports.read("unknown_parents")


def check_outputs_have_inputs(
    outputs: DataFrame, transactions: DataFrame, inputs: DataFrame, reports: ReportStore
) -> DataFrame:
    """Report and return the outputs of non-coinbase transactions that have no stored inputs."""
    orphaned_outputs = quality.find_outputs_without_inputs(
        outputs, transactions, inputs
    )
    violations = reports.findings("outputs_without_inputs", orphaned_outputs)
    _log_check_result("every non-coinbase output has an input", not violations)
    return reports.read("outputs_without_inputs")


def check_edge_table(transfers: DataFrame, reports: ReportStore) -> DataFrame:
    """Report a few sample transfers and return the table's exact column profile."""
    reports.note("sample_transfers", get_first_rows(transfers, SAMPLE_ROWS, "date"))
    return reports.note(
        "transfer_profile", profile.profile_columns(transfers, exact=True)
    )


def summarize_datasets(
    spark: SparkSession, paths: Sequence[str], line_breaks: bool = True
) -> DataFrame:
    """Profile the columns of CSV files, Parquet files or Parquet directories in one report.

    If no CSV value spans multiple lines, set ``line_breaks=False`` so Spark can split the files.
    """
    return _profile_datasets(spark, paths, profile.profile_columns, line_breaks)


def describe_text_columns(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Profile the string and boolean columns of several datasets in one report."""
    return _profile_datasets(spark, paths, profile.profile_text_columns)


def _profile_datasets(
    spark: SparkSession, paths: Sequence[str], profile_fn, line_breaks: bool = True
) -> DataFrame:
    names = [dataset_name(path) for path in paths]
    names = names if len(set(names)) == len(names) else paths
    profiles = (
        profile_fn(read_dataset(spark, path, line_breaks=line_breaks)) for path in paths
    )
    return profile.union_profiles(dict(zip(names, profiles, strict=True)))
