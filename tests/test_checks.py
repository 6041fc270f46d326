"""Test data quality checks, failure reporting and the accuracy of approximate statistics."""

import logging
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import daily, profile
from ledgerloom.operators.quality import estimate_transaction_statistics
from ledgerloom.plans import checks
from ledgerloom.queries import daily_sql, quality, quality_sql, transfers
from ledgerloom.queries.daily import approx_cumulative_unique_addresses
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.warehouse import Warehouse
from tests.awkward_ledger import BASE_HEIGHT
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def _assert_quartiles_within_tolerance(row, values):
    values = sorted(values)
    assert (row.min_value, row.max_value) == (values[0], values[-1])
    for name, quantile in profile.QUARTILES.items():
        tolerance = 0.01 * len(values) + 1
        expected_rank = quantile * (len(values) - 1)
        assert bisect_left(values, row[name]) - tolerance <= expected_rank
        assert expected_rank <= bisect_right(values, row[name]) - 1 + tolerance


def test_valid_ledger_passes_all_checks(spark, ledger, caplog):
    ledger.blocks.append(
        create_dataframe(spark, [(5, "a", 1, 1), (6, "b", 2, 2)], schemas.BLOCKS)
    )
    rows = [(5, "a", "t0", True), (6, "b", "t1", True), (6, "b", "t2", False)]
    ledger.transactions.append(create_dataframe(spark, rows, schemas.TRANSACTIONS))
    transactions = ledger.transactions.read()
    reports = ledger.reports
    inputs = create_dataframe(spark, [("t2", "t0", 0)], schemas.INPUTS)
    outputs = create_dataframe(
        spark, [("t0", 1.0, 0, ["A"]), ("t2", 1.0, 0, ["B"])], schemas.OUTPUTS
    )
    with caplog.at_level(logging.WARNING):
        assert checks.check_blocks(spark, ledger.blocks.path, reports).first().passed
        report = checks.check_transactions(spark, ledger.transactions.path, reports)
        assert report.first().coinbase_consistent
        assert (
            checks.check_height_continuity(transactions, reports).first().is_continuous
        )
        assert checks.check_input_parents(inputs, transactions, reports).isEmpty()
        assert checks.check_outputs_have_inputs(
            outputs, transactions, inputs, reports
        ).isEmpty()
    assert "check failed" not in caplog.text


def test_failed_checks_are_reported_without_raising(spark, awkward_dir, caplog):
    ledger = Warehouse(spark, awkward_dir).working_copy()
    checks.check_blocks(spark, ledger.blocks.path, ledger.reports)
    checks.check_transactions(spark, ledger.transactions.path, ledger.reports)
    assert caplog.text.count("check failed") == 2

    def collect_column(report_name, column_name):
        return [row[column_name] for row in ledger.reports.read(report_name).collect()]

    assert sorted(collect_column("duplicate_blocks", "block_hash")) == ["b1", "b7"]
    assert collect_column("last_blocks", "height")[-3:] == [
        BASE_HEIGHT + 8,
        BASE_HEIGHT + 27,
        BASE_HEIGHT + 28,
    ]
    assert collect_column("heights_without_coinbase", "height") == [
        BASE_HEIGHT - 1,
        BASE_HEIGHT + 1,
        BASE_HEIGHT + 3,
        BASE_HEIGHT + 5,
    ]
    assert len(collect_column("last_transactions", "height")) == 10


def test_missing_column_fails_block_check(spark, ledger, tmp_path, caplog):
    path = str(tmp_path / "blocks")
    create_dataframe(spark, [(1, "a", 1, 1)], schemas.BLOCKS).drop(
        "tx_count"
    ).write.parquet(path)
    assert not checks.check_blocks(spark, path, ledger.reports).first().passed
    assert "check failed: blocks have the columns ['tx_count']" in caplog.text


def test_dataset_summary(spark, data_dir):
    ignored_columns = ["data_type", *profile.QUARTILES]
    summary = quality.summarize_datasets(spark, data_dir)
    for row in assert_matches_sql(
        summary, quality_sql.DATASET_SUMMARY, data_dir, ignored_columns
    ):
        if row.mean is None:
            assert (row.p25, row.p50, row.p75) == (None, None, None)
        else:
            values = run_sql(
                f"SELECT {row.column_name} FROM {row.table_name}", data_dir
            )[0]
            _assert_quartiles_within_tolerance(row, values.drop_null().to_pylist())


def test_summary_supports_csv_files_directories_and_special_column_names(
    spark, tmp_path
):
    (tmp_path / "fees.csv").write_text("fee.rate,odd`name\n1,a\n3,\n")
    spark.range(3).write.parquet(str(tmp_path / "ids"))
    paths = [str(tmp_path / "fees.csv"), f"{tmp_path}/ids/"]
    summary = checks.summarize_datasets(spark, paths)
    expected = [
        ("fees", "fee.rate", 0, 2.0),
        ("fees", "odd`name", 1, None),
        ("ids", "id", 0, 1.0),
    ]
    assert_same_rows(
        summary.select("table_name", "column_name", "null_count", "mean"), expected
    )
    text_summary = checks.describe_text_columns(spark, paths)
    assert_same_rows(text_summary, [("fees", "odd`name", 1, 1, "a", 1)])


def test_value_quartiles(spark, data_dir):
    sql = "SELECT label_x, list(value::DOUBLE) FROM address_transfers GROUP BY label_x"
    values_by_label = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    rows = transfers.approx_value_quartiles(spark, data_dir).collect()
    assert sorted(row.label_x for row in rows) == sorted(values_by_label)
    for row in rows:
        assert row.transfer_count == len(values_by_label[row.label_x])
        _assert_quartiles_within_tolerance(row, values_by_label[row.label_x])


def test_estimated_transaction_statistics(spark, data_dir):
    (exact,) = run_sql(quality_sql.TRANSACTION_REPORT, data_dir).to_pylist()
    row = quality.approx_transaction_statistics(spark, data_dir).first().asDict()
    assert row.pop("approx_blocks") == pytest.approx(exact["block_count"], rel=0.05)
    assert row.pop("approx_txids") == pytest.approx(exact["unique_txids"], rel=0.05)
    assert row.items() <= exact.items()


def test_estimated_unique_addresses(spark, data_dir):
    exact = run_sql(f"{daily_sql.UNIQUE_ADDRESSES} ORDER BY date", data_dir).to_pylist()
    rows = approx_cumulative_unique_addresses(spark, data_dir).orderBy("date").collect()
    assert [row.date for row in rows] == [day["date"] for day in exact]
    for name in ("active_addresses", "cumulative_addresses"):
        assert [row[name] for row in rows] == pytest.approx(
            [day[name] for day in exact], rel=0.05
        )


def test_sketch_estimates_within_tolerance_at_high_cardinality(spark):
    ids = spark.range(400_000)
    transactions = ids.selectExpr(
        "md5(STRING(id)) AS txid", "'h' AS block_hash", "false AS is_coinbase"
    )
    estimate = estimate_transaction_statistics(transactions).first().approx_txids
    assert estimate == pytest.approx(400_000, rel=0.05)

    date_col = F.date_from_unix_date((F.col("id") / 10_000).cast("int")).alias("date")
    address_activity = ids.select(date_col, F.expr("STRING(id % 300000) AS address"))
    daily_counts = daily.estimate_unique_addresses(address_activity)
    totals = [
        row.cumulative_addresses for row in daily_counts.orderBy("date").collect()
    ]
    assert totals == sorted(totals)
    assert totals == pytest.approx(
        [min(n, 30) * 10_000 for n in range(1, 41)], rel=0.05
    )
