"""Tests for load jobs: incremental loads, explicit ranges, idempotency, recovery and reports."""

import pytest

from ledgerloom import schemas
from ledgerloom.operators import heights
from ledgerloom.operators.responses import with_failure_reason, with_result
from ledgerloom.plans import derived, loads, nightly
from ledgerloom.queries import loads_sql
from ledgerloom.queries.loads import plan_transaction_fetches
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.staging import StagingArea
from ledgerloom.sources.warehouse import Warehouse
from tests import awkward_ledger
from tests.awkward_ledger import BASE_HEIGHT
from tests.support import (
    make_rpc_response,
    assert_matches_sql,
    assert_same_rows,
    data_files,
    get_executed_plan,
    make_response_rows,
    make_transfers_df,
)


@pytest.fixture
def stored(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)


def _make_stats_responses(spark, *block_heights):
    bodies = [
        (h, make_rpc_response({"blockhash": f"b{h}", "time": h, "txs": 1}))
        for h in block_heights
    ]
    return create_dataframe(
        spark, make_response_rows(*bodies), schemas.BLOCK_STATS_RESPONSES
    )


def _make_tip_responses(spark, height):
    return create_dataframe(
        spark, make_response_rows((make_rpc_response(height),)), schemas.TIP_RESPONSES
    )


def _read_heights(table):
    return sorted(row.height for row in table.read().collect())


def test_rejects_bodies_that_are_not_a_single_json_object(spark):
    # Synthetic, deliberately malformed response bodies.
    bodies = [
        '{"result": 1}}',
        '{"result": 1}, {"result": 2}',
        '{"result": 1} {"result": 2}',
        '{"result": 1}], "seal": 0}',
        '{"result": 1}], "more": [',
        '{"result": 1}], "values": [{}, {"result": 1}',
        '{"result": 1,}',
        '{"result": 1, "fee": NaN}',
        '{"result": 1, "fee": 01}',
        '{"result": 1, "note": "line\nbreak"}',
        '{"other": {"a": oops, "b": []}, "result": 1}',
        '"{\\"result\\": 1}"',
    ]
    responses_df = create_dataframe(spark, [(body,) for body in bodies], "body STRING")
    assert {row.reason for row in with_failure_reason(responses_df).collect()} == {
        "not_an_object"
    }
    assert {
        row.result for row in with_result(responses_df, schemas.LONG).collect()
    } == {None}


def test_body_is_parsed_once_when_result_is_filtered(stored):
    valid_df = with_result(stored.tx_responses.read(), schemas.TX_RESULT).filter(
        "result IS NOT NULL"
    )
    assert (
        get_executed_plan(valid_df.select("result.vin", "result.vout")).count(
            "from_json("
        )
        == 1
    )


def test_block_load_starts_at_height_zero_without_duplicating_it(spark, ledger):
    stats_df = _make_stats_responses(spark, 0, 1, 2)
    assert loads.load_blocks(ledger, stats_df, _make_tip_responses(spark, None)) == 0
    assert loads.load_blocks(ledger, stats_df, _make_tip_responses(spark, 0)) == 1
    assert loads.load_blocks(ledger, stats_df, _make_tip_responses(spark, 1)) == 1
    assert _read_heights(ledger.blocks) == [0, 1]


def test_explicit_range_fills_gaps_and_reports_failed_heights(spark, ledger):
    loads.load_blocks(
        ledger,
        _make_stats_responses(spark, 3, 6),
        _make_tip_responses(spark, 10**15),
        start=2,
    )
    failed_ranges = [(2, 2, 1), (4, 5, 2), (7, 10**15, 10**15 - 6)]
    assert_same_rows(ledger.reports.read("failed_heights"), failed_ranges)
    loads.load_blocks(
        ledger,
        _make_stats_responses(spark, 1, 3, 4, 5),
        _make_tip_responses(spark, None),
        start=2,
        end=4,
    )
    assert _read_heights(ledger.blocks) == [3, 4, 6]


def test_explicit_transaction_range_skips_loaded_heights(stored):
    ledger = stored.working_copy(["transactions"])
    assert (
        loads.load_transactions(
            ledger, ledger.block_responses.read(), BASE_HEIGHT - 2, BASE_HEIGHT + 6
        )
        == 7
    )
    assert ledger.reports.read("bad_block_responses").count() == len(
        awkward_ledger.MALFORMED_BODIES
    )


@pytest.mark.parametrize("stop", ["staged", "appended"])
def test_interrupted_load_resumes_in_new_process(
    stored, awkward_dir, monkeypatch, stop
):
    def interrupt_at_step(step):
        if step == stop:
            raise InterruptedError

    ledger = stored.working_copy(["transactions"])
    staging = StagingArea(ledger.transactions)
    responses_df = ledger.block_responses.read()
    with pytest.raises(InterruptedError):
        loads.load_transactions(
            ledger, responses_df, end=BASE_HEIGHT + 6, progress=interrupt_at_step
        )
    assert data_files(staging.folder)
    monkeypatch.setattr("ledgerloom.sources.files._own_paths", set())
    loads.load_transactions(ledger, responses_df)
    assert_matches_sql(
        ledger.transactions.read(), loads_sql.LOADED_TRANSACTIONS, awkward_dir
    )
    assert not data_files(staging.folder)


def test_nightly_pipeline_is_idempotent(stored):
    ledger = stored.working_copy(["blocks", "transactions"])
    assert (
        nightly.run_nightly_pipeline(ledger).collect()
        == nightly.run_nightly_pipeline(ledger).collect()
    )


def test_edge_refresh_is_idempotent(stored):
    ledger = stored.working_copy(
        ["blocks", "transactions", "inputs", "outputs"], ["transfers"]
    )
    tables = [*ledger.ledger_tables(), ledger.transfers]
    nightly.refresh_edges(ledger)
    first_run_rows = [table.read().collect() for table in tables]
    nightly.refresh_edges(ledger)
    for table, rows in zip(tables, first_run_rows):
        assert_same_rows(table.read(), rows)


def test_input_and_output_loads_are_idempotent(stored):
    ledger = stored.working_copy(empty=["inputs", "outputs"])
    for load in (loads.load_inputs, loads.load_outputs):
        assert load(ledger, ledger.tx_responses.read(), BASE_HEIGHT, BASE_HEIGHT) == 0
        assert load(ledger, ledger.tx_responses.read()) > 0
        assert load(ledger, ledger.tx_responses.read()) == 0


def test_backfills_respect_range_and_are_idempotent(stored, awkward_dir):
    ledger = stored.working_copy(["blocks", "transactions"])
    responses_df = ledger.block_responses.read()
    assert loads.backfill_transactions(ledger, responses_df, start=BASE_HEIGHT) == 0
    assert loads.backfill_transactions(ledger, responses_df) == 4
    assert loads.backfill_transactions(ledger, responses_df) == 0

    loads.backfill_blocks(ledger, ledger.stats_responses.read(), end=BASE_HEIGHT + 2)
    assert BASE_HEIGHT + 3 not in _read_heights(ledger.blocks)
    for _ in range(2):
        loads.backfill_blocks(ledger, ledger.stats_responses.read())
        assert_matches_sql(
            ledger.blocks.read(), loads_sql.BACKFILLED_BLOCKS, awkward_dir
        )


def test_backfill_does_not_duplicate_rows_staged_by_interrupted_load(spark, stored):
    ledger = stored.working_copy(["transactions"])
    staging = StagingArea(ledger.transactions)
    staging.add(
        create_dataframe(
            spark, [(BASE_HEIGHT - 1, "b2", "n0", True)], schemas.TRANSACTIONS
        )
    )
    loads.backfill_transactions(ledger, ledger.block_responses.read())
    staging.consolidate()
    assert ledger.transactions.read().filter("txid = 'n0'").count() == 1


def test_quarantine_preserves_bodies_and_reconciles_row_counts(stored):
    ledger = stored.working_copy(empty=["quarantine"])
    loads.quarantine_responses(ledger)
    tips_df = (
        ledger.quarantine.read()
        .filter("source_table = 'tip_responses'")
        .orderBy("response_id")
    )
    assert [row.body for row in tips_df.collect()] == awkward_ledger.MALFORMED_BODIES
    counts = ledger.reports.read("response_counts").collect()
    assert len(counts) == 4
    for row in counts:
        assert row.good + row.quarantined == len(
            awkward_ledger.TABLES[row.source_table][0]
        )


def test_transaction_fetch_plan_matches_reference_sql(spark, data_dir):
    fetch_plan_df = plan_transaction_fetches(spark, data_dir)
    assert_matches_sql(
        fetch_plan_df, loads_sql.REQUIRED_TRANSACTIONS, data_dir, ["batch_no"]
    )


def test_all_batches_except_last_are_full(spark):
    txids_df = spark.range(25).selectExpr("STRING(id) AS txid", "id < 20 AS target")
    batch_sizes_df = (
        heights.with_batch_number(txids_df, 10, "target")
        .groupBy("target", "batch_no")
        .count()
    )
    assert_same_rows(batch_sizes_df, [(True, 0, 10), (True, 1, 10), (False, 0, 5)])


def test_label_import_parses_handwritten_csv_and_validates_header(ledger, tmp_path):
    (tmp_path / "good.csv").write_bytes(
        b'address,label\r\nA,"x, y"\r\nB,\r\nC,"x\r\ny"\r\n'
    )
    (tmp_path / "swapped.csv").write_text("label,address\nx,A\n")
    loads.import_labels(ledger, str(tmp_path / "good.csv"))
    with pytest.raises(Exception, match="swapped.csv"):
        loads.import_labels(ledger, str(tmp_path / "swapped.csv"))
    assert_same_rows(
        ledger.labels.read(), [("A", "x, y"), ("B", None), ("C", "x\r\ny")]
    )


def test_edge_merge_is_idempotent(spark, ledger):
    batch_df = make_transfers_df(spark, [("a", "b"), ("b", "c")])
    assert derived.merge_edges(ledger.transfers, batch_df.filter("txid = 't0'")) == 1
    assert derived.merge_edges(ledger.transfers, batch_df.union(batch_df)) == 1
    assert derived.merge_edges(ledger.transfers, batch_df) == 0
