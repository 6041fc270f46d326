"""Tests for jobs that modify historical data: reorgs, relabeling and loads into large tables."""

import pytest

from ledgerloom import schemas
from ledgerloom.plans import loads, reorgs
from ledgerloom.plans.relabel import relabel_edges
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.table import Table
from tests.support import (
    make_rpc_response,
    assert_same_rows,
    data_files,
    make_response_rows,
    corrupt_data_pages,
)


def _append_rows(table, rows):
    table.append(create_dataframe(table.spark, rows, table.schema).coalesce(1))


def test_reorg_recovers_from_crash_between_table_upserts(ledger, monkeypatch):
    def make_stats_response(height, block_hash, tx_count=1):
        return height, make_rpc_response(
            {"blockhash": block_hash, "time": 9, "txs": tx_count}
        )

    def make_block_response(height, block_hash, *txids):
        return (
            height,
            block_hash,
            make_rpc_response({"hash": block_hash, "tx": [{"txid": t} for t in txids]}),
        )

    def fail_on_blocks_upsert(table, *args, original_upsert=Table.upsert, **kwargs):
        if table.path == ledger.blocks.path:
            raise InterruptedError
        original_upsert(table, *args, **kwargs)

    hashes = {1: "a", 2: "b", 3: "c", 4: None, 5: "e"}
    _append_rows(
        ledger.blocks,
        [(height, block_hash, 1, 1) for height, block_hash in hashes.items()] * 2,
    )
    _append_rows(
        ledger.transactions,
        [(h, block_hash, f"old{h}", True) for h, block_hash in hashes.items()],
    )
    _append_rows(ledger.tip_responses, make_response_rows((make_rpc_response(6),)))
    stats_responses = [
        *map(make_stats_response, range(1, 7), "ABCDEf"),
        make_stats_response(5, "e"),
        make_stats_response(6, "F"),
        make_stats_response(1, "x", None),
    ]
    _append_rows(ledger.stats_responses, make_response_rows(*stats_responses))
    block_responses = [
        make_block_response(1, "A", "z", None, "y", "z"),
        make_block_response(2, "B"),
        (3, "C", "cut off"),
    ]
    block_responses += [
        make_block_response(4, "D", "d"),
        make_block_response(6, "f", "lost"),
        make_block_response(6, "F", "won"),
    ]
    _append_rows(ledger.block_responses, make_response_rows(*block_responses))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", fail_on_blocks_upsert)
        reorgs.load_and_resolve_reorgs(ledger)
    assert reorgs.load_and_resolve_reorgs(ledger) == 3
    files_before = data_files(ledger.blocks.path), data_files(ledger.transactions.path)
    response_dfs = ledger.stats_responses.read(), ledger.block_responses.read()
    assert reorgs.replace_stale_blocks(ledger, *response_dfs) == 0
    assert files_before == (
        data_files(ledger.blocks.path),
        data_files(ledger.transactions.path),
    )
    expected = [
        (1, "A", 9, 1, "replaced", "a", 4, ["y", "z", "z"]),
        (2, "B", 9, 1, "replaced", "b", 0, []),
        (3, "c", 1, 1, "pending", None, 1, ["old3"]),
        (4, None, 1, 1, "kept", None, 1, ["old4"]),
        (5, "e", 1, 1, "kept", None, 1, ["old5"]),
        (6, "F", 9, 1, "replaced", "f", 1, ["won"]),
    ]
    assert_same_rows(reorgs.get_chain_status(ledger), expected)
    assert ledger.blocks.read().count() == 9
    assert_same_rows(ledger.reports.read("pending_heights"), [(3, "C", "c")])
    assert ledger.reports.read("unusable_reorg_responses").count() == 2


def test_load_deduplicates_only_against_files_with_matching_txids(spark, ledger):
    def make_tx_response(txid):
        outputs = [
            {"value": 1.0, "n": n, "scriptPubKey": {"address": "A"}} for n in (0, 1)
        ]
        return txid, make_rpc_response({"txid": txid, "vout": outputs})

    _append_rows(ledger.outputs, [(str(i), 1.0, 0, ["A"]) for i in range(0, 2_000, 2)])
    ledger.keyed(ledger.outputs, "txid").refresh()
    corrupt_data_pages(data_files(ledger.outputs.path))
    txids = list(map(str, range(1, 2_000, 2)))
    _append_rows(ledger.outputs, [("1", 1.0, 0, ["A"])])
    _append_rows(ledger.blocks, [(1, "h", 1, 1)])
    _append_rows(ledger.transactions, [(1, "h", txid, False) for txid in txids])
    responses_df = create_dataframe(
        spark, make_response_rows(*map(make_tx_response, txids)), schemas.TX_RESPONSES
    )
    assert [loads.load_outputs(ledger, responses_df, 1, 2) for _ in range(2)] == [
        1_999,
        0,
    ]
