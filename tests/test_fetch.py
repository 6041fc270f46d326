"""Test batched fetching and live ingestion against in-process fake nodes."""

import base64
import io
import json

import pytest

from ledgerloom.plans import live
from ledgerloom.sources.fetch import RetryPolicy
from ledgerloom.sources.node import HttpTransport, Node
from tests.support import assert_same_rows

# Dummy host and credentials; these tests make no network requests.
URL = "http://node.invalid:8332"
USER = "analyst"
PASSWORD = "not-a-real-password"

NO_WAIT_RETRY = RetryPolicy(wait_seconds=0)
CALLS = [{"method": "getblockhash", "params": f"[{height}]"} for height in (7, 8)]


def test_retries_entire_batch_on_any_error_and_reports_failed_batches(spark, ledger):
    def transport(calls, attempt):
        if calls[0]["batch"] == 2 and attempt == 1:
            raise ConnectionResetError
        failing_heights = {5} if attempt < 3 else set()
        errors = [
            {"code": -1} if call["height"] in failing_heights | {7} else None
            for call in calls
        ]
        return [
            {"response_id": attempt, "body": json.dumps({"error": e})} for e in errors
        ]

    requests = spark.range(8).toDF("height")
    responses = live.fetch_blocks(
        requests, transport, ledger.reports, batch_size=2, retry=NO_WAIT_RETRY
    )
    expected_by_batch = [(1, 1), (2, 2), (3, 3), (3, None)]
    assert_same_rows(
        responses.drop("body"), [(h, *expected_by_batch[h // 2]) for h in range(8)]
    )
    assert_same_rows(ledger.reports.read("failed_block_batches"), [(6, 2)])


def test_http_transport_sends_one_authenticated_batch_and_matches_responses_by_id():
    sent_requests = []

    def opener(request, timeout):
        sent_requests.append((request, timeout))
        responses = [
            {"id": c["id"], "result": c["params"][0]} for c in json.loads(request.data)
        ]
        return io.BytesIO(json.dumps(responses[::-1]).encode())

    transport = HttpTransport(URL, USER, PASSWORD, opener=opener)
    assert [
        json.loads(response["body"])["result"] for response in transport(CALLS, 1)
    ] == [7, 8]
    ((request, timeout),) = sent_requests
    token = request.get_header("Authorization").removeprefix("Basic ")
    assert base64.b64decode(token).decode() == f"{USER}:{PASSWORD}"
    assert (request.get_method(), request.full_url, timeout) == ("POST", URL, 10)
    assert PASSWORD not in repr(transport)


@pytest.mark.parametrize(
    "reply", [b"", b"<html>", b'{"error": "busy"}', b"[1]", b"[{}]", b"null"]
)
def test_malformed_batch_response_raises_os_error(reply):
    transport = HttpTransport(
        URL, USER, PASSWORD, opener=lambda *_, timeout: io.BytesIO(reply)
    )
    with pytest.raises(OSError):
        transport(CALLS, 1)


def test_reads_credentials_from_environment(monkeypatch):
    monkeypatch.setenv("RPC_USER", USER)
    monkeypatch.delenv("RPC_PASSWORD", raising=False)
    with pytest.raises(ValueError, match="RPC_PASSWORD"):
        HttpTransport.from_environment()
    monkeypatch.setenv("RPC_PASSWORD", PASSWORD)
    assert HttpTransport.from_environment(URL) == HttpTransport(URL, USER, PASSWORD)


def _make_fake_node(tip_height):
    """Create a fake node where each block has a coinbase and one transaction that spends it."""

    def get_transaction(txid):
        tx_type, height = txid.split("-")
        tx_input = (
            {"coinbase": "00"}
            if tx_type == "mint"
            else {"txid": f"mint-{height}", "vout": 0}
        )
        tx_output = {"value": 1.5, "n": 0, "scriptPubKey": {"address": tx_type}}
        return {"txid": txid, "vin": [tx_input], "vout": [tx_output]}

    def get_block(blockhash, verbosity):
        return {
            "hash": blockhash,
            "tx": [
                get_transaction(f"{tx_type}-{blockhash}") for tx_type in ("mint", "pay")
            ],
        }

    methods = {
        "getblockcount": lambda: tip_height,
        "getblockstats": lambda hash_or_height: dict(
            blockhash=str(hash_or_height), time=1, txs=2
        ),
        "getblock": get_block,
        "getrawtransaction": lambda txid, verbose: get_transaction(txid),
    }

    def opener(request, timeout):
        responses = [
            {
                "id": call["id"],
                "result": methods[call["method"]](**dict(call["params"])),
            }
            for call in json.loads(request.data)
        ]
        return io.BytesIO(json.dumps(responses).encode())

    return Node(HttpTransport(URL, USER, PASSWORD, opener=opener), NO_WAIT_RETRY)


def test_live_load_populates_empty_warehouse_and_resumes_incrementally(ledger):
    initial_counts = live.load_ledger(ledger, _make_fake_node(11), start=10, end=99)
    assert initial_counts == {
        "blocks": 12,
        "transactions": 24,
        "inputs": 2,
        "outputs": 4,
    }
    incremental_counts = live.load_ledger(ledger, _make_fake_node(12), start=10, end=99)
    assert incremental_counts == {
        "blocks": 1,
        "transactions": 2,
        "inputs": 1,
        "outputs": 2,
    }
    assert_same_rows(
        ledger.inputs.read(), [(f"pay-{h}", f"mint-{h}", 0) for h in (10, 11, 12)]
    )


def test_failed_height_is_skipped_and_rerun_fetches_only_missing_blocks(ledger):
    def make_failing_node(timeout_heights, fatal_heights):
        healthy_transport = _make_fake_node(7).transport

        def transport(calls, attempt):
            height = dict(json.loads(calls[0]["params"])).get("hash_or_height")
            if height in fatal_heights:
                raise RuntimeError(f"stopped at {height}")
            if height in timeout_heights:
                raise TimeoutError
            return healthy_transport(calls, attempt)

        return Node(transport, NO_WAIT_RETRY)

    with pytest.raises(Exception, match="stopped at 6"):
        live.load_blocks(
            ledger, make_failing_node(timeout_heights=[1], fatal_heights=[6]), span=4
        )
    assert_same_rows(ledger.blocks.read().select("height"), [(0,), (2,), (3,)])
    assert (
        live.load_blocks(
            ledger,
            make_failing_node(timeout_heights=[5], fatal_heights=[0, 2, 3]),
            start=0,
            span=4,
        )
        == 4
    )
    assert_same_rows(ledger.reports.read("failed_heights"), [(5, 5, 1)])
