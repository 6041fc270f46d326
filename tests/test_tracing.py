"""Tests comparing traced fund shares with a direct solution of the linear system."""

import random

import numpy as np
import pytest

from ledgerloom import schemas
from ledgerloom.operators.tracing import trace_funds
from ledgerloom.queries.edges import trace_mixer_funds
from ledgerloom.sources import scratch
from ledgerloom.sources.literals import create_dataframe
from tests.support import assert_same_rows, run_in_parallel, run_sql


def _reference_shares(inputs, outputs, labels):
    mixers = {address for address, label in labels if label == "mixer"} - {None}
    outputs_by_outpoint = {
        (txid, n): ((addresses or [None])[0], value)
        for txid, value, n, addresses in outputs
    }
    tx_index = {
        txid: i for i, txid in enumerate({row[0] for row in [*inputs, *outputs]})
    }
    weights = np.zeros((len(tx_index),) * 2)
    mixer_inflow = np.zeros(len(tx_index))
    for txid, *outpoint in set(inputs):
        address, value = outputs_by_outpoint.get(tuple(outpoint), (None, 0))
        if address in mixers:
            mixer_inflow[tx_index[txid]] += value
        elif value:
            weights[tx_index[txid], tx_index[outpoint[0]]] += value
    reachable = mixer_inflow > 0
    shares = np.zeros(len(tx_index))
    while (
        next_reachable := reachable | (weights @ reachable > 0)
    ).sum() > reachable.sum():
        reachable = next_reachable
    coefficients = np.diag(weights.sum(axis=1) + mixer_inflow) - weights
    shares[reachable] = np.linalg.solve(
        coefficients[np.ix_(reachable, reachable)], mixer_inflow[reachable]
    )
    return {
        (txid, n, payee, value, payee in mixers): (
            1 if payee in mixers else shares[tx_index[txid]]
        )
        for (txid, n), (payee, value) in outputs_by_outpoint.items()
    }


def _assert_trace_matches_reference(traced_df, *tables):
    rows = traced_df.collect()
    expected = _reference_shares(*tables)
    assert_same_rows([row[:5] for row in rows], expected)
    for *output, share in rows:
        expected_share = expected[tuple(output)]
        assert 0 <= share <= 1 and share == pytest.approx(
            expected_share, rel=1e-9, abs=1e-14 * bool(expected_share)
        )
    return {row.txid: row.traced_share for row in rows if not row.is_source}


def test_trace_matches_reference_on_stored_ledgers(spark, data_dirs):
    def check_dataset(data_dir):
        table_names = "tx_inputs", "tx_outputs", "address_behavior"
        tables = [
            run_sql(f"FROM {name}", data_dir).to_pydict().values()
            for name in table_names
        ]
        return _assert_trace_matches_reference(
            trace_mixer_funds(spark, data_dir), *(list(zip(*t)) for t in tables)
        )

    assert any(
        0 < share < 1 for share in run_in_parallel(check_dataset, data_dirs)[0].values()
    )


def test_unspent_transactions_are_not_materialized_in_every_iteration(
    spark, monkeypatch
):
    levels = [
        ["mixed", "clean"],
        *([f"{depth}-{n}" for n in range(5)] for depth in range(6)),
    ]
    levels.append([f"leaf{n}" for n in range(400)])
    inputs = [
        (child, parent, 0)
        for parents, children in zip(levels, levels[1:])
        for child in children
        for parent in parents
    ]
    outputs = [(txid, 1.0, 0, [txid]) for level in levels for txid in level]
    labels = [("mixed", "mixer")]
    row_counts = []
    original_write = scratch.write_measured

    def write_and_record_count(df, folder, **metrics):
        observed_metrics = original_write(df, folder, **metrics)
        row_counts.append(observed_metrics["row_count"])
        return observed_metrics

    monkeypatch.setattr(scratch, "write_measured", write_and_record_count)
    rows_and_schemas = zip(
        (inputs, outputs, labels), (schemas.INPUTS, schemas.OUTPUTS, schemas.LABELS)
    )
    traced_df = trace_funds(
        *(create_dataframe(spark, *table) for table in rows_and_schemas)
    )
    assert (
        _assert_trace_matches_reference(traced_df, inputs, outputs, labels)["leaf0"]
        == 0.5
    )
    assert sum(row_counts) < 5 * len(inputs)


def test_trace_handles_long_chains_cycles_and_zero_value_or_missing_outputs(spark):
    rng = random.Random(0)
    spends = [(f"c{n + 1}", f"c{n}") for n in range(1_000)] + [
        ("c0", "mixed"),
        ("c0", "clean"),
    ]
    spends += [(f"d{a}", f"d{b}") for a in range(6) for b in range(6)]
    spends += [
        ("d0", "c1000"),
        ("d1", "clean"),
        ("r0", "r1"),
        ("r1", "r2"),
        ("r2", "r0"),
    ]
    spends += [
        ("after", "r0"),
        ("after", "mixed"),
        ("after", "mixed"),
        ("after", "not stored"),
    ]
    spends += [("loop", "loop"), ("loop", "dust"), ("nothing", "zero")]
    outputs_by_txid = {
        txid: (rng.randint(1, 9), "plain") for txid in ["clean", *dict(spends)]
    }
    outputs_by_txid |= {"mixed": (2, "M"), "dust": (2**-27, "M"), "zero": (0, "M")}
    inputs = [(*spend, 0) for spend in spends]
    labels = [("M", "mixer"), ("plain", "Mixer")]
    outputs = [
        (txid, float(value), 0, [address, "M"])
        for txid, (value, address) in outputs_by_txid.items()
    ]

    rows_and_schemas = zip(
        (inputs, outputs, labels), (schemas.INPUTS, schemas.OUTPUTS, schemas.LABELS)
    )
    traced_df = trace_funds(
        *(create_dataframe(spark, *table) for table in rows_and_schemas)
    )
    shares = _assert_trace_matches_reference(traced_df, inputs, outputs, labels)
    assert 0 < shares["d5"] < shares["c1000"] < 1
    assert (shares["r0"], shares["nothing"], shares["loop"]) == (0, 0, 1)
