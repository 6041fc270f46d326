"""Test the CLI end to end, from loading stored responses to looking up labels."""

import inspect
import logging

import pytest

from ledgerloom import cli
from ledgerloom.sources.warehouse import Warehouse
from tests import awkward_ledger
from tests.support import data_files


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Yield a function that runs a CLI command on an isolated warehouse and returns its stdout."""
    warehouse_dir = awkward_ledger.write(tmp_path)
    # Prevent post-command scratch cleanup from deleting other tests' directories.
    monkeypatch.setattr("ledgerloom.sources.scratch._run_folders", {})

    def run_command(name, *args):
        cli.main([name, warehouse_dir, *map(str, args)])
        return capsys.readouterr().out

    yield run_command
    logging.getLogger("ledgerloom").setLevel(logging.NOTSET)


def test_command_options_match_function_parameters():
    for job, options in cli._commands:
        names = [flag.removeprefix("--").replace("-", "_") for flag, _ in options]
        assert sorted(inspect.signature(job).parameters) == sorted(["ledger", *names])


def test_load_backfill_and_maintenance_commands(spark, tmp_path, run):
    assert run("load-blocks", "--end", awkward_ledger.BASE_HEIGHT + 29) == "1\n"
    assert run("load-transactions") == "16\n"
    assert run("load-inputs-outputs") == "[6, 8]\n"
    run("backfill-blocks")
    assert run("backfill-transactions") == "4\n"
    run("consolidate", "blocks", "--rewrite")
    assert len(Warehouse(spark, str(tmp_path)).blocks.read().inputFiles()) == 1
    assert run("unused-files") == f"{tmp_path}/chain_blocks.parquet/_retired\n"
    assert "blocks_passed" in run("run-night")
    assert "tip_responses" in run("quarantine")


def test_consolidate_ingests_external_files_without_deleting_them(spark, tmp_path, run):
    inputs = Warehouse(spark, str(tmp_path)).inputs
    inputs.read().repartition(5).write.parquet(str(tmp_path / "batches"))
    run("consolidate", "inputs", "--add", tmp_path / "batches")
    assert (inputs.read().count(), len(inputs.read().inputFiles())) == (28, 2)
    assert len(data_files(tmp_path / "batches")) == 5


def test_build_and_query_graph(run):
    run("build-graph", "--year", 2022, "--decay-rate", 0.1)
    assert "node_count" in run("explore", "--year", 2022)
    labels = run("look-up", "--year", 2022, "nobody", "A")
    assert "exchange" in labels and "nobody" not in labels


def test_checks_and_summaries(tmp_path, run):
    assert "duplicate_hashes" in run("check-blocks")
    assert "coinbase_consistent" in run("check-transactions")
    assert "timestamp_ntz" in run("check-edges")
    assert "vin_txid" in run("summarize", tmp_path / "tx_inputs.parquet")
    assert run("daily-summary") == "10\n"
    run("check-inputs-outputs")
    assert (tmp_path / "reports" / "unknown_parents").exists()


def test_model_trained_on_one_year_scores_another(run):
    assert "weighted_f1" in run("train-attention", "--year", 2013, "--epochs", 1)
    assert "weighted_f1" in run("score", "--year", 2022)


def test_analysis_and_history_repair_commands(run):
    assert "mean_nll" in run("resume-attention", "--year", 2013, "--epochs", 1)
    assert "pagerank" in run("rank-influence", "--year", 2013, "--damping", 0.05)
    assert "traced_share" in run("trace")
    assert run("resolve-reorgs").strip().isdigit()
    assert "2013" in run("relabel")


def test_stream_resumes_from_checkpoint(spark, tmp_path, run):
    ledger = Warehouse(spark, str(tmp_path))
    ledger.transactions.read().write.parquet(str(tmp_path / "landing"))
    for _ in range(2):
        run("stream", "height-status", tmp_path / "landing")
    total_rows = sum(row.row_count for row in ledger.height_status.read().collect())
    assert total_rows == len(awkward_ledger.TRANSACTIONS)
