"""Command-line interface for the jobs: ``python -m ledgerloom COMMAND WAREHOUSE [options]``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerloom import schemas
from ledgerloom.functions.time import DECAY_RATE
from ledgerloom.graph import reports as graph_reports
from ledgerloom.graph.digraph import Digraph
from ledgerloom.graph.pagerank import DAMPING, pagerank
from ledgerloom.graph.snapshot import Snapshot, lookup_address_labels
from ledgerloom.learning.attention_training import DEFAULT_SETTINGS
from ledgerloom.learning.optimize import Schedule
from ledgerloom.learning.search import TRIALS
from ledgerloom.learning.split import SEED
from ledgerloom.operators.heights import DEFAULT_END_HEIGHT, DEFAULT_START_HEIGHT
from ledgerloom.operators.ingest import parse_tip_heights
from ledgerloom.operators.tracing import MIXER_LABEL, trace_funds
from ledgerloom.plans import (
    checks,
    derived,
    live,
    loads,
    modelling,
    nightly,
    reorgs,
    snapshots,
)
from ledgerloom.plans.relabel import relabel_edges
from ledgerloom.session import build_session
from ledgerloom.sources import files
from ledgerloom.sources.datasets import read_dataset
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.node import NODE_URL, HttpTransport, Node
from ledgerloom.sources.scratch import clear_scratch
from ledgerloom.sources.staging import TARGET_FILE_BYTES, StagingArea
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import derived as derived_streams
from ledgerloom.streaming import loads as load_streams
from ledgerloom.streaming.landing import run_available_now, read_landing_stream

MAX_DISPLAY_ROWS = 100

STREAMS = {
    "blocks": (load_streams.load_blocks, schemas.BLOCK_STATS_RESPONSES),
    "transactions": (load_streams.load_transactions, schemas.BLOCK_RESPONSES),
    "inputs-outputs": (load_streams.load_inputs_and_outputs, schemas.TX_RESPONSES),
    "edges": (derived_streams.track_edges, schemas.INPUTS),
    "daily-activity": (derived_streams.track_daily_activity, schemas.TRANSACTIONS),
    "height-status": (derived_streams.track_height_status, schemas.TRANSACTIONS),
    "address-totals": (derived_streams.track_address_totals, schemas.TRANSFERS),
    "pair-activity": (derived_streams.track_pair_activity, schemas.TRANSFERS),
}

_commands: list[tuple[Callable, Sequence[tuple[str, dict]]]] = []


def option(name: str, help_text: str, **kwargs) -> tuple[str, dict]:
    """Define an argparse argument, passed to the command as the parameter of the same name."""
    return name, {"help": help_text, **kwargs}


def command(*options: tuple[str, dict]) -> Callable:
    """Register a function that takes a warehouse as a subcommand, using its name and docstring."""

    def register(job: Callable) -> Callable:
        _commands.append((job, options))
        return job

    return register


HEIGHT_OPTIONS = option("--start", "first height", type=int), option(
    "--end", "last height", type=int
)
HALF_OPEN_HEIGHT_OPTIONS = (
    option("--start", "first height", type=int, default=DEFAULT_START_HEIGHT),
    option(
        "--end", "first height that is left out", type=int, default=DEFAULT_END_HEIGHT
    ),
)
NODE_OPTION = option(
    "--node",
    "fetch from the node at this URL, as RPC_USER with RPC_PASSWORD, not from stored responses",
    nargs="?",
    const=NODE_URL,
)
TABLE_PATH_OPTION = option(
    "--table", "the table's location, if it is not the warehouse's own"
)
YEAR_OPTION = option(
    "--year", "the yearly window; the whole history if left out", type=int
)
DECAY_RATE_OPTION = option(
    "--decay-rate", "decay of edge weights per day", type=float, default=DECAY_RATE
)
SEED_OPTION = option(
    "--seed", "seed of the split and the training", type=int, default=SEED
)
EPOCHS_OPTION = option(
    "--epochs", "passes over the training nodes", type=int, default=Schedule.epochs
)
SPLIT_OPTION = option(
    "--split", "no CSV value has a line break, so read in pieces", action="store_true"
)
STORED_OPTION = option(
    "--stored", "use the stored snapshot, not the edge table", action="store_true"
)


def _load_graph(
    ledger: Warehouse, year: int | None, stored: bool
) -> Snapshot | DataFrame:
    if stored:
        return snapshots.SnapshotStore(ledger.spark, ledger.snapshots).load(year)
    return ledger.transfers.read_period(year)


def _load_digraph(ledger: Warehouse, year: int | None, stored: bool) -> Digraph:
    graph = _load_graph(ledger, year, stored)
    return graph.digraph() if stored else Digraph.of(graph)


def _create_node_client(url: str | None) -> Node | None:
    return Node(HttpTransport.from_environment(url)) if url else None


@command(option("--node", "the node's URL", default=NODE_URL))
def check_node(ledger, node):
    """Query the node's tip height from an executor to verify the URL and credentials."""
    return parse_tip_heights(live.poll_tip(ledger, _create_node_client(node)))


@command(*HEIGHT_OPTIONS, NODE_OPTION)
def load_blocks(ledger, start, end, node):
    """Append new blocks, by default from the highest stored block to the node's tip."""
    if node:
        return live.load_blocks(ledger, _create_node_client(node), start, end)
    responses = ledger.stats_responses.read(), ledger.tip_responses.read_or_empty()
    return loads.load_blocks(ledger, *responses, start, end)


@command(*HEIGHT_OPTIONS, NODE_OPTION)
def load_transactions(ledger, start, end, node):
    """Append transactions for blocks that have none loaded yet."""
    if node:
        return live.load_transactions(ledger, _create_node_client(node), start, end)
    return loads.load_transactions(ledger, ledger.block_responses.read(), start, end)


@command(*HALF_OPEN_HEIGHT_OPTIONS, NODE_OPTION)
def load_inputs_outputs(ledger, start, end, node):
    """Append the inputs and outputs of the transactions in a height range."""
    if node:
        return live.load_inputs_and_outputs(
            ledger, _create_node_client(node), start, end
        )
    responses = ledger.tx_responses.read()
    return [
        load(ledger, responses, start, end)
        for load in (loads.load_inputs, loads.load_outputs)
    ]


@command(NODE_OPTION)
def run_night(ledger, node):
    """Run the nightly pipeline: load blocks and their transactions, then validate both tables."""
    return nightly.run_nightly_pipeline(ledger, _create_node_client(node))


@command()
def resolve_reorgs(ledger):
    """Load up to the tip, then replace blocks orphaned by a reorg, along with their transactions."""
    return reorgs.load_and_resolve_reorgs(ledger)


@command(*HALF_OPEN_HEIGHT_OPTIONS)
def refresh_edges(ledger, start, end):
    """Run all four loads from stored responses, validate the results, and rebuild the edge table."""
    return nightly.refresh_edges(ledger, start, end)


@command(*HEIGHT_OPTIONS)
def backfill_blocks(ledger, start, end):
    """Insert heights that earlier loads missed and replace incomplete blocks."""
    loads.backfill_blocks(ledger, ledger.stats_responses.read(), start, end)


@command(*HEIGHT_OPTIONS)
def backfill_transactions(ledger, start, end):
    """Insert missing transactions for heights that are already loaded."""
    return loads.backfill_transactions(
        ledger, ledger.block_responses.read(), start, end
    )


@command(
    option(
        "table",
        "table",
        choices=["blocks", "transactions", "inputs", "outputs", "transfers"],
    ),
    option(
        "--add",
        "first stage the rows of these Parquet files, which are left as they are",
    ),
    option(
        "--rewrite", "rewrite the table's existing files as well", action="store_true"
    ),
    option(
        "--file-bytes", "size to aim at per file", type=int, default=TARGET_FILE_BYTES
    ),
)
def consolidate(ledger, table, add, rewrite, file_bytes):
    """Compact a table's staged files into larger files."""
    staging = StagingArea(getattr(ledger, table), file_bytes)
    if add:
        staging.add(read_dataset(ledger.spark, add, staging.table.schema))
    staging.consolidate(rewrite)


@command(
    option("csv", "CSV file or folder with the header address,label"), SPLIT_OPTION
)
def import_labels(ledger, csv, split):
    """Overwrite the label table from CSV."""
    return loads.import_labels(ledger, csv, line_breaks=not split)


@command(
    option("kind", "what to extract", choices=loads.BLOCK_EXTRACTORS),
    option("files", "text files with one block response per line"),
)
def extract(ledger, kind, files):
    """Extract inputs or outputs from raw block responses into block_inputs or block_outputs."""
    return loads.extract_from_blocks(ledger, files, kind).path


@command()
def unused_files(ledger):
    """List directories of files superseded in earlier runs, which are safe to delete."""
    tables = [*ledger.stored_tables(), *ledger.reports.tables()]
    retired_dirs = [
        f"{path}/{files.RETIRED_DIR}"
        for path in (ledger.snapshots, *(t.path for t in tables))
    ]
    existing_dirs = [path for path in retired_dirs if files.exists(ledger.spark, path)]
    return "\n".join(
        path for path in existing_dirs if files.get_size_bytes(ledger.spark, path)
    )


@command()
def quarantine(ledger):
    """Quarantine invalid responses, recording a reason for each."""
    loads.quarantine_responses(ledger)
    return ledger.reports.read("response_counts")


@command(TABLE_PATH_OPTION)
def check_blocks(ledger, table):
    """Check the blocks for duplicates, gaps and missing values."""
    return checks.check_blocks(
        ledger.spark, table or ledger.blocks.path, ledger.reports
    )


@command(TABLE_PATH_OPTION)
def check_transactions(ledger, table):
    """Check the transactions for missing ids and coinbases."""
    path = table or ledger.transactions.path
    return checks.check_transactions(ledger.spark, path, ledger.reports)


@command()
def check_inputs_outputs(ledger):
    """Check that inputs spend stored transactions and that outputs have inputs."""
    nightly.check_references(ledger)


@command()
def check_edges(ledger):
    """Profile the edge table using exact statistics."""
    return checks.check_edge_table(ledger.transfers.read(), ledger.reports)


@command(
    option("paths", "CSV files, Parquet files or Parquet folders", nargs="+"),
    SPLIT_OPTION,
)
def summarize(ledger, paths, split):
    """Profile the columns of the given datasets."""
    summary = checks.summarize_datasets(ledger.spark, paths, line_breaks=not split)
    return ledger.reports.note("dataset_summary", summary)


@command()
def daily_summary(ledger):
    """Rebuild the daily counts."""
    return derived.build_daily_summary(ledger)


@command()
def build_edges(ledger):
    """Rebuild the edge table from the ledger and the labels."""
    return derived.build_ledger_edges(ledger)


@command(
    DECAY_RATE_OPTION,
    option("--labels", "the new list as CSV or Parquet, if not the warehouse's own"),
)
def relabel(ledger, decay_rate, labels):
    """Apply a label list to the edge table and rebuild the affected yearly snapshots."""
    labels_df = read_dataset(ledger.spark, labels or ledger.labels.path, schemas.LABELS)
    store = snapshots.SnapshotStore(ledger.spark, ledger.snapshots)
    return relabel_edges(
        labels_df, ledger.transfers, ledger.unlabelled_payments, store, decay_rate
    )


@command(
    option("--label", "the label of the addresses to trace from", default=MIXER_LABEL)
)
def trace(ledger, label):
    """Report the share of each output's value that passed through addresses with the given label."""
    tables = ledger.inputs.read(), ledger.outputs.read(), ledger.labels.read()
    return ledger.reports.note("traced_outputs", trace_funds(*tables, label))


@command(
    YEAR_OPTION,
    DECAY_RATE_OPTION,
    option("--resume", "keep an edge table that exists", action="store_true"),
)
def build_graph(ledger, year, decay_rate, resume):
    """Build the edge table and then a snapshot of it."""
    derived.build_edges_and_snapshot(ledger, year, decay_rate, resume)


@command(YEAR_OPTION, DECAY_RATE_OPTION)
def build_snapshot(ledger, year, decay_rate):
    """Write one snapshot of the edge table."""
    derived.build_snapshot(ledger, year, decay_rate)


@command(
    option("start", "first instant, such as 2013-03-01", type=datetime.fromisoformat),
    option("end", "last instant", type=datetime.fromisoformat),
    DECAY_RATE_OPTION,
)
def build_snapshot_between(ledger, start, end, decay_rate):
    """Write a snapshot of the edge table between two UTC timestamps."""
    derived.build_snapshot(ledger, (start, end), decay_rate)


@command(DECAY_RATE_OPTION)
def build_all_snapshots(ledger, decay_rate):
    """Write a snapshot of the edge table for every year."""
    derived.build_all_snapshots(ledger, decay_rate)


@command(YEAR_OPTION)
def explore(ledger, year):
    """Summarise a stored snapshot."""
    snapshot = _load_graph(ledger, year, stored=True)
    return snapshots.explore_snapshot(snapshot, ledger.reports)


@command(YEAR_OPTION, option("addresses", "addresses to look up", nargs="+"))
def look_up(ledger, year, addresses):
    """Look up the labels of the given addresses in a stored snapshot."""
    snapshot = _load_graph(ledger, year, stored=True)
    request_df = create_dataframe(
        ledger.spark, [(0, addresses)], schemas.REVIEW_REQUESTS
    )
    return (
        lookup_address_labels(request_df, snapshot)
        .orderBy("list_position")
        .select("address", "label")
    )


@command(YEAR_OPTION, STORED_OPTION)
def measure(ledger, year, stored):
    """Report a graph's size, density, average values and estimated path length."""
    graph = _load_digraph(ledger, year, stored)
    return ledger.reports.note("graph_measures", graph_reports.measures_report(graph))


@command(YEAR_OPTION, STORED_OPTION)
def top_addresses(ledger, year, stored):
    """Report a graph's most central addresses."""
    graph = _load_digraph(ledger, year, stored)
    return ledger.reports.note(
        "top_addresses", graph_reports.top_addresses(graph), "place"
    )


@command(
    YEAR_OPTION,
    DECAY_RATE_OPTION,
    option("--damping", "the share passed on", type=float, default=DAMPING),
)
def rank_influence(ledger, year, decay_rate, damping):
    """Report every address's PageRank over the decay-weighted edges, and show the top scores."""
    scores = pagerank(ledger.transfers.read_period(year), decay_rate, damping)
    return ledger.reports.note("pagerank", scores).orderBy("pagerank", ascending=False)


@command(YEAR_OPTION)
def measure_nodes(ledger, year):
    """Report the exact centralities of every node in a stored snapshot."""
    snapshots.measure_snapshot(_load_graph(ledger, year, stored=True), ledger.reports)
    return ledger.reports.read("graph_measures")


@command(
    YEAR_OPTION,
    STORED_OPTION,
    SEED_OPTION,
    EPOCHS_OPTION,
    option("--trials", "settings to try first", type=int),
)
def train_attention(ledger, year, stored, seed, epochs, trials):
    """Train the graph attention classifier, and report its predictions and test scores."""
    graph = _load_graph(ledger, year, stored)
    modelling.classify_by_attention(
        graph, ledger.reports, trials or 0, Schedule(epochs), seed
    )
    return ledger.reports.read("test_scores")


@command(
    YEAR_OPTION,
    SEED_OPTION,
    EPOCHS_OPTION,
    option("--model", "the saved model's location, if it is not the warehouse's own"),
    option(
        "--learning-rate",
        "step size",
        type=float,
        default=DEFAULT_SETTINGS.learning_rate,
    ),
    option(
        "--weight-decay",
        "L2 penalty",
        type=float,
        default=DEFAULT_SETTINGS.weight_decay,
    ),
)
def resume_attention(ledger, year, seed, epochs, model, learning_rate, weight_decay):
    """Continue training a saved attention model; reruns resume from the last epoch checkpoint."""
    model = model or ledger.attention_weights.path
    weights_df = read_dataset(ledger.spark, model, schemas.GAT_WEIGHTS)
    training_args = learning_rate, weight_decay, Schedule(epochs), seed
    transfers = ledger.transfers.read_period(year)
    checkpoint_path = ledger.attention_epochs(year)
    checkpoints_df = modelling.resume_training(
        transfers, weights_df, checkpoint_path, *training_args
    ).read()
    return (
        checkpoints_df.filter(f"epoch = {epochs}")
        .select("epoch", "mean_nll", "accuracy")
        .distinct()
    )


@command(YEAR_OPTION)
def score(ledger, year):
    """Classify a year's addresses with the most recently trained attention model."""
    modelling.score_with_reported_model(
        _load_graph(ledger, year, stored=False), ledger.reports
    )
    return ledger.reports.read("scores")


@command(
    YEAR_OPTION,
    STORED_OPTION,
    SEED_OPTION,
    EPOCHS_OPTION,
    option("--trials", "settings to try", type=int, default=TRIALS),
)
def classify(ledger, year, stored, seed, epochs, trials):
    """Tune and refit the node classifier, and report its predictions and test scores."""
    graph = _load_graph(ledger, year, stored)
    modelling.classify_addresses(graph, ledger.reports, trials, Schedule(epochs), seed)
    return ledger.reports.read("test_scores")


@command(
    option("job", "the table to keep current", choices=STREAMS),
    option("landing", "folder of arriving Parquet files"),
)
def stream(ledger, job, landing):
    """Process the files added to the landing directory since the job's last run, then stop."""
    build_writer, schema = STREAMS[job]
    writer = build_writer(read_landing_stream(ledger.spark, landing, schema), ledger)
    run_available_now(writer, f"{ledger.root}/checkpoints/{job}")


@command()
def fold_address_totals(ledger):
    """Merge pending streaming updates into the address totals table so that its readers see them."""
    return f"{derived_streams.address_totals(ledger).fold()} addresses"


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Ledger jobs on Spark."
    )
    parser.add_argument("--cores", type=int, help="run on this many local cores")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _commands:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        subparser.add_argument("warehouse", help="folder of the ledger's tables")
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, print its result, and clear the scratch space it used."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark_conf = dict(entry.split("=", 1) for entry in args.pop("conf"))
    spark = build_session(args.pop("cores"), spark_conf)
    job = args.pop("run")
    ledger = Warehouse(spark, args.pop("warehouse"))
    try:
        result = job(ledger, **args)
        if isinstance(result, DataFrame):
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        elif result is not None:
            print(result)
    finally:
        clear_scratch(spark)
