"""PageRank over decay-weighted transfers, by passing on what each node has not passed on yet.

Every node starts with one unit. It keeps what it gets as score, and passes the damped amount to its
receivers. What random jumps and nodes without receivers spread is the same for all nodes, so it
only scales the scores, and dividing by their sum accounts for both.
"""

from contextlib import closing
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.time import DECAY_RATE, decay_weight
from ledgerloom.graph.blocks import Block, BlockGraph, Cargo, block_count, make_records
from ledgerloom.graph.digraph import join_node_attribute
from ledgerloom.operators.joins import join_dimension
from ledgerloom.operators.ordering import with_random_index
from ledgerloom.operators.transfers import PAIR_COLUMNS, explode_endpoints, with_age
from ledgerloom.sources.scratch import materialize, materialize_with_metrics

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_BLOCK_SIZE = 250_000

_SCORE_DTYPE = np.dtype([("node", "i8"), ("score", "f8"), ("unpassed", "f8")])


def pagerank(
    transfers: DataFrame,
    rate: float = DECAY_RATE,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Each ``address`` with its ``pagerank``, where recent transfers carry most; the sum is 1.

    Self-transfers and parallel ones count. A node stops passing on amounts below ``tolerance``, and
    as it started with 1, that also bounds the relative error of every score.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and the tolerance above 0")
    pairs = materialize(_compute_relative_weights(transfers, rate))
    nodes = materialize_with_metrics(
        with_random_index(explode_endpoints(pairs).distinct(), "address", "node")
    )
    sent = pairs.groupBy("from_address").agg(F.sum("weight").alias("sent"))
    shares = join_dimension(pairs, sent, "from_address").selectExpr(
        *PAIR_COLUMNS, "ln(weight / sent) log_weight"
    )
    edges = join_node_attribute(shares.dropna(), nodes.rows, "node", "src", "dst")
    edges = materialize_with_metrics(edges.select("src", "dst", "log_weight"))

    count = block_count(
        transfers.sparkSession, nodes.count + edges.count, MAX_BLOCK_SIZE
    )
    with closing(BlockGraph(edges.rows, nodes.count, count)) as blocks:
        start = blocks.parcels("scores", nodes, _SCORE_DTYPE)
        run = blocks.run(partial(_propagate_rank, damping, tolerance), start)
    scores = materialize_with_metrics(
        run.kept("scores", _SCORE_DTYPE), total=F.sum("score")
    )
    run.discard()
    share = F.col("score") / (scores.metrics["total"] or 1.0)
    return nodes.rows.join(scores.rows, "node").select(
        "address", share.alias("pagerank")
    )


def _compute_relative_weights(transfers: DataFrame, rate: float) -> DataFrame:
    """Pair weights relative to the sender's latest transfer, so that they cannot all underflow."""
    by_age = with_age(transfers).groupBy(*PAIR_COLUMNS, "age_days").count()
    youngest = by_age.groupBy("from_address").agg(F.min("age_days").alias("youngest"))
    weight = F.sum(
        F.col("count") * decay_weight(F.col("age_days") - F.col("youngest"), rate)
    )
    return (
        join_dimension(by_age, youngest, "from_address")
        .groupBy(*PAIR_COLUMNS)
        .agg(weight.alias("weight"))
    )


def _scale_by_edge_weight(
    records: np.ndarray, _: np.ndarray, log_weight: np.ndarray
) -> None:
    records["amount"] *= np.exp(log_weight)


_RANK_MESSAGE = Cargo.of_amounts("f8", np.add, _scale_by_edge_weight)


def _propagate_rank(damping: float, tolerance: float, block: Block) -> None:
    if block.step:
        own = block.read("scores", _SCORE_DTYPE)
        passed = block.receive("passed", _RANK_MESSAGE, False)
        gain = np.bincount(block.place(passed["node"]), passed["amount"], len(own))
    else:
        own = make_records(_SCORE_DTYPE, node=block.nodes)
        gain = 1.0
    own["score"] += gain
    own["unpassed"] += gain
    due = own["unpassed"] > tolerance
    amounts = make_records(
        _RANK_MESSAGE.record, node=block.nodes, amount=damping * own["unpassed"]
    )[due]
    own["unpassed"][due] = 0
    block.keep("scores", own)
    block.send("passed", amounts, _RANK_MESSAGE, backwards=False)
