"""Approximate closeness centrality from all sources at once with HyperBall (Boldi and Vigna, 2013).

Each node has a HyperLogLog counter of the nodes that reach it within a given number of hops.
Merging counters along the edges extends that radius by one hop, and a counter's growth gives the
number of nodes at each distance. Sources are not sampled, so the error depends only on the counters
and not on the graph.

Registers are unary-encoded, so the maximum of two is their bitwise OR. Counters can therefore be
propagated as the bitmasks of an ordinary search, including over the contracted form of a deep graph.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.graph import paths
from ledgerloom.graph.digraph import Digraph

# The relative standard error is 1.04 / sqrt(NUM_REGISTERS), so 10% is over three standard errors.
NUM_REGISTERS = 1_024

# Extra bits per register beyond log2 of the number of nodes per register.
SPARE_BITS = 8


def closeness(
    graph: Digraph, registers: int = NUM_REGISTERS, seed: int = 0
) -> DataFrame:
    """Estimate ``paths.closeness`` in time linear in the graph size; unreachable nodes score 0.

    If there are fewer senders than bits in a counter, each gets a bit and the result is exact.
    """
    register_width = (graph.node_count // registers).bit_length() + SPARE_BITS
    registers_per_word = 64 // register_width
    word_count = math.ceil(registers / registers_per_word)
    senders = paths.senders(graph)
    if senders.count() <= 64 * word_count:
        return paths.closeness(graph).select("address", "closeness")

    hashed = senders.selectExpr(
        "node",
        f"pmod(xxhash64(address, {seed}, 0), {registers}) AS register",
        f"xxhash64(address, {seed}, 1) & {2**register_width - 1} AS coins",
    )
    unary_rank = f"(coins ^ (coins - 1)) & {2**register_width - 1}"
    initial_counters = hashed.selectExpr(
        "node",
        f"register DIV {registers_per_word} AS source",
        f"shiftleft({unary_rank}, INT(register % {registers_per_word} * {register_width})) AS amount",
    )

    def compute_register_deltas(updates: DataFrame) -> DataFrame:
        """Compute each hop's newly set registers (``opened``) and drop in sum(2^-rank) (``fall``)."""
        low_bit_mask = sum(
            1 << register_width * lane for lane in range(registers_per_word)
        )
        shifted = [F.shiftrightunsigned("amount", bit) for bit in range(register_width)]
        bit_counts = [
            F.bit_count(bits.bitwiseAND(F.lit(low_bit_mask))) for bits in shifted
        ]
        sum_decrease = reduce(
            add, (count / 2 ** (bit + 1) for bit, count in enumerate(bit_counts))
        )
        return updates.select(
            "node", "hops", bit_counts[0].alias("opened"), sum_decrease.alias("fall")
        )

    with paths.network_of(graph) as network:
        deltas = network.reach(
            initial_counters, word_count, compute_register_deltas, ["node", "hops"]
        )
    hop_window = Window.partitionBy("node").orderBy("hops")
    cumulative = deltas.withColumns(
        {name: F.sum(name).over(hop_window) for name in ("opened", "fall")}
    )
    ball_sizes = cumulative.withColumn(
        "size", _estimate_cardinality(F.col("opened"), F.col("fall"), registers)
    )
    hop_counts = ball_sizes.withColumn(
        "ring", F.col("size") - F.lag("size", default=0.0).over(hop_window)
    )
    totals = [
        F.sum("ring").alias("reached_by"),
        F.expr("sum(ring * hops) AS total_hops"),
    ]
    scores = paths.with_closeness(
        graph, hop_counts.filter("hops > 0").groupBy("node").agg(*totals)
    )
    return scores.select("address", "closeness")


def _estimate_cardinality(
    nonzero_registers: Column, sum_decrease: Column, registers: int
) -> Column:
    """Apply the estimator of Ertl (2017), which is unbiased at small and large cardinalities."""
    empty_fraction = 1 - nonzero_registers / registers
    powers = range(1, registers.bit_length() + 6)
    empty_correction = reduce(
        add, (F.pow(empty_fraction, 2.0**k) * 2.0 ** (k - 1) for k in powers)
    )
    return (
        registers**2
        / (2 * math.log(2))
        / (registers - sum_decrease + registers * empty_correction)
    )
