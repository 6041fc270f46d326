"""Trace funds from labelled addresses through any number of transactions.

A transaction's share of traced value is the weighted mean of its inputs' shares. This gives one
linear equation per transaction, stored as *terms*: one row with a ``weight`` for each unsolved
``parent``, plus a constant term (null parent) with the resolved weight and its ``traced`` amount.

The system is solved exactly by Gaussian elimination. Each iteration selects pivots with low
fill-in, substitutes them into the other equations, and eliminates the equations that are no longer
referenced. A chain of spends shrinks by a third per iteration, and a cycle contracts to a
self-loop, which cancels out of its own equation. The eliminated equations are then solved by back
substitution.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.edges import SPENT_OUTPUT_KEY, with_output_address
from ledgerloom.operators.joins import (
    BROADCAST_KEYS,
    build_key_hasher,
    join_dimension,
    union_by_name,
)
from ledgerloom.sources.scratch import (
    MaterializedResult,
    materialize,
    read_materialized,
    materialize_with_metrics,
)

MIXER_LABEL = "mixer"

# Initial fill-in limit: the maximum number of terms that substituting one equation may add to the
# system. The limit is raised while cycles prevent any equation from being solved.
MAX_ADDED_TERMS = 4


def trace_funds(
    inputs: DataFrame, outputs: DataFrame, labels: DataFrame, label: str = MIXER_LABEL
) -> DataFrame:
    """Return each output with the ``traced_share`` of its value from addresses with ``label``.

    Outputs to those addresses are flagged ``is_source`` and have a share of 1. Inputs that
    reference a missing output are ignored, a double-spent output counts in full for each spend,
    and duplicate rows count once. Transactions with no input value and cycles with no external
    inflow have a share of 0.
    """
    source_addresses = labels.filter(F.col("label") == label).select(
        "address", F.lit(True).alias("is_source")
    )
    flagged_outputs = join_dimension(
        with_output_address(outputs).distinct(),
        source_addresses.distinct(),
        "address",
        "left",
    )
    flagged_outputs = materialize(flagged_outputs.fillna({"is_source": False}))
    input_txids = inputs.select(F.explode(F.array("txid", "vin_txid")).alias("txid"))
    hash_key = build_key_hasher(
        union_by_name([input_txids, flagged_outputs.select("txid")])
    )
    output_values = flagged_outputs.select(hash_key("txid"), "n", "value", "is_source")
    hashed_inputs = inputs.withColumns(
        {name: hash_key(name) for name in ("txid", "vin_txid")}
    ).distinct()
    terms = join_dimension(
        hashed_inputs,
        output_values.toDF(*SPENT_OUTPUT_KEY, "value", "is_source"),
        SPENT_OUTPUT_KEY,
    ).selectExpr(
        "txid",
        "IF(is_source, NULL, vin_txid) AS parent",
        "coalesce(value, 0D) AS weight",
        "IF(is_source, coalesce(value, 0D), 0D) AS traced",
    )
    shares = _solve_equations(terms).filter("share != 0").toDF("spender", "share")
    share = F.when(F.col("is_source"), 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    traced_outputs = join_dimension(
        flagged_outputs.withColumn("spender", hash_key("txid")),
        shares,
        "spender",
        "left",
    )
    return traced_outputs.select(
        "txid", "n", "address", "value", "is_source", share.alias("traced_share")
    )


def _solve_equations(terms: DataFrame) -> DataFrame:
    """Solve the linear system and return the ``share`` of each txid in ``terms``."""
    terms = materialize(terms)
    spenders = terms.selectExpr("txid AS parent", "txid AS spender").distinct()
    initial_terms = join_dimension(terms, spenders, "parent", "left").withColumn(
        "parent", F.col("spender")
    )
    active_terms = materialize(
        _combine_like_terms(initial_terms.withColumn("leaves", F.lit(False)))
    ).drop("leaves")
    max_fill_in = MAX_ADDED_TERMS
    steps = []
    solutions = []
    for iteration in count():
        pivots = materialize_with_metrics(
            _select_pivots(active_terms, max_fill_in, iteration),
            solved=F.expr("count_if(open = 0)"),
        )
        step = materialize_with_metrics(
            _combine_like_terms(_substitute_pivots(active_terms, pivots)),
            leaving=F.count_if("leaves"),
        )
        pivots.discard()
        steps.append(step)
        if step.metrics["leaving"] == step.count:
            break
        active_terms = step.rows.filter("NOT leaves").drop("leaves")
        if not pivots.metrics["solved"]:
            max_fill_in = min(2 * max_fill_in + 1, step.count**2)
    for step in reversed(steps):
        if step.metrics["leaving"] or not solutions:
            solutions.append(
                materialize_with_metrics(
                    _back_substitute(step.rows.filter("leaves"), solutions)
                )
            )
        step.discard()
    return read_materialized(solutions)


def _combine_like_terms(terms: DataFrame) -> DataFrame:
    """Sum each equation's terms by parent, dropping self-loops because they cancel out."""
    is_self_loop = F.col("parent").eqNullSafe(F.col("txid"))
    parent = F.when(~is_self_loop & (F.col("weight") > 0), F.col("parent")).alias(
        "parent"
    )
    weight = F.when(is_self_loop, 0.0).otherwise(F.col("weight"))
    sums = F.sum(weight).alias("weight"), F.sum("traced").alias("traced")
    return terms.groupBy("txid", parent, "leaves").agg(*sums)


def _select_pivots(terms: DataFrame, max_fill_in: int, seed: int) -> DataFrame:
    """Return the pivot equations with their totals and a ``leaves`` flag marking elimination.

    An unreferenced equation (``named`` is 0) is eliminated. A solved equation is substituted but
    retained while inherited terms still reference it. An equation within the fill-in limit is
    substituted and eliminated, unless an adjacent candidate has a lower hash. This ensures that no
    remaining term references an eliminated equation.
    """

    def seeded_hash(col_name: str) -> Column:
        return F.xxhash64(F.lit(seed), col_name)

    dependencies = terms.filter("parent IS NOT NULL")
    term_stats = terms.selectExpr(
        "txid", "weight AS total", "INT(parent IS NOT NULL) AS open", "0 named"
    )
    endpoints = term_stats.union(dependencies.selectExpr("parent", "0D", "0", "1"))
    equations = endpoints.groupBy("txid").agg(
        *[F.sum(name).alias(name) for name in term_stats.columns[1:]]
    )
    candidates = equations.filter(
        F.expr("open * named - open - named") <= float(max_fill_in)
    )
    is_intermediate = (F.col("open") > 0) & (F.col("named") > 0)

    has_priority = seeded_hash("txid") < seeded_hash("parent")
    conflicts = dependencies.select(
        F.when(has_priority, F.col("txid")).otherwise(F.col("parent")).alias("txid"),
        F.when(has_priority, F.col("parent")).otherwise(F.col("txid")).alias("loser"),
    )
    excluded_txids = (
        join_dimension(
            conflicts, candidates.filter(is_intermediate), "txid", "left_semi"
        )
        .select("loser")
        .distinct()
    )
    pivots = candidates.join(
        excluded_txids, is_intermediate & (F.col("txid") == F.col("loser")), "left_anti"
    )
    return pivots.withColumn("leaves", F.expr("open > 0 OR named = 0"))


def _substitute_pivots(terms: DataFrame, pivots: MaterializedResult) -> DataFrame:
    """Replace references to pivots with their terms, and add the ``leaves`` flag to all rows."""
    equations = (
        F.broadcast(pivots.rows) if pivots.count <= BROADCAST_KEYS else pivots.rows
    )
    pivot_terms = join_dimension(
        terms, equations.filter("named > 0"), "txid"
    ).selectExpr(
        "txid AS parent",
        "parent AS ancestor",
        "IF(open > 0 AND total > 0, weight / total, DOUBLE(parent IS NULL)) AS part",
        "IF(total > 0, least(traced / total, 1D), 0D) AS share",
    )
    flagged_terms = join_dimension(
        terms, equations.select("txid", "leaves"), "txid", "left"
    )
    flagged_terms = flagged_terms.fillna({"leaves": False})
    expanded_terms = join_dimension(
        flagged_terms.filter("parent IS NOT NULL"), pivot_terms, "parent", "left"
    ).selectExpr(
        "txid",
        "IF(part IS NULL, parent, ancestor) AS parent",
        "weight * coalesce(part, 1D) AS weight",
        "weight * coalesce(share, 0D) AS traced",
        "leaves",
    )
    return union_by_name([flagged_terms.filter("parent IS NULL"), expanded_terms])


def _back_substitute(
    terms: DataFrame, solutions: list[MaterializedResult]
) -> DataFrame:
    """Compute the ``share`` of equations whose parents are all in ``solutions``."""
    if solutions:
        parent_shares = read_materialized(solutions).toDF("parent", "share")
        resolved_terms = join_dimension(terms, parent_shares, "parent").withColumn(
            "traced", F.expr("weight * share")
        )
        terms = union_by_name([terms.filter("parent IS NULL"), resolved_terms])
    share_expr = (
        "IF(sum(weight) > 0, least(sum(traced) / sum(weight), 1D), 0D) AS share"
    )
    return terms.groupBy("txid").agg(F.expr(share_expr))
