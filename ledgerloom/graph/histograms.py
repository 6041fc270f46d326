"""Histograms of degrees and edge weights, as tables ready for plotting."""

from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import MaterializedResult, materialize_with_metrics

# Degrees use 50 log-spaced bounds (49 bins); weights use 50 equal-width bins.
DEGREE_BINS = 49
WEIGHT_BINS = 50


def degree_histogram(transfers: DataFrame, bins: int = DEGREE_BINS) -> DataFrame:
    """Count senders by number of transfers sent, in logarithmic bins from 1 to the maximum."""
    degrees = transfers.groupBy("from_address").agg(F.count("*").alias("value"))
    counts = materialize_with_metrics(
        degrees.groupBy("value").count(), greatest=F.max("value")
    )
    max_degree = counts.metrics["greatest"] or 1
    bounds = [max_degree ** (i / bins) for i in range(bins + 1)]
    # Compare integer powers: float rounding could misplace a degree that lies exactly on a bound.
    bin_starts = [
        bisect_left(
            range(max_degree + 1), max_degree**i, key=lambda degree: degree**bins
        )
        for i in range(bins)
    ]
    return _build_histogram(counts, bin_starts, bounds, "node_count")


def weight_histogram(pair_weights: DataFrame, bins: int = WEIGHT_BINS) -> DataFrame:
    """Count transfers by their address pair's weight, in equal-width bins from min to max."""
    weights = pair_weights.selectExpr("weight AS value", "transfer_count AS count")
    counts = materialize_with_metrics(
        weights, least=F.min("value"), greatest=F.max("value")
    )
    low, high = (
        Fraction(counts.metrics[metric] or 0) for metric in ("least", "greatest")
    )
    if low == high:
        low, high = low - Fraction(1, 2), high + Fraction(1, 2)
    bounds = [float(low + (high - low) * i / bins) for i in range(bins + 1)]
    return _build_histogram(counts, bounds[:-1], bounds, "edge_count")


def _build_histogram(
    counts: MaterializedResult,
    bin_starts: Sequence,
    bounds: list[float],
    count_col: str,
) -> DataFrame:
    """Sum (value, count) rows into the last bin with start <= value; empty input yields no bins."""
    value = F.col("value")
    bin_expr = F.when(value >= bin_starts[-1], len(bin_starts) - 1)
    for bin_index in reversed(range(len(bin_starts) - 1)):
        bin_expr = bin_expr.when(value >= bin_starts[bin_index], bin_index)
    bin_counts = counts.rows.groupBy(bin_expr.alias("bin")).agg(
        F.sum("count").alias(count_col)
    )

    bin_ids = counts.rows.sparkSession.range(
        len(bin_starts) if counts.count else 0, numPartitions=1
    )
    bin_index = F.col("id").cast("int")
    bounds_array = F.lit(bounds)
    all_bins = bin_ids.select(
        bin_index.alias("bin"),
        bounds_array[bin_index].alias("lower_bound"),
        bounds_array[bin_index + 1].alias("upper_bound"),
    )
    return all_bins.join(bin_counts, "bin", "left").fillna(0, [count_col])
