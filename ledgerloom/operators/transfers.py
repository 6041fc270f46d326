"""Aggregations over the edge table, in which each row is a transfer.

Operators that accept ``group_cols`` compute a separate result per group, so all years can be
processed in one pass. Totals per address or pair always use ``groupBy`` rather than window
functions, so skewed addresses are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.time import (
    DECAY_RATE,
    age_in_days,
    decay_weight,
    in_period,
    window_years,
)
from ledgerloom.operators.ordering import with_prefix_sums
from ledgerloom.operators.profile import build_quartile_aggregates

YEAR_COLUMN = "snapshot_year"
PAIR_COLUMNS = ("from_address", "to_address")
FEATURE_COLUMNS = ("incoming_value", "outgoing_value")

# Decay rates to compare, in percent per day, and the number of days to compare them over.
COMPARISON_RATES = (1, 5, 10, 20)
COMPARISON_DAYS = 365


def filter_by_year(transfers: DataFrame, year: int | None) -> DataFrame:
    """Return the transfers in the window for ``year``, or all transfers if it is None."""
    return transfers.filter(in_period(F.col("date"), year))


def explode_by_year(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into one row per ``snapshot_year`` whose window contains it."""
    return transfers.withColumn(YEAR_COLUMN, F.explode(window_years(F.col("date"))))


def explode_endpoints(
    df: DataFrame, carried: Sequence[str] = (), **columns: tuple
) -> DataFrame:
    """Explode each row into two, one per endpoint ``address``, in a single scan.

    Each keyword argument defines a column as a (sender value, receiver value) pair. The
    ``carried`` columns are passed through unchanged.
    """
    columns = {"address": tuple(map(F.col, PAIR_COLUMNS)), **columns}
    endpoints = [
        F.struct(*[F.lit(values[side]).alias(name) for name, values in columns.items()])
        for side in (0, 1)
    ]
    return df.select(*carried, F.inline(F.array(*endpoints)))


def _get_label_columns() -> tuple[Column, Column]:
    return F.col("label_x"), F.col("label_y")


def explode_endpoint_values(
    transfers: DataFrame, carried: Sequence[str] = (), **sender_amounts: Column
) -> DataFrame:
    """Explode transfers into endpoints with ``label``, ``incoming_value`` and ``outgoing_value``.

    Each keyword argument adds an amount column that is set for the sender and 0 for the receiver.
    """
    value = F.col("value").cast("double")
    amounts = {
        name: (amount, 0.0)
        for name, amount in {"outgoing_value": value, **sender_amounts}.items()
    }
    return explode_endpoints(
        transfers,
        carried,
        label=_get_label_columns(),
        incoming_value=(0.0, value),
        **amounts,
    )


def address_totals(
    transfers: DataFrame, group_cols: Sequence[str] = (), **sender_amounts: Column
) -> DataFrame:
    """Return each address's maximum ``label`` and summed ``explode_endpoint_values`` amounts.

    Taking the max of a string column forces a sort aggregate. Pre-aggregating by label uses a hash
    aggregate instead, so only the partial sums need sorting.
    """
    sums = [F.sum(name).alias(name) for name in (*FEATURE_COLUMNS, *sender_amounts)]
    endpoints = explode_endpoint_values(transfers, group_cols, **sender_amounts)
    totals_by_label = endpoints.groupBy("address", *group_cols, "label").agg(*sums)
    return totals_by_label.groupBy("address", *group_cols).agg(
        F.max("label").alias("label"), *sums
    )


def with_age(transfers: DataFrame, per_year: bool = False) -> DataFrame:
    """Add ``age_days`` relative to the latest transfer, either overall or per snapshot year."""
    if per_year:
        latest_dates = transfers.groupBy(YEAR_COLUMN).agg(F.max("date").alias("latest"))
        latest_by_year = F.map_from_entries(
            F.collect_list(F.struct(YEAR_COLUMN, "latest"))
        )
        latest_date = latest_dates.agg(latest_by_year).scalar()[F.col(YEAR_COLUMN)]
    else:
        latest_date = transfers.agg(F.max("date")).scalar()
    return transfers.withColumn("age_days", age_in_days(F.col("date"), latest_date))


def compute_pair_weights(
    aged_transfers: DataFrame,
    rate: float = DECAY_RATE,
    group_cols: Sequence[str] = (),
    copies: Column | int = 1,
) -> DataFrame:
    """Return the transfer count, latest date and decayed ``weight`` per ordered address pair.

    ``aged_transfers`` is the output of ``with_age``. Each row counts as ``copies`` transfers.
    """
    return aged_transfers.groupBy(*group_cols, *PAIR_COLUMNS).agg(
        F.sum(F.lit(copies)).alias("transfer_count"),
        F.max("date").alias("last_date"),
        F.sum(decay_weight(F.col("age_days"), rate) * copies).alias("weight"),
    )


def aggregate_address_pairs(
    transfers: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a simple directed graph with the transfer count and total value per ordered pair."""
    return transfers.groupBy(*group_cols, *PAIR_COLUMNS).agg(
        F.count("*").alias("transfer_count"), F.sum("value").alias("total_value")
    )


def compare_decay_rates(
    transfers: DataFrame,
    rates: Sequence[int] = COMPARISON_RATES,
    days: int = COMPARISON_DAYS,
) -> DataFrame:
    """Return the decay factor and total weight for each rate (in percent) and age (in days)."""
    counts = (
        with_age(transfers)
        .groupBy("age_days")
        .agg(F.count("*").alias("transfer_count"))
    )
    ages = transfers.sparkSession.range(days, numPartitions=1)
    ages = ages.select(F.col("id").cast("int").alias("age_days"))
    filled_counts = ages.join(counts, "age_days", "left").fillna(0)
    factor = decay_weight(F.col("age_days"), F.col("rate_percent") / 100)
    return filled_counts.withColumn(
        "rate_percent", F.explode(F.lit(list(rates)))
    ).select(
        "rate_percent",
        "age_days",
        factor.alias("decay_factor"),
        "transfer_count",
        (factor * F.col("transfer_count")).alias("total_weight"),
    )


def count_transfers_by_label(transfers: DataFrame) -> DataFrame:
    """Count transfers by label and ``side`` (sender or receiver)."""
    endpoints = explode_endpoints(
        transfers, side=("sender", "receiver"), label=_get_label_columns()
    )
    return endpoints.groupBy("side", "label").agg(F.count("*").alias("transfer_count"))


def aggregate_label_flows(
    transfers: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the transfer count, distinct address pair count and total value per label pair."""
    flow_cols = [*group_cols, "label_x", "label_y"]
    pairs = aggregate_address_pairs(transfers, flow_cols)
    return pairs.groupBy(*flow_cols).agg(
        F.sum("transfer_count").alias("transfer_count"),
        F.count("*").alias("pair_count"),
        F.sum("total_value").alias("total_value"),
    )


def compute_label_codes(
    transfers: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Encode each label as its sorted index among sender labels, receiver labels and all labels."""
    endpoints = explode_endpoints(
        transfers, group_cols, label=_get_label_columns(), sends=(1, 0), receives=(0, 1)
    )
    labels = endpoints.groupBy(*group_cols, "label").agg(
        F.max("sends").alias("sends"), F.max("receives").alias("receives")
    )
    indicators = {"sender_code": F.col("sends"), "receiver_code": F.col("receives")}
    indicators["joint_code"] = F.lit(1)
    codes = [
        F.when(indicator == 1, F.col(name).cast("int")).alias(name)
        for name, indicator in indicators.items()
    ]
    return with_prefix_sums(labels, "label", group_cols, **indicators).select(
        *group_cols, "label", *codes
    )


def estimate_value_quartiles(transfers: DataFrame) -> DataFrame:
    """Summarize value per sender label: transfer count, exact min/max and approximate quartiles."""
    quartile_aggs = build_quartile_aggregates(F.col("value").cast("double"))
    return transfers.groupBy("label_x").agg(
        F.count("*").alias("transfer_count"),
        *[aggregate.alias(name) for name, aggregate in quartile_aggs.items()],
    )
