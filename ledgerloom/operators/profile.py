"""Column profiles of any table: types, nulls, descriptive statistics and frequent values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from ledgerloom.functions.time import epoch_seconds
from ledgerloom.operators.joins import union_by_name
from ledgerloom.operators.ordering import with_prefix_sums

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Approximate quartiles have a relative rank error of about 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1_000

_STATISTICS = ("mean", "stddev", "min_value", *QUARTILES, "max_value")


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _get_numeric_columns(rows: DataFrame) -> dict[str, Column]:
    """Return numeric and timestamp columns as doubles, with timestamps in Unix seconds."""
    numeric_cols = {}
    for field in rows.schema:
        if isinstance(field.dataType, NumericType | TimestampType):
            numeric_cols[field.name] = _quoted_col(field.name).cast("double")
        elif isinstance(field.dataType, TimestampNTZType):
            numeric_cols[field.name] = epoch_seconds(_quoted_col(field.name))
    return numeric_cols


def _count_values(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per column."""
    structs = [
        F.struct(F.lit(n).alias("column_name"), c.alias("value"))
        for n, c in columns.items()
    ]
    unpivoted = rows.select(F.inline(F.array(*structs))).filter(F.isnotnull("value"))
    return unpivoted.groupBy("column_name", "value").count()


def build_quartile_aggregates(value: Column) -> dict[str, Column]:
    """Build aggregates for a numeric column's exact min and max and approximate quartiles."""
    estimates = F.percentile_approx(value, list(QUARTILES.values()), QUARTILE_ACCURACY)
    quartiles = {name: estimates[index] for index, name in enumerate(QUARTILES)}
    return {"min_value": F.min(value), **quartiles, "max_value": F.max(value)}


def compute_exact_quartiles(rows: DataFrame) -> DataFrame:
    """Compute linearly interpolated quartiles per numeric ``column_name``.

    The built-in ``percentile`` holds every distinct value in one task. This instead ranks values
    in sorted buckets and keeps only those adjacent to each quartile's position.
    """
    value_counts = _count_values(rows, _get_numeric_columns(rows))
    ranked = with_prefix_sums(
        value_counts, "value", ["column_name"], lower=F.col("count")
    )
    last_rank = ranked.groupBy("column_name").agg(
        (F.sum("count") - 1).alias("last_rank")
    )

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (F.col("lower") <= rank) & (
            rank < F.col("lower") + F.col("count")
        )
        return F.max(F.when(contains_rank, F.col("value")))

    def interpolate_quantile(q: float) -> Column:
        position = F.col("last_rank") * q
        lower_value = get_value_at_rank(F.floor(position))
        upper_value = get_value_at_rank(F.ceil(position))
        return lower_value + (upper_value - lower_value) * F.max(
            position - F.floor(position)
        )

    # Broadcast last_rank, which has only one row per column.
    grouped = ranked.join(F.broadcast(last_rank), "column_name").groupBy("column_name")
    return grouped.agg(
        *[interpolate_quantile(q).alias(name) for name, q in QUARTILES.items()]
    )


def profile_columns(rows: DataFrame, exact: bool = False) -> DataFrame:
    """Profile each column's type, row count, null count and, if numeric, descriptive statistics.

    With approximate quartiles this takes a single scan; ``exact`` quartiles also require a sort.
    """
    numeric_cols = _get_numeric_columns(rows)
    exact = exact and bool(numeric_cols)
    single_pass_stats = [
        name for name in _STATISTICS if not (exact and name in QUARTILES)
    ]

    def describe_column(name: str, dtype: str) -> Column:
        statistics = dict.fromkeys(single_pass_stats, F.lit(None).cast("double"))
        if name in numeric_cols:
            value = numeric_cols[name]
            statistics = {
                "mean": F.avg(value),
                "stddev": F.stddev(value),
                **build_quartile_aggregates(value),
            }
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(_quoted_col(name).isNull()).alias("null_count"),
            *[
                statistics[statistic].alias(statistic)
                for statistic in single_pass_stats
            ],
        )

    column_profiles = F.array(
        *[describe_column(name, dtype) for name, dtype in rows.dtypes]
    )
    profile = rows.agg(column_profiles.alias("columns")).select(F.inline("columns"))
    if exact:
        profile = profile.join(compute_exact_quartiles(rows), "column_name", "left")
    return profile.select(
        "column_name", "data_type", "row_count", "null_count", *_STATISTICS
    )


def profile_text_columns(rows: DataFrame) -> DataFrame:
    """Profile each string or boolean column's non-null count, distinct count and mode."""
    text_cols = {
        field.name: _quoted_col(field.name).cast("string")
        for field in rows.schema
        if isinstance(field.dataType, StringType | BooleanType)
    }
    # Placeholder rows ensure that columns with no values still appear in the profile.
    placeholders = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(text_cols)).cast("array<string>")).alias("column_name"),
        F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("long").alias("count"),
    )
    value_counts = (
        placeholders.unionByName(_count_values(rows, text_cols))
        if text_cols
        else placeholders
    )
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("value_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
        F.nullif(F.max("count"), F.lit(0)).alias("top_count"),
    )


def union_profiles(profiles: dict[str, DataFrame]) -> DataFrame:
    """Union table profiles into one report with a ``table_name`` column."""
    return union_by_name(
        profile.select(F.lit(name).alias("table_name"), "*")
        for name, profile in profiles.items()
    )
