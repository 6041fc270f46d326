"""Row numbering, prefix sums and ranks without a single-partition sort.

Rows are split into buckets that are sorted independently. Only the per-bucket totals, a table of
bounded size, are accumulated across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import materialize, materialize_with_metrics

# Use several buckets per shuffle partition to balance partition sizes.
BUCKETS_PER_PARTITION = 8

# Tables this small, as the label table usually is, are not worth bucketing.
SINGLE_BUCKET_MAX_ROWS = 2_000


def with_random_index(
    df: DataFrame,
    key: str,
    output_col: str,
    group_cols: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add a consecutive zero-based index within each group, in pseudo-random order.

    ``key`` must be unique within a group. The index depends only on the set of keys and the seed.
    """
    sort_hash = F.xxhash64(F.lit(seed).cast("long"), key)
    return with_prefix_sums_by_hash(
        df, sort_hash, [key], group_cols, **{output_col: F.lit(1)}
    )


def with_prefix_sums_by_hash(
    df: DataFrame,
    sort_hash: Column,
    tiebreak_cols: Sequence[str],
    group_cols: Sequence[str],
    **weights: Column,
) -> DataFrame:
    """Add each weight's exclusive prefix sum per group, ordered by the 64-bit ``sort_hash``."""
    # Bucketing by the leading bits preserves the hash order for any number of buckets.
    bucket_bits = get_bucket_count(df).bit_length()
    bucketed = df.withColumn("_slice", F.shiftright(sort_hash, 64 - bucket_bits))
    return with_bucketed_prefix_sums(
        bucketed, [sort_hash, *tiebreak_cols], group_cols, weights
    )


def get_bucket_count(df: DataFrame) -> int:
    """Return the number of buckets needed to use the session's full shuffle parallelism."""
    return (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * BUCKETS_PER_PARTITION
    )


def with_prefix_sums(
    df: DataFrame, key: str, group_cols: Sequence[str] = (), **weights: Column
) -> DataFrame:
    """Add each weight's exclusive prefix sum per group, ordered by ``key``.

    A weight of 1 gives a zero-based row number. The order of rows with equal keys is undefined.
    """
    materialized = materialize_with_metrics(df)
    if materialized.count <= SINGLE_BUCKET_MAX_ROWS:
        window = Window.partitionBy(*group_cols).orderBy(key)
        return materialized.rows.withColumns(
            {name: _exclusive_prefix_sum(window, w) for name, w in weights.items()}
        )
    range_partitioned = materialized.rows.repartitionByRange(*group_cols, key)
    # Range bounds are sampled, so materialize to give both downstream reads the same buckets.
    bucketed = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    materialized.discard()
    return with_bucketed_prefix_sums(bucketed, [key], group_cols, weights)


def _exclusive_prefix_sum(window: WindowSpec, weight: Column) -> Column:
    return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight


def with_bucketed_prefix_sums(
    bucketed: DataFrame,
    sort_cols: list,
    group_cols: Sequence[str],
    weights: dict[str, Column],
) -> DataFrame:
    """Add exclusive prefix sums to rows that are already bucketed by ``_slice``.

    ``_slice`` must have low cardinality and be non-decreasing in ``sort_cols`` order.
    """
    bucket_key = ["_slice", *group_cols]
    offset_window = Window.partitionBy(*group_cols).orderBy("_slice")
    bucket_window = Window.partitionBy(*bucket_key).orderBy(*sort_cols)
    offsets = bucketed.groupBy(*bucket_key).agg(
        *[
            _exclusive_prefix_sum(offset_window, F.sum(weight)).alias(f"_{name}")
            for name, weight in weights.items()
        ]
    )
    return bucketed.join(offsets, bucket_key).select(
        *[name for name in bucketed.columns if name != "_slice"],
        *[
            (F.col(f"_{name}") + _exclusive_prefix_sum(bucket_window, w)).alias(name)
            for name, w in weights.items()
        ],
    )


def rank_top_n(df: DataFrame, n: int, *sort_cols: Column | str) -> DataFrame:
    """Return the first ``n`` rows in sort order, with a one-based rank in ``place``."""
    top_rows = df.orderBy(*sort_cols).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*sort_cols)))


def get_first_rows(df: DataFrame, n: int, *sort_cols: str) -> DataFrame:
    """Return the ``n`` lowest rows by ``sort_cols``, breaking ties on the other columns."""
    return df.orderBy(*sort_cols, *df.columns).limit(n)


def get_last_rows(df: DataFrame, n: int, *sort_cols: str) -> DataFrame:
    """Return the ``n`` highest rows by ``sort_cols``, breaking ties on the other columns."""
    return df.orderBy(*map(F.desc, [*sort_cols, *df.columns])).limit(n)
