"""Join and union helpers that tolerate data skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import MaterializedResult

# Maximum number of keys to broadcast, about 40 MB of hashes.
BROADCAST_KEYS = 500_000

# Maximum Bloom filter size in 64-bit words, about 50 MB once broadcast. The filter uses one word per
# key up to this limit. At eight keys per word, the false positive rate is about 1 in 30.
BLOOM_WORDS = 1 << 21
BLOOM_BITS_PER_KEY = 5

# For a billion keys, about 97% of seeds produce no 64-bit hash collisions.
MAX_FINGERPRINT_SEEDS = 100

# Approximate limit on the number of keys or ranges in a file-pruning predicate.
MAX_PRUNING_RANGES = 32

# Spark's limit on shuffle partitions, so coalescing to it never merges partitions.
_ALL_PARTITIONS = 1 << 24


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise
    splits skewed fact partitions across tasks. However, it skips the split when the join shares its
    partitioning with an upstream or downstream aggregation. The no-op coalesce hides that
    partitioning from the planner, so skew join optimization stays available in any plan.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return facts.join(dimension.coalesce(_ALL_PARTITIONS), join_keys, how).coalesce(
        _ALL_PARTITIONS
    )


def semi_join(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep facts that match a row of ``keys`` on all its columns; duplicate keys do not fan out."""
    return join_dimension(facts, keys.distinct(), keys.columns, "left_semi").select(
        *facts.columns
    )


def anti_join(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep facts that match no row of ``keys`` on all its columns; nulls never match."""
    return join_dimension(facts, keys.distinct(), keys.columns, "left_anti").select(
        *facts.columns
    )


def build_key_hasher(keys: DataFrame) -> Callable[[str], Column]:
    """Build a function that hashes long keys to 64-bit surrogate keys to reduce shuffle size.

    ``keys`` must have one column. The seed is verified to be collision-free for these keys, so
    joins on the hash stay exact.
    """

    def hash_key(seed: int, name: str) -> Column:
        return F.when(F.isnotnull(name), F.xxhash64(F.lit(seed), name))

    distinct_keys = keys.toDF("key").distinct()
    for seed in range(MAX_FINGERPRINT_SEEDS):
        hash_counts = distinct_keys.groupBy(hash_key(seed, "key")).count()
        if not hash_counts.filter("count > 1").count():
            return partial(hash_key, seed)
    raise ValueError("the keys are too many to tell apart by 64 bits")


def prefilter_by_broadcast(df: DataFrame, keys: MaterializedResult) -> DataFrame:
    """Drop unmatched rows before a join, using a broadcast semi join to avoid a shuffle.

    If there are too many keys to broadcast, return ``df`` unchanged and let the join filter it.
    """
    if keys.count > BROADCAST_KEYS:
        return df
    return df.join(F.broadcast(keys.rows), keys.rows.columns, "left_semi")


def prefilter_by_bloom(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop nearly all rows with no match in ``keys`` before a join; matching is null-safe.

    Uses a blocked Bloom filter: a table of words in which each key sets a few bits of one word.
    Its size is bounded regardless of the number of keys, so ``df`` is never shuffled.
    """
    return (
        with_bloom_flag(df, keys, "_suspect", "inner")
        .filter("_suspect")
        .select(*df.columns)
    )


def with_bloom_flag(
    df: DataFrame, keys: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Add the ``prefilter_by_bloom`` membership test as a column; false guarantees no match."""
    key_hash = F.xxhash64(*keys.columns)
    num_words = min(keys.count() + 1, BLOOM_WORDS)
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(BLOOM_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.expr("1L"), position.cast("int"))
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_index = F.shiftrightunsigned(key_hash, 32) % num_words
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", how
    )
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.select(*df.columns, might_contain.alias(name))


def build_pruning_predicate(keys: DataFrame) -> Column:
    """Build a Parquet pushdown predicate covering all non-null values in single-column ``keys``.

    String keys are listed explicitly if there are few enough. Numbers and dates are grouped into
    narrow ranges, so an outlier adds one range rather than a scan of everything in between.
    """
    [(name, dtype)] = keys.dtypes
    key, keys = F.col(name), keys.dropna()
    if dtype == "string":
        key_values = [row[0] for row in keys.distinct().take(MAX_PRUNING_RANGES + 1)]
        return (
            key.isin(key_values)
            if len(key_values) <= MAX_PRUNING_RANGES
            else F.lit(True)
        )
    numeric_key = (F.unix_date(key) if dtype == "date" else key).cast("double")
    bucket_width = keys.agg(
        (F.max(numeric_key) - F.min(numeric_key) + 1) / MAX_PRUNING_RANGES
    ).scalar()
    buckets = keys.withColumn("_cell", F.rint(numeric_key / bucket_width)).groupBy(
        "_cell"
    )
    ranges = buckets.agg(F.min(key), F.max(key)).collect()
    return reduce(
        or_, (key.between(low, high) for _, low, high in ranges), F.lit(False)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_by_key(dfs: Iterable[DataFrame], *key: str) -> DataFrame:
    """Combine DataFrames with one row per key, like a full outer join but in a single shuffle."""
    unioned = union_by_name(dfs)
    value_cols = [name for name in unioned.columns if name not in key]
    return unioned.groupBy(*key).agg(*[F.max(name).alias(name) for name in value_cols])
