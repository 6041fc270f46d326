"""Sharding by minimax contiguous partition.

Rows are sorted by group, and a shard may end only at a group boundary. A binary search finds the
smallest capacity at which greedy packing needs no more than the given number of shards, and the
sorted rows are split at that capacity. Offsets, group boundaries and assignments are built-in Spark
expressions; the search itself reads only a few pages of the boundaries.
"""

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import pack_row, text_or_empty, unpack_row
from ledgerloom.operators.ordering import with_prefix_sums
from ledgerloom.sources.scratch import materialize_with_metrics

# Maximum number of pages the search caches. Each holds about sqrt(number of groups) boundaries.
MAX_CACHED_PAGES = 64


def text_size() -> Column:
    """Return a document's size in UTF-8 bytes plus one for a separator; a null text has size 1."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def text_digest() -> Column:
    """Return the text's MD5 digest, which groups equal texts and orders others pseudo-randomly."""
    return F.unhex(F.md5(F.col("text").cast("string")))


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group: Column
) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, numbered consecutively from 0 in each shard.

    Rows in the same ``group`` share a shard, and the largest shard's total ``size`` is minimal over
    all contiguous partitions. Shards are balanced within that capacity; trailing shards are empty
    only if there are too few groups. Sizes that are null or below 1 count as 1. Null is treated as
    a regular group. Within a group, rows are ordered by ``doc_id``, nulls first, and each duplicate
    row gets its own slot. Existing ``shard`` or ``slot`` columns are replaced, and empty input
    gives empty output. Texts are never split, so one very long text can determine the capacity.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # Range partitioning on (group, doc_id) spreads even one heavily skewed group over many tasks.
    sort_key = F.struct(group.alias("group"), "doc_id").alias("order")
    sized_df = df.select(
        pack_row(), sort_key, F.greatest(size.cast("long"), F.lit(1)).alias("size")
    )
    ranked = with_prefix_sums(sized_df, "order", offset=F.col("size"), rank=F.lit(1))
    ranked = materialize_with_metrics(ranked, total=F.sum("size"))
    groups_df = ranked.rows.groupBy("order.group").agg(
        F.min("offset").alias("offset"), F.sum("size").alias("size")
    )
    total = ranked.metrics["total"]
    starts = (
        _compute_shard_starts(groups_df.drop("group"), total, num_shards)
        if total
        else []
    )
    first_rows = (
        ranked.rows.filter(F.col("offset").isin(starts)).select("rank").collect()
    )
    first_ranks = F.lit(sorted(row.rank for row in first_rows) or [0]).cast(
        "array<long>"
    )
    shard = (
        F.size(F.filter(first_ranks, lambda first_rank: first_rank <= F.col("rank")))
        - 1
    )
    slot = F.col("rank") - first_ranks[F.col("shard")]
    return unpack_row(
        ranked.rows.withColumn("shard", shard).withColumn("slot", slot), "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to a new Parquet directory, partitioned by ``shard`` and sorted by ``slot``.

    Shards are balanced by text size in bytes, and equal texts share a shard.
    """
    sharded_df = assign_shards(docs, num_shards, text_size(), text_digest())
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class _Boundaries:
    """The sorted offsets at which a shard may begin or end, read from Spark a page at a time."""

    def __init__(self, numbered_df: DataFrame, count: int, total: int):
        self.total = total
        self._numbered = numbered_df
        self._page_size = math.isqrt(count) + 1
        page_starts_df = numbered_df.filter(
            F.col("number") % self._page_size == 0
        ).select("offset")
        self._directory = [
            *sorted(row.offset for row in page_starts_df.collect()),
            total,
        ]
        self._pages: dict[int, list[int]] = {}

    def around(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the nearest boundaries at or below and at or above ``offset``.

        ``stride`` is the expected distance between upcoming lookups, used to prefetch their pages.
        """
        offset = min(max(offset, 0), self.total)
        if self._page_of(offset) not in self._pages:
            prefetch_offsets = range(
                offset, self.total + 1 if stride > 0 else -1, stride
            )
            self._fetch(
                {
                    self._page_of(position)
                    for position in prefetch_offsets[: MAX_CACHED_PAGES // 2]
                }
            )
        page = self._pages[self._page_of(offset)]
        return page[bisect_right(page, offset) - 1], page[bisect_left(page, offset)]

    def _page_of(self, offset: int) -> int:
        return bisect_right(self._directory, min(offset, self.total - 1)) - 1

    def _fetch(self, page_ids: set[int]) -> None:
        if len(page_ids | self._pages.keys()) > MAX_CACHED_PAGES:
            self._pages.clear()
        page_col = F.call_function("div", F.col("number"), F.lit(self._page_size))
        missing_pages = self._numbered.filter(
            page_col.isin(page_ids - self._pages.keys())
        ).groupBy(page_col)
        for page_id, offsets in missing_pages.agg(
            F.sort_array(F.collect_list("offset"))
        ).collect():
            self._pages[page_id] = [*offsets, self._directory[page_id + 1]]


def _compute_shard_starts(
    groups_df: DataFrame, total: int, num_shards: int
) -> list[int]:
    numbered = materialize_with_metrics(
        with_prefix_sums(groups_df, "offset", number=F.lit(1)), largest=F.max("size")
    )
    boundaries = _Boundaries(numbered.rows, numbered.count, total)
    max_group_size = numbered.metrics["largest"]
    avg_shard_size = -(-total // num_shards)
    capacities = range(
        max(avg_shard_size, max_group_size), avg_shard_size + max_group_size + 1
    )
    first_feasible = bisect_left(
        capacities,
        True,
        key=lambda capacity: _is_feasible_capacity(boundaries, capacity, num_shards),
    )
    starts = _choose_split_points(boundaries, capacities[first_feasible], num_shards)
    numbered.discard()
    return starts


def _is_feasible_capacity(
    boundaries: _Boundaries, capacity: int, num_shards: int
) -> bool:
    """Return whether greedy packing fits all groups into ``num_shards`` shards of ``capacity``."""
    end = 0
    for _ in range(num_shards):
        end, _ = boundaries.around(end + capacity, capacity)
    return end == boundaries.total


def _choose_split_points(
    boundaries: _Boundaries, capacity: int, num_shards: int
) -> list[int]:
    """Return shard start offsets, balanced within a feasible capacity to avoid a tiny last shard."""
    # Packing backwards gives the earliest valid start for each number of remaining shards.
    earliest_starts = [boundaries.total]
    for _ in range(num_shards - 1):
        earliest_starts.append(
            boundaries.around(earliest_starts[-1] - capacity, -capacity)[1]
        )
    starts = [0]
    for remaining in range(num_shards - 1, 0, -1):
        start = starts[-1]
        target_size = max((boundaries.total - start) // (remaining + 1), 1)
        lower, upper = boundaries.around(start + target_size, target_size)
        is_lower_closer = 2 * (start + target_size) - lower <= upper
        end = (
            lower
            if upper > start + capacity or (lower > start and is_lower_closer)
            else upper
        )
        starts.append(max(end, earliest_starts[remaining]))
    return starts
