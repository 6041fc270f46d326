import hashlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from ledgerloom.llm import sharding
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    collect_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)

VARIED_LENGTH_ROWS = [
    (n, make_random_text(n % 70, 1 + n * n % 70), "a") for n in range(100)
]


def document_size_bytes(text):
    return len((text or "").encode()) + 1


def min_shard_capacity(sizes, shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        ends = range(start + 1, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in ends
        )

    return min_capacity(0, shards)


def collect_shard_assignments(spark, rows, shards):
    docs = documents(spark, rows)
    assignments = sharding.assign_shards(
        docs, shards, sharding.text_size(), sharding.text_digest()
    )
    return assignments.collect()


@pytest.mark.parametrize(
    ("rows", "shards"),
    [
        (VARIED_LENGTH_ROWS, 16),
        (VARIED_LENGTH_ROWS + make_edge_case_rows(), 5),
        (VARIED_LENGTH_ROWS + [(n, "one huge group", "a") for n in range(2500)], 4),
        (VARIED_LENGTH_ROWS[:3], 16),
    ],
)
def test_range_partitioning_minimizes_max_shard_size(spark, rows, shards):
    assignments = collect_shard_assignments(spark, rows, shards)
    assert Counter(row[:3] for row in assignments) == Counter(rows)
    assert_conflicting_columns_unchanged(assignments)
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_digest = {}
    for row in assignments:
        digest = b"" if row.text is None else hashlib.md5(row.text.encode()).digest()
        assert shard_by_digest.setdefault(digest, row.shard) == row.shard
        group_sizes[digest] += document_size_bytes(row.text)
        shard_sizes[row.shard] += document_size_bytes(row.text)
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert set(shard_sizes) == set(range(min(shards, len(group_sizes))))
    assert max(shard_sizes.values()) == min_shard_capacity(
        [group_sizes[key] for key in sorted(group_sizes)], shards
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharding.write_shards(
        documents(spark, VARIED_LENGTH_ROWS), str(tmp_path / "shards"), 3
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df, "doc_id", "text", "source") == Counter(
        VARIED_LENGTH_ROWS
    )


def test_assign_shards_handles_empty_input(spark):
    assert collect_shard_assignments(spark, [], 16) == []
