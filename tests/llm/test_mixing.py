from collections import Counter

import pytest

from ledgerloom.llm import mixing
from ledgerloom.sources.literals import create_dataframe
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    collect_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)

ROWS = [
    (n, make_random_text(n, 5 + 7 * n % 190), "aabcd"[n % 5]) for n in range(120)
] + make_edge_case_rows()
BLOCK_SIZE = 32


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped, targets = {source: n % 3 + 1 for n, source in enumerate(sources)}, {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source, weight in uncapped.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return sizes, targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in over_cap
        }


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(spark, ROWS)
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs), block_words=BLOCK_SIZE
    )


def test_each_source_meets_its_capped_target(mix):
    sizes, targets = reference_targets(ROWS)
    usage = mix.usage().collect()
    sampled_words = Counter()
    assert Counter((r.doc_id, r.size) for r in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS
    )
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_slots_have_equal_blocks_and_prefixes_preserve_source_proportions(mix):
    slot_sizes, slot_sources = Counter(), {}
    for chunk in mix.pieces.orderBy("slot", "offset").collect():
        assert chunk.offset == slot_sizes[chunk.slot]
        assert slot_sources.setdefault(chunk.slot, chunk.source) == chunk.source
        slot_sizes[chunk.slot] += chunk.words
    totals = Counter(slot_sources.values())
    running_counts = Counter()
    assert list(slot_sources) == list(range(len(slot_sources)))
    assert sum(size != BLOCK_SIZE for size in slot_sizes.values()) <= len(totals)
    for slot, source in slot_sources.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - (slot + 1) * totals[s] / len(slot_sources)) < 4
            for s in totals
        )


def test_plan_is_independent_of_row_order(spark, mix):
    docs = documents(spark, ROWS[::-1]).repartition(3)
    reordered_mix = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs), block_words=BLOCK_SIZE
    )
    columns = ["slot", "offset", "doc_id", "first_word", "words"]
    assert collect_multiset(reordered_mix.pieces, *columns) == collect_multiset(
        mix.pieces, *columns
    )


def test_mix_samples_whole_documents_by_source_weight(spark):
    rows = [(n, make_random_text(n, 10), "abc"[n % 3]) for n in range(30)]
    docs = documents(spark, rows + rows[:3])
    weights = create_dataframe(
        spark, [("a", 2.0), ("b", 1.0), ("x", 5.0)], "source string, weight double"
    )
    mixed = mixing.plan_mix(docs, weights).documents(docs).collect()
    repeat_counts = {"a": 2, "b": 1, "c": 0}
    assert Counter(r[:3] for r in mixed) == Counter(
        row for row in rows + rows[:3] for _ in range(repeat_counts[row[2]])
    )
    assert_conflicting_columns_unchanged(mixed)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_has_zero_usage(spark, rows):
    docs = documents(spark, rows)
    usage = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).usage()
    assert collect_multiset(usage, "doc_id", "target", "taken") == Counter(
        (row[0], 0.0, 0) for row in rows
    )


def test_golden_ratio_stride_visits_every_slot():
    for num_slots in (1, 2, 6, 89, 210, 1024):
        stride = mixing.golden_ratio_stride(num_slots)
        assert {n * stride % num_slots for n in range(num_slots)} == set(
            range(num_slots)
        )
