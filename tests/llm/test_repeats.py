import os
import random
import re
import tracemalloc
from functools import partial

import numpy as np
import pytest

from ledgerloom.llm import repeats
from ledgerloom.llm.documents import document_key
from ledgerloom.llm.induced_sort import build_suffix_array
from ledgerloom.llm.repeats import remove_duplicate_substrings
from ledgerloom.llm.spill import Workspace
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    make_random_text,
)


def reference_remove_repeats(texts, min_length):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if data[pos : pos + min_length] in seen:
                removal_mask[pos : pos + min_length] = b"x" * min_length
            seen.add(data[pos : pos + min_length])
        retained = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], retained


def assert_matches_reference_removal(spark, rows, min_length, **options):
    docs = documents(spark, rows)
    ordered = (
        docs.select("doc_id", "text").distinct().orderBy(*document_key()).collect()
    )
    expected = dict(
        zip(
            ordered, reference_remove_repeats([row.text for row in ordered], min_length)
        )
    )
    result = remove_duplicate_substrings(docs, min_length, **options).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (list(map(tuple, row.removed)), row.kept) == expected[
            row.doc_id, row.text
        ]
    assert_conflicting_columns_unchanged(result)


@pytest.mark.parametrize("seed", range(30))
def test_disk_backed_suffix_and_lcp_arrays_match_reference(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = [b"a", b"ab", b"\x00\xff", b"abcd", bytes(range(256))][seed % 5]
    text = bytes(rng.choices(alphabet, k=[0, 1, 2, 9, 150, 400][seed // 5]))
    text += text[: rng.randint(1, 20)] * rng.randint(0, 12)
    max_lcp = rng.choice([3, 100, 300])
    workspace = Workspace(
        str(tmp_path), rng.choice([64, 64, 4096]), rng.choice([7, 500])
    )
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), workspace, max_lcp
    )
    suffixes = sorted(text[pos:] for pos in range(len(text)))
    assert [text[pos:] for pos in suffix_array] == suffixes
    pairs = zip([b"", *suffixes], suffixes)
    assert lcp.tolist() == [
        min(max_lcp, len(os.path.commonprefix(pair))) for pair in pairs
    ]

    mask = np.array([rng.random() < 0.1 for _ in text], bool)
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), workspace, max_lcp, mask
    )
    subset = [text[pos:] for pos in suffix_array]
    assert subset == sorted(set(subset)) and set(np.flatnonzero(mask)) <= set(
        suffix_array
    )
    pairs = zip([b"", *subset], subset)
    assert lcp.tolist() == [
        min(max_lcp, len(os.path.commonprefix(pair))) for pair in pairs
    ]


def test_shard_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    text = np.random.default_rng(0).integers(97, 123, 400_000, dtype=np.uint8)
    tracemalloc.start()
    suffix_array, _ = build_suffix_array(
        text, Workspace(str(tmp_path), 16_384, 4096), 100
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < suffix_array.nbytes / 2
    assert np.array_equal(
        np.sort(suffix_array), np.arange(len(text))
    ) and not os.listdir(tmp_path)


def test_deduplicates_copies_edits_shared_passages_and_periodic_text(spark):
    passage = make_random_text("passage", 60)
    base = make_random_text("base", 300)
    texts = [
        f"{make_random_text(n, 20)} {passage} {make_random_text(-n, 20)}"
        for n in range(1, 60)
    ]
    texts += [base, base, base[:700] + "é" + base[701:], base[500:] + base[:500]]
    texts += ["a" * 99, "b" * 100, "c" * 101, "abc" * 900, "b" * 100, passage * 3]
    split_text = make_random_text("split", 40)
    texts += [split_text[:80], split_text[80:160], split_text]
    rows = (
        [(500 - n, text, "a") for n, text in enumerate(texts)]
        + make_edge_case_rows()
        + [(None, base, "a")]
    )
    # With shards this small, the anchors at both ends of the passage become hot keys.
    assert_matches_reference_removal(spark, rows, 100, shard_bytes=8000)


def test_skewed_anchors_are_split_to_fit_segment_limit(spark, monkeypatch):
    max_segment_counts = []
    original_fn = repeats._sorted_out

    def record_max_count(segments, *args):
        max_segment_counts.append(
            max(row["count"] for row in segments.groupBy("anchor").count().collect())
        )
        return original_fn(segments, *args)

    monkeypatch.setattr(repeats, "_sorted_out", record_max_count)
    rng = random.Random(0)
    boilerplate = make_random_text("notice", 40).encode("ascii", "ignore").decode()[:96]

    def make_padding():
        return "".join(rng.choices("abc", k=12))

    rows = [
        (n, make_padding() + boilerplate + make_padding(), "a")
        for n in range(4 * repeats.MAX_SEGMENTS)
    ]
    assert_matches_reference_removal(spark, rows, 100)
    assert 0 < max_segment_counts[0] <= repeats.MAX_SEGMENTS


def test_task_sorts_multiple_shards_sequentially(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TASKS_PER_CORE", 1)
    base = make_random_text("base", 3_000)
    rng = random.Random(0)
    rows = [
        (n, base[(start := rng.randrange(len(base))) : start + 400], "a")
        for n in range(200)
    ]
    assert_matches_reference_removal(spark, rows, 100, shard_bytes=8000)


def test_deduplicates_short_strings_over_small_alphabet(spark):
    rng = random.Random(0)
    rows = [
        (n // 2, "".join(rng.choices("abé", k=rng.randint(0, 120))), "a")
        for n in range(80)
    ]
    assert_matches_reference_removal(spark, rows, 12)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_deduplicates_multi_megabyte_document_with_disk_spill(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(repeats, "Workspace", partial(Workspace, array_bytes=64))
    text = bytearray(random.Random(0).randbytes(1_100_000).hex().encode())
    starts = [repeats.WINDOWS_PER_CHUNK - 70, 2_150_000]
    for start in starts:
        text[start - 1 : start + 151] = b"<" + text[1_000:1_150] + b">"
    text[starts[1] - 1], text[starts[1] + 150] = b"()"
    docs = documents(spark, [(1, text.decode(), "a")])
    [row] = repeats.remove_duplicate_substrings(
        docs, spill_dir=str(tmp_path / "spill")
    ).collect()
    assert row.removed == [(start, start + 150) for start in starts]
    assert (tmp_path / "spill").is_dir()
