"""Verify benchmark overlaps and longest matches against a brute-force search on synthetic text."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.contamination import (
    decontaminate,
    find_overlaps,
    find_longest_matches,
)
from ledgerloom.llm.suffix_search import SuffixArray
from ledgerloom.llm.terms import LETTERS_AND_DIGITS, split_terms
from ledgerloom.sources.literals import create_dataframe
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    collect_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def _split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def _common_run_lengths(doc_words, item_words):
    """Return the match length starting at each (position, offset) pair of equal words."""
    offsets_by_word = defaultdict(list)
    run_lengths = {}
    for offset, word in enumerate(item_words):
        offsets_by_word[word].append(offset)
    for position in reversed(range(len(doc_words))):
        for offset in offsets_by_word[doc_words[position]]:
            run_lengths[position, offset] = 1 + run_lengths.get(
                (position + 1, offset + 1), 0
            )
    return run_lengths


def _reference_overlaps(text, items, window):
    words = _split_words(text)
    positions_by_item = defaultdict(set)
    longest_match = 0
    for item_id, item_text in items:
        item_key = "" if item_id is None else str(item_id)
        ngram_size = min(window, len(_split_words(item_text)))
        for (position, _), length in _common_run_lengths(
            words, _split_words(item_text)
        ).items():
            if length >= ngram_size:
                positions_by_item[item_key] |= set(
                    range(position, position + ngram_size)
                )
                longest_match = max(longest_match, length)
    return len(words), dict(positions_by_item), longest_match


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)

    def make_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B", "c1", "é"], k=num_words))

    passage = make_random_text("item", 40)
    long_doc_words = make_edge_case_rows()[9][1].split()
    items = [
        (item_id, make_repetitive_text(rng.randint(3, 30))) for item_id in range(5, 12)
    ]
    items += [
        (1, passage),
        (1, passage),
        (2, None),
        (3, "?!"),
        (None, "Ωmega"),
        (4, "z " * 30),
    ]
    items += [(20, " ".join(long_doc_words[-600:])), (20, "same id, other text")]
    rows = [
        (doc_id, make_repetitive_text(rng.randint(0, 60)), "a") for doc_id in range(40)
    ]
    fragments = passage.split()[:3], passage.split()[3:6]
    rows += [
        (50, passage.upper().replace(" ", ", "), "b"),
        (51, f"x {passage} y {passage}", "b"),
    ]
    rows += [
        (52, " ".join(fragments[0]), "b"),
        (53, " ".join(fragments[1]), "b"),
        (54, "z-" * 90, "b"),
    ]
    return [*rows, (55, "Same id: other text", "b"), *make_edge_case_rows()], items


@pytest.mark.parametrize(("window", "block_bytes"), [(4, 1 << 20), (10, 300)])
def test_overlaps_agree_with_brute_force(spark, corpus, window, block_bytes):
    rows, items = corpus
    benchmark_df = with_conflicting_columns(create_dataframe(spark, items, ITEM_SCHEMA))
    result = find_overlaps(
        documents(spark, rows), benchmark_df, window, block_bytes
    ).collect()
    assert Counter(row[:3] for row in result) == Counter(rows)
    assert_conflicting_columns_unchanged(result)
    assert 5 < sum(row.n_hit > 0 for row in result) < len(rows)
    for row in result:
        positions_by_item = defaultdict(set)
        for span in row.overlaps:
            positions_by_item[span.item_id] |= set(range(span.start, span.end))
        assert (
            row.n_words,
            positions_by_item,
            row.longest_match,
        ) == _reference_overlaps(row.text, items, window)
        assert (row.n_hit, row.item_ids) == (
            len(set().union(*positions_by_item.values())),
            sorted(positions_by_item),
        )


def test_longest_matches_agree_with_brute_force(spark, corpus):
    rows, items = corpus
    matches_by_key = defaultdict(list)
    for item_id, item_text in set(items[:-1]):
        for doc_id, text, _ in rows:
            for (position, offset), length in _common_run_lengths(
                _split_words(text), _split_words(item_text)
            ).items():
                key = "" if item_id is None else str(item_id), offset
                matches_by_key[key].append((-length, doc_id is None, doc_id, position))
    expected = Counter()
    for key, matches in matches_by_key.items():
        best = min(matches)
        expected[
            *key, -best[0], sum(match[0] == best[0] for match in matches), *best[2:]
        ] += 1
    docs_df = documents(spark, rows).repartition(3)
    assert (
        collect_multiset(
            find_longest_matches(
                docs_df, create_dataframe(spark, items[:-1], ITEM_SCHEMA), 3_000
            ),
            "*",
        )
        == expected
    )


def test_removes_contaminated_documents_and_preserves_columns(spark):
    rows = [
        (1, f"so {make_random_text(1, 12)}!", "a"),
        (2, make_random_text(1, 9), "a"),
        (3, None, None),
    ]
    docs_df = documents(spark, rows).withColumnRenamed("source", "n_hit")
    clean_df = decontaminate(
        docs_df, create_dataframe(spark, [(7, make_random_text(1, 30))], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df, "doc_id", "text", "n_hit") == Counter(rows[1:])


def test_finds_overlap_at_end_of_document_larger_than_shard(spark):
    rows = [
        (1, "short", "a"),
        (2, "filler " * 400_000 + make_random_text(2, 15), "a"),
        (3, make_random_text(2, 11), "a"),
    ]
    overlaps_df = find_overlaps(
        documents(spark, rows),
        create_dataframe(spark, [(7, make_random_text(2, 30))], ITEM_SCHEMA),
    )
    expected = [(1, 1, 0), (2, 400_015, 15), (3, 11, 11)]
    assert collect_multiset(overlaps_df, "doc_id", "n_words", "n_hit") == Counter(
        expected
    )


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df, empty_benchmark_df = (
        create_dataframe(spark, items, ITEM_SCHEMA) for items in ([(1, "a")], [])
    )
    assert find_overlaps(documents(spark, []), benchmark_df).collect() == []
    docs_df = documents(spark, [(1, "a", "a"), (2, "", "a")])
    assert collect_multiset(
        find_overlaps(docs_df, empty_benchmark_df), "n_words", "n_hit"
    ) == Counter([(1, 0), (0, 0)])
    assert find_longest_matches(docs_df, empty_benchmark_df).collect() == []


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.text("abA1 é\x00.", max_size=120), min_size=1, max_size=5))
def test_tokenization_matches_reference_and_suffix_array_is_sorted(texts):
    terms = split_terms(pa.array(["cut off", *texts])[1:], LETTERS_AND_DIGITS)
    encoded_texts = [
        terms.codes[start:end].tolist()
        for start, end in zip(terms.bounds, terms.bounds[1:])
    ]
    assert [
        [terms.distinct[code].as_py() for code in codes] for codes in encoded_texts
    ] == list(map(_split_words, texts))
    suffix_array = SuffixArray(terms)
    locations = np.transpose(suffix_array.locate(suffix_array.order)).tolist()
    suffixes = [
        [*encoded_texts[text_index][offset:], text_index - len(texts)]
        for text_index, offset in locations
    ]
    assert suffixes == sorted(suffixes) and len(suffixes) == len(terms.codes) + len(
        texts
    )
