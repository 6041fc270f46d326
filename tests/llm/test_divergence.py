"""Compare source divergences with an exact-integer Python reference. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerloom.llm import batches
from ledgerloom.llm.divergence import TermStripes, smoothed_probabilities
from ledgerloom.sources.literals import create_dataframe
from tests.llm.support import (
    collect_multiset,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import session_settings

SCHEMA = "text string, lang string, source string"


def _reference_divergences(rows, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smooth(term_counts, vocab):
        total = sum(term_counts[term] for term in vocab) + len(vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocab}

    expected = Counter()
    for lang, source_counts in counts.items():
        vocab = [term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3]
        lang_probs = smooth(sum(source_counts.values(), Counter()), vocab)
        source_probs = {
            source: smooth(freqs, vocab) for source, freqs in source_counts.items()
        }
        for source, p in source_probs.items():
            pairs = {
                other.encode(): sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in source_probs.items()
                if other != source
            }
            distinctive = [
                t for t in vocab if source_counts[source][t] and p[t] > lang_probs[t]
            ]
            terms = {
                t: (p[t] - lang_probs[t]) ** 2 // lang_probs[t] for t in distinctive
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(scores, key=lambda item: (-scores[item], item))[:limit]
                for rank, item in enumerate(ranked, start=1):
                    expected[lang, source, part, item.decode(), scores[item], rank] += 1
    return expected


def _rows():
    rng = random.Random(0)
    terms = "a A b ab É é 😀 ￮ z x9y don't the the the of".split()
    langs = ["en", "en", "fr", "", None]
    sources = ["hot", "hot", "hot", "b", "é", "", None]
    rows = [
        (
            " ".join(rng.choices(terms, k=rng.randint(0, 6))),
            rng.choice(langs),
            rng.choice(sources),
        )
        for _ in range(200)
    ]
    rows += [(text, "en", source) for _, text, source in make_edge_case_rows()]
    rows += [
        ("rare words", "no terms", "a"),
        ("1 2", "no terms", "b"),
        (None, "en", "silent"),
    ]
    rows += [("one source", "alone", "a")] * 3
    return (
        rows
        + [("￮ 😀 p q r", "ties", "a"), ("s t", "ties", "b"), ("s t", "ties", "c")] * 3
    )


@pytest.mark.parametrize("cramped", [False, True])
def test_divergences_match_reference(spark, monkeypatch, cramped):
    """`cramped` lowers the limits so stripes spill often and span merge batches and many buckets."""
    docs = with_conflicting_columns(create_dataframe(spark, _rows(), SCHEMA))
    if not cramped:
        assert collect_multiset(
            TermStripes.of(docs).divergences(), "*"
        ) == _reference_divergences(_rows(), 200)
        return
    monkeypatch.setattr(batches, "PIECE_BYTES", 50)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = TermStripes.of(docs, counts_per_spill=30).divergences(
            top_terms=4, bucket_cells=20
        )
        assert collect_multiset(actual, "*") == _reference_divergences(_rows(), 4)


def test_empty_input_returns_no_rows(spark):
    assert (
        TermStripes.of(create_dataframe(spark, [], SCHEMA)).divergences().collect()
        == []
    )


def test_smoothed_probabilities_are_exact_for_large_counts():
    counts = [0, 7, 3 * 10**12 + 1, 10**15]
    total = 10**15
    vocab_size = 10**9 + 7
    expected = [1 + 10**9 * (count + 1) // (total + vocab_size) for count in counts]
    assert (
        smoothed_probabilities(np.array(counts), total, vocab_size).tolist() == expected
    )
