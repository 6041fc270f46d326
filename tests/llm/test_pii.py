import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import pii
from ledgerloom.llm.gazetteers import learn_gazetteers
from ledgerloom.llm.pii_labelers import Gazetteers, candidates, find_deterministic_spans
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    make_random_text,
)

# All names, numbers and keys in this file are synthetic test data.
PII_CASES = [
    ("Dear {}, welcome", "Quorra Vexley", "name"),
    ("we met {} there", "Maria Schneider", "name"),
    ("reach {} today", "jo.b [at] example [dot] org", "mailbox"),
    ("call me at {} soon", "(202) 555-0143", "telephone"),
    ("card number {} expires", "4111.1111.1111.1111", "account"),
    ("pay to {} now", "GB82 WEST 1234 5698 7654 32", "iban"),
    ("her SSN is {}.", "078-05-1120", "national_id"),
    ("he was born on {} in town", "1980-02-29", "birth_date"),
    ("she lives at {}, upstairs", "12 Maple Street", "street_address"),
    ('token = "{}"', "f0e1d2c3b4a5968778695a4b3c2d1e0f", "secret"),
]
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "the General Public License of New York",
    "order number 202-555-0143 has shipped",
    "commit f0e1d2c3b4a5968778695a4b3c2d1e0f",
    "released on 2020-02-03, part 9-202-555-0143-77",
]


def reference_certain_spans(text):
    def extract_digits(value):
        return [int(c) for c in value if c in "0123456789"]

    def passes_luhn(value):
        doubled = [d * (1 + i % 2) for i, d in enumerate(extract_digits(value)[::-1])]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 13 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span(), True)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_deterministic_spans_match_regex_reference():
    rng = random.Random(0)
    parts = [
        *"@.+- ()é😀_0٣",
        "a",
        "b.c",
        "x@y.z",
        "1.2",
        "255.",
        "256",
        "0007",
        "4111 1111",
        "+49",
    ]
    parts += ["4111111111111111", "5550143"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(3000)]
    assert (
        len({span.kind for text in texts for span in find_deterministic_spans(text)})
        == 4
    )
    assert all(
        find_deterministic_spans(text) == reference_certain_spans(text)
        for text in texts
    )


@pytest.mark.parametrize("unit", "a|1|1.|1 |+1|a@|a.|A1|Ab|(at)|a1-".split("|"))
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    text = unit * 100_000 + " @ 1"
    find_deterministic_spans(text), list(candidates(text))
    assert time.process_time() - start_time < 5


def test_classifier_detects_held_out_pii_without_false_positives(spark):
    corpus = (
        [make_random_text(n, 80) for n in range(50)]
        + NON_PII_TEXTS * 20
        + ["phone: 303-555-0199"] * 20
    )
    classifier = pii.SpanClassifier.fit(
        documents(spark, [(0, text, "a") for text in corpus])
    )
    for template, value, kind in PII_CASES:
        text = template.format(value)
        assert [(s.kind, text[s.start : s.end]) for s in classifier.spans(text)] == [
            (kind, value)
        ]
    assert not any(
        classifier.spans(text) for text in [*NON_PII_TEXTS, make_random_text(99, 500)]
    )


@pytest.mark.parametrize("assumed_prior", [0.1, 0.3])
def test_label_model_recovers_accuracies_and_prior_from_votes(assumed_prior):
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.6, 0.95, 0.7, 0.9, 0.8, 0.65, 0.85])
    true_labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = true_labels * np.where(rng.random((40_000, 7)) < true_accuracies, 1, -1)
    votes *= rng.random((40_000, 7)) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    accuracies, prior = pii.fit_label_model(patterns, counts, assumed_prior)
    assert [*accuracies, prior] == pytest.approx([*true_accuracies, 0.3], abs=0.02)


def make_texts_with_names(seed, count, cue_rate):
    """Yield (text, name) pairs, each with an out-of-gazetteer name and two non-person entities."""
    words = list(dict.fromkeys(make_random_text("capitalised", 600).title().split()))
    given_names = words[:60]
    surnames = words[60:120]
    entity_words = words[120:240]
    rng = random.Random(seed)
    for _ in range(count):
        name = f"{rng.choice(given_names)} {rng.choice(surnames)}"
        prefix = rng.choice(
            ["dear", "signed:", "ms"] if rng.random() < cue_rate else ["we met"]
        )
        entity_a, entity_b = (" ".join(rng.sample(entity_words, 2)) for _ in range(2))
        label = "product name:" if rng.random() < 0.02 else "about"
        yield f"{label} {entity_a} and then {prefix} {name} at {entity_b} today", name


def precision_and_recall(classifier, cases):
    hits = [
        text[s.start : s.end] == name
        for text, name in cases
        for s in classifier.spans(text)
    ]
    return sum(hits) / max(len(hits), 1), sum(hits) / len(cases)


def test_out_of_gazetteer_names_are_learned_and_detected_without_cues(
    spark, record_property
):
    docs = documents(
        spark, [(0, text, "a") for text, _ in make_texts_with_names(1, 1_000, 0.4)]
    )
    held_out = list(make_texts_with_names(2, 500, 0))
    scores = precision_and_recall(pii.SpanClassifier.fit(docs), held_out)
    record_property("precision and recall", scores)
    assert min(scores) > 0.9
    assert (
        precision_and_recall(pii.SpanClassifier.fit(docs, Gazetteers()), held_out)[1]
        < 0.1
    )


def test_gazetteer_entry_requires_two_distinct_supporting_neighbours_and_20_percent_support(
    spark,
):
    texts = [
        "met John Vexley",
        "met Maria Vexley",
        "Dear Quorra Tam",
        "Dear Mr Quorra Smith",
    ]
    texts += [
        "Dear Mr Jones",
        *["Dear Valued Customer"] * 50,
        "met Peter Tower",
        "met Paul Tower",
    ]
    texts += [f"see {letter}ax Tower" for letter in "BCDFGHJKL"]
    docs = documents(spark, [(0, text, "a") for text in texts] + make_edge_case_rows())
    seeds = Gazetteers()
    assert learn_gazetteers(docs) == seeds.extended(
        given_names=["Quorra"], surnames=["Vexley"]
    )
    assert learn_gazetteers(docs, most_words=1) == seeds.extended(
        given_names=["Quorra"]
    )


def test_classifier_accepts_custom_gazetteers(spark):
    gazetteers = Gazetteers().extended(
        given_names=["Quorra"], surnames=["Vexley"], streets=["Gasse"]
    )
    text = "Quorra Vexley moved to 12 Alte Gasse"
    classifier = pii.SpanClassifier.fit(documents(spark, []), gazetteers)
    [row] = pii.redact(documents(spark, [(1, text, "a")]), classifier).collect()
    assert row.text == "[NAME] moved to [STREET_ADDRESS]"


def test_detection_and_redaction_handle_edge_cases(spark):
    text = "😀 a.b@example.org, +1 (202) 555-0143 and 10.0.0.1@example.net"
    docs = documents(spark, [(1, text, "a"), *make_edge_case_rows()])
    annotated = pii.find_personal_data(docs).collect()
    assert len(annotated) == len(make_edge_case_rows()) + 1
    assert [
        tuple(span) for row in annotated for span in row.spans
    ] == reference_certain_spans(text)
    redacted = pii.redact(docs).collect()
    expected = Counter(
        [(1, "😀 [EMAIL], [PHONE] and [EMAIL]", "a"), *make_edge_case_rows()]
    )
    assert Counter((row.doc_id, row.text, row.source) for row in redacted) == expected
    assert_conflicting_columns_unchanged(annotated + redacted)


def test_empty_input_returns_no_rows(spark):
    assert pii.redact(documents(spark, [])).collect() == []
