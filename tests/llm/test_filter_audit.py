"""Compare the filter audit with applying the filters in every order. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm.filter_audit import (
    FilterAudit,
    positional_popcount,
    evaluate_standard_filters,
)
from ledgerloom.sources.literals import create_dataframe
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def _reference_report(rows, filters):
    """Build the expected report from (part, set of failed filters, label) rows."""
    report, shapley = [], Counter()
    for part in {row[0] for row in rows}:
        part_rows = [row for row in rows if row[0] == part]
        for order in permutations(filters):
            remaining = part_rows
            for step, name in enumerate(order, start=1):
                removed = [row for row in remaining if name in row[1]]
                remaining = [row for row in remaining if name not in row[1]]
                redundant = sum(name in row[1] for row in part_rows) - len(removed)
                exclusive = sum(row[1] == {name} for row in part_rows)
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    exclusive,
                    sum(row[2] for row in removed),
                )
                report.append((name, part, "".join(order), step, *counts))
                shapley[part, name] += len(removed)
    return Counter((*row, shapley[row[0], name]) for name, *row in report)


@pytest.mark.parametrize("filters", ["vwxyz", "xv", "z"])
def test_report_matches_sequential_filtering_for_every_order(spark, filters):
    rng = random.Random(0)
    parts = ["hot", "hot", "hot", "", None, "é"]
    flag_values = [True, False, False, None]
    rows = [(rng.choice(parts), *rng.choices(flag_values, k=6)) for _ in range(500)]
    rows += [("all pass", *[False] * 6), ("all fail", *[True] * 6)] * 2
    schema = ", ".join(
        ["origin string", *(f"{name} boolean" for name in [*"vwxyz", "word"])]
    )
    df = with_conflicting_columns(create_dataframe(spark, rows, schema))
    audit = FilterAudit.of(df, filters, F.col("origin"), {"good": F.col("word")})
    reference_rows = [
        (
            part or "",
            {n for n, fails in zip("vwxyz", row) if fails and n in filters},
            bool(row[5]),
        )
        for part, *row in rows
    ]
    assert collect_multiset(audit.by_order(), "*") == _reference_report(
        reference_rows, filters
    )


def test_standard_filters_handle_thresholds_and_edge_cases(spark):
    texts = [
        "a b a b",
        "a b a b a",
        "a A",
        "A" + "é" * 49,
        "A" + "😀" * 48,
        "É" * 9,
        "a|b",
        "<+>",
    ]
    texts += [
        make_random_text(1, 199).lower(),
        make_random_text(1, 200).lower(),
        "a b a b",
        make_random_text("no id", 70),
    ]
    rows = [
        *((index, text, "a") for index, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]
    expected = Counter()
    for doc_id, text, source in rows:
        words, text = split_words(text), text or ""
        same_text_ids = [
            id_ for id_, other, _ in rows if (other or "") == text and id_ is not None
        ]
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(set(text) & set("#$%&*|")),
            doc_id is not None and min(same_text_ids) < doc_id,
        )
        expected[doc_id, source, *failure_flags] += 1
    assert (
        collect_multiset(evaluate_standard_filters(documents(spark, rows)), "*")
        == expected
    )


def test_empty_input_returns_empty_report_and_six_filters_are_rejected(spark):
    flags_df = evaluate_standard_filters(documents(spark, []))
    assert FilterAudit.of(flags_df, "ABCDE", F.col("source")).by_order().collect() == []
    with pytest.raises(ValueError, match="1 to 5"):
        FilterAudit.of(flags_df, "ABCDEA", F.col("source"))


@settings(max_examples=100, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 3), st.integers(1, 700))
    )
)
def test_positional_popcount_matches_naive_bit_counts(runs):
    words, groups, run_lengths = np.array(runs, np.int64).reshape(-1, 3).T
    expected = np.zeros((4, 32), np.int64)
    np.add.at(
        expected, groups, (words[:, None] >> np.arange(32) & 1) * run_lengths[:, None]
    )
    actual = positional_popcount(
        words.repeat(run_lengths).astype(np.uint32), groups.repeat(run_lengths), 4
    )
    assert (actual == expected).all()
