import re
from collections import Counter

import numpy as np

from ledgerloom.llm import quality
from ledgerloom.sources.literals import create_dataframe
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    collect_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated),
        failed,
    )


def test_quality_metrics_match_reference(spark):
    passage = make_random_text(1, 20)
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "ab c d a bc d",
        "x\n \n \nx\nx \n\n\nx\r\n<#>",
        make_random_text(2, 49),
        make_random_text(3, 50),
        f"{passage} {passage} {make_random_text(4, 40)}",
        f"{passage} {passage} {make_random_text(4, 39)}",
    ]
    rows = [(n, text, "a") for n, text in enumerate(texts)] + make_edge_case_rows()
    quality_df = quality.evaluate_quality(documents(spark, rows))
    expected = Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows
    )
    assert (
        collect_multiset(quality_df, "doc_id", *quality.METRIC_COLUMNS, "base_failed")
        == expected
    )
    assert not quality_df.filter("base_failed and kept").count()


def test_passing_pages_are_dropped_only_for_low_quality_hosts(spark):
    spam_text = " ".join(f"{word}###" for word in split_words(make_random_text(0, 60)))
    counts = {"spam": (90, 10), "unlucky": (2, 1), None: (20, 1)} | {
        c: (2, 28) for c in "abcdef"
    }
    pages = [
        (host, n >= failed)
        for host, (failed, passed) in counts.items()
        for n in range(failed + passed)
    ]
    rows = [
        (n, make_random_text(n, 60) if passed else spam_text, host)
        for n, (host, passed) in enumerate(pages)
    ]
    filtered = quality.filter_quality_documents(
        documents(spark, rows + rows[-1:])
    ).collect()
    expected = {
        host: passed for host, (_, passed) in counts.items() if host != "spam"
    } | {"f": 29}
    assert Counter(row.source for row in filtered) == expected
    assert_conflicting_columns_unchanged(filtered)


def test_failure_rate_shrinkage_is_stronger_for_small_hosts(spark):
    counts = {"small": (4, 1), "large": (400, 100)} | {
        f"h{n}": (n, 50) for n in range(12)
    }
    rows = [
        (host, n < failed)
        for host, (failed, passed) in counts.items()
        for n in range(failed + passed)
    ]
    hosts_df = quality.evaluate_hosts(
        create_dataframe(spark, rows, "host string, failed boolean")
    )
    rates = {row.host: row.host_failure_rate for row in hosts_df.collect()}
    assert 0 < rates["h0"] < rates["small"] < 0.7 < 0.79 < rates["large"] < 0.8


def test_host_rates_match_beta_binomial_posterior_means(spark):
    rng, alpha, beta = np.random.default_rng(0), 2, 6
    sizes = rng.integers(2, 40, 2_000)
    failures = rng.binomial(sizes, rng.beta(alpha, beta, len(sizes)))
    counts = enumerate(zip(sizes.tolist(), failures.tolist()))
    rows = [(host, n < failed) for host, (size, failed) in counts for n in range(size)]
    hosts_df = quality.evaluate_hosts(
        create_dataframe(spark, rows, "host long, failed boolean")
    )
    rates = [row.host_failure_rate for row in sorted(hosts_df.collect())]
    assert np.allclose(rates, (failures + alpha) / (sizes + alpha + beta), atol=0.03)


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_quality_documents(documents(spark, [])).collect() == []
