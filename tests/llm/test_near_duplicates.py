import random
from collections import Counter
from itertools import combinations

import pytest

from ledgerloom.llm.near_duplicates import jaccard_join
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    collect_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)


def shingles(text, size):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
    } - {()}


def reference_clusters(rows, shingle_size, threshold_pct):
    sets = [shingles(text, shingle_size) for _, text, _ in rows]
    clusters = {n: {n} for n in range(len(rows))}
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    for n, row in enumerate(rows):
        ids = {rows[member][0] for member in clusters[n]} - {None}
        yield row[0], len(sets[n]), min(ids, default=None), len(clusters[n])


def make_near_duplicate_texts(seed):
    """Generate synthetic rows by successive edits, so many pairs are near the Jaccard threshold."""
    rng, texts = random.Random(seed), []
    for group_id, length in enumerate([8, 25, 60, 60, 120, 200]):
        variants = [split_words(make_random_text(f"{seed} {group_id}", length))]
        for n in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 40)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 2)] = [f"new{n}"] * rng.randint(0, 1)
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{make_random_text(n, n)} {make_random_text('passage', 70)}" for n in range(30)
    ]
    texts += ["a b", "A  B", "a b c", "É", "é", "x x x x x x", "x x x x x"]
    rng.shuffle(texts)
    return [(n, text, "a") for n, text in enumerate(texts)]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 40)])
def test_clusters_match_all_pairs_reference(spark, size, percent):
    rows = make_near_duplicate_texts(size) + make_edge_case_rows()
    clusters_df = jaccard_join(documents(spark, rows), size, percent / 100).classes()
    assert collect_multiset(clusters_df, "*") == Counter(
        reference_clusters(rows, size, percent)
    )


def test_every_link_option_counts_all_similar_pairs(spark):
    rows = make_near_duplicate_texts(5) + make_edge_case_rows()
    sets = [shingles(text, 5) for _, text, _ in rows]
    degrees = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 if a else 0
        for a in sets
    ]
    counts_df = jaccard_join(documents(spark, rows), every_link=True).link_counts()
    assert collect_multiset(counts_df, "*") == Counter(
        (row[0], n) for row, n in zip(rows, degrees)
    )


def test_threshold_is_inclusive_and_deduplication_keeps_first_per_cluster(spark):
    words = split_words(make_random_text(1, 24))
    other = split_words(make_random_text(2, 24))
    words_by_id = {7: words, 3: words[:20], 5: other, 6: other[:19], None: words}
    rows = [
        (doc_id, " ".join(doc_words), "a") for doc_id, doc_words in words_by_id.items()
    ]
    rows += [rows[2], (8, None, "a"), (9, "", "a")]
    docs = documents(spark, rows)
    joined = jaccard_join(docs)
    with pytest.raises(ValueError, match="every_link"):
        joined.link_counts()
    [(first, other, similarity)] = joined.pairs().collect()
    assert ({first, other}, similarity) == ({3, 7}, 0.8)
    deduplicated = joined.keep_first(docs).collect()
    assert sorted(row.doc_id for row in deduplicated) == [3, 5, 6, 8, 9]
    assert_conflicting_columns_unchanged(deduplicated)


def test_large_cluster_has_linear_edge_count(spark):
    base = make_random_text("base", 100)
    joined = jaccard_join(
        documents(spark, [(n, f"{base} n{n}", "a") for n in range(600)])
    )
    assert collect_multiset(joined.classes(), "component_id") == {(0,): 600}
    assert joined.links.count() < 5 * 600


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).classes().collect() == []
