"""Compare the built-in queries with reference implementations on the smallest sample dataset."""

import hashlib
import os
import zlib
from collections import Counter

import pytest
import tiktoken

from ledgerloom.llm import queries
from tests.llm.support import split_words
from tests.llm.test_mixing import reference_targets
from tests.llm.test_near_duplicates import reference_clusters
from tests.llm.test_pii import reference_certain_spans
from tests.llm.test_quality import reference_quality_metrics
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_search import reference_top_k
from tests.support import run_in_parallel

QUERIES = [
    queries.source_mix,
    queries.balanced_shards,
    queries.language_model_scores,
    queries.bpe_round_trip,
    queries.personal_data,
    queries.repeated_strings,
    queries.near_duplicate_classes,
    queries.host_quality,
    queries.nearest_vectors,
    queries.url_verdicts,
]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return sorted(
        queries.read_table(spark, folder).select("doc_id", "text", "source").collect()
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    rows = run_in_parallel(
        lambda query: sorted(query(spark, folder).collect()), QUERIES
    )
    return dict(zip(QUERIES, rows))


def test_source_mix(docs, results):
    (sizes, targets), sampled_words = reference_targets(docs), Counter()
    for doc, row in zip(docs, results[queries.source_mix], strict=True):
        assert row[:3] == (doc.doc_id, len(split_words(doc.text)), sizes[doc.source])
        sampled_words[doc.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_balanced_shards(docs, results):
    shard_sizes, group_sizes = Counter(), Counter()
    for doc, row in zip(docs, results[queries.balanced_shards], strict=True):
        data = doc.text.encode()
        assert row[:4] == (doc.doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        shard_sizes[row.shard] += row.size
        group_sizes[data] += row.size
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) <= shard_sizes.total() / 16 + max(
        group_sizes.values()
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    docs, results
):
    rows = results[queries.language_model_scores]
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(b"%d" % n) % 5 == 1) for n, *_ in docs
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_bpe_round_trip(docs, results):
    vocabulary = queries.load_default_vocabulary()
    reference_encoder = tiktoken.Encoding(
        "known",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    for doc, row in zip(docs, results[queries.bpe_round_trip], strict=True):
        ids = reference_encoder.encode_ordinary(doc.text)
        assert row == (
            doc.doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(doc.text),
        )


def test_personal_data(docs, results):
    for doc, row in zip(docs, results[queries.personal_data], strict=True):
        spans = reference_certain_spans(doc.text)
        kind_counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        counts = [kind_counts[kind] for kind in ("email", "ip", "card", "phone")]
        assert row[:6] == (
            doc.doc_id,
            *counts,
            sha256(serialized),
        ) and row.spans.startswith(serialized)


def test_repeated_strings(docs, results):
    removals = reference_remove_repeats([doc.text for doc in docs], 100)
    rows = results[queries.repeated_strings]
    for doc, (spans, retained), row in zip(docs, removals, rows, strict=True):
        size = len(doc.text.encode())
        assert row == (
            doc.doc_id,
            size,
            size - len(retained),
            len(spans),
            sha256(retained),
        )


def test_near_duplicate_classes(docs, results):
    assert results[queries.near_duplicate_classes] == list(
        reference_clusters(docs, 4, 85)
    )


def test_host_quality_matches_labels(spark, folder, docs, results):
    rows = results[queries.host_quality]
    assert [row[:7] for row in rows] == [
        (doc.doc_id, *reference_quality_metrics(doc.text)) for doc in docs
    ]
    labels = dict(
        queries.read_table(spark, folder, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    labelled = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert [row.kept for row in labelled] == [
        labels[row.doc_id] == 1 for row in labelled
    ]


def test_nearest_vectors(spark, folder, results):
    vectors = queries.read_table(spark, folder, "embeddings").select(
        "vec_id", "embedding"
    )
    expected = sorted(
        row for row in reference_top_k(vectors.collect(), 20) if row[0] % 20 == 0
    )
    assert results[queries.nearest_vectors] == expected


def test_url_verdicts(spark, folder, results):
    rows = results[queries.url_verdicts]
    assert len(rows) == queries.read_table(spark, folder, "pages").count()
    for row in rows:
        matching_rules = [
            (len(host + path), host + path, action)
            for action, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]
