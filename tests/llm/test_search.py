import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import mtree
from ledgerloom.llm.search import VectorIndex, quantize
from ledgerloom.sources.literals import create_dataframe
from tests.llm.support import collect_multiset, with_conflicting_columns


def make_vectors_df(spark, rows):
    df = with_conflicting_columns(
        create_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )
    return df.withColumn("vector", quantize(F.col("embedding"), 64))


def reference_top_k(rows, k):
    valid_vectors = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in set(valid_vectors):
        if query_id % 10 == 0:
            candidates = [
                (-sum(map(math.prod, zip(query, v))), n)
                for n, v in valid_vectors
                if n != query_id
            ]
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1):
                yield query_id, rank, vec_id, -score


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 4)) * rng.choice([0.02, 1, 3], size=(300, 1))
    rows = [*enumerate(points.tolist()), *[(n, [4.0] * 4) for n in range(300, 450)]]
    edge_cases = [None, [1.0, None], [math.nan], [-math.inf], [], [0.0] * 4, [2.0]]
    edge_cases += [[1e7, 1e7 + 0.3, 0, 0, 5]]
    rows += [(500 + 10 * n, vector) for n, vector in enumerate(edge_cases)]
    rows += [(None, [9.0] * 4), (601, [1e7 + 0.1] * 2), rows[10], rows[301]]
    vectors = make_vectors_df(spark, rows)
    index = VectorIndex.build(vectors, shard_vectors=200, page_size=8)
    result = index.top_k(vectors.filter("vec_id % 10 = 0"), 7, block_queries=20)
    assert collect_multiset(result, "*") == Counter(reference_top_k(rows, 7))


@pytest.mark.parametrize("rows", [[], [(0, [])], [(0, [1.0]), (1, [-0.01])]])
def test_top_k_with_fewer_than_k_vectors(spark, rows):
    vectors = make_vectors_df(spark, rows)
    result = VectorIndex.build(vectors).top_k(vectors.filter("vec_id % 10 = 0"), 20)
    assert collect_multiset(result, "*") == Counter(reference_top_k(rows, 20))


def test_top_k_supports_large_norms_and_raises_on_score_overflow(spark):
    rows = [
        (0, [4e7, 1.0]),
        (10, [-3e12, 2.0]),
        (20, [0.5, 3.0]),
        (1, [-1.0]),
        (2, [0.0, 1e14]),
    ]
    vectors = make_vectors_df(spark, rows)
    index = VectorIndex.build(vectors, page_size=2)
    queries = vectors.filter("vec_id % 10 = 0")
    assert collect_multiset(index.top_k(queries, 3), "*") == Counter(
        reference_top_k(rows, 3)
    )
    with pytest.raises(Exception, match="exceeds 64 bits"):
        index.top_k(queries, 4).collect()


def test_search_prunes_most_shards_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 16))
    centroids *= 10 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(20, size=1_200)] + rng.normal(0, 0.1, (1_200, 16))
    rows = list(enumerate(points.tolist()))
    vectors = make_vectors_df(spark, rows)
    result = VectorIndex.build(vectors, shard_vectors=80).search(
        vectors.filter("vec_id % 10 = 0"), 5
    )
    assert collect_multiset(result.rows, "*") == Counter(reference_top_k(rows, 5))
    assert result.visited_share < 0.15


def test_precomputed_distances_prune_most_dot_products_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = (centroids[np.arange(8000) % 40] + rng.normal(0, 10, (8000, 16))).astype(
        np.int64
    )
    ids = np.arange(len(points))
    search = mtree.BestFirstSearch(
        mtree.build(ids, points, 128), ids[:50], points[:50], 5
    )
    scores = points[:50] @ points.T
    scores[ids[:50], ids[:50]] = 0
    assert np.array_equal(search.results()[2], np.sort(scores)[:, :-6:-1].ravel())
    assert search.products < 0.2 * scores.size
