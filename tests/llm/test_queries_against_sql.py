"""Compare corpus queries with their SQL equivalents, where available, on the sample dataset."""

import pytest

from ledgerloom.llm import queries, queries_sql
from tests.support import assert_matches_sql

QUERIES = {
    queries.benchmark_overlaps: queries_sql.BENCHMARK_OVERLAPS,
    queries.filter_interactions: queries_sql.FILTER_INTERACTIONS,
    queries.source_divergences: queries_sql.SOURCE_DIVERGENCES,
}


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result = query(spark, sample_dir)
    assert assert_matches_sql(
        result, QUERIES[query], sample_dir, free=["longest_match"]
    )
