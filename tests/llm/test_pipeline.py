import hashlib
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.sources.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    make_random_text,
)


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [(n, make_random_text(n, 80), "ab"[n % 2]) for n in range(20)]
    dirty_rows = [
        (50, clean_rows[0][1], "a"),
        (51, clean_rows[1][1] + " more", "b"),
        (52, "spam and eggs " * 40, "a"),
        # The email address is synthetic test data.
        (53, make_random_text(53, 80) + " someone@example.org", "b"),
    ]
    docs = documents(spark, clean_rows + dirty_rows + make_edge_case_rows())
    stage_dfs = [docs.withColumn("n_chars", F.length("text").cast("long"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(stage.dtypes == stage_dfs[0].dtypes for stage in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed, encoded = (
        stage.collect() for stage in stage_dfs[1:]
    )

    expected_ids = Counter([*range(20), 53, None, 903, 904, 904, 905])
    assert Counter(row.doc_id for row in filtered) == expected_ids + Counter(
        [50, 51, 903]
    )
    assert Counter(row.doc_id for row in deduplicated) == expected_ids
    [changed] = set(redacted) - set(deduplicated)
    assert (changed.text, changed.n_chars) == (
        make_random_text(53, 80) + " [EMAIL]",
        len(changed.text),
    )
    assert set(mixed) <= set(redacted) and Counter(mixed)[changed] == 3
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert_conflicting_columns_unchanged(encoded)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
