"""Build a tokenized training mix from raw documents: filter, deduplicate, redact, mix, encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is materialized as Parquet in the shared scratch space, so losing an executor recomputes at
most part of one stage. All stages but the last preserve the input columns. Extra columns pass
through regardless of their names or null values, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import mixing, near_duplicates, pii, quality, queries
from ledgerloom.llm.documents import named
from ledgerloom.sources.scratch import materialize_with_metrics


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source whose documents mostly fail.

    Null and empty texts are dropped, long texts are evaluated in full, and duplicate rows are all
    kept or all dropped. A null source is treated as its own source.
    """
    return quality.filter_quality_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each group keeps the document with the lowest id (nulls last), and duplicate rows collapse to
    one. Long texts are compared in full, and a text with no words never matches another.
    """
    return near_duplicates.jaccard_join(docs, words=5, similarity=0.8).keep_first(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and long texts are
    scanned in full.
    """
    redacted_df = pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))
    return redacted_df.select(*map(named, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match cyclic source weights of 1, 2, 3.

    Sources are ordered by code point (nulls last) and documents by a seeded hash. Texts with no
    words are dropped, long texts are never truncated, and each duplicate row counts towards its
    source.
    """
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as token ids, with digests of the ids and of the decoded text.

    All rows are kept, including duplicates. Null and empty texts produce no ids, and long texts are
    never truncated.
    """
    return queries.with_token_digests(docs, queries.load_default_vocabulary())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        stage_output = materialize_with_metrics(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
