"""Queries that run each corpus operator on a full table and report digests instead of raw text."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    bpe,
    contamination,
    divergence,
    filter_audit,
    language_model,
    mixing,
    near_duplicates,
    pii,
    quality,
    repeats,
    search,
    sharding,
    urls,
)
from ledgerloom.llm.documents import text_or_empty
from ledgerloom.llm.pii_labelers import DETERMINISTIC_RULES
from ledgerloom.operators.joins import join_dimension

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# URL filter rules as (action, host, path) tuples.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level vocabulary from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def with_token_digests(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Replace ``text`` with ``token_ids``, their count and digests of the IDs and decoded bytes."""
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        bpe.encode(docs, vocabulary, round_trip=True)
        .withColumns(digests)
        .drop("decoded")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document with cyclic source weights 1, 2, 3 and up to 3 epochs."""
    docs = read_table(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs), share=1.0, max_epochs=3
    ).usage()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    metadata_df = read_table(spark, data_dir).select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        sharding.text_digest().alias("group"),
    )
    sharded_df = sharding.assign_shards(metadata_df, 16, F.col("size"), F.col("group"))
    return sharded_df.drop("group").withColumn("grown_shard", F.lit(None).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_documents(read_table(spark, data_dir), is_held_out)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return with_token_digests(docs, load_default_vocabulary()).drop("token_ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the deterministic matches."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(
            F.filter(deterministic_spans, lambda span: span.kind == kind)
        ).cast("long")

    deterministic_spans = F.filter("spans", lambda span: span.certain)
    return pii.find_personal_data(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in DETERMINISTIC_RULES],
        F.sha2(serialize_spans(deterministic_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document counts and a digest of the result."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return repeats.remove_duplicate_substrings(docs, length=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir)
    return near_duplicates.jaccard_join(docs, words=4, similarity=0.85).classes()


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host."""
    return quality.evaluate_quality(read_table(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    vector = search.quantize(F.col("embedding"), 64).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return search.VectorIndex.build(vectors_df).top_k(
        vectors_df.filter(F.col("vec_id") % 20 == 0), 20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked by the rules matching it or its aliases."""
    rules = urls.create_rule_table(spark, URL_RULES)
    return urls.evaluate_urls(read_table(spark, data_dir, "pages"), rules)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    overlaps_df = contamination.find_overlaps(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    )
    return overlaps_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed documents by source and label at each step of every five-filter ordering."""
    flags = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels_by_doc = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels_df = labels_by_doc.agg(
        *[F.bool_or(flag).alias(name) for name, flag in flags.items()]
    )
    results_df = filter_audit.evaluate_standard_filters(read_table(spark, data_dir))
    results_df = join_dimension(results_df, labels_df, "doc_id", "left")
    audit = filter_audit.FilterAudit.of(
        results_df,
        filter_audit.STANDARD_FILTERS,
        F.col("source"),
        {n: F.col(n) for n in flags},
    )
    return audit.by_order()


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise divergences and the 200 most distinctive terms per language and source."""
    stripes = divergence.TermStripes.of(read_table(spark, data_dir), least_documents=3)
    return stripes.divergences(top_terms=200)
