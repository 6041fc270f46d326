"""Tests for scalability: skew joins, range-partitioned ordering and predicate pushdown."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import edges, joins, profile
from ledgerloom.operators.heights import find_height_gaps
from ledgerloom.operators.joins import join_dimension
from ledgerloom.operators.ordering import with_random_index, with_prefix_sums
from ledgerloom.operators.responses import prefilter_responses
from ledgerloom.operators.transfers import compute_label_codes, filter_by_year
from ledgerloom.plans.derived import build_ledger_edges, merge_edges
from ledgerloom.queries import loads, loads_sql
from ledgerloom.queries.transfers import read_transfers
from ledgerloom.sources.datasets import read_csv
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.scratch import materialize_with_metrics
from ledgerloom.sources.warehouse import Warehouse
from tests.awkward_ledger import EMOJI, HIGH_LETTER
from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    session_settings,
    corrupt_data_pages,
    run_with_crash_after_moves,
    make_transfers_df,
)


@pytest.fixture
def nothing_is_small(spark):
    """Lower Spark's size thresholds so small test data gets the query plans of large tables."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with session_settings(spark, thresholds):
        yield


def _skewed_key_expr(expression: str) -> str:
    """Return a SQL expression for a string key that is identical in a third of the rows."""
    return f"STRING(IF(id % 3 = 0, 0, {expression}))"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_join_handles_skew_between_aggregations(spark, nothing_is_small, how):
    facts_df = spark.range(60_000).selectExpr(
        f"{_skewed_key_expr('id')} AS key", "md5(STRING(id)) AS payload"
    )
    joined_df = join_dimension(
        facts_df, facts_df.groupBy("key").count().filter("count > 1"), "key", how
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
    )


def test_build_edges_handles_skewed_address_and_txid(spark, nothing_is_small):
    ids_df = spark.range(60_000)
    txid_expr = f"{_skewed_key_expr('id')} AS txid"
    edges_df = edges.build_edges(
        blocks=ids_df.selectExpr("STRING(id) AS block_hash", "id AS time"),
        transactions=ids_df.selectExpr(
            "STRING(id) AS block_hash", "STRING(id) AS txid"
        ),
        inputs=ids_df.selectExpr(
            txid_expr, f"{_skewed_key_expr('id')} AS vin_txid", "INT(id) AS vout"
        ),
        outputs=ids_df.selectExpr(
            txid_expr,
            "INT(id) AS n",
            "id / 7 AS value",
            f"array({_skewed_key_expr('id')}) AS addresses",
        ),
        labels=ids_df.selectExpr("STRING(id) AS address", "'x' AS label"),
    )
    assert get_executed_plan(edges_df).count("skew=true") >= 2
    assert edges_df.count() == 60_000


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_KEYS])
def test_raw_bodies_are_never_shuffled(
    spark, sample_dir, nothing_is_small, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", limit)
    responses_df = Warehouse(spark, sample_dir).tx_responses.read()
    plan = get_executed_plan(
        prefilter_responses(
            responses_df, materialize_with_metrics(responses_df.select("txid").limit(3))
        )
    )
    assert "hashpartitioning" not in plan
    assert ("BroadcastHashJoin" in plan) == (limit > 0)
    assert_matches_sql(
        loads.load_outputs(spark, sample_dir), loads_sql.LOADED_OUTPUTS, sample_dir
    )


def test_random_index_and_prefix_sums_across_partitions(spark, nothing_is_small):
    df = spark.range(5_000).withColumn("group", F.col("id") % 2)
    indexed_df = with_random_index(df, "id", "number", ["group"]).select(
        "group", "number"
    )
    assert_same_rows(indexed_df, [(group, n) for group in (0, 1) for n in range(2_500)])
    prefix_sums_df = with_prefix_sums(
        df, "id", ["group"], rank=F.lit(1), lower=F.col("id")
    )
    assert_same_rows(
        prefix_sums_df,
        [(i, i % 2, i // 2, sum(range(i % 2, i, 2))) for i in range(5_000)],
    )


def test_label_codes_across_partitions(spark, nothing_is_small):
    labels = [
        f"{prefix}{i}" for prefix in (HIGH_LETTER, EMOJI, "a") for i in range(900)
    ]
    sender_labels = labels[:2_000]
    receiver_labels = labels[-2_000:]
    rows = [
        ("t", "a", x, "b", y, 1.0, DEFAULT_TIMESTAMP)
        for x, y in zip(sender_labels, receiver_labels)
    ]
    code_maps = [
        {label: code for code, label in enumerate(sorted(vocab))}
        for vocab in (sender_labels, receiver_labels, labels)
    ]
    expected = [
        (label, *(code_map.get(label) for code_map in code_maps)) for label in labels
    ]
    assert_same_rows(
        compute_label_codes(create_dataframe(spark, rows, schemas.TRANSFERS)), expected
    )


@pytest.mark.parametrize("count", [1, 2, 4_002])
def test_exact_quartiles_across_partitions(spark, nothing_is_small, count):
    values = np.random.default_rng(count).lognormal(size=count).round(2)
    quartiles_df = profile.compute_exact_quartiles(
        create_dataframe(spark, [(v,) for v in values.tolist()], "v DOUBLE")
    )
    assert_same_rows(
        quartiles_df, [("v", *np.quantile(values, [0.25, 0.5, 0.75]).tolist())]
    )


def test_height_gaps_at_and_across_partition_boundaries(spark):
    heights = [-2, 0, 65_535, 65_536, 65_538, 131_071, 131_073, 2**62]
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in zip(heights, heights[1:]) if b - a > 1
    ]
    assert_same_rows(
        find_height_gaps(create_dataframe(spark, zip(heights), "height BIGINT")),
        expected,
    )


def test_large_csv_without_multiline_fields_is_splittable(spark, tmp_path):
    rows = [(f"a{i}", " x, y ") for i in range(2_000)]
    path = tmp_path / "labels.csv"
    path.write_text(
        "address,label\n" + "".join(f'{address},"{label}"\n' for address, label in rows)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4_096}):
        labels_df = read_csv(spark, str(path), schemas.LABELS, line_breaks=False)
        assert labels_df.select(F.spark_partition_id()).distinct().count() > 4
        assert_same_rows(labels_df, rows)


def test_period_reads_and_edge_merges_prune_month_partitions(spark, sample_dir):
    ledger = Warehouse(spark, sample_dir).working_copy(empty=["transfers"])
    edge_count = build_ledger_edges(ledger)
    raw_df = spark.read.parquet(ledger.transfers.path).drop("month")
    assert (raw_df.schema, raw_df.count()) == (schemas.TRANSFERS, edge_count)
    expected = materialize_with_metrics(filter_by_year(raw_df, 2023))
    november_files = list(Path(ledger.transfers.path).glob("month=202211/part-*"))
    assert expected.count and november_files
    corrupt_data_pages(november_files)
    assert_same_rows(ledger.transfers.read_period(2023), expected.rows.collect())
    assert merge_edges(ledger.transfers, expected.rows) == 0
    assert "PartitionFilters: [month" in get_executed_plan(
        ledger.transfers.read_period(2023)
    )


def test_edge_table_replace_moves_directories_and_preserves_partition_layout(
    spark, ledger
):
    date_expr = "make_timestamp_ntz(2013, 1 + INT(from_address) % 3, 1, 0, 0, 0)"
    transfers_df = make_transfers_df(spark, [(n, n) for n in range(12)]).withColumn(
        "date", F.expr(date_expr)
    )
    transfers_df.write.parquet(ledger.transfers.path)
    ledger.transfers.append(transfers_df)
    assert spark.read.parquet(ledger.transfers.path).schema == schemas.TRANSFERS
    assert not run_with_crash_after_moves(
        4, lambda: ledger.transfers.replace(transfers_df, rows_per_file=1)
    )
    ledger.transfers.append(transfers_df)
    monthly_counts_df = (
        spark.read.parquet(ledger.transfers.path).groupBy("month").count()
    )
    assert_same_rows(monthly_counts_df, [(201301, 8), (201302, 8), (201303, 8)])
    assert_same_rows(ledger.transfers.read_period(2013), 2 * transfers_df.collect())


@pytest.mark.parametrize(("words", "others"), [(joins.BLOOM_WORDS, 100), (125, 5_000)])
def test_bloom_filter_drops_unmatched_keys_without_shuffle(
    spark, monkeypatch, words, others
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", words)
    df = spark.range(100_000).selectExpr(
        "id", "nullif(md5(STRING(id)), md5('7')) AS txid"
    )
    filtered_df = joins.prefilter_by_bloom(
        df, materialize_with_metrics(df.filter("id < 1000").select("txid")).rows
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1_000
        and filtered_df.count() < 1_000 + others
    )
    assert get_executed_plan(filtered_df).count("hashpartitioning") == 1


def test_key_hasher_avoids_hash_collisions(spark, monkeypatch):
    # Restrict the hash to 16 values so that most seeds produce a collision.
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *columns, original_hash=F.xxhash64: F.pmod(original_hash(*columns), 16),
    )
    keys_df = spark.range(16, numPartitions=1).selectExpr(
        "nullif(STRING(id % 8), '7') AS key"
    )
    hash_by_key = dict(
        keys_df.select("key", joins.build_key_hasher(keys_df)("key")).collect()
    )
    assert len(set(hash_by_key.values())) == 8 and hash_by_key[None] is None


def test_year_filter_and_projection_are_pushed_down(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_executed_plan(
            read_transfers(spark, awkward_dir, 2013).select("txid")
        )
    assert "GreaterThanOrEqual(date,2012-12-21T00:00)" in plan
    assert "ReadSchema: struct<txid:string,date:timestamp_ntz>" in plan
