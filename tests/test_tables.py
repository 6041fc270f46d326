"""Tests for tables, staging and scratch storage: crash recovery and safe file cleanup."""

from functools import partial
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.sources import files, scratch
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.staging import StagingArea
from ledgerloom.sources.table import Table, WriteVerificationError
from ledgerloom.sources.warehouse import Warehouse
from tests.support import assert_same_rows, data_files, run_with_crash_after_moves

KEY_TEXT_SCHEMA = schemas.build_schema(key=schemas.LONG, text=schemas.TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), KEY_TEXT_SCHEMA, order=["key"])


def _rows(spark, *rows):
    return create_dataframe(spark, rows, KEY_TEXT_SCHEMA)


def _generate_rows(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id * 7919 % 1000 AS key", "md5(STRING(id)) AS text"
    )


def _assert_table_rows(table, expected):
    """Assert that Table.read() and a direct Parquet read both return exactly the expected rows."""
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.spark.read.schema(KEY_TEXT_SCHEMA).parquet(table.path), expected
    )


def test_missing_table_raises_unless_using_read_or_empty(table):
    with pytest.raises(AnalysisException):
        table.read()
    assert not table.exists()
    assert table.read_or_empty().collect() == []


def test_append_casts_to_table_schema(spark, table):
    table.append(
        create_dataframe(
            spark, [("a", 1, "extra")], "text STRING, key INT, other STRING"
        )
    )
    table.append(_rows(spark))
    table.append(_rows(spark, (1, "a")))
    assert table.read().schema == KEY_TEXT_SCHEMA
    _assert_table_rows(table, [(1, "a"), (1, "a")])


def test_writes_to_existing_parquet_directory_never_delete_original_files(spark, table):
    _rows(spark, (1, "old"), (2, "old")).withColumn(
        "key", F.col("key").cast("int")
    ).write.parquet(table.path)
    original_files = {path.name for path in data_files(table.path)}
    table.append(_rows(spark, (3, "new")))
    table.upsert(_rows(spark, (2, "new")), "key")
    _assert_table_rows(table, [(1, "old"), (2, "new"), (3, "new")])
    table.replace(_rows(spark, (9, "only")))
    _assert_table_rows(table, [(9, "only")])
    assert spark.read.parquet(table.path).schema == KEY_TEXT_SCHEMA
    assert {
        path.name for path in data_files(f"{table.path}/{files.RETIRED_DIR}")
    } == original_files


def test_single_file_table_is_read_only(spark, sample_dir):
    blocks = Warehouse(spark, sample_dir).blocks
    single_file_table = Table(spark, blocks.read().inputFiles()[0], blocks.schema)
    assert not single_file_table.read().isEmpty()
    with pytest.raises(NotADirectoryError):
        single_file_table.append(single_file_table.read())


def test_upsert_replaces_all_rows_for_key(spark, table):
    table.append(_rows(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(
        _rows(spark, (1, "e"), (1, "e")), "key", cleared=_rows(spark, (2, None))
    )
    table.append(_rows(spark, (1, "later")))
    _assert_table_rows(table, [(1, "e"), (1, "e"), (1, "later"), (3, "d")])


def test_upsert_rewrites_only_files_with_matching_keys(spark, table):
    table.append(_rows(spark, (1, "a"), (3, "c")).coalesce(1))
    [unaffected_file] = data_files(table.path)
    table.append(_rows(spark, (2, "b"), (4, "d")).coalesce(1))
    table.upsert(_rows(spark, (2, "new")), "key")
    assert unaffected_file.exists()
    _assert_table_rows(table, [(1, "a"), (2, "new"), (3, "c"), (4, "d")])


def test_small_appends_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("ledgerloom.sources.table.SMALL_FILES", 3)
    for key in range(5):
        table.append_sorted(_rows(spark, (key, "x")), "key")
    assert len(data_files(table.path)) == 1
    _assert_table_rows(table, [(key, "x") for key in range(5)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(_rows(spark, (1, "kept")))
    failing_df = _generate_rows(spark, 100).selectExpr(
        "key", "IF(key > 900, raise_error('lost'), text) text"
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    _assert_table_rows(table, [(1, "kept")])


def _read_raw_parquet_rows(table):
    """Return sorted rows read directly from the Parquet files, without resolving pending swaps."""
    return sorted(
        tuple(row.values())
        for path in Path(table.path).glob("part-*")
        for row in pq.read_table(path).to_pylist()
    )


@pytest.mark.parametrize("change", ["replace", "upsert"])
def test_swap_recovers_from_crash_after_any_move(spark, tmp_path, change):
    old_rows = [(1, "old"), (2, "old")]
    new_rows = [(1, "new"), (2, "new")]
    options = {"replace": {"rows_per_file": 1}, "upsert": {"key": "key"}}[change]
    for num_moves in count():
        table = Table(spark, str(tmp_path / str(num_moves)), KEY_TEXT_SCHEMA)
        _rows(spark, *old_rows).write.option("maxRecordsPerFile", 1).parquet(table.path)
        write = partial(
            getattr(table, change), _rows(spark, *new_rows).coalesce(1), **options
        )
        crashed = run_with_crash_after_moves(num_moves, write)
        expected = new_rows if num_moves else old_rows
        assert_same_rows(table.read(), expected)
        assert len({text for _, text in _read_raw_parquet_rows(table)}) <= 1
        table.append(_rows(spark, (5, "later")))
        _assert_table_rows(table, [*expected, (5, "later")])
        if not crashed:
            break
    assert num_moves >= 4


def test_rewrite_never_exposes_duplicates_after_crash_at_any_move(spark, tmp_path):
    old_rows = [(1, "old"), (2, "old")]
    staged_rows = [(3, "staged")]
    for num_moves in count():
        table = Table(
            spark, str(tmp_path / str(num_moves)), KEY_TEXT_SCHEMA, order=["key"]
        )
        table.append(_rows(spark, *old_rows))
        StagingArea(table).add(_rows(spark, *staged_rows))
        crashed = run_with_crash_after_moves(
            num_moves, partial(StagingArea(table).consolidate, rewrite=True)
        )
        assert (
            _read_raw_parquet_rows(table) in (old_rows, old_rows + staged_rows)
            or not Path(table.path).exists()
        )
        assert_same_rows(
            table.read(), old_rows + staged_rows if num_moves > 1 else old_rows
        )
        StagingArea(table).consolidate()
        assert (
            _read_raw_parquet_rows(table) == old_rows + staged_rows
            and StagingArea(table).batches() == []
        )
        if not crashed:
            break


def test_replace_deletes_only_owned_files_and_preserves_staging(spark, table):
    table.replace(_rows(spark, (1, "first")))
    table.replace(_rows(spark, (2, "second")))
    assert not Path(table.path, files.RETIRED_DIR).exists()
    Path(table.path, "_notes.txt").write_text("someone else's")
    StagingArea(table).add(_rows(spark, (4, "staged")))
    table.replace(_rows(spark, (3, "third")))
    retired_files = [
        path
        for path in Path(table.path, files.RETIRED_DIR).rglob("*")
        if path.is_file()
    ]
    assert [path.name for path in retired_files] == ["_notes.txt"]
    StagingArea(table).consolidate()
    _assert_table_rows(table, [(3, "third"), (4, "staged")])


def test_index_stays_in_sync_with_table(spark, table, ledger):
    def lookup(*texts):
        keys_df = _rows(spark, *((0, text) for text in texts))
        return len(indexed_table.holders(keys_df)), sorted(
            indexed_table.rows_with(keys_df).collect()
        )

    indexed_table = ledger.keyed(table, "text")
    assert lookup("a") == (0, [])
    indexed_table.append(_rows(spark, (1, "a"), (2, None)).coalesce(1))
    pq.write_table(
        _rows(spark, (3, "b")).toArrow(), f"{table.path}/from elsewhere+ü.parquet"
    )
    assert lookup("b", None, "absent") == (2, [(2, None), (3, "b")])
    indexed_table.upsert(_rows(spark, (4, "b")))
    assert lookup("b") == (1, [(4, "b")])
    table.replace(_rows(spark, (5, "c")))
    assert lookup("a", "b", "c") == (1, [(5, "c")])
    assert indexed_table.index.read().filter("file LIKE 'part-%'").count() == 2


def test_small_staged_files_are_compacted(spark, table):
    staging = StagingArea(table)
    df = _generate_rows(spark, 2_000)
    staging.add(df, rows_per_file=100)
    assert (
        max(pq.read_metadata(path).num_rows for path in data_files(staging.folder))
        <= 100
    )
    staging.consolidate()
    staging.consolidate()
    assert len(data_files(table.path)) == 1
    assert_same_rows(table.read(), df.collect())


def test_rewritten_files_are_sorted_and_balanced_despite_duplicate_rows(spark, table):
    duplicates_df = spark.range(10_000).selectExpr("500L AS key", "'same' AS text")
    table.append(_generate_rows(spark, 20_000))
    staging = StagingArea(table, file_bytes=100_000)
    staging.add(duplicates_df)
    staging.consolidate(rewrite=True)
    keys_per_file = [
        pq.read_table(path)["key"].to_pylist() for path in data_files(table.path)
    ]
    assert len(keys_per_file) >= 6 and max(map(len, keys_per_file)) < 6_000
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert_same_rows(
        table.read(), _generate_rows(spark, 20_000).union(duplicates_df).collect()
    )


def test_staging_is_preserved_when_write_verification_fails(spark, table):
    table.append(_rows(spark, (1, "kept")))
    staging = StagingArea(table)
    staging.add(_generate_rows(spark, 100))
    # Simulate data loss by truncating one staged file to zero rows.
    truncated_file = data_files(staging.folder)[0]
    pq.write_table(pq.read_table(truncated_file).slice(0, 0), truncated_file)
    truncated_file.with_name(f".{truncated_file.name}.crc").unlink()
    for rewrite in (False, True):
        with pytest.raises(WriteVerificationError):
            staging.consolidate(rewrite)
    assert len(staging.batches()) == 1
    _assert_table_rows(table, [(1, "kept")])


def test_staged_batch_from_previous_run_is_loaded_once_and_archived(
    spark, table, monkeypatch
):
    staging = StagingArea(table)
    staging.add(_rows(spark, (1, "sealed")))
    _rows(spark, (2, "never sealed")).write.parquet(f"{staging.folder}/batch-cut-short")
    for rewrite in (False, True, False):
        monkeypatch.setattr(files, "_own_paths", set())
        staging.consolidate(rewrite)
    _assert_table_rows(table, [(1, "sealed")])
    assert files.list_names(spark, staging.folder) == ["batch-cut-short"]


def test_discard_deletes_only_directories_created_by_current_run(spark, tmp_path):
    owned_dir = Path(files.new_folder(str(tmp_path), "mine"))
    owned_dir.mkdir()
    files.discard(spark, str(tmp_path))
    assert owned_dir.exists()
    files.discard(spark, str(owned_dir))
    assert not owned_dir.exists()


def test_working_copy_cannot_write_to_source_tables(spark, awkward_dir):
    ledger = Warehouse(spark, awkward_dir).working_copy()
    with pytest.raises(PermissionError):
        ledger.blocks.replace(ledger.blocks.read())


def test_scratch_storage_uses_shared_checkpoint_directory(spark):
    materialized = scratch.materialize_with_metrics(spark.range(5), largest=F.max("id"))
    assert materialized.folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert (materialized.count, materialized.metrics) == (5, {"largest": 4})


def test_job_cleans_up_intermediate_data_and_keeps_result(spark):
    scratch_dirs = []

    @scratch.releases_its_steps
    def run_job():
        intermediate = scratch.materialize_with_metrics(spark.range(3))
        scratch_dirs.append(intermediate.folder)
        return intermediate.rows.filter("id > 0")

    assert_same_rows(run_job(), [(1,), (2,)])
    assert not Path(*scratch_dirs).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
