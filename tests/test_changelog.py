"""Test that changelog tables return the latest row per key and limit write amplification."""

import random
from itertools import count

import pytest

from ledgerloom import schemas
from ledgerloom.sources import changelog
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.warehouse import Warehouse
from tests.support import assert_same_rows, data_files, run_with_crash_after_moves

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.TEXT, value=schemas.LONG)


def _make_changelog_table(ledger):
    return ledger.logged(ledger.table("pairs", KEY_VALUE_SCHEMA), "key")


def _make_random_keys_df(spark, id_range, value):
    ids = spark.range(id_range.start, id_range.stop, id_range.step, numPartitions=1)
    return ids.selectExpr("md5(STRING(id)) AS key", f"{value} AS value")


def test_read_returns_latest_values_before_and_after_compaction(
    spark, ledger, monkeypatch
):
    changelog_table = _make_changelog_table(ledger)
    expected = {}
    rng = random.Random(0)
    assert_same_rows(changelog_table.read(), [])
    monkeypatch.setattr(changelog, "FOLDED_AT_SHARE", 1_000)
    for batch_id, size in enumerate([4, 3, 0, 5, 2, 4]):
        keys = rng.sample([None, "", "a", "A", "é", "b"], size)
        updates = {key: rng.choice([None, batch_id, -batch_id]) for key in keys}
        changelog_table.upsert(
            create_dataframe(spark, list(updates.items()), KEY_VALUE_SCHEMA)
        )
        expected |= updates
        assert_same_rows(changelog_table.read(), expected.items())
        if batch_id == 3:
            assert changelog_table.fold() == len(expected)
            assert_same_rows(
                spark.read.parquet(changelog_table.table.path), expected.items()
            )


def test_bytes_written_scale_with_changes_not_table_size(spark, ledger):
    def get_file_sizes():
        return {path: path.stat().st_size for path in data_files(ledger.root)}

    changelog_table = _make_changelog_table(ledger)
    changelog_table.upsert(_make_random_keys_df(spark, range(60_000), 0))
    initial_sizes, new_sizes = get_file_sizes(), {}
    for batch_id in range(1, 11):
        changelog_table.upsert(
            _make_random_keys_df(spark, range(batch_id, 60_000, 60), batch_id)
        )
        new_sizes |= {
            path: size
            for path, size in get_file_sizes().items()
            if path not in initial_sizes
        }

    # Copy-on-write upserts would have written ten times the table size.
    assert 1 < sum(new_sizes.values()) / sum(initial_sizes.values()) < 1.3
    expected = [(0, 50_000), *((batch_id, 1_000) for batch_id in range(1, 11))]
    assert_same_rows(changelog_table.read().groupBy("value").count(), expected)


@pytest.mark.parametrize("goes_on_with", ["the batch", "a fold"])
def test_upsert_and_compaction_recover_from_crash_after_any_file_move(
    spark, tmp_path, goes_on_with
):
    old_rows = [("a", 1), ("b", 1)]
    new_rows = [("a", 1), ("b", 2), ("c", 2)]
    batch_df = create_dataframe(spark, new_rows[1:], KEY_VALUE_SCHEMA).coalesce(1)
    for max_moves in count():
        changelog_table = _make_changelog_table(
            Warehouse(spark, str(tmp_path / str(max_moves)))
        )
        changelog_table.table.append(
            create_dataframe(spark, old_rows, KEY_VALUE_SCHEMA).coalesce(1)
        )
        crashed = run_with_crash_after_moves(
            max_moves, lambda: changelog_table.upsert(batch_df)
        )
        visible_rows = sorted(changelog_table.read().collect())
        assert visible_rows in (old_rows, new_rows)
        if goes_on_with == "the batch":
            changelog_table.upsert(batch_df)
            assert_same_rows(changelog_table.read(), new_rows)
        else:
            changelog_table.fold()
            assert_same_rows(
                spark.read.parquet(changelog_table.table.path), visible_rows
            )
        if not crashed:
            break
    assert max_moves > 4
