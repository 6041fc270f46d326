"""Key-based reads and writes on large tables, skipping files that a batch does not touch.

Heights and days arrive in order, so Parquet statistics are enough for data skipping. Transaction
ids and addresses are random, so every file spans the full key range. For those, a narrow index
table maps a 64-bit hash of each key to the files that contain it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import (
    build_pruning_predicate,
    prefilter_by_bloom,
    union_by_name,
    anti_join,
)
from ledgerloom.schemas import LONG, TEXT, build_schema
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.table import Table

_FILE_SCHEMA = build_schema(file=TEXT, file_size=LONG)

# A row with a null fingerprint marks its file as indexed.
INDEX_SCHEMA = build_schema(file=TEXT, file_size=LONG, fingerprint=LONG)


@dataclass(frozen=True)
class RangeClusteredTable:
    """A table whose files each cover a narrow range of ``key``."""

    table: Table
    key: str

    def rows_with(self, keys: DataFrame) -> DataFrame:
        """Return all rows whose key appears in ``keys``, possibly with a few false positives."""
        return self.table.read_or_empty().filter(_key_range_filter(keys, self.key))

    def append(self, df: DataFrame) -> int:
        """Append a batch and return the number of rows written."""
        return self.table.append_sorted(df, self.key)

    def upsert(self, df: DataFrame, cleared: DataFrame | None = None) -> None:
        """Upsert ``df`` by key, also deleting existing rows whose key is in ``cleared``."""
        self.table.upsert(df, self.key, cleared)


@dataclass(frozen=True)
class IndexedTable(RangeClusteredTable):
    """A table with a file-level ``index`` on a randomly distributed key.

    The index is reconciled with the table's file listing before every use, so it cannot go stale:
    files added by other writers are indexed, and entries for removed files are ignored.
    """

    index: Table

    def rows_with(self, keys: DataFrame, also: Sequence[str] = ()) -> DataFrame:
        """Return all rows whose key appears in ``keys`` (null-safe), possibly with false positives.

        ``also`` lists additional columns that must match the same row of ``keys``.
        """
        matching_files = self.holders(keys)
        df = self.table.read_files(matching_files)
        return (
            prefilter_by_bloom(df, keys.select(self.key, *also))
            if matching_files
            else df
        )

    def append(self, df: DataFrame) -> int:
        row_count = super().append(df)
        self.refresh()
        return row_count

    def upsert(self, df: DataFrame, cleared: DataFrame | None = None) -> None:
        self.table.upsert(df, self.key, cleared, holders=self.holders)
        self.refresh()

    def holders(self, keys: DataFrame) -> list[str]:
        """Return the data files that contain any of the given keys."""
        if not (current_files := self.refresh()):
            return []
        hashes_df = keys.select(F.xxhash64(self.key).alias("fingerprint"))
        matches_df = prefilter_by_bloom(self.index.read(), hashes_df).join(
            hashes_df, "fingerprint", "left_semi"
        )
        return sorted(
            name
            for name, _ in _collect_file_entries(
                matches_df.select(*_FILE_SCHEMA.names).distinct()
            )
            & current_files
        )

    def refresh(self) -> set[tuple[str, int]]:
        """Index any new files and return the name and size of every data file in the table."""
        current_files = set(self.table.data_files().items())
        indexed_files = _collect_file_entries(
            self.index.read_or_empty().filter("fingerprint IS NULL")
        )
        if sum(size for _, size in indexed_files - current_files) > sum(
            size for _, size in current_files
        ):
            self.index.replace(
                anti_join(
                    self.index.read(), self._listed(indexed_files - current_files)
                )
            )
        if new_files := sorted(current_files - indexed_files):
            relative_path = F.substring_index(
                "_metadata.file_path", "/", -1 - new_files[0][0].count("/")
            )
            entries_df = self.table.read_files([name for name, _ in new_files]).select(
                relative_path, "_metadata.file_size", F.xxhash64(self.key)
            )
            entries_df = entries_df.toDF(*INDEX_SCHEMA.names).distinct()
            self.index.append_sorted(
                union_by_name([entries_df, self._listed(new_files)]), "fingerprint"
            )
        return current_files

    def _listed(self, file_entries) -> DataFrame:
        rows = [(quote(name, safe="/="), size) for name, size in file_entries]
        return create_dataframe(self.table.spark, rows, _FILE_SCHEMA).coalesce(1)


@lru_cache(maxsize=1)
def _key_range_filter(keys: DataFrame, key: str) -> Column:
    """Build a batch's key-range predicate, cached for reuse across table lookups."""
    return build_pruning_predicate(keys.select(key))


def _collect_file_entries(entries_df: DataFrame) -> set[tuple[str, int]]:
    return {(unquote(row.file), row.file_size) for row in entries_df.collect()}
