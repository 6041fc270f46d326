"""A table of plain Parquet files, updated with a write, commit and swap protocol.

Spark's overwrite deletes before it writes, and its append can leave partial output. Here, new files
are first written to a hidden directory and their rows counted. A full rewrite then swaps the table
directory. An incremental write commits a manifest of the paths it replaces, moves those out, and
moves the new files in, so Parquet readers never see old and new rows together. If a job fails
during the moves, ``read`` still returns the new rows and the next write completes the swap.
Concurrent writers are not supported.
"""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.time import Period, in_period, month_key, month_key_range
from ledgerloom.operators.joins import build_pruning_predicate, union_by_name, anti_join
from ledgerloom.sources import files
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sources.scratch import materialize_with_metrics, write_measured
from ledgerloom.sources.swap import FolderSwap, new_build_path

INCOMING_DIR = "_incoming"
STAGING_DIR = "_staging"
MONTH_COLUMN = "month"
_REPLACES_MANIFEST = "_REPLACES"

# Spark's default codec cannot compress hashes and addresses; zstd halves their size.
ID_CODEC = "zstd"

# Sorted appends trigger compaction once this many files are below the size threshold.
SMALL_FILES = 64
SMALL_FILE_BYTES = 32 << 20


class WriteVerificationError(RuntimeError):
    """Raised when the written row count differs from the expected count. The table is unchanged."""


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``. If ``schema`` is omitted, it is inferred from the data.

    ``order`` lists the sort columns used for compaction. If ``monthly`` names a time column, the
    table is partitioned by a derived ``month`` column, which the read methods drop. An existing
    unpartitioned table stays unpartitioned until it is rewritten.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    order: Sequence[str] = ()
    read_only: bool = False
    monthly: str | None = None
    codec: str | None = None

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return bool(
            files.list_names(self.spark, self._whole.current()) or self._unfinished()
        )

    def read(self) -> DataFrame:
        """Read the current rows from a directory, file or glob, failing if the table is missing."""
        return self._stored().drop(MONTH_COLUMN) if self.monthly else self._stored()

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read()
            if self.exists()
            else create_dataframe(self.spark, [], self.schema)
        )

    def read_months(self, months: Iterable[int]) -> DataFrame:
        """Read the partitions for the given ``month_key`` values, or all rows if unpartitioned."""
        df = self._stored()
        partition_filter = (
            F.col(MONTH_COLUMN).isin(list(months))
            if MONTH_COLUMN in df.columns
            else F.lit(True)
        )
        return df.filter(partition_filter).drop(MONTH_COLUMN)

    def read_period(self, period: Period) -> DataFrame:
        """Read the rows of a monthly table within ``period``, pruning other partitions."""
        df = (
            self.read() if period is None else self.read_months(month_key_range(period))
        )
        return df.filter(in_period(F.col(self.monthly), period))

    def data_files(self) -> dict[str, int]:
        """Complete any pending swap and return file sizes in bytes, keyed by relative path."""
        self.finish_swap()
        return files.list_file_sizes(self.spark, self.path)

    def read_files(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read a subset of the files listed by ``data_files``."""
        if not relative_paths:
            return create_dataframe(self.spark, [], self.schema)
        is_single_file = files.is_file(self.spark, self.path)
        return self._scan(
            [self.path] if is_single_file else self._paths(relative_paths)
        )

    def append(self, df: DataFrame, rows_per_file: int = 0) -> int:
        """Append ``df``, cast to the table schema, and return the number of rows written."""
        return self.swap_in(df, rows_per_file=rows_per_file)

    def append_sorted(self, df: DataFrame, key: str) -> int:
        """Append files sorted by ``key``, compacting the small files left by frequent writes."""
        row_count = self.append(df.sortWithinPartitions(key))
        file_sizes = files.list_file_sizes(self.spark, self.path)
        small_files = [
            name for name, size in file_sizes.items() if size < SMALL_FILE_BYTES
        ]
        if len(small_files) - len(set(map(dirname, small_files))) + 1 >= SMALL_FILES:
            num_partitions = math.ceil(
                sum(map(file_sizes.get, small_files)) / SMALL_FILE_BYTES / 4
            )
            partitioned_df = self.read_files(small_files).repartitionByRange(
                num_partitions, key
            )
            self.swap_in(partitioned_df.sortWithinPartitions(key), small_files)
        return row_count

    def replace(self, df: DataFrame, rows_per_file: int = 0) -> int:
        """Overwrite the table and return the row count. Old rows stay readable until the commit."""
        return self.swap_in(df, rows_per_file=rows_per_file, whole=True)

    def upsert(
        self,
        df: DataFrame,
        key: str,
        cleared: DataFrame | None = None,
        order: Sequence[str] = (),
        holders: Callable[[DataFrame], list[str]] | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows that have a matching non-null key.

        Existing rows with a key in ``cleared`` are deleted even if ``df`` has no replacement. Only
        files containing an affected key are rewritten, range-partitioned by ``key`` then ``order``.
        ``holders`` is an optional callback that finds those files without scanning the table.
        """
        self.finish_swap()
        updates = materialize_with_metrics(self._typed(df))
        output_dfs, affected_files = [updates.rows], []
        if self.exists():
            keys_df = union_by_name(
                source.select(key)
                for source in (updates.rows, cleared)
                if source is not None
            )
            if affected_files := (holders or self._holders)(keys_df):
                output_dfs.append(anti_join(self.read_files(affected_files), keys_df))
        self.swap_in(union_by_name(output_dfs).orderBy(key, *order), affected_files)
        updates.discard()

    def swap_in(
        self,
        df: DataFrame,
        replaced: Sequence[str] = (),
        rows_per_file: int = 0,
        expected: int | None = None,
        on_arrival: Callable[[], None] | None = None,
        whole: bool = False,
    ) -> int:
        """Write ``df`` in place of the ``replaced`` files or staged batches (table-relative paths).

        ``whole`` also overwrites the entire table. If ``expected`` is set, the written row count
        must match it. ``on_arrival`` is called after the new files are in place and before any
        staged batch is removed.
        """
        self.finish_swap()
        self._check_writable()
        retained_names = (
            set()
            if whole
            else set(files.list_names(self.spark, self.path)) - set(replaced)
        )
        partition_by_month = bool(self.monthly) and all(
            name.startswith(f"{MONTH_COLUMN}=") for name in retained_names
        )
        if not partition_by_month and any("=" in name for name in retained_names):
            raise ValueError(
                f"{self.path} has partition folders; rewrite it before adding files"
            )

        parent = dirname(self._whole.path)
        write_dir = (
            new_build_path(parent) if whole else self.new_folder(INCOMING_DIR, "write")
        )
        row_count = self._write(
            self._typed(df), write_dir, rows_per_file, partition_by_month, expected
        )
        if not row_count and retained_names:
            # An empty file is only needed to preserve the schema when the table has no other files.
            files.discard(self.spark, write_dir)
            write_dir = self.new_folder(INCOMING_DIR, "write")
        if replaced or not whole:
            manifest_dir = (
                files.new_folder(f"{write_dir}/{INCOMING_DIR}", "write")
                if whole
                else write_dir
            )
            files.write_text_atomic(
                self.spark, manifest_dir, _REPLACES_MANIFEST, json.dumps(list(replaced))
            )
        if whole:
            self._whole.publish(write_dir)
        else:
            files.record_owned_paths(self.spark, write_dir)
        self.finish_swap(on_arrival)
        return row_count

    def finish_swap(self, on_arrival: Callable[[], None] | None = None) -> None:
        """Complete any pending file moves from a committed write."""
        if self._whole.is_unfinished():
            self._check_writable()
            self._whole.finish()
        if pending_swap := self._unfinished():
            self._check_writable()
            write_dir, replaced = pending_swap
            staged_batches = [name for name in replaced if name.startswith(STAGING_DIR)]
            files.retire_paths(
                self.spark, self.path, sorted(set(replaced) - set(staged_batches))
            )
            files.move_contents(self.spark, write_dir, self.path)
            if on_arrival:
                on_arrival()
            files.retire_paths(
                self.spark,
                self.path,
                [*staged_batches, write_dir.removeprefix(f"{self.path}/")],
            )

    def new_folder(self, subdir: str, prefix: str) -> str:
        """Return a unique path under one of the table's hidden subdirectories."""
        self._check_writable()
        return files.new_folder(f"{self.path}/{subdir}", prefix)

    @property
    def _whole(self) -> FolderSwap:
        path = self.path.rstrip("/")
        return FolderSwap(
            self.spark, path, owner=path, carried=(files.RETIRED_DIR, STAGING_DIR)
        )

    def _write(
        self,
        df: DataFrame,
        write_dir: str,
        rows_per_file: int,
        partition_by_month: bool,
        expected: int | None,
    ) -> int:
        try:
            if partition_by_month:
                monthly_df = df.withColumn(MONTH_COLUMN, month_key(F.col(self.monthly)))
                monthly_df = monthly_df.sortWithinPartitions(MONTH_COLUMN, *self.order)
                metrics = write_measured(
                    monthly_df, write_dir, rows_per_file, [MONTH_COLUMN], self.codec
                )
                if not (row_count := metrics["row_count"]):
                    df.limit(0).write.parquet(f"{write_dir}/{MONTH_COLUMN}=0")
            else:
                row_count = write_measured(
                    df, write_dir, rows_per_file, codec=self.codec
                )["row_count"]
            if expected is not None:
                row_count = self.spark.read.schema(df.schema).parquet(write_dir).count()
                if row_count != expected:
                    raise WriteVerificationError(
                        f"{self.path}: wrote {row_count} rows, expected {expected}"
                    )
        except Exception:
            files.discard(self.spark, write_dir)
            raise
        return row_count

    def _check_writable(self) -> None:
        if self.read_only:
            raise PermissionError(f"{self.path} is opened read-only")
        if files.is_file(self.spark, self.path):
            raise NotADirectoryError(
                f"{self.path} is a single file; only a folder can be written"
            )

    def _unfinished(self) -> tuple[str, list[str]] | None:
        for name in files.list_names(self.spark, f"{self.path}/{INCOMING_DIR}"):
            write_dir = f"{self.path}/{INCOMING_DIR}/{name}"
            if files.exists(self.spark, f"{write_dir}/{_REPLACES_MANIFEST}"):
                return write_dir, json.loads(
                    files.read_text(self.spark, f"{write_dir}/{_REPLACES_MANIFEST}")
                )
        return None

    def _stored(self) -> DataFrame:
        if pending_swap := self._unfinished():
            write_dir, replaced = pending_swap
            retained_files = files.list_file_sizes(self.spark, self.path).keys() - set(
                replaced
            )
            incoming_paths = [
                f"{write_dir}/{name}"
                for name in files.list_file_sizes(self.spark, write_dir)
            ]
            return self._scan([*self._paths(retained_files), *incoming_paths])
        return self._scan([self._whole.current()])

    def _holders(self, keys_df: DataFrame) -> list[str]:
        candidates_df = (
            self.read()
            .filter(build_pruning_predicate(keys_df))
            .select(*keys_df.columns, "_metadata.file_name")
        )
        matching_files_df = (
            candidates_df.join(keys_df, keys_df.columns, "left_semi")
            .select("file_name")
            .distinct()
        )
        return [unquote(row.file_name) for row in matching_files_df.collect()]

    def _paths(self, relative_paths: Iterable[str]) -> list[str]:
        return [f"{self.path}/{relative_path}" for relative_path in relative_paths]

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*paths)

    def _typed(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            return df
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
