"""Staging of small files and their compaction into large table files."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import union_by_name
from ledgerloom.sources import files
from ledgerloom.sources.scratch import write_measured
from ledgerloom.sources.table import STAGING_DIR, Table

log = logging.getLogger(__name__)

# Maximum rows per staged file, and the target size of compacted files (1 GB).
STAGED_ROWS_PER_FILE = 1_000_000
TARGET_FILE_BYTES = 1 << 30

# Called with "staged" or "appended" when a load has finished that step.
ProgressCallback = Callable[[str], None]


def log_progress(step: str) -> None:
    """Log a completed step. This is the default progress callback."""
    log.info("rows %s", step)


@dataclass(frozen=True)
class StagingArea:
    """Manages the pending batches in a table's ``_staging`` directory.

    A batch is committed once it has a ``_SEALED`` marker. Batches are removed in the same swap that
    adds their rows to the table, so compaction can be interrupted at any point and safely rerun.
    """

    table: Table
    file_bytes: int = TARGET_FILE_BYTES
    progress: ProgressCallback = log_progress

    @property
    def folder(self) -> str:
        """Path of the staging directory."""
        return f"{self.table.path}/{STAGING_DIR}"

    def add(self, df: DataFrame, rows_per_file: int = STAGED_ROWS_PER_FILE) -> int:
        """Stage ``df`` as one batch, cast to the table schema, and return the row count."""
        self.table.finish_swap()
        batch_path = self.table.new_folder(STAGING_DIR, "batch")
        try:
            row_count = write_measured(
                df.to(self.table.schema), batch_path, rows_per_file
            )["row_count"]
        except Exception:
            files.discard(self.table.spark, batch_path)
            raise
        files.write_text_atomic(self.table.spark, batch_path, "_SEALED", str(row_count))
        self.progress("staged")
        return row_count

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        spark = self.table.spark
        names = files.list_names(spark, self.folder)
        return [
            name
            for name in names
            if files.exists(spark, f"{self.folder}/{name}/_SEALED")
        ]

    def consolidate(self, rewrite: bool = False) -> None:
        """Compact staged batches into the table, verify the row count, then remove the batches.

        With ``rewrite``, existing table rows are included and the new files replace the old ones.
        """
        self.table.finish_swap()
        if (batch_names := self.batches()) or rewrite:
            self._take_in(batch_names, rewrite)

    def _take_in(self, batch_names: list[str], rewrite: bool) -> None:
        spark = self.table.spark
        batch_paths = [f"{self.folder}/{name}" for name in batch_names]
        source_dfs = (
            [spark.read.schema(self.table.schema).parquet(*batch_paths)]
            if batch_paths
            else []
        )
        row_count = sum(
            int(files.read_text(spark, f"{path}/_SEALED")) for path in batch_paths
        )
        existing_sizes = self.table.data_files() if rewrite else {}
        if rewrite:
            source_dfs.append(self.table.read_or_empty())
            row_count += source_dfs[-1].count()
        total_bytes = sum(existing_sizes.values()) + sum(
            files.get_size_bytes(spark, path) for path in batch_paths
        )
        file_count = max(1, math.ceil(total_bytes / self.file_bytes))
        self.table.swap_in(
            self._arranged(union_by_name(source_dfs), file_count),
            replaced=[f"{STAGING_DIR}/{name}" for name in batch_names],
            rows_per_file=math.ceil(1.5 * row_count / file_count),
            expected=row_count,
            on_arrival=lambda: self.progress("appended"),
            whole=rewrite,
        )

    def _arranged(self, df: DataFrame, file_count: int) -> DataFrame:
        """Produce one partition per file: range-partition and sort ordered tables, else coalesce."""
        sort_columns = self.table.order
        if not sort_columns:
            return df.coalesce(file_count)
        # The two tie-breakers let a skewed key, and duplicate rows, span multiple files.
        salted_df = df.select(
            "*",
            F.xxhash64("*").alias("_content"),
            F.monotonically_increasing_id().alias("_copy"),
        )
        partitioned_df = salted_df.repartitionByRange(
            file_count, *sort_columns, "_content", "_copy"
        )
        return partitioned_df.select(*df.columns).sortWithinPartitions(*sort_columns)
