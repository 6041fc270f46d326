"""A merge-on-read table with one row per key, for small upserts to randomly distributed keys.

Random keys such as addresses are spread across many files, so rewriting the affected files
effectively rewrites the table. Instead, each batch appends its rows to a changelog, which is
compacted into the base table once it reaches a fixed fraction of that table's size. This bounds
amortized write amplification regardless of table size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.joins import union_by_name
from ledgerloom.schemas import LONG, build_schema
from ledgerloom.sources.table import Table

# Compact once the changelog reaches this fraction of the base table's size in bytes.
FOLDED_AT_SHARE = 1 / 8


def changelog_schema(schema: StructType) -> StructType:
    """Return ``schema`` plus a ``version`` column that increases with each batch."""
    return StructType([*schema, *build_schema(version=LONG)])


@dataclass(frozen=True)
class ChangelogTable:
    """A base ``table`` whose rows are overridden by the latest ``log`` row with the same ``key``.

    Key matching is null-safe. The base table alone reflects the state as of the last compaction.
    """

    table: Table
    key: str
    log: Table

    def read(self) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame before the first batch."""
        changes_df = self.log.read_or_empty()
        base_df = self.table.read_or_empty()
        changes_by_key = changes_df.groupBy(F.col(self.key).alias("_changed"))
        latest_df = changes_by_key.agg(
            F.max_by(F.struct(*base_df.columns), "version").alias("_row")
        )
        join_condition = F.col(self.key).eqNullSafe(F.col("_changed"))
        return union_by_name(
            [
                base_df.join(latest_df, join_condition, "left_anti"),
                latest_df.select("_row.*"),
            ]
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Retrying a batch is idempotent."""
        version = self.log.read_or_empty().agg(F.max("version")).first()[0] or 0
        self.log.append_sorted(df.withColumn("version", F.lit(version + 1)), "version")
        if _table_size_bytes(self.log) >= FOLDED_AT_SHARE * _table_size_bytes(
            self.table
        ):
            self.fold()

    def fold(self) -> int:
        """Compact the changelog into the base table and return the table's row count.

        The log is truncated last, so a failure just before that leaves only already applied rows.
        """
        for table in (self.table, self.log):
            table.finish_swap()
        row_count = self.table.replace(self.read())
        self.log.replace(self.log.read_files([]))
        return row_count


def _table_size_bytes(table: Table) -> int:
    return sum(table.data_files().values())
