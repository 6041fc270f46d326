"""Job report storage: each report is written to a table and its first rows are logged."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources import files
from ledgerloom.sources.table import Table

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 20


@dataclass(frozen=True)
class ReportStore:
    """A directory with one table per report. Writing a report overwrites its previous version."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a stored report."""
        return self._table(name).read()

    def note(self, name: str, df: DataFrame, *sort_columns: str) -> DataFrame:
        """Write an informational report and return the stored rows."""
        self._publish(name, df, sort_columns, logging.INFO)
        return self.read(name)

    def findings(self, name: str, df: DataFrame, *sort_columns: str) -> int:
        """Write data quality violations, log a warning if there are any, and return their count."""
        return self._publish(name, df, sort_columns, logging.WARNING)

    def tables(self) -> list[Table]:
        """Return the tables of all stored reports."""
        return [self._table(name) for name in files.list_names(self.spark, self.folder)]

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def _publish(
        self, name: str, df: DataFrame, sort_columns: tuple[str, ...], level: int
    ) -> int:
        table = self._table(name)
        row_count = table.replace(df.orderBy(*sort_columns) if sort_columns else df)
        log.log(
            level if row_count else logging.INFO,
            "%s: %d rows in %s",
            name,
            row_count,
            table.path,
        )
        if row_count and log.isEnabledFor(logging.INFO):
            report_df = (
                table.read().orderBy(*sort_columns) if sort_columns else table.read()
            )
            for row in report_df.take(MAX_LOGGED_ROWS):
                log.info("  %s", row.asDict())
        return row_count
