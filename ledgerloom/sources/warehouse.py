"""Table definitions for a ledger warehouse stored under a single root directory."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.sources import files
from ledgerloom.sources.changelog import ChangelogTable, changelog_schema
from ledgerloom.sources.datasets import dataset_name
from ledgerloom.sources.keyed import INDEX_SCHEMA, IndexedTable, RangeClusteredTable
from ledgerloom.sources.reports import ReportStore
from ledgerloom.sources.scratch import new_scratch_path
from ledgerloom.sources.table import ID_CODEC, Table

INDEXES_DIR = "indexes"


def get_edge_table(spark: SparkSession, path: str) -> Table:
    """Return the transfers table at ``path``, partitioned by month."""
    return Table(
        spark, path, schemas.TRANSFERS, order=["date"], monthly="date", codec=ID_CODEC
    )


class Warehouse:
    """Catalog of the tables under ``root``, each at ``<name>.parquet``. They need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.blocks = self.table("chain_blocks", schemas.BLOCKS, "height")
        self.transactions = self.table(
            "chain_transactions", schemas.TRANSACTIONS, "height"
        )
        self.inputs = self.table("tx_inputs", schemas.INPUTS)
        self.outputs = self.table("tx_outputs", schemas.OUTPUTS)
        self.labels = self.table("address_behavior", schemas.LABELS)
        self.transfers = get_edge_table(spark, f"{self.root}/address_transfers.parquet")
        self.unlabelled_payments = self.table("unlabelled_payments", schemas.PAYMENTS)
        self.replaced_blocks = self.table("replaced_blocks", schemas.REPLACED_BLOCKS)
        self.daily_summary = self.table("daily_summary", schemas.DAILY_SUMMARY)
        self.review_requests = self.table("review_requests", schemas.REVIEW_REQUESTS)
        self.attention_weights = self.table("attention_weights", schemas.GAT_WEIGHTS)
        self.tip_responses = self.table("tip_responses", schemas.TIP_RESPONSES)
        self.stats_responses = self.table(
            "block_stats_responses", schemas.BLOCK_STATS_RESPONSES
        )
        self.block_responses = self.table("block_responses", schemas.BLOCK_RESPONSES)
        self.tx_responses = self.table("tx_responses", schemas.TX_RESPONSES)
        self.quarantine = self.table("quarantine", schemas.QUARANTINE)
        self.height_status = self.table("height_status")
        self.daily_activity = self.table("daily_activity")
        self.address_totals = self.table("address_totals", schemas.ADDRESS_TOTALS)
        self.pair_activity = self.table("pair_activity")
        self.snapshots = f"{self.root}/snapshots"
        self.reports = ReportStore(spark, f"{self.root}/reports")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse for running jobs without modifying stored tables."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def working_copy(
        self, copied: Sequence[str] = (), empty: Sequence[str] = ()
    ) -> "Warehouse":
        """Create a sandbox for dry runs, with its reports and the given tables in scratch space.

        The ``copied`` tables start with the stored rows and the ``empty`` tables with none. All
        other tables are read-only references to the originals.
        """
        sandbox = Warehouse.in_scratch(self.spark)
        writable_tables = {name: getattr(sandbox, name) for name in (*copied, *empty)}
        for name in copied:
            writable_tables[name].append(getattr(self, name).read())
        for name, table in vars(self).items():
            if isinstance(table, Table) and name not in writable_tables:
                setattr(sandbox, name, replace(table, read_only=True))
        return sandbox

    def table(
        self, name: str, schema: StructType | None = None, *sort_columns: str
    ) -> Table:
        """Return the warehouse table with the given name."""
        return Table(self.spark, f"{self.root}/{name}.parquet", schema, sort_columns)

    def keyed(self, table: Table, key: str) -> RangeClusteredTable:
        """Wrap a table for batch access by key. String keys get an index under ``indexes``."""
        if table.schema is None or table.schema[key].dataType != schemas.TEXT:
            return RangeClusteredTable(table, key)
        index = self.table(
            f"{INDEXES_DIR}/{dataset_name(table.path)}_by_{key}", INDEX_SCHEMA
        )
        return IndexedTable(table, key, index)

    def logged(self, table: Table, key: str) -> ChangelogTable:
        """Wrap a table that has one row per key, logging recent changes to ``<name>_changes``."""
        path = f"{table.path.removesuffix('.parquet')}_changes.parquet"
        return ChangelogTable(
            table, key, replace(table, path=path, schema=changelog_schema(table.schema))
        )

    def stored_tables(self) -> list[Table]:
        """Return all tables that exist on disk, including indexes."""
        directories = self.root, f"{self.root}/{INDEXES_DIR}"
        paths = [
            f"{parent}/{name}"
            for parent in directories
            for name in files.list_names(self.spark, parent)
        ]
        return [Table(self.spark, path) for path in paths if path.endswith(".parquet")]

    def ledger_tables(self) -> list[Table]:
        """Return the edge table's sources: blocks, transactions, inputs, outputs and labels."""
        return [self.blocks, self.transactions, self.inputs, self.outputs, self.labels]

    def response_tables(self) -> list[Table]:
        """Return the four tables of raw node responses."""
        return [
            self.tip_responses,
            self.stats_responses,
            self.block_responses,
            self.tx_responses,
        ]

    def quarantine_of(self, source: str) -> Table:
        """Return the quarantine table for invalid responses streamed from ``source``."""
        return self.table(f"quarantined_{source}", schemas.QUARANTINE)

    def attention_epochs(self, year: int | None) -> str:
        """Return the epoch checkpoint path for fine-tuning the saved model on a year's graph."""
        return f"{self.root}/attention_epochs/{year or 'history'}"
