"""Streaming ingestion of node responses into the ledger tables.

For each request, the valid response with the lowest ``response_id`` takes precedence, even if it
arrives last. Accepted responses are tracked in a narrow table rather than in the state store,
since there is an entry for every request ever answered. Each micro-batch reads only the files that
may contain its keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.operators import ingest
from ledgerloom.operators.joins import union_by_name
from ledgerloom.operators.responses import (
    get_first_valid_responses,
    save_parsed,
    get_unusable_responses,
    with_result,
)
from ledgerloom.sources.keyed import RangeClusteredTable
from ledgerloom.sources.scratch import MaterializedResult, materialize_with_metrics
from ledgerloom.sources.staging import StagingArea
from ledgerloom.sources.table import Table
from ledgerloom.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _DocumentLoader:
    """Deduplicates documents by ``key`` and writes the derived rows to each target table.

    A micro-batch records its documents as accepted before writing their rows. A retry after a
    restart finds those records and upserts the rows instead of appending them, which also
    recovers from a failure between writes to two target tables.
    """

    ledger: Warehouse
    source: str
    key: str
    parse: Transform
    targets: list[tuple[Table, Transform]]

    @property
    def accepted(self) -> Table:
        schema = StructType([self.targets[0][0].schema[self.key]]).add(
            "response_id", schemas.LONG
        )
        return self.ledger.table(f"accepted_{self.source}", schema)

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        for table, _ in self.targets:
            StagingArea(table).consolidate()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            parsed = save_parsed(self.parse(batch_df))
            if parsed.metrics["bad"]:
                invalid_df = get_unusable_responses(parsed.rows).withColumn(
                    "source_table", F.lit(self.source)
                )
                self.ledger.quarantine_of(self.source).upsert(invalid_df, "response_id")
            documents_df = get_first_valid_responses(parsed.rows, self.key)
            changes = self._winners(documents_df, parsed.rows.select(self.key))
            changes = materialize_with_metrics(changes, revised=F.count_if("revises"))
            self._write(changes)
            parsed.discard()
            changes.discard()

        return responses_df.writeStream.foreachBatch(process_batch)

    def _winners(self, documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return documents with no lower accepted ``response_id``, flagging updates in ``revises``.

        A key that is stored but was never accepted came from a batch load and is left unchanged.
        """
        stored_key_dfs = [
            self._keyed(table).rows_with(keys_df).select(self.key)
            for table, _ in self.targets
        ]
        history_df = union_by_name(
            [self._keyed(self.accepted).rows_with(keys_df), *stored_key_dfs]
        )
        history_by_key = history_df.join(keys_df, self.key, "left_semi").groupBy(
            self.key
        )
        existing_df = history_by_key.agg(
            F.min("response_id").alias("held"), F.lit(True).alias("revises")
        )
        joined_df = documents_df.join(existing_df, self.key, "left").fillna(
            {"revises": False}
        )
        return joined_df.filter("NOT revises OR response_id <= held").drop("held")

    def _write(self, changes: MaterializedResult) -> None:
        self._keyed(self.accepted).append(changes.rows.select(self.key, "response_id"))
        updates_df = changes.rows.filter("revises")
        for table, transform in self.targets:
            if changes.metrics["revised"]:
                self._keyed(table).upsert(transform(updates_df), cleared=updates_df)
            self._keyed(table).append(transform(changes.rows.filter("NOT revises")))

    def _keyed(self, table: Table) -> RangeClusteredTable:
        return self.ledger.keyed(table, self.key)


def load_blocks(stats_responses: DataFrame, ledger: Warehouse) -> DataStreamWriter:
    """Load one block per requested height. Heights from earlier batch loads are never modified."""
    targets = [(ledger.blocks, ingest.block_rows)]
    source = "block_stats_responses"
    loader = _DocumentLoader(ledger, source, "height", ingest.with_block_stats, targets)
    return loader.writer(stats_responses)


def load_transactions(
    block_responses: DataFrame, ledger: Warehouse
) -> DataStreamWriter:
    """Load transactions from one document per height. An update replaces all rows for its height."""

    def parse(batch_df: DataFrame) -> DataFrame:
        return with_result(batch_df, schemas.BLOCK_RESULT)

    targets = [(ledger.transactions, ingest.transaction_rows)]
    loader = _DocumentLoader(ledger, "block_responses", "height", parse, targets)
    return loader.writer(block_responses)


def load_inputs_and_outputs(
    tx_responses: DataFrame, ledger: Warehouse
) -> DataStreamWriter:
    """Load the input and output tables from one document per requested ``txid``."""

    def parse(batch_df: DataFrame) -> DataFrame:
        return with_result(batch_df, schemas.TX_RESULT)

    targets = [
        (
            ledger.inputs,
            lambda df: ingest.explode_inputs(df.select("txid", "result.vin")),
        ),
        (
            ledger.outputs,
            lambda df: ingest.explode_outputs(df.select("txid", "result.vout")),
        ),
    ]
    return _DocumentLoader(ledger, "tx_responses", "txid", parse, targets).writer(
        tx_responses
    )
