"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from ledgerloom.queries import loads_sql
from ledgerloom.queries.daily_sql import DATED_BLOCKS
from ledgerloom.queries.loads_sql import earliest_response_sql, good
from ledgerloom.queries.transfers_sql import (
    TRANSFERS_BY_YEAR,
    aged_transfers_sql,
    endpoints_sql,
)

STREAMED_BLOCKS = f"""
    FROM chain_blocks
    UNION FROM ({loads_sql.CANDIDATE_BLOCKS}) ANTI JOIN chain_blocks USING (height)"""

STREAMED_TRANSACTIONS = f"""
    FROM {loads_sql.explode_transactions_sql(earliest_response_sql(good("block_responses"), "height"))}
    ANTI JOIN chain_transactions USING (height)"""

_DOCUMENTS = f"(SELECT txid, result AS tx FROM {earliest_response_sql(good('tx_responses'), 'txid')})"

INPUT_OUTPUT_COUNTS = f"""
    SELECT txid, coalesce(inputs, 0) AS input_count, coalesce(outputs, 0) AS output_count,
           coalesce(paid, 0) AS output_value
    FROM (SELECT txid, count(*) AS inputs FROM {loads_sql.explode_inputs_sql(_DOCUMENTS)} GROUP BY txid)
    FULL JOIN (SELECT txid, count(*) AS outputs, sum(value) AS paid
               FROM {loads_sql.explode_outputs_sql(_DOCUMENTS)} GROUP BY txid) USING (txid)"""

DAILY_ACTIVITY = f"""
    SELECT date, count(DISTINCT (block_hash, txid)) AS transaction_count,
           count(DISTINCT block_hash) AS block_count,
           count(DISTINCT (block_hash, txid)) FILTER (is_coinbase) AS coinbase_count
    FROM chain_transactions JOIN {DATED_BLOCKS} USING (block_hash)
    WHERE txid IS NOT NULL AND date IS NOT NULL GROUP BY date"""

HEIGHT_STATUS = """
    SELECT height, count(*) AS row_count, count(*) - count(txid) AS null_txids,
           count(*) - count(block_hash) AS null_hashes,
           count(*) FILTER (is_coinbase) AS coinbase_count, coinbase_count = 0 AS missing_coinbase
    FROM chain_transactions GROUP BY height"""

ADDRESS_TOTALS = f"""
    SELECT address, coalesce(sum(value::DOUBLE) FILTER (NOT sends), 0) AS incoming_value,
           coalesce(sum(value::DOUBLE) FILTER (sends), 0) AS outgoing_value, max(label) AS label,
           min(date) AS first_date, max(date) AS last_date
    FROM {endpoints_sql("address_transfers")} GROUP BY address"""

YEARLY_PAIR_WEIGHTS = f"""
    SELECT snapshot_year, from_address, to_address, count(*) AS transfer_count,
           sum(decayed) AS weight
    FROM {aged_transfers_sql(TRANSFERS_BY_YEAR, "PARTITION BY snapshot_year")} GROUP BY ALL"""
