"""DuckDB SQL equivalents of the data quality queries."""

DUPLICATE_BLOCKS = """
    SELECT block_hash, count(*) AS row_count, min(height) AS min_height, max(height) AS max_height
    FROM chain_blocks WHERE block_hash IS NOT NULL GROUP BY block_hash HAVING count(*) > 1"""

_HEIGHT_GAPS_TEMPLATE = """
    SELECT below + 1 AS first_missing, height - 1 AS last_missing,
           height - below - 1 AS missing_count
    FROM (SELECT height, lag(height) OVER (ORDER BY height) AS below FROM {table})
    WHERE height > below + 1"""

BLOCK_HEIGHT_GAPS = _HEIGHT_GAPS_TEMPLATE.format(table="chain_blocks")

TRANSACTION_HEIGHT_GAPS = _HEIGHT_GAPS_TEMPLATE.format(table="chain_transactions")

LATEST_BLOCKS = "FROM chain_blocks ORDER BY ALL DESC NULLS LAST LIMIT 10"

LATEST_TRANSACTIONS = "FROM chain_transactions ORDER BY ALL DESC NULLS LAST LIMIT 10"

BLOCK_REPORT = f"""
    SELECT *, missing_heights + null_hashes + null_times + null_tx_counts = 0 AS passed
    FROM (SELECT count(*) AS block_count,
                 (SELECT count(*) FROM ({DUPLICATE_BLOCKS})) AS duplicate_hashes,
                 (SELECT coalesce(sum(missing_count), 0)::BIGINT FROM ({BLOCK_HEIGHT_GAPS}))
                     AS missing_heights,
                 count(*) - count(block_hash) AS null_hashes, count(*) - count(time) AS null_times,
                 count(*) - count(tx_count) AS null_tx_counts, min(tx_count) AS min_tx_count,
                 avg(tx_count) AS mean_tx_count, max(tx_count) AS max_tx_count
          FROM chain_blocks)"""

HEIGHTS_WITHOUT_COINBASE = """
    SELECT height, count(*) AS row_count
    FROM chain_transactions GROUP BY height HAVING NOT bool_or(is_coinbase)"""

TRANSACTION_REPORT = f"""
    SELECT *, heights_without_coinbase = 0 AS coinbase_consistent
    FROM (SELECT count(DISTINCT block_hash) AS block_count, count(*) AS transaction_count,
                 count(DISTINCT txid) AS unique_txids, count(*) - count(txid) AS null_txids,
                 count(*) - count(block_hash) AS null_hashes,
                 count(*) FILTER (is_coinbase) AS coinbase_count,
                 (SELECT count(*) FROM ({HEIGHTS_WITHOUT_COINBASE})) AS heights_without_coinbase
          FROM chain_transactions)"""

MISSING_PARENTS = """
    SELECT DISTINCT vin_txid FROM tx_inputs
    WHERE NOT EXISTS (FROM chain_transactions t WHERE t.txid = vin_txid)"""

OUTPUTS_WITHOUT_INPUTS = """
    SELECT txid, n FROM tx_outputs JOIN chain_transactions USING (txid)
    WHERE NOT is_coinbase AND txid NOT IN (SELECT txid FROM tx_inputs)"""

DUPLICATE_TRANSACTIONS = """
    SELECT txid, height, block_hash, is_coinbase, count(*) OVER same AS row_count,
           count(DISTINCT height) OVER same AS height_count
    FROM chain_transactions WHERE txid IS NOT NULL
    WINDOW same AS (PARTITION BY txid) QUALIFY row_count > 1"""

HEIGHT_CONTINUITY = """
    SELECT *, found_blocks = expected_blocks AND missing_heights = 0 AS is_continuous
    FROM (SELECT min(height) AS min_height, max(height) AS max_height,
                 max_height - min_height + 1 AS expected_blocks,
                 count(DISTINCT block_hash) AS found_blocks,
                 expected_blocks - count(DISTINCT height) AS missing_heights,
                 nullif(min(height + 1) FILTER (
                     height + 1 NOT IN (SELECT height FROM chain_transactions)
                 ), max(height) + 1) AS first_missing
          FROM chain_transactions)
    WHERE min_height IS NOT NULL"""

BLOCK_RECONCILIATION = """
    SELECT height, tx_count, count(t.height) AS stored_rows, count(DISTINCT txid) AS stored_txids,
           CASE WHEN count(b.height) = 0 THEN 'no_block'
                WHEN stored_rows = 0 THEN 'not_loaded'
                WHEN tx_count IS NULL THEN 'unknown_count'
                WHEN stored_txids < tx_count THEN 'short'
                WHEN stored_rows > tx_count THEN 'excess'
                ELSE 'ok' END AS status
    FROM (SELECT DISTINCT height, tx_count FROM chain_blocks) b
    FULL JOIN chain_transactions t USING (height)
    GROUP BY height, tx_count"""

NUMERIC_COLUMNS = {
    "chain_blocks": ["height", "time", "tx_count"],
    "chain_transactions": ["height"],
    "tx_inputs": ["vout"],
    "tx_outputs": ["value", "n"],
}
_TEXT_COLUMNS = {
    "chain_blocks": ["block_hash"],
    "chain_transactions": ["block_hash", "txid", "is_coinbase"],
    "tx_inputs": ["txid", "vin_txid"],
    "tx_outputs": ["txid"],
    "address_behavior": ["address", "label"],
}


def _column_profile_sql(table: str, column: str, numeric_expr: str = "NULL") -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, avg(x) AS mean, stddev_samp(x) AS stddev,
               min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {column}, {numeric_expr}::DOUBLE AS x FROM {table})"""


_LEDGER_PROFILES = " UNION ALL ".join(
    [
        *(
            _column_profile_sql(table, c, c)
            for table, columns in NUMERIC_COLUMNS.items()
            for c in columns
        ),
        *(
            _column_profile_sql(table, c)
            for table, columns in _TEXT_COLUMNS.items()
            for c in columns
        ),
        _column_profile_sql("tx_outputs", "addresses"),
    ]
)

# Exclude quartiles because they are approximate, and type names because they differ by engine.
DATASET_SUMMARY = f"SELECT * EXCLUDE (p25, p50, p75) FROM ({_LEDGER_PROFILES})"

EDGE_TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT column_name, '{data_type}' AS data_type, * EXCLUDE (table_name, column_name)
        FROM ({_column_profile_sql("address_transfers", column, numeric_expr)})"""
    for column, data_type, numeric_expr in [
        ("txid", "string", "NULL"),
        ("from_address", "string", "NULL"),
        ("label_x", "string", "NULL"),
        ("to_address", "string", "NULL"),
        ("label_y", "string", "NULL"),
        ("value", "float", "value"),
        ("date", "timestamp_ntz", "epoch(date)"),
    ]
)

TEXT_COLUMN_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               coalesce(sum(copies), 0)::BIGINT AS value_count, count(*) AS distinct_count,
               first(text ORDER BY copies DESC, text) AS top_value, max(copies) AS top_count
        FROM (SELECT {column}::VARCHAR AS text, count(*) AS copies
              FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL)"""
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns
)
