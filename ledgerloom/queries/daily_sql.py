"""DuckDB reference SQL for the daily queries."""

DATED_BLOCKS = """(
    SELECT block_hash, make_timestamp(time * 1000000) AS block_time, block_time::DATE AS date
    FROM chain_blocks)"""

DAILY_SUMMARY = f"""
    WITH blocks AS (FROM {DATED_BLOCKS} WHERE date IS NOT NULL),
    transactions AS (FROM chain_transactions JOIN blocks USING (block_hash))
    FROM (SELECT date, count(block_hash) AS block_count FROM blocks GROUP BY date)
    LEFT JOIN (SELECT date, count(txid) AS transaction_count FROM transactions GROUP BY date)
        USING (date)
    LEFT JOIN (SELECT date, sum(coalesce(len(addresses), 0))::BIGINT AS address_count
               FROM tx_outputs JOIN transactions USING (txid) GROUP BY date) USING (date)"""

CUMULATIVE_ADDRESSES = f"""
    SELECT date, address_count,
           CASE WHEN address_count IS NOT NULL
                THEN sum(address_count) OVER (ORDER BY date) END::BIGINT AS cumulative_address_count
    FROM ({DAILY_SUMMARY})"""

UNIQUE_ADDRESSES = f"""
    WITH appearances AS (
        SELECT DISTINCT date, unnest(addresses) AS address
        FROM tx_outputs JOIN chain_transactions USING (txid) JOIN {DATED_BLOCKS} USING (block_hash)
        WHERE date IS NOT NULL),
    days AS (
        SELECT date, count(*) AS active_addresses, count(*) FILTER (date = debut) AS new_addresses
        FROM (SELECT date, min(date) OVER (PARTITION BY address) AS debut
              FROM appearances WHERE address IS NOT NULL)
        GROUP BY date)
    SELECT *, (sum(new_addresses) OVER (ORDER BY date))::BIGINT AS cumulative_addresses FROM days"""

TRANSACTIONS_WITH_TIME = (
    f"FROM chain_transactions LEFT JOIN {DATED_BLOCKS} USING (block_hash)"
)
