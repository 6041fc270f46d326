"""DuckDB reference SQL for the load queries."""

from ledgerloom.queries.edges_sql import EDGE_TABLE


def envelopes_sql(table: str) -> str:
    """Build SQL that parses response bodies into ``is_object`` and JSON ``result``/``error``."""
    return f"""(
        SELECT *, coalesce(json_type(document) = 'OBJECT', false) AS is_object,
               CASE WHEN json_type(document, '$.result') <> 'NULL'
                    THEN json_extract(document, '$.result') END AS result,
               CASE WHEN json_type(document, '$.error') <> 'NULL'
                    THEN json_extract(document, '$.error') END AS error
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM {table}))"""


def good(table: str) -> str:
    """Build SQL that selects successful responses: those with a result and no error."""
    return f"(SELECT * FROM {envelopes_sql(table)} WHERE result IS NOT NULL AND error IS NULL)"


def earliest_response_sql(responses: str, key: str) -> str:
    """Build SQL that selects the response with the lowest ``response_id`` per key."""
    return f"""(SELECT * FROM {responses}
                QUALIFY response_id = min(response_id) OVER (PARTITION BY {key}))"""


def explode_transactions_sql(documents: str) -> str:
    """Build SQL that explodes block documents (``height``, ``result``) into transaction rows."""
    return f"""(
        SELECT height, result ->> 'hash' AS block_hash, tx ->> 'txid' AS txid,
               (tx ->> '$.vin[0].coinbase') IS NOT NULL AS is_coinbase
        FROM (SELECT height, result, unnest(json_extract(result, '$.tx[*]')) AS tx
              FROM {documents}))"""


def explode_inputs_sql(transactions: str) -> str:
    """Build SQL that explodes JSON column ``tx`` into one row per input that spends an output."""
    return f"""(
        SELECT *, entry ->> 'txid' AS vin_txid, (entry ->> 'vout')::INT AS vout
        FROM (SELECT *, unnest(json_extract(tx, '$.vin[*]')) AS entry FROM {transactions})
        WHERE (entry ->> 'txid') IS NOT NULL)"""


def explode_outputs_sql(transactions: str) -> str:
    """Build SQL that explodes JSON column ``tx`` into one row per output that has an address."""
    return f"""(
        SELECT * FROM (
            SELECT *, (entry ->> 'value')::DOUBLE AS value, (entry ->> 'n')::INT AS n,
                   CASE WHEN json_type(entry, '$.scriptPubKey.addresses') = 'ARRAY'
                        THEN json_extract_string(entry, '$.scriptPubKey.addresses[*]')
                        WHEN (entry ->> '$.scriptPubKey.address') <> ''
                        THEN [entry ->> '$.scriptPubKey.address'] END AS addresses
            FROM (SELECT *, unnest(json_extract(tx, '$.vout[*]')) AS entry FROM {transactions}))
        WHERE len(addresses) > 0)"""


def _block_transactions_sql(blocks: str, predicate: str) -> str:
    return explode_transactions_sql(
        f"""(
        SELECT b.height, d.result
        FROM (SELECT DISTINCT height, block_hash FROM {blocks} WHERE {predicate}) b
        JOIN {earliest_response_sql(good("block_responses"), "block_hash")} d USING (block_hash))"""
    )


def _loaded_transactions_sql(blocks: str) -> str:
    is_new_height = (
        "coalesce(height > (SELECT max(height) FROM chain_transactions), true)"
    )
    return f"FROM chain_transactions UNION ALL FROM {_block_transactions_sql(blocks, is_new_height)}"


def _required_documents_sql(predicate: str) -> str:
    return f"""(SELECT result AS tx FROM {earliest_response_sql(good("tx_responses"), "txid")}
                WHERE txid IN (SELECT txid FROM {_TRANSACTIONS_IN_RANGE} WHERE {predicate}))"""


_TIP_HEIGHT = f"(SELECT max(result::BIGINT) FROM {good('tip_responses')})"

_TRANSACTIONS_IN_RANGE = """(
    SELECT * FROM chain_transactions
    WHERE txid IS NOT NULL AND block_hash IN (
        SELECT block_hash FROM chain_blocks WHERE height >= 700000 AND height < 768333))"""

_COMPLETE_STATS = f"""(
    SELECT * FROM (
        SELECT response_id, height, result ->> 'blockhash' AS block_hash,
               (result ->> 'time')::BIGINT AS time, (result ->> 'txs')::INT AS tx_count
        FROM {good("block_stats_responses")})
    WHERE block_hash IS NOT NULL AND time IS NOT NULL AND tx_count IS NOT NULL)"""

CANDIDATE_BLOCKS = f"SELECT * EXCLUDE (response_id) FROM {earliest_response_sql(_COMPLETE_STATS, 'height')}"

LOADED_BLOCKS = f"""
    FROM chain_blocks
    UNION ALL
    FROM ({CANDIDATE_BLOCKS})
    WHERE height BETWEEN (SELECT coalesce(max(height) + 1, 0) FROM chain_blocks) AND {_TIP_HEIGHT}"""

LOADED_TRANSACTIONS = _loaded_transactions_sql("chain_blocks")

LOADED_INPUTS = f"""
    SELECT tx ->> 'txid' AS txid, vin_txid, vout
    FROM {explode_inputs_sql(_required_documents_sql("NOT is_coinbase"))}"""

LOADED_OUTPUTS = f"""
    SELECT tx ->> 'txid' AS txid, value, n, addresses
    FROM {explode_outputs_sql(_required_documents_sql("true"))}"""

REFRESHED_EDGE_TABLE = f"""
    WITH blocks AS ({LOADED_BLOCKS}), transactions AS ({_loaded_transactions_sql("blocks")}),
         stored_inputs AS (FROM tx_inputs), stored_outputs AS (FROM tx_outputs)
    FROM (
        WITH chain_blocks AS (FROM blocks), chain_transactions AS (FROM transactions),
             tx_inputs AS (FROM stored_inputs UNION ALL {LOADED_INPUTS}),
             tx_outputs AS (
                 FROM stored_outputs
                 UNION ALL
                 FROM ({LOADED_OUTPUTS}) l ANTI JOIN stored_outputs s USING (txid, n))
        {EDGE_TABLE})"""

NIGHTLY_SUMMARY = f"""
    WITH blocks AS ({LOADED_BLOCKS}), transactions AS ({_loaded_transactions_sql("blocks")})
    FROM (
        SELECT count(*) AS block_count, max(height) AS max_block_height,
               (SELECT count(block_hash)
                FROM (SELECT block_hash FROM blocks GROUP BY ALL HAVING count(*) > 1)
               ) AS duplicate_hashes,
               coalesce(max(height) - min(height) + 1 - count(DISTINCT height), 0)
                   AS missing_heights,
               count(*) FILTER (block_hash IS NULL OR time IS NULL OR tx_count IS NULL)
                   AS incomplete_blocks,
               missing_heights = 0 AND incomplete_blocks = 0 AS blocks_passed
        FROM blocks)
    POSITIONAL JOIN (
        SELECT count(*) AS transaction_count, max(height) AS max_transaction_height,
               count(DISTINCT txid) AS unique_txids, count(*) - count(txid) AS null_txids,
               count(*) FILTER (is_coinbase) AS coinbase_count,
               count(DISTINCT height) - count(DISTINCT height) FILTER (is_coinbase)
                   AS heights_without_coinbase
        FROM transactions)"""

LOADED_TRANSACTIONS_BY_HEIGHT = f"""
    SELECT height, count(*) AS row_count, count(DISTINCT txid) AS unique_txids,
           count(*) FILTER (is_coinbase) AS coinbase_count,
           height NOT IN (SELECT height FROM chain_transactions) AS is_new
    FROM ({LOADED_TRANSACTIONS}) GROUP BY height"""

CONSOLIDATED_OUTPUTS = "SELECT txid, value, n, addresses FROM tx_outputs"

RECONSOLIDATED_TRANSACTIONS = (
    "SELECT height, block_hash, txid, is_coinbase FROM chain_transactions"
)

RESUME_POINTS = f"""
    SELECT dataset, stored_height, coalesce(stored_height + 1, 0) AS start_height, end_height,
           greatest(coalesce(end_height - start_height + 1, 0), 0) AS pending_heights
    FROM (SELECT 'blocks' AS dataset, max(height) AS stored_height, {_TIP_HEIGHT} AS end_height
          FROM chain_blocks
          UNION ALL
          SELECT 'transactions', max(height), (SELECT max(height) FROM chain_blocks)
          FROM chain_transactions)"""

BLOCK_FETCH_PLAN = """
    WITH due AS (
        SELECT DISTINCT height, block_hash,
               (SELECT coalesce(max(height) + 1, 0) FROM chain_transactions) AS start
        FROM chain_blocks WHERE block_hash IS NOT NULL),
    stepped AS (
        SELECT *, start + (height - start) // 10 * 10 AS first_height
        FROM due WHERE height >= start)
    SELECT first_height,
           least(first_height + 9, (SELECT max(height) FROM chain_blocks)) AS last_height,
           list(block_hash ORDER BY height) AS block_hashes, list(height ORDER BY height) AS heights
    FROM stepped GROUP BY first_height"""

# The assignment of txids to batches is unspecified, so batch_no is omitted.
REQUIRED_TRANSACTIONS = f"""
    SELECT target, txid, txid IN (SELECT txid FROM {good("tx_responses")}) AS answered
    FROM (SELECT 'outputs' AS target, txid FROM {_TRANSACTIONS_IN_RANGE}
          UNION SELECT 'inputs', txid FROM {_TRANSACTIONS_IN_RANGE} WHERE NOT is_coinbase)"""

FETCHED_BLOCKS = f"""
    WITH numbered AS (
        SELECT *, floor(height / 10) AS batch, count(*) OVER (PARTITION BY height) AS answers,
               row_number() OVER (PARTITION BY height ORDER BY response_id) AS arrival
        FROM {envelopes_sql("block_responses")}),
    tried AS (
        SELECT * FROM (SELECT *, unnest([1, 2, 3]) AS try_no FROM numbered)
        WHERE arrival = least(try_no, answers)),
    succeeded AS (
        SELECT batch, min(try_no) AS success
        FROM (SELECT batch, try_no FROM tried GROUP BY ALL
              HAVING bool_and(is_object AND error IS NULL))
        GROUP BY batch)
    SELECT height, try_no AS tries,
           CASE WHEN success IS NOT NULL THEN response_id END AS response_id,
           CASE WHEN success IS NOT NULL THEN body END AS body
    FROM tried LEFT JOIN succeeded USING (batch) WHERE try_no = coalesce(success, 3)"""

_ALL_RESPONSES = " UNION ALL ".join(
    f"SELECT '{table}' AS source_table, response_id, body FROM {table}"
    for table in (
        "tip_responses",
        "block_stats_responses",
        "block_responses",
        "tx_responses",
    )
)

QUARANTINED_RESPONSES = f"""
    SELECT source_table, response_id,
           CASE WHEN body IS NULL OR body = '' THEN 'no_body'
                WHEN NOT is_object THEN 'not_an_object'
                WHEN error IS NOT NULL THEN 'node_error'
                ELSE 'no_result' END AS reason,
           CASE WHEN json_type(error, '$.code') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(error ->> 'code' AS BIGINT) END AS error_code
    FROM {envelopes_sql(f"({_ALL_RESPONSES})")}
    WHERE result IS NULL OR error IS NOT NULL"""

BACKFILLED_BLOCKS = f"""
    SELECT height, block_hash, time, tx_count
    FROM (SELECT *, CASE WHEN block_hash IS NULL OR time IS NULL OR tx_count IS NULL
                         THEN 3 ELSE 1 END AS preference
          FROM chain_blocks
          UNION ALL
          SELECT *, 2 FROM ({CANDIDATE_BLOCKS})
          WHERE height BETWEEN (SELECT min(height) FROM chain_blocks)
                           AND (SELECT max(height) FROM chain_blocks))
    QUALIFY row_number() OVER (PARTITION BY height ORDER BY preference) = 1"""

_STORED_RANGE_PREDICATE = """height BETWEEN (SELECT min(height) FROM chain_transactions)
                         AND (SELECT max(height) FROM chain_transactions)"""

BACKFILLED_TRANSACTIONS = f"""
    FROM chain_transactions
    UNION ALL
    SELECT DISTINCT * FROM {_block_transactions_sql("chain_blocks", _STORED_RANGE_PREDICATE)}
    ANTI JOIN chain_transactions USING (height, txid)
    WHERE txid IS NOT NULL"""

IMPORTED_LABELS = """
    SELECT nullif(address, '') AS address, nullif(label, '') AS label FROM address_behavior"""

_LANDED_LINES = (
    r"(SELECT regexp_replace(body, '[\r\n]', ' ', 'g') AS body FROM block_responses)"
)

_LANDED_TRANSACTIONS = f"""(
    SELECT result ->> 'hash' AS block_hash, unnest(json_extract(result, '$.tx[*]')) AS tx
    FROM {good(_LANDED_LINES)})"""

BLOCK_OUTPUTS = f"""
    SELECT DISTINCT block_hash, tx ->> 'txid' AS txid, n, value, addresses
    FROM {explode_outputs_sql(_LANDED_TRANSACTIONS)}"""

BLOCK_INPUTS = f"""
    SELECT DISTINCT block_hash, tx ->> 'txid' AS txid, vin_txid, vout
    FROM {explode_inputs_sql(_LANDED_TRANSACTIONS)}"""

RESOLVED_CHAIN = f"""
    WITH blocks AS ({LOADED_BLOCKS}), loaded AS ({_loaded_transactions_sql("blocks")}),
    latest AS (
        FROM {_COMPLETE_STATS} QUALIFY response_id = max(response_id) OVER (PARTITION BY height)),
    stale AS (
        SELECT DISTINCT l.*, b.block_hash AS old_hash,
               l.block_hash IN (SELECT block_hash FROM {good("block_responses")}) AS arrived
        FROM latest l JOIN blocks b USING (height) WHERE l.block_hash <> b.block_hash),
    chain AS (
        SELECT height, block_hash, time, tx_count, 'replaced' AS status, old_hash
        FROM stale WHERE arrived
        UNION
        SELECT b.*, if(arrived IS NULL, 'kept', 'pending'), NULL
        FROM blocks b LEFT JOIN stale USING (height) WHERE arrived IS NOT TRUE),
    contents AS (
        SELECT height, count(*) AS held, list(txid ORDER BY txid) FILTER (txid IS NOT NULL) AS ids
        FROM (FROM loaded WHERE height NOT IN (SELECT height FROM stale WHERE arrived)
              UNION ALL FROM {_block_transactions_sql("stale", "arrived")})
        GROUP BY height)
    SELECT chain.*, coalesce(held, 0) AS transaction_rows, coalesce(ids, []) AS txids
    FROM chain LEFT JOIN contents USING (height)"""
