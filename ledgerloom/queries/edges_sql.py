"""DuckDB reference SQL for the edge table queries."""

EDGE_TABLE = """
    SELECT DISTINCT i.txid, sender.address AS from_address, sender.label AS label_x,
           receiver.address AS to_address, receiver.label AS label_y, paid.value::FLOAT AS value,
           make_timestamp(b.time * 1000000) AS date
    FROM tx_inputs i
    JOIN tx_outputs spent ON spent.txid = i.vin_txid AND spent.n = i.vout
    JOIN tx_outputs paid ON paid.txid = i.txid AND paid.n = i.vout
    JOIN address_behavior sender ON sender.address = spent.addresses[1]
    JOIN address_behavior receiver ON receiver.address = paid.addresses[1]
    JOIN chain_transactions t ON t.txid = i.txid
    JOIN chain_blocks b ON b.block_hash = t.block_hash
    WHERE sender.label IS NOT NULL AND receiver.label IS NOT NULL AND b.time IS NOT NULL"""

MERGED_EDGE_TABLE = (
    f"FROM address_transfers UNION ALL ({EDGE_TABLE} EXCEPT FROM address_transfers)"
)

EDGE_ATTRITION = """
    WITH outputs AS (
        SELECT DISTINCT txid, n, EXISTS (
            FROM address_behavior WHERE address = addresses[1] AND label IS NOT NULL) AS labelled
        FROM tx_outputs)
    SELECT CASE WHEN spent.txid IS NULL THEN 'no_spent_output'
                WHEN NOT spent.labelled THEN 'sender_unlabelled'
                WHEN paid.txid IS NULL THEN 'no_matching_output'
                WHEN NOT paid.labelled THEN 'receiver_unlabelled'
                WHEN dated.txid IS NULL THEN 'no_date'
                ELSE 'kept' END AS outcome,
           count(*) AS input_count
    FROM (SELECT DISTINCT * FROM tx_inputs) i
    LEFT JOIN outputs spent ON spent.txid = i.vin_txid AND spent.n = i.vout
    LEFT JOIN outputs paid ON paid.txid = i.txid AND paid.n = i.vout
    LEFT JOIN (SELECT DISTINCT txid FROM chain_transactions JOIN chain_blocks USING (block_hash)
               WHERE time IS NOT NULL) dated ON dated.txid = i.txid
    GROUP BY outcome"""

LABELLED_OUTPUTS = """
    SELECT txid, n, value, addresses[1] AS address
    FROM tx_outputs WHERE addresses[1] IN (SELECT address FROM address_behavior)"""

INPUTS_WITH_SENDER = f"""
    SELECT i.*, o.address AS from_address, o.value AS spent_value
    FROM tx_inputs i JOIN ({LABELLED_OUTPUTS}) o ON o.txid = i.vin_txid AND o.n = i.vout"""

LABEL_CONFLICTS = """
    SELECT c.*, (SELECT count(DISTINCT (txid, n)) FROM tx_outputs WHERE addresses[1] = c.address)
               AS output_count
    FROM (SELECT address, list(DISTINCT label ORDER BY label) AS labels, max(label) AS chosen_label
          FROM address_behavior WHERE address IS NOT NULL AND label IS NOT NULL
          GROUP BY address HAVING count(DISTINCT label) > 1) c"""

ADDRESS_BALANCES = """
    SELECT address, count(*) AS output_count, count(*) FILTER (NOT spent) AS unspent_count,
           sum(value) AS received_value, coalesce(sum(value) FILTER (spent), 0) AS spent_value,
           coalesce(sum(value) FILTER (NOT spent), 0) AS unspent_value
    FROM (SELECT DISTINCT txid, n, value, addresses[1] AS address,
                 EXISTS (FROM tx_inputs WHERE vin_txid = o.txid AND vout = o.n) AS spent
          FROM tx_outputs o)
    WHERE address IS NOT NULL GROUP BY address"""

TRANSACTION_FEES = """
    WITH amounts AS (SELECT DISTINCT txid, n, value FROM tx_outputs)
    SELECT *, CASE WHEN unresolved_inputs = 0 AND output_count > 0
                   THEN round(input_value - output_value, 8) END AS fee
    FROM (SELECT i.txid, count(*) AS input_count, count(*) - count(o.txid) AS unresolved_inputs,
                 coalesce(sum(o.value), 0) AS input_value,
                 (SELECT count(*) FROM amounts WHERE txid = i.txid) AS output_count,
                 (SELECT coalesce(sum(value), 0) FROM amounts WHERE txid = i.txid) AS output_value
          FROM (SELECT DISTINCT * FROM tx_inputs) i
          LEFT JOIN amounts o ON o.txid = i.vin_txid AND o.n = i.vout GROUP BY i.txid)"""

ADDRESS_CLUSTERS = """
    WITH RECURSIVE senders AS (
        SELECT DISTINCT i.txid, addresses[1] AS address
        FROM tx_inputs i JOIN tx_outputs o ON o.txid = i.vin_txid AND o.n = i.vout),
    links AS (
        SELECT DISTINCT a.address, b.address AS other FROM senders a JOIN senders b USING (txid)),
    reached(address, origin) AS (
        SELECT addresses[1], addresses[1] FROM tx_outputs WHERE addresses[1] IS NOT NULL
        UNION
        SELECT other, origin FROM reached JOIN links USING (address) WHERE origin < other),
    members AS (SELECT address, min(origin) AS cluster FROM reached GROUP BY address),
    votes AS (
        SELECT cluster, label, count(DISTINCT address) AS carriers
        FROM members JOIN address_behavior USING (address) WHERE label IS NOT NULL GROUP BY ALL)
    SELECT address, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size, cluster_label
    FROM members
    LEFT JOIN (SELECT cluster, last(label ORDER BY carriers, label) AS cluster_label
               FROM votes GROUP BY cluster) USING (cluster)"""

RELABELLED_EDGE_TABLE = """
    SELECT DISTINCT txid, from_address, x.label AS label_x, to_address, y.label AS label_y,
           value, date
    FROM address_transfers
    JOIN address_behavior x ON x.address = from_address
    JOIN address_behavior y ON y.address = to_address
    WHERE x.label IS NOT NULL AND y.label IS NOT NULL"""
