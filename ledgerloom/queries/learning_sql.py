"""DuckDB reference SQL for the machine learning queries that do not train a model."""

from ledgerloom.queries.snapshots_sql import nodes
from ledgerloom.queries.transfers_sql import year_transfers_sql

_GRAPH_CTES = f"""
    WITH nodes AS MATERIALIZED {nodes(year_transfers_sql(2013))},
    payments AS (FROM {year_transfers_sql(2013)} WHERE from_address <> to_address)"""


def _attention_layer_sql(layer: int, inputs: str) -> str:
    """Build CTEs for an attention layer with (address, unit_index, amount) input and output."""
    return f"""
        units_{layer} AS MATERIALIZED (
            SELECT address, w.unit_index, att_src, att_dst, bias, sum(factor * amount) AS z
            FROM {inputs} i
            JOIN (SELECT *, unnest(weights) AS factor, unnest(range(len(weights))) AS input_index
                  FROM attention_weights WHERE layer = {layer}) w ON input_index = i.unit_index
            GROUP BY ALL),
        roles_{layer} AS (
            SELECT address, sum(att_src * z) AS as_sender, sum(att_dst * z) AS as_receiver
            FROM units_{layer} GROUP BY address),
        shares_{layer} AS (
            SELECT from_address, to_address,
                   exp(score - max(score) OVER (PARTITION BY to_address)) AS share
            FROM (SELECT links.*, s.as_sender + r.as_receiver AS raw,
                         CASE WHEN raw < 0 THEN 0.2 * raw ELSE raw END AS score
                  FROM links
                  JOIN roles_{layer} s ON s.address = from_address
                  JOIN roles_{layer} r ON r.address = to_address)),
        layer_{layer} AS MATERIALIZED (
            SELECT to_address AS address, unit_index, bias + sum(share * z) / sum(share) AS amount
            FROM shares_{layer} JOIN units_{layer} u ON u.address = from_address
            GROUP BY to_address, unit_index, bias)"""


_MODEL_CTES = f"""{_GRAPH_CTES},
    links AS (SELECT from_address, to_address FROM payments
              UNION ALL SELECT address, address FROM nodes),
    features AS (
        SELECT address, unnest([0, 1]) AS unit_index,
               unnest([incoming_value, outgoing_value]) AS amount
        FROM nodes),
    {_attention_layer_sql(1, "features")},
    {_attention_layer_sql(2, "(SELECT * REPLACE (greatest(amount, 0) AS amount) FROM layer_1)")},
    classes AS MATERIALIZED (
        SELECT *, shifted - ln(sum(exp(shifted)) OVER (PARTITION BY address)) AS log_probability
        FROM (SELECT address, unit_index, unit_name,
                     amount - max(amount) OVER (PARTITION BY address) AS shifted
              FROM layer_2 JOIN attention_weights USING (unit_index) WHERE layer = 2)),
    predictions AS MATERIALIZED (
        SELECT address, label,
               first(unit_name ORDER BY shifted DESC, unit_index) AS predicted_label,
               exp(max(log_probability)) AS max_probability,
               -max(log_probability) FILTER (unit_name = label) AS nll
        FROM classes JOIN nodes USING (address) GROUP BY address, label)"""

NEIGHBOUR_FEATURES = f"""{_GRAPH_CTES}
    SELECT address, incoming_value, outgoing_value,
           coalesce(payers.incoming, 0) AS payer_incoming,
           coalesce(payers.outgoing, 0) AS payer_outgoing,
           coalesce(payees.incoming, 0) AS payee_incoming,
           coalesce(payees.outgoing, 0) AS payee_outgoing
    FROM nodes
    LEFT JOIN (SELECT to_address, avg(incoming_value) AS incoming, avg(outgoing_value) AS outgoing
               FROM payments JOIN nodes ON address = from_address GROUP BY ALL) payers
        ON to_address = address
    LEFT JOIN (SELECT from_address, avg(incoming_value) AS incoming, avg(outgoing_value) AS outgoing
               FROM payments JOIN nodes ON address = to_address GROUP BY ALL) payees
        ON from_address = address"""

EMBEDDINGS = f"""{_MODEL_CTES}
    SELECT address, list(amount ORDER BY unit_index) AS embedding FROM layer_1 GROUP BY address"""

PREDICTIONS = (
    f"{_MODEL_CTES} SELECT address, predicted_label, max_probability FROM predictions"
)

EVALUATION = f"""{_MODEL_CTES},
    labels AS (
        SELECT label, count(*) FILTER (label = predicted_label) AS hits, hits / count(*) AS recall,
               coalesce(hits / nullif(any_value(predicted), 0), 0) AS precise
        FROM predictions
        LEFT JOIN (SELECT predicted_label AS label, count(*) AS predicted
                   FROM predictions GROUP BY predicted_label) USING (label)
        GROUP BY label)
    SELECT count(*) AS node_count, avg((label = predicted_label)::INT) AS accuracy,
           avg(precise) AS weighted_precision, avg(recall) AS weighted_recall,
           avg(CASE WHEN hits = 0 THEN 0 ELSE 2 * precise * recall / (precise + recall) END)
               AS weighted_f1,
           avg(max_probability) AS avg_max_probability,
           count(*) - count(nll) AS unknown_label_nodes, avg(nll) AS mean_nll
    FROM predictions JOIN labels USING (label) HAVING count(*) > 0"""

LABEL_SCORES = f"""{_MODEL_CTES}
    SELECT label, coalesce(actual, 0) AS node_count, coalesce(guessed, 0) AS predicted_count,
           coalesce(hits / guessed, 0) AS "precision", coalesce(hits / actual, 0) AS recall,
           coalesce(2 * hits / (actual + guessed), 0) AS f1
    FROM (SELECT label, count(*) AS actual, count(*) FILTER (label = predicted_label) AS hits
          FROM predictions GROUP BY label)
    FULL JOIN (SELECT predicted_label AS label, count(*) AS guessed
               FROM predictions GROUP BY predicted_label) USING (label)"""
