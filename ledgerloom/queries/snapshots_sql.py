"""DuckDB SQL equivalents of the snapshot queries. Node indexes are arbitrary, so are omitted."""

from ledgerloom.queries.edges_sql import EDGE_TABLE
from ledgerloom.queries.transfers_sql import (
    TRANSFERS_BY_YEAR,
    aged_transfers_sql,
    endpoints_sql,
    year_transfers_sql,
)


def _yearly_nodes_sql(transfers: str) -> str:
    return f"""
        SELECT snapshot_year, address, max(label) AS label, max(code)::INT AS label_code,
               coalesce(sum(value::DOUBLE) FILTER (NOT sends), 0) AS incoming_value,
               coalesce(sum(value::DOUBLE) FILTER (sends), 0) AS outgoing_value,
               coalesce(sum(decayed) FILTER (sends), 0) AS out_weight
        FROM (SELECT *, dense_rank() OVER (PARTITION BY snapshot_year ORDER BY label) - 1 AS code
              FROM {endpoints_sql(aged_transfers_sql(transfers, "PARTITION BY snapshot_year"))})
        GROUP BY snapshot_year, address"""


def nodes(transfers: str) -> str:
    """Build a subquery for the nodes of a single snapshot over the given transfers."""
    snapshot_sql = _yearly_nodes_sql(f"(SELECT *, 0 AS snapshot_year FROM {transfers})")
    return f"(SELECT * EXCLUDE (snapshot_year) FROM ({snapshot_sql}))"


_TRANSFERS = year_transfers_sql(2013)

LEDGER_NODES = f"""
    SELECT address, label, incoming_value, outgoing_value
    FROM {nodes(f"(FROM ({EDGE_TABLE}) WHERE date BETWEEN '2021-12-21' AND '2022-12-21')")}"""

YEAR_NODES = f"SELECT * EXCLUDE (out_weight) FROM {nodes(_TRANSFERS)}"

YEAR_EDGES = f"""
    SELECT txid, from_address, to_address,
           sum(decayed) OVER (PARTITION BY from_address, to_address) AS weight
    FROM {aged_transfers_sql(_TRANSFERS)}"""

FULL_HISTORY_NODES = f"FROM {nodes('address_transfers')}"

DATE_RANGE_NODES = "FROM " + nodes(
    "(FROM address_transfers WHERE date BETWEEN '2013-03-01' AND '2014-09-01')"
)

ALL_YEARS_NODES = _yearly_nodes_sql(TRANSFERS_BY_YEAR)

SNAPSHOT_SUMMARY = f"""
    SELECT count(*) AS node_count, (SELECT count(*) FROM {_TRANSFERS}) AS edge_count,
           min(least(incoming_value, outgoing_value)) AS min_feature,
           max(greatest(incoming_value, outgoing_value)) AS max_feature,
           count(DISTINCT label) AS label_count, min(sent) AS min_out_degree,
           max(sent) AS max_out_degree,
           count(*) FILTER (NOT isfinite(incoming_value + outgoing_value)) AS non_finite_nodes
    FROM (SELECT *, (SELECT count(*) FROM {_TRANSFERS} WHERE from_address = address) AS sent
          FROM {nodes(_TRANSFERS)})"""

REQUESTED_LABELS = f"""
    SELECT request_id, list_position, address, label
    FROM (SELECT request_id, unnest(range(len(addresses)))::INT AS list_position,
                 unnest(addresses) AS address
          FROM review_requests)
    JOIN {nodes(_TRANSFERS)} USING (address)"""

NODE_LABEL_COUNTS = f"""
    SELECT label, label_code, count(*) AS node_count FROM {nodes(_TRANSFERS)} GROUP BY ALL"""

DEGREE_HISTOGRAM = f"""
    WITH degrees AS (
        SELECT count(*) AS degree, max(count(*)) OVER () AS top
        FROM {_TRANSFERS} GROUP BY from_address),
    binned AS (
        SELECT CASE WHEN degree = top THEN 48
                    ELSE floor(49 * ln(degree) / ln(top) + 1e-11) END::INT AS bin, count(*) AS nodes
        FROM degrees GROUP BY bin)
    SELECT bin, pow(top, bin / 49) AS lower_bound, pow(top, (bin + 1) / 49) AS upper_bound,
           coalesce(nodes, 0) AS node_count
    FROM (SELECT top, unnest(range(49))::INT AS bin FROM (SELECT DISTINCT top FROM degrees))
    LEFT JOIN binned USING (bin)"""

WEIGHT_HISTOGRAM = f"""
    WITH ranged AS (
        SELECT weight, lowest - margin AS low, highest - lowest + 2 * margin AS span, margin
        FROM (SELECT *, CASE WHEN lowest = highest THEN 0.5 ELSE 0 END::DOUBLE AS margin
              FROM (SELECT weight, min(weight) OVER () AS lowest, max(weight) OVER () AS highest
                    FROM ({YEAR_EDGES})))),
    binned AS (
        SELECT CASE WHEN margin > 0 THEN 25
                    ELSE least(floor((weight - low) / span * 50), 49) END::INT AS bin,
               count(*) AS edges
        FROM ranged GROUP BY bin)
    SELECT bin, low + span * bin / 50 AS lower_bound, low + span * (bin + 1) / 50 AS upper_bound,
           coalesce(edges, 0) AS edge_count
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM (SELECT DISTINCT low, span FROM ranged))
    LEFT JOIN binned USING (bin)"""
