"""DuckDB SQL for graph metrics. Path queries materialize all node pairs, so keep the data small."""

from ledgerloom.queries.transfers_sql import (
    TRANSFERS_BY_YEAR,
    endpoints_sql,
    year_transfers_sql,
)


def _graph_ctes(transfers: str) -> str:
    return f"""
        WITH RECURSIVE edges AS MATERIALIZED (
            SELECT from_address, to_address, count(*) AS transfer_count
            FROM {transfers} GROUP BY ALL),
        nodes AS MATERIALIZED (
            SELECT address, count(*) FILTER (NOT sends) AS in_degree,
                   count(*) FILTER (sends) AS out_degree,
                   coalesce(sum(transfer_count) FILTER (sends), 0)::BIGINT AS sent_transfers,
                   count(*) OVER () - 1 AS others
            FROM (SELECT transfer_count, unnest([from_address, to_address]) AS address,
                         unnest([true, false]) AS sends FROM edges)
            GROUP BY address)"""


def _distances(transfers: str, sources: str = "nodes") -> str:
    return f"""{_graph_ctes(transfers)},
        distances(source_address, address, hops) USING KEY (source_address, address) AS (
            SELECT address, address, 0 FROM {sources}
            UNION ALL
            SELECT DISTINCT d.source_address, e.to_address, d.hops + 1
            FROM distances d JOIN edges e ON e.from_address = d.address
            ANTI JOIN recurring.distances seen
                ON seen.source_address = d.source_address AND seen.address = e.to_address)"""


def _component_ctes(transfers: str) -> str:
    return f"""{_distances(transfers)},
        components AS MATERIALIZED (
            SELECT there.address, min(there.source_address) AS component, count(*) AS component_size
            FROM distances there JOIN distances back
                ON back.source_address = there.address AND back.address = there.source_address
            GROUP BY there.address),
        core AS (
            SELECT address FROM components
            QUALIFY rank() OVER (ORDER BY component_size DESC, component) = 1)"""


DEGREE_CENTRALITY = f"""{_graph_ctes("address_transfers")}
    SELECT address, in_degree, out_degree,
           CASE WHEN others = 0 THEN 1 ELSE in_degree / others END AS in_centrality,
           CASE WHEN others = 0 THEN 1 ELSE out_degree / others END AS out_centrality,
           sent_transfers
    FROM nodes"""

YEARLY_MEASURES = f"""
    SELECT snapshot_year, count(*) // 2 AS transfer_count, count(DISTINCT address) AS node_count,
           count(DISTINCT (from_address, to_address)) AS edge_count,
           edge_count / node_count AS avg_degree,
           CASE WHEN node_count = 1 THEN 0 ELSE avg_degree / (node_count - 1) END AS density,
           sum(value::DOUBLE) FILTER (sends) / node_count AS avg_value
    FROM {endpoints_sql(TRANSFERS_BY_YEAR)} GROUP BY snapshot_year"""

TOP_SUBGRAPH = f"""{_graph_ctes(year_transfers_sql(2013))},
    kept AS (
        SELECT address, (row_number() OVER (ORDER BY in_degree DESC, address))::INT AS place
        FROM nodes QUALIFY place <= 100)
    SELECT from_address, to_address, sender.place AS from_rank, receiver.place AS to_rank
    FROM edges
    JOIN kept sender ON sender.address = from_address
    JOIN kept receiver ON receiver.address = to_address"""

STRONG_COMPONENTS = f"{_component_ctes('address_transfers')} FROM components"

CORE_SUBGRAPH = f"""{_component_ctes(year_transfers_sql(2013))}
    FROM edges WHERE from_address IN (FROM core) AND to_address IN (FROM core)"""

_TOP_OUT_DEGREE_NODES = "(FROM nodes ORDER BY out_degree DESC, address LIMIT 5)"

HOP_DISTANCES = (
    f"{_distances('address_transfers', _TOP_OUT_DEGREE_NODES)} FROM distances"
)

CORE_PATH_LENGTH = f"""{_component_ctes(year_transfers_sql(2013))}
    SELECT count(DISTINCT address) AS component_size, sum(hops)::BIGINT AS total_hops,
           coalesce(avg(hops) FILTER (hops > 0), 0) AS avg_path_length
    FROM distances WHERE source_address IN (FROM core) AND address IN (FROM core)
    HAVING count(*) > 0"""

CLOSENESS = f"""{_distances(year_transfers_sql(2022))}
    SELECT address, count(*) - 1 AS reached_by, sum(hops)::BIGINT AS total_hops,
           CASE WHEN reached_by = 0 THEN 0
                ELSE reached_by / total_hops * reached_by / others END AS closeness
    FROM distances JOIN nodes USING (address) GROUP BY address, others"""
