"""DuckDB SQL equivalents of the transfer queries."""


def year_transfers_sql(year: int) -> str:
    """Build a subquery that selects the transfers in a year's window."""
    return f"(FROM address_transfers WHERE date BETWEEN '{year - 1}-12-21' AND '{year}-12-21')"


def aged_transfers_sql(transfers: str, partition_by: str = "") -> str:
    """Build a subquery that adds ``age`` in whole days and a ``decayed`` weight to transfers."""
    return f"""(
        SELECT *, exp(-0.01::DOUBLE * age) AS decayed
        FROM (SELECT *, (max(epoch_us(date)) OVER ({partition_by}) - epoch_us(date)) // 86400000000
                     AS age
              FROM {transfers}))"""


def endpoints_sql(transfers: str) -> str:
    """Build a subquery with one row per transfer endpoint, adding ``address`` and ``label``."""
    return f"""(
        SELECT *, unnest([from_address, to_address]) AS address,
               unnest([label_x, label_y]) AS label, unnest([true, false]) AS sends
        FROM {transfers})"""


TRANSFERS_BY_YEAR = """(
    FROM (SELECT *, unnest([year(date), year(date) + 1])::INT AS snapshot_year
          FROM address_transfers)
    WHERE date BETWEEN make_date(snapshot_year - 1, 12, 21) AND make_date(snapshot_year, 12, 21))"""

LABEL_COUNTS = f"""
    SELECT CASE WHEN sends THEN 'sender' ELSE 'receiver' END AS side, label,
           count(*) AS transfer_count
    FROM {endpoints_sql("address_transfers")} GROUP BY ALL"""

LABEL_FLOWS = f"""
    SELECT snapshot_year, label_x, label_y, count(*) AS transfer_count,
           count(DISTINCT (from_address, to_address)) AS pair_count,
           sum(value::DOUBLE) AS total_value
    FROM {TRANSFERS_BY_YEAR} GROUP BY ALL"""

LABEL_CODE_BOOKS = f"""
    SELECT snapshot_year, label,
           CASE WHEN sender THEN sum(sender::INT) OVER sorted - 1 END::INT AS sender_code,
           CASE WHEN receiver THEN sum(receiver::INT) OVER sorted - 1 END::INT AS receiver_code,
           (row_number() OVER sorted - 1)::INT AS joint_code
    FROM (SELECT snapshot_year, label, bool_or(sends) AS sender, bool_or(NOT sends) AS receiver
          FROM {endpoints_sql(TRANSFERS_BY_YEAR)} GROUP BY ALL)
    WINDOW sorted AS (PARTITION BY snapshot_year ORDER BY label)"""

PAIR_WEIGHTS = f"""
    SELECT from_address, to_address, count(*) AS transfer_count, max(date) AS last_date,
           sum(decayed) AS weight
    FROM {aged_transfers_sql("address_transfers")} GROUP BY ALL"""

DECAY_COMPARISON = f"""
    SELECT rate_percent, age::INT AS age_days, exp(-rate_percent / 100 * age) AS decay_factor,
           coalesce(transfers, 0) AS transfer_count, transfer_count * decay_factor AS total_weight
    FROM (SELECT range AS age, unnest([1, 5, 10, 20]) AS rate_percent FROM range(365))
    LEFT JOIN (SELECT age, count(*) AS transfers FROM {aged_transfers_sql(year_transfers_sql(2013))} GROUP BY age)
        USING (age)"""
