"""DuckDB SQL equivalents of the final tables in `queries.streams`. See `warehouse_sql` for the other marts."""

from tillhouse.queries.storefront_sql import CART_LINES

CART_TOTALS = f"""
SELECT cart_id, count(*) AS cart_lines, CAST(sum(quantity) AS BIGINT) AS cart_items,
       CAST(sum(amount) AS DOUBLE) AS cart_total_chf
FROM ({CART_LINES}) GROUP BY cart_id
"""

EVENTS_PER_MONTH_IN_ALL_YEARS = """
SELECT strftime(created_at, '%Y-%m') AS period, event_type, count(*) AS event_count
FROM shop_events WHERE created_at IS NOT NULL GROUP BY ALL
"""
