"""DuckDB SQL equivalents of `queries.reports`, run against views named after the tables."""

from tillhouse.queries.warehouse_sql import (
    DIM_CUSTOMERS,
    FACT_ORDERS,
    MART_FUNNEL,
    MART_MONTHLY_REVENUE,
    MART_RFM,
    PRODUCT_SALES,
    SOLD_LINES,
)


def _round_half_even_sql(numerator: str, denominator: str) -> str:
    """Build a SQL expression that divides two integers and rounds half to even."""
    quotient = f"(abs({numerator}) // ({denominator}))"
    twice_remainder = f"2 * (abs({numerator}) % ({denominator}))"
    return f"sign({numerator}) * ({quotient} + CAST({twice_remainder} + {quotient} % 2 > {denominator} AS INT))"


ORDER_YEARS = """
SELECT year, CAST(row_number() OVER (ORDER BY year) AS INT) AS sort_order
FROM (SELECT DISTINCT CAST(year(created_at) AS INT) AS year FROM shop_orders WHERE created_at IS NOT NULL)
"""

OVERVIEW_KPIS = """
SELECT CAST(coalesce(sum(total_chf), 0) AS DOUBLE) AS total_revenue, count(*) AS total_orders,
       avg(total_chf) AS avg_order_value, count(DISTINCT customer_id) AS active_customers
FROM shop_orders WHERE created_at IS NOT NULL
"""

MONTHLY_REVENUE_SERIES = f"""
SELECT year, month, period AS label, revenue, CAST(row_number() OVER (ORDER BY year, month) AS INT) AS sort_order
FROM (SELECT * FROM ({MART_MONTHLY_REVENUE}) QUALIFY dense_rank() OVER (ORDER BY year DESC) <= 2)
"""

REVENUE_BY_COLLECTION = f"""
SELECT collection, CAST(amount AS DOUBLE) AS revenue, amount / nullif(sum(amount) OVER (), 0) AS share
FROM (
    SELECT collection, coalesce(sum(revenue), 0) AS amount
    FROM ({SOLD_LINES}) WHERE created_at IS NOT NULL GROUP BY collection
)
"""

ORDERS_BY_STATUS = """
SELECT status, count(*) AS n_orders FROM shop_orders
WHERE created_at IS NOT NULL AND status IS NOT NULL GROUP BY status
"""

ORDERS_WITH_COUNTRY = f"""
SELECT o.*, c.country FROM ({FACT_ORDERS}) o LEFT JOIN ({DIM_CUSTOMERS}) c USING (customer_id)
"""

TOP_COUNTRIES = f"""
SELECT country, CAST(sum(total_chf) AS DOUBLE) AS revenue,
       CAST(row_number() OVER (ORDER BY sum(total_chf) DESC, country) AS INT) AS rank
FROM shop_orders JOIN ({DIM_CUSTOMERS}) USING (customer_id)
WHERE created_at IS NOT NULL GROUP BY country QUALIFY rank <= 10
"""

PRODUCT_KPIS = f"""
SELECT CAST(coalesce(sum(s.units_sold), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(s.total_revenue), 0) AS DOUBLE) AS total_revenue,
       first(product_id ORDER BY s.total_revenue DESC, product_id) AS best_product_id,
       first(name ORDER BY s.total_revenue DESC, product_id) AS best_product_name,
       CAST(max(s.total_revenue) AS DOUBLE) AS best_product_revenue
FROM ({PRODUCT_SALES}) s
"""

PRODUCT_RANKING = f"""
SELECT product_id, name, units_sold, CAST(s.total_revenue AS DOUBLE) AS total_revenue,
       row_number() OVER (ORDER BY units_sold, product_id) AS units_position,
       row_number() OVER (ORDER BY s.total_revenue, product_id) AS revenue_position
FROM ({PRODUCT_SALES}) s
"""

PRODUCT_PERFORMANCE_TABLE = f"""
SELECT product_id, name, collection, units_sold,
       format('{{:,}}', {_round_half_even_sql("cents", "100")}) AS revenue_text,
       format('{{:,}}', {_round_half_even_sql("cents", "100 * n_orders")}) AS avg_order_text,
       'CHF ' || revenue_text AS revenue_label
FROM (SELECT *, CAST(total_revenue * 100 AS BIGINT) AS cents FROM ({PRODUCT_SALES}))
"""

CUSTOMER_KPIS = f"""
SELECT count(*) AS total_customers, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
       favg(monetary) AS avg_spend
FROM ({MART_RFM})
"""

NEW_CUSTOMERS_PER_MONTH = """
SELECT strftime(created_at, '%Y-%m') AS period, count(*) AS new_customers
FROM shop_customers WHERE created_at IS NOT NULL GROUP BY period
"""

RFM_SEGMENT_SUMMARY = f"""
SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share, fsum(monetary) AS revenue,
       avg(recency) AS avg_recency, avg(frequency) AS avg_orders, favg(monetary) AS avg_spend
FROM ({MART_RFM}) WHERE segment IS NOT NULL GROUP BY segment
"""

FUNNEL_CONVERSION = f"""
WITH stages AS (
    SELECT *, CAST(row_number() OVER funnel AS INT) AS sort_order,
           first(event_count) OVER funnel AS top, lag(event_count) OVER funnel AS previous
    FROM ({MART_FUNNEL}) WINDOW funnel AS (ORDER BY stage_order NULLS LAST, event_type)
)
SELECT event_type, sort_order,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_split_to_array(event_type, '[_ ]')], ' ')
           AS stage,
       event_count,
       {_round_half_even_sql("1000 * event_count", "top")} / 10 AS conversion_from_top,
       {_round_half_even_sql("1000 * event_count", "previous")} / 10 AS step_conversion
FROM stages
"""

EVENTS_PER_MONTH = """
SELECT strftime(created_at, '%Y-%m') AS period, event_type, count(*) AS event_count
FROM shop_events WHERE year(created_at) IN (SELECT year(created_at) FROM shop_orders) GROUP BY ALL
"""

REFRESH_DASHBOARD = f"""
SELECT 'overview' AS tab,
       unnest(['total_revenue', 'total_orders', 'avg_order_value', 'active_customers']) AS metric,
       unnest(if(total_orders > 0, [total_revenue, total_orders, avg_order_value, active_customers], []))
           AS metric_value
FROM ({OVERVIEW_KPIS})
UNION ALL
SELECT 'products', unnest(['units_sold', 'total_revenue']),
       unnest([CAST(sum(units_sold) AS DOUBLE), CAST(sum(total_revenue) AS DOUBLE)])
FROM ({PRODUCT_SALES})
UNION ALL
SELECT 'customers', unnest(['total_customers', 'avg_recency', 'avg_frequency', 'avg_spend']),
       unnest([nullif(total_customers, 0), avg_recency, avg_frequency, avg_spend])
FROM ({CUSTOMER_KPIS})
UNION ALL
SELECT 'ml', 'high_risk_customers', NULL
"""

DASHBOARD_DISPLAY = f"""
SELECT 'overview' AS tab,
       unnest(['total_revenue', 'total_orders', 'avg_order_value', 'active_customers']) AS metric,
       unnest([format('CHF {{:,}}', {_round_half_even_sql("cents", "100")}), format('{{:,}}', n),
               format('CHF {{:,}}', {_round_half_even_sql("cents", "100 * n")}), format('{{:,}}', buyers)]) AS display_text
FROM (
    SELECT CAST(sum(total_chf) * 100 AS BIGINT) AS cents, nullif(count(*), 0) AS n,
           nullif(count(DISTINCT customer_id), 0) AS buyers
    FROM shop_orders WHERE created_at IS NOT NULL
)
UNION ALL
SELECT 'products', unnest(['units_sold', 'total_revenue', 'best_product']),
       unnest([format('{{:,}}', units), format('CHF {{:,}}', {_round_half_even_sql("cents", "100")}), best])
FROM (
    SELECT CAST(sum(units_sold) AS BIGINT) AS units, CAST(sum(total_revenue) * 100 AS BIGINT) AS cents,
           first(name ORDER BY total_revenue DESC, product_id) AS best
    FROM ({PRODUCT_SALES})
)
UNION ALL
SELECT 'customers', unnest(['total_customers', 'avg_recency', 'avg_frequency', 'avg_spend']),
       unnest([format('{{:,}}', n), format('{{}} days', {_round_half_even_sql("idle", "dated")}),
               format('{{:.1f}} orders', {_round_half_even_sql("10 * placed", "n")} / 10),
               format('CHF {{:,}}', {_round_half_even_sql("cents", "100 * n")})])
FROM (
    SELECT nullif(count(*), 0) AS n, CAST(sum(recency) AS BIGINT) AS idle, nullif(count(recency), 0) AS dated,
           CAST(sum(frequency) AS BIGINT) AS placed, CAST(sum(CAST(monetary * 100 AS BIGINT)) AS BIGINT) AS cents
    FROM ({MART_RFM})
)
"""

COHORT_RETENTION = """
WITH dated AS (
    SELECT customer_id, total_chf, date_trunc('month', created_at) AS ordered,
           min(date_trunc('month', created_at)) OVER (PARTITION BY customer_id) AS joined
    FROM shop_orders WHERE created_at IS NOT NULL
), months AS (
    SELECT joined, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(joined, (SELECT max(ordered) FROM dated), INTERVAL 1 MONTH)) AS ordered
    FROM dated GROUP BY joined
), figures AS (
    SELECT joined, ordered, cohort_size, count(DISTINCT customer_id) AS active_customers,
           count(customer_id) AS n_orders, coalesce(sum(total_chf), 0) AS amount
    FROM months LEFT JOIN dated USING (joined, ordered) GROUP BY ALL
)
SELECT strftime(joined, '%Y-%m') AS cohort, CAST(date_diff('month', joined, ordered) AS INT) AS month_offset,
       cohort_size, active_customers, n_orders, CAST(amount AS DOUBLE) AS revenue,
       active_customers / cohort_size AS retention,
       sum(amount) OVER (PARTITION BY joined ORDER BY ordered) / cohort_size AS cumulative_ltv
FROM figures
"""
