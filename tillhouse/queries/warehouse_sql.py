"""DuckDB SQL equivalents of `queries.warehouse`, run against views named after the source tables."""

from tillhouse.functions.labels import COLLECTIONS, FUNNEL_STAGES, ORDER_STATUSES

_CALENDAR_KEYS = """CAST(strftime(created_at, '%Y%m%d') AS INT) AS date_id,
       CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month"""

STAGE_ORDER = """CAST(list_position(
    ['page_view', 'product_view', 'add_to_cart', 'checkout_start', 'purchase'], event_type) AS INT)"""

SOLD_LINES = """
SELECT i.*, o.customer_id, o.created_at, p.name, p.collection,
       CAST(i.unit_price AS DECIMAL(38, 2)) * i.quantity AS revenue
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
"""

PRODUCT_SALES = f"""
SELECT product_id, name, collection, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold,
       coalesce(sum(revenue), 0) AS total_revenue, count(DISTINCT order_id) AS n_orders
FROM ({SOLD_LINES}) GROUP BY ALL
"""

DIM_CUSTOMERS = """
SELECT id AS customer_id, name, email, coalesce(country, 'Unknown') AS country,
       coalesce(city, 'Unknown') AS city, created_at AS first_seen_at
FROM shop_customers
"""

DIM_PRODUCTS = """
SELECT id AS product_id, name, collection, CAST(price_chf AS DOUBLE) AS price_chf, stock FROM shop_products
"""

DIM_DATE = """
WITH days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM shop_orders
)
SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_id, d AS date, CAST(year(d) AS INT) AS year,
       CAST(month(d) AS INT) AS month, monthname(d) AS month_name, CAST(quarter(d) AS INT) AS quarter,
       dayname(d) AS day_of_week, isodow(d) > 5 AS is_weekend
FROM days
"""

FACT_ORDERS = f"""
SELECT id AS order_id, customer_id, status, CAST(total_chf AS DOUBLE) AS total_chf, created_at,
       {_CALENDAR_KEYS}
FROM shop_orders
"""

FACT_ORDER_ITEMS = f"""
SELECT id, order_id, product_id, quantity, CAST(unit_price AS DOUBLE) AS unit_price, customer_id,
       {_CALENDAR_KEYS}, name, collection, CAST(revenue AS DOUBLE) AS revenue
FROM ({SOLD_LINES})
"""

FACT_EVENTS = f"""
SELECT *, {_CALENDAR_KEYS}, CAST(hour(created_at) AS INT) AS hour FROM shop_events
"""

COERCE_ORDER_TIMES = rf"""
WITH parsed AS (
    SELECT * EXCLUDE (created_at), created_at AS raw,
           CASE WHEN regexp_full_match(
               created_at, ' *\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)? *')
           THEN try_cast(trim(created_at, ' ') AS TIMESTAMP) END AS created_at
    FROM order_dump
)
SELECT id AS order_id, customer_id, status, CAST(total_chf AS DOUBLE) AS total_chf, created_at,
       {_CALENDAR_KEYS}, raw IS NOT NULL AND created_at IS NULL AS bad_time
FROM parsed
"""

MART_RFM = """
WITH buyers AS (
    SELECT customer_id, count(*) AS frequency, sum(total_chf) AS monetary,
           (epoch_us(max(max(created_at)) OVER ()) - epoch_us(max(created_at))) // 86400000000 AS recency
    FROM shop_orders GROUP BY customer_id
), ranked AS (
    SELECT *, greatest(count(*) OVER () - 1, 1) AS gaps, greatest(count(recency) OVER () - 1, 1) AS dated_gaps,
           rank() OVER (ORDER BY recency NULLS LAST) AS r,
           row_number() OVER (ORDER BY frequency, customer_id) AS f,
           row_number() OVER (ORDER BY monetary, customer_id) AS m
    FROM buyers
), scored AS (
    SELECT customer_id, recency, frequency, CAST(monetary AS DOUBLE) AS monetary,
           CASE WHEN recency IS NOT NULL
                THEN CAST(6 - greatest(1, ceil(5 * (r - 1) / dated_gaps)) AS INT) END AS r_score,
           CAST(greatest(1, ceil(5 * (f - 1) / gaps)) AS INT) AS f_score,
           CAST(greatest(1, ceil(5 * (m - 1) / gaps)) AS INT) AS m_score
    FROM ranked
)
SELECT *, r_score + f_score + m_score AS rfm_score,
       CASE WHEN rfm_score >= 13 THEN 'Champions' WHEN rfm_score >= 10 THEN 'Loyal'
            WHEN rfm_score >= 7 THEN 'Potential' WHEN rfm_score >= 4 THEN 'At Risk'
            WHEN rfm_score < 4 THEN 'Lost' END AS segment
FROM scored
"""

MART_FUNNEL = f"""
SELECT event_type, count(*) AS event_count, {STAGE_ORDER} AS stage_order FROM shop_events GROUP BY event_type
"""

MART_MONTHLY_REVENUE = """
SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month,
       strftime(created_at, '%Y-%m') AS period, CAST(sum(total_chf) AS DOUBLE) AS revenue,
       count(*) AS n_orders, sum(total_chf) / count(*) AS aov
FROM shop_orders WHERE created_at IS NOT NULL GROUP BY ALL
"""

MART_PRODUCT_PERF = f"""
SELECT * REPLACE (CAST(total_revenue AS DOUBLE) AS total_revenue),
       total_revenue / n_orders AS avg_revenue_per_order
FROM ({PRODUCT_SALES})
"""

CUSTOMER_TOTALS = """
SELECT customer_id, count(*) AS frequency, CAST(sum(total_chf) AS DOUBLE) AS monetary,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at,
       CAST(first(total_chf ORDER BY created_at, id) FILTER (created_at IS NOT NULL) AS DOUBLE)
           AS first_order_value
FROM shop_orders GROUP BY customer_id
"""

ORDER_SEQUENCE = """
SELECT id AS order_id, customer_id,
       CASE WHEN created_at IS NOT NULL
            THEN row_number() OVER (PARTITION BY customer_id ORDER BY created_at NULLS LAST, id)
       END AS order_rank,
       count(*) OVER (PARTITION BY customer_id) AS total_orders
FROM shop_orders
"""

SOURCE_CONTROL_TOTALS = """
SELECT 'shop_orders' AS table_name, count(*) AS row_count,
       CAST(coalesce(sum(total_chf), 0) AS DOUBLE) AS amount_chf FROM shop_orders
UNION ALL SELECT 'shop_products', count(*), NULL FROM shop_products
UNION ALL SELECT 'shop_customers', count(*), NULL FROM shop_customers
UNION ALL SELECT 'shop_order_items', count(*), NULL FROM shop_order_items
UNION ALL SELECT 'shop_events', count(*), NULL FROM shop_events
"""

_RULES = [
    (
        "shop_orders",
        "customer_id",
        "reference",
        "{} NOT IN (SELECT id FROM shop_customers)",
    ),
    (
        "shop_order_items",
        "order_id",
        "reference",
        "{} NOT IN (SELECT id FROM shop_orders)",
    ),
    (
        "shop_order_items",
        "product_id",
        "reference",
        "{} NOT IN (SELECT id FROM shop_products)",
    ),
    (
        "shop_events",
        "customer_id",
        "reference",
        "{} NOT IN (SELECT id FROM shop_customers)",
    ),
    (
        "shop_events",
        "product_id",
        "reference",
        "{} NOT IN (SELECT id FROM shop_products)",
    ),
    ("shop_products", "collection", "allowed_values", f"{{}} NOT IN {COLLECTIONS}"),
    ("shop_orders", "status", "allowed_values", f"{{}} NOT IN {ORDER_STATUSES}"),
    ("shop_events", "event_type", "allowed_values", f"{{}} NOT IN {FUNNEL_STAGES}"),
    ("shop_products", "name", "max_length", "length({}) > 100"),
    ("shop_customers", "name", "max_length", "length({}) > 100"),
    ("shop_customers", "email", "max_length", "length({}) > 150"),
    ("shop_customers", "country", "max_length", "length({}) > 60"),
    ("shop_customers", "city", "max_length", "length({}) > 60"),
    ("shop_events", "session_id", "max_length", "length({}) > 64"),
]

SOURCE_INTEGRITY_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count({column}) AS checked, "
    f"count({column}) FILTER ({violation_predicate.format(column)}) AS violations FROM {table}"
    for table, column, rule, violation_predicate in _RULES
)

ORDER_TOTAL_MISMATCHES = """
WITH summed AS (
    SELECT o.id, o.total_chf, count(i.id) AS n_lines,
           coalesce(sum(CAST(i.unit_price AS DECIMAL(38, 2)) * i.quantity), 0) AS lines_chf
    FROM shop_orders o LEFT JOIN shop_order_items i ON i.order_id = o.id GROUP BY ALL
)
SELECT id AS order_id, CAST(total_chf AS DOUBLE) AS total_chf, CAST(lines_chf AS DOUBLE) AS lines_chf,
       n_lines, CAST(summed.total_chf - summed.lines_chf AS DOUBLE) AS difference_chf
FROM summed WHERE summed.total_chf != summed.lines_chf
"""

_LOADS = [
    ("dim_customers", DIM_CUSTOMERS, "NULL"),
    ("dim_products", DIM_PRODUCTS, "NULL"),
    ("dim_date", DIM_DATE, "NULL"),
    ("fact_orders", FACT_ORDERS, "coalesce(fsum(total_chf), 0)"),
    ("fact_order_items", FACT_ORDER_ITEMS, "coalesce(fsum(revenue), 0)"),
    ("fact_events", FACT_EVENTS, "NULL"),
    ("mart_rfm", MART_RFM, "coalesce(fsum(monetary), 0)"),
    ("mart_funnel", MART_FUNNEL, "NULL"),
    ("mart_monthly_revenue", MART_MONTHLY_REVENUE, "coalesce(fsum(revenue), 0)"),
    ("mart_product_perf", MART_PRODUCT_PERF, "coalesce(fsum(total_revenue), 0)"),
]

BUILD_WAREHOUSE = "\nUNION ALL\n".join(
    [
        f"SELECT table_name, 'extract' AS stage, row_count, amount_chf FROM ({SOURCE_CONTROL_TOTALS})"
    ]
    + [
        f"SELECT '{name}', 'load', count(*), {amount_expr} FROM ({query})"
        for name, query, amount_expr in _LOADS
    ]
)
