"""DuckDB SQL equivalents of `queries.storefront`, run against views named after the tables."""

from tillhouse.queries.warehouse_sql import STAGE_ORDER

PRODUCT_CATALOG = """
SELECT tab, id AS product_id, name, collection, CAST(price_chf AS DOUBLE) AS price_chf, stock, description
FROM shop_products
JOIN (VALUES ('all'), ('classic'), ('sport'), ('grand'), ('ladies')) tabs(tab) ON tab IN ('all', collection)
"""

PRODUCT_LOOKUP = """
SELECT product_id, p.id IS NOT NULL AS found, name, collection, CAST(price_chf AS DOUBLE) AS price_chf,
       stock, description
FROM (SELECT DISTINCT product_id FROM shop_events WHERE product_id IS NOT NULL)
LEFT JOIN shop_products p ON p.id = product_id
"""

CART_LINES = """
WITH actions AS (SELECT DISTINCT * FROM cart_actions),
steps AS (
    SELECT a.cart_id, a.product_id, a.seq, p.price_chf,
           sum(CASE a.action WHEN 'dec' THEN -1 ELSE 1 END)
               OVER (PARTITION BY a.cart_id, a.product_id ORDER BY a.seq) AS unfloored
    FROM actions a JOIN shop_products p ON p.id = a.product_id
    WHERE a.action IN ('add', 'inc', 'dec') AND NOT EXISTS (
        SELECT 1 FROM actions later
        WHERE later.cart_id = a.cart_id AND later.seq > a.seq
          AND (later.action = 'checkout' OR later.action = 'remove' AND later.product_id = a.product_id))
), quantities AS (
    SELECT cart_id, product_id, price_chf,
           CAST(arg_max(unfloored, seq) - least(min(unfloored), 0) AS BIGINT) AS quantity
    FROM steps GROUP BY ALL
)
SELECT cart_id, product_id, quantity, quantity * price_chf AS amount FROM quantities WHERE quantity > 0
"""

CART_ROLLUP = f"""
SELECT cart_id, product_id, quantity, CAST(amount AS DOUBLE) AS line_total_chf,
       CAST(sum(quantity) OVER cart AS BIGINT) AS cart_items,
       CAST(sum(amount) OVER cart AS DOUBLE) AS cart_total_chf
FROM ({CART_LINES}) WINDOW cart AS (PARTITION BY cart_id)
"""

SESSION_SUMMARY = f"""
SELECT session_id,
       first(customer_id ORDER BY created_at DESC NULLS LAST, id DESC) FILTER (customer_id IS NOT NULL)
           AS customer_id,
       min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS event_count,
       count(DISTINCT product_id) FILTER (event_type = 'product_view') AS products_viewed,
       max({STAGE_ORDER}) AS furthest_stage
FROM shop_events WHERE session_id != '' GROUP BY session_id
"""

SESSION_FUNNEL = f"""
WITH RECURSIVE staged AS (
    SELECT session_id, created_at, {STAGE_ORDER} AS stage FROM shop_events WHERE session_id != ''
), reached AS (
    SELECT session_id, stage, min(created_at) AS reached_at
    FROM staged WHERE stage = 1 AND created_at IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT s.session_id, s.stage, min(s.created_at)
    FROM reached r
    JOIN staged s ON s.session_id = r.session_id AND s.stage = r.stage + 1 AND s.created_at >= r.reached_at
    GROUP BY ALL
)
SELECT stage_order, event_type,
       (SELECT count(DISTINCT session_id) FROM staged WHERE stage = stage_order) AS sessions,
       (SELECT count(*) FROM reached WHERE stage = stage_order) AS ordered_sessions
FROM (VALUES (1, 'page_view'), (2, 'product_view'), (3, 'add_to_cart'), (4, 'checkout_start'), (5, 'purchase'))
     stages(stage_order, event_type)
"""

PRODUCT_FUNNEL = """
WITH sales AS (
    SELECT product_id, sum(quantity) AS units FROM shop_order_items
    WHERE order_id IN (SELECT id FROM shop_orders) GROUP BY product_id
)
SELECT p.id AS product_id,
       count(*) FILTER (event_type = 'product_view') AS view_events,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_events,
       count(*) FILTER (event_type = 'purchase') AS purchase_events,
       count(DISTINCT session_id) FILTER (event_type = 'product_view' AND session_id != '') AS viewing_sessions,
       CAST(coalesce(any_value(units), 0) AS BIGINT) AS units_sold,
       cart_events / nullif(view_events, 0) AS cart_rate
FROM shop_products p
LEFT JOIN shop_events e ON e.product_id = p.id
LEFT JOIN sales s ON s.product_id = p.id
GROUP BY p.id
"""

ABANDONED_CART_PRODUCTS = """
WITH adds AS (
    SELECT session_id, product_id, max(created_at) AS added_at FROM shop_events
    WHERE event_type = 'add_to_cart' AND session_id != '' AND created_at IS NOT NULL
      AND product_id IN (SELECT id FROM shop_products)
    GROUP BY ALL
), outcomes AS (
    SELECT product_id, NOT EXISTS (
        SELECT 1 FROM shop_events e
        WHERE e.event_type = 'purchase' AND e.session_id = adds.session_id AND e.created_at >= added_at
    ) AS abandoned
    FROM adds
)
SELECT product_id, count(*) AS cart_sessions, count(*) FILTER (abandoned) AS abandoned_sessions,
       abandoned_sessions / cart_sessions AS abandonment_rate
FROM outcomes GROUP BY product_id
"""

EXACT_MONTHLY_AUDIENCE = """
SELECT coalesce(month, 'all') AS period,
       count(*) FILTER (is_event) AS event_count, count(*) FILTER (NOT is_event) AS n_orders,
       count(DISTINCT nullif(session_id, '')) AS sessions,
       count(DISTINCT customer_id) FILTER (is_event) AS visitors,
       count(DISTINCT customer_id) FILTER (NOT is_event) AS buyers
FROM (
    SELECT strftime(created_at, '%Y-%m') AS month, true AS is_event, session_id, customer_id FROM shop_events
    UNION ALL SELECT strftime(created_at, '%Y-%m'), false, NULL, customer_id FROM shop_orders
)
WHERE month IS NOT NULL GROUP BY ROLLUP (month)
"""

CHECKOUT_BASKETS = """
WITH actions AS (
    SELECT *, min(seq) FILTER (action = 'checkout') OVER (PARTITION BY cart_id ORDER BY seq DESC) AS checkout_seq
    FROM (SELECT DISTINCT * FROM cart_actions)
), steps AS (
    SELECT checkout_seq, product_id, seq,
           sum(CASE action WHEN 'dec' THEN -1 ELSE 1 END)
               OVER (PARTITION BY checkout_seq, product_id ORDER BY seq) AS unfloored
    FROM actions a
    WHERE action IN ('add', 'inc', 'dec') AND NOT EXISTS (
        SELECT 1 FROM actions later
        WHERE later.checkout_seq = a.checkout_seq AND later.product_id = a.product_id
          AND later.action = 'remove' AND later.seq > a.seq)
), quantities AS (
    SELECT checkout_seq, product_id, CAST(arg_max(unfloored, seq) - least(min(unfloored), 0) AS BIGINT) AS quantity
    FROM steps GROUP BY ALL
)
SELECT q.checkout_seq, c.cart_id, c.received_at AS checked_out_at, q.product_id, quantity,
       CAST(price_chf AS DOUBLE) AS unit_price, CAST(quantity * price_chf AS DOUBLE) AS line_total_chf,
       CAST(sum(quantity * price_chf) OVER (PARTITION BY q.checkout_seq) AS DOUBLE) AS basket_total_chf
FROM quantities q JOIN actions c ON c.seq = q.checkout_seq JOIN shop_products p ON p.id = q.product_id
WHERE quantity > 0
"""

ORDER_ATTRIBUTION = """
WITH linked AS (
    SELECT o.id, o.customer_id, o.created_at, first(e.session_id ORDER BY e.created_at DESC, e.id DESC) AS session_id
    FROM shop_orders o LEFT JOIN (SELECT * FROM shop_events WHERE session_id != '') e
      ON e.customer_id = o.customer_id AND e.created_at BETWEEN o.created_at - INTERVAL 24 HOUR AND o.created_at
    GROUP BY ALL
)
SELECT o.id AS order_id, o.customer_id, o.session_id, min(e.created_at) AS first_event_at,
       CAST(sum(CAST(event_type = 'page_view' AS INT)) AS BIGINT) AS page_views,
       CAST(sum(CAST(event_type = 'product_view' AS INT)) AS BIGINT) AS product_views,
       CAST(sum(CAST(event_type = 'add_to_cart' AS INT)) AS BIGINT) AS cart_adds
FROM linked o LEFT JOIN shop_events e
  ON e.session_id = o.session_id AND e.created_at BETWEEN o.created_at - INTERVAL 24 HOUR AND o.created_at
GROUP BY ALL
"""
