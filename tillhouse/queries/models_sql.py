"""DuckDB SQL equivalents of the `queries.models` results that do not depend on a fitted model."""

from tillhouse.queries.warehouse_sql import CUSTOMER_TOTALS, MART_RFM, SOLD_LINES

CHURN_FEATURES = f"""
SELECT * EXCLUDE (rfm_score, segment), CAST(recency > 365 AS INT) AS churned
FROM ({MART_RFM}) WHERE recency IS NOT NULL
"""

LTV_FEATURES = f"""
SELECT customer_id, recency, r.frequency, first_order_value, r_score, f_score, m_score, t.monetary AS ltv
FROM ({MART_RFM}) r JOIN ({CUSTOMER_TOTALS}) t USING (customer_id) WHERE recency IS NOT NULL
"""

_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}_z"
    for name in ("recency", "frequency", "monetary")
)

STANDARDIZE_RFM = (
    f"SELECT customer_id, {_Z_SCORES} FROM ({MART_RFM}) WHERE recency IS NOT NULL"
)

TRAIN_ALL_MODELS = f"""
SELECT unnest(['ml_segments', 'ml_churn', 'ml_ltv']) AS table_name,
       count(DISTINCT customer_id) AS row_count, count(DISTINCT customer_id) AS entity_count
FROM shop_orders WHERE created_at IS NOT NULL
UNION ALL
SELECT 'ml_recommendations', sold * least(3, sold - 1), if(sold < 2, 0, sold)
FROM (SELECT count(DISTINCT product_id) AS sold FROM ({SOLD_LINES}))
"""

_CUTOFF = "(SELECT max(created_at) - INTERVAL 365 DAY FROM shop_orders)"

CHURN_BACKTEST_FEATURES = f"""
SELECT * EXCLUDE (rfm_score, segment),
       CAST(customer_id NOT IN (SELECT customer_id FROM shop_orders WHERE created_at > {_CUTOFF}) AS INT)
           AS churned
FROM ({MART_RFM.replace("shop_orders", f"(SELECT * FROM shop_orders WHERE created_at <= {_CUTOFF})")})
"""

EARLY_LTV_FEATURES = """
WITH dated AS (
    SELECT *, 2 * epoch_us(created_at) <= epoch_us(min(created_at) OVER (PARTITION BY customer_id))
                                        + epoch_us(max(created_at) OVER ()) AS early
    FROM shop_orders WHERE created_at IS NOT NULL
)
SELECT customer_id, first(total_chf ORDER BY created_at, id) AS first_order_value,
       count(*) FILTER (early) AS early_orders, sum(total_chf) FILTER (early) AS early_spend,
       sum(total_chf) AS ltv
FROM dated GROUP BY customer_id
"""
