"""DuckDB SQL equivalents of `queries.recommendations`, using brute-force comparison of all product pairs."""

from tillhouse.queries.warehouse_sql import SOLD_LINES

CUSTOMER_PRODUCT_MATRIX = f"""
SELECT customer_id, product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM ({SOLD_LINES}) GROUP BY ALL
"""

ITEM_SIMILARITY = f"""
WITH matrix AS (SELECT * FROM ({CUSTOMER_PRODUCT_MATRIX}) WHERE quantity != 0),
norms AS (SELECT product_id, sum(CAST(quantity AS HUGEINT) * quantity) AS norm2 FROM matrix GROUP BY ALL),
dots AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_customers,
           CAST(sum(CAST(a.quantity AS HUGEINT) * b.quantity) AS DOUBLE) AS dot
    FROM matrix a JOIN matrix b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT d.product_id, other_product_id, shared_customers,
       sign(dot) * sqrt(dot * dot / (CAST(a.norm2 AS DOUBLE) * b.norm2)) AS similarity_score
FROM dots d JOIN norms a ON a.product_id = d.product_id JOIN norms b ON b.product_id = other_product_id
WHERE dot != 0
"""

PRODUCT_RECOMMENDATIONS = f"""
WITH sold AS (SELECT DISTINCT product_id FROM ({SOLD_LINES})),
scores AS (
    SELECT a.product_id, b.product_id AS recommended_product_id, coalesce(s.similarity_score, 0) AS score
    FROM sold a JOIN sold b ON a.product_id != b.product_id
    LEFT JOIN ({ITEM_SIMILARITY}) s
      ON s.product_id = least(a.product_id, b.product_id)
     AND s.other_product_id = greatest(a.product_id, b.product_id)
)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY score DESC, recommended_product_id) AS INT)
           AS rank,
       recommended_product_id, score AS similarity_score
FROM scores QUALIFY rank <= 3
"""

RECOMMENDATION_MAP = f"""
SELECT product_id, rank, recommended_product_id, a.name AS from_product, b.name AS to_product,
       round_even(round(similarity_score * 1000, 9), 0) / 1000 AS similarity_score
FROM ({PRODUCT_RECOMMENDATIONS})
JOIN shop_products a ON a.id = product_id JOIN shop_products b ON b.id = recommended_product_id
"""

CUSTOMER_RECOMMENDATIONS = f"""
WITH owned AS ({CUSTOMER_PRODUCT_MATRIX}),
candidates AS (
    SELECT customer_id, recommended_product_id AS product_id, max(similarity_score) AS similarity_score
    FROM owned JOIN ({PRODUCT_RECOMMENDATIONS}) r USING (product_id) WHERE r.similarity_score > 0 GROUP BY ALL
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY similarity_score DESC, product_id) AS INT)
           AS rank,
       product_id, similarity_score
FROM candidates ANTI JOIN owned USING (customer_id, product_id) QUALIFY rank <= 3
"""

CROSS_SELL_COVERAGE = f"""
WITH strongest AS (
    SELECT * FROM ({PRODUCT_RECOMMENDATIONS})
    ORDER BY similarity_score DESC, product_id, recommended_product_id LIMIT 1
)
SELECT count(*) AS repeat_customers, count(rank) AS covered_customers,
       covered_customers / nullif(repeat_customers, 0) AS coverage,
       (SELECT product_id FROM strongest) AS top_product_id,
       (SELECT recommended_product_id FROM strongest) AS top_recommended_id,
       (SELECT similarity_score FROM strongest) AS top_score
FROM (SELECT customer_id FROM shop_orders GROUP BY customer_id HAVING count(*) >= 2)
LEFT JOIN (SELECT customer_id, rank FROM ({CUSTOMER_RECOMMENDATIONS}) WHERE rank = 1) USING (customer_id)
"""

RECOMMENDATION_BACKTEST = f"""
WITH cutoff AS (SELECT max(created_at) - INTERVAL 365 DAY AS cutoff FROM shop_orders),
early_orders AS (SELECT * FROM shop_orders WHERE created_at <= (FROM cutoff)),
offers AS ({CUSTOMER_RECOMMENDATIONS.replace("shop_orders", "early_orders")}),
bought AS (
    SELECT customer_id, product_id, min(created_at) <= (FROM cutoff) AS is_owned FROM ({SOLD_LINES})
    GROUP BY customer_id, product_id
), owned AS (SELECT customer_id, product_id FROM bought WHERE is_owned),
baseline AS (
    SELECT customer_id, product_id, true AS picked
    FROM (SELECT DISTINCT customer_id FROM owned)
    CROSS JOIN (SELECT product_id, count(*) AS owners FROM owned GROUP BY product_id)
    ANTI JOIN owned USING (customer_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY owners DESC, product_id) <= 3
)
SELECT b.customer_id, count(*) AS new_products,
       CAST((SELECT count(*) FROM offers WHERE offers.customer_id = b.customer_id) AS INT) AS recommended,
       CAST(count(rank) AS INT) AS hits, min(rank) AS first_hit_rank, CAST(count(picked) AS INT) AS baseline_hits
FROM bought b LEFT JOIN offers USING (customer_id, product_id) LEFT JOIN baseline USING (customer_id, product_id)
WHERE NOT is_owned AND b.customer_id IN (SELECT customer_id FROM owned)
GROUP BY b.customer_id
"""
