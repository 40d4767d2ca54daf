"""DuckDB SQL equivalents of the `queries.intake` queries that do not depend on order admission.

DuckDB accepts trailing commas in JSON and uses the first value of a duplicate key, so these queries are only
equivalent for logs with neither. Admission is sequential and is tested against a reference loop instead.
"""

from tillhouse.functions.labels import FUNNEL_STAGES


def _json_documents_sql(table_name: str) -> str:
    return f"SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {table_name}"


def _text_field_sql(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


def _decimal_field_sql(field: str) -> str:
    return rf"try_cast(regexp_extract(doc ->> '$.{field}', '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DECIMAL(38, 12))"


def _integer_field_sql(field: str, data_type: str) -> str:
    return f"CASE WHEN {_decimal_field_sql(field)} % 1 = 0 THEN try_cast({_decimal_field_sql(field)} AS {data_type}) END"


def _optional_fields_valid_sql(*fields: str) -> str:
    return " AND ".join(
        f"({field} IS NOT NULL OR (doc ->> '$.{field}') IS NULL)" for field in fields
    )


_EVENT_REQUESTS = f"""
SELECT *, CASE WHEN event_type IS NULL OR NOT ({_optional_fields_valid_sql("customer_id", "product_id", "session_id")})
                   THEN 'malformed'
               WHEN event_type NOT IN {FUNNEL_STAGES} THEN 'invalid_event_type' END AS reason
FROM (
    SELECT *, {_integer_field_sql("customer_id", "BIGINT")} AS customer_id, {_integer_field_sql("product_id", "BIGINT")} AS product_id,
           {_text_field_sql("event_type")} AS event_type, {_text_field_sql("session_id")} AS session_id
    FROM ({_json_documents_sql("event_requests")})
)
"""

_ORDER_REQUESTS = f"""
WITH documents AS ({_json_documents_sql("order_requests")}),
items AS (
    SELECT seq, unnest(list) AS doc, CAST(generate_subscripts(list, 1) AS INT) AS line_no
    FROM (SELECT seq, json_extract(doc, '$.items[*]') AS list FROM documents)
), typed_items AS (
    SELECT seq, line_no, {_integer_field_sql("product_id", "BIGINT")} AS product_id, {_integer_field_sql("quantity", "INT")} AS quantity,
           try_cast({_decimal_field_sql("unit_price")} AS DECIMAL(18, 2)) AS unit_price
    FROM items
), headers AS (
    SELECT seq, doc, {_text_field_sql("customer_name")} AS customer_name, {_text_field_sql("customer_email")} AS customer_email,
           {_text_field_sql("customer_country")} AS customer_country, {_text_field_sql("customer_city")} AS customer_city,
           {_text_field_sql("session_id")} AS session_id, CAST(json_array_length(doc, '$.items') AS INT) AS n_lines
    FROM documents
), requests AS (
    SELECT * EXCLUDE (doc) FROM headers
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL AND json_type(doc, '$.items') = 'ARRAY'
      AND {_optional_fields_valid_sql("customer_country", "customer_city", "session_id")}
      AND seq NOT IN (
          SELECT seq FROM typed_items WHERE product_id IS NULL OR quantity IS NULL OR unit_price IS NULL)
), lines AS (SELECT * FROM typed_items SEMI JOIN requests USING (seq))
"""

INIT_STORE = """
WITH starter AS (
    SELECT row_number() OVER (ORDER BY entry_no) AS product_id, name, collection,
           CAST(price_chf AS DOUBLE) AS price_chf, coalesce(stock, 10) AS stock, description
    FROM starter_catalog
)
SELECT 'fresh' AS store, * FROM starter
UNION ALL SELECT 'existing', * FROM starter WHERE NOT EXISTS (SELECT 1 FROM shop_products)
UNION ALL SELECT 'existing', id, name, collection, price_chf, stock, description FROM shop_products
"""

REJECTED_EVENT_REQUESTS = f"""
SELECT seq, received_at, reason, body FROM ({_EVENT_REQUESTS}) WHERE reason IS NOT NULL
"""

INGEST_EVENTS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM shop_events) + row_number() OVER (ORDER BY seq) AS id,
       customer_id, product_id, event_type, session_id, received_at AS created_at
FROM ({_EVENT_REQUESTS}) WHERE reason IS NULL
"""

PARSE_ORDER_REQUESTS = f"""{_ORDER_REQUESTS}
SELECT d.seq, received_at, r.seq IS NOT NULL AS well_formed, r.* EXCLUDE (seq)
FROM documents d LEFT JOIN requests r ON r.seq = d.seq
"""

ORDER_REQUEST_LINES = f"""{_ORDER_REQUESTS}
SELECT * REPLACE (CAST(unit_price AS DOUBLE) AS unit_price) FROM lines
"""

ORDER_REQUEST_TOTALS = f"""{_ORDER_REQUESTS}
SELECT seq, n_lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(unit_price AS DECIMAL(38, 2)) * quantity), 0) AS DOUBLE) AS total_chf
FROM requests LEFT JOIN lines USING (seq) GROUP BY ALL
"""

_BLANK_PATTERN = r"'[\t-\r\x{2028}\x{2029}\x{FEFF}\p{Zs}]*'"

BLANK_CONTACT_REQUESTS = f"""{_ORDER_REQUESTS}
SELECT seq, regexp_full_match(customer_name, {_BLANK_PATTERN}) AS blank_name,
       regexp_full_match(customer_email, {_BLANK_PATTERN}) AS blank_email
FROM requests WHERE blank_name OR blank_email
"""

UNKNOWN_PRODUCT_LINES = f"""{_ORDER_REQUESTS}
SELECT seq, line_no, product_id, quantity FROM lines WHERE product_id NOT IN (SELECT id FROM shop_products)
"""

INSUFFICIENT_STOCK_LINES = f"""{_ORDER_REQUESTS}
SELECT seq, line_no, product_id, quantity, stock FROM lines JOIN shop_products ON id = product_id
WHERE stock IS NULL OR stock < quantity
"""
