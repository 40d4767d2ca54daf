"""Definitions and schemas of all tables that the jobs read or write."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"


@dataclass(frozen=True)
class Table:
    """A table's name and DDL schema. If omitted, the schema is inferred from the data.

    `key` is the primary key for upserts; `partition_by` lists the partition columns.
    `looked_up_by` is the bucketing column, used to prune partitions in small-batch lookups.
    `widened` declares columns stored with wider types than in exports, so ingested values do not overflow.
    """

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    looked_up_by: str | None = None
    widened: str | None = None

    def as_stored(self) -> "Table":
        """Return the table definition with its widened storage types applied."""
        if self.widened is None:
            return self
        fields = {
            field.name: field
            for ddl in (self.schema, self.widened)
            for field in StructType.fromDDL(ddl)
        }
        return replace(
            self, schema=StructType(list(fields.values())).toDDL(), widened=None
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns from `rows` in schema order and cast them to their declared types."""
        if self.schema is None:
            return rows
        schema = StructType.fromDDL(self.schema)
        return rows.selectExpr(
            *[f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in schema]
        )


# Operational shop tables.
PRODUCTS = Table(
    "shop_products",
    f"id bigint, name string, collection string, price_chf {MONEY}, stock int, description string, "
    "created_at timestamp_ntz",
    key=("id",),
    widened="stock bigint",
)
CUSTOMERS = Table(
    "shop_customers",
    "id bigint, name string, email string, country string, city string, created_at timestamp_ntz",
    looked_up_by="email",
)
ORDERS = Table(
    "shop_orders",
    f"id bigint, customer_id bigint, status string, total_chf {MONEY}, created_at timestamp_ntz",
    widened=f"total_chf {MONEY_SUM}",
)
ORDER_ITEMS = Table(
    "shop_order_items",
    f"id bigint, order_id bigint, product_id bigint, quantity int, unit_price {MONEY}",
)
EVENTS = Table(
    "shop_events",
    "id bigint, customer_id bigint, product_id bigint, event_type string, session_id string, "
    "created_at timestamp_ntz",
)
SHOP_TABLES = (PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS, EVENTS)

# Raw inputs not yet ingested into the shop tables. In logs, `seq` is the arrival order.
EVENT_REQUESTS = Table(
    "event_requests", "seq bigint, received_at timestamp_ntz, body string"
)
ORDER_REQUESTS = Table(
    "order_requests", "seq bigint, received_at timestamp_ntz, body string"
)
CART_ACTIONS = Table(
    "cart_actions",
    "seq bigint, received_at timestamp_ntz, cart_id string, product_id bigint, action string",
)
ORDER_DUMP = Table(
    "order_dump",
    f"id bigint, customer_id bigint, status string, total_chf {MONEY}, created_at string",
)
STARTER_CATALOG = Table(
    "starter_catalog",
    f"entry_no bigint, name string, collection string, price_chf {MONEY}, stock int, description string",
)

# Ingestion outcome of each request. For idempotency, requests with a receipt are never reprocessed.
EVENT_RECEIPTS = Table("event_receipts", "seq bigint, event_id bigint")
ORDER_RECEIPTS = Table(
    "order_receipts",
    f"seq bigint, outcome string, order_id bigint, customer_id bigint, total_chf {MONEY_SUM}",
)
REJECTED_EVENT_REQUESTS = Table(
    "rejected_event_requests",
    "seq bigint, received_at timestamp_ntz, reason string, body string",
)
REJECTED_ORDER_REQUESTS = Table(
    "rejected_order_requests",
    "seq bigint, received_at timestamp_ntz, reason string, failed_line int, body string",
)

# Warehouse dimensions, facts and marts.
DIM_CUSTOMERS = Table(
    "dim_customers",
    "customer_id bigint, name string, email string, country string, city string, first_seen_at timestamp_ntz",
)
DIM_PRODUCTS = Table(
    "dim_products",
    f"product_id bigint, name string, collection string, price_chf {MONEY}, stock bigint",
)
DIM_DATE = Table(
    "dim_date",
    "date_id int, date date, year int, month int, month_name string, quarter int, day_of_week string, "
    "is_weekend boolean",
)
FACT_ORDERS = Table(
    "fact_orders",
    f"order_id bigint, customer_id bigint, status string, total_chf {MONEY_SUM}, created_at timestamp_ntz, "
    "date_id int, year int, month int",
    partition_by=("year",),
)
FACT_ORDER_ITEMS = Table(
    "fact_order_items",
    f"{ORDER_ITEMS.schema}, customer_id bigint, date_id int, year int, month int, name string, "
    f"collection string, revenue {MONEY_SUM}",
    partition_by=("year",),
)
FACT_EVENTS = Table(
    "fact_events",
    f"{EVENTS.schema}, date_id int, year int, month int, hour int",
    partition_by=("year",),
)
MART_RFM = Table(
    "mart_rfm",
    f"customer_id bigint, recency bigint, frequency bigint, monetary {MONEY_SUM}, r_score int, "
    "f_score int, m_score int, rfm_score int, segment string",
)
MART_FUNNEL = Table(
    "mart_funnel", "event_type string, event_count bigint, stage_order int"
)
MART_MONTHLY_REVENUE = Table(
    "mart_monthly_revenue",
    f"year int, month int, period string, revenue {MONEY_SUM}, n_orders bigint, aov double",
)
MART_PRODUCT_PERF = Table(
    "mart_product_perf",
    f"product_id bigint, name string, collection string, units_sold bigint, total_revenue {MONEY_SUM}, "
    "n_orders bigint, avg_revenue_per_order double",
    key=("product_id",),
)
WAREHOUSE_TABLES = (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_DATE,
    FACT_ORDERS,
    FACT_ORDER_ITEMS,
    FACT_EVENTS,
    MART_RFM,
    MART_FUNNEL,
    MART_MONTHLY_REVENUE,
    MART_PRODUCT_PERF,
)

# Model outputs, stored in the warehouse.
ML_SEGMENTS = Table(
    "ml_segments",
    f"customer_id bigint, recency bigint, frequency bigint, monetary {MONEY_SUM}, cluster int, "
    "segment_label string",
)
ML_CHURN = Table(
    "ml_churn",
    "customer_id bigint, churned int, held_out boolean, churn_probability double, churn_prediction int",
)
ML_LTV = Table(
    "ml_ltv",
    f"customer_id bigint, ltv {MONEY_SUM}, held_out boolean, predicted_ltv double",
)
ML_RECOMMENDATIONS = Table(
    "ml_recommendations",
    "product_id bigint, rank int, recommended_product_id bigint, similarity_score double",
)
MODEL_TABLES = (ML_SEGMENTS, ML_CHURN, ML_LTV, ML_RECOMMENDATIONS)

# The factors of `ProductSimilarities`, stored with the fitted models.
SIMILARITY_PRODUCTS = Table(
    "similarity_products",
    "product_id bigint, norm2 double, buyers bigint, has_returns boolean",
)
SIMILARITY_ENTRIES = Table(
    "similarity_entries", "customer_id bigint, product_id bigint, quantity double"
)

# Tables maintained by the streaming and incremental jobs.
EVENTS_PER_MONTH = Table(
    "events_per_month", "period string, event_type string, event_count bigint"
)
CUSTOMER_TOTALS = Table(
    "customer_totals",
    f"customer_id bigint, frequency bigint, monetary {MONEY_SUM}, first_order_at timestamp_ntz, "
    f"last_order_at timestamp_ntz, first_order_value {MONEY_SUM}",
    key=("customer_id",),
)
CART_TOTALS = Table(
    "cart_totals",
    f"cart_id string, cart_lines bigint, cart_items bigint, cart_total_chf {MONEY_SUM}",
    key=("cart_id",),
)
LIVE_CART_ACTIONS = Table(
    "live_cart_actions",
    "seq bigint, cart_id string, product_id bigint, action string",
    key=("seq",),
    looked_up_by="cart_id",
)
MERGED_ORDER_LINES = Table(
    "merged_order_lines", "id bigint, order_id bigint, product_id bigint"
)


def get_table(name: str) -> Table:
    """Return the table declared as `name`, falling back to one whose schema is inferred from its files."""
    declared_tables = (
        value for value in globals().values() if isinstance(value, Table)
    )
    return next((table for table in declared_tables if table.name == name), Table(name))
