"""Queries that validate request logs and ingest them into a scratch store seeded from the source folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import admission, fulfilment, requests
from tillhouse.operators.catalog import product_catalog
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import intake, refresh, setup
from tillhouse.queries.shop import Shop, cast_decimals_to_double
from tillhouse.runtime import materialize, scratch_folder
from tillhouse.sources import tables as T
from tillhouse.sources.store import Store, get_max_id


def init_store(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a new store and an existing store twice each, and return their products.

    Only the new store is seeded with the starter catalog, and only once.
    """
    shop = Shop(spark, folder)

    def init_and_read_products(name: str, location: str) -> DataFrame:
        for _ in range(2):
            setup.init_store(spark, location, shop.read(T.STARTER_CATALOG))
        products = T.PRODUCTS.conform(shop.stored(location, T.PRODUCTS))
        return product_catalog(products).select(F.lit(name).alias("store"), "*")

    seeded = init_and_read_products("fresh", shop.new_store())
    return cast_decimals_to_double(
        seeded.union(init_and_read_products("existing", shop.new_store(T.PRODUCTS)))
    )


def rejected_event_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid event requests and return them with their rejection reason."""
    shop = Shop(spark, folder)
    parsed = requests.parse_event_requests(
        requests.deduplicate_requests(shop.read(T.EVENT_REQUESTS))
    )
    store = Store(spark, shop.new_store())
    quarantined = store.replace(
        T.REJECTED_EVENT_REQUESTS, requests.rejected_event_requests(parsed)
    )
    store.commit()
    return quarantined


def ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run event ingestion and return the appended events."""
    shop = Shop(spark, folder)
    store = shop.new_store(T.EVENTS)
    intake.ingest_events(spark, shop.path(T.EVENT_REQUESTS), store)
    return shop.added_rows(store, T.EVENTS)


def parse_order_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each checkout request's `well_formed` flag and, if well formed, its typed header fields."""
    return _order_requests(Shop(spark, folder)).drop("items")


def order_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Explode well-formed checkout requests into one row per line item."""
    return cast_decimals_to_double(
        requests.request_lines(_order_requests(Shop(spark, folder)))
    )


def order_request_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line count, units and total at submitted prices for each well-formed checkout request."""
    totals = requests.with_request_totals(
        _order_requests(Shop(spark, folder)).filter("well_formed")
    )
    return cast_decimals_to_double(
        totals.select("seq", "n_lines", "units", "total_chf")
    )


def blank_contact_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return checkout requests with a blank name or email."""
    return requests.blank_contact_requests(_order_requests(Shop(spark, folder)))


def unknown_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return request lines whose product is not in the catalog."""
    shop = Shop(spark, folder)
    return requests.unknown_product_lines(
        requests.request_lines(_order_requests(shop)), shop.read(T.PRODUCTS)
    )


def insufficient_stock_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return request lines that individually exceed the available stock."""
    shop = Shop(spark, folder)
    lines = requests.request_lines(_order_requests(shop))
    return requests.insufficient_stock_lines(lines, shop.read(T.PRODUCTS))


def admit_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate stock in arrival order and return each checkout request's outcome and failed line, if any."""
    return _requests_with_outcomes(Shop(spark, folder)).select(
        "seq", "outcome", "failed_line"
    )


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase events for requests that would be confirmed: one per order and one per line."""
    shop = Shop(spark, folder)
    confirmed = materialize(
        _requests_with_outcomes(shop).filter(F.col("outcome") == admission.CONFIRMED)
    )
    customers = shop.read(T.CUSTOMERS)
    resolved_customers = fulfilment.resolve_customers(
        confirmed, customers, get_max_id(customers)
    )
    events = fulfilment.purchase_events(
        fulfilment.with_customer_ids(confirmed, resolved_customers), per_line=True
    )
    return events.select(
        "seq",
        "line_no",
        "event_type",
        "customer_id",
        "product_id",
        "session_id",
        "created_at",
    )


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run order ingestion and return one receipt per request."""
    shop = Shop(spark, folder)
    return cast_decimals_to_double(
        shop.stored(_store_after_order_intake(shop, *T.SHOP_TABLES), T.ORDER_RECEIPTS)
    )


def storefront_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Run order ingestion, requiring a non-blank name and email, and return the receipts."""
    shop = Shop(spark, folder)
    store = _store_after_order_intake(shop, *T.SHOP_TABLES, require_contact=True)
    return cast_decimals_to_double(shop.stored(store, T.ORDER_RECEIPTS))


def rejected_order_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run order ingestion and return the quarantined requests with their rejection reason and failed line."""
    shop = Shop(spark, folder)
    return shop.stored(
        _store_after_order_intake(shop, T.PRODUCTS), T.REJECTED_ORDER_REQUESTS
    )


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Run order ingestion and return the customer table, flagging inserted rows with `is_new`."""
    shop = Shop(spark, folder)
    customers = shop.stored(
        _store_after_order_intake(shop, T.PRODUCTS, T.CUSTOMERS), T.CUSTOMERS
    )
    return customers.withColumn(
        "is_new", F.col("id") > get_max_id(shop.read(T.CUSTOMERS))
    )


def materialize_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Run order ingestion and return the inserted order lines joined to their orders."""
    shop = Shop(spark, folder)
    store = _store_after_order_intake(
        shop, T.PRODUCTS, T.CUSTOMERS, T.ORDERS, T.ORDER_ITEMS
    )
    lines = shop.added_rows(store, T.ORDER_ITEMS)
    orders = shop.added_rows(store, T.ORDERS)
    joined = lookup_join(lines, orders.withColumnRenamed("id", "order_id"), "order_id")
    return cast_decimals_to_double(
        joined.select(*lines.columns, *orders.drop("id").columns)
    )


def remaining_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Run order ingestion and return each product's stock before and after."""
    shop = Shop(spark, folder)
    order_items = shop.stored(
        _store_after_order_intake(shop, T.PRODUCTS), T.ORDER_ITEMS
    )
    return fulfilment.remaining_stock(shop.read(T.PRODUCTS), order_items).select(
        F.col("id").alias("product_id"),
        F.col("stock").alias("stock_before"),
        "units_taken",
        "stock_after",
    )


def requests_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both request logs, rebuild the warehouse and return its orders, revenue and events per month."""
    shop = Shop(spark, folder)
    log_paths = shop.path(T.EVENT_REQUESTS), shop.path(T.ORDER_REQUESTS)
    store = shop.new_store(*T.SHOP_TABLES)
    warehouse = scratch_folder(spark, "warehouse")
    return cast_decimals_to_double(
        refresh.requests_to_warehouse(spark, *log_paths, store, warehouse)
    )


def _order_requests(shop: Shop) -> DataFrame:
    return requests.parse_order_requests(
        requests.deduplicate_requests(shop.read(T.ORDER_REQUESTS))
    ).drop("body")


def _requests_with_outcomes(shop: Shop) -> DataFrame:
    return admission.admit_orders(_order_requests(shop), shop.read(T.PRODUCTS))


def _store_after_order_intake(
    shop: Shop, *tables: T.Table, require_contact: bool = False
) -> str:
    """Seed a new store with `tables`, leaving the rest empty, ingest the order log and return the store path."""
    store = shop.new_store(*tables)
    setup.init_store(shop.spark, store)
    intake.ingest_orders(
        shop.spark, shop.path(T.ORDER_REQUESTS), store, require_contact
    )
    return store
