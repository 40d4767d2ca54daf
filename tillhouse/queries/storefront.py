"""Product catalog, cart and clickstream queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import attribution, audience, carts, catalog, sessions
from tillhouse.queries.shop import Shop, cast_decimals_to_double
from tillhouse.sources.readers import read_table
from tillhouse.sources.tables import CART_ACTIONS, EVENTS, ORDERS, PRODUCTS


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the products under each storefront tab: one tab for all products and one per collection."""
    return cast_decimals_to_double(
        catalog.catalog_tabs(read_table(spark, folder, PRODUCTS))
    )


def product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each product referenced by an event, flagging those missing from the catalog."""
    shop = Shop(spark, folder)
    return cast_decimals_to_double(
        catalog.product_lookup(shop.read(PRODUCTS), shop.read(EVENTS))
    )


def cart_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cart's current line items, item count and total value."""
    shop = Shop(spark, folder)
    return cast_decimals_to_double(
        carts.cart_rollup(shop.read(CART_ACTIONS), shop.read(PRODUCTS))
    )


def checkout_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line items and basket total for each checkout in the cart action log."""
    shop = Shop(spark, folder)
    return cast_decimals_to_double(
        carts.checkout_baskets(shop.read(CART_ACTIONS), shop.read(PRODUCTS))
    )


def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each order to a session and count that session's views and cart adds in a 24-hour lookback window."""
    shop = Shop(spark, folder)
    return attribution.order_attribution(shop.read(ORDERS), shop.read(EVENTS))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's start and end times, activity counts, furthest funnel stage and customer."""
    return sessions.session_summary(read_table(spark, folder, EVENTS))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions that reach each funnel stage, both in any order and in funnel order."""
    return sessions.session_funnel(read_table(spark, folder, EVENTS))


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count views, cart adds, purchase events and units sold per product."""
    shop = Shop(spark, folder)
    return sessions.product_funnel(
        shop.read(PRODUCTS), shop.read(EVENTS), shop.order_lines
    )


def abandoned_cart_products(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions that added each product to the cart with no subsequent purchase."""
    shop = Shop(spark, folder)
    return sessions.abandoned_cart_products(shop.read(EVENTS), shop.read(PRODUCTS))


def approx_monthly_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of sessions, visitors and buyers, per month and overall."""
    shop = Shop(spark, folder)
    return audience.approx_monthly_audience(shop.fact_events, shop.fact_orders)
