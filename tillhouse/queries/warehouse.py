"""Queries for the star schema, data marts and source data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import customers, marts, quality, rfm, star_schema
from tillhouse.plans import warehouse
from tillhouse.queries.shop import Shop, cast_decimals_to_double
from tillhouse.runtime import scratch_folder
from tillhouse.sources import tables as T
from tillhouse.sources.readers import read_sources, read_table


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension, with null countries and cities set to Unknown."""
    return Shop(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension."""
    return cast_decimals_to_double(Shop(spark, folder).dim_products)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension covering the order history."""
    return star_schema.dim_date(read_table(spark, folder, T.ORDERS))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order fact table with date keys."""
    return cast_decimals_to_double(Shop(spark, folder).fact_orders)


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return order items enriched with customer, date, product and revenue columns."""
    return cast_decimals_to_double(Shop(spark, folder).fact_order_items)


def fact_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event fact table with date keys and hour of day."""
    return Shop(spark, folder).fact_events


def coerce_order_times(spark: SparkSession, folder: str) -> DataFrame:
    """Build order facts from a dump with string timestamps, flagging those that fail to parse."""
    return cast_decimals_to_double(
        star_schema.fact_orders_from_dump(read_table(spark, folder, T.ORDER_DUMP))
    )


def mart_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's recency, frequency, monetary value, exact quintile scores and segment."""
    return cast_decimals_to_double(Shop(spark, folder).mart_rfm)


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RFM scores from approximate quintiles in a single pass over the buyers."""
    return cast_decimals_to_double(
        rfm.approx_rfm_scores(Shop(spark, folder).fact_orders)
    )


def mart_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event count and funnel stage order for each event type."""
    return marts.mart_funnel(read_table(spark, folder, T.EVENTS))


def mart_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order count and average order value per month."""
    return cast_decimals_to_double(
        marts.mart_monthly_revenue(Shop(spark, folder).fact_orders)
    )


def mart_product_perf(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold, revenue and distinct order count for each product with sales."""
    return cast_decimals_to_double(Shop(spark, folder).mart_product_perf)


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's order count, total spend, first and last order timestamps, and first order value."""
    return cast_decimals_to_double(
        customers.customer_totals(Shop(spark, folder).fact_orders)
    )


def order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Number each customer's orders chronologically."""
    return customers.order_sequence(Shop(spark, folder).fact_orders)


def source_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return source table row counts and total order revenue for load reconciliation."""
    return cast_decimals_to_double(quality.control_totals(read_sources(spark, folder)))


def source_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of the source schema's foreign key, allowed value and length constraints."""
    return quality.source_integrity_audit(read_sources(spark, folder))


def order_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose total differs from the sum of their line items."""
    shop = Shop(spark, folder)
    return cast_decimals_to_double(
        quality.order_total_mismatches(shop.read(T.ORDERS), shop.read(T.ORDER_ITEMS))
    )


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ten warehouse tables and return control totals for the extract and load stages."""
    return cast_decimals_to_double(
        warehouse.build_warehouse(spark, folder, scratch_folder(spark, "warehouse"))
    )
