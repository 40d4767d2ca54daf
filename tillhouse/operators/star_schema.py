"""Transformations that build the star schema's dimension and fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_keys, date_id, parse_time
from tillhouse.functions.labels import coalesce_unknown
from tillhouse.functions.numbers import line_amount
from tillhouse.operators.joins import lookup_join


def dim_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, defaulting a missing country or city to Unknown."""
    return customers.select(
        F.col("id").alias("customer_id"),
        "name",
        "email",
        coalesce_unknown(F.col("country")).alias("country"),
        coalesce_unknown(F.col("city")).alias("city"),
        F.col("created_at").alias("first_seen_at"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Build the product dimension, omitting the description column."""
    return products.select(
        F.col("id").alias("product_id"), "name", "collection", "price_chf", "stock"
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day from the first to the last order date, inclusive."""
    date_range = orders.agg(
        F.min("created_at").cast("date").alias("first"),
        F.max("created_at").cast("date").alias("last"),
    )
    day = F.col("date")
    return date_range.select(
        F.explode(F.sequence("first", "last")).alias("date")
    ).select(
        date_id(day).alias("date_id"),
        day,
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.date_format(day, "EEEE").alias("day_of_week"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )


def fact_orders(orders: DataFrame) -> DataFrame:
    """Build the order fact table, including all statuses. Calendar keys are null if `created_at` is null."""
    return orders.withColumnRenamed("id", "order_id").withColumns(
        calendar_keys(F.col("created_at"))
    )


def fact_orders_from_dump(raw_orders: DataFrame) -> DataFrame:
    """Build `fact_orders` from string timestamps. Unparseable values become null and set `bad_time`."""
    raw_ts = F.col("created_at")
    facts = fact_orders(
        raw_orders.withColumns(
            {"_has_text": raw_ts.isNotNull(), "created_at": parse_time(raw_ts)}
        )
    )
    return facts.withColumn(
        "bad_time", F.col("_has_text") & F.col("created_at").isNull()
    ).drop("_has_text")


def order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join lines to order facts, adding customer and date keys and line revenue. Unmatched lines are dropped."""
    headers = orders.select("order_id", "customer_id", "date_id", "year", "month")
    revenue = line_amount(F.col("unit_price"), F.col("quantity"))
    return lookup_join(items, headers, "order_id").withColumn("revenue", revenue)


def fact_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich `order_lines` with product name and collection, dropping lines with no matching product."""
    product_lookup = products.select("product_id", "name", "collection")
    return lookup_join(order_lines(items, orders), product_lookup, "product_id").select(
        *items.columns,
        "customer_id",
        "date_id",
        "year",
        "month",
        "name",
        "collection",
        "revenue"
    )


def fact_events(events: DataFrame) -> DataFrame:
    """Build the event fact table by adding calendar keys and hour of day."""
    return events.withColumns(
        {**calendar_keys(F.col("created_at")), "hour": F.hour("created_at")}
    )


def filter_years(facts: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """Filter rows to `years`. An empty sequence matches nothing; `None` matches every non-null year."""
    year = F.col("year")
    return facts.filter(year.isNotNull() if years is None else year.isin(list(years)))
