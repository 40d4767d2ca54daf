"""Reports for the overview tab: revenue and orders in selected years. `years=None` selects all years with orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import mean, safe_divide, sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.star_schema import filter_years

Years = Sequence[int] | None


def order_years(orders: DataFrame) -> DataFrame:
    """Return the distinct order years, numbered chronologically. Accepts the order facts or the monthly mart."""
    years = filter_years(orders, None).select("year").distinct()
    return years.withColumn("sort_order", F.row_number().over(Window.orderBy("year")))


def year_choices(orders: DataFrame) -> list[int]:
    """Collect `order_years` into an ascending list. Filtering on literal years enables partition pruning."""
    return sorted(row.year for row in order_years(orders).select("year").collect())


def overview_kpis(fact_orders: DataFrame, years: Years = None) -> DataFrame:
    """Return total revenue, order count, average order value and the exact distinct buyer count."""
    return filter_years(fact_orders, years).agg(
        sum_or_zero("total_chf").alias("total_revenue"),
        F.count("*").alias("total_orders"),
        mean("total_chf").alias("avg_order_value"),
        F.count_distinct("customer_id").alias("active_customers"),
    )


def monthly_revenue_series(
    monthly_revenue: DataFrame, years: Years = None
) -> DataFrame:
    """Return monthly revenue, numbered chronologically, for a chart with one line per `year`."""
    sort_order = (
        F.row_number().over(Window.orderBy("year", "month")).alias("sort_order")
    )
    selected_months = filter_years(monthly_revenue, years)
    return selected_months.select(
        "year", "month", F.col("period").alias("label"), "revenue", sort_order
    )


def revenue_by_collection(
    fact_order_items: DataFrame, years: Years = None
) -> DataFrame:
    """Return line item revenue and share per collection. The unpartitioned window holds one row per collection."""
    revenue = (
        filter_years(fact_order_items, years)
        .groupBy("collection")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    return revenue.withColumn(
        "share",
        safe_divide(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())),
    )


def orders_by_status(fact_orders: DataFrame, years: Years = None) -> DataFrame:
    """Count orders by status, excluding null statuses."""
    with_status = filter_years(fact_orders, years).filter(F.col("status").isNotNull())
    return with_status.groupBy("status").agg(F.count("*").alias("n_orders"))


def orders_with_country(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Add the customer's country to each order, or null if there is no matching customer."""
    countries = dim_customers.select("customer_id", "country")
    return lookup_join(fact_orders, countries, "customer_id", "left").select(
        *fact_orders.columns, "country"
    )


def top_countries(
    fact_orders: DataFrame, dim_customers: DataFrame, years: Years = None, n: int = 10
) -> DataFrame:
    """Rank the top `n` countries by revenue, excluding orders with no matching customer."""
    spend = (
        filter_years(fact_orders, years)
        .groupBy("customer_id")
        .agg(F.sum("total_chf").alias("spend"))
    )
    sort_keys = [F.desc("revenue"), F.col("country")]
    return (
        spend.join(dim_customers, "customer_id")
        .groupBy("country")
        .agg(F.sum("spend").alias("revenue"))
        .orderBy(*sort_keys)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*sort_keys)))
    )
