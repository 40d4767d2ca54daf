"""Build the funnel, revenue and product marts. All order statuses are included; filter the input to exclude any."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import period
from tillhouse.functions.labels import stage_order
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.operators.star_schema import filter_years


def mart_funnel(events: DataFrame) -> DataFrame:
    """Count events (not sessions) per event type and add the funnel stage order. Supports streaming input."""
    counts = events.groupBy("event_type").agg(F.count("*").alias("event_count"))
    return counts.withColumn("stage_order", stage_order(F.col("event_type")))


def mart_monthly_revenue(fact_orders: DataFrame) -> DataFrame:
    """Aggregate revenue, order count and average order value per month with orders. Supports streaming input."""
    return (
        filter_years(fact_orders, None)
        .groupBy("year", "month")
        .agg(F.sum("total_chf").alias("revenue"), F.count("*").alias("n_orders"))
        .select("year", "month", period().alias("period"), "revenue", "n_orders")
        .withColumn("aov", safe_divide(F.col("revenue"), F.col("n_orders")))
    )


def mart_product_perf(order_lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Aggregate units, revenue and distinct orders per sold product, then join to the product dimension."""
    sales = order_lines.groupBy("product_id").agg(
        sum_or_zero("quantity").alias("units_sold"),
        sum_or_zero("revenue").alias("total_revenue"),
        F.count_distinct("order_id").alias("n_orders"),
    )
    return _enrich_sales(sales, dim_products)


def compute_product_perf_updates(
    mart: DataFrame,
    processed_lines: DataFrame,
    new_lines: DataFrame,
    dim_products: DataFrame,
) -> DataFrame:
    """Return the product mart rows to upsert for `new_lines`.

    `processed_lines` are the lines already in `mart`, used to avoid double counting orders that span loads.
    """
    join_keys = ["product_id", "order_id"]
    processed_keys = (
        processed_lines.select(*join_keys).distinct().withColumn("counted", F.lit(True))
    )
    deltas = (
        new_lines.groupBy(*join_keys)
        .agg(
            sum_or_zero("quantity").alias("units_sold"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
        .join(processed_keys, join_keys, "left")
        .withColumn("n_orders", F.col("counted").isNull().cast("bigint"))
    )
    measures = ["units_sold", "total_revenue", "n_orders"]
    existing = mart.join(
        new_lines.select("product_id").distinct(), "product_id", "left_semi"
    )
    combined = deltas.select("product_id", *measures).union(
        existing.select("product_id", *measures)
    )
    sales = combined.groupBy("product_id").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return _enrich_sales(sales, dim_products)


def _enrich_sales(sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    enriched = dim_products.select("product_id", "name", "collection").join(
        sales, "product_id"
    )
    return enriched.withColumn(
        "avg_revenue_per_order", safe_divide(F.col("total_revenue"), F.col("n_orders"))
    )
