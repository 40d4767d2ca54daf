"""Headline KPIs for the overview, products and customers tabs, formatted for display."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import chf_label, round_ratio
from tillhouse.operators.star_schema import filter_years
from tillhouse.reports.overview import Years
from tillhouse.reports.products import product_kpis


def headline_texts(
    fact_orders: DataFrame, product_perf: DataFrame, rfm: DataFrame, years: Years = None
) -> DataFrame:
    """Return KPIs as (tab, metric, display_text) rows, rounded half to even from exact values.

    `display_text` is null when there is no data. `years` filters only the overview tab.
    """
    overview = filter_years(fact_orders, years).agg(
        chf_label(F.sum("total_chf")).alias("total_revenue"),
        _format_count(F.count("*")).alias("total_orders"),
        chf_label(_rounded_mean("total_chf")).alias("avg_order_value"),
        _format_count(F.count_distinct("customer_id")).alias("active_customers"),
    )
    has_sales = F.col("best_product_id").isNotNull()
    products = product_kpis(product_perf).select(
        F.when(has_sales, F.format_number("units_sold", 0)).alias("units_sold"),
        F.when(has_sales, chf_label(F.col("total_revenue"))).alias("total_revenue"),
        F.col("best_product_name").alias("best_product"),
    )
    customers = rfm.agg(
        _format_count(F.count("*")).alias("total_customers"),
        _format_mean("recency", 0, "days").alias("avg_recency"),
        _format_mean("frequency", 1, "orders").alias("avg_frequency"),
        chf_label(_rounded_mean("monetary")).alias("avg_spend"),
    )
    return (
        _rows("overview", overview)
        .union(_rows("products", products))
        .union(_rows("customers", customers))
    )


def _rows(tab: str, kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("tab", F.lit(tab)).unpivot(
        "tab", None, "metric", "display_text"
    )


def _format_count(count: Column) -> Column:
    return F.when(count > 0, F.format_number(count, 0))


def _rounded_mean(column: str, scale: int = 0) -> Column:
    return round_ratio(F.sum(column), F.greatest(F.count(column), F.lit(1)), scale)


def _format_mean(column: str, scale: int, unit: str) -> Column:
    return F.concat(
        _rounded_mean(column, scale).cast(f"decimal(38,{scale})").cast("string"),
        F.lit(f" {unit}"),
    )
