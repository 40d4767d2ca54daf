"""Dashboard reports that do not require a model. They cover all years with orders unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.marts import mart_funnel, mart_monthly_revenue
from tillhouse.plans import dashboard
from tillhouse.plans.warehouse import build_warehouse
from tillhouse.queries.shop import Shop, cast_decimals_to_double
from tillhouse.reports import customers, funnel, overview, products
from tillhouse.runtime import run_concurrently, scratch_folder
from tillhouse.sources.store import Store
from tillhouse.sources.tables import FACT_ORDERS, MART_PRODUCT_PERF, MART_RFM


def order_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct years that have orders."""
    return overview.order_years(Shop(spark, folder).fact_orders)


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order count, average order value and distinct buyer count."""
    return cast_decimals_to_double(
        overview.overview_kpis(Shop(spark, folder).fact_orders)
    )


def monthly_revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue for the two latest years with orders, for year-over-year comparison."""
    orders = Shop(spark, folder).fact_orders
    years = overview.year_choices(orders)[-2:]
    return cast_decimals_to_double(
        overview.monthly_revenue_series(mart_monthly_revenue(orders), years)
    )


def revenue_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Return line item revenue and revenue share per collection."""
    return cast_decimals_to_double(
        overview.revenue_by_collection(Shop(spark, folder).fact_order_items)
    )


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by status."""
    return overview.orders_by_status(Shop(spark, folder).fact_orders)


def orders_with_country(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each order with its customer's country, for drill-down from the country ranking."""
    shop = Shop(spark, folder)
    return cast_decimals_to_double(
        overview.orders_with_country(shop.fact_orders, shop.dim_customers)
    )


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten countries by revenue."""
    shop = Shop(spark, folder)
    return cast_decimals_to_double(
        overview.top_countries(shop.fact_orders, shop.dim_customers)
    )


def product_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return total units sold, total line item revenue and the top product by revenue."""
    return cast_decimals_to_double(
        products.product_kpis(Shop(spark, folder).mart_product_perf)
    )


def product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sold products by units and by revenue."""
    return cast_decimals_to_double(
        products.product_ranking(Shop(spark, folder).mart_product_perf)
    )


def product_performance_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return product performance metrics with amounts formatted for display."""
    return products.product_performance_table(Shop(spark, folder).mart_product_perf)


def customer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of buyers and their mean recency, order count and spend."""
    return customers.customer_kpis(Shop(spark, folder).rfm_base)


def new_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count new customer accounts by month."""
    return customers.new_customers_per_month(Shop(spark, folder).dim_customers)


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, revenue and mean RFM metrics of each rule-based segment, from Champions to Lost."""
    return cast_decimals_to_double(
        customers.rfm_segment_summary(Shop(spark, folder).mart_rfm)
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and cumulative lifetime value by first-order cohort."""
    return cast_decimals_to_double(
        customers.cohort_retention(Shop(spark, folder).fact_orders)
    )


def funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return each funnel stage's conversion percentage from the first stage and from the previous stage."""
    return funnel.funnel_conversion(mart_funnel(Shop(spark, folder).fact_events))


def events_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by month and event type."""
    shop = Shop(spark, folder)
    return funnel.events_per_month(
        shop.fact_events, overview.year_choices(shop.fact_orders)
    )


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse, publish its reports without training any model, and return the headline KPIs."""
    warehouse_path = scratch_folder(spark, "warehouse")
    build_warehouse(spark, folder, warehouse_path)
    return dashboard.refresh_dashboard(spark, warehouse_path)


def dashboard_display(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order fact table and two marts, publish the reports they support, and return the formatted KPIs."""
    shop = Shop(spark, folder)
    warehouse = Store(spark, scratch_folder(spark, "warehouse"))
    load_tasks = [
        lambda: warehouse.replace(MART_RFM, shop.mart_rfm),
        lambda: warehouse.replace(FACT_ORDERS, shop.fact_orders),
        lambda: warehouse.replace(MART_PRODUCT_PERF, shop.mart_product_perf),
    ]
    run_concurrently(spark, load_tasks)
    warehouse.commit()
    dashboard.refresh_dashboard(spark, warehouse.location)
    return shop.stored(warehouse.location, dashboard.HEADLINE_TEXTS)
