"""Warehouse ETL job. Builds three dimensions, three fact tables and four marts from the five shop tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import marts, star_schema
from tillhouse.operators.quality import control_totals
from tillhouse.operators.rfm import mart_rfm
from tillhouse.runtime import run_concurrently, discarding_intermediates
from tillhouse.sources import tables as T
from tillhouse.sources.readers import read_sources
from tillhouse.sources.store import Store
from tillhouse.sources.tables import Table


def build_warehouse(
    spark: SparkSession, source: str, target: str, file_format: str = "parquet"
) -> DataFrame:
    """Rebuild the ten warehouse tables at `target` from the store or export folder at `source`.

    Returns row counts and control totals for all source and target tables.
    """
    return load_warehouse(
        read_sources(spark, source, file_format), Store(spark, target)
    )


@discarding_intermediates()
def load_warehouse(sources: Mapping[Table, DataFrame], warehouse: Store) -> DataFrame:
    """Build all ten tables from source DataFrames and publish them in one commit. See `build_warehouse`."""
    products = star_schema.dim_products(sources[T.PRODUCTS])
    orders = star_schema.fact_orders(sources[T.ORDERS])

    def load_order_items_and_product_mart() -> None:
        lines = star_schema.fact_order_items(sources[T.ORDER_ITEMS], orders, products)
        stored_lines = warehouse.replace(T.FACT_ORDER_ITEMS, lines)
        warehouse.replace(
            T.MART_PRODUCT_PERF, marts.mart_product_perf(stored_lines, products)
        )

    writes = [
        lambda: warehouse.replace(T.MART_RFM, mart_rfm(orders)),
        load_order_items_and_product_mart,
        lambda: warehouse.replace(
            T.FACT_EVENTS, star_schema.fact_events(sources[T.EVENTS])
        ),
        lambda: warehouse.replace(T.FACT_ORDERS, orders),
        lambda: warehouse.replace(
            T.DIM_CUSTOMERS, star_schema.dim_customers(sources[T.CUSTOMERS])
        ),
        lambda: warehouse.replace(T.DIM_PRODUCTS, products),
        lambda: warehouse.replace(T.DIM_DATE, star_schema.dim_date(orders)),
        lambda: warehouse.replace(T.MART_FUNNEL, marts.mart_funnel(sources[T.EVENTS])),
        lambda: warehouse.replace(
            T.MART_MONTHLY_REVENUE, marts.mart_monthly_revenue(orders)
        ),
    ]
    run_concurrently(warehouse.spark, writes)
    warehouse.withdraw(T.MERGED_ORDER_LINES)
    warehouse.commit()

    totals = control_totals(
        {**sources, **{table: warehouse.read(table) for table in T.WAREHOUSE_TABLES}}
    )
    stage = F.when(
        F.col("table_name").isin([table.name for table in sources]), "extract"
    ).otherwise("load")
    return totals.select("table_name", stage.alias("stage"), "row_count", "amount_chf")
