"""Store initialization for the five shop tables that ingestion writes to."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.catalog import starter_products
from tillhouse.runtime import run_concurrently, literal_dataframe
from tillhouse.sources.readers import table_path
from tillhouse.sources.store import Store
from tillhouse.sources.tables import PRODUCTS, SHOP_TABLES, Table


def init_store(
    spark: SparkSession, location: str, starter_catalog: DataFrame | None = None
) -> None:
    """Create any missing shop tables, and seed the starter catalog only if the products table is empty."""
    store = Store(spark, location)
    seed_data = {
        table: literal_dataframe(spark, table.schema)
        for table in SHOP_TABLES
        if table not in store
    }
    if starter_catalog is not None and store.read(PRODUCTS, missing_ok=True).isEmpty():
        seed_data[PRODUCTS] = starter_products(starter_catalog)
    if seed_data:
        run_concurrently(
            spark,
            [partial(store.replace, table, df) for table, df in seed_data.items()],
        )
        store.commit()


def register_tables(
    spark: SparkSession,
    folder: str,
    location: str,
    tables: Iterable[Table] = SHOP_TABLES,
) -> None:
    """Register the Parquet exports in `folder` for tables missing from the store, without copying data."""
    store = Store(spark, location)
    missing_tables = [table for table in tables if table not in store]
    for table in missing_tables:
        store.link(table, table_path(folder, table))
    if missing_tables:
        store.commit()
