"""List, look up and seed products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import COLLECTIONS
from tillhouse.operators.ordering import RangePartitionedWindow

ALL = "all"
DEFAULT_STOCK = 10


def product_catalog(products: DataFrame, collection: str = ALL) -> DataFrame:
    """Return the storefront product listing, optionally filtered to one collection."""
    filtered_products = (
        products
        if collection == ALL
        else products.filter(F.col("collection") == collection)
    )
    return filtered_products.select(
        F.col("id").alias("product_id"),
        "name",
        "collection",
        "price_chf",
        "stock",
        "description",
    )


def catalog_tabs(
    products: DataFrame, collections: Sequence[str] = COLLECTIONS
) -> DataFrame:
    """Build all storefront tabs in one scan, listing each product under `all` and under its collection's tab."""
    collection_tab = F.when(F.col("collection").isin(*collections), F.col("collection"))
    tabs = F.explode(F.array(F.lit(ALL), collection_tab)).alias("tab")
    return product_catalog(products).select(tabs, "*").filter(F.col("tab").isNotNull())


def product_by_id(products: DataFrame, product_id: int) -> DataFrame:
    """Return the product with the given id, or an empty DataFrame if it does not exist."""
    return product_catalog(products.filter(F.col("id") == product_id))


def product_lookup(products: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return each distinct `product_id` in `requested_ids` with a `found` flag and any matching product details."""
    catalog = product_catalog(products)
    distinct_ids = requested_ids.select("product_id").dropna().distinct()
    joined = distinct_ids.join(
        catalog.withColumn("found", F.lit(True)), "product_id", "left"
    )
    return joined.select(
        "product_id", F.col("found").isNotNull().alias("found"), *catalog.columns[1:]
    )


def starter_products(starter_catalog: DataFrame) -> DataFrame:
    """Build product rows from a starter catalog, with ids from 1 in list order, default stock and the current time."""
    now_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    numbered = (
        RangePartitionedWindow(starter_catalog, ["entry_no"])
        .row_numbers("id")
        .drop("entry_no")
    )
    return numbered.fillna({"stock": DEFAULT_STOCK}).withColumn("created_at", now_utc)
