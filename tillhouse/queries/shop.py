"""Access warehouse tables derived from a folder of exported tables, without building the warehouse first."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import marts, rfm, similarity, star_schema
from tillhouse.plans.setup import register_tables
from tillhouse.runtime import scratch_folder
from tillhouse.sources import tables as T
from tillhouse.sources.readers import read_table, table_path
from tillhouse.sources.store import Store, get_max_id
from tillhouse.sources.tables import Table


class Shop:
    """Reads source tables from a folder and derives warehouse tables from them on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.folder, table)

    def path(self, table: Table) -> str:
        return table_path(self.folder, table)

    def new_store(self, *tables: Table) -> str:
        """Create a scratch store initialized with the given source `tables` and return its location."""
        location = scratch_folder(self.spark, "store")
        register_tables(self.spark, self.folder, location, tables)
        return location

    def stored(self, location: str, table: Table) -> DataFrame:
        """Read `table` from the store at `location`, returning an empty DataFrame if it was never written."""
        return Store(self.spark, location).read(table, missing_ok=True)

    def added_rows(self, location: str, table: Table) -> DataFrame:
        """Return the rows appended to `table` since the store was initialized from the source folder."""
        return self.stored(location, table).filter(
            F.col("id") > get_max_id(self.read(table))
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star_schema.dim_customers(self.read(T.CUSTOMERS))

    @cached_property
    def dim_products(self) -> DataFrame:
        return star_schema.dim_products(self.read(T.PRODUCTS))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star_schema.fact_orders(self.read(T.ORDERS))

    @cached_property
    def order_lines(self) -> DataFrame:
        return star_schema.order_lines(self.read(T.ORDER_ITEMS), self.fact_orders)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return star_schema.fact_order_items(
            self.read(T.ORDER_ITEMS), self.fact_orders, self.dim_products
        )

    @cached_property
    def fact_events(self) -> DataFrame:
        return star_schema.fact_events(self.read(T.EVENTS))

    @cached_property
    def rfm_base(self) -> DataFrame:
        return rfm.rfm_base(self.fact_orders)

    @cached_property
    def mart_rfm(self) -> DataFrame:
        return rfm.mart_rfm(self.fact_orders)

    @cached_property
    def mart_product_perf(self) -> DataFrame:
        return marts.mart_product_perf(self.order_lines, self.dim_products)

    @cached_property
    def matrix(self) -> DataFrame:
        return similarity.customer_product_matrix(self.fact_order_items)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type that charts and notebooks expect."""
    decimal_cols = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
