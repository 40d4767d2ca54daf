"""JDBC reader for the shop database. The JDBC driver JAR must be on Spark's classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import parse_time
from tillhouse.sources.tables import SHOP_TABLES, Table


def read_database(
    spark: SparkSession,
    url: str,
    connections: int = 8,
    options: Mapping[str, str] | None = None,
) -> dict[Table, DataFrame]:
    """Read the five shop tables over JDBC. Their names in the database omit the `shop_` prefix.

    Each read is split by ID range into `connections` partitions. `options` are passed to Spark's JDBC source.
    """

    def load_jdbc(**read_options: object) -> DataFrame:
        base_options = {
            "url": url,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **(options or {}),
        }
        return spark.read.load(format="jdbc", **base_options, **read_options)

    def read_jdbc_table(table: Table) -> DataFrame:
        table_name = table.name.removeprefix("shop_")
        min_id, max_id = load_jdbc(
            query=f"SELECT min(id) AS low, max(id) AS high FROM {table_name}"
        ).first()
        partitioning = {
            "lowerBound": int(min_id or 0),
            "upperBound": int(max_id or 0),
            "numPartitions": connections,
        }
        df = load_jdbc(dbtable=table_name, partitionColumn="id", **partitioning)
        if ("created_at", "string") in df.dtypes:
            df = df.withColumn("created_at", parse_time(F.col("created_at")))
        return table.conform(df)

    return {table: read_jdbc_table(table) for table in SHOP_TABLES}
