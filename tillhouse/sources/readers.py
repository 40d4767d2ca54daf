"""Table readers for files, stores and databases. Schemas are always explicit, never inferred."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.store import Store
from tillhouse.sources.tables import SHOP_TABLES, Table

# Text formats preserve embedded newlines and quotes, and fail fast on malformed rows.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
    },
}


def table_path(folder: str, table: Table, file_format: str = "parquet") -> str:
    """Return the path of a table's file or directory within an export directory."""
    return f"{str(folder).rstrip('/')}/{table.name}.{file_format}"


def read_table(
    spark: SparkSession, folder: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read one table from an export directory."""
    return read_files(spark, table_path(folder, table, file_format), table, file_format)


def read_files(
    spark: SparkSession, path: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at `path` using the schema of `table`."""
    return spark.read.load(
        str(path), file_format, table.schema, **FORMAT_OPTIONS[file_format]
    )


def read_sources(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> dict[Table, DataFrame]:
    """Read the five shop tables from a single store version, falling back to an export directory."""
    store = Store(spark, location)
    if store.version:
        return {table: store.read(table) for table in SHOP_TABLES}
    return {
        table: read_table(spark, location, table, file_format) for table in SHOP_TABLES
    }
