"""DataFrame utilities for large corpora: key deduplication, lineage truncation and joins that shuffle less text."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime import scratch_folder
from tillhouse.sources.filesystem import FileSystem

# Maximum row count for broadcasting a narrow table (a few numeric columns). Larger tables use a shuffle join.
BROADCAST_ROWS = 1_000_000

_LEGACY_PARQUET_CONF = "spark.sql.parquet.writeLegacyFormat"
_PLAIN_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop null keys and keep one row per `key`: the greatest when ordered by the remaining columns."""
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    value_columns = [name for name in df.columns if name != key]
    max_rows = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(F.max(F.struct(*value_columns)).alias("row"))
    )
    return (
        df.join(duplicate_keys, key, "left_anti")
        .unionByName(max_rows.select(key, "row.*"))
        .select(df.columns)
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return one (doc_id, text) row per non-null doc_id, replacing null text with an empty string."""
    return deduplicate_by_key(
        docs.select(
            F.col("doc_id").cast("bigint"), coalesce_empty("text").alias("text")
        ),
        "doc_id",
    )


def coalesce_empty(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(""))


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files after each action instead of waiting for garbage collection."""
    return _temporarily_enable(spark, _SHUFFLE_CLEANUP_CONF)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared checkpoint folder and release its shuffle files."""
    return _write(df, scratch_folder(df.sparkSession, "corpus"))


class Workspace:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._folders:
            FileSystem(self._spark, folder).remove_folder(folder)

    def store(self, df: DataFrame, codec: str = "zstd") -> DataFrame:
        """Materialize `df` as a temporary Parquet table."""
        self._folders.append(scratch_folder(self._spark, "corpus"))
        return _write(df, self._folders[-1], codec)

    def store_hashes(self, df: DataFrame) -> DataFrame:
        """Store hash arrays uncompressed (hashes do not compress) as two-level Parquet lists (cheaper per element)."""
        with _temporarily_enable(self._spark, _LEGACY_PARQUET_CONF):
            return self.store(df, "uncompressed")


def _write(df: DataFrame, folder: str, codec: str = "zstd") -> DataFrame:
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.options(**_PLAIN_ENCODING_OPTIONS).parquet(folder, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `BROADCAST_ROWS` rows. Expects a narrow, materialized table."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_wide_rows(wide_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join wide rows to a materialized lookup table. If the lookup is small, only matching rows are shuffled."""
    if lookup_df.count() <= BROADCAST_ROWS:
        wide_df = wide_df.join(F.broadcast(lookup_df.select(key)), key, "left_semi")
    return wide_df.join(lookup_df.hint("merge"), key)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame to the default parallelism if it has fewer than half that many files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < 2 * len(df.inputFiles()) < parallelism
        else df
    )
