"""Hash bucketing for Parquet tables, enabling partition pruning on key lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Part of the storage layout: tables must be rewritten before they are read with a different bucket count.
KEY_BUCKETS = 64


def with_buckets(df: DataFrame, key: str) -> DataFrame:
    """Add the bucket partition column. Rebalancing limits files per bucket and splits skewed buckets."""
    return df.withColumn(BUCKET, _bucket_of(key)).hint("rebalance", BUCKET)


def may_hold(lookup_keys: DataFrame, key: str) -> Column:
    """Build a partition filter matching the buckets of `lookup_keys` and rows stored without a bucket."""
    buckets = [
        bucket for (bucket,) in lookup_keys.select(_bucket_of(key)).distinct().collect()
    ]
    return F.col(BUCKET).isNull() | F.col(BUCKET).isin(buckets)


def _bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(KEY_BUCKETS)).cast("int")
