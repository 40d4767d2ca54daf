"""Join helpers for skewed keys and for inputs of very different sizes."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, keeping the join eligible for skew optimization.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime, and otherwise splits
    skewed partitions of `df`. However, it skips the split when the join shares a shuffle with an upstream
    or downstream aggregation on the same key. Adding the key's hash to the join keys forces the join to
    use separate shuffles.
    """
    join_keys = [on] if isinstance(on, str) else on
    dtypes = dict(df.dtypes)
    key_hash = F.hash(*[F.col(key).try_cast(dtypes[key]) for key in join_keys])
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def filter_by_batch_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large `history` table with a mostly ascending `key` to the keys present in `batch`.

    The batch's keys are covered by at most 66 ranges, each twice as far from the maximum key as the previous one.
    Files outside these ranges are skipped, so a late-arriving key only adds nearby files to the scan.
    """
    batch_keys = batch.select(key)
    key_col = F.col(key)
    age_bucket = F.floor(
        F.log2(batch_keys.agg(F.max(key)).scalar().cast("double") - key_col + 1)
    )
    ranges = (
        batch_keys.withColumn("_age", age_bucket)
        .groupBy("_age")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    range_filter = reduce(
        or_,
        [key_col.between(min_key, max_key) for _, min_key, max_key in ranges],
        F.lit(False),
    )
    return lookup_join(
        history.filter(range_filter), batch_keys.distinct(), key, "left_semi"
    )
