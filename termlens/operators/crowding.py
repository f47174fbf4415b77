"""Isolate skewed keys so that the remaining keys can use an ordinary window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, xxhash64

_BUCKETS = 2**16
# A bucket is skewed if its row count exceeds both _SKEW_FACTOR times the mean and _MIN_SKEWED_ROWS.
_SKEW_FACTOR = 4
_MIN_SKEWED_ROWS = 1_000


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with regular keys and rows with potentially skewed keys.

    All rows of a key end up in the same output. Rows are counted per hash bucket instead of per key
    to minimize the shuffle, so a key that shares a bucket with a skewed key is treated as skewed.
    Fewer than a quarter of the buckets can be skewed, so the broadcast stays small at any scale.
    """
    bucket = xxhash64(*keys).bitwiseAND(_BUCKETS - 1)
    bucket_sizes = df.groupBy(bucket.alias("_bucket")).count()
    mean_size = bucket_sizes.agg(F.sum("count") / _BUCKETS).scalar()
    threshold = greatest(mean_size * _SKEW_FACTOR, lit(_MIN_SKEWED_ROWS))
    skewed_buckets = broadcast(
        bucket_sizes.filter(col("count") > threshold).select("_bucket")
    )
    same_bucket = bucket == col("_bucket")
    return df.join(skewed_buckets, same_bucket, "left_anti"), df.join(
        skewed_buckets, same_bucket, "left_semi"
    )
