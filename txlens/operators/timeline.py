"""Failures per tumbling time bucket, with the previous bucket's count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.contract import EVENT_TIME, REGION
from txlens.functions.rules import is_failed


def bucket_start(time_col: str, minutes: int) -> Column:
    """Start of the time's ``minutes``-wide bucket, aligned to the epoch (UTC).

    Integer arithmetic on epoch microseconds; a NULL time gives NULL (where
    ``F.window`` would drop the row).
    """
    width = minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col(time_col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def failure_buckets(
    df: DataFrame,
    minutes: int = 60,
    key: str = REGION,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """Failed rows per key and half-open bucket ``[start, start + minutes)``.

    Buckets align to 1970-01-01 00:00 UTC (``F.window`` works on the instant,
    so the session time zone does not move them). Rows without a time are
    left out; empty buckets give no row. Output: (key, bucket_start,
    failed_count).
    """
    if minutes <= 0:
        raise ValueError("bucket width must be a positive number of minutes")
    return (
        df.where(is_failed() & F.col(time_col).isNotNull())
        .groupBy(F.col(key), F.window(time_col, f"{minutes} minutes").alias("_bucket"))
        .agg(F.count(F.lit(1)).alias("failed_count"))
        .select(key, F.col("_bucket.start").alias("bucket_start"), "failed_count")
    )


def with_previous_count(buckets: DataFrame, key: str = REGION) -> DataFrame:
    """Add lagged_failed_count: the key's closest earlier non-empty bucket.

    NULL for a key's first bucket. Gaps are not filled, so the lag skips
    empty buckets. The window sorts each key's buckets, whose number is
    bounded by the time span over the bucket width, not by the row count.
    """
    w = Window.partitionBy(key).orderBy("bucket_start")
    return buckets.withColumn("lagged_failed_count", F.lag("failed_count").over(w))


def failure_timeline(
    df: DataFrame,
    minutes: int = 60,
    key: str = REGION,
    time_col: str = EVENT_TIME,
) -> DataFrame:
    """(key, bucket_start, failed_count, lagged_failed_count) of valid rows."""
    return with_previous_count(failure_buckets(df, minutes, key, time_col), key)
