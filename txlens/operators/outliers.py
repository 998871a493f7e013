"""Spike detectors over a table of per-group failure ratios.

Each detector keeps the groups whose (already rounded) ratio is at or above a
bound, weighting every group once. The bounds are one-row aggregates of the
input, attached with a broadcast cross join: one row is a proven size bound,
and the bound stays inside the plan instead of going through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RATIO = "failed_ratio"

DETECTORS = ("threshold", "stddev", "percentile")


def _stddev_bound(value: str, multiplier: float) -> list[Column]:
    return [
        F.avg(value).alias("_mean"),
        F.stddev_samp(value).alias("_std"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.count(value).alias("_n"),
    ]


def _bound_from_stats(multiplier: float) -> Column:
    # With one value, or all values equal, the bound is that value, so float
    # error in the mean cannot push it above every value.
    return F.when(
        (F.col("_n") <= 1) | (F.col("_min") == F.col("_max")), F.col("_min")
    ).otherwise(F.col("_mean") + F.lit(multiplier) * F.col("_std"))


def percentile_cutoff(value: str, percentile: float, approximate: bool = False, accuracy: int = 10000) -> Column:
    """Aggregate giving the cutoff: a data value at the p-th percentile.

    Exact mode is ``percentile_disc``: the smallest value such that at least
    p% of values are at or below it (nearest rank). Approximate mode is
    ``percentile_approx`` with rank error about 1/accuracy of the count, for
    inputs too large to sort in one aggregate buffer.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must lie in (0, 100]")
    p = percentile / 100.0
    if approximate:
        return F.percentile_approx(value, p, accuracy)
    return F.expr(f"percentile_disc({p!r}) WITHIN GROUP (ORDER BY `{value}`)")


def spikes_threshold(rates: DataFrame, threshold: float = 0.85, value: str = RATIO) -> DataFrame:
    """Groups with value >= threshold."""
    return rates.where(F.col(value) >= F.lit(threshold))


def spikes_stddev(rates: DataFrame, multiplier: float = 2.5, value: str = RATIO) -> DataFrame:
    """Groups with value >= mean + multiplier * sample standard deviation."""
    stats = rates.agg(*_stddev_bound(value, multiplier)).select(_bound_from_stats(multiplier).alias("_bound"))
    return rates.crossJoin(F.broadcast(stats)).where(F.col(value) >= F.col("_bound")).drop("_bound")


def spikes_percentile(
    rates: DataFrame,
    percentile: float = 95,
    value: str = RATIO,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Groups with value >= the percentile cutoff (see :func:`percentile_cutoff`)."""
    stats = rates.agg(percentile_cutoff(value, percentile, approximate, accuracy).alias("_cut"))
    return rates.crossJoin(F.broadcast(stats)).where(F.col(value) >= F.col("_cut")).drop("_cut")


def detect_spikes(
    rates: DataFrame,
    threshold: float = 0.85,
    multiplier: float = 2.5,
    percentile: float = 95,
    value: str = RATIO,
    approximate: bool = False,
) -> DataFrame:
    """All three detectors in one pass: (detector, <input columns>).

    The bounds come from one aggregate over ``rates``; the table is then read
    once more and each row is emitted once per detector that keeps it. Spark
    reuses the exchange that produces ``rates`` for both reads, so its source
    is scanned once.
    """
    stats = rates.agg(
        *_stddev_bound(value, multiplier),
        percentile_cutoff(value, percentile, approximate).alias("_cut"),
    ).select(_bound_from_stats(multiplier).alias("_bound"), "_cut")
    v = F.col(value)
    labels = F.array(
        F.when(v >= F.lit(threshold), F.lit("threshold")),
        F.when(v >= F.col("_bound"), F.lit("stddev")),
        F.when(v >= F.col("_cut"), F.lit("percentile")),
    )
    return (
        rates.crossJoin(F.broadcast(stats))
        .select(F.explode(labels).alias("detector"), *[F.col(f"`{c}`") for c in rates.columns])
        .where(F.col("detector").isNotNull())
    )


def bucket_spikes(
    timeline: DataFrame,
    key: str = "region",
    multiplier: float = 2.5,
    count_col: str = "failed_count",
) -> DataFrame:
    """Buckets whose count reaches the key's own mean + multiplier * stddev.

    Statistics are per key over its non-empty buckets, computed with window
    aggregates partitioned by the key, so no join and no broadcast of a table
    that grows with the number of keys. A key with one bucket, or all counts
    equal, has that count as its bound. Output: (key, bucket_start,
    failed_count, bound).
    """
    w = Window.partitionBy(key)
    c = F.col(count_col)
    bound = F.when(
        (F.count(c).over(w) <= 1) | (F.min(c).over(w) == F.max(c).over(w)),
        F.min(c).over(w).cast("double"),
    ).otherwise(F.avg(c).over(w) + F.lit(multiplier) * F.stddev_samp(c).over(w))
    return (
        timeline.select(key, "bucket_start", count_col)
        .withColumn("bound", bound)
        .where(c >= F.col("bound"))
    )


def spike_windows(spikes: DataFrame, key: str = "region", minutes: int = 60) -> DataFrame:
    """Merge flagged buckets that follow each other into windows.

    ``spikes`` holds (key, bucket_start, failed_count, ...) rows of
    ``minutes``-wide buckets. Consecutive buckets of a key (each starting
    where the previous ends) form one window: (key, window_start,
    window_end, buckets, failed_rows), window_end exclusive. Buckets minus
    their position in the key's order is constant along a run, which labels
    the run without a self-join.
    """
    width = minutes * 60
    w = Window.partitionBy(key).orderBy("bucket_start")
    slot = F.floor(F.unix_seconds(F.col("bucket_start")) / F.lit(width))
    runs = spikes.select(key, "bucket_start", "failed_count").withColumn(
        "_run", slot - F.row_number().over(w)
    )
    return (
        runs.groupBy(key, "_run")
        .agg(
            F.min("bucket_start").alias("window_start"),
            F.max("bucket_start").alias("_last"),
            F.count(F.lit(1)).alias("buckets"),
            F.sum("failed_count").alias("failed_rows"),
        )
        .select(
            key,
            "window_start",
            F.timestamp_seconds(F.unix_seconds(F.col("_last")) + F.lit(width)).alias("window_end"),
            "buckets",
            "failed_rows",
        )
    )
