"""Matching records of the same purchase in feeds that stamp different times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.contract import EVENT_TIME
from txlens.operators.quality import cents

MATCH_KEYS = ("user_id", "product_id", "_cents")
# Groups span this many tolerances, so that few records fall into two of them.
GROUP_TOLERANCES = 10


def nearest_matches(rows: DataFrame, reference: DataFrame, within_hours: int = 24) -> DataFrame:
    """``rows`` with the time of the nearest matching reference record and its distance in seconds.

    A record matches when buyer, product and cents are equal and the times are
    at most ``within_hours`` apart; of two equally near the earlier is taken.
    ``matched_datetime`` and ``seconds_apart`` are NULL without a match, and
    for rows with a NULL among these columns.

    Both sides are laid in one order of time per purchase, where the nearest
    records are the last one before a row and the first one after it. Purchases
    are also cut into stretches of time, so no group grows with the history.
    """
    reach = within_hours * 3_600_000_000
    width = GROUP_TOLERANCES * reach
    moment = F.unix_micros(EVENT_TIME)
    columns = rows.columns
    keyed = rows.withColumn("_cents", cents()).withColumn("_at", moment)
    complete = F.col("_at").isNotNull()
    for key in MATCH_KEYS:
        complete = complete & F.col(key).isNotNull()
    times = (
        reference.withColumn("_cents", cents())
        .withColumn("_at", moment)
        .where(complete)
        .select(*(F.col(key).cast("bigint").alias(key) for key in MATCH_KEYS), "_at")
        .distinct()
    )
    stretches = F.array_distinct(F.array(F.floor((F.col("_at") - reach) / width), F.floor((F.col("_at") + reach) / width)))
    times = times.withColumn("_stretch", F.explode(stretches)).withColumn("_time", F.col("_at"))
    asked = keyed.where(complete).withColumn("_stretch", F.floor(F.col("_at") / width))
    laid = asked.withColumn("_asked", F.lit(True)).unionByName(times, allowMissingColumns=True)
    purchase = Window.partitionBy(*MATCH_KEYS, "_stretch")
    before = F.last("_time", ignorenulls=True).over(purchase.orderBy(F.asc("_at"), F.asc_nulls_first("_asked")))
    after = F.last("_time", ignorenulls=True).over(purchase.orderBy(F.desc("_at"), F.asc_nulls_first("_asked")))
    found = laid.withColumn("_before", before).withColumn("_after", after).where("_asked")
    earlier = F.col("_after").isNull() | (F.col("_at") - F.col("_before") <= F.col("_after") - F.col("_at"))
    nearest = F.when(earlier & F.col("_before").isNotNull(), F.col("_before")).otherwise(F.col("_after"))
    apart = nearest - F.col("_at")
    near = F.abs(apart) <= reach
    matched = found.select(
        *columns,
        F.when(near, F.timestamp_micros(nearest)).alias("matched_datetime"),
        F.when(near, apart / 1e6).alias("seconds_apart"),
    )
    unmatched = keyed.where(~complete).select(
        *columns, F.lit(None).cast("timestamp").alias("matched_datetime"), F.lit(None).cast("double").alias("seconds_apart")
    )
    return matched.unionByName(unmatched)
