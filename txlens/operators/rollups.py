"""Daily summaries that weeks and months are computed from.

Buyers and percentiles of a longer period cannot be added up from daily
figures. Each day therefore keeps two sketches per region, one of its buyers
and one of its amounts, and sketches can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.contract import AMOUNT, EVENT_TIME
from txlens.operators.buyers import utc_day

# Buyers within about 0.8% and amounts within about 0.3% of their rank, one standard deviation.
BUYER_SKETCH = 14
AMOUNT_SKETCH = 2000
PERIODS = ("day", "week", "month")
SUMMARY_SCHEMA = "region string, transactions bigint, buyers binary, amounts binary, day date"


def summarise_days(valid: DataFrame) -> DataFrame:
    """One row per region and UTC day: its transactions, and sketches of its buyers and amounts."""
    return (
        valid.where(F.col(EVENT_TIME).isNotNull())
        .groupBy("region", utc_day().alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("user_id", BUYER_SKETCH).alias("buyers"),
            F.kll_sketch_agg_double(AMOUNT, AMOUNT_SKETCH).alias("amounts"),
        )
        .select("region", "transactions", "buyers", "amounts", "day")
    )


def store_days(valid: DataFrame, folder: str) -> None:
    """Store the summaries of the days in ``valid``, and replace those already there.

    To correct a day after late rows, pass all purchases of that day.
    """
    writer = summarise_days(valid).repartition("day").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def report_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, buyers, median and 95th percentile per region and day, week and month, from stored summaries."""
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(folder)
    starts = F.explode(
        F.array(*(F.struct(F.lit(period).alias("period"), F.trunc("day", period).alias("start")) for period in PERIODS[1:]),
                F.struct(F.lit(PERIODS[0]).alias("period"), F.col("day").alias("start")))
    )
    merged = (
        days.withColumn("at", starts)
        .groupBy("region", F.col("at.period").alias("period"), F.col("at.start").alias("period_start"))
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
            F.kll_merge_agg_double("amounts", AMOUNT_SKETCH).alias("amounts"),
        )
    )
    shares = {"median_amount": 0.5, "p95_amount": 0.95}
    found = (F.kll_sketch_get_quantile_double("amounts", F.lit(share)).alias(name) for name, share in shares.items())
    return merged.select("region", "period", "period_start", "transactions", "buyers", *found)
