"""What payment outages cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.contract import AMOUNT, EVENT_TIME, STATUS, SUCCESS_STATUS
from txlens.functions.rules import is_failed
from txlens.operators.timeline import bucket_start


def outage_impact(outages: DataFrame, valid: DataFrame, partner_valid: DataFrame) -> DataFrame:
    """Transactions, sales and failures during each outage, in the export and at the partner.

    ``outages`` has region, window_start and window_end, which lie on full
    hours. Both feeds are first summed by region and hour, so the join meets
    one row for each hour of an outage, however long it is and however many
    payments it has. NULL is a region of its own.
    """
    amount = F.col(AMOUNT).cast("double")
    measures = {
        "transactions": F.count("*"),
        "failed_transactions": F.count_if(is_failed()),
        "completed_sales": F.sum(F.when(F.col(STATUS) == SUCCESS_STATUS, amount)),
        "failed_amount": F.sum(F.when(is_failed(), amount)),
    }
    partner_measures = {
        "partner_transactions": F.count("*"),
        "partner_failed_transactions": F.count_if(is_failed()),
    }
    hours = outages.select(
        "region",
        F.col("window_start").alias("outage_start"),
        F.col("window_end").alias("outage_end"),
        F.explode(F.expr("sequence(window_start, window_end - interval 1 hour, interval 1 hour)")).alias("hour"),
    )
    sums = {name: "double" if name.endswith(("sales", "amount")) else "bigint" for name in [*measures, *partner_measures]}
    joined = hours
    for rows, wanted in ((valid, measures), (partner_valid, partner_measures)):
        hourly = (
            rows.where(F.col(EVENT_TIME).isNotNull())
            .groupBy(F.col("region").alias("_region"), bucket_start(EVENT_TIME, 60).alias("_hour"))
            .agg(*(measure.alias(name) for name, measure in wanted.items()))
        )
        same = F.col("region").eqNullSafe(F.col("_region")) & (F.col("hour") == F.col("_hour"))
        joined = joined.join(hourly, same, "left").drop("_region", "_hour")
    return joined.groupBy("region", "outage_start", "outage_end").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in sums.items())
    )
