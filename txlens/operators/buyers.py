"""What buyers do over time: coming back, paying again after a failure, and buying products together.

Callers pass valid rows (see :func:`txlens.operators.quality.valid_rows`).
Days and months are UTC, whatever the session's time zone. Rows without a
buyer, a time or, where products matter, a product are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.contract import AMOUNT, EVENT_TIME, STATUS, SUCCESS_STATUS
from txlens.functions.ratios import half_up_ratio
from txlens.functions.rules import is_failed
from txlens.session import shared_folder

DAY_SECONDS = 86_400


def utc_day(time_col: str = EVENT_TIME) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time_col) / DAY_SECONDS).cast("int"))


def retention(valid: DataFrame) -> DataFrame:
    """(cohort_month, months_since, buyers, retention) of successful purchases.

    A buyer belongs to the month of their first purchase. One shuffle brings
    each buyer's different months together, at most one entry per month of
    the table's time span; the rest works on one row per cohort and month.
    """
    bought = valid.where((F.col(STATUS) == SUCCESS_STATUS) & F.col("user_id").isNotNull() & F.col(EVENT_TIME).isNotNull())
    months = bought.groupBy("user_id").agg(F.collect_set(F.trunc(utc_day(), "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count("*").alias("buyers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.col("buyers") / size)


def payment_recovery(valid: DataFrame, within_days: int = 7) -> DataFrame:
    """Per region: failed payments, how many were made good, and the amount lost.

    A failed payment is made good when its buyer pays for the same product
    later, by at most ``within_days``. Purchases are grouped by buyer, product
    and a stretch of that many days, and successes also count in the stretch
    before theirs, so a group never holds more than two stretches, however
    long the history of a busy buyer is.
    """
    span = within_days * DAY_SECONDS * 1_000_000
    moment = F.unix_micros(EVENT_TIME)
    start = moment - F.pmod(moment, F.lit(span))
    stretches = F.when(is_failed(), F.array(start)).otherwise(F.array(start, start - span))
    payments = valid.where(
        (is_failed() | (F.col(STATUS) == SUCCESS_STATUS))
        & F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col(EVENT_TIME).isNotNull()
    ).select(
        "user_id",
        "product_id",
        "region",
        AMOUNT,
        is_failed().alias("failed"),
        moment.alias("moment"),
        F.explode(stretches).alias("stretch"),
    )
    # From the latest payment back: the frame holds what came strictly later.
    later = (
        Window.partitionBy("user_id", "product_id", "stretch")
        .orderBy(F.col("moment").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    paid = F.min(F.when(~F.col("failed"), F.col("moment"))).over(later)
    judged = payments.withColumn("recovered", F.coalesce(paid - F.col("moment") <= span, F.lit(False))).where("failed")
    return (
        judged.groupBy("region")
        .agg(
            F.count("*").alias("failed_payments"),
            F.count_if("recovered").alias("recovered_payments"),
            F.coalesce(F.sum(F.when(~F.col("recovered"), F.col(AMOUNT))), F.lit(0.0)).alias("lost_amount"),
        )
        .select(
            "region",
            "failed_payments",
            "recovered_payments",
            half_up_ratio("recovered_payments", "failed_payments").alias("recovery_ratio"),
            "lost_amount",
        )
    )


def bought_together(valid: DataFrame, min_baskets: int = 2) -> DataFrame:
    """(product_a, product_b, baskets, lift) of products that share at least ``min_baskets`` baskets.

    A basket is what one buyer successfully buys on one UTC day. Lift is the
    number of shared baskets over the number that chance would give. Products
    in fewer than ``min_baskets`` baskets cannot be in such a pair and leave
    before baskets are paired up.
    """
    items = (
        valid.where(
            (F.col(STATUS) == SUCCESS_STATUS)
            & F.col("user_id").isNotNull()
            & F.col("product_id").isNotNull()
            & F.col(EVENT_TIME).isNotNull()
        )
        .select("user_id", utc_day().alias("day"), "product_id")
        .distinct()
    )
    all_baskets = items.select("user_id", "day").distinct().agg(F.count("*").alias("all_baskets"))
    sold = items.groupBy("product_id").agg(F.count("*").alias("sold")).where(F.col("sold") >= min_baskets)
    common = items.join(sold, "product_id")
    left = common.select("user_id", "day", F.col("product_id").alias("product_a"), F.col("sold").alias("sold_a"))
    right = common.select("user_id", "day", F.col("product_id").alias("product_b"), F.col("sold").alias("sold_b"))
    pairs = (
        left.join(right, ["user_id", "day"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b", "sold_a", "sold_b")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    by_chance = F.col("sold_a").cast("double") * F.col("sold_b")
    return pairs.crossJoin(all_baskets).select(
        "product_a", "product_b", "baskets", (F.col("baskets").cast("double") * F.col("all_baskets") / by_chance).alias("lift")
    )


def segments(valid: DataFrame) -> DataFrame:
    """Recency, frequency and spend of each buyer, each with a score from 1 to 5.

    Counts successful purchases, exact repeats once. A score is five times the
    share of buyers who do at most as well, rounded up.
    """
    bought = valid.where((F.col(STATUS) == SUCCESS_STATUS) & F.col("user_id").isNotNull() & F.col(EVENT_TIME).isNotNull())
    shared_folder(valid.sparkSession)  # makes sure a checkpoint folder is set
    scored = (
        bought.distinct()
        .groupBy("user_id")
        .agg(
            F.max(EVENT_TIME).alias("last_purchase"),
            F.count("*").alias("purchases"),
            F.round(F.sum(AMOUNT), 2).alias("spent"),
        )
        .checkpoint()
    )
    scores = {"last_purchase": "recency_score", "purchases": "frequency_score", "spent": "spend_score"}
    for value, score in scores.items():
        shares = share_at_most(scored, value).select(value, F.ceil(F.col("share") * 5).cast("int").alias(score))
        scored = scored.join(shares, value)
    return scored.select("user_id", *scores, *scores.values())


def share_at_most(rows: DataFrame, column: str) -> DataFrame:
    """(column, share) for each different value: the share of rows with at most this value, as a decimal.

    Values are sorted over all tasks. Each part counts its own, and only the
    sizes of the parts are added up in one place.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("_rows"))
    # Kept, so that every later step sees the same parts.
    parts = counts.repartitionByRange(column).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = parts.groupBy("_part").agg(F.sum("_rows").alias("_size"))
    in_order = Window.orderBy("_part")
    sizes = sizes.select("_part", (F.sum("_size").over(in_order) - F.col("_size")).alias("_before"))
    total = rows.count()
    own = F.sum("_rows").over(Window.partitionBy("_part").orderBy(column))
    exact = (F.col("_before") + own).cast("decimal(20,0)")
    return parts.join(F.broadcast(sizes), "_part").select(column, (exact / F.lit(max(total, 1)).cast("decimal(17,0)")).alias("share"))


def impossible_travel(valid: DataFrame, within_minutes: int = 60) -> DataFrame:
    """Rows of buyers who were in another city at most ``within_minutes`` before or after, with ``other_cities``.

    Each buyer's first and last time per city and stretch of that length tell
    all that rows nearby need to know, so purchases are never paired up. Rows
    without a buyer, time or city are left out.
    """
    reach = within_minutes * 60_000_000
    rows = valid.where(F.col("user_id").isNotNull() & F.col(EVENT_TIME).isNotNull() & F.col("city").isNotNull())
    timed = rows.withColumn("_at", F.unix_micros(EVENT_TIME)).withColumn("_stretch", F.floor(F.col("_at") / reach))
    seen = timed.groupBy("user_id", "_stretch", "city").agg(F.min("_at").alias("first"), F.max("_at").alias("last"))
    # What happened in a stretch matters in those beside it as well.
    nearby = (
        seen.select("user_id", F.explode(F.array(*(F.col("_stretch") + by for by in (-1, 0, 1)))).alias("_stretch"), "city", "first", "last")
        .groupBy("user_id", "_stretch", "city")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("times"))
        .groupBy("user_id", "_stretch")
        .agg(F.collect_list(F.struct("city", "times")).alias("_cities"))
        .where(F.size("_cities") > 1)
    )

    def near(city: Column) -> Column:
        return (city["city"] != F.col("city")) & F.exists(
            city["times"], lambda time: (time["first"] <= F.col("_at") + reach) & (time["last"] >= F.col("_at") - reach)
        )

    others = F.size(F.filter("_cities", near)).cast("bigint")
    return (
        timed.join(nearby, ["user_id", "_stretch"])
        .withColumn("other_cities", others)
        .where("other_cities > 0")
        .select(*valid.columns, "other_cities")
    )
