"""What site users do: their visits, and how far they get towards a purchase.

``events`` has event_id, ts, user_id and event_type. Times without a zone are
compared as they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PURCHASE = "purchase"
SECOND = 1_000_000


def _micros() -> Column:
    """Microseconds of ``ts`` since 1970, whatever the session's time zone."""
    since = "cast(ts as timestamp_ntz) - timestamp_ntz'1970-01-01 00:00:00'"
    return F.expr(f"cast(cast(cast({since} as interval second) as decimal(20, 6)) * {SECOND} as bigint)")


def sessions(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """(user_id, session_start, session_end, events, purchases) of each visit.

    A visit ends when nothing happens for ``idle_minutes``. Rows without a user
    or a time are left out; an event_id counts once in a visit.

    All that a user does in a stretch of that length belongs to one visit, so
    only the first and last time of each stretch are put in order, and a very
    busy user's events are never gathered.
    """
    idle = idle_minutes * 60 * SECOND
    once = (
        events.where("user_id is not null and ts is not null")
        .withColumn("at", _micros())
        .groupBy("user_id", F.floor(F.col("at") / idle).alias("stretch"), "event_id")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max(F.coalesce(F.col("event_type") == PURCHASE, F.lit(False))).alias("bought"),
        )
    )
    stretches = once.groupBy("user_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("stretch")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) >= idle, F.lit(True))
    visits = stretches.withColumn("begins", F.when(begins, F.col("first"))).select(
        "user_id", "stretch", F.last("begins", ignorenulls=True).over(order).alias("visit")
    )
    return (
        once.join(visits, ["user_id", "stretch"])
        .groupBy("user_id", "visit", "event_id")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("bought").alias("bought"))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.count("event_id").alias("events"),
            F.count_if(F.col("bought") & F.col("event_id").isNotNull()).alias("purchases"),
        )
        .drop("visit")
    )


def funnel(events: DataFrame, within_hours: int = 24) -> DataFrame:
    """(user_id, steps_reached, purchased_at): the way from a view over a click to a purchase.

    Each step must come later than the one before, the last at most
    ``within_hours`` after the view. ``purchased_at`` is the first purchase
    that completes all three. Users without a view have reached no step.

    The latest view before a step is the best one to start from, so a running
    maximum finds it. Events are grouped by user and stretch of time, and seen
    by the next stretch as long as they can matter there.
    """
    reach = within_hours * 3600 * SECOND
    width = 10 * reach
    users = events.where("user_id is not null")
    steps = (
        users.where(F.col("ts").isNotNull() & F.col("event_type").isin("view", "click", PURCHASE))
        .select("user_id", "event_type", "ts", _micros().alias("at"))
        .distinct()
    )
    home = F.floor(F.col("at") / width)
    seen = steps.withColumn("home", home).withColumn(
        "stretch", F.explode(F.array_distinct(F.array(home, F.floor((F.col("at") + reach) / width))))
    )
    earlier = Window.partitionBy("user_id", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    is_click, is_purchase = F.col("event_type") == "click", F.col("event_type") == PURCHASE
    viewed = seen.withColumn("view", F.max(F.when(F.col("event_type") == "view", F.col("at"))).over(earlier))
    clicked = viewed.withColumn("start", F.max(F.when(is_click, F.col("view"))).over(earlier))
    judged = clicked.where("home = stretch").select(
        "user_id",
        F.when(is_purchase & (F.col("at") - F.col("start") <= reach), 3)
        .when(is_click & (F.col("at") - F.col("view") <= reach), 2)
        .when(F.col("event_type") == "view", 1)
        .otherwise(0)
        .alias("step"),
        "ts",
    )
    # Users of whom nothing is known but that they exist have a row as well.
    kind = events.schema["ts"].dataType
    known = users.select("user_id", F.lit(0), F.lit(None).cast(kind)).distinct()
    return (
        judged.union(known)
        .groupBy("user_id")
        .agg(F.max("step").alias("steps_reached"), F.min(F.when(F.col("step") == 3, F.col("ts"))).alias("purchased_at"))
    )
