"""Alerts while payment failures of a region stay high.

Each micro-batch adds to the counts of its hours, closes the hours that no row
can reach any more, and carries each region's run of high hours on. What it
carries is written with its alerts as one partition (``batch_id=N``), so a
micro-batch that is run again after a failure starts from the same state and
replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txlens.contract import EVENT_TIME
from txlens.functions.ratios import half_up_ratio
from txlens.functions.rules import is_failed, is_valid
from txlens.operators.timeline import bucket_start
from txlens.streaming.drops import BATCH, _flag_late, _run, _write_partition

HOUR = 3_600_000_000
# kind is 'open' for the counts of an hour that is not closed, 'run' for the high
# hours a region has come from, 'alert' for an alert that began, grew or ended,
# and 'all' for the largest event time so far.
STATE_SCHEMA = (
    "kind string, region string, started_at timestamp, hours bigint, rows bigint, failed_count bigint, "
    "raised_at timestamp, ended_at timestamp, newly_raised boolean, high_water bigint, batch_id bigint"
)


def alert_outages(
    drops: DataFrame,
    root: str,
    checkpoint: str,
    min_ratio: float = 0.85,
    min_hours: int = 2,
    delay_hours: float = 6.0,
    until_done: bool = True,
) -> StreamingQuery:
    """Raise an alert when a region's failure ratio is high for ``min_hours`` hours in a row, and close it after.

    Hours count once closed, when the largest event time is ``delay_hours``
    past their end; later rows are discarded. Hours without valid rows neither
    extend nor end an alert. ``newly_raised`` marks the one row in which an
    alert is first reported.
    """
    delay = int(delay_hours * HOUR)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream's own session, whose few shuffle partitions suit the few rows of the state.
        spark = batch.sparkSession
        state = spark.createDataFrame([], STATE_SCHEMA)
        if batch_id > 0:
            state = spark.read.schema(STATE_SCHEMA).parquet(f"{root}/{BATCH}={batch_id - 1}")
        carried = state.where("kind = 'all'").select("high_water").first()
        before = carried["high_water"] if carried else None
        batch, hours = batch.persist(), state
        try:
            newest = batch.agg(F.unix_micros(F.max(EVENT_TIME))).first()[0]
            high_water = max((time for time in (before, newest) if time is not None), default=None)
            prior = spark.range(1).select(F.timestamp_micros(F.lit(before).cast("bigint")).alias("_prior"))
            kept = _flag_late(batch, prior, delay_hours).where(~F.col("_late") & is_valid() & F.col(EVENT_TIME).isNotNull())
            fresh = kept.groupBy("region", bucket_start(EVENT_TIME, 60).alias("started_at")).agg(
                F.count("*").alias("rows"), F.count_if(is_failed()).alias("failed_count")
            )
            hours = (
                state.where("kind = 'open'")
                .select(fresh.columns)
                .union(fresh)
                .groupBy("region", "started_at")
                .agg(F.sum("rows").alias("rows"), F.sum("failed_count").alias("failed_count"))
                .persist()
            )
            closed = F.unix_micros("started_at") + HOUR <= F.lit(None if high_water is None else high_water - delay)
            closed = F.coalesce(closed, F.lit(False))
            runs = _extend_runs(state.where("kind = 'run'"), hours.where(closed), min_ratio, min_hours)
            carried_on = F.when(F.col("ended_at").isNull(), "run")
            reported = F.when(F.col("changed") & (F.col("hours") >= min_hours), "alert")
            newest_time = spark.range(1).select(
                F.lit("all").alias("kind"), F.lit(high_water).cast("bigint").alias("high_water")
            )
            rows = (
                _shaped(hours.where(~closed).withColumn("kind", F.lit("open")))
                .union(_shaped(runs.withColumn("kind", F.explode(F.array_compact(F.array(carried_on, reported))))))
                .union(_shaped(newest_time))
            )
            _write_partition(rows.withColumn(BATCH, F.lit(batch_id)), root, [BATCH], files=1)
        finally:
            batch.unpersist()
            hours.unpersist()

    return _run(drops, drops.writeStream.foreachBatch(write_batch), checkpoint, until_done)


def _extend_runs(runs: DataFrame, closed: DataFrame, min_ratio: float, min_hours: int) -> DataFrame:
    """Runs of high hours, from those carried over and the hours just closed.

    A region has one carried run at most, and as many hours as the micro-batch closed.
    """
    end = F.timestamp_micros(F.unix_micros("started_at") + HOUR)
    judged = closed.withColumn("ratio", half_up_ratio("failed_count", "rows")).select(
        "region",
        "started_at",
        (F.col("ratio") >= min_ratio).cast("bigint").alias("hours"),
        "failed_count",
        F.lit(None).cast("timestamp").alias("raised_at"),
        end.alias("end"),
    )
    carried = runs.select("region", "started_at", "hours", "failed_count", "raised_at", F.lit(None).cast("timestamp").alias("end"))
    in_order = Window.partitionBy("region").orderBy("started_at")
    # Each hour that is not high begins a new run, and ends the one before.
    marked = carried.union(judged).withColumn("run", F.count_if(F.col("hours") == 0).over(in_order))
    so_far = F.sum("hours").over(Window.partitionBy("region", "run").orderBy("started_at"))
    high = F.col("hours") > 0
    found = (
        marked.withColumn("so_far", so_far)
        .groupBy("region", "run")
        .agg(
            F.min(F.when(high, F.col("started_at"))).alias("started_at"),
            F.min(F.when(~high, F.col("started_at"))).alias("low_hour"),
            F.coalesce(F.max("raised_at"), F.min(F.when(high & (F.col("so_far") == min_hours), F.col("end")))).alias("raised_at"),
            F.max("raised_at").isNull().alias("newly_raised"),
            F.count_if(high & F.col("end").isNotNull()).alias("grown"),
            F.sum(F.when(high, F.col("failed_count"))).alias("failed_count"),
            F.sum("hours").alias("hours"),
        )
        .withColumn("ended_at", F.lead("low_hour").over(Window.partitionBy("region").orderBy("run")))
    )
    return found.where("hours > 0").withColumn("changed", (F.col("grown") > 0) | F.col("ended_at").isNotNull())


def _shaped(rows: DataFrame) -> DataFrame:
    """The state's columns in order, NULL where ``rows`` has none."""
    fields = [field for field in T.StructType.fromDDL(STATE_SCHEMA) if field.name != BATCH]
    return rows.select(
        *((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields)
    )


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row per alert as it stands now: region, started_at, raised_at, ended_at and failed_count."""
    latest = F.max_by(F.struct("raised_at", "ended_at", "failed_count"), BATCH)
    alerts = spark.read.schema(STATE_SCHEMA).parquet(root).where("kind = 'alert'")
    return alerts.groupBy("region", "started_at").agg(latest.alias("now")).select("region", "started_at", "now.*")
