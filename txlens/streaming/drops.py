"""Streaming jobs over drops of transactions landing as files.

A drop is one file holding rows of the transaction contract plus ``drop_id``
and ``landed_at``; a file may also hold several whole drops that follow each
other. The file source reads landed files oldest first,
``drops_per_batch`` files per micro-batch, and records its progress in the
checkpoint, so a restart resumes with the first unfinished micro-batch.

Three kinds of job:

- Ingest is a plain Parquet file sink partitioned by outcome; the sink's own
  log makes each micro-batch's output appear exactly once.
- Running totals (sales, failure rate, status share, top products) are
  Structured Streaming aggregations. Their state lives in the state store and
  is checkpointed; each micro-batch's result is written as a
  versioned snapshot, and the latest snapshot is the current answer.
- Per-drop jobs (accounting; late rows, late share and failure buckets)
  run in ``foreachBatch``. Each micro-batch writes its own partition
  (``batch_id=N``) with dynamic overwrite, so a micro-batch replayed after a
  failure replaces its earlier partial output instead of adding to it. The
  lateness outputs come from one GROUPING SETS aggregation per micro-batch.

Lateness follows drop order: before drop d, W is the largest event time of
all rows of earlier drops minus the allowed delay; rows of d at or before W
are late. The running maximum is kept as one row per micro-batch, and drops
inside a micro-batch are ordered by (landed_at, drop_id), so the result does
not depend on how many drops a micro-batch holds.
"""

from __future__ import annotations


from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txlens.contract import AMOUNT, CONTRACT_COLUMNS, CONTRACT_SCHEMA, EVENT_TIME, STATUS
from txlens.functions.rules import is_failed, is_valid, outcome, valid_filter
from txlens.operators import measures
from txlens.operators.timeline import bucket_start

DROP_KEYS = ("drop_id", "landed_at")

DROP_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
    + CONTRACT_SCHEMA.fields
)

BATCH = "batch_id"


def read_drops(spark: SparkSession, landing: str, drops_per_batch: int = 1, max_file_age: str = "36500d") -> DataFrame:
    """Streaming DataFrame of the drop files under ``landing``, oldest first.

    Files of any age are read. A shorter ``max_file_age`` drops files that are
    that much older than the newest one, and in turn keeps the checkpoint's
    list of seen files short; use it only where no drop can come late.
    """
    return (
        spark.readStream.schema(DROP_SCHEMA)
        .option("maxFilesPerTrigger", drops_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", max_file_age)
        .parquet(landing)
    )


def _write_partition(df: DataFrame, path: str, partition_by: list[str], files: int | None = None) -> None:
    """Write ``df`` into its own partitions under ``path``, replacing them.

    ``files`` caps the number of files, for small per-micro-batch summaries
    that would otherwise be one tiny file per shuffle partition.
    """
    if files is not None:
        df = df.coalesce(files)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


# Partitions of each micro-batch's shuffles and of the aggregation state.
# Every shuffle here carries partial aggregates (one row per key and task)
# over few keys (regions, statuses, drops, products), so a handful suffices
# whatever the data volume. Spark keeps the value in the checkpoint, so a
# restarted query keeps its state layout.
STREAM_PARTITIONS = 8
# Settings for state that grows with the input: on disk, with a set share of memory.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


def _run(
    source: DataFrame,
    writer,
    checkpoint: str,
    until_done: bool,
    partitions: int = STREAM_PARTITIONS,
    state: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start ``writer`` (built on ``source``) with its checkpoint; with
    ``until_done`` process everything available, then stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="10 seconds")
    spark = source.sparkSession
    settings = {"spark.sql.shuffle.partitions": str(partitions)} | (state or {})
    previous = {key: spark.conf.get(key, None) for key in settings}
    # The query copies the session's settings when it starts, so the values
    # apply to this query only and the session's own are restored at once.
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if until_done:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- ingest ----


def ingest_drops(drops: DataFrame, output: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Validate each row and append it to ``output/outcome=curated|rejected``.

    Rows keep drop_id, landed_at and the eight contract columns. The
    Parquet file sink records each micro-batch's files in its own log under
    ``output``, and a replayed micro-batch is not written twice, so across
    stops and restarts every row lands exactly once. Read the output through
    :func:`read_ingested` (or ``spark.read.parquet(output)``), which honours
    that log.
    """
    marked = drops.select(*DROP_KEYS, *CONTRACT_COLUMNS, outcome().alias("outcome"))
    writer = marked.writeStream.format("parquet").option("path", output).partitionBy("outcome").outputMode("append")
    return _run(drops, writer, checkpoint, until_done)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """All rows written by :func:`ingest_drops`, with their outcome."""
    return spark.read.parquet(output).select(*DROP_KEYS, *CONTRACT_COLUMNS, "outcome")


# --------------------------------------------------------------- ledger ----


def keep_ledger(
    drops: DataFrame, output: str, checkpoint: str, until_done: bool = True, partitions: int = 32
) -> StreamingQuery:
    """Add each valid purchase to the ledger under ``output`` when it first arrives.

    Rows equal in all eight contract columns are one purchase, however much
    later they come again, so the state keeps every purchase and grows with
    the ledger; it lies on disk, in RocksDB. The drop named with a purchase is
    its first by (landed_at, drop_id) in the micro-batch that brought it, so
    the ledger does not depend on how many drops a micro-batch holds.

    Micro-batches are told apart by the time at which they began, which the
    checkpoint keeps for one that is run again.
    """
    arrival = F.struct("taken_at", "landed_at", "drop_id")
    purchases = (
        drops.where(valid_filter())
        .withColumn("taken_at", F.current_timestamp())
        .groupBy(*CONTRACT_COLUMNS)
        .agg(F.min(arrival).alias("first"))
    )
    # A purchase that comes again is updated too, but keeps the time of its first micro-batch.
    new = purchases.where(F.col("first.taken_at") == F.current_timestamp())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_snapshot(batch.select(*CONTRACT_COLUMNS, *(f"first.{key}" for key in DROP_KEYS)), output, batch_id)

    writer = new.writeStream.outputMode("update").foreachBatch(write_batch)
    return _run(drops, writer, checkpoint, until_done, partitions, LARGE_STATE)


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """The ledger as written by :func:`keep_ledger`, one row per purchase."""
    return spark.read.parquet(output).select(*CONTRACT_COLUMNS, *DROP_KEYS)


# ----------------------------------------------------------- accounting ----


def account_drops(drops: DataFrame, output: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Per drop: rows, curated and rejected, written as each drop lands."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid = is_valid()
        counts = batch.groupBy(*DROP_KEYS).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(valid).alias("curated"),
            F.count_if(~valid).alias("rejected"),
        )
        # One row per drop file of the micro-batch: one output file.
        _write_partition(counts.withColumn(BATCH, F.lit(batch_id)), output, [BATCH], files=1)

    return _run(drops, drops.writeStream.foreachBatch(write_batch), checkpoint, until_done)


def read_accounting(spark: SparkSession, output: str) -> DataFrame:
    """One row per drop_id: its first landing time and summed counts.

    A drop_id delivered as more than one file (landed at different times)
    is counted over all its files.
    """
    schema = "drop_id bigint, landed_at timestamp, rows bigint, curated bigint, rejected bigint, batch_id bigint"
    return (
        spark.read.schema(schema)
        .parquet(output)
        .groupBy("drop_id")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.sum("rows").alias("rows"),
            F.sum("curated").alias("curated"),
            F.sum("rejected").alias("rejected"),
        )
    )


# -------------------------------------------------------------- lateness ----

# One summary table per lateness job: each micro-batch writes, from a single
# GROUPING SETS aggregation, rows of four kinds:
#   'bucket'  failed_count of valid, on-time, Failed rows per key and bucket
#   'drop'    late_rows and oldest late time per drop file (0 included)
#   'key'     rows and late_rows per key
#   'all'     high_water: the largest event time seen so far, this batch included
SUMMARY_SCHEMA = (
    "kind string, key string, bucket_start timestamp, drop_id bigint, landed_at timestamp, "
    "failed_count bigint, rows bigint, late_rows bigint, oldest timestamp, high_water timestamp, batch_id bigint"
)


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(root)


def _flag_late(batch: DataFrame, prior: DataFrame | None, delay_hours: float) -> DataFrame:
    """Rows of a micro-batch with ``_late`` and ``_prior`` (the high-water
    mark before this micro-batch, NULL for the first)."""
    per_drop = batch.groupBy(*DROP_KEYS).agg(F.max(EVENT_TIME).alias("_drop_max"))
    # Drops of one micro-batch are few (at most drops_per_batch), so this
    # ordered window over them is small.
    earlier = Window.orderBy("landed_at", "drop_id").rowsBetween(Window.unboundedPreceding, -1)
    per_drop = per_drop.withColumn("_earlier", F.max("_drop_max").over(earlier))
    if prior is None:
        prior = batch.sparkSession.range(1).select(F.lit(None).cast("timestamp").alias("_prior"))
    delay_micros = int(round(delay_hours * 3600 * 1_000_000))
    limit = F.greatest(F.col("_earlier"), F.col("_prior"))
    cutoffs = per_drop.crossJoin(F.broadcast(prior)).select(
        *[F.col(c).alias(f"_cut_{c}") for c in DROP_KEYS],
        F.timestamp_micros(F.unix_micros(limit) - F.lit(delay_micros)).alias("_w"),
    )
    same_drop = F.col("drop_id").eqNullSafe(F.col("_cut_drop_id")) & F.col("landed_at").eqNullSafe(
        F.col("_cut_landed_at")
    )
    return (
        batch.crossJoin(F.broadcast(prior))
        .join(F.broadcast(cutoffs), same_drop, "left")
        .withColumn("_late", F.coalesce(F.col(EVENT_TIME) <= F.col("_w"), F.lit(False)))
        .drop("_cut_drop_id", "_cut_landed_at", "_w")
    )


def _lateness_summary(flagged: DataFrame, key: str, minutes: int) -> DataFrame:
    counted = ~F.col("_late") & is_valid() & is_failed() & F.col(EVENT_TIME).isNotNull()
    late = F.col("_late")
    rows = flagged.withColumn("_bucket", F.when(counted, bucket_start(EVENT_TIME, minutes)))
    summary = rows.groupingSets([[key, "_bucket"], list(DROP_KEYS), [key], []], key, "_bucket", *DROP_KEYS).agg(
        F.grouping("_bucket").alias("_gb"),
        F.grouping("drop_id").alias("_gd"),
        F.grouping(key).alias("_gk"),
        F.count_if(counted).alias("failed_count"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.min(F.when(late, F.col(EVENT_TIME))).alias("oldest"),
        F.greatest(F.max(EVENT_TIME), F.max("_prior")).alias("high_water"),
    )
    kind = (
        F.when(F.col("_gb") == 0, F.lit("bucket"))
        .when(F.col("_gd") == 0, F.lit("drop"))
        .when(F.col("_gk") == 0, F.lit("key"))
        .otherwise(F.lit("all"))
    )
    return (
        summary.withColumn("kind", kind)
        # The bucket set also groups rows that were not counted (NULL bucket).
        .where((F.col("kind") != "bucket") | F.col("_bucket").isNotNull())
        .select(
            "kind",
            F.col(key).cast("string").alias("key"),
            F.col("_bucket").alias("bucket_start"),
            *DROP_KEYS,
            "failed_count",
            "rows",
            "late_rows",
            "oldest",
            "high_water",
        )
    )


def _carried_over(spark: SparkSession, prior: DataFrame | None) -> DataFrame:
    """The summary of a micro-batch without rows."""
    mark = prior if prior is not None else spark.range(1).select(F.lit(None).cast("timestamp").alias("_prior"))
    values = {"kind": F.lit("all"), "high_water": F.col("_prior")}
    fields = T.StructType.fromDDL(SUMMARY_SCHEMA).fields
    return mark.select(
        *(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields if f.name != BATCH)
    )


def track_lateness(
    drops: DataFrame,
    root: str,
    checkpoint: str,
    minutes: int = 60,
    delay_hours: float = 6.0,
    key: str = "region",
    until_done: bool = True,
) -> StreamingQuery:
    """Failure buckets that discard late rows, late rows per drop, late
    share per key, all from one pass over each micro-batch.

    Each micro-batch writes one ``batch_id=N`` partition of a summary table
    (see :data:`SUMMARY_SCHEMA`), replaced if the micro-batch is replayed.
    The next micro-batch reads the high-water row of batch N only, so a
    replay computes the same cutoffs.
    """
    spark = drops.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prior = None
        if batch_id > 0:
            previous = _read_or_none(spark, f"{root}/{BATCH}={batch_id - 1}", SUMMARY_SCHEMA)
            if previous is None:
                raise RuntimeError(f"lateness state of micro-batch {batch_id - 1} is missing under {root}")
            prior = previous.where(F.col("kind") == "all").select(F.col("high_water").alias("_prior"))
        batch = batch.persist()
        try:
            summary = _lateness_summary(_flag_late(batch, prior, delay_hours), key, minutes)
            if batch.isEmpty():
                # A drop without rows hands the high-water mark on unchanged.
                summary = _carried_over(spark, prior)
            # Rows per micro-batch: keys x buckets it touches, plus one per
            # drop file and per key; small, so one file.
            _write_partition(summary.withColumn(BATCH, F.lit(batch_id)), root, [BATCH], files=1)
        finally:
            batch.unpersist()

    return _run(drops, drops.writeStream.foreachBatch(write_batch), checkpoint, until_done)


def read_failure_buckets(spark: SparkSession, root: str, key: str = "region") -> DataFrame:
    """Current failed counts per key and bucket: the sum of all micro-batches."""
    return (
        _summary(spark, root)
        .where(F.col("kind") == "bucket")
        .groupBy(F.col("key").alias(key), "bucket_start")
        .agg(F.sum("failed_count").alias("failed_count"))
    )


def read_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per drop_id with late rows: first landing, late_rows, oldest."""
    return (
        _summary(spark, root)
        .where(F.col("kind") == "drop")
        .groupBy("drop_id")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.sum("late_rows").alias("late_rows"),
            F.min("oldest").alias("oldest"),
        )
        .where(F.col("late_rows") > 0)
    )


def read_late_share(spark: SparkSession, root: str, key: str = "region") -> DataFrame:
    """Per key over all drops so far: rows, late_rows and late_share."""
    return (
        _summary(spark, root)
        .where(F.col("kind") == "key")
        .groupBy(F.col("key").alias(key))
        .agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


# -------------------------------------------------------- running totals ----


def _write_snapshot(snapshot: DataFrame, output: str, batch_id: int) -> None:
    """Write a micro-batch's snapshot, replacing an earlier try. One without rows still stores its columns."""
    # No coalesce here: it is a narrow dependency, and would pull the
    # state store partitions of this micro-batch into a single task.
    snapshot.write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")


def _snapshot_writer(output: str, finish=None):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_snapshot(finish(batch) if finish is not None else batch, output, batch_id)

    return write_batch


def read_latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete snapshot written by a running-total job."""
    snaps = spark.read.parquet(output)
    # A scalar subquery on the partition column, so that only the newest snapshot's files are read.
    latest = snaps.agg(F.max(BATCH)).scalar()
    return snaps.where(F.col(BATCH) == latest).drop(BATCH)


def _running(
    aggregate: DataFrame, output: str, checkpoint: str, until_done: bool, finish=None, partitions: int = STREAM_PARTITIONS
):
    writer = aggregate.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(output, finish))
    return _run(aggregate, writer, checkpoint, until_done, partitions)


def running_sales_by_region(drops: DataFrame, output: str, checkpoint: str, until_done: bool = True):
    """Running total_sales per region of valid rows."""
    agg = measures.sales_by(drops.where(valid_filter()), "region")
    return _running(agg, output, checkpoint, until_done)


def running_failure_rate(drops: DataFrame, output: str, checkpoint: str, until_done: bool = True):
    """Running total and failed counts per region; ratio on each snapshot."""
    agg = (
        drops.where(valid_filter())
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(is_failed()).alias("failed_transactions"),
        )
    )

    def finish(snapshot: DataFrame) -> DataFrame:
        from txlens.functions.ratios import half_up_ratio

        return snapshot.withColumn("failed_ratio", half_up_ratio("failed_transactions", "total_transactions"))

    return _running(agg, output, checkpoint, until_done, finish)


def running_status_share(drops: DataFrame, output: str, checkpoint: str, until_done: bool = True):
    """Running rows per status of valid rows; share on each snapshot."""
    agg = drops.where(valid_filter()).groupBy(STATUS).agg(F.count(F.lit(1)).alias("transactions"))

    def finish(snapshot: DataFrame) -> DataFrame:
        # One row per status, so one group is small; the state is read once.
        total = F.sum("transactions").over(Window.partitionBy(F.lit(0)))
        return snapshot.select(STATUS, "transactions", (F.col("transactions") / total).alias("share"))

    return _running(agg, output, checkpoint, until_done, finish)


def running_top_products(
    drops: DataFrame, output: str, checkpoint: str, k: int = 10, until_done: bool = True, partitions: int = 32
):
    """Running units and revenue per product; the top ``k`` on each snapshot.

    The state holds one row per (product, category), which grows with the
    catalog, so it is spread over more state partitions than the
    per-region totals. Units and revenue only grow, so the new top ``k`` lies
    within the last one and the products that a micro-batch changed.
    """
    agg = (
        drops.where(valid_filter())
        .groupBy(*measures.PRODUCT_KEYS)
        .agg(F.count(F.lit(1)).alias("units_sold"), F.sum(AMOUNT).alias("revenue"))
    )

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        totals = changed
        if batch_id > 0:
            last = changed.sparkSession.read.schema(changed.schema).parquet(f"{output}/{BATCH}={batch_id - 1}")
            totals = (
                changed.union(last)
                .groupBy(*measures.PRODUCT_KEYS)
                .agg(F.max("units_sold").alias("units_sold"), F.max("revenue").alias("revenue"))
            )
        _write_snapshot(totals.orderBy(*measures.rank_order()).limit(k), output, batch_id)

    return _run(agg, agg.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, until_done, partitions)
