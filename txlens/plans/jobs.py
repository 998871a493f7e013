"""Batch jobs: ingest, metric export, timeline export, and the whole run.

Jobs are the only place that writes. Every write replaces its target, and
every job recomputes its outputs from its inputs, so running a job again after
an interrupted run leaves the same outputs as one clean run.

The raw input is scanned once: the curated/rejected split is a single write
partitioned by outcome, and the null profile and row accounting ride along
that write as observed metrics (``DataFrame.observe``). Everything after it
reads the written curated rows, which cuts the lineage back to the raw files.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.contract import AMOUNT, CONTRACT_COLUMNS, CONTRACT_SCHEMA, CONTRACT_TYPE_NAMES, CURATED, EVENT_TIME, REJECTED
from txlens.functions.ratios import half_up_ratio
from txlens.functions.rules import is_failed, is_valid
from txlens.operators.ledger import combine_feeds, merge_purchases
from txlens.operators.measures import PRODUCT_KEYS, rank_order, status_share
from txlens.operators.outliers import detect_spikes
from txlens.operators.quality import OUTCOME, mark_outcome, rejected_rows, valid_rows
from txlens.operators.timeline import bucket_start, failure_timeline, with_previous_count
from txlens.operators.verification import reconcile_known, sample_summary
from txlens.session import shared_folder
from txlens.sources.compaction import repack_folder
from txlens.sources.readers import read_transactions, stored_schema
from txlens.sources.writers import write_dataset

log = logging.getLogger("txlens")

SPLIT_SCHEMA = T.StructType(CONTRACT_SCHEMA.fields + [T.StructField(OUTCOME, T.StringType(), True)])


# ---------------------------------------------------------------- split ----


def profile_metrics(columns: list[str] | None = None) -> list:
    """Aggregates observed on raw rows: NULL count per column and accounting."""
    columns = list(columns or CONTRACT_COLUMNS)
    valid = is_valid()
    return [F.count_if(F.col(f"`{c}`").isNull()).alias(f"null:{c}") for c in columns] + [
        F.count(F.lit(1)).alias("ingested"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("rejected"),
        F.count_if(valid & is_failed()).alias("valid_failed"),
        F.sum(F.when(valid, F.col(AMOUNT))).alias("valid_amount"),
    ]


@dataclass
class SplitResult:
    """Where the split went, and what was observed on the raw rows.

    ``root`` is one folder for both sides, or a (curated, rejected) pair of paths.
    """

    root: str | tuple[str, str]
    null_counts: dict[str, int]
    accounting: dict[str, int]
    valid_failed: int = 0
    valid_amount: float | None = None

    def side(self, spark: SparkSession, outcome: str) -> DataFrame:
        return read_side(spark, self.root, outcome)


def read_side(spark: SparkSession, root: str | tuple[str, str], outcome: str) -> DataFrame:
    """The curated or rejected rows of a split written under ``root``.

    Partition pruning reads only that side's folder; an absent side (no
    rows) reads as empty.
    """
    if not isinstance(root, str):
        return spark.read.schema(CONTRACT_SCHEMA).parquet(root[outcome == REJECTED])
    return (
        spark.read.schema(SPLIT_SCHEMA)
        .parquet(root)
        .where(F.col(OUTCOME) == F.lit(outcome))
        .select(*CONTRACT_COLUMNS)
    )


def split_and_write(df: DataFrame, root: str | tuple[str, str]) -> SplitResult:
    """Write curated and rejected rows in one pass, replacing earlier output.

    Rows land in ``root/outcome=curated`` and ``root/outcome=rejected`` with
    the eight contract columns. The NULL profile and the ingested, valid and
    rejected counts are observed during the same scan. A pair of paths keeps
    the two sides apart, at the cost of a second scan. Every task leaves a few
    rejected rows, so their files are packed into larger ones afterwards.
    """
    obs = Observation("raw_profile")
    observed = df.observe(obs, *profile_metrics([c for c in CONTRACT_COLUMNS if c in df.columns]))
    kept = [c for c in CONTRACT_COLUMNS if c in df.columns]
    if isinstance(root, str):
        write_dataset(mark_outcome(observed).select(*kept, OUTCOME), root, partition_by=[OUTCOME])
    else:
        write_dataset(valid_rows(observed).select(*kept), root[0])
        write_dataset(rejected_rows(df).select(*kept), root[1])
    rejected_folder = f"{root}/{OUTCOME}={REJECTED}" if isinstance(root, str) else root[1]
    got = obs.get
    if got["rejected"]:
        repack_folder(df.sparkSession, rejected_folder, CONTRACT_SCHEMA)
    nulls = {k.split(":", 1)[1]: int(v) for k, v in got.items() if k.startswith("null:")}
    accounting = {k: int(got[k]) for k in ("ingested", "valid", "rejected")}
    log.info("ingested=%d valid=%d rejected=%d", accounting["ingested"], accounting["valid"], accounting["rejected"])
    return SplitResult(root, nulls, accounting, int(got["valid_failed"]), got["valid_amount"])


def write_split_to_paths(df: DataFrame, curated_path: str, rejected_path: str) -> tuple[str, str]:
    """Write curated and rejected rows to two unrelated locations.

    For when the two sides must live apart (other buckets, other owners).
    This reads the input twice, once per side, where one root for both needs
    a single scan; each side keeps the eight contract columns and replaces
    what was at its path.
    """
    split_and_write(df, (curated_path, rejected_path))
    return curated_path, rejected_path


def split_counts(spark: SparkSession, root: str | tuple[str, str]) -> DataFrame:
    """(dataset, rows) of the curated and rejected sides, read back."""
    return _count_rows([(side, read_side(spark, root, side)) for side in (CURATED, REJECTED)], name_col="dataset")


def _count_rows(named: list[tuple[str, DataFrame]], name_col: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(name_col), "rows") for n, df in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_split_with_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Both sides of a split, with the outcome column, as written."""
    return spark.read.schema(SPLIT_SCHEMA).parquet(root).select(*CONTRACT_COLUMNS, OUTCOME)


def ingest(
    spark: SparkSession,
    input_path: str | list[str],
    source_format: str,
    split_root: str | tuple[str, str],
    partitions: int | None = None,
) -> SplitResult:
    """Read by the contract schema, mark each row, write both sides."""
    df = read_transactions(spark, input_path, source_format, partitions)
    return split_and_write(df, split_root)


# -------------------------------------------------------------- metrics ----


def metric_tables(valid: DataFrame, k: int = 10, minutes: int = 60) -> dict[str, DataFrame]:
    """The four metric tables of valid rows, by name, from one scan.

    One GROUPING SETS aggregation groups the rows by region, by (product,
    category) and by (region, failure bucket) at once, so the valid rows are
    read once (six columns) instead of once per table, and only partial
    aggregates are shuffled. Its result has one row per group, bounded by
    the regions, products and buckets rather than by the rows; it is
    checkpointed (in the session's checkpoint folder) and the four tables
    are cut from it.
    """
    shared_folder(valid.sparkSession)  # makes sure a checkpoint folder is set
    failed = is_failed()
    bucket = F.when(failed & F.col(EVENT_TIME).isNotNull(), bucket_start(EVENT_TIME, minutes))
    grouped = (
        valid.withColumn("_bucket", bucket)
        .groupingSets(
            [["region"], list(PRODUCT_KEYS), ["region", "_bucket"]],
            "region",
            *PRODUCT_KEYS,
            "_bucket",
        )
        .agg(
            F.grouping("product_id").alias("_gp"),
            F.grouping("_bucket").alias("_gb"),
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(failed).alias("_failed"),
            F.sum(AMOUNT).alias("_amount"),
        )
        .checkpoint()
    )
    by_region = grouped.where((F.col("_gp") == 1) & (F.col("_gb") == 1))
    by_product = grouped.where(F.col("_gp") == 0)
    by_bucket = grouped.where((F.col("_gb") == 0) & F.col("_bucket").isNotNull())
    rates = by_region.select(
        "region",
        F.col("_rows").alias("total_transactions"),
        F.col("_failed").alias("failed_transactions"),
    ).withColumn("failed_ratio", half_up_ratio("failed_transactions", "total_transactions"))
    products = by_product.select(
        *PRODUCT_KEYS, F.col("_rows").alias("units_sold"), F.col("_amount").alias("revenue")
    )
    buckets = by_bucket.select("region", F.col("_bucket").alias("bucket_start"), F.col("_rows").alias("failed_count"))
    return {
        "sales_by_region": by_region.select("region", F.col("_amount").alias("total_sales")),
        "top_products": products.orderBy(*rank_order()).limit(k),
        "failed_ratio": rates,
        "failed_by_interval": with_previous_count(buckets, "region").orderBy("region", "bucket_start"),
    }


def write_metrics(valid: DataFrame, root: str | None, k: int = 10, minutes: int = 60) -> dict[str, str]:
    """Write the four metric tables under ``root``, replacing each.

    With no root, nothing is written and an empty mapping is returned.
    """
    if not root:
        log.info("no metrics root set; metric tables not written")
        return {}
    # The four writes are independent jobs over the small checkpointed
    # aggregate; submitting them together lets the scheduler overlap them.
    tables = metric_tables(valid, k, minutes)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {
            name: pool.submit(write_dataset, table, f"{root.rstrip('/')}/{name}") for name, table in tables.items()
        }
        return {name: future.result() for name, future in futures.items()}


def metric_counts(spark: SparkSession, paths: dict[str, str], name_col: str = "table_name") -> DataFrame:
    """(name, rows) of written tables, read back."""
    return _count_rows([(n, spark.read.parquet(p)) for n, p in paths.items()], name_col=name_col)


def write_timeline(valid: DataFrame, path: str, minutes: int = 60, key: str = "region") -> str:
    """Write the failure timeline ordered by key, then bucket_start."""
    return write_dataset(failure_timeline(valid, minutes, key).orderBy(key, "bucket_start"), path)


def write_ledger(spark: SparkSession, feeds: dict[str, DataFrame], split_root: str, ledger_path: str) -> DataFrame:
    """Split each feed's rows under ``split_root``, merge the valid ones into a ledger, and read it back.

    ``split_root`` holds ``outcome=curated|rejected`` with a folder per feed,
    so each feed is scanned once. Both targets are replaced.
    """
    rows = combine_feeds(feeds)
    write_dataset(mark_outcome(rows), split_root, partition_by=[OUTCOME, "feed"])
    schema = T.StructType(rows.schema.fields + [T.StructField(OUTCOME, T.StringType(), True)])
    valid = spark.read.schema(schema).parquet(split_root).where(F.col(OUTCOME) == CURATED)
    write_dataset(merge_purchases(valid, list(feeds)), ledger_path)
    return spark.read.parquet(ledger_path)


# ----------------------------------------------------------- whole run ----


@dataclass
class BatchRun:
    """Everything one batch run produced."""

    split: SplitResult
    type_check: list[tuple[str, str, str | None, bool]]
    metric_paths: dict[str, str]
    spikes: dict[str, list] = field(default_factory=dict)
    reconciliation: list = field(default_factory=list)
    status_shares: dict[str, float] = field(default_factory=dict)
    sample: dict[str, float | None] = field(default_factory=dict)
    written: DataFrame | None = None

    def figures(self) -> list[tuple[str, str | None, float | None]]:
        """Every reported figure as (section, item, value)."""
        found: list[tuple[str, str | None, float | None]] = []
        found += [("rows", name, rows) for name, rows in self.split.accounting.items()]
        found += [("nulls", column, rows) for column, rows in self.split.null_counts.items()]
        found += [("total", "amount", self.split.valid_amount)]
        found += [("status_share", status, share) for status, share in self.status_shares.items()]
        found += [("sample", name, value) for name, value in self.sample.items()]
        found += [(detector, r["region"], r["failed_ratio"]) for detector, rows in self.spikes.items() for r in rows]
        found += [("check", row["check"], row["matches"]) for row in self.reconciliation]
        return [(section, item, None if value is None else float(value)) for section, item, value in found]


def _type_check(spark: SparkSession, input_path, source_format: str) -> list[tuple[str, str, str | None, bool]]:
    """Stored type of each contract column. CSV carries no types, so it is
    checked as read by the contract schema; Parquet by its own footers."""
    try:
        schema = stored_schema(spark, input_path, "parquet") if source_format == "parquet" else CONTRACT_SCHEMA
    except Exception as exc:  # the report never stops the run
        log.warning("type check failed: %s", exc)
        return []
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = [(c, t, actual.get(c), actual.get(c) == t) for c, t in CONTRACT_TYPE_NAMES.items()]
    for c, t, a, ok in rows:
        if not ok:
            log.warning("column %s: expected %s, stored %s", c, t, a)
    return rows


def run_batch(
    spark: SparkSession,
    input_path: str | list[str],
    source_format: str,
    split_root: str | tuple[str, str],
    metrics_root: str | None,
    k: int = 10,
    minutes: int = 60,
    spike_threshold: float = 0.85,
    spike_multiplier: float = 2.5,
    spike_percentile: float = 95,
    partitions: int | None = None,
) -> BatchRun:
    """The whole batch run.

    Read by the contract schema; profile the raw rows and count them while
    writing the curated/rejected split; compute and write the four metric
    tables from the written curated rows; run the three spike detectors on
    the written failure-ratio table (computed once, read by all three);
    reconcile the observed totals of valid rows against the written metric
    tables. The raw input is scanned once, and one GROUPING SETS aggregation
    over the curated rows feeds all four metric tables. ``split_root`` may be
    a (curated, rejected) pair of paths.
    """
    type_check = _type_check(spark, input_path, source_format.lower())
    split = ingest(spark, input_path, source_format, split_root, partitions)
    valid = split.side(spark, CURATED)
    metric_paths = write_metrics(valid, metrics_root, k, minutes)
    run = BatchRun(split=split, type_check=type_check, metric_paths=metric_paths)
    # Only the writes depend on the metrics root: without one, the detectors
    # and checks read the same tables from the checkpointed aggregate.
    if metric_paths:
        rates, sales = (spark.read.parquet(metric_paths[name]) for name in ("failed_ratio", "sales_by_region"))
    else:
        tables = metric_tables(valid, k, minutes)
        rates, sales = tables["failed_ratio"], tables["sales_by_region"]
    flagged = detect_spikes(rates, spike_threshold, spike_multiplier, spike_percentile).collect()
    run.spikes = {d: [r for r in flagged if r["detector"] == d] for d in ("threshold", "stddev", "percentile")}
    for row in flagged:
        log.warning("spike (%s): region %r failure ratio %s", row["detector"], row["region"], row["failed_ratio"])
    # Whole-table totals were observed while the curated rows were written.
    run.reconciliation = reconcile_known(
        sales, rates, split.accounting["valid"], split.valid_failed, split.valid_amount
    ).collect()
    for row in run.reconciliation:
        if not row["matches"]:
            log.warning("reconciliation %s: expected %s, got %s", row["check"], row["expected"], row["actual"])
    run.status_shares = {row["transaction_status"]: row["share"] for row in status_share(valid).collect()}
    sample = sample_summary(valid).first()
    run.sample = {"rows": sample["sample_rows"], "amount": sample["total_amount"], "failed_ratio": sample["failed_ratio"]}
    run.written = split_counts(spark, split_root)
    if metric_paths:
        run.written = run.written.unionByName(metric_counts(spark, metric_paths, "dataset"))
    return run
