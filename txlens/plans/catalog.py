"""Named queries over a folder of Parquet tables (``<folder>/<table>.parquet``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Queries
that write (the jobs) put their output in a fresh folder under the session's
shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txlens.contract import AMOUNT, CONTRACT_TYPE_NAMES, EVENT_TIME, STATUS
from txlens.functions.rules import is_valid
from txlens.operators import (
    baskets,
    buyers,
    labels,
    matching,
    measures,
    outages,
    outliers,
    quality,
    risk,
    rollups,
    timeline,
    verification,
    visits,
)
from txlens.plans import jobs
from txlens.session import new_run_folder
from txlens.sources import compaction
from txlens.sources.conform import conform_to_contract
from txlens.sources.readers import read_parquet_transactions, rebalance
from txlens.streaming.drops import DROP_KEYS, DROP_SCHEMA

PURCHASES = "purchases"
PARTNER = "partner_purchases"
DROPS = "purchase_drops"
EVENTS = "events"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<table>.parquet`` files."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main export read by the contract schema."""
    return read_parquet_transactions(spark, table_path(tables_dir, PURCHASES))


def valid_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the export."""
    return quality.valid_rows(purchases(spark, tables_dir))


# ------------------------------------------------------------- sources ----


def scan_rebalanced(spark: SparkSession, tables_dir: str, partitions: int = 16) -> DataFrame:
    """Every row of the export, spread round-robin over ``partitions``."""
    return rebalance(purchases(spark, tables_dir), partitions)


# ------------------------------------------------------------- quality ----


def row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested, valid and rejected rows of the export in one pass."""
    return quality.row_accounting(purchases(spark, tables_dir))


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the export breaking each validity rule (all five reasons)."""
    return quality.rejection_reasons(purchases(spark, tables_dir))


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated side of the export: rows passing the validity rule."""
    return valid_purchases(spark, tables_dir)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected side of the export: every row failing the rule."""
    return quality.rejected_rows(purchases(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of each contract column of the export."""
    return quality.null_profile(purchases(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the export as stored (its own schema, not the contract's)."""
    return quality.quality_report(spark.read.parquet(table_path(tables_dir, PURCHASES)))


def partner_schema_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partner export's stored schema against the contract; reads no rows."""
    schema = spark.read.parquet(table_path(tables_dir, PARTNER)).schema
    return quality.schema_conformance(spark, schema)


def partner_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and stored-type check of each contract column of the partner export."""
    return quality.quality_report(spark.read.parquet(table_path(tables_dir, PARTNER)))


def partner_conformed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partner export conformed to the contract, split, written, read back.

    Output: the eight contract columns plus outcome, one row per input row.
    """
    conformed = conform_to_contract(spark.read.parquet(table_path(tables_dir, PARTNER)))
    root = new_run_folder(spark, "partner-ingest")
    jobs.split_and_write(conformed, root)
    return jobs.read_split_with_outcome(spark, root)


def parquet_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the export: split, write both sides, return them read back."""
    root = new_run_folder(spark, "parquet-ingest")
    jobs.ingest(spark, table_path(tables_dir, PURCHASES), "parquet", root)
    return jobs.read_split_with_outcome(spark, root)


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile raw rows and report accounting; the report never stops a run.

    One scan: the ingested, valid and rejected counts are observed while the
    report's NULL counts are aggregated. The report (one row per contract
    column) is returned as computed.
    """
    stored = spark.read.parquet(table_path(tables_dir, PURCHASES))
    # A column that the export lacks counts as NULL, and the report says that it is absent.
    absent = {c: F.lit(None).cast(kind) for c, kind in CONTRACT_TYPE_NAMES.items() if c not in stored.columns}
    # Values of a wrong type count as what they can be read as, through text if need be.
    typed = {
        f"{c}_read": F.col(c).cast("string").try_cast(CONTRACT_TYPE_NAMES[c]) for c in (STATUS, AMOUNT)
    }
    valid = is_valid(*typed)
    observation = Observation("accounting")
    observed = (
        stored.withColumns(absent)
        .withColumns(typed)
        .observe(
            observation,
            F.count(F.lit(1)).alias("ingested"),
            F.count_if(valid).alias("valid"),
            F.count_if(~valid).alias("rejected"),
        )
        .drop(*absent, *typed)
    )
    rows = quality.quality_report(observed).collect()
    counts = observation.get
    jobs.log.info("ingested=%d valid=%d rejected=%d", counts["ingested"], counts["valid"], counts["rejected"])
    entries = [
        F.struct(
            F.lit(r["column_name"]).alias("column_name"),
            F.lit(r["null_count"]).cast("bigint").alias("null_count"),
            F.lit(r["expected_type"]).alias("expected_type"),
            F.lit(r["actual_type"]).cast("string").alias("actual_type"),
            F.lit(r["matches"]).alias("matches"),
        )
        for r in rows
    ]
    return spark.range(1).select(F.inline(F.array(*entries)))


# ------------------------------------------------------------ measures ----


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of amounts of valid rows per region, all payment outcomes included."""
    return measures.sales_by(valid_purchases(spark, tables_dir), "region")


def sales_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of amounts of valid rows per city."""
    return measures.sales_by(valid_purchases(spark, tables_dir), "city")


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of amounts of valid rows per product category."""
    return measures.sales_by(valid_purchases(spark, tables_dir), "product_category")


def failure_rate_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows, failed rows and rounded failure ratio per region."""
    return measures.failure_rate_by(valid_purchases(spark, tables_dir), "region")


def failure_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows, failed rows and rounded failure ratio per city."""
    return measures.failure_rate_by(valid_purchases(spark, tables_dir), "city")


def failure_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows, failed rows and rounded failure ratio per product category."""
    return measures.failure_rate_by(valid_purchases(spark, tables_dir), "product_category")


def grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of amounts of all valid rows."""
    return measures.grand_total(valid_purchases(spark, tables_dir))


def status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of valid rows in each payment outcome."""
    return measures.status_share(valid_purchases(spark, tables_dir))


def status_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each region, rows and share of each payment outcome."""
    return measures.status_share_by(valid_purchases(spark, tables_dir), "region")


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling (product, category) groups, ties broken by the keys."""
    return measures.top_products(valid_purchases(spark, tables_dir), 10)


def top_products_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products within each region, with their rank."""
    return measures.top_products_by(valid_purchases(spark, tables_dir), "region", 10)


def region_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: sales, counts, failure ratio and outcome shares."""
    return measures.scorecard_by(valid_purchases(spark, tables_dir), "region")


# ------------------------------------------------------------ timeline ----


def failure_buckets_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed valid rows per region and hour, with the previous non-empty hour's count."""
    return timeline.failure_timeline(valid_purchases(spark, tables_dir), 60, "region")


def failure_buckets_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed valid rows per region and 15 minutes, with the previous bucket's count."""
    return timeline.failure_timeline(valid_purchases(spark, tables_dir), 15, "region")


def failure_buckets_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed valid rows per region and UTC day, with the previous day's count."""
    return timeline.failure_timeline(valid_purchases(spark, tables_dir), 1440, "region")


def failure_buckets_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed valid rows per city and hour, with the previous bucket's count."""
    return timeline.failure_timeline(valid_purchases(spark, tables_dir), 60, "city")


def failure_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the hourly series ordered by region and bucket; return it read back."""
    path = new_run_folder(spark, "failure-timeline") + "/failed_by_interval"
    jobs.write_timeline(valid_purchases(spark, tables_dir), path, 60, "region")
    return spark.read.parquet(path)


# ------------------------------------------------------------- spikes ----


def failure_spike_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three detectors over the region failure-ratio table.

    The table is written once and all three detectors read the written copy.
    """
    path = new_run_folder(spark, "failure-spikes") + "/failed_ratio"
    jobs.write_dataset(failure_rate_by_region(spark, tables_dir), path)
    return outliers.detect_spikes(spark.read.parquet(path), 0.85, 2.5, 95)


def failure_spikes_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities flagged by threshold 0.85, mean + 2.5 deviations and the 95th percentile."""
    return outliers.detect_spikes(failure_rate_by_city(spark, tables_dir), 0.85, 2.5, 95)


def spikes_percentile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in the top five percent of failure ratios, approximate cutoff.

    The cutoff comes from ``percentile_approx`` with accuracy 1000 (rank error
    about 0.1% of the products, inside the stated 1%), a sketch whose size
    does not grow with the number of products.
    """
    rates = measures.failure_rate_by(
        valid_purchases(spark, tables_dir).where(F.col("product_id").isNotNull()), "product_id"
    )
    return outliers.spikes_percentile(rates, 95, approximate=True, accuracy=1000)


def bucket_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose failed count reaches the region's mean + 2.5 deviations of its hours."""
    buckets = timeline.failure_buckets(valid_purchases(spark, tables_dir), 60, "region")
    return outliers.bucket_spikes(buckets, "region", 2.5)


def outage_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive hours in which a region's failures reach its
    bucket-spike bound, merged into windows (start, end, hours, failed rows)."""
    return outliers.spike_windows(bucket_spikes(spark, tables_dir), "region", 60)


def outage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and failures during each regional outage, and the partner's failures at the same time."""
    partner = quality.valid_rows(spark.read.parquet(table_path(tables_dir, PARTNER)))
    return outages.outage_impact(outage_windows(spark, tables_dir), valid_purchases(spark, tables_dir), partner)


# ------------------------------------------------------- verification ----


def sample_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, total and failure share of the first 1000 valid rows in a fixed order."""
    return verification.sample_summary(valid_purchases(spark, tables_dir), 1000)


def verification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table totals of valid rows against the sums of the per-region metric tables."""
    valid = valid_purchases(spark, tables_dir)
    return verification.reconcile(valid, measures.sales_by(valid, "region"), measures.failure_rate_by(valid, "region"))


# ---------------------------------------------------- data-quality watch ----


def repeated_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats in the export per region and UTC day."""
    return quality.repeated_rows_by(purchases(spark, tables_dir), "region")


def region_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region spellings that differ only in case or spaces, with their rows."""
    return quality.label_variants(purchases(spark, tables_dir), "region")


def product_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of valid rows filed under more than one category."""
    return quality.category_conflicts(valid_purchases(spark, tables_dir))


def daily_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and transactions of valid rows per region and UTC day."""
    return measures.daily_sales_by(valid_purchases(spark, tables_dir), "region")


def partner_failure_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure ratio of the partner's valid rows per sales channel.

    The partner rows are conformed to the contract (so the same validity rule
    applies) and keep their ``channel`` column.
    """
    raw = spark.read.parquet(table_path(tables_dir, PARTNER))
    conformed = conform_to_contract(raw, extra=["channel"])
    return measures.failure_rate_by(quality.valid_rows(conformed), "channel")


def partner_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner rows that repeat a row of the main export, per channel and region.

    A partner row repeats an export row when user, product, time and amount
    in cents are all equal (ids conformed to 32 bits first); rows of both
    feeds are taken as stored, valid or not.
    """
    partner = conform_to_contract(spark.read.parquet(table_path(tables_dir, PARTNER)), extra=["channel"])
    keys = ["user_id", "product_id", "transaction_datetime", "_cents"]
    return quality.overlap_by(
        partner.withColumn("_cents", quality.cents()),
        purchases(spark, tables_dir).withColumn("_cents", quality.cents()),
        keys,
        ["channel", "region"],
    )


# -------------------------------------------------------------- buyers ----


def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new buyers that buy again in each later month."""
    return buyers.retention(valid_purchases(spark, tables_dir))


def failed_payment_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, failed payments made good within a week, and the amount lost with the others."""
    return buyers.payment_recovery(valid_purchases(spark, tables_dir), within_days=7)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share two baskets or more, and how much more often than by chance."""
    return buyers.bought_together(valid_purchases(spark, tables_dir), min_baskets=2)


def buyer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How recently, how often and for how much each buyer bought, with scores from 1 to 5."""
    return buyers.segments(valid_purchases(spark, tables_dir))


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases of buyers who were in another city within an hour."""
    return buyers.impossible_travel(valid_purchases(spark, tables_dir), within_minutes=60)


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more products that at least ten buyers, and 0.1% of all, own."""
    return baskets.frequent_sets(valid_purchases(spark, tables_dir), min_buyers=10, min_share=0.001)


def central_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each product is among those bought together."""
    return baskets.centrality(products_bought_together(spark, tables_dir))


def buyer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of site users, which end after 30 idle minutes."""
    return visits.sessions(spark.read.parquet(table_path(tables_dir, EVENTS)), idle_minutes=30)


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each site user got from a view over a click to a purchase within a day."""
    return visits.funnel(spark.read.parquet(table_path(tables_dir, EVENTS)), within_hours=24)


# ---------------------------------------------------------------- jobs ----


def partner_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match the partner's purchases to the export by nearest time; both outcomes are written and read back."""
    partner = quality.valid_rows(spark.read.parquet(table_path(tables_dir, PARTNER)))
    columns = ["user_id", "product_id", "transaction_datetime", "purchase_amount", "region", "channel"]
    found = matching.nearest_matches(partner.select(*columns), valid_purchases(spark, tables_dir), within_hours=24)
    folder = new_run_folder(spark, "partner-match")
    sides = found.withColumn("matched", F.when(F.col("matched_datetime").isNull(), "no").otherwise("yes"))
    jobs.write_dataset(sides, folder, partition_by=["matched"])
    return spark.read.schema(found.schema).parquet(folder).select(*found.columns)


def payment_failure_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn payment failures from all but the last 30 days, and score the payments of those days."""
    valid = valid_purchases(spark, tables_dir).where(F.col(EVENT_TIME).isNotNull())
    newest = valid.agg(F.unix_micros(F.max(EVENT_TIME))).first()[0]
    is_past = F.unix_micros(EVENT_TIME) <= F.lit((newest or 0) - 30 * risk.DAY_MICROS)
    folder = new_run_folder(spark, "failure-risk")
    if not risk.train(valid.where(is_past), folder):
        return valid.limit(0).withColumn("failure_probability", F.lit(0.0))
    scored = risk.score(valid.where(~is_past), folder)
    jobs.log.info("log loss %s, of a constant %s", *risk.log_losses(scored, risk.stored_share(spark, folder)))
    return scored


def period_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily summaries of the export, and report days, weeks and months from them."""
    folder = new_run_folder(spark, "daily-summaries")
    rollups.store_days(valid_purchases(spark, tables_dir), folder)
    return rollups.report_periods(spark, folder)


def rejected_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows of every drop, first left as a file for each drop, then packed into large files."""
    drops = spark.read.schema(DROP_SCHEMA).parquet(table_path(tables_dir, DROPS))
    root = new_run_folder(spark, "rejected-drops")
    compaction.leave_arrivals(quality.rejected_rows(drops), root, list(DROP_KEYS))
    compaction.pack(spark, root, DROP_SCHEMA)
    return compaction.read_packed(spark, root, DROP_SCHEMA)


def label_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the export with misspelt statuses and regions repaired first."""
    repaired = labels.unify_labels(labels.repair_status(purchases(spark, tables_dir)), "region")
    root = new_run_folder(spark, "label-repair")
    jobs.split_and_write(repaired, root)
    return jobs.read_split_with_outcome(spark, root)


def metrics_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four metric tables under a fresh root; their row counts read back."""
    root = new_run_folder(spark, "metrics-export")
    paths = jobs.write_metrics(valid_purchases(spark, tables_dir), root)
    return jobs.metric_counts(spark, paths, "table_name")


def batch_transaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run over the export; (dataset, rows) of what it wrote."""
    run_root = new_run_folder(spark, "batch-run")
    run = jobs.run_batch(
        spark,
        table_path(tables_dir, PURCHASES),
        "parquet",
        split_root=f"{run_root}/split",
        metrics_root=f"{run_root}/analytics",
    )
    return run.written


# ------------------------------------------------------- SQL statements ----

_SQL_DIR = Path(__file__).with_name("sql")


def sql_statement(name: str) -> str:
    """The plain-SQL statement of what query ``name`` returns.

    Written for DuckDB over the same tables registered as views under their
    table names; used by the tests as an independent check of each query.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    """Names of the queries that have an SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
