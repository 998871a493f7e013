"""Jobs that write: split, metric export, whole run, reruns."""

import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import transactions, ts, write_edge_csv
from txlens.contract import CONTRACT_COLUMNS
from txlens.plans import catalog, jobs


def counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_split_writes_both_sides_and_observes_profile(spark, scratch):
    split = jobs.ingest(spark, write_edge_csv(scratch), "csv", os.path.join(scratch, "split"))
    assert split.accounting == {"ingested": 16, "valid": 10, "rejected": 6}
    assert split.null_counts["purchase_amount"] == 2
    assert split.side(spark, "curated").count() == 10
    assert split.side(spark, "rejected").columns == CONTRACT_COLUMNS
    assert counts(jobs.split_counts(spark, split.root)) == {"curated": 10, "rejected": 6}


def test_missing_side_reads_as_empty(spark, scratch):
    df = spark.read.csv(write_edge_csv(scratch), header=True, schema=jobs.CONTRACT_SCHEMA).where("user_id = 1")
    split = jobs.split_and_write(df, os.path.join(scratch, "split"))
    assert split.side(spark, "rejected").count() == 0


def test_metrics_not_written_without_root(spark, scratch):
    valid = spark.read.csv(write_edge_csv(scratch), header=True, schema=jobs.CONTRACT_SCHEMA)
    assert jobs.write_metrics(valid, None) == {}


def test_whole_run_and_rerun_give_same_outputs(spark, scratch):
    src = write_edge_csv(scratch)
    split_root, metrics_root = os.path.join(scratch, "split"), os.path.join(scratch, "metrics")
    first = jobs.run_batch(spark, src, "csv", split_root, metrics_root, spike_threshold=0.85)
    first_counts = counts(first.written)
    assert first_counts == {
        "curated": 10, "rejected": 6, "sales_by_region": 4, "top_products": 7,
        "failed_ratio": 4, "failed_by_interval": 4,
    }
    assert all(r["matches"] for r in first.reconciliation)
    assert [r["region"] for r in first.spikes["threshold"]] == [None]
    snapshot = [tuple(r) for r in spark.read.parquet(f"{metrics_root}/failed_by_interval").collect()]
    # Rerun over the same outputs (as after an interrupted run): same result.
    second = jobs.run_batch(spark, src, "csv", split_root, metrics_root)
    assert counts(second.written) == first_counts
    assert [tuple(r) for r in spark.read.parquet(f"{metrics_root}/failed_by_interval").collect()] == snapshot


def test_parquet_type_check_reads_file_schema(spark, scratch):
    path = os.path.join(scratch, "drifted")
    spark.range(3).select(F.col("id").alias("user_id"), F.lit(1.5).alias("purchase_amount")).write.parquet(path)
    rows = {r[0]: r for r in jobs._type_check(spark, path, "parquet")}
    assert rows["user_id"][2:] == ("bigint", False)
    assert rows["purchase_amount"][2:] == ("double", True)
    assert rows["city"][2:] == (None, False)


def test_scan_rebalanced_partitions(spark, data_root):
    df = catalog.scan_rebalanced(spark, f"{data_root}/sf0.01", 16)
    assert df.rdd.getNumPartitions() == 16
    sizes = [r["n"] for r in df.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 0.05 * max(sizes) + 16
    assert df.count() == spark.read.parquet(f"{data_root}/sf0.01/purchases.parquet").count()


def test_approximate_percentile_within_rank_band(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = {r["product_id"] for r in catalog.spikes_percentile_approx(spark, tables).collect()}
    from txlens.operators import measures, quality

    valid = quality.valid_rows(catalog.purchases(spark, tables)).where("product_id IS NOT NULL")
    ratios = sorted((r["failed_ratio"], r["product_id"]) for r in measures.failure_rate_by(valid, "product_id").collect())
    n = len(ratios)
    import math

    target = math.ceil(0.95 * n)
    allowed = {ratios[i - 1][0] for i in range(max(1, target - int(0.01 * n)), min(n, target + int(0.01 * n)) + 1)}
    cut = min(r for r, p in ratios if p in got)
    assert cut in allowed
    assert got == {p for r, p in ratios if r >= cut}


def test_command_line_runs_the_batch(spark, scratch):
    from txlens.__main__ import main

    summary = main([
        "--input", write_edge_csv(scratch), "--format", "csv",
        "--split-root", os.path.join(scratch, "split"), "--metrics-root", os.path.join(scratch, "metrics"),
    ])
    assert summary["accounting"] == {"ingested": 16, "valid": 10, "rejected": 6}
    assert summary["written"]["failed_by_interval"] == 4
    assert summary["spikes"]["threshold"] == [None]


def test_split_to_two_paths(spark, scratch):
    df = spark.read.csv(write_edge_csv(scratch), header=True, schema=jobs.CONTRACT_SCHEMA)
    curated, rejected = jobs.write_split_to_paths(df, os.path.join(scratch, "c"), os.path.join(scratch, "r"))
    assert spark.read.parquet(curated).count() == 10
    assert spark.read.parquet(rejected).columns == CONTRACT_COLUMNS
    assert spark.read.parquet(rejected).count() == 6


def test_rerun_over_leftovers_of_an_interrupted_run(spark, scratch):
    src = write_edge_csv(scratch)
    clean = jobs.run_batch(spark, src, "csv", os.path.join(scratch, "clean-split"), os.path.join(scratch, "clean-m"))
    clean_counts = counts(clean.written)
    split_root, metrics_root = os.path.join(scratch, "split"), os.path.join(scratch, "metrics")
    # Leftovers as an interrupted run could leave them: stray rows in both roots.
    stray = spark.read.csv(src, header=True, schema=jobs.CONTRACT_SCHEMA).limit(3)
    stray.write.parquet(os.path.join(split_root, "outcome=curated"))
    stray.write.parquet(os.path.join(metrics_root, "sales_by_region"))
    rerun = jobs.run_batch(spark, src, "csv", split_root, metrics_root)
    assert counts(rerun.written) == clean_counts
    assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(metrics_root, "sales_by_region")).fillna("").collect()) \
        == sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "clean-m", "sales_by_region")).fillna("").collect())


def test_spikes_and_checks_do_not_need_a_metrics_root(spark, scratch):
    src = write_edge_csv(scratch)
    with_root = jobs.run_batch(spark, src, "csv", os.path.join(scratch, "a"), os.path.join(scratch, "metrics"))
    without = jobs.run_batch(spark, src, "csv", os.path.join(scratch, "b"), None)
    assert without.metric_paths == {}
    assert (without.spikes, without.reconciliation) == (with_root.spikes, with_root.reconciliation)


def test_split_writes_the_contract_only_and_replaces_both_sides(spark, scratch):
    rows = spark.read.csv(write_edge_csv(scratch), header=True, schema=jobs.CONTRACT_SCHEMA)
    root = os.path.join(scratch, "split")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        jobs.split_and_write(rows.withColumn("file_name", F.lit("x")), root)
        jobs.split_and_write(rows.where("user_id = 1"), root)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(root).columns == [*CONTRACT_COLUMNS, "outcome"]
    assert counts(jobs.split_counts(spark, root)) == {"curated": 1, "rejected": 0}


def test_the_quality_report_names_an_absent_column(spark, scratch):
    rows = spark.read.csv(write_edge_csv(scratch), header=True, schema=jobs.CONTRACT_SCHEMA)
    rows.drop("purchase_amount").write.parquet(os.path.join(scratch, "purchases.parquet"))
    report = {r["column_name"]: r for r in catalog.quality_report_job(spark, scratch).collect()}
    assert report["purchase_amount"]["null_count"] is None and not report["purchase_amount"]["matches"]
    assert report["user_id"]["matches"]


def test_partner_rows_that_repeat_the_export_are_counted(spark, scratch):
    # Made up for the test: the first two partner rows repeat the export's row, the third differs by a cent.
    when = ts("2025-01-01 10:00:00")
    transactions(spark, [(1, 2, "Toys", when, 10.1, "North", "A", "Success")] * 2).write.parquet(
        os.path.join(scratch, "purchases.parquet")
    )
    rows = [(1, 2, "Toys", when, cents / 100, "North", "Success", "web") for cents in (1010, 1010, 1011)]
    spark.createDataFrame(
        rows,
        "user_id bigint, product_id bigint, product_category string, transaction_datetime timestamp,"
        " purchase_amount double, region string, transaction_status string, channel string",
    ).withColumn("purchase_amount", F.col("purchase_amount").cast("decimal(12,2)")).write.parquet(
        os.path.join(scratch, "partner_purchases.parquet")
    )
    overlap = catalog.partner_overlap(spark, scratch)
    assert [r.asDict() for r in overlap.collect()] == [
        {"channel": "web", "region": "North", "rows": 3, "overlapping_rows": 2, "overlap_share": pytest.approx(2 / 3)}
    ]


def test_a_batch_run_may_keep_the_sides_apart(spark, scratch):
    src = write_edge_csv(scratch)
    apart = (os.path.join(scratch, "curated"), os.path.join(scratch, "rejected"))
    run = jobs.run_batch(spark, src, "csv", apart, None)
    assert counts(run.written) == {"curated": 10, "rejected": 6}
    together = jobs.run_batch(spark, src, "csv", os.path.join(scratch, "split"), None)
    assert run.figures() == together.figures()
    assert run.sample["rows"] == 10
