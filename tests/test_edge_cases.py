"""Operators on the edge-case delivery and on small inline tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.fixtures import ratio_table, transactions, ts, write_edge_csv
from txlens.operators import measures, outliers, quality, timeline, verification
from txlens.sources.readers import read_csv_transactions, read_transactions


@pytest.fixture()
def edge(spark, scratch):
    return read_csv_transactions(spark, write_edge_csv(scratch))


@pytest.fixture()
def edge_valid(edge):
    return quality.valid_rows(edge)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_null_profile_of_edge_csv(edge):
    got = as_dict(quality.null_profile(edge), "column_name", "null_count")
    assert got == {
        "user_id": 1, "product_id": 0, "product_category": 0, "transaction_datetime": 1,
        "purchase_amount": 2, "region": 1, "city": 0, "transaction_status": 2,
    }


def test_split_keeps_every_row(edge):
    acc = quality.row_accounting(edge).collect()[0]
    assert (acc["ingested"], acc["valid"], acc["rejected"]) == (16, 10, 6)
    rejected_users = sorted(r["user_id"] for r in quality.rejected_rows(edge).collect())
    assert rejected_users == [10, 11, 12, 13, 14, 15]
    marked = quality.mark_outcome(edge).groupBy("outcome").count()
    assert as_dict(marked, "outcome", "count") == {"curated": 10, "rejected": 6}


def test_rejection_reasons_of_edge_csv(edge):
    got = as_dict(quality.rejection_reasons(edge), "reason", "rows")
    assert got == {
        "status_null": 2, "status_not_allowed": 1, "amount_null": 2,
        "amount_not_finite": 0, "amount_not_positive": 2,
    }


def test_sales_and_failure_rate(edge_valid):
    sales = as_dict(measures.sales_by(edge_valid, "region"), "region", "total_sales")
    assert sales == {"North": 90.0, "South": 12.5, "East": 10.0, None: 9.0}
    rates = {r["region"]: (r["failed_transactions"], r["total_transactions"], r["failed_ratio"])
             for r in measures.failure_rate_by(edge_valid, "region").collect()}
    assert rates == {"North": (4, 5, 0.8), "South": (0, 2, 0.0), "East": (1, 2, 0.5), None: (1, 1, 1.0)}


def test_top_products_order_and_ties(edge_valid):
    got = [tuple(r) for r in measures.top_products(edge_valid, 10).collect()]
    assert got == [
        (10, "Books", 2, 30.0), (20, "Toys", 2, 30.0), (30, "Food", 2, 12.5),
        (10, "Toys", 1, 30.0), (50, "Food", 1, 9.0), (40, "Food", 1, 8.0), (60, "Food", 1, 2.0),
    ]


def test_grand_total_and_status_share(edge_valid):
    assert measures.grand_total(edge_valid).collect()[0]["total_amount"] == 121.5
    shares = as_dict(measures.status_share(edge_valid), "transaction_status", "share")
    assert shares == pytest.approx({"Failed": 0.6, "Success": 0.3, "Pending": 0.1})


def test_hourly_failures_with_previous_bucket(edge_valid):
    got = sorted(
        (tuple(r) for r in timeline.failure_timeline(edge_valid, 60).collect()),
        key=lambda r: (r[0] or "", r[1]),
    )
    assert got == [
        (None, ts("2024-01-01 12:00:00"), 1, None),
        ("North", ts("2024-01-01 10:00:00"), 2, None),
        ("North", ts("2024-01-01 11:00:00"), 1, 2),
        ("North", ts("2024-01-01 15:00:00"), 1, 1),
    ]


def test_spike_detectors_on_edge_rates(edge_valid):
    rates = measures.failure_rate_by(edge_valid, "region")
    assert [r["region"] for r in outliers.spikes_threshold(rates, 0.85).collect()] == [None]
    assert outliers.spikes_stddev(rates, 2.5).count() == 0
    assert [r["region"] for r in outliers.spikes_percentile(rates, 95).collect()] == [None]
    got = sorted((r["detector"], r["region"] or "") for r in outliers.detect_spikes(rates).collect())
    assert got == [("percentile", ""), ("threshold", "")]


def test_empty_table(spark):
    empty = transactions(spark, [])
    assert set(as_dict(quality.null_profile(empty), "column_name", "null_count").values()) == {0}
    acc = quality.row_accounting(empty).collect()[0]
    assert (acc["ingested"], acc["valid"], acc["rejected"]) == (0, 0, 0)
    assert measures.grand_total(empty).collect()[0]["total_amount"] is None
    assert measures.status_share(empty).count() == 0
    assert measures.sales_by(empty).count() == 0
    assert outliers.detect_spikes(measures.failure_rate_by(empty)).count() == 0
    summary = verification.sample_summary(empty).collect()[0]
    assert (summary["sample_rows"], summary["total_amount"], summary["failed_ratio"]) == (0, None, None)


def test_non_finite_amounts_are_rejected(spark):
    rows = [(1, 1, "c", None, v, "r", "x", "Success") for v in (math.nan, math.inf, -math.inf, 1.0)]
    df = transactions(spark, rows)
    assert quality.valid_rows(df).count() == 1
    reasons = as_dict(quality.rejection_reasons(df), "reason", "rows")
    assert reasons["amount_not_finite"] == 3


def test_ratio_rounds_half_up_on_exact_fraction(spark):
    rows = [(1, 1, "c", None, 1.0, "r", "x", "Failed" if i < 57 else "Success") for i in range(800)]
    got = measures.failure_rate_by(transactions(spark, rows)).collect()[0]
    assert got["failed_ratio"] == 0.0713


@pytest.mark.parametrize(
    "ratios,kept",
    [
        ([0.3], [0.3]),
        ([0.1, 0.1, 0.1], [0.1, 0.1, 0.1]),
        ([0.0] * 8 + [1.0], [1.0]),
        ([0.0] * 7 + [1.0], []),
    ],
)
def test_stddev_detector_bounds(spark, ratios, kept):
    got = sorted(r["failed_ratio"] for r in outliers.spikes_stddev(ratio_table(spark, ratios), 2.5).collect())
    assert got == kept


def test_percentile_cutoff_is_nearest_rank(spark):
    values = [float(v) for v in range(1, 21)]
    got = sorted(r["failed_ratio"] for r in outliers.spikes_percentile(ratio_table(spark, values), 95).collect())
    assert got == [19.0, 20.0]
    approx = outliers.spikes_percentile(ratio_table(spark, values), 95, approximate=True, accuracy=1000)
    assert sorted(r["failed_ratio"] for r in approx.collect()) == [19.0, 20.0]


def test_buckets_align_to_epoch(spark):
    df = transactions(spark, [(1, 1, "c", ts("2024-01-01 10:00:00"), 1.0, "r", "x", "Failed")])
    got = timeline.failure_buckets(df, 7).collect()[0]
    assert got["bucket_start"] == dt.datetime(2024, 1, 1, 9, 56)
    with pytest.raises(ValueError):
        timeline.failure_buckets(df, 0)


def test_bucket_spikes_per_region(spark):
    hours = [ts(f"2024-01-01 {h:02d}:10:00") for h in range(10)]
    counts = [1, 1, 1, 1, 1, 1, 1, 1, 1, 20]
    rows = [(1, 1, "c", t, 1.0, "r", "x", "Failed") for t, n in zip(hours, counts) for _ in range(n)]
    rows += [(1, 1, "c", hours[0], 1.0, "solo", "x", "Failed")]
    got = {(r["region"], r["bucket_start"].hour) for r in outliers.bucket_spikes(
        timeline.failure_buckets(transactions(spark, rows), 60)).collect()}
    assert got == {("r", 9), ("solo", 0)}


def test_sample_summary_takes_first_rows_in_order(spark):
    rows = [(i, 1, "c", ts(f"2024-01-01 {i:02d}:00:00"), float(i), "r", "x", "Failed" if i % 2 else "Success")
            for i in range(1, 11)]
    got = verification.sample_summary(transactions(spark, rows), n=4).collect()[0]
    assert (got["sample_rows"], got["total_amount"], got["failed_ratio"]) == (4, 10.0, 0.5)


def test_reconciliation_matches(edge_valid):
    sales = measures.sales_by(edge_valid, "region")
    rates = measures.failure_rate_by(edge_valid, "region")
    got = {r["check"]: (r["expected"], r["actual"], r["matches"])
           for r in verification.reconcile(edge_valid, sales, rates).collect()}
    assert got == {"rows": (10.0, 10.0, True), "failures": (6.0, 6.0, True), "amount": (121.5, 121.5, True)}


def test_status_share_by_and_scorecard(edge_valid):
    by = {(r["region"], r["transaction_status"]): (r["transactions"], r["share"])
          for r in measures.status_share_by(edge_valid, "region").collect()}
    assert by[("North", "Failed")] == (4, 0.8)
    assert by[("South", "Pending")] == (1, 0.5)
    card = {r["region"]: tuple(r)[1:] for r in measures.scorecard_by(edge_valid, "region").collect()}
    assert card["North"] == (90.0, 5, 4, 0.8, 0.2, 0.0)


def test_top_products_by_region_ranks(edge_valid):
    got = [tuple(r) for r in measures.top_products_by(edge_valid, "region", 2)
           .where(F.col("region") == "North").orderBy("rank_in_region").collect()]
    assert got == [("North", 10, "Books", 2, 30.0, 1), ("North", 20, "Toys", 2, 30.0, 2)]


def test_unknown_format_is_refused(spark):
    with pytest.raises(ValueError):
        read_transactions(spark, "/nowhere", "json")


def test_spike_windows_merge_consecutive_hours(spark):
    rows = [("r", ts(f"2024-01-01 {h:02d}:00:00"), n) for h, n in [(1, 5), (2, 7), (3, 6), (6, 9)]]
    rows += [("s", ts("2024-01-01 23:00:00"), 4), ("s", ts("2024-01-02 00:00:00"), 2)]
    spikes = spark.createDataFrame(rows, "region string, bucket_start timestamp, failed_count bigint")
    got = sorted(tuple(r) for r in outliers.spike_windows(spikes, "region", 60).collect())
    assert got == [
        ("r", ts("2024-01-01 01:00:00"), ts("2024-01-01 04:00:00"), 3, 18),
        ("r", ts("2024-01-01 06:00:00"), ts("2024-01-01 07:00:00"), 1, 9),
        ("s", ts("2024-01-01 23:00:00"), ts("2024-01-02 01:00:00"), 2, 6),
    ]


def test_one_pass_reconciliation(edge_valid, spark):
    got = {r["check"]: (r["expected"], r["actual"], r["matches"])
           for r in verification.reconcile_by_key(edge_valid, "region").collect()}
    assert got == {"rows": (10.0, 10.0, True), "failures": (6.0, 6.0, True), "amount": (121.5, 121.5, True)}
    empty = verification.reconcile_by_key(transactions(spark, []), "region").collect()
    assert {r["check"]: (r["expected"], r["actual"], r["matches"]) for r in empty} == {
        "rows": (0.0, 0.0, True), "failures": (0.0, 0.0, True), "amount": (0.0, 0.0, True)}


def test_overlap_counts_each_row_once(spark):
    rows = spark.createDataFrame(
        [("web", "N", 1, 10), ("web", "N", 2, 20), ("web", "N", None, 30), (None, "S", 1, 10), ("app", "N", 3, 30)],
        "channel string, region string, k int, v int",
    )
    # The reference repeats (1, 10): a matching row still counts once.
    reference = spark.createDataFrame([(1, 10), (1, 10), (2, 99), (None, 30)], "k int, v int")
    got = sorted(
        ((r["channel"] or "", r["region"], r["rows"], r["overlapping_rows"], r["overlap_share"])
         for r in quality.overlap_by(rows, reference, ["k", "v"], ["channel", "region"]).collect())
    )
    assert got == [("", "S", 1, 1, 1.0), ("app", "N", 1, 0, 0.0), ("web", "N", 3, 1, 1 / 3)]
