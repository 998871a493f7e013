"""Streaming jobs over small drops written by the test."""

import datetime as dt
import os

import pytest

from tests.helpers import assert_same_rows
from txlens.streaming import alerts
from txlens.streaming import drops as stream


def t(s):
    return dt.datetime.fromisoformat(s)


# Three drops in landing order. Drop 1's newest row is 12:00, so before drop
# 2 the cutoff is 06:00; drop 2 reaches 20:00, so before drop 3 it is 14:00.
DROPS = [
    (1, t("2024-01-02 00:00:00"), [
        (1, 1, "c", t("2024-01-01 10:00:00"), 5.0, "North", "A", "Failed"),
        (2, 1, "c", t("2024-01-01 12:00:00"), 5.0, "North", "A", "Success"),
        (3, 2, "d", None, 5.0, None, "B", "Failed"),
    ]),
    (2, t("2024-01-02 01:00:00"), [
        (4, 1, "c", t("2024-01-01 05:59:59"), 5.0, "North", "A", "Failed"),      # late
        (5, 1, "c", t("2024-01-01 06:00:00"), 5.0, "North", "A", "Failed"),      # late: at the cutoff
        (6, 1, "c", t("2024-01-01 06:00:00.000001"), 5.0, "North", "A", "Failed"),
        (7, 2, "d", t("2024-01-01 20:00:00"), -1.0, "South", "B", "Failed"),     # rejected, still moves W
    ]),
    (3, t("2024-01-02 02:00:00"), [
        (8, 1, "c", t("2024-01-01 13:59:00"), 5.0, "South", "B", "Failed"),      # late
        (9, 1, "c", t("2024-01-01 14:30:00"), 5.0, None, "B", "Failed"),
        (10, 1, "c", t("2024-01-01 14:45:00"), 5.0, None, "B", "Pending"),
        (10, 1, "c", t("2024-01-01 14:45:00"), 5.0, None, "B", "Pending"),        # repeated row
    ]),
]


@pytest.fixture()
def landing(spark, scratch):
    folder = os.path.join(scratch, "landing")
    for drop_id, landed, rows in DROPS:
        df = spark.createDataFrame([(drop_id, landed, *r) for r in rows], stream.DROP_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.mark.parametrize("per_batch", [1, 2, 3])
def test_lateness_is_per_drop_whatever_the_batch_size(spark, scratch, landing, per_batch):
    out = os.path.join(scratch, f"lateness-{per_batch}")
    stream.track_lateness(stream.read_drops(spark, landing, per_batch), out, out + "-ckpt")
    late = [tuple(r) for r in stream.read_late_rows(spark, out).collect()]
    assert_same_rows(late, [
        (2, t("2024-01-02 01:00:00"), 2, t("2024-01-01 05:59:59")),
        (3, t("2024-01-02 02:00:00"), 1, t("2024-01-01 13:59:00")),
    ])
    buckets = [tuple(r) for r in stream.read_failure_buckets(spark, out).collect()]
    assert_same_rows(buckets, [
        ("North", t("2024-01-01 10:00:00"), 1),
        ("North", t("2024-01-01 06:00:00"), 1),
        (None, t("2024-01-01 14:00:00"), 1),
    ])


def test_ingest_and_accounting(spark, scratch, landing):
    out = os.path.join(scratch, "ingest")
    stream.ingest_drops(stream.read_drops(spark, landing, 2), out, out + "-ckpt")
    rows = stream.read_ingested(spark, out)
    assert rows.count() == 11
    assert {r["outcome"] for r in rows.where("user_id = 7").collect()} == {"rejected"}
    acc = os.path.join(scratch, "accounting")
    stream.account_drops(stream.read_drops(spark, landing, 1), acc, acc + "-ckpt")
    got = [tuple(r) for r in stream.read_accounting(spark, acc).collect()]
    assert_same_rows(got, [
        (1, t("2024-01-02 00:00:00"), 3, 3, 0),
        (2, t("2024-01-02 01:00:00"), 4, 3, 1),
        (3, t("2024-01-02 02:00:00"), 4, 4, 0),
    ])


def test_running_totals(spark, scratch, landing):
    def run(job, name, **kw):
        out = os.path.join(scratch, name)
        job(stream.read_drops(spark, landing, 1), out, out + "-ckpt", **kw)
        return [tuple(r) for r in stream.read_latest_snapshot(spark, out).collect()]

    assert_same_rows(run(stream.running_sales_by_region, "sales"), [("North", 25.0), ("South", 5.0), (None, 20.0)])
    assert_same_rows(run(stream.running_failure_rate, "rate"), [
        ("North", 5, 4, 0.8), ("South", 1, 1, 1.0), (None, 4, 2, 0.5),
    ])
    assert_same_rows(run(stream.running_status_share, "share"), [
        ("Failed", 7, 0.7), ("Success", 1, 0.1), ("Pending", 2, 0.2),
    ])
    assert_same_rows(run(stream.running_top_products, "top", k=1), [(1, "c", 9, 45.0)], ordered=True)


def land(spark, folder, drop_id, landed, rows):
    df = spark.createDataFrame([(drop_id, landed, *r) for r in rows], stream.DROP_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def test_a_file_with_an_old_time_is_still_ingested(spark, scratch, landing):
    out = os.path.join(scratch, "old")
    stream.ingest_drops(stream.read_drops(spark, landing, 1), out, out + "-ckpt")
    before = set(os.listdir(landing))
    land(spark, landing, 4, t("2024-01-03 00:00:00"), DROPS[0][2])
    for name in set(os.listdir(landing)) - before:
        eight_days_ago = os.path.getmtime(os.path.join(landing, name)) - 8 * 86400
        os.utime(os.path.join(landing, name), (eight_days_ago, eight_days_ago))
    stream.ingest_drops(stream.read_drops(spark, landing, 1), out, out + "-ckpt")
    assert stream.read_ingested(spark, out).count() == 14


def test_a_drop_without_rows_changes_nothing(spark, scratch):
    folder, out = os.path.join(scratch, "with-empty"), os.path.join(scratch, "lateness")
    for drop in [DROPS[0], (9, t("2024-01-02 00:30:00"), []), *DROPS[1:]]:
        land(spark, folder, *drop)
        stream.track_lateness(stream.read_drops(spark, folder, 1), out, out + "-ckpt")
    late = [tuple(r) for r in stream.read_late_rows(spark, out).collect()]
    assert_same_rows(late, [
        (2, t("2024-01-02 01:00:00"), 2, t("2024-01-01 05:59:59")),
        (3, t("2024-01-02 02:00:00"), 1, t("2024-01-01 13:59:00")),
    ])


def test_the_top_products_of_many_micro_batches_match_one(spark, scratch, landing):
    def run(name, drops_per_batch):
        out = os.path.join(scratch, name)
        drops = stream.read_drops(spark, landing, drops_per_batch)
        stream.running_top_products(drops, out, os.path.join(scratch, f"{name}-checkpoint"), k=2)
        return [tuple(r) for r in stream.read_latest_snapshot(spark, out).collect()]

    assert_same_rows(run("single", 1), run("whole", 100), ordered=True)


def test_a_snapshot_before_the_first_valid_row_is_empty(spark, scratch):
    folder = os.path.join(scratch, "landing")
    spark.createDataFrame([], stream.DROP_SCHEMA).coalesce(1).write.parquet(folder)
    out = os.path.join(scratch, "sales")
    stream.running_sales_by_region(stream.read_drops(spark, folder), out, os.path.join(scratch, "checkpoint"))
    assert stream.read_latest_snapshot(spark, out).collect() == []


@pytest.mark.parametrize("per_batch", [1, 2, 3])
def test_the_ledger_names_the_first_drop_whatever_the_batch_size(spark, scratch, per_batch):
    folder, out = os.path.join(scratch, "again"), os.path.join(scratch, f"ledger-{per_batch}")
    again, other = DROPS[0][2][0], DROPS[1][2]
    # Later drops are larger files, which a task reads first.
    for drop_id, rows in [(1, [again]), (2, [again, *other]), (3, [again] * 500 + other)]:
        land(spark, folder, drop_id, t(f"2024-01-02 0{drop_id}:00:00"), rows)
    stream.keep_ledger(stream.read_drops(spark, folder, per_batch), out, out + "-checkpoint")
    found = [(r["user_id"], r["drop_id"], r["landed_at"]) for r in stream.read_ledger(spark, out).collect()]
    first, second = t("2024-01-02 01:00:00"), t("2024-01-02 02:00:00")
    assert_same_rows(found, [(1, 1, first), (4, 2, second), (5, 2, second), (6, 2, second)])


def test_alerts_keep_to_the_streams_few_shuffle_partitions(spark, scratch, landing, monkeypatch):
    used = []

    def write(rows, *args, **options):
        used.append(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        stream._write_partition(rows, *args, **options)

    monkeypatch.setattr(alerts, "_write_partition", write)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        alerts.alert_outages(stream.read_drops(spark, landing, 2), f"{scratch}/out", f"{scratch}/checkpoint")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert used == [str(stream.STREAM_PARTITIONS)] * 2
