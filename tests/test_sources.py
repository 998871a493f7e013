"""Typed scans: CSV parsing rules and conforming a drifted export."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from txlens.plans import csv_jobs
from txlens.sources.conform import conform_to_contract
from txlens.sources.readers import read_csv_transactions, read_parquet_transactions

HEADER = "user_id,product_id,product_category,transaction_datetime,purchase_amount,region,city,transaction_status"

# Made-up delivery lines, one parsing case each.
LINES = [
    "﻿" + HEADER,
    '1,10,Books,2025-03-04 10:11:12,12.50,North,"Port, Alder",Success',      # comma inside quotes
    '2,10,Books,2025-03-04T10:11:12.123456,1.999e+01,North,"Fort ""Old"" Calder",Failed',
    "",                                                                       # blank line
    "3,10,Books,2025-03-04,NaN,North,A,Pending",                              # bare date, NaN
    '4,10,Books,04/03/2025 10:11,"12,50",North,A,Success',                    # unparseable time and amount
    "3000000000,x10,Books,not-a-date,abc,North,A, Failed",                    # overflow, junk, leading space
    "5,10,Books,2025-03-04 10:11:12,7.0,South",                               # short row
    "6,10,Books,2025-03-04 10:11:12,8.0,South,B,Success,extra",               # extra field
    HEADER,                                                                   # header repeated mid-file
    "7,,,,,,,",                                                               # empty fields
]


def write_lines(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_csv_parsing_rules(spark, scratch):
    write_lines(scratch, "a.csv", LINES)
    rows = {r["user_id"]: r for r in read_csv_transactions(spark, scratch).collect() if r["user_id"] is not None}
    got = read_csv_transactions(spark, scratch).collect()
    assert len(got) == 9  # header skipped, blank line dropped, the rest kept
    assert rows[1]["city"] == "Port, Alder" and rows[1]["purchase_amount"] == 12.5
    assert rows[2]["city"] == 'Fort "Old" Calder' and rows[2]["purchase_amount"] == 19.99
    assert rows[2]["transaction_datetime"] == dt.datetime(2025, 3, 4, 10, 11, 12, 123456)
    assert rows[3]["transaction_datetime"] == dt.datetime(2025, 3, 4) and math.isnan(rows[3]["purchase_amount"])
    assert rows[4]["transaction_datetime"] is None and rows[4]["purchase_amount"] is None
    assert (rows[5]["city"], rows[5]["transaction_status"]) == (None, None)
    assert rows[6]["transaction_status"] == "Success"
    assert tuple(rows[7])[1:] == (None,) * 7
    junk = [r for r in got if r["transaction_status"] == " Failed"][0]
    assert (junk["user_id"], junk["product_id"], junk["transaction_datetime"], junk["purchase_amount"]) == (
        None, None, None, None)


def test_csv_times_are_utc_whatever_the_session_zone(spark, scratch):
    write_lines(scratch, "a.csv", [HEADER, "1,1,c,2025-03-04 10:00:00,1.0,r,x,Success"])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        epoch = read_csv_transactions(spark, scratch).selectExpr("unix_seconds(transaction_datetime) AS s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert epoch[0]["s"] == int(dt.datetime(2025, 3, 4, 10, tzinfo=dt.timezone.utc).timestamp())


def test_file_accounting_lists_header_only_files(spark, scratch):
    write_lines(scratch, "a.csv", [HEADER, "1,1,c,2025-03-04 10:00:00,1.0,r,x,Success", "2,1,c,,0,r,x,Success"])
    write_lines(scratch, "b.csv", [HEADER])
    records = csv_jobs.read_delivered(spark, scratch, with_source_file=True)
    files = spark.createDataFrame(
        [(f"file:{scratch}/a.csv",), (f"file:{scratch}/b.csv",)], "source_file string"
    )
    got = {os.path.basename(r[0]): tuple(r)[1:] for r in csv_jobs.file_accounting(records, files).collect()}
    assert got == {"a.csv": (2, 1, 1), "b.csv": (0, 0, 0)}


def test_parquet_scan_binds_by_name_and_fills_missing(spark, scratch):
    path = os.path.join(scratch, "p")
    spark.createDataFrame([("Success", 5.0, 1)], "transaction_status string, purchase_amount double, user_id int") \
        .write.parquet(path)
    row = read_parquet_transactions(spark, path).collect()[0]
    assert (row["user_id"], row["purchase_amount"], row["transaction_status"], row["city"]) == (1, 5.0, "Success", None)


def test_conform_drifted_export(spark):
    schema = T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("purchase_amount", T.DecimalType(12, 2)),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("channel", T.StringType()),
    ])
    df = spark.createDataFrame([(2**40, 7, Decimal("12.34"), "Failed", "web")], schema)
    out = conform_to_contract(df, extra=["channel"])
    assert out.columns[:8] == [
        "user_id", "product_id", "product_category", "transaction_datetime",
        "purchase_amount", "region", "city", "transaction_status",
    ] and out.columns[8] == "channel"
    assert [f.dataType.simpleString() for f in out.schema.fields[:8]] == [
        "int", "int", "string", "timestamp", "double", "string", "string", "string"]
    row = out.collect()[0]
    assert (row["user_id"], row["product_id"], row["purchase_amount"], row["city"], row["channel"]) == (
        None, 7, 12.34, None, "web")


def test_contract_read_refuses_a_wider_stored_type(spark, scratch):
    path = os.path.join(scratch, "wide")
    spark.range(3).selectExpr("id + 3000000000 AS user_id").write.parquet(path)
    with pytest.raises(Exception):
        read_parquet_transactions(spark, path).collect()
    # The conforming path reads it instead, with values beyond 32 bits as NULL.
    conformed = conform_to_contract(spark.read.parquet(path)).collect()
    assert [r["user_id"] for r in conformed] == [None, None, None]
