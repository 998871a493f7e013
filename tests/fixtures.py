"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from txlens.contract import CONTRACT_SCHEMA

# A small delivery with one row per edge case: a time on a bucket edge, an
# unparseable time, a NULL region, zero, negative and non-numeric amounts, a
# status in the wrong case, NULL statuses and a non-numeric user id.
EDGE_CSV = """\
user_id,product_id,product_category,transaction_datetime,purchase_amount,region,city,transaction_status
1,10,Books,2024-01-01 10:00:00,10.0,North,A,Success
2,10,Books,2024-01-01 10:00:00,20.0,North,A,Failed
3,10,Toys,2024-01-01 10:59:59,30.0,North,B,Failed
4,20,Toys,2024-01-01 11:00:00,15.0,North,B,Failed
5,20,Toys,2024-01-01 15:30:00,15.0,North,B,Failed
6,30,Food,2024-01-01 10:15:00,5.0,South,C,Success
7,30,Food,2024-01-01 10:20:00,7.5,South,C,Pending
8,40,Food,not-a-date,8.0,East,D,Failed
9,50,Food,2024-01-01 12:00:00,9.0,,E,Failed
10,10,Books,2024-01-01 12:00:00,0.0,North,A,Success
11,10,Books,2024-01-01 12:00:00,-5.0,North,A,Failed
12,10,Books,2024-01-01 12:00:00,abc,North,A,Success
13,10,Books,2024-01-01 12:00:00,4.0,North,A,failed
14,10,Books,2024-01-01 12:00:00,4.0,North,A,
15,10,Books,2024-01-01 12:00:00,,North,A,
x,60,Food,2024-01-01 12:00:00,2.0,East,D,Success
"""


def write_edge_csv(folder: str) -> str:
    path = os.path.join(folder, "edge.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(EDGE_CSV)
    return path


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def transactions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A contract-typed table from (user, product, category, time, amount,
    region, city, status) tuples."""
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


def ratio_table(spark: SparkSession, ratios: list[float], key: str = "region") -> DataFrame:
    rows = [(f"g{i}", 1, 0, r) for i, r in enumerate(ratios)]
    return spark.createDataFrame(
        rows, f"{key} string, total_transactions bigint, failed_transactions bigint, failed_ratio double"
    )
