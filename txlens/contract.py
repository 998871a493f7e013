"""The eight-column transaction contract shared by every source and job."""

from __future__ import annotations

from pyspark.sql import types as T

# The contract's columns, in file order, with their Spark types.
CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("product_id", T.IntegerType(), True),
        T.StructField("product_category", T.StringType(), True),
        T.StructField("transaction_datetime", T.TimestampType(), True),
        T.StructField("purchase_amount", T.DoubleType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("transaction_status", T.StringType(), True),
    ]
)

CONTRACT_COLUMNS: list[str] = [f.name for f in CONTRACT_SCHEMA.fields]

# Type names as Spark prints them (DataType.simpleString), per contract column.
CONTRACT_TYPE_NAMES: dict[str, str] = {
    f.name: f.dataType.simpleString() for f in CONTRACT_SCHEMA.fields
}

# Payment outcomes that make a row valid; matched exactly, case-sensitive, untrimmed.
VALID_STATUSES: tuple[str, ...] = ("Success", "Failed", "Pending")
FAILED_STATUS = "Failed"
SUCCESS_STATUS = "Success"
PENDING_STATUS = "Pending"

# Column names used throughout.
STATUS = "transaction_status"
AMOUNT = "purchase_amount"
EVENT_TIME = "transaction_datetime"
REGION = "region"

# Outcome labels of the split.
CURATED = "curated"
REJECTED = "rejected"
