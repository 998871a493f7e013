"""Typed scans of transaction files.

The schema is always imposed, never inferred: Parquet columns bind by name and
a missing column reads as NULL; CSV fields bind by position, unparseable
fields become NULL and no record is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.contract import CONTRACT_SCHEMA

# Options of the permissive CSV reader. Empty fields are NULL; 'NaN' reads as
# NaN; whitespace is kept so that ' Failed' stays distinct from 'Failed'.
CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "encoding": "UTF-8",
}

SOURCE_FILE = "source_file"


def read_parquet_transactions(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType = CONTRACT_SCHEMA,
) -> DataFrame:
    """Parquet files bound by column name to ``schema``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).parquet(*paths)


def read_csv_transactions(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType = CONTRACT_SCHEMA,
    time_zone: str = "UTC",
    with_source_file: bool = False,
) -> DataFrame:
    """CSV files with a header line, fields bound by position to ``schema``.

    Each file's first line is skipped as its header; blank lines give no
    record; a header repeated inside a file is an ordinary (mostly NULL)
    record. Short rows are padded with NULL and extra fields dropped. Times
    without an offset are read in ``time_zone``.

    With ``with_source_file`` a ``source_file`` column holds the path of the
    file each record came from.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("timeZone", time_zone)
    df = reader.csv(paths)
    if with_source_file:
        df = df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
    return df


def read_transactions(
    spark: SparkSession,
    path: str | list[str],
    source_format: str,
    partitions: int | None = None,
) -> DataFrame:
    """Read CSV or Parquet by the contract schema, optionally rebalanced.

    ``partitions`` spreads the rows round-robin over that many partitions
    (a full shuffle); leave it unset to keep the scan's own splits, which is
    the better choice for splittable files.
    """
    fmt = source_format.lower()
    if fmt == "csv":
        df = read_csv_transactions(spark, path)
    elif fmt == "parquet":
        df = read_parquet_transactions(spark, path)
    else:
        raise ValueError(f"unsupported source format: {source_format!r} (use 'csv' or 'parquet')")
    if partitions is not None:
        df = rebalance(df, partitions)
    return df


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions (round-robin shuffle)."""
    if partitions < 1:
        raise ValueError("partitions must be positive")
    return df.repartition(partitions)


def stored_schema(spark: SparkSession, path: str | list[str], source_format: str = "parquet") -> T.StructType:
    """The schema the files carry themselves (Parquet footers), not the contract."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.format(source_format).load(paths).schema
