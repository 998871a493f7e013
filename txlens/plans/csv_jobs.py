"""Ingest of delivered CSV files.

Files are parsed permissively by the contract schema: each file's first line
is its header, blank lines give no record, fields bind by position, and any
field that does not parse as its column's type is NULL. No record is dropped:
every record is marked curated or rejected by the validity rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.rules import is_valid
from txlens.plans.jobs import SplitResult, read_split_with_outcome, run_batch, split_and_write
from txlens.sources.readers import read_csv_transactions


def read_delivered(spark: SparkSession, path: str | list[str], with_source_file: bool = False) -> DataFrame:
    """All records of the CSV files under ``path``, before validation.

    Times without an offset are read as UTC.
    """
    return read_csv_transactions(spark, path, time_zone="UTC", with_source_file=with_source_file)


def ingest_csv(spark: SparkSession, path: str | list[str], split_root: str) -> SplitResult:
    """Parse the files, mark each record, write curated and rejected sides."""
    return split_and_write(read_delivered(spark, path), split_root)


def batch_report(
    spark: SparkSession, path: str | list[str], curated_path: str, rejected_path: str, metrics_root: str | None = None
) -> DataFrame:
    """The whole batch run over delivered files: (section, item, value) of every figure, spike and check.

    Curated and rejected records replace what was at their two paths. Metric
    tables are written only under a ``metrics_root``; the rest of the report
    does not depend on it.
    """
    run = run_batch(spark, path, "csv", (curated_path, rejected_path), metrics_root)
    return spark.createDataFrame(run.figures(), "section string, item string, value double")


def file_accounting(records: DataFrame, files: DataFrame | None = None, file_col: str = "source_file") -> DataFrame:
    """Per file: records read, and how many were curated or rejected.

    ``files`` optionally lists every delivered file (one ``file_col`` row
    each), so a file holding only its header shows records 0. It is joined
    on the aggregated per-file counts, one row per file on each side.
    """
    valid = is_valid()
    counts = records.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(valid).alias("curated"),
        F.count_if(~valid).alias("rejected"),
    )
    if files is None:
        return counts
    return files.join(counts, file_col, "left").select(
        file_col,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "curated", "rejected")],
    )


__all__ = ["batch_report", "file_accounting", "ingest_csv", "read_delivered", "read_split_with_outcome"]
