"""Writing result tables.

Every write replaces the target as a whole (mode 'overwrite'), so running a
job again after an interrupted run leaves the same output as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path``, replacing what was there."""
    # Static, whatever the session says: a partition without new rows must not keep its old ones.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back_count(spark: SparkSession, path: str) -> int:
    """Row count of a written Parquet dataset (answered from file footers)."""
    return spark.read.parquet(path).count()
