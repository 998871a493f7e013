"""Intermediate tables kept in the cluster's shared folder.

A staged table is written once and read by several later steps. It cuts the
lineage, so a lost executor costs a re-read and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from txlens.session import new_run_folder


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared one and read it back."""
    spark = df.sparkSession
    folder = new_run_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
