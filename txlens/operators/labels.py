"""Repair of misspelt labels, so that rows are not lost over a capital or a space."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.contract import STATUS, VALID_STATUSES
from txlens.session import new_run_folder
from txlens.sources.writers import write_dataset


def folded(column: str) -> Column:
    """A label without outer spaces and in small ASCII letters, for comparing."""
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)


def repair_status(df: DataFrame, status: str = STATUS) -> DataFrame:
    """Give statuses that differ from an allowed one only in case or outer spaces its spelling."""
    repaired = F.col(status)
    for allowed in VALID_STATUSES:
        repaired = F.when(folded(status) == allowed.lower(), allowed).otherwise(repaired)
    return df.withColumn(status, repaired)


def unify_labels(df: DataFrame, column: str = "region") -> DataFrame:
    """Give labels that differ only in case or outer spaces their most frequent spelling.

    Spellings are counted without outer spaces; ties go to the smallest.
    NULLs stay NULL.
    """
    spellings = df.where(F.col(column).isNotNull()).groupBy(F.trim(column).alias("_spelling")).agg(
        F.count("*").alias("_rows")
    )
    chosen = spellings.groupBy(folded("_spelling").alias("_folded")).agg(
        F.min(F.struct(-F.col("_rows"), F.col("_spelling"))).getField("_spelling").alias("_chosen")
    )
    # Written first: Spark then knows how few rows these are, and joins them without moving the others.
    path = write_dataset(chosen, new_run_folder(df.sparkSession, "label-spellings"))
    chosen = df.sparkSession.read.schema(chosen.schema).parquet(path)
    return df.join(chosen, folded(column) == F.col("_folded"), "left").select(
        *(F.col("_chosen").alias(name) if name == column else F.col(name) for name in df.columns)
    )
