"""Data-quality operators: profile raw rows and split valid from rejected.

All profiles are a single global aggregation (partial aggregates per task,
one tiny final merge), so they cost one scan of the columns they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.contract import CONTRACT_COLUMNS, CONTRACT_TYPE_NAMES
from txlens.functions.rules import is_valid, outcome, rejection_flags, valid_filter
from txlens.operators.timeline import bucket_start

OUTCOME = "outcome"


def _rows_from_one_row_aggregate(agg_row: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one output row per struct in ``entries``."""
    return agg_row.select(F.inline(F.array(*entries)))


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count of each column in one pass: (column_name, null_count).

    NaN, infinities and empty strings are values, not NULL. A requested column
    the table lacks gets a NULL count. On an empty table every count is 0.
    """
    columns = list(columns or CONTRACT_COLUMNS)
    present = set(df.columns)
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns) if c in present]
    counts = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("_unused"))
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(f"n{i}") if c in present else F.lit(None).cast("bigint")).alias("null_count"),
        )
        for i, c in enumerate(columns)
    ]
    return _rows_from_one_row_aggregate(counts, entries)


def _type_rows(schema: T.StructType, expected: dict[str, str]) -> list[tuple[str, str, str | None, bool]]:
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    return [(name, exp, actual.get(name), actual.get(name) == exp) for name, exp in expected.items()]


def schema_conformance(
    spark: SparkSession,
    schema: T.StructType,
    expected: dict[str, str] | None = None,
) -> DataFrame:
    """Compare a stored schema with the contract, one row per contract column.

    Rows are (column_name, expected_type, actual_type, matches); actual_type
    is NULL for a missing column, and names match exactly. Columns outside
    the contract are ignored. Reads no data rows: ``schema`` is metadata, and
    the rows are literals evaluated in the JVM (no Python worker).
    """
    expected = dict(expected or CONTRACT_TYPE_NAMES)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(exp).alias("expected_type"),
            F.lit(act).cast("string").alias("actual_type"),
            F.lit(match).alias("matches"),
        )
        for name, exp, act, match in _type_rows(schema, expected)
    ]
    return _rows_from_one_row_aggregate(spark.range(1), entries)


def quality_report(df: DataFrame, expected: dict[str, str] | None = None) -> DataFrame:
    """NULL count and type check of each contract column, in one pass.

    ``df`` must be the table as stored (not read through the contract schema),
    so that actual_type is the stored type. Rows are (column_name, null_count,
    expected_type, actual_type, matches).
    """
    expected = dict(expected or CONTRACT_TYPE_NAMES)
    columns = list(expected)
    present = set(df.columns)
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns) if c in present]
    counts = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("_unused"))
    entries = []
    for i, (name, exp, act, match) in enumerate(_type_rows(df.schema, expected)):
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                (F.col(f"n{i}") if name in present else F.lit(None).cast("bigint")).alias("null_count"),
                F.lit(exp).alias("expected_type"),
                F.lit(act).cast("string").alias("actual_type"),
                F.lit(match).alias("matches"),
            )
        )
    return _rows_from_one_row_aggregate(counts, entries)


def row_accounting(df: DataFrame) -> DataFrame:
    """One row: ingested, valid and rejected counts; valid + rejected = ingested."""
    valid = is_valid()
    return df.agg(
        F.count(F.lit(1)).alias("ingested"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("rejected"),
    )


def rejection_reasons(df: DataFrame) -> DataFrame:
    """Rows breaking each validity rule: (reason, rows), always all five reasons.

    A row breaking a status rule and an amount rule counts under both.
    """
    flags = rejection_flags()
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in flags.items()])
    entries = [F.struct(F.lit(name).alias("reason"), F.col(name).alias("rows")) for name in flags]
    return _rows_from_one_row_aggregate(counts, entries)


def rejection_reasons_by(df: DataFrame, key: str) -> DataFrame:
    """Rows breaking each validity rule per key: (key, reason, rows).

    Every key present gets all five reasons, zero counts included. One
    grouped aggregation of conditional counts, unpivoted per group.
    """
    flags = rejection_flags()
    counts = df.groupBy(key).agg(*[F.count_if(cond).alias(name) for name, cond in flags.items()])
    entries = [F.struct(F.lit(name).alias("reason"), F.col(name).alias("rows")) for name in flags]
    return counts.select(key, F.inline(F.array(*entries)))


def mark_outcome(df: DataFrame) -> DataFrame:
    """Add ``outcome``: 'curated' for valid rows, 'rejected' for the rest."""
    return df.withColumn(OUTCOME, outcome())


def valid_rows(df: DataFrame) -> DataFrame:
    """The curated side of the split: rows passing the validity rule."""
    return df.where(valid_filter())


def rejected_rows(df: DataFrame) -> DataFrame:
    """The rejected side: every row failing the rule, NULL status included."""
    return df.where(~is_valid())




def repeated_rows_by(df: DataFrame, key: str = "region", time_col: str = "transaction_datetime") -> DataFrame:
    """Exact repeats per key and UTC day: rows, distinct_rows, repeated_rows.

    Rows are compared on every column, NULLs equal. The first aggregation
    collapses identical rows (its key is the whole row, so no value is hot);
    the second sums per key and day. ``day_start`` is the UTC midnight of the
    row's time, NULL for rows without one.
    """
    copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    day = bucket_start(time_col, 24 * 60)
    return (
        copies.groupBy(F.col(key), day.alias("day_start"))
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
    )


def label_variants(df: DataFrame, column: str = "region") -> DataFrame:
    """Labels that differ only in case or surrounding spaces.

    One row per raw value whose normalised form (lower case, trimmed) has
    more than one raw spelling: (label_key, <column>, rows).
    """
    w = Window.partitionBy("label_key")
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.lower(F.trim(F.col(column))).alias("label_key"), F.col(column))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("_spellings") > 1)
        .drop("_spellings")
    )


def category_conflicts(df: DataFrame, product: str = "product_id", category: str = "product_category") -> DataFrame:
    """Products filed under more than one category.

    Per product with two or more non-NULL categories: categories (how many),
    usual_category (the most frequent, ties by name), usual_rows and
    other_rows. Counting happens per (product, category) first, so a hot
    product is one partial row per task before the window.
    """
    per = (
        df.where(F.col(product).isNotNull() & F.col(category).isNotNull())
        .groupBy(product, category)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(product)
    ranked = per.withColumn(
        "_rank", F.row_number().over(w.orderBy(F.col("_n").desc(), F.col(category).asc()))
    ).withColumn("categories", F.count(F.lit(1)).over(w)).withColumn("_all", F.sum("_n").over(w))
    return ranked.where((F.col("_rank") == 1) & (F.col("categories") > 1)).select(
        product,
        "categories",
        F.col(category).alias("usual_category"),
        F.col("_n").alias("usual_rows"),
        (F.col("_all") - F.col("_n")).alias("other_rows"),
    )


def cents(amount: str = "purchase_amount") -> Column:
    """Amount in whole cents, rounded half-up; NULL when not a finite number
    or beyond 64 bits."""
    return F.round(F.col(amount) * F.lit(100)).try_cast("bigint")


def overlap_by(
    rows: DataFrame,
    reference: DataFrame,
    match: list[str],
    group: list[str],
) -> DataFrame:
    """Per group of ``rows``: how many rows also occur in ``reference``.

    A row occurs when some reference row has equal, non-NULL values in all
    ``match`` columns. The test is a left-semi join, so repeats on the
    reference side never multiply a row; Spark shuffles both sides on the
    match columns (or broadcasts ``reference`` when it is small) and may
    prune the reference scan with a runtime Bloom filter. Both counts are
    grouped aggregates, joined on the group columns afterwards (one row per
    group on each side). Output: (group..., rows, overlapping_rows,
    overlap_share).
    """
    totals = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
    found = rows.where(_all_not_null(match)).join(reference.select(*match), match, "left_semi")
    hits = found.groupBy(*group).agg(F.count(F.lit(1)).alias("overlapping_rows"))
    return _null_safe_left_join(totals, hits, group).withColumn(
        "overlap_share", F.col("overlapping_rows") / F.col("rows")
    )


def _all_not_null(columns: list[str]) -> Column:
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def _null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "overlapping_rows")
    cond = F.col(keys[0]).eqNullSafe(F.col(f"_r_{keys[0]}"))
    for k in keys[1:]:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return (
        left.join(renamed, cond, "left")
        .select(*keys, "rows", F.coalesce(F.col("overlapping_rows"), F.lit(0)).alias("overlapping_rows"))
    )
