"""Self-checks: a fixed sample summary and reconciliation of metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.contract import AMOUNT, FAILED_STATUS, STATUS
from txlens.functions.rules import is_failed

# Sample order: time first, then the remaining columns, so equal rows are
# interchangeable and the sample is fixed.
SAMPLE_ORDER = [
    "transaction_datetime",
    "user_id",
    "product_id",
    "purchase_amount",
    "product_category",
    "region",
    "city",
    "transaction_status",
]


def sample_summary(valid: DataFrame, n: int = 1000) -> DataFrame:
    """Size, total amount and unrounded failure share of the first ``n`` rows.

    The sample is the first ``n`` rows by :data:`SAMPLE_ORDER`, ascending with
    NULLs first; sort and limit plan as a top-k, so no full sort happens.
    Output: one row (sample_rows, total_amount, failed_ratio); the last two
    are NULL for an empty sample.
    """
    sample = valid.select(*SAMPLE_ORDER).orderBy(*[F.col(c).asc_nulls_first() for c in SAMPLE_ORDER]).limit(n)
    return sample.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.sum(AMOUNT).alias("total_amount"),
        F.avg(is_failed().cast("double")).alias("failed_ratio"),
    )


def _compare(whole: DataFrame, sales: DataFrame, rates: DataFrame, tolerance: float) -> DataFrame:
    by_sales = sales.agg(F.coalesce(F.sum("total_sales"), F.lit(0.0)).cast("double").alias("a_amount"))
    by_rates = rates.agg(
        F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("double").alias("a_rows"),
        F.coalesce(F.sum("failed_transactions"), F.lit(0)).cast("double").alias("a_failures"),
    )
    return _checks(whole.crossJoin(F.broadcast(by_sales)).crossJoin(F.broadcast(by_rates)), tolerance)


def _checks(totals: DataFrame, tolerance: float) -> DataFrame:
    """Three check rows from one row holding e_* (expected) and a_* (actual)."""
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                F.col(f"e_{name}").alias("expected"),
                F.col(f"a_{name}").alias("actual"),
            )
            for name in ("rows", "failures", "amount")
        ]
    )
    return totals.select(F.inline(entries)).withColumn(
        "matches",
        F.abs(F.col("expected") - F.col("actual"))
        <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(F.col("expected"))),
    )


def reconcile_known(
    sales: DataFrame,
    rates: DataFrame,
    rows: int,
    failures: int,
    amount: float | None,
    tolerance: float = 1e-9,
) -> DataFrame:
    """As :func:`reconcile`, with the whole-table totals already known (for
    example observed while the valid rows were written), so the valid rows
    are not scanned again."""
    whole = sales.sparkSession.range(1).select(
        F.lit(float(rows)).alias("e_rows"),
        F.lit(float(failures)).alias("e_failures"),
        F.lit(float(amount or 0.0)).alias("e_amount"),
    )
    return _compare(whole, sales, rates, tolerance)


def reconcile(
    valid: DataFrame,
    sales: DataFrame,
    rates: DataFrame,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Whole-table totals of valid rows against the per-group metric tables.

    Three rows (check, expected, actual, matches): 'rows' is the valid row
    count against the sum of total_transactions, 'failures' the valid Failed
    rows against the sum of failed_transactions, 'amount' the sum of amounts
    against the sum of total_sales. They match when they differ by at most
    ``tolerance * max(1, |expected|)``. Each side is a one-row aggregate.
    """
    whole = valid.agg(
        F.count(F.lit(1)).cast("double").alias("e_rows"),
        F.count_if(F.col(STATUS) == F.lit(FAILED_STATUS)).cast("double").alias("e_failures"),
        F.coalesce(F.sum(AMOUNT), F.lit(0.0)).cast("double").alias("e_amount"),
    )
    return _compare(whole, sales, rates, tolerance)


def reconcile_by_key(valid: DataFrame, key: str = "region", tolerance: float = 1e-9) -> DataFrame:
    """:func:`reconcile` of valid rows against their own per-key totals, in
    one scan.

    One GROUPING SETS aggregation yields both the whole-table totals (the
    empty set) and the per-key rows; a second, global aggregation over its
    small output sums the per-key rows and picks the whole-table row, and
    the two are compared.
    """
    failed = F.col(STATUS) == F.lit(FAILED_STATUS)
    grouped = valid.groupingSets([[key], []], key).agg(
        F.grouping(key).alias("_g"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(failed).alias("_failures"),
        F.sum(AMOUNT).alias("_amount"),
    )
    whole = F.col("_g") == 1

    def side(flag, column, default):
        return F.coalesce(F.sum(F.when(flag, F.col(column))), F.lit(default)).cast("double")

    totals = grouped.agg(
        side(whole, "_rows", 0).alias("e_rows"),
        side(whole, "_failures", 0).alias("e_failures"),
        side(whole, "_amount", 0.0).alias("e_amount"),
        side(~whole, "_rows", 0).alias("a_rows"),
        side(~whole, "_failures", 0).alias("a_failures"),
        side(~whole, "_amount", 0.0).alias("a_amount"),
    )
    return _checks(totals, tolerance)
