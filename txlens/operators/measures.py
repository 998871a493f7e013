"""Sales and failure measures over valid transactions.

Callers pass valid rows (see :func:`txlens.operators.quality.valid_rows`).
Sums include every payment outcome; counts count rows, so repeated rows
count each time. Grouping keys compare exactly and NULL is a group of its
own. Every measure is one grouped aggregation: Spark combines map-side, so a
hot key (one product, one region) reaches the shuffle as one partial row per
task rather than as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.contract import AMOUNT, FAILED_STATUS, PENDING_STATUS, STATUS, SUCCESS_STATUS, VALID_STATUSES
from txlens.functions.ratios import half_up_ratio

PRODUCT_KEYS = ("product_id", "product_category")


def _keys(key: str | list[str] | tuple[str, ...]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def sales_by(df: DataFrame, key: str | list[str] = "region", amount: str = AMOUNT) -> DataFrame:
    """Sum of amounts per key: (key..., total_sales)."""
    return df.groupBy(*_keys(key)).agg(F.sum(amount).alias("total_sales"))


def failure_rate_by(df: DataFrame, key: str | list[str] = "region", status: str = STATUS) -> DataFrame:
    """Per key: total_transactions, failed_transactions and failed_ratio.

    One aggregation with a conditional count, so groups without failures get
    0 and the NULL key gets its true count. The ratio is rounded half-up to
    four places on the exact fraction.
    """
    return (
        df.groupBy(*_keys(key))
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(F.col(status) == F.lit(FAILED_STATUS)).alias("failed_transactions"),
        )
        .withColumn("failed_ratio", half_up_ratio("failed_transactions", "total_transactions"))
    )


def grand_total(df: DataFrame, amount: str = AMOUNT) -> DataFrame:
    """One row: total_amount, the sum of all amounts (NULL when there are none)."""
    return df.agg(F.sum(amount).alias("total_amount"))


def _status_counts() -> list[Column]:
    return [F.count_if(F.col(STATUS) == F.lit(s)).alias(f"_n_{s}") for s in VALID_STATUSES]


def _status_entries(total: Column) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(s).alias("transaction_status"),
                F.col(f"_n_{s}").alias("transactions"),
                F.try_divide(F.col(f"_n_{s}"), total).alias("share"),
            )
            for s in VALID_STATUSES
        ]
    )


def status_share(df: DataFrame, with_counts: bool = False) -> DataFrame:
    """Share of rows in each status present: (transaction_status, share).

    One global aggregation of three conditional counts, unpivoted; statuses
    with no rows give no row, and an empty input gives an empty result.
    ``with_counts`` adds the ``transactions`` column before ``share``.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *_status_counts())
    shares = counts.select(F.inline(_status_entries(F.col("_total")))).where(F.col("transactions") > 0)
    cols = ["transaction_status", "transactions", "share"] if with_counts else ["transaction_status", "share"]
    return shares.select(*cols)


def status_share_by(df: DataFrame, key: str | list[str] = "region") -> DataFrame:
    """Within each key, rows and share of each status present.

    Output (key..., transaction_status, transactions, share); shares add up
    to 1 within a key. One grouped aggregation, unpivoted per group.
    """
    keys = _keys(key)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"), *_status_counts())
    return (
        counts.select(*keys, F.inline(_status_entries(F.col("_total"))))
        .where(F.col("transactions") > 0)
        .select(*keys, "transaction_status", "transactions", "share")
    )


def _product_totals(df: DataFrame, keys: list[str], amount: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.sum(amount).alias("revenue"),
    )


def rank_order(product_keys: tuple[str, ...] = PRODUCT_KEYS) -> list[Column]:
    """Order of product totals from the best seller down, the same in every run."""
    return [F.col("units_sold").desc(), F.col("revenue").desc()] + [
        F.col(k).asc_nulls_last() for k in product_keys
    ]


def top_products(
    df: DataFrame,
    k: int = 10,
    product_keys: tuple[str, ...] = PRODUCT_KEYS,
    amount: str = AMOUNT,
) -> DataFrame:
    """The ``k`` best-selling (product_id, product_category) groups.

    Ranked by units_sold (rows) descending, revenue descending, then the keys
    ascending with NULLs last, so ties resolve the same way every run. The
    sort and limit sit together and plan as a top-k (TakeOrderedAndProject):
    each task keeps its best ``k`` groups, no full sort.
    """
    totals = _product_totals(df, list(product_keys), amount)
    return totals.orderBy(*rank_order(product_keys)).limit(k)


def top_products_by(
    df: DataFrame,
    key: str | list[str] = "region",
    k: int = 10,
    product_keys: tuple[str, ...] = PRODUCT_KEYS,
    amount: str = AMOUNT,
) -> DataFrame:
    """The ``k`` best-selling products within each key, with rank_in_region.

    ``row_number() <= k`` over the key lets Spark plan a per-task group limit
    (WindowGroupLimit) before the shuffle, so each key's partition holds at
    most ``k`` candidates per upstream task.
    """
    keys = _keys(key)
    totals = _product_totals(df, keys + list(product_keys), amount)
    w = Window.partitionBy(*keys).orderBy(*rank_order(product_keys))
    return (
        totals.withColumn("rank_in_region", F.row_number().over(w))
        .where(F.col("rank_in_region") <= k)
        .select(*keys, *product_keys, "units_sold", "revenue", "rank_in_region")
    )


def scorecard_by(df: DataFrame, key: str | list[str] = "region", amount: str = AMOUNT) -> DataFrame:
    """Per key: sales, counts, failure ratio and success/pending shares.

    One aggregation; the columns agree with :func:`sales_by` and
    :func:`failure_rate_by` by construction.
    """
    keys = _keys(key)
    return (
        df.groupBy(*keys)
        .agg(
            F.sum(amount).alias("total_sales"),
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(F.col(STATUS) == F.lit(FAILED_STATUS)).alias("failed_transactions"),
            F.count_if(F.col(STATUS) == F.lit(SUCCESS_STATUS)).alias("_success"),
            F.count_if(F.col(STATUS) == F.lit(PENDING_STATUS)).alias("_pending"),
        )
        .select(
            *keys,
            "total_sales",
            "total_transactions",
            "failed_transactions",
            half_up_ratio("failed_transactions", "total_transactions").alias("failed_ratio"),
            (F.col("_success") / F.col("total_transactions")).alias("success_share"),
            (F.col("_pending") / F.col("total_transactions")).alias("pending_share"),
        )
    )


def daily_sales_by(df: DataFrame, key: str = "region", time_col: str = "transaction_datetime") -> DataFrame:
    """Per key and UTC day: total_sales and transactions of the rows.

    Days are [00:00, next 00:00) UTC (``F.window`` on the instant, so the
    session time zone does not shift them); rows without a time are left out.
    """
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.col(key), F.window(time_col, "1 day").start.alias("day_start"))
        .agg(F.sum(AMOUNT).alias("total_sales"), F.count(F.lit(1)).alias("transactions"))
    )
