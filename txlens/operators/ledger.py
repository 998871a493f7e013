"""One ledger over several feeds that report the same purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PURCHASE_KEYS = {
    "user_id": "bigint",
    "product_id": "bigint",
    "transaction_datetime": "timestamp",
    "purchase_amount": "double",
}
LABELS = ("product_category", "region", "city", "transaction_status")


def combine_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """All rows of the feeds with common types and the name of their ``feed``.

    Ids become 64-bit integers and amounts doubles; a label that a feed lacks is NULL.
    """

    def shaped(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(key).cast(kind).alias(key) for key, kind in PURCHASE_KEYS.items()),
            *((F.col(c) if c in rows.columns else F.lit(None)).cast("string").alias(c) for c in LABELS),
            F.lit(name).alias("feed"),
        )

    return reduce(DataFrame.union, (shaped(name, rows) for name, rows in feeds.items()))


def merge_purchases(rows: DataFrame, feeds: list[str]) -> DataFrame:
    """One row per purchase, with the number of its rows in each feed as ``<feed>_rows``.

    Rows with equal buyer, product, time and amount are one purchase; a row
    with a NULL among these is a purchase of its own. The labels come from one
    row of the first feed, in the order of ``feeds``, that has the purchase.
    """
    keys = list(PURCHASE_KEYS)
    complete = reduce(lambda a, b: a & b, (F.col(key).isNotNull() for key in keys))
    place = F.array_position(F.array(*map(F.lit, feeds)), F.col("feed"))
    merged = (
        rows.where(complete)
        .groupBy(*keys)
        .agg(
            F.min(F.struct(place.alias("place"), *LABELS)).alias("first"),
            *(F.count_if(F.col("feed") == name).alias(f"{name}_rows") for name in feeds),
        )
        .select(*keys, *(f"first.{label}" for label in LABELS), *(f"{name}_rows" for name in feeds))
    )
    single = rows.where(~complete).select(
        *keys, *LABELS, *((F.col("feed") == name).cast("bigint").alias(f"{name}_rows") for name in feeds)
    )
    return merged.union(single)
