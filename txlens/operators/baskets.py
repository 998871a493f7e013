"""Which products belong together: sets that many buyers own, and the most central products."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.contract import STATUS, SUCCESS_STATUS
from txlens.session import shared_folder

DAMPING = 0.85
# Largest relative change of a centrality in one round at which the rounds end.
SETTLED = 1e-5
ROUNDS_PER_CHECKPOINT = 2


def frequent_sets(valid: DataFrame, min_buyers: int = 10, min_share: float = 0.001, min_size: int = 3) -> DataFrame:
    """(products, buyers, support) of product sets that enough buyers own entirely.

    Counts successful purchases. Products with too few buyers can be in no such
    set and leave first; the sets grow along shared patterns, so pairs are
    never formed within a buyer's collection.
    """
    owned = (
        valid.where((F.col(STATUS) == SUCCESS_STATUS) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id")
        .distinct()
    )
    buyers = owned.select("user_id").distinct().count()
    enough = max(min_buyers, math.ceil(buyers * min_share - 1e-9))
    common = owned.groupBy("product_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= enough)
    collections = (
        owned.join(common, "product_id", "left_semi")
        .groupBy("user_id")
        .agg(F.collect_list("product_id").alias("items"))
        .where(F.size("items") >= min_size)
    )
    collections = collections.withColumn("items", F.array_sort("items"))
    # The share is of these collections; half a buyer less keeps rounding from losing a set.
    counted = max(1, collections.count())
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (enough - 0.5) / counted))
    found = growth.fit(collections).freqItemsets.where((F.size("items") >= min_size) & (F.col("freq") >= enough))
    return found.select(
        F.array_sort("items").alias("products"), F.col("freq").alias("buyers"), (F.col("freq") / buyers).alias("support")
    )


def centrality(pairs: DataFrame) -> DataFrame:
    """(product_id, neighbours, centrality) of products in the graph of ``pairs``.

    ``pairs`` has product_a, product_b and baskets, each pair once. Centrality
    is the share of time that a shopper spends on a product who moves on along
    pairs in proportion to their baskets, and starts anew anywhere in 15% of
    the moves. All centralities add up to 1.

    Moves go both ways along a pair, so the rounds can use the last two results
    (Chebyshev acceleration) and need a third of the usual number.
    """
    shared_folder(pairs.sparkSession)  # makes sure a checkpoint folder is set
    ways = pairs.select("product_a", "product_b", "baskets").union(pairs.select("product_b", "product_a", "baskets"))
    ways = ways.toDF("product_id", "other", "baskets")
    products = ways.groupBy("product_id").agg(F.count("*").alias("neighbours"), F.sum("baskets").alias("weight")).checkpoint()
    count, total = products.agg(F.count("*"), F.sum("weight")).first()
    if not count:
        return products.select("product_id", "neighbours", F.lit(0.0).alias("centrality"))
    moves = (
        ways.join(products.select(F.col("product_id").alias("other"), "weight"), "other")
        .select("product_id", "other", (DAMPING * F.col("baskets") / F.col("weight")).alias("part"))
        .checkpoint()
    )
    ranks = products.select("product_id", (F.col("weight") / total).alias("rank"), F.lit(0.0).alias("before"))
    speed, change = 1.0, math.inf
    while change > SETTLED:
        for _ in range(ROUNDS_PER_CHECKPOINT):
            arriving = (
                moves.join(ranks.select(F.col("product_id").alias("other"), "rank"), "other")
                .groupBy("product_id")
                .agg(F.sum(F.col("part") * F.col("rank")).alias("arriving"))
            )
            moved = (1 - DAMPING) / count + F.col("arriving")
            ranks = arriving.join(ranks, "product_id").select(
                "product_id",
                (speed * (moved - F.col("before")) + F.col("before")).alias("rank"),
                F.col("rank").alias("before"),
            )
            speed = 1 / (1 - DAMPING**2 / 2) if speed == 1 else 1 / (1 - DAMPING**2 * speed / 4)
        ranks = ranks.checkpoint()
        change = ranks.agg(F.max(F.abs(F.col("rank") / F.col("before") - 1))).first()[0]
    return products.join(ranks, "product_id").select("product_id", "neighbours", F.col("rank").alias("centrality"))
