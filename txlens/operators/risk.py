"""How likely a payment is to fail, learnt from past payments.

What is known of a payment before it is tried (region, city, category and hour
of the day) is turned into the failure odds seen with it in the past, and a
logistic regression weighs these odds.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.contract import EVENT_TIME
from txlens.functions.rules import is_failed
from txlens.sources.writers import write_dataset

# Rare values lean on the overall share as if they had this many payments more.
PRIOR_PAYMENTS = 100
LEAST = 1e-6
DAY_MICROS = 86_400_000_000


def signs() -> dict[str, Column]:
    """What a payment is judged by, as text; NULL is a value of its own."""
    hour = F.floor(F.pmod(F.unix_micros(EVENT_TIME), F.lit(DAY_MICROS)) / (DAY_MICROS // 24))
    return {
        "region": F.col("region"),
        "city": F.col("city"),
        "product_category": F.col("product_category"),
        "hour": hour.cast("string"),
    }


def train(valid: DataFrame, folder: str) -> bool:
    """Learn from valid payments and store the model in ``folder``; false if there are none.

    Payments are first counted by all they are judged by, so the rounds of the
    regression read counts and not payments. ``folder`` gets the odds of each
    value under ``odds`` and the weights under ``weights``.
    """
    spark = valid.sparkSession
    names = list(signs())
    counted = valid.groupBy(*(sign.alias(name) for name, sign in signs().items())).agg(
        F.count("*").alias("payments"), F.count_if(is_failed()).alias("failed")
    )
    counts = spark.read.schema(counted.schema).parquet(write_dataset(counted, f"{folder}/counts"))
    payments, failed = counts.agg(F.sum("payments"), F.sum("failed")).first()
    if not payments:
        return False
    share = min(max(failed / payments, LEAST), 1 - LEAST)
    by_value = counts.select("payments", "failed", F.explode(_pairs(names)).alias("sign")).groupBy("sign").agg(
        F.sum("payments").alias("payments"), F.sum("failed").alias("failed")
    )
    smoothed = (F.col("failed") + PRIOR_PAYMENTS * share) / (F.col("payments") + PRIOR_PAYMENTS)
    odds = by_value.select("sign.name", "sign.value", (F.log(smoothed / (1 - smoothed))).alias("odds"))
    write_dataset(odds, f"{folder}/odds")
    usual = math.log(share / (1 - share))
    known = _with_odds(counts, spark.read.parquet(f"{folder}/odds"), names, usual)
    outcomes = F.explode(
        F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("failed").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("payments") - F.col("failed")).cast("double").alias("weight")),
        )
    )
    rows = known.select(*(f"{name}_odds" for name in names), outcomes.alias("outcome")).select("*", "outcome.*")
    vectors = VectorAssembler(inputCols=[f"{name}_odds" for name in names], outputCol="features")
    regression = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30)
    model = regression.fit(vectors.transform(rows.where("weight > 0")))
    weights = [(name, float(weight)) for name, weight in zip(names, model.coefficients)]
    weights += [("constant", float(model.intercept)), ("usual", usual)]
    write_dataset(spark.createDataFrame(weights, "name string, weight double").coalesce(1), f"{folder}/weights")
    return True


def score(payments: DataFrame, folder: str) -> DataFrame:
    """``payments`` with failure_probability, by the model stored in ``folder``. New values count as usual ones."""
    spark = payments.sparkSession
    weights = {row["name"]: row["weight"] for row in spark.read.parquet(f"{folder}/weights").collect()}
    judged = payments.select(F.struct(*payments.columns).alias("payment"), *(sign.alias(name) for name, sign in signs().items()))
    known = _with_odds(judged, spark.read.parquet(f"{folder}/odds"), list(signs()), weights["usual"])
    total = F.lit(weights["constant"])
    for name in signs():
        total = total + F.col(f"{name}_odds") * weights[name]
    probability = F.greatest(F.lit(LEAST), F.least(F.lit(1 - LEAST), 1 / (1 + F.exp(-total))))
    return known.select("payment.*", probability.alias("failure_probability"))


def log_losses(scored: DataFrame, share: float) -> tuple[float | None, float | None]:
    """Mean log loss of the scores, and of predicting ``share`` for every payment."""

    def loss(probability: Column) -> Column:
        return -F.avg(F.log(F.when(is_failed(), probability).otherwise(1 - probability)))

    return tuple(scored.agg(loss(F.col("failure_probability")), loss(F.lit(min(max(share, LEAST), 1 - LEAST)))).first())


def stored_share(spark: SparkSession, folder: str) -> float:
    """The failed share of the payments that the stored model has learnt from."""
    return spark.read.parquet(f"{folder}/counts").agg(F.sum("failed") / F.sum("payments")).first()[0]


def _pairs(names: list[str]) -> Column:
    return F.array(*(F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in names))


def _with_odds(rows: DataFrame, odds: DataFrame, names: list[str], usual: float) -> DataFrame:
    """Add ``<name>_odds`` for each sign. The odds have one row per value, which Spark sees from their files."""
    for name in names:
        own = odds.where(F.col("name") == name).select(F.col("value").alias("_value"), F.col("odds").alias("_odds"))
        rows = rows.join(own, F.col(name).eqNullSafe(F.col("_value")), "left")
        rows = rows.withColumn(f"{name}_odds", F.coalesce("_odds", F.lit(usual))).drop("_value", "_odds")
    return rows
