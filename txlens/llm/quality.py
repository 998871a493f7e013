"""Quality scores for documents, learnt from labelled examples.

A document is described by some twenty statistics of its characters, words and
lines. Random Fourier features of them approximate a Gaussian kernel, on which
a ridge regression is fitted: each partition adds up its part of the normal
equations, and only their sum is solved. An isotonic curve turns the result
into the probability that a document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOURIER_FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-2
CURVE_STEPS = 200
STATISTICS = 21


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer; a few kilobytes whatever the corpus."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability that each row of statistics describes a good document."""
        fitted = _fourier((statistics - self.center) / self.spread) @ self.weights
        return np.interp(fitted, self.raw, self.calibrated)


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics): what the score sees of each whole text. A NULL text counts as empty."""

    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return texts.map(describe_text)

    return docs.select("doc_id", describe(F.coalesce("text", F.lit(""))).alias("statistics"))


def describe_text(text: str) -> np.ndarray:
    """Shares of character kinds, repetition among words and lines, and sizes."""
    octets = text.encode("utf-8", "surrogatepass")
    count = np.bincount(np.frombuffer(octets, np.uint8), minlength=256)
    size = max(1, len(octets))
    words = octets.split()
    lines = octets.split(b"\n")
    n_words = max(1, len(words))
    different = len(set(words))
    pairs = len(set(zip(words, words[1:])))
    upper, lower, digits = count[65:91].sum(), count[97:123].sum(), count[48:58].sum()
    marks = count[33:127].sum() - upper - lower - digits
    plain = count[[33, 34, 39, 44, 45, 46, 58, 59, 63]].sum()
    return np.array(
        [
            upper / size,
            lower / size,
            digits / size,
            marks / size,
            (marks - plain) / size,
            count[33] / size,
            count[124] / size,
            count[128:].sum() / size,
            (count[:32].sum() - count[10]) / size,
            count[32] / size,
            count[10] / size,
            count[46] / size,
            count[44] / size,
            different / n_words,
            pairs / n_words,
            different / n_words**0.75,
            len(set(lines)) / len(lines),
            np.log1p(len(octets) / n_words),
            np.log1p(n_words),
            np.log1p(len(octets) / len(lines)),
            np.log1p(max(map(len, words), default=0)),
        ]
    )


def fit(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on the documents that have a label of 0 or 1.

    ``statistics`` comes from :func:`with_statistics`; ``labels`` has doc_id
    and quality. Rows without a label are not used. Without any labelled row
    every document scores 0.5.
    """
    known = statistics.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    columns = [F.get("statistics", F.lit(i)) for i in range(STATISTICS)]
    moments = known.agg(*(F.avg(x) for x in columns), *(F.stddev_pop(x) for x in columns)).first()
    if moments[0] is None:
        zero = np.zeros(STATISTICS)
        return QualityModel(zero, zero + 1, np.zeros(FOURIER_FEATURES), np.zeros(1), np.full(1, 0.5))
    center, spread = np.array(moments[:STATISTICS]), np.maximum(moments[STATISTICS:], 1e-4)

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOURIER_FEATURES, FOURIER_FEATURES + 1))
        for frame in frames:
            features = _fourier((np.stack(frame["statistics"].to_list()) - center) / spread)
            total += features.T @ np.column_stack([features, frame["quality"]])
        if total.any():
            yield pd.DataFrame({"row": range(FOURIER_FEATURES), "total": list(total)})

    def sum_rows(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": [key[0]], "total": [np.sum(np.stack(frame["total"].to_list()), axis=0)]})

    kind = "row int, total array<double>"
    sums = known.mapInPandas(add_up, kind).groupBy("row").applyInPandas(sum_rows, kind).toPandas().sort_values("row")
    normal = np.stack(sums["total"].to_list())
    penalty = RIDGE * np.eye(FOURIER_FEATURES) * max(1.0, np.trace(normal[:, :-1]) / FOURIER_FEATURES)
    weights = np.linalg.solve(normal[:, :-1] + penalty, normal[:, -1])

    @F.pandas_udf("int")
    def step(of: pd.Series) -> pd.Series:
        fitted = _fourier((np.stack(of.to_list()) - center) / spread) @ weights
        return pd.Series(np.clip(np.round(fitted * CURVE_STEPS), -CURVE_STEPS, 2 * CURVE_STEPS).astype(np.int32))

    curve = known.groupBy(step("statistics").alias("step")).agg(F.avg("quality"), F.count("*")).toPandas()
    curve = curve.sort_values("step").to_numpy(float)
    return QualityModel(center, spread, weights, curve[:, 0] / CURVE_STEPS, _isotonic(curve[:, 1], curve[:, 2]))


def score(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, predicted): the chance of being good, and whether it is one half or more."""

    @F.pandas_udf("double")
    def of(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values.to_list())))

    scored = statistics.select("doc_id", of("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _fourier(standard: np.ndarray) -> np.ndarray:
    """Cosines whose products approximate a Gaussian kernel; the same in every task."""
    draw = np.random.default_rng(11)
    directions = draw.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, FOURIER_FEATURES))
    shifts = draw.uniform(0, 2 * np.pi, FOURIER_FEATURES)
    return np.sqrt(2 / FOURIER_FEATURES) * np.cos(np.clip(standard, -8, 8) @ directions + shifts)


def _isotonic(shares: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The non-decreasing curve nearest to ``shares``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for share, size in zip(shares, sizes):
        pools.append([share * size, size, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, weight, steps = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + weight, pools[-1][2] + steps]
    return np.repeat([total / weight for total, weight, _ in pools], [int(steps) for _, _, steps in pools])
