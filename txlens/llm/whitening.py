"""Whitening of embeddings: uncorrelated directions, each scaled to variance one.

Centred rows are reduced to one triangular matrix by factorising block after
block, which keeps the accuracy that sums of squares would lose. Its singular
values and vectors, found where the job is started, turn every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.singular import leading_directions
from txlens.llm.staging import stage

# Entries are kept as whole numbers: this many to one, from this offset.
STEPS = 64
OFFSET = 1_000_000
# Larger numbers would not be exact in double precision.
LARGEST = 2.0**40
# Triangular matrices brought together in one task.
TRIANGLES = 64


@dataclass(frozen=True)
class Whitening:
    """What turns a vector of whole numbers into whitened components."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        means, rests = self._means()
        return (vectors - means - rests / self.rows) @ self.directions

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact squared distance of each vector times ``rows`` from the sums, or none beyond 64 bits."""
        means, rests = self._means()
        offsets = vectors - means
        fits = ((offsets * float(self.rows) - rests) ** 2).sum(axis=1) < 2.0**63
        exact = ((offsets * self.rows - rests) ** 2).sum(axis=1)
        return [int(total) if ok and total >= 0 else None for total, ok in zip(exact, fits)]

    def _means(self) -> tuple[np.ndarray, np.ndarray]:
        """The whole part of each entry's mean, and the rest times ``rows``."""
        parts = np.array([divmod(total, self.rows) for total in self.sums], np.int64).reshape(-1, 2)
        return parts[:, 0], parts[:, 1]


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of each vector.

    The directions are those of the ``components`` largest variances among the
    different vectors, of which there are ``n``. ``deviation`` is the squared
    distance from their mean, times n squared, or NULL beyond 64 bits.
    ``explained`` is the direction's share of all variance, ``identity_error``
    how far the covariance of the whitened vectors is from the identity.

    ``vectors`` needs vec_id and embedding; other columns are not read. Left
    out are vectors that are NULL, empty, or hold NULL, NaN, infinite or huge
    entries, and those of another length than most. Directions without
    variance have no rows, so equal vectors and an empty table give none.
    Repeated rows stay, and count once in the directions.
    """
    usable = whole_numbers(vectors)
    different = stage(usable.select("x").distinct(), "different-vectors")
    size = different.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = size["size"] if size else 0
    different = different.where(F.size("x") == size)
    model = fit(different, size, components)
    error = identity_error(different, model)

    def turn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = len(model.explained)
        for frame in frames if count else ():
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start : start + 1000]
                rows = np.stack(part["x"].to_list())
                yield pd.DataFrame(
                    {
                        "vec_id": part["vec_id"].repeat(count),
                        "component": np.tile(np.arange(1, count + 1), len(part)),
                        "n": model.rows,
                        "deviation": pd.array(model.deviations(rows), "Int64").repeat(count),
                        "whitened": model.apply(rows).ravel(),
                        "explained": np.tile(model.explained, len(part)),
                        "identity_error": error,
                    }
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return usable.where(F.size("x") == size).mapInPandas(
        turn,
        f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): usable vectors with their entries as whole numbers."""
    entries = F.col("embedding").cast("array<double>")
    fits = F.forall(entries, lambda entry: F.coalesce(F.abs(entry) * STEPS < LARGEST, F.lit(False)))
    x = F.transform(entries, lambda entry: F.floor(entry * STEPS) + OFFSET)
    return vectors.where(fits & (F.size("embedding") > 0)).select("vec_id", x.alias("x"))


def fit(different: DataFrame, size: int, components: int) -> Whitening:
    """Mean and whitening directions of vectors that all have ``size`` entries."""

    def add_up(rows: np.ndarray) -> np.ndarray:
        return np.array([len(rows), *rows.astype(object).sum(axis=0)], object)

    rows, *sums = [int(total) for total in _totals(different, add_up, "decimal(38,0)")] or [0]
    if not rows:
        return Whitening(0, [], np.zeros((size, 0)), np.zeros(0))
    centre = Whitening(rows, sums, np.eye(size), np.zeros(size))

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        triangle = np.zeros((0, size))
        for frame in frames:
            triangle = np.linalg.qr(np.vstack([triangle, centre.apply(np.stack(frame["x"].to_list()))]), mode="r")
        if len(triangle):
            yield pd.DataFrame({"triangle": [triangle.tobytes()]})

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.frombuffer(octets).reshape(-1, size) for octets in group["triangle"]])
        return pd.DataFrame({"triangle": [np.linalg.qr(stacked, mode="r").tobytes()]})

    triangles = stage(different.mapInPandas(reduce, "triangle binary"), "triangles")
    while (count := triangles.count()) > 1:
        groups = triangles.groupBy(F.pmod(F.xxhash64("triangle"), F.lit(-(-count // TRIANGLES))))
        triangles = stage(groups.applyInPandas(combine, "triangle binary"), "triangles")
    triangle = np.frombuffer(triangles.first()["triangle"]).reshape(-1, size)
    square = np.vstack([triangle, np.zeros((size - len(triangle), size))])
    values, directions = leading_directions(square, components)
    explained = values**2 / (square**2).sum()
    return Whitening(rows, sums, directions * (np.sqrt(rows) / values), explained)


def identity_error(different: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    count = len(model.explained)
    if not count:
        return 0.0

    def products(rows: np.ndarray) -> np.ndarray:
        turned = model.apply(rows)
        return np.concatenate([turned.sum(axis=0), (turned.T @ turned).ravel()])

    totals = np.array(_totals(different, products, "double")) / model.rows
    mean, moments = totals[:count], totals[count:].reshape(count, count)
    return float(np.abs(moments - np.outer(mean, mean) - np.eye(count)).max())


def _totals(different: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all vectors of what ``measure`` returns for a batch of them."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(np.stack(frame["x"].to_list())) for frame in frames if len(frame))
        if not np.isscalar(total):
            yield pd.DataFrame({"place": np.arange(len(total)), "total": total})

    parts = different.mapInPandas(run, f"place int, total {kind}")
    return [row["total"] for row in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]
