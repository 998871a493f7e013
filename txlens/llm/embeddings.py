"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are scaled to length one, so a cosine bound is a distance bound. They
are sorted by the cells of a grid, as wide as that distance, over their
leading principal directions. Runs of the sorted sequence are joined with each
other from the top: long intervals first, then the shorter ones inside them,
and a pair of intervals is left as soon as the boxes around them are further
apart than the bound. Only the vectors of the blocks that remain are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.llm.components import connected_components, merge_groups
from txlens.llm.staging import stage

BLOCK_ROWS = 1024
GRID_DIRECTIONS = 8
# Vectors from which the principal directions are found. They decide only how
# much can be skipped, never what is linked.
DIRECTION_SAMPLE = 4096
# Intervals of the sequence, from whole partitions down to single blocks.
INTERVAL_SHIFTS = (32, 8, 4, 0)


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept): near copies among embeddings.

    Two rows are linked when their labels are equal and the cosine of their
    embeddings, in double precision, is ``min_cosine`` or more. ``n_links``
    counts the rows linked directly, ``component_id`` is the smallest vec_id
    reachable, the row's own included, and ``kept`` marks the row that has it.

    ``vectors`` needs vec_id, embedding and label; other columns are not read.
    Rows without a label and vectors that are NULL, empty, zero, or hold NULL,
    NaN or infinite components link with nothing. Vectors of different length
    never link. An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    usable = F.coalesce(F.col("label").isNotNull() & (length > 0) & (length < float("inf")), F.lit(False))
    found = rows.where(usable)
    different = stage(
        found.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
        "vectors",
    )
    met = stage(_compare(different, _blocks(different, min_cosine), min_cosine), "vector-links")
    groups = connected_components(met.select("first_id", "root"))
    links = met.groupBy("first_id").agg(F.sum("links").alias("links"))
    resolved = (
        different.join(links, "first_id", "left")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    return (
        found.join(resolved, ["label", "embedding"])
        .select("vec_id", "n_links", "component_id")
        .union(rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _blocks(different: DataFrame, min_cosine: float) -> DataFrame:
    """The grid-ordered sequence in blocks, each with the box around its vectors."""
    reach = _reach(min_cosine)
    sample = (
        different.select("embedding")
        .orderBy(F.xxhash64("first_id"))
        .limit(DIRECTION_SAMPLE)
        .toPandas()["embedding"]
    )
    directions = {}
    for size, group in sample.groupby(sample.map(len)):
        unit = _unit(np.stack(group.to_list()))
        # The leading eigenvectors of the second moments are the principal directions.
        directions[size] = np.linalg.eigh(unit.T @ unit)[1][:, ::-1][:, :GRID_DIRECTIONS]

    def project(units: np.ndarray) -> np.ndarray:
        size = units.shape[1]
        return units @ directions.get(size, np.eye(size, min(size, GRID_DIRECTIONS)))

    @F.pandas_udf("array<int>")
    def cells(embeddings: pd.Series) -> pd.Series:
        return embeddings.map(lambda x: np.floor(project(_unit(x[None]))[0] / reach).astype(np.int32))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = 0
        for frame in frames:
            for (label, size), group in frame.groupby(["label", frame["embedding"].map(len)]):
                for start in range(0, len(group), BLOCK_ROWS):
                    part = group.iloc[start : start + BLOCK_ROWS]
                    units = _unit(np.stack(part["embedding"].to_list()))
                    spots = project(units)
                    yield pd.DataFrame(
                        {
                            "label": [label],
                            "size": [size],
                            "nth": [number],
                            "low": [spots.min(axis=0)],
                            "high": [spots.max(axis=0)],
                            "ids": [part["first_id"].to_numpy(np.int64).tobytes()],
                            "copies": [part["copies"].to_numpy(np.int64).tobytes()],
                            "units": [units.tobytes()],
                        }
                    )
                    number += 1

    ordered = different.withColumn("cells", cells("embedding"))
    ordered = ordered.repartitionByRange("label", F.size("embedding"), "cells", "first_id").sortWithinPartitions(
        "label", F.size("embedding"), "cells", "first_id"
    )
    kind = different.schema["label"].dataType.simpleString()
    blocks = ordered.mapInPandas(
        cut,
        f"label {kind}, size int, nth long, low array<double>, high array<double>,"
        " ids binary, copies binary, units binary",
    )
    place = F.shiftleft(F.spark_partition_id().cast("long"), INTERVAL_SHIFTS[0]) + F.col("nth")
    return stage(blocks.withColumn("place", place), "vector-blocks")


def _compare(different: DataFrame, blocks: DataFrame, min_cosine: float) -> DataFrame:
    """(first_id, links, root): links of each vector, and one that names its group, per pair of blocks."""

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                yield _links(row, min_cosine)

    sides = [
        blocks.select(
            F.col("place").alias(f"place_{side}"),
            "size",
            *(F.col(name).alias(f"{name}_{side}") for name in ("ids", "copies", "units")),
        )
        for side in "ab"
    ]
    pairs = _near_pairs(blocks, _reach(min_cosine))
    return (
        pairs.join(sides[0], "place_a").join(sides[1].drop("size"), "place_b").mapInPandas(
            meet, "first_id long, links long, root long"
        )
    )


def _near_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks that may hold vectors within ``reach``, found from long intervals down."""
    pairs = None
    for level, shift in enumerate(INTERVAL_SHIFTS):
        place = F.shiftright("place", shift)
        boxes = blocks.groupBy("label", "size", place.alias("at")).agg(
            *(
                F.array(*(best(F.get(side, F.lit(i))) for i in range(GRID_DIRECTIONS))).alias(side)
                for side, best in (("low", F.min), ("high", F.max))
            )
        )
        a, b = (
            boxes.select("label", "size", *(F.col(name).alias(f"{name}_{side}") for name in ("at", "low", "high")))
            for side in "ab"
        )
        if pairs is None:
            pairs = a.join(b, ["label", "size"])
        else:
            step = INTERVAL_SHIFTS[level - 1] - shift
            a = a.withColumn("above_a", F.shiftright("at_a", step))
            b = b.withColumn("above_b", F.shiftright("at_b", step))
            pairs = pairs.join(a, ["label", "size", "above_a"]).join(b, ["label", "size", "above_b"])
        pairs = pairs.where((F.col("at_a") <= F.col("at_b")) & (_gap() <= reach * reach * (1 + 1e-9))).select(
            "label", "size", F.col("at_a").alias("above_a"), F.col("at_b").alias("above_b")
        )
    return pairs.select(F.col("above_a").alias("place_a"), F.col("above_b").alias("place_b"))


def _gap() -> Column:
    """Squared distance between the boxes of both sides; missing directions count as 0."""
    total = F.lit(0.0)
    for i in range(GRID_DIRECTIONS):
        low_a, high_a, low_b, high_b = (
            F.get(name, F.lit(i)) for name in ("low_a", "high_a", "low_b", "high_b")
        )
        apart = F.greatest(low_a - high_b, low_b - high_a, F.lit(0.0))
        total = total + apart * apart
    return total


def _links(row: tuple, min_cosine: float) -> pd.DataFrame:
    """Compare the vectors of two blocks, or of one block with itself."""
    ids_a, ids_b = (np.frombuffer(x, np.int64) for x in (row.ids_a, row.ids_b))
    copies_a, copies_b = (np.frombuffer(x, np.int64) for x in (row.copies_a, row.copies_b))
    units_a, units_b = (np.frombuffer(x, np.float64).reshape(-1, row.size) for x in (row.units_a, row.units_b))
    near = units_a @ units_b.T >= min_cosine
    if row.place_a == row.place_b:
        np.fill_diagonal(near, False)
        ids, links = ids_a, near @ copies_a
        a, b = np.nonzero(np.triu(near))
    else:
        ids = np.concatenate([ids_a, ids_b])
        links = np.concatenate([near @ copies_b, copies_a @ near])
        a, b = np.nonzero(near)
        b = b + len(ids_a)
    root = merge_groups(np.arange(len(ids)), a, b)
    met = links > 0
    return pd.DataFrame({"first_id": ids[met], "links": links[met], "root": ids[root[met]]})


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _reach(min_cosine: float) -> float:
    """Largest distance between unit vectors with at least this cosine."""
    return float(np.sqrt(2 - 2 * min_cosine))
