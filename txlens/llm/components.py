"""Connected components of a graph given as a table of links.

The distributed union-find alternates two steps until nothing changes: every
node hands its smallest neighbour to its larger ones, then to its smaller
ones. Both are a minimum per node and a join, so no node's links are ever
gathered in one place, and a node with very many links is split like any
skewed join key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node that has a link to another node.

    ``links`` has two columns of one orderable type, read by position; order
    within a pair, repeated pairs, self-links and NULLs do not matter. The
    component is named by its smallest node.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    edges = stage(
        links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links"
    )
    state = _state(edges)
    while state[0]:
        edges = stage(_to_smaller(_to_larger(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct()
    )


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    smallest = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    moved = (
        edges.join(smallest, edges.lo == smallest.node, "left")
        .select("hi", F.coalesce("least", "lo").alias("lo"))
    )
    return moved.distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    joined = edges.join(smallest, "hi")
    others = joined.where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return others.union(smallest.select("hi", F.col("least").alias("lo"))).distinct()


def _state(edges: DataFrame) -> tuple[int, int | None]:
    """Number of links and a checksum over them."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def merge_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair (a, b) within one task.

    ``root`` holds for each index the smallest index of its group.
    """
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        root = root.copy()
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(above := root[root], root):
            root = above
