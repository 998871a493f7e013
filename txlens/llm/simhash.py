"""Near-duplicate documents by SimHash fingerprints and a binary trie.

Each text gets a 64-bit fingerprint. Fingerprints that differ in few bits are
found by walking a binary trie against itself: pairs of nodes go down
together, adding up the bits in which they differ, and a pair is left as soon
as that exceeds the budget. Equal fingerprints are one entry of the trie.

The trie is cut into parts that machines walk on their own. With a budget of
``b`` bits, the 64 bits are seen as ``b + 1`` blocks; two fingerprints within
the budget agree in one block at least. So there are ``b + 1`` tries, each
with another block moved to the front, and only equal first blocks meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.components import connected_components, merge_groups
from txlens.llm.staging import stage

BITS = 64
SEED = 42
STEP = 8
# Pairs of trie nodes that one step may open at a time; more wait their turn.
OPEN_PAIRS = 200_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number.

    A-Z count as a-z, words are split at ASCII white space, and repeated
    shingles count each time. A shorter text is one shingle; a text without
    words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    count = max(1, len(words) - shingle_words + 1)
    ends = starts[shingle_words:] or starts[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, count, 8192):
        octets = hashes[part : part + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint): the SimHash of every document as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(
            np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64)
        )

    return docs.select("doc_id", of("text").alias("fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): the group of near copies of each document.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest doc_id that links lead to, the
    document's own included. ``docs`` needs doc_id and text; other columns are
    not read. NULL, empty and blank texts have fingerprint 0 and are linked
    like any other. Rows with a NULL doc_id stay, with a NULL component_id when
    nothing else shares their group. An empty table gives an empty result.
    """
    marked = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = stage(distinct, "distinct-fingerprints")
    groups = connected_components(linked(distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def linked(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect exactly what pairs within ``max_bits`` connect.

    ``distinct`` has one column of different fingerprints. The result grows
    with their number and not with the number of pairs: each part of the trie
    names one member of a group that it finds, linked to each of the others.
    """
    width = BITS // (max_bits + 1)
    turned = distinct.select(
        F.explode(F.sequence(F.lit(0), F.lit(max_bits))).alias("turn"), "fingerprint"
    ).select(
        "turn",
        F.when(F.col("turn") == 0, F.col("fingerprint")).otherwise(
            F.expr(f"shiftleft(fingerprint, turn * {width}) | shiftrightunsigned(fingerprint, {BITS} - turn * {width})")
        ).alias("turned"),
    )
    block = F.shiftrightunsigned("turned", BITS - width)

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for turn, values in _whole_blocks(frames, width):
            a, b = _groups(values, width, max_bits)
            back = np.uint64(turn * width)
            if turn:
                a, b = ((x >> back) | (x << np.uint64(BITS - turn * width)) for x in (a, b))
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        turned.repartition("turn", block)
        .sortWithinPartitions("turn", block)
        .mapInPandas(walk, "a long, b long")
    )


def _whole_blocks(frames: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted fingerprints of one turn at a time, never cut inside a first block."""
    turn, kept = 0, np.zeros(0, np.uint64)
    for frame in frames:
        turns = frame["turn"].to_numpy()
        values = frame["turned"].to_numpy().view(np.uint64)
        for now in np.unique(turns):
            if now != turn:
                if len(kept):
                    yield turn, np.sort(kept)
                turn, kept = int(now), np.zeros(0, np.uint64)
            kept = np.concatenate([kept, values[turns == now]])
        last = kept >> np.uint64(BITS - width) == kept[-1] >> np.uint64(BITS - width) if len(kept) else kept
        if len(kept) and not last.all():
            yield turn, np.sort(kept[~last])
            kept = kept[last]
    if len(kept):
        yield turn, np.sort(kept)


def _groups(values: np.ndarray, start: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the trie of sorted ``values`` against itself below depth ``start``.

    Returns each value that has a partner with the smallest value of its group.
    """
    first = {start: _node_starts(values, start)}
    for depth in [*range(start + STEP, BITS, STEP), BITS]:
        first[depth] = _node_starts(values, depth)
    root = np.arange(len(values))
    own = np.arange(len(first[start]))
    waiting = [(start, own, own, np.zeros(len(own), np.int8))]
    while waiting:
        depth, a, b, differ = waiting.pop()
        if depth == BITS:
            root = merge_groups(root, a, b)
            continue
        for part in _parts(first, depth, a, b, len(values)):
            pairs = _open(values, first, depth, a[part], b[part], differ[part], budget)
            if len(pairs[1]):
                waiting.append(pairs)
    member = np.flatnonzero(root != np.arange(len(values)))
    return values[member], values[root[member]]


def _node_starts(values: np.ndarray, depth: int) -> np.ndarray:
    """Where each node of a depth begins among the sorted values."""
    prefix = values >> np.uint64(BITS - depth)
    return np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))


def _parts(first: dict, depth: int, a: np.ndarray, b: np.ndarray, n: int) -> Iterator[slice]:
    """Cut the node pairs so that each part opens a bounded number of pairs."""
    below = np.searchsorted(first[min(depth + STEP, BITS)], np.append(first[depth], n))
    count = np.diff(below)
    total = np.cumsum(count[a] * count[b])
    cuts = np.searchsorted(total, np.arange(OPEN_PAIRS, total[-1] + OPEN_PAIRS, OPEN_PAIRS)) + 1
    start = 0
    for cut in np.unique(np.minimum(cuts, len(a))):
        if cut > start:
            yield slice(start, cut)
            start = cut


def _open(
    values: np.ndarray, first: dict, depth: int, a: np.ndarray, b: np.ndarray, differ: np.ndarray, budget: int
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Go from node pairs to the pairs of their children within the budget."""
    below = min(depth + STEP, BITS)
    starts = first[below]
    child = np.searchsorted(starts, np.append(first[depth], len(values)))
    wide_a, wide_b = child[a + 1] - child[a], child[b + 1] - child[b]
    pairs = wide_a * wide_b
    of = np.repeat(np.arange(len(a)), pairs)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    left, right = child[a][of] + nth // wide_b[of], child[b][of] + nth % wide_b[of]
    keep = (left < right) | ((left == right) & (below < BITS))
    left, right, of = left[keep], right[keep], of[keep]
    low = (values[starts] >> np.uint64(BITS - below)) & np.uint64((1 << (below - depth)) - 1)
    total = differ[of] + np.bitwise_count(low[left] ^ low[right]).astype(np.int8)
    keep = total <= budget
    return below, left[keep], right[keep], total[keep]
