"""Repeated passages removed across documents, with suffix arrays.

Sorting every suffix of a corpus would move many times its size, so the sort is
spread and narrowed without losing a match. Each stretch of ``length`` bytes
has an anchor: of the short grams in it, the one with the smallest hash. Equal
stretches have equal anchors, so a stretch whose anchor occurs once is unique.
The text around anchors that repeat is dealt out by anchor. Each share is
indexed by a suffix array, built by the difference-cover method, in which equal
stretches stand side by side and the first document that has one is read off.
Text that is the same at each place of its anchor needs no sorting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.hashing import Substrings
from txlens.llm.staging import stage
from txlens.llm.suffixes import suffix_array

LENGTH = 50
GRAM = 20
GRAMS = LENGTH - GRAM + 1
SEGMENT_BYTES = 1 << 20
# Shares of the suffix sort for each part of the texts, and the slices in which a task sorts one.
SHARES_PER_PART, SLICES = 2, 4
# A task holds one part at a time, so parts have a size and their number grows with the texts.
PART_BYTES = 8 << 20
MOST_PARTS = 1 << 16
NO_ID = -(2**63)
# What is dealt out of each run besides its bytes.
DEALT = {"slices": np.uint8, "anchors": np.uint32, "ids": np.uint64, "sizes": np.uint8, "docs": np.int64}


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): texts without what earlier documents have.

    A byte goes when it lies in a string of 50 bytes that also starts in a
    document with a smaller doc_id; strings are judged on the text as given and
    never cross documents. ``n_spans`` counts the removed runs and ``kept`` holds
    the remaining bytes in order, which may cut a character.

    ``docs`` needs an integer doc_id and text; other columns are not read. NULL
    and empty texts have no bytes. Rows that share a doc_id are one document as
    far as repeats go. Rows with a NULL doc_id come before all others.
    """
    parts = _number_of_parts(docs)
    texts = docs.select(
        F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(parts)), F.lit(0)).cast("int").alias("part"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("octets"),
    )
    repeated = stage(_repeated_anchors(texts, parts), "anchors")
    shares = texts.groupBy("part").cogroup(repeated.groupBy("part")).applyInPandas(
        _deal_out(parts, parts * SHARES_PER_PART),
        "share int, part int, slices binary, anchors binary, ids binary, sizes binary, docs binary, octets binary",
    )
    marks = stage(shares.groupBy("share").applyInPandas(_mark, "part int, ids binary, starts binary"), "repeats")
    removed = texts.groupBy("part").cogroup(marks.groupBy("part")).applyInPandas(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return removed.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _number_of_parts(docs: DataFrame) -> int:
    octets = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(MOST_PARTS, max(partitions, -(-octets // PART_BYTES)))


@dataclass(frozen=True)
class Stretches:
    """Runs of stretches with one anchor each, within one batch of texts.

    A run has ``counts`` stretches; it begins at ``starts`` in ``octets`` and at
    ``places`` in its text. Runs of equal bytes have equal ``ids``.
    """

    octets: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    ids: np.ndarray


def _stretches(texts: list[bytes]) -> Iterator[Stretches]:
    """All stretches of all texts, in batches of bounded size."""
    batch: list[tuple[int, int, bytes]] = []
    size = 0
    for number, octets in enumerate(texts):
        for start in range(0, len(octets) - LENGTH + 1, SEGMENT_BYTES):
            segment = octets[start : start + SEGMENT_BYTES + LENGTH - 1]
            batch.append((number, start, segment))
            size += len(segment)
            if size > SEGMENT_BYTES:
                yield _runs(batch)
                batch, size = [], 0
    if batch:
        yield _runs(batch)


def _runs(batch: list[tuple[int, int, bytes]]) -> Stretches:
    octets = np.frombuffer(b"".join(segment for _, _, segment in batch), np.uint8)
    sizes = np.array([len(segment) for _, _, segment in batch])
    first = np.cumsum(sizes) - sizes
    substrings = Substrings(octets)
    at = np.arange(len(octets) - GRAM + 1)
    grams = substrings.hashes(at, at + GRAM)
    # The hash's upper bits with the place below them: the least is the leftmost of equals.
    least = (grams & ~np.uint64((1 << 24) - 1)) | at.astype(np.uint64)
    width = 1
    while width * 2 <= GRAMS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(octets) - LENGTH + 1], least[GRAMS - width :][: len(octets) - LENGTH + 1])
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    segment = np.repeat(np.arange(len(batch)), sizes)[: len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= (first + sizes)[segment]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (segment[1:] != segment[:-1]) | ~inside[:-1]]) & inside
    starts = np.flatnonzero(new)
    counts = np.add.reduceat(inside, starts, dtype=np.int64)
    ids = substrings.hashes(starts, starts + counts + LENGTH - 1)
    owner = segment[starts]
    number, offset = (np.array(column) for column in list(zip(*batch))[:2])
    places = starts - first[owner] + offset[owner]
    return Stretches(octets, number[owner], starts, places, counts, grams[anchor[starts]], ids)


def _keys(anchors: np.ndarray, parts: int) -> np.ndarray:
    """48 bits of an anchor: its share of the count, then a part of its hash."""
    return ((anchors % np.uint64(parts)) << np.uint64(32)) | (anchors >> np.uint64(32))


def _repeated_anchors(texts: DataFrame, parts: int) -> DataFrame:
    """(part, anchors): which anchors of each part occur more than once in the corpus."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[np.ndarray] = []
        for frame in frames:
            of = frame["part"].to_numpy(np.uint64)
            for runs in _stretches(frame["octets"].to_list()):
                keys = (_keys(runs.anchors, parts) << np.uint64(16)) | of[runs.text]
                keys, counts = np.unique(keys, return_counts=True)
                kept.append(np.repeat(keys, np.minimum(counts, 2)))
                if sum(map(len, kept)) > 1 << 22:
                    yield _packed(np.concatenate(kept))
                    kept = []
        if kept:
            yield _packed(np.concatenate(kept))

    def repeated(frame: pd.DataFrame) -> pd.DataFrame:
        anchors = np.concatenate([np.frombuffer(x, np.uint32) for x in frame["anchors"]])
        of = np.concatenate([np.frombuffer(x, np.uint16) for x in frame["parts"]])
        _, name, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        more = counts[name] > 1
        found = np.unique((of[more].astype(np.uint64) << np.uint64(32)) | anchors[more])
        part = found >> np.uint64(32)
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(found) else []
        return pd.DataFrame(
            {
                "part": part[cuts].astype(np.int32) if len(found) else [],
                "share": frame["share"].iloc[0],
                "anchors": [x.astype(np.uint32).tobytes() for x in np.split(found, cuts[1:])] if len(found) else [],
            }
        )

    counted = texts.select("part", "octets").mapInPandas(count, "share int, anchors binary, parts binary")
    return counted.groupBy("share").applyInPandas(repeated, "part int, share int, anchors binary")


def _packed(keys: np.ndarray) -> pd.DataFrame:
    """One row per share with its anchors and the parts that they occur in."""
    keys = np.sort(keys)
    share = keys >> np.uint64(48)
    cuts = np.flatnonzero(np.concatenate([[True], share[1:] != share[:-1]]))
    return pd.DataFrame(
        {
            "share": share[cuts].astype(np.int32),
            "anchors": [(x >> np.uint64(16)).astype(np.uint32).tobytes() for x in np.split(keys, cuts[1:])],
            "parts": [x.astype(np.uint16).tobytes() for x in np.split(keys, cuts[1:])],
        }
    )


def _deal_out(parts: int, shares: int):
    """Send the text around repeated anchors of one part to the shares, each different run once."""

    def deal(texts: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        wanted = np.sort(
            np.concatenate(
                [np.zeros(0, np.uint64)]
                + [
                    (np.uint64(row.share) << np.uint64(32)) | np.frombuffer(row.anchors, np.uint32)
                    for row in repeated.itertuples()
                ]
            )
        )
        doc_ids = texts["doc_id"].to_numpy(np.int64)
        columns = ["share", "part", *DEALT, "octets"]
        found: list[tuple[np.ndarray, ...]] = []
        for runs in _stretches(texts["octets"].to_list()) if len(wanted) else ():
            keys = _keys(runs.anchors, parts)
            at = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
            chosen = np.flatnonzero(wanted[at] == keys)
            chosen = chosen[_first_of_each(runs.ids[chosen], doc_ids[runs.text[chosen]])]
            anchors, sizes = runs.anchors[chosen], runs.counts[chosen]
            found.append(
                (
                    (anchors % np.uint64(shares)).astype(np.int32),
                    (anchors // np.uint64(shares) % np.uint64(SLICES)).astype(np.uint8),
                    (anchors >> np.uint64(32)).astype(np.uint32),
                    runs.ids[chosen],
                    sizes.astype(np.uint8),
                    doc_ids[runs.text[chosen]],
                    runs.octets[_ranges(runs.starts[chosen], sizes + LENGTH - 1)],
                )
            )
        if not sum(len(batch[0]) for batch in found):
            return pd.DataFrame(columns=columns)
        share, *dealt, octets = (np.concatenate(column) for column in zip(*found))
        found.clear()
        of_run = dict(zip(DEALT, dealt))
        widths = of_run["sizes"].astype(np.int64) + LENGTH - 1
        begins = np.cumsum(widths) - widths
        order = _first_of_each(of_run["ids"], of_run["docs"])
        order = order[np.argsort(share[order], kind="stable")]
        cuts = np.flatnonzero(np.diff(share[order])) + 1
        rows = [
            (
                share[own[0]],
                texts["part"].iloc[0],
                *(values[own].tobytes() for values in of_run.values()),
                octets[_ranges(begins[own], widths[own])].tobytes(),
            )
            for own in np.split(order, cuts)
        ]
        return pd.DataFrame(rows, columns=columns)

    return deal


def _first_of_each(ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each different id, in order, where it stands with its smallest document."""
    order = np.lexsort([docs, ids])
    return order[np.diff(ids[order], prepend=~ids[order[:1]]) != 0]


def _mark(frame: pd.DataFrame) -> pd.DataFrame:
    """For the first run of its kind in each part, which of its stretches an earlier document has."""
    slices, anchors, ids, sizes, docs = (
        np.concatenate([np.frombuffer(x, kind) for x in frame[name]]) for name, kind in DEALT.items()
    )
    sizes = sizes.astype(np.int64)
    octets = np.frombuffer(b"".join(frame["octets"]), np.uint8)
    widths = sizes + LENGTH - 1
    begins = np.cumsum(widths) - widths
    bits = np.zeros(len(ids), np.int64)
    for number in range(SLICES):
        own = np.flatnonzero(slices == number)
        if len(own):
            bits[own] = _seen_before(anchors[own], ids[own], docs[own], sizes[own], begins[own], octets)
    part = np.repeat(frame["part"].to_numpy(), frame["ids"].map(len).to_numpy() // 8)
    marked = pd.DataFrame({"part": part, "ids": ids, "starts": bits})[bits != 0]
    rows = [(key, group["ids"].to_numpy().tobytes(), group["starts"].to_numpy().tobytes()) for key, group in marked.groupby("part")]
    return pd.DataFrame(rows, columns=["part", "ids", "starts"])


def _seen_before(
    anchors: np.ndarray, ids: np.ndarray, docs: np.ndarray, sizes: np.ndarray, begins: np.ndarray, octets: np.ndarray
) -> np.ndarray:
    """One bit for each stretch of each run: whether a document before the run's own has it."""
    # Equal runs are indexed once, with the first document that has them.
    unique = _first_of_each(ids, docs)
    kind = np.searchsorted(ids[unique], ids)
    first_at = np.cumsum(sizes[unique]) - sizes[unique]
    earliest = np.repeat(docs[unique], sizes[unique])
    # A run that is the only one around its anchor has its stretches to itself. The others may share some.
    _, anchor, runs = np.unique(anchors[unique], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(runs[anchor] > 1)
    if len(mixed):
        of = unique[mixed]
        earliest[_ranges(first_at[mixed], sizes[of])] = _first_documents(docs[of], sizes[of], begins[of], octets)
    # Back to the run of each part, whose own document may be a later one.
    all_starts = _ranges(first_at[kind], sizes)
    run = np.repeat(np.arange(len(ids)), sizes)
    nth = all_starts - first_at[kind][run]
    covered = earliest[all_starts] < docs[run]
    bits = np.zeros(len(ids), np.int64)
    np.bitwise_or.at(bits, run[covered], np.int64(1) << nth[covered])
    return bits


def _first_documents(docs: np.ndarray, sizes: np.ndarray, begins: np.ndarray, octets: np.ndarray) -> np.ndarray:
    """For each stretch of each run, the first document of a run that has it."""
    widths = sizes + LENGTH - 1
    text = octets[_ranges(begins, widths)].astype(np.int64) + 1
    run_of = np.repeat(np.arange(len(docs)), widths)
    first_at = np.cumsum(widths) - widths
    is_start = np.arange(len(text)) - first_at[run_of] < sizes[run_of]
    suffixes = suffix_array(text)
    suffixes = suffixes[is_start[suffixes]]
    differ = np.ones(len(suffixes), bool)
    for part in range(1, len(suffixes), SEGMENT_BYTES // 8):
        here, last = suffixes[part : part + SEGMENT_BYTES // 8], suffixes[part - 1 : part - 1 + SEGMENT_BYTES // 8]
        last = last[: len(here)]
        same = np.ones(len(here), bool)
        for step in range(LENGTH):
            same &= text[here + step] == text[last + step]
        differ[part : part + len(here)] = ~same
    owner = docs[run_of[suffixes]]
    least = np.minimum.reduceat(owner, np.flatnonzero(differ))[np.cumsum(differ) - 1]
    earliest = np.zeros(len(text), np.int64)
    earliest[suffixes] = least
    return earliest[is_start]


def _remove(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
    """Cut the repeated stretches out of the texts of one part."""
    doc_ids = texts["doc_id"].to_numpy(np.int64)
    sizes = texts["octets"].map(len).to_numpy(np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    runs = [
        (runs.ids, begins[runs.text] + runs.places, runs.counts, doc_ids[runs.text])
        for runs in _stretches(texts["octets"].to_list())
    ]
    changes = np.zeros(sizes.sum() + len(sizes) + 1, np.int32)
    if runs:
        ids, places, counts, docs = (np.concatenate(column) for column in zip(*runs))
        order = np.lexsort([docs, ids])
        new = np.concatenate([[True], ids[order][1:] != ids[order][:-1]])
        first_doc = np.empty(len(ids), np.int64)
        first_doc[order] = docs[order][new][np.cumsum(new) - 1]
        later = docs > first_doc
        np.add.at(changes, places[later], 1)
        np.add.at(changes, places[later] + counts[later] + LENGTH - 1, -1)
        if len(marks):
            marked = np.concatenate([np.frombuffer(x, np.uint64) for x in marks["ids"]])
            bits = np.concatenate([np.frombuffer(x, np.int64) for x in marks["starts"]])
            by_id = np.argsort(marked)
            marked, bits = marked[by_id], bits[by_id]
            at = np.minimum(np.searchsorted(marked, ids), len(marked) - 1)
            partly = np.flatnonzero((marked[at] == ids) & ~later)
            for step in range(GRAMS):
                here = places[partly[(bits[at[partly]] >> step) & 1 == 1]] + step
                np.add.at(changes, here, 1)
                np.add.at(changes, here + LENGTH, -1)
    gone = np.cumsum(changes) > 0
    rows = []
    for doc_id, octets, begin in zip(doc_ids, texts["octets"], begins):
        cut = gone[begin : begin + len(octets)]
        kept = np.frombuffer(octets, np.uint8)[~cut].tobytes()
        spans = int(np.count_nonzero(cut[1:] & ~cut[:-1]) + bool(len(cut) and cut[0]))
        rows.append((doc_id, len(octets), len(octets) - len(kept), spans, kept))
    return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)
