"""Fuzzy line deduplication by MinHash.

Lines are compared as sets of character shingles, one from each character on.
MinHash signatures, grouped into bands, bring lines together that probably
share most shingles. Each line is first compared with two leaders of its bands,
which joins large groups of near copies in linear time. Lines that a crowded
band then still holds apart are compared with more of its members, chosen at
random, so that few are left beside a large group. What then shares a band
and is still apart is compared pair by pair; only pairs that have one of their
rarest shingles in common can be alike, so the others are never formed. Texts
are only compared where the signatures agree as much as those of alike lines.
Of each group of alike lines the first in the corpus stays.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.llm.components import connected_components
from txlens.llm.staging import stage

SHINGLE_CHARACTERS = 12
BANDS, BAND_ROWS = 8, 2
ROUNDING = 1e-6
# Of 16 minima, lines at the least similarity agree in fewer than 6 in 3 of 100,000 cases.
LEAST_AGREEING = 6
# From how many on a representative is worth a comparison; lines that agree in fewer are compared later.
CLOSE_AGREEING = 11
# How many shingles a row holds while minima are taken.
TOGETHER = 4
# How many members of a crowded band the others are compared with, and from which size on it is one.
REPRESENTATIVES, CROWD = 16, 64
# Lines are cut into pieces that overlap by a shingle, as finding a character takes time in proportion to its place.
PIECE_CHARACTERS = 64
PIECES = (
    rf"(?s)(?=(.{{{SHINGLE_CHARACTERS},{PIECE_CHARACTERS + SHINGLE_CHARACTERS - 1}}}|\A.{{1,{SHINGLE_CHARACTERS - 1}}}\z))"
    rf".{{1,{PIECE_CHARACTERS}}}"
)


def drop_repeated_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` with each line that an earlier line nearly repeats taken out of its text.

    Lines end at a line feed. Two lines are alike when their shingle sets have
    a Jaccard similarity of ``min_similarity`` or more; of each group of alike
    lines the first stays, by doc_id and then by place in the text. Blank lines
    separate paragraphs and always stay. Lines are told apart by 64-bit hashes.

    ``docs`` needs doc_id and text; all columns and rows are kept. NULL and
    empty texts are unchanged, a text of repeated lines only becomes empty, and
    rows equal in doc_id and text are treated as one document. The signatures
    find two lines at the least similarity in over 99.9 of 100 cases.
    """
    places = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _lines("text"))
    keyed = places.where(F.trim("line") != "").withColumn("key", F.xxhash64("line"))
    links = groups_of_alike(keyed.select("key", "line"), min_similarity)
    spots = keyed.select("key", F.struct("doc_id", "text_hash", "number").alias("spot")).distinct()
    grouped = stage(
        spots.join(links, F.col("key") == F.col("node"), "left").select(
            F.coalesce("component", "key").alias("group"), "spot"
        ),
        "line-places",
    )
    first = grouped.groupBy("group").agg(F.min("spot").alias("first"), F.count("*").alias("members"))
    repeated = (
        grouped.join(first.where("members > 1"), "group")
        .where("spot != first")
        .groupBy(F.col("spot.doc_id").alias("from_id"), F.col("spot.text_hash").alias("from_hash"))
        .agg(F.collect_list("spot.number").alias("gone"))
    )
    left = F.filter(
        F.split("docs.text", "\n"),
        lambda line, number: ~F.array_contains("repeated.gone", number),
    )
    text = F.when(F.col("repeated.gone").isNull(), F.col("docs.text")).otherwise(F.array_join(left, "\n")).alias("text")
    # Both sides have names of their own, as the documents may have any columns.
    return docs.alias("docs").join(
        repeated.alias("repeated"),
        F.col("docs.doc_id").eqNullSafe(F.col("repeated.from_id"))
        & (F.xxhash64("docs.text") == F.col("repeated.from_hash")),
        "left",
    ).select(*(text if name == "text" else F.col(f"docs.`{name}`") for name in docs.columns))


def groups_of_alike(lines: DataFrame, min_similarity: float) -> DataFrame:
    """(node, component) for the key of each line that is alike to another, from (key, line) rows."""
    signatures = stage(_signatures(lines), "signatures")
    # Dealt out once, for the leaders and for the lines that they lead.
    banded = signatures.select("key", F.explode(_bands("minima")).alias("band")).repartition("band")
    # Each band draws its own leaders, so lines that one band's leaders do not link meet others in the next.
    draw = F.xxhash64("band", "key")
    leaders = (
        banded.groupBy("band")
        .agg(F.min_by("key", draw).alias("low"), F.max_by("key", draw).alias("high"), F.count("*").alias("members"))
        .where("low != high")
    )
    led = stage(banded.join(leaders, "band"), "led-lines")
    near = stage(
        _near(led.select("key", F.explode(F.array("low", "high")).alias("other")).where("key != other"), signatures),
        "line-pairs",
    )
    # In a band of three, each line has met both others.
    in_question = led.where("members > 3").select("key").union(near.select("key")).union(near.select("other"))
    candidates = stage(
        lines.join(in_question.distinct(), "key", "left_semi")
        .groupBy("key")
        .agg(F.first("line").alias("line"))
        .withColumn("size", F.size(F.array_distinct(_hashes("line")))),
        "candidate-lines",
    )
    groups = connected_components(_verified(near, candidates, min_similarity))
    met = _near(_with_representatives(led, groups, signatures), signatures)
    met = stage(_verified(stage(met, "line-pairs"), candidates, min_similarity), "links-in-crowds")
    if not met.isEmpty():
        groups = connected_components(groups.union(met))
    apart = stage(_still_apart(led, groups), "lines-apart")
    if apart.isEmpty():
        return groups
    possible = _near(_possible_pairs(candidates.join(apart, "key"), min_similarity), signatures)
    more = _verified(stage(possible, "line-pairs"), candidates, min_similarity)
    return connected_components(groups.union(more))


def _signatures(lines: DataFrame) -> DataFrame:
    """(key, minima): for each line the least of its shingles' hashes in each of several orders.

    With four bytes to each character, a shingle is found at once wherever it stands.
    """
    octets = lines.select("key", F.encode("line", "UTF-32").alias("octets"))
    last = F.greatest(F.length("octets") - 4 * (SHINGLE_CHARACTERS - 1), F.lit(4)) - 3
    starts = octets.select("key", "octets", last.alias("last")).select(
        "*", F.explode(F.sequence(F.lit(1), "last", F.lit(4 * TOGETHER))).alias("start")
    )
    # Several shingles to a row, as updating an aggregate takes longer than comparing two hashes.
    hashes = starts.select(
        "key",
        *(
            F.hash(F.substring("octets", F.least(F.col("start") + 4 * i, "last"), F.lit(4 * SHINGLE_CHARACTERS))).alias(
                f"hash_{i}"
            )
            for i in range(TOGETHER)
        ),
    )
    chosen = random.Random(7)
    masks = [chosen.getrandbits(32) - 2**31 for _ in range(BANDS * BAND_ROWS)]
    least = [F.least(*(F.col(f"hash_{i}").bitwiseXOR(F.lit(mask)) for i in range(TOGETHER))) for mask in masks]
    minima = hashes.groupBy("key").agg(*(F.min(column).alias(f"least_{i}") for i, column in enumerate(least)))
    return minima.select("key", F.array(*(f"least_{i}" for i in range(len(masks)))).alias("minima"))


def _bands(minima: str) -> Column:
    """Lines that share a band probably share most shingles."""
    return F.array(
        *(
            F.xxhash64(F.lit(band), *(F.col(minima)[band * BAND_ROWS + row] for row in range(BAND_ROWS)))
            for band in range(BANDS)
        )
    )


def _agreeing(minima: Column, others: Column) -> Column:
    return sum((minima[i] == others[i]).cast("int") for i in range(BANDS * BAND_ROWS))


def _near(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The different (key, other) pairs that agree in as many minima as alike lines do."""
    different = pairs.select(F.least("key", "other").alias("key"), F.greatest("key", "other").alias("other")).distinct()
    others = signatures.select(F.col("key").alias("other"), F.col("minima").alias("others"))
    return (
        different.join(signatures, "key")
        .join(others, "other")
        .where(_agreeing(F.col("minima"), F.col("others")) >= LEAST_AGREEING)
        .select("key", "other")
    )


def _with_representatives(led: DataFrame, groups: DataFrame, signatures: DataFrame) -> DataFrame:
    """(key, other): lines of a crowded band with those of its representatives that are of other groups and close."""
    members = stage(_grouped(led.where(F.col("members") > CROWD), groups).join(signatures, "key"), "crowds")
    chosen = F.array(
        *(
            F.min_by(F.struct("key", "group", "minima"), F.xxhash64(F.lit(turn), "band", "key"))
            for turn in range(REPRESENTATIVES)
        )
    )
    mixed = members.groupBy("band").agg(chosen.alias("chosen"), F.min("group").alias("a"), F.max("group").alias("b"))
    # Most lines of a large group meet representatives of their own group, which need no row.
    others = F.filter(
        F.array_distinct("chosen"),
        lambda other: (other["group"] != F.col("group"))
        & (_agreeing(F.col("minima"), other["minima"]) >= CLOSE_AGREEING),
    )
    return (
        members.join(mixed.where("a != b"), "band")
        .select("key", F.explode(F.transform(others, lambda other: other["key"])).alias("other"))
    )


def _grouped(led: DataFrame, groups: DataFrame) -> DataFrame:
    """(band, key, group); a line without links is a group of its own."""
    return led.join(groups, F.col("key") == F.col("node"), "left").select(
        "band", "key", F.coalesce("component", "key").alias("group")
    )


def _still_apart(led: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, group) of lines that share a band with a line of another group they were not compared with."""
    members = _grouped(led.where("members > 3 AND key != low AND key != high"), groups)
    mixed = members.groupBy("band").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b")
    return members.join(mixed, "band", "left_semi").select("key", "group").distinct()


def _possible_pairs(apart: DataFrame, min_similarity: float) -> DataFrame:
    """(key, other): all pairs of different groups that can reach ``min_similarity``.

    With the shingles of each line ordered from rare to common, the first one
    that two lines share bounds how many they share in all.
    """
    shingles = apart.select("key", "group", "size", F.explode(F.array_distinct(_hashes("line"))).alias("hash"))
    uses = shingles.groupBy("hash").agg(F.count("*").alias("uses")).where("uses > 1")
    # Shingles of one line only come first in its order, but lead to no other line.
    rare = stage(
        shingles.join(uses, "hash")
        .groupBy("key", "group", "size")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "hash"))).alias("shared"))
        .select("key", "group", "size", F.size("shared").alias("n"), F.posexplode("shared").alias("at", "shingle"))
        .select("key", "group", "size", F.col("shingle.hash").alias("hash"), (F.col("n") - F.col("at")).alias("left"))
        .where(F.col("left") >= F.col("size") * min_similarity - ROUNDING),
        "rare-shingles",
    )
    a, b = rare.alias("a"), rare.alias("b")
    enough = F.least("a.left", "b.left") >= _least_shared(F.col("a.size") + F.col("b.size"), min_similarity)
    return a.join(b, (F.col("a.hash") == F.col("b.hash")) & (F.col("a.group") < F.col("b.group")) & enough).select(
        "a.key", F.col("b.key").alias("other")
    )


def _verified(pairs: DataFrame, lines: DataFrame, min_similarity: float) -> DataFrame:
    """The (key, other) pairs whose shingle sets are alike, from (key, line, size) rows."""
    others = lines.select(
        F.col("key").alias("other"), F.col("line").alias("other_line"), F.col("size").alias("other_size")
    )
    least = _least_shared(F.col("size") + F.col("other_size"), min_similarity)
    return (
        pairs.join(lines, "key")
        .join(others, "other")
        .where(F.least("size", "other_size") >= least)
        .where(F.size(F.array_intersect(_hashes("line"), _hashes("other_line"))) >= least)
        .select("key", "other")
    )


def _least_shared(sizes: Column, min_similarity: float) -> Column:
    """How many shingles two sets of ``sizes`` in all must share."""
    return sizes * (min_similarity / (1 + min_similarity)) - ROUNDING


def _lines(column: str) -> Column:
    return F.posexplode(F.split(column, "\n")).alias("number", "line")


def _starts(piece: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.length(piece) - (SHINGLE_CHARACTERS - 1), F.lit(1)))


def _hash(piece: Column, start: Column) -> Column:
    return F.hash(F.substring(piece, start, F.lit(SHINGLE_CHARACTERS)))


def _hashes(column: str) -> Column:
    """Hashes of all shingles of a line; a line shorter than a shingle is one."""
    pieces = F.regexp_extract_all(column, F.lit(PIECES), 1)
    return F.flatten(F.transform(pieces, lambda piece: F.transform(_starts(piece), lambda start: _hash(piece, start))))
