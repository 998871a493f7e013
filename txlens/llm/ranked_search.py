"""Ranked lexical search: the documents that best match each of many items.

Documents are indexed in shards. Terms belong to a few owners, the rarest terms
to the first. A bundle of items meets one shard at one owner after the other
and carries its scores so far with it; each owner adds what its terms
contribute. Since the rarest terms weigh most, few documents can still reach
the best ones after the first owners, and only those are carried on.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.llm.staging import stage

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# An owner takes the terms that occur in at most this share of the documents.
OWNER_SHARES = (0.001, 0.01, 0.1, 1.0)
# Items of a bundle, and the most characters in a shard.
BUNDLE_ITEMS = 500
SHARD_CHARACTERS = 1 << 24
# Terms are looked up in a table of this many bits before they are indexed.
SLOTS = 1 << 20
# The most that a term of weight one can add to a score.
UNIT = 1_000_000


def search(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents for each item, equal scores by doc_id.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z made
    small. A term of an item counts once and adds the more, the rarer it is
    among the documents and the more often a document of usual length has it.
    Documents with a score of 0 are left out.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are not read. NULL and empty texts have no terms. Repeated documents are
    ranked one by one; texts with one item_id are one item. Empty tables give
    no rows.
    """
    asked = stage(_terms_of_items(items), "search-terms")
    index = stage(_index(docs, asked), "search-index")
    sizes = index.agg(F.sum("filled").alias("docs"), F.sum("terms").alias("terms")).first()
    count, terms = (int(size or 0) for size in sizes)
    bundles = _number_items(asked)
    weights = stage(_weights(index, count), "search-weights")
    postings = stage(_postings(index, bundles, weights), "search-postings")
    scores = stage(_start(index, postings, bundles, weights), "search-scores")

    def add(state: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return _add_terms(state, found, count, terms, best)

    for owner in range(len(OWNER_SHARES)):
        owned = postings.where(F.col("owner") == owner)
        scores = (
            scores.groupBy("bundle", "shard").cogroup(owned.groupBy("bundle", "shard")).applyInPandas(add, scores.schema)
        )
    places = index.where("term is null").select("shard", F.posexplode("doc_ids").alias("at", "doc_id"))
    found = scores.select("bundle", "shard", F.explode(F.arrays_zip("items", "docs", "scores")).alias("hit")).select(
        "bundle", "shard", F.col("hit.items").alias("place"), F.col("hit.docs").alias("at"), F.col("hit.scores").alias("score")
    )
    order = Window.partitionBy("bundle", "place").orderBy(F.desc("score"), "doc_id")
    ranked = found.join(places, ["shard", "at"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = bundles.select("bundle", "place", "item_id").distinct()
    return ranked.join(names, ["bundle", "place"]).select("item_id", "rank", "doc_id", "score")


def find_terms(text: str | None) -> list[str]:
    """All terms of a text in order. Only A-Z are made small."""
    if not text:
        return []
    return TERM.findall(text.lower() if text.isascii() else text.encode().lower().decode())


def _terms_of_items(items: DataFrame) -> DataFrame:
    @F.udf("array<string>", useArrow=True)
    def terms(text: str | None) -> list[str]:
        return sorted(set(find_terms(text)))

    return items.select("item_id", F.explode(terms("text")).alias("term")).distinct()


def _number_items(asked: DataFrame) -> DataFrame:
    """(bundle, place, item_id, term): items dealt into bundles and numbered there."""
    items = asked.select("item_id").distinct()
    bundles = max(1, -(-items.count() // BUNDLE_ITEMS))
    dealt = items.withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int"))
    place = F.row_number().over(Window.partitionBy("bundle").orderBy("item_id")) - 1
    numbered = dealt.withColumn("place", place).withColumnRenamed("item_id", "id")
    joined = asked.join(numbered, F.col("item_id").eqNullSafe(F.col("id")))
    return stage(joined.select("bundle", "place", "item_id", "term"), "search-bundles")


def _index(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """One row per shard with its documents, and one for each term in it that an item may ask for."""
    slots = asked.select(F.pmod(F.crc32("term"), F.lit(SLOTS)).cast("int").alias("slot")).distinct().toPandas()["slot"]
    wanted = np.zeros(SLOTS, bool)
    wanted[slots.to_numpy(int)] = True
    bits = np.packbits(wanted).tobytes()

    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.unpackbits(np.frombuffer(bits, np.uint8)).tobytes()
        number = 0
        for frame in frames:
            sizes = frame["text"].str.len().fillna(0).cumsum() // SHARD_CHARACTERS
            for _, part in frame.groupby(sizes):
                yield _shard(part.sort_values(["named", "doc_id"]), wanted).assign(shard=number)
                number += 1

    # A column with NULLs would reach pandas as floating-point numbers.
    named = F.col("doc_id").isNotNull().alias("named")
    rows = docs.select("text", named, F.coalesce("doc_id", F.lit(0).cast(kind)).alias("doc_id")).mapInPandas(
        run,
        f"shard long, term string, df long, docs binary, uses binary, doc_ids array<{kind}>, lengths binary,"
        " filled long, terms long",
    )
    return rows.withColumn("shard", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("shard"))


def _shard(part: pd.DataFrame, wanted: bytes) -> pd.DataFrame:
    """The index of some documents: which have a term, and how often."""
    lengths = np.zeros(len(part), np.int64)
    docs, uses = defaultdict(list), defaultdict(list)
    for at, text in enumerate(part["text"]):
        terms = find_terms(text)
        lengths[at] = len(terms)
        for term, count in Counter(terms).items():
            if wanted[zlib.crc32(term.encode()) % SLOTS]:
                docs[term].append(at)
                uses[term].append(count)
    ids = [doc_id if named else None for doc_id, named in zip(part["doc_id"], part["named"])]
    head = (None, None, None, None, ids, lengths.tobytes(), (lengths > 0).sum(), lengths.sum())
    rows = [
        (term, len(at), np.array(at, np.int32).tobytes(), np.array(uses[term]).tobytes(), None, None, None, None)
        for term, at in docs.items()
    ]
    columns = ["term", "df", "docs", "uses", "doc_ids", "lengths", "filled", "terms"]
    return pd.DataFrame([head, *rows], columns=columns, dtype=object)


def _weights(index: DataFrame, count: int) -> DataFrame:
    """(term, weight, owner) of all terms in the index."""
    share = F.col("df") / max(count, 1)
    owner = sum((share > limit).cast("int") for limit in OWNER_SHARES[:-1])
    weight = F.floor(1000 * F.log((2.0 * count + 2) / (2 * F.col("df") + 1)))
    known = index.where("term is not null").groupBy("term").agg(F.sum("df").alias("df"))
    return known.select("term", weight.alias("weight"), owner.alias("owner"))


def _postings(index: DataFrame, bundles: DataFrame, weights: DataFrame) -> DataFrame:
    """What each shard has of the terms of a bundle, with the term's weight, owner and items."""
    asked = bundles.groupBy("bundle", "term").agg(F.collect_list("place").alias("places"))
    known = index.where("term is not null").select("shard", "term", "docs", "uses")
    return known.join(asked.join(weights, "term"), "term").drop("term")


def _start(index: DataFrame, postings: DataFrame, bundles: DataFrame, weights: DataFrame) -> DataFrame:
    """Bundles without scores, one for each shard that has any of their terms.

    ``ahead`` holds for each item what every owner can add at most.
    """
    owned = (F.sum(F.when(F.col("owner") == owner, F.col("weight")).otherwise(0)) for owner in range(len(OWNER_SHARES)))
    items = bundles.join(weights, "term", "left").groupBy("bundle", "place").agg((F.array(*owned)).alias("weights"))
    items = items.groupBy("bundle").agg(F.array_sort(F.collect_list(F.struct("place", "weights"))).alias("items"))
    ahead = F.flatten(F.transform("items", lambda item: item["weights"])).alias("ahead")
    lengths = index.where("term is null").select("shard", "lengths")
    nothing = (("items", "int"), ("docs", "int"), ("scores", "long"))
    return (
        postings.select("bundle", "shard")
        .distinct()
        .join(lengths, "shard")
        .join(items.select("bundle", ahead), "bundle")
        .select(
            "bundle",
            "shard",
            "lengths",
            "ahead",
            F.lit(0).alias("owner"),
            *(F.array().cast(f"array<{kind}>").alias(name) for name, kind in nothing),
        )
    )


def _add_terms(state: pd.DataFrame, found: pd.DataFrame, count: int, terms: int, best: int) -> pd.DataFrame:
    """Add what an owner's terms contribute to a bundle's scores, and keep what can still be among the best."""
    row = state.iloc[0]
    lengths = np.frombuffer(row["lengths"], np.int64)
    usual = 8 * (10 + 90 * lengths * count // terms)
    ahead = row["ahead"].reshape(-1, len(OWNER_SHARES))[:, row["owner"] + 1 :].sum(axis=1) * UNIT
    scores = np.zeros((len(ahead), len(lengths)), np.int64)
    scores[row["items"], row["docs"]] = row["scores"]
    for term in found.itertuples():
        docs, uses = np.frombuffer(term.docs, np.int32), np.frombuffer(term.uses, np.int64)
        added = term.weight * (1000 * UNIT * uses // (1000 * uses + usual[docs]))
        scores[np.ix_(term.places, docs)] += added
    # No document below the best so far, even with all that is ahead, can still be among them.
    # Documents are in order of their ids, so at the end the first of equal ones remain.
    items, docs = [], []
    for item, (own, more) in enumerate(zip(scores, ahead)):
        at = np.flatnonzero(own)
        if len(at) > best:
            if more:
                at = at[own[at] + more >= np.partition(own[at], -best)[-best]]
            else:
                at = at[np.argsort(-own[at], kind="stable")[:best]]
        items.append(np.full(len(at), item))
        docs.append(at)
    items, docs = np.concatenate(items), np.concatenate(docs)
    kept = {"owner": row["owner"] + 1, "items": [items], "docs": [docs], "scores": [scores[items, docs]]}
    return state.assign(**kept)
