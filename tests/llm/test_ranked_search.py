"""Ranked search against scores computed one by one."""

import math
import random
from collections import Counter

import pytest

from txlens.llm import ranked_search

DOCS = "doc_id long, text string, score string, shard int"
ITEMS = "item_id string, text string, rank int"


def scores(docs, items, best):
    """The same ranking, term by term and document by document."""
    counted = [(doc_id, Counter(ranked_search.find_terms(text))) for doc_id, text, *_ in docs]
    filled = [terms for _, terms in counted if terms]
    count, total = len(filled), sum(terms.total() for terms in filled)
    asked = {}
    for item_id, text, *_ in items:
        asked.setdefault(item_id, set()).update(ranked_search.find_terms(text))
    expected = []
    for item_id, terms in asked.items():
        found = []
        for doc_id, own in counted:
            score = 0
            for term in terms & own.keys():
                spread = sum(term in other for other in filled)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * spread + 1)))
                usual = 10 + 90 * own.total() * count // total
                score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * usual))
            if score:
                found.append((-score, doc_id is not None, doc_id or 0, doc_id))
        expected += [(item_id, rank, row[3], -row[0]) for rank, row in enumerate(sorted(found)[:best], 1)]
    return expected


@pytest.mark.parametrize("shard_characters", [200, 1 << 24])
def test_ranking_equals_one_by_one(spark, monkeypatch, shard_characters):
    monkeypatch.setattr(ranked_search, "SHARD_CHARACTERS", shard_characters)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 3)
    drawn = random.Random(3)
    # Few words are frequent and many are rare, so that every owner has some.
    words = [f"w{int(1.02 ** i)}" for i in range(400)]
    docs = [(i, " ".join(drawn.choices(words, k=drawn.randint(1, 40))), "x", 1) for i in range(300)]
    docs += [(1000 + i, "Same TEXT, w1 w2", "x", 1) for i in range(30)]
    docs += [(5, docs[5][1], "x", 1), (None, "same w3 É", "x", 1), (400, None, "x", 1), (401, "", "x", 1), (402, "?!", "x", 1)]
    docs += [(403, "w1 " * 20_000, "x", 1)]
    items = [(f"i{i}", " ".join(drawn.choices(words, k=8)), 0) for i in range(8)]
    items += [("same", "same text", 0), ("same", "É é w7", 0), ("same", "same text", 0), (None, "w4", 0)]
    items += [("none", None, 0), ("unknown", "nowhere", 0)]
    found = ranked_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), best=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(scores(docs, items, 10))


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", 0)], DOCS), spark.createDataFrame([("i", "a", 0)], ITEMS)
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []
