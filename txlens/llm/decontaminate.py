"""Benchmark passages in training text, by a positional inverted index.

A benchmark item is looked for as windows of consecutive words. Of each
window, the terms that are rarest in the training text are looked up in an
index of where those terms stand. Each posting, moved back by the term's
offset in the window, names a place where the window would begin; places that
all of the terms agree on are compared word for word. Common words are never
looked up, so the index stays small whatever the corpus says most. Passages
with a few words put in, left out or changed are found from the same postings,
whose places then only have to be near to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.llm.staging import stage

LOOKED_UP_TERMS = 3
# Share of a window's different words that a near passage must hold.
NEAR_SHARE = 0.8
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters other than letters and digits; all other characters make words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10, slack: int = 0) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, item_ids, near_ids, contaminated) for each row of ``docs``.

    ``n_hit`` counts the words of the text that lie inside an occurrence of any
    window of ``window_words`` consecutive words of an item; a shorter item is
    one window. ``item_ids`` holds the items that occur, sorted as text, and
    ``n_items`` their number. A-Z count as a-z.

    ``near_ids`` holds further items that only occur nearly, with ``slack``
    above 0: of one of their passages of ``window_words`` words the rarest terms
    stand up to ``slack`` words off their places, and at least four fifths of its
    different words stand around them. Near passages are no hits.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are not read. NULL and empty texts have no words and match nothing. Items
    that repeat, and items with a NULL id, count once or not at all in
    ``n_items``, but their words are hit. Documents may repeat or have a NULL
    id; each row is searched for itself. An empty table of items leaves every
    document clean; an empty table of documents gives an empty result.
    """
    found = occurrences(docs, items, window_words, slack)
    per_doc = found.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.collect_list(F.struct("start", "words", "item_id", "reach")).alias("places")
    )
    # The text is split after the join: as a list of words it would take twice the space in the shuffle.
    matched = (
        docs.select("doc_id", "text")
        .join(per_doc, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
        .select("doc_id", "places", _words("text").alias("text_words"))
    )
    same = F.filter(
        "places",
        lambda at: (at["reach"] == 0)
        & (_small(F.slice("text_words", at["start"] + 1, F.size(at["words"]))) == at["words"]),
    )

    def is_near(at: Column) -> Column:
        around = F.slice("text_words", F.greatest(at["start"], F.lit(0)) + 1, F.size(at["words"]) + at["reach"])
        present = F.size(F.array_intersect(at["words"], _small(around)))
        return (at["reach"] > 0) & (present >= F.size(F.array_distinct(at["words"])) * NEAR_SHARE)

    hit = F.array_distinct(
        F.flatten(F.transform("same", lambda at: F.sequence(at["start"], at["start"] + F.size(at["words"]) - 1)))
    )

    def named(places: str) -> Column:
        ids = F.transform(places, lambda at: at["item_id"].cast("string"))
        return F.array_sort(F.array_distinct(F.array_compact(ids)))

    nowhere = F.array().cast(per_doc.schema["places"].dataType)
    return (
        matched.withColumn("same", F.coalesce(same, nowhere))
        .withColumn("near", F.coalesce(F.filter("places", is_near), nowhere) if slack else nowhere)
        .select(
            "doc_id",
            F.size(F.array_remove("text_words", "")).cast("long").alias("n_words"),
            F.size(hit).cast("long").alias("n_hit"),
            named("same").alias("item_ids"),
            named("near").alias("near_ids"),
        )
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            "item_ids",
            F.array_except("near_ids", "item_ids").alias("near_ids"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def occurrences(docs: DataFrame, items: DataFrame, window_words: int = 10, slack: int = 0) -> DataFrame:
    """(doc_id, item_id, start, words, reach): places where the rarest terms of a window stand in order.

    Where ``reach`` is 0 the terms keep their exact distances, so each occurrence
    of the phrase is among the places. With ``slack`` there are also places where
    each term stands up to that many words off; such a passage lies within
    ``reach`` more words than the window has.
    """
    windows = stage(_windows(items, window_words).withColumn("window", F.monotonically_increasing_id()), "windows")
    chosen = stage(_rarest_terms(docs, windows), "window-terms")
    index = stage(
        _postings(docs).join(chosen.select("term").distinct(), "term").select("term", "doc_id", "position"),
        "postings",
    )
    held = stage(
        _all_met(index.join(chosen, "term"), "doc_id", "window", "terms").select(
            F.col("doc_id").alias("held_in"), F.col("window").alias("held")
        ),
        "held-windows",
    )
    # Few texts hold all terms of a window. Only in those are the places compared.
    same_text = F.col("doc_id").eqNullSafe(F.col("held_in"))
    starts = stage(
        index.join(held.select("held_in").distinct(), same_text, "left_semi")
        .join(chosen, "term")
        .join(held, same_text & (F.col("window") == F.col("held")), "left_semi")
        .select("doc_id", "window", "rank", "terms", (F.col("position") - F.col("offset")).alias("start")),
        "window-starts",
    )
    places = _agreed(starts).where("start >= 0").withColumn("reach", F.lit(0))
    if slack:
        # Starts at most ``slack`` apart lie in one stretch or in neighbouring ones, so each counts for two.
        stretch = slack + 1
        at = F.floor(F.col("start") / stretch)
        near = _agreed(starts.withColumn("start", F.explode(F.array(at - 1, at))))
        near = near.withColumn("start", (F.col("start") * stretch).cast("int"))
        places = places.union(near.withColumn("reach", F.lit(2 * stretch)))
    return places.join(windows, "window").select("doc_id", "item_id", "start", "words", "reach")


def _agreed(starts: DataFrame) -> DataFrame:
    """(doc_id, window, start) where all terms of a window name the same start."""
    return _all_met(starts, "doc_id", "window", "terms", "start").select("doc_id", "window", "start")


def _all_met(postings: DataFrame, *keys: str) -> DataFrame:
    """The groups of postings that hold all terms of their window."""
    # One bit for each term, as rows that repeat a doc_id bring the same term to one place several times.
    met = postings.groupBy(*keys).agg(F.expr("bit_or(shiftleft(1, rank))").alias("met"))
    return met.where("bit_count(met) = terms")


def _words(column: str) -> Column:
    """Words of a text in order; an empty string may stand first or last."""
    return F.split(F.coalesce(column, F.lit("")), BETWEEN_WORDS)


def _small(words: Column) -> Column:
    return F.transform(words, lambda word: F.translate(word, CAPITALS, CAPITALS.lower()))


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """(item_id, words) of each different window."""
    words = items.select("item_id", _small(F.array_remove(_words("text"), "")).alias("all")).where(F.size("all") > 0)
    last = F.greatest(F.size("all") - window_words, F.lit(0))
    return (
        words.withColumn("at", F.explode(F.sequence(F.lit(0), last)))
        .select("item_id", F.slice("all", F.col("at") + 1, window_words).alias("words"))
        .distinct()
    )


def _postings(docs: DataFrame) -> DataFrame:
    """(doc_id, position, term) of every word.

    Terms are in lower case throughout, also beyond A-Z. That finds a few
    places too many, which the comparison word for word sorts out.
    """
    return docs.select("doc_id", F.posexplode(F.split(F.lower("text"), BETWEEN_WORDS)).alias("position", "term"))


def _rarest_terms(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(window, offset, term, rank, terms): what to look up for each window."""
    terms = windows.select("window", F.posexplode("words").alias("offset", "term")).withColumn("term", F.lower("term"))
    counts = _postings(docs).join(terms.select("term").distinct(), "term").groupBy("term").count()
    rarity = Window.partitionBy("window").orderBy("count", "offset")
    return (
        terms.join(counts, "term", "left")
        .fillna(0, ["count"])
        .withColumn("rank", F.row_number().over(rarity))
        .where(F.col("rank") <= LOOKED_UP_TERMS)
        .withColumn("terms", F.count("*").over(Window.partitionBy("window")))
        .select("window", "offset", "term", "rank", "terms")
    )
