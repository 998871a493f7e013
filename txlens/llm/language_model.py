"""Log probabilities of texts under a hashed maximum-entropy model.

The chance of a word is the chance of its class, given the words before it,
times its share of that class. The most frequent words have a class of their
own, the others share classes by their ending. Class chances are a softmax over
hashed features: the previous word, the one before it (a skip feature), both
together, and a constant. Every partition of the corpus makes gradient updates
of its own in one pass; the weights are then averaged by how often each was
used. Shares within a class come from the word counts of the whole corpus.

Words are handled as 64-bit hashes in arrays, never one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.hashing import Substrings
from txlens.llm.staging import stage

SMOOTHING = 0.1
# Frequent words whose counts travel with the tasks; all others are joined.
COMMON_WORDS = 100_000
OWN_CLASSES, ENDING_CLASSES = 16, 32
CLASSES = OWN_CLASSES + ENDING_CLASSES
# Features of one word: the most frequent have their own, the others one by ending.
OWN_FEATURES, ENDING_FEATURES = 2048, 1024
WORD_FEATURES = OWN_FEATURES + ENDING_FEATURES
PAIR_FEATURES = 4096
FEATURES = 2 * WORD_FEATURES + PAIR_FEATURES + 1
BATCH_BYTES, BATCH_WORDS = 1 << 22, 1 << 14
STEP_SIZE = 0.5
WEIGHT_ROWS = 256

_BLANK = np.zeros(256, bool)
_BLANK[[*range(9, 14), 32]] = True
END = np.uint64(1)


def score_texts(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    Tokens are the words between ASCII white space, with A-Z as a-z, and one
    end for each text. ``n_known`` counts those that occur in ``learn_from``,
    which has ``train_tokens`` in all. ``score`` is the log10 probability of
    the text under the model, ``base_score`` the same for independent words
    with counts smoothed by 0.1.

    Both tables need doc_id and text; other columns are not read. NULL texts
    count as empty: one end. Without any text to learn from all words are
    unknown. Rows that repeat a doc_id are scored each on its own.
    """
    counts = stage(_count(learn_from), "word-counts")
    totals = counts.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
    common = counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toPandas()
    vocabulary = _vocabulary(common, totals)
    weights = _train(learn_from, vocabulary)
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    scored = stage(_score(numbered, vocabulary, weights), "partial-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "count"), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_logs"),
            F.count("count").alias("rare_known"),
        )
    )
    logs = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * vocabulary.base_total).alias("base_score"),
        (logs + F.col("class_logs")).alias("score"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words, sorted by hash, and the totals of the classes."""

    words: np.ndarray
    places: np.ndarray
    logs: np.ndarray
    class_totals: np.ndarray
    tokens: int
    base_total: float

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each word by frequency, -1 if it is not a common one, and where it is listed."""
        if not len(self.words):
            return np.full(len(words), -1), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.places[at], -1), at


def _vocabulary(common: pd.DataFrame, totals: pd.DataFrame) -> Vocabulary:
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    tokens, different = int(totals["tokens"].sum()), int(totals["words"].sum())
    sizes = np.zeros((2, CLASSES))
    of = OWN_CLASSES + totals["ending"].to_numpy(np.int64) % ENDING_CLASSES
    np.add.at(sizes, (0, of), totals["tokens"])
    np.add.at(sizes, (1, of), totals["words"])
    own = common.head(OWN_CLASSES)
    np.subtract.at(sizes, (0, OWN_CLASSES + own["ending"].to_numpy(np.int64) % ENDING_CLASSES), own["count"])
    np.subtract.at(sizes, (1, OWN_CLASSES + own["ending"].to_numpy(np.int64) % ENDING_CLASSES), 1)
    # Unknown words of a class share one more smoothed count; a word of its own class has it all.
    class_totals = np.log10(sizes[0] + SMOOTHING * (sizes[1] + 1))
    class_totals[: len(own)] = np.log10(own["count"] + SMOOTHING)
    return Vocabulary(
        words=words[order],
        places=order,
        logs=np.log10(common["count"].to_numpy(float) + SMOOTHING)[order],
        class_totals=class_totals,
        tokens=tokens,
        base_total=float(np.log10(tokens + SMOOTHING * (different + 1))),
    )


def tokenize(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and ending hashes of all texts in order, and the number of tokens of each text."""
    encoded = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
    octets = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    blank = _BLANK[octets]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    words = Substrings(octets).hashes(starts, ends)
    words[words == END] += np.uint64(1)
    endings = octets[ends - 1].astype(np.int64) * 31 + octets[np.maximum(ends - 2, starts)]
    text_starts = np.cumsum([1, *(len(x) + 1 for x in encoded)])
    text_of = np.searchsorted(text_starts, starts, "right") - 1
    counts = np.bincount(text_of, minlength=len(texts)) + 1
    all_words = np.full(counts.sum(), END, np.uint64)
    all_endings = np.zeros(counts.sum(), np.int64)
    places = np.arange(len(words)) + text_of
    all_words[places], all_endings[places] = words, endings % 1021
    return all_words, all_endings, counts


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the input so that a batch has a bounded size, or is one text."""
    for frame in frames:
        sizes = frame["text"].str.len().fillna(0).to_numpy().cumsum() // (BATCH_BYTES // 2)
        for _, part in frame.groupby(sizes):
            yield part


def _count(docs: DataFrame) -> DataFrame:
    """(word, ending, count) of every different word, the end included."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for frame in _batches(frames):
            words, endings, _ = tokenize(frame["text"].to_list())
            words, first, counts = np.unique(words, return_index=True, return_counts=True)
            kept.append((words, endings[first], counts))
            if sum(len(x[0]) for x in kept) > 1 << 22:
                yield _summed(kept)
                kept = []
        if kept:
            yield _summed(kept)

    counted = docs.select("text").mapInPandas(run, "word long, ending int, count long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))


def _summed(kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    words, endings, counts = (np.concatenate(x) for x in zip(*kept))
    words, first, of = np.unique(words, return_index=True, return_inverse=True)
    return pd.DataFrame(
        {
            "word": words.view(np.int64),
            "ending": endings[first].astype(np.int32),
            "count": np.bincount(of, counts, len(words)).astype(np.int64),
        }
    )


def _classes_and_features(
    ranks: np.ndarray, endings: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Class of each token, and the features of what stands before it in its text."""
    classes = np.where((ranks >= 0) & (ranks < OWN_CLASSES), ranks, OWN_CLASSES + endings % ENDING_CLASSES)
    word = np.where((ranks >= 0) & (ranks < OWN_FEATURES), ranks, OWN_FEATURES + endings % ENDING_FEATURES)
    before = np.concatenate([[WORD_FEATURES - 1], word[:-1]])
    starts = np.cumsum(counts) - counts
    before[starts] = WORD_FEATURES - 1
    skipped = np.concatenate([[WORD_FEATURES - 1], before[:-1]])
    skipped[starts] = WORD_FEATURES - 1
    pair = (before * 40503 + skipped * 30011) % PAIR_FEATURES
    constant = np.full(len(word), FEATURES - 1)
    return classes, np.stack([before, WORD_FEATURES + skipped, 2 * WORD_FEATURES + pair, constant])


def _chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    sums = weights[features[0]]
    for feature in features[1:]:
        sums += weights[feature]
    np.exp(sums - sums.max(axis=1, keepdims=True), out=sums)
    sums /= sums.sum(axis=1, keepdims=True)
    return sums


def _train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights of the class softmax, averaged over the partitions."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.zeros((FEATURES, CLASSES), np.float32)
        used, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-3)
        for frame in _batches(frames):
            words, endings, counts = tokenize(frame["text"].to_list())
            classes, features = _classes_and_features(vocabulary.look_up(words)[0], endings, counts)
            for start in range(0, len(words), BATCH_WORDS):
                _update(weights, used, squares, classes[start:][:BATCH_WORDS], features[:, start:][:, :BATCH_WORDS])
        for start in range(0, FEATURES, WEIGHT_ROWS):
            part = slice(start, start + WEIGHT_ROWS)
            rows = np.flatnonzero(used[part])
            if len(rows):
                yield pd.DataFrame(
                    {
                        "part": [start],
                        "rows": [rows.astype(np.int16).tobytes()],
                        "used": [used[part][rows].astype(np.float32).tobytes()],
                        "weights": [weights[part][rows].astype(np.float16).tobytes()],
                    }
                )

    def average(frame: pd.DataFrame) -> pd.DataFrame:
        total, used = np.zeros((WEIGHT_ROWS, CLASSES)), np.full(WEIGHT_ROWS, 1e-9)
        for row in frame.itertuples():
            rows, uses = np.frombuffer(row.rows, np.int16), np.frombuffer(row.used, np.float32)
            total[rows] += uses[:, None] * np.frombuffer(row.weights, np.float16).reshape(-1, CLASSES)
            used[rows] += uses
        mean = (total / used[:, None]).astype(np.float32)
        return pd.DataFrame({"part": frame["part"].iloc[:1], "weights": [mean.tobytes()]})

    trained = docs.select("text").mapInPandas(run, "part int, rows binary, used binary, weights binary")
    weights = np.zeros((FEATURES + WEIGHT_ROWS, CLASSES), np.float32)
    for row in trained.groupBy("part").applyInPandas(average, "part int, weights binary").collect():
        weights[row.part : row.part + WEIGHT_ROWS] = np.frombuffer(row.weights, np.float32).reshape(-1, CLASSES)
    return weights[:FEATURES]


def _update(
    weights: np.ndarray, used: np.ndarray, squares: np.ndarray, classes: np.ndarray, features: np.ndarray
) -> None:
    """One gradient step on a batch of tokens, with a step size of its own for each feature."""
    error = -_chances(weights, features)
    error[np.arange(len(classes)), classes] += 1
    for feature in features:
        order = np.argsort(feature, kind="stable")
        ordered = feature[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        rows, counts = ordered[starts], np.diff(np.append(starts, len(ordered)))
        gradient = np.add.reduceat(error[order], starts, axis=0) / np.sqrt(counts)[:, None]
        used[rows] += counts
        squares[rows] += (gradient * gradient).sum(axis=1)
        weights[rows] += STEP_SIZE * gradient / np.sqrt(squares[rows])[:, None]


def _score(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """What is known of each text without the counts of its rare words, and those words."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _batches(frames):
            words, endings, counts = tokenize(frame["text"].to_list())
            ranks, at = vocabulary.look_up(words)
            classes, features = _classes_and_features(ranks, endings, counts)
            logs = np.concatenate(
                [
                    np.log10(
                        np.maximum(_chances(weights, features[:, i : i + BATCH_WORDS]), 1e-30)[
                            np.arange(len(classes[i : i + BATCH_WORDS])), classes[i : i + BATCH_WORDS]
                        ]
                    )
                    for i in range(0, len(words), BATCH_WORDS)
                ]
            )
            starts = np.cumsum(counts) - counts
            common = ranks >= 0
            known = np.zeros(len(words))
            known[common] = vocabulary.logs[at[common]]
            rare = words[~common].view(np.int64)
            cuts = np.cumsum(np.add.reduceat(~common, starts, dtype=np.int64))[:-1]
            yield pd.DataFrame(
                {
                    "row": frame["row"],
                    "doc_id": frame["doc_id"],
                    "n_tokens": counts,
                    "common_known": np.add.reduceat(common, starts, dtype=np.int64),
                    "common_logs": np.add.reduceat(known, starts),
                    "class_logs": np.add.reduceat(logs - vocabulary.class_totals[classes], starts),
                    "rare": np.split(rare, cuts),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(
        run,
        f"row long, doc_id {kind}, n_tokens long, common_known long, common_logs double, class_logs double,"
        " rare array<long>",
    )
