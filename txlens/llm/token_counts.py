"""Exact token counts at every prefix of a text.

The last piece of an encoded prefix determines its count: one more than that
of the prefix before this piece. So one pass from left to right finds the
count of every prefix of a word, each from shorter ones, and running sums give
those of the text. Whoever has them can cut a text to a number of tokens, or
ask what a part of it costs, without encoding anything again.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, filterfalse

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

WORD_END = "</w>"
# Unicode's white space, which separates words and has no tokens.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# What a text is split into before it is encoded; the first few are English endings.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
ENDINGS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
# Chunks that a Python worker remembers, and characters counted at once.
REMEMBERED_CHUNKS = 1 << 20
COUNTED_CHARACTERS = 1 << 23
NEVER = 1 << 60
# Counters by vocabulary. A worker runs many tasks, and each finds most of its words known.
COUNTERS: dict[str, PrefixCounter] = {}


@dataclass(frozen=True)
class WordPieces:
    """A byte-level byte-pair vocabulary that marks the ends of words.

    ``pieces`` has the numbers of a text as a piece inside and at the end of a
    word; -1 stands for none, and texts that end no piece are left out. Piece
    ``i`` was ``merged[i]``th to be made, from ``halves[i]``.
    """

    pieces: dict[str, tuple[int, int]]
    merges: dict[tuple[int, int], int]
    halves: list[tuple[int, int]]
    merged: list[int]
    special: list[str]
    digest: str


def load_word_pieces(path: str) -> WordPieces:
    """Read a tokenizer file where the job is started; the vocabulary travels with the tasks."""
    with open(path, "rb") as file:
        octets = file.read()
    stored = json.loads(octets)
    if stored["model"]["type"] != "BPE" or stored["model"]["end_of_word_suffix"] != WORD_END:
        raise ValueError("the tokenizer must be a byte-pair model that marks the ends of words")
    numbers = stored["model"]["vocab"]
    halves, merged, merges = [(-1, -1)] * len(numbers), [-1] * len(numbers), {}
    for rank, (left, right) in enumerate(stored["model"]["merges"]):
        made = numbers[left + right]
        halves[made] = (numbers[left], numbers[right])
        merged[made] = merges[halves[made]] = rank
    pieces = {}
    for piece in numbers:
        text = piece.removesuffix(WORD_END)
        for end in (text[start:] for start in range(len(text))):
            pieces[end] = numbers.get(end, -1), numbers.get(end + WORD_END, -1)
    special = [token["content"] for token in stored["added_tokens"]]
    return WordPieces(pieces, merges, halves, merged, special, hashlib.sha256(octets).hexdigest())


def prefix_counts(docs: DataFrame, model: WordPieces, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, counts): the number of tokens of every prefix of each whole text, and the columns in ``keep``.

    ``counts[i]`` belongs to the first ``i + 1`` characters; a prefix that ends
    inside a composed character counts as if it held all of it. NULL and empty
    texts have no counts. Repeated rows stay, an empty table gives an empty
    result. ``docs`` needs doc_id and text; other columns are not read.
    """
    kept = docs.select("doc_id", *keep).schema

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _workers_counter(model)
        for frame in frames:
            sizes = frame["text"].str.len().fillna(0)
            for _, part in frame.groupby(sizes.cumsum() // COUNTED_CHARACTERS):
                yield part[kept.names].assign(counts=counter.count(part["text"]))

    read = docs.select(*dict.fromkeys([*kept.names, "text"]))
    return read.mapInPandas(run, StructType(kept.fields).add("counts", ArrayType(IntegerType())))


def _workers_counter(model: WordPieces) -> PrefixCounter:
    """The counter that earlier tasks of this Python worker have used."""
    if model.digest not in COUNTERS:
        COUNTERS[model.digest] = PrefixCounter(model)
    return COUNTERS[model.digest]


def total_tokens(counts: str = "counts") -> Column:
    """Number of tokens of the whole text."""
    return F.coalesce(F.get(counts, F.size(counts) - 1), F.lit(0)).cast("long")


def fitting_characters(max_tokens: int, counts: str = "counts") -> Column:
    """Length of the longest prefix with at most ``max_tokens`` tokens."""
    fits = F.transform(counts, lambda count, at: F.when(count <= max_tokens, at + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def tokens_between(start: Column, end: Column, counts: str = "counts") -> Column:
    """Number of tokens of the characters from ``start`` up to ``end``, both 0 or more and between words."""
    before, after = (F.coalesce(F.get(counts, at - 1), F.lit(0)) for at in (start, end))
    return (after - before).cast("long")


class PrefixCounter:
    """Counts tokens of texts, and remembers what each chunk adds to the count.

    A chunk is a plain word, or else all up to the next space.
    """

    chunk = re.compile(rf"[{SPACES}]?(?:[A-Za-z]+(?![A-Za-z\x80-\U0010ffff])|[^{SPACES}]+)|[{SPACES}]")

    def __init__(self, model: WordPieces) -> None:
        self.model = model
        self.special = re.compile("|".join(map(re.escape, model.special)) or r"(?!)")
        self.octets = _octet_letters()
        self.steps: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.shared: dict[bytes, bytes] = {}
        self.apart = _StayApart(model)

    def forget(self) -> None:
        """Keep only the chunks that were met since the last time."""
        self.older, self.steps, self.shared = self.steps, {}, {}
        self.apart.clear()

    def count(self, texts: pd.Series) -> list[np.ndarray]:
        """Token counts of all prefixes of each text."""
        if len(self.steps) > REMEMBERED_CHUNKS // 2:
            self.forget()
        chunks = [self.chunk.findall(text) if text else [] for text in texts]
        unknown = set(filterfalse(self.steps.__contains__, set().union(*chunks)))
        again = set(filter(self.older.__contains__, unknown))
        self.steps.update((chunk, self.older[chunk]) for chunk in again)
        # In order, so that words with a common beginning follow each other.
        self.word, self.last, self.inner, self.final = "", [], [], []
        self.words: dict[str, list[int]] = {}
        for fresh in sorted(unknown - again):
            word = fresh[1:] if fresh[0] == " " else fresh
            plain = word.isascii() and word.isalpha()
            counts = self._solve(word.lower()) if plain else self._chunk_counts(word)
            steps = array("i", map(int.__sub__, counts, [0, *counts])).tobytes()
            if word is not fresh:
                steps = bytes(4) + steps
            # Many words have equal steps, which are kept once.
            self.steps[fresh] = self.shared.setdefault(steps, steps)
        steps = (b"".join(map(self.steps.__getitem__, found)) for found in chunks)
        return [np.cumsum(np.frombuffer(found, np.int32), dtype=np.int32) for found in steps]

    def _chunk_counts(self, chunk: str) -> list[int]:
        """Counts of a chunk's prefixes. A special token is ordinary text until it is complete."""
        if not self.special.search(chunk):
            return self._text_counts(chunk)
        counts, begin = [], 0
        for token in self.special.finditer(chunk):
            before = counts[-1] if counts else 0
            part = [*self._text_counts(chunk[begin : token.end()])]
            at = token.start() - begin
            part[-1] = (part[at - 1] if at else 0) + 1
            counts += [before + count for count in part]
            begin = token.end()
        before = counts[-1] if counts else 0
        return counts + [before + count for count in self._text_counts(chunk[begin:])]

    def _text_counts(self, text: str) -> list[int]:
        if text.isascii():
            return self._lower_counts(text.lower())
        lower = _lowered(text)
        if len(lower) == len(text) and unicodedata.is_normalized("NFC", text):
            return self._lower_counts(lower)
        # Composed characters: all their parts have the count of the whole.
        groups = [
            part
            for group in regex.findall(r"\X", text)
            for part in (group if unicodedata.is_normalized("NFC", group) else [group])
        ]
        sizes = np.cumsum([len(_lowered(group)) for group in groups])
        counts = np.array(self._lower_counts(lower))
        if sizes[-1] != len(lower):
            return [int(counts[-1])] * len(text)
        return np.repeat(counts[sizes - 1], [*map(len, groups)]).tolist()

    def _lower_counts(self, text: str) -> list[int]:
        if text.isalpha():
            return self._word_counts(text)
        counts, before, at = [], 0, 0
        for found in WORD.finditer(text):
            counts += [before] * (found.start() - at)
            at = found.end()
            word = found[0]
            own = self._word_counts(word)
            if word in ENDINGS:
                # Until it is complete, an ending is an apostrophe and a word.
                own = [1, *(1 + count for count in self._word_counts(word[1:])[:-1]), own[-1]]
            counts += [before + count for count in own] if before else own
            before = counts[-1]
        return counts + [before] * (len(text) - at)

    def _word_counts(self, word: str) -> list[int]:
        """Counts of a word's prefixes, by character."""
        counts = self.words.get(word)
        if counts is None:
            if word.isascii() and word.isprintable():
                counts = self._solve(word)[:]
            else:
                found = self._solve(word.encode().decode("latin-1").translate(self.octets))
                ends = accumulate(1 if letter < "\x80" else len(letter.encode()) for letter in word)
                counts = [found[end - 1] for end in ends]
            self.words[word] = counts
        return counts

    def _solve(self, word: str) -> list[int]:
        """Counts of a word's prefixes as words of their own, by octet.

        ``last`` and ``inner`` hold the last piece and the count of each prefix
        that goes on, ``final`` the count of each that ends there.
        """
        last, inner, final, old = self.last, self.inner, self.final, self.word
        same, limit = 0, min(len(word), len(old))
        while same < limit and word[same] == old[same]:
            same += 1
        del last[same:], inner[same:], final[same:]
        pieces, apart = self.model.pieces.get, self.apart
        for end in range(same + 1, len(word) + 1):
            # Exactly one piece can end the prefix if the word goes on, and one if it ends there.
            goes_on = ends = 0
            for start in range(end - 1, -1, -1):
                found = pieces(word[start:end])
                if found is None:
                    break
                inside, at_end = found
                if inside >= 0 and not goes_on:
                    if not start:
                        piece, goes_on = inside, 1
                    elif apart[last[start - 1], inside]:
                        piece, goes_on = inside, inner[start - 1] + 1
                if at_end >= 0 and not ends:
                    if not start:
                        ends = 1
                    elif apart[last[start - 1], at_end]:
                        ends = inner[start - 1] + 1
                if goes_on and ends:
                    break
            last.append(piece)
            inner.append(goes_on)
            final.append(ends)
        self.word = word
        return final


class _StayApart(dict):
    """Whether no merge crosses the border of two neighbouring pieces, worked out once for each pair."""

    def __init__(self, model: WordPieces) -> None:
        self.model = model

    def __missing__(self, pair: tuple[int, int]) -> bool:
        # Takes both apart again, the latest merge first, and looks whether what
        # stood at the border would have been merged sooner with its neighbour.
        merged, halves, merges = self.model.merged, self.model.halves, self.model.merges
        left, right = pair
        left_until = right_until = NEVER
        while True:
            rank = merges.get((left, right))
            # Of equal merges the leftmost comes first.
            if rank is not None and rank < left_until and rank <= right_until:
                break
            if merged[left] > merged[right]:
                left_until, left = merged[left], halves[left][1]
            elif merged[right] >= 0:
                right_until, right = merged[right], halves[right][0]
            else:
                break
        self[pair] = apart = rank is None or rank >= left_until or rank > right_until
        return apart


def _lowered(text: str) -> str:
    """Composed characters made small one by one, which matters for the sigma at the end of a word."""
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def _octet_letters() -> dict[int, int]:
    """The letter that stands for each octet in the vocabulary: printable ones for themselves, others from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [octet for octet in range(256) if octet not in shown]
    return {octet: 256 + place for place, octet in enumerate(hidden)}
