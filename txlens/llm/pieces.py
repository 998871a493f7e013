"""SentencePiece encoding and decoding of whole corpora.

Text is cut where no piece can cross, mostly at spaces, and each different
chunk of a batch is encoded once. The new chunks are laid end to end and
indexed by a suffix array. A binary search for every piece of the vocabulary
gives the range of its occurrences; these edges are filed by position and
relaxed in the order of the model's merges, which yields exactly the pieces of
the byte-pair model.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

SPACE = "▁"
# Characters indexed at once, chunks remembered by a task, and the length from
# which a chunk without spaces is merged on its own.
INDEXED_CHARACTERS = 1 << 17
REMEMBERED_CHUNKS = 1 << 18
LONG_CHUNK = 64
ABSENT = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a byte-pair SentencePiece model with byte fallback."""

    pieces: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray
    surfaces: list[bytes]


def load_model(path: str) -> PieceModel:
    """Read a model file where the job is started; its vocabulary travels with the tasks."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    text = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
    plain = [i for i in range(size) if not special[i] and not model.is_byte(i)]
    bytes_ = {int(text[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
    if len(bytes_) < 256 or any(SPACE in text[i].lstrip(SPACE) or "\n" in text[i] for i in plain):
        raise ValueError("the model needs byte fallback, and pieces that hold neither line feeds nor inner spaces")
    by_score = sorted(plain, key=lambda i: -model.get_score(i))
    surfaces = [b"" if special[i] else text[i].replace(SPACE, " ").encode() for i in range(size)]
    for value, i in bytes_.items():
        surfaces[i] = bytes([value])
    return PieceModel(
        pieces=np.array([text[i] for i in by_score]),
        ids=np.array(by_score, np.int32),
        ranks=np.arange(len(by_score), dtype=np.int32),
        byte_ids=np.array([bytes_[value] for value in range(256)], np.int32),
        surfaces=surfaces,
    )


def encode(docs: DataFrame, model: PieceModel, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, tokens): the piece ids of each whole text, and the columns named in ``keep``.

    NULL and empty texts have no tokens. ``docs`` needs doc_id and text; other
    columns are not read.
    """
    kept = docs.select("doc_id", *keep).schema
    names = kept.names

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(model)
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start : start + 1000]
                yield part[names].assign(tokens=encoder.encode(part["text"]))

    read = docs.select(*dict.fromkeys([*names, "text"]))
    return read.mapInPandas(run, StructType(kept.fields).add("tokens", ArrayType(IntegerType())))


def decode(encoded: DataFrame, model: PieceModel, name: str = "text") -> DataFrame:
    """``encoded`` with the text that its tokens stand for, in the column ``name``.

    The pieces keep a text exactly, but for U+2581, their sign for a space.
    """

    # Looked up by Spark itself, so that tokens and texts need no room in a second Python process.
    octets = F.split(F.lit(",".join(surface.hex() for surface in model.surfaces)), ",")
    spelled = F.unhex(F.array_join(F.transform("tokens", lambda token: octets[token]), ""))
    text = F.col(f"`{name}`")
    after_space = F.when(text.startswith(" "), F.substring(text, F.lit(2), F.length(text))).otherwise(text)
    return encoded.withColumn(name, F.make_valid_utf8(spelled.cast("string"))).withColumn(name, after_space)


class Encoder:
    """Encodes batches of texts and remembers the chunks it has seen."""

    chunk = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbering()
        self.tokens = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: pd.Series) -> list[np.ndarray]:
        """Piece ids of each text."""
        if len(self.numbers) > REMEMBERED_CHUNKS:
            self.forget()
        known = len(self.numbers)
        number = self.numbers.__getitem__
        found = [
            np.array([*map(number, self.chunk.findall(SPACE + text.replace(" ", SPACE)))], np.int64) if text else None
            for text in texts
        ]
        fresh = list(self.numbers)[known:]
        parts, start, size = [], 0, 0
        for at, chunk in enumerate(fresh):
            size += len(chunk) + 1
            if size > INDEXED_CHARACTERS or at == len(fresh) - 1:
                parts.append(_encode_chunks(fresh[start : at + 1], self.model))
                start, size = at + 1, 0
        if parts:
            self.tokens = np.concatenate([self.tokens, *(tokens for tokens, _ in parts)])
            counts = np.concatenate([counts for _, counts in parts])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        return [np.zeros(0, np.int32) if chunks is None else self._gather(chunks) for chunks in found]

    def _gather(self, chunks: np.ndarray) -> np.ndarray:
        starts = self.ends[chunks]
        counts = self.ends[chunks + 1] - starts
        before = np.cumsum(counts) - counts
        return self.tokens[np.arange(counts.sum()) + np.repeat(starts - before, counts)]


class _Numbering(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _encode_chunks(chunks: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """All pieces of the chunks in order, and how many each chunk has."""
    text = "\n".join(chunks) + "\n"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(chunk) for chunk in chunks])
    first = np.cumsum(lengths + 1) - lengths - 1
    edges = _edges(codes, model)
    # Symbols: where each begins and how long it is; a merge takes in the next one.
    width = np.ones(len(codes), np.int64)
    long_ = lengths > LONG_CHUNK
    for start, length in zip(first[long_], lengths[long_]):
        _merge_alone(edges, width, int(start), int(start + length))
    _merge_together(edges, width, first[~long_], lengths[~long_])
    inside = np.ones(len(codes), bool)
    inside[first + lengths] = False
    starts = np.flatnonzero(inside & (width > 0))
    ranks = edges[starts, width[starts]]
    chunk_of = np.searchsorted(first, starts, "right") - 1
    known = ranks != ABSENT
    tokens = np.empty(len(starts), np.int32)
    tokens[known] = model.ids[ranks[known]]
    if known.all():
        return tokens, np.bincount(chunk_of, minlength=len(chunks))
    spelled = [list(chr(codes[at]).encode("utf-8", "surrogatepass")) for at in starts[~known]]
    counts = np.ones(len(starts), np.int64)
    counts[~known] = [len(octets) for octets in spelled]
    tokens = np.repeat(tokens, counts)
    tokens[np.repeat(~known, counts)] = model.byte_ids[np.concatenate(spelled)]
    return tokens, np.bincount(chunk_of, counts, len(chunks)).astype(np.int64)


def _edges(codes: np.ndarray, model: PieceModel) -> np.ndarray:
    """Rank of the piece that begins at each position with each length, found by suffix array."""
    longest = model.pieces.dtype.itemsize // 4
    padded = np.concatenate([codes, np.zeros(longest, np.uint32)])
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, longest + 1)[: len(codes)])
    suffixes = suffixes.view(f"<U{longest + 1}").ravel()
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    by_text = np.argsort(model.pieces)
    pieces = model.pieces[by_text]
    low = np.searchsorted(suffixes, pieces)
    high = np.searchsorted(suffixes, np.char.add(pieces, chr(0x10FFFF)))
    count = high - low
    at = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
    edges = np.full((len(codes), longest + 1), ABSENT, np.int32)
    edges[at, np.repeat(np.char.str_len(pieces), count)] = np.repeat(model.ranks[by_text], count)
    return edges


def _merge_together(edges: np.ndarray, width: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> None:
    """In each round, make the best merge of every chunk that still has one."""
    longest = edges.shape[1] - 1
    of = np.repeat(np.arange(len(first)), lengths)
    symbols = np.repeat(first - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    while len(symbols) > 1:
        joined = width[symbols[:-1]] + width[symbols[1:]]
        rank = edges[symbols[:-1], np.minimum(joined, longest)].astype(np.int64)
        rank[(joined > longest) | (of[:-1] != of[1:])] = ABSENT
        # The best rank of each chunk, the leftmost among equals.
        key = (rank << 32) | np.arange(len(rank))
        begins = np.flatnonzero(np.concatenate([[True], of[1:-1] != of[:-2]]))
        best = np.minimum.reduceat(key, begins)
        best = best[best >> 32 != ABSENT] & 0xFFFFFFFF
        if not len(best):
            return
        width[symbols[best]] = joined[best]
        width[symbols[best + 1]] = 0
        active = np.zeros(of[-1] + 1, bool)
        active[of[best]] = True
        keep = active[of]
        keep[best + 1] = False
        symbols, of = symbols[keep], of[keep]


def _merge_alone(edges: np.ndarray, width: np.ndarray, start: int, end: int) -> None:
    """Merge one long chunk, best rank first, in time proportional to its length."""
    longest = edges.shape[1] - 1
    before = {at: at - 1 for at in range(start, end)}

    def candidate(at: int) -> None:
        after = at + int(width[at])
        if start <= at and after < end and (size := int(width[at] + width[after])) <= longest:
            if (rank := int(edges[at, size])) != ABSENT:
                heapq.heappush(waiting, (rank, at, size))

    waiting: list[tuple[int, int, int]] = []
    for at in range(start, end - 1):
        candidate(at)
    while waiting:
        _, at, size = heapq.heappop(waiting)
        after = at + int(width[at])
        if not width[at] or after >= end or width[at] + width[after] != size:
            continue
        width[at], width[after] = size, 0
        if at + size < end:
            before[at + size] = at
        candidate(at)
        if at > start:
            candidate(before[at])
