"""Suffix arrays by the difference-cover method."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (positive integers) in sorted order.

    Suffixes at two of every three positions are named by their first three
    letters. If names repeat, the string of names is sorted in the same way.
    The remaining suffixes follow from one letter and the rank of what comes
    after it, and both orders are merged.
    """
    size = len(text)
    if size < 3:
        return np.array(sorted(range(size), key=lambda at: text[at:].tolist()), np.int64)
    # Zeros end the text; a whole position of zeros keeps the two kinds of names apart.
    letters = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    pairs = _joined(letters[:-1], letters[1:])
    first, second = np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)
    sampled = np.concatenate([first, second])
    triples = (pairs[sampled] << 32) | letters[sampled + 2]
    different, names = np.unique(triples, return_inverse=True)
    if len(different) < len(sampled):
        order = suffix_array(names + 1)
    else:
        order = np.argsort(names)
    rank = np.zeros(size + 4, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    ordered = sampled[order]
    ordered = ordered[ordered < size]

    rest = np.arange(0, size, 3)
    by_letter = (letters[rest] << 32) | rank[rest + 1]
    sorting = np.argsort(by_letter)
    rest, by_letter = rest[sorting], by_letter[sorting]
    by_pair = (pairs[rest] << 32) | rank[rest + 2]
    ones, twos = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    before = np.searchsorted((letters[ones] << 32) | rank[ones + 1], by_letter)
    before += np.searchsorted((pairs[twos] << 32) | rank[twos + 2], by_pair)
    result = np.full(size, -1, np.int64)
    result[before + np.arange(len(rest))] = rest
    result[result < 0] = ordered
    return result


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number below 2**31 for each pair, in the order of the pairs."""
    if left.max(initial=0) < 1 << 15:
        return (left << 15) | right
    return np.unique((left << 31) | right, return_inverse=True)[1]
