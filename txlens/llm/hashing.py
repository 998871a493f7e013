"""64-bit hashes of all substrings of a long run of bytes, computed as arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

FACTOR = 0x9E3779B97F4A7C15


class Substrings:
    """Hashes of substrings of ``octets`` from one pass over them."""

    def __init__(self, octets: np.ndarray) -> None:
        self.inverses = _powers(pow(FACTOR, -1, 2**64), _room(len(octets)))
        powers = _powers(FACTOR, _room(len(octets)))[: len(octets)]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((octets + np.uint64(1)) * powers)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each range; equal substrings have equal hashes wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread what differs in few bits over all of them."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _room(size: int) -> int:
    """Sizes in steps, so that batches share their powers."""
    return 1 << max(22, size.bit_length())


@lru_cache(maxsize=4)
def _powers(factor: int, size: int) -> np.ndarray:
    run = np.full(size, factor, np.uint64)
    run[0] = 1
    return np.cumprod(run)
