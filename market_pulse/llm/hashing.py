"""Hashing all substrings or words of a text with whole-array operations.

A text's prefix sums of (byte value * base^position), modulo 2^64, give the
hash of any stretch of it with one subtraction and one multiplication.
Equal stretches have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


#: A value for each byte; the second table gives A-Z the values of a-z.
VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED = VALUES.copy()
FOLDED[65:91] = VALUES[97:123]


class Powers:
    """Powers of the base and of its inverse, extended as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n >= len(self.up):
            # Most texts are short, and every worker holds its own powers.
            size = max(n + 1, min(2 * len(self.up), 1 << 20), 1 << 16)
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))

    def prefix(self, data: np.ndarray, values: np.ndarray = VALUES) -> np.ndarray:
        """sums[i] covers the first i bytes of ``data``."""
        self.reach(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * self.up[:len(data)], out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each stretch from ``start`` to ``end`` (exclusive)."""
        return mix((sums[end] - sums[start]) * self.down[start])


PLACE_BITS = 28


def leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbours the place of its smallest hash, the leftmost of equal ones."""
    # The place in the low bits decides between equal hashes.
    low = np.uint64((1 << PLACE_BITS) - 1)
    value = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    # A run's minimum is that of one block's end and of the next block's beginning.
    blocks = np.full((-(-len(value) // width) + 1) * width, np.iinfo(np.uint64).max)
    blocks[:len(value)] = value
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, 1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(value) - width + 1
    return (np.minimum(since[:n], upto[width - 1:width - 1 + n]) & low).astype(int)


def word_shingles(text: bytes, powers: Powers, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each run of ``words`` words, start and end of each word); A-Z count as a-z.

    With fewer words the whole sequence is the only run; without words there
    is none.
    """
    data = np.frombuffer(text, np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = SPACES[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(edges):
        return np.zeros(0, np.uint64), start, end
    word = powers.hashes(powers.prefix(data, FOLDED), start, end)
    width = min(words, len(word))
    n = len(word) - width + 1
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total = mix(total + word[j:j + n])
    return total, start, end


def shingles(text: bytes, powers: Powers, words: int = 5) -> np.ndarray:
    """Ascending distinct hashes of the text's word shingles."""
    return np.unique(word_shingles(text, powers, words)[0])


def texts(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, null as empty."""
    for t in batch.column(column).cast(pa.binary()):
        yield t.as_py() or b""
