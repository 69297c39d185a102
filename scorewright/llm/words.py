"""Words of many texts at once, as arrays of positions and 64-bit hashes.

A word is a run of bytes other than the six ASCII white-space characters, which in
UTF-8 is the same as a run of characters other than those. Texts are read from Arrow
string columns without making a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: space, \t, \n, \v, \f, \r
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text handled at once; a longer text is handled alone, and whole.
PIECE_BYTES = 1 << 20


@dataclass
class Words:
    """The words of some texts, one after the other.

    data: all bytes; first, last: where each word starts and ends in them;
    bounds: text i owns the words ``bounds[i]:bounds[i + 1]``;
    offsets: text i owns the bytes ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return word_hashes(self.data, self.first, self.last)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, changed: np.ndarray | None = None) -> Words:
    """Find the words; ``changed`` gives for each byte the one to read in its place."""
    data, offsets = text_bytes(texts)
    if changed is not None:
        data = changed[data]
    inside = ~SPACES[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.concatenate(([False], inside))[:-1]
    after = np.concatenate((inside, [False]))[1:]
    first = np.flatnonzero(inside & (~before | border[:-1]))
    last = np.flatnonzero(inside & (~after | border[1:])) + 1
    return Words(data, offsets, first, last, np.searchsorted(first, offsets))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(n: int, base: int = BASE) -> np.ndarray:
    """The powers 0, 1, ..., n - 1 of ``base``, modulo 2**64."""
    return _powers(base, 1 << max(12, int(n - 1).bit_length()))[:n]


def scatter(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one (a well-known finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte ranges that hold at least a byte each, mixed."""
    if not len(first):
        return np.zeros(0, np.uint64)
    length = last - first
    begins = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(begins, length)
    values = data[np.repeat(first, length) + place].astype(np.uint64) + np.uint64(1)
    return scatter(np.add.reduceat(values * powers(int(length.max()))[place], begins))


def range_hashes(hashes: np.ndarray, first: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each sequence ``hashes[first:first + count]``, by its values only."""
    if not len(first):
        return np.zeros(0, np.uint64)
    n = len(hashes) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(hashes * powers(n)[:-1], out=sums[1:])
    return scatter((sums[first + count] - sums[first]) * powers(n, INVERSE)[first])


def pieces(batch: pa.RecordBatch, column: str = "text",
           size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
        zero_copy_only=False)
    start = held = 0
    for i, n in enumerate(lengths):
        if i > start and held + n > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < len(lengths):
        yield batch.slice(start)
