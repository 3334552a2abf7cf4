"""Words and word sequences of whole text batches as NumPy arrays.

Operators that must look at every word of a corpus read Arrow batches and work
on the UTF-8 bytes of many texts at once.  Words are runs of bytes of a given
class, and each word is a 64-bit hash; n-grams of words are hashed from those.
A batch is handled in slices of about a megabyte, so memory doesn't depend on
the size of a partition, only on the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
GRAM_BASE = np.uint64(0xD1342543DE82EF95)
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Everything but ASCII white space: 0x20 and 0x09 to 0x0D.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values(fold: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[65:91] += np.uint64(32)
    return mix(mix(codes + np.uint64(0x51ED270B)) + np.uint64(1))


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and its inverse modulo 2**64 for i < n, kept for the next call."""
    up, down = _powers.get(int(base), (None, None))
    if up is None or len(up) < n:
        size = max(n, 1 << 16)
        up = np.full(size, base, np.uint64)
        down = np.full(size, pow(int(base), -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        np.multiply.accumulate(up, out=up)
        np.multiply.accumulate(down, out=down)
        _powers[int(base)] = up, down
    return up, down


@dataclass
class Texts:
    """Some consecutive rows of a batch: their bytes, and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a string column, about a megabyte at a time; NULL is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        start = offsets[first]
        yield Texts(first, data[start : offsets[last]], offsets[first : last + 1] - start)
        first = last


@dataclass
class Words:
    """The words of some texts: byte ranges, hashes, and the row that each lies in."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def split(texts: Texts, word_bytes: np.ndarray, fold: bool = False, breaks: np.ndarray | None = None) -> Words:
    """Runs of ``word_bytes`` in each text; with ``fold``, A-Z count as a-z in the hashes.

    ``breaks`` marks further positions at which a new word begins.
    """
    data, n = texts.data, len(texts.data)
    inside = word_bytes[data]
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    cuts = texts.offsets[texts.offsets < n]
    new = inside.copy()
    new &= ~before[:-1]
    new[cuts] = inside[cuts]
    if breaks is not None:
        new |= breaks & inside
    starts = np.flatnonzero(new)
    last = np.zeros(n, bool)
    last[:-1] = ~inside[1:] | new[1:]
    last[-1:] = True
    ends = np.flatnonzero(last & inside) + 1
    up, down = _power_tables(_BYTE_BASE, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[fold][data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.offsets))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive entries, texts not regarded."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _power_tables(GRAM_BASE, len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes) * up[: len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n])


def gram_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Positions at which ``size`` consecutive words of one text start."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    total = int(counts.sum())
    within = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(offsets[:-1], counts) + within


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + length), one range after another."""
    total = int(lengths.sum())
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(total)
