"""Array helpers for text inside Spark tasks.

Spark hands a task its rows as Arrow record batches. The helpers here look at
the UTF-8 bytes of a whole slice of texts at once with numpy, so that finding
and hashing words costs no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``max_bytes`` of text at
    most, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(texts(batch.column(column))[2])
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, each row's first position, and
    each row's length; a null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets[:-1] - offsets[0], np.diff(offsets)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of all ranges, joined."""
    lengths = lengths.astype(np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Powers for slices of usual size are kept; those for a single long text aren't.
KEPT_POWERS = 2 << 20
_kept: list[np.ndarray] = []


def powers(n: int) -> list[np.ndarray]:
    """``BASE`` and its inverse to the powers 0 to ``n`` or further, modulo 2**64."""
    if n > KEPT_POWERS:
        return _powers(n)
    if not _kept:
        _kept.extend(_powers(KEPT_POWERS))
    return _kept


def _powers(n: int) -> list[np.ndarray]:
    found = []
    for base in (BASE, INVERSE):
        steps = np.full(n + 1, base)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps, out=steps))
    return found


class Words(NamedTuple):
    """Words of a slice of texts, in order: byte spans within the slice, and
    for each row the number of the word it starts with (one entry more than
    rows)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self, lower: bool) -> np.ndarray:
        """A 64-bit hash of each word's bytes, with A-Z lower-cased if asked."""
        forward, back = powers(len(self.data))
        codes = (LOWER[self.data] if lower else self.data).astype(np.uint64)
        codes += np.uint64(1)
        codes *= forward[:len(codes)]
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes, out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * back[self.starts])

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def words(column: pa.Array, separators: np.ndarray = ASCII_SPACE) -> Words:
    """Find the maximal runs of bytes that aren't separators in each row."""
    data, starts, lengths = texts(column)
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts_at = starts[lengths > 0]
    first[starts_at] = inside[starts_at]
    ends_at = (starts + lengths - 1)[lengths > 0]
    last[ends_at] = inside[ends_at]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, begin, end, np.searchsorted(begin, np.append(starts, len(data))))


def shingles(found: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` words within a row, and the number of the
    word it starts with. Rows with fewer words have none."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * BASE + hashes[k:k + n]
    left = np.repeat(found.rows[1:], np.diff(found.rows))[:n]
    at = np.flatnonzero(np.arange(n) + size <= left)
    return mix(total[at]), at
