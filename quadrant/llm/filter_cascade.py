"""Exact membership from a cascade of Bloom filters.

A Bloom filter lets some unlisted keys through. If all keys that will ever be
asked about are known, the ones let through can be put into a second filter,
the listed keys that this one wrongly holds into a third, and so on, until no
filter errs. The cascade takes a few bits per listed key, however long the keys
are, and answers exactly for the known keys.

Keys are dealt to segments by hash. Each segment's cascade is built by one task
from a few thousand keys, and all are laid out in one array of bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.llm.arrays import mix

SEGMENT_KEYS = 4096


def key_hashes(key: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a string."""
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


class Cascade(NamedTuple):
    #: By level and segment: where its bits start and how many there are (0: no such level).
    starts: np.ndarray
    sizes: np.ndarray
    #: By segment: bits per key on the first level. All other levels have one.
    first_bits: np.ndarray
    bits: np.ndarray

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the keys with these hashes are listed."""
        a, b = a.astype(np.uint64), b.astype(np.uint64)
        segment = _segments(a, self.starts.shape[1])
        listed, left = np.zeros(len(a), bool), np.arange(len(a))
        for level in range(len(self.starts)):
            left = left[self.sizes[level][segment[left]] > 0]
            of = segment[left]
            passed = np.ones(len(left), bool)
            for probe in range(int(self.first_bits.max(initial=1)) if level == 0 else 1):
                at = self.starts[level][of] + _places(a[left], b[left], level, probe, self.sizes[level][of])
                unasked = probe >= self.first_bits[of] if level == 0 else False
                passed &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool) | unasked
            left = left[passed]
            listed[left] = level % 2 == 0
        return listed


def _segments(a: np.ndarray, n: int) -> np.ndarray:
    return a.astype(np.int64) % n


def _places(a: np.ndarray, b: np.ndarray, level: int, probe: int, size) -> np.ndarray:
    step = mix(b + np.uint64(level)) | np.uint64(1)
    spread = mix(a + np.uint64(level)) + np.uint64(probe) * step
    return (mix(spread) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def build_cascade(universe: DataFrame, listed: DataFrame, n_keys: int) -> Cascade:
    """A cascade that tells the keys of ``listed (a, b)`` from all others in
    ``universe (a, b)``, where a and b are a key's two hashes.

    ``n_keys`` is about how many rows both have; it sets the number of segments.
    Repeated keys count once. Listed keys outside the universe take no room.
    """
    n_segments = 1 + n_keys // SEGMENT_KEYS
    segment = F.pmod("a", F.lit(n_segments)).cast("int")
    keys = (universe.select("a", "b", F.lit(False).alias("listed"))
            .unionByName(listed.select("a", "b", F.lit(True).alias("listed")))
            .groupBy("a", "b").agg(F.max("listed").alias("listed"), F.min("listed").alias("unseen"))
            .where(~F.col("unseen")).withColumn("segment", segment))
    rows = (keys.groupBy("segment").applyInPandas(
        _segment_filters, "segment int, first_bits int, sizes array<long>, bits array<binary>").collect())
    levels = max((len(r.sizes) for r in rows), default=0)
    sizes, starts = np.zeros((levels, n_segments), np.int64), np.zeros((levels, n_segments), np.int64)
    first_bits, parts, at = np.ones(n_segments, np.int64), [], 0
    for row in rows:
        first_bits[row.segment] = row.first_bits
        for level, (size, bits) in enumerate(zip(row.sizes, row.bits)):
            sizes[level, row.segment], starts[level, row.segment] = size, 8 * at
            parts.append(bits)
            at += len(bits)
    return Cascade(starts, sizes, first_bits, np.frombuffer(b"".join(parts), np.uint8))


def _segment_filters(keys: pd.DataFrame) -> pd.DataFrame:
    a, b = (keys[c].to_numpy().astype(np.uint64) for c in ("a", "b"))
    listed = keys.listed.to_numpy()
    inside, outside = np.flatnonzero(listed), np.flatnonzero(~listed)
    # As many bits a key as halve the other keys down to about the listed ones.
    first_bits = max(1, round(np.log2(max(1, len(outside)) / max(1, len(inside)))))
    sizes, filters = [], []
    while len(inside):
        level = len(sizes)
        n_bits = first_bits if level == 0 else 1
        size = 8 * -(-int(1.45 * n_bits * len(inside) + 8) // 8)
        bits = np.zeros(size, bool)
        for probe in range(n_bits):
            bits[_places(a[inside], b[inside], level, probe, size)] = True
        passed = np.ones(len(outside), bool)
        for probe in range(n_bits):
            passed &= bits[_places(a[outside], b[outside], level, probe, size)]
        sizes.append(size)
        filters.append(np.packbits(bits, bitorder="little").tobytes())
        inside, outside = outside[passed], inside
    return pd.DataFrame({"segment": keys.segment.iloc[:1], "first_bits": first_bits,
                         "sizes": [sizes], "bits": [filters]})
