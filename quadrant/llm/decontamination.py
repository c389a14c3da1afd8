"""Find benchmark passages in training documents.

Each slice of a training shard is indexed for full-text search, and the
benchmark's phrases are searched in the index, all at once. Only stretches that
consist of benchmark words throughout can hold a phrase; the rest of the text
stays out of the index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrant.llm.arrays import LOWER, ranges, slices, words
from quadrant.llm.fm_index import FMIndex

#: ASCII letters, digits and everything beyond ASCII make up words.
BREAKS = np.ones(256, bool)
BREAKS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
BREAKS = BREAKS[LOWER]

HITS = "n_words long, spans array<struct<first:int,past:int>>, items array<string>"


class Phrases(NamedTuple):
    """Windows of benchmark words, aligned to the right of a matrix of word
    numbers from 1, and the items each belongs to."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            block_bytes: int = 8 << 20) -> DataFrame:
    """Search ``benchmark (item_id, text)`` in ``docs (text, any other columns)``.

    A phrase is any ``window`` consecutive words of an item, or the whole item
    if it is shorter. Words are runs of letters, digits and characters beyond
    ASCII, without regard to the case of A-Z. Adds to each document ``n_words``,
    the merged ``spans`` of words inside found phrases, and as ``items`` the ids
    of the items they come from, as sorted strings. Columns that have these
    names already are replaced.

    Null and empty texts have no words, on either side. An item without id is
    searched for but can't be listed. Repeated rows are judged each on its own.
    A large benchmark is searched in blocks of about ``block_bytes``, each a
    pass over the documents, so that no task holds more of it.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    hits = StructType.fromDDL(HITS)
    found = docs.drop(*hits.names).select(
        "*", F.lit(0).cast("long").alias("n_words"),
        *(F.array().cast(hits[name].dataType).alias(name) for name in ("spans", "items")))
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        phrases = spark.sparkContext.broadcast(_phrases(part, window))
        found = found.mapInArrow(_searcher(phrases), found.schema)
    return found


def _phrases(items: DataFrame, window: int) -> Phrases:
    rows = items.select(F.col("item_id").cast("string"), "text").dropna(subset=["text"]).collect()
    found = words(pa.array([r.text for r in rows], pa.string()), BREAKS)
    vocabulary, numbers = np.unique(found.hashes(lower=True), return_inverse=True)
    named: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for row, first, past in zip(rows, found.rows[:-1], found.rows[1:]):
        item = (numbers[first:past] + 1).tolist()
        for at in range(max(1, len(item) - window + 1) if item else 0):
            named[tuple(item[at:at + window])].update({row.item_id} - {None})
    windows = np.zeros((len(named), window), np.int64)
    for k, phrase in enumerate(named):
        windows[k, window - len(phrase):] = phrase
    return Phrases(vocabulary, windows, (windows > 0).sum(1), [sorted(x) for x in named.values()])


def _searcher(broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = broadcast.value
        for batch in slices(batches):
            found = words(batch.column("text"), BREAKS)
            n_words = np.diff(found.rows)
            which, at = _occurrences(phrases, found)
            covered = np.zeros(len(found.starts) + 1, np.int64)
            np.add.at(covered, at, 1)
            np.add.at(covered, at + phrases.lengths[which], -1)
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            if len(at):
                row_of_word = found.row_of_word()
                hit = np.cumsum(covered[:-1]) > 0
                for row in np.unique(row_of_word[at]):
                    spans[row] = _merged(hit[found.rows[row]:found.rows[row + 1]], spans[row])
                for row, phrase in np.unique(np.stack([row_of_word[at], which], 1), axis=0):
                    items[row] = items[row] + phrases.items[phrase]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], pa.array(n_words),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())]))),
                 pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))],
                names=batch.schema.names)

    return search


def _occurrences(phrases: Phrases, found) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and first word (within the slice) of every occurrence."""
    none = np.zeros(0, np.int64)
    if not len(phrases.vocabulary) or not len(found.starts):
        return none, none
    hashes = found.hashes(lower=True)
    place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[place] == hashes
    # Stretches of known words within a row, as long as the shortest phrase.
    begins, ends = known.copy(), known.copy()
    begins[1:] &= ~known[:-1]
    ends[:-1] &= ~known[1:]
    filled = np.flatnonzero(np.diff(found.rows))
    first, last = found.rows[filled], found.rows[filled + 1] - 1
    begins[first], ends[last] = known[first], known[last]
    begins, lengths = np.flatnonzero(begins), np.flatnonzero(ends) + 1 - np.flatnonzero(begins)
    long = lengths >= phrases.lengths.min()
    begins, lengths = begins[long], lengths[long]
    if not len(begins):
        return none, none
    word = ranges(begins, lengths)
    to = np.arange(len(word)) + np.repeat(np.arange(len(lengths)), lengths) + 1
    symbols = np.zeros(len(word) + len(lengths) + 1, np.int64)
    symbols[to] = place[word] + 1
    words_at = np.zeros(len(symbols), np.int64)
    words_at[to] = word
    which, at = FMIndex(symbols).occurrences(phrases.windows, phrases.lengths)
    return which, words_at[at]


def _merged(hit: np.ndarray, earlier: list[dict]) -> list[dict]:
    """The spans of hit words, with those of earlier blocks merged in."""
    hit = hit.copy()
    for span in earlier:
        hit[span["first"]:span["past"]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"first": a, "past": b} for a, b in edges.reshape(-1, 2).tolist()]
