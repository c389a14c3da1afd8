"""Find stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that holds its period at least twice and can't be extended. Every run
ends in a square, the same ``q`` words twice, whose next word breaks the
period. Such squares are found in the text's sorted suffixes: two suffixes that
start ``q`` words apart agree in exactly ``q`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.arrays import Words, ranges, slices, words

RUNS = "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, text string"


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """The runs of at least ``min_words`` words in each text of
    ``docs (doc_id, text)``, and the text with each run cut to its first period.

    ``runs`` is ordered by start, then period; both count words from 0. ``text``
    holds the words that are left, joined by single spaces. Words are separated
    by ASCII white space and compared exactly.

    A null or empty text has no words, no runs and an empty ``text``. Repeated
    rows are treated each on its own; other columns are ignored. A text is
    handled whole by one task, which needs some 4 bytes for each word and each
    doubling of the longest passage that the text repeats.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text"))
            row, start, length, period = find_runs(word_numbers(found), found.row_of_word(), min_words)
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            runs = pa.StructArray.from_arrays(
                [pa.array(start - found.rows[row]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(found.rows)),
                pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), runs),
                _join(found, ~_covered(start + period, start + length, len(found.starts)))],
                names=["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, RUNS)


def run_report(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """How repetitive each text is: its number of runs, its longest run (of
    equally long ones the first, then that of the smallest period), and
    checksums of all runs and of the text without the repetition.

    ``exponent_milli`` says how often the longest run holds its period, in
    thousandths. Its four columns are null where a text has no run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("finer"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs, min_words).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        "longest.length", (-F.col("longest.finer")).alias("period"),
        F.expr("1000 * longest.length div -longest.finer").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def word_numbers(found: Words) -> np.ndarray:
    """A number for each word that equal words share."""
    bounds = np.append(np.stack([found.starts, found.ends], 1).ravel(), len(found.data))
    parts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                  [None, pa.py_buffer(bounds), pa.py_buffer(found.data)])
    every_other = pa.array(np.arange(0, len(parts), 2))
    return parts.take(every_other).dictionary_encode().indices.to_numpy().astype(np.int64)


def find_runs(numbers: np.ndarray, rows: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Row, start, length and period of each run, ordered by start and period.
    ``numbers`` are the words of all rows, joined, and ``rows`` their row."""
    ranks, order = _sort_suffixes(numbers, rows)
    shared = _shared(ranks, order[:-1], order[1:])
    at, period = _squares(order, shared)
    start = at - _shared(ranks, at, at + period, back=True)
    end = at + 2 * period
    # A square of 2 q words ends the same run as one of q words does.
    sort = np.lexsort((period, end, start))
    start, end, period = start[sort], end[sort], period[sort]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    keep = smallest & (end - start >= min_words)
    start, length, period = start[keep], (end - start)[keep], period[keep]
    sort = np.lexsort((period, start))
    return rows[start[sort]], start[sort], length[sort], period[sort]


def _sort_suffixes(numbers: np.ndarray, rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort the suffixes of all rows by their first 1, 2, 4 ... words.

    Returns the order, and for each of these lengths a rank for every word:
    equal ranks start with equal words, within one row. The last entry of each
    array stands for the end. Only suffixes that are still tied are sorted on.
    """
    n = len(numbers)
    key = rows * (int(numbers.max(initial=0)) + 1) + numbers
    order = np.argsort(key)
    key = key[order]
    ranks, tied, size = [], np.arange(n), 1
    rank = np.full(n + 1, -1, np.int32)
    while True:
        new = np.ones(len(tied), bool)
        new[1:] = np.diff(key) != 0
        # Suffixes that start alike have the place of the first of them as rank.
        places = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        rank[order[tied]] = places
        alone = new & np.append(new[1:], True)
        tied, places = tied[~alone], places[~alone]
        if not len(tied):
            return ranks, order
        ranks.append(rank.copy())
        key = places * (n + 1) + rank[order[tied] + size] + 1
        sort = np.argsort(key)
        order[tied], key = order[tied][sort], key[sort]
        size *= 2


def _shared(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on, or before them."""
    total = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        size, rank = 1 << k, ranks[k]
        step = -total - size if back else total
        total += size * ((rank[a + step] == rank[b + step]) & (a + step >= 0))
    return total


def _squares(order: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square whose next word breaks the period.

    Where neighbours in the order agree in ``depth`` words, the suffixes around
    them that agree in as many fall into two sides. A suffix of the smaller side
    starts or ends such a square if the one ``depth`` words on or back is on the
    other side. Taking smaller sides only, n words cost n log n steps.
    """
    n = len(order)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    first, past = _sides(shared)
    middle = np.flatnonzero(shared > 0) + 1
    depth, first, past = shared[middle - 1], first[middle - 1], past[middle - 1]
    left = middle - first <= past - middle
    sizes = np.where(left, middle - first, past - middle)
    suffixes = order[ranges(np.where(left, first, middle), sizes)]
    depth = np.repeat(depth, sizes)
    low = np.repeat(np.where(left, middle, first), sizes)
    high = np.repeat(np.where(left, past, middle), sizes)
    starts, periods = [], []
    for step in (depth, -depth):
        partner = suffixes + step
        known = np.flatnonzero((partner >= 0) & (partner < n))
        where = place[partner[known]]
        hit = known[(where >= low[known]) & (where < high[known])]
        starts.append(np.minimum(suffixes[hit], partner[hit]))
        periods.append(depth[hit])
    return np.concatenate(starts), np.concatenate(periods)


def _sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of neighbours, the first and past place of the suffixes
    around them that agree in as many words. Of several pairs that agree in
    equally many, each one's first side starts after the pair before."""
    depths = shared.tolist()
    first, past = [0] * len(depths), [len(depths) + 1] * len(depths)
    waiting = []
    for k, depth in enumerate(depths):
        while waiting and depths[waiting[-1]] > depth:
            past[waiting.pop()] = k + 1
        if waiting:
            first[k] = waiting[-1] + 1
        waiting.append(k)
    return np.array(first, np.int64), np.array(past, np.int64)


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the spans."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def _join(found: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by single spaces."""
    starts, ends, row = found.starts[kept], found.ends[kept], found.row_of_word()[kept]
    spaced = np.append(row[1:] == row[:-1], False)[:len(row)]
    sizes = ends - starts + spaced
    data = found.data[ranges(starts, sizes)]
    past = np.cumsum(sizes)
    data[past[spaced] - 1] = 0x20
    bounds = np.append(0, past)[np.searchsorted(row, np.arange(len(found.rows)))]
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).cast(pa.string())
