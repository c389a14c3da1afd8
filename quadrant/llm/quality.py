"""Judge texts by how well they compress.

Ordinary prose compresses within a narrow band that depends on its length.
Repeated text compresses far better, and encoded or random text hardly at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.arrays import ASCII_SPACE, shingles, slices, texts, words

#: Texts up to so many bytes must compress to a share of their size between
#: these limits. The shorter a text, the more a compressor's header weighs.
DOCUMENT_BANDS = ((256, 0.25, 1.8), (1024, 0.25, 0.9), (4096, 0.22, 0.8), (1 << 62, 0.15, 0.75))
#: The same for each whole chunk of a longer text.
CHUNK_BYTES = 4096
CHUNK_BAND = (0.15, 0.75)
#: So large a share of a text's bytes may lie in chunks outside their band.
ODD_SHARE = 0.25

LINE_END = np.zeros(256, bool)
LINE_END[0x0A] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, ratio double, n_chunks long, n_odd_chunks long, in_band boolean")


def measure_quality(docs: DataFrame) -> DataFrame:
    """Measures of each text of ``docs (doc_id, text)`` and whether its
    compression is that of prose.

    ``in_band`` holds if the whole text's compressed share lies within the band
    for its length, and the 4 KB chunks outside theirs have at most a quarter
    of its bytes. The chunks catch a long text whose repeated and random parts
    average out. What is left after the last whole chunk is a chunk as well; a
    text shorter than one chunk has none.
    ``n_dup_lines`` counts lines that repeat an earlier one, ``n_repeat_words``
    the words in runs of three that the text has twice or more.

    A null or empty text has no words, no ratio and isn't in any band. Repeated
    rows are measured each on its own; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure, MEASURES)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in slices(batches):
        column = batch.column("text")
        found, lines = words(column), words(column, LINE_END)
        data, rows = found.data, found.rows
        _, starts, lengths = texts(column)
        ends = starts + lengths

        def count(flags: np.ndarray) -> np.ndarray:
            total = np.append(0, np.cumsum(flags))
            return total[ends] - total[starts]

        in_word = ~ASCII_SPACE[data]
        letters = np.append(0, np.cumsum(in_word))
        worded = letters[lines.ends] > letters[lines.starts]
        runs, at = shingles(found, found.hashes(lower=False), 3)
        repeated = np.zeros(len(found.starts) + 3, bool)
        again = at[_repeats(runs, found.row_of_word()[at])[0]]
        for k in range(3):
            repeated[again + k] = True
        repeat_words = np.append(0, np.cumsum(repeated))
        line_rows = lines.row_of_word()[worded]
        later = _repeats(lines.hashes(lower=False)[worded], line_rows)[1]
        ratios = [_ratios(compressor, data[a:b].tobytes()) for a, b in zip(starts, ends)]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.diff(rows)), pa.array(count(in_word & (data & 0xC0 != 0x80))),
            pa.array(count(SYMBOL[data])), pa.array(np.bincount(line_rows[later], minlength=len(starts))),
            pa.array(repeat_words[rows[1:]] - repeat_words[rows[:-1]]),
            *map(pa.array, zip(*ratios))], names=[part.split()[0] for part in MEASURES.split(", ")])


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur more than once in their row, and which of these
    aren't the first there."""
    order = np.lexsort((hashes, rows))
    same = (np.diff(hashes[order]) == 0) & (np.diff(rows[order]) == 0)
    later, some = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    some[order[1:]] = same
    some[order[:-1]] |= same
    return some, later


def _ratios(compressor: zstandard.ZstdCompressor, text: bytes) -> tuple[float | None, int, int, bool]:
    if not text:
        return None, 0, 0, False
    share = lambda part: len(compressor.compress(part)) / len(part)
    within = lambda part, band: band[0] <= share(part) <= band[1]
    ratio, (low, high) = share(text), _band(len(text))
    whole = len(text) // CHUNK_BYTES
    odd = [CHUNK_BYTES for at in range(0, whole * CHUNK_BYTES, CHUNK_BYTES)
           if not within(text[at:at + CHUNK_BYTES], CHUNK_BAND)]
    rest = len(text) % CHUNK_BYTES if whole else 0
    if rest:
        # A long rest shows in the last 4 KB, a shorter one only by itself. A
        # few bytes alone tell nothing, so some before them are judged too.
        end = text[-max(rest, DOCUMENT_BANDS[0][0]):]
        if not (within(text[-CHUNK_BYTES:], CHUNK_BAND) and within(end, _band(len(end)))):
            odd.append(rest)
    return ratio, whole + (rest > 0), len(odd), low <= ratio <= high and sum(odd) <= ODD_SHARE * len(text)


def _band(size: int) -> tuple[float, float]:
    return next((low, high) for most, low, high in DOCUMENT_BANDS if size <= most)
