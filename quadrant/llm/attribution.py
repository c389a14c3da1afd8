"""Count the tokens of each section of a text.

Encoding sections one by one gives other tokens than training sees, since a
token can cross from one section into the next. Here the whole document is
encoded once, and its tokens' spans are joined with the sections' spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.arrays import slices, texts
from quadrant.llm.tokens import encoder

SECTIONS = "doc_id long, section int, n_bytes long, n_tokens long, n_crossing long"


def section_token_counts(docs: DataFrame, tokenizer: str, crossing: str = "first") -> DataFrame:
    """One row per section of ``docs (doc_id, text)``: its number from 0, its
    bytes, its tokens, and how many of these reach into another section.

    A section is a line with the newline that ends it. The tokenizer must be a
    byte-level one: its tokens cover a text without gaps, so their spans follow
    from their lengths. A token that crosses a boundary counts for the section
    of its first byte, or with ``crossing="last"`` for that of its last byte.
    A document's counts always add up to its tokens.

    A null or empty text is one section without tokens. Repeated rows are
    counted each on its own; other columns are ignored.
    """
    if crossing not in ("first", "last"):
        raise ValueError("crossing must be 'first' or 'last'")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        sizes = coder.piece_bytes()
        for batch in slices(batches, max_bytes=8 << 20):
            data, starts, lengths = texts(batch.column("text"))
            ids, rows = coder.encode(batch.column("text"))
            # Rows lie one behind the other, so one sorted list of section
            # starts serves them all. An empty row has a section of its own,
            # which no token can fall into.
            newline = np.flatnonzero(data == 0x0A) + 1
            inner = newline[~np.isin(newline, np.append(starts, len(data)))]
            where = np.concatenate([starts, inner])
            of = np.concatenate([np.arange(len(starts)), np.searchsorted(starts, inner, "right") - 1])
            order = np.lexsort((of, where))
            where, of = where[order], of[order]
            ends = np.cumsum(sizes[ids])
            begins = ends - sizes[ids]
            first = np.searchsorted(where, begins, "right") - 1
            last = np.searchsorted(where, ends - 1, "right") - 1
            mine = first if crossing == "first" else last
            number = np.arange(len(where)) - np.searchsorted(of, of)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(of)), pa.array(number.astype(np.int32)),
                pa.array(np.diff(np.append(where, len(data)))),
                pa.array(np.bincount(mine, minlength=len(where))),
                pa.array(np.bincount(mine[first != last], minlength=len(where)))],
                names=["doc_id", "section", "n_bytes", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, SECTIONS)
