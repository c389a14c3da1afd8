"""Pack tokenized documents into training sequences of balanced cost.

Attention makes a long piece cost more than its tokens: the estimate is linear
plus quadratic in the piece's length. Documents are taken by descending length
and each goes to the sequence with the lowest cost so far that has room left,
so that sequences take about equally long to train on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.llm.arrays import slices
from quadrant.llm.tokens import Encoder, encoder

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
SPARK_PIECES = ("doc_id long, start long, length long, doc_tokens long, "
                "sequence_id long, offset long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, sequence_tokens: int = 2048,
                   group_tokens: int = 1 << 21, linear: float = 1.0,
                   quadratic: float = 1 / 2048) -> DataFrame:
    """Encode ``docs (doc_id, text)`` and place every id in one sequence.

    Returns one row per piece: the document, where the piece starts in it, its
    length, the document's number of ids, the sequence and the offset there,
    and the ids as little-endian unsigned 32-bit integers. ``end_id`` closes
    each document, so a null or empty text is a document of one id.

    A task packs ``group_tokens`` ids at a time, as they come, which bounds its
    memory and needs no shuffle. Within such a group there is no padding: all
    sequences hold ``sequence_tokens`` ids but for the last few, whose lengths
    are powers of two. A document is cut only where its sequence is full.
    Repeated rows and null ids are packed like any other row; other columns are
    ignored. An empty table gives no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task's sequences are numbered in a range of its own.
        numbers = count(TaskContext.get().partitionId() << 32)
        for doc_ids, ids in encoded_groups(batches, encoder(tokenizer), end_id, group_tokens):
            yield from _pieces(doc_ids, ids, numbers, sequence_tokens, linear, quadratic)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SPARK_PIECES)


def encoded_groups(batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int,
                   group_tokens: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Documents' numbers and ids, in groups of ``group_tokens`` ids or a little
    more. However large a batch is, its texts are encoded a small slice at a time,
    since the encoder's arrays take many times the memory of the text."""
    doc_ids: list = []
    held: list[np.ndarray] = []
    tokens = 0
    for batch in slices(batches):
        ids, ends = encoder.encode(batch.column("text"))
        for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), ends[:-1], ends[1:]):
            doc_ids.append(doc_id)
            held.append(np.append(ids[a:b], np.uint32(end_id)).astype("<u4"))
            tokens += len(held[-1])
            if tokens >= group_tokens:
                yield doc_ids, held
                doc_ids, held, tokens = [], [], 0
    if held:
        yield doc_ids, held


def _pieces(doc_ids: list, ids: list[np.ndarray], numbers: Iterator[int], size: int,
            linear: float, quadratic: float) -> Iterator[pa.RecordBatch]:
    placed = place([len(x) for x in ids], size, linear, quadratic)
    first = next(numbers)
    for _ in range(max(s for _, _, _, s, _ in placed)):
        next(numbers)
    for at in range(0, len(placed), 5000):
        rows = [(doc_ids[d], start, n, len(ids[d]), first + s, offset, ids[d][start:start + n].tobytes())
                for d, start, n, s, offset in placed[at:at + 5000]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind.type) for values, kind in zip(zip(*rows), PIECES)], schema=PIECES)


def capacities(tokens: int, size: int) -> list[int]:
    """Sequence lengths that hold exactly ``tokens``: full ones, then powers of
    two for the rest."""
    rest = tokens % size
    return [size] * (tokens // size) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def place(lengths: list[int], size: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece."""

    def cost(n: int) -> float:
        return linear * n + quadratic * n * n

    room = capacities(sum(lengths), size)
    length = list(room)
    # A shorter sequence starts as if it were filled up to its length already.
    open_sequences = [(cost(size - n), s) for s, n in enumerate(room)]
    heapq.heapify(open_sequences)
    placed = []
    for d in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        start = 0
        while start < lengths[d]:
            so_far, s = heapq.heappop(open_sequences)
            n = min(room[s], lengths[d] - start)
            placed.append((d, start, n, s, length[s] - room[s]))
            room[s] -= n
            start += n
            if room[s]:
                heapq.heappush(open_sequences, (so_far + cost(n), s))
    return placed
