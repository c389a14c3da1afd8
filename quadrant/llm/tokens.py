"""Token ids of whole texts by the ``tokenizers`` library.

A byte-pair tokenizer never merges across the start of a white-space run or of
punctuation, so a text can be cut there and its ids are the joined ids of its
pieces. Pieces
repeat a lot: each distinct one is encoded once per slice of rows, and a
bounded number of them is remembered by the Python worker.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from quadrant.llm.arrays import ASCII_SPACE, ranges, texts

REMEMBERED_PIECES = 300_000
MARK = np.zeros(256, bool)
MARK[list(b",.;:!?")] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class Encoder:
    """Encodes string columns with one tokenizer file of a byte-level or
    word-end byte-pair vocabulary."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, joined, and the position where each row starts
        (one entry more than rows). Nulls count as empty texts."""
        data, starts, lengths = texts(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(starts) + 1, np.int64)
        cut = _cuts(data)
        cut[starts[lengths > 0]] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts), pa.py_buffer(np.append(cuts, len(data)).astype(np.int64)), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        ids = self._encode_pieces(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        joined, first = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        which = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[which]))
        rows = ends[np.searchsorted(cuts, np.append(starts, len(data)))]
        return joined[ranges(first[which], sizes[which])], rows

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Each piece's ids as 32-bit integers. Bytes cost the garbage collector
        nothing, unlike arrays."""
        ids = [self.known.get(piece) for piece in pieces]
        new = [k for k, known in enumerate(ids) if known is None]
        for at in range(0, len(new), 10_000):
            some = new[at:at + 10_000]
            done = self.tokenizer.encode_batch_fast([pieces[k] for k in some], add_special_tokens=False)
            for k, encoding in zip(some, done):
                ids[k] = array("I", encoding.ids).tobytes()
                if len(self.known) < REMEMBERED_PIECES and len(pieces[k]) < 64:
                    self.known[pieces[k]] = ids[k]
        return ids

    def piece_bytes(self) -> np.ndarray:
        """How many bytes of text each id of a byte-level vocabulary stands for."""
        sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for piece, k in self.tokenizer.get_vocab().items():
            sizes[k] = len(piece)
        return sizes


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where a text can be cut: before ASCII white space that follows another
    character, and between an ASCII letter and a punctuation mark. Where the two
    or three bytes before could be white space beyond ASCII, it isn't cut."""
    cut = ASCII_SPACE[data]
    cut[:1] = False
    cut[1:] &= data[:-1] > 0x20
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[1:] |= MARK[data[1:]] & LETTER[data[:-1]]
    return cut


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
