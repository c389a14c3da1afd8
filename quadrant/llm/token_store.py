"""A store of token ids with constant-time access by document key.

The store is a Parquet table with one row per shard. A shard holds the raw ids
of consecutive documents, and a minimal perfect hash index that maps a
document's key to its place in them. The index stores a fingerprint for each
key instead of the key, so that a key the shard doesn't hold is recognised
(but for one in four billion).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrant.llm.arrays import mix, slices
from quadrant.llm.tokens import encoder

SHARD = pa.schema([
    ("task", pa.int32()), ("shard", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64()),
    ("width", pa.int32()), ("keys", pa.list_(pa.int64())), ("levels", pa.list_(pa.binary())),
    ("prints", pa.binary()), ("places", pa.binary()), ("ids", pa.binary())])
SPARK_SHARD = ("task int, shard int, n_docs long, n_ids long, width int, keys array<long>, "
               "levels array<binary>, prints binary, places binary, ids binary")


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      shard_ids: int = 1 << 21) -> None:
    """Encode ``docs (doc_id, text)`` and write them to ``path`` by ascending
    ``doc_id``, about ``shard_ids`` ids to a shard.

    ``end_id`` closes each document; a null or empty text has no other id.
    Null keys come first, and rows that repeat a key are all kept, in no
    particular order. An empty table gives an empty store.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        width = 2 if coder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        keys: list = []
        held: list[np.ndarray] = []
        n = shard = 0
        for batch in slices(batches, max_bytes=8 << 20):
            ids, ends = coder.encode(batch.column("text"))
            for key, a, b in zip(batch.column("doc_id").to_pylist(), ends[:-1], ends[1:]):
                keys.append(key)
                held.append(np.append(ids[a:b], np.uint32(end_id)))
                n += len(held[-1])
                if n >= shard_ids:
                    yield _shard(shard, width, keys, held)
                    keys, held, n, shard = [], [], 0, shard + 1
        if held:
            yield _shard(shard, width, keys, held)

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    (rows.sortWithinPartitions("doc_id").mapInArrow(encode, SPARK_SHARD)
     .write.parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a store: doc_id, how many ids the documents
    before it have (``start``), its number of ids, and their crc32 as
    little-endian unsigned 32-bit integers.

    Every document is looked up by its key. A repeated key gives a row each
    time.
    """
    shards = spark.read.parquet(path)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard({name: batch.column(name)[row] for name in batch.schema.names})
                found = shard.find(shard.keys, shard.repeats)
                crcs = [zlib.crc32(shard.ids[a:a + n].astype("<u4").tobytes()) for a, n in found]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": shard.doc_ids, "task": np.full(len(found), shard.task, np.int32),
                    "shard": np.full(len(found), shard.number, np.int32), "within": found[:, 0],
                    "n_tokens": found[:, 1], "ids_crc32": np.array(crcs, np.int64)})

    found = shards.mapInArrow(
        look_up, "doc_id long, task int, shard int, within long, n_tokens long, ids_crc32 long")
    return (found.join(_shard_starts(shards), ["task", "shard"])
            .select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def _shard_starts(shards: DataFrame) -> DataFrame:
    """The number of ids before each shard: those of earlier tasks, of which
    there are few, and those of earlier shards of its task."""
    tasks = shards.groupBy("task").agg(F.sum("n_ids").alias("of_task"))
    before = F.sum("of_task").over(Window.orderBy("task")) - F.col("of_task")
    within = F.sum("n_ids").over(Window.partitionBy("task").orderBy("shard")) - F.col("n_ids")
    return (shards.select("task", "shard", within.alias("within_task"))
            .join(tasks.select("task", before.alias("before_task")), "task")
            .select("task", "shard", (F.col("before_task") + F.col("within_task")).alias("first")))


def _shard(number: int, width: int, keys: list, held: list[np.ndarray]) -> pa.RecordBatch:
    lengths = np.fromiter(map(len, held), np.int64, len(held))
    column = pa.array(keys, pa.int64())
    hashes = key_hashes(column, repeats(column))
    levels, slots = build_index(hashes)
    prints, places = np.zeros(len(keys), np.uint32), np.zeros((len(keys), 2), np.int64)
    prints[slots] = fingerprints(hashes)
    places[slots] = np.stack([np.cumsum(lengths) - lengths, lengths], 1)
    ids = np.concatenate(held).astype("<u2" if width == 2 else "<u4")
    row = [TaskContext.get().partitionId(), number, len(keys), int(lengths.sum()), width, keys,
           [level.tobytes() for level in levels], prints.tobytes(), places.tobytes(), ids.tobytes()]
    return pa.RecordBatch.from_arrays(
        [pa.array([value], kind.type) for value, kind in zip(row, SHARD)], schema=SHARD)


class Shard:
    """One shard, ready to be asked for documents."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.task, self.number = row["task"].as_py(), row["shard"].as_py()
        self.doc_ids = row["keys"].values
        self.keys, self.repeats = self.doc_ids, repeats(self.doc_ids)
        self.levels = [np.frombuffer(level, np.uint8) for level in row["levels"].as_py()]
        self.prints = np.frombuffer(row["prints"].as_py(), np.uint32)
        self.places = np.frombuffer(row["places"].as_py(), np.int64).reshape(-1, 2)
        self.ids = np.frombuffer(row["ids"].as_py(), "<u2" if row["width"].as_py() == 2 else "<u4")

    def find(self, keys: pa.Array, repeat: np.ndarray | None = None) -> np.ndarray:
        """Where each key's ids start in the shard and how many there are; -1
        and 0 for a key that the shard doesn't hold. ``repeat`` asks for a
        later row of a repeated key."""
        hashes = key_hashes(keys, np.zeros(len(keys), np.int64) if repeat is None else repeat)
        slots = index_slots(self.levels, hashes)
        held = slots >= 0
        held[held] = self.prints[slots[held]] == fingerprints(hashes[held])
        places = np.tile(np.array([-1, 0]), (len(hashes), 1))
        places[held] = self.places[slots[held]]
        return places


def repeats(keys: pa.Array) -> np.ndarray:
    """How many earlier rows have the same key; equal keys are adjacent."""
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    at = np.arange(len(codes))
    new = np.append(True, codes[1:] != codes[:-1])[:len(codes)]
    return at - np.maximum.accumulate(np.where(new, at, 0))


def key_hashes(keys: pa.Array, repeat: np.ndarray) -> np.ndarray:
    """A hash for each key, its repeats and null included; distinct for
    distinct keys of unrepeated rows."""
    hashes = mix(keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64))
    odd = (repeat.astype(np.uint64) << np.uint64(1)) + keys.is_null().to_numpy(zero_copy_only=False)
    return np.where(odd > 0, mix(hashes + mix(odd)), hashes)


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes + np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


def _bits(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def build_index(hashes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A minimal perfect hash of distinct ``hashes``: levels of bits, and each
    one's slot.

    A key that hashes to a bit of its own sets it; the others try again on the
    next, smaller level. A key's slot is the number of bits set before its own.
    """
    levels, left = [], np.arange(len(hashes))
    while len(left):
        size = -(-len(left) * 2 // 8) * 8
        at = _bits(hashes[left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone))
        left = left[~alone[at]]
    return levels, index_slots(levels, hashes)


def index_slots(levels: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The slot of each hash, or -1 if it sets no bit on any level."""
    slots, left, before = np.full(len(hashes), -1), np.arange(len(hashes)), 0
    for k, packed in enumerate(levels):
        bits = np.unpackbits(packed).astype(bool)
        ranks = np.cumsum(bits)
        at = _bits(hashes[left], k, len(bits))
        hit = bits[at]
        slots[left[hit]] = before + ranks[at[hit]] - 1
        before += int(ranks[-1])
        left = left[~hit]
    return slots
