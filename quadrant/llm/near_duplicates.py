"""Group documents whose word shingles are nearly the same.

The shingles of a set are dealt into parts by their hashes. Similar sets differ in
few shingles, so if there are more parts than these, some parts are the same in
both. A set is known by its largest parts, just as many as it takes for similar sets
to have one in common. All sets that share one meet in a block, under the name of one
of them. A part has several shingles, so that sets with a common passage or common
phrases, but little else, seldom meet.

Blocks first compare parity sketches of the sets, two to four bits for each shingle. Two
sets differ in at least as many shingles as their sketches differ in bits, so no
similar pair is lost, and few others are left. Only the sets that are left fetch
their texts, and a prefix tree finds the similar ones among them.

Documents with the same set are one from the start. What blocks return are links
that connect sets, not all pairs, so that large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrant.llm.arrays import Words, mix, ranges, shingles, slices, words
from quadrant.llm.prefix_tree import PrefixTree
from quadrant.operators.components import connected
from quadrant.session import IntermediateTables

#: Sets that meet in one task. Larger blocks are cut; see ``_strays``.
BLOCK_SETS = 256


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles as sorted hashes, joined, and where each row
    starts (one entry more than rows). A row with fewer words than ``size`` has
    all of them as its only shingle; a row without words has none."""
    found = words(column)
    hashes = found.hashes(lower=True)
    runs, at = shingles(found, hashes, size)
    of = found.row_of_word()[at]
    counts = np.diff(found.rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [_whole(found, hashes, row) for row in short]
    runs, of = np.append(runs, np.array(whole, np.uint64)), np.append(of, short)
    order = np.lexsort((runs, of))
    runs, of = runs[order], of[order]
    new = np.append(True, (np.diff(runs) != 0) | (np.diff(of) != 0))[:len(runs)]
    return runs[new], np.searchsorted(of[new], np.arange(len(column) + 1))


def _whole(found: Words, hashes: np.ndarray, row: int) -> int:
    mine = hashes[found.rows[row]:found.rows[row + 1]]
    return int(mix(np.bitwise_xor.reduce(mix(mine + np.arange(1, len(mine) + 1, dtype=np.uint64)), keepdims=True))[0])


def set_hashes(sets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set."""
    total = np.append(np.uint64(0), np.cumsum(mix(sets ^ np.uint64(0x2545F4914F6CDD1D))))
    return mix(total[rows[1:]] - total[rows[:-1]] + np.diff(rows).astype(np.uint64))


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    A document's set holds its runs of ``size`` words, without regard to the
    case of A-Z; one with fewer words has them all as its only shingle. Two
    documents are linked if their sets' Jaccard similarity is ``percent`` or
    more, and ``component_id`` is the smallest id that links lead to.

    A null text or one without words has no shingles and no links. A row without
    ``doc_id`` is returned with its own size and no component; it links nothing.
    Repeated rows are returned each. Other columns are ignored.
    """
    with IntermediateTables(docs.sparkSession) as tables:
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        sets = tables.cut(docs.mapInArrow(
            _described(size, percent), "doc_id long, n_shingles long, set_id long, parts array<long>, parity binary"))
        one = tables.cut(sets.where("doc_id IS NOT NULL").groupBy("set_id")
                         .agg(F.min("doc_id").alias("doc_id"), F.first("parity").alias("parity")))
        maybe = _link_blocks(_blocks(sets, tables), lambda blocks: _close_sketches(blocks.join(one, "set_id"), percent), tables)
        texts = tables.cut(one.join(maybe.select(F.col("node").alias("set_id")), "set_id").select("set_id", "doc_id")
                           .join(docs, "doc_id").select("set_id", "text"))
        labels = _link_blocks(maybe.select(F.col("root").alias("block"), F.col("node").alias("set_id")),
                              lambda blocks: _similar(blocks.join(texts, "set_id"), size, percent), tables)
        rows = sets.select("doc_id", "n_shingles", F.col("set_id").alias("node")).join(labels, "node", "left")
        rows = rows.withColumn("root", F.coalesce("root", "node"))
        smallest = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"))
        return tables.keep(rows.join(smallest, "root", "left").select(
            "doc_id", "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id")))


def _described(size: int, percent: int):
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, rows = shingle_sets(batch.column("text"), size)
            counts = np.diff(rows)
            parts, of = largest_parts(sets, rows, percent)
            offsets = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts),
                 pa.array(set_hashes(sets, rows).view(np.int64), mask=counts == 0),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(parts.view(np.int64))),
                 _parity_sketches(sets, np.repeat(np.arange(batch.num_rows), counts), counts)],
                names=["doc_id", "n_shingles", "set_id", "parts", "parity"])

    return described


def largest_parts(sets: np.ndarray, rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts by which each set is known, and the row of each. Any two
    different sets with a similarity of ``percent`` or more have one in common.

    Sets of 2**k shingles, up to twice as many, have the same number of parts. A
    smaller set that may be similar to some of these is dealt into that number too.
    If two sets differ in d shingles, at most d parts differ. So the largest part that
    is the same in both is among the d + 1 largest of either.
    """
    counts = np.diff(rows)
    total = np.append(np.uint64(0), np.cumsum(mix(sets)))
    found, of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    least = 1 << np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64)
    while len(mine := np.flatnonzero((counts > 0) & (percent * least <= 100 * counts))):
        n = counts[mine]
        most = 2 * (100 - percent) * (2 * least[mine] - 1) // (100 + percent)
        differ = np.minimum(most, n * (100 - percent) // percent)
        # A few more than needed, so that empty and small parts can be left out.
        parts = most + most // 8 + 2
        before = np.cumsum(parts) - parts
        members = ranges(rows[:-1][mine], n)
        # Sets are sorted, and so are the parts of their members.
        part = (sets[members] >> np.uint64(32)) * np.repeat(parts, n).astype(np.uint64) >> np.uint64(32)
        sizes = np.bincount(np.repeat(before, n) + part.astype(np.int64), minlength=int(parts.sum()))
        row = np.repeat(np.arange(len(mine)), parts)
        number = np.arange(len(row)) - before[row]
        end = np.cumsum(sizes) - (np.cumsum(n) - n)[row] + rows[:-1][mine][row]
        hashes = mix((total[end] - total[end - sizes]) ^ mix((parts[row] << 32 | number).astype(np.uint64)))
        order = np.lexsort((-sizes, row))
        kept = order[number < np.where(differ > 0, differ + 1, 0)[row]]
        found.append(hashes[kept])
        of.append(mine[row[kept]])
        least = 2 * least
    found, of = np.concatenate(found), np.concatenate(of)
    order = np.argsort(of, kind="stable")
    return found[order], of[order]


def _parity_sketches(sets: np.ndarray, of: np.ndarray, counts: np.ndarray) -> pa.Array:
    """For each row the number of its shingles (four bytes), and a bit for each
    of 2**k classes of hashes: whether it has an odd number of that class. There
    are at least twice as many classes as shingles."""
    bits = np.maximum(8, 1 << np.ceil(np.log2(2 * np.maximum(counts, 1))).astype(np.int64))
    starts = np.cumsum(bits) - bits
    odd = np.bincount(starts[of] + (sets & (bits[of] - 1).astype(np.uint64)).astype(np.int64),
                      minlength=int(bits.sum())) & 1
    packed = np.packbits(odd.astype(np.uint8), bitorder="little")
    return pa.array([int(n).to_bytes(4, "little") + packed[a // 8:(a + b) // 8].tobytes()
                     for n, a, b in zip(counts, starts, bits)], pa.binary())


def _blocks(sets: DataFrame, tables: IntermediateTables) -> DataFrame:
    """``(block, set_id)``: the sets that have a part in common with the set
    ``block``, which has the smallest id among those with that part."""
    by_part = sets.where("doc_id IS NOT NULL").select(F.explode("parts").alias("part"), "set_id")
    smallest = F.first("set_id").over(Window.partitionBy("part").orderBy("set_id"))
    others = tables.cut(by_part.select("set_id", smallest.alias("block")).where("block < set_id")
                        .select("block", "set_id").distinct())
    return others.unionByName(others.select("block", F.col("block").alias("set_id")).distinct())


def _link_blocks(members: DataFrame, link: Callable[[DataFrame], DataFrame], tables: IntermediateTables) -> DataFrame:
    """``(node, root)`` of the sets that ``link`` connects within blocks.

    Blocks ``members (block, set_id)`` are cut into parts of about BLOCK_SETS,
    each with the set that names the block. ``link`` gets rows ``(block, part,
    stray_part, set_id, root)``, where sets with the same root are connected
    already, and returns links ``(a, b)`` between roots that meet in a part.
    """
    members = tables.cut(members)
    parts = members.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    blocks = tables.cut(members.join(parts, "block").select(
        "block", F.explode(F.when(F.col("block") == F.col("set_id"), F.sequence(F.lit(0), F.col("parts") - 1))
                           .otherwise(F.array(own))).alias("part"), F.lit(0).alias("stray_part"), "set_id",
        F.col("set_id").alias("root")))
    links, n_links = tables.cut_counted(link(blocks))
    labels = connected(links, tables) if n_links else links.toDF("node", "root")
    strays = _strays(blocks, labels)
    if strays is not None:
        more, n_more = tables.cut_counted(link(tables.cut(strays)))
        if n_more:
            labels = connected(labels.where("node != root").toDF("a", "b").unionByName(more), tables)
    return labels


def _linker(blocks: DataFrame, payload: str, of_block) -> DataFrame:
    """Bring the rows of each block's part together, and return the links that
    ``of_block`` finds there."""
    key = ["block", "part", "stray_part"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for found in of_block(batches):
            links += found
            if len(links) > 10_000:
                yield pa.RecordBatch.from_pydict(dict(zip("ab", map(list, zip(*links)))))
                links = []
        if links:
            yield pa.RecordBatch.from_pydict(dict(zip("ab", map(list, zip(*links)))))

    return (blocks.select(*key, "set_id", "root", payload).repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(link, "a long, b long").distinct())


def _grouped(rows: Iterator[tuple[tuple, int, object]]) -> Iterator[dict[int, object]]:
    """The payloads of one block's part after the other, by set."""
    for _, part in groupby(rows, key=lambda row: row[0]):
        yield {set_id: payload for _, set_id, payload in part}


def _keys(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(batch.column(k).to_pylist() for k in ("block", "part", "stray_part")))


class Sketch(NamedTuple):
    """A set's number of shingles, and its parity sketch as a number of ``bits``."""

    shingles: int
    bits: int
    odd: int

    @classmethod
    def of(cls, parity: bytes) -> Sketch:
        return cls(int.from_bytes(parity[:4], "little"), 8 * len(parity) - 32, int.from_bytes(parity[4:], "little"))

    def may_be_similar(self, other: Sketch, percent: int) -> bool:
        """False only for sets that are less similar than ``percent``."""
        (n, bits, odd), (m, other_bits, other_odd) = sorted((self, other))
        if 100 * n < percent * m:
            return False
        while other_bits > bits:
            other_bits //= 2
            other_odd = (other_odd >> other_bits) ^ (other_odd & (1 << other_bits) - 1)
        return (100 + percent) * (odd ^ other_odd).bit_count() <= (100 - percent) * (n + m)


def _close_sketches(blocks: DataFrame, percent: int) -> DataFrame:
    """Links between sets whose sketches don't rule out that they are similar."""

    def rows(batches):
        for batch in batches:
            for key, set_id, root, parity in zip(_keys(batch), batch.column("set_id").to_pylist(),
                                                 batch.column("root").to_pylist(), batch.column("parity").to_pylist()):
                yield key, set_id, (root, Sketch.of(parity))

    def of_block(batches):
        for block in _grouped(rows(batches)):
            groups, sketches = Groups(), []
            for root, sketch in block.values():
                k = groups.add(root)
                for other, theirs in enumerate(sketches):
                    if not groups.masks[k] >> other & 1 and sketch.may_be_similar(theirs, percent):
                        groups.link(other, k)
                sketches.append(sketch)
            yield groups.links()

    return _linker(blocks, "parity", of_block)


def _similar(blocks: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between similar sets."""

    def rows(batches):
        for batch in slices(batches):
            sets, at = shingle_sets(batch.column("text"), size)
            counts = np.diff(at)
            actual = set_hashes(sets, at).view(np.int64).tolist()
            parity = _parity_sketches(sets, np.repeat(np.arange(batch.num_rows), counts), counts).to_pylist()
            for k, (key, set_id, root) in enumerate(zip(
                    _keys(batch), batch.column("set_id").to_pylist(), batch.column("root").to_pylist())):
                # A repeated document id may bring a text along that isn't meant.
                if actual[k] == set_id:
                    yield key, set_id, (root, Sketch.of(parity[k]), sets[at[k]:at[k + 1]].copy())

    def of_block(batches):
        for block in _grouped(rows(batches)):
            tree, groups, sketches = PrefixTree(percent), Groups(), []
            for root, sketch, members in block.values():
                k = groups.add(root)
                wanted = sum(1 << other for other, theirs in enumerate(sketches)
                             if not groups.masks[k] >> other & 1 and sketch.may_be_similar(theirs, percent))
                # One link is enough for all sets that are connected already.
                while (other := tree.similar(members, wanted)) is not None:
                    groups.link(other, k)
                    wanted &= ~groups.masks[k]
                tree.insert(members, k)
                sketches.append(sketch)
            yield groups.links()

    return _linker(blocks, "text", of_block)


class Groups:
    """Which sets of a block are connected. Sets are numbered as they are added,
    and bit ``k`` of a mask stands for set ``k``."""

    def __init__(self):
        self.roots: list[int] = []
        self.first: dict[int, int] = {}
        #: For each set, all that are connected to it, itself included.
        self.masks: list[int] = []

    def add(self, root: int) -> int:
        """Number a new set. It is connected to those with the same root."""
        k = len(self.roots)
        self.roots.append(root)
        self.masks.append(1 << k)
        self.link(self.first.setdefault(root, k), k)
        return k

    def link(self, a: int, b: int) -> None:
        both = self.masks[a] | self.masks[b]
        for k in _numbers(both):
            self.masks[k] = both

    def links(self) -> list[tuple[int, int]]:
        """Each root that others were connected to, with the smallest of them."""
        found = []
        for mask in set(self.masks):
            smallest, *others = sorted({self.roots[k] for k in _numbers(mask)})
            found += [(smallest, root) for root in others]
        return found


def _numbers(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _strays(blocks: DataFrame, labels: DataFrame) -> DataFrame | None:
    """Blocks for the pairs that parts of a large block have missed.

    Most of a large block is one component by now, and needs no more links
    within. Every set outside it meets all parts of its block.
    """
    large = blocks.join(blocks.where("part > 0").select("block").distinct(), "block", "left_semi")
    if large.isEmpty():
        return None
    large = (large.where((F.col("set_id") != F.col("block")) | (F.col("part") == 0)).drop("root")
             .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("root", F.coalesce("root", "set_id")))
    main = (large.groupBy("block", "root").agg(F.count("*").alias("n"))
            .groupBy("block").agg(F.max_by("root", F.struct("n", "root")).alias("main")))
    outside = large.join(main, "block").where("root != main")
    parts = large.groupBy("block").agg((F.max("part") + 1).alias("parts"))
    stray_parts = outside.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("stray_parts"))
    sizes = parts.join(stray_parts, "block")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = large.join(stray_parts, "block").select(
        "block", "part", every("stray_parts").alias("stray_part"), "set_id", "root")
    return members.unionByName(outside.drop("part", "stray_part").join(sizes, "block").select(
        "block", every("parts").alias("part"),
        F.pmod(F.xxhash64("set_id"), F.col("stray_parts")).cast("int").alias("stray_part"), "set_id", "root"))
