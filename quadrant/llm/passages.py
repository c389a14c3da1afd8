"""Find long passages that documents share, also where some words differ.

Seeds are short runs of words, thinned out so that both copies of a passage keep
the same ones. A seed's first holder, by document id, stands for all its holders:
every other document is compared with that one only, which keeps the work in
proportion to the text however many documents share a passage.

The first holders of a passage's seeds may be different documents that each have
a part of it. Text that several of them make up, but none has as a passage, stays
open. Only documents with open text are compared again, now with each other, so
that those which have the whole passage meet. Each round they meet more holders of a
seed, until all have met or nothing is open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrant.llm.arrays import Words, mix, shingles, slices, words
from quadrant.llm.chaining import align, chains, longest_agreeing, stretch
from quadrant.session import IntermediateTables

#: Words in a seed, and in how many neighbouring runs of words one is a seed.
SEED_WORDS = 4
SEED_WINDOW = 4
#: Words that a chain of seeds spans at least to be aligned: two seeds.
CHAIN_WORDS = SEED_WORDS + 1
#: Words between shared seeds that may still belong to one passage.
MAX_GAP = 40
#: How many times as many holders of a seed are met in each round.
MORE_HOLDERS = 8
#: Bytes around a chain that the alignment may grow into.
MARGIN = 600

#: A place is a word's number and its byte in the text, in 32 bits each.
KEYS = "seed long, doc_id long, place long"
PASSAGES = "doc_id long, first_word int, past_word int, other_doc_id long, agreeing double"


def shared_passages(docs: DataFrame, min_words: int = 50, agreeing: float = 0.8) -> DataFrame:
    """Passages of ``docs (doc_id, text)`` that an earlier document has too.

    Returns ``(doc_id, first_word, past_word, other_doc_id, agreeing)``: a span
    of at least ``min_words`` words, the document with a smaller id that has
    it, and the share of words that agree, ``agreeing`` or more. Words are
    separated by ASCII white space, and the case of A-Z doesn't matter. A
    passage that many documents share is reported in each but the first.

    Null and short texts have no passages, and rows without ``doc_id`` are left
    out. Repeated rows count as one document. If rows with the same id have
    different texts, one of them may hide the others' passages. Other columns
    are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    with IntermediateTables(docs.sparkSession) as tables:
        links = tables.cut(_with_first_holder(docs.mapInArrow(_seeds, KEYS)))
        passages = tables.cut(_compared(links, docs, min_words, agreeing, tables))
        found, holders = passages, MORE_HOLDERS
        while True:
            left, seen = tables.cut_observed(_ranked(_still_open(links, passages, min_words)), {"most": F.max("rank")})
            if (seen["most"] or 0) < 2:
                return tables.keep(found.distinct())
            links = tables.cut(_with_more_holders(left, holders))
            # Of several holders of the same span, the first is enough.
            passages = tables.cut(
                _compared(links, docs, min_words, agreeing, tables).groupBy("doc_id", "first_word", "past_word")
                .agg(F.min(F.struct("other_doc_id", "agreeing")).alias("first")).select(
                    "doc_id", "first_word", "past_word", "first.*"))
            found = found.unionByName(passages)
            if seen["most"] <= holders + 1:
                return tables.keep(found.distinct())
            holders *= MORE_HOLDERS


def _with_first_holder(keys: DataFrame) -> DataFrame:
    """The places of keys that an earlier document has too, each with the key's
    first place in the first such document. Keys are shuffled once."""
    first = F.first(F.struct("doc_id", "place")).over(Window.partitionBy("seed").orderBy("doc_id", "place"))
    return keys.withColumn("first", first).where("first.doc_id < doc_id").select(
        "seed", "doc_id", F.col("first.doc_id").alias("other"), "place", F.col("first.place").alias("other_place"))


def _ranked(links: DataFrame) -> DataFrame:
    """The places of ``links``, and the number of each among the holders of its seed."""
    return links.select("seed", "doc_id", "place").distinct().withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("seed").orderBy("doc_id")))


def _with_more_holders(left: DataFrame, holders: int) -> DataFrame:
    """Link open places to the seed's first place in each of its first ``holders``."""
    heads = (left.where(F.col("rank") <= holders).groupBy("seed", F.col("doc_id").alias("head"))
             .agg(F.min("place").alias("head_place")))
    return left.join(heads, "seed").where("head < doc_id").select(
        "seed", "doc_id", F.col("head").alias("other"), "place", F.col("head_place").alias("other_place"))


def _still_open(links: DataFrame, passages: DataFrame, min_words: int) -> DataFrame:
    """The seeds in text that may be part of a passage of a document not yet met."""
    spans = passages.select(F.lit(0).cast("long").alias("seed"), "doc_id", F.col("doc_id").alias("other"),
                            F.col("first_word").cast("long").alias("place"), F.col("past_word").cast("long").alias("other_place"))
    return (links.unionByName(spans).repartition("doc_id").sortWithinPartitions("doc_id", "other", "place")
            .mapInArrow(_open_text(min_words), KEYS))


def _compared(links: DataFrame, docs: DataFrame, min_words: int, agreeing: float, tables: IntermediateTables) -> DataFrame:
    """The passages that linked documents share."""
    found = tables.cut(
        links.drop("seed").repartition("doc_id", "other").sortWithinPartitions("doc_id", "other", "place")
        .mapInArrow(_chainer(min_words), "doc_id long, other long, places array<long>, other_places array<long>")
        .withColumn("chain", F.monotonically_increasing_id()))
    return _aligned(found, docs, min_words, agreeing)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = words(batch.column("text"))
        runs, at = shingles(found, found.hashes(lower=True), SEED_WORDS)
        if not len(runs):
            continue
        # The smallest hash among neighbours is the seed, in every copy alike.
        wide = np.concatenate([runs, np.full(SEED_WINDOW - 1, np.uint64(0xFFFFFFFFFFFFFFFF))])
        picked = np.lib.stride_tricks.sliding_window_view(wide, SEED_WINDOW).argmin(1) + np.arange(len(runs))
        picked = np.unique(picked)
        yield _keys(batch, found, runs[picked], at[picked])


def _keys(batch: pa.RecordBatch, found: Words, runs: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows for the runs of words that start at ``at``. A text's later run of
    the same words has two keys: its own, which pairs repeats in order, and that
    of the first run, so that each copy of a passage finds the passage. A run that
    comes again at once starts no other copy and has only its own."""
    of = found.row_of_word()[at]
    order = np.lexsort((at, runs, of))
    new = np.append(True, (np.diff(runs[order]) != 0) | (np.diff(of[order]) != 0))[:len(order)]
    step = np.arange(len(order))
    repeat = np.zeros(len(order), np.uint64)
    repeat[order] = step - np.maximum.accumulate(np.where(new, step, 0))
    apart = np.zeros(len(order), bool)
    apart[order[1:]] = np.diff(at[order]) > MAX_GAP
    later = np.flatnonzero((repeat > 0) & apart)
    runs = np.concatenate([np.where(repeat > 0, mix(runs + repeat), runs), runs[later]])
    at, of = np.append(at, at[later]), np.append(of, of[later])
    starts = np.cumsum(_lengths(batch)) - _lengths(batch)
    place = (at - found.rows[of]) << 32 | (found.starts[at] - starts[of])
    return pa.RecordBatch.from_arrays(
        [pa.array(runs.view(np.int64)), batch.column("doc_id").take(pa.array(of)), pa.array(place)],
        names=["seed", "doc_id", "place"])


def _open_text(min_words: int):
    least = min_words - min_words // 5 - SEED_WORDS - 2 * (SEED_WINDOW - 1)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, seed, other, place, other_place in _groups(batches, ["doc_id"], ["seed", "other", "place", "other_place"]):
            is_span = other == doc_id
            firsts, pasts = np.sort(place[is_span]), np.sort(other_place[is_span])
            seed, other, place, other_place = (x[~is_span] for x in (seed, other, place, other_place))
            word = place >> 32
            known = np.searchsorted(firsts, word + SEED_WORDS) > np.searchsorted(pasts, word, "right")
            picked = np.flatnonzero(~known & (_beside_another(other, word, other_place >> 32) | _in_dense_run(word, least)))
            picked = picked[np.argsort(word[picked], kind="stable")]
            kept = []
            for part in np.split(picked, np.flatnonzero(np.diff(word[picked]) > MAX_GAP) + 1):
                # Where one document has all that is shared, no other has more.
                if len(part) and word[part[-1]] - word[part[0]] >= least and (other[part] != other[part[0]]).any():
                    kept.append(part)
            if kept:
                kept = np.concatenate(kept)
                yield pa.RecordBatch.from_pydict(
                    {"seed": seed[kept], "doc_id": np.full(len(kept), doc_id), "place": place[kept]})

    return links


def _beside_another(other: np.ndarray, word: np.ndarray, other_word: np.ndarray) -> np.ndarray:
    """Which links have another one to the same document close by in both texts."""
    close = (np.diff(other) == 0) & (np.diff(word) <= MAX_GAP) & (np.abs(np.diff(other_word)) <= MAX_GAP)
    return np.append(close, False) | np.append(False, close) if len(other) else np.zeros(0, bool)


def _in_dense_run(word: np.ndarray, least: int) -> np.ndarray:
    """Which links lie where all seeds are shared, but for one, over ``least`` words."""
    if not len(word):
        return np.zeros(0, bool)
    at = np.unique(word)
    cuts = np.flatnonzero(np.diff(at) > SEED_WINDOW) + 1
    first, last = at[np.append(0, cuts)], at[np.append(cuts, len(at)) - 1]
    joined = (first[1:] - last[:-1] <= 2 * SEED_WINDOW) & (last[1:] - first[:-1] >= least)
    dense = (last - first >= least) | np.append(joined, False) | np.append(False, joined)
    return dense[np.searchsorted(first, word, "right") - 1]


def _lengths(batch: pa.RecordBatch) -> np.ndarray:
    return pa.compute.binary_length(batch.column("text").fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64)


def _chainer(min_words: int):
    least = min(CHAIN_WORDS, min_words)
    fewest = 2 if least > SEED_WORDS else 1

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list] = {"doc_id": [], "other": [], "places": [], "other_places": []}
        size = 0
        for doc_id, other, place, other_place in _groups(batches, ["doc_id", "other"], ["place", "other_place"], fewest):
            order = np.lexsort((other_place, place))
            place, other_place = place[order], other_place[order]
            new = np.append(True, (np.diff(place) != 0) | (np.diff(other_place) != 0))
            place, other_place = place[new], other_place[new]
            p, q = place >> 32, other_place >> 32
            if p[-1] + SEED_WORDS - p[0] < least:
                continue
            spans: list[tuple[int, int]] = []
            for run in chains(p, q, max_gap=MAX_GAP):
                first, past = int(p[run[0]]), int(p[run[-1]]) + SEED_WORDS
                # Text that repeats itself matches in many ways; one is enough.
                if past - first < least or any(a <= first and past <= b for a, b in spans):
                    continue
                spans.append((first, past))
                # Of matches at every word, the first and the last say it all.
                step = (np.diff(p[run]) == 1) & (np.diff(q[run]) == 1)
                run = run[~(np.append(False, step) & np.append(step, False))]
                for name, value in zip(rows, (doc_id, other, place[run], other_place[run])):
                    rows[name].append(value)
                size += len(run)
            if size > 100_000:
                yield pa.RecordBatch.from_pydict(rows)
                rows, size = {name: [] for name in rows}, 0
        if size:
            yield pa.RecordBatch.from_pydict(rows)

    return chain


def _groups(batches: Iterator[pa.RecordBatch], key: list[str], columns: list[str], fewest: int = 1) -> Iterator[tuple]:
    """One group of sorted rows after the other: its ``key``, then its ``columns``.
    Groups of fewer rows than ``fewest`` are left out."""
    held, parts, size = None, [], 0

    def joined():
        return *held, *(np.concatenate(x) for x in zip(*parts))

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy() for c in key]
        values = [batch.column(c).to_numpy() for c in columns]
        cuts = np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, batch.num_rows)
        wanted = ends - starts >= fewest
        wanted[[0, -1]] = True  # these may go on in another batch
        for a, b in zip(starts[wanted].tolist(), ends[wanted].tolist()):
            this = tuple(int(k[a]) for k in keys)
            if held != this:
                if size >= fewest:
                    yield joined()
                held, parts, size = this, [], 0
            parts.append([v[a:b] for v in values])
            size += b - a
    if size >= fewest:
        yield joined()


def _aligned(found: DataFrame, docs: DataFrame, min_words: int, agreeing: float) -> DataFrame:
    """Fetch both texts of every chain, cut to what it spans, and align them."""

    def side(doc: str, places: str, number: int) -> DataFrame:
        byte = lambda place: F.col(place).bitwiseAND(0xFFFFFFFF)
        return (found.select("chain", F.col(doc).alias("doc_id"), F.lit(number).alias("side"), places,
                             F.element_at(places, 1).alias("head"), F.element_at(places, -1).alias("tail"))
                .select("chain", "doc_id", "side", F.col(places).alias("places"),
                        F.greatest(byte("head") - MARGIN, F.lit(0)).alias("from"),
                        (byte("tail") + 2 * MARGIN).alias("to")))

    ends = side("doc_id", "places", 0).unionByName(side("other", "other_places", 1))
    cut = F.expr("substring(cast(text AS binary), cast(`from` + 1 AS int), cast(`to` - `from` AS int))")
    texts = (ends.join(docs, "doc_id")
             .select("chain", "side", "doc_id", "places", "from", cut.alias("cut")))

    def aligner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches, "cut"):
            rows = []
            column = batch.column("cut")
            spans = words(column)
            hashes = spans.hashes(lower=True)
            begins = np.cumsum(pa.compute.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
            begins = np.append(0, begins)
            for k, (chain, number, doc_id, start) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("chain", "side", "doc_id", "from")))):
                a, b = spans.rows[k], spans.rows[k + 1]
                places = batch.column("places")[k].values.to_numpy()
                at = np.searchsorted(spans.starts[a:b] - begins[k] + start, places & 0xFFFFFFFF)
                mine = (chain, number, doc_id, hashes[a:b].copy(), at, int(places[0] >> 32) - int(at[0]))
                if held and held[0] == chain and held[1] == 0 and number == 1:
                    marks = np.zeros(len(held[3]), bool)
                    *span, _ = align(held[3], mine[3], held[4], mine[4], SEED_WORDS, marks)
                    first, past = span[:2]
                    short = past - first < min_words
                    if short:
                        first, past = stretch(held[3], mine[3], span, marks, min_words)
                    if short or marks[first:past].mean() < agreeing:
                        start, end = longest_agreeing(marks[first:past], agreeing)
                        first, past = first + start, first + end
                    if past - first >= min_words:
                        rows.append((held[2], held[5] + first, held[5] + past, doc_id, float(marks[first:past].mean())))
                held = mine
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(
                        zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64()))],
                    names=[part.split()[0] for part in PASSAGES.split(", ")])

    return (texts.repartition("chain").sortWithinPartitions("chain", "side").mapInArrow(aligner, PASSAGES)
            .distinct())
