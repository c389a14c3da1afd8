"""Label the languages of a text, also where it mixes several.

Every word gets a score per language from its letter triples. The script a word
is written in narrows down the languages first. The best sequence of labels is
then found with a penalty for each switch, so that a foreign name doesn't split
a sentence but a quoted passage is told apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrant.llm.arrays import LOWER, Words, slices, words

#: Scripts by the code points they start at, as far as the first byte of a
#: UTF-8 character tells them apart.
SCRIPTS = ((0x0000, "Latin"), (0x0340, "Greek"), (0x0400, "Cyrillic"), (0x0540, "Armenian and Hebrew"),
           (0x0600, "Arabic"), (0x0780, "other two-byte"), (0x0800, "Indic and South-East Asian"),
           (0x1000, "Georgian to Khmer"), (0x2000, "symbols"), (0x3000, "Kana"), (0x4000, "Han"),
           (0xA000, "Hangul"), (0xE000, "other"), (0x10000, "beyond the first plane"))
SCRIPT = np.zeros(256, np.int64)
for _number, (_first, _) in enumerate(SCRIPTS):
    SCRIPT[chr(_first).encode("utf-8", "surrogatepass")[0]:] = _number if _first else 0

NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

BUCKETS = 1 << 15
#: Letters times languages whose probabilities are looked up together.
SCORED_AT_ONCE = 4 << 20
UNKNOWN = "und"
LABELS = "lang_pred string, score double, spans array<struct<first:int,past:int,lang:string>>"


class LanguageModel(NamedTuple):
    names: list[str]
    #: Log-probability of each hashed letter triple, by language.
    triples: np.ndarray
    #: Which languages are written in each script.
    written: np.ndarray


def fit_languages(docs: DataFrame, sample_docs: int = 20_000) -> LanguageModel:
    """Learn letter triples and scripts from ``docs (doc_id, text, lang)``.

    About ``sample_docs`` rows with a text and a language are used, picked by a
    hash of their id and text; all of them if there are fewer. Without any, the model
    knows no language and labels everything ``und``.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = sample_docs / max(sample_docs, usable.count())
    picked = usable.where(F.pmod(F.xxhash64("doc_id", "text", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = (picked.select("text", "lang").mapInArrow(_count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts.lang.unique())
    seen = np.zeros((len(names), BUCKETS + len(SCRIPTS)))
    seen[np.searchsorted(names, counts.lang) if names else [], counts.feature.astype(int)] = counts.n
    triples, scripts = seen[:, :BUCKETS] + 0.5, seen[:, BUCKETS:]
    return LanguageModel(
        names, np.log(triples / triples.sum(1, keepdims=True)).T.astype(np.float32),
        (scripts >= 0.01 * scripts.sum(1, keepdims=True)).T)


def _triples(found: Words) -> np.ndarray:
    """The bucket of the three letters around each byte of the slice; a word's
    neighbours count as spaces."""
    data = np.where(NOT_LETTER[found.data], 0x20, LOWER[found.data]).astype(np.uint32)
    around = np.concatenate([[0x20], data, [0x20]]).astype(np.uint32)
    code = around[:-2] << np.uint32(16) | around[1:-1] << np.uint32(8) | around[2:]
    code = code * np.uint32(0x9E3779B1)
    return ((code ^ code >> np.uint32(15)) % np.uint32(BUCKETS)).astype(np.int32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        found = words(batch.column("text"), NOT_LETTER)
        triples, scripts = _triples(found), SCRIPT[found.data[found.starts]]
        for row, lang in enumerate(batch.column("lang").to_pylist()):
            total = seen.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
            a, b = found.rows[row], found.rows[row + 1]
            if b > a:
                part = slice(found.starts[a], found.ends[b - 1])
                total[:BUCKETS] += np.bincount(triples[part][~NOT_LETTER[found.data[part]]], minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(scripts[a:b], minlength=len(SCRIPTS))
    for lang, total in seen.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict(
            {"lang": [lang] * len(at), "feature": at.astype(np.int32), "n": total[at]})


def label_languages(docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0) -> DataFrame:
    """Add to ``docs (text, any other columns)`` the language with the most
    letters as ``lang_pred``, its share of the letters as ``score``, and the
    labelled ``spans`` of words.

    Of languages with equally many letters the first by name wins.

    A null text or one without letters is ``und`` with score 0 and no spans.
    Repeated rows are labelled each on its own. Columns that have the names of
    the new ones already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = StructType.fromDDL(LABELS)
    docs = docs.drop(*added.names)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.names, UNKNOWN], pa.string())
        for batch in slices(batches):
            rows = batch.select(range(batch.num_columns - 1))
            found = words(batch.column("text"), NOT_LETTER)
            n_rows, n_langs = batch.num_rows, len(model.names)
            known = batch.column(-1).to_numpy(zero_copy_only=False).astype(bool) & (n_langs > 0)
            labels = best_labels(_scores(found, model), found.rows, switch_penalty) if n_langs else \
                np.zeros(len(found.starts), np.int64)
            row = found.row_of_word()
            letters = np.bincount(row * max(1, n_langs) + labels, weights=_n_letters(found),
                                  minlength=n_rows * max(1, n_langs)).reshape(n_rows, -1)
            best = np.where(known, letters.argmax(1), n_langs)
            score = np.where(known, letters.max(1) / np.maximum(letters.sum(1), 1), 0.0)
            new = np.append(True, (np.diff(row) != 0) | (np.diff(labels) != 0))[:len(row)] & known[row]
            first = np.flatnonzero(new)
            last_of_row = found.rows[row[first] + 1]
            past = np.minimum(np.append(first[1:], len(row)), last_of_row)
            spans = pa.StructArray.from_arrays(
                [pa.array((first - found.rows[row[first]]).astype(np.int32)),
                 pa.array((past - found.rows[row[first]]).astype(np.int32)), names.take(pa.array(labels[first]))],
                names=["first", "past", "lang"])
            offsets = np.searchsorted(row[first], np.arange(n_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, names.take(pa.array(best)), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(offsets), spans)],
                names=[*rows.schema.names, *added.names])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("*", lettered.alias("_lettered")).mapInArrow(label, StructType(docs.schema.fields + added.fields))


def _scores(found: Words, model: LanguageModel) -> np.ndarray:
    """Each word's log-probability by language; languages that aren't written
    in its script are out, unless that leaves none."""
    if not len(found.starts):
        return np.zeros((0, len(model.names)), np.float32)
    letter = ~NOT_LETTER[found.data]
    triples = _triples(found)[letter]
    first = (np.cumsum(letter) - letter)[found.starts]
    # Words are scored some at a time, since each letter takes a row of the table.
    scores = np.empty((len(first), len(model.names)), np.float32)
    at = 0
    while at < len(first):
        end = max(at + 1, int(np.searchsorted(first, first[at] + SCORED_AT_ONCE // len(model.names))))
        past = first[end] if end < len(first) else len(triples)
        scores[at:end] = np.add.reduceat(model.triples[triples[first[at]:past]], first[at:end] - first[at], axis=0)
        at = end
    written = model.written[SCRIPT[found.data[found.starts]]]
    out = ~written & written.any(1, keepdims=True)
    return np.where(out, np.float32(-1e4), scores)


def _n_letters(found: Words) -> np.ndarray:
    """The characters of each word; one has up to four bytes."""
    begun = np.append(0, np.cumsum((found.data & 0xC0) != 0x80))
    return begun[found.ends] - begun[found.starts]


def best_labels(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word in the best sequence of its row, by Viterbi's
    algorithm on all rows side by side. ``rows`` holds where each row's words
    start, and their end."""
    lengths = np.diff(rows)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = rows[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    came = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(active):
        now = best[:n]
        top = now.argmax(1)
        switched = now[np.arange(n), top][:, None] - np.float32(penalty)
        stay = now >= switched
        at = starts[:n] + step
        came[at] = np.where(stay, own, top[:, None])
        # Kept relative to the best, so that long texts don't lose precision.
        best[:n] = np.where(stay, now, switched) + scores[at] - switched
    labels = np.zeros(len(scores), np.int64)
    last = best.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = last[:n]
        last[:n] = came[at, last[:n]]
    return labels
