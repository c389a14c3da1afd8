"""URL verdicts, quality measures, line dedup and languages on small made-up rows."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quadrant.llm.languages import best_labels, fit_languages, label_languages
from quadrant.llm.line_dedup import drop_shared_lines
from quadrant.llm.quality import measure_quality
from quadrant.llm.url_filter import judge_urls
from tests.llm.rows import DOCS, ODD, documents


def plain_verdict(url, entries):
    place = re.match(r".*?://([^/?#]*)([^?#]*)", url or "", re.S)
    host = "".join(c.lower() if c.isascii() else c for c in place[1]) if place else ""
    path = place[2] if place else ""
    fits = []
    for entry, verdict, priority in entries:
        entry_host, slash, rest = entry.partition("/")
        if host and (host == entry_host or host.endswith("." + entry_host)) and path.startswith(slash + rest):
            fits.append((priority, len(entry), entry, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_verdicts(spark):
    random.seed(5)
    entries = [("org/", "allow", 1), ("example.org/es/", "block", 1), ("example.org/en/1", "block", 1),
               ("com/fr/", "allow", 1), ("com/de/", "block", 1)]
    entries += [(f"bad{k}.example.{top}", "block", 0) for k in range(300) for top in ("net", "com", "org")]
    urls = [f"http{random.choice(('', 's'))}://{random.choice(('', 'www.', 'A.b.'))}{name}{k}.Example.{top}"
            f"{random.choice(('', '/', '/es/1', '/en/12?x=/de/', '/fr/#y', '/de/2', '?a=b', '#c'))}"
            for k in range(900) for name in ("bad", "good") for top in ("net", "com", "org")]
    urls += [None, "", "no scheme", "://", "http:///path", "http://org", "http://org/", "a://b://c/d",
             "http://notexample.org/es/", "http://example.org/es/\nx", urls[0], urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    rows = judge_urls(pages, spark.createDataFrame(entries, "entry string, verdict string, priority int")).collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert (row.host, row.path, row.entry, row.verdict) == plain_verdict(urls[row.page_id], entries)
    none = spark.createDataFrame([], "entry string, verdict string, priority int")
    assert {r.verdict for r in judge_urls(pages, none).collect()} == {"allow"}
    listed = spark.createDataFrame(entries, none.schema)
    assert judge_urls(pages.limit(0), listed).count() == 0


def test_quality_measures(spark):
    random.seed(6)
    noise = base64.b64encode(random.randbytes(9000)).decode()
    texts = [*ODD, (20, "a b c\nA B\n a b c\na b c\n\n \na b c d\n"), (21, noise), (22, "again and again " * 400),
             (23, "#* <a>[x] a$ %b|"), (24, " ".join(random.choice("the of and cat dog sat on mat by sea hill road"
                                                                  .split()) + random.choice("abcde") * random.randrange(3)
                                                    for _ in range(1500)))]
    by_text = dict(texts)
    for row in measure_quality(documents(spark, texts)).collect():
        text = by_text[row.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(zip(found, found[1:], found[2:]))
        again = {i + k for i, r in enumerate(zip(found, found[1:], found[2:])) if runs[r] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(again))
        if row.doc_id in (21, 22, 24):
            assert row.in_band == (row.doc_id == 24), row
    assert measure_quality(spark.createDataFrame([], DOCS)).count() == 0


def test_junk_after_prose(spark):
    # Made-up prose with made-up junk behind it.
    random.seed(9)
    prose = " ".join("".join(random.choices("etaoinshrdlu", k=random.randrange(2, 9))) if random.random() < 0.3
                     else random.choice("the of and cat dog sat on mat by sea hill road".split()) for _ in range(9000))
    encoded = base64.b64encode(random.randbytes(9000)).decode()
    printable = "".join(chr(random.randrange(33, 127)) for _ in range(9000))
    texts = {1: prose[:4096] + encoded[:8191], 2: prose[:4096] + printable[:8191], 3: prose[:4096] + encoded[:4095],
             4: prose[:4096] + printable[:2500], 5: prose[:4096] + "again " * 600,
             10: prose[:12287], 11: prose[:4097], 12: prose[:20000] + encoded[:1000], 13: prose[:4095]}
    rows = {r.doc_id: r for r in measure_quality(documents(spark, texts)).collect()}
    assert {k for k, r in rows.items() if r.in_band} == {10, 11, 12, 13}
    assert [rows[k].n_chunks for k in (10, 11, 13)] == [3, 2, 0]
    assert rows[10].n_odd_chunks == rows[11].n_odd_chunks == 0


def plain_line_dedup(texts, min_docs):
    def form(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))

    docs = defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n") if doc_id is not None else ():
            docs[form(line)].add(doc_id)
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(form(x)) < 10 or len(docs[form(x)]) < min_docs
                or min(docs[form(x)]) == doc_id]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("min_docs", [2, 3])
def test_line_dedup(spark, min_docs):
    random.seed(7)
    pool = [f"{' ' * (k % 3)}Line numbér {k % 7} of a menu\t" for k in range(20)] + ["short", "", "  ", "LINE numbér 3 OF a menu"]
    texts = [*ODD, *((50 + k, "\n".join(random.choice([*pool, f"a line of its own {k}"]) for _ in range(k))) for k in range(30))]
    texts += [(51, "another text\nwith the same id as before"), texts[-1]]
    docs = documents(spark, texts).withColumnRenamed("source", "pos")
    rows = drop_shared_lines(docs, min_docs=min_docs).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in rows), key=key) == sorted(
        plain_line_dedup(texts, min_docs), key=key)
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_best_labels_match_trying_all():
    from itertools import product

    rng = np.random.default_rng(8)
    rows = np.array([0, 0, 5, 6, 11])
    scores = rng.normal(size=(11, 3)).astype(np.float32)
    found = best_labels(scores, rows, 1.0)
    for a, b in zip(rows[:-1], rows[1:]):
        value = lambda labels: sum(scores[a + i, k] for i, k in enumerate(labels)) - sum(
            x != y for x, y in zip(labels, labels[1:]))
        assert tuple(found[a:b]) == max(product(range(3), repeat=b - a), key=value)


def test_languages_on_held_out_documents(spark, sf_medium):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    held_out = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect() if zlib.crc32(b"%d" % r.doc_id) % 3 == 1}
    model = fit_languages(docs.where(~docs.doc_id.isin(list(held_out))))
    rows = label_languages(docs.where(docs.doc_id.isin(list(held_out))), model).collect()
    right = np.mean([r.lang_pred == held_out[r.doc_id] for r in rows])
    assert right > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_text_and_odd_rows(spark):
    # Made-up sentences in two languages and two scripts.
    train = [(1, "the cat sat on the mat and the dog was there with them", "en"),
             (2, "der Hund und die Katze sind nicht auf der Straße gewesen", "de"),
             (3, "собака и кошка были на улице и потом ушли домой", "ru"), (4, None, "en"), (5, "x", None)]
    model = fit_languages(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    english, german = "the dog and the cat sat there ", "die Katze und der Hund sind auf der Straße "
    texts = [*ODD, (20, english * 5 + german * 5 + "собака ушли домой " * 4), (21, "123 — 456")]
    rows = {r.doc_id: r for r in label_languages(documents(spark, texts), model, switch_penalty=8.0).collect()}
    assert [s.lang for s in rows[20].spans] == ["en", "de", "ru"]
    assert [s.first for s in rows[20].spans] == [0, 35, 80]
    assert rows[20].lang_pred == "de" and 0.3 < rows[20].score < 0.6
    for k in (1, 2, 3, 21):
        assert (rows[k].lang_pred, rows[k].score, rows[k].spans) == ("und", 0.0, [])
    nothing = fit_languages(spark.createDataFrame([], DOCS))
    assert {r.lang_pred for r in label_languages(documents(spark, texts), nothing).collect()} == {"und"}


def test_letters_are_counted_not_bytes(spark):
    """34 English letters weigh more than 23 Russian ones of two bytes each."""
    docs = spark.createDataFrame(
        [(k, text, lang) for k in range(40) for text, lang in (
            ("the quick brown fox jumps over the lazy dog and runs home", "en"),
            ("съешь ещё этих мягких французских булок да выпей чаю", "ru"))], "doc_id long, text string, lang string")
    mixed = "the brown fox jumps over the lazy dogs home съешь этих мягких булок чаю"
    row, = label_languages(spark.createDataFrame([(mixed,)], "text string"), fit_languages(docs)).collect()
    english = sum(c.isascii() and c.isalpha() for c in mixed)
    assert row.lang_pred == "en"
    assert row.score == pytest.approx(english / sum(map(str.isalpha, mixed)))


def test_many_languages(spark, monkeypatch):
    """More than a byte can number, scored a few words at a time."""
    monkeypatch.setattr("quadrant.llm.languages.SCORED_AT_ONCE", 2_000)
    random.seed(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    made_up = {f"l{k:03}": ["".join(random.choices(letters, k=6)) for _ in range(4)] for k in range(180)}
    docs = spark.createDataFrame([(k, " ".join(some * 5), lang) for k, (lang, some) in enumerate(made_up.items())],
                                 "doc_id long, text string, lang string")
    rows = label_languages(docs, fit_languages(docs)).collect()
    assert len(rows) == 180 and all(row.lang == row.lang_pred for row in rows)
