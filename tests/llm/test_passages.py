"""Shared passages against passages planted in made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from quadrant.llm.chaining import align, chains
from quadrant.llm.passages import shared_passages
from tests.llm.rows import DOCS, ODD, documents


def test_best_chain_matches_trying_all():
    rng = np.random.default_rng(11)
    for _ in range(40):
        p, q = rng.integers(0, 30, 9), rng.integers(0, 30, 9)
        value = lambda run: len(run) - 0.02 * sum(p[b] - p[a] + q[b] - q[a] for a, b in zip(run, run[1:]))
        best = max((value(run) for n in range(1, 10) for some in combinations(range(9), n)
                    for run in [sorted(some, key=lambda i: p[i])]
                    if all(p[a] < p[b] and q[a] < q[b] for a, b in zip(run, run[1:]))))
        assert np.isclose(max(value(run) for run in chains(p, q, max_gap=100)), best)


def test_alignment_spans_edits():
    x = np.arange(100)
    y = np.concatenate([[500] * 5, x[10:40], [900], x[42:90], [501] * 9])
    found = align(x, y, np.array([12, 20, 50]), np.array([7, 15, 44]), 8)
    assert found == (10, 90, 5, 84, 78)


def test_planted_passages(spark):
    random.seed(12)
    fresh = lambda n: [f"W{random.randrange(10 ** 6)}é" for _ in range(n)]
    passages = [fresh(n) for n in (50, 80, 400)]
    texts, planted = {}, {}
    for k in range(120):
        text = fresh(random.randrange(0, 300))
        if k % 4 == 0:
            which = random.randrange(3)
            copy = list(passages[which])
            if which:
                for _ in range(len(copy) // 40):
                    at = random.randrange(len(copy))
                    copy[at:at + 1] = random.choice(([], ["edit"], ["two", "words"]))
            at = random.randrange(len(text) + 1)
            text[at:at] = copy
            planted[1000 + k] = (which, at, at + len(copy))
        texts[1000 + k] = random.choice(" \n").join(text)
    texts[2000] = texts[1001]
    texts[2001], texts[2002] = "again " * 90, "again " * 90
    rows = shared_passages(documents(spark, [*ODD, *texts.items()])).collect()
    found = {}
    for row in rows:
        found.setdefault(row.doc_id, set()).update(range(row.first_word, row.past_word))
        assert row.other_doc_id < row.doc_id and row.agreeing >= 0.8
    seen = set()
    for doc_id, (which, first, past) in sorted(planted.items()):
        if which in seen:
            missed = set(range(first, past)) - found.get(doc_id, set())
            assert len(missed) < 0.1 * (past - first), (doc_id, which, len(missed))
            assert len(found[doc_id] - set(range(first, past))) < 8
        else:
            assert doc_id not in found
        seen.add(which)
    clean = {k for k in texts if k not in planted} - {2000, 2001, 2002}
    assert not clean & set(found) - ({1001} if len(texts[1001].split()) < 50 else set())
    assert len(found.get(2000, ())) == len(texts[1001].split()) * (len(texts[1001].split()) >= 50)
    assert len(found[2002]) == 90
    assert shared_passages(spark.createDataFrame([], DOCS)).count() == 0


def made_up_words(rng, n):
    return [f"w{k}" for k in rng.integers(0, 10 ** 9, n)]


def reported(spark, texts):
    found = {}
    for r in shared_passages(documents(spark, {k: " ".join(t) for k, t in texts.items()})).collect():
        found.setdefault(r.doc_id, []).append((r.first_word, r.past_word, r.other_doc_id))
    return found


def test_parts_in_different_earlier_documents(spark):
    rng = np.random.default_rng(1)
    fresh = lambda n: made_up_words(rng, n)
    whole, other = fresh(60), fresh(50)
    texts = {1: whole[:30] + fresh(40), 2: fresh(40) + whole[30:], 3: fresh(9) + whole + fresh(9), 4: fresh(20) + whole,
             5: fresh(9) + whole[:30], 6: whole[30:] + fresh(9), 7: whole + fresh(20)}
    # Every short run of the passage is in some document before the first that has it all.
    texts |= {10 + k: fresh(20) + other[at:at + 20] + fresh(20) for k, at in enumerate(range(0, 40, 10))}
    texts |= {20: fresh(30) + other + fresh(30), 21: other[:25] + fresh(9) + other[25:], 22: fresh(7) + other + fresh(7)}
    # Document 21 has it with 9 words put in, so 50 of 59 words agree.
    assert reported(spark, texts) == {4: [(20, 80, 3)], 7: [(0, 60, 3)], 21: [(0, 59, 20)], 22: [(7, 57, 20)]}


def test_passages_with_many_changed_words(spark):
    rng = np.random.default_rng(2)
    fresh = lambda n: made_up_words(rng, n)
    texts, planted = {}, {}
    for k in range(400):
        passage = fresh(50)
        changed = list(passage)
        if k % 4 == 3:
            at = np.arange(5, 49, 6)
        else:
            at = 1 + rng.choice(48, (5, 7, 9)[k % 4], replace=False)
        for i in at:
            changed[i] = fresh(1)[0]
        texts[k], texts[1000 + k] = fresh(30) + passage + fresh(30), fresh(20) + changed + fresh(20)
        planted[1000 + k] = k
    found = reported(spark, texts)
    assert set(found) <= set(planted)
    for kind, least in enumerate((0.97, 0.95, 0.9, 0.95)):
        hit = np.mean([1000 + k in found for k in range(kind, 400, 4)])
        assert hit >= least, (kind, hit)


def test_each_copy_in_a_document_is_found(spark):
    rng = np.random.default_rng(3)
    fresh = lambda n: made_up_words(rng, n)
    notice = fresh(60)
    texts = {1: fresh(10) + notice + fresh(10), 2: notice + fresh(100) + notice, 3: notice[:40] + fresh(100) + notice}
    found = reported(spark, texts)
    assert {(a, b) for a, b, _ in found[2]} == {(0, 60), (160, 220)}
    assert {(a, b) for a, b, _ in found[3]} == {(140, 200)}


def test_changed_copies_of_a_passage_whose_halves_come_first(spark):
    rng = np.random.default_rng(4)
    fresh = lambda n: made_up_words(rng, n)
    texts, changed = {}, {}
    for k in range(0, 400, 10):
        whole = fresh(60)
        copy = list(whole)
        for at in rng.choice(60, 3, replace=False):
            copy[at] = fresh(1)[0]
        texts |= {k: fresh(20) + whole[:30] + fresh(20), k + 1: fresh(20) + whole[30:] + fresh(20),
                  k + 2: fresh(30) + whole + fresh(30), k + 3: fresh(25) + copy + fresh(25)}
        changed[k + 3] = k + 2
    found = reported(spark, texts)
    assert {doc_id: {other for _, _, other in spans} for doc_id, spans in found.items()} == {
        doc_id: {other} for doc_id, other in changed.items()}


def test_passage_whose_parts_are_paired_in_earlier_documents(spark):
    rng = np.random.default_rng(5)
    fresh = lambda n: made_up_words(rng, n)
    a, b, c = fresh(20), fresh(20), fresh(20)
    changed = a[:10] + fresh(1) + a[11:] + b[:10] + fresh(1) + b[11:] + c
    texts = {1: fresh(50) + a + b + fresh(50), 2: fresh(50) + b + c + fresh(50), 3: fresh(50) + a + c + fresh(50),
             4: fresh(50) + a + b + c + fresh(50), 5: fresh(50) + changed + fresh(50)}
    assert reported(spark, texts) == {5: [(50, 110, 4)]}
