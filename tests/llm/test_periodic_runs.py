"""Runs of repeated words against a plain search over all periods."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from quadrant.llm.periodic_runs import collapse_runs, run_report
from tests.llm.rows import ODD, documents


def plain_runs(words: list[str], min_words: int) -> list[tuple[int, int, int]]:
    """Stretches that hold a period twice and can't be extended, each with its
    smallest period only."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= min_words:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repetitive_texts() -> list[str]:
    """Made-up texts of few different words, with repeated parts."""
    random.seed(11)
    texts = []
    for size in (1, 2, 3, 5) * 40:
        words = random.choices("a b c dd é".split()[:size], k=random.randint(0, 40))
        for _ in range(random.randint(0, 3)):
            at = random.randint(0, len(words))
            words[at:at] = words[at:at + random.randint(1, 8)] * random.randint(1, 6)
        texts.append(random.choice((" ", "\n ")).join(words))
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 12:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    return texts + [fibonacci[-1], "one two " * 300 + "one", "x " * 1000]


def test_runs_equal_a_plain_search(spark):
    texts = dict(enumerate(repetitive_texts()))
    docs = documents(spark, texts)
    for min_words in (2, 12):
        for row in collapse_runs(docs, min_words).collect():
            words = plain_words(texts[row.doc_id])
            runs = plain_runs(words, min_words)
            assert row.n_words == len(words)
            assert [tuple(run) for run in row.runs] == runs
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_describes_the_longest_run(spark):
    text = "start " + "a b " * 8 + "between " + "c d e " * 5 + "c and " + "f " * 16 + "end"
    row, = run_report(documents(spark, {4: text})).collect()
    runs = plain_runs(plain_words(text), 12)
    assert len(runs) == row.n_runs == 3
    assert (row.start, row.length, row.period, row.exponent_milli) == (1, 16, 2, 8000)
    assert row.runs_sha256 == sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
    assert row.collapsed_sha256 == sha256(b"start a b between c d e and f end").hexdigest()


def test_odd_texts(spark):
    docs = documents(spark, ODD)
    rows = run_report(docs).collect()
    assert len(rows) == len(ODD)
    by_id = {row.doc_id: row for row in rows}
    for key in (1, 2, 3):
        assert by_id[key].n_runs == 0 and by_id[key].start is None and by_id[key].exponent_milli is None
        assert by_id[key].runs_sha256 == by_id[key].collapsed_sha256 == sha256(b"").hexdigest()
    assert (by_id[9].start, by_id[9].length, by_id[9].period) == (0, 3000, 1)
    assert run_report(docs.limit(0)).count() == 0
