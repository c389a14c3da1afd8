"""Benchmark passages against a plain search; the index against string search."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quadrant.llm.decontamination import find_benchmark_passages
from quadrant.llm.fm_index import FMIndex
from tests.llm.rows import DOCS, ODD, documents


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 4, 3000)
    symbols[1000:1500] = symbols[:500]
    symbols[[0, -1]] = 0
    patterns, lengths = rng.integers(1, 6, (200, 6)), rng.integers(1, 7, 200)
    which, at = FMIndex(symbols).occurrences(patterns, lengths)
    expected = {(k, i) for k in range(200) for i in range(3000 - lengths[k] + 1)
                if (symbols[i:i + lengths[k]] == patterns[k, 6 - lengths[k]:]).all()}
    assert sorted(zip(which.tolist(), at.tolist())) == sorted(expected)


def word_list(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_bytes", [8 << 20, 200])
def test_passages_match_a_plain_search(spark, block_bytes):
    random.seed(4)
    some = lambda n: " ".join(random.choice(("Red", "blue", "été", "green2", "sun")) for _ in range(n))
    items = [(k, some(random.randrange(1, 12))) for k in range(12)]
    items += [(50, None), (51, ""), (None, some(5)), (3, some(6)), (52, "...")]
    texts = [*ODD, *((100 + k, some(random.randrange(0, 300)).replace(" ", random.choice((" ", ", ", "\n"))))
                     for k in range(40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_benchmark_passages(documents(spark, texts), benchmark, 4, block_bytes).collect()
    assert len(rows) == len(texts)
    by_text = dict(texts)
    for row in rows:
        mine, hit, named = word_list(by_text[row.doc_id]), set(), set()
        for item, text in items:
            w = word_list(text)
            for phrase in [w[i:i + 4] for i in range(max(1, len(w) - 3))] if w else []:
                for i in range(len(mine) - len(phrase) + 1):
                    if mine[i:i + len(phrase)] == phrase:
                        hit |= {*range(i, i + len(phrase))}
                        named |= {str(item)} - {"None"}
        assert row.n_words == len(mine)
        assert {i for s in row.spans for i in range(s.first, s.past)} == hit
        assert all(a.past < b.first for a, b in zip(row.spans, row.spans[1:]))
        assert row.items == sorted(named)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(spark.createDataFrame([], DOCS), none).count() == 0
    assert all(not r["items"] for r in find_benchmark_passages(documents(spark, ODD), none).collect())
