"""Near-duplicate groups against comparing all pairs of small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quadrant.llm import near_duplicates as nd
from quadrant.llm.prefix_tree import PrefixTree
from tests.llm.rows import DOCS, ODD, documents


def test_tree_finds_all_similar_sets():
    random.seed(9)
    base = [sorted(random.sample(range(3000), random.randrange(1, 400))) for _ in range(12)]
    sets = []
    for k in range(150):
        mine = set(random.choice(base))
        for _ in range(random.randrange(0, 30)):
            mine ^= {random.randrange(3000)}
        sets.append(np.array(sorted(mine) or [k], np.uint64))
    tree = PrefixTree(80)
    for k, members in enumerate(sets):
        tree.insert(members, k)
    for members in sets:
        mine = set(members.tolist())
        expected = [k for k, other in enumerate(sets)
                    if 100 * len(mine & set(other.tolist())) >= 80 * len(mine | set(other.tolist()))]
        found, wanted = [], (1 << len(sets)) - 1
        while (k := tree.similar(members, wanted)) is not None:
            found.append(k)
            wanted ^= 1 << k
        assert sorted(found) == expected


def plain_components(texts, size, percent):
    sets = {}
    for doc_id, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.setdefault(doc_id, set()).add(frozenset(
            [tuple(found[i:i + size]) for i in range(len(found) - size + 1)] or ([tuple(found)] if found else [])))
    label = {k: k for k in sets if k is not None}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if label[a] < label[b] and any(
                        x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
                    label[b] = label[a]
                    changed = True
    return label


@pytest.mark.parametrize("size,percent,block", [(3, 90, 128), (5, 80, 128), (3, 80, 3), (3, 90, 2)])
def test_groups_match_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(nd, "BLOCK_SETS", block)
    random.seed(10)
    vocabulary = [f"W{k}ö" for k in range(60)] + ["the"] * 15
    bases = [[random.choice(vocabulary) for _ in range(n)] for n in (2, 8, 40, 90, 200)]
    texts = []
    for k in range(130):
        mine = list(random.choice(bases))
        for _ in range(random.choice((0, 0, 1, 2, 4, 7))):
            mine[random.randrange(len(mine))] = random.choice(vocabulary)
        texts.append((100 + k, " \n".join(mine)))
    texts = [t for t in ODD if t[0] != 7] + texts + [(300, texts[0][1].upper().replace("Ö", "ö"))]
    rows = nd.group_near_duplicates(documents(spark, texts), size, percent).collect()
    expected = plain_components(texts, size, percent)
    assert len(rows) == len(texts)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == expected
    assert len(set(expected.values())) < len(expected) - 20


def test_repeated_rows_and_empty_table(spark):
    rows = nd.group_near_duplicates(documents(spark, [(7, "same text"), (7, "same text"), (9, "other words")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(7, 7), (7, 7), (9, 9)]
    assert nd.group_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("percent,share", [(80, 0.1), (90, 0.005)])
def test_similar_sets_share_a_part_and_others_seldom_do(percent, share):
    rng = np.random.default_rng(11)
    passage = rng.integers(0, 1 << 64, 50, np.uint64)
    sets = []
    for n in rng.integers(150, 400, 300):
        mine = np.append(rng.integers(0, 1 << 64, n, np.uint64), passage)
        differ = len(mine) * (100 - percent) // (100 + percent)
        other = np.append(mine[differ:], rng.integers(0, 1 << 64, differ, np.uint64))
        sets += [np.sort(mine), np.sort(other)]
    rows = np.append(0, np.cumsum([len(s) for s in sets]))
    parts, of = nd.largest_parts(np.concatenate(sets), rows, percent)
    known = [set(parts[of == k].tolist()) for k in range(len(sets))]
    for k in range(0, len(sets), 2):
        both = len(np.intersect1d(sets[k], sets[k + 1]))
        assert 100 * both >= percent * (len(sets[k]) + len(sets[k + 1]) - both)
        assert known[k] & known[k + 1]
    # All have the passage in common.
    met = sum(bool(known[a] & known[b]) for a in range(0, len(sets), 2) for b in range(a + 2, len(sets), 2))
    assert met < share * 300 * 299 / 2
