"""Chain matches between two texts, and align what the chains span."""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np


def chains(p: np.ndarray, q: np.ndarray, gap_cost: float = 0.02, max_gap: int = 40) -> list[np.ndarray]:
    """Group matches (p[i], q[i]) into runs that ascend in both texts.

    A match is worth 1, and each word skipped in either text costs
    ``gap_cost``. The best predecessor of every match comes from a Fenwick tree
    of prefix maxima over ``q``. Runs are cut where more than ``max_gap`` words
    are skipped. Returns the indexes of each run's matches, in order.
    """
    order = np.lexsort((q, p))
    step_p, step_q = np.diff(p[order]), np.diff(q[order])
    wide = np.maximum(step_p, step_q) > max_gap
    if len(p) and (step_p > 0).all() and (step_q > 0).all() and (wide | (gap_cost * (step_p + step_q) < 1)).all():
        return np.split(order, np.flatnonzero(wide) + 1)  # all of them ascend already
    rank = np.searchsorted(np.unique(q), q) + 1
    size = int(rank.max(initial=0))
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, came = np.zeros(len(p)), np.full(len(p), -1)
    waiting: list[int] = []
    for i in order.tolist():
        # Matches at the same p can't follow each other.
        if waiting and p[waiting[0]] != p[i]:
            for j in waiting:
                value, at = (score[j] + gap_cost * (p[j] + q[j]), j), int(rank[j])
                while at <= size:
                    tree[at] = max(tree[at], value)
                    at += at & -at
            waiting = []
        best, at = (-np.inf, -1), int(rank[i]) - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - gap_cost * (p[i] + q[i])
        if gain > 0:
            score[i], came[i] = 1 + gain, best[1]
        else:
            score[i] = 1
        waiting.append(i)
    found, used = [], np.zeros(len(p), bool)
    for i in np.argsort(-score, kind="stable").tolist():
        run = []
        while i >= 0 and not used[i]:
            used[i] = True
            run.append(i)
            i = int(came[i])
        if run:
            run = np.array(run[::-1])
            wide = np.flatnonzero(np.maximum(np.diff(p[run]), np.diff(q[run])) > max_gap) + 1
            found += np.split(run, wide)
    return found


def align(x: np.ndarray, y: np.ndarray, p: np.ndarray, q: np.ndarray, size: int,
          marks: np.ndarray | None = None) -> tuple[int, int, int, int, int]:
    """Align words ``x`` and ``y`` along matches of ``size`` words at (p, q).

    Returns the aligned span of x, that of y, and how many words agree. Gaps
    between matches are filled by common runs of words, and the ends grow over
    small differences. ``marks``, one flag for each word of x, is set where the
    words agree.
    """
    marks = np.zeros(len(x), bool) if marks is None else marks
    at_x, at_y = int(p[0]), int(q[0])
    before_x, before_y, same = _grow(x[:at_x][::-1], y[:at_y][::-1], marks[:at_x][::-1])
    first_x, first_y = at_x - before_x, at_y - before_y
    for px, qy in zip(p.tolist(), q.tolist()):
        if px > at_x or qy > at_y:
            skip = max(0, at_x - px, at_y - qy)
            gap_x, gap_y = x[at_x:px], y[at_y:qy]
            if len(gap_x) == len(gap_y) and (gap_x == gap_y).all():
                same += len(gap_x)
                marks[at_x:px] = True
            elif len(gap_x) and len(gap_y):
                blocks = SequenceMatcher(None, gap_x.tolist(), gap_y.tolist(), autojunk=False).get_matching_blocks()
                same += sum(b.size for b in blocks)
                for b in blocks:
                    marks[at_x + b.a:at_x + b.a + b.size] = True
        else:
            skip = max(at_x - px, at_y - qy)
        if skip < size:
            same += size - skip
            marks[px + skip:px + size] = True
            at_x, at_y = px + size, qy + size
    more_x, more_y, more = _grow(x[at_x:], y[at_y:], marks[at_x:])
    return first_x, at_x + more_x, first_y, at_y + more_y, same + more


def stretch(x: np.ndarray, y: np.ndarray, span: tuple[int, int, int, int], marks: np.ndarray,
            most: int) -> tuple[int, int]:
    """Set ``marks`` for words that agree up to ``most`` words before and after
    an aligned span, if as many words lie between in both texts. Returns the
    wider span of x."""
    first_x, past_x, first_y, past_y = span
    before, after = min(most, first_x, first_y), min(most, len(x) - past_x, len(y) - past_y)
    marks[first_x - before:first_x] |= x[first_x - before:first_x] == y[first_y - before:first_y]
    marks[past_x:past_x + after] |= x[past_x:past_x + after] == y[past_y:past_y + after]
    return first_x - before, past_x + after


def longest_agreeing(marks: np.ndarray, share: float) -> tuple[int, int]:
    """The longest span of ``marks`` that starts and ends with a set one and of
    which at least ``share`` is set."""
    height = np.append(0, np.cumsum(marks - share))
    # The lowest point so far only falls, so the first one low enough is found by search.
    first = np.searchsorted(-np.minimum.accumulate(height), -height - 1e-9)
    past = int((np.arange(len(height)) - first).argmax())
    inside = np.flatnonzero(marks[first[past]:past]) + first[past]
    return (int(inside[0]), int(inside[-1]) + 1) if len(inside) else (0, 0)


def _grow(x: np.ndarray, y: np.ndarray, marks: np.ndarray, skip: int = 8, again: int = 4) -> tuple[int, int, int]:
    """How far two sequences agree from their start, and in how many words.
    Up to ``skip`` words may differ wherever ``again`` words agree after them."""
    i = j = same = 0
    while True:
        n = min(len(x) - i, len(y) - j)
        differ = np.flatnonzero(x[i:i + n] != y[j:j + n])
        run = int(differ[0]) if len(differ) else n
        marks[i:i + run] = True
        i, j, same = i + run, j + run, same + run
        a, b = x[i:i + skip + again], y[j:j + skip + again]
        if min(len(a), len(b)) < again:
            return i, j, same
        a, b = (np.lib.stride_tricks.sliding_window_view(part, again) for part in (a, b))
        agree = np.argwhere((a[:, None] == b[None]).all(2))
        if not len(agree):
            return i, j, same
        step = agree[agree.max(1).argmin()]
        if step[0] == step[1]:
            between = x[i:i + step[0]] == y[j:j + step[0]]
            marks[i:i + step[0]] = between
            same += int(between.sum())
        i, j = i + int(step[0]), j + int(step[1])
