"""Repairs of made-up conversations against a plain search over all edits."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from functools import lru_cache
from hashlib import sha256

from quadrant.llm import conversation_repair
from quadrant.llm.conversation_repair import repair_conversations, repair_report

BLANKS = " \t\n\v\f\r"
SOUND = re.compile("(s?(ua)+)?")


def faults(rows: list[tuple[str, str]]) -> list[str | None]:
    found, seen = [], set()
    for role, text in rows:
        end = text.rstrip(BLANKS)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen
                     else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def plain_repair(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest edits by a search from the end, whole strings compared."""
    found = faults(rows)

    @lru_cache(None)
    def best(k: int, last: str, inserts: int):
        """Cost, letters and messages from row ``k`` on, after the role ``last``."""
        ways = [(0, "", ())] if k == len(rows) and last in ("", "a") else []

        def follow(cost, letter, role, text, way):
            ways.append((cost + way[0], letter + way[1], ((role, text),) * (role is not None) + way[2]))

        def fits(initial):
            return last + initial in ("s", "u", "su", "ua", "au")

        if inserts < 2:
            for role in ("user", "assistant"):
                if fits(role[0]) and (way := best(k, role[0], inserts + 1)):
                    follow(2, "I", role, "", way)
        if k < len(rows):
            role, text = rows[k]
            if way := best(k + 1, last, 0):
                follow(3, "D", None, None, way)
            if found[k] not in ("blank", "duplicate"):
                extra = found[k] == "truncated"
                if role[:1] and fits(role[0]) and (way := best(k + 1, role[0], 0)):
                    follow(extra, "K", role, text, way)
                for other in ("user", "assistant"):
                    if fits(other[0]) and (way := best(k + 1, other[0], 0)):
                        follow(2 + extra, "R", other, text, way)
        return min(ways, default=None)

    return best(0, "", 0)


def table(spark, conversations: dict):
    rows = [(key, turn, role, text) for key, messages in conversations.items() for turn, role, text in messages]
    random.shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)


def made_up(n: int) -> dict:
    random.seed(12)
    texts = ["Yes.", "No!", "Why?", "cut", " ", "", "So. ", "dots...", "a,", *(f"Text {k}." for k in range(20))]
    conversations = {}
    for key in range(n):
        turns = sorted(random.choices(range(12), k=random.randint(1, 9)))
        conversations[key] = [(turn, random.choice(("user", "assistant", "user", "assistant", "system", "tool")),
                               random.choice(texts)) for turn in turns]
    return conversations


def check(rows, conversations):
    assert len(rows) == len(conversations)
    for row in rows:
        messages = sorted(conversations[row.conv_id], key=lambda m: (m[0] is not None, m[0] or 0, m[1] or "", m[2] or ""))
        messages = [(turn, role or "", text or "") for turn, role, text in messages]
        plain = [(role, text) for _, role, text in messages]
        cost, audit, repaired = plain_repair(plain)
        assert SOUND.fullmatch("".join(role[0] for role, _ in repaired))
        turns = {turn for turn, *_ in messages if turn is not None}
        count = Counter(faults(plain))
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(plain, plain[1:])]
        assert row.asDict() == {
            "conv_id": row.conv_id, "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            "blank": count["blank"], "duplicate": count["duplicate"], "truncated": count["truncated"],
            "illegal": sum(pair not in ("su", "ua", "au") for pair in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()}


def test_repairs_equal_a_plain_search(spark):
    conversations = made_up(600)
    check(repair_report(table(spark, conversations)).collect(), conversations)


def test_repairs_given_out_in_parts_are_the_same(spark, monkeypatch):
    """Long conversations are settled in blocks. Small blocks show the seams."""
    conversations = made_up(150)
    rows = defaultdict(list)
    for key, messages in conversations.items():
        for turn, role, text in sorted(messages):
            rows[key].append((role, text))
    for key, messages in rows.items():
        whole = conversation_repair.Conversation(key)
        monkeypatch.setattr(conversation_repair, "BLOCK", 1)
        parts = conversation_repair.Conversation(key)
        done, seen = [], set()
        for k, (role, text) in enumerate(messages):
            for some in (whole, parts):
                some.add(k, role, text, (role, text) in seen)
            seen.add((role, text))
            done += parts.settle()
        assert done + parts.settle(last=True) == whole.settle(last=True)


def test_long_conversations(spark):
    alternating = [(k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(3000)]
    copies = [(k, "user", "Again.") for k in range(1, 3000)]
    rows = {row.conv_id: row for row in repair_report(table(spark, {1: alternating, 2: copies})).collect()}
    assert rows[1].audit == "K" * 3000 and rows[1].cost == 0
    # Adding an answer costs less than deleting the only turn, and D comes before I.
    assert rows[2].audit == "K" + "D" * 2998 + "I" and rows[2].cost == 2 + 3 * 2998
    assert rows[2].duplicate == 2998


def test_odd_rows(spark):
    conversations = {None: [(None, None, None), (None, "user", "Hi."), (3, "assistant", "Hi.")],
                     7: [(None, "user", None)] * 3, 8: [(1, "user", "Same."), (1, "user", "Same.")]}
    messages = table(spark, conversations)
    check(repair_report(messages).collect(), conversations)
    assert repair_report(messages.limit(0)).count() == 0
    steps = repair_conversations(messages).where("conv_id = 8").orderBy("step").collect()
    assert [(s.step, s.edit, s.role, s.text, s.turn, s.fault) for s in steps] == [
        (0, "K", "user", "Same.", 1, None), (1, "D", "user", "Same.", 1, "duplicate"),
        (2, "I", "assistant", "", None, None)]
