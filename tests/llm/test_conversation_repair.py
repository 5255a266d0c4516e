"""Repair of conversations against a plain search over all edits. The turns are made up for the test."""

import heapq
import random
from collections import defaultdict

import pytest

from candlewick.llm import conversation_repair, queries

SCHEMA = "conv_id long, turn long, role string, text string, part string"
INITIALS = {"u": "user", "a": "assistant"}


def plain(turns):
    """Least (cost, letters) and its turns, by trying edits in order of cost."""
    faults, seen = [], set()
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    steps = [(0, "", 0, "", ())]
    done = set()
    while steps:
        cost, letters, at, state, out = heapq.heappop(steps)
        if at == len(turns) and state in ("", "a"):
            return faults, cost, letters, out
        if (at, state) in done:
            continue
        done.add((at, state))
        follow = lambda r: {"": "su", "s": "u", "u": "a", "a": "u"}[state].find(r) >= 0 and r != ""
        for r in "ua":
            if follow(r):
                heapq.heappush(steps, (cost + 5, letters + "I", at, r, (*out, (INITIALS[r], ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(steps, (cost + 2, letters + "D", at + 1, state, out))
            if faults[at] in ("", "truncated"):
                extra = 5 if faults[at] else 0
                if follow(role[:1]):
                    heapq.heappush(steps, (cost + extra, letters + "K", at + 1, role[0], (*out, (role, text))))
                for r in "ua":
                    if follow(r):
                        heapq.heappush(steps, (cost + extra + 1, letters + "R", at + 1, r, (*out, (INITIALS[r], text))))


def conversations(seed, count):
    rng = random.Random(seed)
    rows = []
    for c in range(count):
        for t in range(rng.randint(1, 9)):
            if rng.random() < 0.1:
                continue
            role = rng.choice(["system", "tool", "", " "]) if rng.random() < 0.15 else ("user", "assistant")[t % 2]
            text = rng.choice(["", " \n", "cut off", "same."]) if rng.random() < 0.4 else f"turn {rng.random()}?"
            rows += [(c, t if rng.random() < 0.97 else None, role, text, "x")] * rng.choice([1] * 9 + [2])
    return rows


@pytest.mark.parametrize("part", [2, 4096])
def test_equals_a_plain_search(spark, monkeypatch, part):
    monkeypatch.setattr(conversation_repair, "PART", part)
    rows = conversations(3, 300)
    # Turns of one number have no order of their own, so only conversations without such ties are compared.
    by_id = defaultdict(list)
    for c, t, role, text, _ in rows:
        by_id[c].append((-1 if t is None else t, role, text))
    df = spark.createDataFrame(rows, SCHEMA)
    repairs = conversation_repair.find_repairs(df)
    repaired = defaultdict(list)
    for r in conversation_repair.apply_repairs(df, repairs).orderBy("conversation", "part", "place").collect():
        repaired[r["conversation"]].append((r["role"], r["text"]))
    found = {r["conversation"]: r for r in repairs.collect()}
    assert set(found) == set(by_id)
    compared = 0
    for c, turns in by_id.items():
        turns.sort(key=lambda t: t[0])
        if len({t[0] for t in set(turns)}) < len(set(turns)):
            continue
        faults, cost, letters, out = plain(turns)
        r = found[c]
        numbers = {t[0] for t in turns if t[0] >= 0}
        assert (r["cost"], "".join(p["edits"] for p in r["parts"])) == (cost, letters), turns
        assert tuple(repaired[c]) == out
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        compared += 1
    assert compared > 250


def test_odd_conversations(spark):
    rows = [(None, None, None, None, "p"), (1, 5, "system", "Be brief.", None), (2, 0, "user", "Hi!", None), (2, 1, "assistant", "Hello.", None)]
    out = {r["conv_id"]: r for r in queries.conversation_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(out[c]["cost"], out[c]["audit"]) for c in (None, 1, 2)] == [(2, "D"), (2, "D"), (0, "KK")]
    assert queries.conversation_report(spark.createDataFrame([], SCHEMA)).count() == 0
