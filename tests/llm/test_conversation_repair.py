"""Conversation repair against a search over all edits, on conversations made up for the test."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from cellpress.llm import conversation_repair as repair
from cellpress.llm.conversation_repair import BLANK, DUPLICATE, FINE, TRUNCATED, Costs


def cheapest(turns, costs):
    """Dijkstra's search over all ways to edit ``(role, fault)`` turns: cost, letters and roles of the least one."""
    heap, legal, seen = [(0, "", "", 0)], re.compile("(s?(ua)+)?"), set()
    while heap:
        cost, audit, roles, at = heapq.heappop(heap)
        if at == len(turns) and legal.fullmatch(roles):
            return cost, audit
        if (at, roles[-1:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-1:]))
        for role in "ua":
            heapq.heappush(heap, (cost + costs.insert, audit + "I", roles + role, at))
        if at == len(turns):
            continue
        role, fault = turns[at]
        heapq.heappush(heap, (cost + costs.delete, audit + "D", roles, at + 1))
        if fault not in (BLANK, DUPLICATE):
            stays = costs.truncated if fault == TRUNCATED else 0
            heapq.heappush(heap, (cost + stays, audit + "K", roles + role, at + 1))
            for new in "ua":
                heapq.heappush(heap, (cost + stays + costs.rerole, audit + "R", roles + new, at + 1))


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=2, delete=4, insert=1, truncated=1), Costs(rerole=3, delete=3, insert=3, truncated=0)])
@pytest.mark.parametrize("block", [2, 128])
def test_edits_are_the_first_of_the_cheapest(monkeypatch, costs, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    draw = random.Random(7)
    for _ in range(150):
        turns = [(draw.choice("ssuuuaaa?"), draw.choice([FINE] * 5 + [BLANK, DUPLICATE, TRUNCATED])) for _ in range(draw.randrange(7))]
        cost, edits = repair.cheapest_edits("".join(repair.turn_code(r, f) for r, f in turns), costs)
        found = cheapest(turns, costs)
        if turns:
            assert (cost, "".join(map("".join, edits)).upper()) == found, turns


def plain_repair(rows):
    """Report and repaired lines of one conversation's ``(turn, role, text)`` in order, word for word as documented."""
    seen, turns = set(), []
    for _, role, text in rows:
        role, text = (" " if x is None else x for x in (role, text))
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = BLANK if not end else DUPLICATE if (role, text) in seen else FINE if end[-1] in ".!?" else TRUNCATED
        seen.add((role, text))
        turns.append((role[:1] or "?", fault))
    cost, audit = cheapest([(r if r in "sua" else "?", f) for r, f in turns], Costs())
    numbers = [t for t, _, _ in rows if t is not None]
    faults = [f for _, f in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, cost, audit)


def test_conversations_with_odd_turns(spark):
    # Made-up chat turns; no two different ones of a conversation have the same number.
    draw, rows = random.Random(3), []
    for conv in [*range(40), None]:
        for turn in sorted(draw.sample(range(0, 30_000, 3000), draw.randrange(1, 7))):
            row = (conv, turn, draw.choice(["user", "assistant", "system", "tool", "", None]), draw.choice(["Yes.", "No!", "What", " ", "", None, "Fine. \n", "é?"]))
            rows += [row] * draw.choice([1, 1, 1, 2, 3])
    rows += [(77, None, "user", "Hello."), (78, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as stretch", "'x' as conv", "0 as place").repartition(4)
    report, repaired = repair.repair_conversations(df)
    groups = {}
    for conv, *row in rows:
        groups.setdefault(conv, []).append(tuple(row))
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {c: plain_repair(g) for c, g in groups.items()}
    # Every repaired conversation has the roles that it may have, and its edits leave the texts alone.
    kept = {}
    for r in repaired.orderBy("place").collect():
        kept.setdefault(r.conv_id, []).append(r)
    assert all(re.fullmatch("s?(ua)+", "".join(r.role[0] for r in k)) for k in kept.values())
    for conv, k in kept.items():
        texts = {(t, x) for t, _, x in groups[conv]}
        assert all((r.turn, r.text) in texts for r in k) and [r.turn for r in k] == sorted(r.turn for r in k)


def test_a_long_conversation_is_repaired_in_stretches(spark):
    # Made-up chat turns: two speakers, and a turn that is missing now and then.
    turns = [(i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(20_000) if i % 1000]
    df = spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn long, role string, text string")
    report, repaired = repair.repair_conversations(df)
    row = report.first()
    assert (row.gaps, row.illegal) == (19, 19) and len(row.audit) == len(turns)
    # Each missing user turn costs the deletion of a neighbour, or all roles up to the next one would change.
    assert row.cost == 2 * row.audit.count("D") + row.audit.count("R") == 40
    roles = "".join(r.role[0] for r in repaired.orderBy("place").collect())
    assert re.fullmatch("(ua)+", roles) and len(roles) == 19_980 - row.audit.count("D")


def test_no_conversations(spark):
    report, repaired = repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 == repaired.count() == repair.repaired_digests(repaired).count()
