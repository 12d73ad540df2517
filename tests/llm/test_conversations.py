"""Repairs are held against a search through all costs and edits."""

import heapq
import random
import re

from gridflow.llm import conversations as conv


def brute(initials, found):
    """The least (cost, edits) by Dijkstra's method over whole edit strings."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (at, roles[-1:])
        if state in done:
            continue
        done.add(state)
        more = []
        if at < len(initials):
            more.append((2, "D", 1, roles))
            if found[at] in ("", "truncated"):
                extra = 5 if found[at] else 0
                more.append((extra, "K", 1, roles + (initials[at] or "?")))
                more += [(extra + 1, "R", 1, roles + r) for r in "ua"]
        more += [(5, "I", 0, roles + r) for r in "ua"]
        for c, e, step, r in more:
            if re.fullmatch("(s?(ua)*u?)?", r):
                heapq.heappush(heap, (cost + c, edits + e, at + step, r))


def test_cheapest_repair_matches_exhaustive_search():
    draw = random.Random(1)
    for _ in range(3000):
        n = draw.randint(0, 9)
        initials = draw.choices(["u", "a", "s", "t", " ", ""], [9, 9, 3, 1, 1, 1], k=n)
        found = draw.choices(["", "blank", "duplicate", "truncated"], [12, 1, 1, 2], k=n)
        assert conv.cheapest(initials, found) == brute(initials, found), (initials, found)


def test_long_conversations_are_searched_quickly():
    draw = random.Random(2)
    for _ in range(5):
        initials = draw.choices("uas", [5, 5, 1], k=20_000)
        found = draw.choices(["", "blank", "truncated"], [8, 1, 1], k=20_000)
        cost, edits = conv.cheapest(initials, found)
        assert len(edits) - edits.count("I") == 20_000 and 0 < cost < 40_000


def test_repaired_rows(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello!"),
        (2, None, None, None), (2, 7, "user", "cut off in the"), (3, 0, "user", "One?"), (3, 1, "user", "Two?"),
        (None, None, "assistant", "Alone.\n"),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: r for r in conv.repair(turns).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (2, 0, 1, 0, 1, 2, "KKDK")
    assert [tuple(t) for t in first.turns] == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")]
    assert (got[2].gaps, got[2].blank, got[2].truncated, got[2].audit, got[2].turns) == (0, 1, 1, "DD", [])
    assert (got[3].cost, got[3].audit, [tuple(t) for t in got[3].turns]) == (1, "KR", [("user", "One?"), ("assistant", "Two?")])
    assert (got[None].gaps, got[None].cost, got[None].audit) == (0, 2, "D")
    assert conv.repair(turns.limit(0)).count() == 0
