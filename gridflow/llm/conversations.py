"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation may open with one system turn; then user and assistant take
turns until an assistant ends it.  Turns can be kept, given another role, deleted, or
put in empty, each at a cost, and the cheapest way is searched for depth first with an
explicit stack.  Edits are tried in the order of their letters, so of equally cheap
ways the first one found is the least by its letters.  Three things cut the search: a
lower bound on what the remaining turns cost, from turns taken without regard to how a
conversation opens; the best way found so far; and a table of the least cost at which
every point (turn, role before it) has been reached.  The search ends when nothing
cheaper can be left.

Defined results: a null role or text counts as one space; turns without a number come
first, and turns with one number are ordered by role and text; other columns are left
out; an empty table gives an empty result.  A conversation is repaired in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# What came before: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
LEGAL = {"su", "ua", "au"}
SPACE = "\x20\t\n\x0b\x0c\r"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every (role, text), or an empty string."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def _bounds(initials: list[str], found: list[str]) -> list[tuple[int, int]]:
    """For every turn the least cost of it and all later ones where a user, and
    where an assistant, is due, if no system turn can be kept."""
    user, assistant = 0, INSERT
    out = [(user, assistant)]
    for initial, fault in zip(reversed(initials), reversed(found)):
        a, b = user + DELETE, assistant + DELETE
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault else 0
            a = min(a, extra + assistant + (initial != "u") * REROLE)
            b = min(b, extra + user + (initial != "a") * REROLE)
        user, assistant = min(a, b + INSERT), min(b, a + INSERT)
        out.append((user, assistant))
    return out[::-1]


def _edits(initial: str, fault: str, before: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, role after it) of every edit that fits, by letter."""
    due = ASSISTANT if before == USER else USER
    yield "D", DELETE, before
    yield "I", INSERT, due
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        if initial == "ua"[due == ASSISTANT]:
            yield "K", extra, due
        elif initial == "s" and before == START:
            yield "K", extra, SYSTEM
        yield "R", extra + REROLE, due


def cheapest(initials: list[str], found: list[str]) -> tuple[int, str]:
    """The least cost of a repair and its edits, K, R, D or I each."""
    n = len(initials)
    bounds = _bounds(initials, found)

    def left(at: int, before: int) -> int:
        # a system turn that is kept saves no more than its deletion
        return max(bounds[at][0] - DELETE, 0) if before == START else bounds[at][before == USER]

    def steps(at: int, before: int) -> list[tuple[str, int, int, int]]:
        if at == n:
            return [("I", INSERT, n, ASSISTANT if before == USER else USER)]
        return [(e, cost, at + (e != "I"), after) for e, cost, after in _edits(initials[at], found[at], before)]

    # A first way that always takes the most promising edit sets the limit.
    at, before, limit = 0, START, 0
    while at < n or before in (SYSTEM, USER):
        _, cost, at, before = min(steps(at, before), key=lambda s: (s[1] + left(s[2], s[3]), -s[2]))
        limit += cost
    limit += 1

    best = ""
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, 0, START, 0, "")]
    while stack:
        at, cost, before, depth, edit = stack.pop()
        if cost + left(at, before) >= limit or cost >= reached.get((at, before), limit):
            continue
        reached[at, before] = cost
        path[max(depth - 1, 0):] = [edit]
        if at == n and before in (START, ASSISTANT):
            limit, best = cost, "".join(path)
            continue
        stack += [(to, cost + more, after, depth + 1, e) for e, more, to, after in reversed(steps(at, before))]
    return limit, best


def apply(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after their edits."""
    rest, out = iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit in "IR":
            role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit != "D":
            out.append((role, text))
    return out


def repair(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its key, ``gaps`` in its turn numbers, the number of
    ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours,
    the ``cost`` of the repair, its edits as ``audit`` and the repaired ``turns``."""
    spoken = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    whole = turns.select(F.col(key).alias("key"), "turn", *spoken).groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"),
    ).select("key", "gaps", "turns.role", "turns.text")
    spoken_type = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([
        T.StructField(key, whole.schema["key"].dataType), *[T.StructField(c, T.LongType()) for c in counts],
        T.StructField("audit", T.StringType()), T.StructField("turns", spoken_type),
    ])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for r in frame.itertuples(index=False):
                own = list(zip(r.role, r.text))
                found = faults(own)
                initials = [role[:1] for role, _ in own]
                cost, audit = cheapest(initials, found)
                illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
                mended = [{"role": role, "text": text} for role, text in apply(own, audit)]
                rows.append((r.gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, mended))
            out = pd.DataFrame(rows, columns=schema.names[1:])
            out.insert(0, key, frame["key"])
            yield out

    return whole.mapInPandas(run, schema)
