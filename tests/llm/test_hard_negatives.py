"""Mined negatives are held against all scores."""

import math
import random

from pyspark.sql import functions as F

from gridflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def brute(rows, every):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in usable.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting, 1)}
    return out


def test_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 0.12) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(600):
        c = draw.randrange(4)
        # single precision, as the table holds it; coarse values make ties
        v = [round((x + draw.gauss(0, 0.08)) * 64) / 64 for x in centres[c]]
        rows.append((i, v, c if draw.random() < 0.8 else draw.randrange(4), 0))
    rows[10] = (10, None, 1, 0)
    rows[20] = (20, [None] * 20, 1, 0)
    rows[30] = (30, [float("nan")] * 20, 1, 0)
    rows[40] = (40, rows[40][1], None, 0)
    rows[50] = (50, [0.5, 0.25], 1, 0)
    rows[51] = (51, [0.5, 0.5], 1, 0)
    rows[52] = (52, [0.5, 0.125], 2, 0)
    rows[60] = (60, [], 1, 0)
    rows[61] = (61, rows[70][1], 3, 0)
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute(rows, 10)
    assert len(want) > 300 and {tuple(r) for r in got.collect()} == want
    doubled = hard_negatives.mine(table.union(table), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, doubled.collect())) == sorted(want)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
