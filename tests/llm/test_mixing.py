"""Targets are held against the sharing done step by step in Python."""

import pytest

from gridflow.llm import mixing


def shared(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share all words by weight, again and again, until no target is too high."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        level = (total - sum(full.values())) / sum(weight[s] for s in rest) if rest else 0
        above = [s for s in rest if weight[s] * level > most * sizes[s]]
        if not above:
            return full | {s: weight[s] * level for s in rest}
        full |= {s: most * sizes[s] for s in above}


def test_sources_near_their_targets(spark, documents):
    names = ["a", "b", "c", "d", None]
    counts = [20, 3000, 900, 40, 200]
    rows = [(i * 10 + k, "w " * (1 + i % 40), None, s) for k, (s, n) in enumerate(zip(names, counts)) for i in range(n)]
    rows += [(None, None, None, "a"), (7, "", None, "b"), (7, "x y", None, "b"), (7, "x y", None, "b")]
    folder = documents(rows)
    got = mixing.mixture(spark, folder).toPandas()
    assert len(got) == len(rows)
    assert (got.taken <= 3 * got["size"]).all() and (got.taken % got["size"].clip(lower=1) == 0).all()
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[3] == s) for s in names}
    for s, target in shared(sizes).items():
        own = got[got.source.isna()] if s is None else got[got.source == s]
        assert own.target.iloc[0] == pytest.approx(target)
        assert own.source_size.iloc[0] == sizes[s] == own["size"].sum()
        assert abs(own.taken.sum() - target) <= 60 + 0.01 * target, s
    again = mixing.mixture(spark, folder).toPandas()
    order = ["doc_id", "size", "taken"]
    assert got.sort_values(order)[order].reset_index(drop=True).equals(again.sort_values(order)[order].reset_index(drop=True))


def test_a_large_document_leaves_its_words_to_nobody(spark, documents):
    rows = [(0, "w " * 1000, None, "a"), *((i, "w", None, "b") for i in range(1, 1001))]
    got = mixing.mixture(spark, documents(rows)).toPandas().groupby("source")
    assert got.taken.sum().to_dict() == {"a": 1000, "b": round(2000 * 2 / 7)}


def test_every_document_against_a_queue_in_python(spark):
    sizes = [("a", 1 + i % 7 * 30) for i in range(50)] + [("b", 1 + i % 90) for i in range(400)] + [(None, 900), (None, 40), (None, 2000)]
    rows = [(s, n, (i * 0.6180339887) % 1, 1) for i, (s, n) in enumerate(sizes)]
    sized = spark.createDataFrame(rows, "source string, size long, place double, of int")
    got = {r.place: r.times for r in mixing.take(sized, mixing.plan_mix(sized)).collect()}
    targets = shared({s: sum(n for o, n in sizes if o == s) for s in ("a", "b", None)})
    for source, target in targets.items():
        sent, times = 0, dict.fromkeys([r[2] for r in rows if r[0] == source], 0)
        for _, size, place, _ in sorted((r for r in rows if r[0] == source), key=lambda r: r[2]) * 3:
            if sent + size / 2 < target or sent + size <= target:
                times[place] += 1
            sent += size
        assert {p: got[p] for p in times} == times, source


def test_empty_and_wordless(spark, documents, tmp_path):
    assert mixing.mixture(spark, documents([(1, None), (2, " ")])).toPandas().taken.tolist() == [0, 0]
    empty = spark.createDataFrame([], "source string, size long, place double")
    assert mixing.plan_mix(empty).count() == 0
