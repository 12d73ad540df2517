"""Searches and groups are held against brute force over all pairs."""

import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridflow.llm import neighbours, similar_vectors

ODD = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15),
       (9005, [float("inf")] * 16), (9006, [1.0, 2.0]), (9007, [])]


def made_up(n=700):
    r = np.random.default_rng(1)
    x = r.standard_normal((n, 16)).astype(np.float32)
    x[100:180] = x[99] + 0.15 * r.standard_normal((80, 16))   # a dense group
    x[200:230] = x[50]                                       # equal vectors
    x[300:320] = x[320:340] + 0.1 * r.standard_normal((20, 16))
    return x


def table(spark, x):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + ODD, "vec_id long, embedding array<float>")


def cosines(x):
    u = x.astype(np.float64)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    return u @ u.T


def test_nearest(spark):
    x = made_up()
    got = neighbours.nearest(table(spark, x), F.col("vec_id") % 10 == 0).toPandas().sort_values(["query_id", "rank"])
    s = cosines(x)
    np.fill_diagonal(s, -2)
    hits = 0
    for q, rows in got.groupby("query_id"):
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(rows["score"], s[q, rows["vec_id"]], atol=1e-12) and q not in set(rows["vec_id"])
        hits += len(set(rows["vec_id"]) & set(np.lexsort((np.arange(len(x)), -s[q].round(12)))[:5]))
    assert got.query_id.nunique() == 70 and hits / 350 > 0.95
    few = neighbours.nearest(table(spark, x[:3]), F.col("vec_id") == 0).toPandas()
    assert sorted(few.vec_id) == [1, 2]
    assert neighbours.nearest(table(spark, x[:0]), F.col("vec_id") == 0).count() == 0


def test_a_comparison_holds_one_shard_and_one_block_of_queries(spark, monkeypatch):
    rows = table(spark, made_up()).where("vec_id < 700").selectExpr("vec_id AS id", "embedding AS vector")
    whole = neighbours.nearest(table(spark, made_up()), F.col("vec_id") % 2 == 0).toPandas()
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    index, asked = neighbours._groups(rows, rows.where("id % 2 = 0"))
    for side, copies, most in ((index, 7, 200), (asked, 7, 100)):
        assert side.groupBy("id").count().where(f"count != {copies}").isEmpty()
        assert side.groupBy("shard", "block").count().agg(F.max("count")).first()[0] <= most
    parts = neighbours.nearest(table(spark, made_up()), F.col("vec_id") % 2 == 0).toPandas()
    assert len(parts) == len(whole) == 1750 and len(parts.merge(whole, on=["query_id", "vec_id"])) > 0.95 * 1750


def groups_match(spark, x):
    got = similar_vectors.linked_vectors(table(spark, x)).toPandas().set_index("vec_id").sort_index()
    linked = cosines(x) >= 0.9
    np.fill_diagonal(linked, False)
    reach = np.arange(len(x))
    while True:
        nearer = np.minimum(reach, np.where(linked, reach, len(x)).min(axis=1))
        if (nearer == reach).all():
            break
        reach = nearer
    own = got.loc[:len(x) - 1]
    assert (own.n_links.to_numpy() == linked.sum(axis=1)).all()
    assert (own.component_id.to_numpy() == reach).all() and (own.kept == (own.index == own.component_id)).all()
    odd = got.loc[9001:]
    assert len(odd) == len(ODD) and (odd.n_links == 0).all() and odd.kept.all()
    return own


def test_groups(spark):
    groups_match(spark, made_up())


def test_dense_groups_with_links_between_them(spark):
    r = np.random.default_rng(2)
    a, b = np.linalg.qr(r.standard_normal((16, 2)))[0].T
    x = np.repeat([a, 0.93 * a + 0.3676 * b], 20, axis=0) + 0.015 * r.standard_normal((40, 16))
    s = cosines(x)
    assert s[:20, :20].min() > 0.98 and 0.9 < s[:20, 20:].min() and s[:20, 20:].max() < 0.96
    assert (groups_match(spark, x.astype(np.float32)).component_id == 0).all()


def test_rare_pairs_in_a_larger_table(spark, tmp_path):
    r = np.random.default_rng(3)
    x = r.standard_normal((20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = r.standard_normal((200, 64))
    aside -= (aside * x[:200]).sum(axis=1, keepdims=True) * x[:200]
    x[-200:] = 0.905 * x[:200] + np.sqrt(1 - 0.905**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    pd.DataFrame({"vec_id": range(len(x)), "embedding": list(x)}).to_parquet(tmp_path / "vectors.parquet")
    got = similar_vectors.linked_vectors(spark.read.parquet(str(tmp_path / "vectors.parquet"))).where("n_links > 0").toPandas()
    assert len(got) == 400 and (got.component_id == got.vec_id % 19_800).all()


def test_orders_grow_with_the_table():
    for bits in (6, 10, 14, 24):
        meet = similar_vectors.TOGETHER * (1 - np.arccos(0.9) / np.pi) ** bits
        assert (1 - meet) ** similar_vectors._orders(bits, 0.9) <= 0.01


def test_links_of_large_blocks_are_counted_in_little_memory(spark):
    r = np.random.default_rng(4)
    x = r.standard_normal((6000, 4))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    copies, first = r.integers(1, 4, len(x)), r.random(len(x)) < 0.5
    tracemalloc.start()
    across = similar_vectors._links_of(x, copies, first, 0.9)
    within = similar_vectors._links_of(x, copies, first | True, 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32e6
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    assert (within == linked @ copies).all() and (across == (linked & (first[:, None] != first)) @ copies).all()
    sizes = spark.createDataFrame([(n,) for n in (1, 2000, 320_000, 50_000_000)], "n long")
    assert all(n / blocks <= similar_vectors.MOST_ROWS for n, blocks in sizes.select("n", similar_vectors._blocks(F.col("n"))).collect())
