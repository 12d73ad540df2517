"""Groups are held against a brute-force comparison of all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from gridflow.llm import near_dedup
from gridflow.llm.graph import components


def shingles(text, n=3):
    words = [w for w in (text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    n = min(n, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def brute_force(rows, percent=85):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                group[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), key), key)
    return {(key, len(s), least[root(i)]) for i, ((key, _), s) in enumerate(zip(rows, sets))}


def made_up():
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [r.choices(vocabulary, k=r.choice([1, 2, 3, 5, 40, 120])) for _ in range(60)]
    for _ in range(240):  # copies of copies, from one changed word to many
        words = list(r.choice(texts[:5] + texts[60:]))
        for _ in range(r.choice([0, 1, 1, 2, 4, 9])):
            words[r.randrange(len(words))] = r.choice(vocabulary)
        texts.append(words)
    rows = [(1000 - i, " ".join(t)) for i, t in enumerate(texts)]
    return rows + [(5000, ""), (5001, None), (5002, " \n "), (5003, "É x ß"), (5004, "é x ß"), (5005, "W1 W2\tw3"), (5006, "w1 w2 w3"), (5007, "z " * 90_000)]


def test_groups_match_brute_force(spark, documents):
    rows = made_up()
    got = near_dedup.document_groups(spark, documents(rows + [rows[3]])).toPandas()
    assert len(got) == len(rows) + 1
    assert set(got[["doc_id", "n_shingles", "component_id"]].itertuples(index=False, name=None)) == brute_force(rows)
    assert (got.kept == (got.doc_id == got.component_id)).all()


def test_repeated_and_missing_keys(spark, documents):
    folder = documents([(None, "a b c d"), (None, "x y"), (4, "a b c d"), (4, "other words here now"), (9, "other words here now"), (None, None)])
    got = [tuple(r) for r in near_dedup.document_groups(spark, folder).select("doc_id", "component_id").collect()]
    assert sorted(got, key=str) == sorted([(None, 4), (None, None), (4, 4), (4, 4), (9, 4), (None, None)], key=str)
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string, node long")).count() == 0


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (7, 7)]
    got = dict(components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(61)}, 90: 90, 95: 90, 100: 90}


def test_sketches_rule_out_no_link(spark):
    """Pairs at the very threshold, of short sets and of sets larger than a sample."""
    r, rows = np.random.default_rng(5), []
    for shared, more_a, more_b in [(85, 15, 0), (850, 75, 75), (136, 12, 12), (8500, 1500, 0), (17000, 1500, 1500), (510, 90, 0)] * 40:
        h = r.integers(0, 1 << 63, shared + more_a + more_b, np.uint64)
        a, b = np.sort(h[:shared + more_a]), np.sort(np.concatenate([h[:shared], h[shared + more_a:]]))
        odd = int(np.bitwise_count((near_dedup.odd_sketch(a) ^ near_dedup.odd_sketch(b)).view(np.uint64)).sum())
        rows.append((len(a), len(b), odd))
    pairs = spark.createDataFrame(rows, "a long, b long, odd long")
    limit = near_dedup.most_odd_bits(pairs.a, pairs.b, 0.85)
    assert pairs.where(F.coalesce(pairs.odd > limit, F.lit(True))).count() == 0
    assert pairs.where((pairs.a == pairs.b) & (limit > 160)).count() == 0  # unrelated sketches differ in 256
    assert pairs.where(limit > near_dedup.reach(pairs.a, 0.85) + near_dedup.reach(pairs.b, 0.85)).count() == 0
