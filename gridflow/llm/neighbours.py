"""Nearest neighbours by cosine, through low-dimensional stable projections.

Unit vectors are projected to a few dimensions by a Gaussian matrix.  Every shard
of the rows holds a kd-tree over its projected points.  A query compares the original
vectors of the leaves nearest to it by projected distance.  Since the squared ratio of
projected to true distance follows a chi-square distribution, it can then pass over
leaves whose vectors are unlikely to be nearer than the worst neighbour found.  All
queries that need a leaf visit it together.  The best of all shards are merged.

Defined results: vectors that are null, zero, hold null or non-finite components
or have an uncommon length take no part; ties go to the smaller id; where fewer
candidates exist, all are returned; a row is never its own neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.llm.vectors import matrix, unit, usable
from gridflow.sources.tables import read_table

DIMENSIONS = 8
SHARD_ROWS = 16384
BLOCK_QUERIES = 16384
LEAF = 128
# Queries compared with a leaf at once, and the leaves each visits before it judges the others.
TOGETHER = 256
FIRST_LEAVES = 8
# Chance that the stopping test passes over a nearer vector.
MISS = 0.01


def chi_square(x: np.ndarray | float, dimensions: int = DIMENSIONS) -> np.ndarray | float:
    """The chi-square distribution function for an even number of dimensions."""
    half = np.minimum(np.asarray(x) / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))


# Squared ratio of projected to true distance that is passed by no more than that chance.
REACH = next(x for x in np.arange(0, 100, 0.01) if chi_square(x) >= 1 - MISS)


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of a kd-tree's leaves: halves at the median of the widest axis."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        own = points[rows]
        order = np.argsort(own[:, np.ptp(own, axis=0).argmax()], kind="stable")
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, id, cosine) of each query's k nearest rows among x."""
    plane = np.random.default_rng(3).standard_normal((x.shape[1], DIMENSIONS))
    ux, uq = unit(x), unit(q)
    tree = leaves(ux @ plane)
    order = np.concatenate(tree)
    starts = np.cumsum([0, *map(len, tree)])
    ids, x, ux = ids[order], x[order], ux[order]
    points = ux @ plane
    low = np.array([points[a:b].min(axis=0) for a, b in zip(starts, starts[1:])])
    high = np.array([points[a:b].max(axis=0) for a, b in zip(starts, starts[1:])])
    norms = np.sqrt((x * x).sum(axis=1))
    for at in range(0, len(uq), TOGETHER):
        own = uq[at:at + TOGETHER]
        p = (own @ plane)[:, None]
        far = (np.maximum(np.maximum(low - p, p - high), 0) ** 2).sum(axis=2)
        itself = query_ids[at:at + TOGETHER, None] == ids
        scores = np.full(itself.shape, -2.0)

        def visit(wanted: np.ndarray) -> np.ndarray:
            """Compare queries with the leaves they want; the k-th best score so far."""
            for leaf in np.flatnonzero(wanted.any(axis=0)):
                asking, rows = np.flatnonzero(wanted[:, leaf]), slice(starts[leaf], starts[leaf + 1])
                scores[asking, rows] = own[asking] @ ux[rows].T
            scores[itself] = -2.0
            return np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -2.0)

        first = np.zeros(far.shape, bool)
        np.put_along_axis(first, np.argsort(far, axis=1, kind="stable")[:, :FIRST_LEAVES], True, axis=1)
        worst = np.minimum(2 - 2 * visit(first), 4.0)
        kth = visit(~first & (far < REACH * np.maximum(worst, 1e-12)[:, None]))
        # exact scores for all that may be among the best, summed alike for every row
        for i, least in enumerate(np.maximum(kth - 1e-9, -1.5), at):
            best = np.flatnonzero(scores[i - at] >= least)
            exact = (x[best] * q[i]).sum(axis=1) / (norms[best] * np.sqrt((q[i] * q[i]).sum()))
            for j in np.lexsort((ids[best], -exact))[:k]:
                yield int(query_ids[i]), int(ids[best[j]]), float(exact[j])


def _groups(rows: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables (``id``, ``vector``) by the ``shard`` and ``block`` that are compared.

    Every row lies in one shard and meets all blocks of queries, so a comparison
    holds a shard and a block, however large the tables are."""
    shards = max(1, rows.count() // SHARD_ROWS)
    blocks = max(1, queries.count() // BLOCK_QUERIES)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return (rows.select("id", "vector", own(shards).alias("shard"), every(blocks).alias("block")),
            queries.select("id", "vector", every(shards).alias("shard"), own(blocks).alias("block")))


def nearest(table: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of the k
    nearest rows of every query.  ``is_query`` is a condition on the key."""
    rows, queries = (usable(t, key, vector).where("id IS NOT NULL") for t in (table, table.where(is_query)))
    index, asked = (t.groupBy("shard", "block") for t in _groups(rows, queries))

    def run(near: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(near) and len(q):
            found = search(near["id"].to_numpy(np.int64), matrix(near["vector"]), q["id"].to_numpy(np.int64), matrix(q["vector"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        index.cogroup(asked).applyInPandas(run, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
