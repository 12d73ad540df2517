"""Hard negatives: rows of another label that score just below an anchor's positives.

Rows are dealt into shards of bounded size, which keep their vectors by dimension.
A shard is scanned for an anchor one dimension after another, those in which the
anchor is largest first.  What the unread dimensions can still add to a score lies
between bounds from the least and greatest value of each; rows whose score can no
longer fall into a wanted window, or among its best, leave the bitmap of candidates.
The first scan finds every anchor's positives, the second one the negatives in the
window below each positive's score.  Anchors are a stated part of the rows and travel
in blocks, so no side has to fit one task.

Vectors are compared by their inner product, in integers, after scaling and rounding
down, so scores are exact and ties are real.

Defined results: rows with a null label or key, or with a null, empty or non-finite
vector take no part, nor do those with a scaled component of 2**27 or more; vectors
of different lengths are not compared; of rows with one key only the least by label
and vector counts; ties go to the smaller key; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.config import ensure_checkpoint_dir

SHARD_ROWS = 16_384
BLOCK_ANCHORS = 256
# Dimensions read between two looks at the bitmap.
STRIDE = 8


class Shard:
    """Rows with their vectors by dimension, and the range of every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.low, self.high = columns.min(axis=1), columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[float, float]], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every window (least, most) its number, and ids and scores of the k
        best of ``rows`` that score within it."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.array([anchor * self.low, anchor * self.high])[:, order]
        rest = lambda x: np.append(np.cumsum(x[::-1])[::-1], 0)
        least, most = rest(ends.min(axis=0)), rest(ends.max(axis=0))
        scores = np.zeros(len(rows), np.int64)
        for read in range(0, len(order), STRIDE):
            for d in order[read:read + STRIDE]:
                scores += anchor[d] * self.columns[d][rows]
            at = min(read + STRIDE, len(order))
            low, high = scores + least[at], scores + most[at]
            alive = np.zeros(len(rows), bool)
            for floor, ceiling in windows:
                possible = (high >= floor) & (low <= ceiling)
                certain = low[(low >= floor) & (high <= ceiling)]
                if len(certain) > k:
                    possible &= high >= np.partition(certain, -k)[-k]
                alive |= possible
            rows, scores = rows[alive], scores[alive]
        for n, (floor, ceiling) in enumerate(windows):
            own = np.flatnonzero((scores >= floor) & (scores <= ceiling))
            best = own[np.lexsort((self.ids[rows[own]], -scores[own]))[:k]]
            yield n, self.ids[rows[best]], scores[best]


def _vectors(table: DataFrame, scale: int, key: str, label: str, vector: str) -> DataFrame:
    """``id``, ``label``, ``length`` and the scaled ``vector`` of rows that take part."""
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.when(F.abs(x * scale) < 2**27, F.floor(x * scale).cast("int")))
    rows = table.select(F.col(key).alias("id"), F.col(label).cast("string").alias("label"), scaled.alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())).withColumn("length", F.size("vector"))


def _pack(frame: pd.DataFrame) -> pd.DataFrame:
    """One row with all of a shard, one row for each key."""
    frame = frame.assign(order=frame["vector"].map(tuple)).sort_values(["id", "label", "order"]).drop_duplicates("id")
    columns = np.ascontiguousarray(np.stack(frame["vector"].to_numpy()).astype("<i4").T)
    return pd.DataFrame({"shard": frame["shard"].iloc[:1], "length": frame["length"].iloc[:1], "ids": [frame["id"].to_numpy("<i8").tobytes()],
                         "labels": [frame["label"].tolist()], "columns": [columns.tobytes()]})


def _search(shards: DataFrame, anchors: DataFrame, n_shards: int, same_label: bool, k: int) -> DataFrame:
    """``anchor_id``, ``window`` (its number), ``id`` and ``score`` of the k best rows
    in each window of every anchor (id, label, vector, length, windows)."""
    blocks = anchors.groupBy("length", F.pmod(F.xxhash64("id"), F.lit(max(1, anchors.count() // BLOCK_ANCHORS))).alias("block")).agg(
        F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors"))
    asked = blocks.select("length", "anchors", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                names, codes = np.unique(np.array(r.labels, object), return_inverse=True)
                ids = np.frombuffer(r.ids, "<i8")
                shard = Shard(ids, codes, np.frombuffer(r.columns, "<i4").reshape(-1, len(ids)).astype(np.int64))
                for a in r.anchors:
                    same = names[codes] == a["label"] if a["label"] in names else np.zeros(len(ids), bool)
                    rows = np.flatnonzero((same == same_label) & (ids != a["id"]))
                    windows = [(w["least"], w["most"]) for w in a["windows"]]
                    for n, found, scores in shard.scan(np.array(a["vector"], np.int64), rows, windows, k):
                        yield pd.DataFrame({"anchor_id": a["id"], "window": n, "id": found, "score": scores})

    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return (
        shards.join(asked, ["length", "shard"]).select("ids", "labels", "columns", "anchors")
        .mapInPandas(run, "anchor_id long, window int, id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    )


def mine(table: DataFrame, is_anchor: Column, least: int = 80, most: int = 100, positives: int = 5, negatives: int = 5,
         scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For every anchor and each of its best ``positives`` (rows of its label) the
    best ``negatives``: rows of other labels that score between ``least`` and
    ``most`` per cent of the positive.  ``is_anchor`` is a condition on the key."""
    ensure_checkpoint_dir(table.sparkSession)
    rows = _vectors(table, scale, key, label, vector)
    n_shards = max(1, rows.count() // SHARD_ROWS)
    shards = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")).groupBy("length", "shard").applyInPandas(
        _pack, "shard int, length int, ids binary, labels array<string>, columns binary").checkpoint()
    anchors = _vectors(table.where(is_anchor), scale, key, label, vector).groupBy("id").agg(
        F.min(F.struct("label", "vector", "length")).alias("a")).select("id", "a.*")

    window = lambda low, high: F.struct(low.cast("double").alias("least"), high.cast("double").alias("most"))
    everything = F.array(window(F.lit("-inf"), F.lit("inf")))
    near = _search(shards, anchors.withColumn("windows", everything), n_shards, True, positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window")).checkpoint()

    # whole scores from least to most per cent of the positive's
    bounds = window(F.ceil(F.col("positive_score") * least / 100), F.floor(F.col("positive_score") * most / 100))
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("window", bounds.alias("w")))).alias("w")).select("id", F.col("w.w").alias("windows"))
    found = _search(shards, anchors.join(wanted, "id"), n_shards, False, negatives)
    return found.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding."""
    return mine(embeddings, F.col("vec_id") % 100 == 0)
