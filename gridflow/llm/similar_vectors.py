"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of near neighbours.  Lists start from rows that
lie side by side in several projected orders.  Then neighbours of neighbours meet:
every vector sends itself to those it is linked with, and all that meet there are
compared.  Links at or above the threshold join vectors into groups.  A list full
of links has room for as many neighbours below the threshold, so that a dense group
still meets what lies around it, and rows that links join where they meet are tied
for good, whatever the lists keep.  Every round takes fresh orders, enough of them for
nearly every link to meet however many rows there are, and so puts all links to the
test, rare ones too.  Rounds go on until one joins no groups and a bounded sample,
compared with all rows, has no link that the groups lack.  Lists are too short to count
links, so these are counted at the end among all members of a group, in blocks.

Defined results: vectors that are null, zero, hold null or non-finite components
or have an uncommon length link with nothing; equal vectors are one node with a
count, and link with each other; repeated ids are rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.config import ensure_checkpoint_dir
from gridflow.llm.graph import components
from gridflow.llm.vectors import matrix, unit, usable
from gridflow.sources.tables import read_table

NEIGHBOURS = 8
# The chance that a pair at the threshold may miss each other in all orders of a round,
# and the share of pairs with equal signs that the borders of runs leave together.
MISSED = 0.01
TOGETHER = 0.8
RUN = 96
AUDITED = 256
# A group is cut into blocks of BLOCK rows while BLOCKS are enough for it.  Larger groups
# have larger blocks, since each row is sent once for every block, up to MOST_ROWS.
BLOCK = 64
BLOCKS = 32
MOST_ROWS = 8192
PAIR = "a long, b long, score double"
# The score of a pair that links join, directly or through others; above any cosine.
TIE = 2.0


def _nearest(s: np.ndarray, nodes: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's nearest others by a matrix of scores."""
    keep = min(keep, len(nodes) - 1)
    at = np.argpartition(-s, keep - 1, axis=1)[:, :keep] if keep > 0 else np.zeros((len(nodes), 0), int)
    return np.repeat(nodes, keep), nodes[at].ravel(), np.take_along_axis(s, at, 1).ravel()


def _compare(x: np.ndarray, nodes: np.ndarray, keep: int, threshold: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs among rows that have met: each row's nearest others, its nearest below
    the threshold, and a tie to the least node that links lead to."""
    s = x @ x.T
    s[nodes[:, None] == nodes] = -2
    found = [_nearest(s, nodes, keep)]
    linked = s >= threshold
    if linked.any():
        found.append(_nearest(np.where(linked, -2, s), nodes, keep))
        least, before = nodes, None
        while before is None or (least != before).any():
            before, least = least, np.minimum(least, np.where(linked, least, nodes.max()).min(axis=1))
        found.append((nodes, least, np.where(least < nodes, TIE, -2)))
    return found


def _meet(rows: DataFrame, keep: int, by_place: bool, threshold: float) -> DataFrame:
    """Compare rows that stand together: runs of neighbouring places, or equal
    places cut into runs."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x, nodes, place = matrix(frame["unit"]), frame["node"].to_numpy(), frame["place"].to_numpy()
            cuts = np.arange(0, len(frame), RUN)
            if not by_place:
                cuts = np.union1d(cuts, np.flatnonzero(np.diff(place, prepend=place[0] - 1)))
            found = [f for a, b in zip(cuts, [*cuts[1:], len(frame)]) if b - a > 1 for f in _compare(x[a:b], nodes[a:b], keep, threshold)]
            if found:
                a, b, score = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"a": a, "b": b, "score": score})[score > -2]

    return rows.mapInPandas(run, PAIR)


def _lists(pairs: DataFrame, threshold: float) -> DataFrame:
    """Every node's nearest links, its nearest others, and all of its ties."""
    near = Window.partitionBy("a", F.col("score") >= threshold, F.col("score") == TIE).orderBy(F.desc("score"), "b")
    return pairs.distinct().withColumn("n", F.row_number().over(near)).where((F.col("n") <= NEIGHBOURS) | (F.col("score") == TIE)).drop("n")


def _ties(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("a", "b").withColumn("score", F.lit(TIE))


def _orders(bits: int, threshold: float) -> int:
    """How many orders by so many signs a round needs."""
    equal_signs = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** bits
    return max(10, int(np.ceil(np.log(MISSED) / np.log1p(-TOGETHER * equal_signs))))


def _side_by_side(nodes: DataFrame, rows: int, seed: int, threshold: float) -> DataFrame:
    """First neighbours: rows next to each other in orders by the signs of random
    projections, then by one more projection."""
    bits = max(0, int(np.log2(max(rows, 1) / RUN)) + 1)
    orders = _orders(bits, threshold)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = matrix(frame["unit"])
            plane = np.random.default_rng(seed).standard_normal((orders, x.shape[1], bits + 1))
            for i, p in enumerate(plane):
                y = x @ p
                yield frame.assign(place=i * 2.0**bits + (y[:, 1:] > 0) @ 2.0 ** np.arange(bits) + 1 / (1 + np.exp(-4 * y[:, 0])))

    placed = nodes.select("node", "unit").mapInPandas(place, "node long, unit array<double>, place double")
    return _meet(placed.repartitionByRange("place").sortWithinPartitions("place"), NEIGHBOURS, True, threshold)


def _through_neighbours(nodes: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """Neighbours of neighbours: all that are linked with one node meet there."""
    lists = lists.where(F.col("score") < TIE)
    ends = lists.select(F.col("a").alias("node"), F.col("b").alias("place")).union(lists.select("b", "a")).union(lists.select("a", "a")).distinct()
    sent = ends.join(nodes.select("node", "unit"), "node")
    return _meet(sent.repartition("place").sortWithinPartitions("place", "node"), 3, False, threshold)


def _missed(nodes: DataFrame, groups: DataFrame, seed: int, threshold: float) -> DataFrame:
    """The links between groups that a sample of at most ``AUDITED`` vectors has,
    compared with all rows."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit(seed))).limit(AUDITED).select("node", "unit").toPandas()
    own, x = sample["node"].to_numpy(), matrix(sample["unit"]) if len(sample) else None

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            i, j = np.nonzero(x @ matrix(frame["unit"]).T >= threshold)
            yield pd.DataFrame({"a": own[i], "b": frame["node"].to_numpy()[j]}).query("a != b")

    links = nodes.select("node", "unit").mapInPandas(run, "a long, b long")
    of = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group"))
    return links.join(of("a"), "a", "left").join(of("b"), "b", "left").where("a_group IS NULL OR b_group IS NULL OR a_group <> b_group").select("a", "b")


def _blocks(n: Column) -> Column:
    return F.greatest(F.least(F.ceil(n / BLOCK), F.lit(BLOCKS)), F.ceil(n / MOST_ROWS))


def _links_of(x: np.ndarray, copies: np.ndarray, first: np.ndarray, threshold: float) -> np.ndarray:
    """How many copies each row is linked with: between the first block and the
    other, or within the only one.  A few rows at a time bound the memory."""
    links = np.zeros(len(x), np.int64)
    low, high = np.flatnonzero(first), np.flatnonzero(~first)
    within = len(high) == 0
    other, held = (x, copies) if within else (x[high], copies[high])
    for i in range(0, len(low), BLOCK):
        rows = low[i:i + BLOCK]
        linked = x[rows] @ other.T >= threshold
        if within:
            linked[np.arange(len(rows)), rows] = False
        else:
            links[high] += copies[rows] @ linked
        links[rows] = linked @ held
    return links


def _count_links(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``links``: the rows of other vectors that each is linked with.
    Blocks of a group meet in pairs; each task sees two blocks."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("n")).withColumn("blocks", _blocks(F.col("n")))
    member = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).join(nodes.select("node", "unit", "copies"), "node")
    pairs = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "unit", "copies")

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        low, high = frame["low"].iloc[0], frame["high"].iloc[0]
        first = frame["block"].to_numpy() == low
        # a block whose partner is empty has no links to count with it
        links = 0 if low != high and first.all() else _links_of(matrix(frame["unit"]), frame["copies"].to_numpy(), first, threshold)
        return pd.DataFrame({"node": frame["node"], "links": links})

    return pairs.groupBy("component", "low", "high").applyInPandas(run, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def linked_vectors(table: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each row of the table: key, ``n_links``, ``component_id`` (the
    least key of its group) and ``kept`` (its own key is that one)."""
    ensure_checkpoint_dir(table.sparkSession)

    def scale(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.drop(columns="vector").assign(unit=list(unit(matrix(frame["vector"]))) if len(frame) else [])

    nodes = (
        usable(table, key, vector).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("of", F.xxhash64("vector")).withColumn("node", F.monotonically_increasing_id())
        .mapInPandas(scale, "first long, copies long, of long, node long, unit array<double>").checkpoint()
    )
    rows = nodes.count()
    known, joined, seed = None, 0, 0
    while True:
        met = _side_by_side(nodes, rows, seed, threshold)
        lists = _lists(known.union(met) if known else met, threshold).checkpoint()
        lists = _lists(lists.union(_through_neighbours(nodes, lists, threshold)), threshold).checkpoint()
        groups = components(lists.where(F.col("score") >= threshold).select("a", "b")).checkpoint()
        missed = _missed(nodes, groups, seed, threshold).checkpoint()
        before, joined = joined, groups.where("node <> component").count()
        if joined == before and missed.isEmpty():
            break
        seed += 1
        known = lists.where(F.col("score") < TIE).union(_ties(groups)).union(_ties(missed))

    links = _count_links(nodes, groups, threshold)
    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).join(links, "node", "left")
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(names, "component").select("of", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    every = table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    # a vector that can't be compared has no node; null ones spread by their ids
    of = F.when(F.col("vector").isNull(), F.xxhash64("id", F.lit("none"))).otherwise(F.xxhash64("vector"))
    return (
        every.select("id", of.alias("of")).join(found, "of", "left")
        .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return linked_vectors(read_table(spark, sf_dir, "embeddings"))
