"""Near-duplicate documents by MinHash bands, odd sketches and exact checks.

A document is its set of word shingles.  MinHash samples of the set do two jobs.
The least values under many hash functions, grouped into bands, propose
candidates: two sets that agree on a whole band meet in a bucket.  The many least
values under one function, folded into a parity bitmap (an odd sketch), judge
them: samples that two sets share cancel out in the XOR of their bitmaps, so its
population count never exceeds the number of samples that differ.  A set of no
more shingles than samples is its own sample, and then a pair ruled out is surely
no link.  Pairs that pass are confirmed on the full sets, and links are followed
to whole groups.

Hot buckets never emit all their pairs.  Equal sets are one node from the start.
First every node of a bucket is compared with the bucket's first document.  After
that only pairs whose nodes are still in different groups matter; they are taken
in order of their sketches' distance, and groups are joined in between.

Defined results: a text without words (null, empty) has an empty set and is
linked with nothing; a shorter text than a shingle is one shingle; repeated rows
are one group; a row without a key takes part but lends its group no name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import ensure_checkpoint_dir
from gridflow.llm.columns import without
from gridflow.llm.graph import components
from gridflow.llm.shingles import mixed, shingle_set
from gridflow.sources.tables import read_table

BAND_ROWS = 4
SKETCH_WORDS = 8  # of 64 bits each
SKETCH_SAMPLES = 512
# Chance that two sets at the very threshold share no band.
MISS = 1e-8
NO_KEY = -(1 << 63)


def bands_for(similarity: float) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - similarity**BAND_ROWS))


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the least hashes of a sorted set, dealt over the bitmap."""
    bits = 64 * SKETCH_WORDS
    dealt = (mixed(shingles[:SKETCH_SAMPLES]) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(dealt, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def most_odd_bits(a: Column, b: Column, similarity: float, sigmas: float = 5) -> Column:
    """Odd bits between the sketches of two similar sets of these sizes, at most.
    For sets of more shingles than samples a deviation by more than so many
    sigmas is left out; sets of too different sizes get null."""
    percent, k = round(100 * similarity), SKETCH_SAMPLES
    small, big = F.least(a, b), F.greatest(a, b)
    whole = F.floor((100 - percent) * (a + b) / (100 + percent))
    share = percent * (a + b) / (100 + percent) / big  # of the larger set's samples that both have
    sampled = k + F.least(small, F.lit(k)) - 2 * (k * share - sigmas * F.sqrt(k * share * (1 - share)))
    return F.when(100 * small >= percent * big, F.when(big <= k, whole).otherwise(F.ceil(sampled)))


def min_samples(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The least value of the set under each of so many hash functions."""
    r = np.random.default_rng(7)
    factors = r.integers(0, 1 << 32, samples, np.uint32) | np.uint32(1)
    shifts = r.integers(0, 1 << 32, samples, np.uint32)
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(samples, np.uint32(0xFFFFFFFF))
    for i in range(0, len(low), 4096):
        x = low[i:i + 4096] * factors[:, None]
        x ^= x >> np.uint32(15)
        x += high[i:i + 4096] * shifts[:, None]
        least = np.minimum(least, x.min(axis=1))
    return least


def set_name(s: np.ndarray) -> str:
    """Equal for equal sets: size and two sums, 128 bits."""
    return f"{len(s):x}-{int(s.sum(dtype=np.uint64)):x}-{int(mixed(s ^ np.uint64(0xABCDEF)).sum(dtype=np.uint64)):x}"


def describe(docs: DataFrame, words: int, similarity: float, text: str = "text") -> DataFrame:
    """Replace every text by ``n_shingles``, ``set_id`` (equal for equal sets),
    ``bands`` and ``sketch``."""
    bands = bands_for(similarity)
    docs = without(docs, "n_shingles", "set_id", "bands", "sketch")
    rest = [f for f in docs.schema if f.name != text]

    def one(t: str | None) -> tuple:
        s = shingle_set(t, words)
        if not len(s):
            return 0, None, None, None
        least = min_samples(s, bands * BAND_ROWS).astype(np.uint64)
        numbered = mixed(least + (np.arange(len(least), dtype=np.uint64) << np.uint64(32)))
        return (len(s), set_name(s), mixed(numbered.reshape(bands, BAND_ROWS).sum(axis=1, dtype=np.uint64)).view(np.int64), odd_sketch(s))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([one(t) for t in frame[text]], columns=["n_shingles", "set_id", "bands", "sketch"], index=frame.index)
            yield pd.concat([frame[[f.name for f in rest]], found], axis=1)

    return docs.mapInPandas(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest),
                                            "n_shingles long, set_id string, bands array<long>, sketch array<long>"]))


def _distance(a: Column, b: Column) -> Column:
    return sum((F.bit_count(a[f"w{i}"].bitwiseXOR(b[f"w{i}"])) for i in range(1, SKETCH_WORDS)), F.bit_count(a["w0"].bitwiseXOR(b["w0"])))


def reach(size: Column, similarity: float, sigmas: float = 5) -> Column:
    """Half of ``most_odd_bits``: the sum for two sets is never below it, and
    quick to compare."""
    percent, k = round(100 * similarity), SKETCH_SAMPLES
    sampled = k * (1 - similarity) + sigmas * math.sqrt(k * similarity * (1 - similarity)) + 1
    return F.when(100 * size <= percent * k, (100 - percent) * size / (100 + percent) + 0.001).otherwise(sampled)


def full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node`` and its whole shingle ``set`` (sorted 64-bit hashes), read again
    from the text of one document with that set."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_set(t, words) for t in frame["text"]]
            same = [set_name(s) == i for s, i in zip(sets, frame["set_id"])]  # keys may repeat
            yield pd.DataFrame({"node": frame["node"], "set": [s.tobytes() for s in sets]})[same]

    wanted = nodes.select(F.coalesce("first", F.lit(NO_KEY)).alias("key"), "node", "set_id")
    return docs.withColumn("key", F.coalesce("key", F.lit(NO_KEY))).join(wanted, "key").mapInPandas(run, "node long, set binary").dropDuplicates(["node"])


def confirm(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    percent = round(100 * similarity)

    def linked(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
        return 100 * both >= percent * (len(x) + len(y) - both)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.loc[np.array([linked(a, b) for a, b in zip(frame["set_a"], frame["set_b"])], bool), ["a", "b"]]

    side = lambda c: sets.select(F.col("node").alias(c), F.col("set").alias(f"set_{c}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "set_a", "set_b").mapInPandas(run, "a long, b long")


def link(met: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of every node that has a link.  ``met`` has a
    row for each node in each shared bucket, with the bucket's head and whether
    the two are ``close``."""
    links = confirm(met.where("close").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct(), sets, similarity)
    done = -1.0
    for most in (0.7, 1.0):
        groups = components(links)
        of = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group"))
        tagged = (
            met.where("n > 2").join(of("node"), "node", "left").join(of("head"), "head", "left")
            .withColumn("group", F.coalesce("node_group", "node")).withColumn("head_group", F.coalesce("head_group", "head"))
            .where("node <> head").select("band", "value", "node", "size", "reach", "sketch", "earlier", "group", "head_group")
        )
        # a pair in different groups has a side outside the group of the head
        outside = tagged.where("group <> head_group").select("band", "value", *(F.col(c).alias(f"{c}_a") for c in ("node", "size", "reach", "sketch", "earlier", "group")))
        apart = _distance(F.col("sketch_a"), F.col("sketch"))
        both = F.col("reach_a") + F.col("reach")
        # the join's condition stays short, so that the JVM compiles it
        met_first = (
            outside.join(tagged, ["band", "value"]).where("group_a <> group")
            .where((apart <= most * both) & (apart > done * both) & ~F.arrays_overlap("earlier_a", "earlier"))  # in their first common bucket
            .select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b"), F.least("size_a", "size").alias("small"), F.greatest("size_a", "size").alias("big"), apart.alias("apart"))
            .distinct().checkpoint()
        )
        pairs = met_first.where(F.col("apart") <= most_odd_bits(F.col("small"), F.col("big"), similarity)).select("a", "b")
        found = confirm(pairs, sets, similarity)
        links = groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(found).checkpoint()
        done = most
    return components(links)


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: key, ``text_hash``, ``n_shingles``,
    ``component_id`` (the least key of its group) and ``kept`` (its key is that
    one)."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    described = describe(docs.withColumn("text_hash", F.xxhash64("text")), words, similarity).checkpoint()
    nodes = (
        described.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("key").alias("first"), F.min_by(F.struct("bands", F.struct(*(F.col("sketch")[i].alias(f"w{i}") for i in range(SKETCH_WORDS))).alias("sketch"), F.col("n_shingles").alias("size")), F.coalesce("key", F.lit(NO_KEY))).alias("of"))
        .select("set_id", "first", "of.*").withColumn("node", F.monotonically_increasing_id()).checkpoint()
    )
    in_bands = nodes.select("node", "first", F.posexplode("bands").alias("band", "value"))
    heads = (
        in_bands.groupBy("band", "value").agg(F.count("*").alias("n"), F.min(F.struct("first", "node")).alias("head"))
        .where("n > 1").select("band", "value", "n", F.col("head.node").alias("head"))
    )
    # sketches and bands join only the nodes that share a bucket
    close = _distance(F.col("sketch"), F.col("head_sketch")) <= most_odd_bits(F.col("size"), F.col("head_size"), similarity)
    crowded = lambda c: F.when(F.col("n") > 2, c)
    met = (
        in_bands.drop("first").join(heads, ["band", "value"])
        .join(nodes.select(F.col("node").alias("head"), F.col("sketch").alias("head_sketch"), F.col("size").alias("head_size")), "head")
        .join(nodes.select("node", "size", "sketch", "bands"), "node")
        .select("band", "value", "n", "node", "size", "head", (close & (F.col("node") != F.col("head"))).alias("close"),
                crowded(reach(F.col("size"), similarity)).alias("reach"), crowded(F.col("sketch")).alias("sketch"), crowded(F.expr("slice(bands, 1, band)")).alias("earlier"))
        .checkpoint()
    )
    compared = met.where("close").select(F.explode(F.array("node", "head")).alias("node")).union(met.where("n > 2").select("node")).distinct()
    sets = full_sets(docs, nodes.join(compared, "node"), words).checkpoint()
    groups = link(met, sets, similarity)

    grouped = nodes.select("set_id", "first", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_sets = grouped.join(names, "component").select(F.col("set_id").alias("of"), "component_id")
    # empty sets spread over the join by their keys, and find nothing
    place = F.coalesce("set_id", F.concat(F.lit("-"), F.coalesce("key", F.lit(NO_KEY)).cast("string")))
    return (
        described.select("key", "text_hash", "n_shingles", place.alias("of")).join(of_sets, "of", "left")
        .withColumn("component_id", F.coalesce("component_id", "key"))
        .select(F.col("key").alias(key), "text_hash", "n_shingles", "component_id", F.coalesce(F.col("key") == F.col("component_id"), F.lit(False)).alias("kept"))
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by 3-word shingles at a
    similarity of 0.85."""
    return near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"), words=3, similarity=0.85)
