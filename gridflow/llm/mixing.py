"""Mixing document sources to target weights by weighted fair queueing.

Every source has a weight and gets that share of the budget, but never more
than a few times its own size.  Its documents are shuffled by a hash, and each
gets a virtual finish time: the words that its source has sent up to and with
it, divided by the source's target.  A source smaller than its target goes round
again, with later times.  In order of finish time the stream of all sources
keeps the target proportions throughout; it is cut where the budget is spent.

No source ever meets in one task.  Documents fall into ranges of their shuffled
place; ranges are summed first, and a document adds what its range has sent to
the total of the ranges before.  Targets add up to the budget, so it is spent when
every source is at time 1, and the stream is cut there.  A document across the cut
goes in if more than half of it lies before, so that no source takes what another,
with too large a document, leaves over.  The cut comes down to one place for each
source and round, up to which its documents are taken, so the documents themselves
are never sorted or shuffled.

Defined results: a null text has size 0; the null source is a source of its own,
last in order; equal rows are taken equally often; an empty table gives an empty
mix; reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.config import ensure_checkpoint_dir
from gridflow.llm.columns import without
from gridflow.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
# Rows that a range of places holds on average, and the least number of ranges.
RANGE_ROWS = 5_000
LEAST_RANGES = 256
# One row for each source is broadcast up to so many sources.
BROADCAST_SOURCES = 50_000


def word_count(text: str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shuffled_place(key: str, size: str, seed: int = 0) -> Column:
    """A document's place in the shuffled order, from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(size)), 11) / F.lit(float(1 << 53))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.0, most: int = MOST_REPEATS) -> DataFrame:
    """One row for each source: ``source``, ``source_size`` and ``target``.

    Sources in code-point order, null last, take the weights in turn and share
    ``budget`` times all words.  None gets more than ``most`` times its own; what
    it leaves is shared again by weight.  With sources ordered by the level at
    which they are full, the first one that the level of the rest doesn't fill
    sets the level for all.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    less = lambda c: F.sum(c).over(everything) - F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("spare", F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("spare") / less(F.col("weight")))
        .withColumn("level", F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.col("most"))).alias("target"))
    )


def _queue(sized: DataFrame, targets: DataFrame, most: int, ranges: int) -> DataFrame:
    """A row for each document and round, with its virtual finish time and the time
    at which half of it is sent."""
    placed = sized.withColumn("range", F.floor(F.col("place") * ranges))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
        .join(targets.where("target > 0"), F.col("of").eqNullSafe(F.col("source"))).drop("source")
    )
    # ordered by place, equal places together; the tasks hold ranges, not sources
    through = F.sum("size").over(Window.partitionBy("range", "source").orderBy("place"))
    together = F.sum("size").over(Window.partitionBy("range", "source", "place"))
    sent = F.col("round") * F.col("source_size") + F.col("offset") + F.col("through")
    return (
        placed.repartition("range").withColumns({"through": through, "together": together})
        .join(offsets, (F.col("range") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")))
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
        .select("source", "round", "place", (sent / F.col("target")).alias("finish"), ((sent - F.col("together") / 2) / F.col("target")).alias("half_sent"))
    )


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.0, most: int = MOST_REPEATS) -> DataFrame:
    """One row for each source: ``source``, ``source_size``, ``target`` and
    ``up_to``, the place in each round up to which its documents are taken.
    ``sized`` has a row for each document: source, size, place."""
    ensure_checkpoint_dir(sized.sparkSession)
    sized = sized.select("source", "size", "place")
    targets = source_targets(sized, weights, budget, most).checkpoint()
    ranges = max(LEAST_RANGES, sized.count() // RANGE_ROWS)
    taken = _queue(sized, targets, most, ranges).where("finish <= 1 OR half_sent < 1")
    ends = taken.groupBy("source", "round").agg(F.max("place").alias("end")).groupBy("source").agg(F.collect_list("end").alias("up_to"))
    return (
        targets.join(ends.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
        .withColumn("up_to", F.coalesce("up_to", F.array().cast("array<double>"))).checkpoint()
    )


def take(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times``, how often the mix takes
    each document, by the plan of its source."""
    plan = plan.withColumnRenamed("source", "of")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    sized = without(sized, "source_size", "target", "times", "up_to", "of")
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("times", F.size(F.filter("up_to", lambda end: F.col("place") <= end))).drop("of", "up_to")
    )


def mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    ensure_checkpoint_dir(spark)
    sized = (
        read_table(spark, sf_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
        .withColumn("place", shuffled_place("doc_id", "size")).checkpoint()
    )
    return take(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source", "times",
    )
