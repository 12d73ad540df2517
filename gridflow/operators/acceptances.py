"""Accepted instructions (bid-offer acceptances).

An acceptance tells a unit to run at an absolute MW level over time; it is
stored as linear segments split at half-hour boundaries.  Acceptances of
one unit overlap: a higher acceptance number overrides a lower one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.time import half_hour_floor, minutes_between, ntz_lit
from gridflow.operators.segments import clean_segments, day_pieces, explode_minutes

ACCEPTANCE_COLUMNS = (
    "ingest_seq", "unit_id", "settlement_period", "acceptance_number",
    "acceptance_time", "from_time", "from_level", "to_time", "to_level",
    "active_flag", "deemed_bid_offer_flag", "so_flag", "stor_provider_flag",
    "rr_instruction_flag", "rr_schedule_flag", "ingested_at",
)

# Rows equal in these columns are one segment read more than once.
SEGMENT_IDENTITY = (
    "unit_id", "acceptance_number", "acceptance_time",
    "from_time", "to_time", "from_level", "to_level",
)

# Rows equal in these columns are duplicates for the stored-table purge.
PURGE_KEY = ("unit_id", "acceptance_number", "from_time", "settlement_period")


def keep_first_loaded(df: DataFrame, keys, order_col: str = "ingest_seq") -> DataFrame:
    """One row per key: the row with the lowest ``order_col``, unchanged.

    ``min_by`` over a struct of all columns aggregates map-side before the
    shuffle, so a pile of copies of one key never reaches a single task
    whole.
    """
    cols = df.columns
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*cols), F.col(order_col)).alias("_row"))
        .select(*[F.col("_row." + c).alias(c) for c in cols])
    )


def dedupe_acceptances(acc: DataFrame) -> DataFrame:
    """Drop segments read more than once, keeping the first loaded copy.

    Rows equal in unit, acceptance number, acceptance time, both times and
    both levels are one segment; flags and ingest time do not count.
    """
    return keep_first_loaded(acc, SEGMENT_IDENTITY)


def acceptance_pieces(acc: DataFrame) -> DataFrame:
    """Distinct, valid acceptance segments cut into unit-day pieces.

    Copies collapse to the lowest ``ingest_seq`` (as in
    :func:`dedupe_acceptances`) before the data is shuffled further.
    """
    distinct = acc.groupBy(*SEGMENT_IDENTITY).agg(F.min("ingest_seq").alias("ingest_seq"))
    return day_pieces(clean_segments(distinct))


def acceptance_minutes(pieces: DataFrame) -> DataFrame:
    """Minute rows of acceptance pieces, tagged ``record_type = 'ACC'``.

    ``prio`` orders the pieces of a unit-day for the minute winner: across
    acceptances the highest number wins, so an older acceptance resumes when
    a newer one ends; within one acceptance the segment that started
    earliest wins, then the lowest ingest sequence.
    """
    w = Window.partitionBy("unit_id", "day").orderBy(
        "acceptance_number", F.col("from_time").desc(), F.col("ingest_seq").desc()
    )
    ranked = pieces.withColumn("prio", F.row_number().over(w))
    return explode_minutes(ranked).select(
        "unit_id", "day", "ts", F.lit("ACC").alias("record_type"), "level",
        "acceptance_number", "prio",
    )


def accepted_winner_aggs():
    """Aggregates that pick the accepted level and acceptance of a minute."""
    order = F.when(F.col("record_type") == "ACC", F.col("prio"))
    return [
        F.max_by("level", order).alias("acc_level"),
        F.max_by("acceptance_number", order).alias("acc_number"),
    ]


def accepted_minute_level(minutes: DataFrame) -> DataFrame:
    """Instructed MW per unit and minute (no cap), from acceptance minutes."""
    m = minutes.groupBy("unit_id", "day", "ts").agg(*accepted_winner_aggs())
    return m.select(
        "unit_id", "day", "ts",
        F.col("acc_number").alias("acceptance_number"),
        F.col("acc_level").alias("level"),
    )


def _listed(units):
    """Rows of the listed units; ``None`` keeps every unit."""
    return F.lit(True) if units is None else F.col("unit_id").isin(list(units))


def select_acceptances(acc: DataFrame, units, start, end=None) -> DataFrame:
    """Acceptances a profile run reads: listed units overlapping the range
    (``to_time >= start`` and ``from_time <= end``); without an end, those
    starting at or after ``start``."""
    cond = _listed(units)
    if end is None:
        cond = cond & (F.col("from_time") >= ntz_lit(start))
    else:
        cond = cond & (F.col("to_time") >= ntz_lit(start)) & (F.col("from_time") <= ntz_lit(end))
    return acc.filter(cond)


def _min_over_higher_numbers(summary: DataFrame, value: str, block: int = 1024) -> DataFrame:
    """For each (unit, acceptance) the minimum of ``value`` over the unit's
    acceptances with a higher number.

    A two-level scan keeps every window bounded: exact minima within blocks
    of ``block`` consecutive numbers, and a running minimum over the much
    shorter list of block minima per unit.
    """
    s = summary.withColumn("blk", F.floor(F.col("acceptance_number") / block))
    within = Window.partitionBy("unit_id", "blk").orderBy(F.col("acceptance_number").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_in_blk", F.min(value).over(within))
    blocks = s.groupBy("unit_id", "blk").agg(F.min(value).alias("_blk_min"))
    over_blocks = Window.partitionBy("unit_id").orderBy(F.col("blk").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_above", F.min("_blk_min").over(over_blocks)).select(
        "unit_id", "blk", "_above"
    )
    return (
        s.join(blocks, ["unit_id", "blk"], "left")
        .withColumn("higher", F.least("_in_blk", "_above"))
        .drop("blk", "_in_blk", "_above")
    )


def truncate_superseded(acc: DataFrame) -> DataFrame:
    """Cut each segment where a newer acceptance of the same unit takes over.

    Segments are ordered per unit by acceptance number, start time and
    period, all descending.  ``m`` is the earliest start among the rows
    before a row.  A row starting after ``m`` is dropped; one ending after
    ``m`` is cut at ``m`` and ends at the start level of the nearest earlier
    row that starts at ``m``.  An older acceptance never resumes.

    The scan is split in two bounded parts: rows of the same acceptance (a
    window per acceptance) and all rows of higher acceptances (a per-
    acceptance summary scanned in blocks), so no task holds a whole unit.
    """
    base = keep_first_loaded(
        acc, ("unit_id", "acceptance_number", "from_time", "settlement_period")
    ).select("unit_id", "acceptance_number", "settlement_period",
             "from_time", "from_level", "to_time", "to_level")

    # Earlier rows of the same acceptance: later starts, or the same start
    # with a later period.  Their minimum struct gives the earliest start
    # and, among rows with that start, the nearest one.
    same = Window.partitionBy("unit_id", "acceptance_number").orderBy(
        F.col("from_time").desc(), F.col("settlement_period").desc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumn(
        "w", F.min(F.struct(
            F.col("from_time").alias("t"),
            F.col("settlement_period").alias("sp"),
            F.col("from_level").alias("lvl"),
        )).over(same)
    )

    # Rows of higher acceptances: earliest start, then the lowest number and
    # period among rows with that start, which is the nearest such row.
    summary = base.groupBy("unit_id", "acceptance_number").agg(
        F.min(F.struct(
            F.col("from_time").alias("t"),
            F.col("acceptance_number").alias("n"),
            F.col("settlement_period").alias("sp"),
            F.col("from_level").alias("lvl"),
        )).alias("first")
    )
    higher = _min_over_higher_numbers(summary, "first").select(
        "unit_id", "acceptance_number", "higher"
    )
    rows = rows.join(higher, ["unit_id", "acceptance_number"], "left")

    use_same = F.col("w").isNotNull() & (
        F.col("higher").isNull() | (F.col("w.t") <= F.col("higher.t"))
    )
    m = F.when(use_same, F.col("w.t")).otherwise(F.col("higher.t"))
    m_level = F.when(use_same, F.col("w.lvl")).otherwise(F.col("higher.lvl"))
    rows = rows.withColumn("m", m).withColumn("m_level", m_level)
    kept = rows.filter(F.col("m").isNull() | (F.col("from_time") <= F.col("m")))
    cut = F.col("m").isNotNull() & (F.col("to_time") > F.col("m"))
    return kept.select(
        "unit_id", "acceptance_number", "settlement_period", "from_time", "from_level",
        F.when(cut, F.col("m")).otherwise(F.col("to_time")).alias("to_time"),
        F.when(cut, F.col("m_level")).otherwise(F.col("to_level")).alias("to_level"),
    )


def acceptance_knots(truncated: DataFrame) -> DataFrame:
    """Reduce truncated acceptances to knots.

    Knots are every segment start, each acceptance's last endpoint, and the
    level on every half-hour boundary strictly inside a segment, interpolated
    by time.  One row per unit, acceptance and knot time; a segment start
    wins over an interpolated point at the same time.
    """
    seg = truncated.withColumn("n", minutes_between("from_time", "to_time"))
    starts = seg.select(
        "unit_id", "acceptance_number", F.col("from_time").alias("ts"),
        F.col("from_level").alias("level"), F.lit(0).alias("rank"),
        F.lit("start").alias("kind"),
    )
    last_end = seg.groupBy("unit_id", "acceptance_number").agg(
        F.max_by(F.struct("to_time", "to_level"), "to_time").alias("e")
    ).select(
        "unit_id", "acceptance_number", F.col("e.to_time").alias("ts"),
        F.col("e.to_level").alias("level"), F.lit(1).alias("rank"), F.lit("end").alias("kind"),
    )
    first_b = F.timestamp_add("MINUTE", F.lit(30), half_hour_floor("from_time"))
    inner = seg.filter(first_b < F.col("to_time")).withColumn(
        "b", F.explode(F.sequence(first_b, F.col("to_time"), F.expr("INTERVAL 30 MINUTES")))
    ).filter(F.col("b") < F.col("to_time"))
    k = minutes_between("from_time", "b")
    mid = inner.select(
        "unit_id", "acceptance_number", F.col("b").alias("ts"),
        (F.col("from_level") + (F.col("to_level") - F.col("from_level")) * k / F.col("n")).alias("level"),
        F.lit(2).alias("rank"), F.lit("boundary").alias("kind"),
    )
    allk = starts.unionByName(last_end).unionByName(mid)
    return allk.groupBy("unit_id", "acceptance_number", "ts").agg(
        F.min_by(F.struct("level", "kind"), "rank").alias("k")
    ).select("unit_id", "acceptance_number", "ts", "k.level", "k.kind")


# Reference SQL (DuckDB) for the acceptance queries, from their definitions.
DEDUPE_ACCEPTANCES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY unit_id, acceptance_number, acceptance_time, from_time, to_time, from_level, to_level
    ORDER BY ingest_seq) AS rn
  FROM acceptances)
WHERE rn = 1
"""

ACCEPTED_MINUTE_LEVEL_SQL = """
WITH d AS (
  SELECT unit_id, acceptance_number, acceptance_time, from_time, to_time, from_level, to_level,
         min(ingest_seq) AS ingest_seq
  FROM acceptances GROUP BY ALL
), v AS (
  SELECT *, date_diff('minute', from_time, to_time) AS n FROM d WHERE to_time >= from_time
), e AS (
  SELECT *, unnest(range(0, n + 1)) AS i FROM v
), x AS (
  SELECT unit_id, from_time + i * INTERVAL 1 MINUTE AS ts, acceptance_number,
         CASE WHEN n = 0 THEN to_level ELSE from_level + (to_level - from_level) * i / n END AS level,
         row_number() OVER (
           PARTITION BY unit_id, from_time + i * INTERVAL 1 MINUTE
           ORDER BY acceptance_number DESC, from_time ASC, ingest_seq ASC) AS rn
  FROM e
)
SELECT unit_id, ts, acceptance_number, level FROM x WHERE rn = 1
"""

PURGE_DUPLICATE_ACCEPTANCES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY unit_id, acceptance_number, from_time, settlement_period ORDER BY ingest_seq) AS rn
  FROM acceptances)
WHERE rn = 1
"""

# Brute-force form of the truncation: a running minimum over each unit's
# rows in order, and the nearest earlier row starting at that minimum.
TRUNCATE_SUPERSEDED_SQL = """
WITH base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY unit_id, acceptance_number, from_time, settlement_period ORDER BY ingest_seq) AS rn
    FROM acceptances)
  WHERE rn = 1
), o AS (
  SELECT unit_id, acceptance_number, settlement_period, from_time, from_level, to_time, to_level,
         min(from_time) OVER (
           PARTITION BY unit_id ORDER BY acceptance_number DESC, from_time DESC, settlement_period DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         row_number() OVER (
           PARTITION BY unit_id ORDER BY acceptance_number DESC, from_time DESC, settlement_period DESC) AS pos
  FROM base
), nearest AS (
  SELECT a.unit_id, a.pos, arg_max(b.from_level, b.pos) AS m_level
  FROM o a JOIN o b ON b.unit_id = a.unit_id AND b.pos < a.pos AND b.from_time = a.m
  GROUP BY a.unit_id, a.pos
)
SELECT o.unit_id, o.acceptance_number, o.settlement_period, o.from_time, o.from_level,
       CASE WHEN o.m IS NOT NULL AND o.to_time > o.m THEN o.m ELSE o.to_time END AS to_time,
       CASE WHEN o.m IS NOT NULL AND o.to_time > o.m THEN n.m_level ELSE o.to_level END AS to_level
FROM o LEFT JOIN nearest n ON n.unit_id = o.unit_id AND n.pos = o.pos
WHERE o.m IS NULL OR o.from_time <= o.m
"""
