"""Piecewise-linear level segments: plan (PN), export limit (MEL), import
limit (MIL).

A segment runs linearly from ``(from_time, from_level)`` to
``(to_time, to_level)``.  This module cleans segments, cuts them at
midnight into unit-day pieces, expands pieces into one row per minute, and
computes the time-weighted half-hourly level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.numbers import nan_to_null
from gridflow.functions.time import half_hour_floor, minutes_between, ntz_lit, recency_of

LEVEL_CONTENT = (
    "record_type", "unit_id", "settlement_period",
    "from_time", "from_level", "to_time", "to_level",
)


def distinct_levels(levels: DataFrame, record_types=("PN", "MEL")) -> DataFrame:
    """One row per distinct segment content of the chosen record types.

    Re-read copies collapse into one row that keeps the lowest
    ``ingest_seq`` and, as ``latest_key``, the newest ``(ingested_at,
    ingest_seq)`` of the copies (see :func:`recency_of`), which decides ties between different
    segments that start at the same time.  Spark aggregates map-side before
    the shuffle, so piles of copies shrink where they are read.
    """
    return (
        levels.filter(F.col("record_type").isin(*record_types))
        .groupBy(*LEVEL_CONTENT)
        .agg(
            F.min("ingest_seq").alias("ingest_seq"),
            F.max(recency_of(levels)).alias("latest_key"),
        )
    )


def clean_segments(df: DataFrame) -> DataFrame:
    """Drop unusable segments and fill what can be filled.

    NaN levels become null; a segment without a start level or with its end
    before its start is dropped; a missing end level holds the start level
    flat.  Adds ``n_minutes``, the whole minutes the segment spans.
    """
    fl = nan_to_null("from_level")
    tl = nan_to_null("to_level")
    return (
        df.withColumn("to_level", F.coalesce(tl, fl))
        .withColumn("from_level", fl)
        .filter(F.col("from_level").isNotNull() & (F.col("to_time") >= F.col("from_time")))
        .withColumn("n_minutes", minutes_between("from_time", "to_time"))
    )


def day_pieces(segments: DataFrame) -> DataFrame:
    """Cut each segment into one piece per UTC day it touches.

    A piece keeps the whole segment (so interpolation is unchanged) and the
    range ``[i_lo, i_hi]`` of minute offsets that fall on its ``day``.  Most
    segments give one piece; one ending at midnight gives two.
    """
    day = F.col("day").cast("timestamp_ntz")
    next_day = F.date_add("day", 1).cast("timestamp_ntz")
    return (
        segments.withColumn(
            "day", F.explode(F.sequence(F.to_date("from_time"), F.to_date("to_time")))
        )
        .withColumn("i_lo", F.greatest(F.lit(0), minutes_between("from_time", day)))
        .withColumn(
            "i_hi", F.least(F.col("n_minutes"), minutes_between("from_time", next_day) - 1)
        )
        .filter(F.col("i_lo") <= F.col("i_hi"))
    )


def explode_minutes(pieces: DataFrame) -> DataFrame:
    """One row per whole minute of each piece, both segment ends included.

    Minute ``i`` of an ``n``-minute segment has level
    ``from_level + (to_level - from_level) * i / n``; a zero-length segment
    gives one minute at ``to_level``.  Adds ``i`` and ``ts``.
    """
    i = F.col("i")
    n = F.col("n_minutes")
    level = F.when(n == 0, F.col("to_level")).otherwise(
        F.col("from_level") + (F.col("to_level") - F.col("from_level")) * i / n
    )
    return (
        pieces.withColumn("i", F.explode(F.sequence("i_lo", "i_hi")))
        .withColumn("ts", F.timestamp_add("MINUTE", i, F.col("from_time")))
        .withColumn("level", level)
    )


def level_pieces(levels: DataFrame) -> DataFrame:
    """Distinct, valid PN and MEL segments cut into unit-day pieces."""
    return day_pieces(clean_segments(distinct_levels(levels)))


def level_minutes(pieces: DataFrame) -> DataFrame:
    """Minute rows of level pieces with their tie-break priority.

    Where segments of one unit and record type share a minute the latest
    ``from_time`` wins, then the latest ingest time, then the highest ingest
    sequence, so a step between consecutive segments becomes a one-minute
    ramp ending at the boundary.  That order is turned into an integer
    ``prio`` per unit-day (a window over pieces, not minutes), which keeps
    the minute aggregation a hash aggregation.

    Columns: unit_id, day, ts, record_type, level, prio.
    """
    w = Window.partitionBy("unit_id", "day", "record_type").orderBy(
        "from_time", "latest_key"
    )
    ranked = pieces.withColumn("prio", F.row_number().over(w))
    return explode_minutes(ranked).select("unit_id", "day", "ts", "record_type", "level", "prio")


def level_winner_aggs():
    """Aggregates that pick the PN and MEL value of a minute (highest prio)."""
    def pick(rt):
        return F.max_by("level", F.when(F.col("record_type") == rt, F.col("prio")))

    return [pick("PN").alias("pn"), pick("MEL").alias("mel")]


def minute_plan(level_min: DataFrame) -> DataFrame:
    """Minute plan per unit: ``pn``, ``mel`` and ``fpn`` (pn capped at mel).

    Input is :func:`level_minutes` output (ideally co-located by unit and
    day).  One row per unit and minute with a PN value.
    """
    m = level_min.groupBy("unit_id", "day", "ts").agg(*level_winner_aggs())
    return (
        m.filter(F.col("pn").isNotNull())
        .withColumn("fpn", cap_plan("pn", "mel"))
        .select("unit_id", "day", "ts", "pn", "mel", "fpn")
    )


def cap_plan(plan, limit):
    """The plan capped at the export limit; no limit means no cap."""
    p = F.col(plan) if isinstance(plan, str) else plan
    lim = F.col(limit) if isinstance(limit, str) else limit
    return F.when(lim.isNotNull() & (p > lim), lim).otherwise(p)


def half_hour_plan(pieces: DataFrame) -> DataFrame:
    """Time-weighted half-hourly plan and limit per unit.

    Input is :func:`level_pieces` output.  Each distinct, valid segment adds
    ``(from_level + to_level) / 2 * minutes`` to the half-hour in which it
    starts (its first piece); the total is divided by 30 even when the
    half-hour is only partly covered, and overlapping segments all add.  One
    row per unit and half-hour with at least one PN segment; ``fpn`` is
    ``fpn_unadjusted`` capped at ``mel``.  Grouping starts with
    ``(unit_id, day)``, so co-located pieces need no further shuffle.
    """
    contrib = (F.col("from_level") + F.col("to_level")) / 2 * F.col("n_minutes")
    is_pn = F.col("record_type") == "PN"
    is_mel = F.col("record_type") == "MEL"
    hh = (
        pieces.filter(F.col("day") == F.to_date("from_time"))
        .withColumn("hh", half_hour_floor("from_time"))
        .groupBy("unit_id", "day", "hh")
        .agg(
            F.count(F.when(is_pn, 1)).alias("n_pn"),
            F.sum(F.when(is_pn, contrib)).alias("pn_total"),
            F.sum(F.when(is_mel, contrib)).alias("mel_total"),
        )
        .filter(F.col("n_pn") > 0)
    )
    return hh.select(
        "unit_id",
        "day",
        F.col("hh").alias("ts"),
        (F.col("pn_total") / 30).alias("fpn_unadjusted"),
        (F.col("mel_total") / 30).alias("mel"),
    ).withColumn("fpn", cap_plan("fpn_unadjusted", "mel"))


def drop_idle_segments(levels: DataFrame, enabled: bool = True) -> DataFrame:
    """Leave out segments on which the unit sits at zero throughout.

    A row is idle when both levels are exactly 0; null or NaN is not 0.  With
    ``enabled`` false every row passes, which is the ingest default.
    """
    if not enabled:
        return levels
    idle = F.coalesce((F.col("from_level") == 0) & (F.col("to_level") == 0), F.lit(False))
    return levels.filter(~idle)


def _listed(units):
    """Rows of the listed units; ``None`` keeps every unit."""
    return F.lit(True) if units is None else F.col("unit_id").isin(list(units))


def select_levels(levels: DataFrame, units, start, end=None) -> DataFrame:
    """Plan and export-limit rows a profile run reads: listed units with
    ``start < from_time`` and, when ``end`` is given, ``from_time <= end``.
    Import limits are never read."""
    cond = _listed(units) & F.col("record_type").isin("PN", "MEL") & (F.col("from_time") > ntz_lit(start))
    if end is not None:
        cond = cond & (F.col("from_time") <= ntz_lit(end))
    return levels.filter(cond)



# Reference SQL (DuckDB, tables registered as views under their names) for
# the two plan queries, written directly from their definitions; tests
# compare the Spark results with it.
MINUTE_PLAN_SQL = """
WITH seg AS (
  SELECT record_type, unit_id, from_time, to_time, ingested_at, ingest_seq,
         CASE WHEN isnan(from_level) THEN NULL ELSE from_level END AS fl,
         CASE WHEN isnan(to_level) THEN NULL ELSE to_level END AS tl0
  FROM level_segments WHERE record_type IN ('PN', 'MEL')
), v AS (
  SELECT *, coalesce(tl0, fl) AS tl, date_diff('minute', from_time, to_time) AS n
  FROM seg WHERE fl IS NOT NULL AND to_time >= from_time
), e AS (
  SELECT *, unnest(range(0, n + 1)) AS i FROM v
), m AS (
  SELECT unit_id, record_type, from_time + i * INTERVAL 1 MINUTE AS ts,
         CASE WHEN n = 0 THEN tl ELSE fl + (tl - fl) * i / n END AS level,
         row_number() OVER (
           PARTITION BY unit_id, record_type, from_time + i * INTERVAL 1 MINUTE
           ORDER BY from_time DESC, ingested_at DESC, ingest_seq DESC) AS rn
  FROM e
)
SELECT p.unit_id, p.ts, p.level AS pn, l.level AS mel,
       CASE WHEN p.level > l.level THEN l.level ELSE p.level END AS fpn
FROM m p
LEFT JOIN m l ON l.unit_id = p.unit_id AND l.ts = p.ts AND l.record_type = 'MEL' AND l.rn = 1
WHERE p.record_type = 'PN' AND p.rn = 1
"""

HALF_HOUR_PLAN_SQL = """
WITH d AS (
  SELECT DISTINCT record_type, unit_id, settlement_period, from_time, from_level, to_time, to_level
  FROM level_segments WHERE record_type IN ('PN', 'MEL')
), c AS (
  SELECT *, CASE WHEN isnan(from_level) THEN NULL ELSE from_level END AS fl,
            CASE WHEN isnan(to_level) THEN NULL ELSE to_level END AS tl0
  FROM d
), v AS (
  SELECT record_type, unit_id, from_time, fl, coalesce(tl0, fl) AS tl,
         date_diff('minute', from_time, to_time) AS n
  FROM c WHERE fl IS NOT NULL AND to_time >= from_time
), h AS (
  SELECT unit_id, time_bucket(INTERVAL 30 MINUTE, from_time) AS ts,
         count(CASE WHEN record_type = 'PN' THEN 1 END) AS n_pn,
         sum(CASE WHEN record_type = 'PN' THEN (fl + tl) / 2 * n END) AS pn_total,
         sum(CASE WHEN record_type = 'MEL' THEN (fl + tl) / 2 * n END) AS mel_total
  FROM v GROUP BY 1, 2
)
SELECT unit_id, ts, pn_total / 30 AS fpn_unadjusted, mel_total / 30 AS mel,
       CASE WHEN pn_total / 30 > mel_total / 30 THEN mel_total / 30 ELSE pn_total / 30 END AS fpn
FROM h WHERE n_pn > 0
"""

DROP_IDLE_SEGMENTS_SQL = """
SELECT * FROM level_segments WHERE NOT coalesce(from_level = 0 AND to_level = 0, false)
"""
