"""Which inputs of the profile are stored for each unit and day.

A day's half-hours are the bits of one integer per unit and input.  They are
set where rows are read and merged by bitwise OR, so repeated rows change
nothing and one row per unit and day is shuffled; gaps follow from the bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUTS = ("plan", "limit", "accepted", "ladder")

PROFILE_COVERAGE_SQL = """
WITH rows AS (
  SELECT unit_id, from_time, CASE record_type WHEN 'PN' THEN 'plan' WHEN 'MEL' THEN 'limit' END AS input FROM level_segments
  UNION ALL SELECT unit_id, from_time, 'accepted' FROM acceptances
  UNION ALL SELECT unit_id, from_time, CASE WHEN pair_number <> 0 THEN 'ladder' END FROM bid_offer_pairs
), grid AS (
  SELECT unit_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT unit_id FROM rows), (SELECT date_trunc('day', min(from_time)) AS lo, max(from_time) AS hi FROM rows)
), slots AS (
  SELECT unit_id, time_bucket(INTERVAL 30 MINUTE, from_time) AS hh,
         bool_or(coalesce(input = 'plan', false)) AS p, bool_or(coalesce(input = 'limit', false)) AS l,
         bool_or(coalesce(input = 'accepted', false)) AS a, bool_or(coalesce(input = 'ladder', false)) AS b
  FROM rows GROUP BY ALL
)
SELECT g.unit_id, g.day, count(CASE WHEN p THEN 1 END) AS plan_periods, count(CASE WHEN l THEN 1 END) AS limit_periods,
       count(CASE WHEN a THEN 1 END) AS accepted_periods, count(CASE WHEN b THEN 1 END) AS ladder_periods,
       count(CASE WHEN p AND NOT l THEN 1 END) AS uncapped_periods, count(CASE WHEN a AND NOT b THEN 1 END) AS unpriced_periods,
       count(CASE WHEN a AND NOT p THEN 1 END) AS unplanned_periods
FROM grid g LEFT JOIN slots s ON s.unit_id IS NOT DISTINCT FROM g.unit_id AND CAST(s.hh AS DATE) = g.day
GROUP BY ALL
"""


def stored_half_hours(levels: DataFrame, acceptances: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per unit and UTC day with a stored row: a bitmap of half-hours for
    each input."""
    def rows(df: DataFrame, which) -> DataFrame:
        slot = F.hour("from_time") * 2 + F.floor(F.minute("from_time") / 30).cast("int")
        return df.select("unit_id", F.to_date("from_time").alias("day"), which.alias("input"), F.call_function("shiftleft", F.lit(1).cast("long"), slot).alias("bit"))

    level = F.when(F.col("record_type") == "PN", "plan").when(F.col("record_type") == "MEL", "limit")
    every = rows(levels, level).union(rows(acceptances, F.lit("accepted"))).union(rows(pairs, F.when(F.col("pair_number") != 0, "ladder")))
    bits = [F.coalesce(F.bit_or(F.when(F.col("input") == i, F.col("bit"))), F.lit(0).cast("long")).alias(i) for i in INPUTS]
    return every.groupBy("unit_id", "day").agg(*bits)


def coverage(half_hours: DataFrame) -> DataFrame:
    """Counts of half-hours with and without each input, for every unit and every
    day of the whole span.  ``half_hours`` is read twice, so pass a written table."""
    span = half_hours.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    units = half_hours.select("unit_id").distinct()
    # the span is one row, joined on a constant
    one = F.lit(1).alias("one")
    grid = units.select("*", one).join(span.select("*", one), "one").select("unit_id", F.explode(F.sequence("first", "last")).alias("day"))
    found = half_hours.withColumnRenamed("unit_id", "of").withColumnRenamed("day", "on")
    both = grid.join(found, F.col("unit_id").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on")), "left")
    count = lambda bits: F.coalesce(F.bit_count(bits), F.lit(0)).cast("long")
    without = lambda a, b: F.col(a).bitwiseAND(F.bitwise_not(F.col(b)))
    return both.select(
        "unit_id", "day", *[count(F.col(i)).alias(f"{i}_periods") for i in INPUTS],
        count(without("plan", "limit")).alias("uncapped_periods"),
        count(without("accepted", "ladder")).alias("unpriced_periods"),
        count(without("accepted", "plan")).alias("unplanned_periods"),
    )
