"""Settlement calendar and incremental-load bookkeeping.

A settlement day is a London calendar date; its periods are half-hours
counted from 1 at local midnight, so a day has 46 periods on the spring
clock change, 50 on the autumn change and 48 otherwise.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.time import epoch_minutes, market_to_utc, ntz_lit, period_start, to_market_time
from gridflow.sources import feeds


def periods_of_dates(dates: DataFrame, date_col: str = "settlement_date") -> DataFrame:
    """Every settlement period of each date, with its UTC start.

    The first period starts at local midnight converted to UTC; a date has as
    many periods as there are half-hours until the next local midnight.
    """
    d = F.col(date_col)
    m0 = market_to_utc(d.cast("timestamp_ntz"))
    m1 = market_to_utc(F.date_add(d, 1).cast("timestamp_ntz"))
    n = (F.timestamp_diff("MINUTE", m0, m1) / 30).cast("int")
    return (
        dates.withColumn("_m0", m0)
        .withColumn("settlement_period", F.explode(F.sequence(F.lit(1), n)))
        .withColumn(
            "start_time",
            F.timestamp_add("MINUTE", (F.col("settlement_period") - 1) * 30, F.col("_m0")),
        )
        .drop("_m0")
    )


def dates_between(bounds: DataFrame, first: str, last: str, out: str = "settlement_date") -> DataFrame:
    """One row per date from ``first`` to ``last`` (inclusive) of each row."""
    return bounds.withColumn(out, F.explode(F.sequence(F.col(first), F.col(last)))).drop(first, last)


def settlement_calendar(levels: DataFrame) -> DataFrame:
    """Every settlement day and period over the local dates the plan covers."""
    bounds = levels.agg(
        F.to_date(to_market_time(F.min("from_time"))).alias("d0"),
        F.to_date(to_market_time(F.max("from_time"))).alias("d1"),
    ).filter(F.col("d0").isNotNull())
    return periods_of_dates(dates_between(bounds, "d0", "d1")).select(
        "settlement_date", "settlement_period", "start_time"
    )


def high_water_mark(tables: dict) -> DataFrame:
    """How far each stored table has loaded, and where a load resumes.

    ``tables`` maps a table name to ``(DataFrame, time column)``.  resume_at
    is the smallest latest time minus one period of overlap.
    """
    parts = []
    for name, (df, col) in tables.items():
        parts.append(
            df.agg(F.min(col).alias("earliest_time"), F.max(col).alias("latest_time"))
            .select(F.lit(name).alias("table_name"), "earliest_time", "latest_time")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # One row per table: the window spans a handful of rows.
    everything = Window.partitionBy(F.lit(0))
    resume = F.timestamp_add("MINUTE", F.lit(-30), F.min("latest_time").over(everything))
    return out.withColumn("resume_at", resume)


def load_windows(fuel_mix: DataFrame, now=None, backfill_start=None, backfill_end=None) -> DataFrame:
    """Request windows of a fuel-mix load.

    Incremental: one window from the latest stored publish time minus 30
    minutes to ``now`` (by default the time of the run) plus 6 hours, rounded
    up to a whole second.  Backfill: one window per date from
    ``backfill_start`` to ``backfill_end``, each from 30 minutes before its
    midnight to the next, so that it reads the last half-hour again.
    """
    if backfill_start is not None and backfill_end is not None:
        days = fuel_mix.sparkSession.range(1).select(
            F.explode(F.sequence(
                F.lit(str(backfill_start)).cast("date"), F.lit(str(backfill_end)).cast("date")
            )).alias("d")
        )
        return days.select(
            F.lit("backfill").alias("mode"),
            F.timestamp_add("MINUTE", F.lit(-30), F.col("d").cast("timestamp_ntz")).alias("window_start"),
            F.date_add("d", 1).cast("timestamp_ntz").alias("window_end"),
        )
    at = datetime.now(timezone.utc).replace(tzinfo=None) if now is None else datetime.fromisoformat(str(now))
    end = at + timedelta(hours=6, microseconds=-at.microsecond % 1_000_000)
    return fuel_mix.agg(F.max("ts").alias("latest")).select(
        F.lit("incremental").alias("mode"),
        F.timestamp_add("MINUTE", F.lit(-30), F.col("latest")).alias("window_start"),
        ntz_lit(end).alias("window_end"),
    )


def requests_of(missing: DataFrame) -> DataFrame:
    """The requests that fill missing periods (feed, settlement_date,
    settlement_period).

    The fuel feed answers time ranges: missing periods that follow one another
    directly become one request, which starts half an hour early and so reads
    the end of what is stored again.  Runs are found by the distance between a
    period's place in time and its place among the missing ones.  Every other
    feed is asked period by period.
    """
    timed = missing.withColumn("start_time", period_start("settlement_date", "settlement_period"))
    half_hour = lambda n: F.timestamp_add("MINUTE", F.lit(30 * n), F.col("start_time"))
    single = timed.where(~F.col("feed").eqNullSafe(feeds.FUEL)).select(
        "feed", F.col("start_time").alias("from_time"), half_hour(1).alias("to_time"),
        "settlement_date", "settlement_period", F.lit(1).cast("long").alias("periods"))
    # one row per missing half-hour of one feed, so the window stays small
    run = epoch_minutes("start_time") / 30 - F.row_number().over(Window.partitionBy("feed").orderBy("start_time"))
    ranges = timed.where(F.col("feed") == feeds.FUEL).withColumn("run", run).groupBy("feed", "run").agg(
        F.min(half_hour(-1)).alias("from_time"), F.max(half_hour(1)).alias("to_time"), F.count(F.lit(1)).alias("periods"))
    return single.unionByName(ranges.drop("run"), allowMissingColumns=True)


def usable_periods(payloads: DataFrame) -> DataFrame:
    """Feed, date and period of every payload that yields at least one item."""
    parsed = feeds.parse_payloads(payloads, ("settlementPeriod",))
    return parsed.where("reason IS NULL").select("feed", "settlement_date", "settlement_period").distinct()


def missing_periods(payloads: DataFrame) -> DataFrame:
    """Settlement periods of each feed still without a usable response.

    The calendar of a feed runs over its own smallest to largest requested
    settlement date; a period is missing when it was never requested or all
    its responses failed.
    """
    bounds = payloads.groupBy("feed").agg(
        F.min("settlement_date").alias("d0"), F.max("settlement_date").alias("d1")
    )
    calendar = periods_of_dates(dates_between(bounds, "d0", "d1")).select(
        "feed", "settlement_date", "settlement_period"
    )
    return calendar.join(
        usable_periods(payloads), ["feed", "settlement_date", "settlement_period"], "left_anti"
    )


# Reference SQL (DuckDB) for the calendar and the load marks, from their
# definitions.  London wall-clock conversions use DuckDB's time zones.
SETTLEMENT_CALENDAR_SQL = """
WITH b AS (
  SELECT CAST(timezone('Europe/London', min(from_time) AT TIME ZONE 'UTC') AS DATE) AS d0,
         CAST(timezone('Europe/London', max(from_time) AT TIME ZONE 'UTC') AS DATE) AS d1
  FROM level_segments
), d AS (
  SELECT CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
         AS settlement_date
  FROM b WHERE d0 IS NOT NULL
), m AS (
  SELECT settlement_date,
         timezone('UTC', CAST(settlement_date AS TIMESTAMP) AT TIME ZONE 'Europe/London') AS m0,
         timezone('UTC', CAST(settlement_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/London') AS m1
  FROM d
), p AS (
  SELECT settlement_date, m0, unnest(range(1, date_diff('minute', m0, m1) // 30 + 1)) AS p FROM m
)
SELECT settlement_date, CAST(p AS INTEGER) AS settlement_period,
       m0 + (p - 1) * INTERVAL 30 MINUTE AS start_time
FROM p
"""

HIGH_WATER_MARK_SQL = """
WITH t AS (
  SELECT 'level_segments' AS table_name, min(from_time) AS earliest_time, max(from_time) AS latest_time FROM level_segments
  UNION ALL SELECT 'acceptances', min(from_time), max(from_time) FROM acceptances
  UNION ALL SELECT 'bid_offer_pairs', min(from_time), max(from_time) FROM bid_offer_pairs
  UNION ALL SELECT 'fuel_mix', min(ts), max(ts) FROM fuel_mix
)
SELECT *, min(latest_time) OVER () - INTERVAL 30 MINUTE AS resume_at FROM t
"""
