"""Fleet reports over the wind profile.

Each report is a small grouped result over the reporting view: the wind
units' half-hourly volumes joined to their attributes (farm type, zone).
Dimension joins are left to adaptive execution, which broadcasts a side
only once its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.time import half_hour_floor, ntz_lit, week_from_jan1
from gridflow.operators.fleet import load_factor

VOLUMES = ("fpn_volume", "co_volume", "bid_volume", "offer_volume")

# Zone set of the saved zone filter: Z1, then every zone text from Z2 to Z9
# in text order (which leaves out Z10 and above).
DEFAULT_ZONE_FIRST = "Z1"
DEFAULT_ZONE_RANGE = ("Z2", "Z9")


def reporting_view(volumes: DataFrame, fleet: DataFrame, attributes: DataFrame) -> DataFrame:
    """Volumes of fleet units, each row repeated per attribute row of its unit.

    Missing volumes count as 0 so that report sums and means are plain.
    """
    v = volumes.join(fleet, "unit_id", "left_semi")
    for c in VOLUMES:
        if c in v.columns:
            v = v.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    attrs = attributes.select(
        F.col("entity_id").alias("unit_id"), "windfarm_type", "zone", "connection_type"
    )
    return v.join(attrs, "unit_id", "left")


def in_range(df: DataFrame, start=None, end=None, col: str = "ts") -> DataFrame:
    """Rows with ``start <= col <= end``; a missing bound is open."""
    if start is not None:
        df = df.filter(F.col(col) >= ntz_lit(start))
    if end is not None:
        df = df.filter(F.col(col) <= ntz_lit(end))
    return df


def in_span(df: DataFrame, start=None, end=None, col: str = "ts") -> DataFrame:
    """Rows with ``start <= col < end``; a missing bound is open."""
    if end is not None:
        df = df.filter(F.col(col) < ntz_lit(end))
    return in_range(df, start, col=col)


def default_zone_filter():
    lo, hi = DEFAULT_ZONE_RANGE
    z = F.col("zone")
    return (z == DEFAULT_ZONE_FIRST) | ((z >= lo) & (z <= hi))


def zone_filter(zones=None):
    return default_zone_filter() if zones is None else F.col("zone").isin(list(zones))


def _measures(df: DataFrame, keys, measures) -> DataFrame:
    """One row per key and measure (``measure``, ``value``)."""
    return df.unpivot(list(keys), list(measures), "measure", "value")


def unit_day_profile(view: DataFrame, unit: str, day) -> DataFrame:
    """Remaining-plan and bid energy of one unit per half-hour of one day."""
    v = view.filter((F.col("unit_id") == unit) & (F.to_date("ts") == F.lit(str(day)).cast("date")))
    g = v.groupBy("ts").agg(
        F.sum("co_volume").alias("co_volume"), F.sum("bid_volume").alias("bid_volume")
    )
    return _measures(g, ["ts"], ["co_volume", "bid_volume"])


def unit_day_profile_all(view: DataFrame) -> DataFrame:
    """Remaining-plan and bid energy of every unit per half-hour, one row per
    measure, keyed by unit, UTC day and half-hour.

    The same figures as :func:`unit_day_profile` for every unit-day at once,
    so a report can pick any unit and day without a run per unit.  Grouping
    by ``(unit_id, ts)`` aggregates map-side before its shuffle, and a unit
    with far more rows than the rest is spread over its half-hours.
    """
    g = view.groupBy("unit_id", F.to_date("ts").alias("day"), "ts").agg(
        F.sum("co_volume").alias("co_volume"), F.sum("bid_volume").alias("bid_volume")
    )
    return _measures(g, ["unit_id", "day", "ts"], ["co_volume", "bid_volume"])


def daily_curtailment(view: DataFrame, start=None, end=None) -> DataFrame:
    """Energy shed per zone, farm type and UTC day."""
    v = in_range(view, start, end)
    return v.groupBy("zone", "windfarm_type", F.to_date("ts").alias("day")).agg(
        F.sum("bid_volume").alias("bid_volume")
    )


def curtailed_vs_generated(view: DataFrame, start=None, end=None, zones=None) -> DataFrame:
    """Daily remaining-plan energy and energy shed per zone, one row per
    measure, for a set of zones."""
    v = in_range(view, start, end).filter(zone_filter(zones))
    g = v.groupBy("zone", F.to_date("ts").alias("day")).agg(
        F.sum("co_volume").alias("co_volume"), F.sum("bid_volume").alias("bid_volume")
    )
    return _measures(g, ["zone", "day"], ["co_volume", "bid_volume"])


def _years(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    y = F.year("ts")
    return df.filter((y >= first_year) & (y <= last_year)).withColumn(
        "month", F.trunc(F.to_date("ts"), "month")
    )


def zone_load_factor(view: DataFrame, capacity: DataFrame, first_year: int = 2016, last_year: int = 2021) -> DataFrame:
    """Monthly load factor by farm type and zone."""
    return load_factor(_years(view, first_year, last_year), capacity, ["month", "windfarm_type", "zone"])


def type_load_factor(view: DataFrame, capacity: DataFrame, first_year: int = 2016, last_year: int = 2021) -> DataFrame:
    """Monthly load factor by farm type."""
    return load_factor(_years(view, first_year, last_year), capacity, ["month", "windfarm_type"])


def zone_volume_map(view: DataFrame, zones: DataFrame, start=None, end=None) -> DataFrame:
    """Energy shed per zone and farm type, with the zone's shape."""
    g = in_range(view, start, end).groupBy("zone", "windfarm_type").agg(
        F.sum("bid_volume").alias("bid_volume")
    )
    shapes = zones.select(F.col("name").alias("zone"), "geometry")
    return g.join(shapes, "zone", "left")


def enrich_profile(profile: DataFrame, fleet: DataFrame, attributes: DataFrame, zones: DataFrame) -> DataFrame:
    """The reporting view of the full profile: wind units' half-hours with
    their attributes and zone shapes; missing volumes count as 0."""
    v = reporting_view(profile, fleet, attributes)
    for side in ("bid", "offer"):
        for k in range(1, 6):
            c = f"{side}_vol_{k}"
            v = v.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    shapes = zones.select(
        F.col("name").alias("zone"), F.col("geometry").alias("zone_geometry"),
        F.col("fill").alias("zone_fill"),
    )
    return v.join(shapes, "zone", "left")


def zone_price_map(enriched: DataFrame, start=None, end=None) -> DataFrame:
    """Unweighted mean of the half-hourly average bid price by zone and farm
    type, with each zone's shape."""
    # a zone's shape is the same on all of its rows, so one pass finds both
    return in_range(enriched, start, end).groupBy("zone", "windfarm_type", "zone_geometry").agg(
        F.avg("vwa_bid_price").alias("avg_bid_price")).select("zone", "windfarm_type", "avg_bid_price", "zone_geometry")


def daily_min_bid_price(enriched: DataFrame, start=None, end=None, zones=None) -> DataFrame:
    """Lowest average bid price by zone, farm type and day of month."""
    e = in_range(enriched, start, end).filter(zone_filter(zones))
    return e.groupBy("zone", "windfarm_type", F.dayofmonth("ts").alias("day_of_month")).agg(
        F.min("vwa_bid_price").alias("min_bid_price")
    )


def weekly_unit_bid_price(enriched: DataFrame, start=None, end=None, rank_week=None) -> DataFrame:
    """Mean average bid price by farm type, unit and week (week 1 holds
    1 January), with units ranked ascending by their highest weekly price in
    ``rank_week`` (default: over all weeks)."""
    e = in_range(enriched, start, end)
    g = e.groupBy(
        "windfarm_type", "unit_id", F.year("ts").alias("year"), week_from_jan1("ts").alias("week")
    ).agg(F.avg("vwa_bid_price").alias("avg_bid_price"))
    pick = F.col("avg_bid_price") if rank_week is None else F.when(F.col("week") == rank_week, F.col("avg_bid_price"))
    top = g.groupBy("unit_id").agg(F.max(pick).alias("unit_max_price"))
    # One row per unit: ranking the fleet's units in one window is bounded
    # by the fleet size, not by the data.
    fleet = Window.partitionBy(F.lit(0)).orderBy(F.col("unit_max_price").asc_nulls_last(), "unit_id")
    ranked = top.withColumn("unit_rank", F.dense_rank().over(fleet))
    return g.join(ranked, "unit_id", "left")


def calendar_parts(levels: DataFrame) -> DataFrame:
    """Calendar fields of each distinct planned half-hour (UTC)."""
    hh = levels.select(half_hour_floor("from_time").alias("ts")).distinct()
    d = F.to_date("ts")
    return hh.select(
        "ts",
        d.alias("day"),
        F.trunc(d, "month").alias("month"),
        F.year(d).alias("year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekday(d).alias("weekday"),
        week_from_jan1("ts").alias("week"),
    )


def zone_order(zones: DataFrame) -> DataFrame:
    """Zones with ``zone_number``, the integer after the leading Z, so that
    Z9 sorts before Z12."""
    num = F.regexp_extract(F.col("name"), r"^Z(\d+)$", 1)
    return zones.select(
        "name",
        F.nullif(num, F.lit("")).try_cast("int").alias("zone_number"),
        "geometry", "stroke", "stroke_w", "stroke_o", "fill", "fill_opa",
    )


# Reference SQL (DuckDB) for zones, calendar fields and the fleet reports,
# built on the dispatch volumes reference.
ZONE_ORDER_SQL = r"""
SELECT name, TRY_CAST(nullif(regexp_extract(name, '^Z(\d+)$', 1), '') AS INTEGER) AS zone_number,
       geometry, stroke, stroke_w, stroke_o, fill, fill_opa
FROM wind_zones
"""

CALENDAR_PARTS_SQL = """
WITH h AS (SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, from_time) AS ts FROM level_segments)
SELECT ts, CAST(ts AS DATE) AS day, CAST(date_trunc('month', ts) AS DATE) AS month,
       CAST(year(ts) AS INTEGER) AS year, CAST(day(ts) AS INTEGER) AS day_of_month,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
       CAST(floor((dayofyear(ts) - 1 + isodow(make_date(year(ts), 1, 1)) - 1) / 7) + 1 AS INTEGER) AS week
FROM h
"""


def _view_sql() -> str:
    from gridflow.operators.dispatch import DISPATCH_VOLUMES_SQL
    from gridflow.operators.fleet import FLEET_UNITS_SQL, UNIT_ATTRIBUTES_SQL

    return f"""
dv AS ({DISPATCH_VOLUMES_SQL}),
fleet AS ({FLEET_UNITS_SQL}),
attrs AS ({UNIT_ATTRIBUTES_SQL}),
v AS (
  SELECT dv.unit_id, dv.ts, coalesce(dv.co_volume, 0) AS co_volume,
         coalesce(dv.bid_volume, 0) AS bid_volume, coalesce(dv.offer_volume, 0) AS offer_volume,
         a.windfarm_type, a.zone
  FROM dv JOIN fleet ON fleet.unit_id = dv.unit_id
  LEFT JOIN attrs a ON a.entity_id = dv.unit_id
),
cap AS (SELECT unit_id, max(co_volume * 2) AS capacity FROM dv GROUP BY unit_id)"""


def _load_factor_sql(dims: str) -> str:
    return f"""
WITH {_view_sql()},
r AS (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM v
      WHERE year(ts) BETWEEN 2016 AND 2021),
g AS (SELECT {dims}, avg(co_volume + offer_volume - bid_volume) AS mean_gen FROM r GROUP BY {dims}),
u AS (SELECT DISTINCT {dims}, r.unit_id, cap.capacity FROM r LEFT JOIN cap ON cap.unit_id = r.unit_id),
c AS (SELECT {dims}, avg(capacity) AS mean_cap FROM u GROUP BY {dims})
SELECT {dims}, g.mean_gen / nullif(c.mean_cap, 0) AS load_factor,
       2 * g.mean_gen / nullif(c.mean_cap, 0) AS load_factor_normalized
FROM g JOIN c USING ({dims})
"""


DAILY_CURTAILMENT_SQL = f"""
WITH {_view_sql()}
SELECT zone, windfarm_type, CAST(ts AS DATE) AS day, sum(bid_volume) AS bid_volume
FROM v GROUP BY zone, windfarm_type, CAST(ts AS DATE)
"""

CURTAILED_VS_GENERATED_SQL = f"""
WITH {_view_sql()},
g AS (SELECT zone, CAST(ts AS DATE) AS day, sum(co_volume) AS co_volume, sum(bid_volume) AS bid_volume
      FROM v WHERE zone = 'Z1' OR (zone >= 'Z2' AND zone <= 'Z9') GROUP BY zone, CAST(ts AS DATE))
SELECT zone, day, 'co_volume' AS measure, co_volume AS value FROM g
UNION ALL SELECT zone, day, 'bid_volume', bid_volume FROM g
"""

ZONE_VOLUME_MAP_SQL = f"""
WITH {_view_sql()},
g AS (SELECT zone, windfarm_type, sum(bid_volume) AS bid_volume FROM v GROUP BY zone, windfarm_type)
SELECT g.zone, g.windfarm_type, g.bid_volume, z.geometry
FROM g LEFT JOIN wind_zones z ON z.name = g.zone
"""

UNIT_DAY_PROFILE_SQL = f"""
WITH {_view_sql()},
pick AS (SELECT unit_id, CAST(ts AS DATE) AS day FROM v ORDER BY unit_id, day LIMIT 1),
g AS (SELECT v.ts, sum(co_volume) AS co_volume, sum(bid_volume) AS bid_volume
      FROM v JOIN pick ON pick.unit_id = v.unit_id AND pick.day = CAST(v.ts AS DATE) GROUP BY v.ts)
SELECT ts, 'co_volume' AS measure, co_volume AS value FROM g
UNION ALL SELECT ts, 'bid_volume', bid_volume FROM g
"""

# Reference SQL (DuckDB) for the unit-day view of every unit and day.
UNIT_DAY_PROFILE_ALL_SQL = f"""
WITH {_view_sql()},
g AS (SELECT unit_id, CAST(ts AS DATE) AS day, ts,
             sum(co_volume) AS co_volume, sum(bid_volume) AS bid_volume
      FROM v GROUP BY unit_id, CAST(ts AS DATE), ts)
SELECT unit_id, day, ts, 'co_volume' AS measure, co_volume AS value FROM g
UNION ALL SELECT unit_id, day, ts, 'bid_volume', bid_volume FROM g
"""

ZONE_LOAD_FACTOR_SQL = _load_factor_sql("month, windfarm_type, zone")
TYPE_LOAD_FACTOR_SQL = _load_factor_sql("month, windfarm_type")
