"""Fleets and unit attributes.

The unit register carries free text; wind units get their farm type, map
zone and connection type from it by regular expression.  Capacity is
estimated from the profile itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Patterns that read unit attributes from register text: the farm type is
# the word ending in "shore" of the detailed fuel, the zone is "Z" and
# digits in the system zone, the connection type is the id's first
# upper-case letter or digit followed by an underscore.
FARM_TYPE_PATTERN = r"[A-Za-z]+shore"
ZONE_PATTERN = r"Z\d+"
CONNECTION_PATTERN = r"[A-Z0-9]_"

WIND_FUEL = "Wind"


def fleet_units(units: DataFrame, fuel: str = WIND_FUEL) -> DataFrame:
    """Distinct ids of register rows whose fuel is exactly ``fuel``."""
    return units.filter(F.col("fuel") == fuel).select(F.col("entity_id").alias("unit_id")).distinct()


def merge_fleets(units: DataFrame, plants: DataFrame, fuel: str = "CCGT", excluded=()) -> DataFrame:
    """Distinct union of the register fleet and the plant list for ``fuel``,
    minus excluded ids.  Ids and fuels compare exactly."""
    a = units.filter(F.col("fuel") == fuel).select(F.col("entity_id").alias("unit_id"))
    b = plants.filter(F.col("plant_fuel") == fuel).select(F.col("plant_id").alias("unit_id"))
    out = a.union(b).distinct()
    if excluded:
        out = out.filter(~F.col("unit_id").isin(list(excluded)))
    return out


def _first_match(col: str, pattern: str):
    """First match of ``pattern`` in ``col``; null for no match or null text."""
    return F.nullif(F.regexp_extract(F.col(col), pattern, 0), F.lit(""))


def unit_attributes(units: DataFrame, fuel: str = WIND_FUEL) -> DataFrame:
    """Farm type, zone and connection type of each wind register row.

    A row is kept when at least one attribute matches; repeated register rows
    stay repeated, so check the key before joining on it.
    """
    out = units.filter(F.col("fuel") == fuel).select(
        "entity_id",
        "name",
        _first_match("detailed_fuel", FARM_TYPE_PATTERN).alias("windfarm_type"),
        _first_match("sys_zone", ZONE_PATTERN).alias("zone"),
        _first_match("entity_id", CONNECTION_PATTERN).alias("connection_type"),
        "operators",
        "tech_owner",
        "location",
    )
    return out.filter(
        F.col("windfarm_type").isNotNull() | F.col("zone").isNotNull()
        | F.col("connection_type").isNotNull()
    )


def unit_capacity(volumes: DataFrame) -> DataFrame:
    """Capacity proxy in MW per unit: the largest half-hourly remaining-plan
    energy, doubled, over all stored half-hours."""
    return volumes.groupBy("unit_id").agg(F.max(F.col("co_volume") * 2).alias("capacity"))


def metadata_problems(volumes: DataFrame, units: DataFrame, zones: DataFrame) -> DataFrame:
    """Units of a profile whose energy the wind reports lose, count twice or leave
    without farm type or zone: one row per unit and problem, with the bid energy at
    stake.  Everything but the sum over ``volumes`` is as small as the register."""
    at_stake = volumes.groupBy("unit_id").agg(F.coalesce(F.sum("bid_volume"), F.lit(0.0)).alias("bid_volume"))
    register = units.groupBy(F.col("entity_id").alias("unit_id")).agg(
        F.coalesce(F.max(F.col("fuel") == WIND_FUEL), F.lit(False)).alias("wind"),
        F.coalesce(F.max(F.lower(F.trim("fuel")) == WIND_FUEL.lower()), F.lit(False)).alias("almost"))
    known = zones.select(F.col("name").alias("zone")).distinct().withColumn("on_map", F.lit(True))
    attributes = unit_attributes(units).join(known, "zone", "left").groupBy(F.col("entity_id").alias("unit_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("windfarm_type").alias("types"), F.count("zone").alias("zones"), F.count("on_map").alias("on_map"))
    of_wind = lambda condition: F.coalesce(F.col("wind"), F.lit(False)) & condition
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    problems = {
        "no_metadata": F.col("wind").isNull(),
        "misspelt_wind": ~F.col("wind") & F.col("almost"),
        "counted_twice": of_wind(count("rows") > 1),
        "no_farm_type": of_wind(count("types") == 0),
        "no_zone": of_wind(count("zones") == 0),
        "unknown_zone": of_wind(count("zones") > count("on_map")),
    }
    found = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in problems.items()]))
    return at_stake.join(register, "unit_id", "left").join(attributes, "unit_id", "left").select("unit_id", F.explode(found).alias("problem"), "bid_volume")


def load_factor(view: DataFrame, capacity: DataFrame, dims) -> DataFrame:
    """Load factor per group of ``dims``.

    The mean over the group's rows of ``co + offer - bid`` energy, divided by
    the mean capacity of the distinct units in the group, each unit counted
    once; null when that mean is 0.  ``load_factor_normalized`` doubles it,
    since half-hourly energy is divided by MW.  Aggregated per unit first, so
    each group reduces to one row per unit before the final grouping.
    """
    dims = list(dims)
    gen = F.col("co_volume") + F.col("offer_volume") - F.col("bid_volume")
    per_unit = (
        view.withColumn("_gen", gen)
        .groupBy(*dims, "unit_id")
        .agg(F.sum("_gen").alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .join(capacity, "unit_id", "left")
    )
    g = per_unit.groupBy(*dims).agg(
        (F.sum("_sum") / F.sum("_n")).alias("_mean"),
        F.avg("capacity").alias("_cap"),
    )
    lf = F.try_divide(F.col("_mean"), F.nullif(F.col("_cap"), F.lit(0.0)))
    return g.select(*dims, lf.alias("load_factor"), (lf * 2).alias("load_factor_normalized"))


# Reference SQL (DuckDB) for the fleet lists and unit attributes.
FLEET_UNITS_SQL = "SELECT DISTINCT entity_id AS unit_id FROM bm_units WHERE fuel = 'Wind'"

MERGE_FLEETS_SQL = """
SELECT entity_id AS unit_id FROM bm_units WHERE fuel = 'CCGT'
UNION
SELECT plant_id FROM plant_list WHERE plant_fuel = 'CCGT'
"""

UNIT_ATTRIBUTES_SQL = r"""
SELECT * FROM (
  SELECT entity_id, name,
         nullif(regexp_extract(detailed_fuel, '[A-Za-z]+shore'), '') AS windfarm_type,
         nullif(regexp_extract(sys_zone, 'Z\d+'), '') AS zone,
         nullif(regexp_extract(entity_id, '[A-Z0-9]_'), '') AS connection_type,
         operators, tech_owner, location
  FROM bm_units WHERE fuel = 'Wind')
WHERE windfarm_type IS NOT NULL OR zone IS NOT NULL OR connection_type IS NOT NULL
"""


def _metadata_problems_sql() -> str:
    from gridflow.operators.dispatch import DISPATCH_VOLUMES_SQL

    return f"""
WITH v AS (SELECT unit_id, coalesce(sum(bid_volume), 0) AS bid_volume FROM ({DISPATCH_VOLUMES_SQL}) GROUP BY unit_id),
a AS ({UNIT_ATTRIBUTES_SQL}),
wind AS (SELECT * FROM v WHERE unit_id IN (SELECT entity_id FROM bm_units WHERE fuel = 'Wind'))
SELECT unit_id, 'no_metadata' AS problem, bid_volume FROM v WHERE unit_id NOT IN (SELECT entity_id FROM bm_units)
UNION ALL SELECT unit_id, 'misspelt_wind', bid_volume FROM v WHERE unit_id NOT IN (SELECT unit_id FROM wind)
  AND unit_id IN (SELECT entity_id FROM bm_units WHERE lower(trim(fuel)) = 'wind')
UNION ALL SELECT unit_id, 'counted_twice', bid_volume FROM wind WHERE (SELECT count(*) FROM a WHERE entity_id = unit_id) > 1
UNION ALL SELECT unit_id, 'no_farm_type', bid_volume FROM wind WHERE unit_id NOT IN (SELECT entity_id FROM a WHERE windfarm_type IS NOT NULL)
UNION ALL SELECT unit_id, 'no_zone', bid_volume FROM wind WHERE unit_id NOT IN (SELECT entity_id FROM a WHERE zone IS NOT NULL)
UNION ALL SELECT unit_id, 'unknown_zone', bid_volume FROM wind WHERE unit_id IN (SELECT entity_id FROM a WHERE zone NOT IN (SELECT name FROM wind_zones))
"""


METADATA_PROBLEMS_SQL = _metadata_problems_sql()
