"""Profile jobs over a folder of stored tables.

Each job takes a SparkSession and the root folder of the tables and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.operators import acceptances as acc_ops
from gridflow.operators import dispatch, ladder as ladder_ops, segments
from gridflow.operators.fleet import fleet_units
from gridflow.operators.partitioning import colocate
from gridflow.plans import profile as prof
from gridflow.sources import tables as T


def _inputs(spark: SparkSession, root: str):
    return (
        T.read_table(spark, root, T.LEVELS),
        T.read_table(spark, root, T.ACCEPTANCES),
        T.read_table(spark, root, T.PAIRS),
    )


def half_hour_plan(spark: SparkSession, root: str) -> DataFrame:
    """Time-weighted half-hourly plan and limit per unit, plan capped."""
    levels = T.read_table(spark, root, T.LEVELS)
    pieces = colocate(segments.level_pieces(levels))
    return segments.half_hour_plan(pieces).select("unit_id", "ts", "fpn_unadjusted", "mel", "fpn")


def minute_plan(spark: SparkSession, root: str) -> DataFrame:
    """Minute-by-minute plan and limit per unit, plan capped."""
    levels = T.read_table(spark, root, T.LEVELS)
    pieces = colocate(segments.level_pieces(levels))
    return segments.minute_plan(segments.level_minutes(pieces)).select(
        "unit_id", "ts", "pn", "mel", "fpn"
    )


def dedupe_acceptances(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance segments with re-read copies removed."""
    acc = T.read_table(spark, root, T.ACCEPTANCES)
    return acc_ops.dedupe_acceptances(acc).select(*acc_ops.ACCEPTANCE_COLUMNS)


def accepted_minute_level(spark: SparkSession, root: str) -> DataFrame:
    """Winning accepted level per unit and minute."""
    acc = T.read_table(spark, root, T.ACCEPTANCES)
    pieces = colocate(acc_ops.acceptance_pieces(acc))
    return acc_ops.accepted_minute_level(acc_ops.acceptance_minutes(pieces)).select(
        "unit_id", "ts", "acceptance_number", "level"
    )


def price_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Five priced bands a side per unit and half-hour."""
    pairs = T.read_table(spark, root, T.PAIRS)
    lad = ladder_ops.price_ladder(colocate(ladder_ops.latest_pairs(pairs)))
    return lad.drop("day")


def dispatch_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Plan, remaining-plan, bid and offer MWh per unit and half-hour."""
    return prof.dispatch_volumes(*_inputs(spark, root))


def balancing_profile(spark: SparkSession, root: str) -> DataFrame:
    """The full half-hourly profile of every unit."""
    return prof.balancing_profile(*_inputs(spark, root))


def band_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Bid and offer energy per price band and half-hour."""
    return prof.band_volumes(balancing_profile(spark, root))


def band_income(spark: SparkSession, root: str) -> DataFrame:
    """Income per price band and side per half-hour."""
    return prof.band_income(balancing_profile(spark, root))


def volume_weighted_price(spark: SparkSession, root: str) -> DataFrame:
    """Average accepted bid and offer price per half-hour."""
    return prof.volume_weighted_price(balancing_profile(spark, root))


def band_conservation(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows whose bands do not add up to the side total."""
    return dispatch.band_conservation(balancing_profile(spark, root))


def wind_profile_projection(spark: SparkSession, root: str) -> DataFrame:
    """The nineteen-column wind view of the profile."""
    return prof.wind_profile_projection(balancing_profile(spark, root))


def drop_idle_segments(spark: SparkSession, root: str) -> DataFrame:
    """Level segments without the idle ones (option switched on)."""
    return segments.drop_idle_segments(T.read_table(spark, root, T.LEVELS), enabled=True)


def truncate_superseded(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance segments cut where a newer acceptance takes over."""
    return acc_ops.truncate_superseded(T.read_table(spark, root, T.ACCEPTANCES))


def acceptance_knots(spark: SparkSession, root: str) -> DataFrame:
    """Knots of the truncated acceptances."""
    return acc_ops.acceptance_knots(acc_ops.truncate_superseded(T.read_table(spark, root, T.ACCEPTANCES)))


def profile_inputs(spark: SparkSession, root: str, units=None, start="2016-01-01", end=None) -> DataFrame:
    """Rows a profile run reads; by default those of the wind fleet from 2016 on."""
    tables = _inputs(spark, root)
    if units is None:
        fleet = fleet_units(T.read_table(spark, root, T.UNITS))
        tables = [t.join(fleet, "unit_id", "left_semi") for t in tables]
    return profile_inputs_for(*tables, units, start, end)


def profile_inputs_for(levels, acceptances, pairs, units, start, end=None) -> DataFrame:
    """Rows a profile run of ``units`` over ``[start, end]`` reads, each
    table by its own window rule, tagged with their source."""
    lv = segments.select_levels(levels, units, start, end).select(
        F.lit("levels").alias("source"), "ingest_seq", "unit_id", "from_time", "to_time"
    )
    ac = acc_ops.select_acceptances(acceptances, units, start, end).select(
        F.lit("acceptances").alias("source"), "ingest_seq", "unit_id", "from_time", "to_time"
    )
    pr = ladder_ops.select_bid_offers(pairs, units, start, end).select(
        F.lit("pairs").alias("source"), "ingest_seq", "unit_id", "from_time", "to_time"
    )
    return lv.unionByName(ac).unionByName(pr)


# Reference SQL (DuckDB) for the default profile run's inputs.
PROFILE_INPUTS_SQL = """
WITH fleet AS (SELECT DISTINCT entity_id AS unit_id FROM bm_units WHERE fuel = 'Wind')
SELECT 'levels' AS source, ingest_seq, unit_id, from_time, to_time FROM level_segments
WHERE unit_id IN (SELECT unit_id FROM fleet) AND record_type IN ('PN', 'MEL') AND from_time > TIMESTAMP '2016-01-01'
UNION ALL
SELECT 'acceptances', ingest_seq, unit_id, from_time, to_time FROM acceptances
WHERE unit_id IN (SELECT unit_id FROM fleet) AND from_time >= TIMESTAMP '2016-01-01'
UNION ALL
SELECT 'pairs', ingest_seq, unit_id, from_time, to_time FROM bid_offer_pairs
WHERE unit_id IN (SELECT unit_id FROM fleet) AND from_time >= TIMESTAMP '2016-01-01'
"""
