"""Fleet, report and reconciliation jobs over a folder of stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.operators import fleet as fleet_ops
from gridflow.operators import costs, coverage, events, generation, reconcile, reports, segments
from gridflow.operators.partitioning import colocate
from gridflow.plans import loading
from gridflow.plans import profile as prof
from gridflow.sources import tables as T


def _raw(spark, root):
    return (
        T.read_table(spark, root, T.LEVELS),
        T.read_table(spark, root, T.ACCEPTANCES),
        T.read_table(spark, root, T.PAIRS),
    )


def _wind(spark, root):
    units = T.read_table(spark, root, T.UNITS)
    return fleet_ops.fleet_units(units), fleet_ops.unit_attributes(units)


def _wind_inputs(spark, root):
    """The raw tables with rows of the wind fleet alone, so that nothing else is profiled."""
    fleet, _ = _wind(spark, root)
    return [t.join(fleet, "unit_id", "left_semi") for t in _raw(spark, root)]


def _span(start, end) -> dict:
    """A report's range, whose end counts, as the profile takes it."""
    if end is not None:
        end = datetime.fromisoformat(str(end)) + timedelta(microseconds=1)
    return {"start": start, "end": end}


def _view(spark, root, start=None, end=None) -> DataFrame:
    fleet, attrs = _wind(spark, root)
    return reports.reporting_view(prof.dispatch_volumes(*_wind_inputs(spark, root), **_span(start, end)), fleet, attrs)


def _capacity(spark, root) -> DataFrame:
    return fleet_ops.unit_capacity(prof.dispatch_volumes(*_raw(spark, root)))


def _plan(spark, root) -> DataFrame:
    pieces = colocate(segments.level_pieces(T.read_table(spark, root, T.LEVELS)))
    return segments.half_hour_plan(pieces)


def _ext(spark, root) -> DataFrame:
    return reconcile.benchmark_to_utc(T.read_table(spark, root, T.DISPATCH_BENCHMARK))


def _enriched(spark, root, start=None, end=None) -> DataFrame:
    fleet, attrs = _wind(spark, root)
    profile = prof.balancing_profile(*_wind_inputs(spark, root), **_span(start, end))
    return reports.enrich_profile(profile, fleet, attrs, T.read_table(spark, root, T.ZONES))


# --- fleet ---------------------------------------------------------------

def fleet_units(spark: SparkSession, root: str) -> DataFrame:
    return fleet_ops.fleet_units(T.read_table(spark, root, T.UNITS))


def merge_fleets(spark: SparkSession, root: str, fuel: str = "CCGT", excluded=()) -> DataFrame:
    return fleet_ops.merge_fleets(
        T.read_table(spark, root, T.UNITS), T.read_table(spark, root, T.PLANTS), fuel, excluded
    )


def unit_attributes(spark: SparkSession, root: str) -> DataFrame:
    return fleet_ops.unit_attributes(T.read_table(spark, root, T.UNITS))


def unit_capacity(spark: SparkSession, root: str) -> DataFrame:
    return _capacity(spark, root)


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    return reports.calendar_parts(T.read_table(spark, root, T.LEVELS))


def zone_order(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_order(T.read_table(spark, root, T.ZONES))


# --- reports -------------------------------------------------------------

def unit_day_profile(spark: SparkSession, root: str, unit: str | None = None, day=None) -> DataFrame:
    """One unit's day; by default the first wind unit (by id) on its first
    day with data, chosen lazily as a one-row join."""
    view = _view(spark, root)
    if unit is not None and day is not None:
        return reports.unit_day_profile(view, unit, day)
    pick = view.select(F.struct("unit_id", F.to_date("ts").alias("day")).alias("k")).agg(
        F.min("k").alias("k")
    ).select("k.*")
    v = view.withColumn("day", F.to_date("ts")).join(pick, ["unit_id", "day"], "inner")
    g = v.groupBy("ts").agg(
        F.sum("co_volume").alias("co_volume"), F.sum("bid_volume").alias("bid_volume")
    )
    return g.unpivot(["ts"], ["co_volume", "bid_volume"], "measure", "value")


def unit_day_profile_all(spark: SparkSession, root: str) -> DataFrame:
    """Every wind unit's remaining-plan and bid energy per half-hour, by unit
    and day."""
    return reports.unit_day_profile_all(_view(spark, root))


def daily_curtailment(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return reports.daily_curtailment(_view(spark, root, start, end), start, end)


def _view_and_capacity(spark, root):
    """The reporting view and unit capacities from one computation of the
    volumes, written once to the work dir (as a stored profile would be)."""
    from gridflow.plans.storage import stage

    vols = stage(spark, prof.dispatch_volumes(*_wind_inputs(spark, root)), "volumes")
    fleet, attrs = _wind(spark, root)
    return reports.reporting_view(vols, fleet, attrs), fleet_ops.unit_capacity(vols)


def zone_load_factor(spark: SparkSession, root: str, first_year: int = 2016, last_year: int = 2021) -> DataFrame:
    view, cap = _view_and_capacity(spark, root)
    return reports.zone_load_factor(view, cap, first_year, last_year)


def type_load_factor(spark: SparkSession, root: str, first_year: int = 2016, last_year: int = 2021) -> DataFrame:
    view, cap = _view_and_capacity(spark, root)
    return reports.type_load_factor(view, cap, first_year, last_year)


def curtailed_vs_generated(spark: SparkSession, root: str, start=None, end=None, zones=None) -> DataFrame:
    return reports.curtailed_vs_generated(_view(spark, root, start, end), start, end, zones)


def zone_volume_map(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return reports.zone_volume_map(_view(spark, root, start, end), T.read_table(spark, root, T.ZONES), start, end)


def enrich_profile(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root)


def zone_price_map(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return reports.zone_price_map(_enriched(spark, root, start, end), start, end)


def daily_min_bid_price(spark: SparkSession, root: str, start=None, end=None, zones=None) -> DataFrame:
    return reports.daily_min_bid_price(_enriched(spark, root, start, end), start, end, zones)


def weekly_unit_bid_price(spark: SparkSession, root: str, start=None, end=None, rank_week=None) -> DataFrame:
    return reports.weekly_unit_bid_price(_enriched(spark, root, start, end), start, end, rank_week)


# --- reconciliation ------------------------------------------------------

def benchmark_to_utc(spark: SparkSession, root: str) -> DataFrame:
    return _ext(spark, root)


def plan_deltas(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.plan_deltas(_ext(spark, root), _plan(spark, root), prof.dispatch_volumes(*_raw(spark, root)))


def volume_deltas(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.volume_deltas(_ext(spark, root), prof.dispatch_volumes(*_raw(spark, root)))


def limit_adjusted_bid(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.limit_adjusted_bid(_ext(spark, root), _plan(spark, root))


def _joined(spark, root) -> DataFrame:
    return reconcile.join_benchmark(prof.balancing_profile(*_raw(spark, root)), _ext(spark, root))


def join_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return _joined(spark, root)


def band_totals(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.band_totals(prof.balancing_profile(*_raw(spark, root))).select(
        "unit_id", "ts", "bid_volume", "offer_volume", "bid_band_volume", "offer_band_volume",
        "bid_income", "offer_income", "bid_band_price", "offer_band_price",
    )


def price_errors(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.price_errors(_joined(spark, root))


def bid_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.bid_diagnostics(_joined(spark, root))


def ladder_deltas(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.ladder_deltas(
        prof.balancing_profile(*_raw(spark, root)), T.read_table(spark, root, T.BID_BENCHMARK)
    )


def fuel_mix_half_hourly(spark: SparkSession, root: str) -> DataFrame:
    """National generation by fuel per settlement period; re-read rows count once."""
    return generation.half_hourly_mix(loading.purge_fuel_mix(T.read_table(spark, root, T.FUEL_MIX)))


# --- coverage and costs ----------------------------------------------------

def profile_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which profile inputs are stored for every unit and day."""
    from gridflow.plans.storage import stage

    return coverage.coverage(stage(spark, coverage.stored_half_hours(*_raw(spark, root)), "half-hours"))


def curtailment_cost(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """What each wind unit earned or paid per month for shedding energy."""
    return costs.curtailment_cost(prof.priced_volumes(*_wind_inputs(spark, root), **_span(start, end)))


def wind_curtailment_share(spark: SparkSession, root: str) -> DataFrame:
    """Wind energy shed each day against national wind output."""
    return costs.wind_curtailment_share(prof.dispatch_volumes(*_wind_inputs(spark, root)), fuel_mix_half_hourly(spark, root))


def constraint_cost(spark: SparkSession, root: str) -> DataFrame:
    """Daily payments to shed wind and to raise gas in its place."""
    wind, gas = fleet_units(spark, root), merge_fleets(spark, root)
    both = wind.union(gas).distinct()
    inputs = [t.join(both, "unit_id", "left_semi") for t in _raw(spark, root)]
    return costs.constraint_cost(prof.priced_volumes(*inputs), wind, gas)


def band_bid_delta(spark: SparkSession, root: str) -> DataFrame:
    """The export's accepted bid levels against our bid energy by bands."""
    ext = _ext(spark, root)
    units = ext.select("unit_id").distinct()
    return costs.band_bid_delta(ext, prof.priced_volumes(*[t.join(units, "unit_id", "left_semi") for t in _raw(spark, root)]))


def curtailment_events(spark: SparkSession, root: str) -> DataFrame:
    """Each unbroken spell in which a wind unit was held below its plan."""
    return events.curtailment_events(prof.minute_volumes(prof.prepare_inputs(*_wind_inputs(spark, root))))


def merit_order_premium(spark: SparkSession, root: str) -> DataFrame:
    """What shedding cost beyond the cheapest bids of the whole market."""
    return costs.merit_order_premium(prof.priced_volumes(*_raw(spark, root)))


def metadata_problems(spark: SparkSession, root: str) -> DataFrame:
    """Units whose energy the wind reports lose or count twice, and why."""
    return fleet_ops.metadata_problems(
        prof.dispatch_volumes(*_raw(spark, root)), T.read_table(spark, root, T.UNITS), T.read_table(spark, root, T.ZONES))
