"""The balancing profile: plan, limits, acceptances and ladder combined into
half-hourly energy, income and average price per band for every unit.

Shape of the physical plan:

1. each input is reduced where it is read (distinct segments, latest ladder
   pairs -- map-side partial aggregation) and cut into unit-day pieces;
2. one hash exchange per input on ``(unit_id, day)``, all with the same
   partition count, so the inputs are co-located;
3. a grouping without a further shuffle makes one row of each unit-day, whose
   minutes are computed and summed in arrays; only a one-row-per-unit-day summary
   moves, to bridge midnight.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.config import BAND_DEPTH
from gridflow.operators import acceptances as acc_ops
from gridflow.operators import days, dispatch, ladder as ladder_ops, reports, segments
from gridflow.operators.partitioning import colocate

K = range(1, BAND_DEPTH + 1)

VOLUME_COLUMNS = ["fpn_volume", "co_volume", "bid_volume", "offer_volume"]


def profile_columns() -> list[str]:
    """Column order of the half-hourly profile."""
    cols = ["unit_id", "ts", "fpn_unadjusted", "mel", "fpn"] + VOLUME_COLUMNS
    cols += [f"bid_vol_{k}" for k in K] + [f"offer_vol_{k}" for k in K]
    cols += [f"bid_price_{k}" for k in K] + [f"offer_price_{k}" for k in K]
    cols += [f"bid_width_{k}" for k in K] + [f"offer_width_{k}" for k in K]
    cols += [f"bid_income_{k}" for k in K] + [f"offer_income_{k}" for k in K]
    cols += ["bid_income", "offer_income", "vwa_bid_price", "vwa_offer_price"]
    return cols


@dataclass
class ProfileInputs:
    """The three co-located inputs of a profile run."""

    level_pieces: DataFrame
    acc_pieces: DataFrame
    ladder: DataFrame


def prepare_inputs(levels: DataFrame, acceptances: DataFrame, pairs: DataFrame, within=lambda df: df) -> ProfileInputs:
    """Reduce, cut and co-locate the raw tables by unit and day.  ``within``
    leaves some unit-days (``unit_id``, ``day``) of each.

    Every step of the profile groups or joins these inputs on keys that start with
    ``(unit_id, day)``, so none of them moves the pieces again.  The first minutes of
    days and the minutes themselves are computed from the same grouped rows, for
    which Spark reads and shuffles the inputs once.
    """
    lp = colocate(within(segments.level_pieces(levels)))
    ap = colocate(within(acc_ops.acceptance_pieces(acceptances)))
    lad = ladder_ops.price_ladder(colocate(within(ladder_ops.latest_pairs(pairs))))
    return ProfileInputs(lp, ap, lad)


def unit_days(inputs: ProfileInputs, plan: DataFrame | None = None, bands: bool = True) -> DataFrame:
    """The inputs as one row per unit and day (see :func:`gridflow.operators.dispatch.unit_days`)."""
    return dispatch.unit_days(inputs.level_pieces, inputs.acc_pieces, inputs.ladder, plan, bands)


def minute_volumes(inputs: ProfileInputs, max_gap_minutes: int | None = None) -> DataFrame:
    """Per-minute energy rows of every unit (see
    :func:`gridflow.operators.dispatch.minute_volumes` for ``max_gap_minutes``)."""
    return dispatch.minute_volumes(unit_days(inputs, bands=False), max_gap_minutes)


def dispatch_summary(inputs: ProfileInputs, max_gap_minutes: int | None = None, plan: DataFrame | None = None) -> DataFrame:
    """Half-hourly volumes, band volumes and ladder per unit, and the half-hourly
    ``plan`` if it is given."""
    return dispatch.half_hour_volumes(unit_days(inputs, plan), max_gap_minutes)


def balancing_profile(
    levels: DataFrame,
    acceptances: DataFrame,
    pairs: DataFrame,
    units=None,
    start=None,
    end=None,
    fleet: DataFrame | None = None,
    max_gap_minutes: int | None = None,
) -> DataFrame:
    """The full half-hourly profile of every unit (or of the listed ``units``
    or ``fleet`` DataFrame of unit ids).

    Half-hours with a plan or any accepted minute appear; the plan columns
    come from the time-weighted half-hourly plan, the rest from the minute
    integration.  Incomes and volume-weighted prices are added per band and
    side.  With ``start``/``end`` only the days of ``[start, end)`` are computed,
    and of each unit's next day with data, however far away, its first minute;
    the result equals the full run's rows in that range.  ``max_gap_minutes``
    stops integration across longer gaps between a unit's rows (by default
    gaps are bridged).
    """
    if fleet is not None:
        # A fleet is one row per unit; the semi-join keeps only its units.
        levels = levels.join(fleet, "unit_id", "left_semi")
        acceptances = acceptances.join(fleet, "unit_id", "left_semi")
        pairs = pairs.join(fleet, "unit_id", "left_semi")
    if units is not None:
        levels = levels.filter(F.col("unit_id").isin(list(units)))
        acceptances = acceptances.filter(F.col("unit_id").isin(list(units)))
        pairs = pairs.filter(F.col("unit_id").isin(list(units)))
    *tables, within = days.between(levels, acceptances, pairs, start, end)
    return reports.in_span(profile_of_days(*tables, within, max_gap_minutes), start, end)


def profile_of_days(levels: DataFrame, acceptances: DataFrame, pairs: DataFrame, within, max_gap_minutes: int | None = None) -> DataFrame:
    """The full profile of the unit-days that ``within`` leaves."""
    inputs = prepare_inputs(levels, acceptances, pairs, within)
    plan = segments.half_hour_plan(inputs.level_pieces)
    return dispatch.band_income(dispatch_summary(inputs, max_gap_minutes, plan)).select(*profile_columns())


def dispatch_volumes(
    levels: DataFrame, acceptances: DataFrame, pairs: DataFrame, max_gap_minutes: int | None = None, start=None, end=None
) -> DataFrame:
    """Plan, remaining-plan, bid and offer MWh per unit and half-hour, of all
    time or of ``[start, end)``."""
    *tables, within = days.between(levels, acceptances, pairs, start, end)
    summary = dispatch.half_hour_volumes(unit_days(prepare_inputs(*tables, within), bands=False), max_gap_minutes)
    return reports.in_span(summary, start, end).select("unit_id", "ts", *VOLUME_COLUMNS)


def priced_volumes(
    levels: DataFrame, acceptances: DataFrame, pairs: DataFrame, max_gap_minutes: int | None = None, start=None, end=None
) -> DataFrame:
    """The half-hourly volumes with band energies and incomes, for half-hours
    with minute rows."""
    *tables, within = days.between(levels, acceptances, pairs, start, end)
    summary = dispatch.band_income(dispatch_summary(prepare_inputs(*tables, within), max_gap_minutes))
    return reports.in_span(summary, start, end)


def band_volumes(profile: DataFrame) -> DataFrame:
    """Bid and offer energy per band with the ladder prices, per half-hour."""
    cols = ["unit_id", "ts", "bid_volume", "offer_volume"]
    cols += [f"bid_vol_{k}" for k in K] + [f"offer_vol_{k}" for k in K]
    cols += [f"bid_price_{k}" for k in K] + [f"offer_price_{k}" for k in K]
    return profile.select(*cols)


def band_income(profile: DataFrame) -> DataFrame:
    """Income per band and per side, with the side totals."""
    cols = ["unit_id", "ts"]
    cols += [f"bid_income_{k}" for k in K] + [f"offer_income_{k}" for k in K]
    cols += ["bid_income", "offer_income"]
    return profile.select(*cols)


def volume_weighted_price(profile: DataFrame) -> DataFrame:
    """Average accepted price per side: income divided by volume."""
    return profile.select(
        "unit_id", "ts", "bid_income", "bid_volume", "vwa_bid_price",
        "offer_income", "offer_volume", "vwa_offer_price",
    )


def wind_profile_projection(profile: DataFrame) -> DataFrame:
    """The nineteen-column wind view stored per unit and half-hour: plan,
    limit and capped plan, plan and remaining-plan energy, bid energy in the
    first two bands and in total, offer energy, and the first two bands'
    prices and widths each side."""
    return profile.select(
        "ts", "unit_id", "fpn_unadjusted", "mel", "fpn", "fpn_volume", "co_volume",
        "bid_vol_2", "bid_vol_1", "bid_volume", "offer_volume",
        "bid_price_2", "bid_price_1", "offer_price_1", "offer_price_2",
        "bid_width_2", "bid_width_1", "offer_width_1", "offer_width_2",
    )
