"""Minute-level dispatch against plan, and its half-hourly summary.

For every unit and minute with a plan or an accepted level:

* ``F``  -- the plan (PN) capped at the export limit (MEL);
* ``B``  -- the accepted level, lowered to MEL when above it;
* ``D = B - F`` -- the MW the unit was told to add (offer) or shed (bid).

Energy between one row and the unit's next row is integrated with the
trapezoid rule.  ``D`` is spread over the priced ladder bands, unpriced
volume rolls inward, and everything is summed per half-hour.

All inputs arrive co-located by ``(unit_id, day)`` and become one row per unit-day,
whose minutes are computed in arrays (see ``minutes``).  The last minute of a day
takes its successor from the first minute of the unit's next day with data (one small
row per unit-day), so no task ever holds a unit's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.config import BAND_DEPTH, BID_SENTINELS, OFFER_SENTINELS
from gridflow.functions.time import EPOCH
from gridflow.operators import minutes
from gridflow.operators.ladder import band_columns

K = range(1, BAND_DEPTH + 1)

# What minutes take of their half-hour's ladder; prices join the half-hourly sums.
WIDTHS = [f"{side}_width_{k}" for side in minutes.SIDES for k in K]
# The half-hourly plan, as it goes beside the sums.
PLAN = ["fpn_unadjusted", "mel", "fpn"]
SENTINELS = {"offer": OFFER_SENTINELS, "bid": BID_SENTINELS}


def _unpriced(bands: bool):
    """The bands of a ladder that cannot hold volume, as bits of one number: those
    with a sentinel price and, but for the first, those without a price.  Without
    ``bands`` only the first bid is looked at, which alone counts for the totals."""
    bits = F.lit(0)
    for side, k in [(side, k) for side in SENTINELS for k in K] if bands else [("bid", 1)]:
        out = F.coalesce(F.col(f"{side}_price_{k}").isin(*SENTINELS[side]), F.lit(k > 1))
        bits = bits + F.when(out, F.lit(minutes.band_bit(side, k))).otherwise(F.lit(0))
    return bits


def unit_days(level_pieces: DataFrame, acc_pieces: DataFrame, ladder: DataFrame, plan: DataFrame | None = None, bands: bool = True) -> DataFrame:
    """One row per unit and day with the ``rows`` of its levels, what is known of its
    ``half_hours``, and the first minute of the unit's next day with data
    (``next_ts``, ``next_B``, ``next_F`` and widths).

    Inputs: co-located level pieces, acceptance pieces, the price ladder, of which
    widths and prices are taken for ``bands`` only, and the half-hourly plan, if it is
    wanted beside the sums.  Rows are in the order in which the last one
    decides a minute that several share: of levels the latest start, then the latest
    load; of acceptances the highest number, then the earliest start, then the lowest
    ingest sequence."""
    since = F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col("from_time"))
    span = ["from_time", "i_lo", "i_hi", "n_minutes", "from_level", "to_level"]
    widths, known = (WIDTHS, band_columns()) if bands else ([], [])
    kind = F.when(F.col("record_type") == "PN", minutes.PLAN).otherwise(minutes.LIMIT)
    none = [F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(None).cast("int").alias("unpriced")]
    levels = (
        level_pieces.select("unit_id", "day", kind.alias("kind"), since.alias("since"), "latest_key", *span, *none)
        .unionByName(acc_pieces.select(
            "unit_id", "day", F.lit(minutes.ACCEPTED).alias("kind"), "acceptance_number", (-since).alias("since"),
            (-F.col("ingest_seq")).alias("before"), *span), allowMissingColumns=True)
    )
    ladder = ladder.select("unit_id", "day", F.col("ts").alias("at"), _unpriced(bands).alias("unpriced"), *known)
    order = ["kind", "acceptance_number", "since", "latest_key", "before"]

    def together(*half_hours: DataFrame) -> DataFrame:
        rows, columns = levels, ["at", "unpriced"]
        for table in half_hours:
            rows = rows.unionByName(table, allowMissingColumns=True)
            columns += [c for c in table.columns if c not in ("unit_id", "day", *columns)]
        return rows.groupBy("unit_id", "day").agg(
            F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), F.struct(*order, *span)))).alias("rows"),
            F.collect_list(F.when(F.col("at").isNotNull(), F.struct(*columns))).alias("half_hours"))

    beside = [] if plan is None else [plan.select("unit_id", "day", F.col("ts").alias("at"), *PLAN)]
    first = ["ts", "B", "F", *widths]
    schema = "unit_id string, day date, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in first[1:])
    by_day = Window.partitionBy("unit_id").orderBy("day")
    following = together(*[ladder] * bands).mapInArrow(minutes.over(lambda d: minutes.first_minutes(d, widths)), schema).select(
        "unit_id", "day", *[F.lead(c).over(by_day).alias("next_" + c) for c in first])
    return together(ladder, *beside).join(following, ["unit_id", "day"], "left")


def minute_volumes(days: DataFrame, max_gap_minutes: int | None = None) -> DataFrame:
    """Energy (MWh) of each minute row of :func:`unit_days`, from it and the unit's
    next row (``nx_ts``): plan ``FV``, remaining plan ``co``, ``bid`` and ``offer``.

    By default a gap between a row and the unit's next row is integrated
    like any other step, so its whole energy is booked to the half-hour
    where the gap starts.  With ``max_gap_minutes`` a row whose next row is
    further away than that is treated as the unit's last row: nothing is
    integrated across the gap.
    """
    schema = "unit_id string, day date, ts timestamp_ntz, nx_ts timestamp_ntz, acc_number long, FV double, co double, bid double, offer double"
    return days.mapInArrow(minutes.over(lambda d: minutes.minute_rows(d, max_gap_minutes)), schema)


def half_hour_volumes(days: DataFrame, max_gap_minutes: int | None = None) -> DataFrame:
    """Half-hourly sums of :func:`minute_volumes`.  If ``days`` has the bands of the
    ladder, also the energy in each band (``D`` spread over the ladder, unpriced volume
    rolled inward) with its prices and widths; likewise the half-hourly plan.  Every
    half-hour with a plan has a minute, where the plan starts.

    Empty plan and remaining-plan sums are 0; the bid and offer sums turn 0 into null.
    """
    given = set(days.schema["half_hours"].dataType.elementType.names)
    bands = set(WIDTHS) <= given
    known = {"unpriced": band_columns() if bands else [], "fpn_unadjusted": PLAN if set(PLAN) <= given else []}
    known = {with_value: names for with_value, names in known.items() if names}
    sums = ["fpn_volume", "co_volume", "bid_volume", "offer_volume"]
    if bands:
        sums += [f"{side}_vol_{k}" for side in ("bid", "offer") for k in K]
    columns = [*sums, *[c for names in known.values() for c in names]]
    schema = "unit_id string, day date, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in columns)
    return days.mapInArrow(minutes.over(lambda d: minutes.half_hours(d, bands, max_gap_minutes, known)), schema)


def band_income(summary: DataFrame) -> DataFrame:
    """Income per band and side (price x energy, missing as 0), the side
    totals, and the volume-weighted average price per side."""
    s = summary.withColumns({
        f"{side}_income_{k}": F.coalesce(
            F.col(f"{side}_price_{k}") * F.col(f"{side}_vol_{k}"), F.lit(0.0)
        )
        for side in ("bid", "offer")
        for k in K
    })
    totals = {}
    for side in ("bid", "offer"):
        total = None
        for k in K:
            c = F.col(f"{side}_income_{k}")
            total = c if total is None else total + c
        totals[f"{side}_income"] = total
    s = s.withColumns(totals)
    return s.withColumns({
        f"vwa_{side}_price": F.try_divide(F.col(f"{side}_income"), F.col(f"{side}_volume"))
        for side in ("bid", "offer")
    })


def band_conservation(profile: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Rows whose band energies do not add up to the side total.

    Missing volumes count as 0.  Bands need not add up where dispatch
    crosses the plan, a first-band sentinel masks bids, or volume runs past
    five bands; this finds those rows.
    """
    p = profile
    out = []
    for side in ("bid", "offer"):
        bands = None
        for k in K:
            c = F.coalesce(F.col(f"{side}_vol_{k}"), F.lit(0.0))
            bands = c if bands is None else bands + c
        total = F.coalesce(F.col(f"{side}_volume"), F.lit(0.0))
        p = p.withColumn(f"{side}_band_sum", bands).withColumn(
            f"{side}_gap", total - F.col(f"{side}_band_sum")
        )
        out += [f"{side}_volume", f"{side}_band_sum", f"{side}_gap"]
    bad = (F.abs("bid_gap") > tolerance) | (F.abs("offer_gap") > tolerance)
    return p.filter(bad).select("unit_id", "ts", *out)


def _minute_volumes_sql() -> str:
    from gridflow.operators.acceptances import ACCEPTED_MINUTE_LEVEL_SQL
    from gridflow.operators.ladder import PRICE_LADDER_SQL
    from gridflow.operators.segments import MINUTE_PLAN_SQL

    return f"""
WITH mp AS ({MINUTE_PLAN_SQL}),
am AS ({ACCEPTED_MINUTE_LEVEL_SQL}),
lad AS ({PRICE_LADDER_SQL}),
keys AS (SELECT unit_id, ts FROM mp UNION SELECT unit_id, ts FROM am),
f AS (
  SELECT k.unit_id, k.ts, am.acceptance_number, mp.fpn AS F,
         CASE WHEN am.level > mp.mel THEN mp.mel ELSE am.level END AS B,
         lad.bid_price_1 AS bp1
  FROM keys k
  LEFT JOIN mp ON mp.unit_id = k.unit_id AND mp.ts = k.ts
  LEFT JOIN am ON am.unit_id = k.unit_id AND am.ts = k.ts
  LEFT JOIN lad ON lad.unit_id = k.unit_id AND lad.ts = time_bucket(INTERVAL 30 MINUTE, k.ts)
), g AS (
  SELECT *, lead(ts) OVER w AS nts, lead(B) OVER w AS nB, lead(F) OVER w AS nF
  FROM f WINDOW w AS (PARTITION BY unit_id ORDER BY ts)
), h AS (
  SELECT *, date_diff('minute', ts, nts) / 60.0 AS hrs FROM g
), v AS (
  SELECT *, (B + nB) / 2 * hrs AS BV, (F + coalesce(nF, F)) / 2 * hrs AS FV,
         coalesce(B > F, false) OR coalesce(nB > nF, false) AS up,
         coalesce(B < F, false) OR coalesce(nB < nF, false) AS down
  FROM h
)
SELECT unit_id, ts, nts, acceptance_number, FV,
  CASE WHEN up AND BV IS NOT NULL THEN greatest(BV - FV, 0) END AS offer,
  CASE WHEN bp1 IN (-999, -9999) THEN 0
       WHEN down AND BV IS NOT NULL THEN least(BV - FV, 0) END AS bid,
  CASE WHEN BV IS NULL AND FV > 0 THEN FV
       WHEN BV IS NULL AND (up OR down) THEN NULL
       WHEN up THEN FV WHEN down THEN BV ELSE FV END AS co
FROM v
"""


# Reference SQL (DuckDB) for the energy of each minute row and its half-hourly sums,
# built from the minute plan, accepted minute level and ladder definitions.
MINUTE_VOLUMES_SQL = _minute_volumes_sql()

DISPATCH_VOLUMES_SQL = f"""
SELECT unit_id, time_bucket(INTERVAL 30 MINUTE, ts) AS ts, coalesce(sum(FV), 0) AS fpn_volume, coalesce(sum(co), 0) AS co_volume,
       nullif(sum(bid), 0) AS bid_volume, nullif(sum(offer), 0) AS offer_volume
FROM ({MINUTE_VOLUMES_SQL}) GROUP BY ALL
"""
