"""What shedding energy on instruction costs, band by band.

These work on the half-hourly profile with band energies and incomes (see
``dispatch.band_income``).  Energy shed is negative there; missing values count
as 0 in every sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.config import BAND_DEPTH, BID_SENTINELS

# Energy in MWh above which a half-hour counts as one with shedding.
LEAST_SHED = 0.001


def band_volume(side: str):
    """Energy of one side over all bands."""
    return sum((F.coalesce(f"{side}_vol_{k}", F.lit(0.0)) for k in range(1, BAND_DEPTH + 1)), F.lit(0.0))


def curtailment_cost(summary: DataFrame) -> DataFrame:
    """Bid energy, income and average price of every unit and UTC month."""
    month = F.trunc(F.to_date("ts"), "month")
    g = summary.groupBy("unit_id", month.alias("month")).agg(F.sum(band_volume("bid")).alias("bid_volume"), F.sum("bid_income").alias("bid_income"))
    return g.withColumn("average_price", F.try_divide("bid_income", "bid_volume"))


def wind_curtailment_share(volumes: DataFrame, mix: DataFrame) -> DataFrame:
    """Energy that the fleet of ``volumes`` shed each UTC day against national wind
    output (half-hourly means in MW), over the half-hours that the latter has."""
    shed = volumes.groupBy("ts").agg(F.sum("bid_volume").alias("bid"))
    both = mix.select("ts", (F.col("wind") / 2).alias("output")).join(shed, "ts", "left")
    daily = both.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("half_hours"), F.sum("output").alias("wind_output"), F.coalesce(-F.sum("bid"), F.lit(0.0)).alias("curtailed"))
    return daily.withColumn("curtailed_share", F.try_divide("curtailed", "wind_output"))


def constraint_cost(summary: DataFrame, wind: DataFrame, gas: DataFrame) -> DataFrame:
    """Payments to wind units to shed and to gas units raised in the same half-hours,
    per UTC day.  A unit in both fleets counts as wind."""
    fleets = gas.join(wind, "unit_id", "left_anti").withColumn("fleet", F.lit("gas")).union(wind.withColumn("fleet", F.lit("wind")))
    of = lambda fleet, value: F.coalesce(F.sum(F.when(F.col("fleet") == fleet, value)), F.lit(0.0))
    half_hours = summary.join(fleets, "unit_id").groupBy("ts").agg(
        (-of("wind", band_volume("bid"))).alias("wind_shed"), of("wind", F.col("bid_income")).alias("wind_paid"),
        of("gas", band_volume("offer")).alias("gas_raised"), of("gas", F.col("offer_income")).alias("gas_paid"),
    ).where(F.col("wind_shed") > LEAST_SHED)
    sums = ("wind_shed", "wind_paid", "gas_raised", "gas_paid")
    return half_hours.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("half_hours"), *[F.sum(c).alias(c) for c in sums]).withColumn(
        "total_paid", F.col("wind_paid") + F.col("gas_paid"))


def _bids_on_offer():
    """The energy that a unit could shed at each price: its bands share out the plan
    of the half-hour, the first one first.  Unpriced bands take their share too."""
    left, bids = F.greatest("fpn_volume", F.lit(0.0)), []
    for k in range(1, BAND_DEPTH + 1):
        price = F.col(f"bid_price_{k}")
        share = F.least(left, F.greatest(F.coalesce(-F.col(f"bid_width_{k}") / 2, F.lit(0.0)), F.lit(0.0)))
        bids.append(F.struct(F.when(~price.isin(*BID_SENTINELS), price).alias("price"), share.alias("energy")))
        left = left - share
    return F.filter(F.array(*bids), lambda b: b["price"].isNotNull() & (b["energy"] > 0))


def merit_order_premium(summary: DataFrame) -> DataFrame:
    """What shedding cost in each half-hour beyond the cheapest bids of all units.

    Bids are summed by price before a half-hour's are put in order, so that a task
    holds its distinct prices, not its units."""
    none = F.lit(None).cast("double")
    taken = F.struct(none.alias("price"), none.alias("energy"), (-band_volume("bid")).alias("shed"), F.col("bid_income").alias("paid"))
    offered = F.transform(_bids_on_offer(), lambda b: F.struct(b["price"].alias("price"), b["energy"].alias("energy"), none.alias("shed"), none.alias("paid")))
    prices = summary.select("ts", F.inline(F.concat(F.array(taken), offered))).groupBy("ts", "price").agg(
        *[F.sum(c).alias(c) for c in ("energy", "shed", "paid")])
    half_hour = Window.partitionBy("ts")
    dearer = half_hour.orderBy(F.desc_nulls_last("price")).rowsBetween(Window.unboundedPreceding, -1)
    needed = F.greatest(F.col("total") - F.coalesce(F.sum("energy").over(dearer), F.lit(0.0)), F.lit(0.0))
    return (
        prices.withColumn("total", F.sum("shed").over(half_hour)).withColumn("used", F.least("energy", needed))
        .groupBy("ts").agg(
            F.sum("shed").alias("shed"), F.sum("paid").alias("paid"), F.sum("energy").alias("on_offer"),
            F.sum(-F.col("price") * F.col("used")).alias("cheapest"))
        .where(F.col("shed") > LEAST_SHED).withColumn("cheapest_paid", F.when(F.col("on_offer") >= F.col("shed"), F.col("cheapest")))
        .select("ts", "shed", "paid", "cheapest_paid", (F.col("paid") - F.col("cheapest_paid")).alias("premium"))
    )


def band_bid_delta(ext: DataFrame, summary: DataFrame) -> DataFrame:
    """The export's accepted bid levels against our bid energy summed over bands."""
    levels = ("accepted_bid_level_mw", "accepted_undo_bid_mw")
    e = ext.where("ts IS NOT NULL").select("unit_id", "ts", *levels)
    ours = summary.join(e.select("unit_id").distinct(), "unit_id", "left_semi").select("unit_id", "ts", band_volume("bid").alias("band_bid_volume"))
    return e.join(ours, ["unit_id", "ts"], "full").select(
        "unit_id", "ts", "band_bid_volume", (F.col(levels[0]) + F.col(levels[1]) - 2 * F.col("band_bid_volume")).alias("band_bid_delta"))


def _band_energy_sql() -> str:
    """Energy and income of each unit and half-hour by bands, from the definition:
    bands are filled minute by minute, and unpriced energy moves inward."""
    from gridflow.operators.acceptances import ACCEPTED_MINUTE_LEVEL_SQL
    from gridflow.operators.ladder import PRICE_LADDER_SQL
    from gridflow.operators.segments import MINUTE_PLAN_SQL

    ks = range(1, BAND_DEPTH + 1)
    sides = {"bid": ("greatest", ">", "<", "(-999, -9999)"), "offer": ("least", "<", ">", "(9999)")}
    filled, energy, moved, sums = [], [], [], []
    for side, (limit, wrong, has, unpriced) in sides.items():
        for k in ks:
            left = " - ".join(["D", *[f"{side}_e{j}" for j in range(1, k)]])
            width = f"{side}_width_{k}"
            filled.append(f"CASE WHEN D IS NULL THEN NULL WHEN {width} IS NULL THEN {left} ELSE {limit}({width}, {left}) END AS {side}_e{k}")
            v = f"({side}_e{k} + lead({side}_e{k}) OVER w) / 2 * date_diff('minute', ts, lead(ts) OVER w) / 60.0"
            energy.append(f"CASE WHEN {v} {wrong} 0 THEN NULL ELSE {v} END AS {side}_v{k}")
        carried = f"{side}_v{BAND_DEPTH}"
        for k in reversed(ks[1:]):
            price = f"{side}_price_{k}"
            moved += [f"coalesce({carried} {has} 0 AND ({price} IS NULL OR {price} IN {unpriced}), false) AS {side}_m{k}",
                      f"CASE WHEN {side}_m{k} THEN 0 ELSE {carried} END AS {side}_y{k}",
                      f"CASE WHEN {side}_m{k} THEN {side}_v{k - 1} + {carried} ELSE {side}_v{k - 1} END AS {side}_x{k - 1}"]
            carried = f"{side}_x{k - 1}"
        moved.append(f"CASE WHEN {side}_price_1 IN {unpriced} THEN 0 ELSE {carried} END AS {side}_y1")
        sums += ["sum(" + " + ".join(f"coalesce({side}_y{k}, 0)" for k in ks) + f") AS {side}_volume",
                 "sum(" + " + ".join(f"coalesce({side}_y{k} * {side}_price_{k}, 0)" for k in ks) + f") AS {side}_income"]
    return f"""
WITH mp AS ({MINUTE_PLAN_SQL}),
am AS ({ACCEPTED_MINUTE_LEVEL_SQL}),
lad AS ({PRICE_LADDER_SQL}),
keys AS (SELECT unit_id, ts FROM mp UNION SELECT unit_id, ts FROM am),
d AS (
  SELECT k.unit_id, k.ts, CASE WHEN am.level > mp.mel THEN mp.mel ELSE am.level END - mp.fpn AS D,
         lad.* EXCLUDE (unit_id, ts, settlement_period)
  FROM keys k
  LEFT JOIN mp ON mp.unit_id = k.unit_id AND mp.ts = k.ts
  LEFT JOIN am ON am.unit_id = k.unit_id AND am.ts = k.ts
  LEFT JOIN lad ON lad.unit_id = k.unit_id AND lad.ts = time_bucket(INTERVAL 30 MINUTE, k.ts)
), filled AS (SELECT *, {", ".join(filled)} FROM d),
energy AS (SELECT *, {", ".join(energy)} FROM filled WINDOW w AS (PARTITION BY unit_id ORDER BY ts)),
moved AS (SELECT *, {", ".join(moved)} FROM energy)
SELECT unit_id, time_bucket(INTERVAL 30 MINUTE, ts) AS ts, {", ".join(sums)} FROM moved GROUP BY ALL
"""


# Reference SQL (DuckDB) for the costs, on band energies from their definition.
BAND_ENERGY_SQL = _band_energy_sql()

CURTAILMENT_COST_SQL = f"""
SELECT unit_id, CAST(date_trunc('month', ts) AS DATE) AS month, sum(bid_volume) AS bid_volume, sum(bid_income) AS bid_income,
       sum(bid_income) / nullif(sum(bid_volume), 0) AS average_price
FROM ({BAND_ENERGY_SQL}) WHERE unit_id IN (SELECT entity_id FROM bm_units WHERE fuel = 'Wind') GROUP BY ALL
"""

CONSTRAINT_COST_SQL = f"""
WITH wind AS (SELECT DISTINCT entity_id AS unit_id FROM bm_units WHERE fuel = 'Wind'),
gas AS (SELECT entity_id AS unit_id FROM bm_units WHERE fuel = 'CCGT' UNION SELECT plant_id FROM plant_list WHERE plant_fuel = 'CCGT'
        EXCEPT SELECT unit_id FROM wind),
h AS (
  SELECT ts, -coalesce(sum(bid_volume) FILTER (unit_id IN (FROM wind)), 0) AS wind_shed,
         coalesce(sum(bid_income) FILTER (unit_id IN (FROM wind)), 0) AS wind_paid,
         coalesce(sum(offer_volume) FILTER (unit_id IN (FROM gas)), 0) AS gas_raised,
         coalesce(sum(offer_income) FILTER (unit_id IN (FROM gas)), 0) AS gas_paid
  FROM ({BAND_ENERGY_SQL}) GROUP BY ts
)
SELECT CAST(ts AS DATE) AS day, count(*) AS half_hours, sum(wind_shed) AS wind_shed, sum(wind_paid) AS wind_paid,
       sum(gas_raised) AS gas_raised, sum(gas_paid) AS gas_paid, sum(wind_paid) + sum(gas_paid) AS total_paid
FROM h WHERE wind_shed > {LEAST_SHED} GROUP BY ALL
"""


def _merit_order_sql() -> str:
    from gridflow.operators.dispatch import DISPATCH_VOLUMES_SQL
    from gridflow.operators.ladder import PRICE_LADDER_SQL

    bands = " UNION ALL ".join(
        f"SELECT unit_id, ts, {k} AS k, bid_price_{k} AS price, greatest(-coalesce(bid_width_{k}, 0) / 2, 0) AS width FROM lad" for k in range(1, BAND_DEPTH + 1))
    return f"""
WITH paid AS (SELECT ts, -sum(bid_volume) AS shed, sum(bid_income) AS paid FROM ({BAND_ENERGY_SQL}) GROUP BY ts HAVING shed > {LEAST_SHED}),
lad AS ({PRICE_LADDER_SQL}),
bands AS (SELECT *, sum(width) OVER (PARTITION BY unit_id, ts ORDER BY k) AS through FROM ({bands})),
bids AS (
  SELECT b.ts, b.unit_id, k, price, least(through, greatest(fpn_volume, 0)) - least(through - width, greatest(fpn_volume, 0)) AS energy
  FROM bands b JOIN ({DISPATCH_VOLUMES_SQL}) v ON v.unit_id = b.unit_id AND v.ts = b.ts
), ranked AS (
  SELECT *, sum(energy) OVER (PARTITION BY ts ORDER BY price DESC, unit_id, k) AS through
  FROM bids WHERE price NOT IN (-999, -9999) AND energy > 0
), least_cost AS (
  SELECT p.ts, sum(-price * greatest(least(energy, shed - through + energy), 0)) AS cost, sum(energy) AS on_offer
  FROM paid p JOIN ranked r ON r.ts = p.ts GROUP BY p.ts
)
SELECT p.ts, shed, paid, CASE WHEN on_offer >= shed THEN cost END AS cheapest_paid, paid - cheapest_paid AS premium
FROM paid p LEFT JOIN least_cost c ON c.ts = p.ts
"""


MERIT_ORDER_PREMIUM_SQL = _merit_order_sql()


def _with_other_sql() -> tuple[str, str]:
    from gridflow.operators.dispatch import DISPATCH_VOLUMES_SQL
    from gridflow.operators.reconcile import BENCHMARK_TO_UTC_SQL

    return f"""
WITH r AS (SELECT DISTINCT ON (ts, settlement_period) ts, wind FROM fuel_mix ORDER BY ts, settlement_period, ingest_seq),
n AS (SELECT time_bucket(INTERVAL 30 MINUTE, ts) AS ts, avg(wind) / 2 AS output FROM r GROUP BY 1),
s AS (SELECT ts, sum(bid_volume) AS bid FROM ({DISPATCH_VOLUMES_SQL})
      WHERE unit_id IN (SELECT entity_id FROM bm_units WHERE fuel = 'Wind') GROUP BY ts)
SELECT CAST(n.ts AS DATE) AS day, count(*) AS half_hours, sum(output) AS wind_output, coalesce(-sum(bid), 0) AS curtailed,
       coalesce(-sum(bid), 0) / nullif(sum(output), 0) AS curtailed_share
FROM n LEFT JOIN s ON s.ts = n.ts GROUP BY ALL
""", f"""
WITH e AS (SELECT * FROM ({BENCHMARK_TO_UTC_SQL}) WHERE ts IS NOT NULL),
o AS (SELECT * FROM ({BAND_ENERGY_SQL}) WHERE unit_id IN (SELECT unit_id FROM e))
SELECT coalesce(e.unit_id, o.unit_id) AS unit_id, coalesce(e.ts, o.ts) AS ts, bid_volume AS band_bid_volume,
       accepted_bid_level_mw + accepted_undo_bid_mw - 2 * bid_volume AS band_bid_delta
FROM e FULL JOIN o ON o.unit_id = e.unit_id AND o.ts = e.ts
"""


WIND_CURTAILMENT_SHARE_SQL, BAND_BID_DELTA_SQL = _with_other_sql()
