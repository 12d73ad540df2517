"""Bid-offer ladders.

Each half-hour a unit declares priced MW bands: positive pair numbers are
offers (more output, at ``offer_price``), negative ones bids (less output, at
``bid_price``).  The profile uses the first five bands each side, counted
outward from the plan by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.config import BAND_DEPTH
from gridflow.functions.time import ntz_lit, recency_of

PAIR_KEY = ("unit_id", "from_time", "pair_number")


def band_columns(depth: int = BAND_DEPTH) -> list[str]:
    """Ladder column names in output order."""
    out = []
    for side in ("offer", "bid"):
        out += [f"{side}_width_{k}" for k in range(1, depth + 1)]
        out += [f"{side}_price_{k}" for k in range(1, depth + 1)]
    return out


def latest_pairs(pairs: DataFrame) -> DataFrame:
    """One row per unit, period start and pair: the latest ingested, then the
    highest ingest sequence.  Re-sent ladders collapse map-side."""
    # Each field is taken by the same unique key, so all come from one row;
    # scalar values and a decimal key keep the aggregation hash-based.
    key = recency_of(pairs)
    fields = ("settlement_period", "from_level", "bid_price", "offer_price")
    return (
        pairs.groupBy(*PAIR_KEY)
        .agg(*[F.max_by(c, key).alias(c) for c in fields])
        .withColumn("day", F.to_date("from_time"))
    )


def price_ladder(latest: DataFrame, depth: int = BAND_DEPTH) -> DataFrame:
    """Five widths and prices a side per unit and half-hour.

    Input is :func:`latest_pairs` output, ideally co-located by unit and day.
    Pair 0 is dropped.  Offer band ``k`` is the k-th positive pair in
    ascending number and bid band ``k`` the k-th negative pair in descending
    number, by position, so pairs +1 and +3 are bands 1 and 2.  Widths are
    ``from_level`` (negative for bids); sentinel prices are kept as values.
    Missing bands, and the absent side of a one-sided ladder, are null.
    """
    side = F.when(F.col("pair_number") > 0, F.lit("offer")).otherwise(F.lit("bid"))
    w = Window.partitionBy("unit_id", "day", "from_time", "side").orderBy(
        F.abs(F.col("pair_number"))
    )
    ranked = (
        latest.filter(F.col("pair_number") != 0)
        .withColumn("side", side)
        .withColumn("band", F.row_number().over(w))
        .filter(F.col("band") <= depth)
        .withColumn(
            "price",
            F.when(F.col("side") == "offer", F.col("offer_price")).otherwise(F.col("bid_price")),
        )
    )
    aggs = [F.max("settlement_period").alias("settlement_period")]
    for s in ("offer", "bid"):
        for what, src in (("width", "from_level"), ("price", "price")):
            for k in range(1, depth + 1):
                hit = (F.col("side") == s) & (F.col("band") == k)
                aggs.append(F.max(F.when(hit, F.col(src))).alias(f"{s}_{what}_{k}"))
    return (
        ranked.groupBy("unit_id", "day", "from_time")
        .agg(*aggs)
        .withColumnRenamed("from_time", "ts")
        .select("unit_id", "day", "ts", "settlement_period", *band_columns(depth))
    )


def _listed(units):
    """Rows of the listed units; ``None`` keeps every unit."""
    return F.lit(True) if units is None else F.col("unit_id").isin(list(units))


def select_bid_offers(pairs: DataFrame, units, start, end=None) -> DataFrame:
    """Ladder rows a profile run reads: listed units with
    ``start <= from_time`` and, when ``end`` is given, ``from_time <= end``."""
    cond = _listed(units) & (F.col("from_time") >= ntz_lit(start))
    if end is not None:
        cond = cond & (F.col("from_time") <= ntz_lit(end))
    return pairs.filter(cond)


def _ladder_select_list(depth: int = BAND_DEPTH) -> str:
    parts = []
    for side, sign, price in (("offer", "o", "offer_price"), ("bid", "b", "bid_price")):
        for k in range(1, depth + 1):
            parts.append(f"max(CASE WHEN side = '{sign}' AND band = {k} THEN from_level END) AS {side}_width_{k}")
        for k in range(1, depth + 1):
            parts.append(f"max(CASE WHEN side = '{sign}' AND band = {k} THEN {price} END) AS {side}_price_{k}")
    return ",\n  ".join(parts)


# Reference SQL (DuckDB) for the price ladder, from its definition.
PRICE_LADDER_SQL = f"""
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY unit_id, from_time, pair_number ORDER BY ingested_at DESC, ingest_seq DESC) AS rn
    FROM bid_offer_pairs)
  WHERE rn = 1 AND pair_number <> 0
), r AS (
  SELECT *, CASE WHEN pair_number > 0 THEN 'o' ELSE 'b' END AS side,
         row_number() OVER (PARTITION BY unit_id, from_time, pair_number > 0
                            ORDER BY abs(pair_number)) AS band
  FROM l
)
SELECT unit_id, from_time AS ts, max(settlement_period) AS settlement_period,
  {_ladder_select_list()}
FROM r WHERE band <= {BAND_DEPTH}
GROUP BY unit_id, from_time
"""
