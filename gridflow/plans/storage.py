"""Storing profiles: cleaning, upserts, fleet runs and report snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import fresh_path
from gridflow.functions.numbers import round_half_even
from gridflow.operators import fleet as fleet_ops
from gridflow.operators import reports
from gridflow.plans import profile as prof
from gridflow.sources import sinks
from gridflow.sources import tables as T


def sanitize(df: DataFrame, columns, decimals: int = 3) -> DataFrame:
    """Round ``columns`` to ``decimals`` (ties to even); NaN and infinities
    become null."""
    for c in columns:
        df = df.withColumn(c, round_half_even(c, decimals))
    return df


def _raw(spark, root):
    return (
        T.read_table(spark, root, T.LEVELS),
        T.read_table(spark, root, T.ACCEPTANCES),
        T.read_table(spark, root, T.PAIRS),
    )


def sanitize_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Half-hourly volumes rounded for storage."""
    return sanitize(prof.dispatch_volumes(*_raw(spark, root)), prof.VOLUME_COLUMNS)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the work dir and read it back, which
    cuts the lineage before it is used more than once."""
    path = fresh_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the volumes of the first half of the span, then the whole span
    twice, into an empty date-partitioned table, and read it back."""
    vols = stage(spark, prof.dispatch_volumes(*_raw(spark, root)), "volumes")
    bounds = vols.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    target = fresh_path(spark, "volumes-table")
    if bounds["lo"] is not None:
        mid = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
        first_half = vols.filter(F.col("ts") <= F.lit(str(mid)).cast("timestamp_ntz"))
        for batch in (first_half, vols, vols):
            sinks.upsert_table(spark, batch, target)
    else:
        sinks.append_table(vols.withColumn("day", F.to_date("ts")), target, ["day"])
    return spark.read.parquet(target).select("unit_id", "ts", *prof.VOLUME_COLUMNS)


def run_fleet_profile(
    spark: SparkSession,
    levels: DataFrame,
    acceptances: DataFrame,
    pairs: DataFrame,
    units: DataFrame,
    plants: DataFrame,
    start,
    end,
    target: str,
) -> dict:
    """Profile the wind and gas fleets over ``[start, end)`` (``None`` leaves a side
    open) and store them.

    The stored rows equal those of a run over all time.  Wind keeps the
    nineteen-column view and is upserted on unit and half-hour, so reruns
    replace what they recompute; gas keeps the full profile and is appended.
    Numbers are rounded for storage.
    """
    wind = fleet_ops.fleet_units(units)
    gas = fleet_ops.merge_fleets(units, plants, "CCGT")
    out = {"wind": f"{target}/wind_profile", "gas": f"{target}/gas_profile"}

    w = prof.balancing_profile(levels, acceptances, pairs, fleet=wind, start=start, end=end)
    w = prof.wind_profile_projection(w)
    w = sanitize(w, [c for c in w.columns if c not in ("unit_id", "ts")])
    sinks.upsert_table(spark, w, out["wind"])

    g = prof.balancing_profile(levels, acceptances, pairs, fleet=gas, start=start, end=end)
    g = sanitize(g, [c for c in g.columns if c not in ("unit_id", "ts")])
    sinks.append_table(g.withColumn("day", F.to_date("ts")), out["gas"], ["day"])
    return out


def fleet_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fleet run over all stored data; returns both stored
    tables, told apart by ``fleet``.  Columns that wind doesn't keep are null."""
    out = run_fleet_profile(
        spark, *_raw(spark, root), T.read_table(spark, root, T.UNITS), T.read_table(spark, root, T.PLANTS),
        None, None, fresh_path(spark, "fleet"),
    )
    wind, gas = (spark.read.parquet(out[name]).drop("day").withColumn("fleet", F.lit(name)) for name in ("wind", "gas"))
    return gas.unionByName(wind, allowMissingColumns=True)


def materialize_view(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly-partitioned snapshot of the enriched wind profile
    and read it back."""
    units = T.read_table(spark, root, T.UNITS)
    enriched = reports.enrich_profile(
        prof.balancing_profile(*_raw(spark, root)),
        fleet_ops.fleet_units(units), fleet_ops.unit_attributes(units),
        T.read_table(spark, root, T.ZONES),
    )
    path = fresh_path(spark, "wind-view")
    sinks.materialize_view(enriched, path)
    return spark.read.parquet(path)
