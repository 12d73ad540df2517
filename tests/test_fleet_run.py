"""The stored fleet run, the report snapshot and views that have no reference SQL."""

from pyspark.sql import functions as F

from gridflow.plans import jobs, reporting, storage
from helpers import assert_same


def test_fleet_run_stores_rounded_rows_of_the_full_profile(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = storage.fleet_profile(spark, root).toPandas()
    full = jobs.balancing_profile(spark, root).toPandas().set_index(["unit_id", "ts"])
    for fleet, units in (("wind", reporting.fleet_units(spark, root)), ("gas", reporting.merge_fleets(spark, root))):
        ids = {r.unit_id for r in units.collect()}
        own = got[got.fleet == fleet].set_index(["unit_id", "ts"]).drop(columns="fleet")
        want = full[full.index.get_level_values(0).isin(ids)]
        assert len(own) == len(want) and (fleet == "gas" or len(own))
        columns = [c for c in ("fpn_volume", "bid_volume", "bid_vol_1", "bid_price_1", "fpn") if c in own]
        assert_same(own[columns].reset_index(), want[columns].round(3).reset_index(), ["unit_id", "ts"], tol=1e-3)
    assert got[got.fleet == "wind"].bid_income.isna().all()


def test_enriched_reports_follow_from_the_profile(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    enriched = reporting.enrich_profile(spark, root).toPandas()
    wind = {r.unit_id for r in reporting.fleet_units(spark, root).collect()}
    assert set(enriched.unit_id) <= wind and enriched.bid_volume.notna().all()
    means = enriched.groupby(["zone", "windfarm_type"], dropna=False).vwa_bid_price.mean().reset_index(name="avg_bid_price")
    got = reporting.zone_price_map(spark, root).toPandas()
    assert_same(got.drop(columns="zone_geometry"), means)
    lows = enriched.assign(day_of_month=enriched.ts.dt.day)
    lows = lows[(lows.zone == "Z1") | lows.zone.between("Z2", "Z9")].groupby(
        ["zone", "windfarm_type", "day_of_month"], dropna=False).vwa_bid_price.min().reset_index(name="min_bid_price")
    assert_same(reporting.daily_min_bid_price(spark, root).toPandas(), lows)
    snapshot = storage.materialize_view(spark, root)
    assert snapshot.count() == len(enriched)
    assert snapshot.where(F.col("month") != F.trunc(F.to_date("ts"), "month")).isEmpty()
