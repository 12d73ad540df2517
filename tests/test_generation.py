"""Half-hourly means over hand-made readings around the autumn clock change."""

from datetime import date, datetime

from gridflow.config import FUEL_MEASURES
from gridflow.plans import reporting


def test_means_per_settlement_period(spark, tmp_path):
    at = lambda h, m: datetime(2020, 10, 25, h, m)
    readings = [(1, at(0, 0), 3, 10), (2, at(0, 25), 3, 20), (3, at(0, 25), 3, 20), (4, at(0, 30), 4, -7), (5, at(1, 0), 3, 5)]
    columns = ", ".join(f"{c} int" for c in FUEL_MEASURES)
    rows = [(s, t, p, *[v] * len(FUEL_MEASURES)) for s, t, p, v in readings]
    spark.createDataFrame(rows, f"ingest_seq long, ts timestamp_ntz, settlement_period int, {columns}").write.parquet(f"{tmp_path}/fuel_mix.parquet")
    got = reporting.fuel_mix_half_hourly(spark, str(tmp_path)).orderBy("ts").collect()
    assert [(r.ts, r.settlement_date, r.settlement_period, r.readings, r.wind, r.intnsl) for r in got] == [
        (at(0, 0), date(2020, 10, 25), 3, 2, 15.0, 15.0), (at(0, 30), date(2020, 10, 25), 4, 1, -7.0, -7.0),
        (at(1, 0), date(2020, 10, 25), 5, 1, 5.0, 5.0)]
