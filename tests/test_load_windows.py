"""Request windows of the fuel-mix load."""

from datetime import datetime

from gridflow.operators import periods


def test_windows_overlap_what_is_stored(spark):
    fuel = spark.createDataFrame([(datetime(2021, 1, 5, 10, 25),), (datetime(2021, 1, 5, 9),)], "ts timestamp_ntz")
    one = periods.load_windows(fuel, "2021-01-05 12:00:00.000001").collect()
    assert [tuple(r) for r in one] == [("incremental", datetime(2021, 1, 5, 9, 55), datetime(2021, 1, 5, 18, 0, 1))]
    days = periods.load_windows(fuel, None, "2021-02-28", "2021-03-01").orderBy("window_start").collect()
    assert [tuple(r) for r in days] == [
        ("backfill", datetime(2021, 2, 27, 23, 30), datetime(2021, 3, 1)), ("backfill", datetime(2021, 2, 28, 23, 30), datetime(2021, 3, 2))]
