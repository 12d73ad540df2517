"""Reconciliation views on half-hours worked out by hand."""

from datetime import datetime

import pytest

from gridflow.operators import dispatch

NOON, LATER = datetime(2021, 1, 5, 12), datetime(2021, 1, 5, 12, 30)


@pytest.fixture(scope="module")
def profile(spark):
    """Unit A sheds 6 MWh in two bands at -10 and -20 and is raised by 4 at 50; its
    next half-hour and unit B have nothing accepted."""
    columns = [f"{s}_{what}_{k}" for s in ("bid", "offer") for what in ("vol", "price", "width") for k in range(1, 6)]
    accepted = {
        "bid_volume": -6.0, "bid_income": 100.0, "vwa_bid_price": -100 / 6, "offer_volume": 4.5, "offer_income": 200.0, "vwa_offer_price": 200 / 4.5,
        "bid_vol_1": -2.0, "bid_vol_2": -4.0, "bid_price_1": -10.0, "bid_price_2": -20.0, "bid_width_1": -4.0, "bid_width_2": -8.0,
        "offer_vol_1": 4.0, "offer_price_1": 50.0, "fpn": 30.0}
    names = ["fpn", *[f"{s}_{c}" for s in ("bid", "offer") for c in ("volume", "income")], "vwa_bid_price", "vwa_offer_price", *columns]
    rows = [("A", NOON, *map(accepted.get, names)), ("A", LATER, *[None] * len(names)), ("B", NOON, *[None] * len(names))]
    return spark.createDataFrame(rows, "unit_id string, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in names))


def test_bands_that_do_not_add_up_are_found(profile):
    rows = dispatch.band_conservation(profile).collect()
    assert [(r.unit_id, r.ts, r.bid_gap, r.offer_gap) for r in rows] == [("A", NOON, 0.0, 0.5)]
