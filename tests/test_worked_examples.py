"""Hand-worked half-hours of the profile.

A unit plans 100 MW and may export 500 MW, each in two segments (00:00 to
00:30 and 00:30 to 01:00); one acceptance runs 00:00 to 00:30; both periods
carry the same ladder: offers +1 (30 MW at 50) and +2 (40 MW at 70), bids
-1 (-30 MW at 20) and -2 (-70 MW at 10).  All values are made up for the
test.  Expected MWh are for the 00:00 half-hour.
"""

from datetime import datetime

import pytest

from gridflow.operators.ladder import band_columns
from gridflow.plans import profile as prof

T0 = datetime(2024, 1, 1, 0, 0)
T30 = datetime(2024, 1, 1, 0, 30)
T60 = datetime(2024, 1, 1, 1, 0)
UNIT = "T_TEST-1"

LEVEL_SCHEMA = (
    "ingest_seq bigint, record_type string, unit_id string, settlement_period int, "
    "from_time timestamp_ntz, from_level double, to_time timestamp_ntz, to_level double, "
    "ingested_at timestamp_ntz"
)
ACC_SCHEMA = (
    "ingest_seq bigint, unit_id string, settlement_period int, acceptance_number bigint, "
    "acceptance_time timestamp_ntz, from_time timestamp_ntz, from_level double, "
    "to_time timestamp_ntz, to_level double, active_flag string, deemed_bid_offer_flag string, "
    "so_flag string, stor_provider_flag string, rr_instruction_flag string, "
    "rr_schedule_flag string, ingested_at timestamp_ntz"
)
PAIR_SCHEMA = (
    "ingest_seq bigint, unit_id string, pair_number int, settlement_period int, "
    "from_time timestamp_ntz, from_level double, to_time timestamp_ntz, to_level double, "
    "bid_price double, offer_price double, ingested_at timestamp_ntz"
)


def levels(spark, mel=500.0, second_pn=100.0, second_start=T30):
    second_end = second_start.replace(minute=30) if second_start.minute == 0 else T60
    rows = [
        (1, "PN", UNIT, 1, T0, 100.0, T30, 100.0, T0),
        (2, "PN", UNIT, 2, second_start, second_pn, second_end, second_pn, T0),
        (3, "MEL", UNIT, 1, T0, mel, T30, mel, T0),
        (4, "MEL", UNIT, 2, T30, mel, T60, mel, T0),
    ]
    return spark.createDataFrame(rows, LEVEL_SCHEMA)


def acceptances(spark, segs):
    rows = [
        (i + 1, UNIT, 1, num, T0, f, fl, t, tl, "T", "F", "F", "F", "F", "F", T0)
        for i, (num, f, fl, t, tl) in enumerate(segs)
    ]
    return spark.createDataFrame(rows, ACC_SCHEMA)


def pairs(spark, offer2_price=70.0, bid1_price=20.0):
    ladder = [(1, 30.0, 50.0, 0.0), (2, 40.0, offer2_price, 0.0),
              (-1, -30.0, 0.0, bid1_price), (-2, -70.0, 0.0, 10.0)]
    rows = []
    seq = 1
    for start, end, sp in ((T0, T30, 1), (T30, T60, 2)):
        for pair, width, offer, bid in ladder:
            rows.append((seq, UNIT, pair, sp, start, width, end, width, bid, offer, T0))
            seq += 1
    return spark.createDataFrame(rows, PAIR_SCHEMA)


def half_hour(spark, lv, acc, pr, at=T0):
    p = prof.balancing_profile(lv, acc, pr).filter(f"ts = TIMESTAMP_NTZ'{at}'").collect()
    assert len(p) == 1
    return p[0]


def close(a, b):
    if b is None:
        return a is None
    return a is not None and abs(a - b) < 1e-9


T10 = datetime(2024, 1, 1, 0, 10)
T20 = datetime(2024, 1, 1, 0, 20)
T01 = datetime(2024, 1, 1, 0, 1)

CASES = {
    # name: (level kwargs, acceptance segments, pair kwargs, expected)
    "flat offer": ({}, [(1, T0, 160.0, T30, 160.0)], {},
                   dict(fpn_volume=50, co_volume=50, offer_volume=30, offer_vol_1=15, offer_vol_2=15,
                        bid_volume=None, bid_vol_1=None, bid_vol_2=None)),
    "flat bid": ({}, [(1, T0, 40.0, T30, 40.0)], {},
                 dict(fpn_volume=50, co_volume=20, offer_volume=None, offer_vol_1=None, offer_vol_2=None,
                      bid_volume=-30, bid_vol_1=-15, bid_vol_2=-15)),
    "ramp": ({}, [(1, T0, 100.0, T30, 160.0)], {},
             dict(fpn_volume=50, co_volume=50, offer_volume=15, offer_vol_1=11.25, offer_vol_2=3.75,
                  bid_volume=None)),
    "limit": ({"mel": 120.0}, [(1, T0, 160.0, T30, 160.0)], {},
              dict(fpn_volume=50, co_volume=50, offer_volume=10, offer_vol_1=10, offer_vol_2=None)),
    "override and resume": (
        {}, [(1, T0, 160.0, T30, 160.0), (2, T10, 130.0, T20, 130.0)], {},
        dict(fpn_volume=50, co_volume=50, offer_volume=24.5, offer_vol_1=15, offer_vol_2=9.5)),
    "offer sentinel": ({}, [(1, T0, 160.0, T30, 160.0)], {"offer2_price": 9999.0},
                       dict(fpn_volume=50, co_volume=50, offer_volume=30, offer_vol_1=30, offer_vol_2=None)),
    "beyond the ladder": ({}, [(1, T0, 200.0, T30, 200.0)], {},
                          dict(fpn_volume=50, co_volume=50, offer_volume=50, offer_vol_1=15, offer_vol_2=35)),
    "bid sentinel": ({}, [(1, T0, 40.0, T30, 40.0)], {"bid1_price": -9999.0},
                     dict(fpn_volume=50, co_volume=20, offer_volume=None, bid_volume=None,
                          bid_vol_1=None, bid_vol_2=-15)),
    "crossing": ({}, [(1, T0, 70.0, T01, 160.0)], {},
                 dict(fpn_volume=50, co_volume=50, offer_volume=0.25, offer_vol_1=None, offer_vol_2=0.25,
                      bid_volume=None)),
    "plan step": ({"second_pn": 40.0}, [(1, T0, 160.0, T30, 160.0)], {},
                  dict(fpn_volume=49.5, co_volume=49.5, offer_volume=30.5, offer_vol_1=15, offer_vol_2=15.5)),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_worked_example(spark, case):
    lv_kw, acc_segs, pr_kw, expected = CASES[case]
    row = half_hour(spark, levels(spark, **lv_kw), acceptances(spark, acc_segs), pairs(spark, **pr_kw))
    got = {k: row[k] for k in expected}
    assert all(close(got[k], v) for k, v in expected.items()), (got, expected)


def test_gap_is_booked_where_it_starts(spark):
    """With the second plan segment moved to 02:00 the whole gap integrates
    into the 00:30 half-hour: 100 MW over 1.5 hours."""
    two = datetime(2024, 1, 1, 2, 0)
    lv = levels(spark, second_start=two)
    row = half_hour(spark, lv, acceptances(spark, [(1, T0, 160.0, T30, 160.0)]), pairs(spark), at=T30)
    assert close(row["fpn_volume"], 150.0) and close(row["co_volume"], 150.0)
    assert row["offer_volume"] is None and row["bid_volume"] is None


def test_flat_offer_income(spark):
    row = half_hour(
        spark, levels(spark), acceptances(spark, [(1, T0, 160.0, T30, 160.0)]), pairs(spark)
    )
    assert close(row["offer_income"], 1800.0)
    assert close(row["vwa_offer_price"], 60.0)


def test_flat_bid_income(spark):
    row = half_hour(
        spark, levels(spark), acceptances(spark, [(1, T0, 40.0, T30, 40.0)]), pairs(spark)
    )
    assert close(row["bid_income"], -450.0)
    assert close(row["vwa_bid_price"], 15.0)


def test_gap_is_bridged_unless_limited(spark):
    """The plan pauses from 00:30 to 03:00 (made-up values): by default the
    00:30 half-hour books the whole bridged gap, 100 MW for 2.5 h; with a
    one-hour limit nothing is integrated across it."""
    t3 = datetime(2024, 1, 1, 3, 0)
    t330 = datetime(2024, 1, 1, 3, 30)
    rows = [
        (1, "PN", UNIT, 1, T0, 100.0, T30, 100.0, T0),
        (2, "PN", UNIT, 7, t3, 100.0, t330, 100.0, T0),
    ]
    lv = spark.createDataFrame(rows, LEVEL_SCHEMA)
    acc = spark.createDataFrame([], ACC_SCHEMA)
    pr = spark.createDataFrame([], PAIR_SCHEMA)

    def fpn(max_gap):
        out = prof.dispatch_volumes(lv, acc, pr, max_gap_minutes=max_gap).collect()
        return {r["ts"]: r["fpn_volume"] for r in out}

    bridged, limited = fpn(None), fpn(60)
    assert bridged[T0] == pytest.approx(50.0) and limited[T0] == pytest.approx(50.0)
    assert bridged[T30] == pytest.approx(250.0)
    assert limited[T30] == pytest.approx(0.0)
    assert bridged[t3] == pytest.approx(50.0) and limited[t3] == pytest.approx(50.0)


def test_minute_rows_do_not_carry_the_ladder(spark):
    """Prices and widths join the half-hourly sums, which are far fewer rows."""
    inputs = prof.prepare_inputs(levels(spark), acceptances(spark, [(1, T0, 120.0, T30, 120.0)]), pairs(spark))
    ladder = set(band_columns())
    assert not ladder & set(prof.minute_volumes(inputs).columns)
    assert ladder <= set(prof.dispatch_summary(inputs).columns)


def test_volumes_read_the_ladder_once(spark):
    """Only band energies need the ladder of the next day's first row."""
    tables = levels(spark), acceptances(spark, [(1, T0, 120.0, T30, 120.0)]), pairs(spark)
    plan = prof.dispatch_volumes(*tables)._jdf.queryExecution().optimizedPlan().toString()
    reads = [line for line in plan.splitlines() if "LogicalRDD" in line and "pair_number" in line]
    assert len(reads) == 1, plan


def test_minutes_stay_within_their_unit_day(spark):
    """A half-hour is summed without a table row for each of its minutes."""
    p = prof.balancing_profile(levels(spark), acceptances(spark, [(1, T0, 120.0, T30, 120.0)]), pairs(spark))
    assert "sequence(i_lo" not in p._jdf.queryExecution().optimizedPlan().toString()
