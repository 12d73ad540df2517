"""Truncation of superseded acceptances and their knots, worked by hand.

Acceptance 1 holds 100 MW from 00:00 to 01:00 (two segments); acceptance 2
holds 50 MW from 00:20 to 00:40 (two segments).  Values are made up for
the test.
"""

from datetime import datetime

from gridflow.operators import acceptances as acc_ops

SCHEMA = (
    "ingest_seq bigint, unit_id string, settlement_period int, acceptance_number bigint, "
    "acceptance_time timestamp_ntz, from_time timestamp_ntz, from_level double, "
    "to_time timestamp_ntz, to_level double, active_flag string, deemed_bid_offer_flag string, "
    "so_flag string, stor_provider_flag string, rr_instruction_flag string, "
    "rr_schedule_flag string, ingested_at timestamp_ntz"
)


def t(h, m):
    return datetime(2024, 1, 1, h, m)


def rows(spark):
    segs = [
        (1, 1, 1, t(0, 0), 100.0, t(0, 30), 100.0),
        (2, 1, 2, t(0, 30), 100.0, t(1, 0), 100.0),
        (3, 2, 1, t(0, 20), 50.0, t(0, 30), 50.0),
        (4, 2, 2, t(0, 30), 50.0, t(0, 40), 50.0),
        (5, 2, 2, t(0, 30), 50.0, t(0, 40), 50.0),  # a re-read copy
    ]
    data = [
        (seq, "U", sp, num, t(0, 0), f, fl, to, tl, "T", "F", "F", "F", "F", "F", t(0, 0))
        for seq, num, sp, f, fl, to, tl in segs
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_truncate_superseded(spark):
    out = acc_ops.truncate_superseded(rows(spark)).orderBy("acceptance_number", "from_time").collect()
    got = [(r["acceptance_number"], r["from_time"], r["to_time"], r["from_level"], r["to_level"]) for r in out]
    assert got == [
        (1, t(0, 0), t(0, 20), 100.0, 50.0),
        (2, t(0, 20), t(0, 30), 50.0, 50.0),
        (2, t(0, 30), t(0, 40), 50.0, 50.0),
    ]


def test_knots(spark):
    knots = acc_ops.acceptance_knots(acc_ops.truncate_superseded(rows(spark)))
    got = sorted((r["acceptance_number"], r["ts"], r["level"], r["kind"]) for r in knots.collect())
    assert got == [
        (1, t(0, 0), 100.0, "start"),
        (1, t(0, 20), 50.0, "end"),
        (2, t(0, 20), 50.0, "start"),
        (2, t(0, 30), 50.0, "start"),
        (2, t(0, 40), 50.0, "end"),
    ]


def test_interpolated_boundary_knot(spark):
    data = [(1, "U", 1, 7, t(0, 0), t(0, 15), 0.0, t(0, 45), 30.0,
             "T", "F", "F", "F", "F", "F", t(0, 0))]
    knots = acc_ops.acceptance_knots(acc_ops.truncate_superseded(spark.createDataFrame(data, SCHEMA)))
    got = sorted((r["ts"], r["level"], r["kind"]) for r in knots.collect())
    assert got == [(t(0, 15), 0.0, "start"), (t(0, 30), 15.0, "boundary"), (t(0, 45), 30.0, "end")]
