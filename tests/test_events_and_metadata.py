"""Spells of shedding and faults of the unit register on rows worked out by hand."""

from datetime import datetime, timedelta

from gridflow.operators.events import curtailment_events
from gridflow.operators.fleet import metadata_problems

START = datetime(2021, 1, 5, 23, 57)


def test_a_spell_crosses_midnight_and_ends_at_the_first_row_without_shedding(spark):
    bids = [None, -1.0, -2.0, -3.0, -4.0, 0.0, -5.0, -1e-7]
    numbers = [1, 1, 1, 2, 1, 1, 3, 3]
    rows = []
    for i, (bid, number) in enumerate(zip(bids, numbers)):
        ts = START + timedelta(minutes=i)
        rows.append(("A", ts.date(), ts, ts + timedelta(minutes=1), number, 10.0, bid))
    minutes = spark.createDataFrame(rows, "unit_id string, day date, ts timestamp_ntz, nx_ts timestamp_ntz, acc_number long, FV double, bid double")
    found = sorted(tuple(r) for r in curtailment_events(minutes).collect())
    at = lambda i: START + timedelta(minutes=i)
    assert found == [("A", at(1), at(5), 2, 40.0, 10.0), ("A", at(6), at(7), 1, 10.0, 5.0)]


def test_every_problem_of_the_register_is_found(spark):
    register = [
        ("T_SOUND", "Wind", "onshore", "Z1"), ("T_TWICE", "Wind", "onshore", "Z1"), ("T_TWICE", "Wind", "onshore", "Z1"),
        ("T_UNTYPED", "Wind", None, "Z1"), ("T_NOWHERE", "Wind", "offshore", None), ("T_FAR", "Wind", "offshore", "Z99"),
        ("bare", "Wind", None, None), ("T_SPELT", " WIND ", "onshore", "Z1"), ("T_GAS", "CCGT", None, None), ("T_BLANK", None, None, None)]
    units = spark.createDataFrame(
        [(*r, None, None, None, None) for r in register],
        "entity_id string, fuel string, detailed_fuel string, sys_zone string, name string, operators string, tech_owner string, location string")
    ids = {r[0] for r in register} | {"T_UNLISTED"}
    volumes = spark.createDataFrame([(u, b) for u in ids for b in (-1.5, None, -0.5)], "unit_id string, bid_volume double")
    found = metadata_problems(volumes, units, spark.createDataFrame([("Z1",), ("Z2",)], "name string")).collect()
    assert {r.bid_volume for r in found} == {-2.0}
    assert sorted((r.unit_id, r.problem) for r in found) == sorted([
        ("T_TWICE", "counted_twice"), ("T_UNTYPED", "no_farm_type"), ("T_NOWHERE", "no_zone"), ("T_FAR", "unknown_zone"),
        ("bare", "no_farm_type"), ("bare", "no_zone"), ("T_SPELT", "misspelt_wind"), ("T_UNLISTED", "no_metadata")])
