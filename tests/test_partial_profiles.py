"""Ranged and refreshed profiles equal the full run, across gaps of many days."""

import random
from datetime import datetime, timedelta

import pytest

from gridflow.plans import profile
from gridflow.sources import sinks
from gridflow.streaming import refresh
from helpers import assert_same

LEVELS = ("ingest_seq long, record_type string, unit_id string, settlement_period int, from_time timestamp_ntz, from_level double, "
          "to_time timestamp_ntz, to_level double, ingested_at timestamp_ntz")
ACCEPTED = ("ingest_seq long, unit_id string, acceptance_number long, acceptance_time timestamp_ntz, from_time timestamp_ntz, "
            "from_level double, to_time timestamp_ntz, to_level double")
PAIRS = ("ingest_seq long, unit_id string, pair_number int, settlement_period int, from_time timestamp_ntz, to_time timestamp_ntz, "
         "from_level double, bid_price double, offer_price double, ingested_at timestamp_ntz")
DAY = datetime(2021, 3, 1)


@pytest.fixture(scope="module")
def tables(spark):
    """Sparse made-up data: days without any row, and segments of up to three days."""
    draw = random.Random(5)
    levels, accepted, pairs = [], [], []
    for n in range(60):
        unit, start = f"U{n % 3}", DAY + timedelta(minutes=30 * draw.randrange(48 * 24))
        if start.day % 4 == 0:
            continue
        end = start + timedelta(minutes=draw.choice([30, 30, 90, 600, 4000]))
        levels.append((n, draw.choice(["PN", "PN", "MEL"]), unit, 1, start, draw.uniform(0, 50), end, draw.uniform(0, 50), DAY))
        if n % 3:
            accepted.append((n, unit, n, start, start, draw.uniform(0, 50), end, draw.uniform(0, 50)))
        for at in range(4):
            begin = start + timedelta(minutes=30 * at)
            pairs += [(8 * n + 2 * at + (k > 0), unit, k, 1, begin, begin + timedelta(minutes=30), 20.0 * k, 5.0, 9.0, DAY) for k in (-1, 1)]
    return spark.createDataFrame(levels, LEVELS), spark.createDataFrame(accepted, ACCEPTED), spark.createDataFrame(pairs, PAIRS)


@pytest.fixture(scope="module")
def full(tables):
    return profile.balancing_profile(*tables).toPandas()


@pytest.mark.parametrize("start, end", [("2021-03-05", "2021-03-09"), ("2021-03-03 11:30:00", None), (None, "2021-03-17 07:00:00")])
def test_range_equals_the_full_run(tables, full, start, end):
    got = profile.balancing_profile(*tables, start=start, end=end).toPandas()
    want = full[(full.ts >= (start or "2000-01-01")) & (full.ts < (end or "2100-01-01"))]
    assert len(want) > 20
    assert_same(got, want, ["unit_id", "ts"], tol=1e-9)


def test_refresh_equals_the_full_run(spark, tables, full, tmp_path):
    target = f"{tmp_path}/profile"
    late = "ingest_seq % 7 = 3"
    early = [t.where(f"NOT {late}") for t in tables]
    sinks.upsert_table(spark, profile.balancing_profile(*early), target)
    changes = [t.where(late).select("unit_id", "from_time", "to_time") for t in tables]
    refresh.refresh_unit_days(spark, changes[0].union(changes[1]).union(changes[2]), *tables, target)
    assert_same(spark.read.parquet(target).drop("day").toPandas(), full, ["unit_id", "ts"], tol=1e-9)
    # rows taken back: what they alone gave has to go, whole days included
    refresh.refresh_unit_days(spark, changes[0].union(changes[1]).union(changes[2]), *early, target)
    assert_same(spark.read.parquet(target).drop("day").toPandas(), profile.balancing_profile(*early).toPandas(), ["unit_id", "ts"], tol=1e-9)
