"""Feed parsing, quarantine and calendar edge cases on small built inputs.

Payload bodies and benchmark lines here are made up for the tests.
"""

from datetime import date, datetime

from pyspark.sql import functions as F

from gridflow.functions.time import recency_key, settlement_period, week_from_jan1
from gridflow.operators import periods
from gridflow.plans import loading
from gridflow.sources import feeds

PAYLOAD_SCHEMA = (
    "payload_id bigint, feed string, settlement_date date, settlement_period int, "
    "requested_at timestamp_ntz, http_status int, body string"
)

HEAD = '<?xml version="1.0" encoding="UTF-8"?><response><responseBody><responseList>'
TAIL = "</responseList></responseBody></response>"


def pn(unit, f, t, lf, lt, sp=1):
    return (f"<item><recordType>PN</recordType><bmUnitID> {unit} </bmUnitID>"
            f"<settlementPeriod>{sp}</settlementPeriod><timeFrom>{f}</timeFrom><timeTo>{t}</timeTo>"
            f"<pnLevelFrom>{lf}</pnLevelFrom><pnLevelTo>{lt}</pnLevelTo></item>")


def bod(unit, pair, f, t, w, bp, op):
    return (f"<item><bmUnitID>{unit}</bmUnitID><bidOfferPairNumber>{pair}</bidOfferPairNumber>"
            f"<timeFrom>{f}</timeFrom><timeTo>{t}</timeTo><bidOfferLevelFrom>{w}</bidOfferLevelFrom>"
            f"<bidOfferLevelTo>{w}</bidOfferLevelTo><bidPrice>{bp}</bidPrice><offerPrice>{op}</offerPrice></item>")


def payloads(spark):
    d = date(2024, 1, 1)
    at = datetime(2024, 1, 2)
    one = pn("U1", "2024-01-01 00:00:00", "2024-01-01 00:30:00", "10", "20")
    two = pn("U1", "2024-01-01 00:30:00", "2024-01-01 01:00:00", "20", "bad")
    rows = [
        (1, "PHYBMDATA", d, 1, at, 200, HEAD + one + TAIL),              # one item
        (2, "PHYBMDATA", d, 2, at, 200, HEAD + one + two + TAIL),        # repeat + new
        (3, "PHYBMDATA", d, 3, at, 200, HEAD + one + two),               # truncated
        (4, "PHYBMDATA", d, 4, at, 503, None),                           # no body
        (5, "PHYBMDATA", d, 5, at, 204, "<response><responseBody></responseBody></response>"),
        (6, "BOD", d, 7, at, 200, HEAD + bod("U1", "1.0", "2024-01-01 03:00:00", "2024-01-01 03:30:00", 5, 1, 2)
         + bod("U1", "-1", "2024-01-01 03:00:00", "2024-01-01 03:30:00", -5, "x", 2) + TAIL),
        (7, "BOD", d, 8, at, 200, "   "),
    ]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_physical_items_dedupe_and_bad_fields(spark):
    lv = loading.physical_levels(payloads(spark)).orderBy("from_time").collect()
    assert len(lv) == 2
    assert lv[0]["unit_id"] == "U1" and lv[0]["payload_id"] == 1
    assert lv[1]["to_level"] is None and lv[1]["from_level"] == 20.0


def test_ladder_items_take_request_period(spark):
    pr = feeds.typed_pairs(feeds.feed_items(payloads(spark), feeds.LADDER)).collect()
    assert len(pr) == 1  # the item with an unparseable bid price is dropped
    assert pr[0]["pair_number"] == 1 and pr[0]["settlement_period"] == 7


def test_quarantine_reasons(spark):
    q = {r["payload_id"]: r["reason"] for r in feeds.quarantine(payloads(spark)).collect()}
    assert q == {3: "malformed", 4: "no_body", 5: "no_items", 7: "no_body"}


def test_each_body_is_parsed_once(spark, tmp_path):
    payloads(spark).write.parquet(str(tmp_path / "payloads"))
    stored = spark.read.parquet(str(tmp_path / "payloads"))
    for feed, fields in feeds.FIELDS.items():
        plan = feeds.feed_items(stored, feed)._jdf.queryExecution().executedPlan().toString()
        assert plan.count(f"StructField({fields[-1]},") == 1, plan


def test_clock_change_days(spark):
    days = spark.createDataFrame(
        [(date(2020, 10, 25),), (date(2021, 3, 28),), (date(2021, 1, 5),)], "settlement_date date"
    )
    cal = periods.periods_of_dates(days).groupBy("settlement_date").count().collect()
    counts = {r["settlement_date"]: r["count"] for r in cal}
    assert counts == {date(2020, 10, 25): 50, date(2021, 3, 28): 46, date(2021, 1, 5): 48}


def test_settlement_period_of_utc_time(spark):
    df = spark.createDataFrame(
        [(datetime(2020, 10, 25, 1, 30),), (datetime(2021, 6, 1, 23, 0),)], "ts timestamp_ntz"
    )
    sps = [r[0] for r in df.select(settlement_period("ts")).collect()]
    # 01:30 UTC on the autumn change is 01:30 GMT, the 6th half-hour after
    # 23:00 UTC (local midnight) -> period 6; 23:00 UTC in June is local
    # midnight of the next day -> period 1.
    assert sps == [6, 1]


def test_week_from_first_of_january(spark):
    df = spark.createDataFrame([(datetime(2021, 2, 15),)], "ts timestamp_ntz")
    assert df.select(week_from_jan1("ts")).first()[0] == 8


def test_missing_periods_counts_failed_requests(spark):
    p = payloads(spark).filter(F.col("feed") == "PHYBMDATA")
    missing = periods.missing_periods(p).collect()
    got = {r["settlement_period"] for r in missing}
    assert 1 not in got and 2 not in got
    assert {3, 4, 5}.issubset(got) and len(got) == 46


def test_recency_key_orders_like_time_then_sequence(spark):
    # Ties in time, negative and extreme sequences, and times before 1970.
    rows = [
        (datetime(2021, 3, 1, 12, 0, 0, 1), 5),
        (datetime(2021, 3, 1, 12, 0, 0, 1), -7),
        (datetime(2021, 3, 1, 12, 0, 0, 1), 9223372036854775807),
        (datetime(2021, 3, 1, 12, 0, 0, 2), -9223372036854775808),
        (datetime(2021, 3, 1, 12, 0), 9223372036854775807),
        (datetime(1969, 12, 31, 23, 59, 59), 0),
        (datetime(1969, 12, 31, 23, 59, 59), 1),
        (datetime(2099, 1, 1), 3),
        (datetime(2021, 3, 1, 12, 0), 0),
    ]
    df = spark.createDataFrame(rows, "ingested_at timestamp_ntz, ingest_seq long")
    got = [
        (r.ingested_at, r.ingest_seq)
        for r in df.orderBy(recency_key()).collect()
    ]
    assert got == sorted(rows)
    top = df.agg(F.max(recency_key()).alias("k")).first()["k"]
    best = df.filter(recency_key() == top).collect()
    assert [(r.ingested_at, r.ingest_seq) for r in best] == [max(rows)]
