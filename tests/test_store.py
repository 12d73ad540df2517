"""The typed store: batches, order and repeats of a load change nothing."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridflow.operators import periods
from gridflow.plans import backfill, profile, store
from gridflow.sources import feeds, fetch
from gridflow.sources import tables as T
from helpers import assert_same

ITEMS = "<response><responseBody><responseList>{}</responseList></responseBody></response>"
PN = ("<item><recordType>PN</recordType><bmUnitID> U1 </bmUnitID><settlementPeriod>1</settlementPeriod>"
      "<timeFrom>2021-01-01 00:00:00</timeFrom><timeTo>2021-01-01 00:30:00</timeTo>"
      "<pnLevelFrom>{0}</pnLevelFrom><pnLevelTo>{0}</pnLevelTo></item>")


def made_up_payloads(spark, *rows):
    """(id, feed, period, body) of responses made up for the test."""
    return spark.createDataFrame(
        [(i, f, datetime(2021, 1, 1).date(), p, datetime(2021, 1, 1, 12), 200, b) for i, f, p, b in rows], fetch.PAYLOAD_SCHEMA)


def test_only_whole_documents_are_read(spark):
    good = ITEMS.format(PN.format(10))
    bodies = {
        1: good, 2: '<?xml version="1.0"?>\n<!-- a -->' + good + "\n", 3: good + "rest", 4: good + good,
        5: good.replace("response>", "reply>"), 6: good[:90], 7: " \n", 8: None, 9: "<response/>", 10: "text",
    }
    payloads = made_up_payloads(spark, *[(i, feeds.PHYSICAL, i, b) for i, b in bodies.items()])
    assert {r.payload_id: r.reason for r in feeds.quarantine(payloads).collect()} == {
        3: "malformed", 4: "malformed", 5: "no_items", 6: "malformed", 7: "no_body", 8: "no_body", 9: "no_items", 10: "malformed"}


def test_flags_keep_their_text(spark):
    item = ("<item><recordType>BOALF</recordType><bmUnitID>U1</bmUnitID><settlementPeriod>1</settlementPeriod>"
            "<bidOfferAcceptanceNumber>7</bidOfferAcceptanceNumber><timeFrom>2021-01-01 00:00:00</timeFrom><soFlag> T </soFlag></item>")
    rows = feeds.typed_acceptances(feeds.feed_items(made_up_payloads(spark, (1, feeds.PHYSICAL, 1, ITEMS.format(item))), feeds.PHYSICAL)).collect()
    assert [(r.acceptance_number, r.so_flag, r.active_flag) for r in rows] == [(7, " T ", None)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_profile_of_a_store_does_not_depend_on_its_batches(spark, data_dir, tmp_path, tables):
    root = f"{data_dir}/{tables}"
    whole = store.profile_from_feeds(spark, root).toPandas()
    payloads = T.read_table(spark, root, T.PAYLOADS)
    part = F.pmod(F.xxhash64("payload_id"), F.lit(3))
    for n, rows in enumerate([payloads.where(part == 2), payloads.where(part > 0), payloads.where(part == 0), payloads.where(part == 1)]):
        store.load(spark, rows, f"{tmp_path}/s", ingested_at=datetime(2021, 1, 9 - n))
    parts = profile.dispatch_volumes(*store.inputs(spark, f"{tmp_path}/s")).toPandas()
    assert len(whole) > 10
    assert_same(parts, whole, ["unit_id", "ts"], tol=1e-9)
    # the same from typed items, without a store
    at = lambda df: df.withColumns({"ingest_seq": F.col("payload_id") * 2**20 + F.col("item_pos"), "ingested_at": F.lit("2021-01-01").cast("timestamp_ntz")})
    physical = feeds.feed_items(payloads, feeds.PHYSICAL)
    direct = profile.dispatch_volumes(
        at(feeds.typed_levels(physical)).dropna(subset=["unit_id", "from_time", "to_time"]).groupBy(*feeds.LEVEL_ITEM_CONTENT).agg(
            F.min("ingest_seq").alias("ingest_seq"), F.min("ingested_at").alias("ingested_at")),
        at(feeds.unique_acceptances(feeds.typed_acceptances(physical))).dropna(subset=["to_time", "acceptance_time", "from_level", "to_level"]),
        at(feeds.typed_pairs(feeds.feed_items(payloads, feeds.LADDER))),
    ).toPandas()
    assert_same(whole, direct, ["unit_id", "ts"], tol=1e-9)


# Added to payload ids: with it they take all bits of a bigint.
FAR = 2**62


@pytest.fixture(scope="module")
def far_ids(spark, data_dir, tmp_path_factory):
    """The small payload table twice: as it is, and with ids near the largest."""
    near = f"{data_dir}/sf0.001"
    far = str(tmp_path_factory.mktemp("far"))
    T.read_table(spark, near, T.PAYLOADS).withColumn("payload_id", F.col("payload_id") + FAR).write.parquet(T.table_path(far, T.PAYLOADS))
    return near, far


def test_incremental_load_takes_any_payload_id(spark, far_ids):
    near, far = (sorted(map(str, backfill.incremental_load(spark, root).collect())) for root in far_ids)
    assert near and near == far


def test_profile_from_feeds_takes_any_payload_id(spark, far_ids):
    near, far = (store.profile_from_feeds(spark, root).toPandas() for root in far_ids)
    assert len(near)
    assert_same(far, near, ["unit_id", "ts"], tol=1e-9)


@pytest.mark.parametrize("job", ["ingest_acceptance_feed", "ingest_fuel_feed", "ingest_ladder_feed", "ingest_physical_feed"])
def test_ingest_takes_any_payload_id(spark, far_ids, job):
    near, far = (getattr(store, job)(spark, root) for root in far_ids)
    near = near.withColumn("payload_id", F.col("payload_id") + FAR)
    assert near.count() and near.exceptAll(far).union(far.exceptAll(near)).isEmpty()


def test_requests_cover_each_missing_period_once(spark):
    rows = [("BOD", "2021-03-28", p) for p in (1, 2)] + [("FUELINST", "2021-03-27", p) for p in (40, 47, 48)]
    rows += [("FUELINST", "2021-03-28", p) for p in [*range(1, 47)]] + [("FUELINST", "2021-03-29", 1)]
    missing = spark.createDataFrame(rows, "feed string, settlement_date string, settlement_period int").withColumn("settlement_date", F.to_date("settlement_date"))
    got = sorted((r.feed, str(r.from_time), str(r.to_time), r.settlement_period, r.periods) for r in periods.requests_of(missing).collect())
    assert got == [
        ("BOD", "2021-03-28 00:00:00", "2021-03-28 00:30:00", 1, 1),
        ("BOD", "2021-03-28 00:30:00", "2021-03-28 01:00:00", 2, 1),
        ("FUELINST", "2021-03-27 19:00:00", "2021-03-27 20:00:00", None, 1),
        # one request from the last hour of one day over the clock change into the next day
        ("FUELINST", "2021-03-27 22:30:00", "2021-03-28 23:30:00", None, 49),
    ]


def stored_rows(spark, folder):
    return {n: sorted(map(str, T.read_table(spark, folder, n).drop("ingested_at").collect())) for n in store.COLUMNS}


def test_incremental_load_stores_every_row_once(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    payloads = T.read_table(spark, root, T.PAYLOADS)
    loaded = backfill.incremental_load(spark, root).toPandas()
    physical = feeds.feed_items(payloads, feeds.PHYSICAL)
    pairs = feeds.typed_pairs(feeds.feed_items(payloads, feeds.LADDER)).drop("payload_id", "item_pos").distinct().count()
    expected = {
        T.LEVELS: feeds.distinct_level_items(feeds.typed_levels(physical)).count(),
        T.ACCEPTANCES: feeds.unique_acceptances(feeds.typed_acceptances(physical)).count(),
        T.PAIRS: pairs,
        T.FUEL_MIX: feeds.unique_fuel_mix(feeds.typed_fuel_mix(feeds.feed_items(payloads, feeds.FUEL))).count(),
    }
    assert loaded.table_name.value_counts().to_dict() == {k: v for k, v in expected.items() if v}

    asked = []
    def service(requests, number):
        asked.append(requests.cache())
        return fetch.replay(requests, payloads)
    first = payloads.agg(F.min("settlement_date")).first()[0]
    folder, until = f"{tmp_path}/s", datetime.combine(first, datetime.min.time()) + timedelta(days=3)
    backfill.load_until(spark, service, folder, first, until, ladder_filters={"lead_party": "Made-up Party"}, give_up_after=0)
    before = stored_rows(spark, folder)
    _, missing = backfill.load_until(spark, service, folder, first, until, give_up_after=0)
    assert before[T.LEVELS] and stored_rows(spark, folder) == before
    assert {r.lead_party for r in asked[0].where("feed = 'BOD'").collect()} == {"Made-up Party"}
    assert {r.lead_party for r in asked[0].where("feed <> 'BOD'").collect()} == {None}
    # a whole missing stretch is one request for the fuel feed
    assert asked[0].where("feed = 'FUELINST'").count() == 1
    usable = periods.usable_periods(payloads).collect()
    assert not {tuple(r) for r in missing.collect()} & {tuple(r) for r in usable}
    with pytest.raises(ValueError):
        backfill.load_until(spark, service, folder, first, until, ladder_filters={"colour": "red"})


def test_transport_gets_ranges_and_filters():
    http = fetch.HttpTransport("https://service.example", {"key": "made-up"}, names={"lead_party": "Party"})
    assert http.query("FUELINST", None, None, from_time="2021-01-01 00:00:00", to_time="2021-01-02 00:00:00", lead_party="P") == {
        "key": "made-up", "feed": "FUELINST", "FromDateTime": "2021-01-01 00:00:00", "ToDateTime": "2021-01-02 00:00:00", "Party": "P"}
