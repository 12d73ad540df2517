"""Resumable loads from the market data service into the typed store.

A load lists every settlement period of its span, leaves out those that the
store's log has as answered, and requests the rest together with the last
answered period of each feed, which may have grown since.  The fuel feed is
asked for merged time ranges, all others period by period.  Responses are
written as they come, typed and merged into the store, and only then are their
periods logged: a load that stops anywhere is finished by the next one, and one
more run adds nothing.  Periods without a usable response are requested again
until rounds bring nothing new.  Each round is a handful of Spark jobs; the
driver only decides whether another round is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import fresh_path
from gridflow.functions.time import ntz_lit, settlement_date, settlement_period
from gridflow.operators import periods
from gridflow.plans import store as stores
from gridflow.sources import feeds, fetch, sinks
from gridflow.sources import tables as T

FEEDS = (feeds.PHYSICAL, feeds.LADDER, feeds.FUEL)
PERIOD = ["feed", "settlement_date", "settlement_period"]
LOG = "answered_periods"
RESPONSES = "responses"

# Optional filters of ladder requests.
LADDER_FILTERS = ("unit_id", "unit_type", "lead_party", "grid_name")


def requests_for(spark: SparkSession, names, start_date, until) -> DataFrame:
    """Every period of each feed from a settlement date to a time (UTC)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start_date)).cast("date"), settlement_date(ntz_lit(until)))).alias("settlement_date")
    )
    cal = periods.periods_of_dates(days).where(F.col("start_time") < ntz_lit(until))
    return cal.withColumn("feed", F.explode(F.array(*map(F.lit, names)))).select(*PERIOD)


def answered(payloads: DataFrame) -> DataFrame:
    """The periods that payloads answer: their own one if they hold an item, or
    for a time range those of the items."""
    own = periods.usable_periods(payloads.where("settlement_period IS NOT NULL"))
    ranges = feeds.typed_fuel_mix(feeds.feed_items(payloads.where("settlement_period IS NULL"), feeds.FUEL))
    return own.union(ranges.select(F.lit(feeds.FUEL), settlement_date("ts"), settlement_period("ts"))).distinct()


def load_until(
    spark: SparkSession,
    service: Callable[[DataFrame, int], DataFrame],
    store: str,
    start_date,
    until=None,
    names=FEEDS,
    ladder_filters: dict | None = None,
    give_up_after: int = 10,
) -> tuple[int, DataFrame]:
    """Bring the store up to ``until`` (UTC, by default now); returns the number of
    rounds and the periods still missing.

    ``service`` takes requests (see :func:`periods.requests_of`) and the number of
    the round, and returns payload rows.  ``ladder_filters`` narrows ladder requests
    by any of ``LADDER_FILTERS``.  The load stops early after ``give_up_after``
    rounds in a row that bring no new usable response."""
    until = until or datetime.now(timezone.utc).replace(tzinfo=None)
    log, responses = T.table_path(store, LOG), T.table_path(store, RESPONSES)
    wanted = requests_for(spark, names, start_date, until)
    unknown = set(ladder_filters or {}) - set(LADDER_FILTERS)
    if unknown:
        raise ValueError(f"unknown ladder filters: {sorted(unknown)}")

    rounds = stalled = 0
    left = None
    while True:
        known = sinks.table_exists(spark, log)
        todo = wanted.join(spark.read.parquet(log), PERIOD, "left_anti") if known else wanted
        before, left = left, todo.count()
        stalled = stalled + 1 if left == before else 0
        if rounds and (not left or stalled >= give_up_after):
            return rounds, todo
        if known and not rounds:
            last = spark.read.parquet(log).groupBy("feed").agg(F.max(F.struct(*PERIOD[1:])).alias("last"))
            todo = todo.union(last.where(F.col("feed").isin(*names)).select("feed", "last.*")).distinct()
        rounds += 1
        number = 0
        if sinks.table_exists(spark, responses):
            number = 1 + spark.read.parquet(responses).agg(F.max("load_round")).first()[0]
        asked = periods.requests_of(todo).withColumns({
            name: F.when(F.col("feed") == feeds.LADDER, F.lit(value)) for name, value in (ladder_filters or {}).items()
        })
        # Written once and read back, so the service is never asked again for a re-read.
        sinks.append_table(service(asked, number).withColumn("load_round", F.lit(number)), responses, ["load_round"])
        landed = spark.read.parquet(responses).where(F.col("load_round") == number).drop("load_round")
        stores.load(spark, landed, store)
        sinks.append_table(answered(landed), log)


def backfill(spark: SparkSession, names, start_date, end_date, transport, store: str, give_up_after: int = 10) -> dict:
    """Load whole days, ``end_date`` included, through a transport (see
    ``sources.fetch``).  Returns the store's table paths, the number of ``rounds``
    run and ``missing``, the periods still unanswered."""
    until = datetime.fromisoformat(str(end_date)) + timedelta(days=1)
    rounds, missing = load_until(
        spark, lambda asked, number: fetch.fetch_feed(asked, transport, batch_id=number), store, start_date, until, names,
        give_up_after=give_up_after)
    stores.drop_repeated_pairs(spark, store)
    paths = {name: T.table_path(store, name) for name in (*stores.COLUMNS, stores.QUARANTINE)}
    return {**paths, "rounds": rounds, "missing": missing}


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the span of the stored payloads in three runs, each up to a later time,
    with those payloads as the service; returns every row of the four tables."""
    payloads = T.read_table(spark, root, T.PAYLOADS)
    first, last = payloads.agg(F.min("settlement_date"), F.max("settlement_date")).first()
    store = fresh_path(spark, "store")
    service = lambda asked, number: fetch.replay(asked, payloads)
    if first is None:
        stores.load(spark, payloads, store)
    else:
        start, end = datetime.combine(first, datetime.min.time()), datetime.combine(last, datetime.min.time()) + timedelta(days=2)
        for part in (1, 2, 3):
            load_until(spark, service, store, first, start + (end - start) * part / 3, give_up_after=0)
    stores.drop_repeated_pairs(spark, store)

    def rows(name: str, **given: str) -> DataFrame:
        kinds = {"record_type": "string", "unit_id": "string", "number": "bigint", "settlement_period": "int",
                 "from_time": "timestamp_ntz", "to_time": "timestamp_ntz", "from_level": "double", "to_level": "double"}
        table = T.read_table(spark, store, name)
        found = [F.col(given.get(c, c)) if given.get(c, c) in table.columns else F.lit(None) for c in kinds]
        return table.select(F.lit(name).alias("table_name"), *[f.cast(t).alias(c) for f, (c, t) in zip(found, kinds.items())])

    return (
        rows(T.LEVELS).union(rows(T.ACCEPTANCES, number="acceptance_number"))
        .union(rows(T.PAIRS, number="pair_number")).union(rows(T.FUEL_MIX, from_time="ts"))
    )
