"""The typed store: feed responses as tables that the profile reads.

A store is a folder with one table per feed content, laid out like every other
folder of tables (``<store>/<table>.parquet``), so each job of the library runs
on it.  Rows carry ``ingest_seq``, which orders them by payload id and then by
place in the document, and ``ingested_at``, the time of the load.  A load is a
keyed merge into the days it touches: of repeated content the row of the lowest
sequence stays, so neither the batches, nor their order, nor loading a response
again changes what is stored.  The ladder is kept as fetched, a request fetched
twice with both its copies; :func:`drop_repeated_pairs` reduces it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import FUEL_MEASURES, fresh_path
from gridflow.operators.acceptances import ACCEPTANCE_COLUMNS
from gridflow.plans import profile
from gridflow.sources import feeds, sinks
from gridflow.sources import tables as T

QUARANTINE = "quarantine"

# Columns of each stored table after ``ingest_seq``, and the key of its rows.
COLUMNS = {
    T.LEVELS: (*feeds.LEVEL_ITEM_CONTENT, "ingested_at"),
    T.ACCEPTANCES: tuple(c for c in ACCEPTANCE_COLUMNS if c != "ingest_seq"),
    T.PAIRS: ("unit_id", "pair_number", "settlement_period", "from_time", "from_level", "to_time", "to_level",
              "bid_price", "offer_price", "ingested_at"),
    T.FUEL_MIX: ("ts", "settlement_period", *FUEL_MEASURES, "ingested_at"),
}
KEYS = {
    T.LEVELS: feeds.LEVEL_ITEM_CONTENT,
    T.ACCEPTANCES: feeds.ACCEPTANCE_KEY,
    T.PAIRS: ("ingest_seq",),
    T.FUEL_MIX: ("ts", "settlement_period"),
}
# The feed that fills each table, and what makes its rows of items.
SOURCES = {
    T.LEVELS: (feeds.PHYSICAL, feeds.typed_levels),
    T.ACCEPTANCES: (feeds.PHYSICAL, lambda items: feeds.typed_acceptances(items).dropna(subset=list(feeds.ACCEPTANCE_KEY))),
    T.PAIRS: (feeds.LADDER, feeds.typed_pairs),
    T.FUEL_MIX: (feeds.FUEL, feeds.typed_fuel_mix),
}


def _merge(spark: SparkSession, rows: DataFrame, path: str, keys, order: str) -> None:
    """Merge typed rows; they are written first, since the merge reads them more
    than once."""
    staged = fresh_path(spark, "typed")
    rows.write.parquet(staged)
    sinks.merge_keep_lowest(spark, spark.read.parquet(staged), path, keys, order, "day")
    sinks.keep_columns(rows, path, ["day"])
    sinks._remove_own(spark, staged)


def load(spark: SparkSession, payloads: DataFrame, store: str, tables=tuple(SOURCES), ingested_at=None) -> None:
    """Type the items of ``payloads``, stamp them and merge them into ``tables``
    of the store; set aside the payloads that yield no item."""
    at = ingested_at or datetime.now(timezone.utc).replace(tzinfo=None)
    for name in tables:
        feed, typed = SOURCES[name]
        rows = feeds.stamp_ingest(typed(feeds.feed_items(payloads, feed)), 0, at)
        time = "ts" if name == T.FUEL_MIX else "from_time"
        rows = rows.select("ingest_seq", *COLUMNS[name], F.to_date(time).alias("day"))
        _merge(spark, rows, T.table_path(store, name), KEYS[name], "ingest_seq")
    bad = feeds.quarantine(payloads).withColumn("day", F.col("settlement_date"))
    _merge(spark, bad, T.table_path(store, QUARANTINE), ["payload_id"], "payload_id")


def stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One table of the store with the payload each row came from."""
    return T.read_table(spark, store, name).drop("day").withColumn("payload_id", feeds.payload_of())


def drop_repeated_pairs(spark: SparkSession, store: str) -> None:
    """Reduce repeated ladder pairs to the copy fetched last, which is the one
    that counts where prices were restated in between."""
    content = [c for c in COLUMNS[T.PAIRS] if c != "ingested_at"]
    newest = lambda df: df.groupBy(*content, "day").agg(
        F.max("ingest_seq").alias("ingest_seq"), F.max_by("ingested_at", "ingest_seq").alias("ingested_at")).select(*df.columns)
    sinks.rewrite_in_place(spark, T.table_path(store, T.PAIRS), newest, ["day"])


def inputs(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored levels, acceptances and ladder as the profile takes them.

    Where rows compete, the later response wins, and not the later load: load
    times depend on how responses were batched, so they are set alike.  Rows
    without a unit or a time, and acceptances without a number's time or a
    level, cannot be profiled."""
    needed = ["unit_id", "from_time", "to_time"]
    levels, accepted, pairs = (
        T.read_table(spark, store, n).dropna(subset=needed).withColumn("ingested_at", F.lit("1970-01-01").cast("timestamp_ntz"))
        for n in (T.LEVELS, T.ACCEPTANCES, T.PAIRS)
    )
    return levels, accepted.dropna(subset=["acceptance_time", "from_level", "to_level"]), pairs


def profile_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Half-hourly plan, bid and offer energy of every unit from raw feed
    responses alone: load them into a new store, then profile what it holds."""
    store = fresh_path(spark, "store")
    load(spark, T.read_table(spark, root, T.PAYLOADS), store, (T.LEVELS, T.ACCEPTANCES, T.PAIRS))
    return profile.dispatch_volumes(*inputs(spark, store))


def _loaded(spark: SparkSession, root: str, name: str) -> DataFrame:
    store = fresh_path(spark, "store")
    load(spark, T.read_table(spark, root, T.PAYLOADS), store, (name,))
    return stored(spark, store, name).select("payload_id", *[c for c in COLUMNS[name] if c != "ingested_at"])


def ingest_physical_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the plan and limit segments of all responses; returns what is stored."""
    return _loaded(spark, root, T.LEVELS)


def ingest_acceptance_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the accepted instructions of all responses; returns what is stored."""
    return _loaded(spark, root, T.ACCEPTANCES)


def ingest_ladder_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the bid-offer pairs of all responses; returns what is stored."""
    return _loaded(spark, root, T.PAIRS)


def ingest_fuel_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the fuel mix of all responses; returns what is stored."""
    return _loaded(spark, root, T.FUEL_MIX)


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Set aside every response that yields no item; returns what is stored."""
    store = fresh_path(spark, "store")
    load(spark, T.read_table(spark, root, T.PAYLOADS), store, ())
    return T.read_table(spark, store, QUARANTINE).drop("day")
