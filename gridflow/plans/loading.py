"""Feed loading jobs: typed views of payloads, purges and load bookkeeping.

Jobs take ``(spark, root)`` and return lazy DataFrames over the stored tables;
:mod:`gridflow.plans.store` writes what is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import fresh_path
from gridflow.operators import acceptances as acc_ops
from gridflow.operators import periods
from gridflow.sources import feeds, sinks
from gridflow.sources import tables as T

# Keys of the stored-table purges.
LEVEL_PURGE_KEY = (
    "record_type", "unit_id", "from_time", "from_level", "to_time", "to_level", "settlement_period",
)
FUEL_PURGE_KEY = ("ts", "settlement_period")


def physical_levels(payloads: DataFrame) -> DataFrame:
    """Distinct typed plan and limit segments of physical-feed payloads."""
    items = feeds.feed_items(payloads, feeds.PHYSICAL)
    return feeds.distinct_level_items(feeds.typed_levels(items))


def physical_acceptances(payloads: DataFrame) -> DataFrame:
    """Typed acceptances, one per unit, number, start and period."""
    items = feeds.feed_items(payloads, feeds.PHYSICAL)
    return feeds.unique_acceptances(feeds.typed_acceptances(items))


def settlement_calendar(spark: SparkSession, root: str) -> DataFrame:
    return periods.settlement_calendar(T.read_table(spark, root, T.LEVELS))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return periods.high_water_mark({
        T.LEVELS: (T.read_table(spark, root, T.LEVELS), "from_time"),
        T.ACCEPTANCES: (T.read_table(spark, root, T.ACCEPTANCES), "from_time"),
        T.PAIRS: (T.read_table(spark, root, T.PAIRS), "from_time"),
        T.FUEL_MIX: (T.read_table(spark, root, T.FUEL_MIX), "ts"),
    })


def load_windows(spark: SparkSession, root: str, now=None, backfill_start=None, backfill_end=None) -> DataFrame:
    """Request windows of the next fuel-mix load."""
    return periods.load_windows(T.read_table(spark, root, T.FUEL_MIX), now, backfill_start, backfill_end)


def missing_periods(spark: SparkSession, root: str) -> DataFrame:
    return periods.missing_periods(T.read_table(spark, root, T.PAYLOADS))


def repair_requests(spark: SparkSession, root: str) -> DataFrame:
    """The requests that fill the gaps of every feed."""
    return periods.requests_of(missing_periods(spark, root))


# --- stored-table purges -------------------------------------------------

def purge_acceptances(df: DataFrame) -> DataFrame:
    """Keep the earliest loaded copy per unit, number, start and period."""
    return acc_ops.keep_first_loaded(df, acc_ops.PURGE_KEY).select(*df.columns)


def purge_levels(df: DataFrame) -> DataFrame:
    """Keep the earliest loaded copy of each segment; nulls and NaN equal."""
    return acc_ops.keep_first_loaded(df, LEVEL_PURGE_KEY).select(*df.columns)


def purge_fuel_mix(df: DataFrame) -> DataFrame:
    """Keep the earliest loaded row per publish time and period."""
    return acc_ops.keep_first_loaded(df, FUEL_PURGE_KEY).select(*df.columns)


def purge_table(spark: SparkSession, path: str, purge) -> DataFrame:
    """Rewrite a stored table in place with ``purge`` applied."""
    sinks.rewrite_in_place(spark, path, purge)
    return spark.read.parquet(path)


def _purge_copy(spark: SparkSession, root: str, name: str, purge) -> DataFrame:
    """Copy a table into the work dir, purge the copy in place, read it back."""
    path = fresh_path(spark, name)
    sinks.copy_table(T.read_table(spark, root, name), path)
    return purge_table(spark, path, purge)


def purge_duplicate_acceptances(spark: SparkSession, root: str) -> DataFrame:
    return _purge_copy(spark, root, T.ACCEPTANCES, purge_acceptances)


def purge_duplicate_levels(spark: SparkSession, root: str) -> DataFrame:
    return _purge_copy(spark, root, T.LEVELS, purge_levels)


def purge_duplicate_fuel_mix(spark: SparkSession, root: str) -> DataFrame:
    return _purge_copy(spark, root, T.FUEL_MIX, purge_fuel_mix)


# Reference SQL (DuckDB) for the stored-table purges.
PURGE_DUPLICATE_LEVELS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY record_type, unit_id, from_time, from_level, to_time, to_level, settlement_period
    ORDER BY ingest_seq) AS rn
  FROM level_segments)
WHERE rn = 1
"""

PURGE_DUPLICATE_FUEL_MIX_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ts, settlement_period ORDER BY ingest_seq) AS rn
  FROM fuel_mix)
WHERE rn = 1
"""
