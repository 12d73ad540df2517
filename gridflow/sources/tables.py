"""Reading the stored tables.

Every table lives as Parquet under one root folder, one dataset per table
name (``<root>/<name>.parquet``).  Reads are lazy and schema-on-read, so
column pruning and filter pushdown reach the Parquet scan.  ``read_jdbc``
covers tables kept in a relational database instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEVELS = "level_segments"
ACCEPTANCES = "acceptances"
PAIRS = "bid_offer_pairs"
FUEL_MIX = "fuel_mix"
PAYLOADS = "feed_payloads"
UNITS = "bm_units"
PLANTS = "plant_list"
ZONES = "wind_zones"
DISPATCH_BENCHMARK = "dispatch_benchmark"
BID_BENCHMARK = "bid_benchmark"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one stored table."""
    return spark.read.parquet(table_path(root, name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table over JDBC, split into parallel range reads on a time or
    id column when one is given.  Credentials come from ``properties``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()
