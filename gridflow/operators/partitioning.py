"""Co-location of profile inputs.

The profile works on unit-day buckets.  Every input is shuffled once, by
``(unit_id, day)``, into the same number of partitions; the minute
aggregation, both windows, the ladder attachment and the half-hour summary
then group by keys that start with ``(unit_id, day)``, so Spark plans them
without further exchanges.  A unit's history is spread over one bucket per
day, so a unit with far more rows than the rest (re-sent notifications) does
not land in one task; rows that cross midnight are cut into one piece per
day before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUCKET_KEYS = ("unit_id", "day")


def bucket_partitions(spark: SparkSession) -> int:
    """Partition count shared by all co-located inputs.

    A fixed count (rather than one adaptive execution may coalesce per
    stage) keeps the buckets of different inputs aligned, so their union and
    the joins between them need no exchange.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def colocate(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by unit and day."""
    n = num_partitions or bucket_partitions(df.sparkSession)
    return df.repartition(n, *BUCKET_KEYS)
