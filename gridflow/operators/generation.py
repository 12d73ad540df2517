"""National generation by fuel, per settlement period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.config import FUEL_MEASURES
from gridflow.functions.time import half_hour_floor, settlement_date, settlement_period


def half_hourly_mix(fuel_mix: DataFrame) -> DataFrame:
    """Mean of every measure over the readings published in each half-hour.
    Date and period follow from the publish time, so the repeated hour in
    autumn gives rows of its own; a half-hour without a reading has no row."""
    means = fuel_mix.groupBy(half_hour_floor("ts").alias("ts")).agg(
        F.count("*").alias("readings"), *[F.avg(c).alias(c) for c in FUEL_MEASURES])
    return means.select(
        "ts", settlement_date("ts").alias("settlement_date"), settlement_period("ts").alias("settlement_period"),
        "readings", *FUEL_MEASURES)
