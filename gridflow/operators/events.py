"""Unbroken spells in which a unit was held below its plan.

Minute rows are first joined to spells within each day of a unit, where they lie
already.  Only spells move on, to be joined across midnight: one continues the last
where that ends, since within a day a row without shedding lies between any two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.operators.dispatch import MINUTE_VOLUMES_SQL

# Energy in MWh above which a minute row counts as shedding.
LEAST_MINUTE_SHED = 1e-6


def curtailment_events(minutes: DataFrame) -> DataFrame:
    """One row per unit and spell, from minute rows with energy (see
    ``dispatch.minute_volumes``)."""
    sheds = F.coalesce(F.col("bid") < -LEAST_MINUTE_SHED, F.lit(False))
    so_far = Window.partitionBy("unit_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within_days = (
        minutes.select("unit_id", "day", "ts", "nx_ts", "acc_number", "FV", "bid", sheds.alias("sheds"))
        .withColumn("run", F.count(F.when(~F.col("sheds"), 1)).over(so_far)).where("sheds")
        .groupBy("unit_id", "day", "run").agg(
            F.min("ts").alias("start_time"), F.max("nx_ts").alias("end_time"), F.collect_set("acc_number").alias("numbers"),
            F.sum("FV").alias("planned"), (-F.sum("bid")).alias("shed"))
    )
    by_start = Window.partitionBy("unit_id").orderBy("start_time")
    begins = F.coalesce(F.lag("end_time").over(by_start) < F.col("start_time"), F.lit(True))
    return (
        within_days.withColumn("begins", begins.cast("int")).withColumn("event", F.sum("begins").over(by_start))
        .groupBy("unit_id", "event").agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
            F.size(F.array_distinct(F.flatten(F.collect_list("numbers")))).cast("long").alias("acceptances"),
            F.sum("planned").alias("planned_energy"), F.sum("shed").alias("shed_energy"))
        .drop("event")
    )


# Reference SQL (DuckDB): rows without shedding number the spells between them.
CURTAILMENT_EVENTS_SQL = f"""
WITH m AS (SELECT *, coalesce(bid < -{LEAST_MINUTE_SHED}, false) AS sheds FROM ({MINUTE_VOLUMES_SQL})
           WHERE unit_id IN (SELECT entity_id FROM bm_units WHERE fuel = 'Wind')),
r AS (SELECT *, count(*) FILTER (NOT sheds) OVER (PARTITION BY unit_id ORDER BY ts) AS run FROM m)
SELECT unit_id, min(ts) AS start_time, max(nts) AS end_time, count(DISTINCT acceptance_number) AS acceptances,
       sum(FV) AS planned_energy, -sum(bid) AS shed_energy
FROM r WHERE sheds GROUP BY unit_id, run
"""
