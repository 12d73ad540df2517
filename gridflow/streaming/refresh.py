"""Keep the stored profile current as late or retried rows arrive.

Late acceptances and re-sent segments change finished half-hours, and the last
row before them, so the profile cannot be appended to.  Changed rows of the
three stored tables arrive as streams.  Each micro-batch names the unit-days it
touches; ``operators.days`` adds the day before each, however far back, and
those unit-days are computed from the stored tables and replace what is stored
for them, half-hours that no longer exist included.  Nothing else moves, and
the stored profile always equals a full run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import fresh_path
from gridflow.operators import days
from gridflow.plans import profile as prof
from gridflow.plans.storage import stage
from gridflow.sources import sinks
from gridflow.sources import tables as T
from gridflow.streaming.ingest import file_stream, run_to_end


def refresh_unit_days(
    spark: SparkSession, changes: DataFrame, levels: DataFrame, acceptances: DataFrame, pairs: DataFrame, target: str
) -> None:
    """Bring the profile stored at ``target`` up to date with changed rows
    (``unit_id``, ``from_time``, ``to_time``) that the tables already hold."""
    unit_days = stage(spark, days.affected(changes, levels, acceptances), "unit-days")
    # per unit the span of its days, so that most rows are left where they are read
    spans = unit_days.groupBy("unit_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    near = (F.to_date("to_time") >= F.col("lo")) & (F.to_date("from_time") <= F.col("hi"))
    tables = [t.join(spans, "unit_id").where(near).drop("lo", "hi") for t in (levels, acceptances, pairs)]
    wanted = unit_days.where("wanted").select("unit_id", "day")
    profile = prof.profile_of_days(*tables, lambda df: df.join(unit_days.select("unit_id", "day"), ["unit_id", "day"], "left_semi"))
    fresh = profile.withColumn("day", F.to_date("ts")).join(wanted, ["unit_id", "day"], "left_semi")
    sinks.upsert_table(spark, fresh, target, replaced=wanted)


def refresh_profile_stream(
    spark: SparkSession,
    changes_source: str | list[str],
    tables_root: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Stream changed rows (of any table with unit_id, from_time and to_time)
    landing under each of ``changes_source``; refresh the stored profile at
    ``target`` from the tables under ``tables_root``.  Returns the query."""
    sources = [changes_source] if isinstance(changes_source, str) else changes_source
    stream = None
    for source in sources:
        rows = file_stream(spark, source).select("unit_id", "from_time", "to_time")
        stream = rows if stream is None else stream.union(rows)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tables = [T.read_table(spark, tables_root, name) for name in (T.LEVELS, T.ACCEPTANCES, T.PAIRS)]
        refresh_unit_days(spark, batch, *tables, target)

    w = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()


def refresh_profile(spark: SparkSession, root: str) -> DataFrame:
    """Stream all three stored tables as change feeds into a fresh stored profile
    and read it back."""
    target = fresh_path(spark, "profile")
    feeds = [T.table_path(root, name) for name in (T.LEVELS, T.ACCEPTANCES, T.PAIRS)]
    run_to_end(refresh_profile_stream(spark, feeds, root, target, fresh_path(spark, "profile-ckpt")))
    return spark.read.parquet(target).drop("day")
