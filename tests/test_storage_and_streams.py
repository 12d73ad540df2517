"""Upserts, purges and streams: reruns and restarts change nothing."""

import tempfile

from pyspark.sql import functions as F

from gridflow.plans import loading
from gridflow.sources import sinks
from gridflow.streaming import ingest


def test_upsert_is_idempotent_and_local(spark):
    base = tempfile.mkdtemp(prefix="upsert-")
    target = f"{base}/t"
    schema = "unit_id string, ts timestamp_ntz, v double"
    first = spark.createDataFrame(
        [("A", "2024-01-01 00:00:00", 1.0), ("A", "2024-01-02 00:00:00", 2.0)], "unit_id string, ts string, v double"
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    sinks.upsert_table(spark, first, target)
    second = spark.createDataFrame(
        [("A", "2024-01-02 00:00:00", 5.0), ("B", "2024-01-02 00:00:00", 7.0)], "unit_id string, ts string, v double"
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    sinks.upsert_table(spark, second, target)
    sinks.upsert_table(spark, second, target)
    got = sorted((r["unit_id"], str(r["ts"]), r["v"]) for r in spark.read.parquet(target).collect())
    assert got == [("A", "2024-01-01 00:00:00", 1.0), ("A", "2024-01-02 00:00:00", 5.0),
                   ("B", "2024-01-02 00:00:00", 7.0)]
    assert spark.read.parquet(target).select(schema.split()[0]).count() == 3


def test_purge_twice_changes_nothing(spark, data_dir):
    root = f"{data_dir}/odd"
    once = loading.purge_duplicate_levels(spark, root)
    again = loading.purge_levels(once)
    assert once.count() == again.count()
    assert once.select("ingest_seq").distinct().count() == once.count()


def test_stream_equals_batch_across_restarts(spark, data_dir):
    root = f"{data_dir}/odd"
    payloads = spark.read.parquet(f"{root}/feed_payloads.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    # Land the payloads as several files, in an order unrelated to ids.
    parts = payloads.withColumn("_b", F.abs(F.hash("payload_id")) % 4)
    for b in range(4):
        parts.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)
    target = tempfile.mkdtemp(prefix="levels-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    # First run takes one file per batch and stops after the first files.
    q = ingest.stream_ingest_physical(spark, landing, target, ckpt, max_files_per_trigger=1)
    ingest.run_to_end(q)
    # A restart from the checkpoint, and a replay of the same files, add nothing.
    ingest.run_to_end(ingest.stream_ingest_physical(spark, landing, target, ckpt))
    streamed = spark.read.parquet(f"{target}/level_segments").drop("day")
    batch = loading.physical_levels(payloads)
    cols = batch.columns
    assert streamed.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(*cols)).count() == 0


def test_acceptance_stream_equals_batch_across_restarts(spark, data_dir):
    root = f"{data_dir}/odd"
    payloads = spark.read.parquet(f"{root}/feed_payloads.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    # Land the payloads as several files, in an order unrelated to ids, and
    # land one file twice, as a re-sent response would be.
    parts = payloads.withColumn("_b", F.abs(F.hash("payload_id")) % 4)
    for b in (3, 1, 0, 2, 1):
        parts.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)
    target = tempfile.mkdtemp(prefix="accepted-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    q = ingest.stream_ingest_acceptances(spark, landing, target, ckpt, max_files_per_trigger=1)
    ingest.run_to_end(q)
    ingest.run_to_end(ingest.stream_ingest_acceptances(spark, landing, target, ckpt))
    batch = loading.physical_acceptances(payloads).drop("item_pos")
    streamed = spark.read.parquet(f"{target}/acceptances").select(*batch.columns)
    assert batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_late_acceptances_refresh_the_stored_profile(spark, data_dir):
    from gridflow.plans import profile as prof
    from gridflow.streaming import refresh
    from helpers import assert_same

    src = f"{data_dir}/odd"
    tables = tempfile.mkdtemp(prefix="tables-")
    levels = spark.read.parquet(f"{src}/level_segments.parquet")
    pairs = spark.read.parquet(f"{src}/bid_offer_pairs.parquet")
    acc = spark.read.parquet(f"{src}/acceptances.parquet")
    late = F.col("ingested_at") > F.timestamp_add("HOUR", F.lit(6), F.col("to_time"))
    levels.write.parquet(f"{tables}/level_segments.parquet")
    pairs.write.parquet(f"{tables}/bid_offer_pairs.parquet")
    acc.filter(~late).write.parquet(f"{tables}/acceptances.parquet")
    assert acc.filter(late).count() > 0

    target = f"{tempfile.mkdtemp(prefix='profile-')}/p"
    first = prof.balancing_profile(
        spark.read.parquet(f"{tables}/level_segments.parquet"),
        spark.read.parquet(f"{tables}/acceptances.parquet"),
        spark.read.parquet(f"{tables}/bid_offer_pairs.parquet"),
    )
    sinks.upsert_table(spark, first, target)

    # The late rows arrive: the acceptance table is complete again and the
    # late rows land as the change feed.
    acc.write.mode("overwrite").parquet(f"{tables}/acceptances.parquet")
    changes = tempfile.mkdtemp(prefix="changes-")
    acc.filter(late).write.mode("append").parquet(changes)
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    ingest.run_to_end(refresh.refresh_profile_stream(spark, changes, tables, target, ckpt))

    stored = spark.read.parquet(target).drop("day").toPandas()
    full = prof.balancing_profile(levels, acc, pairs).toPandas()
    assert_same(stored, full, ["unit_id", "ts"], tol=1e-9)


def test_fuel_stream_keeps_lowest_sequence_whatever_the_arrival_order(spark, data_dir):
    src = spark.read.parquet(f"{data_dir}/odd/fuel_mix.parquet")
    landing = tempfile.mkdtemp(prefix="fuel-landing-")
    # Later-loaded rows land first, so re-read copies arrive before originals.
    parts = src.withColumn("_b", F.ntile(3).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.desc("ingest_seq"))))
    for b in (1, 2, 3):
        parts.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)
    target = tempfile.mkdtemp(prefix="fuel-")
    ckpt = tempfile.mkdtemp(prefix="fuel-ckpt-")
    ingest.run_to_end(ingest.stream_dedupe_fuel_mix(spark, landing, target, ckpt, max_files_per_trigger=1))
    ingest.run_to_end(ingest.stream_dedupe_fuel_mix(spark, landing, target, ckpt))
    got = spark.read.parquet(target).select(*src.columns)
    want = loading.purge_fuel_mix(src)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
