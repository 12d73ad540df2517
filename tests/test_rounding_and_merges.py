"""Rounding on fixed values, and merges of rows without a day."""

import numpy as np
from pyspark.sql import functions as F

from gridflow.plans import storage
from gridflow.sources import sinks


def test_sanitize_rounds_half_to_even(spark):
    values = [0.0005, 0.0015, 0.0625, 1.0625, 2.5004, -0.0625, float("inf"), float("-inf"), float("nan"), None]
    got = storage.sanitize(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double"), ["v"]).orderBy("i")
    expected = [float(np.rint(v * 1000) / 1000) if v is not None and np.isfinite(v) else None for v in values]
    assert [r.v for r in got.collect()] == expected
    assert expected[2:4] == [0.062, 1.062]


def test_sanitized_volumes_are_rounded_stored_rows(spark, data_dir, tmp_path):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/level_segments.parquet").select("ingest_seq", (F.col("from_level") / 7).alias("v"))
    stored = rows.toPandas().set_index("ingest_seq").v
    got = storage.sanitize(rows, ["v"]).toPandas().set_index("ingest_seq").v
    assert np.array_equal(got.to_numpy(float), np.rint(stored * 1000).to_numpy() / 1000, equal_nan=True)


def test_merge_keeps_rows_without_a_day(spark, tmp_path):
    target = f"{tmp_path}/levels"
    batch = lambda *rows: spark.createDataFrame(list(rows), "k string, seq long, day string").withColumn("day", F.to_date("day"))
    for rows in ([("a", 3, None)], [("b", 4, None), ("a", 5, None)], [("c", 1, "2024-01-02")], [("c", 0, "2024-01-02"), ("d", 9, "2024-01-03")]):
        sinks.merge_keep_lowest(spark, batch(*rows), target, ["k"], ["seq"], "day")
    got = {(r.k, r.seq) for r in spark.read.parquet(target).collect()}
    assert got == {("a", 3), ("b", 4), ("c", 0), ("d", 9)}
