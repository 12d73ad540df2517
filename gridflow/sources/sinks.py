"""Writing tables: append, in-place rewrite, upsert and snapshots.

Tables are Parquet folders.  Rewrites never read and overwrite the same
files in one step: the new content is first written to a fresh staging
folder under the shared work dir, then copied over the target with Spark's
overwrite (dynamic partition overwrite where the table is partitioned), and
the staging folder this run created is removed.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import fresh_path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds table data: a data file or a partition
    folder, not just an empty folder or bookkeeping files."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    if not fs.getFileStatus(p).isDirectory():
        return True
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def append_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Append rows to a Parquet table, creating it when absent."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    if partition_by:
        keep_columns(df, path, partition_by)


def keep_columns(df: DataFrame, path: str, partition_by) -> None:
    """Give a partitioned table that has no rows yet an empty file, so that it can
    be read with its columns."""
    if not table_exists(df.sparkSession, path):
        folder = "/".join([path, *[f"{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by]])
        df.sparkSession.createDataFrame([], df.drop(*partition_by).schema).write.parquet(folder)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 1000,
    create_column_types: str | None = None,
) -> None:
    """Append rows to a database table in batched inserts, creating it with
    ``create_column_types`` when absent.  Credentials come from
    ``properties``; each task writes its own partition."""
    w = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    w = w.option("batchsize", str(batch_size))
    if create_column_types:
        w = w.option("createTableColumnTypes", create_column_types)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def overwrite_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace a Parquet table's content with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def copy_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Write ``df`` as a new table at ``path`` and return the path."""
    overwrite_table(df, path, partition_by)
    return path


def rewrite_in_place(
    spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame], partition_by=None
) -> None:
    """Replace a stored table with ``transform`` of its current content."""
    staged = fresh_path(spark, "stage")
    transform(spark.read.parquet(path)).write.mode("overwrite").parquet(staged)
    overwrite_table(spark.read.parquet(staged), path, partition_by)
    _remove_own(spark, staged)


def _touched(df: DataFrame, partition_col: str):
    """A condition that holds in the partitions of ``df``: a list of values, so
    that a scan opens only their folders."""
    days = [r[0] for r in df.select(partition_col).distinct().collect()]
    found = F.col(partition_col).isin([d for d in days if d is not None])
    return found | F.col(partition_col).isNull() if None in days else found


def _replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df``, which was read from ``path`` itself, over its partitions there."""
    staged = fresh_path(spark, "merge")
    df.write.partitionBy(partition_col).parquet(staged)
    # The schema is given, since folders of rows without a day tell no type.
    (
        spark.read.schema(df.schema).parquet(staged)
        .hint("rebalance", partition_col)
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite").partitionBy(partition_col).parquet(path)
    )
    _remove_own(spark, staged)


def merge_keep_lowest(spark: SparkSession, batch: DataFrame, target: str, keys, order_col, partition_col: str) -> None:
    """Merge ``batch`` into ``target`` keeping one row per key: the row with
    the lowest ``order_col`` (a column name, or a list of names compared in
    turn) among stored and new rows.

    Only partitions present in the batch are read and replaced.
    """
    keys = list(keys)
    cols = [c for c in batch.columns if c != partition_col]
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    order = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])

    def lowest(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys, partition_col)
            .agg(F.min_by(F.struct(*[c for c in cols if c not in keys]), order).alias("_r"))
            .select(*keys, "_r.*", partition_col)
            .select(*cols, partition_col)
        )

    if not table_exists(spark, target):
        lowest(batch).hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(target)
        return
    layout = batch.select(*cols, partition_col).schema
    current = spark.read.schema(layout).parquet(target).where(_touched(batch, partition_col))
    merged = lowest(current.unionByName(batch.select(*cols, partition_col)))
    _replace_partitions(spark, merged, target, partition_col)


def upsert_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys=("unit_id", "ts"),
    partition_col: str = "day",
    replaced: DataFrame | None = None,
) -> None:
    """Insert new keys and replace stored rows whose key is written again.

    The table is partitioned by ``partition_col``.  Only partitions touched
    are read and rewritten (their list is part of the filter); other stored
    rows are untouched.  Running the same upsert twice leaves the table
    unchanged.  With ``replaced`` (some of the keys and ``partition_col``)
    stored rows that match it go as well, whether or not they are written
    again.
    """
    if partition_col not in df.columns:
        df = df.withColumn(partition_col, F.to_date("ts"))
    if not table_exists(spark, path):
        append_table(df.hint("rebalance", partition_col), path, [partition_col])
        return
    # The input is written once, since its partitions, keys and rows are all read.
    source = fresh_path(spark, "upsert")
    df.write.parquet(source)
    df = spark.read.parquet(source)
    touched = df.select(partition_col)
    if replaced is not None:
        touched = touched.union(replaced.select(partition_col))
    stored = spark.read.schema(df.schema).parquet(path)
    kept = stored.where(_touched(touched, partition_col)).join(df.select(*keys), list(keys), "left_anti")
    if replaced is not None:
        kept = kept.join(replaced, replaced.columns, "left_anti")
    merged = kept.unionByName(df)
    if replaced is not None:
        # Partitions left without a row are overwritten one by one with an empty table.
        left = merged.select(partition_col).distinct()
        for (day,) in stored.select(partition_col).join(touched, partition_col).distinct().exceptAll(left).collect():
            merged.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_col}={day}")
    _replace_partitions(spark, merged, path, partition_col)
    _remove_own(spark, source)


def materialize_view(df: DataFrame, path: str, time_col: str = "ts") -> None:
    """Write a full snapshot partitioned by month, replacing the previous one."""
    snap = df.withColumn("month", F.trunc(F.col(time_col).cast("date"), "month"))
    overwrite_table(snap, path, ["month"])
