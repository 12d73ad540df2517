"""Incremental loads with Structured Streaming.

Each stream reads newly landed files, and every micro-batch is merged into
the stored table with ``foreachBatch``.  The merge is keyed and idempotent
(only the partitions a batch touches are rewritten), so a batch that is
replayed after a failure or restart adds nothing, however the input was
split into batches.  The stored table itself is the dedupe state, so no
unbounded in-memory streaming state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import fresh_path
from gridflow.sources import feeds, sinks
from gridflow.sources import tables as T


def file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``source`` as a stream.

    ``source`` is a landing folder; a single stored file is streamed by
    watching its folder with a file-name filter.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if sinks.is_directory(spark, source):
        return reader.parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_ingest_physical(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Load physical-feed payloads landing under ``source`` into the level
    table ``target/level_segments`` and the quarantine ``target/quarantine``.

    Level rows are one per distinct item content, carrying the lowest
    payload id seen so far; a payload seen again after a restart, or a
    repeated item in a later batch, adds nothing.  Returns the started
    query.
    """
    levels_path = f"{target}/{T.LEVELS}"
    quarantine_path = f"{target}/quarantine"
    stream = file_stream(spark, source, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        items = feeds.feed_items(batch, feeds.PHYSICAL)
        lv = feeds.distinct_level_items(feeds.typed_levels(items)).withColumn(
            "day", F.to_date("from_time")
        )
        sinks.merge_keep_lowest(spark, lv, levels_path, feeds.LEVEL_ITEM_CONTENT, "payload_id", "day")
        bad = feeds.quarantine(batch.filter(F.col("feed") == feeds.PHYSICAL))
        sinks.merge_keep_lowest(
            spark, bad.withColumn("day", F.col("settlement_date")), quarantine_path,
            ["payload_id"], "payload_id", "day",
        )
        batch.unpersist()

    w = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stream_ingest_acceptances(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Load the accepted instructions of physical-feed payloads landing under
    ``source`` into the acceptance table ``target/acceptances``.

    The stored table holds one row per unit, acceptance number, start and
    period: the item of the lowest payload id, then the first in its
    document, as the batch ingest keeps.  Each micro-batch is reduced to
    that form first and merged into the days it touches, so a payload seen
    again after a restart, or a repeated item in a later batch, changes
    nothing.  Returns the started query.
    """
    path = f"{target}/{T.ACCEPTANCES}"
    stream = file_stream(spark, source, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        items = feeds.feed_items(batch, feeds.PHYSICAL)
        acc = feeds.unique_acceptances(feeds.typed_acceptances(items)).withColumn(
            "day", F.to_date("from_time")
        )
        sinks.merge_keep_lowest(
            spark, acc, path, feeds.ACCEPTANCE_KEY, ["payload_id", "item_pos"], "day"
        )

    w = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stream_dedupe_fuel_mix(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream fuel-mix rows landing under ``source`` into ``target``, one
    row per publish time and period: the lowest ingest sequence seen, so
    overlap re-reads, however late, change nothing."""
    stream = file_stream(spark, source, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("day", F.to_date("ts"))
        sinks.merge_keep_lowest(spark, b, target, ["ts", "settlement_period"], "ingest_seq", "day")

    w = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_physical_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored payloads into a fresh level table; read it back."""
    target = fresh_path(spark, "physical")
    run_to_end(stream_ingest_physical(
        spark, T.table_path(root, T.PAYLOADS), target, fresh_path(spark, "physical-ckpt")
    ))
    if not sinks.table_exists(spark, f"{target}/{T.LEVELS}"):
        return spark.createDataFrame([], _level_output_schema())
    return spark.read.parquet(f"{target}/{T.LEVELS}").select(
        "payload_id", *feeds.LEVEL_ITEM_CONTENT
    )


def stream_ingest_acceptances_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored payloads into a fresh acceptance table; read it back."""
    from gridflow.plans.loading import physical_acceptances

    target = fresh_path(spark, "accepted")
    run_to_end(stream_ingest_acceptances(
        spark, T.table_path(root, T.PAYLOADS), target, fresh_path(spark, "accepted-ckpt")
    ))
    shape = physical_acceptances(T.read_table(spark, root, T.PAYLOADS)).drop("item_pos")
    if not sinks.table_exists(spark, f"{target}/{T.ACCEPTANCES}"):
        return spark.createDataFrame([], shape.schema)
    return spark.read.parquet(f"{target}/{T.ACCEPTANCES}").select(*shape.columns)


def _level_output_schema():
    return (
        "payload_id bigint, record_type string, unit_id string, settlement_period int, "
        "from_time timestamp_ntz, from_level double, to_time timestamp_ntz, to_level double"
    )


def stream_dedupe_fuel_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored fuel mix into a fresh deduplicated table; read it back."""
    target = fresh_path(spark, "fuel")
    src = T.table_path(root, T.FUEL_MIX)
    run_to_end(stream_dedupe_fuel_mix(spark, src, target, fresh_path(spark, "fuel-ckpt")))
    cols = spark.read.parquet(src).columns
    return spark.read.parquet(target).select(*cols)
