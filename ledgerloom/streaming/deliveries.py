"""Continuous loading of deliveries with Structured Streaming.

Two streams tell what has landed: the deliveries manifest (``filing_files`` rows) and the
lines themselves (of which only delivery_id is read). Each micro-batch is the set of
deliveries that something landed for. The load then reads those deliveries from the tables
and stores what is not stored yet, so it makes no difference whether a line lands before,
with or after its delivery. Restarts are safe in two layers: the stream's checkpoint records
which micro-batches finished, and a micro-batch that is replayed after a crash finds its
lines already committed in the warehouse, or its partial writes invisible.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import clean_field, is_unreadable_amount
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schema import DEFAULT_DIRECTORIES, FILING_FILES_SCHEMA, FILING_LINES_SCHEMA
from ledgerloom.session import list_dir, stored
from ledgerloom.sources.landing import directory_rank, is_text_file


def delivery_stream(
    spark: SparkSession, folder: str, pattern: str = "*", files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the deliveries manifest: Parquet files of filing_files rows landing in ``folder``.

    ``folder`` may be a glob; ``pattern`` selects the manifest files by name among its files.
    """
    reader = spark.readStream.schema(FILING_FILES_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, pattern: str = "*", files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of delivered files: Parquet files of filing_lines rows landing in ``folder``."""
    reader = spark.readStream.schema(FILING_LINES_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def landing_table(data_dir: str, name: str) -> str:
    """Where a stream finds the table ``<data_dir>/<name>.parquet``, be it one file or a folder of them.

    A stream reads a folder or a glob but no single file, so the path is a glob that only the table matches.
    """
    return f"{data_dir.rstrip('/')}/{name}.{{parquet}}"


def _lines_of(batch: DataFrame, lines: DataFrame) -> DataFrame:
    bounds = batch.agg(F.min("delivery_id").alias("lo"), F.max("delivery_id").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return lines.where(F.lit(False))
    in_range = lines.where(F.col("delivery_id").between(bounds["lo"], bounds["hi"]))
    return in_range.join(batch.select("delivery_id"), "delivery_id", "left_semi")


def stream_ingest(
    deliveries: DataFrame,
    arriving_lines: DataFrame,
    read_landing: Callable[[], tuple[DataFrame, DataFrame]],
    warehouse: Warehouse,
    checkpoint: str,
    directories: Sequence[str] = DEFAULT_DIRECTORIES,
    available_now: bool = True,
):
    """Load what lands into ``warehouse``, line by line as needed; returns the StreamingQuery.

    ``read_landing`` opens the tables of deliveries and lines; it is called for every
    micro-batch, so all that has landed is seen. A file without lines counts as loaded, and
    lines that come later are added to it.
    """
    landed = deliveries.select("delivery_id").union(arriving_lines.select("delivery_id"))

    def load(batch: DataFrame, batch_id: int) -> None:
        touched = stored(batch.distinct(), "stream-touched")
        if not touched.isEmpty():
            warehouse.ingest(*read_landing(), directories, deliveries=touched, late_lines=True)

    writer = landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_quarantine_monitor(
    deliveries: DataFrame,
    read_lines: Callable[[], DataFrame],
    output: str,
    checkpoint: str,
    directories: Sequence[str] = DEFAULT_DIRECTORIES,
    available_now: bool = True,
):
    """Count per landing batch the deliveries, loaded files, short lines and rejects.

    Per micro-batch, a delivery counts as loaded when it qualifies (listed directory,
    .txt name), is the lowest delivery_id of its source_file in the micro-batch, and
    its source_file was not seen in an earlier micro-batch. Seen files and counts are
    written under ``output`` partitioned by micro-batch id with dynamic overwrite, so
    a replayed micro-batch replaces its own earlier output. ``read_lines`` opens the
    lines table anew for every micro-batch; a delivery's lines land no later than it.
    """
    spark = deliveries.sparkSession
    seen_path = f"{output}/seen"
    counts_path = f"{output}/counts"

    def monitor(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            qualifying = batch.where((directory_rank(directories) >= 0) & is_text_file())
            first = qualifying.groupBy("source_file").agg(F.min("delivery_id").alias("delivery_id"))
            if any(not n.startswith(("_", ".")) for n in list_dir(spark, seen_path)):
                earlier = spark.read.parquet(seen_path).where(F.col("batch_id") < batch_id).select("source_file")
                first = first.join(earlier, "source_file", "left_anti")
            loaded = first.select("delivery_id", F.lit(True).alias("loaded"))
            batch_lines = _lines_of(batch, read_lines()).join(loaded, "delivery_id")
            per_delivery = batch_lines.groupBy("delivery_id").agg(
                F.count_if(F.col("amount").isNull()).alias("short_lines"),
                F.count_if(is_unreadable_amount(clean_field("amount"))).alias("amount_rejects"),
            )
            counts = (
                batch.select("delivery_id", "batch_no")
                .join(loaded, "delivery_id", "left")
                .join(per_delivery, "delivery_id", "left")
                .groupBy("batch_no")
                .agg(
                    F.count(F.lit(1)).alias("deliveries"),
                    F.count_if(F.col("loaded")).alias("loaded"),
                    F.coalesce(F.sum("short_lines"), F.lit(0)).alias("short_lines"),
                    F.coalesce(F.sum("amount_rejects"), F.lit(0)).alias("amount_rejects"),
                )
                .withColumn("batch_id", F.lit(batch_id))
            )
            overwrite = {"partitionOverwriteMode": "dynamic"}
            counts.write.mode("overwrite").options(**overwrite).partitionBy("batch_id").parquet(counts_path)
            qualifying.select("source_file").distinct().withColumn("batch_id", F.lit(batch_id)).write.mode(
                "overwrite"
            ).options(**overwrite).partitionBy("batch_id").parquet(seen_path)
        finally:
            batch.unpersist()

    writer = deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(monitor)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monitor_totals(spark: SparkSession, output: str) -> DataFrame:
    """Final per-batch_no counts written by ``stream_quarantine_monitor``; none if nothing has landed."""
    figures = ("deliveries", "loaded", "short_lines", "amount_rejects")
    if list_dir(spark, f"{output}/counts"):
        counts = spark.read.parquet(f"{output}/counts")
    else:
        counts = spark.createDataFrame([], "batch_no bigint, " + ", ".join(f"{c} bigint" for c in figures))
    return counts.groupBy("batch_no").agg(*[F.sum(c).cast("long").alias(c) for c in figures])
