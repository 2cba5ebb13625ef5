"""Live funnel counters over the event export read as a stream.

Every micro-batch is reduced to one row per (time bucket, key, device) and lands
in a folder of its own; the final reader adds up events and counts devices over
all of them. There is no watermark and no state: rows count however late they
arrive and in whatever order shards land, and a batch that runs again replaces
its own folder.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.dates import instant_to_ntz, ntz_to_instant, parse_day
from stepwise.sources.tables import APP_EVENTS
from stepwise.spec import FunnelSpec


def event_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The export as a stream, one file (a shard, in a sharded layout) per micro-batch.

    ``source`` is a folder of Parquet files or a single file.
    """
    return file_stream(spark, APP_EVENTS, source, files_per_batch)


def file_stream(spark: SparkSession, schema, source: str, files_per_batch: int) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(source):
        # The file source treats a plain path as a folder; a glob that matches
        # exactly this file lets it stream a single file.
        source = glob.escape(source[:-1]) + "[" + source[-1] + "]"
    return reader.parquet(source)


def _run(rows: DataFrame, out_dir: str, checkpoint: str, available_now: bool):
    """Lands the number of equal ``rows`` of each micro-batch as ``events``."""

    def land(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("events"))
        counts.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    writer = rows.writeStream.outputMode("append").foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _totals(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Events and distinct devices of each key over all batches."""
    devices = spark.read.parquet(out_dir).groupBy(*keys, "user_pseudo_id").agg(F.sum("events").alias("events"))
    return devices.groupBy(*keys).agg(
        F.sum("events").cast("long").alias("events"),
        F.count_if(F.col("user_pseudo_id").isNotNull()).alias("users"),
    )


def start_step_counts(stream: DataFrame, spec: FunnelSpec, out_dir: str, checkpoint: str, available_now: bool = True):
    """Events per event day, step and device."""
    rows = stream.where(F.col("event_name").isin(spec.step_names())).select(
        parse_day("event_date").alias("event_day"), spec.step_no().alias("step_no"), "user_pseudo_id"
    )
    return _run(rows, out_dir, checkpoint, available_now)


def final_step_counts(spark: SparkSession, out_dir: str, spec: FunnelSpec) -> DataFrame:
    counts = _totals(spark, out_dir, ["event_day", "step_no"]).where(F.col("event_day").isNotNull())
    return counts.select("event_day", "step_no", spec.step_label().alias("step"), "events", "users")


def start_exposure_windows(stream: DataFrame, spec: FunnelSpec, out_dir: str, checkpoint: str, available_now: bool = True):
    """Exposure events per 10-minute window of event time and device."""
    rows = stream.where(F.col("event_name").isin(spec.step_names_of(1))).select(
        F.window(ntz_to_instant("event_timestamp"), "10 minutes").alias("w"), "user_pseudo_id"
    )
    rows = rows.select(F.col("w.start").alias("w_start"), F.col("w.end").alias("w_end"), "user_pseudo_id")
    return _run(rows, out_dir, checkpoint, available_now)


def final_exposure_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return _totals(spark, out_dir, ["w_start", "w_end"]).select(
        instant_to_ntz("w_start").alias("window_start"), instant_to_ntz("w_end").alias("window_end"), "events", "users"
    )
