"""The daily-sharded export: range scans and partitioned ingest.

``scan_shards`` reads a range of shards as one table and exposes the shard
as a date; the range is pushed down as literal string bounds.

``ingest_shards`` loads the raw export into a Parquet table partitioned by load
and ``shard_date``. Nothing is overwritten: a load writes its rows, then the list
of shards it covered, and readers take each shard from the last load that lists
it. So a shard loaded again replaces what it held before, in the table and in
the quarantine, even if none of its rows is valid now; a load that stops half-way
is never seen. Rows whose shard or event day is not a valid ``YYYYMMDD`` date go
to the quarantine table.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise.functions.dates import parse_day
from stepwise.operators.periods import shard_between
from stepwise.sources.tables import APP_EVENTS

TYPED_COLUMNS = ["shard_date", "event_day"] + [f.name for f in APP_EVENTS.fields if f.name not in ("shard_day", "event_date")]


def scan_shards(ev: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rows of shards ``lo .. hi`` inclusive, repeats kept, with ``shard_date``."""
    rows = ev.where(shard_between(lo, hi)).withColumn("shard_date", parse_day("shard_day"))
    return rows.select("shard_date", *[c for c in ev.columns if c != "shard_day"])


def typed_events(ev: DataFrame) -> DataFrame:
    """Export rows with parsed ``shard_date`` / ``event_day``; NULL where a key is malformed."""
    return ev.withColumn("shard_date", parse_day("shard_day")).withColumn("event_day", parse_day("event_date"))


def ingest_shards(raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write valid rows and malformed ones of every shard in ``raw``.

    A shard is written by as many tasks as its size asks for.
    """
    load = f"load={time.time_ns()}"
    typed = typed_events(raw)
    good = F.col("shard_date").isNotNull() & F.col("event_day").isNotNull()
    valid = typed.where(good).select(*TYPED_COLUMNS).hint("rebalance", "shard_date")
    valid.write.partitionBy("shard_date").parquet(f"{table_path}/{load}")
    reason = F.when(F.col("shard_date").isNull(), F.lit("bad_shard_day")).otherwise(F.lit("bad_event_date"))
    typed.where(~good).select(*raw.columns, reason.alias("reason")).write.parquet(f"{quarantine_path}/{load}")
    raw.select("shard_day").distinct().write.parquet(f"{table_path}_loads/{load}")


def _current(spark: SparkSession, table_path: str) -> DataFrame:
    """(shard_day, load): the last load of each shard."""
    loads = spark.read.schema("shard_day string, load long").parquet(f"{table_path}_loads")
    return loads.groupBy("shard_day").agg(F.max("load").alias("load"))


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table with the declared column order."""
    kinds = {f.name: f.dataType.simpleString() for f in APP_EVENTS.fields} | {"shard_date": "date", "event_day": "date"}
    rows = spark.read.schema(", ".join(f"{c} {kinds[c]}" for c in TYPED_COLUMNS) + ", load long").parquet(table_path)
    current = _current(spark, table_path).select(parse_day("shard_day").alias("shard_date"), "load")
    return rows.join(current, ["shard_date", "load"], "left_semi").select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, table_path: str, quarantine_path: str) -> DataFrame:
    """The malformed rows of the last load of each shard, with the reason."""
    rows = spark.read.schema(T.StructType([*APP_EVENTS.fields, T.StructField("reason", T.StringType()), T.StructField("load", T.LongType())])).parquet(quarantine_path)
    current = _current(spark, table_path).withColumnsRenamed({"shard_day": "day", "load": "last"})
    return rows.join(current, rows["shard_day"].eqNullSafe(current["day"]) & (rows["load"] == current["last"]), "left_semi").drop("load")
