"""Raw hit validation, redelivery removal and streaming load.

A hit is valid when its body is one JSON object with a non-empty string
``client_event_id``, a non-empty string ``event_name`` and an integer
``event_timestamp_us`` of at least 10**15 (microseconds; a millisecond
value is too small). Invalid hits get the first failing reason:
``not_json``, ``not_object``, ``no_client_event_id``, ``no_event_name``,
``bad_timestamp``. Parsing is Spark's JSON-to-variant parser, so it stays in
the JVM.

A redelivery repeats a body under a new ``hit_id`` and a later
``received_ts``; of the hits sharing a ``client_event_id`` the earliest
received (ties by smallest ``hit_id``) is kept. Because the original and a
redelivery may land in different micro-batches, each batch keeps its own
earliest hit per id and the loaded table resolves across batches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.dates import micros_to_ntz
from stepwise.sources.tables import RAW_HITS

MIN_EVENT_MICROS = 10**15
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

VALID_COLUMNS = [
    "client_event_id",
    "event_name",
    "user_pseudo_id",
    "event_ts",
    "platform",
    "from_param",
    "hit_id",
    "received_ts",
]


def _field(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _kind(v: Column, path: str) -> Column:
    """Variant type name of a field: STRING, BIGINT, VOID (JSON null), NULL when absent."""
    return F.schema_of_variant(_field(v, path))


def _is_integer(kind: Column) -> Column:
    return kind.isin(*INTEGER_TYPES) | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def _non_empty_string(v: Column, path: str) -> Column:
    return F.coalesce((_kind(v, path) == "STRING") & (F.variant_get(v, path, "string") != ""), F.lit(False))


def json_value(body: Column) -> Column:
    """The body as a variant, NULL unless it is one whole JSON value.

    The parser stops after the first complete value. So the body has to be the first
    of exactly two elements, the second being the body's own hash, which no body can
    hold to close the array itself.
    """
    end = F.sha2(body, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), end, F.lit('"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == end) & _field(pair, "$[2]").isNull()
    return F.when(whole, _field(pair, "$[0]"))


def parse_hits(hits: DataFrame) -> DataFrame:
    """Hits with ``reason`` (NULL when valid) and the parsed event fields."""
    hits.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = json_value(F.col("body"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    ts_kind = _kind(v, "$.event_timestamp_us")
    ts_us = F.try_variant_get(v, "$.event_timestamp_us", "bigint")
    good_ts = F.coalesce(_is_integer(ts_kind) & (ts_us >= MIN_EVENT_MICROS), F.lit(False))
    reason = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(~_non_empty_string(v, "$.client_event_id"), F.lit("no_client_event_id"))
        .when(~_non_empty_string(v, "$.event_name"), F.lit("no_event_name"))
        .when(~good_ts, F.lit("bad_timestamp"))
    )

    def string_field(path: str) -> Column:
        return F.when(_kind(v, path) == "STRING", F.variant_get(v, path, "string"))

    return hits.select(
        "hit_id",
        "received_ts",
        "stream_id",
        reason.alias("reason"),
        string_field("$.client_event_id").alias("client_event_id"),
        string_field("$.event_name").alias("event_name"),
        string_field("$.user_pseudo_id").alias("user_pseudo_id"),
        micros_to_ntz(ts_us).alias("event_ts"),
        string_field("$.platform").alias("platform"),
        F.try_variant_get(v, "$.params.from", "string").alias("from_param"),
    )


def earliest_per_event(valid: DataFrame) -> DataFrame:
    """One hit per ``client_event_id``: earliest received, ties by smallest hit id.

    A struct minimum led by (received_ts, hit_id) is combined map-side, so
    an event redelivered very many times is reduced before any shuffle.
    """
    rest = [c for c in valid.columns if c not in ("client_event_id", "received_ts", "hit_id")]
    first = F.min(F.struct("received_ts", "hit_id", *rest)).alias("h")
    return valid.groupBy("client_event_id").agg(first).select(
        "client_event_id", "h.received_ts", "h.hit_id", *[F.col(f"h.{c}").alias(c) for c in rest]
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("hit_id", "received_ts", "stream_id", "reason")


def valid_hits(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*VALID_COLUMNS, "stream_id")


def start_hits_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_batch: int = 100, available_now: bool = True
):
    """Start the ingest stream: valid first-seen hits and quarantined hits, per micro-batch."""
    from stepwise.streaming.counters import file_stream

    stream = file_stream(spark, RAW_HITS, source, files_per_batch)
    parsed = parse_hits(stream)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        part = f"batch_id={batch_id}"
        earliest_per_event(valid_hits(batch)).write.mode("overwrite").parquet(os.path.join(out_dir, "valid", part))
        quarantine(batch).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", part))
        batch.unpersist()

    writer = parsed.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def final_valid_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The loaded events: the earliest hit of each event over all batches."""
    staged = spark.read.parquet(os.path.join(out_dir, "valid"))
    return earliest_per_event(staged).select(*VALID_COLUMNS)


def final_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).select("hit_id", "received_ts", "stream_id", "reason")


def delivery_latency(valid: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per stream, from the valid hits: hits, redeliveries, nearest-rank p50/p99 of delay and late hits."""
    from stepwise.operators.quantiles import nearest_rank
    from stepwise.operators.sessions import micros_between

    valid = valid.withColumn("delay", micros_between("event_ts", "received_ts") / 1e6)
    counts = valid.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("delay") > late_seconds).alias("late_hits"),
    )
    per_event = valid.groupBy("stream_id", "client_event_id").agg(F.count(F.lit(1)).alias("n"))
    redeliveries = per_event.groupBy("stream_id").agg(F.sum(F.col("n") - 1).cast("long").alias("redeliveries"))
    q = nearest_rank(valid, ["stream_id"], "delay", {"p50_delay_s": 0.5, "p99_delay_s": 0.99})
    return counts.join(redeliveries, "stream_id").join(q.drop("n"), "stream_id").select(
        "stream_id", "hits", "redeliveries", "p50_delay_s", "p99_delay_s", "late_hits"
    )
