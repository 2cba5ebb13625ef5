"""One profile per device, kept as a stored table while daily shards arrive, arrive late or are exported again.

Every shard leaves a part: one mergeable row for each of its devices. A profile is
the merge of its device's parts, so a new shard is merged into the last profiles
without reading other events or parts. Smallest and largest values cannot be taken
back, so when a shard is exported again the devices it had before are merged anew
from their parts; all others keep what they have.

Nothing is overwritten. An update writes the parts, then the list of shards they
cover, then the new profiles, and names these in ``versions`` when they are complete.
Readers take the last version named there, so a failed update leaves the last good
profiles, and the next one brings in what it had loaded. One update runs at a time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.sources.tables import APP_EVENTS
from stepwise.spec import FunnelSpec

#: Columns of which a profile has the latest value.
LATEST = ("platform", "app_version", "geo_country")


def shard_parts(ev: DataFrame, spec: FunnelSpec) -> DataFrame:
    """What each device did in each shard, as values that merge."""
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("event_timestamp").alias("ts"), F.col(c).alias("value")))).alias(c) for c in LATEST]
    return ev.where("user_pseudo_id IS NOT NULL").groupBy("shard_day", "user_pseudo_id").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.collect_set("event_date").alias("days"),
        F.coalesce(F.max(spec.step_no()), F.lit(0)).alias("deepest_step"),
        *latest,
    )


def merged(parts: DataFrame) -> DataFrame:
    """One row per device from any number of parts or earlier merges."""
    return parts.groupBy("user_pseudo_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
        F.max("deepest_step").alias("deepest_step"),
        *[F.max(c).alias(c) for c in LATEST],
    )


def create_profiles(spark: SparkSession, spec: FunnelSpec, path: str) -> None:
    """An empty store in the new folder ``path``."""
    parts = shard_parts(spark.createDataFrame([], APP_EVENTS), spec)
    parts.write.parquet(f"{path}/parts/load=0")
    parts.select("shard_day").write.parquet(f"{path}/loads/load=0")
    merged(parts).write.parquet(f"{path}/profiles/version=0")
    spark.createDataFrame([(0,)], "version long").write.parquet(f"{path}/versions")


def _last_version(spark: SparkSession, path: str) -> int:
    return spark.read.schema("version long").parquet(f"{path}/versions").agg(F.max("version")).first()[0]


def update_profiles(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, path: str) -> None:
    """Bring the shards in ``ev`` into the store; each replaces what it gave before."""
    load = time.time_ns()
    shard_parts(ev, spec).write.parquet(f"{path}/parts/load={load}")
    ev.select("shard_day").distinct().write.parquet(f"{path}/loads/load={load}")

    version = _last_version(spark, path)
    known = spark.read.parquet(f"{path}/profiles/version={version}")
    loads = spark.read.schema("shard_day string, load long").parquet(f"{path}/loads")
    current = loads.groupBy("shard_day").agg(F.max("load").alias("load"), (F.min("load") <= version).alias("again"))
    stored = spark.read.option("basePath", f"{path}/parts").parquet(f"{path}/parts")
    parts = stored.join(current, ["shard_day", "load"], "left_semi").drop("shard_day")
    new = parts.where(F.col("load") > version).drop("load")
    again = current.where(F.col("again") & (F.col("load") > version)).select("shard_day")
    if again.isEmpty():
        found = merged(known.unionByName(new))
    else:
        changed = stored.where(F.col("load") <= version).join(again, "shard_day", "left_semi").select("user_pseudo_id").distinct()
        kept = known.unionByName(new).join(changed, "user_pseudo_id", "left_anti")
        found = merged(kept.unionByName(parts.drop("load").join(changed, "user_pseudo_id", "left_semi")))
    found.write.parquet(f"{path}/profiles/version={load}")
    spark.createDataFrame([(load,)], "version long").write.mode("append").parquet(f"{path}/versions")


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The profiles of the last complete update."""
    rows = spark.read.parquet(f"{path}/profiles/version={_last_version(spark, path)}")
    plain = [F.size("days").cast("long").alias("active_days"), "deepest_step", *[F.col(c)["value"].alias(c) for c in LATEST]]
    return rows.select("user_pseudo_id", "first_ts", "last_ts", "events", *plain)
