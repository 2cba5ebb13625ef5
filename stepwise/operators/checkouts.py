"""Web checkouts beside what their devices did in the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.operators.sessions import bucket_of, micros_between


def last_event_before(checkouts: DataFrame, ev: DataFrame) -> DataFrame:
    """Every checkout with its device's last event before it; of several at that time the first name.

    Events and checkouts are ordered together within a device's clock hour. A checkout
    without an event before it in its own hour takes the last one of the latest
    active hour before, of which each hour hands on one row. So a device with any
    number of events is ordered in pieces.
    """
    paid = checkouts.select("user_pseudo_id").where("user_pseudo_id IS NOT NULL").distinct()
    events = ev.select("user_pseudo_id", "event_timestamp", "event_name").join(paid, "user_pseudo_id", "left_semi")
    # The latest event and of its names the smallest: names at one time are reduced first.
    events = events.groupBy("user_pseudo_id", "event_timestamp").agg(F.min("event_name").alias("event_name"))
    event = F.struct(F.col("event_timestamp").alias("ts"), F.col("event_name").alias("name"))
    events = events.select("user_pseudo_id", F.col("event_timestamp").alias("ts"), event.alias("event"), F.lit(None).cast("long").alias("checkout_id"))
    asked = checkouts.where("user_pseudo_id IS NOT NULL").select("user_pseudo_id", F.col("checkout_ts").alias("ts"), F.lit(None).cast(events.schema["event"].dataType).alias("event"), "checkout_id")

    hour = Window.partitionBy("user_pseudo_id", "hour").orderBy("ts", F.col("checkout_id").isNull())  # checkouts come before events of their time
    rows = events.unionByName(asked).withColumn("hour", bucket_of("ts"))
    rows = rows.withColumn("last", F.last("event", ignorenulls=True).over(hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = rows.where("checkout_id IS NOT NULL").select("user_pseudo_id", "hour", "checkout_id", "last")
    hours = events.groupBy("user_pseudo_id", bucket_of("ts").alias("hour")).agg(F.max("event").alias("last"))
    open_ones = found.where("last IS NULL").drop("last").withColumn("open", F.lit(True))
    both = hours.withColumns({"checkout_id": F.lit(None).cast("long"), "open": F.lit(False)}).unionByName(open_ones.withColumn("last", F.lit(None).cast(hours.schema["last"].dataType)))
    device = Window.partitionBy("user_pseudo_id").orderBy("hour", F.desc("open")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = both.withColumn("last", F.last("last", ignorenulls=True).over(device)).where("open").select("checkout_id", "last")
    last = found.where("last IS NOT NULL").select("checkout_id", "last").unionByName(earlier)
    out = checkouts.select("checkout_id", "user_pseudo_id", "checkout_ts", "status").join(last, "checkout_id", "left")
    seconds = micros_between(F.col("last.ts"), F.col("checkout_ts")) / 1e6
    return out.select("checkout_id", "user_pseudo_id", "checkout_ts", "status", F.col("last.name").alias("event_name"), F.col("last.ts").alias("event_ts"), seconds.alias("seconds"))
