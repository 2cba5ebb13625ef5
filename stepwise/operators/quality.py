"""Data-quality views of the raw export: repeats, lateness, name variants, keys.

Exact repeats are found by grouping on every column (parameter arrays
compare element-wise in order). The per-shard report groups digests of the rows
instead, so no task holds rows whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.functions.dates import parse_day
from stepwise.sources.tables import APP_EVENTS

ALL_COLUMNS = [f.name for f in APP_EVENTS.fields]
# Grouping rewrites floating-point values (-0.0 as 0.0), so only columns without any can place rows for it.
PLAIN_COLUMNS = [c for c in ALL_COLUMNS if c not in ("event_params", "event_value_usd")]
#: Rows that one task groups, until there are ``MOST_PARTS`` tasks.
ROWS_PER_PART = 250_000
#: With more parts than ``spark.shuffle.sort.bypassMergeThreshold``, tasks would hold the rows they deal out.
MOST_PARTS = 200


def canonical_name(col: str = "event_name"):
    """Event name trimmed of blanks and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def parts_for(rows: int) -> int:
    """Parts among which ``rows`` rows are dealt out to be grouped."""
    return min(MOST_PARTS, 8 + rows // ROWS_PER_PART)


def dedupe_rows(ev: DataFrame) -> DataFrame:
    """One row per distinct full row with ``copies``, the number of input rows that had it.

    Rows are dealt out by their plain columns before they are grouped. Repeats are
    few, so grouping each input split first would hold nearly all its rows in memory.
    """
    return ev.repartition(parts_for(ev.count()), *PLAIN_COLUMNS).groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def row_digest() -> Column:
    """SHA-256 of all columns of a row: the same for rows that grouping by every column puts together."""
    changed = {"event_timestamp": F.col("event_timestamp").cast("string"), "event_value_usd": F.col("event_value_usd") + F.lit(0.0)}  # -0.0 as 0.0
    text = F.to_json(F.struct(*[changed.get(c, F.col(c)).alias(c) for c in ALL_COLUMNS]), {"ignoreNullFields": "true"})
    # The same for parameters; within strings, quotes are escaped.
    return F.unhex(F.sha2(F.replace(text, F.lit('"double_value":-0.0}'), F.lit('"double_value":0.0}')), 256))


def quality_report(ev: DataFrame) -> DataFrame:
    """Per shard: all rows, those beyond the first of identical ones, and those with each fault."""
    keys = F.col("event_params.key")

    late = parse_day("event_date") < parse_day("shard_day")
    variant = F.col("event_name") != canonical_name()
    has_session = F.coalesce(F.exists("event_params", lambda p: p["key"] == F.lit("ga_session_id")), F.lit(False))
    repeated_key = F.coalesce(F.size(keys) != F.size(F.array_distinct(keys)), F.lit(False))
    faults = {
        "null_user_rows": F.col("user_pseudo_id").isNull(),
        "late_rows": F.coalesce(late, F.lit(False)),
        "variant_name_rows": F.coalesce(variant, F.lit(False)),
        "no_session_rows": ~has_session,
        "repeated_key_rows": repeated_key,
    }
    # Identical rows have the same faults, so these are one number of the group, with a bit for each.
    bits = sum((F.when(fault, 1 << i).otherwise(0) for i, fault in enumerate(faults.values())), F.lit(0))
    rows = ev.select("shard_day", bits.alias("faults"), row_digest().alias("digest"))
    groups = rows.repartition(parts_for(ev.count()), "digest").groupBy("shard_day", "faults", "digest").agg(F.count(F.lit(1)).alias("copies"))
    return groups.groupBy("shard_day").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
        *[F.sum(F.when(F.col("faults").bitwiseAND(1 << i) != 0, F.col("copies")).otherwise(0)).cast("long").alias(name) for i, name in enumerate(faults)],
    )


def lag_profile(ev: DataFrame) -> DataFrame:
    """Rows and devices per shard and days between event day and shard day."""
    lag = F.datediff(parse_day("shard_day"), parse_day("event_date")).alias("lag_days")
    return ev.groupBy("shard_day", lag).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_pseudo_id").alias("users")
    )


def name_variants(ev: DataFrame, tracked: list[str]) -> DataFrame:
    counts = ev.groupBy("event_name").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_pseudo_id").alias("users"))
    return counts.select(
        "event_name",
        canonical_name().alias("canonical"),
        "rows",
        "users",
        F.col("event_name").isin(tracked).alias("tracked"),
        canonical_name().isin(tracked).alias("canonical_tracked"),
    )


def param_key_inventory(ev: DataFrame) -> DataFrame:
    """Per event name and key: rows carrying it, rows repeating it, value kinds.

    Each parameter element is exploded with its position; an element is the
    key's first in its row when no earlier element has the same key, and the
    row repeats the key when the key occurs more than once in it.
    """
    elems = ev.select("event_name", "event_params", F.posexplode("event_params").alias("pos", "p"))
    key = F.col("p.key")
    earlier = F.slice(F.col("event_params"), 1, F.col("pos"))
    first = F.when(F.col("pos") == 0, F.lit(True)).otherwise(
        ~F.exists(earlier, lambda e: e["key"].eqNullSafe(key))
    )
    occurrences = F.size(F.filter("event_params", lambda e: e["key"].eqNullSafe(key)))
    elems = elems.select(
        "event_name",
        key.alias("key"),
        first.alias("first"),
        (occurrences > 1).alias("repeats"),
        F.col("p.value.string_value").alias("s"),
        F.col("p.value.int_value").alias("i"),
        F.col("p.value.double_value").alias("d"),
    )
    return elems.groupBy("event_name", "key").agg(
        F.count_if("first").alias("rows"),
        F.count_if(F.col("first") & F.col("repeats")).alias("repeated"),
        F.count_if(F.col("s").isNotNull()).alias("string_values"),
        F.count_if(F.col("i").isNotNull()).alias("int_values"),
        F.count_if(F.col("d").isNotNull()).alias("double_values"),
        F.count_if(F.col("s") == "").alias("empty_strings"),
    )


def top_devices(ev: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` devices with most rows, with their share of all rows.

    The table total is appended to the ``k`` winners as one extra row and
    spread back with a window over those ``k + 1`` rows, so the share needs
    no join.
    """
    per_device = ev.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    top = per_device.orderBy(F.desc("events"), F.asc("user_pseudo_id")).limit(k).withColumn("is_total", F.lit(False))
    total = ev.agg(F.count(F.lit(1)).alias("events")).select(
        F.lit(None).cast("string").alias("user_pseudo_id"), "events", F.lit(True).alias("is_total")
    )
    both = top.unionByName(total)
    all_rows = F.max(F.when(F.col("is_total"), F.col("events"))).over(Window.partitionBy(F.lit(0)))
    ranked = both.withColumn("share", F.col("events") / all_rows * 100.0).where(~F.col("is_total"))
    order = Window.orderBy(F.desc("events"), F.asc("user_pseudo_id"))
    return ranked.select(F.row_number().over(order).alias("rank"), "user_pseudo_id", "events", "share")


def orphan_devices(ev: DataFrame, users: DataFrame) -> DataFrame:
    """Devices in the export that the user export lacks, aggregated before the anti-join."""
    per_device = ev.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )
    return per_device.join(users.select("user_pseudo_id"), "user_pseudo_id", "left_anti")


def with_user_profile(ev: DataFrame, users: DataFrame) -> DataFrame:
    """Every event with its device's plan, first touch and account; no row lost or multiplied.

    The user export has one row per device, so a left join keeps the event
    count. Each task holds its profiles in a hash table and lets the events
    pass by unsorted, so a device sending a large share of events takes no
    more memory than others; adaptive execution splits its rows among tasks.
    """
    profile = users.select("user_pseudo_id", "plan", "first_touch_ts", F.col("user_id").alias("account_id"))
    rows = ev.select("shard_day", "event_timestamp", "event_name", "user_pseudo_id")
    return rows.join(profile.hint("shuffle_hash"), "user_pseudo_id", "left").select(
        "shard_day", "event_timestamp", "event_name", "user_pseudo_id", "plan", "first_touch_ts", "account_id"
    )
