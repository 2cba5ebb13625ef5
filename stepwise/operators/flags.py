"""Per-device flags: several distinct-device counts from one aggregation.

Counting distinct devices under several conditions with
``count_distinct(when(cond, id))`` makes Spark expand every row once per
condition. Instead rows are first reduced to one row per (period, device)
holding, per condition, how many of its rows matched; the second
aggregation over those rows is tiny. The first shuffle is keyed by device,
so a device that sends a large share of all rows is combined map-side and
spread like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def device_flags(rows: DataFrame, flags: dict[str, Column], keys: list[str] | None = None) -> DataFrame:
    """One row per keys + device with ``<flag>`` = matching rows of that device.

    The NULL device is kept as one group so event counts stay whole; callers
    exclude it from device counts.
    """
    keys = keys if keys is not None else ["period"]
    return rows.groupBy(*keys, "user_pseudo_id").agg(*[F.count_if(c).alias(n) for n, c in flags.items()])


def flag_totals(per_device: DataFrame, names: list[str], keys: list[str] | None = None) -> DataFrame:
    """Per keys: ``<flag>_events`` (all rows) and ``<flag>_users`` (non-NULL devices)."""
    keys = keys if keys is not None else ["period"]
    known = F.col("user_pseudo_id").isNotNull()
    aggs: list[Column] = []
    for n in names:
        aggs.append(F.sum(n).cast("long").alias(f"{n}_events"))
        aggs.append(F.count_if(known & (F.col(n) > 0)).alias(f"{n}_users"))
    return per_device.groupBy(*keys).agg(*aggs)
