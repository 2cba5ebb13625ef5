"""Shard selection and assignment of rows to overlapping report periods.

Periods overlap (yesterday lies in every trailing period), so instead of one
scan per period the export is scanned once over the widest window and each
row is tagged with every period containing its shard. A literal array holds
the names of the periods of each day of the window, and a row looks up its
own day there: no join, no shuffle, the same cost for two periods or
thousands, and shard bounds that Parquet filter pushdown can use.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.functions.dates import parse_day, shard_key
from stepwise.spec import Period



def measures() -> list[Column]:
    """Rows (repeats included) and exact distinct non-NULL devices."""
    return [F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("users")]


def shard_between(lo: dt.date, hi: dt.date, col: str = "shard_day") -> Column:
    """Shard key within ``lo .. hi``.

    The string range is redundant with the parsed test but is what the
    Parquet reader can push down; the parsed test rejects malformed keys.
    """
    c = F.col(col)
    return (c >= F.lit(shard_key(lo))) & (c <= F.lit(shard_key(hi))) & parse_day(c).between(F.lit(lo), F.lit(hi))


def window_of(periods: list[Period]) -> tuple[dt.date, dt.date]:
    return min(p.lo for p in periods), max(p.hi for p in periods)


def in_periods(ev: DataFrame, periods: list[Period], names: list[str] | None = None) -> DataFrame:
    """Rows of the widest period window tagged with each period containing them.

    ``names`` restricts to exact event names before tagging. The output has a
    ``period`` column and ``shard_date``; a row appears once per period.
    """
    if not periods:
        raise ValueError("at least one report period is needed")
    lo, hi = window_of(periods)
    out = ev.where(shard_between(lo, hi))
    if names is not None:
        out = out.where(F.col("event_name").isin(list(names)))
    day_names = [
        [p.name for p in periods if p.lo <= day <= p.hi] for day in (lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1))
    ]
    tags = F.from_json(F.lit(json.dumps(day_names)), "array<array<string>>")  # folded into one literal
    out = out.withColumn("shard_date", parse_day("shard_day"))
    return out.withColumn("period", F.explode(F.get(tags, F.datediff("shard_date", F.lit(lo)))))


def filter_event_array(ev: DataFrame, names: list[str]) -> DataFrame:
    """Rows whose exact event name is in ``names``, as a parameterised SQL query.

    The list is bound as an array parameter and the DataFrame is passed by
    reference, so no temporary view or SQL text built from data is needed.
    """
    return ev.sparkSession.sql(
        "SELECT * FROM {ev} WHERE array_contains(:names, event_name)",
        args={"names": F.array(*[F.lit(n) for n in names])},
        ev=ev,
    )
