"""Daily series: trends, rolling windows, retention and anomaly flags.

Daily analyses group by the day the event happened (``event_date``), while
the trailing trend still selects rows by shard, so a late row in a selected
shard counts under its own day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.functions.dates import day_label, parse_day
from stepwise.functions.rates import pct_up
from stepwise.operators.periods import measures, shard_between
from stepwise.spec import FunnelSpec


def trend(ev: DataFrame, spec: FunnelSpec, as_of: dt.date, days: int = 14, max_step: int = 4) -> DataFrame:
    """Daily users of each event of steps 1..max_step, shards as_of-days .. as_of-1.

    A day appears when any of those events occurs on it, with one row per
    event (0 where absent). Rows are ordered by the real date.
    """
    names = spec.step_names(max_step)
    rows = ev.where(shard_between(as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)))
    rows = rows.where(F.col("event_name").isin(names)).withColumn("event_day", parse_day("event_date"))
    daily = rows.where(F.col("event_day").isNotNull()).groupBy("event_day", "event_name").agg(
        F.count_distinct("user_pseudo_id").alias("users")
    )
    grid = daily.select("event_day").distinct().select("event_day", F.explode(F.array(*[F.lit(n) for n in names])).alias("event_name"))
    out = grid.join(daily, ["event_day", "event_name"], "left").fillna(0, subset=["users"])
    return out.select("event_day", day_label("event_day").alias("label"), "event_name", "users").orderBy("event_day", "event_name")


def trend_wide(trend_rows: DataFrame, spec: FunnelSpec, max_step: int = 4) -> DataFrame:
    """One row per trend day, one users column per step."""
    cols = []
    for no, step, names in spec.steps:
        if no <= max_step:
            cols.append(F.coalesce(F.sum(F.when(F.col("event_name").isin(list(names)), F.col("users"))), F.lit(0)).cast("long").alias(step))
    return trend_rows.groupBy("event_day", "label").agg(*cols).orderBy("event_day")


def trend_percent(trend_rows: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Each row's users as a percent of that day's exposure users (divisor at least 1)."""
    base = F.max(F.when(F.col("event_name").isin(spec.step_names_of(1)), F.col("users"))).over(Window.partitionBy("event_day"))
    return trend_rows.withColumn("pct", pct_up("users", F.coalesce(base, F.lit(0)), 2))


def daily_users_of_step(ev: DataFrame, spec: FunnelSpec, step_no: int) -> DataFrame:
    """(event_day, users) of one step for every event day with a funnel event, from one scan."""
    rows = ev.where(F.col("event_name").isin(spec.step_names())).withColumn("event_day", parse_day("event_date"))
    device = F.when(F.col("event_name").isin(spec.step_names_of(step_no)), F.col("user_pseudo_id"))
    return rows.where(F.col("event_day").isNotNull()).groupBy("event_day").agg(F.count_distinct(device).alias("users"))


def daily_step_counts(ev: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Events and users of every step for every event day with a funnel event, zero-filled."""
    rows = ev.where(F.col("event_name").isin(spec.step_names())).withColumn("event_day", parse_day("event_date"))
    rows = rows.where(F.col("event_day").isNotNull()).withColumn("step_no", spec.step_no())
    counts = rows.groupBy("event_day", "step_no").agg(*measures())
    steps = F.array(*[F.lit(no) for no, _, _ in spec.steps])
    grid = counts.select("event_day").distinct().select("event_day", F.explode(steps).alias("step_no"))
    out = grid.join(counts, ["event_day", "step_no"], "left").fillna(0, subset=["events", "users"])
    return out.withColumn("step", spec.step_label()).select("event_day", "step_no", "step", "events", "users")


def rolling_step_users(ev: DataFrame, spec: FunnelSpec, days: int = 7) -> DataFrame:
    """Exact distinct devices per step over the ``days`` days ending on each day.

    Rows are first reduced to distinct (device, step, day). An active day counts
    its device from that day on until its next active day or the end of the
    window, whichever is first, so no day counts a device twice. Only these
    starts and ends are added up per day; their running total is the result.
    """
    rows = ev.where(F.col("event_name").isin(spec.step_names()) & F.col("user_pseudo_id").isNotNull())
    rows = rows.select("user_pseudo_id", spec.step_no().alias("step_no"), parse_day("event_date").alias("day"))
    active = rows.where(F.col("day").isNotNull()).distinct()
    next_day = F.lead("day").over(Window.partitionBy("user_pseudo_id", "step_no").orderBy("day"))
    spans = active.select("step_no", "day", F.least(next_day, F.date_add("day", days)).alias("until"))
    ends = F.array(
        F.struct(F.col("day").alias("event_day"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("event_day"), F.lit(-1).alias("change")),
    )
    changes = spans.select("step_no", F.inline(ends)).groupBy("event_day", "step_no").agg(F.sum("change").alias("change"))
    all_days = ev.select(parse_day("event_date").alias("d")).where(F.col("d").isNotNull()).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")
    )
    steps = F.array(*[F.lit(no) for no, _, _ in spec.steps])
    grid = all_days.select(F.explode(F.sequence("lo", "hi")).alias("event_day")).select("event_day", F.explode(steps).alias("step_no"))
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("step_no").orderBy("event_day"))
    return grid.join(changes, ["event_day", "step_no"], "left").select("event_day", "step_no", so_far.alias("users"))


def hourly_profile(ev: DataFrame, spec: FunnelSpec, offset_hours: int = 8) -> DataFrame:
    """Events and users per local weekday (1 = Monday) and hour for each step."""
    local = F.col("event_timestamp") + F.expr(f"INTERVAL {offset_hours} HOURS")
    rows = ev.where(F.col("event_name").isin(spec.step_names())).select(
        "user_pseudo_id",
        ((F.dayofweek(local) + 5) % 7 + 1).alias("weekday"),
        F.hour(local).alias("hour"),
        spec.step_no().alias("step_no"),
    )
    return rows.groupBy("weekday", "hour", "step_no").agg(*measures())


def exposure_retention(ev: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Devices first exposed on a day, and those active again 1 and 7 days later.

    Each cohort device is copied to its two return days and equi-joined with
    distinct (device, day) activity, so the join key includes the device and
    spreads evenly.
    """
    known = ev.where(F.col("user_pseudo_id").isNotNull()).withColumn("day", parse_day("event_date")).where(F.col("day").isNotNull())
    cohort = known.where(F.col("event_name").isin(spec.step_names_of(1))).groupBy("user_pseudo_id").agg(
        F.min("day").alias("cohort_day")
    )
    active = known.select("user_pseudo_id", "day").distinct()
    targets = cohort.select(
        "user_pseudo_id",
        "cohort_day",
        F.explode(F.array(F.struct(F.lit(1).alias("after"), F.date_add("cohort_day", 1).alias("day")),
                          F.struct(F.lit(7).alias("after"), F.date_add("cohort_day", 7).alias("day")))).alias("t"),
    ).select("user_pseudo_id", "cohort_day", "t.after", "t.day")
    returned = targets.join(active, ["user_pseudo_id", "day"], "inner")
    back = returned.groupBy("cohort_day").agg(
        F.count_if(F.col("after") == 1).alias("day1_users"), F.count_if(F.col("after") == 7).alias("day7_users")
    )
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_users"))
    return sizes.join(back, "cohort_day", "left").fillna(0, subset=["day1_users", "day7_users"]).select(
        "cohort_day", "cohort_users", "day1_users", "day7_users"
    )


def anomaly_days(daily: DataFrame, lookback: int = 14, min_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Flag days whose users lie more than ``threshold`` population deviations from the baseline.

    ``daily`` has one row per day (``event_day``, ``users``); the baseline is
    the days among the ``lookback`` days before, when at least ``min_days``
    of them exist. The window runs over one row per day, so it stays small
    however large the export grows.
    """
    day_no = F.datediff(F.col("event_day"), F.lit(dt.date(1970, 1, 1)))
    w = Window.orderBy(day_no).rangeBetween(-lookback, -1)
    n = F.count("users").over(w)
    mean = F.avg("users").over(w)
    sd = F.stddev_pop("users").over(w)
    out = daily.select(
        "event_day",
        "users",
        F.when(n >= min_days, mean).alias("baseline_mean"),
        F.when(n >= min_days, sd).alias("baseline_stddev"),
    )
    z = F.when(F.col("baseline_stddev") > 0, (F.col("users") - F.col("baseline_mean")) / F.col("baseline_stddev"))
    out = out.withColumn("z", z)
    return out.withColumn("anomaly", F.coalesce(F.abs("z") > threshold, F.lit(False)))
