"""Why weekly figures move: segments behind a changed rate, and activity gained and lost from week to week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.functions.dates import parse_day
from stepwise.operators.flags import device_flags
from stepwise.operators.periods import in_periods
from stepwise.session import stored_table
from stepwise.spec import FunnelSpec, Period

#: Hours by which local days are ahead of UTC.
LOCAL_HOURS = 8


def completion_change_drivers(ev: DataFrame, users: DataFrame, spec: FunnelSpec, as_of: dt.date) -> DataFrame:
    """How much each market's size and its own rate moved the completion rate since the week before.

    A market is a platform and country of the user table. With s its share of exposed
    devices and R the overall rate, ``effect`` is what the market adds to the change of R
    beyond its growth at the old overall rate: over all markets the effects add up to the
    change. The part that its growth brings at its own old rate is ``size_effect``, the
    rest ``rate_effect``.
    """
    weeks = [Period(str(k), 7, as_of - dt.timedelta(days=14 - 7 * k), as_of - dt.timedelta(days=8 - 7 * k)) for k in (0, 1)]
    exposure, save = spec.step_names_of(1), spec.step_names_of(4)
    rows = in_periods(ev, weeks, list(dict.fromkeys(exposure + save))).where(F.col("user_pseudo_id").isNotNull())
    flags = device_flags(rows, {"e": F.col("event_name").isin(exposure), "s": F.col("event_name").isin(save)})
    devices = flags.join(users.select("user_pseudo_id", "platform", "geo_country"), "user_pseudo_id", "left")

    def count(flag: str, week: int) -> Column:
        return F.count_if((F.col(flag) > 0) & (F.col("period") == str(week)))

    names = {"exposure_users_0": ("e", 0), "save_users_0": ("s", 0), "exposure_users_1": ("e", 1), "save_users_1": ("s", 1)}
    markets = devices.groupBy("platform", "geo_country").agg(*[count(*of).alias(name) for name, of in names.items()])
    markets = stored_table(ev.sparkSession, markets, "markets")
    te0, ts0, te1, ts1 = (n or 0 for n in markets.agg(*[F.sum(name) for name in names]).first())
    if not te0 or not te1:
        return markets.select("*", *[F.lit(None).cast("double").alias(c) for c in ("size_effect", "rate_effect", "effect")])
    growth = F.col("exposure_users_1") / te1 - F.col("exposure_users_0") / te0
    effect = F.col("save_users_1") / te1 - F.col("save_users_0") / te0 - ts0 / te0 * growth
    own_rate = F.try_divide("save_users_0", "exposure_users_0")
    size = F.coalesce(growth * (own_rate - ts0 / te0), F.lit(0.0))
    return markets.select(
        "*", *[F.round(x * 100, 4).alias(c) for c, x in (("size_effect", size), ("rate_effect", effect - size), ("effect", effect))]
    )


def weekly_growth(ev: DataFrame, users: DataFrame) -> DataFrame:
    """Active devices of each week as new, retained and returned ones, and those lost since the week before.

    Rows are reduced to one per device and week before anything looks at a device's history.
    """
    week = F.trunc(parse_day("event_date"), "week")
    active = ev.select("user_pseudo_id", week.alias("week_start")).where("user_pseudo_id IS NOT NULL AND week_start IS NOT NULL").distinct()
    before = F.lag("week_start").over(Window.partitionBy("user_pseudo_id").orderBy("week_start"))
    touched = F.to_date(F.col("first_touch_ts") + F.expr(f"INTERVAL {LOCAL_HOURS} HOURS")).alias("touched")
    weeks = active.withColumn("before", before).join(users.select("user_pseudo_id", touched), "user_pseudo_id", "left")
    retained = F.coalesce(F.col("before") == F.date_sub("week_start", 7), F.lit(False))
    known = F.col("before").isNotNull() | F.coalesce(F.col("touched") < F.col("week_start"), F.lit(False))
    counts = weeks.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(~retained & ~known).alias("new"),
        F.count_if(retained).alias("retained"),
        F.count_if(~retained & known).alias("returned"),
    )
    last = counts.select(F.date_add("week_start", 7).alias("week_start"), F.col("active").alias("last_active"))
    lost = F.coalesce(F.col("last_active") - F.col("retained"), F.lit(0))
    return counts.join(last, "week_start", "left").select("week_start", "active", "new", "retained", "returned", lost.alias("lost"))
