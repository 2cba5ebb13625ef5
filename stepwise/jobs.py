"""Named jobs: one function per analysis, taking ``(spark, tables_dir)``.

``tables_dir`` holds the export and its companion tables as
``<name>.parquet``. Jobs that report on trailing periods take ``as_of``, the
report date; periods end the day before it. When ``as_of`` is not given it
is the day of the newest shard in the export, which is today's partial
intraday shard, so the report covers complete days only.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.dates import parse_day
from stepwise.operators import funnel as fn
from stepwise.sources import tables
from stepwise.spec import FunnelSpec, Period, funnel_spec_from_roles, resolve_periods


@dataclass
class Context:
    spark: SparkSession
    tables_dir: str
    as_of: dt.date
    spec: FunnelSpec
    periods: list[Period]

    @property
    def events(self) -> DataFrame:
        return tables.app_events(self.spark, self.tables_dir)

    @property
    def users(self) -> DataFrame:
        return tables.app_users(self.spark, self.tables_dir)


def _stamp(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """Identity of a table's current files, so cached lookups refresh when the table changes."""
    path = tables.table_path(tables_dir, name)
    try:
        st = os.stat(path)
        return (path, st.st_mtime_ns, st.st_size)
    except OSError:
        return (path, None, None)


_LOOKUPS: dict[tuple, object] = {}


def _cached(key: tuple, compute):
    if key[-1][1] is None:
        return compute()
    if key not in _LOOKUPS:
        _LOOKUPS[key] = compute()
    return _LOOKUPS[key]


def newest_shard(spark: SparkSession, tables_dir: str) -> dt.date:
    """The date of the newest well-formed shard key in the export."""

    def compute():
        row = tables.app_events(spark, tables_dir).select(F.max(parse_day("shard_day")).alias("d")).first()
        if row is None or row["d"] is None:
            raise ValueError("the event export has no well-formed shard")
        return row["d"]

    return _cached(("newest", _stamp(spark, tables_dir, "app_events")), compute)


def funnel_spec(spark: SparkSession, tables_dir: str) -> FunnelSpec:
    return _cached(
        ("spec", _stamp(spark, tables_dir, "event_roles")),
        lambda: funnel_spec_from_roles(tables.event_roles(spark, tables_dir)),
    )


def report_periods(spark: SparkSession, tables_dir: str, as_of: dt.date) -> list[Period]:
    return _cached(
        ("periods", as_of, _stamp(spark, tables_dir, "report_periods")),
        lambda: resolve_periods(tables.report_periods(spark, tables_dir), as_of),
    )


def context(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, with_periods: bool = True) -> Context:
    """Report date, funnel definition and resolved periods for one job.

    The configuration lookups are small collects; they are remembered per
    table file (path, modification time and size) within the process.
    """
    if as_of is None and with_periods:
        as_of = newest_shard(spark, tables_dir)
    spec = funnel_spec(spark, tables_dir)
    periods = report_periods(spark, tables_dir, as_of) if with_periods else []
    return Context(spark, tables_dir, as_of or dt.date.min, spec, periods)


# ---------------------------------------------------------------- funnel


def funnel_step_counts(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Events and distinct devices of each funnel step for every report period."""
    c = context(spark, tables_dir, as_of)
    return fn.step_counts(spark, c.events, c.spec, c.periods)


def funnel_conversion(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The five funnel steps per period with step-to-step and overall conversion."""
    c = context(spark, tables_dir, as_of)
    return fn.conversion(spark, c.events, c.spec, c.periods)


def approx_step_users(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Funnel step users from approximate distinct counts; events stay exact."""
    from stepwise.operators import approx

    c = context(spark, tables_dir, as_of)
    return approx.approx_step_users(spark, c.events, c.spec, c.periods)


def approx_daily_event_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily distinct devices for every raw event name."""
    from stepwise.operators import approx

    return approx.approx_daily_event_users(tables.app_events(spark, tables_dir))


def sampled_funnel_estimate(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, percent: int = 10) -> DataFrame:
    """Funnel users estimated from a fixed 10% hash sample of devices."""
    from stepwise.operators import approx

    c = context(spark, tables_dir, as_of)
    return approx.sampled_step_users(spark, c.events, c.spec, c.periods, percent)


def funnel_by_platform(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The funnel with conversion rates, separately for each platform with any event in the period."""
    c = context(spark, tables_dir, as_of)
    steps = fn.step_counts_by(spark, c.events, c.spec, c.periods, ["platform"], any_event=True)
    return fn.with_conversion(steps, by=["platform"]).select(
        "period", "platform", "step_no", "step", "events", "users", "step_rate", "overall_rate"
    )


def funnel_by_country(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Funnel step users per period and country."""
    c = context(spark, tables_dir, as_of)
    return fn.step_counts_by(spark, c.events, c.spec, c.periods, ["geo_country"]).select(
        "period", "geo_country", "step_no", "events", "users"
    )


def funnel_by_app_version(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Funnel step users per period, platform and app version."""
    c = context(spark, tables_dir, as_of)
    return fn.step_counts_by(spark, c.events, c.spec, c.periods, ["platform", "app_version"]).select(
        "period", "platform", "app_version", "step_no", "events", "users"
    )


def test_devices(ev: DataFrame) -> DataFrame:
    """Devices that sent any row flagged with ``debug_mode`` = 1."""
    flagged = F.exists("event_params", lambda p: (p["key"] == F.lit("debug_mode")) & (p["value"]["int_value"] == 1))
    return ev.where(F.col("user_pseudo_id").isNotNull() & flagged).select("user_pseudo_id").distinct()


def funnel_without_test_devices(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The flagship funnel after removing every row of automated test devices."""
    c = context(spark, tables_dir, as_of)
    # One row per (period, step, device) meets the anti-join, so a test device
    # sending a large share of all rows is one join row per step.
    per_device = fn.step_rows(c.events, c.spec, c.periods).groupBy("period", "step_no", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    clean = per_device.join(test_devices(c.events), "user_pseudo_id", "left_anti")
    counts = clean.groupBy("period", "step_no").agg(
        F.sum("events").cast("long").alias("events"), F.count("user_pseudo_id").alias("users")
    )
    grid = fn.period_step_grid(spark, c.spec, c.periods)
    steps = fn.zero_fill(grid, counts, ["period", "step_no"], ["events", "users"])
    return fn.with_conversion(steps.select("period", "step_no", "step", "events", "users"))


def funnel_new_vs_returning(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Funnel step users split into devices first seen within the period and older ones."""
    c = context(spark, tables_dir, as_of)
    per_device = fn.step_rows(c.events, c.spec, c.periods).groupBy("period", "user_pseudo_id", "step_no").agg(
        F.count(F.lit(1)).alias("events")
    )
    first_day = c.users.select(
        "user_pseudo_id", F.to_date(F.col("first_touch_ts") + F.expr("INTERVAL 8 HOURS")).alias("first_day")
    )
    bounds = spark.createDataFrame([(p.name, p.lo, p.hi) for p in c.periods], "period string, lo date, hi date")
    joined = per_device.join(first_day, "user_pseudo_id", "left").join(F.broadcast(bounds), "period")
    segment = (
        F.when(F.col("user_pseudo_id").isNull() | F.col("first_day").isNull(), F.lit("unknown"))
        .when(F.col("first_day").between(F.col("lo"), F.col("hi")), F.lit("new"))
        .otherwise(F.lit("returning"))
    )
    counts = joined.withColumn("segment", segment).groupBy("period", "segment", "step_no").agg(
        F.sum("events").cast("long").alias("events"),
        F.count_if(F.col("user_pseudo_id").isNotNull()).alias("users"),
    )
    grid = spark.createDataFrame(
        [(p.name, s, no) for p in c.periods for s in ("new", "returning", "unknown") for no, _, _ in c.spec.steps],
        "period string, segment string, step_no int",
    )
    return fn.zero_fill(grid, counts, ["period", "segment", "step_no"], ["events", "users"])


def daily_funnel_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and users of every funnel step for every event day, zero-filled."""
    from stepwise.operators import trends

    c = context(spark, tables_dir, with_periods=False)
    return trends.daily_step_counts(c.events, c.spec)


def period_over_period_change(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Step users of each period against the equally long period just before it."""
    from stepwise.operators.funnel import step_counts

    c = context(spark, tables_dir, as_of)
    previous = [Period("prev:" + p.name, p.n_days, p.lo - dt.timedelta(days=p.n_days), p.lo - dt.timedelta(days=1)) for p in c.periods]
    both = step_counts(spark, c.events, c.spec, c.periods + previous)
    cur = both.where(~F.col("period").startswith("prev:")).select("period", "step_no", F.col("users").alias("current_users"))
    prev = both.where(F.col("period").startswith("prev:")).select(
        F.expr("substring(period, 6)").alias("period"), "step_no", F.col("users").alias("previous_users")
    )
    from stepwise.functions.rates import round_half_up

    out = cur.join(prev, ["period", "step_no"])
    change = F.when(
        F.col("previous_users") != 0,
        round_half_up((F.col("current_users") - F.col("previous_users")) / F.col("previous_users") * 100.0, 1),
    )
    return out.select("period", "step_no", "current_users", "previous_users", change.alias("change_pct"))


def rolling_7day_step_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users of each step over the seven days ending on each day."""
    from stepwise.operators import trends

    c = context(spark, tables_dir, with_periods=False)
    return trends.rolling_step_users(c.events, c.spec, 7)


def hourly_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and users per local weekday and hour for each funnel step."""
    from stepwise.operators import trends

    c = context(spark, tables_dir, with_periods=False)
    return trends.hourly_profile(c.events, c.spec)


def platform_mix(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Share of each platform among devices reaching each step, per period."""
    from stepwise.functions.rates import share_up
    from stepwise.operators.periods import measures
    from pyspark.sql import Window

    c = context(spark, tables_dir, as_of)
    counts = fn.step_rows(c.events, c.spec, c.periods).groupBy("period", "step_no", "platform").agg(*measures())
    total = F.sum("users").over(Window.partitionBy("period", "step_no"))
    return counts.select("period", "step_no", "platform", "users", share_up("users", total).alias("share"))


def user_step_activity(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per device and period, its rows of each funnel step."""
    c = context(spark, tables_dir, as_of)
    return fn.user_step_activity(c.events, c.spec, c.periods)


def deepest_step_reached(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Devices per period by the highest step they reached, order ignored."""
    c = context(spark, tables_dir, as_of)
    return fn.deepest_step(spark, c.events, c.spec, c.periods)


# ---------------------------------------------------------------- periods and scans


def report_period_bounds(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Named report periods resolved into inclusive shard-date bounds."""
    as_of = as_of or newest_shard(spark, tables_dir)
    periods = tables.report_periods(spark, tables_dir)
    n = F.col("n_days")
    checked = F.when(n.isNull() | (n < 1), F.raise_error(F.concat(F.lit("period needs n_days >= 1: "), F.col("period")))).otherwise(n)
    return periods.select(
        "period",
        checked.cast("int").alias("n_days"),
        F.date_sub(F.lit(as_of), checked.cast("int")).alias("lo"),
        F.date_sub(F.lit(as_of), 1).alias("hi"),
    )


def scan_shard_range(spark: SparkSession, tables_dir: str, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Shards lo..hi as one table with each row's shard as a date (default: the last 7 complete days)."""
    from stepwise.sources.shards import scan_shards

    if lo is None or hi is None:
        today = newest_shard(spark, tables_dir)
        lo, hi = lo or today - dt.timedelta(days=7), hi or today - dt.timedelta(days=1)
    return scan_shards(tables.app_events(spark, tables_dir), lo, hi)


def yesterday_event_counts(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Events and users of every raw event name in yesterday's shard."""
    from stepwise.operators.periods import measures, shard_between

    as_of = as_of or newest_shard(spark, tables_dir)
    day = as_of - dt.timedelta(days=1)
    return tables.app_events(spark, tables_dir).where(shard_between(day, day)).groupBy("event_name").agg(*measures())




def event_counts_by_name(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, names: list[str] | None = None) -> DataFrame:
    """Events and users per period for a list of exact event names (default: every tracked name)."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.event_counts(c.events, c.periods, list(names) if names is not None else list(c.spec.tracked))


def composite_step_counts(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, names: list[str] | None = None) -> DataFrame:
    """Several event names counted as one step (default: the exit events)."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    chosen = list(names) if names is not None else c.spec.names("use", "back")
    return bd.composite_counts(spark, c.events, c.periods, chosen)


def param_value_counts(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, event_name: str | None = None, key: str = "from"
) -> DataFrame:
    """Events and users per period by the raw value of one parameter of one event (default: add-click ``from``)."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    name = event_name if event_name is not None else c.spec.step_names_of(2)[0]
    return bd.param_counts(c.events, c.periods, [name], key)


def event_param_values(spark: SparkSession, tables_dir: str, event_name: str | None = None, key: str = "from") -> DataFrame:
    """One parameter of one event flattened row by row (default: add-click ``from``)."""
    from stepwise.functions.params import first_param

    name = event_name
    if name is None:
        name = context(spark, tables_dir, with_periods=False).spec.step_names_of(2)[0]
    v = first_param(key)
    return tables.app_events(spark, tables_dir).where(F.col("event_name") == name).select(
        "shard_day",
        "event_timestamp",
        "user_pseudo_id",
        v["string_value"].alias("string_value"),
        v["int_value"].alias("int_value"),
        v["double_value"].alias("double_value"),
    )


def cohort_users(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, names: list[str] | None = None) -> DataFrame:
    """Distinct devices per period with any of the given events (default: upgrade clicks)."""
    from stepwise.operators import kpis

    c = context(spark, tables_dir, as_of)
    return kpis.cohort(c.events, c.periods, list(names) if names is not None else c.spec.names("upgrade_click"))


def cohort_overlap_users(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, role_a: str = "save", role_b: str = "use"
) -> DataFrame:
    """Devices with both of two roles in the same period, in any order."""
    from stepwise.operators import kpis

    c = context(spark, tables_dir, as_of)
    return kpis.cohort_overlap(spark, c.events, c.spec, c.periods, role_a, role_b)


# ---------------------------------------------------------------- breakdowns


def entry_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Entry-point events per period, ranked by users."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.entry_distribution(c.events, c.spec, c.periods)


def top_add_sources(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The five raw source pages with most add-step users per period."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.top_add_sources(c.events, c.spec, c.periods)


def add_source_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every source page of the add step, raw and canonical, without a cut."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.add_source_distribution(c.events, c.spec, c.periods)


def manual_select_usage(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Events and users of the manual-trim feature per period."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.role_usage(spark, c.events, c.spec, c.periods, "manual_select")


def description_edit_users(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Devices that saved a description, and those that changed it at least once."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.description_edits(spark, c.events, c.spec, c.periods)


def description_change_kinds(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Description saves by kind of edit: missing, same, blank-only, case-only, changed."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.description_change_kinds(c.events, c.spec, c.periods)


def exit_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Events and users of each exit event per period."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.exit_distribution(c.events, c.spec, c.periods)


def exit_share(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Split of exit users between using the voice and going back."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.exit_share(spark, c.events, c.spec, c.periods)


def source_share(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Split of add-step users between the two highlighted source pages."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.source_share(spark, c.events, c.spec, c.periods)


def manual_select_adoption(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Manual-trim users as a share of preview users."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.feature_adoption(spark, c.events, c.spec, c.periods)


def save_frequency_histogram(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Devices per period by their number of save events."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.save_frequency(c.events, c.spec, c.periods)


def source_conversion_attribution(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Save and paid devices credited to the source of each device's first add click."""
    from stepwise.operators import breakdowns as bd

    c = context(spark, tables_dir, as_of)
    return bd.source_attribution(c.events, c.spec, c.periods)


# ---------------------------------------------------------------- KPIs


def kpi_summary(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Completion, follow-through and upgrade conversion side by side per period."""
    from stepwise.operators import kpis

    c = context(spark, tables_dir, as_of)
    return kpis.kpi_summary(spark, c.events, c.spec, c.periods)


def completion_rate(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Save users over exposure users per period."""
    from stepwise.operators import kpis

    return kpis.completion_rate(kpi_summary(spark, tables_dir, as_of))


def save_to_use_follow_through(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Use over save, by devices and by events, per period."""
    from stepwise.operators import kpis

    return kpis.follow_through(kpi_summary(spark, tables_dir, as_of))


def upgrade_paid_conversion(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Upgrade clickers with any paid event in the same period."""
    from stepwise.operators import kpis

    return kpis.upgrade_conversion(kpi_summary(spark, tables_dir, as_of))


def upgrade_conversion_by_plan(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Upgrade-to-paid conversion split by the device's plan."""
    from stepwise.operators import kpis

    c = context(spark, tables_dir, as_of)
    return kpis.upgrade_conversion_by_plan(c.events, c.users, c.spec, c.periods)


def paid_revenue_by_currency(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Paid transactions and revenue per period and currency, each transaction once."""
    from stepwise.operators import kpis

    c = context(spark, tables_dir, as_of)
    return kpis.paid_revenue(c.events, c.spec, c.periods)


# ---------------------------------------------------------------- trends


def daily_trend(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily users of the first four steps over the last 14 days, zero-filled per day."""
    from stepwise.operators import trends

    c = context(spark, tables_dir, as_of or newest_shard(spark, tables_dir), with_periods=False)
    return trends.trend(c.events, c.spec, c.as_of)


def daily_trend_wide(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The 14-day trend with one users column per step."""
    from stepwise.operators import trends

    c = context(spark, tables_dir, as_of or newest_shard(spark, tables_dir), with_periods=False)
    return trends.trend_wide(trends.trend(c.events, c.spec, c.as_of), c.spec)


def trend_percent_of_exposure(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each step's daily users as a percentage of that day's exposure users."""
    from stepwise.operators import trends

    c = context(spark, tables_dir, as_of or newest_shard(spark, tables_dir), with_periods=False)
    return trends.trend_percent(trends.trend(c.events, c.spec, c.as_of), c.spec)


def exposure_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose exposure users lie over three deviations from the prior 14 days."""
    from stepwise.operators import trends

    c = context(spark, tables_dir, with_periods=False)
    daily = trends.daily_step_counts(c.events, c.spec).where(F.col("step_no") == 1).select("event_day", "users")
    return trends.anomaly_days(daily)


def exposure_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices first exposed on a day that come back 1 and 7 days later."""
    from stepwise.operators import trends

    c = context(spark, tables_dir, with_periods=False)
    return trends.exposure_retention(c.events, c.spec)


# ---------------------------------------------------------------- sessions


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per client session with its span, size and deepest funnel step."""
    from stepwise.operators import sessions

    c = context(spark, tables_dir, with_periods=False)
    return sessions.session_summary(c.events, c.spec)


def inactivity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions rebuilt from 30-minute activity gaps."""
    from stepwise.operators import sessions

    return sessions.inactivity_sessions(tables.app_events(spark, tables_dir))


def next_event_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which event follows which within a client session."""
    from stepwise.operators import sessions

    return sessions.next_event_transitions(tables.app_events(spark, tables_dir))


def top_session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most common funnel step paths within a session."""
    from stepwise.operators import sessions

    c = context(spark, tables_dir, with_periods=False)
    return sessions.top_paths(c.events, c.spec)


def ordered_session_funnel(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Sessions passing the steps in order, and their devices, per period."""
    from stepwise.operators import sessions

    from stepwise.session import reliable_checkpoint

    c = context(spark, tables_dir, as_of)
    counts = sessions.ordered_session_funnel(c.events, c.spec, c.periods, lambda df: reliable_checkpoint(spark, df))
    grid = fn.period_step_grid(spark, c.spec, c.periods).select("period", "step_no")
    return fn.zero_fill(grid, counts, ["period", "step_no"], ["sessions", "users"])


def ordered_funnel_24h(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Devices completing the steps in order within 24 hours of their first exposure."""
    from stepwise.operators import sessions

    from stepwise.session import reliable_checkpoint

    c = context(spark, tables_dir, as_of)
    counts = sessions.ordered_device_funnel(c.events, c.spec, c.periods, materialize=lambda df: reliable_checkpoint(spark, df))
    grid = fn.period_step_grid(spark, c.spec, c.periods).select("period", "step_no")
    return fn.zero_fill(grid, counts, ["period", "step_no"], ["users"])


def time_to_first_save(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Exact nearest-rank p50 and p90 of seconds from first exposure to first save."""
    from stepwise.operators import quantiles, sessions
    from stepwise.spec import period_frame

    from stepwise.session import reliable_checkpoint

    c = context(spark, tables_dir, as_of)
    # One row per (period, device); stored once because the exact ranking reads it several times.
    per_device = reliable_checkpoint(spark, sessions.first_exposure_to_save(c.events, c.spec, c.periods))
    q = quantiles.nearest_rank(per_device, ["period"], "seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9})
    grid = period_frame(spark, c.periods).select("period")
    out = grid.join(q, "period", "left").fillna(0, subset=["n"])
    return out.select("period", F.col("n").alias("users"), "p50_seconds", "p90_seconds")


def approx_time_to_save_quantiles(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Approximate p50 and p90 of seconds from first exposure to first save."""
    from stepwise.operators import approx, sessions
    from stepwise.spec import period_frame

    c = context(spark, tables_dir, as_of)
    q = approx.approx_quantiles(sessions.first_exposure_to_save(c.events, c.spec, c.periods))
    grid = period_frame(spark, c.periods).select("period")
    return grid.join(q, "period", "left").fillna(0, subset=["users"]).select("period", "users", "p50_seconds", "p90_seconds")


# ---------------------------------------------------------------- quality


def late_row_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and devices per shard by days between event day and shard day."""
    from stepwise.operators import quality

    return quality.lag_profile(tables.app_events(spark, tables_dir))


def event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shard data-quality counts of the raw export."""
    from stepwise.operators import quality

    return quality.quality_report(tables.app_events(spark, tables_dir))


def dedupe_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows collapsed to one, with their number of copies."""
    from stepwise.operators import quality

    return quality.dedupe_rows(tables.app_events(spark, tables_dir))


def event_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event names with canonical form and whether they match tracked events."""
    from stepwise.operators import quality

    c = context(spark, tables_dir, with_periods=False)
    return quality.name_variants(c.events, list(c.spec.tracked))


def param_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter keys per event name, how often, with which value kinds and repeats."""
    from stepwise.operators import quality

    return quality.param_key_inventory(tables.app_events(spark, tables_dir))


def top_devices_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty devices with most events and their share of all rows."""
    from stepwise.operators import quality

    return quality.top_devices(tables.app_events(spark, tables_dir))


def orphan_event_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices sending events that the user export lacks."""
    from stepwise.operators import quality

    return quality.orphan_devices(tables.app_events(spark, tables_dir), tables.app_users(spark, tables_dir))


def events_with_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its device's plan, first touch and account id."""
    from stepwise.operators import quality

    return quality.with_user_profile(tables.app_events(spark, tables_dir), tables.app_users(spark, tables_dir))


# ---------------------------------------------------------------- identity


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices stitched into persons through shared signed-in accounts."""
    from stepwise.operators import identity

    return identity.components(spark, tables.app_events(spark, tables_dir), tables.app_users(spark, tables_dir))


def person_funnel_counts(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The funnel counted by stitched persons instead of devices."""
    from stepwise.operators import identity

    c = context(spark, tables_dir, as_of)
    persons = identity.components(spark, c.events, c.users).select("user_pseudo_id", "person_id")
    # One row per (period, step, device) before the join, so a device sending
    # a large share of events is one join row per step, not millions.
    per_device = fn.step_rows(c.events, c.spec, c.periods).groupBy("period", "step_no", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    rows = per_device.join(persons, "user_pseudo_id", "left")
    counts = rows.groupBy("period", "step_no").agg(
        F.sum("events").cast("long").alias("events"), F.count_distinct("person_id").alias("persons")
    )
    grid = fn.period_step_grid(spark, c.spec, c.periods).select("period", "step_no")
    return fn.zero_fill(grid, counts, ["period", "step_no"], ["events", "persons"])


# ---------------------------------------------------------------- ingest


def ingest_event_shards(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the export into a table partitioned by shard date and return the loaded table.

    Without ``table_path`` the table is written to a new folder under the
    session's shared checkpoint folder.
    """
    import os

    from stepwise.session import scratch_folder
    from stepwise.sources.shards import ingest_shards, read_ingested

    target = table_path or scratch_folder(spark, "ingest")
    ingest_shards(tables.app_events(spark, tables_dir), os.path.join(target, "events"), os.path.join(target, "quarantine"))
    return read_ingested(spark, os.path.join(target, "events"))


# ---------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    import os

    from stepwise.session import scratch_folder

    root = scratch_folder(spark, purpose)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def parse_raw_hits_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw hits, quarantine invalid ones, load first deliveries; return the loaded events."""
    from stepwise.streaming import hits

    out, ck = _stream_dirs(spark, "hits")
    _await(hits.start_hits_stream(spark, tables.table_path(tables_dir, "raw_hits"), out, ck))
    return hits.final_valid_events(spark, out)


def raw_hit_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid raw hits with the first reason each fails validation."""
    from stepwise.streaming import hits

    return hits.quarantine(hits.parse_hits(tables.raw_hits(spark, tables_dir)))


def hit_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay of valid raw hits per stream."""
    from stepwise.session import reliable_checkpoint
    from stepwise.streaming import hits

    valid = reliable_checkpoint(spark, hits.valid_hits(hits.parse_hits(tables.raw_hits(spark, tables_dir))))
    return hits.delivery_latency(valid)


def stream_step_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming events and devices per event day and step, with late rows admitted."""
    from stepwise.streaming import counters

    c = context(spark, tables_dir, with_periods=False)
    out, ck = _stream_dirs(spark, "step-counts")
    stream = counters.event_stream(spark, tables.table_path(tables_dir, "app_events"))
    _await(counters.start_step_counts(stream, c.spec, out, ck))
    return counters.final_step_counts(spark, out, c.spec)


def stream_exposure_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute tumbling windows of exposure events and devices, from a stream."""
    from stepwise.streaming import counters

    c = context(spark, tables_dir, with_periods=False)
    out, ck = _stream_dirs(spark, "exposure-windows")
    stream = counters.event_stream(spark, tables.table_path(tables_dir, "app_events"))
    _await(counters.start_exposure_windows(stream, c.spec, out, ck))
    return counters.final_exposure_windows(spark, out)


# ---------------------------------------------------------------- report


def dashboard_report(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, run_ts: dt.datetime | None = None) -> DataFrame:
    """The whole report as one JSON document (one row, column ``document``)."""
    from stepwise.plans.report import build_report, report_input

    c = context(spark, tables_dir, as_of)
    rows = report_input(c.events, c.spec, c.periods, c.as_of)
    return build_report(spark, rows, c.spec, c.periods, c.as_of, run_ts or dt.datetime.now().replace(microsecond=0))


def refresh_dashboard_report(spark: SparkSession, tables_dir: str, path: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Write the report snapshot to ``path`` (default: a new shared folder) and return it as read back."""
    from stepwise.plans.report import read_snapshot, write_snapshot
    from stepwise.session import scratch_folder

    target = path or scratch_folder(spark, "report")
    write_snapshot(dashboard_report(spark, tables_dir, as_of), target)
    return read_snapshot(spark, target)


def report_display_values(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every figure of the report page as the text that readers see."""
    from stepwise.plans.display import display_values
    from stepwise.plans.report import report_input

    c = context(spark, tables_dir, as_of)
    return display_values(spark, report_input(c.events, c.spec, c.periods, c.as_of), c.spec, c.periods)


def read_report_snapshot(spark: SparkSession, tables_dir: str, period: str | None = None, path: str | None = None) -> DataFrame:
    """The funnel section of a snapshot as rows; without ``path`` the snapshot is refreshed first.

    ``period`` selects one period; by default every period is returned.
    """
    from stepwise.plans.report import funnel_rows, read_snapshot

    doc = read_snapshot(spark, path) if path else refresh_dashboard_report(spark, tables_dir)
    return funnel_rows(doc, period)


def completion_change_drivers(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """What each market's size and its own rate added to last week's change of the completion rate."""
    from stepwise.operators import growth

    c = context(spark, tables_dir, as_of or newest_shard(spark, tables_dir), with_periods=False)
    return growth.completion_change_drivers(c.events, c.users, c.spec, c.as_of)


def weekly_growth_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, retained, returned and lost devices of every week."""
    from stepwise.operators import growth

    return growth.weekly_growth(tables.app_events(spark, tables_dir), tables.app_users(spark, tables_dir))


def save_delay_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long devices take from first exposure to first save, those still waiting included."""
    from stepwise.operators import sessions

    return sessions.save_delay_survival(tables.app_events(spark, tables_dir), funnel_spec(spark, tables_dir))


def sketch_range_users(
    spark: SparkSession,
    tables_dir: str,
    a: tuple[dt.date, dt.date] | None = None,
    b: tuple[dt.date, dt.date] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Step users of two date ranges and their overlap, estimated from daily summaries.

    ``path`` holds summaries stored before; without it they are stored first. By default
    ``b`` is the last complete week and ``a`` the one before.
    """
    from stepwise.operators import sketches
    from stepwise.session import scratch_folder

    if not (a and b):
        as_of = newest_shard(spark, tables_dir)
        weeks = [(as_of - dt.timedelta(days=7 * k), as_of - dt.timedelta(days=7 * k - 6)) for k in (2, 1)]
        a, b = a or weeks[0], b or weeks[1]
    spec = funnel_spec(spark, tables_dir)
    if path is None:
        path = scratch_folder(spark, "daily-sketches")
        sketches.write_daily_sketches(tables.app_events(spark, tables_dir), spec, path)
    return sketches.range_users(spark, path, spec, a, b)


def checkout_last_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each device did last in the app before its web checkout."""
    from stepwise.operators.checkouts import last_event_before

    return last_event_before(tables.web_checkouts(spark, tables_dir), tables.app_events(spark, tables_dir))


def device_profile_upkeep(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One profile per device, kept as a stored table: the history is loaded first, then the newest shard.

    ``path`` is a new folder for the table, by default one in the shared folder.
    """
    from stepwise.session import scratch_folder
    from stepwise.sources import profiles

    ev, spec = tables.app_events(spark, tables_dir), funnel_spec(spark, tables_dir)
    path = path or scratch_folder(spark, "device-profiles")
    profiles.create_profiles(spark, spec, path)
    newest = ev.agg(F.max("shard_day")).first()[0] or ""
    profiles.update_profiles(spark, ev.where(F.col("shard_day") < newest), spec, path)
    profiles.update_profiles(spark, ev.where(F.col("shard_day") >= newest), spec, path)
    return profiles.read_profiles(spark, path)


def erase_accounts(spark: SparkSession, tables_dir: str, accounts: DataFrame, path: str | None = None) -> DataFrame:
    """Write all tables without the data of ``accounts`` (user_id) and their devices; report what was removed.

    ``path`` gets the new tables, by default a new shared folder; ``sources.erasure.current_tables``
    names those of the last complete run.
    """
    from stepwise.session import scratch_folder
    from stepwise.sources import erasure

    return erasure.erase_accounts(spark, tables_dir, accounts, path or scratch_folder(spark, "erasure"))


def kpi_history_backfill(
    spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """The KPI summary for every report date from ``first`` to ``last`` (default: the last 7 report dates)."""
    from stepwise.plans.backfill import history_periods, kpi_history

    last = last or newest_shard(spark, tables_dir)
    first = first or last - dt.timedelta(days=6)
    spec = funnel_spec(spark, tables_dir)
    base = report_periods(spark, tables_dir, last)
    pairs = history_periods(
        lambda day: [Period(p.name, p.n_days, day - dt.timedelta(days=p.n_days), day - dt.timedelta(days=1)) for p in base],
        first,
        last,
    )
    return kpi_history(spark, tables.app_events(spark, tables_dir), spec, pairs)


def bot_device_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose event rate and regularity look automated, or that carry the debug flag."""
    from stepwise.operators import sessions

    return sessions.automated_devices(tables.app_events(spark, tables_dir))


def daily_save_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, horizon: int = 7) -> DataFrame:
    """Save-step users forecast for the next seven days from the daily series.

    Days from ``as_of`` on are forecast; the report date's own day is still
    being exported, so training stops the day before.
    """
    from stepwise.operators import forecast, trends

    c = context(spark, tables_dir, as_of or newest_shard(spark, tables_dir), with_periods=False)
    daily = trends.daily_users_of_step(c.events, c.spec, 4)
    return forecast.weekly_trend_forecast(daily, c.as_of, horizon)


def upgrade_propensity_model(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Recent upgrade clickers scored by their chance of paying within 7 days, learned from older clicks."""
    from stepwise.operators import models

    c = context(spark, tables_dir, as_of or newest_shard(spark, tables_dir), with_periods=False)
    return models.upgrade_propensity(c.events, c.spec, c.as_of)


def churn_risk_scores(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Devices active in the last 7 days scored by risk of no activity in the next 7."""
    from stepwise.operators import models

    c = context(spark, tables_dir, as_of or newest_shard(spark, tables_dir), with_periods=False)
    return models.churn_risk(c.events, c.users, c.spec, c.as_of)
