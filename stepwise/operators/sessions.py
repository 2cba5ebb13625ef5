"""Sessions, paths and ordered funnels.

A client session is a non-NULL device plus the ``int_value`` of the row's
first ``ga_session_id`` parameter. Inactivity sessions are rebuilt from
30-minute gaps instead. Ordered funnels walk the steps greedily: each step
is matched at the earliest event not before the previous match.

Per-device ordering is never done over a device's whole history in one
window: a single test device can send a large share of all rows. Gaps are
computed inside (device, hour) partitions, and the boundary between hours
is bridged through one summary row per (device, hour), so the largest
window partition is one device-hour. Results at hour boundaries are unioned
with those inside the hours instead of joined back to the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.functions.params import param_int
from stepwise.operators.periods import in_periods
from stepwise.spec import FunnelSpec, Period


def micros_between(start: Column | str, end: Column | str) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def bucket_of(ts: str) -> Column:
    """The clock hour of a timestamp: the unit in which per-device rows are ordered."""
    return F.date_trunc("hour", F.col(ts))


def session_rows(ev: DataFrame) -> DataFrame:
    """Rows with a device and a client session id, with ``ga_session_id`` as a column."""
    rows = ev.where(F.col("user_pseudo_id").isNotNull()).withColumn("ga_session_id", param_int("ga_session_id"))
    return rows.where(F.col("ga_session_id").isNotNull())


def session_summary(ev: DataFrame, spec: FunnelSpec) -> DataFrame:
    rows = session_rows(ev).withColumn("step_no", spec.step_no())
    return rows.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.max("step_no"), F.lit(0)).alias("deepest_step"),
    )


def inactivity_sessions(ev: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions split at gaps over ``gap_minutes``, numbered per device in time order.

    Rows are first summed up in clock slots as long as the limit: no gap over
    the limit fits between two rows of one slot, so rows are never ordered and
    a busy device is combined before the shuffle. The slots are then ordered
    per device: one opens a session when the gap from the previous slot's last
    row exceeds the limit. The final per-session aggregate reuses that
    per-device partitioning.
    """
    limit = gap_minutes * 60 * 1_000_000
    micros = micros_between(F.lit(dt.datetime(1970, 1, 1)), "event_timestamp")
    slots = ev.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id", (micros - F.pmod(micros, F.lit(limit))).alias("slot")).agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
    )
    by_device = Window.partitionBy("user_pseudo_id").orderBy("slot")
    before = F.lag("last_ts").over(by_device)
    opens = (before.isNull() | (micros_between(before, F.col("first_ts")) > limit)).cast("int")
    slots = slots.withColumn("opens", opens)
    numbered = slots.withColumn(
        "session_no",
        F.sum("opens").over(by_device.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    return numbered.groupBy("user_pseudo_id", "session_no").agg(
        F.min("first_ts").alias("start_ts"),
        F.max("last_ts").alias("end_ts"),
        F.sum("events").cast("long").alias("events"),
    )


def next_event_transitions(ev: DataFrame) -> DataFrame:
    """Counts of (event, next event) pairs within client sessions.

    Rows are ordered by time, ties by name, inside (session, hour)
    partitions, which give every pair but those across an hour boundary.
    Those come from one summary row per (session, hour): its last row meets
    the first row of the session's next non-empty hour. The two sets of
    pairs are unioned, so a session holding a large share of all rows is
    ordered in pieces and nothing is joined back to the rows.
    """
    rows = session_rows(ev).select("user_pseudo_id", "ga_session_id", "event_timestamp", "event_name", bucket_of("event_timestamp").alias("bucket"))
    keys = ["user_pseudo_id", "ga_session_id"]
    inside = Window.partitionBy(*keys, "bucket").orderBy("event_timestamp", "event_name")
    within = rows.select(*keys, "event_name", F.lead("event_name").over(inside).alias("next_event_name"))
    hours = rows.groupBy(*keys, "bucket").agg(
        F.min(F.struct("event_timestamp", "event_name")).alias("first"),
        F.max(F.struct("event_timestamp", "event_name")).alias("last"),
    )
    by_session = Window.partitionBy(*keys).orderBy("bucket")
    across = hours.select(
        *keys, F.col("last.event_name").alias("event_name"), F.lead("first.event_name").over(by_session).alias("next_event_name")
    )
    pairs = within.unionByName(across).where(F.col("next_event_name").isNotNull())
    return pairs.groupBy("event_name", "next_event_name").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("user_pseudo_id", "ga_session_id").alias("sessions"),
    )


def session_paths(ev: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Per session, its funnel steps in time order with consecutive repeats merged.

    Step changes are found inside (session, hour) partitions; an hour's
    first row is compared with the previous hour's last step through one
    summary row per (session, hour), and the two sets of changes are
    unioned. Only the changes are gathered per session, in (time, step)
    order.
    """
    rows = session_rows(ev.where(F.col("event_name").isin(spec.step_names()))).select(
        "user_pseudo_id", "ga_session_id", "event_timestamp", spec.step_no().alias("step_no"), bucket_of("event_timestamp").alias("bucket")
    )
    keys = ["user_pseudo_id", "ga_session_id"]
    inside = Window.partitionBy(*keys, "bucket").orderBy("event_timestamp", "step_no")
    prev = F.lag("step_no").over(inside)
    within = rows.withColumn("prev_step", prev).where(F.col("prev_step").isNotNull() & (F.col("prev_step") != F.col("step_no")))
    hours = rows.groupBy(*keys, "bucket").agg(
        F.min(F.struct("event_timestamp", "step_no")).alias("first"),
        F.max(F.struct("event_timestamp", "step_no")).alias("last"),
    )
    by_session = Window.partitionBy(*keys).orderBy("bucket")
    firsts = hours.select(
        *keys, "first.event_timestamp", "first.step_no", F.lag("last.step_no").over(by_session).alias("prev_step")
    ).where(F.col("prev_step").isNull() | (F.col("prev_step") != F.col("step_no")))
    changes = within.select(*keys, "event_timestamp", "step_no").unionByName(firsts.select(*keys, "event_timestamp", "step_no"))
    changes = changes.withColumn("step", spec.step_label())
    ordered = F.array_sort(F.collect_list(F.struct("event_timestamp", "step_no", "step")))
    path = F.array_join(F.transform(ordered, lambda x: x["step"]), ">")
    return changes.groupBy(*keys).agg(path.alias("path"))


def top_paths(ev: DataFrame, spec: FunnelSpec, k: int = 20) -> DataFrame:
    """The ``k`` most frequent session paths, ranked by sessions then path.

    Each partition keeps its own ``k`` best before they are merged, so only
    ``k`` rows per partition ever meet in one task, however many distinct
    paths there are.
    """
    counts = session_paths(ev, spec).groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    top = counts.orderBy(F.desc("sessions"), F.asc("path")).limit(k)
    w = Window.orderBy(F.desc("sessions"), F.asc("path"))
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "path", "sessions")


def ordered_reach(
    rows_of_step: Callable[[int], DataFrame],
    keys: list[str],
    n_steps: int,
    within_micros: int | None = None,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> list[DataFrame]:
    """Keys reaching each step when steps 1..n must occur in order at non-decreasing times.

    ``rows_of_step(k)`` gives step k's rows with ``keys`` and
    ``event_timestamp``. Step 1 starts at the key's earliest step-1 event;
    step k is the earliest step-k event not before step k-1's match (and,
    with ``within_micros``, not later than that after the start). Element
    k-1 of the result holds the keys reaching step k with their match time
    ``t`` and ``start``. Each step is one equi-join of the previous step's
    keys with that step's rows followed by a minimum. ``materialize`` (a
    reliable checkpoint) stores each step's keys, one row per key, so every
    step reads only its own events once and the lineage stays short.
    """
    keep = materialize or (lambda df: df)
    ts = F.col("event_timestamp")
    first = rows_of_step(1).groupBy(*keys).agg(F.min(ts).alias("t"))
    reached = [keep(first.withColumn("start", F.col("t")))]
    for k in range(2, n_steps + 1):
        prev = reached[-1].select(*keys, F.col("t").alias("prev_t"), "start")
        cand = rows_of_step(k).select(*keys, "event_timestamp").join(prev, keys)
        cond = ts >= F.col("prev_t")
        if within_micros is not None:
            cond = cond & (micros_between(F.col("start"), ts) <= within_micros)
        reached.append(keep(cand.where(cond).groupBy(*keys, "start").agg(F.min(ts).alias("t"))))
    return reached


def reached_counts(reached: list[DataFrame], count_keys: bool) -> DataFrame:
    """Per period and step: keys reaching it (``sessions``) and their distinct devices (``users``)."""
    parts = []
    for k, df in enumerate(reached, start=1):
        if count_keys:
            agg = df.groupBy("period").agg(
                F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_pseudo_id").alias("users")
            )
        else:
            agg = df.groupBy("period").agg(F.count(F.lit(1)).alias("users"))
        parts.append(agg.withColumn("step_no", F.lit(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordered_session_funnel(
    ev: DataFrame, spec: FunnelSpec, periods: list[Period], materialize: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    def rows_of_step(k: int) -> DataFrame:
        return session_rows(in_periods(ev, periods, spec.step_names_of(k)))

    reached = ordered_reach(rows_of_step, ["period", "user_pseudo_id", "ga_session_id"], len(spec.steps), materialize=materialize)
    return reached_counts(reached, count_keys=True)


def ordered_device_funnel(
    ev: DataFrame,
    spec: FunnelSpec,
    periods: list[Period],
    within_hours: int = 24,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    def rows_of_step(k: int) -> DataFrame:
        return in_periods(ev, periods, spec.step_names_of(k)).where(F.col("user_pseudo_id").isNotNull())

    within = within_hours * 3600 * 1_000_000
    reached = ordered_reach(rows_of_step, ["period", "user_pseudo_id"], len(spec.steps), within, materialize)
    return reached_counts(reached, count_keys=False)


def exposure_to_save(rows: DataFrame, spec: FunnelSpec, keys: list[str]) -> DataFrame:
    """Per device of ``rows`` with an exposure: its first one ``t0`` and its first save ``t1`` at or after it, NULL if none.

    Each device's hours are summed up as their first exposure and first save.
    The answer is the earliest first save of an hour at or after the first
    exposure ``t0``, unless ``t0``'s own hour also has a save before ``t0``: only
    then are single saves looked at, those of that one hour. ``keys`` name the
    device and what else tells its rows apart.
    """
    exposure_names, save_names = spec.step_names_of(1), spec.step_names_of(4)
    ts = F.col("event_timestamp")

    def first_of(events: list[str]) -> Column:
        return F.min(F.when(F.col("event_name").isin(events), ts))

    rows = rows.where(F.col("user_pseudo_id").isNotNull())
    tracked = rows.where(F.col("event_name").isin(list(dict.fromkeys([*exposure_names, *save_names]))))
    hours = tracked.groupBy(*keys, bucket_of("event_timestamp").alias("bucket")).agg(
        first_of(exposure_names).alias("exposed"), first_of(save_names).alias("saved")
    )
    hours = hours.withColumn("t0", F.min("exposed").over(Window.partitionBy(*keys))).where(F.col("t0").isNotNull())
    plain = hours.select(*keys, "t0", F.when(F.col("saved") >= F.col("t0"), F.col("saved")).alias("t1"))
    split = hours.where((F.col("saved") < F.col("t0")) & (F.col("bucket") == F.date_trunc("hour", "t0"))).select(*keys, "bucket", "t0")
    saves = rows.where(F.col("event_name").isin(save_names)).select(*keys, bucket_of("event_timestamp").alias("bucket"), "event_timestamp")
    inside = saves.join(split, [*keys, "bucket"]).where(ts >= F.col("t0")).select(*keys, "t0", ts.alias("t1"))
    return plain.unionByName(inside).groupBy(*keys).agg(F.min("t0").alias("t0"), F.min("t1").alias("t1"))


def first_exposure_to_save(ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """Per period and device: seconds from its first exposure to its first save at or after it."""
    keys = ["period", "user_pseudo_id"]
    names = list(dict.fromkeys([*spec.step_names_of(1), *spec.step_names_of(4)]))
    first = exposure_to_save(in_periods(ev, periods, names), spec, keys).where("t1 IS NOT NULL")
    return first.select(*keys, (micros_between("t0", "t1") / 1e6).alias("seconds"))


def save_delay_survival(ev: DataFrame, spec: FunnelSpec) -> DataFrame:
    """Kaplan-Meier estimate of the share of exposed devices that still wait for their first save, by hour.

    Devices that have not saved count as waiting until the last event of the table.
    They are summed up by whole hours first, so the running totals see one row an hour.
    """
    end = ev.agg(F.max("event_timestamp").alias("end")).first()["end"]
    waits = exposure_to_save(ev, spec, ["user_pseudo_id"])
    until = F.coalesce("t1", F.lit(end).cast("timestamp_ntz"))
    hours = waits.groupBy(F.floor(micros_between(F.col("t0"), until) / 3.6e9).alias("hour")).agg(
        F.count(F.lit(1)).alias("devices"), F.count("t1").alias("saved")
    )
    later = Window.orderBy(F.desc("hour"))
    steps = hours.withColumn("at_risk", F.sum("devices").over(later)).where("saved > 0")
    waiting = F.product(1 - F.col("saved") / F.col("at_risk")).over(Window.orderBy("hour"))
    return steps.select("hour", "at_risk", "saved", waiting.alias("share_waiting"))


def device_gaps(ev: DataFrame) -> DataFrame:
    """Per device row: seconds since the device's previous row (NULL on its first row).

    Rows are ordered only inside (device, hour) partitions, so no device's
    whole history is ordered in one task. Every row but an hour's first takes
    its gap there; each hour's first row takes its gap from a per-device
    window over one summary row per active hour, and the two parts are
    unioned, with no join back to the rows.
    """
    rows = ev.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "event_timestamp", bucket_of("event_timestamp").alias("bucket")
    )
    inside = Window.partitionBy("user_pseudo_id", "bucket").orderBy("event_timestamp")
    ordered = rows.withColumn("prev", F.lag("event_timestamp").over(inside))
    within = ordered.where(F.col("prev").isNotNull()).select(
        "user_pseudo_id", "event_timestamp", (micros_between("prev", "event_timestamp") / 1e6).alias("gap_s")
    )
    hours = ordered.groupBy("user_pseudo_id", "bucket").agg(
        F.min("event_timestamp").alias("first_ts"), F.max("event_timestamp").alias("last_ts")
    )
    before = F.lag("last_ts").over(Window.partitionBy("user_pseudo_id").orderBy("bucket"))
    firsts = hours.select(
        "user_pseudo_id", F.col("first_ts").alias("event_timestamp"), (micros_between(before, F.col("first_ts")) / 1e6).alias("gap_s")
    )
    return within.unionByName(firsts)


def automated_devices(
    ev: DataFrame,
    min_events: int = 200,
    min_rate_per_hour: float = 30.0,
    max_gap_cv: float = 0.5,
) -> DataFrame:
    """Devices whose traffic looks automated: flagged by debug mode or by rate and regularity.

    Per device: events, active hours (distinct clock hours with an event),
    events per active hour, and the coefficient of variation of the gaps
    between consecutive events (regular timers give a low value). A device
    is ``automated`` when it carries ``debug_mode`` = 1, or when it has at
    least ``min_events`` events, at least ``min_rate_per_hour`` per active
    hour and a gap variation at most ``max_gap_cv``. Gap moments are summed
    per device, so the statistics need no per-device sort.
    """
    gaps = device_gaps(ev).groupBy("user_pseudo_id").agg(
        F.count("gap_s").alias("n_gaps"),
        F.avg("gap_s").alias("mean_gap_s"),
        F.stddev_pop("gap_s").alias("sd_gap_s"),
    )
    debug = F.exists("event_params", lambda p: (p["key"] == F.lit("debug_mode")) & (p["value"]["int_value"] == 1))
    activity = ev.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.date_trunc("hour", "event_timestamp")).alias("active_hours"),
        F.max(debug).alias("debug_mode"),
    )
    out = activity.join(gaps, "user_pseudo_id", "left")
    rate = F.col("events") / F.col("active_hours")
    cv = F.when(F.col("mean_gap_s") > 0, F.col("sd_gap_s") / F.col("mean_gap_s"))
    out = out.withColumn("events_per_active_hour", rate).withColumn("gap_cv", cv)
    looks_automated = (F.col("events") >= min_events) & (F.col("events_per_active_hour") >= min_rate_per_hour) & (
        F.coalesce(F.col("gap_cv") <= max_gap_cv, F.lit(False))
    )
    flag = F.coalesce(F.col("debug_mode"), F.lit(False)) | looks_automated
    return out.select(
        "user_pseudo_id",
        "events",
        "active_hours",
        "events_per_active_hour",
        "mean_gap_s",
        "gap_cv",
        F.coalesce("debug_mode", F.lit(False)).alias("debug_mode"),
        flag.alias("automated"),
    )
