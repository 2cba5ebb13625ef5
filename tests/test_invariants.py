"""Invariants that tie the jobs together, and independence from row order and partitioning."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stepwise import jobs
from stepwise.operators.funnel import step_counts
from stepwise.sources import tables
from tests.compare import rows_of_spark

AS_OF = dt.date(2027, 1, 10)


def test_exit_step_and_exit_events_agree(spark, sf01):
    steps = {(r["period"], r["step_no"]): r for r in jobs.funnel_step_counts(spark, sf01, AS_OF).collect()}
    exits = {}
    for r in jobs.exit_distribution(spark, sf01, AS_OF).collect():
        exits.setdefault(r["period"], []).append(r)
    for period, parts in exits.items():
        step = steps[(period, 5)]
        assert step["events"] == sum(p["events"] for p in parts)
        assert max(p["users"] for p in parts) <= step["users"] <= sum(p["users"] for p in parts)


def test_kpis_use_the_funnel_users(spark, sf01):
    steps = {(r["period"], r["step_no"]): r["users"] for r in jobs.funnel_step_counts(spark, sf01, AS_OF).collect()}
    for r in jobs.completion_rate(spark, sf01, AS_OF).collect():
        assert r["start_users"] == steps[(r["period"], 1)] and r["end_users"] == steps[(r["period"], 4)]


def test_top_sources_never_exceed_the_step(spark, sf01):
    steps = {(r["period"], r["step_no"]): r["events"] for r in jobs.funnel_step_counts(spark, sf01, AS_OF).collect()}
    totals = {}
    for r in jobs.top_add_sources(spark, sf01, AS_OF).collect():
        totals[r["period"]] = totals.get(r["period"], 0) + r["events"]
    assert all(v <= steps[(p, 2)] for p, v in totals.items())


def test_yesterday_equals_the_last_trend_day_bounds(spark, sf01):
    d1 = {r["step_no"]: r["users"] for r in jobs.funnel_step_counts(spark, sf01, AS_OF).collect() if r["period"] == "d7"}
    daily = {}
    for r in jobs.daily_funnel_series(spark, sf01).collect():
        if AS_OF - dt.timedelta(days=7) <= r["event_day"] <= AS_OF - dt.timedelta(days=1):
            daily.setdefault(r["step_no"], []).append(r["users"])
    for step, users in d1.items():
        # Late rows make shard and event days differ a little; the exact bounds hold within that slack.
        assert max(daily[step]) <= users <= sum(daily[step]) + 50


def test_deepest_steps_sum_to_funnel_devices(spark, sf01):
    per_period = {}
    for r in jobs.deepest_step_reached(spark, sf01, AS_OF).collect():
        per_period[r["period"]] = per_period.get(r["period"], 0) + r["users"]
    activity = jobs.user_step_activity(spark, sf01, AS_OF).groupBy("period").count().collect()
    assert per_period == {r["period"]: r["count"] for r in activity}


@settings(max_examples=4, deadline=None)
@given(st.integers(1, 17), st.integers(0, 2**31 - 1))
def test_step_counts_ignore_row_order_and_partitioning(spark, sf001, parts, seed):
    c = jobs.context(spark, sf001, AS_OF)
    shuffled = c.events.withColumn("_k", F.rand(seed)).repartition(parts, "_k").sortWithinPartitions("_k").drop("_k")
    base = rows_of_spark(step_counts(spark, c.events, c.spec, c.periods))
    assert rows_of_spark(step_counts(spark, shuffled, c.spec, c.periods)) == base


def test_sharded_stream_admits_late_rows(spark, sf001, scratch):
    """One shard per file and micro-batch, in a shuffled order: rows count however late they come."""
    from stepwise.streaming import counters

    src = os.path.join(scratch, "shards")
    raw = tables.app_events(spark, sf001)
    days = sorted(r["shard_day"] for r in raw.select("shard_day").distinct().collect())
    staged = os.path.join(scratch, "staged")
    raw.repartition(1, "shard_day").write.partitionBy("shard_day").parquet(staged)
    os.makedirs(src)
    for i, day in enumerate(sorted(days, key=lambda d: d[::-1])):
        (f,) = [x for x in os.listdir(os.path.join(staged, f"shard_day={day}")) if x.endswith(".parquet")]
        target = os.path.join(src, f"{i:03d}.parquet")
        os.link(os.path.join(staged, f"shard_day={day}", f), target)
        os.utime(target, ns=(1_700_000_000_000_000_000 + i * 10**9,) * 2)
    spec = jobs.funnel_spec(spark, sf001)
    stream = counters.file_stream(spark, raw.drop("shard_day").schema, src, 1)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    counters.start_step_counts(stream.withColumn("shard_day", F.lit("x")), spec, out, ck).awaitTermination()
    got = counters.final_step_counts(spark, out, spec)
    want = jobs.daily_funnel_series(spark, sf001).where("events > 0")
    assert rows_of_spark(got.select("event_day", "step_no", "step", "events", "users")) == rows_of_spark(want)
